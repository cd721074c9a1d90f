"""Licence lookup with hand-made variants of known texts."""

from __future__ import annotations

import textwrap

import pytest

from cobbler.llm import licences


def test_variants_and_near_misses(spark, monkeypatch):
    known = licences.known_texts(spark)
    mit = {r.licence: r.text for r in known.collect()}["MIT"]
    texts = [
        mit, "\n# " + mit.upper().replace("\n", " \r\n").replace('"', "“"), mit.replace("License", "Licence").replace("Copyright (c) <year> <owner>", "© 2020 Shoe Shop\nAll rights reserved."),
        mit + " Shoes are excluded.", None, "", "Copyright 2021 Shoe Shop", "Some prose.\nReleased under the MIT Licence\nMore.\nLicensed under the  Apache License, version 2.0",
        "A text Released under the MIT License.", "released under the MIT license"]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "Some prose.", "x", "y")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, licence string, digest string")
    out = {r.doc_id: (r.licence, r.notices, r.n_rows) for r in licences.find_licences(docs, known).collect()}
    nothing = (None, [], 1)
    assert out == {0: ("MIT", [], 1), 1: ("MIT", [], 1), 2: ("MIT", [], 1), 3: nothing, 4: nothing, 5: nothing, 6: nothing,
                   7: (None, ["notice-Apache-2.0", "notice-MIT"], 1), 8: nothing, 9: ("notice-MIT", ["notice-MIT"], 1), None: (None, [], 2)}
    assert licences.find_licences(docs.limit(0), known).count() == 0
    monkeypatch.setattr(licences, "MOST_KNOWN", 3)
    with pytest.raises(ValueError):
        licences.find_licences(docs, known)


def test_long_licences_and_headers(spark):
    known = licences.known_texts(spark)
    text = {r.licence: r.text for r in known.collect()}
    whole = ["Apache-2.0", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    header = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    https://www.apache.org/licenses/LICENSE-2.0
"""
    gnu = text["notice-GPL-3.0-or-later"]
    texts = [text[name] for name in whole]
    texts += [text["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2021 Shoe Shop"), textwrap.fill(text["MPL-2.0"], 60),
              "# Copyright 2021 Shoe Shop\n#\n" + textwrap.indent(header, "# ") + "import shoes", "/* " + textwrap.fill(gnu, 30) + " */ int shoes;",
              "Shoes are " + " ".join(header.split()), "\n".join(gnu.split()[:-2])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: (r.licence, r.notices) for r in licences.find_licences(docs, known).collect()}
    assert [out[i][0] for i in range(len(whole) + 2)] == [*whole, "Apache-2.0", "MPL-2.0"]
    assert [out[i] for i in range(len(whole) + 2, len(texts))] == [
        (None, ["notice-Apache-2.0-header"]), (None, ["notice-GPL-3.0-or-later"]), (None, []), (None, [])]


def test_texts_without_line_breaks(spark):
    known = licences.known_texts(spark)
    text = {r.licence: r.text for r in known.collect()}
    names = ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0"]
    owned = [text[n] for n in names]
    owned[0] = owned[0].replace("<year> <owner>", "2020 Shoe Shop")
    for i, terms in (1, "Permission to"), (2, "Redistribution and"), (3, "Redistribution and"):
        owned[i] = owned[i].replace(terms, f"Copyright (c) 2020, Shoe Shop. All rights reserved.\n{terms}", 1)
    texts = [" ".join(t.split()) for t in owned] + [textwrap.fill(t, 50) for t in owned]
    texts += ["© 2021 Shoe Shop, Ltd. " + texts[0][texts[0].index("Permission"):], texts[0] + " Not for shoes.", texts[0].replace("free of charge", "for a fee"),
              "Copyright 2020 " * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.licence for r in licences.find_licences(docs, known).collect()}
    assert [out[i] for i in range(len(texts))] == names + names + ["MIT-untitled", None, None, None]
