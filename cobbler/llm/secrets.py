"""Secrets in texts: single patterns, and weaker parts that only count when they occur together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .keys import ROW_KEY, row_key
from .storage import stored

# kind: (pattern, group whose length counts, least length of that group)
CERTAIN = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# Parts of a credential that are too common to report alone: a client or user name, a random-looking
# string of mixed case with digits, and an address to log in at.
WEAK = {
    "identifier": (r"""(?i)\b(client_?id|access_?key_?id|account|user(?:name)?|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 2, 4),
    "random": (r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}", 0, 32),
    "endpoint": (r"""(?i)\b(?:https?|ftp|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", 0, 10),
}
KINDS = [*CERTAIN, *WEAK]
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "identifier": "identifier", "random": "secret", "endpoint": "endpoint"}
NEEDS = {"identifier": ["secret"], "random": ["identifier"], "endpoint": ["identifier", "secret"]}
SPANS = "array<struct<start:int,kind:int,end:int>>"
AT_ONCE = 200  # matches handled before their results are set aside, so that work grows with their number, not its square


def find_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """Find the secrets in every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns per distinct pair of id and
    text ``doc_id``, ``id_key`` and ``text_key`` (the row's key), ``n_rows`` (how often the pair occurs),
    and ``certain`` and ``linked``: spans of ``start``, ``kind`` (its place in ``KINDS``) and ``end`` in
    code points, sorted, the end exclusive. A null text has no spans.

    ``certain`` holds matches that are secrets by themselves. ``linked`` holds weak candidates, which are
    reported only if the parts that complete a credential start within ``scope`` code points: a secret
    for an identifier, an identifier for a random string, and both for an endpoint.
    """
    text = F.coalesce("text", F.lit(""))
    spans = [F.sort_array(F.concat(*[_spans(text, k, *p) for k, p in patterns.items()])).alias(name)
             for name, patterns in (("certain", CERTAIN), ("weak", WEAK))]
    found = stored(docs.select("doc_id", *row_key(), *spans), "secrets")
    linked = _linked(found, scope).groupBy(*ROW_KEY).agg(F.sort_array(F.collect_set("span")).alias("linked"))
    rows = found.groupBy(*ROW_KEY).agg(F.first("doc_id").alias("doc_id"), F.first("certain").alias("certain"),
                                       F.count("*").alias("n_rows"))
    return rows.join(linked, ROW_KEY, "left").withColumn("linked", F.coalesce("linked", F.array().cast(SPANS)))


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Where ``pattern`` matches: the texts between matches tell how far each one is from the last."""
    regex = F.lit(pattern)
    matches = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
                           F.regexp_extract_all(text, regex, F.lit(group)).alias("part"))
    kind_at = F.lit(KINDS.index(kind))

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["before"])
        end = start + F.coalesce(F.length(m["match"]), F.lit(0))
        span = F.struct(start.alias("start"), kind_at.alias("kind"), end.alias("end"))
        longer = F.coalesce(F.length(m["part"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(longer, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    empty = F.array().cast(SPANS)

    def some(state: Column, found: Column) -> Column:
        done = F.aggregate(found, F.struct(state["at"].alias("at"), empty.alias("spans")), step)
        return F.struct(done["at"].alias("at"), F.array_append(state["parts"], done["spans"]).alias("parts"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("parts"))
    return F.when(text.rlike(pattern), F.aggregate(_groups(matches), first, some, lambda s: F.flatten(s["parts"]))).otherwise(empty)


def _groups(values: Column) -> Column:
    """An array cut into arrays of ``AT_ONCE`` values."""
    cut = lambda v: F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / AT_ONCE).cast("int")),
                                lambda i: F.slice(v, i * AT_ONCE + 1, AT_ONCE))
    return F.flatten(F.transform(F.array(values), cut))  # names the values, so that they are computed once


def _linked(found: DataFrame, scope: int) -> DataFrame:
    """The weak spans whose complementary parts start within ``scope``.

    An interval join by cells of ``scope`` code points: what may complete a part lies in its own or a
    neighbouring cell, of which the first and the last start of each role say all that is needed. So
    neither a long text nor a cell full of candidates makes pairs.
    """
    role = F.element_at(F.array(*[F.lit(ROLES[k]) for k in KINDS]), F.col("span.kind") + 1)
    parts = (found.where("size(weak) > 0").select(*ROW_KEY, F.explode(F.concat("certain", "weak")).alias("span"))
             .withColumn("cell", F.expr(f"span.start div {scope}")).withColumn("role", role))
    present = parts.groupBy(*ROW_KEY, "cell", "role").agg(F.min("span.start").alias("first"), F.max("span.start").alias("last"))
    needs = F.element_at(F.array(*[F.array(*[F.lit(r) for r in NEEDS.get(k, [])]).cast("array<string>") for k in KINDS]),
                         F.col("span.kind") + 1)
    weak = parts.where(F.col("span.kind") >= len(CERTAIN)).select(*ROW_KEY, "span", needs.alias("needs"), F.col("cell").alias("own"))
    reached = weak.select("*", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("side")).withColumn("cell", F.col("own") + F.col("side"))
    near = (F.array_contains("needs", F.col("role")) & F.when(F.col("side") < 0, F.col("last") >= F.col("span.start") - scope)
            .when(F.col("side") > 0, F.col("first") <= F.col("span.start") + scope).otherwise(True))
    return (reached.join(present, [*ROW_KEY, "cell"]).where(near).groupBy(*ROW_KEY, "span", "needs")
            .agg(F.count_distinct("role").alias("met")).where(F.col("met") == F.size("needs")).select(*ROW_KEY, "span"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])))


def redact_secrets(docs: DataFrame, scope: int = 300, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark`` and set ``n_chars``, if present, to the new length.

    All rows and columns stay; texts without a secret are unchanged. Overlapping spans get one mark.
    """
    found = find_secrets(docs, scope).select(*ROW_KEY, F.sort_array(F.concat("certain", "linked")).alias("spans")).where("size(spans) > 0")
    rows = docs.select(F.struct("*").alias("doc"), *row_key()).join(found, ROW_KEY, "left")
    text = F.col("doc.text")

    def some(state: Column, spans: Column) -> Column:
        """Clean the piece of text from the last span handled to the end of these."""
        start = state["at"]
        end = F.greatest(start, F.array_max(F.transform(spans, lambda s: s["end"])))
        piece = F.substring(text, start + 1, end - start)

        def step(done: Column, span: Column, piece: Column) -> Column:
            before = F.substring(piece, done["at"] - start + 1, span["start"] - done["at"])
            return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                            F.when(span["start"] >= done["at"], F.concat(done["out"], before, F.lit(mark))).otherwise(done["out"]).alias("out"))

        clean = F.transform(F.array(piece), lambda p: F.aggregate(
            spans, F.struct(start.alias("at"), F.lit("").alias("out")), lambda done, span: step(done, span, p), lambda done: done["out"]))
        return F.struct(end.alias("at"), F.concat(state["parts"], clean).alias("parts"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    clean = F.aggregate(_groups(F.col("spans")), first, some, rest)
    changed = F.col("doc").withField("text", F.when(F.col("spans").isNull(), text).otherwise(clean))
    if "n_chars" in docs.columns:
        length = F.length(clean).cast(docs.schema["n_chars"].dataType)
        changed = changed.withField("n_chars", F.when(F.col("spans").isNull(), F.col("doc.n_chars")).otherwise(length))
    return rows.select(changed.alias("doc")).select("doc.*")
