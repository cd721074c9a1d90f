"""Texts that are a known licence or licence notice as a whole, found by canonical digests."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .keys import ROW_KEY, row_key

MOST_KNOWN = 10_000  # known texts, which are broadcast
OPENING = 4  # words by which notices of several lines are looked up
OWNER_WORDS = 40  # in a copyright statement that shares its line with the licence, at most
COPYRIGHT = r"(?:copyright\s*(?:\(c\)|©|:|by\b|\d{4}|[\[{<])|\(c\)\s*(?:copyright|\d{4})|©"
# A line that only names the owner or reserves rights, as each user of a licence fills it in.
COPYRIGHT_LINE = rf"(?m)^[^\p{{L}}\n(©]*{COPYRIGHT}|all rights reserved\W*$).*$"
# Spellings that licences use for the same word.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "non commercial": "noncommercial", "non infringement": "noninfringement", "merchantibility": "merchantability",
    "organisation": "organization", "authorised": "authorized", "acknowledgement": "acknowledgment", "favour": "favor",
    "whilst": "while", "copyright owner": "copyright holder", "copyright owners": "copyright holders", "per cent": "percent",
    "https": "http", "59 temple place suite 330 boston ma 02111 1307": "51 franklin street fifth floor boston ma 02110 1301",
}


def known_texts(spark) -> DataFrame:
    """The texts kept beside this module: ``licence`` and ``text``, one file per licence or notice."""
    files = sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
    return spark.createDataFrame([(f.stem, f.read_text(encoding="utf-8")) for f in files], "licence string, text string")


def plain_lines(text: Column) -> Column:
    """The lines of ``text`` without case, punctuation and copyright lines; nothing is kept of empty ones."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " "), r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(plain, "\n"), lambda x: F.trim(x)), lambda x: x != "")


def copyright_in_line(known: DataFrame) -> str | None:
    """A pattern for copyright statements in texts without line breaks.

    There a statement ends where the words begin that open a known text or follow its copyright lines.
    """
    marked = F.concat(F.lit("\u0001"), F.regexp_replace(F.lower("text"), COPYRIGHT_LINE, "\u0001"))
    after = F.regexp_extract_all(marked, F.lit(r"\x01\W*(\w+\W+\w+\W+\w+)"), F.lit(1))
    found = known.select(F.explode(after).alias("words")).select(F.regexp_replace("words", r"\W+", " ").alias("words")).distinct().collect()
    if not found:
        return None
    follows = "|".join(sorted(r.words.replace(" ", r"\W+") for r in found))
    return rf"(?i)(?<!\w){COPYRIGHT})\S*\s+(?:\S++\s++){{0,{OWNER_WORDS}}}?(?=\W*(?:{follows})\b)"


def without_statements(text: Column, statement: str) -> Column:
    """The plain words of ``text`` in a row, without what ``copyright_in_line`` matches."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, statement, " ")), r"[^\p{L}\p{N}]+", " "))


def usual_spelling(plain: Column) -> Column:
    """Plain words with each variant of ``SPELLINGS`` replaced by the usual form."""
    spelled = F.concat(F.lit(" "), plain, F.lit(" "))
    for variant, usual in sorted(SPELLINGS.items(), key=lambda x: -len(x[0])):
        spelled = F.replace(spelled, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return F.trim(spelled)


def long_notices(lines: Column, known: DataFrame) -> Column:
    """What stands in ``lines`` where a notice of several lines may start, cut to that notice's number of words.

    Wrapping does not matter, and other text may follow. These are the known texts named ``notice-``.
    """
    plain = known.where("licence like 'notice-%'").select(plain_lines(F.col("text")).alias("lines")).where("size(lines) > 1")
    words = F.split(usual_spelling(F.array_join("lines", " ")), " ")
    sizes = {r.opening: r.sizes for r in plain.select(_opening(F.col("lines"), F.lit(0)).alias("opening"), F.size(words).alias("size"))
             .groupBy("opening").agg(F.sort_array(F.collect_set("size")).alias("sizes")).collect()}
    if not sizes:
        return F.array().cast("array<string>")
    by_opening = F.create_map(*[F.lit(x) for opening, found in sizes.items() for x in (opening, found)])
    starts = F.filter(F.transform(lines, lambda _, i: F.struct(i.alias("at"), _opening(lines, i).alias("opening"))),
                      lambda x: x["opening"].isin(list(sizes)))

    def cut(start: Column) -> Column:
        # A spelling can make one word of two, and a line holds at least one.
        return F.transform(F.element_at(by_opening, start["opening"]), lambda n: F.call_function(
            "substring_index", usual_spelling(F.array_join(F.slice(lines, start["at"] + 1, 2 * n), " ")), F.lit(" "), n))

    return F.flatten(F.transform(starts, cut))


def _opening(lines: Column, at: Column) -> Column:
    return F.substring_index(F.array_join(F.slice(lines, at + 1, OPENING), " "), " ", OPENING)


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Which documents are a known licence as a whole, and which known notices stand on lines of their own.

    Notices of several lines, such as the headers of source files, are found wherever a line starts with them.

    ``docs`` needs ``doc_id`` and ``text``, other columns are ignored; ``known`` needs ``licence`` and ``text`` and has
    at most ``MOST_KNOWN`` rows. Returns per distinct pair of id and text ``doc_id``, ``n_rows`` (how often it
    occurs), ``licence`` (null if the text is not a known one; the first by name if several texts are
    canonically equal) and ``notices`` (sorted). Null and empty texts match nothing. Line breaks don't matter for
    whole texts: a copyright statement of up to ``OWNER_WORDS`` words may share its line with the licence.
    """
    if known.count() > MOST_KNOWN:
        raise ValueError(f"more than {MOST_KNOWN} known texts")
    statement = copyright_in_line(known)
    forms = [F.array_join(plain_lines(F.col("text")), " "), *([without_statements(F.col("text"), statement)] if statement else [])]
    digests = (known.select("licence", F.explode(F.array(*forms)).alias("part")).where("part != ''")
               .groupBy(_digest(F.col("part")).alias("digest")).agg(F.min("licence").alias("licence")))
    rows = docs.select("doc_id", *row_key(), "text")
    # Texts are made plain once; their lines serve both as parts of their own and, joined, as the whole.
    unwrapped = F.when(F.col("text").rlike(statement), without_statements(F.col("text"), statement)) if statement else F.lit(None).cast("string")
    plain = rows.where("text is not null").select(*ROW_KEY, plain_lines(F.col("text")).alias("lines"), unwrapped.alias("unwrapped"))
    whole = F.transform(F.array_compact(F.array(F.array_join("lines", " "), "unwrapped")),
                        lambda x: F.struct(F.lit(True).alias("whole"), x.alias("part")))
    lines = F.transform("lines", lambda x: F.struct(F.lit(False).alias("whole"), x.alias("part")))
    notices = F.transform(long_notices(F.col("lines"), known), lambda x: F.struct(F.lit(False).alias("whole"), x.alias("part")))
    parts = plain.select(*ROW_KEY, F.inline(F.concat(whole, lines, notices)))
    found = (parts.select(*ROW_KEY, "whole", _digest(F.col("part")).alias("digest")).join(F.broadcast(digests), "digest")
             .groupBy(*ROW_KEY).agg(F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
                                    F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices")))
    return (rows.groupBy(*ROW_KEY).agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("n_rows")).join(found, ROW_KEY, "left")
            .select("doc_id", "n_rows", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))


def _digest(plain: Column) -> Column:
    """Never null and used once, so that Spark doesn't repeat the work to test it."""
    return F.coalesce(F.sha2(usual_spelling(plain), 256), F.lit(""))
