"""Mend values that feeds wrote in another format than the model reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobbler import model
from cobbler.functions.text import read_date_text, read_number_text

GROUPED = r"^ *[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)? *\z"  # 1,249.90
DECIMAL_COMMA = r"^ *[+-]?[0-9]*,[0-9]{2} *\z"  # 129,99
DAY_FIRST = r"^ *([0-9]{2})/([0-9]{2})/([0-9]{4}) *\z"
UNSEPARATED = r"^ *([0-9]{4})([0-9]{2})([0-9]{2}) *\z"


def _readable_money(c: Column) -> Column:
    value = read_number_text(c, model.MONEY)
    return F.coalesce(value.between(F.lit(model.MONEY_MIN).cast(model.MONEY), F.lit(model.MONEY_MAX).cast(model.MONEY)), F.lit(False))


def card_number(c: Column) -> Column:
    """A card number without the spaces and hyphens between its digits."""
    return F.regexp_replace(c, "[ -]", "")


def money(c: Column) -> Column:
    """An unreadable amount without its dollar sign and grouping commas and with a decimal point, if that makes it readable."""
    bare = F.regexp_replace(c, r"^ *\$", "")
    mended = F.when(bare.rlike(GROUPED), F.replace(bare, F.lit(","), F.lit(""))).when(
        bare.rlike(DECIMAL_COMMA), F.replace(bare, F.lit(","), F.lit("."))).otherwise(bare)
    return F.when(~_readable_money(c) & _readable_money(mended), mended).otherwise(c)


def birthdate(c: Column) -> Column:
    """An unreadable date written dd/mm/yyyy or yyyymmdd as yyyy-mm-dd, if it is a real one."""
    mended = F.when(c.rlike(DAY_FIRST), F.regexp_replace(c, DAY_FIRST, "$3-$2-$1")).when(
        c.rlike(UNSEPARATED), F.regexp_replace(c, UNSEPARATED, "$1-$2-$3"))
    return F.when(read_date_text(c).isNull() & read_date_text(mended).isNotNull(), mended).otherwise(c)


REPAIRS = {
    "credit_cards": {"card_number": card_number},
    "shop_orders": {"card_number": card_number, "total_price": money},
    "customers": {"birthdate": birthdate},
}


def repair_feeds(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All feeds with the repairs applied. Repairing repaired feeds changes nothing."""
    return {feed: rows.withColumns({c: fix(F.col(c)) for c, fix in REPAIRS.get(feed, {}).items()}) for feed, rows in raw.items()}


def repaired_rows(raw: dict[str, DataFrame]) -> dict[str, int]:
    """Per feed that has repairs: how many rows hold a value that they rewrite."""
    def rewritten(feed: str) -> Column:
        differs = [~fix(F.col(c)).eqNullSafe(F.col(c)) for c, fix in REPAIRS[feed].items()]
        return F.count_if(F.array_contains(F.array(*differs), True))

    return {feed: raw[feed].agg(rewritten(feed)).first()[0] for feed in REPAIRS}
