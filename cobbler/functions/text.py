"""Reading raw values into model types and comparing keys.

Everything here is a plain ``Column`` expression, so it stays inside
whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, TimestampNTZType, TimestampType

# A number as text: optional spaces, sign, digits with an optional fraction
# (or a bare fraction), optional exponent, optional spaces.
NUMBER_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# A date as text: year-month-day with four, two and two digits, spaces around.
DATE_TEXT = r"^ *[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def norm_key(c: Column, type_: str) -> Column:
    """The form a key part is compared in: text without trailing spaces, lower-cased."""
    if type_ == "string":
        return F.lower(F.rtrim(c))
    return c


def byte_width(c: Column) -> Column:
    """UTF-8 byte length of a text value once trailing spaces are cut."""
    return F.octet_length(F.rtrim(c))


def read_number_text(c: Column, type_: str) -> Column:
    """Text to a number type; NULL unless the whole text is a plain number.

    Spark's cast rounds half up to the target scale and yields NULL when the
    rounded value does not fit, which is the model's rule.
    """
    return F.when(c.rlike(NUMBER_TEXT), F.trim(c).try_cast(type_))


def read_date_text(c: Column) -> Column:
    """Text to a date; NULL unless it is a real calendar date written yyyy-mm-dd."""
    t = F.trim(c)
    return F.when(c.rlike(DATE_TEXT) & (F.substring(t, 1, 4) != "0000"), t.try_cast("date"))


def to_model_type(c: Column, source: DataType, target: str) -> Column:
    """Convert a raw column of type ``source`` to the model type ``target``.

    Unreadable values (ints beyond 32 bits, text that is no number or no date)
    become NULL instead of failing the job.
    """
    if isinstance(source, StringType):
        if target == "string":
            return c
        if target == "date":
            return read_date_text(c)
        return read_number_text(c, target)
    if target == "string":
        return c.cast("string")
    if target == "date":
        if isinstance(source, (DateType, TimestampType, TimestampNTZType)):
            return c.cast("date")
        return F.lit(None).cast("date")
    if target == "int" and isinstance(source, DecimalType) and source.scale > 0:
        return F.round(c, 0).try_cast("int")
    return c.try_cast(target)


def as_of_literal(as_of: str | dt.datetime | None) -> Column:
    """The frozen clock of a run as a timestamp without time zone."""
    from cobbler.model import DEFAULT_AS_OF

    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def key_text(c: Column, type_: str) -> Column:
    """A key part printed for reports: ints in plain digits, decimals with two places."""
    if type_ == "string":
        return F.lower(F.rtrim(c))
    if type_.startswith("decimal"):
        return c.cast("decimal(38,2)").cast("string")
    return c.cast("string")
