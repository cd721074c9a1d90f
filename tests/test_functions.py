"""Column expressions: key forms, byte widths and text readers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from cobbler.functions import byte_width, key_text, norm_key, read_date_text, read_number_text


def test_key_forms_and_widths(spark):
    df = spark.createDataFrame([("Ab C  ", Decimal("9.5"), 7, "éé ")], "s string, d decimal(10,2), i int, u string")
    r = df.select(norm_key(F.col("s"), "string").alias("k"), key_text(F.col("d"), "decimal(10,2)").alias("d"),
                  key_text(F.col("i"), "int").alias("i"), byte_width(F.col("u")).alias("w")).first()
    assert (r.k, r.d, r.i, r.w) == ("ab c", "9.50", "7", 4)


def test_text_readers(spark):
    texts = ["1e3", " 2.5 ", "-0.005", "1,5", "", "0x1", None, "12\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(read_number_text(F.col("t"), "decimal(10,2)").alias("v")).collect()]
    assert got == [Decimal("1000.00"), Decimal("2.50"), Decimal("-0.01"), None, None, None, None, None]
    dates = ["2024-02-29", "2023-02-29", " 2024-01-05 ", "2024-1-5", "2024", "0000-01-01", "2024-01-05T10:00", "2000-01-01\n"]
    dd = spark.createDataFrame([(t,) for t in dates], "t string")
    got = [r.v for r in dd.select(read_date_text(F.col("t")).alias("v")).collect()]
    assert [str(v) if v else None for v in got] == ["2024-02-29", None, "2024-01-05", None, None, None, None, None]
