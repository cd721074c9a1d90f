"""Forecast how much of each product will be ordered in a month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTHS = 12  # how far back a forecast looks
TRIALS = 3  # months before the target on which the decay is chosen
DECAYS = (0.0, 0.3, 0.5, 0.65, 0.8, 0.9, 1.0)  # weight of a month relative to the one after it; 0 repeats the last month


def monthly_demand(tables: dict[str, DataFrame]) -> DataFrame:
    """Per product and order month, the pairs ordered on standard and custom lines; quantities below 1 are ignored."""
    lines = tables["order_lines"].select("order_id", "product_id", "quantity").unionByName(
        tables["custom_order_lines"].select("order_id", "product_id", "quantity")).where("quantity > 0")
    months = tables["orders"].select("order_id", F.trunc("order_date", "month").alias("month"))
    return lines.join(months, "order_id").groupBy("product_id", "month").agg(F.sum("quantity").alias("units"))


def _level(decay: float, back: int, value) -> Column:
    """Weighted mean of the months before the one that lies ``back`` months before the target."""
    weights = [decay ** i for i in range(MONTHS)]
    return sum((value(back + 1 + i) * (w / sum(weights)) for i, w in enumerate(weights) if w), F.lit(0.0))


def forecast(demand: DataFrame, month: str) -> DataFrame:
    """Expected ``units`` of each product in ``month``, learned from earlier months of ``demand`` only.

    A product's forecast is the decaying mean of its last months, scaled so that all products together sell as much as
    in the last one. The decay is the one that would have missed least in the months just before. ``demand`` is read
    three times and should be a stored table. Products that sold nothing in the months looked at are absent.
    """
    lag = F.months_between(F.lit(month).cast("date"), "month").cast("int")
    past = demand.withColumn("lag", lag).where(F.col("lag").between(1, MONTHS + TRIALS))
    lags = range(1, MONTHS + TRIALS + 1)
    series = past.groupBy("product_id").agg(*[F.coalesce(F.sum(F.when(F.col("lag") == i, F.col("units"))), F.lit(0)).alias(f"m{i}") for i in lags])
    sums = {r["lag"]: float(r["units"]) for r in past.groupBy("lag").agg(F.sum("units").alias("units")).collect()}  # one row per month

    def expected(decay: float, back: int) -> Column:
        weights = [decay ** i for i in range(MONTHS)]
        mean = sum(w * sums.get(back + 1 + i, 0.0) for i, w in enumerate(weights)) / sum(weights)
        return _level(decay, back, lambda i: F.col(f"m{i}")) * (sums.get(back + 1, 0.0) / mean if mean else 0.0)

    missed = series.agg(*[sum((F.sum(F.abs(F.col(f"m{back}") - expected(d, back))) for back in range(1, TRIALS + 1)), F.lit(0.0)).alias(str(i))
                          for i, d in enumerate(DECAYS)]).first()
    best = min(range(len(DECAYS)), key=lambda i: missed[i] or 0.0)
    return series.select("product_id", expected(DECAYS[best], 0).alias("units"))


def restocking(products: DataFrame, demand: DataFrame, last_month: str, next_month: str) -> DataFrame:
    """Per product: pairs ``sold`` in ``last_month``, what had been the ``forecast`` for it, and that for ``next_month``."""
    sold = demand.where(F.col("month") == F.lit(last_month).cast("date")).select("product_id", F.col("units").alias("sold"))
    before = forecast(demand, last_month).withColumnRenamed("units", "forecast")
    after = forecast(demand, next_month).withColumnRenamed("units", "next_month")
    rows = products.select("product_id")
    for part in (sold, before, after):
        rows = rows.join(part, "product_id", "left")
    return rows.na.fill(0)
