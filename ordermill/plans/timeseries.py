"""Daily series of gross units: calendar filling, trailing windows, changes,
anomalies and a short-horizon forecast.

Daily totals are aggregated first (map-side combined), so every window below
runs over one row per category and calendar day, a size set by the date span
and the number of categories, not by the number of order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import order_day, units
from .layers import silver_rows


def daily_units(silver: DataFrame, by=("category",)) -> DataFrame:
    """Gross units per key and order day, over rows with a date and non-null keys."""
    s = silver.withColumn("order_day", order_day())
    cond = F.col("order_day").isNotNull()
    for k in by:
        cond = cond & F.col(k).isNotNull()
    return s.where(cond).groupBy(*by, "order_day").agg(units().alias("units"))


def fill_calendar(daily: DataFrame, by=("category",)) -> DataFrame:
    """Every calendar day from each key's first to last day; missing days get 0 units.

    The daily totals (one row per key and day) are stored once, since both the
    spans and the join read them."""
    daily = daily.checkpoint()
    spans = daily.groupBy(*by).agg(F.min("order_day").alias("_first"), F.max("order_day").alias("_last"))
    days = spans.select(*by, "_first", F.explode(F.sequence("_first", "_last")).alias("order_day"))
    return (days.join(daily, [*by, "order_day"], "left")
            .select(*by, "order_day", "_first", F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))


def category_moving_average(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean of daily units per category over calendar days."""
    filled = fill_calendar(daily_units(silver_rows(spark, tables_dir)))
    w = Window.partitionBy("category").orderBy("order_day").rowsBetween(-(days - 1), 0)
    return filled.select("category", "order_day", "units", F.avg("units").over(w).alias("avg_7d"))


def category_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date gross units per category through each sales day."""
    daily = daily_units(silver_rows(spark, tables_dir))
    w = (Window.partitionBy("category", F.year("order_day")).orderBy("order_day")
         .rowsBetween(Window.unboundedPreceding, 0))
    return daily.select("category", "order_day", "units", F.sum("units").over(w).alias("ytd_units"))


def day_over_day_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units with the change from the day before and from a week before.

    The shifts are equi-joins on the day, so no window runs over the whole series.
    """
    daily = daily_units(silver_rows(spark, tables_dir), by=()).checkpoint()
    bounds = daily.agg(F.min("order_day").alias("_first"), F.max("order_day").alias("_last"))
    cal = bounds.select(F.explode(F.sequence("_first", "_last")).alias("order_day"))
    filled = cal.join(daily, "order_day", "left").select("order_day", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))
    prev = filled.select(F.date_add("order_day", 1).alias("order_day"), F.col("units").alias("prev_day_units"))
    week = filled.select(F.date_add("order_day", 7).alias("order_day"), F.col("units").alias("_week_units"))
    out = filled.join(prev, "order_day", "left").join(week, "order_day", "left")
    return out.select("order_day", "units", "prev_day_units",
                      (F.col("units") - F.col("prev_day_units")).alias("dod_change"),
                      (F.col("units") - F.col("_week_units")).alias("wow_change"))


def category_anomaly_days(spark: SparkSession, tables_dir: str, baseline_days: int = 28,
                          threshold: float = 3.0) -> DataFrame:
    """Days whose units depart from the category's trailing baseline by |z| >= threshold."""
    filled = fill_calendar(daily_units(silver_rows(spark, tables_dir)))
    w = Window.partitionBy("category").orderBy("order_day").rowsBetween(-baseline_days, -1)
    b = filled.select("category", "order_day", "units",
                      F.count(F.lit(1)).over(w).alias("_n"),
                      F.avg("units").over(w).alias("baseline_mean"),
                      F.stddev_pop("units").over(w).alias("baseline_sd"))
    b = b.where(F.col("_n") == baseline_days)
    z = F.when(F.col("baseline_sd") > 0, (F.col("units") - F.col("baseline_mean")) / F.col("baseline_sd"))
    b = b.withColumn("z", z)
    flagged = (((F.col("baseline_sd") > 0) & (F.abs(F.col("z")) >= threshold))
               | ((F.col("baseline_sd") == 0) & (F.col("units") != F.col("baseline_mean"))))
    return b.where(flagged).select("category", "order_day", "units", "baseline_mean", "baseline_sd", "z")


def level_forecast(filled: DataFrame, end, horizon: int = 28, halflife_days: float = 28.0) -> DataFrame:
    """Per category, the next ``horizon`` days after ``end`` at the category's
    exponentially weighted mean of daily units up to ``end`` (weights halve every
    ``halflife_days``). On held-out weeks of the order exports this beat both the
    plain historical mean and weekday profiles, whose extra terms only added noise."""
    end = F.lit(end).cast("date")
    hist = filled.where(F.col("order_day") <= end)
    w = F.pow(F.lit(0.5), F.datediff(end, F.col("order_day")) / F.lit(float(halflife_days)))
    level = hist.groupBy("category").agg((F.sum(w * F.col("units")) / F.sum(w)).alias("_level"))
    return level.select("category", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon))).alias("forecast_day"),
                        "_level").select(
        "category", "forecast_day", F.datediff("forecast_day", end).alias("horizon_days"),
        F.col("_level").alias("forecast_units"))


def _history(spark: SparkSession, tables_dir: str):
    """Filled daily units per category up to the last export day, and that day.

    Lines dated after the newest export are future-dated errors, so the history
    ends at the last export day (or the last sales day, if earlier)."""
    silver = silver_rows(spark, tables_dir)
    daily = daily_units(silver).checkpoint()
    bounds = silver.agg(F.max(F.to_date("exported_at")).alias("e")).first().e
    last_sale = daily.agg(F.max("order_day")).first()[0]
    end = min(d for d in (bounds, last_sale) if d is not None)
    daily = daily.where(F.col("order_day") <= F.lit(end))
    spans = daily.groupBy("category").agg(F.min("order_day").alias("_first"))
    cal = spans.select("category", F.explode(F.sequence("_first", F.lit(end))).alias("order_day"))
    filled = (cal.join(daily, ["category", "order_day"], "left")
              .select("category", "order_day", F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))
    return filled, end


def demand_forecast_category(spark: SparkSession, tables_dir: str, horizon: int = 28) -> DataFrame:
    """Forecast daily gross units per category for the ``horizon`` days after the
    data ends (the last export day), from an exponentially weighted level."""
    filled, end = _history(spark, tables_dir)
    return level_forecast(filled, end, horizon)


def forecast_backtest(spark: SparkSession, tables_dir: str, horizon: int = 28) -> dict:
    """Hold out the last ``horizon`` days, forecast them from the days before, and
    return the mean absolute error per category-day of the forecast and of a flat
    baseline (each category's mean daily units over its history)."""
    import datetime as _dt
    filled, end = _history(spark, tables_dir)
    cut = end - _dt.timedelta(days=horizon)
    history = filled.where(F.col("order_day") <= F.lit(cut))
    actual = filled.where(F.col("order_day") > F.lit(cut)).withColumnRenamed("order_day", "forecast_day")
    fc = level_forecast(history, cut, horizon)
    flat = history.groupBy("category").agg(F.avg("units").alias("_flat"))
    j = actual.join(fc, ["category", "forecast_day"], "left").join(flat, "category", "left")
    row = j.agg(F.avg(F.abs(F.col("units") - F.coalesce("forecast_units", F.lit(0.0)))).alias("m"),
                F.avg(F.abs(F.col("units") - F.coalesce("_flat", F.lit(0.0)))).alias("b")).first()
    return {"model_mae": row.m, "baseline_mae": row.b}
