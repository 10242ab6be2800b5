"""The status history of every order, as periods, and what it shows about backlogs.

Stored under one root are the events that matter (``changes``, a folder per delivery, only
ever added to) and the periods they give (``periods``). Both are partitioned by a hash of the
order id, so a merge reads and rewrites only the buckets of the orders it brings news of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import micros_since_epoch
from ..session import cut_lineage, scratch_folder
from ..sources.tables import TableStore, read_input
from .common import title_case
from .statuses import valid_events

CHANGES, PERIODS = "status_changes", "status_periods"
PERIOD_COLUMNS = ("orderid", "status", "valid_from", "valid_to", "is_current", "update_id")
BUCKETS = 64
DAY_MICROS = 86_400_000_000


def status_changes(events: DataFrame) -> DataFrame:
    """What counts of valid events: per order and time the status of the event with the greatest update_id.

    Changes of several deliveries can be united and reduced again, in any order and however often.
    """
    return last_changes(valid_events(events).withColumn("status", title_case(F.col("status"))))


def last_changes(changes: DataFrame) -> DataFrame:
    return (changes.groupBy("orderid", "changed_at").agg(F.max(F.struct("update_id", "status")).alias("last"))
            .select("orderid", "changed_at", "last.update_id", "last.status"))


def status_periods(changes: DataFrame) -> DataFrame:
    """Periods of equal status: orderid, status, valid_from, valid_to (null for the current one), is_current,
    and the update_id that began the period."""
    order = Window.partitionBy("orderid").orderBy("changed_at")
    begins = changes.withColumn("_before", F.lag("status").over(order)).where(F.col("_before").isNull() | (F.col("_before") != F.col("status")))
    return (begins.withColumn("valid_to", F.lead("changed_at").over(order))
            .select("orderid", "status", F.col("changed_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"), "update_id"))


def merge_history(store: TableStore, events: DataFrame, delivery: str, buckets: int = BUCKETS) -> None:
    """Merge a delivery of status events into the history kept in ``store``.

    A late event splits, joins or shifts closed periods as if it had come in time. Merging a
    delivery again replaces its own changes, so a merge that failed is simply run again.
    """
    bucket = F.pmod(F.xxhash64("orderid"), F.lit(buckets)).cast("int")
    new = cut_lineage(status_changes(events).withColumn("bucket", bucket).withColumn("delivery", F.lit(delivery)))
    # At most one number per bucket.
    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    if not touched:
        return
    store.replace_partitions(new.repartition("bucket"), CHANGES, ["delivery", "bucket"])
    changes = last_changes(store.read(CHANGES).where(F.col("bucket").isin(touched)))
    store.replace_partitions(status_periods(changes).withColumn("bucket", bucket).repartition("bucket"), PERIODS, ["bucket"])


def order_status_history(spark: SparkSession, tables_dir: str, store_root: str | None = None, delivery: str = "all") -> DataFrame:
    """Periods of every order's statuses, after merging all status events into the history under ``store_root``."""
    store = TableStore(spark, store_root or scratch_folder(spark, "status_history"))
    events = read_input(spark, tables_dir, "status_updates")
    merge_history(store, events, delivery)
    return stored_periods(store)


def stored_periods(store: TableStore) -> DataFrame:
    if not store.exists(PERIODS):
        return store.spark.createDataFrame([], "orderid string, status string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
                                               "is_current boolean, update_id bigint")
    return store.read(PERIODS).select(*PERIOD_COLUMNS)


def standing_orders(periods: DataFrame) -> DataFrame:
    """Per day and status, how many orders stood in it at the midnight that ends the day, and for how many days on average.

    A period counts from the day it begins on to the day before it ends on. It adds one order, and its
    start time, on the first of these days and takes both away after the last, so there is no row
    per order and day; running sums per status give every day's count and mean age. Days run from the
    first day on which a period begins to the last one, with or without events.
    """
    day = lambda c: F.to_date(c)
    start = micros_since_epoch("valid_from").cast("decimal(38,0)")
    lasting = periods.where(F.col("valid_to").isNull() | (day("valid_to") > day("valid_from")))
    steps = lasting.select("status", start.alias("start"), F.inline(F.array(
        F.struct(day("valid_from").alias("day"), F.lit(1).alias("sign")), F.struct(day("valid_to").alias("day"), F.lit(-1).alias("sign")))))
    daily = cut_lineage(steps.where("day IS NOT NULL").groupBy("status", "day").agg(
        F.sum("sign").alias("change"), F.sum(F.col("start") * F.col("sign")).cast("decimal(38,0)").alias("starts")))
    last = periods.agg(F.max(day("valid_from"))).first()[0]
    # One row per status and calendar day.
    days = daily.groupBy("status").agg(F.min("day").alias("first")).select(
        "status", F.explode(F.sequence("first", F.lit(last).cast("date"))).alias("day"))
    so_far = Window.partitionBy("status").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.join(daily, ["status", "day"], "left").select(
        "day", "status", F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("orders"), F.sum("starts").over(so_far).alias("starts"))
    midnight = (F.unix_date("day") + 1).cast("decimal(12,0)") * F.lit(DAY_MICROS).cast("decimal(12,0)")
    age = (F.col("orders").cast("decimal(14,0)") * midnight - F.col("starts")).cast("double")
    return totals.where("orders > 0").select("day", "status", "orders", (age / F.col("orders") / DAY_MICROS).alias("mean_age_days"))


def order_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders standing in each status at the end of every day, and their mean time in it."""
    changes = status_changes(read_input(spark, tables_dir, "status_updates"))
    return standing_orders(cut_lineage(status_periods(changes)))
