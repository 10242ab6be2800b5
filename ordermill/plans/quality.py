"""Data-quality reports over the raw and cleaned order rows and the product catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ..functions.dates import parse_timestamp
from ..functions.numbers import parse_amount, ratio
from ..functions.text import MISSING_TOKENS, is_missing_token, null_tokens, strip
from ..operators.cleaning import coerce_dates as parse_date_columns
from ..operators.columns import names_of_type, quote, select_by_name as pick_by_name
from ..operators.joins import broadcast_if_small
from ..operators.metrics import table_shape as shape_of
from ..operators.typing import type_report
from ..session import scratch_folder
from ..sources.tables import ORDER_TABLES, TableStore, read_input
from .common import is_nonempty, order_day
from .layers import bronze_rows, silver_rows

# Date formats tried in order when order dates arrive in more than one layout.
ORDER_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "M/d/yyyy")


def infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type the bronze layer gives each text column of order_rows."""
    return type_report(read_input(spark, tables_dir, "order_rows"))


def coerce_dates(spark: SparkSession, tables_dir: str, formats=ORDER_DATE_FORMATS) -> DataFrame:
    """Order date text parsed with an ordered list of formats; anything else null."""
    rows = read_input(spark, tables_dir, "order_rows")
    return rows.select("export_id", F.col("orderdate").alias("orderdate_text"),
                       parse_timestamp(null_tokens("orderdate"), formats).alias("orderdate"))


def select_by_name(spark: SparkSession, tables_dir: str, contains: str = "date") -> DataFrame:
    """order_rows projected to the columns whose name holds ``contains``."""
    return pick_by_name(read_input(spark, tables_dir, "order_rows"), contains)


def table_shape(spark: SparkSession, tables_dir: str, tables=ORDER_TABLES) -> DataFrame:
    """Row count, column count and column names of each input table."""
    parts = [shape_of(read_input(spark, tables_dir, t), t) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _long_text(df: DataFrame, columns) -> DataFrame:
    """(column_name, value) pairs of the given text columns."""
    return df.unpivot([], [quote(c) for c in columns], "column_name", "value")


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text column of order_rows: nulls, missing tokens, blanks, padded values
    and distinct values. Values are counted per distinct value first, so the
    classification runs once per value, not once per line."""
    rows = read_input(spark, tables_dir, "order_rows")
    cols = names_of_type(rows, T.StringType)
    per_value = _long_text(rows.select(*cols), cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    tokens = [t for t in MISSING_TOKENS if t != ""]
    is_null = v.isNull()
    is_token = ~is_null & v.isin(*tokens)
    is_blank = ~is_null & ~is_token & (strip(v) == "")
    is_padded = ~is_null & ~is_token & ~is_blank & (strip(v) != v)
    n = F.col("n")
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(is_null, n)), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(is_token, n)), F.lit(0)).alias("tokens"),
        F.coalesce(F.sum(F.when(is_blank, n)), F.lit(0)).alias("blanks"),
        F.coalesce(F.sum(F.when(is_padded, n)), F.lit(0)).alias("padded"),
        F.count(v).alias("distinct_values"))


def strip_strings(spark: SparkSession, tables_dir: str, columns=("orderstatus", "category", "ship_city")) -> DataFrame:
    """Each distinct raw value of the key text columns beside its stripped form."""
    rows = read_input(spark, tables_dir, "order_rows")
    per_value = (_long_text(rows.select(*columns), columns).where(F.col("value").isNotNull())
                 .groupBy("column_name", F.col("value").alias("raw_value")).agg(F.count(F.lit(1)).alias("lines")))
    return per_value.select("column_name", "raw_value", strip("raw_value").alias("stripped_value"),
                            (strip("raw_value") != F.col("raw_value")).alias("changed"), "lines")


@pandas_udf(T.StringType())
def _city_key_udf(values):
    import unicodedata
    from ..functions.text import WHITESPACE
    return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip(WHITESPACE)).casefold())


# Marked nondeterministic only so the optimizer evaluates it once per spelling
# instead of copying it into the filter that follows.
_city_key = _city_key_udf.asNondeterministic()


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ship city spellings grouped by a key that ignores case, outer whitespace and
    Unicode composition, with the most used spelling as display name.

    Lines are counted per distinct spelling before the key is computed, so the
    Python helper runs once per spelling, not once per line.
    """
    rows = read_input(spark, tables_dir, "order_rows").where(F.col("ship_city").isNotNull())
    spellings = rows.groupBy("ship_city").agg(F.count(F.lit(1)).alias("lines"))
    keyed = spellings.withColumn("city_key", _city_key("ship_city")).where(F.col("city_key") != "")
    return keyed.groupBy("city_key").agg(
        F.min_by("ship_city", F.struct((-F.col("lines")).alias("l"), F.col("ship_city").alias("v"))).alias("display_name"),
        F.count(F.lit(1)).alias("variants"), F.sum("lines").alias("lines"))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "sku_catalog")


def category_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw category spellings mapped to the catalog's canonical categories."""
    rows = read_input(spark, tables_dir, "order_rows")
    raw = rows.groupBy(F.col("category").alias("raw_category")).agg(F.count(F.lit(1)).alias("lines"))
    canon = (_catalog(spark, tables_dir).groupBy(F.lower("category").alias("_k"))
             .agg(F.min("category").alias("canonical")))
    raw = raw.withColumn("stripped", strip("raw_category"))
    out = raw.join(broadcast_if_small(canon), F.lower(raw["stripped"]) == canon["_k"], "left")
    kind = (F.when(F.col("raw_category").isNull() | is_missing_token("raw_category"), "null")
            .when(F.col("stripped") == "", "blank")
            .when(F.col("raw_category") == F.col("canonical"), "exact")
            .when(F.col("canonical").isNotNull(), "fixable").otherwise("unknown"))
    return out.select("raw_category", "stripped", "canonical", kind.alias("kind"), "lines")


def postal_code_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal codes restored as text: '.0' suffix removed, leading zeros padded back."""
    rows = read_input(spark, tables_dir, "order_rows")
    raw = (rows.where(null_tokens("ship_postal_code").isNotNull())
           .groupBy(F.col("ship_postal_code").alias("raw_code")).agg(F.count(F.lit(1)).alias("lines")))
    s = F.regexp_replace(strip("raw_code"), r"\.0$", "")
    repaired = F.when(s.rlike(r"^[0-9]+$") & (F.length(s) < 5), F.lpad(s, 5, "0")).otherwise(s)
    return raw.select("raw_code", repaired.alias("repaired"), repaired.rlike(r"^[0-9]{5}$").alias("valid"), "lines")


def sku_catalog_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(sku, category) pairs whose product code is unknown to the catalog, matches
    it only ignoring case, or whose category disagrees with the catalog's."""
    s = silver_rows(spark, tables_dir).where(F.col("sku").isNotNull())
    pairs = s.groupBy("sku", "category").agg(F.count(F.lit(1)).alias("lines"))
    cat = _catalog(spark, tables_dir)
    exact = broadcast_if_small(cat.select(F.col("sku").alias("_sku"), F.col("category").alias("_exact_cat")))
    folded = broadcast_if_small(cat.groupBy(F.upper("sku").alias("_usku")).agg(F.min("category").alias("_case_cat")))
    j = (pairs.join(exact, pairs["sku"] == exact["_sku"], "left")
         .join(folded, F.upper(pairs["sku"]) == folded["_usku"], "left"))
    issue = (F.when(F.col("_sku").isNull() & F.col("_usku").isNotNull(), "case_only")
             .when(F.col("_sku").isNull(), "unknown_sku")
             .when(~is_nonempty("category") | (F.lower("category") != F.lower("_exact_cat")), "category_mismatch"))
    catalog_category = F.when(F.col("_sku").isNotNull(), F.col("_exact_cat")).otherwise(F.col("_case_cat"))
    return (j.select("sku", "category", issue.alias("issue"), catalog_category.alias("catalog_category"), "lines")
            .where(F.col("issue").isNotNull()))


def category_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line categories filled from the catalog by product code, else kept from the line."""
    s = silver_rows(spark, tables_dir)
    cat = broadcast_if_small(_catalog(spark, tables_dir).groupBy(F.upper("sku").alias("_usku"))
                             .agg(F.min("category").alias("_cat")))
    j = s.join(cat, F.upper(s["sku"]) == cat["_usku"], "left")
    fixed = F.when(F.col("_cat").isNotNull(), F.col("_cat")).when(is_nonempty("category"), F.col("category"))
    source = F.when(F.col("_cat").isNotNull(), "catalog").when(is_nonempty("category"), "line").otherwise("none")
    return j.select("export_id", "orderid", "sku", "category", fixed.alias("fixed_category"),
                    source.alias("source"), "quantity")


def price_outliers(spark: SparkSession, tables_dir: str, low: float = 0.5, high: float = 1.5) -> DataFrame:
    """Lines whose unit amount is below ``low`` or above ``high`` times the list price."""
    s = silver_rows(spark, tables_dir).withColumn("_amount", parse_amount("amount"))
    s = s.where((F.col("quantity") > 0) & F.col("_amount").isNotNull())
    cat = broadcast_if_small(_catalog(spark, tables_dir).where(F.col("list_price").isNotNull())
                             .select(F.col("sku").alias("_sku"), F.col("currency").alias("_cur"), "list_price"))
    j = s.join(cat, (s["sku"] == cat["_sku"]) & (s["currency"] == cat["_cur"]))
    unit = (F.col("_amount").cast("double") / F.col("quantity")).alias("unit_amount")
    out = j.select("export_id", "orderid", "sku", "quantity", unit, "list_price")
    out = out.withColumn("ratio", ratio("unit_amount", "list_price"))
    return out.where((F.col("ratio") < low) | (F.col("ratio") > high))


def discontinued_sku_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines sold before a product's launch or after its discontinuation, per product."""
    s = silver_rows(spark, tables_dir).withColumn("_day", order_day()).where(F.col("_day").isNotNull())
    cat = broadcast_if_small(_catalog(spark, tables_dir).select(
        F.col("sku").alias("_sku"), "launched_on", "discontinued_on"))
    j = s.join(cat, s["sku"] == cat["_sku"])
    before = F.col("_day") < F.col("launched_on")
    after = F.col("discontinued_on").isNotNull() & (F.col("_day") > F.col("discontinued_on"))
    j = j.where(before | after)
    return j.groupBy("sku").agg(F.count_if(before).alias("before_launch"), F.count_if(after).alias("after_discontinued"),
                                F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


QUARANTINE_REASONS = ("bad_date", "no_category", "no_quantity", "negative_quantity", "no_orderid")


def line_reasons(orderdate: Column | None = None) -> Column:
    """The basic rules that a typed order line fails; its order date is parsed here unless it is given."""
    orderdate = parse_timestamp("orderdate") if orderdate is None else orderdate
    checks = [
        F.when(orderdate.isNull(), F.lit("bad_date")),
        F.when(F.col("category").isNull() | (strip("category") == ""), F.lit("no_category")),
        F.when(F.col("quantity").isNull(), F.lit("no_quantity")),
        F.when(F.col("quantity") < 0, F.lit("negative_quantity")),
        F.when(F.col("orderid").isNull(), F.lit("no_orderid")),
    ]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def quarantine_split(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split date-parsed typed rows into (clean rows, quarantine with reasons)."""
    parsed = parse_date_columns(typed.withColumn("_od_text", F.col("orderdate")))
    tagged = parsed.withColumn("reasons", line_reasons(F.col("orderdate")))
    bad = tagged.where(F.size("reasons") > 0).select(
        "export_id", "orderid", F.col("_od_text").alias("orderdate_text"), "sku", "reasons")
    good = tagged.where(F.size("reasons") == 0).drop("reasons", "_od_text")
    return good, bad


def silver_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of order lines failing basic rules, each with its reasons; the
    clean lines are stored as the input of silver."""
    good, bad = quarantine_split(bronze_rows(spark, tables_dir))
    store = TableStore(spark, scratch_folder(spark, "quarantine"))
    store.replace(bad, "silver_quarantine")
    store.replace(good, "silver_input")
    return store.read("silver_quarantine")
