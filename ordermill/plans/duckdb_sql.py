"""DuckDB statements stating what several reports return, over the input tables
registered as views under their own names. They serve as independent checks of
the Spark jobs: each statement reads ``order_rows`` through the ``silver`` rows
of ``silver_rows.sql``, which fixes the types the bronze layer infers for the
order export columns (quantity bigint, ship_postal_code double, b2b boolean)."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def over_silver(name: str) -> str:
    """The statement ``<name>.sql`` preceded by the silver rows of order_rows."""
    return f"WITH {_read('silver_rows')}\nSELECT * FROM (\n{_read(name)}\n) AS report"


def standalone(name: str) -> str:
    """The statement ``<name>.sql``, which reads only the input tables."""
    return _read(name)


STANDALONE_SQL = (
    "status_update_lag", "strip_strings", "postal_code_repair", "category_variants", "redelivered_batches",
    "pending_batches", "future_dated_rows", "null_profile",
    "late_row_report",
    "data_freshness",
    "coerce_dates",
    "select_by_name",
    "duplicate_row_report",
    "order_status_upsert",
    "status_transition_counts",
    "heavy_hitter_skus",
    "order_status_history",
    "order_status_daily",
)

REPORTS_WITH_SQL = (
    "gold_daily_sales", "status_profile", "gold_monthly_category", "distinct_orders_daily",
    "sales_by_ship_state", "negative_quantity_rows", "order_line_counts", "category_status_pivot",
    "round_metrics", "cancellation_rate_by_category", "b2b_share_daily", "size_mix_by_category",
    "top_categories_per_day", "time_to_delivery", "return_rate_by_sku", "top_skus_by_quantity",
    "promotion_usage",
    "weekday_profile",
    "category_share_of_day",
    "fulfilment_channel_mix",
    "gold_daily_revenue",
    "daily_sales_rollup",
    "category_running_total",
    "category_moving_average",
    "day_over_day_change",
    "multi_category_orders",
    "discontinued_sku_sales",
    "sku_catalog_mismatch",
    "price_outliers",
    "silver_latest_lines",
    "sku_pair_affinity",
    "gold_reconciliation",
    "gold_partitioned_by_month",
    "category_backfill",
    "order_status_reconcile",
    "silver_quarantine",
    "category_anomaly_days",
    "medallion_refresh",
    "sku_bundle_components",
    "gold_without_status",
    "order_summary",
    "product_abc_xyz",
    "validated_gold_refresh",
)
