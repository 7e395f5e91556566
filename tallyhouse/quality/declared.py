"""Data quality suite definitions for the warehouse, the source tables and the order feed."""

from tallyhouse.quality.checks import (
    Between,
    Exists,
    Fresh,
    GreaterThan,
    InSet,
    Matches,
    NotNull,
    RowCount,
    Unique,
    UniqueRatio,
)
from tallyhouse.quality.suites import Suite
from tallyhouse.warehouse.orders import ACTIVE_STATUSES

# Completeness, validity and freshness of the three warehouse tables.
WAREHOUSE_CHECKS: Suite = {
    "orders_enriched": [
        RowCount(),
        NotNull("order_id", rule="no_nulls"),
        NotNull("customer_name", rule="no_nulls"),
        Between("total_amount", minimum=0, rule="non_negative"),
        Between("quantity", minimum=0, rule="non_negative"),
        InSet("status", ACTIVE_STATUSES, rule="allowed_values"),
        Fresh("order_date", max_age_days=365),
    ],
    "revenue_by_customer": [
        RowCount(),
        NotNull("customer_name", rule="no_nulls"),
        Between("total_revenue", minimum=0, rule="non_negative"),
        Fresh("as_of_date", max_age_days=7),
    ],
    "revenue_by_category": [
        RowCount(),
        NotNull("category", rule="no_nulls"),
        Between("total_revenue", minimum=0, rule="non_negative"),
    ],
}

# Data contract for consumers of enriched orders and customer revenue.
WAREHOUSE_EXPECTATIONS: Suite = {
    "orders_enriched": [
        RowCount(),
        Exists("order_id"),
        NotNull("order_id"),
        Unique("order_id"),
        NotNull("customer_name"),
        NotNull("total_amount"),
        Between("total_amount", minimum=0, rule="minimum"),
        Between("quantity", minimum=1, rule="minimum"),
        InSet("status", ACTIVE_STATUSES),
    ],
    "revenue_by_customer": [
        RowCount(),
        NotNull("customer_name"),
        NotNull("total_revenue"),
        Between("total_revenue", minimum=0, rule="minimum"),
        Between("order_count", minimum=1, rule="minimum"),
    ],
}

# Evaluated separately for each batch of the order feed.
BATCH_EXPECTATIONS: Suite = {
    "order_batches": [
        RowCount(minimum=1, maximum=1_000_000, rule="row_count_between"),
        Exists("order_id"),
        NotNull("order_id"),
        Unique("order_id"),
        Exists("customer_id"),
        NotNull("customer_id"),
        Between("customer_id", minimum=1),
        Exists("amount"),
        NotNull("amount"),
        Between("amount", minimum=0.01, maximum=100_000),
        Exists("processed_timestamp"),
    ],
}

_EMAIL_PART_PATTERN = "[A-Za-z0-9._+-]+"

# Regex, column-pair and unique-ratio checks. Orders require the derived `order_day` column.
SOURCE_EXPECTATIONS: Suite = {
    "shop_customers": [
        Matches(
            "email",
            rf"{_EMAIL_PART_PATTERN}@{_EMAIL_PART_PATTERN}\.[A-Za-z]{{2,}}",
            rule="email_pattern",
        ),
        Matches("country", "[A-Z]{2}", rule="country_pattern"),
        UniqueRatio("name", 0.95, rule="name_unique_ratio"),
    ],
    "raw_orders": [
        GreaterThan("load_date", "order_day", rule="landed_after_order"),
        UniqueRatio("order_id", 0.95, rule="order_id_unique_ratio"),
    ],
}
