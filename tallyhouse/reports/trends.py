"""Revenue trends and running totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lag,
    lit,
    sequence,
    try_divide,
    unix_date,
    weekday,
    xxhash64,
)

from tallyhouse.functions.clock import date_key, utc_month
from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.functions.text import coalesce_unknown
from tallyhouse.operators.joins import find_hot_keys
from tallyhouse.operators.ordering import with_running_totals
from tallyhouse.schemas import MONEY
from tallyhouse.sources.tables import Shop
from tallyhouse.warehouse.orders import get_revenue_orders
from tallyhouse.warehouse.revenue import (
    aggregate_by_product,
    roll_up_totals,
    aggregate_orders,
)


def monthly_trend(shop: Shop) -> DataFrame:
    """Compare each category's monthly revenue with its most recent prior month that had orders."""
    month = utc_month("order_date").alias("order_month")
    subtotals = aggregate_by_product(shop, month).dropna(subset="order_month")
    monthly = roll_up_totals(
        subtotals, coalesce_unknown("category").alias("category"), "order_month"
    ).select("category", "order_month", coalesce_zero("revenue").alias("revenue"))
    category_window = Window.partitionBy("category").orderBy("order_month")
    previous_revenue = lag("revenue").over(category_window)
    change = (col("revenue") - previous_revenue).cast(MONEY)
    return monthly.withColumns(
        {
            "previous_month": lag("order_month").over(category_window),
            "previous_revenue": previous_revenue,
            "revenue_change": change,
            "change_pct": try_divide(
                (change * 100).cast("double"), F.abs(previous_revenue)
            ),
        }
    )


def running_spend(orders: DataFrame) -> DataFrame:
    """Compute the customer's running order count and spend up to and including each order's time.

    Running totals are computed per customer and day, then offset by the totals of prior days.
    """
    columns = ["customer_id", "order_id", "order_date", "total_amount"]
    day_keys = ["customer_id", "order_day"]
    revenue_orders = (
        get_revenue_orders(orders)
        .dropna(subset="customer_id")
        .select(*columns, "order_day")
    )
    measures = {
        "running_orders": lit(1),
        "running_revenue": coalesce_zero("total_amount"),
    }

    customer_window = Window.partitionBy("customer_id").orderBy("order_day")
    daily_totals = revenue_orders.groupBy(*day_keys).agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    offset_exprs = (F.sum(name).over(customer_window) - col(name) for name in measures)
    daily_offsets = daily_totals.select(*day_keys, *offset_exprs).toDF(
        *day_keys, "earlier_orders", "earlier_revenue"
    )

    def add_daily_offsets(intraday_totals: DataFrame, offsets: DataFrame) -> DataFrame:
        count = col("earlier_orders") + col("running_orders")
        revenue = (col("earlier_revenue") + col("running_revenue")).cast(MONEY)
        return (
            intraday_totals.join(offsets, day_keys)
            .select(*columns, count, revenue)
            .toDF(*columns, *measures)
        )

    hot_keys = list(find_hot_keys(revenue_orders, xxhash64(*day_keys)))
    is_hot = xxhash64(*day_keys).isin(hot_keys)
    day_window = Window.partitionBy(*day_keys).orderBy("order_date")
    running_sums = {
        name: F.sum(expr).over(day_window) for name, expr in measures.items()
    }
    non_skewed = add_daily_offsets(
        revenue_orders.filter(~is_hot).withColumns(running_sums), daily_offsets
    )
    if not hot_keys:
        return non_skewed
    # Split the few skewed customer-days into ranges, as they are too large for a single task.
    skewed = with_running_totals(
        revenue_orders.filter(is_hot), day_keys, [col("order_date")], measures
    )
    return non_skewed.union(
        add_daily_offsets(skewed, broadcast(daily_offsets.filter(is_hot)))
    )


def date_dimension(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per calendar day in the input's date range, with date key and ISO weekday."""
    date_range = df.agg(
        sequence(F.min(unix_date(date_col)), F.max(unix_date(date_col))).alias("days")
    )
    calendar_day = date_from_unix_date("number")
    return date_range.select(explode("days").alias("number")).select(
        calendar_day.alias("calendar_day"),
        date_key(calendar_day).alias("date_key"),
        (weekday(calendar_day) + 1).alias("day_of_week"),
    )


def calendar_revenue(orders: DataFrame) -> DataFrame:
    """Return the date dimension, one row per day, with daily and cumulative revenue."""
    daily = aggregate_orders(
        get_revenue_orders(orders), col("order_day").alias("calendar_day")
    )
    calendar = date_dimension(daily, "calendar_day")
    running_revenue = F.sum("revenue").over(Window.orderBy("calendar_day"))
    return calendar.join(daily, "calendar_day", "left").select(
        *calendar.columns,
        coalesce("row_count", lit(0)).alias("row_count"),
        coalesce_zero("revenue").alias("revenue"),
        coalesce_zero(running_revenue).alias("running_revenue"),
    )
