"""Star schemas for orders and sensor readings, with stable surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.functions.clock import date_key, utc_day
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.operators.joins import join_salted
from tallyhouse.operators.summary import report_row_counts
from tallyhouse.session import parallel_map
from tallyhouse.sources.changes import filter_new_records
from tallyhouse.sources.store import Snapshot, TableStore, Transaction
from tallyhouse.sources.tables import Shop
from tallyhouse.warehouse.dimensions import (
    DIM_CUSTOMER,
    DIM_DEVICE,
    DIM_PRODUCT,
    Dimension,
    get_members_with_orders,
)
from tallyhouse.warehouse.orders import ORDER_DETAIL_COLUMNS

FACT_ORDERS = "fact_orders"
FACT_READINGS = "fact_sensor_readings"


def write_order_star(
    txn: Transaction, enriched: DataFrame, shop: Shop | None = None
) -> dict[str, DataFrame]:
    """Insert new customers and products, overwrite the facts, and return the three stored tables.

    Null attributes are filled with 'Unknown' first, so every order matches both dimensions. If
    `enriched` is computed lazily from a `shop` rather than materialized, pass `shop` too: dimension
    members are then looked up by ID, and the orders are joined only once.
    """

    def add_members(dimension: Dimension) -> DataFrame:
        source_df = get_members_with_orders(shop, dimension) if shop else enriched
        return dimension.add_new_members(
            txn, source_df.fillna(UNKNOWN, dimension.attributes)
        )

    customers, products = parallel_map(
        txn.spark, add_members, [DIM_CUSTOMER, DIM_PRODUCT]
    )
    stored_facts = txn.replace(FACT_ORDERS, keyed_orders(txn, enriched))
    return {
        DIM_CUSTOMER.table: customers,
        DIM_PRODUCT.table: products,
        FACT_ORDERS: stored_facts,
    }


def keyed_orders(state: Snapshot, enriched: DataFrame, *further: str) -> DataFrame:
    """Return one fact row per enriched order, with surrogate keys from the existing dimensions."""
    dimensions = [
        dimension
        for dimension in (DIM_CUSTOMER, DIM_PRODUCT)
        if dimension.table in state
    ]
    facts = orders = enriched.fillna(
        UNKNOWN, DIM_CUSTOMER.attributes + DIM_PRODUCT.attributes
    )
    for dimension in dimensions:
        members = state.read(dimension.table)
        facts = join_salted(facts, members, dimension.attributes, "left", like=orders)
    surrogate_keys = (dimension.key for dimension in dimensions)
    return facts.select("order_id", *surrogate_keys, *ORDER_DETAIL_COLUMNS, *further)


def find_unresolved_keys(state: Snapshot) -> list[str]:
    """Return the order facts' foreign key columns with values missing from a stored dimension."""

    def check_foreign_key(dimension: Dimension) -> str | None:
        fact_keys = state.read(FACT_ORDERS).select(dimension.key).distinct()
        orphan_keys = fact_keys.join(
            state.read(dimension.table), dimension.key, "left_anti"
        )
        return None if orphan_keys.isEmpty() else dimension.key

    dimensions = [
        dimension
        for dimension in (DIM_CUSTOMER, DIM_PRODUCT)
        if dimension.table in state
    ]
    return [
        key for key in parallel_map(state.spark, check_foreign_key, dimensions) if key
    ]


def load_order_star(
    store: TableStore, enriched: DataFrame, shop: Shop | None = None
) -> dict[str, int]:
    """Load the order star schema in one commit, and return the row counts of its three tables."""
    with store.transaction() as txn:
        return report_row_counts(write_order_star(txn, enriched, shop))


def read_order_facts(state: Snapshot) -> DataFrame:
    """Return the stored order facts joined to their customer and product attributes."""
    facts = stored_facts = state.read(FACT_ORDERS)
    for dimension in (DIM_CUSTOMER, DIM_PRODUCT):
        facts = join_salted(
            facts, state.read(dimension.table), dimension.key, "left", like=stored_facts
        )
    attributes = DIM_CUSTOMER.attributes + DIM_PRODUCT.attributes
    return facts.select(
        "order_id",
        DIM_CUSTOMER.key,
        DIM_PRODUCT.key,
        *attributes,
        *ORDER_DETAIL_COLUMNS
    )


def read_star_as_shop(state: Snapshot) -> Shop:
    """Read the order star schema as a `Shop` for reporting, using its surrogate keys as IDs."""
    column_mapping = {
        DIM_CUSTOMER.key: "customer_id",
        DIM_PRODUCT.key: "product_id",
        "customer_name": "name",
        "product_name": "name",
    }
    orders, customers, products = (
        state.read(table).withColumnsRenamed(column_mapping)
        for table in (FACT_ORDERS, DIM_CUSTOMER.table, DIM_PRODUCT.table)
    )
    return Shop(
        orders, customers.withColumn("email", lit(None).cast("string")), products
    )


def load_sensor_star(store: TableStore, readings: DataFrame) -> None:
    """Insert new devices and append readings not yet in the fact table, in one commit.

    A device is identified by sensor and location, so a relocated sensor becomes a new device.
    """
    readings = readings.fillna(UNKNOWN, DIM_DEVICE.attributes)
    with store.transaction() as txn:
        devices = DIM_DEVICE.add_new_members(txn, readings)
        new_readings = filter_new_records(
            txn, FACT_READINGS, readings, ["reading_id"], near=["reading_id"]
        )
        facts = join_salted(
            new_readings, devices, DIM_DEVICE.attributes, "left", like=readings
        ).select(
            "reading_id",
            DIM_DEVICE.key,
            date_key(utc_day("event_time")).alias("date_key"),
            "temperature",
            "humidity",
            "event_time",
        )
        txn.append(FACT_READINGS, facts)


def read_sensor_facts(state: Snapshot) -> DataFrame:
    """Return the stored sensor facts joined to their device attributes."""
    facts = join_salted(
        state.read(FACT_READINGS), state.read(DIM_DEVICE.table), DIM_DEVICE.key, "left"
    )
    measures = ["temperature", "humidity", "event_time"]
    return facts.select(
        "reading_id", DIM_DEVICE.key, "date_key", *DIM_DEVICE.attributes, *measures
    )
