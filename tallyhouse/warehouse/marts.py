"""Mart models and their data tests, from the staging view to the revenue marts.

These models join facts to dimensions on name only, so an order fans out into two fact rows if its
customer name exists in two countries; the `unique` test on the fact table detects this. The star
schema in `tallyhouse.warehouse.star` joins on all attributes and keeps one fact row per order.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from tallyhouse.functions.text import UNKNOWN
from tallyhouse.operators.joins import join_salted
from tallyhouse.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Positive,
    References,
    UniqueValues,
)
from tallyhouse.sources.tables import Shop
from tallyhouse.warehouse.dimensions import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    Dimension,
    get_members_with_orders,
)
from tallyhouse.warehouse.models import Model
from tallyhouse.warehouse.orders import (
    ACTIVE_STATUSES,
    ORDER_DETAIL_COLUMNS,
    stage_orders,
)
from tallyhouse.warehouse.revenue import (
    REVENUE_KEYS,
    build_revenue_table,
    aggregate_orders,
)


def facts_by_name(
    staged: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Look up surrogate keys for staged orders by name, one row per match. Null names get null keys."""
    facts = staged
    for dimension, members in ((DIM_CUSTOMER, customers), (DIM_PRODUCT, products)):
        join_key = dimension.attributes[0]
        facts = join_salted(
            facts,
            members.select(dimension.key, join_key),
            join_key,
            "left",
            like=staged,
        )
    return facts.select(
        "order_id", DIM_CUSTOMER.key, DIM_PRODUCT.key, *ORDER_DETAIL_COLUMNS
    )


def _get_staged_members(shop: Shop, dimension: Dimension) -> DataFrame:
    filtered_shop = shop.with_orders(shop.orders.filter(isnotnull("order_id")))
    members = get_members_with_orders(filtered_shop, dimension)
    return members.fillna(UNKNOWN, "country") if dimension == DIM_CUSTOMER else members


def _build_revenue_mart(
    facts: DataFrame, members: DataFrame, key: str, by: list[str], as_of: date
) -> DataFrame:
    return build_revenue_table(
        aggregate_orders(facts, key).join(members, key, "left"), by, as_of
    )


def _primary_key_checks(column: str) -> list[Check]:
    return [NotNull(column), UniqueValues(column)]


def define_mart_models(
    enriched: DataFrame, as_of: date, shop: Shop | None = None
) -> list[Model]:
    """Define the mart models, with the enriched orders as their only source.

    If `enriched` is computed from a `shop` rather than read from storage, pass `shop` too. Dimension
    members are then looked up by distinct ID, so the orders are joined only once.
    """

    def build_dimension(dimension: Dimension, staged: DataFrame) -> DataFrame:
        return dimension.renumbered(
            _get_staged_members(shop, dimension) if shop else staged
        )

    order_tests = [
        *_primary_key_checks("order_id"),
        NotNull("customer_name"),
        NotNull("total_amount"),
        AcceptedValues("status", ACTIVE_STATUSES),
    ]
    revenue_mart = partial(_build_revenue_mart, as_of=as_of)
    return [
        Model("orders_enriched", [], lambda: enriched, is_view=True, tests=order_tests),
        Model(
            "stg_orders_enriched",
            ["orders_enriched"],
            stage_orders,
            is_view=True,
            tests=order_tests,
        ),
        Model(
            "dim_customer",
            ["stg_orders_enriched"],
            partial(build_dimension, DIM_CUSTOMER),
            tests=[*_primary_key_checks("customer_key"), NotNull("customer_name")],
        ),
        Model(
            "dim_product",
            ["stg_orders_enriched"],
            partial(build_dimension, DIM_PRODUCT),
            tests=[*_primary_key_checks("product_key"), NotNull("product_name")],
        ),
        Model(
            "fact_orders",
            ["stg_orders_enriched", "dim_customer", "dim_product"],
            facts_by_name,
            tests=[
                *_primary_key_checks("order_id"),
                NotNull("customer_key"),
                References("customer_key", "dim_customer"),
                NotNull("product_key"),
                References("product_key", "dim_product"),
                NotNull("total_amount"),
                Positive("total_amount"),
            ],
        ),
        Model(
            "revenue_by_customer",
            ["fact_orders", "dim_customer"],
            partial(
                revenue_mart,
                key=DIM_CUSTOMER.key,
                by=REVENUE_KEYS["revenue_by_customer"],
            ),
            tests=_primary_key_checks("customer_name"),
        ),
        Model(
            "revenue_by_category",
            ["fact_orders", "dim_product"],
            partial(
                revenue_mart,
                key=DIM_PRODUCT.key,
                by=REVENUE_KEYS["revenue_by_category"],
            ),
            tests=_primary_key_checks("category"),
        ),
    ]
