"""Commands to train and apply the order-value model on a warehouse's enriched orders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ml import registry
from tallyhouse.sources.store import TableStore


def sweep(
    spark: SparkSession,
    warehouse: str,
    models: str,
    alphas: Sequence[float] = registry.DEFAULT_ALPHAS,
) -> DataFrame:
    """Train, evaluate and register one model per alpha, and flag the best one."""
    enriched = TableStore(spark, warehouse).read("orders_enriched")
    return registry.sweep(TableStore(spark, models), enriched, alphas).drop("model")


def score(
    spark: SparkSession, warehouse: str, models: str, version: int | None = None
) -> DataFrame:
    """Predict every order's amount with a registered model, by default the best one."""
    enriched = TableStore(spark, warehouse).read("orders_enriched")
    return registry.score_orders(TableStore(spark, models), enriched, version)
