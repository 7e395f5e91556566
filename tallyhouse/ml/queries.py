"""Model jobs that read a directory of source tables and use a registry in scratch storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.ml import registry
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import read_shop
from tallyhouse.warehouse.orders import enrich_orders


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the orders, then encode and scale their features, fitting on the training split only.

    Returns one row per order with a non-null amount and a positive quantity. Categorical indices
    are null for values not seen in training.
    """
    enriched = enrich_orders(read_shop(spark, data_dir))
    examples = registry.prepare_training_set(TableStore.scratch(spark), enriched)
    return examples.select(*examples.drop("target").columns, "target")


def ridge_sweep(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = registry.DEFAULT_ALPHAS,
) -> DataFrame:
    """Train and register one order-value model per alpha, and return the holdout metrics.

    The model predicts an order's amount from its category, country and quantity. Orders whose ID is
    a multiple of five are held out.
    """
    enriched = enrich_orders(read_shop(spark, data_dir))
    runs = registry.sweep(TableStore.scratch(spark), enriched, alphas)
    return runs.select("alpha", "train_rows", "test_rows", "mae", "r2")


def order_value_scoring(
    spark: SparkSession, data_dir: str, alpha: float = 1.0
) -> DataFrame:
    """Train, register and reload the order-value model, then predict every order's amount.

    Feature preprocessing is saved with the model to prevent training-serving skew. Only orders
    with a positive quantity are scored.
    """
    enriched = enrich_orders(read_shop(spark, data_dir))
    store = TableStore.scratch(spark)
    registry.sweep(store, enriched, [alpha])
    return registry.score_orders(store, enriched)
