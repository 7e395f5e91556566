"""Labelled examples and feature preprocessing for the order-value model."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, isnotnull, lit, when

from tallyhouse.operators.joins import join_salted
from tallyhouse.operators.ordering import nulls_last, with_running_totals
from tallyhouse.sources.scratch import materialize

CATEGORICAL_FEATURES = ["category", "country"]
FEATURES = [*CATEGORICAL_FEATURES, "quantity"]

# Hold out one order in five. Splitting by ID keeps all versions of an order in the same split.
HOLDOUT_MODULUS = 5


def select_scorable_orders(enriched: DataFrame) -> DataFrame:
    """Filter to orders with a positive quantity and select the columns the model uses."""
    return enriched.filter(col("quantity") > 0).select(
        "order_id", *FEATURES, "total_amount"
    )


def build_labelled_examples(enriched: DataFrame) -> DataFrame:
    """Return scorable orders with a non-null amount as `target`, and a train/test `split`."""
    split = when(col("order_id") % HOLDOUT_MODULUS == 0, "test").otherwise("train")
    target = col("total_amount").cast("double")
    labelled = select_scorable_orders(enriched).filter(isnotnull("total_amount"))
    return labelled.select(
        "order_id", split.alias("split"), *FEATURES, target.alias("target")
    )


def feature_cells(examples: DataFrame) -> DataFrame:
    """Aggregate examples by split and features into cells with a `weight` and mean `target`.

    Weighted least squares on the cells has the same solution as least squares on the examples, so
    the orders are read only once regardless of how many models are fitted.
    """
    cells = examples.groupBy("split", *FEATURES).agg(
        F.count("*").alias("weight"),
        avg("target").alias("target"),
        F.min("target").alias("target_min"),
        F.max("target").alias("target_max"),
    )
    return materialize(cells, "feature-cells")


def is_training() -> Column:
    """Return whether an example or cell belongs to the training split."""
    return col("split") == "train"


@dataclass(frozen=True)
class Scaling:
    """Training mean and standard deviation of quantity. `mean` is None without training rows."""

    mean: float | None
    deviation: float

    @classmethod
    def fit(cls, cells: DataFrame) -> "Scaling":
        """Compute the moments from exact sums. A standard deviation of 0 is replaced with 1."""
        weight = col("weight").cast("decimal(18,0)")
        quantity = col("quantity")
        moments = cells.agg(
            *map(F.sum, (weight, weight * quantity, weight * quantity * quantity))
        )
        count, total, sum_squares = (int(value or 0) for value in moments.first())
        stddev = math.sqrt(count * sum_squares - total**2) / max(count, 1)
        return cls(total / count if count else None, stddev or 1.0)

    def quantity(self) -> Column:
        """Return the standardized quantity."""
        return (col("quantity") - lit(self.mean)) / self.deviation


def index_levels(cells: DataFrame) -> DataFrame:
    """Assign a zero-based `index` to each `level` per `feature`, in code point order, nulls last."""
    levels = materialize(
        cells.unpivot([], CATEGORICAL_FEATURES, "feature", "level").distinct(), "levels"
    )
    indexed = with_running_totals(
        levels, ["feature"], nulls_last("level"), {"index": lit(1)}
    )
    return indexed.withColumn("index", (col("index") - 1).cast("int"))


def join_levels(df: DataFrame, levels: DataFrame, value_col: str) -> DataFrame:
    """Add `<feature>_<value_col>` from the `levels` lookup table, or null for unmatched levels."""
    # Wrap the join keys in arrays to make the join null-safe.
    join_keys = {f"_{feature}": array(feature) for feature in CATEGORICAL_FEATURES}
    df = keyed_df = df.withColumns(join_keys)
    for feature, key in zip(CATEGORICAL_FEATURES, join_keys, strict=True):
        lookup = levels.filter(col("feature") == feature).select(
            array("level"), value_col
        )
        df = join_salted(
            df, lookup.toDF(key, f"{feature}_{value_col}"), key, "left", like=keyed_df
        )
    return df.drop(*join_keys)


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Preprocessing fitted on the training data: categorical level indices and quantity scaling."""

    levels: DataFrame
    scaling: Scaling

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `quantity_scaled` and the `<feature>_index` columns (null for unseen levels)."""
        indexed = join_levels(df, self.levels, "index")
        return indexed.withColumn("quantity_scaled", self.scaling.quantity())
