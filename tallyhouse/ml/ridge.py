"""Ridge regression of an order's amount on its category, country and quantity."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    var_pop,
)

from tallyhouse.ml.features import (
    CATEGORICAL_FEATURES,
    Scaling,
    join_levels,
    index_levels,
)
from tallyhouse.ml.least_squares import solve_ridge
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

# Leading coefficient indices. The categorical levels follow, interleaved by feature.
_INTERCEPT, _QUANTITY, _FIRST_LEVEL = range(3)


@dataclass(frozen=True)
class RidgeModel:
    """A fitted model with its feature preprocessing. Predicts null if the training set was empty.

    `level_weights` has the columns `feature`, `level` and `weight`, and may be arbitrarily large.
    """

    alpha: float
    intercept: float
    quantity_weight: float
    scaling: Scaling
    level_weights: DataFrame

    def predict(self, df: DataFrame, output_col: str = "predicted_amount") -> DataFrame:
        """Add a prediction column computed from the raw features. Unseen levels contribute zero."""
        level_weight_sum = sum(
            coalesce(f"{feature}_weight", lit(0.0)) for feature in CATEGORICAL_FEATURES
        )
        prediction = (
            self.scaling.quantity() * self.quantity_weight
            + self.intercept
            + level_weight_sum
        )
        weighted_df = join_levels(df, self.level_weights, "weight")
        return weighted_df.select(*df.columns, prediction.alias(output_col))


def fit_ridge(cells: DataFrame, alphas: Sequence[float]) -> list[RidgeModel]:
    """Fit one model per alpha on the training cells, sharing each pass over the data.

    Each model minimises the sum of squared errors plus alpha times the sum of squared weights.
    The intercept is not penalised.
    """
    spark = cells.sparkSession
    levels, scaling = run_concurrently(
        spark, lambda: _index_coefficients(cells), lambda: Scaling.fit(cells)
    )
    (max_index,) = levels.agg(F.max("unknown")).first()
    penalties = np.tile(np.array(alphas, float), ((max_index or _QUANTITY) + 1, 1))
    penalties[_INTERCEPT] = 0

    def build_term(coef_index: Column, factor: Column) -> Column:
        return struct(
            coef_index.cast("bigint").alias("unknown"), factor.alias("factor")
        )

    terms = [
        build_term(lit(_INTERCEPT), lit(1.0)),
        build_term(lit(_QUANTITY), scaling.quantity()),
    ]
    terms += [
        build_term(col(f"{feature}_unknown"), lit(1.0))
        for feature in CATEGORICAL_FEATURES
    ]
    design_matrix = join_levels(cells, levels, "unknown").withColumn(
        "terms", array(*terms)
    )
    design_matrix = materialize(
        design_matrix.select("terms", "weight", "target"), "design"
    )

    def build_model(alpha: float, weights: np.ndarray) -> RidgeModel:
        weights_table = pa.table(
            {"unknown": np.arange(len(weights)), "weight": weights}
        )
        level_weights = levels.join(
            spark.createDataFrame(weights_table), "unknown"
        ).drop("unknown")
        return RidgeModel(
            alpha, *weights[:_FIRST_LEVEL].tolist(), scaling, level_weights
        )

    return list(
        map(build_model, alphas, solve_ridge(design_matrix, len(terms), penalties).T)
    )


def _index_coefficients(cells: DataFrame) -> DataFrame:
    feature_offset = array_position(lit(CATEGORICAL_FEATURES), col("feature")) - 1
    coef_index = (
        col("index").cast("bigint") * len(CATEGORICAL_FEATURES)
        + feature_offset
        + _FIRST_LEVEL
    )
    levels = index_levels(cells).select("feature", "level", coef_index.alias("unknown"))
    return materialize(levels, "unknowns")


def evaluate(
    models: Sequence[RidgeModel], test_df: DataFrame
) -> list[dict[str, float | None]]:
    """Compute `test_rows`, `mae` and `r2` per model in one pass. Undefined metrics are None."""
    metric_exprs = []
    for i, model in enumerate(models):
        test_df = model.predict(test_df, f"prediction_{i}")
        error = col(f"prediction_{i}") - col("target")
        r2 = F.round(1 - try_divide(avg(error * error), var_pop("target")), 4)
        mae = F.round(avg(F.abs(error)), 4)
        metric_exprs.append(
            struct(count("*").alias("test_rows"), mae.alias("mae"), r2.alias("r2"))
        )
    return [metrics.asDict() for metrics in test_df.agg(*metric_exprs).first()]
