"""Model registry: versioned training runs with their parameters, metrics and models."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, astuple, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.errors import MissingInputError
from tallyhouse.ml.features import (
    FEATURES,
    FeaturePreprocessor,
    Scaling,
    feature_cells,
    is_training,
    build_labelled_examples,
    index_levels,
    select_scorable_orders,
)
from tallyhouse.ml.ridge import RidgeModel, evaluate, fit_ridge
from tallyhouse.operators.joins import union_all
from tallyhouse.session import create_small_df
from tallyhouse.sources.store import TableStore

log = logging.getLogger(__name__)

RUNS_TABLE = "model_runs"
WEIGHTS_TABLE = "model_weights"
LEVELS_TABLE = "feature_levels"
PREDICTIONS_TABLE = "order_value_predictions"
BEST_VERSION_KEY = "best_model_version"
PREPROCESSOR_KEY = "feature_preparation"

DEFAULT_ALPHAS = (0.01, 0.1, 1.0, 10.0)

_LAST_VERSION_KEY = "last_model_version"
_RUN_SCHEMA = (
    "version int, alpha double, features array<string>, train_rows bigint, target_min double, "
    "target_max double, test_rows bigint, mae double, r2 double, is_best boolean, "
    "model array<double>"
)


def prepare_training_set(store: TableStore, enriched_df: DataFrame) -> DataFrame:
    """Fit the preprocessor on the training split, save it, and apply it to all examples."""
    examples = build_labelled_examples(enriched_df)
    cells = feature_cells(examples.filter(is_training()))
    with store.transaction() as txn:
        txn.replace(LEVELS_TABLE, index_levels(cells))
        txn.progress[PREPROCESSOR_KEY] = asdict(Scaling.fit(cells))
    return load_preprocessor(store).apply(examples)


def load_preprocessor(store: TableStore) -> FeaturePreprocessor:
    """Load the preprocessor (categorical levels and scaling) fitted on the latest training set."""
    snapshot = store.latest()
    return FeaturePreprocessor(
        snapshot.read(LEVELS_TABLE), Scaling(**snapshot.progress[PREPROCESSOR_KEY])
    )


def sweep(
    store: TableStore, enriched_df: DataFrame, alphas: Sequence[float] = DEFAULT_ALPHAS
) -> DataFrame:
    """Train and evaluate one model per alpha, register each as a new version, and return the runs.

    The run with the lowest test MAE is flagged as best and becomes the default model for scoring.
    """
    examples = build_labelled_examples(enriched_df)
    cells = feature_cells(examples)
    train_rows = coalesce(F.sum(when(is_training(), col("weight"))), lit(0))
    dataset_stats = cells.agg(
        train_rows, F.min("target_min"), F.max("target_max")
    ).first()
    log.info("%d training rows; the target runs from %s to %s", *dataset_stats)
    models = fit_ridge(cells.filter(is_training()), alphas)

    with store.transaction() as txn:
        versions = dict(
            enumerate(models, start=txn.progress.get(_LAST_VERSION_KEY, 0) + 1)
        )
        weights = (
            m.level_weights.withColumn("version", lit(v)) for v, m in versions.items()
        )
        stored_weights = txn.append(WEIGHTS_TABLE, union_all(weights).hint("rebalance"))
        saved_models = [
            replace(m, level_weights=_filter_by_version(stored_weights, v))
            for v, m in versions.items()
        ]
        test_metrics = evaluate(saved_models, examples.filter(~is_training()))
        scores = dict(zip(versions, test_metrics, strict=True))
        best_version = min(versions, key=lambda version: scores[version]["mae"] or 0)
        runs = []
        for version, model in versions.items():
            log.info("version %d: alpha %s, %s", version, model.alpha, scores[version])
            model_params = [
                model.intercept,
                model.quantity_weight,
                *astuple(model.scaling),
            ]
            run_stats = (
                *dataset_stats,
                *scores[version].values(),
                version == best_version,
            )
            runs.append((version, model.alpha, FEATURES, *run_stats, model_params))
        txn.progress.update(
            {_LAST_VERSION_KEY: max(versions), BEST_VERSION_KEY: best_version}
        )
        return txn.append(
            RUNS_TABLE, create_small_df(store.spark, runs, _RUN_SCHEMA).coalesce(1)
        )


def load_model(store: TableStore, version: int | None = None) -> RidgeModel:
    """Load a registered model, defaulting to the best one from the latest sweep."""
    snapshot = store.latest()
    runs = snapshot.read(RUNS_TABLE)
    resolved_version = version or snapshot.progress[BEST_VERSION_KEY]
    run = _filter_by_version(runs, resolved_version).first()
    if run is None:
        raise MissingInputError(
            f"no model of version {resolved_version} in {store.root}"
        )
    weights = _filter_by_version(snapshot.read(WEIGHTS_TABLE), resolved_version)
    intercept, quantity_weight, *scaling_params = run.model
    return RidgeModel(
        run.alpha, intercept, quantity_weight, Scaling(*scaling_params), weights
    )


def _filter_by_version(df: DataFrame, version: int) -> DataFrame:
    return df.filter(col("version") == version).drop("version")


def score_orders(
    store: TableStore, enriched_df: DataFrame, version: int | None = None
) -> DataFrame:
    """Predict the amount of every scorable order with a registered model, and store the result."""
    return store.replace(
        PREDICTIONS_TABLE,
        load_model(store, version).predict(select_scorable_orders(enriched_df)),
    )
