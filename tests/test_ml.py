"""Tests for ridge regression, checked against the closed-form solution in NumPy."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyhouse.errors import JobError, MissingInputError
from tallyhouse.ml import least_squares, queries, registry
from tallyhouse.sources.tables import read_shop
from tallyhouse.sql_specs import load_sql_spec
from tallyhouse.warehouse.orders import enrich_orders
from tests.compare import run_sql
from tests.rows import collect_sorted, listed, records


def read_examples(data_dir, split):
    rows = run_sql(load_sql_spec("training_features"), data_dir).to_pylist()
    return [row for row in rows if row["split"] == split]


def fit_closed_form_ridge(train, alpha):
    """Fit ridge regression in closed form and return a prediction function."""
    levels = list(
        {(name, row[name]) for row in train for name in ("category", "country")}
    )
    quantities = np.array([row["quantity"] for row in train], dtype=float)
    mean = quantities.mean()
    scale = quantities.std() or 1

    def build_design_matrix(rows):
        one_hot = [[row[name] == level for name, level in levels] for row in rows]
        return np.column_stack(
            [one_hot, [(row["quantity"] - mean) / scale for row in rows]]
        )

    features = build_design_matrix(train)
    targets = np.array([row["target"] for row in train])
    feature_means = features.mean(axis=0)
    gram = (features - feature_means).T @ (features - feature_means) + alpha * np.eye(
        len(feature_means)
    )
    weights = np.linalg.solve(gram, (features - feature_means).T @ targets)
    return (
        lambda rows: (build_design_matrix(rows) - feature_means) @ weights
        + targets.mean()
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def filled_dir(request):
    return request.getfixturevalue(request.param)


def test_sweep_holdout_metrics_match_closed_form(spark, filled_dir):
    train = read_examples(filled_dir, "train")
    test = read_examples(filled_dir, "test")
    targets = np.array([row["target"] for row in test])
    expected = []
    for alpha in registry.DEFAULT_ALPHAS:
        errors = fit_closed_form_ridge(train, alpha)(test) - targets
        metrics = np.abs(errors).mean(), 1 - (errors**2).mean() / targets.var()
        expected.append(
            pytest.approx((alpha, len(train), len(test), *metrics), abs=1e-4)
        )
    assert collect_sorted(queries.ridge_sweep(spark, filled_dir)) == expected


def test_saved_model_predictions_match_closed_form(spark, filled_dir):
    scored = records(queries.order_value_scoring(spark, filled_dir))
    expected = fit_closed_form_ridge(read_examples(filled_dir, "train"), alpha=1)(
        scored
    )
    assert (
        len(scored)
        == enrich_orders(read_shop(spark, filled_dir)).filter("quantity > 0").count()
    )
    assert [row["predicted_amount"] for row in scored] == pytest.approx(
        expected, rel=1e-9
    )


@pytest.fixture
def many_levels(spark):
    """Return synthetic orders with enough distinct countries that several share each solver group."""
    return spark.range(3000, numPartitions=2).selectExpr(
        "id AS order_id",
        "string(pmod(hash(id, 1), 30)) AS category",
        "string(pmod(hash(id, 2), 500)) AS country",
        "int(1 + id % 7) AS quantity",
        "decimal(pmod(hash(id, 3), 900)) AS total_amount",
    )


def test_solver_matches_closed_form_with_high_cardinality_features(many_levels, store):
    registry.sweep(store, many_levels, [0.01, 10.0])
    for version, alpha in ((1, 0.01), (2, 10)):
        scored = records(registry.score_orders(store, many_levels, version))
        train = [
            r | {"target": float(r["total_amount"])}
            for r in scored
            if r["order_id"] % 5
        ]
        expected = fit_closed_form_ridge(train, alpha)(scored)
        assert [row["predicted_amount"] for row in scored] == pytest.approx(
            expected, abs=1e-6
        )


def test_convergence_failure_registers_no_model(many_levels, store, monkeypatch):
    monkeypatch.setattr(least_squares, "MOST_PASSES", 2)
    with pytest.raises(JobError, match="did not converge"):
        registry.sweep(store, many_levels, [1.0])
    assert store.latest().version == 0


def test_sweeps_add_versions_and_scoring_defaults_to_best_of_latest_sweep(shop, store):
    enriched = enrich_orders(shop)
    registry.sweep(store, enriched.withColumn("total_amount", lit(Decimal(7))), [1.0])
    runs = records(registry.sweep(store, enriched, [0.1, 100.0]).orderBy("mae"))

    assert collect_sorted(store.read(registry.RUNS_TABLE), "version", "alpha") == [
        (1, 1.0),
        (2, 0.1),
        (3, 100.0),
    ]
    assert [run["is_best"] for run in runs] == [True, False]
    assert (runs[0]["target_min"], runs[0]["target_max"]) == (15, 400.5)
    assert registry.load_model(store).alpha == runs[0]["alpha"]
    unseen_category_df = enriched.withColumn("category", lit("never seen"))
    predictions = listed(
        registry.score_orders(store, unseen_category_df, version=1), "predicted_amount"
    )
    assert predictions == pytest.approx([7] * 4)
    with pytest.raises(MissingInputError):
        registry.load_model(store, version=4)


def test_empty_input_yields_null_metrics_and_no_predictions(spark, empty_dir):
    assert listed(queries.ridge_sweep(spark, empty_dir, [1.0])) == [
        (1.0, 0, 0, None, None)
    ]
    assert queries.order_value_scoring(spark, empty_dir).isEmpty()
