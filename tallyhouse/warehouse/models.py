"""Declarative models, each defining its dependencies, materialization and data tests."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from tallyhouse.errors import UsageError
from tallyhouse.quality.checks import Check
from tallyhouse.quality.suites import run_suite
from tallyhouse.session import parallel_map
from tallyhouse.sources.store import Snapshot, TableStore


@dataclass(frozen=True)
class Model:
    """A table or view. `select` receives one DataFrame per entry in `refs`, in the same order."""

    name: str
    refs: Sequence[str]
    select: Callable[..., DataFrame]
    is_view: bool = False
    tests: Sequence[Check] = ()


def select_with_upstream(models: Sequence[Model], *names: str) -> list[Model]:
    """Return the named models and all their upstream dependencies."""
    by_name = {model.name: model for model in models}
    selected: dict[str, Model] = {}
    pending = list(names)
    while pending:
        name = pending.pop()
        if name not in by_name:
            raise UsageError(
                f"unknown model {name!r}; choose from {', '.join(by_name)}"
            )
        if name not in selected:
            selected[name] = by_name[name]
            pending += by_name[name].refs
    return list(selected.values())


def build_models(store: TableStore, models: Sequence[Model]) -> dict[str, DataFrame]:
    """Fully refresh models in dependency order and publish them in a single commit."""
    by_name = {model.name: model for model in models}
    sorter = TopologicalSorter({model.name: model.refs for model in models})
    sorter.prepare()
    model_dfs: dict[str, DataFrame] = {}
    with store.transaction() as txn:

        def build_model(name: str) -> DataFrame:
            model = by_name[name]
            df = model.select(*(model_dfs[ref] for ref in model.refs))
            return df if model.is_view else txn.replace(name, df)

        while ready := sorter.get_ready():
            model_dfs.update(
                zip(ready, parallel_map(store.spark, build_model, ready), strict=True)
            )
            sorter.done(*ready)
    return model_dfs


def read_models(snapshot: Snapshot, models: Sequence[Model]) -> dict[str, DataFrame]:
    """Return built models by name, reading tables from the snapshot and recomputing views."""
    by_name = {model.name: model for model in models}

    def read_model(name: str) -> DataFrame:
        model = by_name[name]
        return (
            model.select(*map(read_model, model.refs))
            if model.is_view
            else snapshot.read(name)
        )

    return {name: read_model(name) for name in by_name}


def run_model_tests(
    models: Sequence[Model], model_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the data tests for all models and return one report row per test."""
    return run_suite({model.name: model.tests for model in models}, model_dfs)
