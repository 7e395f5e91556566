"""Run, save and report on suites of data quality checks.

A suite maps table names to their checks. All row-level checks on a table are evaluated in a single
scan; only checks that need a column's distinct values add a pass over that column.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from tallyhouse.errors import QualityError
from tallyhouse.functions.text import true_condition_names
from tallyhouse.operators.joins import union_all
from tallyhouse.quality.checks import CHECK_TYPES, TODAY_COLUMN, Check
from tallyhouse.sources import files

log = logging.getLogger(__name__)

Suite = Mapping[str, Sequence[Check]]

_CHECK_KEY = ("table_name", "column_name", "rule")


def run_suite(
    suite: Suite,
    tables: Mapping[str, DataFrame],
    today: date | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a suite, and return one row per check, or per check and group if `by` is given.

    The report has `table_name`, `column_name`, `rule`, `evaluated`, `actual`, `passed` and
    `message`. A check on a missing column fails. Freshness checks require `today`.
    """
    reports = []
    for table_name, checks in suite.items():
        df = tables[table_name].withColumn(TODAY_COLUMN, lit(today).cast("date"))
        checks_by_scope = defaultdict(list)
        for check in checks:
            checks_by_scope[
                check.scope if _has_required_columns(check, df) else None
            ].append(check)
        for scope, scope_checks in checks_by_scope.items():
            prepared_df = (
                df if scope is None else scope_checks[0].prepare(df, by, tables)
            )
            reports.append(_evaluate_checks(table_name, prepared_df, scope_checks, by))
    return union_all(reports)


def _has_required_columns(check: Check, df: DataFrame) -> bool:
    return set(check.columns) <= set(df.columns)


def _evaluate_checks(
    table_name: str, df: DataFrame, checks: Sequence[Check], by: Sequence[str]
) -> DataFrame:
    def build_result(check: Check) -> Column:
        if _has_required_columns(check, df):
            actual = check.measure(df)
            evaluated = check.evaluated()
            passed = check.verdict(actual, evaluated)
            expected = check.expectation()
        else:
            actual = lit(None)
            evaluated = lit(0)
            passed = lit(False)
            expected = f"the columns {', '.join(check.columns)} to exist"
        return struct(
            lit(check.column).alias("column_name"),
            lit(check.rule).alias("rule"),
            evaluated.alias("evaluated"),
            actual.alias("actual"),
            passed.alias("passed"),
            lit(f"expected {expected}").alias("expected"),
            lit(check.unit).alias("unit"),
        )

    results = df.groupBy(*by).agg(array(*map(build_result, checks)).alias("results"))
    actual_message = concat(
        lit("found "), col("actual").cast("string"), lit(" "), "unit"
    )
    return results.select(*by, inline("results")).select(
        *by,
        lit(table_name).alias("table_name"),
        col("column_name").cast("string"),
        "rule",
        col("evaluated").cast("bigint"),
        col("actual").cast("bigint"),
        "passed",
        concat_ws(", ", "expected", actual_message).alias("message"),
    )


def split_by_checks(
    df: DataFrame, checks: Sequence[Check]
) -> tuple[DataFrame, DataFrame]:
    """Apply row-level checks, and return the valid rows and the invalid rows with `reasons`."""
    violations = {f"{c.column}_{c.rule}": c.offends(col(c.column)) for c in checks}
    is_invalid = reduce(or_, violations.values()).eqNullSafe(True)
    return df.filter(~is_invalid), df.filter(is_invalid).withColumn(
        "reasons", true_condition_names(violations)
    )


def suite_statistics(report: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarize a report per table or group, with pass/fail counts and the failed check names."""
    failed = ~col("passed")
    failed_name = when(failed, concat_ws("_", "column_name", "rule"))
    return report.groupBy(*by).agg(
        F.max(when(isnull("column_name"), col("evaluated"))).alias("row_count"),
        count("*").cast("int").alias("evaluated"),
        count_if("passed").cast("int").alias("successful"),
        count_if(failed).cast("int").alias("unsuccessful"),
        sort_array(collect_list(failed_name)).alias("failed_expectations"),
        bool_and("passed").alias("success"),
    )


def assert_all_passed(report: DataFrame) -> None:
    """Log a report with one row per check, then raise `QualityError` listing any failed checks."""
    failed_checks = []
    for result in report.orderBy(*_CHECK_KEY).collect():
        name = ".".join(filter(None, (result[column] for column in _CHECK_KEY)))
        log.info("%s %s: %s", "PASS" if result.passed else "FAIL", name, result.message)
        if not result.passed:
            failed_checks.append(name)
    if failed_checks:
        raise QualityError(failed_checks)


def write_markdown_report(report: DataFrame, path: str) -> None:
    """Write a report with one row per check as Markdown, listing failures first."""
    results = sorted(
        report.collect(), key=lambda r: (r.passed, r.table_name, r.column_name or "")
    )
    lines = [
        f"# {sum(result.passed for result in results)} of {len(results)} checks passed",
        "",
        "| Result | Table | Column | Rule | Detail |",
        "|---|---|---|---|---|",
    ]
    for result in results:
        status = "pass" if result.passed else "**FAIL**"
        cells = [
            status,
            result.table_name,
            result.column_name or "",
            result.rule,
            result.message,
        ]
        lines.append(
            "| " + " | ".join(cell.replace("|", r"\|") for cell in cells) + " |"
        )
    files.write_text(report.sparkSession, path, "\n".join(lines) + "\n")


def save_suite(spark: SparkSession, suite: Suite, path: str) -> None:
    """Write a suite as JSON so it can be edited or rerun elsewhere."""
    suite_config = {
        table: [{"kind": type(check).__name__, **asdict(check)} for check in checks]
        for table, checks in suite.items()
    }
    files.write_text(spark, path, json.dumps(suite_config, indent=2))


def load_suite(spark: SparkSession, path: str) -> Suite:
    """Read a suite in the JSON format written by `save_suite`."""
    suite_config = json.loads(files.read_text(spark, path))
    return {
        table: [CHECK_TYPES[config.pop("kind")](**config) for config in check_configs]
        for table, check_configs in suite_config.items()
    }
