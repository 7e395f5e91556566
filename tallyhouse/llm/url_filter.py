"""Allow or block URLs using explicit rules, falling back to a character n-gram classifier."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from tallyhouse.errors import UsageError
from tallyhouse.llm.expressions import ascii_lower

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def train_url_model(
    labelled_urls: DataFrame, hash_buckets: int = 1 << 17, penalty: float = 1e-3
) -> PipelineModel:
    """Fit a logistic regression on the hashed 3- to 5-grams of hosts and paths.

    `labelled_urls` has `url` and the boolean `is_blocked`; rows with a null in either are dropped.
    N-gram features are binary, with separate weights for the host and the path.
    """
    label = col("is_blocked").cast("double").alias("label")
    non_null_df = labelled_urls.dropna(subset=["url", "is_blocked"])
    examples = _with_ngrams(non_null_df.select(*_parse_host_and_path(), label))
    if examples.select("label").distinct().count() < 2:
        raise UsageError("training needs both allowed and blocked URLs")
    stages = [
        HashingTF(
            numFeatures=hash_buckets,
            binary=True,
            inputCol="grams",
            outputCol="features",
        ),
        LogisticRegression(regParam=penalty, standardization=False, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(examples)


def classify_urls(
    pages: DataFrame,
    model: PipelineModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, the `verdict` and the model's `block_probability`.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches,
    the model's prediction is used. A null URL, or one without `://`, has an empty host and path and
    gets the model's prior. URLs are never truncated, and rows are classified independently.
    Existing columns with the five output names are overwritten, and empty input returns no rows.
    """
    output_cols = ["host", "path", "rule", "verdict", "block_probability"]
    parsed = pages.drop(*output_cols).select(
        struct("*").alias("row"), *_parse_host_and_path()
    )
    probability = vector_to_array(col("probability"))[1]

    rule_name = lit(None).cast("string")
    verdict = when(probability > threshold, "block").otherwise("allow")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rule_matches = [
        (rule, rule.fits(col("host"), col("path"))) for rule in sorted_rules
    ]
    rule_name = coalesce(
        *(when(is_match, rule.name) for rule, is_match in rule_matches), rule_name
    )
    verdict = coalesce(
        *(when(is_match, rule.verdict) for rule, is_match in rule_matches), verdict
    )

    result_exprs = {
        "rule": rule_name,
        "verdict": verdict,
        "block_probability": probability,
    }
    return (
        model.transform(_with_ngrams(parsed))
        .withColumns(result_exprs)
        .select("row.*", *output_cols)
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return ascii_lower(host).alias("host"), path.alias("path")


def _with_ngrams(parsed: DataFrame) -> DataFrame:
    def extract_ngrams(col_name: str) -> Column:
        # Normalize separators so that a word yields the same n-grams in any position.
        normalized = regexp_replace(
            concat(lit("."), lower(col_name), lit(".")), "[-_./]+", "."
        )
        patterns = (lit(f"(?s)(?=(.{{{length}}})).") for length in _NGRAM_LENGTHS)
        return concat(
            *(regexp_extract_all(normalized, pattern, 1) for pattern in patterns)
        )

    path_ngrams = transform(
        extract_ngrams("path"), lambda ngram: concat(lit("/"), ngram)
    )
    return parsed.withColumn("grams", concat(extract_ngrams("host"), path_ngrams))
