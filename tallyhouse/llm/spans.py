"""Extract and remove UTF-8 byte ranges from document text."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline_outer,
    length,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tallyhouse.llm.corpus import select_distinct_texts, text_or_empty, join_on_doc_key
from tallyhouse.llm.expressions import byte_range, let


def read_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the `bytes` of each distinct span (`doc`, `start`, `end`), shuffling each text once."""
    span_cols = [name for name in spans.columns if name != "doc"]
    spans_by_doc = spans.groupBy("doc").agg(
        sort_array(collect_set(struct(*span_cols))).alias("spans")
    )

    def add_span_bytes(data: Column) -> Column:
        return transform(
            "spans",
            lambda span: span.withField(
                "bytes", byte_range(data, span.start, span.end)
            ),
        )

    spans_with_bytes = let(col("text").cast("binary"), add_span_bytes)
    return (
        select_distinct_texts(docs)
        .join(spans_by_doc, "doc")
        .select("doc", inline_outer(spans_with_bytes))
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove possibly overlapping spans (`doc`, `start`, `end`) from their documents.

    Adds `removed_spans` (merged and sorted), `n_removed` and `kept_bytes`.
    """
    sorted_spans = sort_array(collect_list(struct("start", "end"))).alias(
        "removed_spans"
    )
    joined = join_on_doc_key(docs, merge_spans(spans).groupBy("doc").agg(sorted_spans))
    empty_spans = array().cast(joined.schema["removed_spans"].dataType)
    removed_spans = coalesce("removed_spans", empty_spans)

    def concat_kept_bytes(data: Column) -> Column:
        starts = array_prepend(removed_spans["end"], 0)
        ends = array_append(removed_spans["start"], length(data))
        # array_join only accepts strings. The casts do not alter the bytes.
        parts = zip_with(
            starts, ends, lambda start, end: byte_range(data, start, end).cast("string")
        )
        return array_join(parts, "").cast("binary")

    return joined.withColumns(
        {
            "removed_spans": removed_spans,
            "n_removed": aggregate(
                removed_spans,
                lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ),
            "kept_bytes": let(text_or_empty().cast("binary"), concat_kept_bytes),
        }
    )


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent spans (`doc`, `start`, `end`), with `aggregates` per group."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(running_window))
        .groupBy("doc", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("run")
    )
