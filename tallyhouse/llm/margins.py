"""Extend matched spans to the boundaries of the duplicate passage that contains them.

Only parts of each text are indexed, so matches fall short of a duplicate passage's boundaries.
The margins (adjacent text) of each run of matches are compared word by word with those of the first
occurrence. This takes two comparisons per run, regardless of the number of duplicates.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, least, lit, struct, when

from tallyhouse.llm.corpus import DOC_FIELD
from tallyhouse.llm.spans import merge_spans, read_spans
from tallyhouse.operators.joins import join_salted
from tallyhouse.sources.scratch import materialize, temporarily_stored

_BACKWARD, _FORWARD = -1, 1
_WORD = re.compile(rb"\S+")
_LINE_BREAK = re.compile(rb"\s*\n")


def extend_matches(docs: DataFrame, matches: DataFrame, reach: int) -> DataFrame:
    """Return spans (`doc`, `start`, `end`) covering the matches and adjacent matching words.

    Each match is a span paired with the span of its `first` occurrence. A run of matches is
    extended by whole words, up to `reach` bytes on each side. It is not extended where it ends at
    a line break, so the next paragraph never loses a word that matches by coincidence.
    """
    boundaries = array(
        _aggregate_margin("start", _BACKWARD, reach),
        _aggregate_margin("end", _FORWARD, reach),
    )
    runs = materialize(merge_spans(matches, boundaries.alias("edges")), "matched-runs")
    boundaries = runs.select(inline("edges"))

    margin_bytes = read_spans(docs, boundaries.select(inline(array("own", "original"))))
    margin_bytes = margin_bytes.select(
        struct("doc", "start", "end").alias("margin"), "bytes"
    )
    with temporarily_stored(margin_bytes, "margins") as margins:
        pairs = boundaries.join(margins.toDF("own", "own_bytes"), "own")
        originals = margins.toDF("original", "original_bytes")
        pairs = join_salted(pairs, originals, "original", like=boundaries)
        compared = pairs.select(
            "own.*", "step", "own_bytes", "original_bytes"
        ).mapInArrow(
            partial(_compare_margins, reach),
            f"{DOC_FIELD}, start int, end int, step int, equal int",
        )
        is_forward = col("step") == _FORWARD
        match_length = col("equal")
        start = when(is_forward, col("start")).otherwise(col("end") - match_length)
        extensions = compared.filter(match_length > 0).select(
            "doc", start, start + match_length
        )
        return materialize(runs.drop("edges").union(extensions), "repeats")


def _aggregate_margin(side: str, step: int, reach: int) -> Column:
    """Aggregate a run's matches into its `own` and `original` margin spans on one side."""

    def build_margin(doc: Column, offset: Column) -> Column:
        limit = greatest(offset + step * reach, lit(0))
        bounds = least(offset, limit).alias("start"), greatest(offset, limit).alias(
            "end"
        )
        return struct(doc.alias("doc"), *bounds)

    outermost = F.max(struct((col(side) * step).alias("place"), "first"))
    own = build_margin(col("doc"), outermost["place"] * step)
    original = build_margin(outermost["first"]["doc"], outermost["first"][side])
    return struct(lit(step).alias("step"), own.alias("own"), original.alias("original"))


def _compare_margins(
    reach: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (
            batch[name].to_pylist() for name in ("own_bytes", "original_bytes", "step")
        )
        match_lengths = pa.array(
            map(partial(_count_matching_bytes, reach), *columns), pa.int32()
        )
        yield batch.select(["doc", "start", "end", "step"]).append_column(
            "equal", match_lengths
        )


def _count_matching_bytes(reach: int, own: bytes, original: bytes, step: int) -> int:
    """Count the bytes of `own` whose words match `original`, scanning outward from the run."""
    own = own[::step]
    original = original[::step]
    match_length = 0
    if _LINE_BREAK.match(own):
        return 0
    for pair in zip(_WORD.finditer(own), _WORD.finditer(original)):
        is_truncated = any(word.end() == reach for word in pair)
        if is_truncated or len({word[0][::step].decode().lower() for word in pair}) > 1:
            break
        match_length = pair[0].end()
    return match_length
