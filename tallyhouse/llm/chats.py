"""Format chat logs as training text.

Services often log a conversation again after every reply, so the log also contains each of its
prefixes. Rolling hashes over the turns identify these snapshots, and only conversations that are
not a prefix of a longer one are rendered as ChatML.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    isnull,
    length,
    lit,
    lower,
    md5,
    replace,
    size,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.operators.joins import join_salted
from tallyhouse.operators.ordering import nulls_last, with_running_totals
from tallyhouse.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_KEY_TYPE = "struct<conv_id: bigint, turn: bigint, digest: string>"


def format_chats(turns: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Render the maximal conversations in a chat log (`conv_id`, `turn`, `role`, `text`).

    Returns `conv_id`, `part`, `n_turns`, `text`, and the `assistant_spans` to train on, as code
    point offsets. Conversations longer than `turns_per_part` are split into parts numbered from 0.

    Identical conversations are deduplicated, keeping the smallest id. Rows with a null id form one
    conversation, which sorts last. Duplicate rows count once. Null turn numbers sort last, and
    ties are broken by digest. A null role becomes `unknown` and null text is treated as empty.
    Text is never truncated, and embedded turn markers are escaped. Other columns are ignored, and
    empty input yields empty output.
    """
    rendered_turns = _render_turns(turns)
    numbered = _number_turns(rendered_turns.select("key").distinct())
    maximal_turns = join_salted(
        numbered, _find_maximal_conversations(numbered), "conversation", "left_semi"
    )
    part = floor((col("place") - 1) / turns_per_part).alias("part")
    parts = (
        rendered_turns.dropDuplicates(["key"])
        .join(maximal_turns, "key")
        .groupBy(col("key.conv_id").alias("conv_id"), part)
        .agg(
            sort_array(collect_list(struct("place", "role", "rendered"))).alias("turns")
        )
    )
    return parts.select(
        "conv_id",
        "part",
        size("turns").cast("bigint").alias("n_turns"),
        array_join("turns.rendered", "").alias("text"),
        _assistant_spans(col("turns")).alias("assistant_spans"),
    )


def _render_turns(turns: DataFrame) -> DataFrame:
    def escape_markers(text: Column) -> Column:
        return replace(text, lit("<|im_"), lit("< |im_"))

    role = escape_markers(coalesce(lower(trim("role")), lit("unknown")))
    parts = (
        lit(TURN_START),
        role,
        lit("\n"),
        escape_markers(text_or_empty()),
        lit(f"{TURN_END}\n"),
    )
    df = turns.select(
        "conv_id", "turn", role.alias("role"), concat(*parts).alias("rendered")
    )
    key = struct("conv_id", "turn", md5("rendered")).cast(_TURN_KEY_TYPE).alias("key")
    return df.select(key, "role", "rendered")


def _number_turns(keys: DataFrame) -> DataFrame:
    """Number each conversation's turns from 1, without forcing a long one into a single task."""
    conversation = struct(isnull("key.conv_id").alias("has_no_id"), "key.conv_id")
    keys = materialize(keys.withColumn("conversation", conversation), "turns")
    order_by = [*nulls_last("key.turn"), col("key.digest")]
    numbered = with_running_totals(keys, ["conversation"], order_by, {"place": lit(1)})
    return materialize(numbered, "placed-turns")


def _find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a prefix of a longer one.

    A prefix hash is the running sum of its turn hashes, each of which includes the turn's position.
    """
    hashes = {
        name: xxhash64(lit(name), "place", "key.digest").cast("decimal(20, 0)")
        for name in ("high", "low")
    }
    running_totals = with_running_totals(
        turns,
        ["conversation"],
        [col("place")],
        {**hashes, "seen": lit(1)},
        {"length": "seen"},
    )
    is_complete = (col("seen") == col("length")).alias("is_whole")
    prefixes = running_totals.select(
        "conversation", struct(*hashes).alias("prefix"), is_complete
    )
    prefixes = materialize(prefixes, "prefixes")

    conversations = (
        prefixes.filter("is_whole").groupBy("prefix").agg(F.min("conversation"))
    )
    proper_prefixes = prefixes.filter("NOT is_whole").select("prefix").distinct()
    return (
        conversations.join(proper_prefixes, "prefix", "left_anti")
        .drop("prefix")
        .toDF("conversation")
    )


def _assistant_spans(turns: Column) -> Column:
    """Return the span of each assistant reply, from its first character through its end marker."""
    header_length = len(f"{TURN_START}assistant\n")

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc.length + length(turn.rendered)
        span = struct(
            (acc.length + header_length).alias("start"), (end - 1).alias("end")
        )
        spans = when(turn.role == "assistant", array_append(acc.spans, span))
        return struct(end.alias("length"), coalesce(spans, acc.spans).alias("spans"))

    acc_type = "struct<length: int, spans: array<struct<start: int, end: int>>>"
    return aggregate(
        turns, struct(lit(0), array()).cast(acc_type), accumulate_spans
    ).spans
