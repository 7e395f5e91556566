"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, crc32, lit, octet_length, sha2, size

from tallyhouse.llm.chats import format_chats
from tallyhouse.llm.corpus import read_corpus, text_or_empty
from tallyhouse.llm.decontamination import mark_contaminated
from tallyhouse.llm.near_duplicates import mark_near_duplicates
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.paragraphs import remove_repeated_paragraphs
from tallyhouse.llm.quality_rules import (
    BASE_THRESHOLDS,
    COUNT_COLUMNS,
    evaluate_quality,
)
from tallyhouse.llm.repeated_windows import remove_repeated_windows
from tallyhouse.llm.sharding import shard_documents, with_positions
from tallyhouse.llm.surrogates import pseudonymize_pii
from tallyhouse.llm.tokens import tokenize_pieces
from tallyhouse.sources.scratch import new_scratch_path


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its class of exact and near duplicates."""
    marked = mark_near_duplicates(_read_texts(spark, data_dir))
    return marked.select("doc_id", "class_id", "class_size", "is_duplicate")


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogate values."""
    return pseudonymize_pii(_read_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and rule results. `base_failed` means too short or repetitive."""
    base_rules = lit([rule.name for rule in BASE_THRESHOLDS])
    base_failed = arrays_overlap("failed_rules", base_rules).alias("base_failed")
    evaluated = evaluate_quality(_read_texts(spark, data_dir))
    return evaluated.select(
        "doc_id",
        *COUNT_COLUMNS[:5],
        base_failed,
        "kept",
        *COUNT_COLUMNS[5:],
        "failed_rules"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items that contaminate each document."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return mark_contaminated(_read_texts(spark, data_dir), benchmark).drop("text")


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations, excluding any that are a prefix of another."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen paragraphs and passages removed."""
    cleaned = remove_repeated_paragraphs(_read_texts(spark, data_dir))
    n_spans = size("removed_spans").cast("bigint").alias("n_spans")
    return cleaned.select("doc_id", "text", "n_removed", n_spans)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and checksum."""
    pieces = tokenize_pieces(_read_texts(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 100-byte substrings and return per-document counts and checksums."""
    return remove_repeated_windows(_read_texts(spark, data_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Return each document's shard and its position within that shard (`slot`).

    `law` names the sharding strategy, which balances shards by byte size. `grown_shard` is null
    because the assignment after adding a shard requires a new map and can't be derived from the id.
    """
    docs = shard_documents(
        _read_texts(spark, data_dir), new_scratch_path(spark, "shard-map"), num_shards
    )
    manifest = docs.withColumn(
        "text_crc32", crc32(text_or_empty().cast("binary"))
    ).drop("text")
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    indexed = with_positions(manifest, "slot")
    return indexed.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")
