"""Corpus CLI commands. Inputs are Parquet tables; `--output` saves a result for the next step."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from tallyhouse.errors import UsageError
from tallyhouse.llm import (
    chats,
    decontamination,
    near_duplicates,
    packing,
    paragraphs,
    sharding,
)
from tallyhouse.llm.quality_rules import filter_by_quality
from tallyhouse.llm.repeated_windows import remove_repeated_windows
from tallyhouse.llm.similar import EditSimilarity, Jaccard
from tallyhouse.llm.surrogates import SECRET_CONFIG_KEY, pseudonymize_pii
from tallyhouse.llm.tokens import SEQUENCE_LENGTH, tokenize_pieces
from tallyhouse.llm.url_filter import UrlRule, classify_urls, train_url_model


def train_urls(spark: SparkSession, labelled: str, model: str) -> None:
    """Train the URL classifier on a table of `url` and `is_blocked`; save it to a new directory."""
    train_url_model(spark.read.parquet(labelled)).save(model)


def filter_urls(
    spark: SparkSession,
    pages: str,
    model: str,
    allow: Sequence[str] = (),
    block: Sequence[str] = (),
) -> DataFrame:
    """Keep the pages whose `url` is allowed. Each rule is a host with an optional path prefix."""
    rules = [
        UrlRule(verdict, rule.partition("/")[0], "".join(rule.partition("/")[1:]))
        for verdict, raw_rules in (("allow", allow), ("block", block))
        for rule in raw_rules
    ]
    classified = classify_urls(
        spark.read.parquet(pages), PipelineModel.load(model), rules
    )
    return classified.filter(col("verdict") == "allow")


def filter_quality(spark: SparkSession, docs: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return filter_by_quality(spark.read.parquet(docs))


def drop_copies(spark: SparkSession, docs: str, similarity: float = 0.8) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    method = near_duplicates.OrderMinHash(EditSimilarity(similarity))
    return near_duplicates.drop_near_duplicates(spark.read.parquet(docs), method)


def cut_paragraphs(
    spark: SparkSession, docs: str, similarity: float = 0.8
) -> DataFrame:
    """Remove duplicate paragraphs and passages, keeping the first occurrence."""
    method = paragraphs.ParagraphMinHash(Jaccard(similarity))
    return paragraphs.remove_repeated_paragraphs(spark.read.parquet(docs), method)


def cut_repeats(spark: SparkSession, docs: str, depth: int = 100) -> DataFrame:
    """Remove substrings of `depth` bytes that occurred earlier. Split characters become U+FFFD."""
    cleaned = remove_repeated_windows(spark.read.parquet(docs), depth)
    text = make_valid_utf8(col("kept_bytes").cast("string"))
    return cleaned.withColumn("text", text).drop("kept_bytes")


def decontaminate(spark: SparkSession, docs: str, benchmark: str) -> DataFrame:
    """Drop the documents that leak a benchmark item."""
    return decontamination.drop_contaminated(
        *map(spark.read.parquet, (docs, benchmark))
    )


def anonymize(spark: SparkSession, docs: str) -> DataFrame:
    """Replace PII with surrogate values. Requires spark.tallyhouse.surrogates.secret."""
    if not spark.conf.get(SECRET_CONFIG_KEY, None):
        raise UsageError(
            f"set {SECRET_CONFIG_KEY} to the key that the surrogates are drawn with"
        )
    return pseudonymize_pii(spark.read.parquet(docs))


def format_chats(spark: SparkSession, turns: str) -> DataFrame:
    """Render a chat log as ChatML, dropping snapshots that are prefixes of longer conversations."""
    return chats.format_chats(spark.read.parquet(turns))


def pack(
    spark: SparkSession,
    docs: str,
    tokenizer_file: str | None = None,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    pieces = tokenize_pieces(spark.read.parquet(docs), tokenizer_file, length, end_id)
    return packing.assemble_sequences(packing.pack_pieces(pieces, length))


def shard(
    spark: SparkSession, docs: str, maps: str, target: str, shards: int = 16
) -> None:
    """Save a rebalanced version of the shard map and write the documents partitioned by shard."""
    sharded = sharding.shard_documents(spark.read.parquet(docs), maps, shards)
    sharded.hint("rebalance", "virtual_slot").write.partitionBy("shard").parquet(target)
