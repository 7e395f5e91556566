"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, including extra columns with any name. Every stage
processes full texts of any length and returns an empty DataFrame for empty input.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_pieces
from tallyhouse.llm.quality_rules import filter_by_quality
from tallyhouse.llm.surrogates import pseudonymize_pii
from tallyhouse.llm.tokens import tokenize_pieces
from tallyhouse.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule.

    Null and empty texts count as too short. Each row is evaluated independently, on its text only.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of exact and near duplicates.

    The document with the smallest id is kept, with nulls ordered last. Identical rows collapse to
    one, and all null and empty texts form a single group.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the benchmark in `sf_dir`.

    Null and empty texts are kept. Rows with a null or duplicate id are evaluated independently.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def anonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars` for modified texts.

    No rows are dropped. Null and empty texts are unchanged, and duplicate rows get the same
    replacements.
    """
    count_col = f"n_replaced_{uuid4().hex}"
    n_chars = when(col(count_col) > 0, length("text")).otherwise(col("n_chars"))
    return (
        pseudonymize_pii(docs, count_as=count_col)
        .withColumn("n_chars", n_chars)
        .drop(count_col)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, their checksum and its assigned sequence.

    A null or empty text yields only the end token. Rows with a null or duplicate id are all packed.
    """
    return pack_pieces(tokenize_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", anonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared scratch."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
