"""Corpus table schemas and the document key used to join results back to documents.

Ids may be null or duplicated, so the key combines the id with a hash of the text. Rows with the
same key are treated as one document and get the same result. Documents are ordered by id, nulls
last, then by hash. Null text is treated as empty throughout.

Operators that compare documents scan their input more than once, so it should be materialized.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

from tallyhouse.operators.joins import join_salted
from tallyhouse.sources.tables import ParquetFolder

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_DOC_TYPE = "struct<has_no_id: boolean, id: bigint, text_hash: bigint>"
DOC_FIELD = f"doc {_DOC_TYPE}"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `CORPUS_TABLES` from a Parquet directory."""
    return spark.read.schema(CORPUS_TABLES[name]).parquet(
        ParquetFolder(spark, data_dir).path(name)
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def doc_key() -> Column:
    """Return `doc`, the non-null key that identifies and orders documents."""
    key = struct(isnull("doc_id"), "doc_id", xxhash64(text_or_empty()))
    # The cast also makes the fields nullable to match stored keys, so joins avoid an extra shuffle.
    return key.cast(_DOC_TYPE).alias("doc")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return `doc` and `text` for every row."""
    return docs.select(doc_key(), text_or_empty().alias("text"))


def select_distinct_texts(docs: DataFrame) -> DataFrame:
    """Return `doc` and `text`, deduplicated by key. A later join on `doc` reuses the shuffle."""
    return select_keyed_texts(docs).dropDuplicates(["doc"])


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `docs` with `results` (unique by `doc`), whose columns replace any of the same name."""
    result_cols = [name for name in results.columns if name != "doc"]
    keyed = docs.drop(*result_cols).select(doc_key(), struct("*").alias("row"))
    ids = docs.select(struct(col("doc_id").cast("bigint").alias("id")).alias("doc"))
    return join_salted(keyed, results, "doc", how, ids, spot_by="doc.id").select(
        "row.*", *result_cols
    )
