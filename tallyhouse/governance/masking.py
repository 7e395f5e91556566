"""Create table copies with the columns flagged as PII in the catalog masked."""

import secrets
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from tallyhouse.functions.text import hmac_sha256
from tallyhouse.governance.catalog import get_pii_columns
from tallyhouse.sources import files
from tallyhouse.sources.store import TableStore

SECRET_CONFIG_KEY = "spark.tallyhouse.masking.secret"


def get_or_create_secret(spark: SparkSession, folder: str) -> str:
    """Return the secret stored in `folder`, generating a random one on first use."""
    path = f"{folder}/masking.key"
    if not files.exists(spark, path):
        files.make_private_folder(spark, folder)
        files.publish_text(spark, path, secrets.token_hex())
    return files.read_text(spark, path)


def get_columns_to_mask(df: DataFrame, table: str, datasets: DataFrame) -> list[str]:
    """Return the sorted columns of `df` flagged as PII by any catalog entry named `table`."""
    pii_columns = get_pii_columns(datasets.filter(col("name") == table)).select(
        "column_name"
    )
    matches = (
        pii_columns.filter(col("column_name").isin(df.columns)).distinct().collect()
    )
    return sorted(row.column_name for row in matches)


def publish_masked(
    store: TableStore,
    df: DataFrame,
    table: str,
    datasets: DataFrame,
    secret: str,
    exempt_columns: Collection[str] = (),
) -> DataFrame:
    """Write a masked copy to `<table>_masked`, listing the masked columns in `masked_columns`.

    Values are replaced with a keyed hash (HMAC), stored as a string regardless of column type.
    Masking is deterministic, so joins and counts still work, but a guessed value can't be
    verified without the secret. PII columns stay unmasked only if listed in `exempt_columns`.
    """
    columns = get_columns_to_mask(df.drop(*exempt_columns), table, datasets)
    mask_exprs = {}
    for column in columns:
        is_timestamp = dict(df.dtypes)[column] == "timestamp"
        value = unix_micros(column) if is_timestamp else col(column)
        mask_exprs[column] = hmac_sha256(value.cast("string"), secret.encode())
    mask_exprs["masked_columns"] = lit(columns).cast("array<string>")
    return store.replace(f"{table}_masked", df.withColumns(mask_exprs))
