"""Resolve location strings (folder paths, JDBC URLs and Kafka URLs) to sources and targets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import UsageError
from tallyhouse.sources.database import Database
from tallyhouse.sources.feeds import read_file_stream, read_kafka_stream, kafka_options
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import ParquetFolder, Source, Target

# Spark config prefixes for JDBC options, such as the password, and for table name mappings.
# Reading these from the config keeps credentials off the command line.
JDBC_OPTION_PREFIX = "spark.tallyhouse.jdbc.option."
JDBC_TABLE_PREFIX = "spark.tallyhouse.jdbc.table."

_KAFKA_SCHEME = "kafka://"


def open_source(spark: SparkSession, location: str) -> Source:
    """Open a folder of Parquet source tables, or a database at a `jdbc:` URL."""
    is_database = location.startswith("jdbc:")
    return (
        _open_database(spark, location)
        if is_database
        else ParquetFolder(spark, location)
    )


def open_target(spark: SparkSession, location: str) -> Target:
    """Open a table store, or a database at a `jdbc:` URL."""
    is_database = location.startswith("jdbc:")
    return (
        _open_database(spark, location) if is_database else TableStore(spark, location)
    )


def read_topic_stream(
    spark: SparkSession,
    location: str,
    batch_size: int | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """Stream sensor messages from a folder, or from `kafka://<servers>/<topic>`.

    `batch_size` limits the files or Kafka records per micro-batch. `since` lets a new Kafka
    consumer skip older records; a folder is always read in full.
    """
    if location.startswith(_KAFKA_SCHEME):
        return read_kafka_stream(
            spark, kafka_options(*parse_kafka_url(location), since, batch_size)
        )
    return read_file_stream(spark, location, "sensor_messages", batch_size)


def parse_kafka_url(location: str) -> tuple[str, str]:
    """Parse `kafka://<servers>/<topic>` into bootstrap servers and a topic."""
    servers, _, topic = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (location.startswith(_KAFKA_SCHEME) and servers and topic):
        raise UsageError(
            f"{location!r} is not of the form {_KAFKA_SCHEME}<servers>/<topic>"
        )
    return servers, topic


def _open_database(spark: SparkSession, url: str) -> Database:
    def get_settings(prefix: str) -> dict[str, str]:
        conf_items = spark.conf.getAll.items()
        return {
            key.removeprefix(prefix): value
            for key, value in conf_items
            if key.startswith(prefix)
        }

    return Database(
        spark,
        url,
        get_settings(JDBC_OPTION_PREFIX),
        table_names=get_settings(JDBC_TABLE_PREFIX),
    )
