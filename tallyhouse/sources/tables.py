"""Source tables, read from a folder of Parquet files or from a database."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.schemas import SOURCE_TABLES

SHOP_TABLES = ("raw_orders", "shop_customers", "shop_products")


class Source(Protocol):
    """Interface for reading tables by name."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...


class Target(Protocol):
    """Interface for overwriting tables by name in a table store or database."""

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> object: ...


@dataclass(frozen=True)
class ParquetFolder:
    """A folder with one Parquet file or folder per source table, named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SOURCE_TABLES[name]).parquet(self.path(name))


@dataclass(frozen=True)
class SnapshotSource:
    """A point-in-time view of the shop: the customer snapshot for `day` and orders loaded by then."""

    source: Source
    day: date

    @property
    def spark(self) -> SparkSession:
        return self.source.spark

    def read(self, name: str) -> DataFrame:
        """Read a table. `shop_customers` is empty if there is no snapshot for `day`."""
        if name == "shop_customers":
            snapshot_df = self.source.read("customer_snapshots").filter(
                col("load_date") == self.day
            )
            return snapshot_df.drop("load_date").distinct()
        df = self.source.read(name)
        return df.filter(col("load_date") <= self.day) if name == "raw_orders" else df


@dataclass(frozen=True)
class Shop:
    """The three shop tables that most jobs take as input."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame

    @classmethod
    def read(cls, source: Source) -> "Shop":
        """Read the three tables from a source."""
        return cls(*(source.read(name) for name in SHOP_TABLES))

    def with_orders(self, orders: DataFrame) -> "Shop":
        """Return a copy with the orders replaced."""
        return Shop(orders, self.customers, self.products)

    def tables(self) -> dict[str, DataFrame]:
        """Return the three tables, keyed by source table name."""
        return dict(
            zip(SHOP_TABLES, (self.orders, self.customers, self.products), strict=True)
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table from a Parquet folder."""
    return ParquetFolder(spark, data_dir).read(name)


def read_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Read the three shop tables from a Parquet folder."""
    return Shop.read(ParquetFolder(spark, data_dir))
