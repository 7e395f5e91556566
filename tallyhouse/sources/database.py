"""JDBC source and sink for relational databases."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.schemas import SOURCE_TABLES


@dataclass(frozen=True)
class Database:
    """A database accessed over JDBC. Its driver JAR must be on Spark's classpath.

    `options`, such as `user` and `password`, are passed to Spark's JDBC source. `connections`
    limits parallel reads or writes per table. `table_names` maps logical to physical table names.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    table_names: Mapping[str, str] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        """Read a source table in parallel by id range and cast it to its declared schema."""
        schema = SOURCE_TABLES[name]
        key = schema.names[0]
        table = self.table_names.get(name, name)
        bounds_query = f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table}"
        low, high = self._load(query=bounds_query).first()
        partition_options = {}
        if low is not None and schema[key].dataType.typeName() == "long":
            partition_options = dict(
                partitionColumn=key,
                lowerBound=low,
                upperBound=high,
                numPartitions=self.connections,
            )
        df = self._load(dbtable=table, **partition_options)
        return df.select(*(col(f.name).cast(f.dataType).alias(f.name) for f in schema))

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Truncate and reload tables, preserving their keys, indexes and grants.

        Each task commits separately, so readers can see a partial load. Rerun after a failure.
        """
        for name, df in tables.items():
            df.write.format("jdbc").mode("overwrite").options(
                **self._options(
                    dbtable=self.table_names.get(name, name),
                    truncate=True,
                    batchsize=10_000,
                    numPartitions=self.connections,
                )
            ).save()

    def _load(self, **options: object) -> DataFrame:
        reader = self.spark.read.format("jdbc")
        return reader.options(**self._options(fetchsize=10_000, **options)).load()

    def _options(self, **options: object) -> dict[str, object]:
        return {"url": self.url, **options, **self.options}
