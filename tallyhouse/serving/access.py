"""Table access for analysts: list tables, select from one, or run ad hoc SQL across them."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tallyhouse.errors import UsageError
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.sources import files
from tallyhouse.sources.store import Snapshot
from tallyhouse.sources.tables import SHOP_TABLES, ParquetFolder, Shop
from tallyhouse.warehouse.orders import enrich_orders, stage_orders
from tallyhouse.warehouse.revenue import category_revenue, customer_revenue

DEFAULT_ROW_LIMIT = 10_000

_MODELS = {
    "orders_enriched": lambda shop, as_of: enrich_orders(shop),
    "stg_orders_enriched": lambda shop, as_of: stage_orders(enrich_orders(shop)),
    "revenue_by_customer": customer_revenue,
    "revenue_by_category": category_revenue,
}


@dataclass(frozen=True)
class Workspace:
    """Provides access to source tables, models computed from them on demand, and warehouse tables.

    A warehouse table takes precedence over a model with the same name.
    """

    source: ParquetFolder
    as_of: date
    warehouse: Snapshot | None = None

    def list_tables(self) -> dict[str, list[str]]:
        """Return the available table names, grouped by schema."""
        file_names = files.list_names(self.source.spark, self.source.folder)
        source_tables = [
            name for name in SOURCE_TABLES if f"{name}.parquet" in file_names
        ]
        return {
            "warehouse": self.warehouse.table_names() if self.warehouse else [],
            "model": list(_MODELS) if set(SHOP_TABLES) <= set(source_tables) else [],
            "source": source_tables,
        }

    def table(self, name: str) -> DataFrame:
        """Return a table by name, or raise `UsageError` if it is unknown."""
        tables_by_schema = self.list_tables()
        if name in tables_by_schema["warehouse"]:
            return self.warehouse.read(name)
        if name in tables_by_schema["model"]:
            return _MODELS[name](Shop.read(self.source), self.as_of)
        if name in tables_by_schema["source"]:
            return self.source.read(name)
        raise UsageError(f"unknown table {name!r}; there are {tables_by_schema}")

    def select(
        self,
        name: str,
        columns: Sequence[str] = (),
        where: str | None = None,
        limit: int | None = DEFAULT_ROW_LIMIT,
    ) -> DataFrame:
        """Select columns (all by default) from a table, with an optional SQL filter and row limit."""
        df = self.table(name)
        if unknown_columns := [
            column for column in columns if column not in df.columns
        ]:
            raise UsageError(f"{name} has no column {', '.join(unknown_columns)}")
        try:
            df = df.filter(where) if where else df
        except AnalysisException as error:
            raise UsageError(f"cannot filter {name}: {error.getMessage()}") from error
        df = df.select(*columns) if columns else df
        return df if limit is None else df.limit(limit)

    def query(self, sql: str) -> DataFrame:
        """Run a SQL query that references tables by their names in `list_tables`.

        Referenced tables are bound as CTEs, so the session's existing views are unaffected. The
        SQL is wrapped in parentheses, where only a query is valid, so DDL and DML statements are
        rejected.
        """
        tokens = set(re.findall(r"\w+", sql.lower()))
        available_tables = set().union(*self.list_tables().values())
        referenced_tables = sorted(
            name for name in available_tables if name.lower() in tokens
        )
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_tables
        )
        query = f"(\n{sql.strip().rstrip(';')}\n)"
        if referenced_tables:
            query = f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}")
        try:
            return self.source.spark.sql(
                query, **{name: self.table(name) for name in referenced_tables}
            )
        except AnalysisException as error:
            raise UsageError(f"cannot run the query: {error.getMessage()}") from error
