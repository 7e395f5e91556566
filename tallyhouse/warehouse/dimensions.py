"""Dimension tables, with incremental and full-refresh surrogate key assignment."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from tallyhouse.operators.ordering import nulls_last, with_row_number
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Snapshot, Transaction
from tallyhouse.sources.tables import Shop
from tallyhouse.warehouse.orders import with_customer, with_product, exclude_cancelled


@dataclass(frozen=True)
class Dimension:
    """A table with a surrogate `key` for each distinct combination of `attributes`."""

    table: str
    key: str
    attributes: list[str]

    def add_new_members(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Insert the members in `df` that are not yet in the dimension, and return all members.

        Attributes must not be null. Surrogate keys are stable, and new keys are greater than all
        existing ones. Keys are not consecutive because each task generates its own IDs.
        """
        txn.append(self.table, self._new_members(txn, df))
        return txn.read(self.table)

    def members_of(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        """Return only the members in `df`, reusing existing keys and generating keys for new members."""
        new_members = self._new_members(snapshot, df)
        if self.table not in snapshot:
            return new_members
        natural_keys = df.select(*self.attributes).distinct()
        return new_members.unionByName(
            snapshot.read(self.table).join(natural_keys, self.attributes, "left_semi")
        )

    def _new_members(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        members = df.select(*self.attributes).distinct()
        max_key = 0
        if self.table in snapshot:
            existing_members = snapshot.read(self.table)
            members = members.join(existing_members, self.attributes, "left_anti")
            max_key = existing_members.agg(F.max(self.key)).first()[0] or 0
        surrogate_key = monotonically_increasing_id() + max_key + 1
        return members.select(surrogate_key.alias(self.key), *self.attributes)

    def renumbered(self, df: DataFrame) -> DataFrame:
        """Return the members in `df` with sequential keys from 1, in attribute order with nulls last.

        Keys are deterministic for a given set of members, but adding a member shifts later keys.
        """
        members = materialize(df.select(*self.attributes).distinct(), "members")
        numbered = with_row_number(members, nulls_last(*self.attributes), self.key)
        return numbered.select(self.key, *self.attributes)


DIM_CUSTOMER = Dimension("dim_customer", "customer_key", ["customer_name", "country"])
DIM_PRODUCT = Dimension("dim_product", "product_key", ["product_name", "category"])
DIM_DEVICE = Dimension("dim_devices", "device_key", ["sensor_id", "location"])


def get_members_with_orders(shop: Shop, dimension: Dimension) -> DataFrame:
    """Return the attributes of the customers or products referenced by non-cancelled orders."""
    orders = exclude_cancelled(shop.orders)
    if dimension == DIM_CUSTOMER:
        return with_customer(orders.select("customer_id").distinct(), shop.customers)
    return with_product(orders.select("product_id").distinct(), shop.products)
