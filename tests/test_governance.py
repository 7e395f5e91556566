"""Tests for catalog registration, lineage, PII masking, erasure and retention."""

import json
import shutil
from pathlib import Path
from unittest.mock import DEFAULT, patch

import pytest

from tallyhouse.defaults import NOW, RUN_DATE
from tallyhouse.errors import JobError
from tallyhouse.functions.clock import DAY, HOUR
from tallyhouse.governance import (
    catalog,
    derivations,
    erasure,
    lineage,
    masking,
    queries,
    retention,
)
from tallyhouse.sensors.series import store_readings
from tallyhouse.serving.cache import Cache, build_customer_entries
from tallyhouse.sources import files
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import SHOP_TABLES, ParquetFolder, Shop, read_table
from tallyhouse.sql_specs import load_sql_spec
from tallyhouse.warehouse.orders import enrich_orders
from tallyhouse.warehouse.revenue import customer_revenue, rebuild_warehouse
from tallyhouse.warehouse.star import write_order_star
from tests.compare import assert_matches_sql
from tests.rows import (
    collect_sorted,
    make_source_df,
    later_run,
    listed,
    read_records,
    records,
    read_all_parquet_rows,
    stopped_at_commit,
    write_tables,
)


def test_register_writes_each_dataset_payload_to_listing_and_file(
    spark, data_dir, store
):
    listing = catalog.register(store, read_table(spark, data_dir, "catalog_datasets"))
    assert_matches_sql(
        listing.drop("payload"), load_sql_spec("catalog_listing"), data_dir
    )

    datasets = {
        row["dataset_id"]: row for row in read_records(data_dir, "catalog_datasets")
    }
    for entry in records(listing):
        dataset = datasets[entry["dataset_id"]]
        entity = json.loads(entry["payload"])["entity"]
        comment = json.loads(entity["attributes"].pop("comment"))
        assert comment == {
            "tags": dataset["tags"] or [],
            "sla_hours": entry["sla_hours"],
        }
        assert entity["typeName"] == "hive_table"
        assert entity["attributes"] == {
            "qualifiedName": entry["qualified_name"],
            "name": dataset["name"],
            "owner": dataset["owner"] or "",
            "description": dataset["description"] or "",
        }

    def normalize_json(payloads):
        return sorted(
            json.dumps(json.loads(payload), sort_keys=True) for payload in payloads
        )

    payload_dir = Path(store.latest().progress[catalog.PAYLOAD_FOLDER])
    lines = [
        line
        for path in payload_dir.glob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert normalize_json(lines) == normalize_json(listed(listing, "payload"))


def test_impact_analysis_stores_downstream_datasets(spark, store):
    runs = make_source_df(
        spark, "lineage_runs", *(dict(source_id=n, target_id=n + 1) for n in (1, 2))
    )
    lineage.analyse_impact(store, make_source_df(spark, "catalog_datasets"), runs)
    assert collect_sorted(store.read(lineage.DEPENDANTS_TABLE)) == [
        (1, 2, 1),
        (1, 3, 2),
        (2, 3, 1),
    ]


def test_trace_lineage_returns_upstream_and_downstream_datasets(spark):
    edges = [(1, 2), (2, 3), (3, 4), (1, 9)]
    runs = make_source_df(
        spark, "lineage_runs", *(dict(source_id=a, target_id=b) for a, b in edges)
    )
    datasets = make_source_df(
        spark, "catalog_datasets", dict(dataset_id=4, name="mart")
    )
    assert collect_sorted(
        lineage.trace_lineage(datasets, runs, dataset_id=2).drop("owner")
    ) == [
        (1, "upstream", 1, None),
        (3, "downstream", 1, None),
        (4, "downstream", 2, "mart"),
    ]


def test_masking_hides_pii_and_preserves_equality_and_nulls(spark, data_dir):
    pii_columns = {
        column["name"]
        for dataset in read_records(data_dir, "catalog_datasets")
        for column in dataset["column_list"] or []
        if dataset["name"] == "shop_customers" and column and column["is_pii"]
    } & {"name", "email", "country"}
    customers = sorted(
        read_records(data_dir, "shop_customers"), key=lambda c: c["customer_id"]
    )
    masked = records(queries.mask_pii(spark, data_dir).orderBy("customer_id"))

    assert all(row["masked_columns"] == sorted(pii_columns) for row in masked)
    for column in ("customer_id", "name", "email", "country", "created_at"):
        pairs = {(a[column], b[column]) for a, b in zip(customers, masked, strict=True)}
        assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
        for value, masked_value in pairs:
            assert (masked_value is None) == (value is None)
            assert (masked_value == value) == (
                value is None or column not in pii_columns
            )


def test_masking_is_deterministic_and_differs_across_secrets(spark, shop, store):
    entry = dict(name="customers", column_list=[dict(name="email", is_pii=True)])
    datasets = make_source_df(spark, "catalog_datasets", entry)
    # Dummy secrets for testing only.
    baseline, with_same_secret, with_other_secret = (
        collect_sorted(
            masking.publish_masked(
                store, shop.customers, "customers", datasets, secret
            ),
            "email",
        )
        for secret in ("one", "one", "two")
    )
    assert baseline == with_same_secret
    assert not set(baseline) & set(with_other_secret)


def test_pii_columns_of_any_type_are_masked_unless_exempt(spark, shop, store):
    pii_columns = [
        dict(name=name, is_pii=True)
        for name in ("order_id", "order_date", "total_amount")
    ]
    datasets = make_source_df(
        spark, "catalog_datasets", dict(name="orders", column_list=pii_columns)
    )
    masked = masking.publish_masked(
        store, shop.orders, "orders", datasets, "made up", ["order_id"]
    )
    row = masked.filter("order_id = 1").first()
    assert row.masked_columns == ["order_date", "total_amount"]
    assert len(row.order_date) == len(row.total_amount) == 64


def test_secret_is_created_once_per_directory_with_owner_only_access(spark, tmp_path):
    secret, reloaded, other_secret = (
        masking.get_or_create_secret(spark, str(tmp_path / name)) for name in "aab"
    )
    assert secret == reloaded != other_secret and len(secret) == 64
    assert (tmp_path / "a").stat().st_mode & 0o077 == 0


# Synthetic customers. Each has one order, whose ID and amount are 100 times the customer ID.
CUSTOMERS_WITH_SHARED_NAMES = {
    1: ("Ann", "UK"),
    2: ("Ann", "UK"),
    3: ("Ann", "NL"),
    4: (None, "IS"),
    5: ("Bo", "UK"),
}


@pytest.fixture
def namesakes(spark, tmp_path):
    customers = [
        dict(customer_id=key, name=n, country=c)
        for key, (n, c) in CUSTOMERS_WITH_SHARED_NAMES.items()
    ]
    orders = [
        dict(
            order_id=100 * key,
            customer_id=key,
            total_amount=100 * key,
            status="pending",
        )
        for key in CUSTOMERS_WITH_SHARED_NAMES
    ]
    tables = {"shop_customers": customers, "raw_orders": orders, "shop_products": []}
    return ParquetFolder(spark, write_tables(tmp_path, tables))


@pytest.fixture
def customer_store(namesakes, store):
    """Return a store with two versions of the shop, star schema and revenue tables."""
    for _ in range(2):
        with store.transaction() as txn:
            txn.replace_tables(Shop.read(namesakes).tables())
            tables = rebuild_warehouse(txn, enrich_orders(Shop.read(txn)), RUN_DATE)
            write_order_star(txn, tables["orders_enriched"])
    return store


@pytest.mark.parametrize(
    ("subject", "revenue"),
    [
        (
            1,
            [
                (None, "IS", 400),
                ("Ann", "NL", 300),
                ("Ann", "UK", 200),
                ("Bo", "UK", 500),
            ],
        ),
        (4, [("Ann", "NL", 300), ("Ann", "UK", 300), ("Bo", "UK", 500)]),
    ],
    ids=["with namesakes", "without a name"],
)
def test_erasure_removes_customer_from_all_files_after_two_interruptions(
    customer_store, subject, revenue
):
    store = customer_store
    dim_rows_before = set(listed(customer_store.read("dim_customer")))
    with stopped_at_commit():
        erasure.erase_customer(store, subject, RUN_DATE)
    fail_on_third_call = [DEFAULT, DEFAULT, JobError]
    with patch.object(
        files,
        "delete_folder",
        wraps=files.delete_folder,
        side_effect=fail_on_third_call,
    ):
        with pytest.raises(JobError):
            erasure.erase_customer(store, subject, RUN_DATE)
    assert any(
        row.get("order_id") == 100 * subject
        for row in read_all_parquet_rows(store.root)
    )

    report = erasure.erase_customer(store, subject, RUN_DATE)
    assert report.filter("rows_before <> rows_after").isEmpty()
    for name, count in listed(report, "table_name", "rows_after"):
        assert len(read_all_parquet_rows(f"{store.root}/{name}")) == count
    remaining_order_ids = [
        100 * key for key in CUSTOMERS_WITH_SHARED_NAMES if key != subject
    ]
    for name in ("raw_orders", "orders_enriched", "fact_orders"):
        assert collect_sorted(store.read(name), "order_id") == remaining_order_ids
    revenue_df = store.read("revenue_by_customer")
    assert (
        collect_sorted(revenue_df, "customer_name", "country", "total_revenue")
        == revenue
    )
    dim_rows_after = set(listed(store.read("dim_customer")))
    assert dim_rows_after <= dim_rows_before and len(dim_rows_after) == len(revenue)


def test_erasure_selects_tables_by_lineage_and_rewrites_one_bucket(
    spark, namesakes, store
):
    entry = dict(name="shop_customers", column_list=[dict(name="name", is_pii=True)])
    datasets = make_source_df(spark, "catalog_datasets", entry)
    derivations.build_tables(
        store, namesakes, SHOP_TABLES, derivations.CUSTOMER_MARTS, RUN_DATE, datasets
    )
    snapshot_before = store.latest()
    target_tables = erasure.find_pii_exposed_tables(snapshot_before)

    report = erasure.erase_customer(store, 5, RUN_DATE, target_tables)
    assert collect_sorted(
        report, "table_name", "hops", "rows_before", "rows_after", "amount_after"
    ) == [
        ("agg_daily_orders", 3, 1, 1, 1000),
        ("dim_customer", 2, 4, 3, None),
        ("fact_orders", 2, 5, 4, 1000),
        ("orders_enriched", 1, 5, 4, 1000),
        ("raw_orders", None, 5, 5, 1500),
        ("revenue_by_customer", 2, 4, 3, 1000),
        ("shop_customers", 0, 5, 4, None),
        ("shop_products", None, 0, 0, None),
    ]
    for name in ("shop_customers", "orders_enriched", "fact_orders"):
        buckets = set(snapshot_before.folders(name))
        assert len(buckets) > len(buckets - set(store.latest().folders(name))) == 1

    erasure.erase_customer(store, 4, RUN_DATE, target_tables)
    assert collect_sorted(store.read("fact_orders"), "order_id") == [100, 200, 300]


def test_erasure_in_later_run_fails_until_reported_directories_are_deleted(
    namesakes, store
):
    derivations.build_tables(
        store, namesakes, SHOP_TABLES, ["revenue_by_customer"], RUN_DATE
    )
    with later_run(), pytest.raises(JobError, match="unused folders") as exc_info:
        erasure.erase_customer(store, 5, RUN_DATE)
    assert "Bo" in str(read_all_parquet_rows(store.root))

    for unused_dir in str(exc_info.value).splitlines()[1:]:
        shutil.rmtree(unused_dir)
    with later_run():
        erasure.erase_customer(store, 5, RUN_DATE)
    assert "Bo" not in str(read_all_parquet_rows(store.root))
    assert collect_sorted(store.read("raw_orders"), "customer_id") == [1, 2, 3, 4]


def test_purge_removes_expired_rows_and_reports_rows_remaining_on_disk(
    spark, shop, store
):
    readings = (dict(reading_id=age, event_time=NOW - age * DAY) for age in (8, 7, 1))
    store_readings(store, make_source_df(spark, "sensor_readings", *readings))
    cache = TableStore.scratch(spark)
    Cache(cache).put(
        build_customer_entries(customer_revenue(shop, RUN_DATE)), NOW - DAY
    )

    def purge(now):
        return listed(
            retention.purge_expired(store, cache, now).drop("store", "swept_at")
        )

    with stopped_at_commit():
        purge(NOW)
    assert purge(NOW) == [(1, 2, NOW), (0, 3, NOW)]
    assert purge(NOW + HOUR) == [(1, 1, NOW + 6 * DAY), (3, 0, None)]
    assert purge(NOW + HOUR) == [(0, 1, NOW + 6 * DAY), (0, 0, None)]
    with later_run():
        assert purge(NOW + 7 * DAY)[0] == (1, 1, NOW + 6 * DAY)


def test_erasure_rejects_store_with_unsupported_table(shop, store):
    store.replace_tables({**shop.tables(), "mailing_list": enrich_orders(shop)})
    with pytest.raises(JobError, match="mailing_list"):
        erasure.erase_customer(store, 1, RUN_DATE)
    assert store.latest().version == 1
