"""Tests for pagination, caching, and analyst access to named tables."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from tallyhouse.defaults import NOW, RUN_DATE
from tallyhouse.errors import UsageError
from tallyhouse.serving import cache, orders
from tallyhouse.serving.access import Workspace
from tallyhouse.sources.tables import read_shop
from tallyhouse.warehouse.orders import enrich_orders
from tallyhouse.warehouse.revenue import category_revenue, customer_revenue
from tests.rows import collect_sorted, make_source_df, listed, read_all_parquet_rows


@pytest.fixture(scope="module")
def odd_shop(spark, odd_dir):
    return read_shop(spark, odd_dir)


@pytest.fixture(scope="module")
def all_in_order(odd_shop):
    rows = listed(enrich_orders(odd_shop), *orders.RESPONSE_COLUMNS)
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


@pytest.fixture
def workspace(source):
    return Workspace(source, RUN_DATE)


def test_offset_pagination_has_no_overlaps_or_gaps(odd_shop, all_in_order):
    offsets = range(0, len(all_in_order), 101)
    pages = [
        listed(orders.get_page_from_source(odd_shop, 101, offset)) for offset in offsets
    ]
    paged_rows = [row for page in pages for row in page]
    assert paged_rows == [
        (position, *row) for position, row in enumerate(all_in_order, start=1)
    ]


@pytest.mark.parametrize(
    ("offset", "ids", "joined"),
    [
        (20_001, [30_000, 30_003, 30_003], 4),
        (49_999, [74_997, None, None], 12),
        (50_011, [], 10),
    ],
)
def test_deep_pagination_joins_only_ids_on_the_page(spark, offset, ids, joined):
    orders_df = spark.range(50_010).selectExpr(
        "if(id < 50000, id DIV 2 * 3, NULL) AS order_id"
    )

    def enrich(df):
        assert df.count() == joined
        return df.withColumns(dict.fromkeys(orders.RESPONSE_COLUMNS[1:], lit("any")))

    page = orders.get_page_by_offset(orders_df, 3, offset, enrich)
    assert listed(page, "position", "order_id") == list(
        enumerate(ids, start=offset + 1)
    )


@pytest.mark.parametrize("offset", [0, 2, 4, 7])
def test_offset_pagination_handles_full_bigint_id_range(spark, offset):
    ids = [-(2**63), -5, -5, -1, 0, 2**40, 2**40 + 1, 2**63 - 1, None]
    orders_df = spark.createDataFrame([(key,) for key in ids], "order_id bigint")
    orders_df = orders_df.withColumns(
        dict.fromkeys(orders.RESPONSE_COLUMNS[1:], lit("any"))
    )
    assert (
        listed(orders.get_page_by_offset(orders_df, 3, offset), "order_id")
        == ids[offset : offset + 3]
    )


def test_requests_are_served_from_stored_table(spark, shop, store):
    requests = [
        ("/orders", 2),
        ("/orders/{order_id}", 2),
        ("/orders/{order_id}", 4),
        ("/health", 2),
    ]
    rows = [
        dict(request_id=n, endpoint=endpoint, order_id=key)
        for n, (endpoint, key) in enumerate(requests)
    ]
    orders_df = store.replace("orders_enriched", enrich_orders(shop))
    responses = orders.answer_requests(
        orders_df, make_source_df(spark, "api_requests", *rows, *rows)
    )
    assert [row[:6] for row in collect_sorted(responses)] == [
        (0, 200, 4, 490.5, 5, "Cy Diaz"),
        (1, 200, 1, 15, 2, "Ann Lee"),
        (2, 404, 0, None, None, None),
    ]


def test_keyset_pagination_returns_each_order_with_non_null_id_once(
    odd_shop, all_in_order
):
    paged_rows, last_id = [], -(2**63)
    while page := listed(
        orders.get_page_after_id(enrich_orders(odd_shop), last_id, 101)
    ):
        paged_rows = paged_rows + page
        last_id = page[-1][0]
    assert paged_rows == [row for row in all_in_order if row[0] is not None]


@pytest.mark.parametrize(("limit", "offset"), [(0, 0), (201, 0), (20, -1)])
def test_pagination_rejects_out_of_range_limit_or_offset(shop, limit, offset):
    with pytest.raises(UsageError):
        orders.get_page_from_source(shop, limit, offset)


def test_cache_hits_until_expiry_and_is_not_populated_on_miss(
    spark, shop, store, tmp_path
):
    revenue_df = category_revenue(shop, RUN_DATE)
    revenue_cache = cache.Cache(store)
    access_log = cache.CacheAccessLog(spark, str(tmp_path / "reads"))

    def read_revenue(now):
        result = cache.Cache(store, access_log).category_revenue(revenue_df, now)
        return listed(result, "served_from", "total_revenue")

    assert read_revenue(NOW) == [("table", 445.5), ("table", 45)]
    revenue_cache.put(
        cache.build_revenue_entries(revenue_df, customer_revenue(shop, RUN_DATE)), NOW
    )
    expiry = NOW + cache.TIME_TO_LIVE
    assert read_revenue(expiry - timedelta(seconds=1)) == [
        ("cache", 445.5),
        ("cache", 45),
    ]
    assert read_revenue(expiry) == [("table", 445.5), ("table", 45)]
    assert store.latest().version == 1
    today, tomorrow = NOW.date(), expiry.date()
    assert collect_sorted(access_log.counts()) == [
        (today, "hit", 1),
        (today, "miss", 1),
        (tomorrow, "miss", 1),
    ]


def test_cache_put_purges_expired_entries_from_table_and_files(shop, store):
    revenue_df = category_revenue(shop, RUN_DATE)
    revenue_cache = cache.Cache(store)
    revenue_cache.put(cache.build_category_entries(revenue_df), NOW)
    kitchen_entries = cache.build_category_entries(
        revenue_df.filter("category = 'Kitchen'")
    )
    revenue_cache.put(kitchen_entries, NOW + timedelta(days=2))
    assert [row["cache_key"] for row in read_all_parquet_rows(store.root)] == [
        "revenue:category:kitchen"
    ]


def test_cache_put_refreshes_ttl_only_for_written_entries(shop, store):
    revenue_df = category_revenue(shop, RUN_DATE)
    revenue_cache = cache.Cache(store)
    refreshed_at = NOW + timedelta(hours=1)
    revenue_cache.put(cache.build_category_entries(revenue_df), NOW)
    revenue_cache.put(
        cache.build_category_entries(revenue_df.filter("category = 'Kitchen'")),
        refreshed_at,
    )
    assert collect_sorted(
        revenue_cache.scan(cache.CATEGORY_PREFIX, refreshed_at),
        "cache_key",
        "expires_at",
    ) == [
        ("revenue:category:garden_tools", NOW + cache.TIME_TO_LIVE),
        ("revenue:category:kitchen", refreshed_at + cache.TIME_TO_LIVE),
    ]


def test_tables_are_listed_by_schema_and_stored_table_shadows_model(
    source, shop, store
):
    store.replace("orders_enriched", enrich_orders(shop).filter("order_id = 1"))
    workspace = Workspace(source, RUN_DATE, store.latest())
    assert workspace.list_tables()["warehouse"] == ["orders_enriched"]
    assert set(workspace.list_tables()["source"]) == set(shop.tables())
    assert listed(workspace.select("orders_enriched"), "order_id") == [1]


def test_select_applies_projection_and_limit(workspace):
    result = workspace.select(
        "raw_orders", ["status", "order_id"], "quantity = 1", limit=2
    )
    assert (result.columns, result.count()) == (["status", "order_id"], 2)


@pytest.mark.parametrize(
    "selection",
    [
        dict(name="weather"),
        dict(name="raw_orders", columns=["weather"]),
        dict(name="raw_orders", where="weather > 1"),
    ],
)
def test_select_rejects_unknown_table_or_column(workspace, selection):
    with pytest.raises(UsageError, match="weather"):
        workspace.select(**selection)


def test_ad_hoc_sql_joins_sources_and_models_without_leaking_views(spark, workspace):
    views_before = spark.catalog.listTables()
    result = workspace.query("""
        SELECT o.order_id FROM raw_orders o JOIN Stg_Orders_Enriched s USING (order_id)
        WHERE s.country RLIKE '^[KU]{2}$' ORDER BY o.order_id DESC;
    """)
    assert listed(result, "order_id") == [5, 2, 1]
    assert spark.catalog.listTables() == views_before


@pytest.mark.parametrize(
    "sql", ["DROP TABLE raw_orders", "SET a = 1", "SELECT * FROM weather"]
)
def test_ad_hoc_sql_rejects_non_query_statements_and_unknown_tables(workspace, sql):
    with pytest.raises(UsageError):
        workspace.query(sql)
