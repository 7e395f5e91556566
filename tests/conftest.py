"""Shared fixtures: the Spark session, source data directories and a small shop dataset."""

import os
from collections.abc import Iterator
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.session import build_session, settings
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import ParquetFolder, Shop
from tests.odd_tables import generate_edge_case_tables
from tests.rows import at, write_tables

# These slow down queries on tiny datasets. Tests that need them use the `production_plans` fixture.
PLAN_FEATURES = ["spark.sql.adaptive.enabled", "spark.sql.codegen.wholeStage"]

TEST_SETTINGS = {
    **dict.fromkeys(PLAN_FEATURES, "false"),
    "spark.sql.shuffle.partitions": "2",
    # Use a large UTC offset with DST to verify that no result depends on the session time zone.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xms2g",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("tests", "local[4]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def production_plans(spark: SparkSession) -> Iterator[None]:
    with settings(spark, dict.fromkeys(PLAN_FEATURES, "true")):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SOURCE_TABLES, [])
    )


@pytest.fixture(scope="session")
def data_dirs(sample_dir: str, odd_dir: str, empty_dir: str) -> list[str]:
    return [sample_dir, odd_dir, empty_dir]


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def source(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> ParquetFolder:
    """Create a clean, synthetic shop dataset small enough to verify by hand."""
    customers = [(1, "Ann Lee", "UK"), (2, "Bo Park", "NL"), (3, "Cy Diaz", "UK")]
    products = [
        (1, "Kettle", "Kitchen"),
        (2, "Whisk", "Kitchen"),
        (3, "Spade", "Garden Tools"),
    ]
    orders = [
        (1, 1, 1, 1, "30.00", "delivered", "2025-05-30"),
        (2, 1, 2, 3, "5.00", "shipped", "2025-06-01"),
        (3, 2, 3, 2, "200.25", "delivered", "2025-06-01"),
        (4, 2, 1, 1, "30.00", "cancelled", "2025-06-02"),
        (5, 3, 3, 1, "45.00", "pending", "2025-06-03"),
    ]
    tables = {
        "shop_customers": [
            dict(
                customer_id=customer_id,
                name=name,
                email=f"{customer_id}@example.com",
                country=country,
            )
            for customer_id, name, country in customers
        ],
        "shop_products": [
            dict(product_id=product_id, name=name, category=category)
            for product_id, name, category in products
        ],
        "raw_orders": [
            dict(
                order_id=order_id,
                customer_id=customer_id,
                product_id=product_id,
                quantity=quantity,
                unit_price=Decimal(price),
                total_amount=quantity * Decimal(price),
                status=status,
                order_date=at(order_date),
                load_date=at(order_date).date(),
            )
            for order_id, customer_id, product_id, quantity, price, status, order_date in orders
        ],
    }
    return ParquetFolder(spark, write_tables(tmp_path_factory.mktemp("shop"), tables))


@pytest.fixture
def shop(source: ParquetFolder) -> Shop:
    return Shop.read(source)
