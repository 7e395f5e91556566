"""Tests for the raw zone, scratch storage, and the options passed to Spark's JDBC and Kafka connectors."""

from datetime import date
from pathlib import Path
from unittest.mock import MagicMock, patch

import pytest

from tallyhouse.errors import JobError, MissingInputError, UsageError
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.session import settings, create_small_df
from tallyhouse.sources import feeds, locations
from tallyhouse.sources.database import Database
from tallyhouse.sources.raw_zone import RawDay, list_data_files, get_latest_load_date
from tallyhouse.sources.scratch import CHECKPOINT_SETTING, get_shared_folder
from tests.odd_tables import TEXTS
from tests.rows import at, collect_sorted, make_source_df, listed, records

MONDAY = date(2025, 6, 2)
TUESDAY = date(2025, 6, 3)


def test_raw_zone_round_trip_preserves_values(spark, tmp_path):
    names = [
        *TEXTS,
        '""',
        '"',
        "\\N",
        "\r",
        "\n",
        "\t",
        "a\0b",
        "\ufeffmark",
        "long" * 50_000,
    ]
    timestamps = [at("2025-03-09T02:30:00.000001"), at("1900-01-01"), None]
    rows = [
        dict(customer_id=key, name=name, country=name) for key, name in enumerate(names)
    ]
    customers = make_source_df(
        spark, "shop_customers", *rows, *({"created_at": ts} for ts in timestamps)
    )

    partition = RawDay(spark, str(tmp_path), MONDAY)
    partition.land("shop_customers", customers)
    assert collect_sorted(partition.read("shop_customers")) == collect_sorted(customers)


def test_reload_overwrites_only_its_date_partition(spark, shop, tmp_path):
    monday, tuesday = (RawDay(spark, str(tmp_path), day) for day in (MONDAY, TUESDAY))
    monday.land("raw_orders", shop.orders)
    tuesday.land("raw_orders", shop.orders)
    tuesday.land("raw_orders", shop.orders.filter("order_id = 1"))

    assert [
        partition.read("raw_orders").count() for partition in (monday, tuesday)
    ] == [5, 1]
    assert get_latest_load_date(spark, str(tmp_path), "raw_orders") == TUESDAY
    paths = tmp_path.rglob("*.csv")
    file_sizes = {
        str(path.relative_to(tmp_path)): path.stat().st_size for path in paths
    }
    listing = list_data_files(spark, str(tmp_path))
    assert dict(listed(listing, "object_key", "size_bytes")) == file_sizes
    assert collect_sorted(listing, "load_date", "is_latest") == [
        (MONDAY, False),
        (TUESDAY, True),
    ]


def test_reading_missing_or_incomplete_partition_raises(spark, shop, tmp_path):
    monday = RawDay(spark, str(tmp_path), MONDAY)
    monday.land("raw_orders", shop.orders)
    with pytest.raises(MissingInputError):
        RawDay(spark, str(tmp_path), TUESDAY).read("raw_orders")

    (Path(monday.folder("raw_orders")) / "_temporary").mkdir()
    with pytest.raises(MissingInputError):
        monday.read("raw_orders")


def test_malformed_number_is_read_as_null(spark, tmp_path):
    partition = RawDay(spark, str(tmp_path), MONDAY)
    folder = Path(partition.folder("shop_products"))
    folder.mkdir(parents=True)
    header = ",".join(SOURCE_TABLES["shop_products"].names)
    (folder / "products.csv").write_text(f"{header}\n1,Kettle,Kitchen,n/a,\n")
    assert listed(partition.read("shop_products")) == [
        (1, "Kettle", "Kitchen", None, None)
    ]


def test_py4j_calls_per_read_do_not_grow_with_file_count(spark, shop, tmp_path):
    partition = RawDay(spark, str(tmp_path), MONDAY)
    client = spark.sparkContext._gateway._gateway_client
    partition.land("raw_orders", shop.orders)

    def count_py4j_calls():
        with patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_spy:
            partition.read("raw_orders")
        return sum(call.args[0].startswith("c\n") for call in send_spy.call_args_list)

    baseline_calls = count_py4j_calls()
    for number in range(200):
        Path(partition.folder("raw_orders"), f"part-{number}.csv").touch()
    assert 0 < count_py4j_calls() <= baseline_calls


def test_file_listing_includes_zero_byte_files(spark, tmp_path):
    for day, content in ((MONDAY, "1,2"), (TUESDAY, "")):
        (tmp_path / "my orders" / str(day)).mkdir(parents=True)
        (tmp_path / "my orders" / str(day) / "50%+é.csv").write_text(content)
    listing = list_data_files(spark, str(tmp_path)).filter("modified_at > '2020-01-01'")
    assert collect_sorted(listing, "object_key", "size_bytes", "is_latest") == [
        (f"my orders/{MONDAY}/50%+é.csv", 3, False),
        (f"my orders/{TUESDAY}/50%+é.csv", 0, True),
    ]


@pytest.mark.parametrize("folder", ["", "absent"])
def test_empty_or_missing_raw_zone_lists_no_files(spark, tmp_path, folder):
    assert records(list_data_files(spark, str(tmp_path / folder))) == []


def test_session_defaults_do_not_override_explicit_config(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"


def test_cluster_never_falls_back_to_local_scratch_folder():
    cluster_session = MagicMock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(JobError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)

    cluster_session.conf[CHECKPOINT_SETTING] = "hdfs:///shared"
    assert get_shared_folder(cluster_session) == "hdfs:///shared"


def test_jdbc_options_come_from_session_config_and_are_omitted_from_repr(spark):
    # The URL and password are dummy test values.
    jdbc_conf = {
        f"{locations.JDBC_OPTION_PREFIX}password": "made-up",
        f"{locations.JDBC_TABLE_PREFIX}raw_orders": "sales.orders",
    }
    with settings(spark, jdbc_conf):
        database = locations.open_source(spark, "jdbc:postgresql://db.example.com/shop")
    assert database.options == {"password": "made-up"}
    assert database.table_names == {"raw_orders": "sales.orders"}
    assert "made-up" not in repr(database)


def test_jdbc_read_partitions_by_id_range_and_casts_to_schema(spark, shop):
    mock_session = MagicMock()
    mock_options = mock_session.read.format.return_value.options
    int_id_orders = shop.orders.withColumn("order_id", shop.orders.order_id.cast("int"))
    bounds = create_small_df(spark, [(1, 5)], "low int, high int")
    mock_options.return_value.load.side_effect = [bounds, int_id_orders]

    orders = Database(mock_session, "jdbc:any", connections=4).read("raw_orders")
    partition_options = dict(
        partitionColumn="order_id", lowerBound=1, upperBound=5, numPartitions=4
    )
    assert mock_options.call_args.kwargs.items() >= partition_options.items()
    assert orders.dtypes == shop.orders.dtypes


def test_jdbc_overwrite_truncates_instead_of_dropping_table(spark):
    mock_df = MagicMock()
    Database(spark, "jdbc:any", table_names={"facts": "mart.facts"}).replace_tables(
        {"facts": mock_df}
    )
    options = (
        mock_df.write.format.return_value.mode.return_value.options.call_args.kwargs
    )
    assert (options["dbtable"], options["truncate"]) == ("mart.facts", True)


def test_kafka_read_starts_from_earliest_offset_or_timestamp():
    servers_and_topic = locations.parse_kafka_url("kafka://one:9092,two:9092/readings")
    assert servers_and_topic == ("one:9092,two:9092", "readings")
    assert feeds.kafka_options(*servers_and_topic)["startingOffsets"] == "earliest"

    options = feeds.kafka_options(
        *servers_and_topic, since=at("1970-01-01T00:00:02"), records_per_batch=500
    )
    assert (options["startingTimestamp"], options["maxOffsetsPerTrigger"]) == (
        "2000",
        "500",
    )
    with pytest.raises(UsageError):
        locations.parse_kafka_url("kafka://one:9092")


def test_kafka_records_are_converted_to_sensor_messages(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = create_small_df(
        spark, [("é".encode(), None, 2, 9, at("2025-06-01"))], schema
    )
    messages = feeds.from_kafka_records(kafka_df)
    assert messages.schema == SOURCE_TABLES["sensor_messages"]
    assert listed(messages) == [(9, 2, "é", None, at("2025-06-01"))]
