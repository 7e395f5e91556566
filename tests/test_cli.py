"""End-to-end CLI tests that chain commands as a scheduler would and check their exit codes."""

import shlex

import pytest

from tallyhouse.cli import DOMAINS, build_parser, main, get_public_functions
from tallyhouse.governance.masking import SECRET_CONFIG_KEY
from tallyhouse.session import settings
from tallyhouse.sources.store import TableStore
from tests.rows import at, collect_sorted


@pytest.fixture
def run(spark, source, odd_dir, tmp_path, capsys):
    """Run a CLI command, assert its exit code, and return its stdout.

    `@shop` and `@odd` expand to source data directories, and `~/name` to a temporary directory.
    """

    def run_command(command, status=0):
        command = command.replace("@shop", source.folder).replace("@odd", odd_dir)
        assert main(shlex.split(command.replace("~", str(tmp_path)))) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def tables(spark, tmp_path):
    return (
        lambda store_name: TableStore(spark, str(tmp_path / store_name))
        .latest()
        .table_names()
    )


@pytest.fixture
def warehouse(run):
    run(
        "plans daily --source @shop --raw-zone ~/raw --warehouse ~/dw --run-date 2025-07-01"
    )
    return "--warehouse ~/dw"


def test_every_command_has_help(capsys):
    parser = build_parser()
    for domain in DOMAINS:
        for command in get_public_functions(domain, "commands"):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args(
                    [domain, command.__name__.replace("_", "-"), "--help"]
                )
            assert command.__doc__.split()[0] in capsys.readouterr().out


@pytest.mark.parametrize("text", ["2025-07-01T10:00", "2025-07-01T12:00+02:00"])
def test_timestamps_default_to_utc_unless_offset_is_given(text):
    args = ["sensors", "purge", "--store", "any", "--now", text]
    assert build_parser().parse_args(args).now == at("2025-07-01T10:00")


def test_query_accepts_options_and_writes_output(spark, run, tmp_path):
    run("query orders-page --data-dir @shop --limit 2 --offset 1 --output ~/page")
    assert collect_sorted(spark.read.parquet(str(tmp_path / "page")), "order_id") == [
        2,
        3,
    ]
    run("query orders-page --data-dir @shop --limit 0", status=1)


def test_pipeline_runs_from_raw_zone_to_reports(run):
    partition_args = "--raw-zone ~/raw --run-date 2025-07-01"
    run(f"plans batch-etl {partition_args} --targets ~/dw", status=1)
    run(f"ingest extract {partition_args} --source @shop")
    assert "raw_orders/2025-07-01/" in run("ingest list-files --raw-zone ~/raw")
    assert "Kettle" in run("ingest preview --raw-zone ~/raw --table shop_products")
    run(f"plans batch-etl {partition_args} --targets ~/dw")
    run("warehouse load-star --warehouse ~/dw")
    for report in ("categories", "heatmap", "months"):
        assert "Garden Tools" in run(f"reports {report} --warehouse ~/dw")
    assert "Bo Park" in run("reports customers --warehouse ~/dw")
    assert "50.0" in run("reports statuses --warehouse ~/dw")


def test_quality_checks_set_exit_code(run, warehouse):
    report_args = f"{warehouse} --reports ~/reports"
    run(f"quality validate {report_args} --run-date 2025-07-01")
    run(f"quality expect {report_args} --run-date 2025-07-01")
    suite_args = "--suite-file ~/reports/warehouse_checks.json"
    run(f"quality expect {report_args} --run-date 2025-08-01 {suite_args}", status=1)
    run(f"quality audit {report_args}")
    run(
        f"quality audit {report_args} --sql 'SELECT * FROM {{model}} WHERE quantity > 2'",
        status=1,
    )

    run(f"warehouse build-marts {warehouse} --marts ~/marts")
    run(f"warehouse check-marts {warehouse} --marts ~/marts")
    run(f"plans daily --source @odd --raw-zone ~/raw {warehouse}")
    run(f"warehouse check-marts {warehouse} --marts ~/marts", status=1)


def test_migration_is_validated_by_audits_and_row_comparison(
    spark, run, warehouse, tmp_path
):
    old, new = (TableStore(spark, str(tmp_path / name)) for name in ("dw", "new"))
    new.replace_tables(
        {name: old.read(name).replace("NL", "BE") for name in old.latest().tables}
    )
    run(f"quality baseline {warehouse} --reports ~/reports --name before")
    run("quality baseline --warehouse ~/new --reports ~/reports --name after")
    run("quality compare --reports ~/reports --before before --after after")

    compare_command = (
        "quality compare-rows --before ~/dw --after ~/new --reports ~/reports"
    )
    run(f"{compare_command} --table revenue_by_category --key category")
    run(f"{compare_command} --table orders_enriched --key order_id", status=1)
    differences = run(
        "warehouse read --store ~/reports --table orders_enriched_differences"
    )
    assert "[country]" in differences
    assert "ORDERS_ENRICHED" in run("plans migrate --old ~/dw --new ~/moved")


def test_serving_and_scoring(run, warehouse):
    run(f"serving load-cache {warehouse} --cache ~/cache")
    assert "|cache" in run(f"serving category-revenue {warehouse} --cache ~/cache")
    assert "Bo Park" in run(f"serving customer-revenue {warehouse} --show 1")
    assert "Cy Diaz" in run(f"serving next-page {warehouse} --last-id 3")
    assert "Whisk" in run(f"serving page {warehouse} --limit 1 --offset 1")
    assert "|hit" in run(f"serving cache-reads {warehouse}")
    assert "false" in run(f"serving look-up {warehouse} --order-ids 1 4")
    assert "revenue_by_category" in run(f"serving tables --data-dir @shop {warehouse}")
    sql = "SELECT sum(total_amount) FROM raw_orders"
    assert "520.50" in run(f"serving sql --data-dir @shop --text '{sql}'")
    run(f"ml sweep {warehouse} --models ~/models --alphas 1")
    assert "predicted_amount" in run(f"ml score {warehouse} --models ~/models")


def test_order_files_and_incremental_loads(run, tables):
    check_command = "ingest check-files --source @odd --reports ~/reports --run-date"
    run(f"{check_command} 2025-05-01")
    run(f"{check_command} 2025-04-30", status=1)
    run(f"{check_command} 2025-01-01", status=1)

    load_args = "--source @odd --warehouse ~/dw"
    run(f"ingest load-files {load_args} --run-date 2025-03-01")
    run(f"ingest append-new {load_args}")
    run(f"ingest backfill {load_args} --first 2025-03-01 --end 2025-03-10")
    run(f"ingest upsert {load_args} --since 2025-06-01")
    run(f"ingest refresh-daily {load_args} --since 2025-06-01")
    run(f"warehouse stage-feed {load_args} --now 2025-07-01")
    run("warehouse merge-feed-customers --warehouse ~/dw")
    assert len(tables("dw")) == 9


def test_streaming_sinks_and_table_maintenance(run, tables):
    topic_args = "--topic @odd/sensor_messages.parquet"
    run(f"streaming sinks {topic_args} --root ~/sinks --batch-size 1")
    assert "documents" in tables("sinks/documents")
    assert "points" in tables("sinks/timeseries")
    run("sensors purge --store ~/sinks/documents --table documents")
    assert "merged 0" in run(
        "warehouse compact --store ~/sinks/timeseries --table points"
    )
    run(
        f"streaming count-keys {topic_args} --store ~/group --start latest --now 2025-06-28"
    )
    assert "records_per_key" in tables("group")


def test_monitoring_and_freshness_alerts(run, tables):
    run("monitoring gate --source @odd --service unheard-of --now 2025-07-01", status=1)
    run("monitoring dashboard --source @odd --store ~/panels --now 2025-07-01")
    assert len(tables("panels")) == 4
    run("governance check-freshness --source @odd --store ~/ages --now 2025-01-01")
    run(
        "governance check-freshness --source @odd --store ~/ages --now 2025-08-01",
        status=1,
    )


def test_mask_command_requires_secret(spark, run, tables):
    run("governance mask --source @odd --store ~/masked", status=1)
    with settings(spark, {SECRET_CONFIG_KEY: "made up for the test"}):
        run("governance mask --source @odd --store ~/masked")
    assert tables("masked") == ["shop_customers_masked"]


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("ingest extract-new --source @shop --raw-zone", "order_increments"),
        ("warehouse cluster-facts --source @shop --warehouse", "fact_orders_clustered"),
        (
            "warehouse load-sensor-star --source @odd --since 2025-06-28 --warehouse",
            "dim_devices",
        ),
        (
            "warehouse merge-extracts --source @odd --since 20250601 --warehouse",
            "customer_history",
        ),
        ("plans order-feed --source @odd --warehouse", "agg_daily_feed_orders"),
        ("governance store-customers --source @odd --store", "agg_daily_orders"),
        ("quality gate-feed --source @odd --warehouse", "feed_alerts"),
        ("quality quarantine --source @shop --warehouse", "orders_screened"),
        ("sensors load --source @odd --store", "readings"),
        ("sensors downsample --source @odd --store", "readings_daily"),
        ("sensors fill-outbox --source @odd --store", "sensor_outbox"),
        ("governance register --source @odd --store", "catalog_listing"),
        (
            "streaming hourly-means --feed @odd/sensor_readings.parquet --store",
            "hourly_means",
        ),
        (
            "streaming latest --feed @odd/sensor_readings.parquet --store",
            "latest_per_sensor",
        ),
        (
            "streaming deduplicate --feed @odd/sensor_readings.parquet --store",
            "distinct_readings",
        ),
        (
            "streaming request-metrics --feed @odd/api_requests.parquet --store",
            "request_metrics",
        ),
        (
            "streaming service-health --feed @odd/api_requests.parquet --store",
            "service_health",
        ),
    ],
)
def test_command_writes_expected_table(run, tables, line, table):
    run(f"{line} ~/target")
    assert table in tables("target")
