"""Small source tables full of awkward values. All of it is made up for the tests.

Keys repeat, rows come twice, and any column that may be null sometimes is. Names, addresses, broken
CSV lines and broken JSON messages are invented.
"""

import json
import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random
from typing import Any

from tallyhouse.defaults import NOW
from tallyhouse.ingest.order_files import HEADER
from tallyhouse.warehouse.orders import ACTIVE_STATUSES
from tests.rows import Record, at

# These two sort differently by code point than by UTF-16 code unit.
_HIGH_CODE_POINT_CHARS = ["\uffee", "\U0001f600"]
TEXTS = [
    None,
    "",
    " ",
    "Unknown",
    "null",
    'a,"b"\\',
    "x\ny",
    "x\r\ny\r",
    "#Ż",
    *_HIGH_CODE_POINT_CHARS,
]
NAMES = [*TEXTS, "Ann Lee", "Ann Lee", "ann lee", "Ann_Lee", "Ann Lee "]
EMAILS = [
    None,
    "",
    "a.b+c@example.com",
    "a@example.com\n",
    "a@example",
    "é@example.com",
]
COUNTRIES = [None, "", "UK", "UK", "uk", "UK ", "NL", "IS", "Unknown"]
CATEGORIES = [None, "", "Home Office", "home_office", "Home Office ", "Toys", "Unknown"]
STATUSES = [None, "", "Cancelled", "pending ", "cancelled", *ACTIVE_STATUSES * 3]
AMOUNTS = [
    None,
    *map(Decimal, ["0", "0.01", "-0.01", "0.02", "5", "10", "-200", "99999999.99"]),
]
MEASURES = [None, math.nan, math.inf, -math.inf, 0.0, -999.0, 0.1, 21.5, 21.5]
CUSTOMER_IDS = [-1, 0, *range(1, 20), 42, 2**62]
PRODUCT_IDS = [-1, *range(1, 14), 2**62]
ORDER_TIMES = [
    None,
    at("2024-12-31T23:59:59.999999"),
    at("2025-03-01"),
    at("2025-03-09T10:30"),
    at("2025-03-31T23:59:59.999999"),
    at("2025-04-30T23:59:59.999999"),
    at("2025-05-01"),
    at("2025-06-01"),
    at("2025-06-01T00:00:00.000001"),
    NOW,
]
LOAD_DATES = [
    date(2025, 3, 1),
    date(2025, 4, 30),
    date(2025, 5, 1),
    date(2025, 6, 1),
    NOW.date(),
]

_ONE_MICROSECOND = timedelta(microseconds=1)
_BOUNDARY_TIMES = [
    NOW,
    at("2025-06-30T23:00"),
    at("2025-06-28"),
    at("2025-06-23T18:30"),
]
SENSOR_TIMES = [
    *_BOUNDARY_TIMES,
    *(boundary - _ONE_MICROSECOND for boundary in _BOUNDARY_TIMES),
    at("1969-12-31T23:59:59.5"),
]

CSV_LINES = [
    "1,2,3,4,5.50,22,pending,2025-06-23 15:12:39.532",
    '" 1 ","2",3,-4,"0.1",-0.40,"say ""hi"", then",2025-06-23 15:12:39',
    ' 1 , ,,"",,,Shipped ,',
    "+1,1e3,0x1,2147483648,1.234,100000000,x,2025-02-30 00:00:00",
    "9223372036854775808,١,1.0,--1,.5,5.,x,2025-06-23T15:12:39",
    "1,2,3,4,5,6,x,2025-06-23 24:00:00",
    "1,2,3,4,5,6,7",
    "1,2,3,4,5,6,7,8,9",
    '1,2,3,4,5,6,un"quoted,8',
    '1,2,3,4,5,6, "padded",8',
    '1,2,3,4,5,6,"open,8',
    "",
    "   ",
    HEADER,
]


def _make_message(**overrides: Any) -> str:
    reading = dict(sensor_id="s", location="hall", temperature=1, humidity=0.5)
    return json.dumps(reading | {"timestamp": "2025-06-30T10:00:00Z"} | overrides)


MESSAGES = [
    _make_message(),
    _make_message(temperature=2, timestamp="2025-06-30T12:00:00.999999+02:00"),
    _make_message(timestamp="2025-06-24T00:00:00"),
    _make_message(timestamp="2025-06-23T23:59:59.999999Z"),
    _make_message(
        sensor_id=" é\n", location="", zone={"temperature": [1]}, battery=None
    ),
    _make_message(sensor_id=7),
    _make_message(location=None),
    _make_message(location=["hall"]),
    _make_message(temperature="1.5"),
    _make_message(humidity=True),
    _make_message(timestamp="2025-06-31T10:00:00Z"),
    _make_message(timestamp="2025-06-30 10:00:00"),
    _make_message(timestamp=1751277600),
    f" \n{_make_message(temperature=-1e3)}\t",
    _make_message() + " trailing",
    _make_message() + _make_message(),
    _make_message(inner={"a": 1})[:-1],
    f"[{_make_message()}]",
    _make_message().replace('"', "'"),
    "{}",
    "plain text",
    "",
    None,
]


def _make_column_metadata(name: str | None, is_pii: bool | None) -> Record:
    return dict(name=name, is_pii=is_pii, pii_type="email")


COLUMN_LISTS = [
    None,
    [],
    [None],
    [_make_column_metadata("name", False), _make_column_metadata("country", None)],
    [
        None,
        _make_column_metadata("email", True),
        _make_column_metadata(None, True),
        _make_column_metadata("email", True),
    ],
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[Record]]:
    """Generate rows for every source table by sampling the edge-case values above."""
    rng = Random(seed)

    def sample_rows(count: int, **choices: Any) -> list[Record]:
        return [
            {k: rng.choice(values) for k, values in choices.items()}
            for _ in range(count)
        ]

    def sample_per_key(
        key_column: str, key_values: Any, **choices: Any
    ) -> list[Record]:
        return [
            sample_rows(1, **choices)[0] | {key_column: value} for value in key_values
        ]

    def add_duplicates(rows: list[Record]) -> list[Record]:
        return rows + rng.choices(rows, k=len(rows) // 4)

    def seconds_ago(*seconds: float) -> list:
        return [NOW - timedelta(seconds=value) for value in seconds]

    customers = sample_per_key(
        "customer_id",
        CUSTOMER_IDS,
        name=NAMES,
        email=EMAILS,
        country=COUNTRIES,
        created_at=[NOW],
    )
    customer_updates = [
        {},
        {},
        {},
        dict(name=None),
        dict(email="", country="IE"),
        dict(created_at=_BOUNDARY_TIMES[1]),
    ]
    csv_files = {
        1: [HEADER, *CSV_LINES],
        2: [HEADER],
        3: [HEADER.upper(), "1"],
        4: [HEADER, "1"],
    }
    series = [
        *sample_rows(
            4,
            metric_name=["api_requests_total"],
            endpoint=[None, "/a"],
            status=["500", "200"],
        ),
        dict(metric_name="api_requests_total", endpoint="/b", status="5000"),
        dict(metric_name="api_cache_hits_total"),
        dict(metric_name="api_cache_misses_total"),
        *sample_per_key(
            "le",
            [None, math.nan, 0.1, 0.5, math.inf],
            metric_name=["api_request_latency_seconds_bucket"],
        ),
    ]
    scrape_times = seconds_ago(
        4000, 3600, 3599, 400, 310, 300, 299, 277, 254.5, 30, 15, 0, -1
    )
    return {
        "shop_customers": customers,
        "shop_products": sample_per_key(
            "product_id",
            PRODUCT_IDS,
            name=TEXTS,
            category=CATEGORIES,
            unit_price=AMOUNTS[1:],
            created_at=[NOW],
        ),
        "raw_orders": add_duplicates(
            sample_rows(
                240,
                order_id=[None, None, -5, 0, *range(1, 150), 2**62],
                customer_id=[None, 99, *CUSTOMER_IDS],
                product_id=[None, 99, *PRODUCT_IDS],
                quantity=[None, -1, 0, 1, 1, 2, 3, 2**31 - 1],
                unit_price=AMOUNTS,
                total_amount=AMOUNTS,
                status=STATUSES,
                order_date=ORDER_TIMES,
                load_date=LOAD_DATES,
            )
        ),
        "customer_snapshots": add_duplicates(
            [
                customer | rng.choice(customer_updates) | {"load_date": load_date}
                for load_date in LOAD_DATES
                for customer in customers
                if rng.random() < 0.8
            ]
        ),
        "order_csv_lines": [
            dict(
                file_id=file_id,
                line_no=line_no,
                load_date=LOAD_DATES[file_id // 2],
                line=line,
            )
            for file_id, lines in csv_files.items()
            for line_no, line in enumerate(lines, start=1)
        ],
        "order_batches": add_duplicates(
            sample_rows(
                60,
                batch_id=range(40),
                order_id=[None, *range(8)],
                customer_id=[None, 0, 1, 2, 3, 4, 42],
                amount=[
                    *AMOUNTS,
                    *map(Decimal, ["100000", "100000.01", "1", "2", "3"]),
                ],
                processed_timestamp=ORDER_TIMES,
            )
        ),
        "sensor_messages": add_duplicates(
            [
                record | dict(topic_partition=partition, msg_offset=offset * 2)
                for partition in range(2)
                for offset, record in enumerate(
                    sample_per_key(
                        "msg_value", MESSAGES, msg_key=TEXTS, received_at=SENSOR_TIMES
                    )
                )
            ]
        ),
        "sensor_readings": [
            reading | {"reading_id": reading_id}
            for reading_id, reading in enumerate(
                add_duplicates(
                    sample_rows(
                        200,
                        sensor_id=[None, "", "Unknown", "s", "s", "s", "S"],
                        location=[None, "Unknown", "hall"],
                        temperature=[*MEASURES, *[21.0] * 12],
                        humidity=MEASURES,
                        event_time=SENSOR_TIMES,
                        stored_at=[
                            time + timedelta(minutes=10) for time in _BOUNDARY_TIMES
                        ],
                    )
                )
            )
        ],
        "api_requests": add_duplicates(
            sample_per_key(
                "request_id",
                range(200),
                requested_at=seconds_ago(
                    10_801, 10_800, 3000, 300, 300.000001, 120, 90, 30.5, 0
                ),
                service=[None, "", "blue", "blue"],
                method=["GET"],
                endpoint=[None, "/orders", "/ORDERS", "/orders/{order_id}"],
                order_id=[None, -5, 999, *range(40)],
                status=[None, 499, 500, 599, 600, *[200] * 20],
                latency_seconds=[*MEASURES, 0.25, 30.0],
                cache_result=[None, "hit", "miss", "HIT"],
            )
        ),
        "metric_samples": add_duplicates(
            [
                dict(labels) | sample | {"instance": instance}
                for labels in dict.fromkeys(tuple(labels.items()) for labels in series)
                for instance in ("a", "")
                for sample in sample_per_key(
                    "scraped_at", scrape_times, sample_value=[math.nan, *range(12)]
                )
            ]
            + [dict(metric_name="up", instance="idle", scraped_at=NOW, sample_value=1)]
        ),
        "catalog_datasets": sample_per_key(
            "dataset_id",
            range(-1, 30),
            name=["shop_customers", *TEXTS[1:]],
            platform=["lake", ""],
            database_name=TEXTS,
            schema_name=TEXTS,
            owner=[None, "", "ops", "Ops"],
            description=TEXTS,
            column_list=COLUMN_LISTS,
            tags=[None, [], ["b", None, "a", "b"]],
            freshness_sla_hours=[None, 0, 1],
            created_at=[NOW],
        ),
        "lineage_runs": add_duplicates(
            sample_rows(
                45,
                source_id=range(36),
                target_id=range(36),
                process_name=["", "load"],
                process_type=["export"],
                run_id=[None, "1"],
                records_in=[None, 0, 5],
                records_out=[None, 2**40],
                executed_at=seconds_ago(90_000, 3600.000001, 3600, 0, -1),
            )
        ),
    }
