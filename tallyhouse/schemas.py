"""Explicit schemas for the source tables. Schemas are never inferred from files.

Jobs assume only the constraints stated in each table's comment. Beyond those, any column may be
null and any row may be duplicated.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICE = DecimalType(10, 2)
MONEY = DecimalType(18, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CUSTOMER_FIELDS = dict(
    customer_id=LongType(),
    name=StringType(),
    email=StringType(),
    country=StringType(),
    created_at=TimestampType(),
)

_ORDER_FIELDS = dict(
    order_id=LongType(),
    customer_id=LongType(),
    product_id=LongType(),
    quantity=IntegerType(),
    unit_price=PRICE,
    total_amount=PRICE,
    status=StringType(),
    order_date=TimestampType(),
)

# The fields of one line of an order file, in file order.
ORDER_FILE_SCHEMA = _build_schema(**_ORDER_FIELDS)

SOURCE_TABLES = {
    # Customer master data, unique by customer_id.
    "shop_customers": _build_schema(**_CUSTOMER_FIELDS),
    # Product master data, unique by product_id.
    "shop_products": _build_schema(
        product_id=LongType(),
        name=StringType(),
        category=StringType(),
        unit_price=PRICE,
        created_at=TimestampType(),
    ),
    # Raw ingested orders, each with its load_date. An order may have multiple versions.
    "raw_orders": _build_schema(**_ORDER_FIELDS, load_date=DateType()),
    # Full customer master snapshots. Rows with the same customer_id and load_date are duplicates.
    "customer_snapshots": _build_schema(**_CUSTOMER_FIELDS, load_date=DateType()),
    # Raw lines of ingested order files, unique by (file_id, line_no). Line 1 is the header.
    "order_csv_lines": _build_schema(
        file_id=LongType(),
        line_no=LongType(),
        load_date=DateType(),
        line=StringType(),
    ),
    # A second order feed, validated per batch before loading. batch_id is never null.
    "order_batches": _build_schema(
        batch_id=LongType(),
        order_id=LongType(),
        customer_id=LongType(),
        amount=PRICE,
        processed_timestamp=TimestampType(),
    ),
    # Sensor topic records. received_at is never null. Records with the same partition and offset
    # are duplicates.
    "sensor_messages": _build_schema(
        msg_offset=LongType(),
        topic_partition=IntegerType(),
        msg_key=StringType(),
        msg_value=StringType(),
        received_at=TimestampType(),
    ),
    # Typed readings, unique by reading_id, each with an event time and an ingestion time.
    "sensor_readings": _build_schema(
        reading_id=LongType(),
        sensor_id=StringType(),
        location=StringType(),
        temperature=DoubleType(),
        humidity=DoubleType(),
        event_time=TimestampType(),
        stored_at=TimestampType(),
    ),
    # API request log. Every row has an id and a timestamp. Rows with the same id are duplicates.
    "api_requests": _build_schema(
        request_id=LongType(),
        requested_at=TimestampType(),
        service=StringType(),
        method=StringType(),
        endpoint=StringType(),
        order_id=LongType(),
        status=IntegerType(),
        latency_seconds=DoubleType(),
        cache_result=StringType(),
    ),
    # Scraped counters. The first five columns identify a series; labels a metric lacks are null.
    "metric_samples": _build_schema(
        metric_name=StringType(),
        instance=StringType(),
        endpoint=StringType(),
        status=StringType(),
        le=DoubleType(),
        scraped_at=TimestampType(),
        sample_value=DoubleType(),
    ),
    # Data catalog, unique by dataset_id. name and platform are never null.
    "catalog_datasets": _build_schema(
        dataset_id=LongType(),
        name=StringType(),
        platform=StringType(),
        database_name=StringType(),
        schema_name=StringType(),
        owner=StringType(),
        description=StringType(),
        column_list=ArrayType(
            _build_schema(
                name=StringType(),
                data_type=StringType(),
                description=StringType(),
                is_pii=BooleanType(),
                pii_type=StringType(),
                nullable=BooleanType(),
            )
        ),
        tags=ArrayType(StringType()),
        freshness_sla_hours=IntegerType(),
        created_at=TimestampType(),
    ),
    # Process runs, each with one source dataset, one target dataset and an execution time.
    "lineage_runs": _build_schema(
        source_id=LongType(),
        target_id=LongType(),
        process_name=StringType(),
        process_type=StringType(),
        dag_id=StringType(),
        run_id=StringType(),
        records_in=LongType(),
        records_out=LongType(),
        executed_at=TimestampType(),
    ),
}
