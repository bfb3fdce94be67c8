"""Explicit table schemas. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
)
from pyspark.sql.types import StructField, StructType, TimestampNTZType

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
# UTC and local timestamps share one fallback rule, so neither may depend on the session time zone.
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CONVERSIONS = build_schema(
    ingest_seq=LONG,
    unique_key=STRING,
    conversion_id=STRING,
    customer_id=STRING,
    source_file_name=STRING,
    demand_date_utc=TIMESTAMP_NTZ,
    shipped_date_utc=TIMESTAMP_NTZ,
    demand_date=TIMESTAMP_NTZ,
    shipped_date=TIMESTAMP_NTZ,
    partition_date=DATE,
)

MATCHES = build_schema(
    customer_id=STRING,
    og_customer_id=STRING,
    unique_customer_key=STRING,
    effective_start_date=DATE,
    effective_end_date=DATE,
)

DAY_LOG = build_schema(line_no=LONG, partition_date=DATE)

LANDING_LINES = build_schema(
    source_file_name=STRING, partition_date=DATE, line_no=LONG, line_text=STRING
)

MATCH_UPDATES = build_schema(
    update_id=LONG, customer_id=STRING, og_customer_id=STRING, effective_date=DATE
)

CUSTOMER_RECORDS = build_schema(
    record_id=LONG,
    customer_id=STRING,
    full_name=STRING,
    email=STRING,
    phone=STRING,
    street=STRING,
    postal_code=STRING,
    recorded_at=TIMESTAMP_NTZ,
)

REVIEWED_PAIRS = build_schema(
    pair_id=LONG, record_id_a=LONG, record_id_b=LONG, same_person=BOOLEAN
)

EXTRACTED_LINES = build_schema(
    source_file_name=STRING,
    partition_date=DATE,
    line_no=LONG,
    unique_key=STRING,
    conversion_id=STRING,
    customer_id=STRING,
    demand_date_utc=TIMESTAMP_NTZ,
    shipped_date_utc=TIMESTAMP_NTZ,
    demand_date=TIMESTAMP_NTZ,
    shipped_date=TIMESTAMP_NTZ,
)

QUARANTINED_LINES = StructType(
    [*LANDING_LINES, *build_schema(reason=STRING, bad_field=STRING)]
)

QUARANTINED_MATCHES = StructType([*MATCHES, *build_schema(rule=STRING)])

TIMELINE = build_schema(
    customer_id=STRING,
    og_customer_id=STRING,
    effective_start_date=DATE,
    effective_end_date=DATE,
)

RESOLVED_CONVERSIONS = build_schema(
    ingest_seq=LONG,
    partition_date=DATE,
    conversion_id=STRING,
    customer_id=STRING,
    effective_date=DATE,
    og_customer_id=STRING,
    unique_customer_key=STRING,
)

DAILY_SKETCHES = build_schema(partition_date=DATE, sketch=BINARY)

KEY_BLOOM_FILTER = build_schema(n_words=LONG, word_no=LONG, bits=LONG)

KEYLESS_MERGES = build_schema(merge_key=STRING, n_before=LONG, partition_date=DATE)

DERIVED_TIMESTAMPS = build_schema(
    ingest_seq=LONG, partition_date=DATE, demand_date_utc=TIMESTAMP_NTZ, origin=STRING
)

CUSTOMER_MASTER = build_schema(
    identity_id=STRING,
    n_records=LONG,
    n_customer_ids=LONG,
    last_recorded_at=TIMESTAMP_NTZ,
    full_name=STRING,
    email=STRING,
    phone=STRING,
    street=STRING,
    postal_code=STRING,
)
