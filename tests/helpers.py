"""Helpers for building small test DataFrames and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from idmend.operators.joins import ROWS_PER_SALT_SETTING
from idmend.sources import schemas
from idmend.sources.frames import literal_frame
from tests.snapshots import TABLES

# Force salted joins on tiny tables: disable auto-broadcast and treat keys with only a few rows as skewed.
SALTED_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_SALT_SETTING: "3",
}


def march(day):
    """Return the date for `day`, where day 1 is 1 March 2024. Values may exceed the length of the month."""
    return None if day is None else date(2024, 3, 1) + timedelta(days=day - 1)


def noon(day):
    return None if day is None else datetime(2024, 3, 1, 12) + timedelta(days=day - 1)


def make_conversion(seq, customer="A", sold=1, loaded=1, **columns):
    """Build a conversion row whose key and conversion ID derive from `seq`. `sold` and `loaded` are days of March."""
    row = dict.fromkeys(schemas.CONVERSIONS.names) | {
        "ingest_seq": seq,
        "unique_key": f"k{seq}",
        "conversion_id": f"c{seq}",
        "customer_id": customer,
        "source_file_name": "web/a.csv",
        "demand_date_utc": noon(sold),
        "partition_date": march(loaded),
    }
    return tuple((row | columns).values())


def match(customer, identity, start_day, end_day=None, key=None):
    return (
        customer,
        identity,
        key or f"{customer}-{identity}-{start_day}-{end_day}",
        march(start_day),
        march(end_day),
    )


def conversions(spark, rows):
    return literal_frame(spark, rows, schemas.CONVERSIONS)


def matches(spark, rows):
    return literal_frame(spark, rows, schemas.MATCHES)


def updates(spark, rows):
    return literal_frame(
        spark, [(*ids, march(day)) for *ids, day in rows], schemas.MATCH_UPDATES
    )


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats to nine significant digits."""
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def collect_rows(df, *columns):
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_multiset(df, *columns):
    return to_multiset(collect_rows(df, *columns))


def values(df, column):
    return sorted(value for (value,) in collect_rows(df, column))


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_query_plan(df):
    """Return the output of `explain("formatted")` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(data_dir, sql):
    """Run a DuckDB query against a snapshot and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert collect_multiset(df) == to_multiset(expected)


def list_data_files(folder):
    """List Parquet files recursively. Spark never reuses a file name, so equal sets mean nothing was rewritten."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


@contextmanager
def session_settings(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


class SimulatedFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def outage_after(owner, method):
    """Patch `owner.method` to run and then raise, simulating a job killed immediately after the call."""
    original = getattr(owner, method)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise SimulatedFailure("made-up outage")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, call_then_fail)
        with pytest.raises(
            (SimulatedFailure, StreamingQueryException), match="made-up outage"
        ):
            yield
