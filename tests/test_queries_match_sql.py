"""Tests that compare each query's result with its reference SQL."""

import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from idmend.queries import catalog, ingestion, repair
from tests.helpers import (
    SALTED_JOIN_SETTINGS,
    assert_matches_sql,
    get_query_plan,
    values,
)

QUERIES = catalog.all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if catalog.sql_of(name)]
CASES = [
    *[("sample", name) for name in QUERIES_WITH_SQL],
    *[("hostile", name) for name in QUERIES_WITH_SQL],
    *[("empty", name) for name in QUERIES],
]


def check(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        get_query_plan(result_df).split()
    )
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, data_dir, catalog.sql_of(name))
    else:
        assert result_df.count() == (name == "approx_total_conversions")


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, hostile_dir, empty_dir):
    """Run the selected cases concurrently, since each is a series of small jobs that leaves most cores idle."""
    salted_session = spark.newSession()
    for setting, value in SALTED_JOIN_SETTINGS.items():
        salted_session.conf.set(setting, value)
    inputs = {
        "sample": (spark, sample_dir),
        "hostile": (salted_session, hostile_dir),
        "empty": (spark, empty_dir),
    }
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    cases = [(case["tables"], case["name"]) for case in selected_params]
    pool = ThreadPoolExecutor(6)
    yield {
        (tables, name): pool.submit(check, *inputs[tables], name)
        for tables, name in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(checks, tables, name):
    checks[tables, name].result()


@pytest.mark.parametrize("snapshot", ["sample_dir", "hostile_dir"])
def test_repair_inserts_expected_rows_with_unique_uuids(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    inserted_df = repair.repair_matches(spark, data_dir)
    assert_matches_sql(
        inserted_df.drop("unique_customer_key"),
        data_dir,
        repair.REPAIR_MATCHES_WITHOUT_KEYS_SQL,
    )
    keys = values(inserted_df, "unique_customer_key")
    assert len(set(keys)) == len(keys) > 0
    assert {uuid.UUID(key).version for key in keys} == {4}


@pytest.mark.parametrize("snapshot", ["sample_dir", "hostile_dir"])
def test_ingestion_loads_expected_rows_from_all_landing_formats(
    spark, request, snapshot
):
    data_dir = request.getfixturevalue(snapshot)
    loaded_df = ingestion.ingest_partitions(spark, data_dir)
    assert_matches_sql(
        loaded_df.drop("landing_file"),
        data_dir,
        ingestion.INGEST_PARTITIONS_WITHOUT_FILES_SQL,
    )
    assert loaded_df.filter(
        "landing_file IS NULL OR NOT endswith(landing_file, file_format)"
    ).isEmpty()
