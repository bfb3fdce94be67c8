"""Backfill jobs, run against a sandbox copy of the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idmend.functions.conversions import fallback_date
from idmend.operators.resolve import with_covering_count
from idmend.plans import backfill as jobs
from idmend.plans import finish, identity, ingest
from idmend.queries import sandbox
from idmend.queries import sql_parts as sql
from idmend.queries.ingestion import INGEST_LANDING_FILES_SQL, SCRUBBED_LINES
from idmend.queries.period import BACKFILL_END, FIRST_LOAD_DAY
from idmend.sources import scratch
from idmend.sources.frames import literal_frame, load_days
from idmend.sources.schemas import (
    DATE,
    BOOLEAN,
    LONG,
    QUARANTINED_LINES,
    RESOLVED_CONVERSIONS,
    build_schema,
)
from idmend.sources.snapshot import Snapshot
from idmend.sources.warehouse import Warehouse

DAY_REPORT = build_schema(
    partition_date=DATE,
    n_loaded=LONG,
    n_duplicates=LONG,
    n_failing_before=LONG,
    n_inserted=LONG,
    n_failing_after=LONG,
    committed=BOOLEAN,
)

_UNFINISHED = "FROM raw_conversions ANTI JOIN finished_days USING (partition_date)"
_SURVIVORS = (
    f"FROM loaded ANTI JOIN untouched USING (unique_key) QUALIFY {sql.IS_FIRST_LOAD}"
)


def _warehouse_copy(spark: SparkSession, data_dir: str) -> Warehouse:
    snapshot = Snapshot(spark, data_dir)
    return sandbox.warehouse_with(
        spark,
        landing=snapshot.raw_conversions,
        conversions=snapshot.conversions,
        matches=snapshot.matches,
        log=snapshot.finished_days,
    )


def backfill(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_LOAD_DAY,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Load, deduplicate, publish, repair and commit the pending partitions in a date range; return daily counts."""
    return jobs.backfill(_warehouse_copy(spark, data_dir), start, end)


# CTEs that compute the backfill counts from the incoming rows (`loaded`) and the existing rows (`untouched`).
_REPORT = f"""
survivors AS ({_SURVIVORS}),
gaps AS (
    SELECT *, sale_date IS NOT NULL AND source_file_name IS NOT NULL AS repairable
    FROM {sql.gaps("sale_date", "survivors")}
),
added AS (SELECT min(partition_date) AS partition_date FROM gaps WHERE repairable GROUP BY customer_id, sale_date),
events AS (
    SELECT partition_date, 'loaded' AS event FROM loaded
    UNION ALL SELECT partition_date, 'published' FROM survivors
    UNION ALL SELECT partition_date, 'unrepairable' FROM gaps WHERE NOT repairable
    UNION ALL SELECT partition_date, 'added' FROM added
),
report AS (
    SELECT partition_date, count(*) FILTER (event = 'loaded') AS n_loaded,
           n_loaded - count(*) FILTER (event = 'published') AS n_duplicates, n_loaded - n_duplicates AS n_published,
           count(*) FILTER (event = 'unrepairable') AS n_unrepairable,
           count(*) FILTER (event = 'added') AS n_matches_added
    FROM events GROUP BY partition_date
)"""

BACKFILL_SQL = f"""
WITH loaded AS ({_UNFINISHED} WHERE partition_date BETWEEN DATE '{FIRST_LOAD_DAY}' AND DATE '{BACKFILL_END}'),
untouched AS (FROM conversions ANTI JOIN loaded USING (partition_date)),
{_REPORT}
SELECT * FROM report
"""


def finish_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, impute UTC times, model, repair, resolve and commit pending partitions; return the resolved rows."""
    warehouse = _warehouse_copy(spark, data_dir)
    resolved = sandbox.new_daily_table(spark, RESOLVED_CONVERSIONS)
    report = finish.finish_days(
        warehouse, scratch.new_scratch_path(spark, "models"), resolved
    )
    days = load_days(report)
    join_keys = ["ingest_seq", "partition_date"]
    identities = resolved.read_days(days).select(
        *join_keys, F.col("effective_date").alias("sale_date"), "og_customer_id"
    )
    published = warehouse.conversions.read_days(days).select(
        *join_keys, "customer_id", "demand_date_utc"
    )
    is_committed = F.col("partition_date").isin(list(warehouse.log.lines().values()))
    return published.join(identities, join_keys).withColumn("logged", is_committed)


FINISH_DAYS_SQL = f"""
WITH loaded AS ({_UNFINISHED}),
untouched AS (FROM conversions ANTI JOIN loaded USING (partition_date)),
survivors AS ({_SURVIVORS}),
offsets AS {sql.clock_offsets("raw_conversions")},
published AS (
    SELECT {sql.CONVERSION_COLUMNS} FROM (
        SELECT * REPLACE (coalesce(demand_date_utc, {sql.to_utc("demand_date")}) AS demand_date_utc)
        FROM {sql.sales("survivors")} c)
),
repaired AS (FROM customer_matches UNION ALL {sql.daily_patches("published")}),
tested AS (
    SELECT *, {sql.is_covered("demand_day", "repaired")} AS passes FROM {sql.resolved("published", "repaired")} c
)
SELECT ingest_seq, partition_date, customer_id, demand_date_utc, sale_date, og_customer_id,
       20 * count(*) FILTER (eligible AND NOT passes) OVER days <= count(*) FILTER (eligible) OVER days AS logged
FROM tested WINDOW days AS (PARTITION BY partition_date)
"""


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process delivered lines end to end: clean, deduplicate, publish, repair and commit; return daily counts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = sandbox.warehouse_with(
        spark,
        conversions=snapshot.conversions,
        matches=snapshot.matches,
        log=snapshot.finished_days,
    )
    quarantine = sandbox.new_daily_table(spark, QUARANTINED_LINES)
    return ingest.load_deliveries(snapshot.landing_lines, warehouse, quarantine)


LOAD_DELIVERIES_SQL = f"""
WITH accepted AS (
    SELECT row_number() OVER (ORDER BY partition_date, source_file_name, line_no) AS ingest_seq, *
    FROM ({INGEST_LANDING_FILES_SQL})
),
loaded AS (FROM accepted ANTI JOIN finished_days USING (partition_date)),
late AS (
    FROM accepted SEMI JOIN finished_days USING (partition_date) ANTI JOIN conversions USING (unique_key)
    QUALIFY {sql.IS_FIRST_LOAD}
),
untouched AS (
    SELECT unique_key FROM conversions ANTI JOIN loaded USING (partition_date) UNION ALL SELECT unique_key FROM late
), {_REPORT},
delivered AS (
    SELECT partition_date, count(*) FILTER (verdict = 'rejected') AS n_rejected FROM {SCRUBBED_LINES} GROUP BY ALL
)
SELECT partition_date, coalesce(COLUMNS('^n_.*'), 0) AS '\\0' FROM delivered LEFT JOIN report USING (partition_date)
LEFT JOIN (SELECT partition_date, count(*) AS n_late FROM late GROUP BY ALL) USING (partition_date)
"""


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill after each of its first two writes, resume it, and return the published rows."""
    warehouse = _warehouse_copy(spark, data_dir)
    jobs.BackfillRun.plan(warehouse).publish()

    second_attempt = jobs.BackfillRun.plan(warehouse)
    second_attempt.publish()
    second_attempt.repair()

    jobs.backfill(warehouse)
    # All partitions are committed, so this rerun is a no-op.
    jobs.backfill(warehouse)

    published = with_covering_count(
        warehouse.conversions.read(), warehouse.matches.read(), fallback_date()
    )
    # Small enough to broadcast: one row per partition date.
    log_counts = F.broadcast(
        warehouse.log.read()
        .groupBy("partition_date")
        .agg(F.count("*").alias("n_log_lines"))
    )
    report = published.join(log_counts, "partition_date", "left").fillna(
        {"n_log_lines": 0}
    )
    return report.select(
        "partition_date", "ingest_seq", "unique_key", "n_covering", "n_log_lines"
    )


BACKFILL_RESUME_SQL = f"""
WITH loaded AS ({_UNFINISHED}),
untouched AS (FROM conversions ANTI JOIN loaded USING (partition_date)),
survivors AS ({_SURVIVORS}),
published AS (FROM untouched UNION ALL FROM survivors),
repaired AS (FROM customer_matches UNION ALL {sql.daily_patches("survivors")}),
logged AS (SELECT partition_date FROM finished_days UNION ALL SELECT DISTINCT partition_date FROM loaded)
SELECT partition_date, ingest_seq, unique_key,
       (SELECT count(*) FROM repaired m WHERE {sql.covers("sale_date")}) AS n_covering,
       (SELECT count(*) FROM logged l WHERE l.partition_date = c.partition_date) AS n_log_lines
FROM {sql.sales("published")} c
"""


def backfill_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one daily iteration: load the day after the last log entry, test coverage, repair and retest."""
    report = jobs.backfill_next_day(_warehouse_copy(spark, data_dir))
    return literal_frame(spark, [report] if report else [], DAY_REPORT)


BACKFILL_NEXT_DAY_SQL = f"""
WITH next_day AS (SELECT arg_max(partition_date, line_no) + 1 AS partition_date FROM finished_days HAVING count(*) > 0),
loaded AS (FROM raw_conversions SEMI JOIN next_day USING (partition_date)),
untouched AS (FROM conversions ANTI JOIN next_day USING (partition_date)),
survivors AS ({_SURVIVORS}),
published AS (FROM untouched UNION ALL FROM survivors),
inserted AS (
    SELECT DISTINCT source_file_name, customer_id, conversion_id, sale_date
    FROM {sql.gaps("sale_date", "published")} WHERE source_file_name IS NOT NULL
),
repaired AS (FROM customer_matches UNION ALL SELECT customer_id, customer_id, NULL, sale_date, sale_date FROM inserted)
SELECT *, n_failing_after = 0 AS committed FROM (
    SELECT partition_date, (SELECT count(*) FROM loaded) AS n_loaded,
           (SELECT count(*) FROM loaded) - (SELECT count(*) FROM survivors) AS n_duplicates,
           (SELECT count(DISTINCT (source_file_name, customer_id, conversion_id, demand_day))
            FROM {sql.gaps("demand_day", "published")}) AS n_failing_before,
           (SELECT count(*) FROM inserted) AS n_inserted,
           (SELECT count(DISTINCT (source_file_name, customer_id, conversion_id, demand_day))
            FROM {sql.gaps("demand_day", "published", "repaired")}) AS n_failing_after
    FROM next_day)
"""


def backfill_day_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty table, repairing after each partition; return its insert counts by customer and date."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = sandbox.warehouse_with(
        spark,
        landing=snapshot.raw_conversions,
        matches=snapshot.matches,
        log=snapshot.finished_days,
    )
    return (
        jobs.backfill_day_by_day(warehouse)
        .groupBy(
            "partition_date",
            "customer_id",
            F.col("effective_start_date").alias("effective_date"),
        )
        .agg(F.count("*").alias("n_inserted"))
    )


BACKFILL_DAY_BY_DAY_SQL = f"""
WITH loaded AS ({_UNFINISHED}),
survivors AS (FROM loaded QUALIFY {sql.IS_FIRST_LOAD}),
open_gaps AS (
    SELECT d.partition_date, customer_id, sale_date AS effective_date,
           count(DISTINCT (source_file_name, conversion_id)) AS n_inserted
    FROM (SELECT DISTINCT partition_date FROM loaded) d
    JOIN {sql.gaps("sale_date", "survivors")} g ON g.partition_date <= d.partition_date
    WHERE source_file_name IS NOT NULL GROUP BY ALL
)
SELECT * FROM open_gaps
QUALIFY effective_date IS NULL OR partition_date = min(partition_date) OVER (PARTITION BY customer_id, effective_date)
"""


def commit_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the published partitions that pass the coverage test, and return the commit log."""
    snapshot = Snapshot(spark, data_dir)
    log = sandbox.warehouse_with(spark, log=snapshot.finished_days).log
    return identity.commit_partitions(snapshot.conversions, snapshot.matches, log)


COMMIT_PARTITIONS_SQL = f"""
SELECT line_no, partition_date, false AS is_new FROM finished_days
UNION ALL
SELECT (SELECT coalesce(max(line_no), 0) FROM finished_days) + row_number() OVER (ORDER BY partition_date),
       partition_date, true
FROM (SELECT partition_date FROM conversions
      EXCEPT SELECT partition_date FROM finished_days
      EXCEPT SELECT partition_date FROM {sql.gaps("demand_day")})
"""
