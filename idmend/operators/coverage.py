"""The coverage check, which requires an identity for every eligible conversion, and related reports.

Filters are placed after lookups. Spark still pushes them down to the scan, and the lookup's
hot-key sampling then only reads the customer id column.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.functions.conversions import (
    TEST_CONVERSION_IDS,
    fallback_date,
    is_eligible,
    sender,
    utc_demand_date,
)
from idmend.operators.conversions import distinct_conversions, filter_eligible
from idmend.operators.joins import HotKeys, lookup
from idmend.operators.numbering import number_rows
from idmend.operators.resolve import uncovered, with_coverage

WARNING_THRESHOLD = 0.25


def failing_rows(
    conversions: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Return eligible rows with no identity on their UTC demand date, including rows where that date is null."""
    return filter_eligible(
        uncovered(conversions, matches, utc_demand_date()), excluded_ids
    )


def gap_rows(
    conversions: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return eligible rows with no identity on their sale date, which is added as `sale_date`."""
    sales = conversions.withColumn("sale_date", fallback_date())
    return filter_eligible(
        uncovered(sales, matches, F.col("sale_date"), hot=hot), excluded_ids
    )


def coverage_check(
    conversions: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Return the distinct conversions that fail the coverage check. An empty result means it passes."""
    return distinct_conversions(
        failing_rows(conversions, matches, excluded_ids), utc_demand_date()
    ).drop("n_rows")


def failing_shares(
    conversions: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute `n_eligible`, `n_failing` and `failing_share` for each partition date with eligible rows."""
    return (
        filter_eligible(
            with_coverage(conversions, matches, utc_demand_date(), hot=hot),
            excluded_ids,
        )
        .groupBy("partition_date")
        .agg(
            F.count("*").alias("n_eligible"),
            F.count_if(~F.col("covered")).alias("n_failing"),
        )
        .withColumn("failing_share", F.col("n_failing") / F.col("n_eligible"))
    )


def missing_conversions(
    conversions: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Return the distinct conversions with no identity on their sale date."""
    gaps = gap_rows(conversions, matches, excluded_ids)
    return distinct_conversions(gaps, F.col("sale_date")).drop("n_rows")


def order_missing(missing: DataFrame) -> DataFrame:
    """Sort by customer and date. Only reports need this; repairs don't depend on row order."""
    return missing.orderBy(
        "old_customer_id", "effective_date", "conversion_id", "source_file_name"
    )


def missing_report(missing: DataFrame) -> DataFrame:
    """Sort the missing conversions and add a `report_line` row number."""
    return number_rows(order_missing(missing), "report_line")


def affected_files(missing: DataFrame) -> DataFrame:
    """Count missing conversions per source file as `n_missing`. Null file names form one group."""
    return missing.groupBy("source_file_name").agg(F.count("*").alias("n_missing"))


def filter_by_source_files(
    df: DataFrame, files: DataFrame, *, hot: HotKeys | None = None
) -> DataFrame:
    """Keep rows whose `source_file_name` appears in `files`. Null file names never match."""
    return lookup(
        df,
        files.select("source_file_name").distinct(),
        "source_file_name",
        "left_semi",
        hot=hot,
    )


def rows_in_affected_files(
    conversions: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Return all rows from files that fail the coverage check, with failing rows flagged in `fails`."""
    hot_customers = HotKeys.for_span_join(conversions)
    hot_files = HotKeys.measure(conversions, "source_file_name")
    flagged_rows = with_coverage(
        conversions, matches, utc_demand_date(), hot=hot_customers
    ).select(
        "ingest_seq",
        "source_file_name",
        "partition_date",
        "conversion_id",
        "customer_id",
        (is_eligible(excluded_ids) & ~F.col("covered")).alias("fails"),
    )
    failures = filter_eligible(
        uncovered(conversions, matches, utc_demand_date(), hot=hot_customers),
        excluded_ids,
    )
    return filter_by_source_files(flagged_rows, failures, hot=hot_files)


def coverage_warnings(
    conversions: DataFrame,
    matches: DataFrame,
    threshold: float = WARNING_THRESHOLD,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Classify each file's coverage failure rate: "ok" if 0, "warn" if at most `threshold`, otherwise "error"."""
    rate = F.col("missing_rate")
    return (
        with_coverage(
            filter_eligible(conversions, excluded_ids), matches, utc_demand_date()
        )
        .select(
            "source_file_name",
            "customer_id",
            "conversion_id",
            utc_demand_date(),
            "covered",
        )
        .distinct()
        .groupBy("source_file_name")
        .agg(
            F.count("*").alias("n_total"),
            F.count_if(~F.col("covered")).alias("n_missing"),
        )
        .withColumn("missing_rate", F.col("n_missing") / F.col("n_total"))
        .withColumn(
            "level",
            F.when(rate == 0, "ok").when(rate <= threshold, "warn").otherwise("error"),
        )
    )


def utc_only_impact(
    conversions: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Count the rows per sender that would lose their date or identity if local timestamps were ignored."""
    sales = filter_eligible(conversions, excluded_ids).select(
        "ingest_seq",
        "customer_id",
        sender().alias("sender"),
        fallback_date().alias("sale_date"),
        (
            fallback_date().isNotNull()
            & F.coalesce("demand_date_utc", "shipped_date_utc").isNull()
        ).alias("local"),
    )
    loses_coverage = F.col("local") & F.col("covered")
    return (
        with_coverage(sales, matches, F.col("sale_date"))
        .groupBy("sender")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("covered").alias("n_covered"),
            F.count_if("local").alias("n_losing_date"),
            F.count_if(loses_coverage).alias("n_losing_cover"),
            F.count_distinct(F.when(loses_coverage, F.col("customer_id"))).alias(
                "n_customers_hit"
            ),
        )
    )
