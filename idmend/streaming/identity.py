"""Identity resolution jobs for streams of conversions and match updates.

No watermark is used: sales can arrive months late and a few are dated centuries ahead, so any watermark
would drop rows. The identity map is reduced to date spans once per run. Joins run inside each micro-batch,
where the spans can be prefiltered to the batch's customers and hot keys can be salted.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.functions.conversions import TEST_CONVERSION_IDS, fallback_date, sale_time
from idmend.functions.times import truncate_to_hour
from idmend.operators.conversions import filter_eligible
from idmend.operators.decisions import is_valid_update, with_effective_update
from idmend.operators.joins import lookup, span_join
from idmend.operators.key_filter import prefilter_by_keys
from idmend.operators.repair import repair_matches
from idmend.operators.timeline import covered_spans, winning_segments
from idmend.sources import schemas, scratch
from idmend.sources.key_index import KeyIndex
from idmend.sources.schemas import DATE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from idmend.sources.tables import Table
from idmend.streaming.runner import process_available_batches
from idmend.streaming.sinks import AppendSink, UpsertSink

RESOLVED_ARRIVALS = build_schema(
    ingest_seq=LONG, customer_id=STRING, effective_date=DATE, og_customer_id=STRING
)
HOURLY_COVERAGE = build_schema(hour_start=TIMESTAMP_NTZ, n_rows=LONG, n_uncovered=LONG)
CURRENT_IDENTITIES = build_schema(
    customer_id=STRING,
    og_customer_id=STRING,
    effective_date=DATE,
    update_id=LONG,
    n_updates=LONG,
)
GAP_STATUS = build_schema(
    ingest_seq=LONG,
    customer_id=STRING,
    sale_date=DATE,
    update_id=LONG,
    og_customer_id=STRING,
    status=STRING,
)


def patch_map(
    batch: DataFrame,
    matches: Table,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> None:
    """Append a self-match for each uncovered customer and date. Replaying a batch is idempotent."""
    matches.append(
        repair_matches(
            batch, KeyIndex.of_map(matches).holders(batch), "customer_day", excluded_ids
        )
    )


def repair_identity_stream(
    conversions: DataFrame,
    matches: Table,
    checkpoint: str,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> None:
    """Repair the stored identity map from a stream of conversions, inserting each uncovered customer and date once."""
    process_available_batches(
        conversions,
        lambda batch, _batch_id: patch_map(batch, matches, excluded_ids),
        checkpoint,
    )


def resolve_identity_stream(
    raw_df: DataFrame, matches: DataFrame, path: str, checkpoint: str
) -> DataFrame:
    """Append each incoming row with its resolved identity to the table at `path`, and return the table."""
    resolved_sink = AppendSink(raw_df.sparkSession, path, RESOLVED_ARRIVALS)

    def resolve_batch(batch: DataFrame, batch_id: int) -> None:
        resolved_sink.append(
            span_join(batch, get_spans(batch), F.col("effective_date")), batch_id
        )

    with _materialize_spans_lazily(winning_segments(matches)) as get_spans:
        process_available_batches(
            raw_df.select(
                "ingest_seq", "customer_id", fallback_date().alias("effective_date")
            ),
            resolve_batch,
            checkpoint,
        )
    return resolved_sink.read()


def monitor_hourly_coverage(
    raw_df: DataFrame,
    matches: DataFrame,
    path: str,
    checkpoint: str,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Upsert total and uncovered row counts per sale hour into the table at `path`, and return the table."""
    coverage_sink = UpsertSink(raw_df.sparkSession, path, HOURLY_COVERAGE, "hour_start")
    sales = (
        filter_eligible(raw_df, excluded_ids)
        .select("ingest_seq", "customer_id", sale_time().alias("sold_at"))
        .dropna()
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_rows", "n_uncovered")]

    def upsert_counts(batch: DataFrame, batch_id: int) -> None:
        batch_counts = (
            span_join(
                batch,
                get_spans(batch).withColumn("covered", F.lit(True)),
                F.col("sold_at").cast("date"),
            )
            .groupBy(truncate_to_hour(F.col("sold_at")).alias("hour_start"))
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.isnull("covered")).alias("n_uncovered"),
            )
        )
        totals = (
            batch_counts.withColumn("changed", F.lit(True))
            .unionByName(coverage_sink.read(before=batch_id), allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(*sum_exprs, F.max("changed").alias("changed"))
        )
        coverage_sink.upsert(totals.filter("changed"), batch_id)

    with _materialize_spans_lazily(covered_spans(matches)) as get_spans:
        process_available_batches(sales, upsert_counts, checkpoint)
    return coverage_sink.read()


def track_current_identities(
    updates: DataFrame, path: str, checkpoint: str
) -> DataFrame:
    """Upsert each customer's latest match update into the table at `path`, and return the table.

    Redelivered updates are deduplicated against the `update_id` values stored in `PATH.seen`.
    Unlike streaming `dropDuplicates`, this collapses duplicates before the shuffle.
    """
    spark = updates.sparkSession
    identity_sink = UpsertSink(
        spark, path, CURRENT_IDENTITIES, "customer_id", looked_up_by="customer_id"
    )
    seen_ids_sink = AppendSink(
        spark,
        f"{path.rstrip('/')}.seen",
        build_schema(update_id=LONG),
        looked_up_by="update_id",
    )
    latest_update = F.max(F.struct("effective_date", "update_id", "og_customer_id"))

    def upsert_identities(batch: DataFrame, batch_id: int) -> None:
        seen_ids = prefilter_by_keys(
            seen_ids_sink.read(before=batch_id, near=batch), batch, "update_id"
        )
        with scratch.ScratchWorkspace(batch.sparkSession, "decisions") as workspace:
            new_updates = workspace.stage(
                batch.dropDuplicates(["update_id"]).join(
                    seen_ids, "update_id", "left_anti"
                )
            )
            seen_ids_sink.append(new_updates, batch_id)
            current_identities = (
                new_updates.withColumn("n_updates", F.lit(1))
                .unionByName(identity_sink.read_keys(new_updates, before=batch_id))
                .groupBy("customer_id")
                .agg(
                    latest_update.alias("newest"), F.sum("n_updates").alias("n_updates")
                )
            )
            identity_sink.upsert(
                current_identities.select("customer_id", "newest.*", "n_updates"),
                batch_id,
            )

    process_available_batches(
        updates.filter(is_valid_update()), upsert_identities, checkpoint
    )
    return identity_sink.read()


def close_gaps(
    raw_df: DataFrame,
    updates: DataFrame,
    matches: DataFrame,
    folder: str,
    checkpoint: str,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Upsert each uncovered sale with its effective update into the `gaps` table under `folder`, and return the table.

    Sales and updates can arrive in either order, and a later update may override or retract an earlier one.
    Both are therefore stored, and each batch evaluates its new gaps and the stored gaps its updates may affect.
    Streaming state keyed by customer would be skewed, with all of the walk-in account's gaps under one key.
    """
    spark = raw_df.sparkSession
    sale_date = F.col("sale_date")
    gap_sink = UpsertSink(
        spark, f"{folder}/gaps", GAP_STATUS, "ingest_seq", looked_up_by="customer_id"
    )
    update_sink = AppendSink(
        spark, f"{folder}/decisions", schemas.MATCH_UPDATES, looked_up_by="customer_id"
    )
    sales = (
        filter_eligible(raw_df, excluded_ids)
        .select("ingest_seq", "customer_id", fallback_date().alias("sale_date"))
        .dropna()
    )
    status = F.when(F.col("og_customer_id").isNull(), "open").otherwise("closed")

    def upsert_gaps(batch: DataFrame, batch_id: int) -> None:
        new_updates = update_sink.append(
            batch.filter(F.col("update_id").isNotNull()), batch_id
        )
        earliest_dates = new_updates.groupBy("customer_id").agg(
            F.min("effective_date").alias("since")
        )
        gap_versions = gap_sink.versions(before=batch_id, near=new_updates).select(
            sales.columns
        )
        candidate_gaps = prefilter_by_keys(gap_versions, new_updates, "customer_id")
        affected_gaps = lookup(
            candidate_gaps,
            earliest_dates,
            "customer_id",
            "left_semi",
            where=sale_date >= F.col("since"),
        ).distinct()
        new_sales = batch.filter(sale_date.isNotNull()).select(sales.columns)
        new_gaps = span_join(new_sales, get_spans(new_sales), sale_date, "left_anti")
        with scratch.ScratchWorkspace(spark, "due-gaps") as workspace:
            pending = workspace.stage(new_gaps.unionByName(affected_gaps))
            evaluated = with_effective_update(
                pending,
                prefilter_by_keys(
                    update_sink.read(near=pending), pending, "customer_id"
                ),
                sale_date,
            )
            gap_sink.upsert(evaluated.withColumn("status", status), batch_id)

    with _materialize_spans_lazily(covered_spans(matches)) as get_spans:
        process_available_batches(
            sales.unionByName(
                updates.filter(is_valid_update()), allowMissingColumns=True
            ),
            upsert_gaps,
            checkpoint,
        )
    return gap_sink.read()


@contextmanager
def _materialize_spans_lazily(
    spans: DataFrame,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that prefilters `spans` to a batch's customers.

    The spans are materialized on the first call, so an idle run never computes them.
    """
    with scratch.ScratchWorkspace(spans.sparkSession, "spans") as workspace:
        get_staged_spans = cache(lambda: workspace.stage(spans))
        yield lambda batch: prefilter_by_keys(get_staged_spans(), batch, "customer_id")
