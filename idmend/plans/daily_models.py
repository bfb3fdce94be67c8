"""Analytics tables, built per partition date from deduplicated rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.functions.conversions import fallback_date, sale_time, sender
from idmend.operators.dedup import new_rows
from idmend.operators.merge import not_yet_published
from idmend.plans.data_tests import DataTest
from idmend.session import run_concurrently
from idmend.sources import schemas, scratch
from idmend.sources.frames import literal_frame
from idmend.sources.tables import DatePartitionedTable

_EXPECTED = schemas.build_schema(
    partition_date=schemas.DATE, model=schemas.STRING, n_expected=schemas.LONG
)


def orders(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order. POS terminals reuse conversion ids, so the key includes sender and customer."""
    return lines.groupBy(
        "partition_date", sender().alias("sender"), "conversion_id", "customer_id"
    ).agg(
        F.count("*").alias("n_lines"),
        F.count_if(fallback_date().isNull()).alias("n_undated_lines"),
        F.min(sale_time()).alias("sold_at"),
        F.max(F.coalesce("shipped_date_utc", "shipped_date")).alias("shipped_at"),
    )


def customer_days(order_rows: DataFrame) -> DataFrame:
    """Aggregate orders to one row per customer id and partition date."""
    return order_rows.groupBy("partition_date", "customer_id").agg(
        F.count("conversion_id").alias("n_orders"),
        F.sum("n_lines").alias("n_lines"),
        F.min("sold_at").alias("first_sold_at"),
        F.max("sold_at").alias("last_sold_at"),
    )


def sender_days(order_rows: DataFrame) -> DataFrame:
    """Aggregate orders to one row per sender and partition date."""
    return order_rows.groupBy("partition_date", "sender").agg(
        F.count("conversion_id").alias("n_orders"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_undated_lines").alias("n_undated_lines"),
    )


@dataclass(frozen=True)
class Model:
    """A table built from the upstream model `source`, with one row per partition date and `key`."""

    name: str
    source: str
    key: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]


MODELS = (
    Model("orders", "lines", ("sender", "conversion_id", "customer_id"), orders),
    Model("customer_days", "orders", ("customer_id",), customer_days),
    Model("sender_days", "orders", ("sender",), sender_days),
)


def audit(
    model: Model, df: DataFrame, expected_counts: Mapping[date, int]
) -> DataFrame:
    """For each date in `expected_counts`, check that the key is unique and `n_lines` sums to the expected count."""
    actual = (
        df.groupBy("partition_date", *model.key)
        .agg(F.count("*").alias("n_rows"), F.sum("n_lines").alias("n_lines"))
        .groupBy("partition_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_lines").alias("n_lines"),
            F.count_if(F.col("n_rows") > 1).alias("n_repeated_keys"),
        )
    )
    expected = literal_frame(
        df.sparkSession,
        [(day, model.name, n) for day, n in expected_counts.items()],
        _EXPECTED,
    )
    passed = (F.col("n_repeated_keys") == 0) & (F.col("n_lines") == F.col("n_expected"))
    return (
        expected.join(actual, "partition_date", "left")
        .fillna(0)
        .withColumn("passed", passed)
    )


def build_models(
    lines: DataFrame,
    expected_counts: Mapping[date, int],
    output_dir: str,
    models: Sequence[Model] = MODELS,
) -> DataFrame:
    """Build and audit the models. Only if all pass, overwrite the `expected_counts` partitions under `output_dir`.

    Returns the audit results, one row per partition date and model.
    """
    spark = lines.sparkSession
    model_outputs = {"lines": lines}
    with scratch.ScratchWorkspace(spark, "daily-models") as workspace:
        for model in models:
            model_outputs[model.name] = workspace.stage(
                model.build(model_outputs[model.source])
            )
        audits = [
            audit(model, model_outputs[model.name], expected_counts) for model in models
        ]
        results = scratch.stage(reduce(DataFrame.unionByName, audits))
        DataTest("daily models are whole", results.filter(~F.col("passed"))).require()

        def write_model(name: str) -> None:
            DatePartitionedTable(
                spark, f"{output_dir}/{name}", model_outputs[name].schema
            ).replace_days(model_outputs[name], expected_counts)

        run_concurrently(spark, *[partial(write_model, model.name) for model in models])
    return results


def build_daily_models(
    raw: DataFrame,
    published: DataFrame,
    day: date,
    output_dir: str,
    models: Sequence[Model] = MODELS,
) -> DataFrame:
    """Run `build_models` for one partition, using its `published` rows plus its `raw` rows not yet in the table."""
    partition_filter = F.col("partition_date") == day
    existing = published.filter(partition_filter)
    with scratch.ScratchWorkspace(raw.sparkSession, "new-lines") as workspace:
        added = workspace.stage(
            new_rows(
                not_yet_published(raw.filter(partition_filter), existing), published
            )
        )
        return build_models(
            existing.unionByName(added),
            {day: existing.count() + added.count()},
            output_dir,
            models,
        )
