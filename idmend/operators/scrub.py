"""Parse and validate delivered files, classifying each line as skipped, rejected or accepted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idmend.functions.conversions import TIME_COLUMNS
from idmend.functions.lines import FIELDS, parse_json_line, parse_time, split_csv
from idmend.operators.dedup import duplicate_keys
from idmend.operators.joins import lookup
from idmend.sources import schemas

VERDICTS = ("accepted", "rejected", "skipped")
ARRIVAL_NUMBERS_PER_DAY = 10**12


def scrub_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields and a `verdict`. Rejected lines keep their text, `reason` and `bad_field`.

    Empty lines and the header on line 1 of a CSV file are skipped. Whitespace is not trimmed.
    """
    text = F.col("line_text")
    is_json = F.col("source_file_name").endswith(".json")
    as_json = F.when(is_json, parse_json_line(text))
    as_csv = F.when(~is_json, split_csv(text))
    parsed = F.struct(as_json.alias("json"), as_csv.alias("csv"))
    raw_fields = {
        name: F.coalesce(F.col("json")[name], F.get("csv", index))
        for index, name in enumerate(FIELDS)
    }
    timestamps = F.struct(
        *[parse_time(F.col(name)).alias(f"{name}_parsed") for name in TIME_COLUMNS]
    )

    is_well_formed = F.coalesce(
        F.col("json").isNotNull() | (F.size("csv") == len(FIELDS)), F.lit(False)
    )
    bad_fields = [
        F.when(F.col(name).isNotNull() & F.col(f"{name}_parsed").isNull(), name)
        for name in TIME_COLUMNS
    ]
    reason = F.when(~is_well_formed, "malformed").when(
        F.col("bad_field").isNotNull(), "bad_timestamp"
    )
    is_skipped = (F.coalesce(text, F.lit("")) == "") | (
        ~is_json & (F.col("line_no") == 1)
    )
    verdict = (
        F.when(is_skipped, "skipped")
        .when(F.col("reason").isNull(), "accepted")
        .otherwise("rejected")
    )
    return (
        # A generator ensures the text is parsed once; Spark would inline a plain expression into each filter.
        lines.select("*", F.inline(F.array(parsed)))
        .withColumns(raw_fields)
        .select("*", F.inline(F.array(timestamps)))
        .withColumn("bad_field", F.when(is_well_formed, F.coalesce(*bad_fields)))
        .withColumn("reason", reason)
        .withColumns(
            {name: F.col(f"{name}_parsed") for name in TIME_COLUMNS}
            | {"verdict": verdict}
        )
        .withColumn("line_text", F.when(F.col("verdict") == "rejected", text))
        .select(*lines.columns, *FIELDS, "verdict", "reason", "bad_field")
    )


def accepted_rows(scrubbed: DataFrame) -> DataFrame:
    return scrubbed.filter(F.col("verdict") == "accepted").select(
        schemas.EXTRACTED_LINES.names
    )


def rejected_lines(scrubbed: DataFrame) -> DataFrame:
    return scrubbed.filter(F.col("verdict") == "rejected").select(
        schemas.QUARANTINED_LINES.names
    )


def as_raw_conversions(
    accepted: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Assign each accepted line an `ingest_seq`, ordered by load day, file name and line number.

    Each day has its own sequence range, so reloads are deterministic and don't need to read other
    days. Late-arriving files continue the sequence from the `existing` rows of their day.
    """
    file_keys = ["partition_date", "source_file_name"]
    by_file_name = Window.partitionBy("partition_date").orderBy("source_file_name")
    base_seq = F.unix_date("partition_date").cast("long") * ARRIVAL_NUMBERS_PER_DAY
    files = (
        accepted.groupBy(file_keys)
        .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .withColumn(
            "lines_so_far",
            F.sum(F.col("last_line") - F.col("first_line") + 1).over(by_file_name),
        )
    )
    if existing is not None:
        max_seq_by_day = existing.groupBy("partition_date").agg(
            F.max("ingest_seq").alias("last_arrival")
        )
        files = files.join(max_seq_by_day, "partition_date", "left")
        base_seq = F.greatest(base_seq, "last_arrival")
    offsets = files.select(
        *file_keys,
        (base_seq + F.col("lines_so_far") - F.col("last_line")).alias("offset"),
    )
    numbered = lookup(accepted, offsets, file_keys, "inner").withColumn(
        "ingest_seq", F.col("offset") + F.col("line_no")
    )
    return numbered.select(schemas.CONVERSIONS.names)


def verdict_counts_by_file(scrubbed: DataFrame) -> DataFrame:
    """Return `n_accepted`, `n_rejected` and `n_skipped` for each file."""
    return scrubbed.groupBy("source_file_name", "partition_date").agg(
        *[
            F.count_if(F.col("verdict") == verdict).alias(f"n_{verdict}")
            for verdict in VERDICTS
        ]
    )


def day_outcomes(scrubbed: DataFrame) -> DataFrame:
    """Return each load day's `outcome`, which determines whether to proceed, fix duplicate keys or stop."""
    totals = (
        verdict_counts_by_file(scrubbed)
        .groupBy("partition_date")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_accepted").alias("n_accepted"),
            F.sum("n_rejected").alias("n_rejected"),
        )
    )
    duplicate_counts = (
        duplicate_keys(accepted_rows(scrubbed), ["partition_date", "unique_key"])
        .groupBy("partition_date")
        .agg(F.count("*").alias("n_repeated_keys"))
    )
    outcome = (
        F.when(F.col("n_rejected") > 0, "error_others")
        .when(F.col("n_repeated_keys") > 0, "error_conversion_unique_key")
        .otherwise("ok")
    )
    return (
        totals.join(duplicate_counts, "partition_date", "left")
        .fillna(0)
        .withColumn("outcome", outcome)
    )
