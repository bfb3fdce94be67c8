"""Fill coverage gaps using existing identities from the identity map.

A self-match creates a new identity for a known customer whose id arrived with different casing, or
whose span started a few days late. These rows cover the same dates without splitting the identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.functions.contacts import normalize_customer_id
from idmend.functions.spans import is_repair_row
from idmend.operators.gaps import nearest_identities
from idmend.operators.joins import HotKeys, lookup, span_join
from idmend.operators.key_filter import prefilter_by_keys
from idmend.operators.repair import customer_day_matches
from idmend.operators.timeline import winning_segments

MAX_DISTANCE_DAYS = 30


def matches_from_history(
    missing_days: DataFrame,
    matches: DataFrame,
    max_distance_days: int = MAX_DISTANCE_DAYS,
) -> DataFrame:
    """Build a single-day identity map row per `old_customer_id` and `effective_date`, with its match `basis`.

    Ids are compared ignoring case and padding. The basis is the first rule that applies:

    - "other_spelling": a variant of the id has an identity on the same date;
    - "nearby_span": the id has an identity within `max_distance_days`, and the nearest is used;
    - "self": the id maps to itself.

    Self-matches from earlier repairs carry no identity information, so they are ignored.
    """
    repair_rows = customer_day_matches(missing_days)
    gaps = repair_rows.withColumns(
        {
            "spelling": F.col("customer_id"),
            "customer_id": normalize_customer_id(),
            "sale_date": F.col("effective_end_date"),
        }
    ).drop("og_customer_id")
    non_repair_rows = matches.filter(
        ~is_repair_row() & F.col("og_customer_id").isNotNull()
    )
    history = prefilter_by_keys(
        non_repair_rows.withColumn("customer_id", normalize_customer_id()),
        gaps,
        "customer_id",
    )

    join_keys = ["customer_id", "sale_date"]
    nearest = nearest_identities(gaps, history).filter(
        F.col("distance_days") <= max_distance_days
    )
    with_nearest = lookup(
        gaps,
        nearest.select(*join_keys, F.col("og_customer_id").alias("nearby")),
        join_keys,
    )
    candidates = span_join(
        with_nearest,
        winning_segments(history),
        F.col("sale_date"),
        hot=HotKeys.for_span_join(gaps),
    )
    basis = (
        F.when(F.col("og_customer_id").isNotNull(), "other_spelling")
        .when(F.col("nearby").isNotNull(), "nearby_span")
        .otherwise("self")
    )
    identity = F.coalesce("og_customer_id", "nearby", "spelling")
    resolved = candidates.withColumns(
        {"customer_id": F.col("spelling"), "og_customer_id": identity, "basis": basis}
    )
    return resolved.select(*repair_rows.columns, "basis")
