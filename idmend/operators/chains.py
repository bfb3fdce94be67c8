"""Resolve transitive merge chains, where a customer's identity has itself been merged into another.

Each id points to its winning `og_customer_id`. An id is a root if it is unmapped or points to itself
or to null. Chains are resolved by pointer doubling: each iteration replaces a pointer with its target's
pointer, so a chain of n merges takes about log2(n) iterations and no depth limit is needed.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idmend.functions.conversions import fallback_date
from idmend.operators.joins import HotKeys, lookup, span_join
from idmend.operators.timeline import winning_identities_on, winning_spans
from idmend.sources import scratch

# An id with more pointers than this over time is hot: copying its spans to other ids is too expensive.
HOT_POINTER_THRESHOLD = 16
_UNBOUNDED_DAYS = 2**30


def _has_parent() -> Column:
    return F.col("og_customer_id").isNotNull() & (
        F.col("og_customer_id") != F.col("customer_id")
    )


def root_identities(matches: DataFrame, day: date) -> DataFrame:
    """Return `root_id` and `hops` for each customer mapped on `day`. `looped` flags chains that end in a cycle."""
    mappings = scratch.stage(winning_identities_on(matches, day))
    pointers = mappings.filter(_has_parent()).withColumns(
        {"first_day": F.lit(day), "last_day": F.lit(day)}
    )
    roots = mappings.filter(~_has_parent()).withColumns(_zero_hop_columns())
    results = [
        paths.select("customer_id", *_root_columns())
        for paths in (roots, _resolve_paths(_initial_paths(pointers)))
    ]
    return (
        results[0]
        .unionByName(results[1])
        .withColumn("looped", F.col("root_id").isNull())
    )


def resolve_conversion_roots(
    conversions: DataFrame,
    matches: DataFrame,
    hot_threshold: int = HOT_POINTER_THRESHOLD,
) -> DataFrame:
    """Resolve each conversion's `root_id` and `hops` using the merges in effect on its sale date.

    `status` is "resolved", "looped" or "uncovered". Chains are resolved over date spans, so the cost
    scales with the size of the identity map, not the number of sales. A regular lookup handles the first
    hop, which resolves most sales, and the tables from `_build_shortcut_tables` handle the remaining hops.
    """
    spans = scratch.stage(winning_spans(matches))
    sale_date = F.col("sale_date")
    sales = conversions.select(
        "ingest_seq", "customer_id", fallback_date().alias("sale_date")
    )
    first_hop = scratch.stage(
        span_join(sales, spans.withColumn("covered", F.lit(True)), sale_date)
    )

    with_parent = first_hop.filter(_has_parent()).withColumns(_one_hop_columns())
    for shortcuts in _build_shortcut_tables(spans.filter(_has_parent()), hot_threshold):
        with_parent = span_join(
            with_parent,
            _alias_as_next_path(shortcuts, "first_day", "last_day"),
            sale_date,
            on="target",
        )
        with_parent = with_parent.withColumns(_extended_path_columns()).select(
            *first_hop.columns, "target", "hops"
        )

    without_parent = first_hop.filter(~_has_parent()).withColumns(_zero_hop_columns())
    status = F.when(F.col("covered").isNull(), "uncovered").when(
        F.col("target").isNull(), "looped"
    )
    return (
        without_parent.unionByName(with_parent)
        .withColumn("target", F.when(F.col("covered"), F.col("target")))
        .select(
            *sales.columns,
            status.otherwise("resolved").alias("status"),
            *_root_columns(),
        )
    )


def _build_shortcut_tables(pointers: DataFrame, hot_threshold: int) -> list[DataFrame]:
    """Build path tables that, when joined in order, resolve any pointer target to its root.

    A path is split by the spans of every id along it. If a third of all ids passed through a hub with
    thousands of spans, each would get a copy of every span. To avoid this row explosion, paths from
    cold ids stop at hot ids, and a second table continues from there.
    """
    targets = pointers.select(F.col("og_customer_id").alias("customer_id")).distinct()
    is_hot = F.count("*").over(Window.partitionBy("customer_id")) > hot_threshold
    target_pointers = scratch.stage(
        pointers.join(targets, "customer_id", "left_semi").withColumn("busy", is_hot)
    )
    cold_pointers = target_pointers.filter(~F.col("busy"))
    hot_pointers = target_pointers.filter("busy")

    cold_paths = _resolve_paths(
        _initial_paths(cold_pointers).unionByName(
            _zero_hop_paths_for_gaps(cold_pointers)
        )
    )
    if hot_pointers.isEmpty():
        return [cold_paths]
    hot_paths = _extend_paths(_initial_paths(hot_pointers), cold_paths).withColumn(
        "done", F.lit(False)
    )
    return [
        cold_paths,
        _resolve_paths(hot_paths.unionByName(_zero_hop_paths_for_gaps(hot_pointers))),
    ]


# A path leads from `customer_id` to `target` in `hops` steps and is valid from `first_day` through
# `last_day`. It is `done` once `target` is known to be a root, or is null because no root exists.
_PATH_COLUMNS = ("customer_id", "first_day", "last_day", "target", "hops", "done")


def _zero_hop_columns() -> dict[str, Column]:
    return {"target": F.col("customer_id"), "hops": F.lit(0).cast("long")}


def _one_hop_columns() -> dict[str, Column]:
    return {"target": F.col("og_customer_id"), "hops": F.lit(1).cast("long")}


def _alias_as_next_path(
    paths: DataFrame, first_day_col: str, last_day_col: str
) -> DataFrame:
    """Rename the columns of `paths` so they can be joined to preceding paths on `target`."""
    return paths.select(*_PATH_COLUMNS).toDF(
        "target", first_day_col, last_day_col, "next_target", "next_hops", "next_done"
    )


def _extended_path_columns() -> dict[str, Column]:
    """Return the columns of a path extended by the joined path. A target with no paths is a root."""
    return {
        "target": F.when(F.col("next_done").isNull(), F.col("target")).otherwise(
            F.col("next_target")
        ),
        "hops": F.col("hops") + F.coalesce("next_hops", F.lit(0)),
        "done": F.coalesce("next_done", F.lit(True)),
    }


def _root_columns() -> list[Column]:
    return [
        F.col("target").alias("root_id"),
        F.when(F.col("target").isNotNull(), F.col("hops")).alias("hops"),
    ]


def _initial_paths(pointers: DataFrame) -> DataFrame:
    return pointers.withColumns({**_one_hop_columns(), "done": F.lit(False)}).select(
        *_PATH_COLUMNS
    )


def _zero_hop_paths_for_gaps(pointers: DataFrame) -> DataFrame:
    """Return completed zero-hop paths for the date gaps before, between and after each id's pointers."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_day")
    min_date, max_date = (
        F.date_from_unix_date(F.lit(days))
        for days in (-_UNBOUNDED_DAYS, _UNBOUNDED_DAYS)
    )

    def build_gap(prev_end: Column, next_start: Column) -> Column:
        return F.struct(
            F.date_add(prev_end, 1).alias("first_day"),
            F.date_sub(next_start, 1).alias("last_day"),
        )

    leading_gap = F.when(
        F.row_number().over(customer_window) == 1,
        build_gap(min_date, F.col("first_day")),
    )
    trailing_gap = build_gap(
        F.col("last_day"),
        F.coalesce(F.lead("first_day").over(customer_window), max_date),
    )
    return (
        pointers.select(
            "customer_id", F.array(leading_gap, trailing_gap).alias("rests")
        )
        .select("customer_id", F.inline("rests"))
        .filter(F.col("first_day") <= F.col("last_day"))
        .withColumns({**_zero_hop_columns(), "done": F.lit(True)})
    )


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    overlap_bounds = {
        "first_day": F.greatest("first_day", "next_first"),
        "last_day": F.least("last_day", "next_last"),
    }
    overlaps = overlap_bounds["first_day"] <= overlap_bounds["last_day"]
    joined = lookup(
        paths,
        _alias_as_next_path(known_paths, "next_first", "next_last"),
        "target",
        where=overlaps,
    )
    return joined.withColumns(overlap_bounds | _extended_path_columns()).select(
        *_PATH_COLUMNS
    )


def _resolve_paths(paths: DataFrame) -> DataFrame:
    """Resolve all `paths` to their roots. An id with paths must have exactly one for each day it is a target.

    While any path can still reach a root, each iteration completes at least one. If an iteration
    completes none, all remaining paths lead into cycles.
    """
    is_done = F.col("done")
    with scratch.ScratchWorkspace(paths.sparkSession, "chains") as workspace:
        current_paths, completed_paths = workspace.stage(paths), []
        while True:
            known_paths = reduce(DataFrame.unionByName, completed_paths, current_paths)
            completed_paths.append(current_paths.filter(is_done))
            current_paths = workspace.stage(
                _extend_paths(current_paths.filter(~is_done), known_paths)
            )
            if current_paths.filter(is_done).isEmpty():
                break
        cyclic_paths = current_paths.withColumns(
            {"target": F.lit(None).cast("string"), "done": F.lit(True)}
        )
        return scratch.stage(
            reduce(DataFrame.unionByName, completed_paths, cyclic_paths)
        )


def identity_cycles(matches: DataFrame, day: date) -> DataFrame:
    """Return the ids that form a merge cycle on `day` and therefore have no root.

    Each iteration doubles the pointers and prunes ids that reach a root or have no incoming pointer.
    Once an iteration prunes nothing, only cycles remain. Once it also lowers no `cycle_id`, the minimum
    id has propagated to every member of its cycle.
    """
    pointers = winning_identities_on(matches, day).filter(_has_parent())
    with scratch.ScratchWorkspace(matches.sparkSession, "cycles") as workspace:
        paths = workspace.stage(
            pointers.select(
                "customer_id",
                F.col("og_customer_id").alias("next_id"),
                F.col("og_customer_id").alias("target"),
                F.col("customer_id").alias("cycle_id"),
            )
        )
        n_previous = paths.count()
        while n_previous:
            targets = paths.select(F.col("target").alias("customer_id")).distinct()
            next_paths = paths.select("customer_id", "target", "cycle_id").toDF(
                "target", "next_target", "next_cycle_id"
            )
            referenced_paths = paths.join(targets, "customer_id", "left_semi")
            paths = workspace.stage(
                lookup(
                    referenced_paths,
                    next_paths,
                    "target",
                    "inner",
                    hot=HotKeys.measure(paths, "target"),
                ).select(
                    "customer_id",
                    "next_id",
                    F.col("next_target").alias("target"),
                    F.least("cycle_id", "next_cycle_id").alias("cycle_id"),
                    (F.col("next_cycle_id") < F.col("cycle_id")).alias("lowered"),
                )
            )
            n_remaining, n_updated = paths.agg(
                F.count("*"), F.count_if("lowered")
            ).first()
            if n_remaining == n_previous and not n_updated:
                break
            n_previous = n_remaining
        members = scratch.stage(paths.select("customer_id", "next_id", "cycle_id"))
    lengths = members.groupBy("cycle_id").agg(F.count("*").alias("cycle_length"))
    return lookup(members, lengths, "cycle_id", "inner")
