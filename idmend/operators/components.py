"""Connected components of linked ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idmend.operators.joins import HotKeys, lookup
from idmend.sources import scratch


def connected_components(links: DataFrame) -> DataFrame:
    """A `component` for each `id` that `links` (`a`, `b`) tie to another id.

    The label is one of the component's ids. The graph is contracted until no link is left: each id
    goes to its neighbour with the lowest hash, and on to that one's lowest neighbour if it is lower
    still, and the links are rewritten between those groups. A star goes in one pass. Fresh hashes each
    time shrink any shape of graph by a steady factor, so long chains take a logarithmic number of passes.
    (After Bögeholz, Brand and Todor, "In-database connected component analysis".)
    """
    with scratch.ScratchWorkspace(links.sparkSession, "components") as workspace:
        edges, moves = workspace.stage(_normalize_edges(links)), []
        while not moves or not edges.isEmpty():
            hubs = HotKeys.measure(
                edges.select(F.explode(F.array("a", "b")).alias("id")), "id"
            )
            moves.append(
                workspace.stage(
                    _build_contraction_map(edges, seed=len(moves), hubs=hubs)
                )
            )
            edges = workspace.stage(_contract_edges(edges, moves[-1], hubs))
        labels = moves.pop()
        for move in reversed(moves):
            onward = lookup(move, labels.toDF("component", "final"), "component")
            labels = onward.select(
                "id", F.coalesce("final", "component").alias("component")
            )
        return scratch.stage(labels)


def _normalize_edges(links: DataFrame) -> DataFrame:
    proper = links.filter(F.col("a") != F.col("b"))
    return proper.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _build_contraction_map(edges: DataFrame, seed: int, hubs: HotKeys) -> DataFrame:
    def ranked(end: str) -> Column:
        # As text, the seed is no part of the generated code, so that all passes share it.
        return F.struct(
            F.xxhash64(F.lit(str(seed)), end).alias("rank"), F.col(end).alias("id")
        )

    both_ways = [
        F.struct(F.col(one).alias("id"), ranked(other).alias("neighbour"))
        for one, other in ("ab", "ba")
    ]
    lowest = (
        edges.select(F.inline(F.array(*both_ways)))
        .groupBy("id")
        .agg(F.min("neighbour").alias("neighbour"))
    )
    first_steps = lowest.select("id", F.col("neighbour.id").alias("via"))
    second_steps = lowest.select(
        F.col("id").alias("via"),
        F.least("neighbour", ranked("id"))["id"].alias("component"),
    )
    return lookup(first_steps, second_steps, "via", hot=hubs).select("id", "component")


def _contract_edges(edges: DataFrame, move: DataFrame, hubs: HotKeys) -> DataFrame:
    for end in "ab":
        edges = lookup(edges, move.toDF(end, f"new_{end}"), end, "inner", hot=hubs)
    return _normalize_edges(
        edges.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
    )
