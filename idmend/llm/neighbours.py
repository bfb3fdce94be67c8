"""Approximate nearest neighbour search using shifted Hilbert curves.

Based on Liao, Lopez and Leutenegger, "High Dimensional Similarity Search With Space Filling Curves". Spark
sorts the vectors along each curve. Each query is compared with the vectors in a window around its position,
and the top candidates from all curves are merged by exact distance.

Identical vectors are deduplicated into one "site", identified by their smallest id, so that duplicates
cannot fill a window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idmend.llm.corpus import deduplicate_by_id
from idmend.llm.hilbert import HilbertCurves
from idmend.llm.shipping import eager_shuffle_cleanup
from idmend.operators.joins import lookup
from idmend.operators.numbering import number_rows
from idmend.sources import scratch

N_CURVES = 8
CURVE_AXES = 8
# Number of vectors sampled to fit the centre and scale of the curves.
FITTED_VECTORS = 4096
# Number of queries also evaluated by brute force to choose the window size.
PROBE_QUERIES = 256
# Maximum number of vector components in a block, the curve segment searched by a single task.
BLOCK_COMPONENTS = 2_000_000
MIN_BLOCK_SITES = 256
# Number of curves searched per pass, which is also the number of copies of each vector in a shuffle.
CURVES_PER_PASS = 2

_DIGEST = ["high_hash", "low_hash"]


@dataclass(frozen=True)
class HilbertCurveIndex:
    """Vector index for nearest neighbour search along Hilbert curves.

    `sites` has one row per distinct `embedding`, with its `site` id, its `k + 1` smallest `vec_ids`
    and its position on each curve (`places`).
    """

    vectors: DataFrame
    sites: DataFrame
    n_sites: int
    n_curves: int
    width: int
    k: int

    def queries(self, is_query: Column) -> DataFrame:
        """Return `query_id`, `site`, `embedding` and `places` for the rows whose `vec_id` satisfies `is_query`."""
        query_vectors = _with_digest(self.vectors.filter(is_query)).withColumnRenamed(
            "vec_id", "query_id"
        )
        return scratch.stage(
            lookup(
                query_vectors, self.sites.drop("embedding", "vec_ids"), _DIGEST, "inner"
            ).drop(*_DIGEST)
        )


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    target_recall: float = 0.96,
    window: int | None = None,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours as `query_id`, one-based `rank`, `vec_id` and `score`.

    `score` is the Euclidean distance in double precision, and ties are broken by the smaller `vec_id`.
    `window` defaults to the smallest size that reaches `target_recall` on a sample of the queries.
    A query never matches itself, and matches all other rows if there are fewer than `k`. Only rows that
    pass `filter_valid_vectors` are used as queries or neighbours.
    """
    index = build_curve_index(embeddings, k)
    queries = index.queries(is_query)
    return search_windows(
        index,
        queries,
        choose_window(index, queries, target_recall) if window is None else window,
    )


def filter_valid_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """Return the valid rows (`vec_id`, `embedding`) and the embedding dimension.

    A vector is invalid if it is null, empty or all zeros, has a null or non-finite component, or does not
    have the most common dimension (the larger one in a tie). See `corpus` for how ids are handled.
    """
    deduplicated = deduplicate_by_id(
        embeddings.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = deduplicated.filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    width = -(
        valid_vectors.agg(F.mode(-F.size("embedding"), deterministic=True)).first()[0]
        or -1
    )
    return valid_vectors.filter(F.size("embedding") == width), width


def build_curve_index(
    embeddings: DataFrame, k: int = 10, n_curves: int = N_CURVES
) -> HilbertCurveIndex:
    """Index all valid vectors for `k`-nearest-neighbour search.

    Deduplication and sorting use only hashes and curve keys. The vectors are shuffled once, to join their positions.
    """
    spark, (vectors, width) = embeddings.sparkSession, filter_valid_vectors(embeddings)
    sample = _to_embedding_matrix(
        vectors.orderBy(F.xxhash64("vec_id")).limit(FITTED_VECTORS).toArrow(), width
    )
    curves = HilbertCurves.fit(
        np.unique(sample, axis=0) if len(sample) else np.zeros((1, width)),
        n_curves,
        CURVE_AXES,
    )

    def compute_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_embedding_matrix(batch, width)
            keys = np.stack(
                [curves.keys(points, curve) for curve in range(n_curves)], axis=1
            )
            buffers = [None, pa.py_buffer(keys.tobytes())]
            flat_keys = pa.Array.from_buffers(
                pa.binary(keys.shape[2]), len(keys) * n_curves, buffers
            )
            keys_per_row = pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * n_curves, flat_keys.cast(pa.binary())
            )
            yield batch.select(["vec_id", *_DIGEST]).append_column("keys", keys_per_row)

    schema = "vec_id long, high_hash long, low_hash long, keys array<binary>"
    # Duplicates beyond the first k + 1 always lose the tie-break on id. Spark drops them before the shuffle.
    duplicate_rank = F.row_number().over(Window.partitionBy(_DIGEST).orderBy("vec_id"))
    ranked = (
        _with_digest(vectors)
        .mapInArrow(compute_curve_keys, schema)
        .withColumn("copy_no", duplicate_rank)
    )
    site = F.min("vec_id").alias("site")
    vec_ids = F.collect_list("vec_id").alias("vec_ids")
    with eager_shuffle_cleanup(spark), scratch.ScratchWorkspace(
        spark, "curves"
    ) as workspace:
        grouped = ranked.filter(F.col("copy_no") <= k + 1).groupBy(_DIGEST)
        keyed_sites = workspace.stage(
            grouped.agg(site, vec_ids, F.min_by("keys", "vec_id").alias("keys"))
        )
        n_sites = keyed_sites.count()
        site_positions = keyed_sites.drop("keys").join(
            _compute_curve_positions(keyed_sites, n_sites), "site"
        )
        sites = scratch.stage(
            site_positions.join(vectors.withColumnRenamed("vec_id", "site"), "site"),
            bulky=True,
        )
    return HilbertCurveIndex(vectors, sites, n_sites, n_curves, width, k)


def choose_window(
    index: HilbertCurveIndex,
    queries: DataFrame,
    target_recall: float,
    n_probes: int = PROBE_QUERIES,
) -> int:
    """Return the smallest window radius that reaches `target_recall` on a sample of at most `n_probes` queries.

    The ground truth comes from comparing the probes with every site in a single pass. Clustered vectors need
    only a narrow window, while evenly distributed high-dimensional vectors need a fixed fraction of each curve.
    """
    probes = queries.orderBy(F.xxhash64("query_id")).limit(n_probes).toArrow()
    width = index.width
    n_nearest = index.k + 1
    broadcast_probes = queries.sparkSession.sparkContext.broadcast(probes)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        probe_table = broadcast_probes.value
        for batch in batches:
            full_bounds = np.tile([0, len(batch)], (len(probe_table), 1))
            query_indices, site_indices, scores = _find_nearest(
                probe_table, batch, full_bounds, width, n_nearest
            )
            site_columns = {
                name: batch[name].take(site_indices) for name in ("vec_ids", "places")
            }
            query_columns = [
                probe_table[name].combine_chunks().take(query_indices)
                for name in ("query_id", "places")
            ]
            yield pa.record_batch(
                {
                    "query_id": query_columns[0],
                    "query_places": query_columns[1],
                    **site_columns,
                    "score": scores,
                }
            )

    schema = "query_id long, query_places array<long>, vec_ids array<long>, places array<long>, score double"
    min_curve_distance = F.array_min(
        F.zip_with("places", "query_places", lambda left, right: F.abs(left - right))
    )
    ground_truth = _rank_neighbours(
        index.sites.drop(*_DIGEST).mapInArrow(search_brute_force, schema), index.k
    )
    distances = sorted(
        distance for (distance,) in ground_truth.select(min_curve_distance).collect()
    )
    return distances[math.ceil(target_recall * len(distances)) - 1] if distances else 0


def search_windows(
    index: HilbertCurveIndex, queries: DataFrame, window: int
) -> DataFrame:
    """Find each query's nearest neighbours among the sites within `max(window, k)` positions on each curve.

    Curves are searched a few at a time, and only the top candidates from each pass are kept for the merge.
    """
    query_sites = queries.select("site", "embedding", "places").distinct()
    with eager_shuffle_cleanup(queries.sparkSession):
        pass_results = [
            scratch.stage(
                _search_curves(index, query_sites, curves, max(window, index.k))
            )
            for curves in batched(range(index.n_curves), CURVES_PER_PASS)
        ]
    rank = F.dense_rank().over(
        Window.partitionBy("site").orderBy("score", F.array_min("vec_ids"))
    )
    merged = (
        reduce(DataFrame.union, pass_results)
        .withColumn("order", rank)
        .filter(F.col("order") <= index.k + 1)
        .distinct()
    )
    neighbours = _rank_neighbours(
        lookup(queries.select("query_id", "site"), merged, "site", "inner"), index.k
    )
    return neighbours.select("query_id", "rank", "vec_id", "score")


def _with_digest(vectors: DataFrame) -> DataFrame:
    """Add a 128-bit digest of each embedding, so collisions are negligible even among trillions."""
    return vectors.withColumns(
        {name: F.xxhash64(F.lit(name), "embedding") for name in _DIGEST}
    )


def _compute_curve_positions(sites: DataFrame, n_sites: int) -> DataFrame:
    """Convert each `site`'s `keys` to zero-based curve positions (`places`) with a single range-partitioned sort."""
    curve_keys = sites.select("site", F.posexplode("keys").alias("curve", "key"))
    numbered = number_rows(
        curve_keys.orderBy("curve", "key", "site").select("site"), "number"
    )
    positions = F.transform(
        F.array_sort(F.collect_list("number")),
        lambda row_number: (row_number - 1) % max(n_sites, 1),
    )
    return numbered.groupBy("site").agg(positions.alias("places"))


def _search_curves(
    index: HilbertCurveIndex,
    query_sites: DataFrame,
    curves: tuple[int, ...],
    window: int,
) -> DataFrame:
    """Search the curves in blocks of bounded size, replicating each query to every block its window overlaps."""
    block_size = max(min(2 * window, BLOCK_COMPONENTS // index.width), MIN_BLOCK_SITES)

    def explode_positions(df: DataFrame) -> DataFrame:
        exploded = df.select("*", F.posexplode("places").alias("curve", "place"))
        return exploded.filter(F.col("curve").isin(*curves)).drop("places", *_DIGEST)

    def get_block_id(position: Column) -> Column:
        return F.floor(
            F.least(F.greatest(position, F.lit(0)), F.lit(index.n_sites - 1))
            / block_size
        )

    overlapping_blocks = F.sequence(
        get_block_id(F.col("place") - window), get_block_id(F.col("place") + window)
    )
    block_queries = explode_positions(query_sites).withColumn(
        "block", F.explode(overlapping_blocks)
    )
    block_sites = explode_positions(index.sites).withColumn(
        "block", get_block_id(F.col("place"))
    )
    # A block's sites get an even sort key and its queries the next odd one, so the sites sort first.
    sort_key = (
        F.col("curve") * F.lit(index.n_sites).cast("long") + F.col("block")
    ) * 2 + F.isnull("vec_ids").cast("int")
    search_partition = partial(_search_blocks, window, index.width, index.k + 1)
    return (
        block_sites.unionByName(block_queries, allowMissingColumns=True)
        .withColumn("part", sort_key)
        .repartition("curve", "block")
        .sortWithinPartitions("part", "place")
        .mapInArrow(search_partition, "site long, vec_ids array<long>, score double")
    )


def _search_blocks(
    window: int, width: int, n_nearest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search one block at a time, buffering its sites and streaming its queries to keep memory bounded."""
    for part, part_batches in groupby(
        _split_by_part(batches), lambda batch: batch["part"][0].as_py()
    ):
        if part % 2 == 0:
            block_sites = pa.concat_batches(part_batches)
            continue
        for query_batch in part_batches:
            position_ranges = query_batch["place"].to_numpy()[:, None] + [
                -window,
                window + 1,
            ]
            bounds = np.searchsorted(block_sites["place"].to_numpy(), position_ranges)
            query_indices, site_indices, scores = _find_nearest(
                query_batch, block_sites, bounds, width, n_nearest
            )
            yield pa.record_batch(
                {
                    "site": query_batch["site"].take(query_indices),
                    "vec_ids": block_sites["vec_ids"].take(site_indices),
                    "score": scores,
                }
            )


def _split_by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, starts, sizes = np.unique(
            batch["part"].to_numpy(), return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, sizes)


def _rank_neighbours(candidate_sites: DataFrame, k: int) -> DataFrame:
    """Explode candidate sites into vector ids and keep the `k` nearest per query, excluding the query itself."""
    candidates = candidate_sites.withColumn("vec_id", F.explode("vec_ids")).filter(
        F.col("vec_id") != F.col("query_id")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["embedding"]).cast(pa.float64())).reshape(
        -1, width
    )


def _find_nearest(
    queries: pa.Table | pa.RecordBatch,
    sites: pa.RecordBatch,
    bounds: np.ndarray,
    width: int,
    n_nearest: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the nearest sites within each query's `bounds`, returning query indices, site indices and distances.

    Candidates are shortlisted using dot products, with a tolerance for rounding error, then reranked by exact distance.
    """
    points = _to_embedding_matrix(sites, width)
    site_ids = sites["site"].to_numpy()
    squared_norms = np.einsum("ij,ij->i", points, points)
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query_index, (query, (start, stop)) in enumerate(
        zip(_to_embedding_matrix(queries, width), bounds)
    ):
        approx_scores = squared_norms[start:stop] - 2 * (points[start:stop] @ query)
        tolerance = 1e-12 * (squared_norms[start:stop] + query @ query)
        threshold = (
            np.partition(approx_scores + tolerance, n_nearest - 1)[n_nearest - 1]
            if stop - start > n_nearest
            else math.inf
        )
        candidates = start + np.flatnonzero(~(approx_scores - tolerance > threshold))
        distances = np.sqrt(((points[candidates] - query) ** 2).sum(axis=1))
        top_indices = np.lexsort([site_ids[candidates], distances])[:n_nearest]
        results.append(
            (
                np.full(len(top_indices), query_index),
                candidates[top_indices],
                distances[top_indices],
            )
        )
    return tuple(np.concatenate(arrays) for arrays in zip(*results))
