"""Test Hilbert curve nearest-neighbour search against brute-force k-NN."""

import math
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from idmend.llm import neighbours
from idmend.llm.hilbert import hilbert_keys
from idmend.llm.queries import curve_neighbours
from tests.helpers import collect_rows
from tests.llm.corpora import make_corpus_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_ids, k=10):
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()), np.float32).astype(float)
    for query_id in query_ids:
        distances = np.sqrt(((points - points[ids == query_id]) ** 2).sum(axis=1))
        nearest = [
            row for row in np.lexsort([ids, distances])[: k + 1] if ids[row] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[row]), float(distances[row]))
            for rank, row in enumerate(nearest, start=1)
        )


def recall(actual, ground_truth):
    true_pairs = {row[::2] for row in ground_truth}
    return len({row[::2] for row in actual} & true_pairs) / len(true_pairs)


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_recall_and_exact_distances_on_sample(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    ground_truth = list(
        brute_force_knn(vectors, sorted(n for n in vectors if n % 100 == 0))
    )
    actual = sorted(collect_rows(curve_neighbours(spark, large_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in ground_truth]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    distances = [
        math.dist(vectors[query_id], vectors[neighbour_id])
        for query_id, _, neighbour_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(distances, 1e-14)
    assert recall(actual, ground_truth) >= 0.9


def test_clustered_vectors_get_narrow_window_that_generalises_beyond_probe_queries(
    spark,
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(150, 32))[rng.integers(150, size=6000)] + rng.normal(
        0, 0.1, (6000, 32)
    )
    vectors = dict(enumerate(points.tolist()))
    index = neighbours.build_curve_index(
        make_corpus_df(spark, vectors.items(), EMBEDDINGS_SCHEMA)
    )
    queries = index.queries(F.col("vec_id") % 20 == 0)
    window = neighbours.choose_window(index, queries, 0.96, n_probes=40)
    assert window < 60
    actual = collect_rows(neighbours.search_windows(index, queries, window))
    assert recall(actual, brute_force_knn(vectors, range(0, 6000, 20))) >= 0.9


def test_breaks_ties_by_id_and_excludes_invalid_vectors(spark, salted):
    vectors = {n: [1.0, 1.0] for n in range(400)}
    vectors |= {500: [1.0, 2.0], 501: [2.0, 2.0], 502: [0.0, 2.0], 600: [9.0, -0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *vectors.items(),
        *[(700 + 100 * n, vector) for n, vector in enumerate(invalid_vectors)],
    ]
    rows += [(None, [1.0, 2.0]), (500, [1.0, 2.0]), (500, None)]
    result_df = neighbours.nearest_neighbours(
        make_corpus_df(spark, rows, EMBEDDINGS_SCHEMA), F.col("vec_id") % 100 == 0
    )
    assert sorted(collect_rows(result_df)) == list(
        brute_force_knn(vectors, [0, 100, 200, 300, 500, 600])
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    embeddings_df = make_corpus_df(
        spark, [(0, [1.0]), (1, [4.0]), (2, [2.0])], EMBEDDINGS_SCHEMA
    )
    result_df = neighbours.nearest_neighbours(
        embeddings_df, F.col("vec_id") == 0, window=0
    )
    assert sorted(collect_rows(result_df)) == [(0, 1, 2, 1.0), (0, 2, 1, 3.0)]


def test_result_is_independent_of_curves_per_pass(spark, monkeypatch):
    points = np.random.default_rng(1).normal(size=(900, 16))
    index = neighbours.build_curve_index(
        make_corpus_df(spark, enumerate(points.tolist()), EMBEDDINGS_SCHEMA), n_curves=3
    )
    queries = index.queries(F.col("vec_id") % 20 == 0)
    multi_pass_rows = sorted(
        collect_rows(neighbours.search_windows(index, queries, 40))
    )
    monkeypatch.setattr(neighbours, "CURVES_PER_PASS", 3)
    assert len(multi_pass_rows) == 450 and multi_pass_rows == sorted(
        collect_rows(neighbours.search_windows(index, queries, 40))
    )
