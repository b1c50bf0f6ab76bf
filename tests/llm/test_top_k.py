import math

import numpy as np
import pytest

from tests.helpers import assert_same_rows, make_df, collect_sorted_tuples
from tests.llm.samples import query_sample_table
from wryscope.llm import queries, queries_sql
from wryscope.llm.top_k import (
    search_no_random_access,
    quantize_embedding,
    find_top_k_inner_products,
)

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(
                map(math.prod, zip(vectors[query_id], vectors[vec_id], strict=False))
            )
            for vec_id in vectors
        }
        top_k_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, start=1)
        ]
    return rows


@pytest.mark.parametrize("size", [1, 2, 3, 7, 200])
@pytest.mark.parametrize("spread", [1, 2, 100])
def test_score_bounds_never_prune_top_k_candidates(size, spread):
    rng = np.random.default_rng(size)
    query_vectors, candidates = (
        rng.integers(-spread, spread, (n_rows, 6)).astype(float)
        for n_rows in (80, size)
    )
    k = min(5, size)
    top_k_indices, _ = search_no_random_access(query_vectors, candidates, k)
    assert (
        top_k_indices
        == np.sort(
            np.argsort(-query_vectors @ candidates.T, axis=1, kind="stable")[:, :k]
        )
    ).all()


def test_search_terminates_early_when_top_k_is_well_separated():
    candidates = np.random.default_rng(0).integers(-9, 9, (1000, 8)).astype(float)
    candidates[:3] += 500
    top_k_indices, depths = search_no_random_access(np.ones((1, 8)), candidates, 3)
    assert top_k_indices.tolist() == [[0, 1, 2]] and depths.tolist() == [250]


def test_blockwise_search_matches_brute_force_on_ties_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    vectors = {i * 3 - 50: rng.integers(-3, 4, 5).tolist() for i in range(90)}
    vectors |= dict.fromkeys(range(1000, 1045), [3, 3, -3, 0, 1]) | {
        2000: [],
        2001: [2],
        2002: [2**30 + 1] * 5,
    }
    vectors[2003] = [2**30 + 3] * 5
    rows = [
        *vectors.items(),
        (2001, [2]),
        (2001, [7]),
        (None, [9] * 5),
        (3000, None),
        (3001, [9, None]),
    ]
    vectors_df = make_df(
        spark, [(*row, "x") for row in rows], f"{VECTORS_SCHEMA}, score string"
    )
    assert_same_rows(
        find_top_k_inner_products(vectors_df, vectors_df, 5, block_size=32).collect(),
        brute_force_top_k(vectors, vectors, 5),
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = make_df(spark, [(1, [1, 2]), (2, [3, -4])], VECTORS_SCHEMA)
    assert collect_sorted_tuples(
        find_top_k_inner_products(vectors_df, vectors_df, 5)
    ) == [(1, 1, 2, -5), (2, 1, 1, -5)]
    assert find_top_k_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []
    assert find_top_k_inner_products(vectors_df.limit(0), vectors_df, 5).collect() == []


def test_quantization_floors_values_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.999, -0.001],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [3e38],
        [],
    ]
    embeddings_df = make_df(
        spark, list(enumerate(embeddings)), "vec_id int, embedding array<float>"
    ).orderBy("vec_id")
    assert [
        row[0]
        for row in embeddings_df.select(quantize_embedding("embedding", 256)).collect()
    ] == [[255, -1], *[None] * 5, []]


def test_nearest_embeddings_query_matches_reference_sql(spark, medium_tables):
    expected = query_sample_table(
        medium_tables, "embeddings", queries_sql.NEAREST_EMBEDDINGS
    )
    assert_same_rows(
        queries.nearest_embeddings(spark, medium_tables).collect(), expected
    )
