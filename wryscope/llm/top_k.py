"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, PODS 2001).

Candidates and queries are hash-partitioned into blocks, and each pair of blocks is searched independently. The
search builds one sorted list of candidates per dimension and scans it from both ends, since query weights can have
either sign. Unscanned values lie between the two frontiers, which gives every score a lower and an upper bound.
A query terminates once no other candidate can reach its top k lower bounds; only those k scores are computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wryscope.execution import stored
from wryscope.operators.ranking import top_n_per_group

_QUERY_BATCH_SIZE = 64
_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize_embedding(embedding: Column | str, scale: int) -> Column:
    """Quantize each vector component ``x`` to the integer ``floor(scale * x)``.

    Return null if the vector is null, has a null or non-finite component, or its scores could overflow 64 bits.
    """
    scaled = F.transform(embedding, lambda value: value.cast("double") * scale)
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, value: acc + value * value
    )
    return F.when(
        squared_norm < 9e18, F.transform(scaled, lambda value: F.floor(value))
    )


def find_top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_size: int = 4096
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Only ``vec_id`` and the integer array ``vector`` are read from each input. Matches on the query's own id are
    excluded, and ties are broken by the smaller id. Rows with a null id or vector are dropped. Rows are deduplicated
    by id, keeping the vector that sorts first. Shorter vectors are zero-padded. An empty input gives an empty result.
    Rows are hashed by id into blocks of about ``block_size``, so identical vectors do not cause skew.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    queries, candidates = _deduplicate_vectors(queries), _deduplicate_vectors(
        candidates
    )
    n_query_blocks, n_candidate_blocks = (
        math.ceil(df.count() / block_size) or 1 for df in (queries, candidates)
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ):
        df = df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
        )
        df = df.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )
        return df.groupBy("query_block", "candidate_block")

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        # Fetch one extra candidate because self-matches are filtered out later.
        return _search_block(query_table, candidate_table.sort_by("vec_id"), k + 1)

    matches = (
        group_by_block_pair(
            queries,
            "query_block",
            n_query_blocks,
            "candidate_block",
            n_candidate_blocks,
        )
        .cogroup(
            group_by_block_pair(
                candidates,
                "candidate_block",
                n_candidate_blocks,
                "query_block",
                n_query_blocks,
            )
        )
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        .filter(F.col("query_id") != F.col("vec_id"))
    )
    return top_n_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k
    ).select("query_id", "rank", "vec_id", "score")


def search_no_random_access(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` candidate indices (lower index wins ties) and its scan depth from each end."""
    top_indices = np.zeros((len(queries), k), np.int64)
    depths = np.zeros(len(queries), np.int64)
    for depth, min_values, bound_widths in _scan_sorted_lists(candidates):
        active_indices = np.flatnonzero(depths == 0)
        if not len(active_indices):
            break
        bounds_exact = not bound_widths.any()
        for batch_indices in np.array_split(
            active_indices, math.ceil(len(active_indices) / _QUERY_BATCH_SIZE)
        ):
            weights = queries[batch_indices]
            lower = weights @ min_values + np.minimum(weights, 0) @ bound_widths
            upper = lower + np.abs(weights) @ bound_widths
            threshold = np.partition(lower, -k, axis=1)[:, -k, None]
            is_done = (np.count_nonzero(upper >= threshold, axis=1) == k) | bounds_exact
            top_indices[batch_indices[is_done]] = _select_top_k_columns(
                lower[is_done], threshold[is_done], k
            )
            depths[batch_indices[is_done]] = depth
    return top_indices, depths


def _scan_sorted_lists(
    candidates: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scan each dimension's sorted list from both ends, consuming half of the remaining entries per iteration.

    Yield the scan depth, the lower bounds and the gaps to the upper bounds, the last two by dimension and candidate.
    """
    order = np.argsort(candidates.T, axis=1)
    sorted_values = np.take_along_axis(candidates.T, order, axis=1)
    min_values = np.zeros_like(sorted_values)
    bound_widths = np.zeros_like(sorted_values)
    start, end = 0, len(candidates)
    while start < end:
        step = math.ceil((end - start) / 4)
        scan_positions = np.r_[start : start + step, end - step : end]
        start, end = start + step, end - step
        np.put_along_axis(
            min_values,
            order[:, scan_positions],
            sorted_values[:, scan_positions],
            axis=1,
        )
        np.put_along_axis(bound_widths, order[:, scan_positions], 0, axis=1)
        low_frontier = sorted_values[:, start - 1, None]
        high_frontier = sorted_values[:, end, None]
        np.put_along_axis(min_values, order[:, start:end], low_frontier, axis=1)
        np.put_along_axis(
            bound_widths, order[:, start:end], high_frontier - low_frontier, axis=1
        )
        yield start, min_values, bound_widths


def _select_top_k_columns(
    scores: np.ndarray, threshold: np.ndarray, k: int
) -> np.ndarray:
    """Return ``k`` column indices per row: all that score above ``threshold``, plus the earliest ties."""
    is_above = scores > threshold
    is_tied = scores == threshold
    n_remaining = k - np.count_nonzero(is_above, axis=1)[:, None]
    return np.nonzero(is_above | (is_tied & (is_tied.cumsum(axis=1) <= n_remaining)))[
        1
    ].reshape(-1, k)


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    valid_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    ).filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda value: value.isNotNull())
    )
    return stored(valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _search_block(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    if not len(query_table) or not len(candidate_table):
        return _MATCH_SCHEMA.empty_table()
    vectors = _to_padded_matrix(
        pa.chunked_array(
            query_table["vector"].chunks + candidate_table["vector"].chunks
        )
    )
    # Doubles are fast and represent every bound exactly up to 2^53. Fall back to Python integers beyond that.
    fits_double = 4 * vectors.shape[1] * int(np.abs(vectors).max()) ** 2 < 1 << 53
    queries, candidates = np.split(
        vectors.astype(np.float64 if fits_double else object), [len(query_table)]
    )
    top_indices, _ = search_no_random_access(
        queries, candidates, min(k, len(candidates))
    )
    scores = np.stack(
        [(queries * candidates[column]).sum(axis=1) for column in top_indices.T], axis=1
    )
    query_ids = np.repeat(query_table["vec_id"].to_numpy(), top_indices.shape[1])
    match_ids = candidate_table["vec_id"].take(top_indices.ravel())
    return pa.table(
        [query_ids, match_ids, scores.ravel().astype(np.int64)], schema=_MATCH_SCHEMA
    )


def _to_padded_matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
