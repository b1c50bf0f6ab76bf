"""Near-duplicate detection using MinHash LSH candidates, an odd sketch filter and exact Jaccard verification.

No step materialises all pairs in a bucket. Identical shingle sets are deduplicated first. Each document is then
compared with the pivot (smallest id) of one of its buckets, which connects even very large groups of near duplicates
in linear time. Large buckets are pruned, also in linear time, of documents with too many unique shingles to match
any other. Only buckets that still span multiple components are searched exhaustively, in tiles (block pairs) of
bounded size. This search never compares members of a bucket's largest component with each other, and emits only
edges that merge components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wryscope.execution import (
    scratch_tables,
    stored,
    aggregate_for_skew_join,
    get_unused_column_name,
)
from wryscope.llm.components import find_connected_components
from wryscope.llm.odd_sketch import OddSketcher
from wryscope.llm.texts import with_measures

_FINGERPRINT_SCHEMA = (
    "n_shingles bigint, digest_high bigint, digest_low bigint, bands array<bigint>"
)
_SKETCH_SCHEMA = "bands array<bigint>, parity array<bigint>, shingles array<bigint>"
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_TILE_KEYS = ["bucket", "left_block", "right_block"]


def find_near_duplicate_groups(
    documents: DataFrame, sketcher: OddSketcher = OddSketcher(), block_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Each task compares two blocks of about ``block_size`` documents; the block size does not affect the result.
    Null and blank texts have no shingles and never match. Rows with a null id never match either; they are kept
    and have a null component. Rows that share an id are treated as one document with the edges of all their texts,
    and each gets an output row. Only ``doc_id`` and ``text`` are read, and texts are not truncated. Empty input
    returns no rows.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    is_eligible = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    with scratch_tables(documents.sparkSession) as store:
        fingerprints = store(
            with_measures(texts, _FINGERPRINT_SCHEMA, sketcher.fingerprints).drop(
                "text"
            )
        )
        members = store(_find_candidate_buckets(fingerprints.filter(is_eligible)))
        candidates = texts.join(
            members.select("doc_id").distinct(), "doc_id", "left_semi"
        ).distinct()
        sketches = store(
            with_measures(candidates, _SKETCH_SCHEMA, sketcher.sketches).drop("text")
        )

        pivot_roots = find_connected_components(
            _build_pivot_edges(members, sketches, sketcher), store
        )
        pruned = _prune_large_buckets(members, sketches, sketcher, block_size)
        assigned = store(
            _resolve_component_roots(
                pruned.select("bucket", "doc_id", F.col("doc_id").alias("component")),
                pivot_roots,
            )
        )
        tile_roots = find_connected_components(
            _build_tile_edges(
                _tiles(assigned, sketches, block_size), sketches, sketcher
            ),
            store,
        )

        distinct_sets = aggregate_for_skew_join(
            fingerprints.filter(is_eligible),
            _DIGEST_COLUMNS,
            F.min("doc_id").alias("component"),
        )
        component = F.when(is_eligible, F.col("component")).otherwise(F.col("doc_id"))
        return stored(
            fingerprints.join(
                _resolve_component_roots(
                    _resolve_component_roots(distinct_sets, pivot_roots), tile_roots
                ),
                _DIGEST_COLUMNS,
                "left",
            ).select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                component.eqNullSafe(F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, sketcher: OddSketcher = OddSketcher()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, the one whose text sorts last is kept. Rows with a null id or no words belong
    to no group and are kept.
    """
    duplicates = (
        find_near_duplicate_groups(documents, sketcher)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    rank_column = get_unused_column_name(documents, "place")
    deduplicated = (
        documents.filter(F.col("doc_id").isNotNull())
        .join(duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti")
        .withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text"))),
        )
        .filter(F.col(rank_column) == 1)
    )
    return deduplicated.drop(rank_column).union(
        documents.filter(F.col("doc_id").isNull())
    )


def _resolve_component_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``component`` with its root."""
    joined = df.join(roots.toDF("component", "root"), "component", "left")
    return joined.withColumn("component", F.coalesce("root", "component")).drop("root")


def _find_candidate_buckets(fingerprints: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id``, bucket ``size`` and ``pivot`` (smallest id) for LSH buckets with multiple sets."""
    distinct_sets = fingerprints.groupBy(*_DIGEST_COLUMNS, "bands").agg(
        F.min("doc_id").alias("doc_id")
    )
    members = distinct_sets.select(F.explode("bands").alias("bucket"), "doc_id")
    buckets = aggregate_for_skew_join(
        members, ["bucket"], F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    return members.join(
        buckets.filter(F.col("size") > 1).hint("shuffle_hash"), "bucket"
    )


def _build_pivot_edges(
    members: DataFrame, sketches: DataFrame, sketcher: OddSketcher
) -> DataFrame:
    """Link each document to its nearest pivot by odd sketch Hamming distance, if they pass the exact Jaccard test."""

    def join_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        values = sketches.select("doc_id", column).hint("merge")
        return pairs.join(values.toDF("doc_id", "own"), "doc_id").join(
            values.toDF("pivot", "other"), "pivot"
        )

    pairs = (
        members.filter(F.col("doc_id") != F.col("pivot"))
        .select("doc_id", "pivot")
        .distinct()
    )
    bit_counts = F.zip_with(
        "own", "other", lambda left, right: F.bit_count(left.bitwiseXOR(right))
    )
    nearest = (
        join_pair_values(pairs, "parity")
        .withColumn(
            "differing",
            F.aggregate(bit_counts, F.lit(0), lambda acc, count: acc + count),
        )
        .filter(F.col("differing") <= sketcher.max_differing_bits)
        .groupBy("doc_id")
        .agg(F.min(F.struct("differing", "pivot"))["pivot"].alias("pivot"))
    )
    overlap = F.size(F.array_intersect("own", "other")).cast("bigint")
    matches = join_pair_values(nearest, "shingles").filter(
        sketcher.is_similar(overlap, F.size("own") + F.size("other"))
    )
    return matches.select("doc_id", "pivot")


def _prune_large_buckets(
    members: DataFrame, sketches: DataFrame, sketcher: OddSketcher, block_size: int
) -> DataFrame:
    """Prune buckets larger than ``block_size`` by removing documents that cannot match any other member.

    Shared boilerplate hashes many documents to the same buckets. A shingle that is unique across these buckets cannot
    be in any intersection, so a set is pruned if its unique shingles alone put it below the similarity threshold.
    """
    is_large = F.col("size") > block_size
    large_bucket_sketches = sketches.join(
        members.filter(is_large).select("doc_id").distinct(), "doc_id", "left_semi"
    )
    shingle_sets = large_bucket_sketches.select(
        "doc_id", "shingles", F.xxhash64("shingles").alias("set")
    )
    by_shingle = shingle_sets.select(
        "set", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_counts = (
        by_shingle.agg(F.min("set").alias("set"), F.count("*").alias("n"))
        .filter("n = 1")
        .groupBy("set")
        .count()
    )

    sizes = shingle_sets.select(
        "doc_id", "set", F.size("shingles").alias("n_shingles")
    ).join(unique_counts, "set", "left")
    max_overlap = F.col("n_shingles") - F.coalesce("count", F.lit(0))
    candidates = sizes.filter(
        sketcher.is_similar(max_overlap, F.col("n_shingles") + max_overlap)
    )
    return members.filter(~is_large).unionByName(
        members.filter(is_large).join(candidates, "doc_id", "left_semi")
    )


def _tiles(placed: DataFrame, sketches: DataFrame, block_size: int) -> DataFrame:
    """Replicate sketches into tiles (block pairs) for each bucket that spans multiple components.

    Members of minor components (all but the bucket's largest) are hashed to the first blocks, which are paired with
    every block. The main component is hashed to the remaining blocks, which are paired only with the minor blocks.
    """
    buckets = aggregate_for_skew_join(
        placed.groupBy("bucket", "component").count(),
        ["bucket"],
        F.max(F.struct("count", "component"))["component"].alias("main"),
        F.ceil(F.max("count") / block_size).alias("main_blocks"),
        F.ceil((F.sum("count") - F.max("count")) / block_size).alias("stray_blocks"),
    )
    n_minor = F.col("stray_blocks")
    n_main = F.col("main_blocks")
    doc_hash = F.xxhash64("doc_id")
    is_minor = F.col("component") != F.col("main")
    return (
        placed.join(buckets.filter(n_minor > 0).hint("shuffle_hash"), "bucket")
        .join(sketches.select("doc_id", "bands", "parity").hint("merge"), "doc_id")
        .withColumn(
            "block",
            F.when(is_minor, F.pmod(doc_hash, n_minor)).otherwise(
                n_minor + F.pmod(doc_hash, n_main)
            ),
        )
        .withColumn(
            "met",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_minor, n_minor + n_main).otherwise(n_minor) - 1
                )
            ),
        )
        .withColumns(
            {
                "left_block": F.least("block", "met"),
                "right_block": F.greatest("block", "met"),
            }
        )
        .select(*_TILE_KEYS, "block", "doc_id", "component", "bands", "parity")
    )


def _build_tile_edges(
    tiles: DataFrame, sketches: DataFrame, sketcher: OddSketcher
) -> DataFrame:
    """Return edges between components. Shingle sets are joined only to documents that pass the odd sketch filter."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.take(np.union1d(*_find_candidate_pairs(tile, sketcher)))

    def verify_candidates(tile: pa.Table) -> pa.Table:
        edges = np.array(_find_spanning_edges(tile, sketcher), np.int64).reshape(-1, 2)
        return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        filter_candidates, tiles.schema.toNullable()
    )
    with_shingles = candidates.join(
        sketches.select("doc_id", "shingles").hint("merge"), "doc_id"
    )
    return with_shingles.groupBy(*_TILE_KEYS).applyInArrow(
        verify_candidates, "one bigint, other bigint"
    )


def _find_candidate_pairs(
    tile: pa.Table, sketcher: OddSketcher
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of cross-component pairs with similar odd sketches, only in each pair's first shared band."""
    bands, parity = (
        tile[name].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        for name in ("bands", "parity")
    )
    block = tile["block"].to_numpy()
    component = tile["component"].to_numpy()
    bucket, left_block, right_block = (tile[name][0].as_py() for name in _TILE_KEYS)
    left = np.flatnonzero(block == left_block)
    right = np.flatnonzero(block == right_block)

    hamming_distances = np.bitwise_count(
        (parity[left, None] ^ parity[right]).view(np.uint64)
    ).sum(axis=2)
    cross_component = (np.less if left_block == right_block else np.not_equal)(
        component[left, None], component[right]
    )
    rows, columns = np.nonzero(
        cross_component & (hamming_distances <= sketcher.max_differing_bits)
    )
    left, right = left[rows], right[columns]

    earlier_bands = bands[:, : np.argmax((bands == bucket).any(axis=0))]
    is_first_collision = (earlier_bands[left] != earlier_bands[right]).all(axis=1)
    return left[is_first_collision], right[is_first_collision]


def _find_spanning_edges(
    tile: pa.Table, sketcher: OddSketcher
) -> list[tuple[int, int]]:
    """Verify candidate pairs with the exact Jaccard test, skipping pairs already connected within this tile."""
    shingle_sets = tile["shingles"].to_numpy()
    component = tile["component"].to_numpy().copy()
    edges = []
    for left, right in zip(
        *(indices.tolist() for indices in _find_candidate_pairs(tile, sketcher)),
        strict=True,
    ):
        if component[left] != component[right]:
            left_set = shingle_sets[left]
            right_set = shingle_sets[right]
            overlap = np.count_nonzero(
                left_set.take(left_set.searchsorted(right_set), mode="clip")
                == right_set
            )
            if sketcher.is_similar(overlap, len(left_set) + len(right_set)):
                edges.append((component[left], component[right]))
                component[component == component[right]] = component[left]
    return edges
