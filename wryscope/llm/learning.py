"""Shared training utilities: the holdout split, bounded sampling and a small gradient-based optimiser."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Check whether a document is in the 20% test split, based on a hash of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``doc_id`` hashes, prefiltering to about twice that before sorting."""
    scaled_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53)
    return (
        df.filter(scaled_hash < (2 * size + 100) / max(df.count(), 1))
        .orderBy(scaled_hash)
        .limit(size)
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` labelled documents by id hash, returning ``text``, ``doc_id`` and ``label``.

    Null ids, null texts and non-binary labels are dropped. Rows are deduplicated by text, keeping the highest label.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).cast("double").isin(0, 1)
    )
    sampled_labels = hash_sample(
        valid_labels.groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label")),
        max_documents,
    )
    texts = documents.select("doc_id", "text").filter(F.col("text").isNotNull())
    grouped = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy("text")
    return grouped.agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))


def sample_within_budget(
    documents: DataFrame, size: Column, budget: int, max_documents: int
) -> DataFrame:
    """Sample whole documents in hash order, up to a cumulative size of ``budget``. The hash is added as ``draw``."""
    hashed = documents.filter(size <= budget).withColumn(
        "draw", F.xxhash64("doc_id", "text")
    )
    sizes = (
        hashed.groupBy("draw")
        .agg(F.sum(size))
        .orderBy("draw")
        .limit(max_documents)
        .collect()
    )
    totals = accumulate(row[1] for row in sizes)
    max_hash = max(
        (row.draw for row, total in zip(sizes, totals, strict=True) if total <= budget),
        default=None,
    )
    return hashed.filter(F.col("draw") <= F.lit(max_hash))


def minimize_rprop(
    gradient: Callable[[np.ndarray], np.ndarray], x0: np.ndarray, n_steps: int
) -> np.ndarray:
    """Minimise with resilient propagation (Rprop), which uses only gradient signs and so tolerates approximations."""
    x = x0.astype(float)
    step_size = np.full(x0.shape, 0.05)
    prev_sign = np.zeros(x0.shape)
    for _ in range(n_steps):
        sign = np.sign(gradient(x))
        sign_product = sign * prev_sign
        step_size = np.minimum(
            step_size
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            0.5,
        )
        prev_sign = np.where(sign_product < 0, 0.0, sign)
        x -= prev_sign * step_size
    return x


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflowing on extreme values."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
