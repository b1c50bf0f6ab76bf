"""Shared passes: train many models on each scan of the same examples.

A tuned comparison fits hundreds of models that differ only in their folds and hyperparameters. Fitting them
one by one would scan the examples tens of thousands of times. Here a fit is a generator. It yields an
*aggregator*, a function from a block of its training rows to an array, and is sent that array summed over
all its rows. One Spark job evaluates the current aggregators of all active fits, and a completed fit is
replaced by the next in the queue. Only sums, whose size depends on the model, ever leave the executors.
"""

from __future__ import annotations

import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import (
    Callable,
    Generator,
    Hashable,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from functools import cached_property
from itertools import islice
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wryscope.columns import LABEL
from wryscope.execution import cached, materialize
from wryscope.operators.sampling import random_order

T = TypeVar("T")

ROWS_PER_BLOCK = 5_000
MIN_ROWS_PER_TASK = 25_000
# A task's blocks are cached as a single buffer, at roughly 200 bytes per row.
MAX_ROWS_PER_TASK = 500_000

# Each active linear fit holds its L-BFGS history, over 1 MB with 10,000 terms. Additional fits are queued.
MAX_OPEN_FITS = 60

# Tree aggregation limits per fit: partial sums merged by one task, and partial sums collected to the driver.
FAN_IN = 16
MAX_COLLECTED_PARTS = 2

# With at least this many aggregators of one type, a single matrix product is faster than one product each.
MIN_STACKED = 24

_PARTIAL_SUMS_SCHEMA = "fit bigint, part bigint, size bigint, total binary"


class Block:
    """A few thousand examples as arrays. Row ``rows[i]`` contains term ``terms[i]`` with weight ``weights[i]``."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch, self._shared = batch, {}

    def __len__(self) -> int:
        return self.batch.num_rows

    def origin(self) -> tuple[Block, np.ndarray]:
        """Return the source block and the boolean mask that selects these rows from it."""
        return self, np.ones(len(self), dtype=bool)

    def shared(self, key: Hashable, compute: Callable[[], T]) -> T:
        """Return a cached result shared by the fits that read this block, computing it on first access."""
        if key not in self._shared:
            self._shared[key] = compute()
        return self._shared[key]

    @cached_property
    def rows(self) -> np.ndarray:
        return self.batch["indices"].value_parent_indices().to_numpy()

    @cached_property
    def terms(self) -> np.ndarray:
        return self.batch["indices"].flatten().to_numpy().astype(np.intp)

    @cached_property
    def weights(self) -> np.ndarray:
        return self.batch["weights"].flatten().to_numpy().astype(np.float64)

    @cached_property
    def dense(self) -> np.ndarray:
        """The dense feature matrix: a row of ones, then one row per style measure, with a column per example."""
        measures = self.batch["measures"].flatten().to_numpy().reshape(len(self), -1)
        return np.ascontiguousarray(np.vstack([np.ones(len(self)), measures.T]))

    @cached_property
    def labels(self) -> np.ndarray:
        return self.batch[LABEL].to_numpy().astype(np.intp)

    @cached_property
    def draws(self) -> np.ndarray:
        """A seeded random number per row, the same in every pass and on every executor."""
        return self.batch["draw"].to_numpy().view(np.uint64)


class Subset(Block):
    """A lazily filtered view of a block. Rows are copied only if a fit reads the subset rather than its source."""

    def __init__(self, source: Block, row_mask: np.ndarray):
        self._whole = source
        self._chosen = row_mask
        self._size = np.count_nonzero(row_mask)
        self._shared = {}

    def __len__(self) -> int:
        return self._size

    def origin(self) -> tuple[Block, np.ndarray]:
        return self._whole, self._chosen

    @cached_property
    def batch(self) -> pa.RecordBatch:
        return self._whole.batch.filter(self._chosen)


class Model(Protocol):
    """A fitted classifier. It predicts sarcasm where its score exceeds ``threshold``."""

    threshold: float

    def scores(self, block: Block) -> np.ndarray: ...


BlockAggregator = Callable[[Block], np.ndarray]
Fit = Generator[BlockAggregator, np.ndarray, Model]


class BatchableAggregator(ABC):
    """An aggregator that can be evaluated in a batch with others of the same type."""

    @abstractmethod
    def __call__(self, block: Block) -> np.ndarray: ...

    @staticmethod
    @abstractmethod
    def stacked(
        aggregators: Sequence[BatchableAggregator],
    ) -> Callable[[Block, Sequence[np.ndarray]], np.ndarray]:
        """Return a function that maps a block and each aggregator's row indices to one result row per aggregator."""


def vector_columns() -> list[Column]:
    """Return the feature columns passed to tasks. Single precision halves the data cached and transferred."""
    return [
        F.col("indices"),
        F.col("weights").cast("array<float>"),
        F.col("measures").cast("array<float>"),
    ]


def run_batched_fits(
    examples: DataFrame,
    subsets: Sequence[Column],
    fits: Sequence[tuple[int, Fit]],
    n_rows: int,
    seed: int,
) -> list[Model]:
    """Run all fits to completion. Each fit is paired with the index of the subset of ``examples`` it trains on."""
    tasks = _task_count(n_rows, examples.sparkSession.sparkContext.defaultParallelism)
    pending = ((fit_id, next(fit)) for fit_id, (_, fit) in enumerate(fits))
    aggregators = dict(islice(pending, MAX_OPEN_FITS))
    models = {}
    with cached(materialize(_pack_blocks(examples, subsets, tasks, seed))) as blocks:
        while aggregators:
            work = {}
            for fit_id, aggregator in aggregators.items():
                work.setdefault(fits[fit_id][0], {})[fit_id] = aggregator
            for fit_id, total in _sum_tallies(blocks, tasks, work).items():
                try:
                    aggregators[fit_id] = fits[fit_id][1].send(total)
                except StopIteration as finished:
                    models[fit_id] = finished.value
                    del aggregators[fit_id]
            aggregators.update(islice(pending, MAX_OPEN_FITS - len(aggregators)))
    return [models[fit_id] for fit_id in range(len(fits))]


def _task_count(n_rows: int, cores: int) -> int:
    """Choose the task count. Tasks take equal time, so counts above ``cores`` round up to a multiple to avoid idling."""
    tasks = max(
        min(cores, 1 + math.ceil(n_rows / MIN_ROWS_PER_TASK)),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )
    return tasks if tasks <= cores else cores * math.ceil(tasks / cores)


def _pack_blocks(
    examples: DataFrame, subsets: Sequence[Column], tasks: int, seed: int
) -> DataFrame:
    """Repartition the examples evenly and serialize them as Arrow blocks to avoid row conversion on each pass.

    Partitioning and sorting by a hash of the row key fixes the summation order, so fits are reproducible.
    """
    sorted_df = (
        examples.select(
            LABEL,
            *vector_columns(),
            random_order(examples, "training", seed)["draw"].alias("draw"),
            *(
                subset.alias(f"subset{subset_id}")
                for subset_id, subset in enumerate(subsets)
            ),
        )
        .repartition(tasks, "draw")
        .sortWithinPartitions("draw")
    )

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
                stream = bytes(batch.schema.serialize()) + bytes(
                    batch.slice(start, ROWS_PER_BLOCK).serialize()
                )
                yield pa.record_batch({"block": [stream]})

    return sorted_df.mapInArrow(serialize_blocks, "block binary")


def _sum_tallies(
    blocks: DataFrame, tasks: int, work: Mapping[int, Mapping[int, BlockAggregator]]
) -> dict[int, np.ndarray]:
    """Run one pass and return the sums by fit ID. ``work`` holds the aggregators, keyed by subset and then fit ID."""
    work_broadcast = blocks.sparkSession.sparkContext.broadcast(cloudpickle.dumps(work))

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        streams = (
            pa.ipc.open_stream(packed.as_buffer())
            for batch in batches
            for packed in batch["block"]
        )
        totals = _aggregate_blocks(
            (Block(stream.read_next_batch()) for stream in streams),
            pickle.loads(work_broadcast.value),
        )
        if totals:
            yield from _serialize_partial_sums(
                totals, TaskContext.get().partitionId()
            ).to_batches()

    def merge(key: tuple[pa.Scalar, ...], partials: pa.Table) -> pa.Table:
        return _serialize_partial_sums(_merge_partial_sums(partials), key[1].as_py())

    try:
        sums_df = blocks.mapInArrow(aggregate_partition, _PARTIAL_SUMS_SCHEMA)
        while tasks > MAX_COLLECTED_PARTS:
            sums_df = sums_df.groupBy(
                "fit", F.floor(F.col("part") / FAN_IN)
            ).applyInArrow(merge, _PARTIAL_SUMS_SCHEMA)
            tasks = math.ceil(tasks / FAN_IN)
        return _merge_partial_sums(sums_df.toArrow())
    finally:
        work_broadcast.destroy()


def _aggregate_blocks(
    blocks: Iterable[Block], work: Mapping[int, Mapping[int, BlockAggregator]]
) -> dict[int, np.ndarray]:
    """Compute each fit's partial sum over the blocks of one partition."""
    batchable = {
        fit_id: subset
        for subset in work
        for fit_id, aggregator in work[subset].items()
        if hasattr(aggregator, "stacked")
    }
    batchable = batchable if len(batchable) >= MIN_STACKED else {}
    batch = [work[subset][fit_id] for fit_id, subset in batchable.items()]
    aggregate_batch = batch[0].stacked(batch) if batch else None
    batch_totals = None
    totals = {}
    for source in blocks:
        row_masks = {
            subset: np.asarray(source.batch[f"subset{subset}"].fill_null(False))
            for subset in work
        }
        for subset, aggregators in work.items():
            block = Subset(source, row_masks[subset])
            for fit_id, aggregator in aggregators.items():
                if len(block) and fit_id not in batchable:
                    totals[fit_id] = (
                        totals[fit_id] + aggregator(block)
                        if fit_id in totals
                        else aggregator(block)
                    )
        if aggregate_batch:
            row_indices = {
                subset: np.flatnonzero(mask) for subset, mask in row_masks.items()
            }
            block_sums = aggregate_batch(
                source, [row_indices[subset] for subset in batchable.values()]
            )
            batch_totals = (
                block_sums
                if batch_totals is None
                else np.add(batch_totals, block_sums, out=batch_totals)
            )
    return (
        totals
        if batch_totals is None
        else totals | dict(zip(batchable, batch_totals, strict=True))
    )


def _serialize_partial_sums(totals: Mapping[int, np.ndarray], part: int) -> pa.Table:
    pickled = [pickle.dumps(total) for total in totals.values()]
    compressed = [pa.compress(total, "lz4", asbytes=True) for total in pickled]
    sizes = [len(total) for total in pickled]
    return pa.table(
        {
            "fit": list(totals),
            "part": [part] * len(totals),
            "size": sizes,
            "total": compressed,
        }
    )


def _merge_partial_sums(partials: pa.Table) -> dict[int, np.ndarray]:
    totals = {}
    for partial in sorted(partials.to_pylist(), key=lambda row: row["part"]):
        partial_sum = pickle.loads(
            pa.decompress(partial["total"], partial["size"], "lz4")
        )
        totals[partial["fit"]] = totals.get(partial["fit"], np.float64(0)) + partial_sum
    return totals
