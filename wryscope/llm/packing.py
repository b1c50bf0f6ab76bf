"""Pack tokenized documents into fixed-length sequences, splitting only documents that exceed the sequence length.

Only the histogram of chunk lengths is collected to the driver. The packing plan built from it numbers the slots for
each length, and each chunk is assigned the slot that matches its rank among the chunks of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryscope.execution import stored
from wryscope.llm.packing_plan import Layout, plan_layouts
from wryscope.llm.texts import TEXT_BATCH_SIZE
from wryscope.llm.tokens import broadcast_encoder
from wryscope.operators.ranking import with_position

_ID_BYTES = 4
_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_CHUNK_ARROW_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_RUN_COLUMNS = (
    "run_length",
    "first_position",
    "first_sequence",
    "sequences",
    "first_offset",
    "repeats",
)


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = 4096
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (32-bit little-endian) for each chunk.

    Each text is tokenized in full and ``eos_id`` is appended, so a null or empty text yields one token. The tokens
    are split into chunks of at most ``capacity``. Every row is treated as a document, including duplicates and rows
    with a null id. Only ``doc_id`` and ``text`` are read.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            ids = encoder.value.encode(text or b"") + eos_bytes
            for chunk_idx, start in enumerate(
                range(0, len(ids) // _ID_BYTES, capacity)
            ):
                chunk = ids[start * _ID_BYTES : (start + capacity) * _ID_BYTES]
                yield doc_id, chunk_idx, start, len(chunk) // _ID_BYTES, chunk

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXT_BATCH_SIZE):
                chunks = list(iter_chunks(batch.slice(start, TEXT_BATCH_SIZE)))
                yield pa.RecordBatch.from_struct_array(
                    pa.array(chunks, _CHUNK_ARROW_TYPE)
                )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string").cast("binary")
    )
    return texts.mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def pack_chunks(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` to each row with a ``length`` between 1 and ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row gets its own slot, including
    duplicates; rows with a null or out-of-range length get nulls. Existing columns with either name are overwritten,
    and all others are preserved. Empty input returns no rows. To avoid skew when most chunks have the same length,
    each length is salted into one bucket per shuffle partition for ranking.
    """
    spark = chunks.sparkSession
    rows = stored(
        chunks.select(
            "length",
            F.monotonically_increasing_id().alias("row"),
            F.struct("*").alias("piece"),
        )
    )
    histogram = dict(
        rows.filter(F.col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    )
    runs = spark.createDataFrame(
        _build_placement_runs(plan_layouts(histogram, capacity))
    )

    bucket = F.pmod(
        F.xxhash64("row"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    ranked = with_position(rows.fillna({"length": 0}), ["length"], ["row"], bucket)
    slot = F.col("position") - F.col("first_position")
    in_run = (
        (F.col("length") == F.col("run_length"))
        & (slot >= 0)
        & (slot < F.col("sequences") * F.col("repeats"))
    )
    # Safe to broadcast: the number of runs is bounded by the plan's patterns and the capacity, not the chunk count.
    assigned = ranked.join(F.broadcast(runs), in_run, "left")
    passthrough_columns = [
        name for name in chunks.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return assigned.select(
        *(F.col("piece")[name].alias(name) for name in passthrough_columns),
        (F.col("first_sequence") + slot % F.col("sequences")).alias("sequence_id"),
        (
            F.col("first_offset")
            + F.floor(slot / F.col("sequences")) * F.col("run_length")
        ).alias("offset"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus the chunk ``doc_ids`` and ``offsets`` for the attention mask."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_placement_runs(layouts: Sequence[Layout]) -> pa.Table:
    """Build a lookup table that maps chunk ranks to sequences and offsets, with one row per layout and length."""
    runs, next_rank, first_sequence = [], Counter(), 0
    for lengths, count in layouts:
        offset = 0
        for length, repeats in Counter(lengths).items():
            runs.append(
                (length, next_rank[length], first_sequence, count, offset, repeats)
            )
            next_rank[length] += count * repeats
            offset += length * repeats
        first_sequence += count
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T),
        names=_RUN_COLUMNS,
    )
