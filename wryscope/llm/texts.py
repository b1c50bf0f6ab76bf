"""Executor-side text utilities: an Arrow UDF wrapper for NumPy text metrics, and word and shingle hashing."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wryscope.execution import with_pushdown_barrier, get_unused_column_name

# Words are delimited by ASCII whitespace, matching ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TEXT_BATCH_SIZE = 256

LOWER, UPPER, DIGIT, SPACE, PAUSE, EMPHASIS, SYMBOL = CHARACTER_CLASSES = range(7)


def with_measures(
    df: DataFrame,
    schema: str,
    measure_fn: Callable[..., Iterable[tuple]],
    *extra_cols: str,
) -> DataFrame:
    """Add the columns in ``schema``, computed by ``measure_fn``, replacing existing columns with the same names.

    ``measure_fn`` takes a list of texts as UTF-8 bytes (empty for nulls), then one list per column in ``extra_cols``,
    and returns one tuple per text. Other columns stay in the JVM, and Spark can still prune unused columns.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def measure_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), TEXT_BATCH_SIZE):
            values = (
                column.slice(start, TEXT_BATCH_SIZE).to_pylist() for column in columns
            )
            results.append(pa.array(list(measure_fn(*values)), arrow_type))
        return pa.concat_arrays(results)

    text_bytes = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    struct_col = get_unused_column_name(df, "measures")
    result_df = df.withColumn(
        struct_col,
        with_pushdown_barrier(
            F.arrow_udf(measure_batch, struct_type)(text_bytes, *extra_cols)
        ),
    )
    return result_df.withColumns(
        {field: F.col(struct_col)[field] for field in struct_type.names}
    ).drop(struct_col)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_shingles(words: Sequence[bytes], shingle_size: int) -> np.ndarray:
    """Return a 64-bit hash of each shingle in order, or an empty array if there are fewer than ``shingle_size`` words."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = max(len(words) - shingle_size + 1, 0)
    shingle_hashes = word_hashes[:n_shingles].copy()
    for offset in range(1, shingle_size):
        shingle_hashes *= 0x9E3779B97F4A7C15
        shingle_hashes += word_hashes[offset : offset + n_shingles]
    return shingle_hashes


def to_code_points(text: str) -> np.ndarray:
    """Convert ``text`` to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's character class. Those beyond the Basic Multilingual Plane (mostly emoji) are symbols."""
    return _CLASS_OF_CODE_POINT.take(code_points, mode="clip")


def _classify_character(character: str) -> int:
    if character.isalpha() or unicodedata.category(character).startswith("M"):
        return UPPER if character.isupper() else LOWER
    if character.isdigit():
        return DIGIT
    if character.isspace():
        return SPACE
    if character in "!?¡¿！？":
        return EMPHASIS
    return PAUSE if character in ".,;:'\"()-–—‘’“”«»。，、" else SYMBOL


_CLASS_OF_CODE_POINT = np.array(
    [_classify_character(chr(code_point)) for code_point in range(0x10000)], np.uint8
)
