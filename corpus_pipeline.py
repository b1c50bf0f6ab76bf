"""From raw documents to packed training sequences: filter, deduplicate, mask PII, mix and pack.

Every stage takes a SparkSession, the previous stage's output, and the input table directory. All but the last
preserve their input columns, including extra ones, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wryscope.execution import stored
from wryscope.llm.mixing import mix_sources, compute_sampling_rates
from wryscope.llm.near_duplicates import drop_near_duplicates
from wryscope.llm.packing import tokenize_and_chunk, pack_chunks
from wryscope.llm.pii import fit_pii_crf, mask_pii
from wryscope.llm.quality_rules import drop_low_quality
from wryscope.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    TOKENIZER,
    read_table,
)
from wryscope.llm.tokens import resolve_tokenizer_path
from wryscope.session import build_session


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a five-word shingle similarity of 0.8, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars`` if present. No rows are dropped, and null text stays null."""
    masked_df = mask_pii(docs, fit_pii_crf(docs))
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked_df
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target share of words. Upsampled rows keep their ``doc_id``."""
    return mix_sources(docs, compute_sampling_rates(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates. Return chunks with ``ids``, ``sequence_id`` and ``offset``."""
    return pack_chunks(
        tokenize_and_chunk(
            docs, resolve_tokenizer_path(TOKENIZER), END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
        ),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("quality_rules", keep_prose),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_people),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage's output is written to shared storage as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or under spark-submit."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="new folder for the pieces, with their token ids and places in sequences",
    )
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
