"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wryscope.execution import scratch_tables
from wryscope.llm.texts import with_measures
from wryscope.llm.tokens import broadcast_encoder, tokenizer_version
from wryscope.sources.store import StoredTable

_GROUP_COLUMNS = ["source", "lang", "tokenizer_version"]
_KEY_COLUMNS = ["doc_id", "tokenizer_version"]
_COUNT_SCHEMA = "doc_id bigint, source string, lang string, tokenizer_version string, n_tokens bigint"
_TOTAL_SCHEMA = "source string, lang string, tokenizer_version string, n_documents bigint, n_tokens bigint"
_ENTRY_SCHEMA = f"doc_id bigint, {_TOTAL_SCHEMA}"


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``lang``, ``tokenizer_version`` and ``n_tokens`` (0 for null text)."""
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def count_batch(texts: Sequence[bytes]) -> Iterator[tuple]:
        return ((len(encoder.value.encode(text)) // 4,) for text in texts)

    version = F.lit(tokenizer_version(tokenizer_path)).alias("tokenizer_version")
    return with_measures(documents, "n_tokens bigint", count_batch).select(
        "doc_id", "source", "lang", version, "n_tokens"
    )


@dataclass(frozen=True)
class TokenLedger:
    """A ledger at ``location`` of signed per-document entries and per-batch aggregates that sum to the totals.

    A batch is committed once its entries are written. Its aggregates derive only from those entries, so the next
    commit recovers a batch that was interrupted between the two writes. Concurrent writers are not supported.
    """

    spark: SparkSession
    location: str

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently and return whether it was new. Replaying a ``batch_id`` is a no-op.

        ``counts``, as returned by ``count_tokens``, upserts documents. A document's previous contribution under that
        tokenizer version is retracted, so its source or language may also change. Rows with the same id and version
        are deduplicated, keeping the highest count. ``deleted`` removes documents by ``doc_id`` across all versions,
        unless the same batch reinserts them; unknown ids are ignored. Rows with a null id are always inserted and can
        never be updated. A null count is treated as 0, and a null source, language or version forms its own group.
        """
        self._complete_latest()
        if self._entries.holds(batch_id):
            return False
        with scratch_tables(self.spark) as materialize:
            upserts = materialize(
                _deduplicate_counts(
                    self._empty(_COUNT_SCHEMA) if counts is None else counts
                )
            )
            retractions = self._debits(
                upserts, self._empty(_COUNT_SCHEMA) if deleted is None else deleted
            )
            self._entries.append(upserts.unionByName(retractions), batch_id)
        self._sum_up(batch_id)
        return True

    def compact(self) -> None:
        """Compact the history to one entry per live document and one aggregate per group, to reduce later reads.

        Totals are unchanged even if compaction is interrupted, and retries of earlier batches remain no-ops.
        """
        self._complete_latest()
        if self._entries.exists():
            self._entries.replace(
                _compute_net_totals(
                    self._entries.read(_ENTRY_SCHEMA), ["doc_id", *_GROUP_COLUMNS]
                )
            )
            self._sums.replace(self.totals())

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` for each non-empty group, reading only the per-batch aggregates."""
        return _compute_net_totals(
            (
                self._sums.read(_TOTAL_SCHEMA)
                if self._sums.exists()
                else self._empty(_TOTAL_SCHEMA)
            ),
            _GROUP_COLUMNS,
        )

    def subtotals(self) -> DataFrame:
        """Return each tokenizer version's totals, plus rollups over ``all_sources``, ``all_languages`` and both."""
        grouping_sets = [
            [*dimensions, "tokenizer_version"]
            for dimensions in (["source", "lang"], ["source"], ["lang"], [])
        ]
        rollup_flags = {"all_sources": "source", "all_languages": "lang"}
        return (
            self.totals()
            .groupingSets(grouping_sets, *_GROUP_COLUMNS)
            .agg(
                *(
                    (F.grouping(column) == 1).alias(name)
                    for name, column in rollup_flags.items()
                ),
                *_sums(),
            )
        )

    @property
    def _entries(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/entries")

    @property
    def _sums(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.location}/sums")

    def _complete_latest(self) -> None:
        if latest_batch_id := self._entries.latest_tag():
            self._sum_up(latest_batch_id)

    def _sum_up(self, batch_id: str) -> None:
        if not self._sums.holds(batch_id):
            self._sums.append(
                _compute_net_totals(
                    self._entries.read_tagged(batch_id), _GROUP_COLUMNS
                ),
                batch_id,
            )

    def _debits(self, upserts: DataFrame, deleted: DataFrame) -> DataFrame:
        """Return retraction entries that negate the current balance of each updated or deleted document."""
        if not self._entries.exists():
            return self._empty(_ENTRY_SCHEMA)
        upsert_keys = upserts.select(
            "doc_id", F.struct("tokenizer_version").alias("version")
        )
        changed_docs = (
            upsert_keys.unionByName(
                deleted.select(F.col("doc_id").cast("bigint")), allowMissingColumns=True
            )
            .groupBy("doc_id")
            .agg(
                F.collect_set("version").alias("versions"),
                F.bool_or(F.col("version").isNull()).alias("gone"),
            )
            # Force a sort-merge join: stored ids compress so well that Spark would underestimate and broadcast a large batch.
            .hint("merge")
        )
        should_retract = F.col("gone") | F.array_contains(
            "versions", F.struct("tokenizer_version")
        )
        balances = _compute_net_totals(
            self._entries.read(_ENTRY_SCHEMA)
            .join(changed_docs, "doc_id")
            .filter(should_retract),
            ["doc_id", *_GROUP_COLUMNS],
        )
        return balances.withColumns(
            {name: -F.col(name) for name in ("n_documents", "n_tokens")}
        )

    def _empty(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)


def _deduplicate_counts(counts: DataFrame) -> DataFrame:
    n_tokens = F.coalesce(F.col("n_tokens").cast("bigint"), F.lit(0)).alias("n_tokens")
    typed_df = counts.select(
        F.col("doc_id").cast("bigint"),
        *(F.col(name).cast("string") for name in _GROUP_COLUMNS),
        n_tokens,
    )
    surrogate_key = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    max_count_row = F.max(F.struct("n_tokens", "source", "lang")).alias("highest")
    deduplicated_df = (
        typed_df.withColumn("own_row", surrogate_key)
        .groupBy(*_KEY_COLUMNS, "own_row")
        .agg(max_count_row)
        .select(*_KEY_COLUMNS, "highest.*")
    )
    return deduplicated_df.select(
        "doc_id",
        *_GROUP_COLUMNS,
        F.lit(1).cast("bigint").alias("n_documents"),
        "n_tokens",
    )


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]


def _compute_net_totals(entries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return (
        entries.groupBy(*group_cols)
        .agg(*_sums())
        .filter((F.col("n_documents") != 0) | (F.col("n_tokens") != 0))
    )
