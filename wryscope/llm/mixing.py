"""Mix sources to target weights by upsampling and downsampling their documents, using only Spark SQL.

The number of sources can be very large (e.g. one per crawled host), so they are never collected to the driver or
processed in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wryscope.execution import scratch_tables, stored, get_unused_column_name
from wryscope.llm.texts import WORD_PATTERN
from wryscope.operators.ranking import running_totals, with_position

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources, including the null source, get ``default``."""
    weight_map = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    weight = (
        F.coalesce(F.try_element_at(weight_map, "source"), F.lit(default))
        if weights
        else F.lit(default)
    )
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight = F.array(*(F.lit(float(value)) for value in weights))[
            F.col("position") % len(weights)
        ]
        return (
            with_position(sources, [], [F.asc_nulls_last("source")])
            .withColumn("weight", weight)
            .drop("position")
        )

    return assign_weights


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def compute_sampling_rates(
    documents: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_rate: float = 3.0,
    size: Column | None = None,
    seeds: Sequence[int] = range(64),
) -> DataFrame:
    """Compute ``source_size``, ``weight``, ``target``, ``rate`` (target / size) and ``seed`` for each ``source``.

    A total of ``budget`` times the corpus size is allocated to the sources by weight. Each target is capped at
    ``max_rate`` times the source size, and the excess is redistributed to the other sources by weight. ``size`` is
    a document's token count and defaults to its word count. A null source is treated as a regular source. Sources
    with no tokens or no positive weight get a rate of 0.

    Sampling variance can leave a small source far from its target, so each source uses the seed from ``seeds`` whose
    sample size is closest, with ties going to the smallest seed. Pass a single seed for strictly independent sampling.
    """
    if not seeds:
        raise ValueError("Give at least one seed.")
    size = word_count() if size is None else F.coalesce(size, F.lit(0))
    with scratch_tables(documents.sparkSession) as store:
        doc_sizes = store(
            documents.select("source", size.alias("size"), _sampling_key().alias("lot"))
        )
        source_sizes = store(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        weighted = weighting(source_sizes).withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
        sources = store(
            weighted.withColumn("ceiling", F.col("source_size") * float(max_rate))
        )
        target = F.least(
            "ceiling", F.col("weight") * _solve_tokens_per_weight(sources, budget)
        )
        rate = F.least(
            F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
            F.lit(float(max_rate)),
        )
        rates = sources.select(
            "source",
            "source_size",
            "weight",
            target.alias("target"),
            rate.alias("rate"),
        )
        return stored(_select_best_seed(rates, doc_sizes, seeds))


def with_copy_counts(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the source's ``source_size`` and ``target`` to each row, along with the number of ``copies`` to emit.

    ``copies`` is the integer part of the rate, plus one if a seeded hash of ``doc_id`` is below the fractional part.
    The result is deterministic, and duplicate rows get the same count. Rows with a null id are hashed by text.
    Sources missing from ``rates`` get 0 copies. Existing columns with these three names are overwritten.
    """
    struct_name = get_unused_column_name(documents, "plan")
    plan = F.col(struct_name)
    copies = _sample_copy_count(
        F.coalesce(plan["rate"], F.lit(0.0)), plan["seed"], _sampling_key()
    )
    new_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
    }
    return (
        _join_source_rates(documents, rates, struct_name)
        .withColumns(new_columns)
        .drop(struct_name)
    )


def mix_sources(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Replicate each row, unchanged, by its count from ``with_copy_counts``. Empty input returns no rows."""
    rows = documents.select("doc_id", "text", "source", F.struct("*").alias("document"))
    copies = with_copy_counts(rows, rates).select(
        "document", F.explode(F.array_repeat(F.lit(0), "copies"))
    )
    return copies.select("document.*")


def _sampling_key() -> Column:
    """Return a document's sampling key: a hash of ``doc_id``, or of ``text`` if the id is null."""
    return F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))


def _sample_copy_count(rate: Column, seed: Column, sampling_key: Column) -> Column:
    uniform = F.shiftrightunsigned(F.xxhash64(seed, sampling_key), 11) / float(1 << 53)
    return (F.floor(rate) + (uniform < rate - F.floor(rate)).cast("int")).cast("int")


def _join_source_rates(df: DataFrame, rates: DataFrame, alias: str) -> DataFrame:
    """Left-join the rates on ``source``, adding them as a single struct column named ``alias``.

    Spark broadcasts the materialised rates if they are small, and otherwise splits the partitions of skewed sources.
    """
    return df.join(
        rates.select(F.struct("*").alias(alias)),
        F.col("source").eqNullSafe(F.col(alias)["source"]),
        "left",
    )


def _select_best_seed(
    rates: DataFrame, doc_sizes: DataFrame, seeds: Sequence[int]
) -> DataFrame:
    """Select the seed whose sample size is closest to each source's target. Sizes are pre-aggregated map-side."""
    trials = _join_source_rates(doc_sizes, rates, "plan").select(
        "plan.*",
        "size",
        "lot",
        F.explode(F.lit(list(seeds)).cast("array<bigint>")).alias("seed"),
    )
    sampled_size = F.sum(
        F.col("size") * _sample_copy_count(F.col("rate"), F.col("seed"), F.col("lot"))
    )
    errors = trials.groupBy(*rates.columns, "seed").agg(
        F.abs(sampled_size - F.col("target")).alias("miss")
    )
    return errors.groupBy(*rates.columns).agg(
        F.min(F.struct("miss", "seed"))["seed"].alias("seed")
    )


def _solve_tokens_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the water-filling level: the tokens per unit of weight allocated to sources below their cap.

    Sources reach their caps in order of ``ceiling / weight``. Capping a prefix of them determines a level for the
    rest. That level increases while the capped sources would have exceeded their caps and decreases afterwards, so
    the solution is the maximum over all prefixes.
    """
    total_tokens = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    order_by = [F.try_divide("ceiling", "weight"), "source"]
    cumulative = running_totals(
        sources.filter(F.col("weight") > 0), [], order_by, ["ceiling", "weight"]
    )
    remaining_tokens = float(total_tokens) - F.col("running_ceiling") + F.col("ceiling")
    remaining_weight = F.col("total_weight") - F.col("running_weight") + F.col("weight")
    return (
        cumulative.agg(F.max(F.try_divide(remaining_tokens, remaining_weight))).first()[
            0
        ]
        or 0.0
    )
