import base64
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import make_df, get_physical_plan, collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    make_texts_df,
    generate_prose,
)
from wryscope.llm import queries
from wryscope.llm.quality_rules import QualityRules, assess_quality, drop_low_quality

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def generate_noise(n_words):
    rng = random.Random(0)
    return " ".join(
        base64.b85encode(rng.randbytes(24)).decode() for _ in range(n_words)
    )


def test_base_counts_match_python_reference(spark):
    repetitive_texts = [
        " ".join(random.Random(seed).choices("ab", k=8 + seed)) for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\r\na\na\n \n \n#<é>|",
        "x " * 8,
        "x " * 9,
        generate_prose(1) + " " + generate_prose(1, 22),
        *repetitive_texts,
    ]
    texts.append(generate_prose(2, 200_000))
    actual = collect_sorted_tuples(
        assess_quality(make_texts_df(spark, texts)), "doc_id", *BASE_METRIC_COLUMNS
    )
    assert actual == [
        (doc_id, *compute_reference_counts(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_each_rule_reports_its_rejection_reason():
    templated_text = "".join(
        f"item number {number} is out of stock\n" for number in range(300)
    )
    cases = {
        "short text": "too_short",
        generate_prose(1, 30) * 4: "repeated_words",
        templated_text: "repetitive",
        generate_noise(200): "incompressible",
        f"{generate_prose(2, 2500)}\n{templated_text}": "odd_chunks",
        f"{generate_prose(3, 2500)}\n{generate_noise(330)}": "odd_chunks",
    }
    assert [
        row[-1] for row in QualityRules().assess([text.encode() for text in cases])
    ] == list(cases.values())


def test_prose_of_every_length_passes():
    texts = [
        generate_prose(size, size).encode() for size in (20, 35, 80, 400, 3000, 60_000)
    ]
    assert [row[-1] for row in QualityRules().assess(texts)] == [None] * len(texts)


def test_filtering_preserves_rows_and_evaluates_udf_once(spark):
    rows = [
        (1, generate_prose(1), "a", "b"),
        (1, generate_prose(1), "a", "b"),
        (None, generate_prose(2), None, None),
        (3, None, "c", "d"),
    ]
    filtered_df = drop_low_quality(
        make_df(spark, rows, f"{TEXTS_SCHEMA}, kept string, fault string")
    )
    assert collect_sorted_tuples(filtered_df) == [rows[2], *rows[:2]]
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert drop_low_quality(make_texts_df(spark, [])).collect() == []


def test_conflicting_columns_are_overwritten(spark):
    assessed_df = assess_quality(
        make_df(
            spark,
            [(1, generate_prose(1), "no", 7)],
            f"{TEXTS_SCHEMA}, KEPT string, measures int",
        )
    )
    assert collect_sorted_tuples(assessed_df, "kept", "measures") == [(True, 7)]


def test_compression_rules_retain_high_quality_sample_documents(spark, medium_tables):
    labels_df = queries.read_table(spark, medium_tables, "labels")
    high_quality_df = (
        queries.compression_verdicts(spark, medium_tables)
        .join(labels_df, "doc_id")
        .filter("quality = 1")
    )
    assert (
        high_quality_df.filter("NOT base_failed")
        .agg(F.avg(F.col("kept").cast("int")))
        .first()[0]
        > 0.99
    )
