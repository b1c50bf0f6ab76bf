"""Tests for the quality and toxicity classifiers. The insults here are synthetic test data."""

import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    make_texts_df,
    generate_prose,
)
from wryscope.llm import queries
from wryscope.llm.learning import sample_labelled_documents, sample_within_budget
from wryscope.llm.line_quality import fit_line_field, forward_backward
from wryscope.llm.toxicity import FEATURES, fit_toxicity, extract_text_features

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
INSULTS = ("blockhead", "nitwit", "dolt", "oaf")


def make_menu_text(seed, n_words=60):
    return generate_prose(seed, n_words).replace(" ", " | ")


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_prose(seed, 60).split(" ")
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def edge_case_documents(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 100_000)]),
        (None, generate_prose(2)),
        (50, generate_prose(3)),
        (50, generate_prose(3)),
    ]
    return make_df(
        spark,
        [(*row, "a", "b", "c") for row in rows],
        f"{TEXTS_SCHEMA}, score string, features string, fold string",
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    chain_lengths = np.array([3, 0, 1, 6, 0])
    transitions = rng.normal(size=(2, 2))
    unary = rng.normal(size=chain_lengths.sum())
    expected_marginals = []
    expected_pair_counts = np.zeros((2, 2))
    for chain in filter(len, np.split(unary, chain_lengths.cumsum())):
        labellings = np.array(list(product((0, 1), repeat=len(chain))))
        probs = np.exp(
            labellings @ chain
            + transitions[labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
        )
        probs /= probs.sum()
        expected_marginals.extend(probs @ labellings)
        for labels, prob in zip(labellings, probs, strict=True):
            np.add.at(expected_pair_counts, (labels[:-1], labels[1:]), prob)
    marginals, pair_counts = forward_backward(unary, chain_lengths, transitions)
    assert marginals == pytest.approx(
        expected_marginals
    ) and pair_counts == pytest.approx(expected_pair_counts)


def test_line_crf_labels_lines_and_weights_scores_by_length(spark):
    texts = [
        make_menu_text(seed) if seed % 4 == 0 else generate_prose(seed, 60)
        for seed in range(200)
    ]
    labels_df = make_df(
        spark, [(seed, int(seed % 4 > 0), None) for seed in range(200)], LABELS_SCHEMA
    )
    crf = fit_line_field(make_texts_df(spark, texts), labels_df)

    lines = [
        text.replace("\n", " ")
        for text in (
            generate_prose(900, 40),
            generate_prose(901, 30),
            make_menu_text(902, 20),
            make_menu_text(903, 15),
        )
    ]
    (mixed_doc,) = crf.score(make_texts_df(spark, ["\n\n".join(lines)])).collect()
    assert np.round(mixed_doc.line_scores).tolist() == [1, 1, 0, 0]
    assert mixed_doc.score == pytest.approx(
        np.average(mixed_doc.line_scores, weights=[len(line) for line in lines])
    )

    scored = collect_sorted_tuples(
        crf.score(edge_case_documents(spark)), "doc_id", "features", "score"
    )
    assert [score for _, _, score in scored[1:4]] == [0, 0, 0] and scored[-1] == scored[
        -2
    ]
    assert (
        all(passthrough == "b" and 0 <= score <= 1 for _, passthrough, score in scored)
        and scored[-3][2] > 0.9
    )


def test_toxicity_model_learns_from_labels_and_detects_obfuscated_insults(spark):
    near_duplicates = [f"{make_toxic_text(0)} variant{seed}" for seed in range(30)]
    texts = [
        *(
            make_toxic_text(seed) if seed % 5 == 0 else generate_prose(seed, 60)
            for seed in range(300)
        ),
        *near_duplicates,
    ]
    labels_df = make_df(
        spark,
        [(seed, None, int(seed % 5 == 0 or seed >= 300)) for seed in range(330)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(make_texts_df(spark, texts), labels_df, trees=4)
    assert set(INSULTS) & model.lexicon.keys() and len(model.lexicon) < 12

    unseen = [
        make_toxic_text(999),
        make_toxic_text(999).replace("o", "0").replace("nit", "n1t"),
        generate_prose(999, 60),
    ]
    assert [
        round(score)
        for _, score in collect_sorted_tuples(
            model.score(make_texts_df(spark, unseen)), "doc_id", "score"
        )
    ] == [1, 1, 0]

    scored = collect_sorted_tuples(
        model.score(edge_case_documents(spark)), "doc_id", "features", "fold", "score"
    )
    assert len(scored) == 11 and all(
        row[1:3] == ("b", "c") and 0 <= row[3] < 0.5 for row in scored
    )
    assert model.score(make_texts_df(spark, [])).collect() == []


def test_toxicity_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURES,
            extract_text_features("YOU are a d0lt!! sooo", {"dolt": 9.0}),
            strict=True,
        )
    )
    assert features == pytest.approx(
        dict.fromkeys(FEATURES, 0)
        | {
            "word_density": 0.2,
            "word_variety": 1,
            "word_evidence": 9,
            "obfuscated_word_rate": 0.2,
        }
        | {"second_person_rate": 0.2, "second_person_proximity": 1 / 3}
        | {"capital_rate": 3 / 14, "emphasis_rate": 0.4, "stretched_letter_rate": 0.2}
    )


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_line_field, 0.5), (fit_toxicity, 0.25)]
)
def test_model_without_labels_returns_default_scores(spark, fit, score):
    model = fit(make_texts_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert collect_sorted_tuples(
        model.score(make_texts_df(spark, [generate_prose(1), None])), "doc_id", "score"
    ) == [(0, score), (1, 0.0)]


def test_sampling_respects_limits_and_excludes_invalid_labels(spark):
    docs_df = make_texts_df(
        spark, [None, *(generate_prose(seed, 11) for seed in range(1, 300))]
    )
    edge_case_labels = [
        (0, 1, 0),
        (1, None, 0),
        (2, 7, 0),
        (None, 1, 0),
        (3, 0, 0),
        (3, 1, 0),
        (999, 1, 0),
    ]
    assert collect_sorted_tuples(
        sample_labelled_documents(
            docs_df, make_df(spark, edge_case_labels, LABELS_SCHEMA), "quality", 50
        ),
        "doc_id",
        "label",
    ) == [(3, 1)]
    sample_df = sample_labelled_documents(
        docs_df,
        make_df(spark, [(seed, 1, 0) for seed in range(1, 300)], LABELS_SCHEMA),
        "quality",
        50,
    )
    assert (
        sample_df.count() == 50
        and sample_within_budget(sample_df, F.lit(10), 205, 50).count() == 20
    )


@pytest.mark.parametrize(
    ("run", "label", "floor"),
    [
        (queries.quality_scores, "quality", 0.96),
        (queries.toxicity_scores, "toxic", 0.92),
    ],
)
def test_held_out_accuracy_meets_threshold_without_label_leakage(
    spark, medium_tables, tmp_path, run, label, floor
):
    labels = (
        queries.read_table(spark, medium_tables, "labels")
        .toPandas()
        .set_index("doc_id")
    )
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.index]
    )
    labels.assign(**{label: labels[label] ^ held_out}).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")

    scores = run(spark, str(tmp_path)).toPandas().set_index("doc_id").loc[labels.index]
    assert (scores["held_out"] == held_out).all() and scores["score"].between(
        0, 1
    ).all()
    assert (scores["predicted"] == labels[label])[held_out].mean() >= floor
