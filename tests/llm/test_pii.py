"""All names, addresses, numbers and credentials here are synthetic test data."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    make_texts_df,
    generate_prose,
)
from wryscope.llm import queries
from wryscope.llm.pii import detect_pii, fit_pii_crf, predict_spans, mask_pii
from wryscope.llm.pii_patterns import PATTERN_KINDS, find_validated_spans
from wryscope.llm.pii_tokens import build_prior_crf
from wryscope.llm.skip_chain import UNKNOWN, Graph, SkipChainCRF

CARD = "4111 1111 1111 1111"


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def reference_luhn_check(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and reference_luhn_check(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_entities(text, crf=None):
    (spans,) = predict_spans([text], crf or build_prior_crf())
    return [(kind, text[start:end]) for kind, start, end, _ in spans]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.-+( é٣A", "0000", "255", "256", "1.2.", "b@c.d", "+1 555", CARD]
        )
    ).map("".join)
)
def test_validated_spans_match_reference_and_are_always_predicted(text):
    (spans,) = predict_spans([text], build_prior_crf())
    assert (
        [span[:3] for span in spans if span[3]]
        == find_validated_spans(text)
        == find_reference_spans(text)
    )


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([(0, 3)], 0.01), ([(0, 3), (1, 4)], 0.05)]
)
def test_belief_propagation_is_exact_on_trees_and_approximate_on_cycles(
    skips, tolerance
):
    rng = np.random.default_rng(0)
    chain_edges = [(0, 1), (1, 2), (3, 4)]
    known_labels = [UNKNOWN, UNKNOWN, 2, UNKNOWN, UNKNOWN]
    crf = SkipChainCRF(
        rng.normal(size=(5, 3)), rng.normal(size=(3, 3)), rng.normal(size=(3, 3))
    )
    unnormalized_marginals = np.zeros((5, 3))
    for labels in product(range(3), range(3), [2], range(3), range(3)):
        edge_groups = ((crf.chain, chain_edges), (crf.skip, skips))
        edge_score = sum(
            weights[labels[a], labels[b]]
            for weights, edges in edge_groups
            for a, b in edges
        )
        unnormalized_marginals[range(5), labels] += np.exp(
            crf.unary[range(5), labels].sum() + edge_score
        )
    graph = Graph(
        np.arange(5)[:, None],
        np.array(known_labels),
        np.array(chain_edges),
        np.array(skips),
    )
    assert crf.marginals(graph) == pytest.approx(
        unnormalized_marginals / unnormalized_marginals.sum(axis=1)[:, None],
        abs=tolerance,
    )


def test_labels_propagate_to_distant_mentions_only_through_skip_edges():
    text = f"Quillon left early. {generate_prose(1, 3000)} We met Dr. Ana Quillon there. {generate_prose(2, 500)} So said Quillon."
    assert detect_entities(text) == [
        ("name", "Quillon"),
        ("name", "Ana Quillon"),
        ("name", "Quillon"),
    ]
    prior = build_prior_crf()
    assert detect_entities(
        text, SkipChainCRF(prior.unary, prior.chain, 0 * prior.skip)
    ) == [("name", "Ana Quillon")]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            f"paid with {CARD}, the one with 1111, in 2019",
            [("card", CARD), ("card", "1111")],
        ),
        (
            "+1 (202) 555-0143 or just 555-0143",
            [("phone", "+1 (202) 555-0143"), ("phone", "555-0143")],
        ),
        (
            "ask Marlowe at j.marlowe@example.org",
            [("name", "Marlowe"), ("email", "j.marlowe@example.org")],
        ),
        (
            'api_key = "9f8e7d6c5b4a" then 9f8e7d6c5b4a, not 1a2b3c4d',
            [("secret", "9f8e7d6c5b4a")] * 2,
        ),
        (
            "we saw Ana Roe and then Ana Roe, alias Ms. Ana Roe",
            [("name", "Ana Roe")] * 3,
        ),
        (
            "4111111111111111 4242424242424242",
            [("card", "4111111111111111"), ("card", "4242424242424242")],
        ),
        (
            "from New York to Paris, " * 40
            + "under the General Public License, Version 3.0 of 2007-06-29",
            [],
        ),
        (
            "token=ab4111111111111111cd",
            [("secret", "ab4111111111111111cd"), ("card", "4111111111111111")],
        ),
        ("order 4111111111111112 on host 300.1.2.3", []),
    ],
)
def test_crf_detects_contextual_pii_without_false_positives(text, expected):
    assert detect_entities(text) == expected


def test_long_repetitive_inputs_take_linear_time():
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1." * 100_000,
        "+1" + " " * 300_000,
        "Ab " * 30_000,
        "A-" * 100_000,
    ]
    assert len(list(predict_spans(texts, build_prior_crf()))) == len(texts)


def test_zero_initialized_crf_learns_to_label_unseen_names_from_annotations(spark):
    def make_example(seed):
        person, place = (
            "".join(random.Random(2 * seed + offset).choices("aeiklmnor", k=7)).title()
            for offset in (0, 1)
        )
        text = f"we saw Dr. {person} in {place} and later {person} left {place} again"
        return text, [
            {"kind": "name", "start": match.start(), "end": match.end()}
            for match in re.finditer(person, text)
        ]

    schema = f"{TEXTS_SCHEMA}, truth array<struct<kind: string, start: int, end: int>>"
    annotated_df = make_df(
        spark, [(seed, *make_example(seed)) for seed in range(60)], schema
    )
    prior = build_prior_crf()
    initial_crf = SkipChainCRF(0 * prior.unary, 0 * prior.chain, 0 * prior.skip)
    crf = fit_pii_crf(annotated_df, "truth", initial_crf, penalty=0.1, steps=60)
    for text, expected_spans in map(make_example, range(100, 120)):
        assert detect_entities(text, crf) == [
            ("name", text[span["start"] : span["end"]]) for span in expected_spans
        ]


def test_masking_changes_only_pii_spans(spark):
    pii_text = "🙂 write to a@10.0.0.1 or Mr. Roe"
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 50_000), pii_text, pii_text]
    rows = [(doc_id or None, text, "x", "y") for doc_id, text in enumerate(texts)]
    documents_df = make_df(spark, rows, f"{TEXTS_SCHEMA}, masked string, spans string")
    crf = fit_pii_crf(documents_df)
    expected = [
        (
            row[0],
            "🙂 write to [EMAIL] or Mr. [NAME]" if row[1] == pii_text else row[1],
            "x",
            "y",
        )
        for row in rows
    ]
    assert collect_sorted_tuples(mask_pii(documents_df, crf)) == expected
    assert sorted(
        len(row.spans) for row in detect_pii(documents_df, crf).collect()
    ) == [0] * 8 + [3, 3]


def test_fitting_on_empty_table_preserves_prior(spark):
    crf = fit_pii_crf(make_texts_df(spark, []))
    assert (crf.unary == build_prior_crf().unary).all() and mask_pii(
        make_texts_df(spark, []), crf
    ).collect() == []


def test_pii_query_reports_reference_spans_and_does_not_flag_clean_texts(
    spark, medium_tables
):
    texts = dict(
        collect_sorted_tuples(
            queries.read_table(spark, medium_tables, "documents"), "doc_id", "text"
        )
    )
    rows = queries.personal_data_spans(spark, medium_tables).collect()
    assert len(rows) == len(texts) and any("secret" in row.spans for row in rows)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert (
            not row.spans
            or spans
            or re.search("token|password|akia", texts[row.doc_id].lower())
        )
