"""Test each sentiment scoring rule on synthetic sentences with hand-computed scores."""

import math

import pytest

from tests.helpers import make_df, get_physical_plan, settings, collect_sorted_tuples
from wryscope.operators.idioms import score_with_idioms
from wryscope.operators.sentiment import score_sentiment
from wryscope.queries import sentiment
from wryscope.queries.inputs import Inputs

LEXICON = [
    ("good", 2.0, 0.6, None),
    ("bad", -2.0, -0.6, None),
    ("kind", 2.4, 0.6, None),
    ("top", 0.8, 0.5, None),
    ("down", -1.0, -0.2, None),
    ("best", None, 1.0, None),
    ("edge", 0.1939, 0.05, None),
    (":)", 1.5, 0.5, None),
    ("🙄", -2.9, None, None),
    ("top notch", 3.0, 0.9, None),
    ("let down", -1.6, None, None),
    ("very", None, None, "booster"),
    ("so", None, None, "booster"),
    ("truly", 1.3, 0.25, "booster"),
    ("slightly", None, None, "dampener"),
    ("not", None, None, "negator"),
    ("never", None, None, "negator"),
    ("without", None, None, "negator"),
    ("no", -1.2, None, "negator"),
]

# Maps each text to (total valence including punctuation emphasis, mean polarity).
BASIC_RULE_CASES = {
    None: (0, 0),
    " ": (0, 0),
    "nothing known here!!": (0, 0),
    '"Good," he said': (2, 0.6),
    "fine :) (:))": (1.5, 0.5),
    "GOOD day": (2.733, 0.6),
    "GOOD DAY": (2, 0.6),
    "very slightly very bad": (-2 - 0.293 * (1 - 0.95 + 0.9), -0.6),
    "not one two good": (2 * -0.74, 0.6),
    "not one two three good": (2, 0.6),
    "never not good": (2 * 0.74**2, 0.6),
    "good, BUT bad but bad": (1 - 3 - 3, -0.2),
    "good!!!!!!": (2 + 4 * 0.292, 0.6),
    "bad? bad?": (-4.36, -0.6),
    "good????": (2.96, 0.6),
    "good bad!!": (0, 0),
    "truly top notch": (0.8 + 0.293, 0.375),
}

EXTENDED_RULE_CASES = {
    None: (0, 0),
    "good, BUT bad but bad": (1 - 3 - 3, -0.2),
    "top notch": (3, 0.9),
    "not top notch": (3 * -0.74, -0.45),
    "let down": (-1.6, -0.2),
    "good🙄️🙄": (2 - 5.8, 0.6),
    "it needn’t be good": (2 * -0.74, 0.6),
    "the least good": (2 * -0.74, -0.3),
    "at least good": (2, 0.6),
    "never so good": (2.293 * 1.25, 0.78),
    "without a doubt good": (2, 0.6),
    "without good": (2 * -0.74, -0.3),
    "kind of good": (2 - 0.293, 0.6 / 1.3),
    "a VERY good day": (2.293 + 0.733, 0.78),
    "how kind": (2.4, 0.6),
    "no good": (2 * -0.74, -0.3),
    "no idea": (-1.2, 0),
    "truly good": (2.293, 0.78),
    "not very good": (2.293 * -0.74, -0.3 / 1.3),
    "not a good plan": (2 * -0.74, -0.3),
    "good!": (2.292, 0.75),
    "very best": (0, 1.0),
}

HEART = "\u2764"
THUMB = "👍"
FIRE = "🔥"
TAN = "\U0001f3fd"
JOINER = "\u200d"
SELECTOR = "\ufe0f"
PHRASES = [
    ("not half bad", 3.3, 0.7),
    ("good luck", 2.4, 0.5),
    ("good luck with that", -2.0, None),
    ("with that said", 1.1, None),
    ("said so", 0.7, None),
    ("anything but good", -1.4, -0.4),
    (HEART + SELECTOR, 1.9, 0.55),
    (HEART + SELECTOR + JOINER + FIRE, 3.1, 0.8),
    (THUMB, 3.4, 0.9),
    (THUMB + TAN, 1.1, 0.15),
]
INTENSITIES = [("very", 1.5), ("mildly", 0.5), ("so", None)]
PHRASE_CASES = {
    "Not  half\tbad.": (3.3, 0.7),
    "not half bad, good": (5.3, 0.65),
    "not half": (0, 0),
    "good luck": (2.4, 0.5),
    "good luck with that said so": (-2.0 + 0.7, 0.5),
    "bad anything but good": (-3.4, -0.5),
    f"{HEART} and{HEART}{SELECTOR}": (3.8, 0.55),
    HEART + JOINER + FIRE: (3.1, 0.8),
    HEART + FIRE: (1.9, 0.55),
    f"good{THUMB}{TAN}{THUMB}": (6.5, 0.55),
    THUMB + "\U0001f3ff": (3.4, 0.9),
    "very good": (2.293, 0.9),
    "mildly good": (2 - 0.293, 0.3),
    "so good": (2.293, 0.78),
}


def score_with_word_lists(texts, lexicon, keep):
    phrases = make_df(texts.sparkSession, PHRASES, "sentiment_phrases")
    intensities = make_df(texts.sparkSession, INTENSITIES, "modifier_intensities")
    return score_with_idioms(texts, lexicon, keep, phrases, intensities)


def score(spark, scorer, texts):
    df = make_df(spark, list(enumerate(texts)), "row_id bigint, headline string")
    return scorer(df, make_df(spark, LEXICON, "sentiment_lexicon"), ["row_id"])


@pytest.mark.parametrize(
    "scorer, cases",
    [
        (score_sentiment, BASIC_RULE_CASES),
        (score_with_idioms, EXTENDED_RULE_CASES),
        (score_with_word_lists, PHRASE_CASES),
    ],
)
def test_scoring_rules(spark, scorer, cases):
    scores = collect_sorted_tuples(
        score(spark, scorer, cases), "row_id", "compound", "polarity"
    )
    for (text, (valence, polarity)), (_, *actual) in zip(
        cases.items(), scores, strict=True
    ):
        assert actual == pytest.approx(
            [round(valence / math.sqrt(valence**2 + 15), 4), polarity], abs=1e-9
        ), text


def test_only_compound_threshold_is_inclusive(spark):
    assert collect_sorted_tuples(score(spark, score_sentiment, ["edge"])) == [
        (0, 0.05, 0.05, 1, "positive", "neutral")
    ]


def test_scores_are_unchanged_when_lexicon_is_not_broadcast(spark):
    expected = collect_sorted_tuples(score(spark, score_sentiment, BASIC_RULE_CASES))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_join_df = score(spark, score_sentiment, BASIC_RULE_CASES)
        assert "Broadcast" not in get_physical_plan(shuffle_join_df)
        assert collect_sorted_tuples(shuffle_join_df) == expected


def test_basic_and_extended_rules_score_same_texts_and_mostly_agree(
    spark, small_tables
):
    basic = collect_sorted_tuples(
        sentiment.compound_scores(spark, small_tables), "source", "row_id", "tone"
    )
    extended = collect_sorted_tuples(
        sentiment.idiom_aware_sentiment(spark, small_tables),
        "source",
        "row_id",
        "compound_tone",
    )
    assert [row[:2] for row in basic] == [row[:2] for row in extended]
    assert 0.9 * len(basic) < len(set(basic) & set(extended)) < len(basic)


def test_idiom_aware_misleading_rates_match_positive_tone_counts(spark, small_tables):
    sarcastic_df = (
        Inputs(spark, small_tables)
        .combined()
        .where("is_sarcastic = 1")
        .select("source", "row_id")
    )
    tones = (
        sentiment.idiom_aware_sentiment(spark, small_tables)
        .join(sarcastic_df, ["source", "row_id"])
        .toPandas()
    )
    rates = sentiment.idiom_aware_misleading_rate(spark, small_tables).collect()
    assert len(rates) == 4
    for rate in rates:
        is_positive = (
            tones[tones["source"] == rate.source][f"{rate.scorer}_tone"] == "positive"
        )
        assert rate[2:] == (
            len(is_positive),
            is_positive.sum(),
            pytest.approx(100 * is_positive.mean()),
        )


def test_reply_sentiment_uses_all_word_lists_in_input_dir(spark, tmp_path):
    replies = [(1, None), (2, "very good"), (3, "not half bad")]
    word_lists = {
        "sentiment_lexicon": LEXICON,
        "sentiment_phrases": PHRASES,
        "modifier_intensities": INTENSITIES,
    }
    for name, rows in {"forum_replies": replies, **word_lists}.items():
        make_df(spark, rows, name).write.parquet(f"{tmp_path}/{name}.parquet")
    scores = sentiment.reply_sentiment(spark, str(tmp_path))
    assert collect_sorted_tuples(scores, "row_id", "polarity") == [
        (1, 0),
        (2, 0.9),
        (3, 0.7),
    ]


def test_control_rates_accept_text_column_and_target(spark, small_tables):
    control_df = sentiment.sentiment_control_rates(
        spark, small_tables, ["headline"], [1]
    ).drop("text_column", "target")
    assert collect_sorted_tuples(control_df) == collect_sorted_tuples(
        sentiment.sentiment_report(spark, small_tables)
    )
