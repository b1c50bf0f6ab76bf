"""Small edge-case input tables with nulls, duplicates, ties and extreme values.

All texts, URLs and malformed records here are synthetic test data.
"""

import json
from datetime import datetime, timedelta, timezone
from itertools import cycle, product

import pyarrow.parquet as pq

from tests.helpers import make_arrow_table
from wryscope.sources.tables import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "!!! 123 ???",
    "one two",
    "one two three",
    "a b c",
    "I CAN'T won't Don't, She's sure the outlet's fine",
    "it’s a curly co-op of snake_case 2015 ½ x²",
    "no\xa0break\u2003spaces\u2028and zero\u200bwidth\x1cseparator",
    "cafe\u0301 Çä straße ٣٤ naïve 🙂 :) <3",
    'say "hi", \'x\' \\ back\\"slash,\r\nsecond line\nthird\rfourth ',
    "  not very GOOD, but really GREAT!!!!! is it???",
    "GREAT GOOD AWFUL NEWS",
    "GREAT GOOD AWFUL NEWS 42",
    "good awful cancel out!! or so??",
    "never not hardly good... (best-ever) bestow best2 best_of",
    "edge words sit right here",
    "broken endless flat words, slightly good????",
    "the same old story the same old story the same old story",
    "a very long good text " * 3_000 + "but ends AWFUL!",
]

TIMESTAMPS = [
    datetime(2025, 1, 1, tzinfo=timezone.utc) - timedelta(microseconds=1),
    datetime(2025, 1, 1, tzinfo=timezone.utc),
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=timezone.utc),
]

URLS = [
    "HTTPS://WWW.Daily.example:8080/a?b",
    "http://www.www.wire.example#top",
    None,
    "",
    "/relative/https://daily.example",
    "https://www./nothing",
    "https://daily.example",
]

LEXICON = [
    ("good", 1.9, 0.7, None),
    ("awful", -1.9, -0.7, None),
    ("great", 3.1, 0.8, None),
    ("edge", 0.1939, 0.05, None),
    ("flat", 0.0, 0.0, None),
    ("broken", NAN, NAN, None),
    ("endless", INFINITY, -INFINITY, None),
    ("old story", -2.0, -0.5, None),
    (":)", 2.0, 0.5, None),
    ("<3", 1.9, None, None),
    ("🙂", None, 0.3, None),
    ("very", None, 0.2, "booster"),
    ("really", 1.0, None, "booster"),
    ("slightly", None, None, "dampener"),
    ("not", None, None, "negator"),
    ("never", None, None, "negator"),
    ("hardly", None, None, "negator"),
    ("sure", 1.3, 0.5, "unheard-of"),
]

CSV_FILES = [
    None,
    "",
    "class,id,text",
    "tone,number,body\nsarc,1,wrong header here\n",
    'class,id,text\r\nsarc,1,"a, ""quoted""\r\nline\\"\r\n\r\nnotsarc,2\r\nsarc,3,four,fields\r\nsarc,4,x,\r\n,"",NA',
    '\nclass,id,text\n\n sarc , 01 , padded \nsarc,1,again\nsarc,1,again\n""\n \n',
]


def _make_headline_rows():
    labels = cycle([1, 0, 1, 0, 1, None, 0, 1, 0, -1, 1])
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{text} again" for text in EDGE_CASE_TEXTS[4:-1]),
        *EDGE_CASE_TEXTS[:8],
        *["this story has moved"] * 25,
    ]
    ids = [-(2**63), 2**63 - 1, *range(len(texts) * 7, 0, -7)]
    return list(zip(ids, texts, labels, cycle(URLS), cycle(TIMESTAMPS)))


def _make_comment_rows():
    rows = [
        *product(["notsarc", "sarc"], EDGE_CASE_TEXTS),
        *product(["Sarc", "sarc ", "", None, "sarc"], EDGE_CASE_TEXTS[11:14]),
    ]
    return [
        (2**40 - 7 * i, annotation, "007", text, timestamp)
        for i, ((annotation, text), timestamp) in enumerate(
            zip(rows, cycle(TIMESTAMPS))
        )
    ]


def _make_json_line_rows():
    texts = [*EDGE_CASE_TEXTS, *(f"{text} fresh" for text in EDGE_CASE_TEXTS[4:-1] * 2)]
    valid = [
        json.dumps({"is_sarcastic": i % 2, "headline": text})
        for i, text in enumerate(texts)
    ]
    malformed = [
        None,
        " ",
        "{}",
        "[1]",
        "null",
        '{"headline": "cut',
        '{"headline": "a b c", "is_sarcastic": "1"}',
    ]
    return [(1000 - i, "lines.json", line) for i, line in enumerate(valid + malformed)]


def _make_run_rows():
    configs = product(
        ["news_cv", "transfer"], ["unigram", "style"], ["LR", "LR", "RF", "other"]
    )
    return [(run_id, 1, *config) for run_id, config in enumerate(configs)]


def _make_prediction_rows():
    row_values = zip(
        cycle([*range(1, 18), 5, 5]),
        cycle(["news", "gen", None, "all"]),
        cycle([0, 1, 2, None, 7]),
        cycle([0, 1, 1, 0, None, -1, 1]),
        cycle([0, 1, 1, None, 0, 1, 2, 0, 1]),
        cycle(
            [0.5, -0.0, 0.0, NAN, 1e300, -1e-300, INFINITY, None, 0.5, -INFINITY, 0.25]
        ),
        cycle(TIMESTAMPS),
    )
    rows = [(i, *values) for i, values in zip(range(600), row_values)]
    single_class_rows = [
        (1000 + i, 99, "news", 0, 0, 0, 0.1 * i, None) for i in range(3)
    ]
    return rows + rows[:40] + single_class_rows


def write_edge_case_tables(folder):
    """Write the edge-case tables to ``folder`` as Parquet and return its path."""
    tables = {
        "news_headlines": _make_headline_rows(),
        "forum_comments": _make_comment_rows(),
        "headline_lines": _make_json_line_rows(),
        "comment_files": [
            (2**50 + i, f"{i}.csv", text) for i, text in enumerate(CSV_FILES)
        ],
        "sentiment_lexicon": LEXICON,
        "stop_words": [("the",), ("the",), ("very",), ("And",), ("don't",)],
        "forum_replies": list(enumerate(EDGE_CASE_TEXTS)),
        "sentiment_phrases": [],
        "modifier_intensities": [],
        "experiment_runs": _make_run_rows(),
        "run_predictions": _make_prediction_rows(),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)
