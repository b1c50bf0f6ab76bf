"""Synthetic documents for testing the training-data operators."""

import random
from itertools import product

import duckdb

from tests.helpers import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXTS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "an ber co den el fa gor hi in jo ka lu mer no or pe ri sa tu ve".split()
_WORDS = [
    "".join(parts) for count in (1, 2, 3) for parts in product(_SYLLABLES, repeat=count)
]
_FREQUENCIES = [1 / rank for rank in range(1, len(_WORDS) + 1)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "no\u00a0break here\x1c é́ 末 🙂",
    "\n\nlead\n\nlead\n",
]


def generate_prose(seed, n_words=120):
    """Generate synthetic text with Zipf-distributed word frequencies and a few sentences per line."""
    rng = random.Random(seed)
    words = rng.choices(_WORDS, _FREQUENCIES, k=n_words)
    parts = []
    for start in range(0, n_words, 11):
        parts += [
            " ".join(words[start : start + 11]).capitalize(),
            ".",
            rng.choice("  \n"),
        ]
    return "".join(parts[:-1])


def replace_random_words(text, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def make_texts_df(spark, texts):
    """Build a DataFrame of texts with sequential ``doc_id`` values starting at 0."""
    return make_df(spark, list(enumerate(texts)), TEXTS_SCHEMA)


def query_sample_table(folder, table_name, sql):
    """Run DuckDB SQL over one sample table and return all result rows."""
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(table_name)
    return connection.execute(sql).fetchall()
