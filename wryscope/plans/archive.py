"""Incremental batch ingestion of a news corpus and refresh of its vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryscope.columns import TEXT
from wryscope.operators.ngrams import merge_term_counts, count_terms
from wryscope.operators.preparation import (
    union_with_tag,
    deduplicate_headlines,
    filter_labelled,
    process_texts,
)
from wryscope.operators.tfidf import VOCABULARY_SIZE, select_vocabularies
from wryscope.sources.store import Workspace

ORIGIN = "origin"
INITIAL_ORIGIN = "stored"


class NewsArchive:
    """Append-only news archive. Each batch adds one part to the corpus and one to the word counts.

    A batch is identified by its name, which becomes the ``origin`` of its rows. Each step is
    idempotent for a given batch name.
    """

    def __init__(self, workspace: Workspace):
        self.corpus = workspace.table("news_archive")
        self.word_counts = workspace.table("news_archive_word_counts")
        self.vocabulary = workspace.table("news_archive_vocabulary")

    def start(self, news: DataFrame) -> None:
        """Initialise the archive with a processed corpus."""
        self.corpus.append(
            union_with_tag({INITIAL_ORIGIN: news}, ORIGIN), INITIAL_ORIGIN
        )

    def merge(self, raw_headlines: DataFrame, origin: str) -> DataFrame:
        """Process and append the headlines that are not stored yet, then return the full corpus."""
        # Semi-join first, so that a small batch is broadcast and the archive is only scanned.
        # An anti-join against the full archive would shuffle every stored headline.
        existing_texts = (
            self.corpus.read()
            .select(TEXT)
            .join(raw_headlines.select(TEXT).distinct(), TEXT, "left_semi")
        )
        new_headlines = process_texts(
            deduplicate_headlines(raw_headlines).join(existing_texts, TEXT, "left_anti")
        )
        self.corpus.append(union_with_tag({origin: new_headlines}, ORIGIN), origin)
        return self.corpus.read()

    def count_words(self, origin: str) -> None:
        """Append the word counts of one batch's labelled rows to the stored counts."""
        self.word_counts.append(
            count_terms(filter_labelled(self.corpus.read_tagged(origin)), "unigram"),
            origin,
        )

    def refresh_vocabulary(self, origin: str, size: int = VOCABULARY_SIZE) -> DataFrame:
        """Add a batch's word counts and rebuild the stored vocabulary from all counts; ``is_new`` flags new terms."""
        if self.vocabulary.holds(origin):
            return self.vocabulary.read()
        self.count_words(origin)
        refreshed = select_vocabularies(
            merge_term_counts(self.word_counts.read()), ["unigram"], size
        )
        previous = (
            self.vocabulary.read() if self.vocabulary.exists() else refreshed.limit(0)
        )
        flagged = refreshed.join(
            previous.select("term", F.lit(False).alias("is_new")), "term", "left"
        )
        return self.vocabulary.replace(
            flagged.fillna({"is_new": True}).drop("vocabulary"), origin
        )
