"""PII detection and masking with a skip-chain conditional random field (CRF).

Email addresses, IP addresses, card numbers and phone numbers that pass validation enter the CRF as observed labels.
The CRF labels the remaining tokens from their shape and preceding context, and passes messages between distant
similar tokens. This lets it detect a repeated surname without its title, or a card from its last digits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wryscope.execution import scratch_tables, get_unused_column_name
from wryscope.llm.learning import hash_sample, sample_within_budget
from wryscope.llm.pii_patterns import Span, find_validated_spans
from wryscope.llm.pii_tokens import FEATURES, LABELS, build_prior_crf, token_graph
from wryscope.llm.skip_chain import UNKNOWN, Graph, SkipChainCRF
from wryscope.llm.texts import with_measures

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, checked: boolean>>"
)
_NON_PII_SHAPE_INDICES = [
    FEATURES.index(shape)
    for shape in ("common_word", "short_number", "long_number", "dotted_number")
]


def fit_pii_crf(
    documents: DataFrame,
    annotations_col: str | None = None,
    initial_model: SkipChainCRF | None = None,
    max_documents: int = 1000,
    max_characters: int = 2_000_000,
    penalty: float = 2.0,
    steps: int = 25,
) -> SkipChainCRF:
    """Fit the CRF on at most ``max_documents`` untruncated texts totalling at most ``max_characters``.

    Training starts from ``initial_model`` (the prior by default), which is returned unchanged if the sample is empty.
    ``annotations_col`` names a column with all ground-truth spans, as structs of ``kind``, ``start`` and ``end``.
    Without it, training uses weak labels: validated spans get their kind, plain numbers and common words with neither
    a cue nor a skip edge get ``other``, and all remaining tokens are unlabelled.
    """
    initial_model = initial_model or build_prior_crf()
    true_spans = (
        F.col(annotations_col) if annotations_col else F.lit(None).cast("string")
    )
    with scratch_tables(documents.sparkSession) as materialize:
        sample = materialize(
            hash_sample(
                documents.select("doc_id", "text", true_spans.alias("truth")),
                max_documents,
            )
        )
        sample = sample_within_budget(
            sample, F.length("text"), max_characters, max_documents
        )
        rows = sample.select("draw", F.col("text").cast("binary"), "truth").collect()
    graphs = [
        _build_labelled_graph(row.text.decode(errors="replace"), row.truth)
        for row in sorted(rows, key=lambda row: row.draw)
    ]
    return (
        initial_model.fitted(Graph.union(graphs), penalty, steps)
        if graphs
        else initial_model
    )


def detect_pii(documents: DataFrame, model: SkipChainCRF) -> DataFrame:
    """Add a ``spans`` column of detected PII, sorted by start offset and then kind.

    Each span has ``kind``, ``start``, ``end`` and ``checked`` (true for a validated pattern match). Offsets are code
    points into the full ``text``, end exclusive. A null or empty text has no spans. Rows, including duplicates, are
    processed independently without a shuffle. An existing ``spans`` column is replaced.
    """

    def detect_batch(texts: Sequence[bytes]) -> Iterator[tuple]:
        return (
            (spans,)
            for spans in predict_spans(
                [text.decode(errors="replace") for text in texts], model
            )
        )

    return with_measures(documents, _SPANS_SCHEMA, detect_batch)


def mask_pii(documents: DataFrame, model: SkipChainCRF) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's placeholder. Texts without spans (including nulls) and all
    other columns are unchanged.
    """

    def mask_batch(texts: Sequence[bytes]) -> Iterator[tuple]:
        decoded = [text.decode(errors="replace") for text in texts]
        for text, spans in zip(decoded, predict_spans(decoded, model), strict=True):
            yield (_mask_spans(text, spans) if spans else None,)

    masked_col = get_unused_column_name(documents, "masked")
    masked_df = with_measures(documents, f"{masked_col} string", mask_batch)
    return masked_df.withColumn("text", F.coalesce(masked_col, "text")).drop(masked_col)


def predict_spans(
    texts: Sequence[str], model: SkipChainCRF
) -> Iterator[list[tuple[str, int, int, bool]]]:
    """Yield the PII spans of each text, using each token's most likely label and merging adjacent name tokens."""
    validated_by_text = [find_validated_spans(text) for text in texts]
    offsets_by_text, graphs = zip(
        *map(token_graph, texts, validated_by_text), strict=True
    )
    batch_graph = Graph.union(graphs)
    predictions = np.where(
        batch_graph.known == UNKNOWN, model.marginals(batch_graph).argmax(axis=1), 0
    )
    labels_by_text = np.split(
        predictions,
        np.cumsum([len(offsets) for offsets in offsets_by_text[:-1]], dtype=int),
    )
    for text, validated, token_offsets, labels in zip(
        texts, validated_by_text, offsets_by_text, labels_by_text, strict=True
    ):
        inferred: list[Span] = []
        for index in np.flatnonzero(labels):
            span = Span(LABELS[labels[index]], *token_offsets[index])
            if (
                inferred
                and inferred[-1].kind == span.kind == "name"
                and text[inferred[-1].end : span.start] == " "
            ):
                span = span._replace(start=inferred.pop().start)
            inferred.append(span)
        spans = [
            *((*span, True) for span in validated),
            *((*span, False) for span in inferred),
        ]
        yield sorted(spans, key=lambda span: (span[1], LABELS.index(span[0])))


def _build_labelled_graph(text: str, true_spans: Sequence | None) -> Graph:
    token_offsets, graph = token_graph(text, find_validated_spans(text))
    if true_spans is None:
        is_non_pii = np.isin(graph.features[:, 0], _NON_PII_SHAPE_INDICES) & (
            graph.features[:, 1] == FEATURES.index("no_cue")
        )
        is_non_pii[graph.skips.ravel()] = False
        labels = np.where(is_non_pii, 0, UNKNOWN)
    else:
        char_labels = np.zeros(len(text), np.int64)
        for span in true_spans:
            char_labels[span["start"] : span["end"]] = LABELS.index(span["kind"])
        labels = char_labels[[start for start, _ in token_offsets]]
    return graph._replace(known=np.where(graph.known == UNKNOWN, labels, graph.known))


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join(parts) + text[position:]
