"""Conversion of text to a skip-chain graph of candidate PII tokens, with their features and edges.

Plain lowercase words can only be labelled ``other``, so they are omitted. Chain edges connect the remaining tokens
where they are adjacent. An anchor is a token with direct evidence of PII: a validated match, a cue or an indicative
shape. Skip edges connect each token to the nearest similar anchor on either side. This keeps the edge count linear
and avoids edges between repeated tokens that have no evidence to propagate.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import regex

from wryscope.llm.pii_patterns import (
    DIGIT,
    PATTERN_KINDS,
    Span,
    extract_digits,
    passes_luhn,
)
from wryscope.llm.skip_chain import UNKNOWN, Graph, SkipChainCRF

LABELS = ("other", *PATTERN_KINDS, "name", "secret", "id")

# Prior log-odds of each token shape's candidate labels, relative to ``other``.
SHAPES = {
    "capitalised": {"name": -2.5, "secret": -9},
    "sentence_opener": {"name": -3.5},
    "capitals": {"name": -5},
    "common_word": {"name": -9},
    "short_number": {"card": -5, "secret": -5, "id": -7},
    "long_number": {"phone": -4, "card": -5, "secret": -5, "id": -4},
    "dotted_number": {"phone": -6},
    "network_address": {"ip": 4},
    "phone_layout": {"phone": 1.5, "id": -3},
    "card_checksum": {"card": 1, "id": -3, "phone": -4},
    "social_security_layout": {"id": 2},
    "code": {"secret": -4, "id": -4},
    "branded_key": {"secret": 4},
    "address": {"email": 4},
    # A repeat of an anchor adds no independent evidence, so its skip edges determine its label.
    "repeat": dict.fromkeys(("card", "phone", "name", "secret", "id"), -0.05),
}
# Context patterns that may directly precede a token (English, German, French, Spanish) and the log-odds they add.
CUES = {
    "title": (
        r"(?:mrs?|ms|dr|prof|mme|mlle|sra?)\.?|miss|herrn?|frau|monsieur|madame|señora?",
        {"name": 11},
    ),
    "introduction": (
        r"name ist?|name:|dear|signed(?: by)?|regards,|heiße|m'appelle|me llamo",
        {"name": 8},
    ),
    "secret": (
        r"(?:pass(?:word|wort|wd|code)|secret|token|key|pin|bearer|contraseña)(?: ist?)?",
        {"secret": 8},
    ),
    "phone": (
        r"(?:(?:tele)?phone|tel\.?|mobile|fax|call(?: me| us)?)(?: number)?(?: is| at| on)?",
        {"phone": 7},
    ),
    "card": (
        r"(?:card|visa|mastercard|amex)(?: number)?(?: is| ending(?: in)?)?",
        {"card": 7},
    ),
    "id": (
        r"(?:ssn|passport|iban|account|social security|tax id)(?: number| no\.?)?(?: is)?",
        {"id": 6.5},
    ),
}
FEATURES = (*SHAPES, "no_cue", *(f"after_{cue}" for cue in CUES))

_FEATURE_INDEX = {name: index for index, name in enumerate(FEATURES)}
_PII_INDICATOR_SHAPES = {
    shape for shape, log_odds in SHAPES.items() if max(log_odds.values()) > 0
}
_CUE_WINDOW_CHARS = 40
_CUE = re.compile(
    r"(?<![^\W_])(?:"
    + "|".join(f"(?P<after_{name}>{cue})" for name, (cue, _) in CUES.items())
    + r")[\s:=#\"']+\Z",
    re.IGNORECASE,
)
_ABBREVIATED_TITLES = tuple(
    f"{title}. " for title in "Mr Mrs Ms Dr Prof Mme Mlle Sr Sra".split()
)
_NAME = r"\p{Lu}(?<!\w.)[\p{L}\p{M}]*+(?:[-'’]\p{Lu}[\p{L}\p{M}]*+)*+"
_CODE = r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{6,}+"
_NUMBER = r"(?<!\w)(?:[0-9]{12,}+|[+(]?[0-9]++(?:(?:\) ?| \(|[ .-])[0-9]{1,11}+(?![0-9])){0,5})"
_NAMES = regex.compile(_NAME)
_ALL_TOKENS = regex.compile(f"(?P<code>{_CODE})|(?P<number>{_NUMBER})|{_NAME}")
_BRANDED_KEY = re.compile(r"(?:AKIA|AIza|gh[pos]_|sk[-_]|xox[abp]-)[\w-]{16,}")
_PHONE_LAYOUT = re.compile(r"\+.*|\(?[0-9]{3}(?:\) ?|[.-])[0-9]{3}[ .-][0-9]{4}")


def build_prior_crf() -> SkipChainCRF:
    """Build the untrained CRF. Edges only penalize label disagreement, so repetition alone never creates an entity."""
    unary = [
        [log_odds.get(label, -14) for label in LABELS] for log_odds in SHAPES.values()
    ]
    unary += [
        [log_odds.get(label, 0) for label in LABELS]
        for log_odds in [{}, *(log_odds for _, log_odds in CUES.values())]
    ]
    unary = np.array(unary, float)
    unary[:, 0] = 0
    name_index = LABELS.index("name")
    email_index = LABELS.index("email")
    chain = np.zeros((len(LABELS), len(LABELS)))
    skip = -9 * (1 - np.eye(len(LABELS)))
    chain[name_index, 0] = -6
    skip[name_index, email_index] = skip[email_index, name_index] = 0
    skip[0, email_index] = skip[email_index, 0] = -3
    return SkipChainCRF(unary, chain, skip)


class _Token(NamedTuple):
    start: int
    end: int
    kind: str | None
    cue: str
    shape: str
    identity: str
    keys: Sequence[str]


def token_graph(
    text: str, checked: Sequence[Span]
) -> tuple[list[tuple[int, int]], Graph]:
    """Return the token offsets and skip-chain graph. Each ``checked`` span is one token with an observed label."""
    tokens = list(_featurize_tokens(text, checked))
    chain_edges = [
        (index, index + 1)
        for index, (left, right) in enumerate(pairwise(tokens))
        if right.start == left.end + 1
        and not left.kind
        and not right.kind
        and text[left.end] == " "
    ]
    anchors = {
        index
        for index, token in enumerate(tokens)
        if token.cue != "no_cue"
        or token.kind in PATTERN_KINDS
        or token.shape in _PII_INDICATOR_SHAPES
    }
    for index, next_index in chain_edges:
        if index in anchors:
            anchors.add(next_index)
    skip_edges = _build_skip_edges(tokens, anchors) if anchors else []

    shapes = [token.shape for token in tokens]
    for edge in skip_edges:
        for index in set(edge) - anchors:
            if (
                shapes[index] != "common_word"
                and tokens[edge[0]].identity == tokens[edge[1]].identity
            ):
                shapes[index] = "repeat"
    features = [
        (_FEATURE_INDEX[shape], _FEATURE_INDEX[token.cue])
        for shape, token in zip(shapes, tokens, strict=True)
    ]
    observed_labels = [
        LABELS.index(token.kind) if token.kind in PATTERN_KINDS else UNKNOWN
        for token in tokens
    ]
    features, chain_edges, skip_edges = (
        np.array(pairs, np.int64).reshape(-1, 2)
        for pairs in (features, chain_edges, skip_edges)
    )
    return [token[:2] for token in tokens], Graph(
        features, np.array(observed_labels, np.int64), chain_edges, skip_edges
    )


def _build_skip_edges(
    tokens: Sequence[_Token], anchors: set[int]
) -> list[tuple[int, int]]:
    anchors_by_key: dict[str, list[int]] = {}
    for index in sorted(anchors):
        for key in tokens[index].keys:
            anchors_by_key.setdefault(key, []).append(index)
    edges = set()
    for index, token in enumerate(tokens):
        for matching_anchors in filter(None, map(anchors_by_key.get, token.keys)):
            left, right = bisect_left(matching_anchors, index), bisect_right(
                matching_anchors, index
            )
            edges.update(
                (anchor, index) for anchor in matching_anchors[max(left - 1, 0) : left]
            )
            edges.update(
                (index, anchor) for anchor in matching_anchors[right : right + 1]
            )
    return sorted(edges)


def _featurize_tokens(text: str, checked: Sequence[Span]) -> Iterator[_Token]:
    """Yield tokens with their features.

    A word that also appears in lowercase in the text counts as a common word, and is skipped if it starts a sentence.
    """
    words = set(text.split())
    for start, end, kind in _tokenize(text, checked):
        token = text[start:end]
        lowered = token.lower()
        if kind:
            yield _Token(
                start,
                end,
                kind,
                _find_preceding_cue(text, start),
                *_featurize_non_word(token, kind),
            )
        elif not _is_sentence_start(text, start):
            shape = (
                "common_word"
                if lowered in words
                else "capitals" if token.isupper() else "capitalised"
            )
            yield _Token(
                start,
                end,
                None,
                _find_preceding_cue(text, start),
                shape,
                lowered,
                (lowered,),
            )
        elif lowered not in words:
            yield _Token(
                start, end, None, "no_cue", "sentence_opener", lowered, (lowered,)
            )


def _tokenize(text: str, checked: Sequence[Span]) -> list[tuple[int, int, str | None]]:
    """Return ``(start, end, kind)`` for the validated spans and the tokens between them. Words have kind ``None``.

    Digits inside a secret key can pass card validation by chance, so the enclosing key is also emitted as a token.
    """
    pattern = _ALL_TOKENS if DIGIT.search(text) else _NAMES
    tokens = [(start, end, kind) for kind, start, end in checked]
    position = 0
    for kind, start, end in [*checked, Span("", len(text), len(text))]:
        if kind != "card" or not (
            text[start - 1 : start].isalpha() or text[end : end + 1].isalpha()
        ):
            gap_matches = pattern.finditer(text, position, max(start, position))
            tokens += [(*match.span(), match.lastgroup) for match in gap_matches]
            position = max(position, end)
    return sorted(tokens, key=itemgetter(0))


def _is_sentence_start(text: str, start: int) -> bool:
    follows_boundary = text.endswith(
        (". ", "! ", "? ", ".\n", "!\n", "?\n", "\n\n"), 0, start
    )
    return not start or (
        follows_boundary and not text.endswith(_ABBREVIATED_TITLES, 0, start)
    )


def _find_preceding_cue(text: str, start: int) -> str:
    match = _CUE.search(text, max(start - _CUE_WINDOW_CHARS, 0), start)
    return match.lastgroup if match else "no_cue"


def _featurize_non_word(token: str, kind: str) -> tuple[str, str, Sequence[str]]:
    """Return a non-word token's shape, normalized form (to detect repeats) and match keys (to build skip edges).

    An email address matches the names in its local part, and a number matches those with the same last four digits.
    """
    lowered = token.lower()
    if kind == "email":
        return (
            "address",
            lowered,
            list(dict.fromkeys(re.findall("[a-z]{3,}", lowered.partition("@")[0]))),
        )
    if kind == "ip":
        return "network_address", token, [token]
    if kind == "code":
        return (
            "branded_key" if _BRANDED_KEY.fullmatch(token) else "code",
            lowered,
            [lowered],
        )
    digits = extract_digits(token)
    if 10 <= len(digits) <= 15 and _PHONE_LAYOUT.fullmatch(token):
        shape = "phone_layout"
    elif 14 <= len(digits) <= 19 and token.count(".") != 1 and passes_luhn(digits):
        shape = "card_checksum"
    elif re.fullmatch("[0-9]{3}-[0-9]{2}-[0-9]{4}", token):
        shape = "social_security_layout"
    elif "." in token:
        return "dotted_number", token, [token]
    else:
        shape = "long_number" if len(digits) >= 7 else "short_number"
    return shape, digits, [digits[-4:]]
