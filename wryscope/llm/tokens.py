"""Encode text as token ids using a ``tokenizers`` file that is read on the driver and broadcast to executors."""

from __future__ import annotations

import os
import pickle
import re
from array import array
from functools import cached_property
from pathlib import Path

import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# A worker clears its word cache when it reaches this many entries (about 250 MB).
MAX_REMEMBERED_WORDS = 1_350_000
_MAX_CACHED_WORD_BYTES = 48

_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")
# The word cache is enabled only if per-word and full-text encoding produce the same ids for this text.
_PROBE_TEXT = "The  QUICK\tfox's\r\nDen,\n\nGröße é́tÉ... ciónÑ!! 1234 a.b (no)\x0bx%%% y/\x0c末 ΟΔΟΣ. end "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_version(path: str) -> str:
    """Return the file stem and a content hash, to distinguish counts from different vocabulary versions."""
    return f"{Path(path).stem}-{xxhash.xxh32_hexdigest(Path(path).read_bytes())}"


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast an ``Encoder``, which holds the full vocabulary, so that workers reuse it across tasks."""
    return spark.sparkContext.broadcast(
        _PickleByValue(Encoder(Path(path).read_text(encoding="utf-8")))
    )


class Encoder:
    """Encodes UTF-8 text as little-endian unsigned 32-bit token ids, without adding special tokens.

    If a tokenizer lowercases, drops whitespace and splits letters from punctuation, a word's ids do not depend on
    its context. Words are then encoded once and cached, which is several times faster. Other tokenizers fall back
    to encoding the full text.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def encode(self, text: bytes) -> bytes:
        """Return the token ids of ``text``, packed as four bytes each."""
        if self._words is None:
            return _encode_to_bytes(self._tokenizer, text.decode(errors="replace"))
        return self._words.encode(text)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> _WordIdCache | None:
        word_cache = _WordIdCache(self._tokenizer)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join(
            [_PROBE_TEXT, *added_tokens, *(f"a{token}b" for token in added_tokens)]
        )
        return (
            word_cache
            if word_cache.encode(probe.encode())
            == _encode_to_bytes(self._tokenizer, probe)
            else None
        )


class _WordIdCache(dict):
    """Lazily populated cache mapping words to their packed token ids."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._split = (
            tokenizer.pre_tokenizer and tokenizer.pre_tokenizer.pre_tokenize_str
        )
        self._merge = tokenizer.model.tokenize

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        decoded = word.decode(errors="replace")
        plain_match = self._split and _PLAIN_WORD.fullmatch(decoded)
        if not plain_match:
            ids = _encode_to_bytes(self._tokenizer, decoded)
        elif plain_match[2] or not decoded.islower():
            ids = self[plain_match[1].lower().encode()] + self[plain_match[2].encode()]
        else:
            parts = (
                [decoded]
                if word.isascii()
                else [part for part, _ in self._split(decoded)]
            )
            ids = array(
                "I", [token.id for part in parts for token in self._merge(part)]
            ).tobytes()
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            if len(self) >= MAX_REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class _PickleByValue:
    """Wrapper that unpickles as ``value``, embedding its class so workers need not import it to read a broadcast."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _encode_to_bytes(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
