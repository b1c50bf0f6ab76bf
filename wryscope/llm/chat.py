"""Build training text from chat logs: replay each conversation's events into final messages, then render them.

An event log has ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text`` columns. Messages
are ordered by ``turn`` and ``message_id``, and each message's events are applied in ``seq`` order:

- ``delta`` appends streamed text;
- ``edit`` and ``regenerate`` replace the accumulated text with the event's text;
- ``delete`` marks the message as deleted until a later ``edit`` or ``regenerate`` restores it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wryscope.execution import split_unique_and_duplicates

DELTA, EDIT, REGENERATE, DELETE = KINDS = ("delta", "edit", "regenerate", "delete")

_PART_SCHEMA = (
    "conv_id bigint, block bigint, part int, n_turns bigint, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>"
)
_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
_ROW_BATCH_SIZE = 64


class Message(NamedTuple):
    """The final role and text of a message after event replay."""

    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each marker
    and ``reserved`` string. This prevents control token injection and is reversible. Loss spans cover only the
    message text of ``trained_roles``.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in self.control_strings:
            if (
                len(control) < 2
                or "\\" in control
                or any(other[:1] in control[1:] for other in self.control_strings)
            ):
                raise ValueError(
                    f"{control!r} needs two characters, no backslash, and no other's opening inside it."
                )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The markers and reserved strings that must be escaped in roles and texts."""
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings."""
        return self._needs_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, messages: Iterable[Message]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted text and its loss spans as end-exclusive code point offsets."""
        turns, spans, offset = [], [], 0
        for role, text in messages:
            header = self.turn_start + self.escape(role) + self.text_start
            body = self.escape(text)
            if role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            turns.append(header + body + self.turn_end)
            offset += len(turns[-1])
        return "".join(turns), spans

    def parse(self, formatted_text: str) -> Iterator[Message]:
        """Parse text produced by ``render`` back into messages."""
        for turn in formatted_text.split(self.turn_start)[1:]:
            role, _, text = turn.removesuffix(self.turn_end).partition(self.text_start)
            yield Message(self.unescape(role), self.unescape(text))

    @cached_property
    def _needs_escape(self) -> re.Pattern:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return re.compile("|".join([r"\\", *patterns]))


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = 256,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render chat events into ``conv_id``, ``block``, ``part``, ``n_turns``, ``text`` and ``loss_spans`` columns.

    A typical conversation produces one row. Long conversations are partitioned into blocks of ``block_turns`` turns.
    Within a block, a new part starts at the next turn boundary once ``part_chars`` characters are reached. Order by
    block and part to reassemble a conversation.

    Null turns, message ids and sequence numbers sort last, and null ``conv_id`` values form one conversation. Null
    text is treated as empty. A message takes its last non-null role, defaulting to an empty string. Ties between
    events are broken by content, duplicate events are applied once, and events with a null or unknown kind are
    skipped. Other columns are not read. Conversations with no remaining messages produce no rows.
    """
    numeric_cols = ("conv_id", "turn", "message_id", "seq")
    string_cols = ("kind", "role", "text")
    valid_events = events.where(F.col("kind").isin(*KINDS)).select(
        F.floor(F.col("turn") / block_turns).alias("block"),
        *(F.col(name).cast("bigint") for name in numeric_cols),
        *(F.col(name).cast("string") for name in string_cols),
    )

    def render_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (block, conv_id), block_events in groupby(rows, itemgetter(0, 1)):
            replayed = (
                _replay_events(message_events)
                for _, message_events in groupby(block_events, itemgetter(2, 3))
            )
            for part, messages in enumerate(
                _split_into_parts(filter(None, replayed), part_chars)
            ):
                yield conv_id, block, part, len(messages), *template.render(messages)

    sorted_events = valid_events.repartition("conv_id", "block").sortWithinPartitions(
        *map(F.asc_nulls_last, numeric_cols + string_cols)
    )
    return _map_partitions_batched(sorted_events, render_parts, _PART_SCHEMA)


def audit_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_chats`` and return counts and SHA-256 digests for each conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` hashes the unescaped
    text in the loss spans. Single-part conversations need no shuffle. Digests depend on order, so each multi-part
    conversation is shuffled to one task, which streams its parts in sequence. ``formatted_df`` is scanned three
    times, so materialize it first.
    """

    def audit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in parts:
                formatted_chars += len(text)
                for message in template.parse(text):
                    n_turns += 1
                    turns_hash.update(f"{message.role}\n{message.text}\n".encode())
                for span in spans:
                    loss_text = template.unescape(text[span["start"] : span["end"]])
                    loss_chars += len(loss_text)
                    loss_hash.update(loss_text.encode())
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    single_part_df, multi_part_df = split_unique_and_duplicates(
        formatted_df, ["conv_id"]
    )
    sorted_df = multi_part_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("block"), "part"
    )
    input_cols = ["conv_id", "text", "loss_spans"]
    return _map_partitions_batched(
        single_part_df.select(input_cols), audit_partition, _AUDIT_SCHEMA
    ).union(
        _map_partitions_batched(
            sorted_df.select(input_cols), audit_partition, _AUDIT_SCHEMA
        )
    )


def _replay_events(events: Iterable[tuple]) -> Message | None:
    role, chunks, is_deleted = "", [], False
    for (*_, kind, event_role, text), _ in groupby(events):
        role = role if event_role is None else event_role
        if kind != DELTA:
            chunks.clear()
            is_deleted = kind == DELETE
        chunks.append(text or "")
    return None if is_deleted else Message(role, "".join(chunks))


def _split_into_parts(
    messages: Iterable[Message], part_chars: int
) -> Iterator[list[Message]]:
    part, size = [], 0
    for message in messages:
        part.append(message)
        size += len(message.role) + len(message.text) + 1
        if size >= part_chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def _map_partitions_batched(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply a generator function to each partition's rows, processing one Arrow batch at a time."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for chunk in batched(func(rows), _ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    return df.mapInArrow(map_batches, schema)
