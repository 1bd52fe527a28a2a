"""Convert a chat service's event log into training transcripts with a loss mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from cobiota.llm.texts import ROW_BYTES, SLICE_BYTES, sanitize_text
from cobiota.plans.scratch import stage
from cobiota.plans.skew import lookup

REPLACING_KINDS = ("message", "edit", "regenerate")
EVENT_KINDS = (*REPLACING_KINDS, "delta", "delete")
PART_CHARS = 1 << 22
PART_POSITIONS = 1 << 20

_MESSAGE_KEY = ["conv_id", "message_id"]
_AUDIT_SCHEMA = "n_turns bigint, turns_sha256 binary, loss_chars bigint, loss_sha256 binary, formatted_chars bigint"


@dataclass(frozen=True)
class ChatTemplate:
    """Transcript format in which each turn is ``opening``, the role, ``separator``, the text and ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of any
    of the three markers or the ``reserved`` strings. This prevents control token injection and is reversible.
    """

    opening: str = "<|turn|>"
    separator: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|startoftext|>",
    )
    trained_role: str = "assistant"

    def escape(self, content: Column) -> Column:
        control_tokens = (self.opening, self.separator, self.closing, *self.reserved)
        first_char_pattern = "|".join(
            rf"\Q{token[0]}\E(?=\Q{token[1:]}\E)" for token in control_tokens
        )
        return F.regexp_replace(content, rf"\\|{first_char_pattern}", r"$0\\")

    @staticmethod
    def unescape(content: str) -> str:
        return re.sub(r"\\(.)", r"\1", content, flags=re.DOTALL)

    def parse(self, transcript: str) -> list[tuple[str, str]]:
        """Parse a transcript into one unescaped ``(role, text)`` pair per turn."""
        opening, separator, closing = map(
            re.escape, (self.opening, self.separator, self.closing)
        )
        turns = re.findall(
            f"{opening}(.*?){separator}(.*?){closing}", transcript, re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def format_events(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
    part_positions: int = PART_POSITIONS,
) -> DataFrame:
    """Compute :func:`fold_events` followed by :func:`render_transcripts`, shuffling the texts only once.

    Events are partitioned by conversation, with long conversations split into buckets of ``part_positions`` sequence
    numbers, and each task folds and renders its partition. An event that updates a message from an earlier bucket is
    routed to that bucket. Such messages are identified up front using only ids and sequence numbers.
    """
    bucket = _position_bucket("seq", part_positions)
    flagged = _flag_long_conversations(_filter_known_events(events), bucket)
    bounds = (
        flagged.where("is_long")
        .groupBy(*_MESSAGE_KEY)
        .agg(F.min(bucket).alias("home"), F.max(bucket).alias("last"))
    )
    routed = _null_safe_left_join(
        flagged, bounds.where("home < last").drop("last"), _MESSAGE_KEY
    )
    messages = _fold_partitioned_events(
        routed.repartition("conv_id", F.coalesce("home", bucket)),
        [*_MESSAGE_KEY, "is_long"],
    )
    return _render_partitioned_messages(messages, template, part_chars, part_positions)


def fold_events(events: DataFrame) -> DataFrame:
    """Return the final state of each message: ``conv_id``, ``message_id``, ``position``, ``role`` and ``text``.

    ``events`` has ``conv_id``, ``message_id``, an integer ``seq`` that increases within a conversation, ``kind``,
    ``role`` and ``text``. A ``delta`` appends to its message; ``message``, ``edit`` and ``regenerate`` overwrite its
    text; ``delete`` removes it until one of those three follows. A message takes its ``position`` from its first
    event and uses the first non-empty role.

    Events are partitioned by both conversation and message, so a large conversation cannot overload a task. Replayed
    events are deduplicated. Ties on ``seq`` are broken by ``EVENT_KINDS`` order and then by text, and events with a
    null ``seq`` apply last. Null texts and roles become empty strings, and null ids are valid keys. Events of unknown
    or null kind are ignored, as are extra columns. Empty input produces empty output.
    """
    return _fold_partitioned_events(
        _filter_known_events(events).repartition(*_MESSAGE_KEY), _MESSAGE_KEY
    )


def render_transcripts(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = PART_CHARS,
    part_positions: int = PART_POSITIONS,
) -> DataFrame:
    """Render the output of :func:`fold_events` as transcripts: ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    Loss spans cover the texts of the trained role, with ``start`` and exclusive ``end`` in code points. Messages are
    ordered by position and then by id. A conversation produces one row, with ``part.only`` set, unless it exceeds
    ``part_chars`` characters or crosses a multiple of ``part_positions``. In that case it continues from the next turn
    in a row with a greater ``part``, so very large conversations are rendered in parallel without truncation. Null
    positions go in the last part, and null roles and texts become empty strings.
    """
    bucket = _position_bucket("position", part_positions)
    turns = messages.select(
        *_MESSAGE_KEY,
        "position",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    return _render_partitioned_messages(
        _flag_long_conversations(turns, bucket).repartition("conv_id", bucket),
        template,
        part_chars,
        part_positions,
    )


def audit_transcripts(
    transcripts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered transcripts and compute counts and checksums for reconciliation with the source.

    Returns per ``conv_id``: ``n_turns``; ``turns_sha256`` of each role and text followed by a line feed; ``loss_chars``
    and ``loss_sha256`` of the unescaped text in the loss spans; and ``formatted_chars``. Single-part conversations are
    audited before the shuffle. Hashing is sequential, so a multi-part conversation streams through one task in order.
    """
    audit_type = DataType.fromDDL(_AUDIT_SCHEMA)

    def audit_single_parts(contents: pa.Array) -> pa.Array:
        audits = [
            (
                _audit_conversation(template, [content.as_py()])
                if content.is_valid
                else None
            )
            for content in contents
        ]
        return pa.array(audits, to_arrow_type(audit_type))

    def audit_sorted_parts(parts: Iterator[tuple]) -> Iterator[tuple]:
        _, audit, first = next(parts)
        yield (
            tuple(audit.values())
            if audit
            else _audit_conversation(
                template, chain([first], (content for *_, content in parts))
            )
        )

    content = F.struct("text", "loss_spans")
    is_single_part = F.col("part.only")
    audit = F.arrow_udf(audit_single_parts, audit_type)(F.when(is_single_part, content))
    parts = transcripts.select(
        "conv_id",
        "part",
        audit.alias("audit"),
        F.when(~is_single_part, content).alias("content"),
    )
    audits = _fold_groups(
        parts.repartition("conv_id"),
        ["conv_id"],
        ["part"],
        audit_sorted_parts,
        _AUDIT_SCHEMA,
    )
    return audits.withColumns(
        {name: F.lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    )


def _filter_known_events(events: DataFrame) -> DataFrame:
    """Keep events of a known kind and encode ``kind`` as its index in ``EVENT_KINDS``."""
    return events.where(F.col("kind").isin(*EVENT_KINDS)).select(
        *_MESSAGE_KEY,
        F.col("seq").cast("long").alias("seq"),
        (F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind")) - 1).alias("kind"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )


def _position_bucket(position_column: str, part_positions: int) -> Column:
    return F.coalesce(
        F.expr(f"{position_column} DIV {part_positions}"), F.lit((1 << 63) - 1)
    )


def _flag_long_conversations(df: DataFrame, bucket: Column) -> DataFrame:
    """Add ``is_long``: true for conversations that span multiple position buckets, null otherwise."""
    flags = df.groupBy("conv_id").agg((F.min(bucket) < F.max(bucket)).alias("is_long"))
    return _null_safe_left_join(df, flags.where("is_long"), ["conv_id"])


def _null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Left join with null-safe key equality. ``right`` is staged first so that it is broadcast only if small."""
    join_key = F.struct(*keys)
    staged_right = stage(right.withColumn("key", join_key).drop(*keys))
    return lookup(left.withColumn("key", join_key), staged_right, "key", "left").drop(
        "key"
    )


def _fold_partitioned_events(df: DataFrame, keys: list[str]) -> DataFrame:
    """Fold events into final messages. All events for a message must already be in the same partition."""
    events = df.select(*keys, "seq", "kind", "role", "text")
    order_by = [F.asc_nulls_last("seq"), "kind", "text", "role"]
    return _fold_groups(
        events,
        keys,
        order_by,
        _fold_message_events,
        "position bigint, role string, text string",
    )


def _fold_message_events(events: Iterator[tuple]) -> Iterator[tuple]:
    position = None
    first_role = ""
    fragments = []
    is_deleted = False
    for (seq, kind, role, text), _duplicates in groupby(events):
        position = seq if position is None else position
        first_role = first_role or role
        if EVENT_KINDS[kind] == "delta":
            fragments.append(text)
        else:
            fragments = [text]
            is_deleted = EVENT_KINDS[kind] == "delete"
    if not is_deleted:
        yield position, first_role, "".join(fragments)


def _render_partitioned_messages(
    messages: DataFrame, template: ChatTemplate, part_chars: int, part_positions: int
) -> DataFrame:
    """Render transcripts from messages already partitioned by conversation and position bucket."""
    turns = messages.select(
        "conv_id",
        _position_bucket("position", part_positions).alias("stretch"),
        "is_long",
        F.concat(
            F.lit(template.opening),
            template.escape(F.col("role")),
            F.lit(template.separator),
        ).alias("header"),
        template.escape(F.col("text")).alias("body"),
        (F.col("role") == template.trained_role).alias("trained"),
        "position",
        "message_id",
    )

    def render_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        part_index, texts, spans, length = 0, [], [], 0
        for header, body, is_trained_role, _, _ in rows:
            if length >= part_chars:
                yield part_index, False, "".join(texts), spans
                part_index = part_index + 1
                texts = []
                spans = []
                length = 0
            if is_trained_role:
                spans.append((length + len(header), length + len(header) + len(body)))
            texts.append(header + body + template.closing)
            length += len(texts[-1])
        yield part_index, part_index == 0, "".join(texts), spans

    result_schema = "piece int, uncut boolean, text string, loss_spans array<struct<start: int, end: int>>"
    order_by = [F.asc_nulls_last("position"), "message_id"]
    parts = _fold_groups(
        turns, ["conv_id", "stretch", "is_long"], order_by, render_parts, result_schema
    )
    part = F.struct(
        "stretch", "piece", (F.col("uncut") & F.col("is_long").isNull()).alias("only")
    )
    return parts.select("conv_id", part.alias("part"), "text", "loss_spans")


def _audit_conversation(template: ChatTemplate, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return n_turns, turns_hash.digest(), loss_chars, loss_hash.digest(), formatted_chars


def _fold_groups(
    df: DataFrame,
    keys: list[str],
    order_by: list,
    fold: Callable[[Iterator[tuple]], Iterable[tuple]],
    result_schema: str,
) -> DataFrame:
    """Stream each group through ``fold``, sorted by ``order_by``, without loading the whole group into memory.

    ``keys`` must be the leading columns. Each group must already be in a single partition, and its results stay there.
    """
    schema = StructType([*df.select(*keys).schema, *DataType.fromDDL(result_schema)])
    row_type = pa.struct(to_arrow_schema(schema))
    n_keys = len(keys)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(values.to_pylist() for values in batch.columns))
        )
        buffer, buffer_size = [], 0
        for key, group in groupby(rows, lambda row: row[:n_keys]):
            for result in fold(row[n_keys:] for row in group):
                buffer.append(key + result)
                buffer_size += ROW_BYTES + sum(
                    len(value) for value in result if isinstance(value, str)
                )
                if buffer_size >= SLICE_BYTES:
                    yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                    buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.sortWithinPartitions(*keys, *order_by).mapInArrow(fold_partition, schema)
