"""Rebuild conversations from an event log and render them for training, with a loss mask.

An event has a `conv_id`, a `turn`, a `seq` that orders events within the turn, a `kind`, a `role` and a `text`.

| kind         | effect on the turn's latest message                       |
| ------------ | --------------------------------------------------------- |
| `message`    | starts a new message with this role and text              |
| `delta`      | appends the text as a chunk of a streamed response        |
| `edit`       | replaces the text                                         |
| `regenerate` | discards the existing content and restarts with the text  |
| `delete`     | soft-deletes it; only an edit or regeneration restores it |

Each event affects only one turn, so long conversations are split into parts that are rebuilt and rendered in parallel.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.columns import text_or_empty
from tillworks.operators.lookup import lookup_join
from tillworks.scratch import materialize

ASSISTANT = "assistant"
# Opening and closing turn delimiters by role. Any other role's name is written between ROLE_OPEN and ROLE_CLOSE.
TURN_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
ROLE_OPEN = "[ROLE]"
ROLE_CLOSE = "[/ROLE]"
OTHER_CLOSE = "[/TURN]"
CONTROL_STRINGS = (
    *(delim for pair in TURN_DELIMITERS.values() for delim in pair),
    ROLE_OPEN,
    ROLE_CLOSE,
    OTHER_CLOSE,
)

TRANSCRIPT_SCHEMA = "conv_id long, part long, text string, loss_spans array<struct<start: long, end: long>>"
AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(rf"(?={_CONTROL_PATTERN.pattern}).|\\")
_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in TURN_DELIMITERS.items()
}
_ROWS_PER_BATCH = 256


@dataclass
class _Message:
    role: str
    pieces: list[str] = field(default_factory=list)
    withdrawn: bool = False


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert completed turns (`conv_id`, `turn`, `role`, `text`) to an event log with one event per turn."""
    return turns.select(
        "conv_id",
        "turn",
        lit(0).alias("seq"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def format_conversations(events: DataFrame, *, turns_per_part: int = 1024) -> DataFrame:
    """Render each conversation as one (`conv_id`, `part`, `text`, `loss_spans`) row per `turns_per_part` turn numbers.

    Concatenating `text` in `part` order gives the full transcript. `is_whole` is true if a row is known to be the only
    part. The loss spans cover the assistant's messages, as code point offsets.

    A null text or role is treated as empty, and a null kind as `message`; events of an unknown kind are ignored. Null
    ids are grouped into one conversation. Null turns and sequence numbers sort last, ties are broken by role and text,
    and events are not deduplicated. Other columns are ignored.
    """
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    event_log = events.select(
        col("conv_id").cast("long"),
        call_function("div", turn, lit(turns_per_part)).alias("part"),
        turn.alias("turn"),
        "seq",
        coalesce("kind", lit("message")).alias("kind"),
        make_valid_utf8(coalesce("role", lit(""))).alias("role"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    sort_keys = [
        "conv_id",
        "part",
        "turn",
        asc_nulls_last("seq"),
        col("kind") != "message",
        "role",
        "text",
        "kind",
    ]
    sorted_df = (
        event_log.repartition("conv_id", "part")
        .sortWithinPartitions(*sort_keys)
        .drop("seq")
    )

    def render_parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, part_rows in groupby(rows, itemgetter(0, 1)):
            turns = (
                fold_events(row[3:] for row in turn_rows)
                for _, turn_rows in groupby(part_rows, itemgetter(2))
            )
            yield *key, *render(message for messages in turns for message in messages)

    multipart_df = materialize(
        event_log.groupBy("conv_id")
        .agg((F.min("part") < F.max("part")).alias("is_split"))
        .where("is_split")
    )
    rendered_df = lookup_join(
        _map_partitions(sorted_df, render_parts, TRANSCRIPT_SCHEMA),
        multipart_df,
        "conv_id",
        profile=event_log,
    )
    return rendered_df.withColumn(
        "is_whole", isnotnull("conv_id") & isnull("is_split")
    ).drop("is_split")


def audit_transcripts(transcripts: DataFrame) -> DataFrame:
    """Parse transcripts into one row of counts and digests per conversation, to verify that formatting was lossless.

    `turns_sha256` covers the role and text of every turn, each terminated by a newline. `loss_chars` and `loss_sha256`
    cover the unescaped text under the loss mask. Single-part transcripts are audited before the shuffle. Hashing is
    sequential, so the parts of any other transcript are shuffled to one task, which streams them one at a time.
    """

    def audit_single_part(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, part, text, spans, is_whole in rows:
            yield conv_id, part, *(
                (None, None, _audit_conversation([(text, spans)]))
                if is_whole
                else (text, spans, None)
            )

    def audit_multipart(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            *first, audit = next(group)
            yield conv_id, (
                tuple(audit.values())
                if audit
                else _audit_conversation(row[2:4] for row in chain([first], group))
            )

    parts_df = transcripts.select("conv_id", "part", "text", "loss_spans", "is_whole")
    partial_audit_df = _map_partitions(
        parts_df,
        audit_single_part,
        f"{TRANSCRIPT_SCHEMA}, audit struct<{AUDIT_SCHEMA}>",
    )
    sorted_df = partial_audit_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return _map_partitions(
        sorted_df, audit_multipart, f"conv_id long, audit struct<{AUDIT_SCHEMA}>"
    ).select("conv_id", "audit.*")


def _audit_conversation(parts: Iterable[tuple[str, list[dict]]]) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    num_turns = loss_chars = formatted_chars = 0
    for text, spans in parts:
        for role, content in parse(text):
            turns_digest.update(f"{role}\n{content}\n".encode())
            num_turns += 1
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in spans
        )
        loss_digest.update(loss_text.encode())
        loss_chars = loss_chars + len(loss_text)
        formatted_chars = formatted_chars + len(text)
    return (
        num_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )


def fold_events(events: Iterable[tuple[str, str, str]]) -> list[tuple[str, str]]:
    """Apply one turn's (kind, role, text) events in order and return the final (role, text) of each message."""
    messages: list[_Message] = []
    for kind, role, text in events:
        if kind == "message" or (
            not messages and kind in ("delta", "edit", "regenerate")
        ):
            messages.append(_Message(role))
        if kind in ("message", "delta"):
            messages[-1].pieces.append(text)
        elif kind in ("edit", "regenerate"):
            messages[-1] = _Message(messages[-1].role, [text])
        elif kind == "delete" and messages:
            messages[-1].withdrawn = True
    return [
        (message.role, "".join(message.pieces))
        for message in messages
        if not message.withdrawn
    ]


def render(messages: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Apply the chat template and return the transcript with the spans of the assistant's messages."""
    turns, spans, offset = [], [], 0
    for role, text in messages:
        opening, closing = TURN_DELIMITERS.get(role) or (
            f"{ROLE_OPEN}{escape(role)}{ROLE_CLOSE}",
            OTHER_CLOSE,
        )
        turns.append(f"{opening}{escape(text)}{closing}")
        if role == ASSISTANT:
            spans.append(
                (offset + len(opening), offset + len(turns[-1]) - len(closing))
            )
        offset += len(turns[-1])
    return "".join(turns), spans


def parse(transcript: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn. This is the inverse of `render`."""
    _, *segments = _CONTROL_PATTERN.split(transcript)
    delimiters, texts = segments[::2], segments[1::2]
    for index, delimiter in enumerate(delimiters):
        if delimiter in _ROLE_BY_OPENING_DELIMITER:
            yield _ROLE_BY_OPENING_DELIMITER[delimiter], unescape(texts[index])
        elif delimiter == ROLE_CLOSE:
            yield unescape(texts[index - 1]), unescape(texts[index])


def escape(text: str) -> str:
    """Insert a backslash after each backslash and after the first character of each control string."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `func`, which consumes and yields rows as tuples."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for output_rows in batched(func(input_rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(map_batches, schema)
