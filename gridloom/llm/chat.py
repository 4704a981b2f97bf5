"""Format conversations with typed content parts as training text.

A turn is a list of text, image, audio and document parts. A visitor flattens it: text is escaped, and every other
part becomes a placeholder, with a record of its URI and the number of tokens it will expand into. The template::

    <s>[SYS]system text[/SYS][INST]user text <image>[/INST]assistant text</s>[ROLE]tool[/ROLE]other text[/TURN]

Escaping inserts a backslash after the first character of each control token in the text, including tokens that
already have backslashes there. This prevents text from injecting a turn and makes the escaping exactly reversible.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import map_arrow_partitions
from gridloom.llm.text import Texts
from gridloom.llm.tokens import Encoder, broadcast_encoder
from gridloom.operators.tasks import repartition_by

TURNS_PER_SECTION = 1024
MAX_ROW_CHARS = 1 << 20
_BATCH_CHARS = 2 << 20
_ROW_OVERHEAD = 64

_BOS_TOKEN = "<s>"
_TRAINED_ROLE = "assistant"
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    _TRAINED_ROLE: ("", "</s>"),
}
_CONTROL_TOKEN_LOOKAHEAD = (
    r"(?=\\*(?:(?:/?s|image|audio|document)>|/?(?:SYS|INST|ROLE|TURN)\]))"
)
_TO_ESCAPE = re.compile(rf"([<\[]){_CONTROL_TOKEN_LOOKAHEAD}")
_ESCAPED = re.compile(rf"([<\[])\\{_CONTROL_TOKEN_LOOKAHEAD}")
_TURN_PATTERN = re.compile(
    r"\[SYS\](?P<system>.*?)\[/SYS\]|\[INST\](?P<user>.*?)\[/INST\]"
    r"|\[ROLE\](?P<role>.*?)\[/ROLE\](?P<other>.*?)\[/TURN\]|(?P<assistant>.*?)</s>",
    re.DOTALL,
)

_PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "long",
    "height": "long",
    "seconds": "double",
    "pages": "long",
}
_FORMATTED_SCHEMA = (
    "conv_id long, section long, piece int, text string, n_turns long, loss_spans array<struct<start long, end long>>, "
    "attachments array<struct<position long, type string, uri string, n_tokens long>>, n_tokens long"
)


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a formatted row. Placeholders are left in the text."""
    for turn in _TURN_PATTERN.finditer(formatted_text.removeprefix(_BOS_TOKEN)):
        yield (
            unescape(turn["role"]) if turn.lastgroup == "other" else turn.lastgroup
        ), unescape(turn[turn.lastgroup])


@dataclass(frozen=True)
class MediaTokenCosts:
    """Settings for attachment token counts. Each costs at least one token; unknown sizes fall back to a default."""

    patch_pixels: int = 28
    longest_side: int = 1344
    usual_side: int = 448
    tokens_per_second: float = 25
    usual_seconds: float = 30
    tokens_per_page: int = 512


def _size(value: float | None, default: float) -> float:
    return value if value is not None and 0 < value < 2**31 else default


@dataclass
class TranscriptBuilder:
    """Visitor that builds one output row by appending content parts."""

    costs: MediaTokenCosts = MediaTokenCosts()
    chunks: list[str] = field(default_factory=list)
    prose: list[str] = field(default_factory=list)
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[tuple] = field(default_factory=list)
    n_chars: int = 0
    n_turns: int = 0
    n_other_tokens: int = 0
    _pending: list[str] = field(default_factory=list)
    _trained: bool = False

    def __post_init__(self) -> None:
        self._mark(_BOS_TOKEN)

    def add_turn(self, role: str, parts: Iterable[dict]) -> None:
        start_token, end_token = _ROLE_DELIMITERS.get(role, ("[/ROLE]", "[/TURN]"))
        self._trained = role == _TRAINED_ROLE
        if role not in _ROLE_DELIMITERS:
            self._mark("[ROLE]")
            self._pending.append(role)
        self._mark(start_token)
        for part in parts:
            self.visit(part)
        self._mark(end_token)
        self.n_turns += 1

    def visit(self, part: dict) -> None:
        fallback = self.visit_text if part["uri"] is None else self.visit_document
        getattr(self, f"visit_{part['type']}", fallback)(part)

    def visit_text(self, part: dict) -> None:
        """Buffer the text so adjacent parts are escaped together, since a control token could be split across them."""
        self._pending.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        sides = [
            _size(part[name], self.costs.usual_side) for name in ("width", "height")
        ]
        max_side = max(*sides, self.costs.longest_side)
        patches = (
            -(-side * self.costs.longest_side // (max_side * self.costs.patch_pixels))
            for side in sides
        )
        self._attach("image", part, math.prod(patches))

    def visit_audio(self, part: dict) -> None:
        seconds = _size(part["seconds"], self.costs.usual_seconds)
        self._attach("audio", part, math.ceil(seconds * self.costs.tokens_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(
            "document", part, _size(part["pages"], 1) * self.costs.tokens_per_page
        )

    def _attach(self, media_type: str, part: dict, n_tokens: int) -> None:
        placeholder = f"<{media_type}>"
        self._mark(placeholder, n_tokens)
        self.attachments.append(
            (self.n_chars - len(placeholder), media_type, part["uri"], n_tokens)
        )

    def _mark(self, control_token: str, n_tokens: int = 1) -> None:
        """Escape and flush the buffered text, then append a control token."""
        text = escape("".join(self._pending))
        self._pending.clear()
        if text:
            self.prose.append(text)
            if self._trained:
                self.loss_spans.append((self.n_chars, self.n_chars + len(text)))
        self.chunks += text, control_token
        self.n_chars += len(text) + len(control_token)
        self.n_other_tokens += n_tokens if control_token else 0


def _build_transcripts(
    turns: Iterable[dict], costs: MediaTokenCosts, row_chars: int
) -> Iterator[tuple[tuple, TranscriptBuilder]]:
    for key, section in groupby(turns, lambda turn: (turn["conv_id"], turn["section"])):
        piece, transcript = 0, TranscriptBuilder(costs)
        for turn in section:
            if transcript.n_turns and transcript.n_chars >= row_chars:
                yield (*key, piece), transcript
                piece = piece + 1
                transcript = TranscriptBuilder(costs)
            transcript.add_turn(turn["role"], turn["parts"])
        yield (*key, piece), transcript


def _to_output_columns(
    transcripts: list[tuple[tuple, TranscriptBuilder]], encoder: Encoder
) -> tuple:
    offsets = encoder.encode(
        Texts.of([text for _, builder in transcripts for text in builder.prose])
    )[1]
    token_counts = np.diff(
        offsets[np.cumsum([0, *(len(builder.prose) for _, builder in transcripts)])]
    ).tolist()
    rows = (
        (
            *key,
            "".join(builder.chunks),
            builder.n_turns,
            builder.loss_spans,
            builder.attachments,
            n_tokens + builder.n_other_tokens,
        )
        for (key, builder), n_tokens in zip(transcripts, token_counts)
    )
    return tuple(zip(*rows))


def _build_part_struct(**columns: Column) -> Column:
    return F.struct(
        *(
            columns.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in _PART_FIELDS.items()
        )
    )


def _turn_sort_key() -> Column:
    return F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))


def section_index(section_turns: int = TURNS_PER_SECTION) -> Column:
    return F.floor(_turn_sort_key() / section_turns)


def with_text_parts(turns_df: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each turn's ``text`` in a single text part."""
    return turns_df.withColumn(
        "parts", F.array(F.struct(F.lit("text").alias("type"), "text"))
    )


def format_conversations(
    turns_df: DataFrame,
    costs: MediaTokenCosts = MediaTokenCosts(),
    vocabulary: str | None = None,
    section_turns: int = TURNS_PER_SECTION,
    row_chars: int = MAX_ROW_CHARS,
) -> DataFrame:
    """Format turns with columns ``conv_id``, ``turn``, ``role`` and ``parts`` as training text.

    A part has a ``type`` and any of ``text``, ``uri``, ``width``, ``height``, ``seconds`` and ``pages``. The output has
    the formatted ``text``, ``n_turns``, the ``loss_spans`` of the assistant's text in code points, the ``attachments``
    in placeholder order, and ``n_tokens``, which counts one per control token and placeholders at their expanded size.

    A conversation normally produces one row. Very long ones are split into rows ordered by ``section`` and ``piece``:
    turns are partitioned into ranges of ``section_turns`` turn numbers, and a row ends with the turn that reaches
    ``row_chars``.

    Null roles, texts, parts and part arrays are treated as empty. A part of unknown type is treated as a document if it
    has a URI, otherwise as text. Null turn numbers sort last, ties are broken by role and then content, and duplicate
    rows are kept as repeated turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    input_fields = turns_df.schema["parts"].dataType.elementType.names
    parts = F.transform(
        "parts",
        lambda part: _build_part_struct(**{name: part[name] for name in input_fields}),
    )
    normalised_df = turns_df.select(
        F.col("conv_id").cast("long"),
        _turn_sort_key().alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(parts, F.array()).alias("parts"),
    ).withColumn("section", section_index(section_turns))
    sorted_df = repartition_by(
        normalised_df, ["conv_id", "section"]
    ).sortWithinPartitions("conv_id", "turn", "role", "parts")
    encoder = broadcast_encoder(turns_df.sparkSession, vocabulary)

    def format_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        buffer, buffered_chars = [], 0
        for key, transcript in _build_transcripts(
            (turn for batch in batches for turn in batch.to_pylist()), costs, row_chars
        ):
            buffer.append((key, transcript))
            buffered_chars += transcript.n_chars + _ROW_OVERHEAD
            if buffered_chars >= _BATCH_CHARS:
                yield _to_output_columns(buffer, encoder.value)
                buffer, buffered_chars = [], 0
        if buffer:
            yield _to_output_columns(buffer, encoder.value)

    return map_arrow_partitions(sorted_df, format_partition, _FORMATTED_SCHEMA)
