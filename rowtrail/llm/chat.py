"""Format conversations as training texts with loss masks, using vectorized operations on Arrow buffers."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched, groupby, permutations
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, lit, row_number

from rowtrail.llm.arrays import (
    get_string_buffers,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    value_offsets,
)
from rowtrail.llm.tasks import (
    map_batches,
    iter_row_slices,
    rebatch_by_key,
    sanitize_text,
)
from rowtrail.operators.sequence import first_after, scan, sum_before
from rowtrail.operators.skew import HotKeys

_FORMATTED_SCHEMA = "conv_id long, part long, is_last boolean, text string, loss_spans array<struct<start:long,end:long>>"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_TURN_ORDER = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template that renders each turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Delimiters and ``reserved`` strings inside a role or text are escaped by inserting a backslash after their
    first character, so tokenizers do not treat them as special tokens. An already escaped occurrence gets one
    more backslash, which keeps the escaping reversible. All other backslashes are left unchanged.
    """

    turn_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and no opening character inside"
            )
        if any(
            control.startswith(other)
            for control, other in permutations(self.controls, 2)
        ):
            raise ValueError("No control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, texts: pa.Array) -> pa.Array:
        for first_char, suffixes in self._rests_by_opener.items():
            texts = pc.replace_substring_regex(
                texts, rf"({first_char})(\\*(?:{suffixes}))", r"\1\\\2"
            )
        return texts

    def unescape(self, text: str) -> str:
        return self._added_backslash.sub("", text) if "\\" in text else text

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn."""
        for turn in formatted.split(self.turn_end)[:-1]:
            role, _, text = turn.removeprefix(self.turn_start).partition(self.role_end)
            yield self.unescape(role), self.unescape(text)

    @cached_property
    def _rests_by_opener(self) -> dict[str, str]:
        groups = groupby(sorted(self.controls), itemgetter(0))
        return {
            re.escape(char): "|".join(re.escape(control[1:]) for control in group)
            for char, group in groups
        }

    @cached_property
    def _added_backslash(self) -> re.Pattern:
        patterns = (
            rf"(?<={char})\\(?=\\*(?:{suffixes}))"
            for char, suffixes in self._rests_by_opener.items()
        )
        return re.compile("|".join(patterns))


INSTRUCTION_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Combine rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one formatted ``text`` per conversation.

    ``loss_spans`` holds the ``start`` and exclusive ``end``, in code points, of each text from ``loss_roles``.
    Conversations longer than ``turns_per_part`` turns are split into multiple rows, so several tasks can format
    them in parallel. ``part`` numbers these rows from 0 and ``is_last`` marks the final one.

    Turns are ordered by turn number (nulls last), then by role and text. Duplicate rows are not deduplicated.
    A null role or text is treated as empty, rows with a null id form one conversation, and other columns are ignored.
    """
    sanitized_df = turns_df.select(
        col("conv_id").cast("long"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )

    def assign_parts(df: DataFrame) -> DataFrame:
        part_expr = f"position DIV {int(turns_per_part)} AS part"
        return df.selectExpr(
            "conv_id",
            part_expr,
            "position",
            "follows IS NULL AS is_last",
            "role",
            "text",
        )

    hot_keys = HotKeys.of(sanitized_df, ["conv_id"])
    regular_df, skewed_df = hot_keys.split(sanitized_df, ["conv_id"])
    window = Window.partitionBy("conv_id").orderBy(*_TURN_ORDER)
    window_cols = {
        "position": row_number().over(window) - 1,
        "follows": lead(lit(True)).over(window),
    }
    parts_df = assign_parts(regular_df.withColumns(window_cols))
    if hot_keys:
        scan_cols = {"position": sum_before("1"), "follows": first_after("true")}
        numbered_df = scan(skewed_df, ["conv_id"], _TURN_ORDER, scan_cols, hot=hot_keys)
        parts_df = parts_df.unionByName(
            assign_parts(numbered_df).repartition("conv_id", "part")
        )
    format_fn = partial(_format_batches, template=template, loss_roles=list(loss_roles))
    return map_batches(
        parts_df.sortWithinPartitions("conv_id", "position"),
        _FORMATTED_SCHEMA,
        format_fn,
    )


def digest_conversations(
    df: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Parse and checksum formatted conversations to verify that formatting is lossless and the loss mask is aligned.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is sequential, so the parts of a
    multi-part conversation are streamed through a single task, one part at a time.
    """
    is_single_part = col("is_last") & (col("part") == 0)
    multipart_df = (
        df.filter(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    digest_fn = partial(_digest_batches, template=template)
    return map_batches(
        df.filter(is_single_part), _DIGEST_SCHEMA, digest_fn
    ).unionByName(map_batches(multipart_df, _DIGEST_SCHEMA, digest_fn))


def _format_batches(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate, loss_roles: list[str]
) -> Iterator[tuple]:
    for turns, group_offsets in rebatch_by_key(batches, ["conv_id", "part"]):
        for group_slice in iter_row_slices(value_offsets(turns["text"])[group_offsets]):
            offsets = group_offsets[group_slice.start : group_slice.stop + 1]
            yield _assemble_conversations(
                turns[offsets[0] : offsets[-1]],
                offsets - offsets[0],
                template,
                loss_roles,
            )


def _assemble_conversations(
    turns: pa.RecordBatch,
    conv_offsets: np.ndarray,
    template: ChatTemplate,
    loss_roles: list[str],
) -> tuple:
    """Scatter each turn's five segments into one buffer. Conversation ``c`` starts at turn ``conv_offsets[c]``."""
    segments = [
        pa.repeat(template.turn_start, len(turns)),
        template.escape(turns["role"]),
        pa.repeat(template.role_end, len(turns)),
        template.escape(turns["text"]),
        pa.repeat(template.turn_end, len(turns)),
    ]
    n_segments, text_index = len(segments), 3
    segment_buffers = [get_string_buffers(segment) for segment in segments]
    sizes = np.stack([np.diff(offsets) for _, offsets in segment_buffers], axis=1)
    byte_offsets = sizes_to_offsets(sizes.ravel())
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for index, (data, _) in enumerate(segment_buffers):
        output[concat_ranges(byte_offsets[index:-1:n_segments], sizes[:, index])] = data
    texts = pa.LargeStringArray.from_buffers(
        len(conv_offsets) - 1,
        pa.py_buffer(byte_offsets[n_segments * conv_offsets]),
        buffer,
    )

    char_offsets = sizes_to_offsets(
        np.stack(
            [pc.utf8_length(segment).to_numpy() for segment in segments], axis=1
        ).ravel()
    )
    conv_char_starts = np.repeat(
        char_offsets[n_segments * conv_offsets[:-1]], np.diff(conv_offsets)
    )
    has_loss = pc.is_in(turns["role"], pa.array(loss_roles, pa.string())).to_numpy(
        zero_copy_only=False
    )
    bounds = [
        (char_offsets[i::n_segments] - conv_char_starts)[has_loss]
        for i in (text_index, text_index + 1)
    ]
    spans = to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
        sizes_to_offsets(has_loss)[conv_offsets],
    )
    return (
        *(
            turns[name].take(conv_offsets[1:] - 1)
            for name in ("conv_id", "part", "is_last")
        ),
        texts,
        spans,
    )


def _digest_batches(
    batches: Iterable[pa.RecordBatch], template: ChatTemplate
) -> Iterator[list]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(value_offsets(batch["text"]))
    )
    parts = (row for batch in chunks for row in batch.to_pylist())
    digests = (
        (conv_id, *_digest_conversation(group, template))
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    return (list(zip(*rows)) for rows in batched(digests, 10_000))


def _digest_conversation(parts: Iterable[dict], template: ChatTemplate) -> tuple:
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
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
