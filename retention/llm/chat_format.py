"""Conversations as training texts with turn marks, reversible escapes and loss spans.

Each turn stands between the marks of its role. Marks that occur inside a text are escaped by a backslash after their
first character, so a formatted text can always be taken apart again. A batch of conversations is assembled at once:
segment lengths, running offsets and scatter indices are computed over columns, and marks and contents are copied into
one preallocated buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.byte_tokens import gather

BLOCK_ROWS = 500


@dataclass(frozen=True)
class ChatTemplate:
    """Marks before and after the text of each role; other roles are named between the marks of ``other``."""

    roles: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    learned: str = "assistant"

    @property
    def marks(self) -> list[str]:
        return [mark for pair in self.roles.values() for mark in pair] + [*self.other]

    def escape(self, texts: pa.Array) -> pa.Array:
        body = "|".join(re.escape(m[1:]) for m in self.marks)
        return pc.replace_substring_regex(texts, rf"([\[<])(\\*)({body})", r"\1\\\2\3")

    def unescape(self, text: str) -> str:
        body = "|".join(re.escape(m[1:]) for m in self.marks)
        return re.sub(rf"([\[<])\\(\\*)({body})", r"\1\2\3", text)

    def parse(self, text: str) -> list[tuple[str, str]]:
        """The ``(role, text)`` turns of a formatted conversation."""
        ends = {start: (role, end) for role, (start, end) in self.roles.items()}
        parts = re.split("(" + "|".join(map(re.escape, self.marks)) + ")", text)[1:]
        turns, i = [], 0
        while i < len(parts):
            if parts[i] == self.other[0]:
                turns.append((self.unescape(parts[i + 1]), self.unescape(parts[i + 3])))
                i += 6
            else:
                turns.append((ends[parts[i]][0], self.unescape(parts[i + 1])))
                i += 4
        return turns


def _format(turns: pa.ListArray, template: ChatTemplate) -> tuple[pa.Array, pa.Array]:
    """Formatted texts and loss spans of a column of turn lists."""
    rows = turns.flatten()
    text, role = (pc.fill_null(rows.field(name), "").cast(pa.large_string()) for name in ("text", "role"))
    names = [*template.roles]
    kind = pc.fill_null(pc.index_in(role, value_set=pa.array(names, pa.large_string())), len(names)).to_numpy()
    opens = pa.array([template.roles[n][0] for n in names] + [""], pa.large_string())
    closes = pa.array([template.roles[n][1] for n in names] + [template.other[2]], pa.large_string())
    header = pc.if_else(pa.array(kind < len(names)), opens.take(pa.array(kind)), pc.binary_join_element_wise(
        *(pa.scalar(x, pa.large_string()) if isinstance(x, str) else x
          for x in (template.other[0], template.escape(role), template.other[1], ""))))
    parts = [header, template.escape(text), closes.take(pa.array(kind))]

    sizes = np.stack([pc.binary_length(p).to_numpy() for p in parts], axis=1).astype(np.int64)
    ends = np.cumsum(sizes.ravel()).reshape(sizes.shape)
    out = np.empty(int(ends[-1, -1]) if len(ends) else 0, np.uint8)
    for column, part in enumerate(parts):
        if len(part) and sizes[:, column].any():
            offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part)]
            source = np.frombuffer(part.buffers()[2], np.uint8)
            size = sizes[:, column]
            out[gather(ends[:, column] - size, size)] = source[gather(offsets, size)]
    turn_at = np.concatenate([[0], np.cumsum(turns.value_lengths().to_numpy())]).astype(np.int64)
    byte_at = np.concatenate([[0], ends[:, -1] if len(ends) else []]).astype(np.int64)[turn_at]
    texts = pa.LargeStringArray.from_buffers(len(turns), pa.py_buffer(byte_at), pa.py_buffer(out))

    chars = np.stack([pc.utf8_length(p).to_numpy() for p in parts], axis=1).astype(np.int64)
    char_ends = np.cumsum(chars.ravel()).reshape(chars.shape)
    first = np.concatenate([[0], char_ends[:, -1] if len(char_ends) else []]).astype(np.int64)[turn_at[:-1]]
    learned = np.flatnonzero(kind == names.index(template.learned))
    base = np.repeat(first, np.diff(turn_at))
    spans = pa.StructArray.from_arrays([pa.array(char_ends[learned, 0] - base[learned]),
                                        pa.array(char_ends[learned, 1] - base[learned])], ["start", "end"])
    return texts.cast(pa.string()), pa.ListArray.from_arrays(np.searchsorted(learned, turn_at).astype(np.int32), spans)


def format_chats(turns: DataFrame, template: ChatTemplate | None = None, id_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(id, n_turns, formatted, loss_spans)`` per conversation of a table with one row per turn.

    Turns stand in the order of their number (nulls first), then role and text; repeated rows stay repeated turns.
    Null roles and texts count as empty. ``loss_spans`` are the code points ``[start, end)`` of the escaped texts that
    a model learns to write. A conversation is one value and must fit into a task's memory.
    """
    template = template or ChatTemplate()
    chats = turns.groupBy(F.col(id_col).alias("id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text")))).alias("turns"))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                lists = pa.concat_arrays([part["turns"]])
                yield pa.RecordBatch.from_arrays(
                    [part["id"], lists.value_lengths().cast(pa.int64()), *_format(lists, template)],
                    [id_col, "n_turns", "formatted", "loss_spans"])

    kind = chats.schema["id"].dataType.simpleString()
    return chats.mapInArrow(assemble, f"`{id_col}` {kind}, n_turns long, formatted string, "
                                      "loss_spans array<struct<start:long,end:long>>")


def chat_digests(formatted: DataFrame, template: ChatTemplate | None = None, id_col: str = "conv_id") -> DataFrame:
    """Checksums of formatted conversations, read back from their texts alone.

    ``turns_sha256`` is over role, newline, text and newline of every turn; ``loss_chars`` and ``loss_sha256`` are over
    the unescaped text within the loss spans.
    """
    from hashlib import sha256

    template = template or ChatTemplate()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["formatted"], batch["loss_spans"], strict=True):
                text = text.as_py()
                turns = template.parse(text)
                loss = "".join(template.unescape(text[s["start"]:s["end"]]) for s in spans.as_py())
                rows.append((len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                             len(loss), sha256(loss.encode()).hexdigest(), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            columns = [pa.array(c) for c in zip(*rows, strict=True)] or [pa.array([])] * len(names)
            if rows:
                yield pa.RecordBatch.from_arrays([batch[id_col], *columns], [id_col, *names])

    kind = formatted.schema[id_col].dataType.simpleString()
    return formatted.mapInArrow(digest, f"`{id_col}` {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
