"""Conversations as training text with a loss mask, assembled column by column.

A turn reads ``### role:``, its text and ``</turn>``, each on its own line.  Headers, texts and
ends of a batch of turns are columns of bytes: their lengths give the place of every segment in
the output, and each column is copied there in one step, into one Arrow buffer.

Marks of the template that occur inside a text get a backslash before them, which
:func:`turns_of` takes away again, so any text survives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAD, HEAD_END, END = "### ", ":\n", "\n</turn>\n"
MARKS = "### |</turn>"
LEARNT_ROLE = "assistant"        # the model learns to write these texts

SCHEMA = "conv_id bigint, piece bigint, text string, loss array<struct<start: bigint, end: bigint>>"

# Bytes assembled in one buffer, and copied in one step.
BUFFER_BYTES = 1 << 26
STEP_BYTES = 1 << 22


def _bytes_of(column: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Data and offsets of a string column without nulls."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), at


def _scatter(target: np.ndarray, places: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy segment i of ``data`` to ``places[i]``, a bounded number of bytes at a time."""
    row = 0
    while row < len(places):
        until = max(row + 1, int(np.searchsorted(offsets, offsets[row] + STEP_BYTES, "right")) - 1)
        source = data[offsets[row]:offsets[until]]
        if until == row + 1:
            target[places[row]:places[row] + len(source)] = source
        else:
            shift = np.repeat(places[row:until] - offsets[row:until], np.diff(offsets[row:until + 1]))
            target[np.arange(offsets[row], offsets[until]) + shift] = source
        row = until


def assemble(columns: list[pa.StringArray]) -> tuple[pa.Buffer, np.ndarray]:
    """Join the columns row by row into one buffer; also returns where each row begins and the
    last one ends."""
    parts = [_bytes_of(column) for column in columns]
    lengths = np.stack([np.diff(at) for _, at in parts], axis=1)
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    size = int(ends[-1, -1]) if ends.size else 0
    buffer = pa.allocate_buffer(size)
    target = np.frombuffer(buffer, np.uint8)
    for i, (data, at) in enumerate(parts):
        _scatter(target, (ends - lengths)[:, i], data, at)
    return buffer, np.concatenate([[0], ends[:, -1]])


def _format(turns: pa.RecordBatch, first_piece: int) -> pa.RecordBatch:
    """One row per conversation in ``turns``, which are in order."""
    role = pc.replace_substring(pc.replace_substring(turns["role"], "\\", "\\b"), "\n", "\\n")
    header = pc.binary_join_element_wise(HEAD, role, HEAD_END, "")
    text = pc.replace_substring_regex(turns["text"], f"({MARKS})", r"\\\1")
    columns = [header, text, pa.repeat(END, len(turns))]
    buffer, rows = assemble(columns)

    conv = turns["conv_id"].to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.concatenate([[True], conv[1:] != conv[:-1]]))
    bounds = np.append(starts, len(turns))
    texts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(rows[bounds].astype(np.int32)), buffer)

    # Mask: where learnt texts lie, in characters from the start of the row.
    chars = np.stack([pc.utf8_length(c).to_numpy() for c in columns], axis=1).astype(np.int64)
    ends = np.cumsum(chars.ravel()).reshape(chars.shape)
    begin = np.repeat((ends[starts] - chars[starts])[:, 0], np.diff(bounds))
    learnt = pc.equal(turns["role"], LEARNT_ROLE).to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array((ends[:, 0] - begin)[learnt]), pa.array((ends[:, 1] - begin)[learnt])],
                                       ["start", "end"])
    before = np.concatenate([[0], np.cumsum(learnt)])[bounds].astype(np.int32)
    pieces = pa.array(np.arange(first_piece, first_piece + len(starts)))
    return pa.RecordBatch.from_arrays([turns["conv_id"].take(pa.array(starts)), pieces, texts,
                                       pa.ListArray.from_arrays(pa.array(before), spans)],
                                      ["conv_id", "piece", "text", "loss"])


def _format_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    piece = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
        row = 0
        while row < len(batch):
            room = (sizes[row - 1] if row else 0) + BUFFER_BYTES
            until = max(row + 1, int(np.searchsorted(sizes, room, "right")))
            out = _format(batch.slice(row, until - row), piece)
            yield out
            piece += len(out)
            row = until


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text).

    Returns rows (conv_id, piece, text, loss).  A conversation is mostly one row; a very long one
    is several, each of whole turns, whose texts in the order of ``piece`` make up the whole.
    ``loss`` lists the stretches to learn, from start to end (exclusive) in characters of the
    row's text.  Turns are ordered by ``turn``, null first, equal ones by role and text.  Null
    roles and texts count as empty, turns without a conversation are left out, and an empty
    table gives no row.
    """
    filled = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    return filled.orderBy(*order).select("conv_id", "role", "text").mapInArrow(_format_all, SCHEMA)


def original(text: str) -> str:
    """A text as it was before its marks were written with a backslash."""
    return re.sub(rf"\\({MARKS})", r"\1", text)


def turns_of(formatted: str) -> Iterator[tuple[str, str]]:
    """Roles and texts of a formatted row."""
    for turn in formatted.split(END)[:-1]:
        role, text = turn[len(HEAD):].split(HEAD_END, 1)
        yield role.replace("\\n", "\n").replace("\\b", "\\"), original(text)
