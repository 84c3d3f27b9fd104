"""Packing of documents into training sequences of a fixed length with little padding.

Each Spark task packs its own documents online by the sum-of-squares rule. The state is one
array: how many partly filled windows stand at each fill level. A piece goes to the level
(or to a new window) where the sum of the squared counts becomes least, which keeps every
level thinly used, so that a fitting window is nearly always at hand. Documents longer than
a window first give off full windows. When a task has no more documents, its open windows
are filled from each other by cutting, and what remains is cut into lengths that are powers
of two, which need no padding. So no step needs other tasks' documents, and a repeated task
makes the same windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from rareclass.llm.byte_pair import ids_column
from rareclass.llm.textbytes import SLICE_BYTES, text_slices
from rareclass.llm.units import library_encoder

#: A piece: document key, ids of its document before it, ids of its document, its ids.
Piece = tuple[object, int, int, np.ndarray]


class LevelPacker:
    """Windows of ``size`` ids, filled by the sum-of-squares rule."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(size + 1)]

    def level_for(self, length: int) -> int:
        """The fill level whose use leaves the least sum of squared counts; 0 opens a window."""
        counts, room = self.counts, self.size - length
        change = 2 * (counts[length:self.size + 1] - counts[:room + 1]) + 2
        change[room] = 1 - 2 * counts[room]
        change[counts[:room + 1] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * counts[length] + 1
        return room - int(np.argmin(change[::-1]))

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place a piece shorter than a window; returns the window if it is now full."""
        length = len(piece[3])
        level = self.level_for(length)
        window = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        if level + length == self.size:
            return window
        self.open[level + length].append(window)
        self.counts[level + length] += 1
        return None

    def close(self) -> Iterator[list[Piece]]:
        """Fill the fullest open windows with pieces of the emptiest, then cut the rest."""
        windows = [w for level in self.open for w in level]
        low, high = 0, len(windows) - 1
        while low < high:
            missing = self.size - sum(len(p[3]) for p in windows[high])
            while missing and low < high:
                doc, start, total, ids = windows[low].pop()
                cut = max(0, len(ids) - missing)
                windows[high].append((doc, start + cut, total, ids[cut:]))
                missing -= len(ids) - cut
                if cut:
                    windows[low].append((doc, start, total, ids[:cut]))
                low += not windows[low]
            if not missing:
                yield windows[high]
                high -= 1
        if low == high:
            yield from self._powers(windows[low])

    @staticmethod
    def _powers(window: list[Piece]) -> Iterator[list[Piece]]:
        left = sum(len(p[3]) for p in window)
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            part = []
            while room:
                doc, start, total, ids = window.pop()
                cut = max(0, len(ids) - room)
                part.append((doc, start + cut, total, ids[cut:]))
                room -= len(ids) - cut
                if cut:
                    window.append((doc, start, total, ids[:cut]))
            yield part


def pack_documents(docs: DataFrame, definition: str, size: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Pack the token ids of all whole texts, each followed by ``end_id``.

    One row per piece: ``id_col``, ``start`` (ids of its document before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and ``ids`` as
    little-endian unsigned 32-bit integers. Every id of every document lies in one piece.
    Sequences hold ``size`` ids, but for a few per task whose length is a smaller power of
    two. ``definition`` is the content of a tokenizer file. A null or empty text is its end
    id alone; repeated rows are packed each; other columns are left out. Tasks encode about
    ``slice_bytes`` of text at once: fewer need less memory, about 40 bytes each, and more time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kind = docs.schema[id_col].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = library_encoder(shared.value), LevelPacker(size)
        first = TaskContext.get().partitionId() << 36
        done = 0

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            pieces = [p for w in windows for p in w]
            lengths = np.array([len(p[3]) for p in pieces], np.int64)
            sizes = np.array([len(w) for w in windows], np.int64)
            before = np.cumsum(lengths) - lengths
            heads = np.repeat(before[np.cumsum(sizes) - sizes], sizes)
            return pa.RecordBatch.from_arrays([
                pa.array([p[0] for p in pieces], key_type), pa.array([p[1] for p in pieces], pa.int64()),
                pa.array(lengths), pa.array([p[2] for p in pieces], pa.int64()),
                pa.array(np.repeat(first + done + np.arange(len(windows)), sizes)), pa.array(before - heads),
                ids_column(np.concatenate([p[3] for p in pieces]), np.append(before, lengths.sum()))],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        key_type = None
        for batch in batches:
            key_type = batch.column(0).type
            for low, high, data, offsets in text_slices(batch.column(1), slice_bytes):
                ids, at = encoder.encode(data, offsets)
                full = []
                for doc, a, b in zip(batch.column(0)[low:high].to_pylist(), at.tolist(), at[1:].tolist()):
                    own = np.append(ids[a:b], np.uint32(end_id))
                    total = len(own)
                    whole = total - total % size
                    full += [[(doc, k, total, own[k:k + size])] for k in range(0, whole, size)]
                    if whole < total and (window := packer.add((doc, whole, total, own[whole:]))):
                        full.append(window)
                if full:
                    yield rows(full)
                    done += len(full)
        rest = list(packer.close())
        if rest:
            yield rows(rest)

    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        pack, f"id {kind.simpleString()}, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")
    return out.withColumnRenamed("id", id_col)
