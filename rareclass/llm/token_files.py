"""Compressed token files: ids of all documents in order, coded by an asymmetric numeral system.

Layout. A file set is a Parquet folder of blocks beside a small Parquet table of token
frequencies that all blocks share. A block holds whole documents in ascending order of their
key: the keys, their numbers of ids, the coded words and a CRC-32 of the ids. Every block can
be decoded alone, and its place in the order is given by (``part``, ``block``).

Coding. A block deals its ids out to interleaved lanes, row by row. All lanes advance
together as arrays: a 64-bit state takes up a symbol in proportion to its frequency (out of
2**20) and sheds 32 bits when it would overflow. Checkpoints (row, lane states, position in
the words) let several readers decode one long block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from rareclass.llm.byte_pair import ids_column
from rareclass.llm.textbytes import text_slices
from rareclass.llm.units import library_encoder

BITS = 20
LANES = 4096
CHECKPOINT_ROWS = 1024
BLOCK_IDS = 1 << 21
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_MASK = np.uint64((1 << BITS) - 1)


class CorruptBlock(ValueError):
    """A block whose decoded ids don't match its checksum."""


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to 2**20, at least 1 for every id that occurs."""
    total, room = int(counts.sum()), 1 << BITS
    if not total:
        return np.zeros(len(counts), np.int64)
    out = np.where(counts > 0, np.maximum(1, counts * (room / total)).astype(np.int64), 0)
    excess = int(out.sum()) - room
    for k in np.argsort(-out, kind="stable"):
        if not excess:
            break
        change = min(excess, int(out[k]) // 2) if excess > 0 else excess
        out[k] -= change
        excess -= change
    return out


class LaneCoder:
    """Codes and decodes runs of ids with one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.freq = frequencies.astype(np.uint64)
        self.start = np.cumsum(self.freq) - self.freq
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """(words, checkpoints) of a run of ids. Rows are coded last to first, so that they
        are decoded first to last."""
        lanes = min(LANES, max(1, len(ids) // 64))
        state = np.full(lanes, _LOW, np.uint64)
        words, marks, written = [], [], 0
        freq, start = self.freq[ids], self.start[ids]
        last = (len(ids) + lanes - 1) // lanes
        for row in range(last - 1, -1, -1):
            f, s = freq[row * lanes:(row + 1) * lanes], start[row * lanes:(row + 1) * lanes]
            x = state[:len(f)]
            full = x >= f << np.uint64(63 - BITS)
            if full.any():
                shed = x[full]
                words.append(shed.astype(np.uint32))
                written += len(shed)
                x = np.where(full, x >> _WORD, x)
            q = x // f
            state[:len(f)] = (q << np.uint64(BITS)) + (x - q * f) + s
            if row % CHECKPOINT_ROWS == 0:
                marks.append((row, written, state.copy()))
        stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
        head = np.array([lanes, len(marks)], "<i8").tobytes()
        return stream.astype("<u4").tobytes(), head + b"".join(
            np.array([row, len(stream) - at], "<i8").tobytes() + x.astype("<u8").tobytes()
            for row, at, x in reversed(marks))

    def decode(self, words: bytes, checkpoints: bytes, length: int, first: int = 0,
               last: int | None = None) -> np.ndarray:
        """The ids between two checkpoints (all of them by default) of a run of ``length``."""
        lanes, n = np.frombuffer(checkpoints, "<i8", 2).tolist()
        if not length:
            return np.zeros(0, np.uint32)
        step = 16 + 8 * lanes
        row, at = np.frombuffer(checkpoints, "<i8", 2, 16 + first * step).tolist()
        state = np.frombuffer(checkpoints, "<u8", lanes, 32 + first * step).astype(np.uint64)
        end = length if last is None or last >= n else lanes * int(
            np.frombuffer(checkpoints, "<i8", 1, 16 + last * step)[0])
        stream = np.frombuffer(words, "<u4")
        out = np.empty(end - row * lanes, np.uint32)
        for low in range(0, len(out), lanes):
            x = state[:min(lanes, len(out) - low)]
            slot = x & _MASK
            ids = self.symbol[slot]
            out[low:low + len(x)] = ids
            x = self.freq[ids] * (x >> np.uint64(BITS)) + slot - self.start[ids]
            short = np.flatnonzero(x < _LOW)
            x[short] = (x[short] << _WORD) | stream[at:at + len(short)]
            at += len(short)
            state[:len(x)] = x
        return out


def write_token_files(docs: DataFrame, definition: str, folder: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write all ids in ascending order of
    the integer ``id_col`` to a new folder.

    ``definition`` is the content of a tokenizer file, whose ids must be below 65,536 for the
    intermediate table. Null keys come first; null texts are empty; repeated keys keep all
    their rows. Writing to a folder that exists is an error.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(shared.value)
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1)):
                ids, at = encoder.encode(data, offsets)
                ends = at[1:] + np.arange(1, len(at))
                own = np.empty(len(ids) + len(at) - 1, "<u2")
                mask = np.ones(len(own), bool)
                mask[ends - 1] = False
                own[mask], own[~mask] = ids, end_id
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), high - low, [
                    None, pa.py_buffer(np.append(0, ends * 2)), pa.py_buffer(own)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], column], ["id", "ids"])

    docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        tokens, "id long, ids binary").write.option("compression", "zstd").parquet(f"{folder}/unordered")
    plain = spark.read.schema("id long, ids binary").parquet(f"{folder}/unordered")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(np.frombuffer(value.as_buffer(), "<u2"), minlength=1 << 16) if len(
                    value.as_buffer()) > 1 << 16 else 0
            small = b"".join(v for v in batch.column(0).to_pylist() if len(v) <= 1 << 16)
            total += np.bincount(np.frombuffer(small, "<u2"), minlength=1 << 16)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["token", "n"])

    plain.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(
        F.sum("n").alias("n")).coalesce(1).write.parquet(f"{folder}/frequencies")
    table = spark.sparkContext.broadcast(_frequencies(spark, folder))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, number = LaneCoder(table.value), TaskContext.get().partitionId(), 0
        keys: list = []
        runs: list[np.ndarray] = []
        held = 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(runs)
            words, marks = coder.encode(ids)
            return pa.RecordBatch.from_arrays([
                pa.array([part]), pa.array([number]), pa.array([keys], pa.list_(pa.int64())),
                pa.array([[len(r) for r in runs]], pa.list_(pa.int64())), pa.array([words], pa.binary()),
                pa.array([marks], pa.binary()), pa.array([zlib.crc32(ids.astype("<u4"))], pa.int64())],
                ["part", "block", "ids", "lengths", "words", "checkpoints", "crc"])

        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys.append(key)
                runs.append(np.frombuffer(value, "<u2").astype(np.uint32))
                held += len(runs[-1])
                if held >= BLOCK_IDS:
                    yield block()
                    keys, runs, held, number = [], [], 0, number + 1
        if keys:
            yield block()

    ordered = plain.repartitionByRange(F.col("id")).sortWithinPartitions("id", "ids")
    ordered.mapInArrow(blocks, "part long, block long, ids array<long>, lengths array<long>, words binary, "
                               "checkpoints binary, crc long").write.parquet(f"{folder}/blocks")


def _frequencies(spark, folder: str) -> np.ndarray:
    counts = np.zeros(1 << 16, np.int64)
    for token, n in spark.read.parquet(f"{folder}/frequencies").collect():
        counts[token] = n
    return scaled_frequencies(counts)


def read_token_files(spark, folder: str) -> DataFrame:
    """Decode the blocks of a folder in parallel, each on its own.

    One row per document: ``id``, ``start`` (ids of all documents before it) and ``ids``
    (little-endian unsigned 32-bit integers, the end id included). A block whose ids don't
    match its checksum fails the read with :class:`CorruptBlock`.
    """
    table = spark.sparkContext.broadcast(_frequencies(spark, folder))
    stored = spark.read.parquet(f"{folder}/blocks")
    sizes = stored.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).withColumn(
        "before", F.sum("n").over(Window.orderBy("part")) - F.col("n")).select("part", "before")
    starts = sizes.withColumn("within", F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")).join(
        parts, "part").select("part", "block", (F.col("before") + F.col("within")).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = LaneCoder(table.value)
        for batch in batches:
            for k in range(batch.num_rows):
                first, keys, lengths, words, marks, crc = (c[k].as_py() for c in batch.columns)
                ends = np.cumsum([0, *lengths])
                ids = coder.decode(words, marks, int(ends[-1]))
                if zlib.crc32(ids.astype("<u4")) != crc:
                    raise CorruptBlock(f"block at id {first} of {folder} doesn't match its checksum")
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(first + ends[:-1]),
                                                  ids_column(ids, ends)], ["id", "start", "ids"])

    return stored.join(starts, ["part", "block"]).select("first", "ids", "lengths", "words", "checkpoints", "crc").mapInArrow(
        decode, "id long, start long, ids binary")
