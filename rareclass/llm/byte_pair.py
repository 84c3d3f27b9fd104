"""Byte-level BPE: whole texts to token ids and back.

New pre-tokens of a slice are encoded together through a pair occurrence index: every
adjacent pair that has a merge rank lists all its positions in the slice, the active ranks
are applied in ascending order, and each merge updates the lists of the pairs beside it.
A merge can only create pairs of later rank, so one ascending sweep gives the result of
merging each word on its own.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from rareclass.llm.merges import MergeTable, byte_letters
from rareclass.llm.textbytes import ragged, text_slices
from rareclass.llm.units import UnitEncoder

#: How byte-level BPE vocabularies split a text into pre-tokens.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SLICE = 16 << 20


class PairIndexBpe(MergeTable):
    """Vocabulary, merge ranks and token bytes of a byte-level BPE tokenizer file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        super().__init__(spec)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = specials
        self.split_specials = regex.compile("(" + "|".join(map(regex.escape, specials)) + ")") if specials else None
        size = max([*vocab.values(), *specials.values()]) + 1
        pieces = [b""] * size
        for token, at in vocab.items():
            pieces[at] = bytes(letters[c] for c in token)
        for token, at in specials.items():
            pieces[at] = token.encode()
        self.piece_length = np.array([len(p) for p in pieces], np.int64)
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words, flat, and how many each has."""
        lengths = np.array([len(w) for w in words], np.int64)
        symbol = self.byte_id[np.frombuffer(b"".join(words), np.uint8)]
        n = len(symbol)
        ends = np.cumsum(lengths)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends[lengths > 0] - 1] = -1
        before[(ends - lengths)[lengths > 0]] = -1
        waiting: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enlist(positions: np.ndarray) -> None:
            """Add positions to the list of the pair that starts at each."""
            if not len(positions):
                return
            rank = self.ranks(symbol[positions], symbol[after[positions]])
            found = rank >= 0
            positions, rank = positions[found], rank[found]
            if len(rank) > 1:
                order = np.argsort(rank, kind="stable")
                positions, rank = positions[order], rank[order]
                bounds = [0, *(np.flatnonzero(rank[1:] != rank[:-1]) + 1).tolist(), len(rank)]
            else:
                bounds = [0, 1] if len(rank) else [0]
            for low, high in zip(bounds, bounds[1:]):
                r = int(rank[low])
                if r in waiting:
                    waiting[r].append(positions[low:high])
                else:
                    waiting[r] = [positions[low:high]]
                    heapq.heappush(active, r)

        enlist(np.flatnonzero(after >= 0))
        while active:
            r = heapq.heappop(active)
            lists = waiting.pop(r)
            at = lists[0] if len(lists) == 1 else np.unique(np.concatenate(lists))
            a, b = self.left[r], self.right[r]
            at = at[(symbol[at] == a) & (after[at] >= 0)]
            at = at[symbol[after[at]] == b]
            if a == b and len(at) > 1:
                at = np.sort(at)
                chained = np.append(False, after[at[:-1]] == at[1:])
                index = np.arange(len(at))
                run = np.maximum.accumulate(np.where(chained, 0, index))
                at = at[(index - run) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            symbol[at], symbol[gone] = self.merged[r], -1
            after[at] = beyond
            followed = beyond >= 0
            before[beyond[followed]] = at[followed]
            previous = before[at]
            enlist(np.unique(np.concatenate([previous[previous >= 0], at[followed]])))
        kept = symbol >= 0
        total = np.append(0, np.cumsum(kept))
        return symbol[kept].astype(np.uint32), total[ends] - total[ends - lengths]

    def encode_new(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of text, flat, and how many each has."""
        words: dict[str, int] = {}
        parts: list[int] = []
        counts = np.zeros(len(units), np.int64)
        for k, unit in enumerate(units):
            fields = self.split_specials.split(unit) if self.split_specials and len(unit) > 8 else [unit]
            before = len(parts)
            for field in fields:
                if field in self.specials:
                    parts.append(-1 - self.specials[field])
                else:
                    parts.extend([words.setdefault(w, len(words)) for w in PRE_TOKENS.findall(field)])
            counts[k] = len(parts) - before
        ids, n = self.merge_words([w.encode() for w in words])
        n_special = len(self.piece_length)
        pool = np.concatenate([ids, np.arange(n_special, dtype=np.uint32)])
        part = np.array(parts, np.int64)
        start = np.where(part >= 0, (np.cumsum(n) - n)[np.maximum(part, 0)] if len(n) else 0, len(ids) - 1 - part)
        length = np.where(part >= 0, n[np.maximum(part, 0)] if len(n) else 0, 1)
        ends = np.append(0, np.cumsum(length))
        last = np.cumsum(counts)
        return pool[ragged(start, length)], ends[last] - ends[last - counts]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of runs of ids; bytes that are no UTF-8 become U+FFFD."""
        lengths = self.piece_length[ids]
        data = self.piece_bytes[ragged(self.piece_start[ids], lengths)].tobytes()
        ends = np.append(0, np.cumsum(lengths))[offsets].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


_WORKER: dict[int, tuple[PairIndexBpe, UnitEncoder]] = {}


def _tools(definition: str) -> tuple[PairIndexBpe, UnitEncoder]:
    key = hash(definition)
    if key not in _WORKER:
        bpe = PairIndexBpe(definition)
        _WORKER[key] = bpe, UnitEncoder(bpe.encode_new, True, list(bpe.specials))
    return _WORKER[key]


def ids_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of ids as binary values of little-endian unsigned 32-bit integers."""
    data = np.ascontiguousarray(ids, "<u4")
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets * 4, np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def encode_texts(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                 decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: ``id_col``, ``ids`` (little-endian unsigned 32-bit
    integers in one binary value) and, on request, ``decoded``, the text decoded from them.

    ``definition`` is the content of a byte-level BPE tokenizer file. Null and empty texts
    have no ids; repeated rows and ids are kept; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    kind = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, encoder = _tools(shared.value)
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1), SLICE):
                ids, at = encoder.encode(data, offsets)
                columns = [batch.column(0)[low:high], ids_column(ids, at)]
                if decoded:
                    columns.append(pa.array(bpe.decode(ids, at), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"][:len(columns)])

    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        encode, f"id {kind}, ids binary" + ", decoded string" * decoded)
    return out.withColumnRenamed("id", id_col)


def decode_ids(tokens: DataFrame, definition: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text of every row of ids, special tokens included; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(definition)
    kind = tokens.schema[id_col].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, _ = _tools(shared.value)
        for batch in batches:
            runs = [np.frombuffer(v or b"", "<u4") for v in batch.column(1).to_pylist()]
            offsets = np.cumsum([0, *map(len, runs)])
            texts = bpe.decode(np.concatenate(runs) if runs else np.zeros(0, np.uint32), offsets)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "decoded"])

    return tokens.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids")).mapInArrow(
        decode, f"id {kind}, decoded string").withColumnRenamed("id", id_col)
