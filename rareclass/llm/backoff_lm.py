"""Language-model scores of whole texts from a backoff automaton over words.

Tokens are the words of a text and one end. Counts cover every training text. A state is the
word just read. Each word pair seen at least twice is an arc that takes the next word at its
discounted probability; for any other word a failure arc leads to the start state at the
state's backoff weight, where the word costs its smoothed share of all tokens.

Words, pairs and backoff weights are tables that grow with the corpus. A text's score is the
sum of its words' costs and backoff weights and, for each arc it takes, what the arc gains over
them, so each part can be looked up on its own. Tasks hold the most frequent words and pairs in
memory; the others are joined to the texts that use them. How many are held changes the work,
never the scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from rareclass.llm.textbytes import hash_spans, lower_ascii, mix, text_slices, word_spans

#: Stands for the end of a text among the word hashes.
END = 1
#: Times that a pair must be seen to be an arc, at any corpus size.
LEAST = 2
DISCOUNT = 0.75
#: Texts handled at once; each byte of them costs about 25 bytes of working arrays.
SLICE_BYTES = 2 << 20
#: Pairs that a task sorts at once.
PART_PAIRS = 1 << 21
_SCHEMA = "word long, n long"
_RUN = ["part", "length", "loose", "codes", "times", "first", "second"]
_SLOT_BITS = 21


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, the end of each included, and their offsets."""
    starts, lengths, before = word_spans(data, offsets)
    hashes = hash_spans(lower_ascii(data), starts, lengths).view(np.int64)
    texts = len(offsets) - 1
    out = np.full(len(hashes) + texts, END, np.int64)
    mask = np.ones(len(out), bool)
    mask[before[1:] + np.arange(texts)] = False
    out[mask] = hashes
    return out, before + np.arange(texts + 1)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each token (by its hash) occurs in the ``text`` column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), SLICE_BYTES):
                which, unique = pd.factorize(_tokens(data, offsets)[0])
                yield pa.RecordBatch.from_arrays([pa.array(unique), pa.array(np.bincount(which))], ["word", "n"])

    return texts.select("text").mapInArrow(count, _SCHEMA).groupBy("word").agg(F.sum("n").alias("n"))


def _collected(rows: DataFrame) -> list[np.ndarray]:
    """The columns of a table that fits in memory."""
    return [column.to_numpy() for column in rows.toArrow().columns]


def _least_held(counts: DataFrame, most: int) -> int:
    """The smallest power of two from ``LEAST`` that at most ``most`` rows reach with ``n``."""
    sizes = counts.where(F.col("n") >= LEAST).groupBy(F.floor(F.log2("n")).alias("power")).count().collect()
    held = 0
    for power, rows in sorted(sizes, reverse=True):
        held += rows
        if held > most:
            return 2 ** (power + 1)
    return LEAST


class Automaton:
    """The part of the model that each task holds: frequent words (sorted hashes) with their
    costs and backoff weights, and frequent arcs with their gains.

    A state's number is its word's position among the frequent words. ``complete`` says that
    all other words are too rare for arcs.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, room: int, complete: bool):
        self.words, self.counts, self.room, self.complete = words, counts, room, complete
        self.single = np.log10((counts + 1) / room)
        self.backoff = np.zeros(len(words))
        self.pairs, self.gains = np.zeros(0, np.int64), np.zeros(0)
        self.slots = None

    @classmethod
    def of(cls, parts: dict) -> Automaton:
        """The automaton with the attributes ``parts``. Tasks are sent these, as plain arrays need
        no copy of this package where they arrive."""
        model = cls.__new__(cls)
        vars(model).update(parts)
        return model

    def states(self, tokens: np.ndarray) -> np.ndarray:
        """Number of each token among the frequent words, -1 for another one."""
        which, unique = pd.factorize(tokens)
        at = np.minimum(np.searchsorted(self.words, unique), max(0, len(self.words) - 1))
        found = self.words[at] == unique if len(self.words) else np.zeros(len(unique), bool)
        return np.where(found, at, -1)[which]

    def arcs(self, tokens: np.ndarray, at: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions of tokens that an arc may lead to, their pairs' codes and the words before.

        The state before a text's first token is the end of another text. A code is two state
        numbers, or a negative hash if one of the words has none.
        """
        before, carried = np.empty_like(tokens), np.empty_like(state)
        before[1:], carried[1:] = tokens[:-1], state[:-1]
        before[at[:-1]], carried[at[:-1]] = END, self.states(np.array([END]))[0]
        code = (carried << 32) | state
        loose = (carried < 0) | (state < 0)
        if self.complete:
            place = np.flatnonzero(~loose)
            return place, code[place], before[place]
        both = mix(mix(before[loose].view(np.uint64)) + tokens[loose].view(np.uint64))
        code[loose] = (both | np.uint64(1 << 63)).view(np.int64)
        return np.arange(len(tokens)), code, before

    def gain(self, code: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What arcs between frequent words, seen ``n`` times, add to a score."""
        first, second = code >> 32, code & 0xFFFFFFFF
        return np.log10((n - DISCOUNT) / self.counts[first]) - self.single[second] - self.backoff[first]

    def look_up(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The gain of each pair held here, and which others may be arcs."""
        gains, open_ = np.zeros(len(code)), np.arange(len(code))
        if self.slots is not None:
            slot, bit = _slot(code)
            open_ = np.flatnonzero(self.slots[slot] & bit)
        if not len(self.pairs):
            return gains, open_ if self.slots is not None else open_[:0]
        wanted = code[open_]
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        hit = self.pairs[at] == wanted
        gains[open_[hit]] = self.gains[at[hit]]
        return gains, open_[~hit] if self.slots is not None else open_[:0]


def _slot(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a pair is marked in the bit table of all arcs: a slot and one of its 64 bits."""
    h = mix(code.view(np.uint64))
    return (h >> np.uint64(64 - _SLOT_BITS)).astype(np.int64), np.uint64(1) << (h & np.uint64(63))


def _arc_slots(pairs: DataFrame) -> np.ndarray:
    """A bit table of fixed size that rules out most pairs that are not arcs."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot, bit = _slot(batch.column(0).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(bit.view(np.int64))], ["slot", "bits"])

    at, bits = _collected(pairs.select("code").mapInArrow(mark, "slot int, bits long").groupBy("slot").agg(F.bit_or("bits")))
    slots = np.zeros(1 << _SLOT_BITS, np.uint64)
    slots[at] = bits.view(np.uint64)
    return slots


def _squeezed(numbers: np.ndarray) -> bytes:
    """Sorted or small whole numbers, compressed byte by byte of their differences."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0))
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def _restored(packed: bytes, length: int) -> np.ndarray:
    steps = np.frombuffer(pa.decompress(packed, length * 8, "zstd", asbytes=True), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(steps.T).view(np.int64).ravel())


def _counted(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes in order, their summed times, and where each is found."""
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    return codes[first], np.add.reduceat(times[order], first) if len(first) else times[:0], order[first]


def _pair_counts(texts: DataFrame, shared, total: int) -> DataFrame:
    """``code`` and count ``n`` of every arc; ``first`` and ``second`` are the words' hashes where
    the code has no state numbers, else 0.

    Most pairs of a task occur in it once, so tasks send them as sorted, compressed runs rather than
    as rows, dealt by a hash to parts of a bounded number of pairs.
    """
    parts = max(1, -(-total // PART_PAIRS))

    def runs(codes: np.ndarray, first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
        codes, times, at = _counted(codes, np.ones(len(codes), np.int64))
        part = (mix(codes.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
        rows = []
        for number in np.unique(part):
            own = np.flatnonzero(part == number)
            loose = at[own[codes[own] < 0]]
            rows.append((int(number), len(own), len(loose), *map(_squeezed, (codes[own], times[own], first[loose], second[loose]))))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()] * 4)], _RUN)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, waiting = Automaton.of(shared.value), []
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), SLICE_BYTES):
                tokens, at = _tokens(data, offsets)
                place, code, before = model.arcs(tokens, at, model.states(tokens))
                loose = code < 0
                waiting.append((code, np.where(loose, before, 0), np.where(loose, tokens[place], 0)))
                if sum(len(w[0]) for w in waiting) >= PART_PAIRS:
                    yield runs(*map(np.concatenate, zip(*waiting)))
                    waiting = []
        if any(len(w[0]) for w in waiting):
            yield runs(*map(np.concatenate, zip(*waiting)))

    def merge(part: pa.Table) -> pa.Table:
        columns = [[], [], [], []]
        for _, length, n_loose, codes, times, first, second in zip(*(part[c].to_pylist() for c in _RUN)):
            codes = _restored(codes, length)
            columns[0].append(codes)
            columns[1].append(_restored(times, length))
            for out, packed in zip(columns[2:], (first, second)):
                # Codes without state numbers are negative and so come first.
                out.append(np.append(_restored(packed, n_loose), np.zeros(length - n_loose, np.int64)))
        codes, times, first, second = map(np.concatenate, columns)
        codes, times, at = _counted(codes, times)
        arc = times >= LEAST
        return pa.table([codes[arc], first[at[arc]], second[at[arc]], times[arc]], ["code", "first", "second", "n"])

    sent = texts.mapInArrow(count, "part long, length long, loose long, codes binary, times binary, first binary, second binary")
    return sent.groupBy("part").applyInArrow(merge, "code long, first long, second long, n long")


def _loose_arcs(pairs: DataFrame, words: DataFrame, room: int) -> DataFrame:
    """Arcs whose codes have no state numbers, with their ``chance`` and the next word's ``share``."""
    first, second = (words.select(F.col("word").alias(c), F.col("n").alias(f"n_{c}")) for c in ("first", "second"))
    return pairs.where("code < 0").join(first, "first").join(second, "second").select(
        "code", F.col("first").alias("word"), ((F.col("n") - DISCOUNT) / F.col("n_first")).alias("chance"),
        ((F.col("n_second") + 1) / F.lit(float(room))).alias("share"))


def _backoff_weights(pairs: DataFrame, words: DataFrame, shared, complete: bool, room: int) -> DataFrame:
    """The ``backoff`` weight of each ``word`` that arcs leave."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Automaton.of(shared.value)
        for batch in batches:
            code, n = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(2))
            which, first = pd.factorize(code >> 32)
            chance = (n - DISCOUNT) / model.counts[code >> 32]
            share = (model.counts[code & 0xFFFFFFFF] + 1) / model.room
            yield pa.RecordBatch.from_arrays([pa.array(model.words[first]), pa.array(np.bincount(which, chance)),
                                              pa.array(np.bincount(which, share))], ["word", "chance", "share"])

    arcs = pairs.where("code >= 0").select("code", "n").mapInArrow(parts, "word long, chance double, share double")
    if not complete:
        arcs = arcs.unionByName(_loose_arcs(pairs, words, room).drop("code"))
    left = lambda c: F.greatest(1 - F.sum(c), F.lit(1e-9))
    return arcs.groupBy("word").agg(F.log10(left("chance") / left("share")).alias("backoff"))


def _joined_gains(pairs: DataFrame, words: DataFrame, weights: DataFrame, shared, complete: bool, room: int) -> DataFrame:
    """``code`` and ``gain`` of arcs that tasks do not hold."""
    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Automaton.of(shared.value)
        for batch in batches:
            code, n = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.gain(code, n))], ["code", "gain"])

    out = pairs.where("code >= 0").select("code", "n").mapInArrow(gains, "code long, gain double")
    if complete:
        return out
    return out.unionByName(_loose_arcs(pairs, words, room).join(weights, "word").select(
        "code", (F.log10("chance") - F.log10("share") - F.col("backoff")).alias("gain")))


def score_texts(docs: DataFrame, training: DataFrame, folder: str, held_words: int = 1 << 20, held_pairs: int = 1 << 21,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text of ``docs`` by a model learned from all of ``training``.

    Columns: ``id_col``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability from smoothed single-word shares alone) and ``score``
    (from the automaton). Null texts are empty and have only their end; repeated rows are
    scored each. Without training texts, every token is unseen. ``folder`` is a new folder
    that all executors share, for the model's tables and the walked texts. ``held_words`` and
    ``held_pairs`` bound what each task holds in memory.
    """
    spark = docs.sparkSession
    source = training.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    word_counts(source).write.parquet(f"{folder}/words")
    words = spark.read.schema(_SCHEMA).parquet(f"{folder}/words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    room, least_word = total + distinct + 1, _least_held(words, held_words)
    complete = least_word == LEAST
    frequent, times = _collected(words.where((F.col("n") >= least_word) | (F.col("word") == END)))
    order = np.argsort(frequent)
    model = Automaton(frequent[order], times[order], room, complete)
    counted = spark.sparkContext.broadcast(dict(vars(model)))
    _pair_counts(source, counted, total).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    _backoff_weights(pairs, words, counted, complete, room).write.parquet(f"{folder}/weights")
    weights = spark.read.parquet(f"{folder}/weights")

    known = words.where(F.col("n") >= least_word).select("word").unionAll(spark.range(END, END + 1).toDF("word"))
    found, backoff = _collected(weights.join(known, "word", "left_semi"))
    model.backoff[np.searchsorted(model.words, found)] = backoff
    least_pair = max(least_word, _least_held(pairs, held_pairs))
    held, times = _collected(pairs.where((F.col("n") >= least_pair) & (F.col("code") >= 0)).select("code", "n"))
    order = np.argsort(held)
    model.pairs, model.gains = held[order], model.gain(held, times)[order]
    if least_pair > LEAST:
        model.slots = _arc_slots(pairs)
    counted.destroy()
    shared = spark.sparkContext.broadcast(vars(model))
    kind = docs.schema[id_col].dataType.simpleString()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = Automaton.of(shared.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                tokens, at = _tokens(data, offsets)
                state = model.states(tokens)
                rare = state < 0
                alone, gained = np.zeros(len(tokens)), np.zeros(len(tokens))
                alone[~rare] = model.single[state[~rare]]
                gained[~rare] = alone[~rare] + model.backoff[state[~rare]]
                place, code, _ = model.arcs(tokens, at, state)
                gains, others = model.look_up(code)
                gained[place] += gains
                sums = [np.add.reduceat(x, at[:-1]) for x in (gained, alone, (~rare).astype(np.int64))]
                lists = [pa.ListArray.from_arrays(pa.array(np.searchsorted(where, at).astype(np.int32)), pa.array(values))
                         for where, values in ((np.flatnonzero(rare), tokens[rare]), (place[others], code[others]))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row + np.arange(high - low)), batch.column(0)[low:high], pa.array(np.diff(at)),
                    *map(pa.array, sums), *lists], ["row", "id", "n_tokens", "gained", "alone", "frequent", "rare", "pairs"])
                row += high - low

    docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        walk, f"row long, id {kind}, n_tokens long, gained double, alone double, frequent long, rare array<long>, "
              "pairs array<long>").write.parquet(f"{folder}/walked")
    walked = spark.read.parquet(f"{folder}/walked")
    seen, none = F.coalesce(F.col("n"), F.lit(0)), F.lit(0.0)
    rest = walked.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
    rest = rest.withColumn("backoff", none) if complete else rest.join(weights, "word", "left")
    parts = rest.select("row", F.log10((seen + 1) / F.lit(float(room))).alias("log"), F.coalesce("backoff", none).alias("more"),
                        (seen > 0).cast("long").alias("known"))
    if least_pair > LEAST:
        others = pairs.where((F.col("n") < least_pair) | (F.col("code") < 0))
        gains = _joined_gains(others, words, weights, shared, complete, room)
        parts = parts.unionAll(walked.select("row", F.explode("pairs").alias("code")).join(gains, "code").select(
            "row", none, "gain", F.lit(0).cast("long")))
    rest = parts.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("log", "more", "known")))
    log = F.coalesce(F.col("log"), none)
    return walked.drop("rare", "pairs").join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("alone") + log).alias("base_score"),
        (F.col("gained") + log + F.coalesce("more", none)).alias("score"))
