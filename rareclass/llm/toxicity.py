"""Toxicity scores of whole texts from a recurrent network over overlapping windows.

A word's vector adds an entry for the word and entries for its character 4-grams, so that
unseen forms of known insults are recognised. Where a word is longer than its 4-grams reach, as
in scripts without spaces, the rest follows as further words. A bidirectional gated network with attention
reads windows of words that overlap by half; the most toxic window gives a text's score.

The network is trained on a bounded sample of labelled texts. A label says only that a text is
toxic, not where, so training alternates between picking each text's most toxic window and
fitting to those. The first picks come from how much more often words and 4-grams occur in
toxic texts, which also starts two dimensions of their vectors.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rareclass.llm.gated_network import Adam, Params, forward, gradients, new_params
from rareclass.llm.textbytes import hash_spans, lower_ascii, mix, text_slices, word_spans

WINDOW = 32
STRIDE = 16
SIZE = 16
HIDDEN = 12
ROWS = 1 << 16
#: Texts scored at once.
SLICE_BYTES = 1 << 20
_PIECES = 9
BATCH = 256
LEAST_STEPS = 40


def _with_rests(starts: np.ndarray, lengths: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word spans, each long one followed by spans that hold its remaining 4-grams."""
    reach = _PIECES + 3
    count = 1 + np.maximum(0, -(-(lengths - reach) // _PIECES))
    ends = np.append(0, np.cumsum(count))
    word = np.repeat(np.arange(len(starts)), count)
    skipped = _PIECES * (np.arange(len(word)) - ends[word])
    rest = lengths[word] - skipped
    return starts[word] + skipped, np.where(skipped > 0, np.minimum(rest, reach), rest), ends[before]


class WordWindows:
    """The distinct words of a slice of texts and the windows that cover every text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = lower_ascii(data)
        edge = data < 128
        edge &= ~(((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57)) | (data == 39))
        data[edge] = 32
        starts, lengths, before = _with_rests(*word_spans(data, offsets))
        words, unique = pd.factorize(hash_spans(data, starts, lengths))
        example = np.zeros(len(unique), np.int64)
        example[words[::-1]] = np.arange(len(words))[::-1]
        self.hashes, self.word_rows = unique, (unique % np.uint64(ROWS)).astype(np.int32)
        begin, length = starts[example], lengths[example]
        self.piece_rows = np.full((len(unique), _PIECES), ROWS, np.int32)
        for k in range(_PIECES):
            has = np.flatnonzero((length >= k + 4) | (k == 0))
            piece = hash_spans(data, begin[has] + k, np.minimum(length[has], 4))
            self.piece_rows[has, k] = (mix(piece) % np.uint64(ROWS)).astype(np.int32)
        count = np.diff(before)
        per_text = np.where(count > 0, np.maximum(1, -(-(count - WINDOW) // STRIDE) + 1), 0)
        self.text = np.repeat(np.arange(len(count)), per_text)
        number = np.arange(len(self.text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        self.first = before[self.text] + number * STRIDE
        self.end = before[self.text + 1]
        self.words, self.before, self.texts = words.astype(np.int32), before, len(count)

    @classmethod
    def of_many(cls, texts: pa.Array) -> WordWindows:
        """The windows of any number of texts, read slice by slice to spare memory."""
        parts = [cls(data, offsets) for _, _, data, offsets in text_slices(texts, SLICE_BYTES)]
        which, hashes = pd.factorize(np.concatenate([p.hashes for p in parts]))
        example = np.zeros(len(hashes), np.int64)
        example[which[::-1]] = np.arange(len(which))[::-1]
        joined = cls.__new__(cls)
        joined.hashes, joined.texts = hashes, sum(p.texts for p in parts)
        joined.word_rows, joined.piece_rows = (np.concatenate([getattr(p, rows) for p in parts])[example]
                                               for rows in ("word_rows", "piece_rows"))
        known, words, texts_before = (np.cumsum([0, *sizes]) for sizes in zip(
            *[(len(p.hashes), len(p.words), p.texts) for p in parts]))
        joined.words = np.concatenate([which[p.words + n] for p, n in zip(parts, known)]).astype(np.int32)
        joined.text = np.concatenate([p.text + n for p, n in zip(parts, texts_before)])
        joined.first, joined.end = (np.concatenate([getattr(p, at) + n for p, n in zip(parts, words)]) for at in ("first", "end"))
        joined.before = np.concatenate([[0], *[p.before[1:] + n for p, n in zip(parts, words)]])
        return joined

    def take(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of windows, and 1 where a word is there and not padding."""
        at = self.first[windows][:, None] + np.arange(WINDOW)
        there = at < self.end[windows][:, None]
        return np.where(there, self.words[np.where(there, at, 0)], 0), there.astype(np.float32)

    def vectors(self, model: Params) -> np.ndarray:
        out = model["words"][self.word_rows]
        for k in range(_PIECES):
            out += model["pieces"][self.piece_rows[:, k]]
        return out

    def scores(self, model: Params, batch: int = 1024) -> np.ndarray:
        """The network's score of every window, before the logistic."""
        projected = self.vectors(model) @ model["input"]
        projected += model["bias"]
        parts = [forward(model, projected, *self.take(np.arange(a, min(a + batch, len(self.text)))))[0]
                 for a in range(0, len(self.text), batch)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def most(self, window_scores: np.ndarray, otherwise: float) -> np.ndarray:
        """Each text's greatest window score; ``otherwise`` for texts without words."""
        out = np.full(self.texts, -np.inf)
        np.maximum.at(out, self.text, window_scores)
        return np.where(np.isinf(out), otherwise, out)


def _leaning(windows: WordWindows, table: np.ndarray, label: np.ndarray) -> np.ndarray:
    """How much likelier toxic texts hold each table row, as a log ratio; 0 if too rare.
    ``table`` has the rows of each distinct word."""
    held = np.zeros((2, ROWS + 1), np.int64)
    for text in range(windows.texts):
        own = np.unique(windows.words[windows.before[text]:windows.before[text + 1]])
        held[int(label[text] > 0)][np.unique(table[own])] += 1
    without, with_ = held
    ratio = np.log((with_ + 0.5) / (label.sum() + 1) * ((1 - label).sum() + 1) / (without + 0.5))
    return np.where(with_ + without >= 4, np.clip(ratio, -2, 5), 0).astype(np.float32)


def train(texts: list[str], label: np.ndarray, rounds: int = 3, seed: int = 7) -> Params:
    """Fit the network to labelled texts. Without both labels, every text gets the share of
    toxic ones as its score."""
    rng = np.random.default_rng(seed)
    table = lambda: (0.1 * rng.standard_normal((ROWS + 1, SIZE))).astype(np.float32)
    model = new_params(rng, SIZE, HIDDEN) | {"words": table(), "pieces": table() / _PIECES}
    model["pieces"][ROWS] = 0
    usual = (label.sum() + 0.5) / (len(label) + 1 + (len(label) == 0))
    model["usual"] = np.array([np.log(min(usual, 0.45) / (1 - min(usual, 0.45)))], np.float32)
    if len(np.unique(label)) < 2:
        return model | {"out": np.zeros(2 * HIDDEN, np.float32), "shift": model["usual"].copy()}
    windows = WordWindows.of_many(pa.array(texts, pa.string()))
    lean, piece_lean = (_leaning(windows, t, label) for t in (windows.word_rows, windows.piece_rows))
    piece_lean[ROWS] = 0
    model["words"][:, 0], model["pieces"][:, 1] = lean / 4, piece_lean / 4
    by_word = np.maximum(lean[windows.word_rows], 0) + np.maximum(piece_lean[windows.piece_rows].max(1), 0)
    sums = np.append(0, np.cumsum(by_word[windows.words]))
    score = sums[np.minimum(windows.end, windows.first + WINDOW)] - sums[windows.first]
    tables = {k: Adam({"rows": model[k]}, 0.003) for k in ("words", "pieces")}
    adam, toxic = Adam({k: v for k, v in model.items() if k not in ("usual", *tables)}, 0.004), label > 0
    every = np.arange(len(windows.text))
    for round_ in range(rounds):
        order = np.lexsort((-score, windows.text))
        place = np.arange(len(order)) - np.searchsorted(windows.text[order], windows.text[order])
        hard = order[place < np.where(toxic[windows.text[order]], 1, 2)]
        plain = every[~toxic[windows.text]]
        chosen = np.unique(np.concatenate([hard, rng.choice(plain, min(len(plain), len(hard)), replace=False)]))
        weight = max(1.0, 0.3 * len(chosen) / max(1, toxic[windows.text[chosen]].sum()))
        for _ in range(max(1, LEAST_STEPS * BATCH // len(chosen))):
            for part in np.array_split(rng.permutation(chosen), -(-len(chosen) // BATCH)):
                _step(model, adam, tables, windows, part, label, weight)
        if round_ < rounds - 1:
            score = windows.scores(model)
    return model


def _step(model: Params, adam: Adam, tables: dict[str, Adam], windows: WordWindows, part: np.ndarray,
          label: np.ndarray, weight: float) -> None:
    """One update from a batch of windows; of the word tables, only the rows in use move."""
    words, there = windows.take(part)
    unique, words = np.unique(words, return_inverse=True)
    vectors = model["words"][windows.word_rows[unique]] + model["pieces"][windows.piece_rows[unique]].sum(1)
    y = label[windows.text[part]].astype(np.float32)
    grads, d_vectors = gradients(model, vectors, words.reshape(there.shape), there, y,
                                 np.where(y > 0, weight, 1).astype(np.float32))
    adam.update(model, grads)
    for name, rows in (("words", windows.word_rows[unique]), ("pieces", windows.piece_rows[unique].ravel())):
        order = np.argsort(rows, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(rows[order]) > 0))
        moved = rows[order][first]
        d = np.add.reduceat(d_vectors[order // (len(rows) // len(d_vectors))], first)
        d[moved == ROWS] = 0
        tables[name].update_rows(model[name], moved, d)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2000, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> Params:
    """Train on at most ``per_label`` toxic and twice as many other texts, picked by a hash of
    their ids. One task trains on this sample. Rows with a null id, text or label, or with a
    label other than 0 or 1, are not used."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where(
        "id is not null and toxic in (0, 1)").dropDuplicates(["id"])
    picked = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("id"), "id").limit(n)
              for y, n in ((1, per_label), (0, 2 * per_label))]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where(
        "text is not null").join(F.broadcast(picked[0].unionAll(picked[1])), "id").dropDuplicates(["id"])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        return pd.DataFrame({"model": [pickle.dumps(train(rows["text"].tolist(), rows["toxic"].to_numpy(np.int64)))]})

    found = rows.groupBy().applyInPandas(learn, "model binary").collect()
    return pickle.loads(found[0].model) if found else train([], np.zeros(0, np.int64))


def score_toxicity(docs: DataFrame, model: Params, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, 1 is toxic) of every whole text, from its most toxic
    window. Texts without words, null ones included, get the usual share of toxic texts."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1), SLICE_BYTES):
                windows = WordWindows(data, offsets)
                most = windows.most(windows.scores(model), float(model["usual"][0]))
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], pa.array(1 / (1 + np.exp(-most)))], ["id", "score"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        score, f"id {kind}, score double").withColumnRenamed("id", id_col)
