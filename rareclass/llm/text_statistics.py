"""Counts that describe how ordinary a text looks: words, symbols, repeated lines and phrases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rareclass.llm.textbytes import hash_spans, mix, text_slices, word_spans

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
#: Texts handled at once; each byte of them costs about 40 bytes of working arrays.
SLICE_BYTES = 1 << 20
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(keys: np.ndarray) -> np.ndarray:
    which, unique = pd.factorize(keys)
    return np.bincount(which, minlength=len(unique))[which] > 1


def text_counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The ``COUNTS`` of each text, in that order."""
    texts = len(offsets) - 1
    starts, lengths, words = word_spans(data, offsets)
    owner = np.repeat(np.arange(texts), np.diff(words))
    salt = mix(np.arange(1, texts + 1).astype(np.uint64))
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    chars = np.bincount(owner, points[starts + lengths] - points[starts], texts).astype(np.int64)
    symbols = np.append(0, np.cumsum(_SYMBOL[data]))
    covered = np.zeros(len(starts), bool)
    if len(starts) > 2:
        h = hash_spans(data, starts, lengths)
        window = np.flatnonzero(owner[2:] == owner[:-2])
        keys = mix(mix(mix(h[window] ^ salt[owner[window]]) + h[window + 1]) + h[window + 2])
        found = window[_repeated(keys)]
        for k in range(3):
            covered[found + k] = True
    breaks = np.zeros(len(data) + 1, bool)
    breaks[1:] = np.append(data == 10, False)[:-1]
    breaks[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    begin = np.flatnonzero(breaks[:len(data)])
    size = np.diff(np.append(begin, len(data)))
    size -= data[begin + size - 1] == 10 if len(begin) else 0
    worded = np.diff(np.searchsorted(starts, np.append(begin, len(data)))) > 0
    begin, size = begin[worded], size[worded]
    line_owner = np.searchsorted(offsets, begin, "right") - 1
    which, unique = pd.factorize(hash_spans(data, begin, size) ^ salt[line_owner])
    first = np.zeros(len(unique), np.int64)
    first[which[::-1]] = line_owner[::-1]
    n_lines = np.bincount(line_owner, minlength=texts)
    return [np.diff(words), chars, np.diff(symbols[offsets]), n_lines,
            n_lines - np.bincount(first, minlength=texts), np.bincount(owner, covered, texts).astype(np.int64)]


def text_statistics(docs: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and the counts of every whole text; all are 0 for a null text.

    Words are runs without ASCII white space, ``word_chars`` the characters in them,
    ``n_symbols`` those of ``#*$%&|<>``, ``n_lines`` the lines that hold a word,
    ``n_dup_lines`` those among them that equal an earlier one, and ``n_repeat_words`` the
    words inside three-word phrases that the text holds twice or more.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(0), SLICE_BYTES):
                kept = [c[low:high] for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays(kept + [pa.array(c.astype(np.int64)) for c in text_counts(data, offsets)],
                                                 [*[f"k{i}" for i in range(len(kept))], *COUNTS])

    own = [F.col(c).alias(f"k{i}") for i, c in enumerate(keep)]
    schema = ", ".join([*[f"k{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)],
                        *[f"{c} long" for c in COUNTS]])
    out = docs.select(F.col(text_col).cast("string").alias("text"), *own).mapInArrow(count, schema)
    return out.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], *COUNTS)
