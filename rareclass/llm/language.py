"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent letter n-grams of a language in order. A text's own list is
compared with every profile: each n-gram costs the difference of its two ranks, or the full
profile length where the profile lacks it, and the language with the least sum wins.

Letters fall into 63 classes (a to z one each, other letters by their code point) beside one
for everything between words, so n-grams of one to three letters are small integers that can
be counted in an array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rareclass.llm.textbytes import text_slices

UNKNOWN = "und"
_CODES = (1 << 18) + (1 << 12) + (1 << 6)
_LETTERS: list[np.ndarray] = []


def _letter_classes() -> np.ndarray:
    """Class of every code point, upper and lower case alike; 0 for what is no letter."""
    if not _LETTERS:
        table = np.zeros(0x110000, np.uint8)
        for point in range(0x110000):
            letter = chr(point)
            if letter.isalpha():
                low = ord(letter.lower()[0])
                table[point] = low - 96 if 97 <= low <= 122 else 27 + low * 31 % 37
        _LETTERS.append(table)
    return _LETTERS[0]


def ngram_codes(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each text, the codes of all its n-grams of one to three letters; each run of other
    characters counts as one gap."""
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    before = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    letters = _letter_classes()[points]
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    ends = np.append(0, np.cumsum(keep))[before].tolist()
    letters = letters[keep].astype(np.int64)
    for a, b in zip(ends, ends[1:]):
        one = letters[a:b]
        two = (one[:-1] << 6) | one[1:]
        three = (two[:-1] << 6) | one[2:]
        yield np.concatenate([three, two + (1 << 18), one[one > 0] + (1 << 18) + (1 << 12)])


def top_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """The most frequent codes in order; equal counts go by code."""
    counts = np.bincount(codes, minlength=1)
    found = np.flatnonzero(counts)
    keys = (counts[found] << 20) + (_CODES - found)
    if len(keys) > size:
        keys = np.partition(keys, len(keys) - size)[-size:]
    keys.sort()
    return _CODES - (keys[::-1] & ((1 << 20) - 1))


def language_profiles(docs: DataFrame, size: int = 400, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Profiles learned from all texts with a language: ``lang``, ``code``, ``rank`` (from 0).

    Rows with a null text or language add nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1)):
                for lang, codes in zip(batch.column(0)[low:high].to_pylist(), ngram_codes(data, offsets)):
                    if lang not in totals:
                        totals[lang] = np.zeros(_CODES, np.int64)
                    counts = np.bincount(codes)
                    totals[lang][:len(counts)] += counts
        for lang, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found),
                                              pa.array(total[found])], ["lang", "code", "n"])

    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = known.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    return counts.withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size).select(
        "lang", "code", "rank")


def identify_language(docs: DataFrame, profiles: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict each whole text's language: ``id_col``, ``lang_pred`` and ``score``.

    ``score`` is 1 for a list that equals the profile and 0 for one that shares nothing with
    it. A null text, one without letters, and every text when no profile was learned get
    ``und`` and 0. Equal distances go to the first language in alphabetical order. The
    profiles, a few hundred rows per language, are sent to all tasks.
    """
    rows = sorted(profiles.select("lang", "code", "rank").collect())
    names = sorted({r[0] for r in rows})
    size = 1 + max((r[2] for r in rows), default=0)
    sent = {"names": names, "rows": [(names.index(a), b, c) for a, b, c in rows], "size": size}
    shared = docs.sparkSession.sparkContext.broadcast(sent)
    kind = docs.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, size = shared.value["names"], shared.value["size"]
        ranks = np.full((_CODES, max(1, len(names))), size, np.int32)
        for lang, code, rank in shared.value["rows"]:
            ranks[code, lang] = rank
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1)):
                best, score = [], []
                for codes in ngram_codes(data, offsets):
                    if not len(codes) or codes[-1] < (1 << 18) + (1 << 12) or not names:
                        best.append(UNKNOWN)
                        score.append(0.0)
                        continue
                    own = top_codes(codes, size)
                    there = ranks[own]
                    apart = np.where(there < size, np.abs(there - np.arange(len(own))[:, None]), size).sum(0)
                    k = int(np.argmin(apart))
                    best.append(names[k])
                    score.append(1.0 - float(apart[k]) / (size * len(own)))
                yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], pa.array(best, pa.string()),
                                                  pa.array(score, pa.float64())], ["id", "lang_pred", "score"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
