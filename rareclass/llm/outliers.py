"""Quality rules by robust multivariate outliers.

Each text has a vector of transformed statistics. For every pool of texts (one language and
source) the minimum-covariance-determinant method looks for the part of the pool whose
covariance has the least determinant: from several starts, each step takes the texts nearest to
the centre by Mahalanobis distance and estimates anew from them, until the determinant no longer
falls. Texts far from their pool's centre are rejected. Every pool's estimate is drawn towards
that of its language, the more the fewer texts it has.

Steps do not go through the texts. These are summed up once, into cells of a fixed grid that
carry counts and moments, so a pool of any size is a table of bounded size to its task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from rareclass.llm.text_statistics import text_statistics

#: Spread that ordinary texts may have in each feature at least, so that features that are
#: nearly always 0 don't make every other value an outlier.
FEATURES = {"word_length": 0.1, "symbols": 0.012, "dup_lines": 0.1, "repeats": 0.08}
NAMES = list(FEATURES)
_PAIRS = [(i, j) for i in range(len(NAMES)) for j in range(i, len(NAMES))]
_SUMS = [*NAMES, *[f"{NAMES[i]}_{NAMES[j]}" for i, j in _PAIRS]]
#: Texts that the language's estimate counts for in each pool.
PRIOR = 100


def features() -> list[Column]:
    """Log of the mean word length; shares of symbols, repeated lines and repeated phrases."""
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
    length = F.when(F.col("n_words") > 0, F.log(F.col("word_chars") / F.col("n_words"))).otherwise(0.0)
    return [length.alias("word_length"), share("n_symbols", "word_chars").alias("symbols"),
            share("n_dup_lines", "n_lines").alias("dup_lines"), share("n_repeat_words", "n_words").alias("repeats")]


def _distance(centre: str = "centre", inverse: str = "inverse") -> Column:
    """Squared Mahalanobis distance of a row's features from its pool's centre."""
    apart = [F.col(n) - F.col(centre)[i] for i, n in enumerate(NAMES)]
    terms = [apart[i] * apart[j] * F.col(inverse)[i * len(NAMES) + j] for i in range(len(NAMES)) for j in range(len(NAMES))]
    return sum(terms[1:], terms[0])


def _cell() -> Column:
    """The grid cell of a row's features: even steps of the word length, finer ones near 0 for the shares."""
    levels = [F.floor(F.col(NAMES[0]) / 0.05)] + [F.floor(6 * F.log2(1 + F.col(n) / FEATURES[n])) for n in NAMES[1:]]
    return sum((F.least(level, F.lit(255)) * 256 ** i for i, level in enumerate(levels)), F.lit(0)).cast("long")


def least_determinant(cells: pd.DataFrame, part: float, most_steps: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of the nearest ``part`` of the texts in ``cells``."""
    n, k = cells["n"].to_numpy(float), len(NAMES)
    sums = cells[_SUMS].to_numpy(float)
    points, floor = sums[:, :k] / n[:, None], np.square(list(FEATURES.values()))

    def estimate(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        moments = share @ sums / (share @ n)
        second = np.zeros((k, k))
        for (i, j), value in zip(_PAIRS, moments[k:]):
            second[i, j] = second[j, i] = value
        return moments[:k], second - np.outer(moments[:k], moments[:k]) + np.diag(floor)

    def nearest(centre: np.ndarray, cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        apart = points - centre
        order = np.argsort((apart @ np.linalg.inv(cov) * apart).sum(1), kind="stable")
        share = np.zeros(len(n))
        before = np.cumsum(n[order]) - n[order]
        share[order] = np.clip((part * n.sum() - before) / n[order], 0, 1)
        return estimate(share)

    def quantile(column: int, at: float) -> float:
        order = np.argsort(points[:, column], kind="stable")
        return points[order[np.searchsorted(np.cumsum(n[order]), at * n.sum())], column]

    middle = np.array([quantile(i, 0.5) for i in range(k)])
    width = np.array([quantile(i, 0.75) - quantile(i, 0.25) for i in range(k)]) / 1.35
    best = None
    for start in (estimate(np.ones(len(n))), (middle, np.diag(width ** 2 + floor)), (middle, np.diag(floor))):
        found, size = start, np.inf
        for _ in range(most_steps):
            step = nearest(*found)
            smaller = np.linalg.slogdet(step[1])[1]
            if smaller >= size - 1e-9:
                break
            found, size = step, smaller
        if best is None or size < best[0]:
            best = size, found
    return best[1]


def robust_centres(vectors: DataFrame, folder: str, part: float = 0.75) -> DataFrame:
    """One row per pool (``lang``, ``source``, neither null): ``centre`` and ``inverse``.

    ``vectors`` has the pool's columns and the features. Tables of cells and pools are written
    below the new folder ``folder``.
    """
    spark = vectors.sparkSession
    products = [(F.col(NAMES[i]) * F.col(NAMES[j])).alias(f"{NAMES[i]}_{NAMES[j]}") for i, j in _PAIRS]
    vectors.select("lang", "source", _cell().alias("cell"), *NAMES, *products).groupBy("lang", "source", "cell").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in _SUMS]).write.parquet(f"{folder}/cells")
    cells = spark.read.parquet(f"{folder}/cells")
    whole = cells.groupBy("lang", "cell").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in _SUMS])

    def estimate(names: list[str]):
        def run(pool: pd.DataFrame) -> pd.DataFrame:
            centre, cov = least_determinant(pool, part)
            return pd.DataFrame({**{c: pool[c].iloc[:1] for c in names}, "n": [pool["n"].sum()], "at": [centre], "cov": [cov.ravel()]})
        return run

    def draw(batches):
        for pools in batches:
            rows = []
            for p in pools.itertuples():
                own = p.n / (p.n + PRIOR)
                apart = p.at - p.lang_at
                cov = own * p.cov + (1 - own) * p.lang_cov + own * (1 - own) * np.outer(apart, apart).ravel()
                rows.append((p.lang, p.source, own * p.at + (1 - own) * p.lang_at, np.linalg.inv(cov.reshape(len(NAMES), -1)).ravel()))
            yield pd.DataFrame(rows, columns=["lang", "source", "centre", "inverse"])

    columns = "n long, at array<double>, cov array<double>"
    langs = whole.groupBy("lang").applyInPandas(estimate(["lang"]), f"lang string, {columns}").select(
        "lang", F.col("at").alias("lang_at"), F.col("cov").alias("lang_cov"))
    pools = cells.groupBy("lang", "source").applyInPandas(estimate(["lang", "source"]), f"lang string, source string, {columns}")
    pools.join(langs, "lang").mapInPandas(draw, "lang string, source string, centre array<double>, inverse array<double>").write.parquet(
        f"{folder}/centres")
    return spark.read.parquet(f"{folder}/centres")


def judge_texts(docs: DataFrame, folder: str, cutoff: float = 6.0, min_words: int = 50, max_repeats: int = 50,
                id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                source_col: str = "source") -> DataFrame:
    """Keep or reject every whole text: ``id_col``, its counts, ``base_failed``, ``distance``
    and ``kept``.

    A text fails the base rule with fewer than ``min_words`` words, or with more than
    ``max_repeats`` percent of its words in repeated phrases. Of the others, those farther
    than ``cutoff`` from their pool's centre are rejected; null languages and sources count as
    values of their own. Null and empty texts have no words, and long ones are read whole. Repeated
    rows are judged each. An empty table gives none. ``folder`` is a new folder that all executors
    share.
    """
    counts = text_statistics(docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.coalesce(F.concat(F.lit("="), F.col(lang_col).cast("string")), F.lit("")).alias("lang"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("source")),
        ["id", "lang", "source"])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeats * F.col("n_words"))
    counts.select("*", *features(), failed.alias("base_failed")).write.parquet(f"{folder}/counts")
    counted = docs.sparkSession.read.parquet(f"{folder}/counts")
    passed = counted.where(~F.col("base_failed"))
    centres = robust_centres(passed.select("lang", "source", *NAMES), f"{folder}/estimates")
    distance = F.when(~F.col("base_failed"), F.sqrt(_distance()))
    return counted.join(centres, ["lang", "source"], "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        distance.alias("distance"), F.coalesce(distance <= cutoff, F.lit(False)).alias("kept"))
