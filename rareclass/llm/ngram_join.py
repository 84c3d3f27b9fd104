"""Near-duplicate texts by an exact Jaccard join on word n-grams.

Two texts link when their sets of n-grams overlap enough. The join is a T-occurrence search in
the manner of DivideSkip: a text's n-grams are inverted lists, ordered from rare to frequent.
A partner must occur in so many of them that it cannot be missing from all of the rarest few,
so only these short lists are merged (Spark groups them by n-gram), and the long rest is
probed by binary search for the candidates found.

Groups of copies never expand into all their pairs:

* texts with equal sets are one node;
* each short list first proposes links to one member only, the hub, and the verified links
  are joined to components;
* what can still be missing are links between different components. Lists of three or more
  that hold several components are searched again in blocks, where a pair must occur in as
  many short lists as its sizes demand before its sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rareclass.llm.components import connected_components
from rareclass.llm.textbytes import hash_spans, lower_ascii, mix, ragged, text_slices, word_spans

#: N-grams whose frequency is known to all tasks. It sets the order of the lists, which
#: changes the work but never the result.
FREQUENT = 1 << 19
BLOCK = 256


def ngram_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text, its distinct n-grams of lower-cased words as sorted 64-bit hashes. Fewer
    than ``width`` words are one n-gram; no words, none."""
    data = lower_ascii(data)
    starts, lengths, words = word_spans(data, offsets)
    h = hash_spans(data, starts, lengths)
    grams = np.zeros(max(0, len(h) - width + 1), np.uint64)
    for k in range(width):
        grams = mix(grams + h[k:k + len(grams)])
    bounds = words.tolist()
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= width:
            yield np.unique(grams[a:b - width + 1])
        elif b > a:
            one = np.zeros(1, np.uint64)
            for word in h[a:b]:
                one = mix(one + word)
            yield one
        else:
            yield h[:0]


def set_key(grams: np.ndarray) -> int | None:
    """One 64-bit key for a set, null for the empty one."""
    if not len(grams):
        return None
    return int(mix(np.array([mix(grams).sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def needed(a, b, percent: int):
    """The overlap at which sets of sizes ``a`` and ``b`` link: a share ``percent`` of the union."""
    return -(-percent * (a + b) // (100 + percent))


def _needed(a: Column, b: Column, percent: int) -> Column:
    return F.ceil(F.lit(percent) * (a + b) / F.lit(100 + percent) - 1e-9)


def _set_rows(docs: DataFrame, width: int) -> DataFrame:
    """``set`` and size of each text's n-grams, with the n-grams common in its slice."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, offsets in text_slices(batch.column(1)):
                found = list(ngram_sets(data, offsets, width))
                which, unique = pd.factorize(np.concatenate(found))
                counts = np.bincount(which, minlength=len(unique))
                common = counts > 2
                rest = [None] * (high - low - 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[low:high], pa.array([set_key(s) for s in found], pa.int64()),
                    pa.array([len(s) for s in found], pa.int64()),
                    pa.array([unique[common].view(np.int64), *rest], pa.list_(pa.int64())),
                    pa.array([counts[common], *rest], pa.list_(pa.int64()))], ["id", "set", "n", "common", "times"])

    return docs.mapInArrow(sets, f"id {docs.schema['id'].dataType.simpleString()}, set long, n long, "
                                 "common array<long>, times array<long>")


def _short_lists(docs: DataFrame, width: int, percent: int, frequent: pd.DataFrame) -> DataFrame:
    """Each set's rarest n-grams in order; a partner shares at least one of them."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (frequent["gram"].to_numpy(np.int64).view(np.uint64), frequent["times"].to_numpy(np.int64)))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, times = shared.value
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(1)):
                keys, lists = [], []
                for own in ngram_sets(data, offsets, width):
                    n = len(own)
                    if n - -(-percent * n // 100) == 0 and needed(n, n + 1, percent) > n:
                        continue
                    at = np.minimum(np.searchsorted(grams, own), max(0, len(grams) - 1))
                    often = np.where(grams[at] == own, times[at], 0) if len(grams) else np.zeros(n, np.int64)
                    order = np.lexsort((own, often))[:n - -(-percent * n // 100) + 1]
                    keys.append((set_key(own), n))
                    lists.append(own[order].view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    pa.array([k for k, _ in keys], pa.int64()), pa.array([n for _, n in keys], pa.int64()),
                    pa.array(lists, pa.list_(pa.int64()))], ["set", "n", "grams"])

    return docs.mapInArrow(rarest, "set long, n long, grams array<long>").groupBy("set", "n").agg(
        F.first("grams").alias("grams"))


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of sets that link, by probing one set for the other's members."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    ids = nodes.join(wanted, "set").select(F.col("id").alias("wanted")).distinct()
    texts = docs.join(ids, F.col("id").eqNullSafe(F.col("wanted")), "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(1)):
                found = [s for s in ngram_sets(data, offsets, width) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in found], pa.int64()),
                                                  pa.array([s.tobytes() for s in found], pa.binary())], ["set", "grams"])

    members = texts.mapInArrow(sets, "set long, grams binary").groupBy("set").agg(F.first("grams").alias("grams"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                keep.append(int((y[at] == x).sum()) >= needed(len(x), len(y), percent))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (members.select(F.col("set").alias(s), F.col("grams").alias(f"{s}_grams")) for s in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "a_grams", "b_grams").mapInArrow(
        probe, "a long, b long")


def search_block(gram: int, sets: np.ndarray, component: np.ndarray, n: np.ndarray, side: np.ndarray,
                 lists: list[np.ndarray], weights: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of a block from different components that occur in enough short lists.

    Each member has its set's key, component and size, the side of the block it stands on (0
    meets 1; all members of a block of 2 meet), and its n-grams that lead short lists, sorted,
    with how many lists each stands for. All share ``gram``; a pair is found only in the list
    of its first shared n-gram.
    """
    owner = np.repeat(np.arange(len(lists)), [len(g) for g in lists])
    code, unique = pd.factorize(np.concatenate(lists))
    weight = np.zeros(len(unique), np.int64)
    weight[code] = np.concatenate(weights)
    order = np.argsort(code, kind="stable")
    postings = owner[order]
    edges = np.searchsorted(code[order], np.arange(len(unique) + 1))
    length = np.diff(edges)
    begins = np.cumsum([0, *map(len, lists)])
    shortest = -(-percent * n // 100)
    out = []
    for q in range(len(lists)):
        least = needed(n[q], n, percent)
        partner = (component != component[q]) & (sets > sets[q]) & (np.minimum(n, n[q]) >= least)
        partner &= (side != side[q]) | (side[q] == 2)
        if not partner.any():
            continue
        need = np.maximum(1, least - np.maximum(shortest, shortest[q]) + 1)
        own = code[begins[q]:begins[q + 1]]
        own = own[np.argsort(-length[own], kind="stable")]
        skip = int(np.searchsorted(np.cumsum(weight[own]), need[partner].min()))
        merged = own[skip:]
        times = np.bincount(postings[ragged(edges[merged], length[merged])],
                            np.repeat(weight[merged], length[merged]), len(lists)).astype(np.int64)
        found = np.flatnonzero(partner & (times > 0) & (times >= need - weight[own[:skip]].sum()))
        for c in own[:skip]:
            if not len(found):
                break
            there = postings[edges[c]:edges[c + 1]]
            at = np.minimum(np.searchsorted(there, found), len(there) - 1)
            times[found] += weight[c] * (there[at] == found)
        for p in found[times[found] >= need[found]].tolist():
            if np.intersect1d(lists[q], lists[p], assume_unique=True)[0] == gram:
                out.append((int(sets[q]), int(sets[p])))
    return out


def link_near_duplicates(docs: DataFrame, folder: str, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Components of texts linked by similar word n-grams: ``id_col``, ``n_shingles`` and
    ``component_id``, the smallest id that links reach.

    Texts link when their shared n-grams are at least ``percent`` percent of their union;
    A-Z count as a-z. Null and empty texts have no n-grams and stay alone. Repeated rows and
    repeated ids are separate texts. Null ids are passed over when the smallest is taken.
    ``folder`` is a new folder that all executors share.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    _set_rows(texts, width).write.parquet(f"{folder}/sets")
    rows = spark.read.parquet(f"{folder}/sets")
    frequent = rows.where("common is not null").select(F.arrays_zip("common", "times").alias("z")).select(
        F.explode("z").alias("z")).groupBy(F.col("z.common").alias("gram")).agg(F.sum("z.times").alias("times")).orderBy(
        F.desc("times"), "gram").limit(FREQUENT).toPandas().sort_values("gram")
    frequent = frequent.iloc[np.argsort(frequent["gram"].to_numpy(np.int64).view(np.uint64))]
    nodes = rows.where("set is not null").groupBy("set").agg(F.min("id").alias("id"))

    _short_lists(texts, width, percent, frequent).write.parquet(f"{folder}/short")
    entries = spark.read.parquet(f"{folder}/short").select("set", "n", F.posexplode("grams").alias("at", "gram"))
    hubs = entries.groupBy("gram").agg(F.count("*").alias("members"), F.min(F.struct("at", "n", "set")).alias("hub")).where(
        "members > 1")
    entries.join(hubs, "gram").write.parquet(f"{folder}/lists")
    lists = spark.read.parquet(f"{folder}/lists")
    reach = F.least("at", "hub.at") + F.least(F.col("n") - F.col("at"), F.col("hub.n") - F.col("hub.at"))
    spokes = lists.where((F.col("set") != F.col("hub.set")) & (reach >= _needed(F.col("n"), F.col("hub.n"), percent))).select(
        F.col("set").alias("a"), F.col("hub.set").alias("b")).distinct()
    _verified(spokes, nodes, texts, width, percent).write.parquet(f"{folder}/links-1")
    links = spark.read.parquet(f"{folder}/links-1")
    first = connected_components(links, f"{folder}/components-1")

    placed = lists.select("gram", "set", "n", "at").join(first, F.col("set") == F.col("node"), "left").select(
        "gram", "set", "n", "at", F.coalesce("component", "set").alias("component"))
    code = F.xxhash64("set")
    mixed = placed.groupBy("gram").agg(
        F.count("*").alias("members"), F.bit_xor(code).alias("p"), F.sum(F.shiftright(code, 24)).alias("q"),
        F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    alike = mixed.groupBy("members", "p", "q").agg(F.min("gram").alias("gram"), F.count("*").alias("lists"))
    placed.join(alike.select("gram", "members", "lists"), "gram").write.parquet(f"{folder}/mixed")
    open_ = spark.read.parquet(f"{folder}/mixed")
    own = F.array_sort(F.collect_list(F.struct("gram", "lists")))
    whole = open_.groupBy("set").agg(own.alias("own")).select(
        "set", F.col("own.gram").alias("grams"), F.col("own.lists").alias("weights"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("long")
    own = F.pmod(F.xxhash64("set"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    spread = open_.where("members > 2").select("gram", "set", "n", "component", own.alias("own"), other.alias("other")).select(
        "gram", "set", "n", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1).alias("side"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for gram, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                fields = [members.values.field(k) for k in range(6)]
                cuts = np.cumsum(fields[4].value_lengths().to_numpy())[:-1]
                found += search_block(gram, *[f.to_numpy() for f in fields[:4]],
                                      *[np.split(f.flatten().to_numpy(), cuts) for f in fields[4:]], percent)
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    member = F.struct("set", "component", "n", "side", "grams", "weights")
    more = spread.join(whole, "set").groupBy("gram", "i", "j").agg(F.collect_list(member).alias("block")).select(
        "gram", "block").mapInArrow(search, "a long, b long")
    more.write.parquet(f"{folder}/pairs")
    _verified(spark.read.parquet(f"{folder}/pairs"), nodes, texts, width, percent).write.parquet(f"{folder}/links-2")
    every = first.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(
        spark.read.parquet(f"{folder}/links-2"))
    joined = connected_components(every, f"{folder}/components-2")

    classes = nodes.join(joined, F.col("set") == F.col("node"), "left").select(
        "set", "id", F.coalesce("component", "set").alias("component"))
    least = classes.groupBy("component").agg(F.min("id").alias("component_id"))
    found = classes.join(least, "component").select("set", "component_id")
    return rows.select("id", "set", F.col("n").alias("n_shingles")).join(found, "set", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
