"""Text operators against brute force and the tokenizer library, on rows built here.

The odd texts are made up: empty, null, repeated, mixed white space, special tokens' strings,
symbols and one very long text.
"""

import collections
import itertools
import math
import os
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rareclass.llm import (backoff_lm, byte_pair, language, ngram_join, outliers, packing, text_statistics,
                           token_files, toxicity)
from rareclass.llm.queries import tokenizer_definition
from rareclass.llm.textbytes import text_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = ["the ship sails at dawn and the crew sings a song about the sea and the long way home " * 4,
         "der Hund läuft schnell über die grüne Wiese und bellt laut, weil er spielen möchte",
         "el niño corre por la calle mientras su hermana mira las estrellas de la noche"]
ODD = ["", None, " ", "a", "a  b", "x \n y\n\n", "don't 's re's", "a\xa0b c", "<|endoftext|> hi", "naïve café’s “q”",
       "a b\na b\n\na b", "$%%% <<a>> # *", "aaaaaaa ===", "İ ς ≠", "漢字 かな　x", "x" * 70_000 + " end", "A B c", "A B c"]
TEXTS = PLAIN + ODD + [PLAIN[0] + "x", PLAIN[0].replace("crew", "team", 1), PLAIN[0].upper()]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "xx", None, 1) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def own_ids(name):
    tokenizer = Tokenizer.from_str(tokenizer_definition(name))
    return {k: tokenizer.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(TEXTS)}


def test_byte_pairs_equal_the_library_and_decode_back(docs, empty):
    definition = tokenizer_definition("byte_bpe_50k.json")
    coded = byte_pair.encode_texts(docs, definition, decoded=True)
    want = own_ids("byte_bpe_50k.json")
    rows = coded.collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == want
    assert all(r.decoded == (TEXTS[r.doc_id] or "") for r in rows)
    again = byte_pair.decode_ids(coded, definition).collect()
    assert all(r.decoded == (TEXTS[r.doc_id] or "") for r in again)
    assert byte_pair.encode_texts(empty, definition).count() == 0


def test_packing_keeps_every_id_once(docs, empty):
    definition = tokenizer_definition("word_bpe_49k.json")
    want = {k: [*ids, 1] for k, ids in own_ids("word_bpe_49k.json").items()}
    pieces = packing.pack_documents(docs, definition, 64).collect()
    got = collections.defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(got[p.doc_id]) and p.doc_tokens == len(want[p.doc_id])
        got[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert got == want
    windows = collections.defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == windows[p.sequence_id]
        windows[p.sequence_id] += p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in windows.values())
    assert packing.pack_documents(empty, definition).count() == 0


def test_token_files_round_trip(spark, docs, empty, scratch_dir):
    definition = tokenizer_definition("byte_bpe_50k.json")
    want, start = {}, 0
    for k, ids in sorted(own_ids("byte_bpe_50k.json").items()):
        want[k] = (start, [*ids, 0])
        start += len(ids) + 1
    for name, rows, expected in (("some", docs, want), ("none", empty, {})):
        token_files.write_token_files(rows, definition, f"{scratch_dir}/{name}")
        read = token_files.read_token_files(spark, f"{scratch_dir}/{name}").collect()
        assert {r.id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read} == expected


def test_coded_blocks_decode_between_checkpoints():
    rng = np.random.default_rng(1)
    ids = np.minimum(rng.geometric(0.01, 300_000), 4999)
    coder = token_files.LaneCoder(token_files.scaled_frequencies(np.bincount(ids, minlength=5000)))
    token_files.CHECKPOINT_ROWS, before = 16, token_files.CHECKPOINT_ROWS
    try:
        words, marks = coder.encode(ids)
    finally:
        token_files.CHECKPOINT_ROWS = before
    assert (coder.decode(words, marks, len(ids)) == ids).all()
    lanes, n = np.frombuffer(marks, "<i8", 2).tolist()
    parts = [coder.decode(words, marks, len(ids), k, k + 1) for k in range(n)]
    assert n > 2 and (np.concatenate(parts) == ids).all()
    share = np.bincount(ids)[np.unique(ids)] / len(ids)
    assert len(words) * 8 < 1.02 * len(ids) * -(share * np.log2(share)).sum()


def brute_components(texts, width, percent):
    sets = []
    for text in texts:
        words = WORD.findall(lower(text))
        grams = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)] or ([tuple(words)] if words else [])
        sets.append(set(grams))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {(k, len(s), group[k]) for k, s in enumerate(sets)}


def test_near_duplicates_equal_brute_force(spark, docs, empty, scratch_dir):
    got = ngram_join.link_near_duplicates(docs, f"{scratch_dir}/a", 4, 85).collect()
    assert {tuple(r) for r in got} == brute_components(TEXTS, 4, 85)
    assert ngram_join.link_near_duplicates(empty, f"{scratch_dir}/b").count() == 0


def test_near_copies_in_a_family_equal_brute_force(spark, scratch_dir):
    """Copies of one text with more and more changed words: chains of links without a hub."""
    rng = np.random.default_rng(3)
    base, texts = [f"w{k}" for k in range(120)], []
    for k in range(90):
        words = list(base)
        for at in rng.choice(120, k % 9, replace=False):
            words[at] = f"new{rng.integers(40)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = ngram_join.link_near_duplicates(docs, scratch_dir, 4, 85).collect()
    assert {tuple(r) for r in got} == brute_components(texts, 4, 85)


def test_counts_and_quality(docs, empty, scratch_dir):
    rows = {r.doc_id: r for r in text_statistics.text_statistics(docs, ["doc_id"]).collect()}
    for k, text in enumerate(TEXTS):
        words, seen, dup = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            dup += line in seen and bool(WORD.search(line))
            seen.add(line)
        windows = collections.Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeats = {i + d for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for d in range(3)}
        r = rows[k]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), dup, len(repeats)), text
    judged = outliers.judge_texts(docs, f"{scratch_dir}/a").collect()
    assert len(judged) == len(TEXTS) and all(r.base_failed and not r.kept for r in judged)
    assert outliers.judge_texts(empty, f"{scratch_dir}/b").count() == 0


def test_outlier_is_rejected_and_its_neighbours_are_kept(spark, scratch_dir):
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdefgh"), rng.integers(2, 9)))
    texts = [" ".join(word() for _ in range(rng.integers(60, 300))) for _ in range(60)]
    texts.append(" ".join(word() + "%%%" for _ in range(100)))
    docs = spark.createDataFrame([(k, t, "en", "web") for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in outliers.judge_texts(docs, scratch_dir).where("not kept").collect()] == [60]


def _cells(rows, counts):
    """Cells of one text each, or of ``counts`` equal ones."""
    pairs = {f"{a}_{b}": [x[i] * x[j] * n for x, n in zip(rows, counts)]
             for i, a in enumerate(outliers.NAMES) for j, b in enumerate(outliers.NAMES) if i <= j}
    return pd.DataFrame({"n": counts, **{a: [x[i] * n for x, n in zip(rows, counts)] for i, a in enumerate(outliers.NAMES)}, **pairs})


def test_estimate_has_the_least_determinant_of_all_parts():
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(10, 4)) * [0.3, 0.01, 0.1, 0.1] + [1.5, 0.02, 0.1, 0.1]
    rows[[2, 7]] += [3, 0.2, 0, 0.4]
    floor = np.diag(np.square(list(outliers.FEATURES.values())))
    sizes = [np.linalg.slogdet(np.cov(rows[list(part)].T, bias=True) + floor)[1] for part in itertools.combinations(range(10), 7)]
    centre, cov = outliers.least_determinant(_cells(rows, [1] * 10), 0.7)
    assert np.linalg.slogdet(cov)[1] == pytest.approx(min(sizes))
    twice = outliers.least_determinant(_cells(rows, [50] * 10), 0.7)
    assert np.allclose(centre, twice[0]) and np.allclose(cov, twice[1])


def test_verdicts_do_not_jump_as_a_source_grows(spark, scratch_dir):
    """A made-up source gains one ordinary text at a time around 200 texts."""
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(2000, 4)) * [0.2, 0.004, 0.02, 0.02] + [1.5, 0.01, 0.05, 0.05]
    distances = []
    for size in range(198, 203):
        rows = [("en", "new" if k < size else "old", *map(float, v + (k < size) * np.array([0.4, 0, 0, 0]))) for k, v in enumerate(vectors)]
        table = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{n} double" for n in outliers.NAMES))
        pool = outliers.robust_centres(table, f"{scratch_dir}/{size}").where("source = 'new'").first()
        apart = np.array([2.6, 0.05, 0.1, 0.1]) - pool.centre
        distances.append(np.sqrt(apart @ np.reshape(pool.inverse, (4, 4)) @ apart))
    assert np.ptp(distances) < 0.02 * distances[0]


def test_languages(spark, docs, empty):
    known = spark.createDataFrame([("en", PLAIN[0]), ("de", PLAIN[1]), ("es", PLAIN[2]), (None, "x"), ("fr", None)],
                                  "lang string, text string")
    found = {r.doc_id: r for r in language.identify_language(docs, language.language_profiles(known)).collect()}
    assert [found[k].lang_pred for k in range(3)] == ["en", "de", "es"]
    assert found[3].lang_pred == found[4].lang_pred == "und" and all(0 <= r.score <= 1 for r in found.values())
    none = language.identify_language(docs, language.language_profiles(known.limit(0)))
    assert {r.lang_pred for r in none.collect()} == {"und"}
    assert language.identify_language(empty, language.language_profiles(known)).count() == 0


def test_language_model(docs, empty, scratch_dir):
    training = docs.where("doc_id % 2 = 0")
    tokens = [WORD.findall(lower(t)) + [None] for t in TEXTS]
    counts = collections.Counter(w for k, t in enumerate(tokens) if k % 2 == 0 for w in t)
    room = sum(counts.values()) + len(counts) + 1
    rows = backoff_lm.score_texts(docs, training, f"{scratch_dir}/a").collect()
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / room) for w in own))
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    unseen = backoff_lm.score_texts(docs, empty, f"{scratch_dir}/b").collect()
    assert len(unseen) == len(TEXTS) and all(r.n_known == 0 and r.base_score == 0 for r in unseen)


@pytest.mark.parametrize("held_words, held_pairs", [(1 << 20, 1 << 21), (1 << 20, 4), (6, 4), (0, 0)])
def test_language_model_keeps_every_repeated_pair(docs, scratch_dir, held_words, held_pairs):
    """Pairs seen twice count, however little of the model a task holds."""
    tokens = [[None] + WORD.findall(lower(t)) + [None] for t in TEXTS]
    training = [t for k, t in enumerate(tokens) if k % 2 == 0]
    counts = collections.Counter(w for t in training for w in t[1:])
    arcs = {p: n for p, n in collections.Counter(p for t in training for p in zip(t, t[1:])).items() if n >= 2}
    share = {w: (counts[w] + 1) / (sum(counts.values()) + len(counts) + 1) for t in tokens for w in t}
    left = {w: [1.0, 1.0] for w in share}
    for (a, b), n in arcs.items():
        left[a][0] -= (n - 0.75) / counts[a]
        left[a][1] -= share[b]

    def cost(a, b):
        return (arcs[a, b] - 0.75) / counts[a] if (a, b) in arcs else share[b] * left[a][0] / left[a][1]

    rows = backoff_lm.score_texts(docs, docs.where("doc_id % 2 = 0"), scratch_dir + "/a", held_words, held_pairs).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        own = tokens[r.doc_id]
        assert r.score == pytest.approx(sum(math.log10(cost(a, b)) for a, b in zip(own, own[1:])))
        assert r.n_known == sum(counts[w] > 0 for w in own[1:])


def test_toxicity_reads_all_of_a_text_without_spaces():
    """The texts are random characters and the insult is made up."""
    rng = np.random.default_rng(5)
    texts, label = [], np.arange(400) % 2
    for toxic in label:
        text = "".join(chr(0x4E00 + c) for c in rng.integers(0, 300, 120))
        at = rng.integers(20, 110)
        texts.append(text[:at] + "龘龖龗靐" * toxic + text[at:])
    model = toxicity.train(texts[:300], label[:300])
    windows = toxicity.WordWindows(*text_bytes(pa.array(texts[300:])))
    found = windows.most(windows.scores(model), 0.0) > 0
    assert (found == label[300:]).mean() > 0.95


def test_toxicity_learns_made_up_insults(spark, docs, empty):
    """The insult is a made-up word."""
    rng = np.random.default_rng(2)
    words = [f"word{k}" for k in range(60)]
    texts, labels = [], []
    for k in range(240):
        own = list(rng.choice(words, rng.integers(20, 200)))
        if k % 3 == 0:
            for at in rng.integers(0, len(own), 4):
                own[at] = "zorgblat"
        texts.append(" ".join(own))
        labels.append(int(k % 3 == 0))
    known = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = spark.createDataFrame([*enumerate(labels), (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(known.where("doc_id < 180"), marks)
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(known, model).collect()}
    assert np.mean([(found[k] >= 0.5) == labels[k] for k in range(180, 240)]) > 0.9
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(docs, model).where("doc_id in (3, 4)").collect())
    nothing = toxicity.fit_toxicity(empty, marks)
    assert toxicity.score_toxicity(docs, nothing).where("score < 0.5").count() == len(TEXTS)
