"""Merge tables of byte-level BPE tokenizer files."""

from __future__ import annotations

import numpy as np

_NEVER = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the rest follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class MergeTable:
    """Byte ids and merge ranks; ``spec`` is a tokenizer file's parsed content."""

    def __init__(self, spec: dict):
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.byte_id, self.last_id = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.byte_id[byte], self.last_id[byte] = vocab[letter], vocab[letter + suffix]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], np.int64)
        self.right = np.array([vocab[b] for _, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        keys = (self.left << 32) | self.right
        self.rank_of = np.argsort(keys, kind="stable")
        self.pair_keys = keys[self.rank_of]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, -1 if they never merge."""
        keys = (left << 32) | right
        at = np.searchsorted(self.pair_keys, keys)
        at[at == len(self.pair_keys)] = 0
        return np.where(self.pair_keys[at] == keys, self.rank_of[at], -1)

    def merge_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty words, flat, and how many each has. In every round each word
        merges all places of its pair of lowest rank."""
        lengths = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), lengths)
        last = np.cumsum(lengths) - 1
        symbol = self.byte_id[data]
        symbol[last] = self.last_id[data[last]]

        def rank(at: np.ndarray) -> np.ndarray:
            found = self.ranks(symbol[at], symbol[np.minimum(at + 1, len(symbol) - 1)])
            inside = (at + 1 < len(symbol)) & (word[np.minimum(at + 1, len(word) - 1)] == word[at])
            return np.where(inside & (found >= 0), found, _NEVER)

        ranks = rank(np.arange(len(symbol)))
        while len(symbol):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(word))))
            hit = np.flatnonzero((ranks == least) & (least != _NEVER))
            if not len(hit):
                break
            index = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(np.append(False, np.diff(hit) == 1), 0, index))
            hit = hit[(index - run) % 2 == 0]
            symbol[hit] = self.merged[ranks[hit]]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            moved = (np.cumsum(keep) - 1)[hit]
            symbol, word, ranks = symbol[keep], word[keep], ranks[keep]
            changed = np.unique(np.concatenate([moved, moved[moved > 0] - 1]))
            ranks[changed] = rank(changed)
        return symbol.astype(np.uint32), np.bincount(word, minlength=len(words))
