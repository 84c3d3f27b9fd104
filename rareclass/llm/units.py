"""Tokenizer ids for whole texts, encoding each distinct piece of text once per worker.

Byte-pair tokenizers first split a text at fixed patterns and never merge across a split.
So a text can be cut at places that are certain to be splits, each distinct piece encoded
once, and the ids of a text looked up piece by piece. Cuts are found on the bytes:

* between an ASCII letter, digit and other printable character, when neither is an
  apostrophe (which starts contractions such as ``'s``);
* around runs of ASCII white space; the last space of a run stays with the next word if the
  tokenizer keeps leading spaces.

Bytes of non-ASCII characters stay with their neighbours. A text with non-ASCII white space
or with a special token's string is one piece, so the encoder sees it whole.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pandas as pd

from rareclass.llm.merges import MergeTable
from rareclass.llm.textbytes import hash_spans, ragged

MAX_CACHED_UNITS = 2_000_000
MAX_CACHED_IDS = 16_000_000

_LETTER, _DIGIT, _OTHER, _GLUE, _SPACE = 1, 2, 4, 0, 8
_CLASS = np.full(256, _GLUE, np.uint8)
for _byte in range(128):
    _CLASS[_byte] = (_LETTER if chr(_byte).isalpha() else _DIGIT if chr(_byte).isdigit()
                     else _SPACE if _byte == 32 or 9 <= _byte <= 13 else _OTHER)
_CLASS[ord("'")] = _GLUE
_WIDE_SPACE = re.compile(b"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_WIDE_LEAD = np.zeros(256, bool)
_WIDE_LEAD[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def unit_starts(data: np.ndarray, offsets: np.ndarray, keep_space: bool, specials: list[bytes]) -> np.ndarray:
    """Where pieces begin that can be encoded apart from each other."""
    if not len(data):
        return np.zeros(0, np.int64)
    kind = _CLASS[data]
    before, here = kind[:-1], kind[1:]
    space = kind == _SPACE
    cut = np.zeros(len(data) + 1, bool)
    inner = cut[1:-1]
    np.not_equal(before, here, out=inner)
    inner &= (before != _GLUE) & (here != _GLUE)
    inner |= space[1:] & (before == _GLUE)
    if keep_space:
        inner[(data[:-1] == 32) & ~space[1:]] = False
        inner |= space[:-1] & ~space[1:] & (data[:-1] != 32)
        final = np.append(~space[1:], False)
        final[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = False
        inner |= space[:-1] & space[1:] & final[1:]
    else:
        inner |= space[:-1] & (here == _GLUE)
    odd = [m.start() for s in specials for m in re.finditer(re.escape(s), data)]
    if _WIDE_LEAD[data].any():
        odd += [m.start() for m in _WIDE_SPACE.finditer(data)]
    for text in np.unique(np.searchsorted(offsets, odd, "right") - 1) if odd else ():
        cut[offsets[text]:offsets[text + 1]] = False
    cut[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    return np.flatnonzero(cut[:-1])


class UnitEncoder:
    """Encodes texts by looking up pieces; ``encode_new`` turns unseen pieces into ids.

    ``encode_new`` takes a list of strings and returns their ids, flat, and the number of
    ids of each. The pieces seen so far are kept for later batches of the same worker and
    forgotten when there are too many; that changes speed only.
    """

    def __init__(self, encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 keep_space: bool, specials: list[str]):
        self.encode_new, self.keep_space = encode_new, keep_space
        self.specials = [s.encode() for s in specials]
        self._forget()

    def _forget(self) -> None:
        self.keys, self.codes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, hashes)
        at[at == len(self.keys)] = 0
        return at, (self.keys[at] == hashes if len(self.keys) else np.zeros(len(hashes), bool))

    def _learn(self, hashes: np.ndarray, units: list[str]) -> None:
        ids, counts = self.encode_new(units)
        counts = np.asarray(counts, np.int64)
        self.first = np.concatenate([self.first, len(self.pool) + np.cumsum(counts) - counts])
        self.codes = np.concatenate([self.codes, len(self.count) + np.arange(len(counts))])
        self.count = np.concatenate([self.count, counts])
        self.pool = np.concatenate([self.pool, np.asarray(ids, np.uint32)])
        keys = np.concatenate([self.keys, hashes])
        order = np.argsort(keys, kind="stable")
        self.keys, self.codes = keys[order], self.codes[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and their offsets."""
        starts = unit_starts(data, offsets, self.keep_space, self.specials)
        lengths = np.diff(np.append(starts, len(data)))
        which, unique = pd.factorize(hash_spans(data, starts, lengths))
        if len(self.keys) > MAX_CACHED_UNITS or len(self.pool) > MAX_CACHED_IDS:
            self._forget()
        at, known = self._known(unique)
        if not known.all():
            new = np.flatnonzero(~known)
            example = np.zeros(len(unique), np.int64)
            example[which[::-1]] = np.arange(len(which))[::-1]
            example, whole = example[new], data.tobytes()
            self._learn(unique[new], [whole[a:b].decode() for a, b in
                                      zip(starts[example].tolist(), (starts + lengths)[example].tolist())])
            at, _ = self._known(unique)
        code = self.codes[at][which] if len(which) else np.zeros(0, np.int64)
        counts = self.count[code]
        ids = self.pool[ragged(self.first[code], counts)]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return ids, ends[np.searchsorted(starts, offsets)]


_ENCODERS: dict[tuple[int, bool], UnitEncoder] = {}


def library_encoder(definition: str) -> UnitEncoder:
    """The worker's encoder for a tokenizer file's content, made once and then reused.

    Serves byte-level tokenizers that keep leading spaces and those that drop white space and
    case. Words of a-z only, the bulk of new pieces, are merged together; the library encodes
    the rest.
    """
    import os
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    key = (hash(definition), True)
    if key not in _ENCODERS:
        spec = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        table = MergeTable(spec)
        keeps = spec["normalizer"] is None and spec["pre_tokenizer"]["type"] == "ByteLevel"

        def encode_new(units: list[str]) -> tuple[np.ndarray, np.ndarray]:
            plain = np.array([u.isascii() and u[u[0] == " ":].isalpha() for u in units], bool)
            words = [u.encode() if keeps else u.lower().encode() for u, p in zip(units, plain) if p]
            parts, counts = [np.zeros(0, np.uint32)], np.zeros(len(units), np.int64)
            ids, counts[plain] = table.merge_together(words) if words else (parts[0], 0)
            others = np.flatnonzero(~plain)
            for low in range(0, len(others), 4096):
                batch = others[low:low + 4096].tolist()
                found = [e.ids for e in tokenizer.encode_batch_fast([units[k] for k in batch], add_special_tokens=False)]
                counts[batch] = [len(f) for f in found]
                parts.append(np.array([i for f in found for i in f], np.uint32))
            out = np.empty(counts.sum(), np.uint32)
            mine = np.repeat(plain, counts)
            out[mine], out[~mine] = ids, np.concatenate(parts)
            return out, counts

        _ENCODERS[key] = UnitEncoder(encode_new, keeps, [t["content"] for t in spec["added_tokens"]])
    return _ENCODERS[key]
