"""Token ids of whole texts from a per-worker cache of encoded pieces.

A text is cut before every space that follows a character other than white
space. Neither byte-level BPE nor the word-piece BPE models joins tokens over
such a cut, so the tokens of a text are those of its pieces. Each distinct
piece goes through the tokenizer once per worker; repeats are array lookups.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

from clicklens.llm.text_arrays import run_hashes

#: Pieces a worker keeps before it starts anew; bounds its memory.
CACHE_PIECES = 1_000_000

_ASCII_SPACE = np.zeros(256, bool)
_ASCII_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _ends_in_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character that ends before each position is white space of Unicode."""
    before = np.concatenate([np.zeros(3, np.uint8), data])
    a, b, c = before[at + 2], before[at + 1], before[at]
    if not (a >= 0x80).any():
        return _ASCII_SPACE[a]
    wide = (b == 0xC2) & ((a == 0x85) | (a == 0xA0))
    wide |= (c == 0xE2) & (b == 0x80) & ((a <= 0x8A) | (a == 0xA8) | (a == 0xA9) | (a == 0xAF)) & (a >= 0x80)
    wide |= ((c == 0xE2) & (b == 0x81) & (a == 0x9F)) | ((c == 0xE1) & (b == 0x9A) & (a == 0x80)) | ((c == 0xE3) & (b == 0x80) & (a == 0x80))
    return _ASCII_SPACE[a] | wide


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the pieces of all texts, and the pieces before each text."""
    spaces = np.flatnonzero(data == 32)
    begins = np.zeros(len(data), bool)
    begins[spaces[~_ends_in_space(data, spaces)]] = True
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)


class PieceCache:
    """Token ids of pieces, found by the 64-bit hash of their bytes."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = CACHE_PIECES):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ends, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def slots_of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The slot of every piece; those not seen before are encoded first."""
        codes, distinct = pd.factorize(run_hashes(data, starts, ends))
        first = np.full(len(distinct), len(codes), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        if len(self.keys) + len(distinct) > self.limit:
            self._clear()
        at = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
        known = self.keys[at] == distinct if len(self.keys) else np.zeros(len(distinct), bool)
        new = np.flatnonzero(~known)
        if len(new):
            raw, f = data.tobytes(), first[new]
            lists = self.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[f].tolist(), ends[f].tolist(), strict=True)])
            lengths = np.fromiter(map(len, lists), np.int64, len(lists))
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in lists for i in x), np.uint32, int(lengths.sum()))])
            slots = np.arange(len(self.ends) - 1, len(self.ends) - 1 + len(new))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
            keys, slots = np.concatenate([self.keys, distinct[new]]), np.concatenate([self.slots, slots])
            order = np.argsort(keys, kind="stable")
            self.keys, self.slots = keys[order], slots[order]
            at = np.searchsorted(self.keys, distinct)
        return self.slots[at][codes]

    def text_ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a block of texts, and the ids before each text."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts, ends, before = cut(data, offsets)
        slots = self.slots_of(data, starts, ends)
        lengths = np.diff(self.ends)[slots]
        first = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[np.arange(first[-1]) + np.repeat(self.ends[slots] - first[:-1], lengths)], first[before]


def byte_bpe_encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """Encode pieces as the ``tokenizers`` file at ``path`` does, special strings in texts included.

    When the file's merges rank like its ids, as in the usual byte-level BPE
    files, the merges run in tiktoken, which is several times faster; the ids
    are the same. Any other file, and every piece that holds a special string,
    goes through ``tokenizers`` itself.
    """
    import json

    import tiktoken
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def plain(pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec.get("pre_tokenizer") or {}
    if spec["model"]["type"] != "BPE" or spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        return plain
    # Byte-level files write a byte as a printable character: itself if it is printable, else the next one from U+0100 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
    merged = [vocab.get("".join(m.split(" ") if isinstance(m, str) else m)) for m in spec["model"]["merges"]]
    if None in merged or any(a >= b for a, b in zip(merged, merged[1:], strict=False)) or any(c not in byte_of for t in vocab for c in t):
        return plain
    # The words, numbers, signs and spaces that byte-level BPE keeps apart.
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    fast = tiktoken.Encoding(f"bpe-{base64.b16encode(os.urandom(4)).decode()}", pat_str=pattern, mergeable_ranks={bytes(byte_of[c] for c in t): i for t, i in vocab.items()}, special_tokens={})

    def encode(pieces: list[str]) -> list[list[int]]:
        out = list(map(fast.encode_ordinary, pieces))
        odd = [i for i, p in enumerate(pieces) if any(s in p for s in special)]
        for i, ids in zip(odd, plain([pieces[i] for i in odd]), strict=True):
            out[i] = ids
        return out

    return encode


def batch_of(columns: dict[str, object], schema: pa.Schema) -> pa.RecordBatch:
    """A record batch of the given arrays in the order and types of ``schema``."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)
