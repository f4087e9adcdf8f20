"""Byte-level BPE by the last token of every prefix, for tables of texts and for texts that change.

Every prefix of a text has one encoding, and so one last token. It is the token
that ends there and follows the last token of the prefix before it as merging
the two together would leave them. These last tokens are found from left to
right and kept, so appended bytes continue where the text ended, and after an
edit only the prefixes near it are looked at again.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.llm.pieces import PieceCache
from clicklens.llm.text_arrays import blocks

#: What byte-level BPE encodes on its own: contractions, words, numbers, signs and spaces.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters behind a match that decide where it ends.
_AHEAD = 2
#: Pairs of tokens that are remembered before a worker starts anew; bounds its memory.
_PAIRS = 2_000_000


class Vocabulary:
    """Tokens by rank, and the last tokens of prefixes."""

    def __init__(self, ranks: dict[bytes, int]):
        import ahocorasick
        import regex

        self.split = regex.compile(SPLIT)
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._ends = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._ends.add_word(token.decode("latin-1"), (rank, len(token)))
        self._ends.make_automaton()
        self._follows: dict[tuple[int | None, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """The plain encoding of a few bytes: neighbours of the lowest rank are merged until none are left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks) << 8), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ranks) << 8:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def follows(self, before: int | None, token: int) -> bool:
        """Whether a token can come after another (or first, after none) in an encoding."""
        key = (before, token)
        if (known := self._follows.get(key)) is None:
            if len(self._follows) >= _PAIRS:
                self._follows.clear()
            alone = [token] if before is None else [before, token]
            known = self._follows[key] = self.merge(b"".join(self.tokens[t] for t in alone)) == alone
        return known

    def last_tokens(self, data: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of each prefix of ``data``; ``known`` are those of its first prefixes."""
        last = list(known or [])
        begin, n, learnt = max(0, len(last) + 1 - self.longest), len(last), self._follows.get
        # The tokens that end at a byte come one after another; the one that fits is the only one.
        for end, (token, length) in self._ends.iter(data[begin:].decode("latin-1")):
            if end + begin == n:
                before = last[n - length] if length <= n else None
                fits = learnt((before, token))
                if fits or fits is None and self.follows(before, token):
                    last.append(token)
                    n += 1
        if n != len(data):
            raise ValueError("the vocabulary lacks a byte of the text")
        return last

    def ids(self, last: list[int]) -> list[int]:
        """The encoding that ends in the last of the given tokens."""
        found, at = [], len(last)
        while at:
            found.append(last[at - 1])
            at -= len(self.tokens[last[at - 1]])
        return found[::-1]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [[i for match in self.split.findall(text) for i in self.ids(self.last_tokens(match.encode()))] for text in texts]


@lru_cache(maxsize=2)
def read_vocabulary(path: str) -> Vocabulary:
    """A rank file: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


@lru_cache(maxsize=1)
def _cache(path: str) -> PieceCache:
    """The ids of pieces that a worker has met, kept from task to task."""
    return PieceCache(read_vocabulary(path).encode)


class EditableText:
    """A text with its token ids, which stay exact while it is edited; only what an edit touches is encoded again."""

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self.vocabulary, self.text = vocabulary, ""
        self._starts: list[int] = []
        self._last: list[list[int]] = []
        self.replace(0, 0, text)

    @property
    def ids(self) -> list[int]:
        return [i for last in self._last for i in self.vocabulary.ids(last)]

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``."""
        old, shift = self.text, len(new) - (end - start)
        self.text = old[:start] + new + old[end:]
        bounds = [*self._starts, len(old)]
        # Matches that end well before the edit stay as they are.
        kept = max(0, bisect_left(bounds, start - _AHEAD + 1) - 1)
        starts, lasts, rest = [], [], len(self._starts)
        for match in self.vocabulary.split.finditer(self.text, pos=bounds[kept]):
            at = match.start()
            if at >= start + len(new):
                same = bisect_left(self._starts, at - shift)
                if same < len(self._starts) and self._starts[same] == at - shift:
                    rest = same  # from here on the text splits as before
                    break
            starts.append(at)
            lasts.append(self.vocabulary.last_tokens(match[0].encode(), self._known(at, match[0], old, bounds)))
        self._starts = [*self._starts[:kept], *starts, *(s + shift for s in self._starts[rest:])]
        self._last = [*self._last[:kept], *lasts, *self._last[rest:]]

    def _known(self, at: int, match: str, old: str, bounds: list[int]) -> list[int]:
        """Last tokens of the bytes that a match shares with what began at its place before."""
        n = bisect_left(self._starts, at)
        if n == len(self._starts) or self._starts[n] != at:
            return []
        return self._last[n][: len(commonprefix([match, old[at : bounds[n + 1]]]).encode())]


def encode_texts(docs: DataFrame, ranks_path: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of every text as the list ``ids``, one row per input row.

    ``ranks_path`` names a rank file, at the same path on every machine. Each
    match of ``SPLIT`` is encoded on its own; special tokens are ordinary text.
    Workers keep the ids of what they have encoded, so a word that repeats is
    looked up. Null and empty texts have no ids. Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _cache(ranks_path)
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(1)):
                ids, before = cache.text_ids(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:end], lists], ["id", "ids"])

    schema = T.StructType([T.StructField("id", rows.schema["id"].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def decode_ids(rows: DataFrame, ranks_path: str, *, ids_column: str = "ids") -> DataFrame:
    """Put the bytes that the token ids of a column stand for in its place.

    Null stays null. An id that is not in the vocabulary is an error. All other
    columns stay as they are.
    """
    at = rows.columns.index(ids_column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = read_vocabulary(ranks_path).tokens.__getitem__
        for batch in batches:
            texts = [None if ids.values is None else b"".join(map(tokens, np.asarray(ids.values).tolist())) for ids in batch.column(at)]
            yield batch.set_column(at, ids_column, pa.array(texts, pa.binary()))

    fields = [T.StructField(ids_column, T.BinaryType()) if i == at else field for i, field in enumerate(rows.schema)]
    return rows.mapInArrow(decode, T.StructType(fields))
