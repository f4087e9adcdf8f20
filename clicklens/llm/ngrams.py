"""Log probabilities of texts from an interpolated modified Kneser-Ney trigram model.

The model is counted over sorted arrays instead of one row for each n-gram.
Words get numbers by the order of their hashes. Every task merges its own
trigrams before they are shuffled, in compressed pieces for ranges of the
middle word: all that a pair of words needs to know, both as what comes before
a word and as the end of longer runs, then lies in one range. The trigrams of a
very frequent middle word are spread over all ranges, and what they say about
pairs is added up in one more step.

Each range becomes tables of sorted hashes in the shared folder, which the
scoring tasks map into memory. A table keeps 40 bits of a hash, so about one in
a million n-grams that were never seen is taken for one that was. N-grams seen
once, by far the most, are kept as hashes without a count.

A text is its words and an end; the end also stands twice before the first word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm import shared_arrays
from clicklens.llm.pieces import batch_of
from clicklens.llm.text_arrays import LOWER, NOT_SPACE, blocks, mix, run_hashes, runs
from clicklens.session import new_run_dir

#: Bytes of text for each hash range, and the fewest ranges.
RANGE_BYTES, LEAST_RANGES = 16 << 20, 64
#: Bytes of text that are scored at once; more would need more memory and save little time.
SCORED_BYTES = 4 << 20
#: Distinct entries that a task gathers before it merges them.
_MERGE_AT = 2_000_000
#: Stands for the end of a text among the hashes of words.
_END = np.uint64(0x517CC1B727220A95)

_COUNTED = pa.schema([("range", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
_PIECES = pa.schema([("range", pa.int32()), ("piece", pa.binary())])
#: What the steps hand on: counts of words ("words") and of pairs ("before", "end") for a range, and sums.
_FOLLOWED = pa.schema([("kind", pa.string()), ("range", pa.int32()), ("piece", pa.binary()), ("sums", pa.list_(pa.int64()))])
_FOLLOWED_SQL = "kind string, range int, piece binary, sums array<long>"


class Model(NamedTuple):
    folder: str
    bits: int
    first: np.ndarray  # number of the first word of each range; all words, last
    tokens: int
    hot: np.ndarray  # numbers of the very frequent words, sorted
    hot_followers: np.ndarray  # for each of them what ``followers`` holds for other words
    discounts: np.ndarray  # of trigrams seen once, twice, more often
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    pairs: int  # distinct ones
    held_back: float  # what the discounts take from the words' own counts


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the tokens of all texts, each text with its end, and the tokens before each text."""
    low = LOWER[data]
    starts, ends, before = runs(low, offsets, NOT_SPACE)
    after = before + np.arange(len(before))
    out = np.full(after[-1], _END)
    out[np.arange(len(starts)) + np.repeat(np.arange(len(before) - 1), np.diff(before))] = run_hashes(low, starts, ends)
    return out, after


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    key, count = np.concatenate(keys), np.concatenate(counts)
    if not len(key):
        return key, count
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return key[first], np.add.reduceat(count[order], first)


def _cut(ranges: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by range, the ranges that occur, and where each range starts."""
    order = np.argsort(ranges.astype(np.min_scalar_type(n)), kind="stable")
    at = np.concatenate([[0], np.cumsum(np.bincount(ranges, minlength=n))])
    return order, np.flatnonzero(np.diff(at)), at


def _count_words(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the words of all texts of a task and hand the sums over in one piece for each range."""

    def pieces(key: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
        _, filled, at = _cut((key >> np.uint64(64 - bits)).astype(np.int64), 1 << bits)
        small = count.astype("<u4")
        return batch_of({"range": filled, "keys": [key[at[i] : at[i + 1]].tobytes() for i in filled], "counts": [small[at[i] : at[i + 1]].tobytes() for i in filled]}, _COUNTED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held, merged = [], [], 0, 0
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                key, n = np.unique(token_hashes(data, offsets)[0], return_counts=True)
                keys.append(key)
                counts.append(n)
                held += len(key)
                if held > merged + _MERGE_AT:
                    key, n = _merged(keys, counts)
                    if len(key) > 2 * _MERGE_AT:
                        yield pieces(key, n)
                        keys, counts, held, merged = [], [], 0, 0
                    else:
                        keys, counts, held, merged = [key], [n], len(key), len(key)
        if keys:
            yield pieces(*_merged(keys, counts))

    return count


def _squeezed(columns: np.ndarray) -> bytes:
    """Rows of 32-bit numbers, compressed with like bytes side by side."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(columns.astype("<u4").view(np.uint8).T).tobytes())


def _unsqueezed(piece: bytes, width: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.ZstdDecompressor().decompress(piece), np.uint8).reshape(4 * width, -1).T).view("<u4")


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)


def _triple_hashes(u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
    return mix(mix(_joined(u, v)) + w.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the sums of their values, and a row of each key."""
    order = np.argsort(keys)
    key = keys[order]
    last = np.flatnonzero(np.concatenate([key[1:] != key[:-1], np.ones(min(len(key), 1), bool)]))
    # Differences of running sums: much faster than adding up many short runs one by one.
    sums = np.cumsum(values.take(order, axis=0), axis=0, dtype=np.int64).take(last, axis=0)
    sums[1:] -= sums[:-1].copy()
    return key[last], sums, order[last]


def _merged_triples(triples: list[np.ndarray]) -> np.ndarray:
    """Rows of three word numbers and a count, each three only once."""
    rows = np.concatenate(triples)
    _, counts, at = _summed(_triple_hashes(rows[:, 0], rows[:, 1], rows[:, 2]), rows[:, 3])
    rows = rows.take(at, axis=0)
    rows[:, 3] = counts
    return rows


def _earlier(after: np.ndarray, steps: int) -> np.ndarray:
    """The place of the token that many steps before each one; before its first token a text has its end."""
    sizes = np.diff(after)
    at = np.arange(after[-1]) - steps
    return np.where(at < np.repeat(after[:-1], sizes), np.repeat(after[1:] - 1, sizes), at)


def _group(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    def arrays(column: str, dtype: str) -> list[np.ndarray]:
        return [np.frombuffer(x, dtype) for x in table[column].to_pylist()]

    return table["range"][0].as_py(), *_merged(arrays("keys", "<u8"), [x.astype(np.int64) for x in arrays("counts", "<u4")])


def _of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _discounts(n: np.ndarray) -> np.ndarray:
    """The modified Kneser-Ney discounts from how many entries have count 1, 2, 3 and 4."""
    if (n == 0).any():
        return np.array([0.5, 1.0, 1.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0.05, [0.95, 1.9, 2.9])


class Words:
    """Looks up words of a text block in the arrays of all ranges."""

    def __init__(self, folder: str, bits: int, first: np.ndarray):
        self.folder, self.bits, self.first = folder, bits, first

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of sorted distinct hashes; -1 for words that were never counted."""
        out = np.full(len(hashes), -1, np.int64)
        at = np.searchsorted(hashes >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1).astype(np.uint64))
        for r in np.flatnonzero(np.diff(at)):
            known = shared_arrays.read(self.folder, f"words-{r}", "<u8")
            if len(known):
                mine = hashes[at[r] : at[r + 1]]
                place = np.minimum(np.searchsorted(known, mine), len(known) - 1)
                out[at[r] : at[r + 1]] = np.where(known[place] == mine, self.first[r] + place, -1)
        return out

    def values(self, name: str, numbers: np.ndarray, dtype: str, width: int = 1) -> np.ndarray:
        """What the array ``name`` holds for sorted word numbers; zeros for -1."""
        out = np.zeros((len(numbers), width), dtype)
        at = np.searchsorted(numbers, self.first)
        for r in np.flatnonzero(np.diff(at)):
            held = shared_arrays.read(self.folder, f"{name}-{r}", dtype)
            if len(held):
                out[at[r] : at[r + 1]] = held.reshape(-1, width)[numbers[at[r] : at[r + 1]] - self.first[r]]
        return out if width > 1 else out[:, 0]


class Places(NamedTuple):
    """Which range holds an n-gram: that of its middle word, or one by its own hash if that word is very frequent."""

    first: np.ndarray
    hot: np.ndarray
    bits: int

    def is_hot(self, words: np.ndarray) -> np.ndarray:
        return self.hot[np.minimum(np.searchsorted(self.hot, words), len(self.hot) - 1)] == words if len(self.hot) else np.zeros(len(words), bool)

    def by_hash(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(8)).astype(np.int64) & ((1 << self.bits) - 1)

    def of(self, middle: np.ndarray, hashes: np.ndarray, shift: int = 0) -> np.ndarray:
        """``shift`` is added for very frequent words: tables of pairs are made apart for them."""
        own = np.searchsorted(self.first, middle, "right") - 1
        return np.where(self.is_hot(middle), self.by_hash(hashes) + shift, own)


def _save_table(folder: str, name: str, hashes: np.ndarray, values: np.ndarray, once: np.ndarray) -> None:
    """Write sorted hashes with their values, then those for which ``once`` holds without any."""
    if len(values) and values.max() >= 1 << 32:
        raise ValueError("an n-gram occurs more than 2^32 times")
    if (hashes[1:] < hashes[:-1]).any():
        order = np.argsort(hashes)
        hashes, values, once = hashes[order], values.take(order, axis=0), once[order]
    main, check = (hashes >> np.uint64(32)).astype("<u4"), hashes.astype(np.uint8)
    parts = [np.array([(~once).sum(), once.sum()], "<u4"), main[~once], values[~once].astype("<u4"), main[once], check[~once], check[once]]
    shared_arrays.write(folder, name, np.concatenate([np.ascontiguousarray(x).reshape(-1).view(np.uint8) for x in parts]))


def _find(main: np.ndarray, check: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted hash among the sorted ones, or -1."""
    key, low = (wanted >> np.uint64(32)).astype("<u4"), wanted.astype(np.uint8)
    at, found = np.searchsorted(main, key), np.full(len(wanted), -1, np.int64)
    left = np.flatnonzero(at < len(main))
    while len(left := left[main[at[left]] == key[left]]):
        same = check[at[left]] == low[left]
        found[left[same]] = at[left[same]]
        left = left[~same]
        at[left] += 1
        left = left[at[left] < len(main)]
    return found


def _look_up(folder: str, name: str, places: np.ndarray, hashes: np.ndarray, width: int = 1) -> np.ndarray:
    """The values of n-grams in their tables: ones for those kept without values, zeros for unknown ones."""
    if not len(hashes):
        return np.zeros((0, width) if width > 1 else 0)
    # Each n-gram is looked up once. Sorted hashes are found much faster, as neighbours lie close together.
    order = np.argsort(hashes)
    key = hashes[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    by_place, filled, at = _cut(places[order[new]], int(places.max()) + 1)
    distinct = key[new][by_place]
    values = np.zeros((len(distinct), width))
    for place in filled:
        held = np.asarray(shared_arrays.read(folder, f"{name}-{place}", "u1"))
        if not len(held):
            continue
        wanted, out = distinct[at[place] : at[place + 1]], values[at[place] : at[place + 1]]
        more, once = map(int, held[:8].view("<u4"))
        numbers = held[8 : 8 + 4 * (more * (1 + width) + once)].view("<u4")
        check = held[8 + numbers.nbytes :]
        found = _find(numbers[:more], check[:more], wanted)
        out[found >= 0] = numbers[more : more * (1 + width)].reshape(-1, width).take(found[found >= 0], axis=0)
        rest = np.flatnonzero(found < 0)
        out[rest[_find(numbers[more * (1 + width) :], check[more:], wanted[rest]) >= 0]] = 1
    sorted_values, out = np.empty_like(values), np.empty((len(hashes), width))
    sorted_values[by_place] = values
    out[order] = sorted_values.take(np.cumsum(new) - 1, axis=0)
    return out if width > 1 else out[:, 0]


def train(texts: DataFrame, *, text_column: str = "text") -> Model:
    """Count a model of all texts; its arrays lie in a new folder of ``spark.checkpoint.dir``."""
    spark = texts.sparkSession
    texts = texts.select(F.col(text_column).cast("string").alias("text"))
    folder = new_run_dir(spark, "ngrams")
    arrays = f"{shared_arrays.qualified(spark, folder)}/arrays"
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = math.ceil(math.log2(max(LEAST_RANGES, size / RANGE_BYTES)))

    def save_words(table: pa.Table) -> pa.Table:
        r, keys, counts = _group(table)
        shared_arrays.write(arrays, f"words-{r}", keys.astype("<u8"))
        shared_arrays.write(arrays, f"counts-{r}", counts.astype("<i8"))
        often = np.argsort(-counts, kind="stable")[:4]
        return pa.table({"range": pa.array([r], pa.int32()), "words": [len(keys)], "tokens": [int(counts.sum())], "top": [often.tolist()], "uses": [counts[often].tolist()]})

    words = texts.mapInArrow(_count_words(bits), "range int, keys binary, counts binary")
    # One small row for each range.
    found = words.groupBy("range").applyInArrow(save_words, "range int, words long, tokens long, top array<long>, uses array<long>").toPandas()
    sizes = np.zeros(1 << bits, np.int64)
    sizes[found["range"]] = found["words"]
    first, tokens = np.concatenate([[0], np.cumsum(sizes)]), int(found["tokens"].sum())
    if first[-1] >= 1 << 32:
        raise ValueError("more than 2^32 distinct words")
    # A word with more tokens than a range has on average is spread; there are fewer such words than ranges.
    hot = np.array(sorted(first[r] + i for r, top, uses in zip(found["range"], found["top"], found["uses"], strict=True) for i, n in zip(top, uses, strict=True) if n > tokens >> bits), np.int64)
    shared = spark.sparkContext.broadcast((Words(arrays, bits, first), Places(first, hot, bits)))

    def pieces(rows: np.ndarray) -> pa.RecordBatch:
        places = shared.value[1].of(rows[:, 1].astype(np.int64), _triple_hashes(rows[:, 0], rows[:, 1], rows[:, 2]))
        by_pair = np.argsort(_joined(rows[:, 1], rows[:, 0]))
        by_place, filled, at = _cut(places[by_pair], 1 << bits)
        order = by_pair[by_place]
        return batch_of({"range": filled, "piece": [_squeezed(rows.take(order[at[i] : at[i + 1]], axis=0)) for i in filled]}, _PIECES)

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        triples, held, merged = [], 0, 0
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                hashes, after = token_hashes(data, offsets)
                codes, distinct = _distinct(hashes)
                w = shared.value[0].numbers(distinct)[codes].astype("<u4")
                triples.append(np.column_stack([w[_earlier(after, 2)], w[_earlier(after, 1)], w, np.ones_like(w)]))
                held += len(triples[-1])
                if held > merged + _MERGE_AT:
                    triples = [_merged_triples(triples)]
                    held = merged = len(triples[0])
                    if held > 2 * _MERGE_AT:
                        yield pieces(triples[0])
                        triples, held, merged = [], 0, 0
        if triples:
            yield pieces(_merged_triples(triples))

    def keep_pairs(place: int, before: np.ndarray, uses: np.ndarray, ends: np.ndarray, preceded: np.ndarray) -> list[dict]:
        """Write tables of whole pairs; hand on which words end them, and how many pairs have which count."""
        end = shared.value[0].numbers(np.array([_END]))[0]
        # A pair used once is known from the other table. Only the two ends before a text are not.
        kept = (uses[:, 0] > 1) | (before == _joined(end, end))
        _save_table(arrays, f"before-{place}", mix(before[kept]), uses[kept], np.zeros(kept.sum(), bool))
        _save_table(arrays, f"end-{place}", mix(ends), preceded, preceded == 1)
        words, n = np.unique(ends & np.uint64(0xFFFFFFFF), return_counts=True)
        order, filled, at = _cut(np.searchsorted(first, words.astype(np.int64), "right") - 1, 1 << bits)
        rows = [{"kind": "words", "range": i, "piece": _squeezed(np.column_stack([words, n])[order[at[i] : at[i + 1]]])} for i in filled]
        return [*rows, {"kind": "pairs", "sums": [len(ends), *_of_counts(preceded)]}]

    def followers(words: np.ndarray, preceded: np.ndarray, n: int) -> np.ndarray:
        """For each word the sum of its pairs' counts, and how many have count 1, 2 and more."""
        kinds = np.bincount(words * 3 + np.minimum(preceded, 3) - 1, minlength=3 * n).reshape(-1, 3)
        return np.column_stack([np.bincount(words, preceded, minlength=n).astype(np.int64), kinds])

    def save_triples(table: pa.Table) -> pa.Table:
        r, (_, places) = table["range"][0].as_py(), shared.value
        u, v, w, counts = _merged_triples([_unsqueezed(x.as_py(), 4) for x in table["piece"]]).T.astype(np.int64)
        _save_table(arrays, f"triples-{r}", _triple_hashes(u, v, w), counts, counts == 1)
        before, uses, _ = _summed(_joined(u, v), np.column_stack([counts, counts == 1, counts == 2, counts > 2]))
        ends, preceded = np.unique(_joined(v, w), return_counts=True)
        spread, spread_ends = places.is_hot((before & np.uint64(0xFFFFFFFF)).astype(np.int64)), places.is_hot((ends >> np.uint64(32)).astype(np.int64))
        rows = keep_pairs(r, before[~spread], uses[~spread], ends[~spread_ends], preceded[~spread_ends])
        own = (ends[~spread_ends] >> np.uint64(32)).astype(np.int64) - first[r]
        shared_arrays.write(arrays, f"followers-{r}", followers(own, preceded[~spread_ends], first[r + 1] - first[r]).astype("<u4"))
        for kind, keys, values in (("before", before[spread], uses[spread]), ("end", ends[spread_ends], preceded[spread_ends][:, None])):
            order, filled, at = _cut(places.by_hash(mix(keys)), 1 << bits)
            whole = np.column_stack([keys.view("<u4").reshape(-1, 2), values]).take(order, axis=0)
            rows += [{"kind": kind, "range": i, "piece": _squeezed(whole[at[i] : at[i + 1]])} for i in filled]
        return pa.Table.from_pylist([*rows, {"kind": "triples", "sums": _of_counts(counts)}], _FOLLOWED)

    def save_spread(table: pa.Table) -> pa.Table:
        r, hot = table["range"][0].as_py(), shared.value[1].hot

        def sums(kind: str, width: int) -> tuple[np.ndarray, np.ndarray]:
            found = [_unsqueezed(p, 2 + width) for k, p in zip(table["kind"].to_pylist(), table["piece"].to_pylist(), strict=True) if k == kind]
            rows = np.concatenate([np.zeros((0, 2 + width), "<u4"), *found])
            return _summed(np.ascontiguousarray(rows[:, :2]).view("<u8")[:, 0], rows[:, 2:].astype(np.int64))[:2]

        (before, uses), (ends, preceded) = sums("before", 4), sums("end", 1)
        rows = keep_pairs((1 << bits) + r, before, uses, ends, preceded[:, 0])
        of_hot = followers(np.searchsorted(hot, (ends >> np.uint64(32)).astype(np.int64)), preceded[:, 0], len(hot))
        return pa.Table.from_pylist([*rows, *({"kind": "hot", "sums": [i, *map(int, of_hot[i])]} for i in np.flatnonzero(of_hot[:, 0]))], _FOLLOWED)

    texts.mapInArrow(count_triples, "range int, piece binary").groupBy("range").applyInArrow(save_triples, _FOLLOWED_SQL).write.parquet(f"{folder}/followed")
    followed = spark.read.parquet(f"{folder}/followed")
    followed.where("kind in ('before', 'end')").groupBy("range").applyInArrow(save_spread, _FOLLOWED_SQL).write.parquet(f"{folder}/spread")
    followed = followed.unionByName(spark.read.parquet(f"{folder}/spread"))

    def save_uses(table: pa.Table) -> pa.Table:
        r = table["range"][0].as_py()
        held = np.zeros(first[r + 1] - first[r], np.int64)
        for piece in table["piece"]:
            words, n = _unsqueezed(piece.as_py(), 2).T.astype(np.int64)
            held[words - first[r]] += n
        shared_arrays.write(arrays, f"preceded-{r}", held.astype("<u4"))
        return pa.table({"sums": pa.array([[*_of_counts(held[held > 0]), int((held > 0).sum())]], pa.list_(pa.int64()))})

    def added(sums: DataFrame, n: int) -> np.ndarray:
        row = sums.agg(*[F.sum(F.col("sums")[i]) for i in range(n)]).first()
        return np.array([x or 0 for x in row], np.float64)

    of_triples, of_pairs = added(followed.where("kind = 'triples'"), 4), added(followed.where("kind = 'pairs'"), 5)
    of_words = added(followed.where("kind = 'words'").groupBy("range").applyInArrow(save_uses, "sums array<long>"), 5)
    hot_followers = np.zeros((len(hot), 4))
    for i, *n in followed.where("kind = 'hot'").groupBy(F.col("sums")[0]).agg(*[F.sum(F.col("sums")[k]) for k in (1, 2, 3, 4)]).collect():
        hot_followers[i] = n
    for_words = _discounts(of_words[:4])
    held_back = float(for_words @ [of_words[0], of_words[1], of_words[4] - of_words[0] - of_words[1]])
    return Model(arrays, bits, first, tokens, hot, hot_followers, _discounts(of_triples), _discounts(of_pairs[1:]), for_words, int(of_pairs[0]), held_back)


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes and the place of each hash among them."""
    codes, distinct = pd.factorize(hashes)
    order = np.argsort(distinct)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return rank[codes], distinct[order]


def token_scores(model: Model, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's probability after the two before it, its count in training, and the tokens before each text."""
    hashes, after = token_hashes(data, offsets)
    codes, distinct = _distinct(hashes)
    words = Words(model.folder, model.bits, model.first)
    numbers, n_words = words.numbers(distinct), int(model.first[-1])
    known = np.flatnonzero(numbers >= 0)

    def held(name: str, dtype: str, width: int = 1) -> np.ndarray:
        out = np.zeros((len(distinct), width) if width > 1 else len(distinct), np.float64)
        out[known] = words.values(name, numbers[known], dtype, width)
        return out

    counts, preceded, followers = held("counts", "<i8"), held("preceded", "<u4"), held("followers", "<u4", 4)
    if len(model.hot):
        at = np.minimum(np.searchsorted(model.hot, numbers), len(model.hot) - 1)
        followers = np.where((model.hot[at] == numbers)[:, None], model.hot_followers[at], followers)

    # Words on their own: the share of distinct pairs that end in them; what is held back goes to all words and one unknown alike.
    total = max(model.pairs, 1)
    alone = _kept(preceded, model.word_discounts) / total + (model.held_back / total if model.pairs else 1) / (n_words + 1)

    token, places, spread = numbers[codes], Places(model.first, model.hot, model.bits), 1 << model.bits
    one, two = _earlier(after, 1), _earlier(after, 2)
    u, v = token[two], token[one]

    # After one word: pairs count by how many different words stand before them.
    ends = np.zeros(len(token))
    able = np.flatnonzero((token >= 0) & (v >= 0))
    hashes = mix(_joined(v[able], token[able]))
    ends[able] = _look_up(model.folder, "end", places.of(v[able], hashes, spread), hashes)
    uses = np.maximum(followers[:, 0], 1)
    back = np.where(followers[:, 0] > 0, followers[:, 1:] @ model.pair_discounts / uses, 1)
    chance = _kept(ends, model.pair_discounts) / uses[codes[one]] + back[codes[one]] * alone[codes]

    # After two words.
    before = np.zeros((len(token), 4))
    able = np.flatnonzero((u >= 0) & (v >= 0))
    hashes = mix(_joined(u[able], v[able]))
    before[able] = _look_up(model.folder, "before", places.of(v[able], hashes, spread), hashes, 4)
    inside = np.ones(len(token), bool)
    inside[after[:-1]] = False
    before[inside & (before[:, 0] == 0) & (ends[one] > 0)] = 1, 1, 0, 0
    seen = np.zeros(len(token))
    able = np.flatnonzero((before[:, 0] > 0) & (ends > 0))
    hashes = _triple_hashes(u[able], v[able], token[able])
    seen[able] = _look_up(model.folder, "triples", places.of(v[able], hashes), hashes)
    uses = np.maximum(before[:, 0], 1)
    chance = _kept(seen, model.discounts) / uses + np.where(before[:, 0] > 0, before[:, 1:] @ model.discounts / uses, 1) * chance
    return chance, counts[codes], after


def _kept(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Counts less their discounts."""
    return np.where(counts > 0, counts - discounts[np.clip(counts, 1, 3).astype(int) - 1], 0)


def score_texts(texts: DataFrame, model: Model, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The log10 probability of every text, and that of a plain word-frequency model.

    Returns one row per input row: the id, ``n_tokens`` (words and the end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (single words, each counted 0.1 times more often than seen) and ``score``.
    A null text counts as empty: just an end. A model of no texts gives every
    token the same probability. Other columns are not read.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType
    schema = pa.schema([("id", to_arrow_type(id_type)), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        all_counts = model.tokens + 0.1 * (int(model.first[-1]) + 1)
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(1), SCORED_BYTES):
                p, counts, after = token_scores(model, data, offsets)
                by_text = np.add.reduceat(np.column_stack([counts > 0, np.log10((counts + 0.1) / all_counts), np.log10(p)]), after[:-1])
                yield batch_of({"id": batch.column(0)[row:end], "n_tokens": np.diff(after), "n_known": by_text[:, 0].astype(np.int64), "train_tokens": np.full(end - row, model.tokens), "base_score": by_text[:, 1], "score": by_text[:, 2]}, schema)

    return rows.mapInArrow(score, f"id {id_type.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumnRenamed("id", id_column)
