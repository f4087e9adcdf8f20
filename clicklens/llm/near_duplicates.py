"""Groups of near-duplicate texts by a chosen-path set similarity join.

A text is the set of its five-word shingles. Texts with equal sets are one
class from the start. Each class has a signature of minwise shingles. In every
tree all classes start in one node; a node sends its classes on by one or more
signature places that it selects, so that similar classes tend to stay
together. Nodes that have become small are compared exhaustively, on the full
sets, and independent trees make up for pairs that one tree parts. A node that
is still large after ``DEPTH`` levels is compared in pairs of blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm import shared_arrays
from clicklens.llm.pieces import batch_of
from clicklens.llm.text_arrays import LOWER, NOT_SPACE, blocks, mix, ngram_hashes, run_hashes, runs
from clicklens.session import new_run_dir

SHINGLE_WORDS = 5
#: Minwise shingles in a signature.
PLACES = 128
#: Independent trees, levels of each, and the most classes of a small node.
TREES, DEPTH, SMALL = 10, 8, 500

_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, PLACES, dtype=np.uint64) | np.uint64(1)
_SKETCH = "id long, n_shingles long, class binary, signature binary, file string, at long, mark long"


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and how many lie before each text."""
    low = LOWER[data]
    starts, ends, before = runs(low, offsets, NOT_SPACE)
    words = run_hashes(low, starts, ends)
    hashes, first = ngram_hashes(words, before, SHINGLE_WORDS)
    short = np.flatnonzero((np.diff(before) > 0) & (np.diff(before) < SHINGLE_WORDS))
    if len(short):
        whole = np.array([mix(words[before[i] : before[i + 1]] * np.arange(3, 3 + 2 * (before[i + 1] - before[i]), 2, dtype=np.uint64)).sum(dtype=np.uint64) for i in short])
        hashes = np.insert(hashes, first[short], whole)
        first = first + np.concatenate([[0], np.cumsum(np.isin(np.arange(len(first) - 1), short))])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    codes, distinct = pd.factorize(mix(hashes + mix(text.astype(np.uint64) + np.uint64(1))))
    at = np.empty(len(distinct), np.int64)
    at[codes[::-1]] = np.arange(len(codes))[::-1]
    return hashes[at], np.searchsorted(text[at], np.arange(len(offsets)))


def signatures(sets: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text with shingles, the least of its shingles under each of many orders."""
    filled = first[:-1][np.diff(first) > 0]
    out = np.empty((len(filled), PLACES), np.uint32)
    if len(filled):
        for place, seed in enumerate(_SEEDS):
            out[:, place] = np.minimum.reduceat(((sets ^ (sets >> np.uint64(29))) * seed) >> np.uint64(32), filled)
    return out


def _sketch(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("class", pa.binary()), ("signature", pa.binary()), ("file", pa.string()), ("at", pa.int64()), ("mark", pa.int64())])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(1)):
                sets, first = shingle_sets(data, offsets)
                size = np.diff(first)
                text = np.repeat(np.arange(len(size)), size)
                sets = sets[np.lexsort((sets, text))]
                filled = np.flatnonzero(size)
                name = uuid.uuid4().hex
                signature = signatures(sets, first)
                key = np.zeros((len(size), 2), np.uint64)
                if len(filled):
                    key[filled, 0] = np.add.reduceat(mix(sets), first[filled])
                    key[filled, 1] = np.add.reduceat(mix(sets ^ np.uint64(0xA5A5A5A5A5A5A5A5)), first[filled])
                    shared_arrays.write(folder, name, np.concatenate([sets, signature.reshape(-1).view(np.uint64)]))
                shown, mark = np.full(len(size), None, object), np.zeros(len(size), np.int64)
                mark[filled] = len(sets) + np.arange(len(filled)) * (PLACES // 2)
                for i, place in enumerate(filled):
                    shown[place] = signature[i].tobytes()
                yield batch_of(
                    {"id": batch.column(0)[row:end], "n_shingles": size, "class": [k.tobytes() if n else None for k, n in zip(key, size, strict=True)], "signature": shown, "file": [name] * len(size), "at": first[:-1], "mark": mark},
                    schema,
                )

    return sketch


class _Forest:
    """Which of a node's classes are known to hang together."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, i: int, others: np.ndarray) -> None:
        roots = np.unique(np.append(self.root[others], self.root[i]))
        self.root[np.isin(self.root, roots)] = roots[0]


def _links(sets: list[np.ndarray], signature: np.ndarray, percent: int) -> np.ndarray:
    """For each of a node's classes the first one that it hangs together with, on the full sets."""
    n, size = len(sets), np.array([len(s) for s in sets])
    forest = _Forest(n)
    # Five standard deviations below the limit, a signature still counts as alike.
    share = percent / 100
    least = PLACES * share - 5 * np.sqrt(PLACES * share * (1 - share))
    for i in range(n - 1):
        rest = i + 1 + np.flatnonzero((forest.root[i + 1 :] != forest.root[i]) & (np.minimum(size[i], size[i + 1 :]) * 100 >= percent * np.maximum(size[i], size[i + 1 :])))
        if len(rest):
            rest = rest[(signature[rest] == signature[i]).sum(axis=1) >= least]
        if len(rest):
            many = np.concatenate([sets[j] for j in rest])
            at = np.minimum(np.searchsorted(sets[i], many), size[i] - 1)
            both = np.add.reduceat(sets[i][at] == many, np.concatenate([[0], np.cumsum(size[rest])[:-1]]), dtype=np.int64)
            linked = rest[100 * both >= percent * (size[i] + size[rest] - both)]
            if len(linked):
                forest.join(i, linked)
    return forest.root


def _compare(folder: str, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the classes of each node; rows come sorted by node. Gives one link less than a group has classes."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[tuple[int, ...]] = set()

        def node(rows: pd.DataFrame) -> list[tuple[int, int]]:
            ids = rows["id"].to_numpy()
            key = tuple(ids)
            if len(ids) < 2 or key in done:  # trees often gather the same classes again
                return []
            if len(done) < 200_000:
                done.add(key)
            sets, signature = [], np.empty((len(ids), PLACES), np.uint32)
            for i, (name, at, size, mark) in enumerate(zip(rows["file"], rows["at"], rows["n_shingles"], rows["mark"], strict=True)):
                held = shared_arrays.read(folder, name, "<u8")
                sets.append(held[at : at + size])
                signature[i] = held[mark : mark + PLACES // 2].view(np.uint32)
            root = _links(sets, signature, percent)
            return [(int(ids[i]), int(ids[r])) for i, r in enumerate(root) if i != r]

        left = None
        for batch in batches:
            rows = batch.to_pandas()
            rows = rows if left is None else pd.concat([left, rows])
            ends = np.flatnonzero(np.diff(rows["node"].to_numpy())) + 1
            bounds, found = np.concatenate([[0], ends]), []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                found += node(rows.iloc[a:b])
            left = rows.iloc[bounds[-1] :]
            if found:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True))), schema=schema)
        if left is not None and (found := node(left)):
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*found, strict=True))), schema=schema)

    return compare


def _children(node: Column, signature: Column, percent: int) -> Column:
    """The nodes that a class goes on to, by signature places that the node selects.

    Nodes select 100 / ``percent`` places on average, so two classes at the
    limit share one child on average and their trees do not die out early.
    """

    def child(k: int) -> Column:
        place = F.pmod(F.xxhash64(node, F.lit(k)), F.lit(PLACES)).cast("int")
        return F.xxhash64(node, place, F.substring(signature, place * 4 + 1, F.lit(4)))

    always, rest = divmod(100, percent)
    # Number 3 decides whether the node selects one place more.
    *fewer, last = [child(k) for k in range(1, always + 3) if k != 3][: always + 1]
    return F.when(F.pmod(F.xxhash64(node, F.lit(3)), F.lit(percent)) < rest, F.array(*fewer, last)).otherwise(F.array(*fewer))


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest id that each linked id reaches: ``id`` and ``component``.

    Every turn takes the smallest label among the neighbours, then the label of
    that label, so the turns grow with the logarithm of the longest path.
    """
    spark = links.sparkSession
    links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.*").distinct().write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("component")).write.parquet(f"{folder}/labels-0")
    turn = 0
    while True:
        labels = spark.read.parquet(f"{folder}/labels-{turn}")
        near = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["id"] == near["a"]).select("id", F.col("component").alias("old"), F.least("component", "near").alias("to"))
        beyond = labels.select(F.col("id").alias("to"), F.col("component").alias("beyond"))
        turn += 1
        lower.join(beyond, "to").select("id", "old", F.least("to", "beyond").alias("component")).write.parquet(f"{folder}/labels-{turn}")
        moved = spark.read.parquet(f"{folder}/labels-{turn}")
        if moved.where("component < old").isEmpty():
            return moved.select("id", "component")


def group_near_duplicates(docs: DataFrame, *, percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts whose shingle sets overlap by at least ``percent`` of their union, directly or through others.

    Ids are whole numbers. Returns one row per input row: the id,
    ``n_shingles``, ``component_id`` (the smallest id of the group) and
    ``kept`` (whether that is the row's own id). A text of fewer than five
    words is one shingle. Null texts and texts without words are alone. Rows
    that repeat an id count as one document if their texts are equal. A row
    without an id is in no group and kept. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    arrays = f"{shared_arrays.qualified(spark, folder)}/sets"
    docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(_sketch(arrays), _SKETCH).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches").withColumn("class", F.when(F.col("id").isNotNull(), F.col("class")))
    first = sketches.where("class is not null").groupBy("class").agg(F.min(F.struct("id", "n_shingles", "file", "at", "mark", "signature")).alias("one"))
    first.select("class", "one.*").write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    nodes = classes.select("id", F.explode(F.sequence(F.lit(1), F.lit(TREES))).alias("node"), "signature")
    for level in range(1, DEPTH + 1):
        nodes.select("id", F.explode(_children(F.col("node"), F.col("signature"), percent)).alias("node")).distinct().write.parquet(f"{folder}/level-{level}")
        reached = spark.read.parquet(f"{folder}/level-{level}")
        sizes = reached.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        reached.join(sizes, "node").withColumn("large", F.col("size") > SMALL).write.partitionBy("large").parquet(f"{folder}/shared-{level}")
        shared = spark.read.schema("node long, id long, size long, large boolean").parquet(f"{folder}/shared-{level}")
        large = shared.where("large")
        if large.isEmpty():
            break
        nodes = large.select("id", "node").join(classes.select("id", "signature"), "id")
    small = [spark.read.schema("node long, id long, size long, large boolean").parquet(f"{folder}/shared-{k}").where("not large").select("node", "id") for k in range(1, level + 1)]
    # Only filled if the last level still has large nodes: each class goes to the pairs of its own block with every block.
    block, n_blocks = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") * 2 / SMALL)), F.ceil(F.col("size") * 2 / SMALL)
    pairs = large.select("id", "node", block.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), n_blocks - 1)).alias("other"))
    small.append(pairs.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "id"))
    together = small[0]
    for more in small[1:]:
        together = together.unionByName(more)

    compared = together.join(classes, "id").select("node", "id", "file", "at", "n_shingles", "mark").repartition("node").sortWithinPartitions("node", "id")
    groups = components(compared.mapInArrow(_compare(arrays, percent), "a long, b long"), folder)

    labels = classes.select("class", "id").join(groups, "id", "left").select("class", F.coalesce("component", "id").alias("component_id"))
    out = sketches.select("id", "n_shingles", "class").join(labels, "class", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))).withColumnRenamed("id", id_column)
