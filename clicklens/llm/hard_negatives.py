"""Hard negatives for contrastive training, by cover trees over norm-augmented vectors.

Every vector gets one more component that makes all of a page equally long, so
that a high inner product is a short distance. A page of vectors is a cover
tree: each level covers its vectors with balls of about half the radius of the
level above. A ball's radius bounds the products of all vectors in it from above
and below. The search opens the balls with the highest bound first, skips those
outside the wanted range of products and computes the vectors of the last level
exactly.

Pages hold vectors near one of a bounded number of pivots. A query is sent only
to pages of pivots whose vectors can lie in its range.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.pieces import batch_of
from clicklens.llm.vector_search import scaled
from clicklens.session import new_run_dir

#: Vectors of a page and of a last-level ball, balls within a ball, and queries of a block.
PAGE, LEAF, FAN, BLOCK = 4096, 64, 16, 2048
#: Vectors that pivots are chosen from, pivots, and blocks whose best results a task keeps at hand.
SAMPLE, PIVOTS, HELD = 4096, 64, 16

_NONE, _NO_ID = np.iinfo(np.int64).min, np.iinfo(np.int64).max
#: Products stay below this, so that a hundred times their value fits in 64 bits.
_LARGEST = 2.0**56


class CoverTree:
    """Balls within balls over the vectors of a page."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.real = vectors.astype(np.float64)
        square = (self.real * self.real).sum(axis=1)
        self.reach = float(square.max())
        self._long = np.column_stack([self.real, np.sqrt(self.reach - square)])
        self.centres: list[int] = []
        self.radii: list[float] = []
        self.inside: list[np.ndarray | list[int]] = []  # vectors of a last-level ball, or the balls within
        self.last: list[bool] = []
        first = int(square.argmax())
        self._cover(first, np.arange(len(ids)), self._away(np.arange(len(ids)), first))

    def _away(self, members: np.ndarray, centre: int) -> np.ndarray:
        apart = self._long[members] - self._long[centre]
        return np.sqrt(np.einsum("ij,ij->i", apart, apart))

    def _cover(self, centre: int, members: np.ndarray, away: np.ndarray) -> int:
        """Add the ball of these vectors and all balls within it; returns its number."""
        ball, radius = len(self.centres), float(away.max())
        self.centres.append(centre)
        self.radii.append(radius)
        self.last.append(len(members) <= LEAF or not radius)
        self.inside.append(members)
        if self.last[ball]:
            return ball
        # The vector farthest from all centres is the next one, until half the radius covers all.
        picked, near, part = [centre], away.copy(), np.zeros(len(members), np.int64)
        while near.max() > radius / 2 and len(picked) < FAN:
            picked.append(int(members[near.argmax()]))
            to_new = self._away(members, picked[-1])
            closer = to_new < near
            near[closer], part[closer] = to_new[closer], len(picked) - 1
        self.inside[ball] = [self._cover(picked[p], members[part == p], near[part == p]) for p in np.unique(part)]
        return ball


class Queries:
    """A block of queries and the best that each has found: ``k`` products within its range, ties to smaller ids."""

    def __init__(self, keys: np.ndarray, fields: np.ndarray, vectors: np.ndarray, k: int):
        self.keys, self.vectors = keys, vectors
        self.own, self.label, self.alike, self.low, self.high = fields.T
        self.real = vectors.astype(np.float64)
        self.square = (self.real * self.real).sum(axis=1)
        self.scores, self.found = np.full((len(keys), k), _NONE), np.full((len(keys), k), _NO_ID)

    def search(self, tree: CoverTree) -> None:
        """Look through a page, from the ball with the highest possible product on."""
        slack = 1e-9 * (self.square + tree.reach) + 1e-3

        def bounds(queries: np.ndarray, balls: list[int]) -> tuple[np.ndarray, np.ndarray]:
            products = self.real[queries] @ tree.real[[tree.centres[b] for b in balls]].T
            both = (self.square[queries] + tree.reach)[:, None]
            away, radii = np.sqrt(np.maximum(both - 2 * products, 0)), np.array([tree.radii[b] for b in balls])
            most, least = (both - np.maximum(away - radii, 0) ** 2) / 2, (both - (away + radii) ** 2) / 2
            return most + slack[queries, None], least - slack[queries, None]

        turn, heap = count(), []

        def add(queries: np.ndarray, balls: list[int]) -> None:
            most, least = bounds(queries, balls)
            for n, ball in enumerate(balls):
                wanted = self._open(queries, most[:, n]) & (least[:, n] <= self.high[queries])
                if wanted.any():
                    heappush(heap, (-most[wanted, n].max(), next(turn), ball, queries[wanted], most[wanted, n]))

        add(np.arange(len(self.keys)), [0])
        while heap:
            _, _, ball, queries, most = heappop(heap)
            queries = queries[self._open(queries, most)]
            if len(queries) and tree.last[ball]:
                self._compare(tree, tree.inside[ball], queries)
            elif len(queries):
                add(queries, tree.inside[ball])

    def _open(self, queries: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Whether a product as high as this would still count."""
        return most >= np.maximum(self.low[queries], self.scores[queries, -1])

    def _compare(self, tree: CoverTree, members: np.ndarray, queries: np.ndarray) -> None:
        if float(self.square[queries].max()) * tree.reach < 2.0**104:  # sums stay below 2^52, which floats hold exactly
            scores = np.rint(self.real[queries] @ tree.real[members].T).astype(np.int64)
        else:
            scores = self.vectors[queries] @ tree.vectors[members].T
        fits = (tree.labels[members] == self.label[queries, None]) == self.alike[queries, None].astype(bool)
        fits &= (tree.ids[members] != self.own[queries, None]) & (scores >= self.low[queries, None]) & (scores <= self.high[queries, None])
        fits &= scores >= self.scores[queries, -1:]
        some = fits.any(axis=1)
        queries, scores = queries[some], np.where(fits, scores, _NONE)[some]
        ids = np.where(fits, tree.ids[members], _NO_ID)[some]
        scores, ids = np.concatenate([self.scores[queries], scores], axis=1), np.concatenate([self.found[queries], ids], axis=1)
        order = np.lexsort((ids, -np.maximum(scores, _NONE + 1)), axis=1)[:, : self.scores.shape[1]]
        self.scores[queries], self.found[queries] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def rows(self, schema: pa.Schema) -> pa.RecordBatch:
        real = self.found != _NO_ID
        return batch_of({"key": np.broadcast_to(self.keys[:, None], real.shape)[real], "id": self.found[real], "score": self.scores[real]}, schema)


def _pivots(rows: DataFrame, scale: float) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each number of components: pivots, and the sampled vectors with their ids and labels.

    The sample has about ``SAMPLE`` rows, drawn by a hash of the id, and never more than twice that.
    """
    total = rows.count()
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(max(total, 1))) < SAMPLE).limit(2 * SAMPLE).toArrow().combine_chunks()
    found = {}
    for at, vectors in scaled(drawn["vector"].combine_chunks() if isinstance(drawn["vector"], pa.ChunkedArray) else drawn["vector"], scale, _LARGEST):
        if len(at):
            real = vectors.astype(np.float64)
            picked, near = [0], np.full(len(real), np.inf)
            for _ in range(min(PIVOTS, -(-total // PAGE)) - 1):
                near = np.minimum(near, np.square(real - real[picked[-1]]).sum(axis=1))
                picked.append(int(near.argmax()))
            found[vectors.shape[1]] = real[np.unique(picked)], vectors, np.asarray(drawn["id"])[at], np.asarray(drawn["label"])[at]
    return found


class _Pages:
    """All vectors in pages of one pivot each, stored, and how far the vectors of each pivot reach."""

    schema = pa.schema([("size", pa.int64()), ("pivot", pa.int64()), ("radius", pa.float64()), ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary())])

    def __init__(self, rows: DataFrame, scale: float, folder: str):
        self.spark: SparkSession = rows.sparkSession
        self.scale = scale
        self.sample = self.spark.sparkContext.broadcast(_pivots(rows, scale))
        rows.mapInArrow(self._page(), "size long, pivot long, radius double, ids binary, labels binary, vectors binary").write.parquet(folder)
        self.stored = self.spark.read.parquet(folder)
        # One number for each pivot, of which there are at most PIVOTS for each number of components.
        radii = self.stored.groupBy("size", "pivot").agg(F.max("radius")).collect()
        self.radii = {(size, pivot): radius for size, pivot, radius in radii}

    def _page(self):
        scale, sample, schema = self.scale, self.sample, self.schema

        def page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: dict[tuple[int, int], list[tuple]] = {}

            def out(size: int, pivot: int) -> pa.RecordBatch:
                away, ids, labels, vectors = (np.concatenate(part) for part in zip(*held.pop((size, pivot)), strict=True))
                return batch_of({"size": [size], "pivot": [pivot], "radius": [away.max()], "ids": [ids.tobytes()], "labels": [labels.tobytes()], "vectors": [vectors.tobytes()]}, schema)

            for batch in batches:
                ids, labels = np.asarray(batch.column(0)), np.asarray(batch.column(1))
                for at, vectors in scaled(batch.column(2), scale, _LARGEST):
                    size = vectors.shape[1]
                    pivots = sample.value[size][0] if size in sample.value else np.zeros((1, size))
                    real = vectors.astype(np.float64)
                    nearest = (np.square(pivots).sum(axis=1) - 2 * (real @ pivots.T)).argmin(axis=1)
                    away = np.sqrt(np.square(real - pivots[nearest]).sum(axis=1))
                    for pivot in np.unique(nearest).tolist():
                        mine = np.flatnonzero(nearest == pivot)
                        for a in range(0, len(mine), PAGE):
                            part = mine[a : a + PAGE]
                            parts = held.setdefault((size, pivot), [])
                            parts.append((away[part], ids[at[part]], labels[at[part]], vectors[part]))
                            if sum(len(p[0]) for p in parts) >= PAGE:
                                yield out(size, pivot)
            for size, pivot in list(held):
                yield out(size, pivot)

        return page

    def best(self, queries: DataFrame, k: int) -> DataFrame:
        """The ``k`` best vectors for each query, or fewer for each share of the pages, as (key, id, score).

        Queries have ``key``, ``id``, ``label``, ``alike`` (whether labels must
        be equal or differ), ``low`` and ``high`` (the range of products) and
        ``vector``. The results of all shares hold the best ones.
        """
        asked = queries.select("key", "id", "label", F.col("alike").cast("long"), "low", "high", "vector")
        blocks = asked.mapInArrow(self._deal(k), "size long, pivot long, keys binary, fields binary, queries binary")
        met = self.stored.join(blocks, ["size", "pivot"]).select("ids", "labels", "vectors", "keys", "fields", "queries")
        return met.mapInArrow(_search(k), "key long, id long, score long")

    def _deal(self, k: int):
        """Gather the queries that need the pages of a pivot in blocks."""
        scale, sample, radii = self.scale, self.sample, self.radii
        schema = pa.schema([("size", pa.int64()), ("pivot", pa.int64()), ("keys", pa.binary()), ("fields", pa.binary()), ("queries", pa.binary())])

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: dict[tuple[int, int], list[tuple]] = {}

            def out(size: int, pivot: int) -> pa.RecordBatch:
                keys, fields, vectors = (np.concatenate(part) for part in zip(*held.pop((size, pivot)), strict=True))
                return batch_of({"size": [size], "pivot": [pivot], "keys": [keys.tobytes()], "fields": [fields.tobytes()], "queries": [vectors.tobytes()]}, schema)

            for batch in batches:
                columns = np.column_stack([np.asarray(batch.column(c)) for c in range(6)])
                for at, vectors in scaled(batch.column(6), scale, _LARGEST):
                    for a in range(0, len(at), 256):
                        rows, some = columns[at[a : a + 256]], vectors[a : a + 256]
                        size, fields = some.shape[1], rows[:, 1:].copy()
                        pivots = np.zeros((1, size))
                        if size in sample.value:
                            pivots, *sampled = sample.value[size]
                            fields[:, 3] = np.maximum(fields[:, 3], _least(some, fields, *sampled, k))
                        real = some.astype(np.float64)
                        products, norms = real @ pivots.T, np.sqrt(np.square(real).sum(axis=1))
                        for pivot in range(len(pivots)):
                            if (size, pivot) not in radii:
                                continue
                            # No vector's product differs from the pivot's by more than this.
                            spread = norms * radii[size, pivot] * (1 + 1e-9) + 1e-3
                            need = (products[:, pivot] + spread >= fields[:, 3]) & (products[:, pivot] - spread <= fields[:, 4])
                            if need.any():
                                parts = held.setdefault((size, pivot), [])
                                parts.append((rows[need, 0], fields[need], some[need]))
                                if sum(len(p[0]) for p in parts) >= BLOCK:
                                    yield out(size, pivot)
            for size, pivot in list(held):
                yield out(size, pivot)

        return deal


def _least(vectors: np.ndarray, fields: np.ndarray, sampled: np.ndarray, ids: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """A product that the ``k`` best of each query reach, since so many sampled vectors do."""
    scores = vectors @ sampled.T
    own, label, alike, low, high = (fields[:, n, None] for n in range(5))
    fits = ((labels == label) == alike.astype(bool)) & (ids != own) & (scores >= low) & (scores <= high)
    if scores.shape[1] < k:
        return np.full(len(vectors), _NONE)
    return np.partition(np.where(fits, scores, _NONE), -k, axis=1)[:, -k]


def _search(k: int):
    schema = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])

    def numbers(value: pa.Scalar) -> np.ndarray:
        return np.frombuffer(value.as_buffer(), np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: OrderedDict[bytes, Queries] = OrderedDict()
        last, tree = None, None
        for batch in batches:
            for ids, labels, vectors, keys, fields, queries in zip(*batch.columns, strict=True):
                page = (ids, vectors)
                if last is None or page != last:
                    last, tree = page, CoverTree(numbers(ids), numbers(labels), numbers(vectors).reshape(len(numbers(ids)), -1))
                block = keys.as_py()
                if block not in blocks:
                    if len(blocks) == HELD:
                        yield blocks.popitem(last=False)[1].rows(schema)
                    n = len(numbers(keys))
                    blocks[block] = Queries(numbers(keys), numbers(fields).reshape(n, -1), numbers(queries).reshape(n, -1), k)
                blocks.move_to_end(block)
                blocks[block].search(tree)
        for block in blocks.values():
            yield block.rows(schema)

    return search


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: float = 256.0,
    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that are a little farther.

    Nearness is the inner product of vectors whose components are the whole part
    of ``scale`` times their value; ties go to the smaller id. A negative's
    product is at most the positive's and at least ``least_percent`` % of it, so
    there is none for a negative product. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``; pairs without negatives have no row.

    Anchors are the rows for which ``is_anchor`` holds. Rows without id, label
    or vector, or with a null or non-finite component, take no part. Repeated
    rows are further candidates, but one anchor. Vectors meet those of the same
    number of components; too large ones are an error. Other columns are not read.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "hard-negatives")
    # Before the label is hashed, since a hash is never null.
    usable = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.col(vector_column).isNotNull())
    rows = usable.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"))
    pages = _Pages(rows.select("id", "label", "vector"), scale, f"{folder}/pages")
    anchors = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    def first(found: DataFrame, n: int) -> DataFrame:
        from pyspark.sql import Window

        rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= n)

    whole = [F.lit(v).cast("long") for v in (int(_NONE), int(_NO_ID))]
    asked = anchors.select(F.col("id").alias("key"), "id", "label", "vector", F.lit(True).alias("alike"), whole[0].alias("low"), whole[1].alias("high"))
    first(pages.best(asked, positives), positives).select(F.col("key").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(f"{folder}/positives")
    pairs = spark.read.parquet(f"{folder}/positives").where("positive_score >= 0")
    # Positives of one score want the same negatives.
    windows = pairs.select("anchor_id", "positive_score").distinct().withColumn("key", F.monotonically_increasing_id())
    windows.write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    low = F.expr(f"(positive_score * {least_percent} + 99) div 100")
    asked = windows.join(anchors, F.col("anchor_id") == F.col("id")).select("key", "id", "label", "vector", F.lit(False).alias("alike"), low.alias("low"), F.col("positive_score").alias("high"))
    found = first(pages.best(asked, negatives), negatives).select("key", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return pairs.join(windows, ["anchor_id", "positive_score"]).join(found, "key").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
