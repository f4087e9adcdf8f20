"""Exact nearest vectors by inner product, with M-tree pages searched best first.

An inner product becomes a distance when every vector gets one more component
that makes all of one length: the nearest are then those of the highest
product. The tree's top level is a bounded number of pivots, each with the
radius that covers its vectors. These lie in pages. A page is a small M-tree:
routing objects with covering radii and the distance to the page's own centre,
and below each its vectors with their distance to it. The triangle inequality
over these stored distances rules out nodes and vectors without computing their
products, and a query is sent only to pivots whose vectors may be among its best.
"""

from __future__ import annotations

import math
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.pieces import batch_of
from clicklens.session import new_run_dir

#: Vectors and nodes of a page, queries of a block, and blocks whose best results a task keeps at hand.
PAGE, NODES, BLOCK, HELD = 4096, 48, 512, 64
#: Vectors that pivots are chosen from, the most pivots, and pages of a pivot that one task searches.
SAMPLE, PIVOTS, SHARE = 4096, 256, 4

_WHOLE = pa.int64()
_PAGES = pa.schema([("size", _WHOLE), ("pivot", _WHOLE), ("radius", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())])
_ASKED = pa.schema([("size", _WHOLE), ("pivot", _WHOLE), ("query_ids", pa.binary()), ("least", pa.binary()), ("queries", pa.binary())])


def scaled(vectors: pa.Array, scale: float, largest: float = 2.0**63) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and whole-number vectors, for each number of components; vectors with a null or non-finite one are left out.

    Vectors whose inner products could reach ``largest`` are an error.
    """
    lengths = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(vectors), -1))
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    first = np.concatenate([[0], np.cumsum(np.maximum(lengths, 0))])[:-1]
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        found = values[first[rows][:, None] + np.arange(size)]
        rows, found = rows[fine := np.isfinite(found).all(axis=1)], np.floor(scale * found[fine])
        with np.errstate(over="ignore"):
            fits = not len(rows) or np.square(found).sum(axis=1).max() < largest
        if not fits:
            raise ValueError("components are too large: inner products would exceed whole numbers of 64 bits")
        yield rows, found.astype(np.int64)


class Guide:
    """Pivots for vectors of one number of components, and the sampled vectors that they come from."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int):
        self.ids, self.sampled = ids, vectors.astype(np.float64)
        self.longest = float(np.sqrt(np.square(self.sampled).sum(axis=1).max()))
        # Each pivot is the vector farthest from those before it.
        picked, near = [0], np.full(len(ids), np.inf)
        while len(picked) < pivots:
            near = np.minimum(near, np.square(self.sampled - self.sampled[picked[-1]]).sum(axis=1))
            if not near.max():
                break
            picked.append(int(near.argmax()))
        self.pivots = self.sampled[picked]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest pivot of each vector and the distance to it."""
        pivot = (np.square(self.pivots).sum(axis=1) - 2 * (vectors @ self.pivots.T)).argmin(axis=1)
        return pivot, np.sqrt(np.square(vectors - self.pivots[pivot]).sum(axis=1))

    def least(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
        """A product that the ``k`` best of each query reach, since so many sampled vectors do."""
        if len(self.ids) < k:
            return np.full(len(ids), -np.inf)
        products = np.where(self.ids == ids[:, None], -np.inf, vectors @ self.sampled.T)
        return np.partition(products, -k, axis=1)[:, -k] - 1e-9 * self.longest * np.sqrt(np.square(vectors).sum(axis=1)) - 1

    def wanted(self, vectors: np.ndarray, least: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Which pivots may have vectors, within these radii, whose product with a query is not below ``least``."""
        length = np.sqrt(np.square(vectors).sum(axis=1))[:, None]
        slack = 1e-9 * length * (np.sqrt(np.square(self.pivots).sum(axis=1)) + np.maximum(radii, 0)) + 1
        return (radii >= 0) & (vectors @ self.pivots.T + length * np.maximum(radii, 0) + slack >= least[:, None])


def _guides(rows: DataFrame, scale: float) -> dict[int, Guide]:
    """A guide for each number of components, from about ``SAMPLE`` rows drawn by a hash of the id, and at most twice that."""
    total = rows.count()
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(max(total, 1))) < SAMPLE).select("id", "vector").limit(2 * SAMPLE).toArrow()
    ids = np.asarray(drawn["id"])
    return {vectors.shape[1]: Guide(ids[at], vectors, min(PIVOTS, -(-total // PAGE))) for at, vectors in scaled(drawn["vector"].combine_chunks(), scale) if len(at)}


def _guide(guides: dict[int, Guide], size: int) -> Guide:
    """Numbers of components so rare that none was drawn have the origin as their pivot."""
    return guides[size] if size in guides else Guide(np.zeros(1, np.int64), np.zeros((1, size)), 1)


class _Held:
    """Rows of arrays gathered for each number of components and pivot until there are enough for one output row."""

    def __init__(self, most: int):
        self.most, self.parts = most, {}

    def add(self, key: tuple[int, int], *arrays: np.ndarray) -> Iterator[tuple[tuple[int, int], list[np.ndarray]]]:
        for a in range(0, len(arrays[0]), self.most):
            parts = self.parts.setdefault(key, [])
            parts.append([x[a : a + self.most] for x in arrays])
            if sum(len(p[0]) for p in parts) >= self.most:
                yield key, self._taken(key)

    def rest(self) -> Iterator[tuple[tuple[int, int], list[np.ndarray]]]:
        for key in list(self.parts):
            yield key, self._taken(key)

    def _taken(self, key: tuple[int, int]) -> list[np.ndarray]:
        return [np.concatenate(x) for x in zip(*self.parts.pop(key), strict=True)]


def _paged(scale: float, guides: Broadcast):
    """Gather the vectors of a task in pages of one pivot."""

    def page(key: tuple[int, int], arrays: list[np.ndarray]) -> pa.RecordBatch:
        ids, away, vectors = arrays
        return batch_of({"size": [key[0]], "pivot": [key[1]], "radius": [away.max()], "ids": [ids.tobytes()], "vectors": [vectors.tobytes()]}, _PAGES)

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Held(PAGE)
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for rows, vectors in scaled(batch.column(1), scale):
                pivot, away = _guide(guides.value, vectors.shape[1]).nearest(vectors.astype(np.float64))
                for p in np.unique(pivot).tolist():
                    mine = pivot == p
                    for full in held.add((vectors.shape[1], p), ids[rows[mine]], away[mine], vectors[mine]):
                        yield page(*full)
        for left in held.rest():
            yield page(*left)

    return pages


def _asked(scale: float, k: int, guides: Broadcast, radii: dict[tuple[int, int], float]):
    """Gather the queries of a task in blocks for each pivot that may have some of their best."""

    def block(key: tuple[int, int], arrays: list[np.ndarray]) -> pa.RecordBatch:
        ids, least, vectors = arrays
        return batch_of({"size": [key[0]], "pivot": [key[1]], "query_ids": [ids.tobytes()], "least": [least.tobytes()], "queries": [vectors.tobytes()]}, _ASKED)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _Held(BLOCK)
        for batch in batches:
            all_ids = np.asarray(batch.column(0))
            for rows, all_vectors in scaled(batch.column(1), scale):
                size = all_vectors.shape[1]
                guide = _guide(guides.value, size)
                reach = np.array([radii.get((size, p), -1.0) for p in range(len(guide.pivots))])
                for a in range(0, len(rows), BLOCK):
                    ids, vectors = all_ids[rows[a : a + BLOCK]], all_vectors[a : a + BLOCK]
                    real = vectors.astype(np.float64)
                    least = guide.least(ids, real, k) if size in guides.value else np.full(len(ids), -np.inf)
                    wanted = guide.wanted(real, least, reach)
                    for p in np.flatnonzero(wanted.any(axis=0)).tolist():
                        mine = wanted[:, p]
                        for full in held.add((size, p), ids[mine], least[mine], vectors[mine]):
                            yield block(*full)
        for left in held.rest():
            yield block(*left)

    return ask


class Page:
    """An M-tree of two levels over the vectors of one page."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        real = vectors.astype(np.float64)
        self.square = (real * real).sum(axis=1)
        self.reach = float(self.square.max())
        # Routing objects: each is the vector farthest from those before it.
        # A small page has fewer, so that as many vectors are below each as there are nodes, or twice that.
        most = min(NODES, math.isqrt(len(ids) // 2) + 1)
        picked, near, node = [int(self.square.argmax())], np.full(len(ids), np.inf), np.zeros(len(ids), np.int64)
        while True:
            away = self._between(real, self.square, picked[-1])
            closer = away < near
            near[closer], node[closer] = away[closer], len(picked) - 1
            if len(picked) == most or not near.max():
                break
            picked.append(int(near.argmax()))
        order = np.lexsort((near, node))
        self.pivots, self.pivot_square = real[picked], self.square[picked]
        self.to_centre = self._between(real, self.square, picked[0])[picked]
        self.first = np.searchsorted(node[order], np.arange(len(picked) + 1))
        self.ids, self.vectors, self.to_pivot = ids[order], vectors[order], near[order]
        self.radius = np.array([self.to_pivot[b - 1] if b > a else -np.inf for a, b in zip(self.first[:-1], self.first[1:], strict=True)])

    def _between(self, real: np.ndarray, square: np.ndarray, at: int) -> np.ndarray:
        """Distances of all vectors to one of them, with the component that makes all of one length."""
        rest = np.sqrt(np.maximum(self.reach - square, 0))
        return np.sqrt(np.maximum(square + square[at] - 2 * (real @ real[at]) + (rest - rest[at]) ** 2, 0))


class Best:
    """The highest products found so far for a block of queries; ties go to smaller ids.

    The best of each query are known to reach the product ``least``.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int):
        self.ids, self.vectors, self.least, self.k = ids, vectors, least, k
        self.real = vectors.astype(np.float64)
        self.square = (self.real * self.real).sum(axis=1)
        self.scores = np.full((len(ids), k), np.iinfo(np.int64).min)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def _reach(self, page: Page) -> np.ndarray:
        """How far a vector of the page may be from each query and still be among its best."""
        found = np.where(self.scores[:, -1] == np.iinfo(np.int64).min, -np.inf, self.scores[:, -1])
        away = self.square + page.reach - 2 * np.maximum(found, self.least)
        slack = 1e-9 * (self.square + page.reach) + 1e-6
        return np.sqrt(np.maximum(away + slack, 0))

    def search(self, page: Page) -> None:
        exact = float(self.square.max()) * page.reach < 2.0**104  # then sums stay below 2^52, and floats hold them exactly
        to_pivots = np.sqrt(np.maximum(self.square[:, None] + page.reach - 2 * (self.real @ page.pivots[:1].T), 0))
        least = np.abs(to_pivots - page.to_centre) - page.radius
        wanted = (least <= self._reach(page)[:, None]).any(axis=0)
        away = np.full(least.shape, np.inf)
        away[:, wanted] = np.sqrt(np.maximum(self.square[:, None] + page.reach - 2 * (self.real @ page.pivots[wanted].T), 0))
        least = np.where(wanted, np.maximum(away - page.radius, 0), np.inf)
        order = np.argsort(least, axis=1, kind="stable")
        every = np.arange(len(self.ids))
        for turn in range(order.shape[1]):
            node = order[:, turn]
            open_ = least[every, node] <= self._reach(page)
            open_ &= np.isfinite(least[every, node])
            if not open_.any():
                break
            for n in np.unique(node[open_]):
                self._visit(page, n, np.flatnonzero(open_ & (node == n)), away[:, n], exact)

    def _visit(self, page: Page, node: int, queries: np.ndarray, away: np.ndarray, exact: bool) -> None:
        members = np.arange(page.first[node], page.first[node + 1])
        reach = self._reach(page)[queries]
        near = np.abs(away[queries][:, None] - page.to_pivot[members]) <= reach[:, None]
        members = members[near.any(axis=0)]
        if not len(members):
            return
        if exact:
            score = np.rint(self.real[queries] @ page.vectors[members].astype(np.float64).T).astype(np.int64)
        else:
            score = self.vectors[queries] @ page.vectors[members].T
        ids = np.broadcast_to(page.ids[members], score.shape)
        own = ids == self.ids[queries][:, None]
        score, ids = np.where(own, np.iinfo(np.int64).min, score), np.where(own, np.iinfo(np.int64).max, ids)
        score, ids = np.concatenate([self.scores[queries], score], axis=1), np.concatenate([self.found[queries], ids], axis=1)
        order = np.lexsort((ids, -np.maximum(score, np.iinfo(np.int64).min + 1)), axis=1)[:, : self.k]
        self.scores[queries], self.found[queries] = np.take_along_axis(score, order, 1), np.take_along_axis(ids, order, 1)

    def rows(self, schema: pa.Schema) -> pa.RecordBatch:
        real = self.found != np.iinfo(np.int64).max
        query = np.broadcast_to(self.ids[:, None], self.found.shape)
        return batch_of({"query_id": query[real], "vec_id": self.found[real], "score": self.scores[real]}, schema)


def _search(k: int):
    schema = pa.schema([("query_id", _WHOLE), ("vec_id", _WHOLE), ("score", _WHOLE)])

    def arrays(ids: pa.Scalar, vectors: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        found = np.frombuffer(ids.as_py(), np.int64)
        return found, np.frombuffer(vectors.as_py(), np.int64).reshape(len(found), -1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: OrderedDict[bytes, Best] = OrderedDict()
        last, page = None, None
        for batch in batches:
            for ids, vectors, query_ids, least, queries in zip(*batch.columns, strict=True):
                if last is None or ids != last:
                    last, page = ids, Page(*arrays(ids, vectors))
                key = query_ids.as_py()
                if key not in blocks:
                    if len(blocks) == HELD:
                        yield blocks.popitem(last=False)[1].rows(schema)
                    blocks[key] = Best(*arrays(query_ids, queries), np.frombuffer(least.as_py()), k)
                blocks.move_to_end(key)
                blocks[key].search(page)
        for best in blocks.values():
            yield best.rows(schema)

    return search


def nearest(vectors: DataFrame, is_query: Column, *, k: int = 10, scale: float = 1024.0, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, by exact search of all rows.

    Components are taken as the whole part of ``scale`` times their value.
    Queries are the rows for which ``is_query`` holds; a row is never its own
    neighbour. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller id. Null vectors, those with a null or non-finite
    component and rows without an id take no part; components too large for
    products of 64 bits are an error. Vectors meet those of the same number of
    components. Repeated rows are further candidates, but one
    query. Other columns are not read.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("is_query")).where("id is not null")
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "vector-pages")
    guides = spark.sparkContext.broadcast(_guides(rows, scale))
    rows.select("id", "vector").mapInArrow(_paged(scale, guides), "size long, pivot long, radius double, ids binary, vectors binary").write.parquet(folder)
    pages = spark.read.parquet(folder)
    # One small row for each pivot, of which there are at most PIVOTS for each number of components.
    pivots = pages.groupBy("size", "pivot").agg(F.max("radius").alias("radius"), F.ceil(F.count("*") / SHARE).alias("shares"))
    radii = {(size, pivot): radius for size, pivot, radius, _ in pivots.collect()}
    queries = rows.where("is_query").select("id", "vector").distinct().repartition(F.floor(F.col("id") / F.lit(1 << 16)))
    asked = queries.mapInArrow(_asked(scale, k, guides, radii), "size long, pivot long, query_ids binary, least binary, queries binary")
    # A pivot with many pages is shared among tasks; its blocks of queries go to all of them.
    shares = F.broadcast(pivots.select("size", "pivot", "shares"))
    pages = pages.join(shares, ["size", "pivot"]).withColumn("share", F.pmod(F.xxhash64("ids"), "shares"))
    asked = asked.join(shares, ["size", "pivot"]).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    # Merged, so that a task meets each page once, with all blocks in turn.
    met = pages.join(asked.hint("merge"), ["size", "pivot", "share"]).select("ids", "vectors", "query_ids", "least", "queries")
    found = met.mapInArrow(_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
