"""Token counts of whole texts by a two-tier lookup on the map side.

One pass finds the most frequent pieces of the corpus: each task counts all
pieces it reads and reports its top ones, with their token counts. The merged
top list is a small sorted table of hashes, broadcast to all tasks. The second
pass looks every piece up there first, then in the worker's own cache, and
runs the tokenizer for what neither knows. No piece is ever shuffled, and a
count never depends on what the tables hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.pieces import PieceCache, batch_of, cut
from clicklens.llm.text_arrays import blocks, run_hashes

#: Rows of the broadcast table (10 bytes each), and frequent pieces each task reports for it.
TABLE_ROWS = 1 << 16
REPORTED_ROWS = 1 << 13

#: How sentencepiece writes a space.
_MARK = "▁"


class PieceModel:
    """Token counts by a sentencepiece model, piece by piece."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.joins_words = any(_MARK in n.lstrip(_MARK) for n in names)
        self.cache = PieceCache(self._ids)

    def _ids(self, pieces: list[str]) -> list[range]:
        """Placeholders as long as the ids of each piece; the model itself puts the first space before a text."""
        lists = self.model.encode([p[1:] if p[0] == " " else p for p in pieces], num_threads=1)
        return [range(1 if p == " " else len(x)) for p, x in zip(pieces, lists, strict=True)]

    def whole(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.model.encode(texts, num_threads=1)]

    def apart(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Texts that can't be counted by pieces: those that begin with a space or hold the mark itself."""
        if self.joins_words:
            return np.arange(len(offsets) - 1)
        filled = np.flatnonzero(np.diff(offsets))
        found = filled[data[offsets[filled]] == 32].tolist()
        raw, mark = data.tobytes(), _MARK.encode()
        at = raw.find(mark)
        while at >= 0:
            found.append(int(np.searchsorted(offsets, at, "right")) - 1)
            at = raw.find(mark, int(offsets[found[-1] + 1]))
        return np.unique(np.array(found, np.int64))


@lru_cache(maxsize=2)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def _frequent(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("piece", pa.int64()), ("n_tokens", pa.int32()), ("uses", pa.int64())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, found = _model(path), None
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                if not len(data):
                    continue
                starts, ends, _ = cut(data, offsets)
                codes, keys = pd.factorize(run_hashes(data, starts, ends))
                uses = np.bincount(codes)
                often = np.flatnonzero(uses >= np.partition(uses, -REPORTED_ROWS)[-REPORTED_ROWS]) if len(uses) > REPORTED_ROWS else np.arange(len(uses))
                often = often[np.argsort(-uses[often], kind="stable")][:REPORTED_ROWS]
                first = np.full(len(keys), len(codes), np.int64)
                first[codes[::-1]] = np.arange(len(codes))[::-1]
                at = first[often]
                slots = model.cache.slots_of(data, starts[at], ends[at])
                block = pd.DataFrame({"uses": uses[often], "n_tokens": np.diff(model.cache.ends)[slots]}, index=keys[often])
                found = block if found is None else pd.concat([found, block]).groupby(level=0).agg({"uses": "sum", "n_tokens": "first"}).nlargest(4 * REPORTED_ROWS, "uses")
        if found is not None:
            top = found.nlargest(REPORTED_ROWS, "uses")
            yield batch_of({"piece": top.index.to_numpy(np.uint64).view(np.int64), "n_tokens": top["n_tokens"], "uses": top["uses"]}, schema)

    return report


def _counts(path: str, table, id_type: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("id", id_type), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (keys, lengths) = _model(path), table.value
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(1)):
                n_tokens = np.zeros(end - row, np.int64)
                if len(data):
                    starts, ends, before = cut(data, offsets)
                    hashes = run_hashes(data, starts, ends)
                    n = np.zeros(len(starts), np.int64)
                    known = np.zeros(len(starts), bool)
                    if len(keys):
                        codes, distinct = pd.factorize(hashes)
                        at = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
                        known = (keys[at] == distinct)[codes]
                        n = lengths[at][codes].astype(np.int64)
                    rest = np.flatnonzero(~known)
                    if len(rest):
                        slots = model.cache.slots_of(data, starts[rest], ends[rest])
                        n[rest] = np.diff(model.cache.ends)[slots]
                    n_tokens = np.diff(np.concatenate([[0], np.cumsum(n)])[before])
                    if len(apart := model.apart(data, offsets)):
                        n_tokens[apart] = model.whole([data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace") for i in apart])
                yield batch_of({"id": batch.column(0)[row:end], "n_bytes": np.diff(offsets), "n_tokens": n_tokens}, schema)

    return count


def count_tokens(docs: DataFrame, model_path: str, *, limit: int = 4096, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the tokens of every text as the sentencepiece model at ``model_path`` gives them.

    Returns one row per input row: the id, ``n_bytes`` of UTF-8, ``n_tokens``
    without begin or end tokens, and ``over_limit`` (more than ``limit``
    tokens). A null text counts as empty: no bytes, no tokens. Repeated rows
    stay repeated; other columns are not read. The model file must be readable
    at the same path on every worker.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    top = (
        rows.select("text")
        .mapInArrow(_frequent(model_path), "piece long, n_tokens int, uses long")
        .groupBy("piece")
        .agg(F.sum("uses").alias("uses"), F.first("n_tokens").alias("n_tokens"))
        .orderBy(F.desc("uses"), "piece")
        .limit(TABLE_ROWS)
        .toPandas()
    )
    keys = top["piece"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    table = spark.sparkContext.broadcast((keys[order], top["n_tokens"].to_numpy(np.int64)[order].astype(np.uint16 if top["n_tokens"].max() < 1 << 16 else np.int64)))
    id_type = rows.schema["id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    counted = rows.mapInArrow(_counts(model_path, table, to_arrow_type(id_type)), f"id {id_type.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
