"""Pack the token ids of documents into training sequences of one length.

Each task packs what it reads and keeps a fixed number of open windows. A full
window's worth of a document becomes a sequence at once. The rest goes to the
open window that it fills best; if it fits none and no further window may be
opened, the fullest is topped up with the first of its ids and leaves. At the
end of its input the task merges the windows still open. There is no shuffle,
and memory is bounded by the open windows and the longest document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.pieces import PieceCache, batch_of, byte_bpe_encoder
from clicklens.llm.text_arrays import blocks

#: Bytes of ids that a task gathers before it hands rows back to Spark.
_OUT_BYTES = 4 << 20


@lru_cache(maxsize=2)
def _cache(path: str) -> PieceCache:
    return PieceCache(byte_bpe_encoder(path))


class Packer:
    """Online best-fit packing with at most ``windows`` open sequences.

    A piece is (document, first id's place in it, ids, ids of the document).
    ``emit`` gets each finished sequence as a list of pieces.
    """

    def __init__(self, length: int, windows: int, emit: Callable[[list[tuple]], None]):
        self.length, self.windows, self.emit = length, windows, emit
        self.open: list[list[tuple]] = []
        self.free = np.zeros(0, np.int64)

    def add(self, doc: object, ids: np.ndarray) -> None:
        start, total = 0, len(ids)
        while total - start >= self.length:
            self.emit([(doc, start, ids[start : start + self.length], total)])
            start += self.length
        while start < total:
            rest = total - start
            room = np.where(self.free >= rest, self.free, self.length + 1)
            if len(room) and room.min() <= self.length:
                at, n = int(room.argmin()), rest
            elif len(self.open) < self.windows:
                self.open.append([])
                self.free = np.append(self.free, self.length)
                at, n = len(self.open) - 1, rest
            else:
                at = int(self.free.argmin())
                n = int(self.free[at])
            self.open[at].append((doc, start, ids[start : start + n].copy(), total))
            self.free[at] -= n
            start += n
            if not self.free[at]:
                self.emit(self.open.pop(at))
                self.free = np.delete(self.free, at)

    def close(self) -> None:
        """Join the open windows, the fullest first, into full sequences.

        The ids that remain fill one sequence for each power of two in their
        number, since such lengths are batched without padding.
        """
        pieces = [p for at in np.argsort(self.free, kind="stable") for p in self.open[at]]
        left = sum(len(p[2]) for p in pieces)
        sequence, room = [], min(self.length, 1 << max(left, 1).bit_length() - 1) if left < self.length else self.length
        for doc, start, ids, total in pieces:
            while len(ids):
                part, ids = ids[:room], ids[room:]
                sequence.append((doc, start, part, total))
                start, room, left = start + len(part), room - len(part), left - len(part)
                if not room:
                    self.emit(sequence)
                    sequence, room = [], self.length if left >= self.length else 1 << max(left, 1).bit_length() - 1
        self.open, self.free = [], np.zeros(0, np.int64)


def _pack(path: str, length: int, windows: int, end_id: int, id_type: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    whole = pa.int64()
    schema = pa.schema([("id", id_type), ("start", whole), ("length", whole), ("ids", pa.binary()), ("doc_tokens", whole), ("sequence_id", whole), ("offset", whole)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, rows, size, sequence = _cache(path), [], 0, TaskContext.get().partitionId() << 40

        def emit(pieces: list[tuple]) -> None:
            nonlocal size, sequence
            offset = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset))
                offset += len(ids)
            size, sequence = size + 4 * offset, sequence + 1

        def out() -> pa.RecordBatch:
            nonlocal size
            made = batch_of(dict(zip(schema.names, zip(*rows, strict=True), strict=True)), schema)
            rows.clear()
            size = 0
            return made

        packer = Packer(length, windows, emit)
        for batch in batches:
            for row, end, data, offsets in blocks(batch.column(1)):
                ids, first = cache.text_ids(data, offsets)
                for i, doc in enumerate(batch.column(0)[row:end].to_pylist()):
                    packer.add(doc, np.append(ids[first[i] : first[i + 1]], np.uint32(end_id)))
                    if size >= _OUT_BYTES:
                        yield out()
        packer.close()
        if rows:
            yield out()

    return pack


def pack_documents(docs: DataFrame, tokenizer_path: str, *, length: int = 2048, windows: int = 64, end_id: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize every text, close it with ``end_id`` and pack all ids into sequences of at most ``length``.

    Returns one row per piece: the document's id, ``start`` (its ids before
    the piece), ``length``, ``ids`` (unsigned 32-bit little-endian),
    ``doc_tokens`` (the document's ids in all), ``sequence_id`` and ``offset``
    in that sequence. Every id lies in exactly one piece and a sequence has no
    gaps. All sequences are full, but for at most log2(``length``) a task
    whose lengths are powers of two. A null or empty text is just its end id;
    repeated rows are packed each on their own; other columns are not read.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType
    packed = rows.mapInArrow(
        _pack(tokenizer_path, length, windows, end_id, to_arrow_type(id_type)),
        f"id {id_type.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
    return packed.withColumnRenamed("id", id_column)
