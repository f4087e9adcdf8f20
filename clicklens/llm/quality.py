"""Document quality from a linear-chain random field over lines.

Every line is good or bad. A line is described by its make-up (letters,
capitals, signs, repeats, word lengths) and that of the lines next to it, and
neighbouring labels depend on each other. A document's score is the mean
probability of its lines being good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.chains import Adam, marginals
from clicklens.llm.filters import rows_where
from clicklens.llm.pieces import batch_of
from clicklens.llm.samples import labelled_texts
from clicklens.llm.text_arrays import LOWER, NOT_SPACE, blocks, run_hashes, runs

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 750
#: Lines whose features are held at once; bounds a task's memory on texts of many lines.
LINES_AT_ONCE = 25_000

#: What the bytes of a line are told apart by.
_KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", ".", ",", "!?", "|", "*#$%&@^~", "<>{}[]()\\/=_+", "\"'`:;-")
_KIND_OF = np.full(256, len(_KINDS), np.int64)
for _i, _kind in enumerate(_KINDS):
    _KIND_OF[list(_kind.encode())] = _i


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines and the lines before each text; an empty text has one empty line."""
    feeds = np.flatnonzero(data == 10)
    before = np.searchsorted(feeds, offsets) + np.arange(len(offsets))
    return np.sort(np.concatenate([offsets[:-1], feeds + 1])), np.sort(np.concatenate([feeds, offsets[1:]])), before


def line_features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of lines, a row of numbers for each with those of its neighbours beside it, and the lines' lengths."""
    starts, ends, before = lines(data, offsets)
    length = ends - starts
    del ends
    opens = np.zeros(len(starts) + 1, bool)
    opens[before] = True
    for a in range(0, len(starts), LINES_AT_ONCE):
        b = min(a + LINES_AT_ONCE, len(starts))
        # One more line on either side, for its neighbours' numbers.
        low, high = max(a - 1, 0), min(b + 1, len(starts))
        first, last = starts[low], starts[high] if high < len(starts) else len(data)
        inner = offsets[(offsets > first) & (offsets < last)] - first
        own = _own_features(data[first:last], np.concatenate([[0], inner, [last - first]]), starts[low:high] - first, length[low:high])
        around = np.zeros((b - a, 3 * own.shape[1]), np.float64)
        around[:, : own.shape[1]] = own[a - low : b - low]
        with_left, with_right = np.flatnonzero(~opens[a:b]), np.flatnonzero(~opens[a + 1 : b + 1])
        around[with_left, own.shape[1] : 2 * own.shape[1]] = own[with_left + a - low - 1]
        around[with_right, 2 * own.shape[1] :] = own[with_right + a - low + 1]
        yield around, length[a:b]


def _own_features(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a line is made of, for lines that follow each other in ``data``."""
    n, kinds = len(starts), len(_KINDS) + 1
    line_of = np.repeat(np.arange(n), np.diff(np.append(starts, len(data))))
    made_of = np.bincount(line_of * kinds + _KIND_OF[data], minlength=n * kinds).reshape(n, kinds)
    low = LOWER[data]
    first, last, _ = runs(low, offsets, NOT_SPACE)
    words = run_hashes(low, first, last)
    of = line_of[first]
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    n_words, repeats = np.bincount(of, minlength=n), np.bincount(of[again], minlength=n)
    per = 1.0 / np.maximum(length, 1)
    return np.column_stack([np.ones(n), np.log1p(length) / 5, made_of * per[:, None] * 4, n_words * per * 4, 2 * repeats / np.maximum(n_words, 1), length == 0])


def fit(labels: np.ndarray, texts: pa.ChunkedArray, turns: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features and of neighbouring labels; each line has its document's label."""
    parts = [(data, offsets) for _, _, data, offsets in blocks(texts)]
    x = np.concatenate([x for part in parts for x, _ in line_features(*part)])
    before = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(lines(*part)[2]) for part in parts]))])
    y = np.repeat(labels, np.diff(before))
    truth = np.eye(2)[y]
    joined = np.ones(len(y), bool)
    joined[before[:-1]] = False
    at = np.flatnonzero(joined)
    moved = np.zeros((2, 2))
    np.add.at(moved, (y[at - 1], y[at]), 1)
    moved += np.bincount(y[before[:-1]], minlength=2) / 2
    # Documents weigh alike, whatever their number of lines.
    weight = np.repeat(1.0 / np.diff(before), np.diff(before))[:, None]
    weights, moves = np.zeros((x.shape[1], 2)), np.zeros((2, 2))
    adam = Adam([weights, moves], 0.1)
    for _ in range(turns):
        found, pairs = marginals(x @ weights, before, moves, pairs=True)
        adam.step([x.T @ ((truth - found) * weight) / len(labels) - 1e-4 * weights, (moved - pairs) / len(y) - 1e-3 * moves])
    return weights, moves


def text_scores(model: tuple[np.ndarray, np.ndarray], texts: pa.Array) -> np.ndarray:
    """The score of every text of a batch: the lines' mean probability of being good, weighted by length."""
    weights, moves = model
    scores = np.empty(len(texts))
    for row, end, data, offsets in blocks(texts):
        before = lines(data, offsets)[2]
        found, weight, at = np.empty((before[-1], 2)), np.empty(before[-1]), 0
        for x, length in line_features(data, offsets):
            found[at : at + len(x)], weight[at : at + len(x)] = x @ weights, length + 1
            at += len(x)
        good = marginals(found, before, moves)[0][:, 1]
        good *= weight
        scores[row:end] = np.add.reduceat(good, before[:-1]) / np.add.reduceat(weight, before[:-1])
    return np.clip(scores, 0, 1)


def _model(docs: DataFrame, labels: DataFrame, per_class: int, id_column: str, text_column: str):
    """The fitted model for all workers, or the score of every text if the labels don't differ."""
    known = labels.select(F.col(id_column).alias("id"), F.col("quality").cast("int").alias("label")).where("label in (0, 1)")
    sample = labelled_texts(docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")), known, per_class)
    y = sample["label"].to_numpy().astype(np.int64)
    if len(np.unique(y)) < 2:
        return float(y[0]) if len(y) else 1.0
    return docs.sparkSession.sparkContext.broadcast(fit(y, sample["text"]))


def score_quality(docs: DataFrame, labels: DataFrame, *, per_class: int = SAMPLE_PER_CLASS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text between 0 (bad) and 1 (good).

    ``labels`` has the id and ``quality`` (0 or 1) of some documents; at most
    ``per_class`` of each are used to fit the model. Returns the id and
    ``score``, one row per input row. A null text counts as empty, and an
    empty text as one empty line. If no document has a label, every score is
    1; if all labels are alike, it is that label.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    model = _model(docs, labels, per_class, id_column, text_column)
    if isinstance(model, float):
        return rows.select(F.col("id").alias(id_column), F.lit(model).alias("score"))
    id_type = rows.schema["id"].dataType
    schema = pa.schema([("id", to_arrow_type(id_type)), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch_of({"id": batch.column(0), "score": text_scores(model.value, batch.column(1))}, schema)

    return rows.mapInArrow(score, f"id {id_type.simpleString()}, score double").withColumnRenamed("id", id_column)


def keep_good(docs: DataFrame, labels: DataFrame, least: float, *, per_class: int = SAMPLE_PER_CLASS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose texts score ``least`` or more; scores are those of ``score_quality``."""
    model = _model(docs, labels, per_class, id_column, text_column)
    if isinstance(model, float):
        return docs if model >= least else docs.limit(0)
    return rows_where(docs, text_column, lambda texts: text_scores(model.value, texts) >= least)
