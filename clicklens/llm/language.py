"""Languages of texts from a linear-chain random field over words.

Each word has a language. It is known by its affixes and inner letter
sequences, by a lexicon of words seen in training, and by the words around it,
since writers seldom switch. Forward-backward gives each word's probabilities,
also in texts that mix languages; a text's language is the one with most words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.chains import Adam, marginals
from clicklens.llm.filters import rows_where
from clicklens.llm.pieces import batch_of
from clicklens.llm.samples import labelled_texts
from clicklens.llm.text_arrays import LOWER, blocks, byte_set, mix, run_hashes, runs

#: Labelled documents of each language that the model is fitted on, at most.
SAMPLE_PER_LANGUAGE = 60
#: The model is fitted on texts that switch language after so many words.
SWITCH_WORDS = 40
#: Training words that occur so often are in the lexicon.
LEXICON_USES = 5

_SIZES = (2, 3, 4)
_BITS = 17
_LETTERS = byte_set(only=(*range(65, 91), *range(97, 123), *range(128, 256)))


class LanguageModel(NamedTuple):
    languages: list[str]
    letters: np.ndarray  # rows by hashed letter sequence; the last stands for none
    lexicon: np.ndarray  # sorted hashes of words
    words: np.ndarray  # rows by word of the lexicon; the last stands for none
    moves: np.ndarray


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The number of each word in a list of distinct ones, the words before each text, and hashes and letter sequences of the distinct ones.

    Letter sequences are columns by word of (word, hash) pairs, with a mark at either end of a word.
    """
    low = LOWER[data]
    starts, ends, before = runs(low, offsets, _LETTERS)
    codes, hashes = pd.factorize(run_hashes(low, starts, ends))
    first = np.empty(len(hashes), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    a, size = starts[first], (ends - starts)[first] + 2
    to = np.concatenate([[0], np.cumsum(size)])
    shown = np.concatenate([[0], low, [0]]).astype(np.uint64)[np.arange(to[-1]) + np.repeat(a - to[:-1], size)]
    shown[to[:-1]], shown[to[1:] - 1] = 1, 2
    left = np.repeat(to[1:], size) - np.arange(to[-1])
    grams = np.full((to[-1], len(_SIZES)), 1 << _BITS, np.int64)
    key = shown.copy()
    for column, n in enumerate(_SIZES):
        for k in range(1 if column == 0 else _SIZES[column - 1], n):
            key[: len(key) - k] = (key[: len(key) - k] << np.uint64(8)) | shown[k:]
        fits = left >= n
        grams[fits, column] = (mix(key[fits] + np.uint64(n)) >> np.uint64(64 - _BITS)).astype(np.int64)
    return codes, before, hashes, (grams, to)


def _lookup(lexicon: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    if not len(lexicon):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
    return np.where(lexicon[at] == hashes, at, len(lexicon))


def _word_scores(letters: np.ndarray, words: np.ndarray, grams: np.ndarray, to: np.ndarray, known: np.ndarray) -> np.ndarray:
    if len(to) < 2:
        return np.zeros((0, letters.shape[1]))
    total = letters[grams[:, 0]]
    for column in range(1, grams.shape[1]):
        total += letters[grams[:, column]]
    return np.add.reduceat(total, to[:-1]) + words[known]


def fit(languages: list[str], labels: np.ndarray, texts: pa.ChunkedArray, turns: int = 25) -> LanguageModel:
    """Learn from texts of known language, cut into runs of words that follow each other in mixed order."""
    whole = texts.combine_chunks()
    (_, _, data, offsets), = blocks(whole, 1 << 62)
    codes, before, hashes, (grams, to) = distinct_words(data, offsets)
    n_words = np.diff(before)
    y, place = np.repeat(labels, n_words), np.arange(len(codes)) - np.repeat(before[:-1], n_words)
    run = np.repeat(np.arange(len(labels), dtype=np.uint64), n_words) * np.uint64(1 << 32) + (place // SWITCH_WORDS).astype(np.uint64)
    order = np.lexsort((place, mix(run)))
    codes, y = codes[order], y[order]
    k = len(languages)
    ends = np.append(np.arange(0, len(codes), 25 * SWITCH_WORDS), len(codes))
    truth, moved = np.eye(k)[y], np.zeros((k, k))
    within = np.ones(len(codes), bool)
    within[ends[:-1]] = False
    at = np.flatnonzero(within)
    np.add.at(moved, (y[at - 1], y[at]), 1)
    moved += np.bincount(y[ends[:-1]], minlength=k) / k

    lexicon = np.sort(hashes[np.bincount(codes, minlength=len(hashes)) >= LEXICON_USES])
    known = _lookup(lexicon, hashes)
    letters, words, moves = np.zeros(((1 << _BITS) + 1, k), np.float32), np.zeros((len(lexicon) + 1, k), np.float32), np.zeros((k, k))
    adam, share = Adam([letters, words, moves], 0.1), truth.sum(axis=0)
    even = (len(y) / k / np.maximum(share, 1))[y][:, None]
    of = np.repeat(np.arange(len(hashes)), np.diff(to))
    for _ in range(turns):
        scores = _word_scores(letters, words, grams, to, known)
        found, pairs = marginals(scores[codes], ends, moves, pairs=True)
        miss = (truth - found) * even
        by_word = np.column_stack([np.bincount(codes, miss[:, j], len(hashes)) for j in range(k)]) / len(y)
        by_gram = np.column_stack([sum(np.bincount(grams[:, c], by_word[of, j], (1 << _BITS) + 1) for c in range(grams.shape[1])) for j in range(k)])
        by_lexicon = np.column_stack([np.bincount(known, by_word[:, j], len(lexicon) + 1) for j in range(k)])
        by_gram[-1] = by_lexicon[-1] = 0
        adam.step([by_gram.astype(np.float32) - 1e-6 * letters, by_lexicon.astype(np.float32) - 1e-6 * words, (moved - pairs) / len(y) - 1e-5 * moves])
    return LanguageModel(languages, letters, lexicon, words, moves)


def word_languages(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each language for every word of a block of texts, and the words before each text."""
    codes, before, hashes, (grams, to) = distinct_words(data, offsets)
    scores = _word_scores(model.letters, model.words, grams, to, _lookup(model.lexicon, hashes))
    return marginals(scores[codes], before, model.moves)[0], before


def text_languages(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The language with most words of every text of a batch, and its mean probability over the words."""
    names, found, scores = np.array([*model.languages, "und"], object), np.empty(len(texts), object), np.empty(len(texts))
    ascii_letters = _LETTERS.copy()
    ascii_letters[128:] = False
    for row, end, data, offsets in blocks(texts):
        by_word, before = word_languages(model, data, offsets)
        sums = np.concatenate([np.zeros((1, by_word.shape[1])), np.cumsum(by_word, axis=0)])
        n_words = np.diff(before)
        share = np.diff(sums[before], axis=0) / np.maximum(n_words, 1)[:, None]
        best = share.argmax(axis=1)
        plain = np.diff(np.concatenate([[0], np.cumsum(ascii_letters[data])])[offsets])
        none = n_words == 0
        for i in np.flatnonzero(~none & (plain == 0)):
            none[i] = not any(c.isalpha() for c in data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace"))
        found[row:end] = names[np.where(none, len(names) - 1, best)]
        scores[row:end] = np.where(none, 0.0, np.clip(share[np.arange(len(best)), best], 0, 1))
    return found, scores


def _model(labelled: DataFrame, per_language: int, id_column: str, text_column: str, language_column: str):
    """The fitted model for all workers, or nothing if no text has a language."""
    known = labelled.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("label")).where("text is not null and label is not null")
    sample = labelled_texts(known.select("id", "text"), known.select("id", "label"), per_language)
    languages = sorted(set(sample["label"].to_pylist()))
    if not languages:
        return None
    labels = np.searchsorted(np.array(languages), np.array(sample["label"].to_pylist()))
    return labelled.sparkSession.sparkContext.broadcast(fit(languages, labels, sample["text"]))


def identify_language(docs: DataFrame, labelled: DataFrame, *, per_language: int = SAMPLE_PER_LANGUAGE, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Predict the language of every text.

    ``labelled`` has ids, texts and languages to learn from; at most
    ``per_language`` documents of each are used. Returns the id,
    ``lang_pred`` and ``score`` (the mean probability of that language over
    the text's words), one row per input row. Null texts and texts without a
    letter are ``und`` with score 0, and so is every text if nothing is labelled.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    model = _model(labelled, per_language, id_column, text_column, language_column)
    if model is None:
        return rows.select(F.col("id").alias(id_column), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    id_type = rows.schema["id"].dataType
    schema = pa.schema([("id", to_arrow_type(id_type)), ("lang_pred", pa.string()), ("score", pa.float64())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = text_languages(model.value, batch.column(1))
            yield batch_of({"id": batch.column(0), "lang_pred": found, "score": scores}, schema)

    return rows.mapInArrow(identify, f"id {id_type.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_column)


def keep_known(docs: DataFrame, labelled: DataFrame, least: float, *, per_language: int = SAMPLE_PER_LANGUAGE, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The rows, with all their columns, whose texts have a language that scores ``least`` or more in ``identify_language``."""
    model = _model(labelled, per_language, id_column, text_column, language_column)
    if model is None:
        return docs.limit(0)

    def judge(texts: pa.Array) -> np.ndarray:
        found, scores = text_languages(model.value, texts)
        return (found != "und") & (scores >= least)

    return rows_where(docs, text_column, judge)
