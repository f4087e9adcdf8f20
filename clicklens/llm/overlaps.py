"""Passages of benchmark items in documents, found by winnowing, in Spark expressions only.

Of every ``WINDOW - GRAM + 1`` neighbouring word sequences of ``GRAM`` words
the one with the least hash is kept, with its place. Documents and items that
share ``WINDOW`` words in a row then share a kept sequence inside them, so a
join of the kept hashes finds every alignment of such a passage; comparing the
words along it gives the exact places.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.session import new_run_dir

#: Words in a row that count as a copy, and words of a hashed sequence.
WINDOW, GRAM = 10, 5

#: All between words: ASCII other than digits and small letters.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Low bits of a fingerprint hold its place in the text; the others are the hash.
_PLACE = (1 << 28) - 1


def words_of(text: Column) -> Column:
    """Words in small letters (A-Z only): digits, letters and all characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), _BETWEEN), "")


def _alike_words(text: Column) -> Column:
    """Words that are equal wherever ``words_of`` gives equal ones; cheaper, and as many.

    The small form of a capital sigma depends on what follows the word, so it is set beforehand.
    """
    return F.array_remove(F.split(F.lower(F.replace(text, F.lit("Σ"), F.lit("σ"))), _BETWEEN), "")


def _gram(n: int, *marks: Column):
    """A function from a place in ``words`` to the hash of the ``n`` words from there."""
    return lambda i: F.xxhash64(*marks, *[F.get("words", i + k) for k in range(n)])


def _fingerprints(texts: DataFrame, *keys: str) -> DataFrame:
    """The kept sequences of each text: ``keys``, ``hash`` and ``place``."""
    hashed = texts.select(*keys, F.transform(_alike_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words")).where(F.size("words") >= WINDOW)
    grams = hashed.select(
        *keys,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - GRAM),
            lambda i: _gram(GRAM)(i).bitwiseAND(F.lit(~_PLACE)).bitwiseOR(i.cast("long")),
        ).alias("grams"),
    )
    kept = grams.select(
        *keys,
        F.explode(
            F.array_distinct(F.transform(F.sequence(F.lit(0), F.size("grams") - (WINDOW - GRAM + 1)), lambda i: F.least(*[F.get("grams", i + k) for k in range(WINDOW - GRAM + 1)])))
        ).alias("kept"),
    )
    return kept.select(*keys, F.col("kept").bitwiseAND(F.lit(~_PLACE)).alias("hash"), F.col("kept").bitwiseAND(F.lit(_PLACE)).cast("int").alias("place"))


def _whole_items(texts: DataFrame, lengths: list[int], *keys: str) -> DataFrame:
    """Every sequence of one of the given numbers of words, for items shorter than a window."""
    hashed = texts.select(*keys, F.transform(_alike_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    parts = [
        hashed.where(F.size("words") >= n).select(
            *keys,
            F.posexplode(F.transform(F.sequence(F.lit(0), F.size("words") - n), _gram(n, F.lit(n)))).alias("place", "hash"),
        )
        for n in lengths
    ]
    return reduce(DataFrame.unionByName, parts)


def find_overlaps(docs: DataFrame, items: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """Find all places where a document repeats ``WINDOW`` words in a row of an item.

    An item of fewer words must be there as a whole; one without words is never
    found. Returns one row per document row: the id, ``n_words`` and ``spans``
    (``item``, ``start``: words before it, ``length``), one for each window
    found, which may overlap. Null texts have no words. Documents with the same
    id are told apart by their text; repeated item rows add nothing. Other
    columns are not read.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "overlaps")
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).withColumn("key", F.xxhash64("id", "text"))
    wanted = items.select(F.col(item_column).alias("item"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    worded = wanted.withColumn("item_words", words_of(F.col("text"))).where(F.size("item_words") > 0)
    short = sorted(r[0] for r in worded.select(F.size("item_words").alias("n")).where(F.col("n") < WINDOW).distinct().collect())

    kept, of_items = _fingerprints(rows, "key"), _fingerprints(worded, "item", "item_words")
    if short:
        brief = worded.where(F.size("item_words") < WINDOW)
        all_short = reduce(DataFrame.unionByName, [_whole_items(brief.where(F.size("item_words") == n), [n], "item", "item_words") for n in short])
        kept, of_items = kept.unionByName(_whole_items(rows, short, "key")), of_items.unionByName(all_short.select("item", "item_words", "hash", "place"))
    # Written first, so that Spark knows its size before it picks the join.
    of_items.write.parquet(f"{folder}/items")
    stored = spark.read.parquet(f"{folder}/items").withColumnRenamed("place", "item_place")
    aligned = kept.join(stored, "hash").select("key", F.struct("item", (F.col("place") - F.col("item_place")).alias("shift"), "item_words").alias("hit"))
    aligned.groupBy("key").agg(F.collect_set("hit").alias("hits")).write.parquet(f"{folder}/hits")

    # The texts are dealt out by key at every size; no sort is needed, as a task's share of the hits is small.
    found = rows.join(spark.read.parquet(f"{folder}/hits").hint("shuffle_hash"), "key", "left")
    worded_docs = found.select("id", "hits", F.when(F.col("hits").isNotNull(), words_of(F.col("text"))).alias("words"), F.coalesce(F.size(_alike_words(F.col("text"))), F.lit(0)).cast("long").alias("n_words"))

    def places(hit: Column) -> Column:
        size = F.least(F.lit(WINDOW), F.size(hit["item_words"]))
        equal = F.filter(
            F.sequence(F.greatest(F.lit(0), -hit["shift"]), F.greatest(F.size(hit["item_words"]) - size, -hit["shift"])),
            lambda i: (i + size <= F.size(hit["item_words"])) & (F.slice("words", hit["shift"] + i + 1, size) == F.slice(hit["item_words"], i + 1, size)),
        )
        return F.transform(equal, lambda i: F.struct(hit["item"].alias("item"), (hit["shift"] + i).alias("start"), size.alias("length")))

    return worded_docs.select(F.col("id").alias(id_column), "n_words", F.coalesce(F.array_distinct(F.flatten(F.transform("hits", places))), F.expr("array()")).alias("spans"))


def overlap_digests(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Sum up the spans of ``find_overlaps``: words covered, items found and a digest of their ids."""
    items = F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["item"].cast("string"))))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    return found.select(id_column, "n_words", F.size(covered).cast("long").alias("n_hit"), items.alias("items")).select(
        id_column, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )
