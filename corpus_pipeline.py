"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
the step before kept and the folder of the other tables. All but the last
return documents with all their columns. They decide on each pair of id and
text by itself, so ids may be null or stand for several texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm import language, near_duplicates, overlaps, packing, quality
from clicklens.llm.runs import tokenizer
from clicklens.session import new_run_dir

#: A document goes if less than this share of its words is of one language.
LEAST_LANGUAGE_SHARE = 0.5
#: A document goes if its quality is below this.
LEAST_QUALITY = 0.3
#: Documents that share at least this much of their five-word shingles are near duplicates.
LEAST_SHARED_PERCENT = 80


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with ``row_key``, a number for each pair of id and text; it is there for null ids and texts too."""
    return docs.withColumn("row_key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))


def _without(docs: DataFrame, rejected: DataFrame, step: str) -> DataFrame:
    """The documents whose row keys are not among the rejected; those are written first, so that the join knows their number."""
    folder = new_run_dir(docs.sparkSession, step)
    rejected.select("row_key").write.parquet(f"{folder}/rejected")
    return _keyed(docs).join(docs.sparkSession.read.parquet(f"{folder}/rejected"), "row_key", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those in no main language."""
    return language.keep_known(docs, docs, LEAST_LANGUAGE_SHARE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose lines look like those of documents labelled bad."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Documents without an id come last in their group. Of rows that repeat both
    id and text one is kept, also if the text is null or has no words.
    """
    folder = new_run_dir(spark, "groups")
    keyed = _keyed(docs)
    near_duplicates.group_near_duplicates(keyed, percent=LEAST_SHARED_PERCENT, id_column="row_key").select("row_key", "component_id").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    copies = rows.where("row_key != component_id")
    copies.unionByName(copies.select(F.col("component_id").alias("row_key"), "component_id")).distinct().write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    by_id = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    first = keyed.select("doc_id", "row_key").join(members, "row_key").groupBy("component_id").agg(F.min(by_id).alias("first")).select("first.row_key")
    kept = _without(docs, members.join(first, "row_key", "left_anti"), "duplicates")

    rows.groupBy("row_key").count().where("count > 1").select("row_key").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    if repeated.isEmpty():
        return kept
    once = _keyed(kept).join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)
    return _without(kept, repeated, "repeated").unionByName(once)


def keep_free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    found = overlaps.find_overlaps(_keyed(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id_column="row_key")
    return _without(docs, found.where(F.size("spans") > 0), "benchmark")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark overlaps", keep_free_of_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all steps to the table ``documents``; each step's result is stored before the next reads it."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, step) in enumerate(STAGES):
        step(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
