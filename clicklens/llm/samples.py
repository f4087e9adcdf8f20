"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the ids of one label are ranked in before the best of all parts are.
SHARES = 32


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int) -> pa.Table:
    """Whole texts of at most ``per_label`` documents of each label, as (label, text).

    ``docs`` has id and text; ``labels`` has id and label. Documents are drawn
    by a hash of the id, so a rerun draws the same. Of several labels or texts
    of one id the smallest counts. Only ids are ranked; the texts are read
    afterwards, for the chosen ids alone.
    """
    ranked = labels.dropna().groupBy("id").agg(F.min("label").alias("label")).join(docs.select("id").distinct(), "id")
    # Ranked within shares of a label first, so that no task gets all ids of a frequent one.
    for keys in (["label", F.pmod(F.hash("id"), F.lit(SHARES))], ["label"]):
        by_hash = Window.partitionBy(*keys).orderBy(F.xxhash64("id"), "id")
        ranked = ranked.withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= per_label)
    chosen = ranked.select("id", "label")
    # The chosen ids number at most per_label for each label, so they may be broadcast.
    drawn = docs.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
    return drawn.toArrow().sort_by([("label", "ascending"), ("id", "ascending")]).select(["label", "text"])
