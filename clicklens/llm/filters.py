"""Filtering whole rows in the pass that judges their texts, without a join afterwards."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def rows_where(docs: DataFrame, text_column: str, judge: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, for whose texts ``judge`` gives true; it takes a batch of texts at a time."""
    at = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(judge(batch.column(at)), pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
