"""Numeric arrays in a shared folder: written once by a task, memory-mapped by any worker."""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyarrow import fs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder's full address, with the file system that Spark would take for it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    full = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return "file://" + full[5:] if full.startswith("file:/") and not full.startswith("file://") else full


def write(folder: str, name: str, array: np.ndarray) -> None:
    """Put an array under its name in one step, so that a repeated task does no harm."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(array))
    store.move(part, f"{path}/{name}")


@lru_cache(maxsize=4096)
def read(folder: str, name: str, dtype: str) -> np.ndarray:
    """Map an array into memory. From a remote store it is copied to the worker's temporary folder first."""
    store, path = fs.FileSystem.from_uri(folder)
    at = f"{path}/{name}"
    if not store.get_file_info(at).size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(at, dtype, "r")
    handle, copy = tempfile.mkstemp(prefix="array-")
    with store.open_input_stream(at) as source, os.fdopen(handle, "wb") as out:
        while block := source.read(1 << 24):
            out.write(block)
    mapped = np.memmap(copy, dtype, "r")
    os.unlink(copy)  # made above; the mapping keeps its bytes
    return mapped
