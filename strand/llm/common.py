"""Small helpers that several operators of this package share."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

# Distinct words that one Python worker remembers before it starts afresh.
MEMO_LIMIT = 250_000


class Memo(dict):
    """Remembers ``fn(key)`` for every key asked for, in bounded memory."""

    def __init__(self, fn: Callable, limit: int = MEMO_LIMIT):
        super().__init__()
        self.fn, self.limit = fn, limit

    def __missing__(self, key: Hashable):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.fn(key)
        return value


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def slices(batches: Iterator[pd.Series], rows: int = 500) -> Iterator[pd.Series]:
    """The same values in smaller batches, so that less output is held at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def link(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of a[i] and b[i] in place; every entry then names its set's smallest member."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up
