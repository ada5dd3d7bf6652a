"""Misra-Gries summaries: the frequent values of a column in bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


class Summary:
    """At most ``capacity`` 64-bit values with counts that are too low by at most
    ``n / (capacity + 1)`` after n additions."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.values = np.empty(0, np.int64)
        self.counts = np.empty(0, np.int64)

    def add(self, values: np.ndarray) -> None:
        """Count a batch of values.  When more than ``capacity`` distinct values are
        held, the largest count that does not fit is taken off all of them."""
        new, new_counts = np.unique(values, return_counts=True)
        merged, place = np.unique(np.concatenate([self.values, new]), return_inverse=True)
        counts = np.zeros(len(merged), np.int64)
        np.add.at(counts, place, np.concatenate([self.counts, new_counts]))
        if len(merged) > self.capacity:
            cut = np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1]
            counts -= cut
            merged, counts = merged[counts > 0], counts[counts > 0]
        self.values, self.counts = merged, counts


def merged(summaries: DataFrame, total: int, share: float) -> DataFrame:
    """Add up the summaries (``value``, ``count``) of all partitions and keep every
    value that may hold at least ``share`` of the ``total`` additions.  With a
    capacity of at least 2 / share this is complete and returns at most 2 / share rows."""
    return (summaries.groupBy("value").agg(F.sum("count").alias("count"))
            .filter(F.col("count") >= F.lit(share * total / 2)))


def frequent_values(frame: DataFrame, name: str, share: float, total: int) -> DataFrame:
    """Candidates for the values of a bigint column that ``share`` of all rows hold."""
    capacity = int(np.ceil(2 / share))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(capacity)
        for batch in batches:
            summary.add(batch.column(0).drop_null().to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([pa.array(summary.values), pa.array(summary.counts)], ["value", "count"])

    return merged(frame.select(name).mapInArrow(summarise, "value long, count long"), total, share)
