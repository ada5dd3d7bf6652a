"""Hard negatives for contrastive training: rows of another label that score almost as
high with an anchor as its positives do.

Every anchor is scored against every row, exactly.  For groups of eight dimensions a
table holds an anchor's sums over all 256 subsets of the group.  Each row is cut into
bit planes, whose bytes are indices into these tables: one lookup adds eight products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from chargeline.llm.tables import column
from chargeline.session import job_location

#: Anchors that one pass over the rows serves; their vectors and positives are sent to every task.
ANCHORS_PER_PASS = 4096

#: Rows scored at once, and bytes of the tables they are scored with.
ROWS_AT_ONCE, TABLE_BYTES = 1024, 4_000_000

LIMIT = 2.0 ** 62
NO_SCORE = np.iinfo(np.int64).min


def whole_vectors(rows: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of the rows that have a label and only finite components.

    Components become floor(scale * x).  Shorter vectors are filled up with zeros."""
    rows = rows.filter(pc.and_(pc.is_valid(rows["label"]), pc.is_valid(rows["vector"])))
    sizes = pc.list_value_length(rows["vector"]).to_numpy().astype(np.int64)
    parts = pc.list_flatten(rows["vector"]).cast(pa.float64()).to_numpy()
    vectors = np.zeros((len(sizes), sizes.max(initial=0)))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = parts
    finite = np.isfinite(vectors).all(1)
    whole = np.floor(vectors[finite] * scale).clip(-LIMIT, LIMIT).astype(np.int64)
    ids, labels = (rows[name].to_numpy().astype(np.int64)[finite] for name in ("id", "label"))
    return ids, labels, whole


def grouped(vectors: np.ndarray) -> np.ndarray:
    """Dimensions in groups of eight, the last one filled up with zeros."""
    rows, size = vectors.shape
    return np.pad(vectors, ((0, 0), (0, -size % 8))).reshape(rows, -1, 8)


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes (plane, group, row) of the vectors in two's complement, lowest plane first."""
    largest = int((vectors ^ (vectors >> 63)).max(initial=0))
    parts = grouped(vectors)
    return np.stack([np.packbits((parts >> plane & 1).astype(np.uint8), axis=2, bitorder="little")[:, :, 0].T
                     for plane in range(largest.bit_length() + 1)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables (group, subset, anchor): the sum of an anchor's components over each subset."""
    parts = grouped(anchors).transpose(1, 2, 0)
    tables = np.zeros((len(parts), 256, len(anchors)), np.int64)
    for i in range(8):
        tables[:, 1 << i:2 << i] = tables[:, :1 << i] + parts[:, i, None]
    return tables


def scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products (row, anchor).  The highest plane is the sign and counts negative."""
    total = np.zeros((planes.shape[2], tables.shape[2]), np.int64)
    found = np.empty_like(total)
    for plane in range(len(planes) - 1, -1, -1):
        total <<= 1
        for table, subsets in zip(tables, planes[plane]):
            np.take(table, subsets, axis=0, out=found)
            total += found
        if plane == len(planes) - 1:
            np.negative(total, out=total)
    return total


@dataclass
class Searches:
    """What to look for: per search an anchor (position in ``vectors``) and the lowest
    and highest score.  ``same`` asks for rows of the anchor's label, else of others."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    most: int


class Best:
    """The ``most`` best rows of each search so far: highest score, then smallest id."""

    def __init__(self, searches: int, most: int):
        self.most = most
        self.floor = np.full(searches, NO_SCORE)
        self.search = self.id = self.score = np.empty(0, np.int64)

    def add(self, search: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        search, ids, score = (np.concatenate(x) for x in ((self.search, search), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, ~score, search))
        search, ids, score = search[order], ids[order], score[order]
        rank = np.arange(len(search)) - np.searchsorted(search, search)
        kept = rank < self.most
        last = rank == self.most - 1
        self.floor[search[last]] = score[last]
        self.search, self.id, self.score = search[kept], ids[kept], score[kept]


def best_of_part(wanted: Searches, scale: int, batches: Iterator[pa.RecordBatch]) -> Best:
    """Run all searches over the rows of one task."""
    best = Best(len(wanted.anchor), wanted.most)
    groups = -(-wanted.vectors.shape[1] // 8)
    step = max(1, TABLE_BYTES // (256 * 8 * max(1, groups)))
    by_anchor = np.argsort(wanted.anchor, kind="stable")
    for batch in batches:
        ids, labels, vectors = whole_vectors(pa.Table.from_batches([batch]), scale)
        for first in range(0, len(wanted.ids), step):
            tables = subset_sums(wanted.vectors[first:first + step])
            span = np.searchsorted(wanted.anchor, [first, first + step], sorter=by_anchor)
            search = by_anchor[span[0]:span[1]]
            anchor = wanted.anchor[search]
            for start in range(0, len(ids), ROWS_AT_ONCE):
                part = slice(start, start + ROWS_AT_ONCE)
                score = scores(bit_planes(vectors[part]), tables)[:, anchor - first]
                fits = (score >= np.maximum(wanted.low, best.floor)[search]) & (score <= wanted.high[search])
                fits &= (labels[part, None] == wanted.labels[anchor]) == wanted.same
                fits &= ids[part, None] != wanted.ids[anchor]
                row, hit = np.nonzero(fits)
                best.add(search[hit], ids[part][row], score[row, hit])
    return best


def found(rows: DataFrame, wanted: Searches, scale: int) -> DataFrame:
    """The best rows of every search: ``search``, ``rank`` from 1, ``id`` and ``score``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = best_of_part(wanted, scale, batches)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.search, best.id, best.score)], ["search", "id", "score"])

    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(run, "search long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted.most))


def tenths(value: np.ndarray, n: int, up: bool = False) -> np.ndarray:
    """n / 10 of whole numbers, rounded down or up, without overflow."""
    whole, rest = np.divmod(value, 10)
    return whole * n + (-(-rest * n // 10) if up else rest * n // 10)


def hard_negatives(vectors: DataFrame, anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", scale: int = 256, positives: int = 5, negatives: int = 10,
                   least_tenths: int = 3, most_tenths: int = 9) -> DataFrame:
    """Per anchor and positive the hardest negatives: ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``.

    ``anchor`` is a condition on the rows.  An anchor's positives are the best
    ``positives`` other rows of its label.  Negatives have another label and between
    ``least_tenths`` and ``most_tenths`` tenths of the positive's score; higher ones may
    well be unlabelled positives.  Equal scores go by the smaller id.

    Scores are inner products of the components floor(``scale`` * x).  Rows with a null
    label, a null vector, or any null or non-finite component take no part.  Missing
    components of shorter vectors count as zero.  Rows that repeat an id count each as a
    candidate; as an anchor the one with the smallest label and vector counts.  An empty
    table gives an empty result; other columns are ignored.

    Anchors are served in groups of about ``ANCHORS_PER_PASS``, each in two passes over
    all rows, so that a task holds a bounded number of them.
    """
    spark = vectors.sparkSession
    rows = vectors.select(column(id_column).cast("long").alias("id"), column(label_column).cast("long").alias("label"),
                          column(vector_column).alias("vector"))
    usable = F.col("label").isNotNull() & F.col("vector").isNotNull() & F.col("id").isNotNull()
    anchors = (vectors.filter(anchor).select(*[column(c).alias(n) for c, n in (
        (id_column, "id"), (label_column, "label"), (vector_column, "vector"))]).filter(usable)
        .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    passes = max(1, -(-anchors.count() // ANCHORS_PER_PASS))
    group = F.pmod(F.xxhash64("id"), F.lit(passes))
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    path = job_location(spark, "corpus", "hard-negatives")
    for n in range(passes):
        ids, labels, whole = whole_vectors(anchors.filter(group == n).toArrow(), scale)
        every = np.arange(len(ids))
        near = found(rows, Searches(ids, labels, whole, every, np.full(len(ids), NO_SCORE),
                                    np.full(len(ids), np.iinfo(np.int64).max), True, positives), scale).toArrow()
        of, positive, score = (near[name].to_numpy() for name in ("search", "id", "score"))
        wanted = Searches(ids, labels, whole, of, tenths(score, least_tenths, up=True), tenths(score, most_tenths), False, negatives)
        pairs = spark.createDataFrame(pa.table({
            "search": pa.array(np.arange(len(of))), "anchor_id": pa.array(ids[of]), "positive_id": pa.array(positive),
            "positive_score": pa.array(score)}))
        (found(rows, wanted, scale).join(F.broadcast(pairs), "search")
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.parquet(f"{path}/pass={n}"))
    return spark.read.schema(schema).parquet(*[f"{path}/pass={n}" for n in range(passes)])
