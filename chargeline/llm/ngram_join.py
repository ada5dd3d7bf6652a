"""Documents that share most of their word 5-grams, found with a token-group matrix.

A document's tokens are its distinct 5-word shingles.  Two documents link when the
Jaccard similarity of their tokens is at least ``THRESHOLD``.  The steps are exact:

1. Every document lists the few tokens of which it must share one with any partner:
   the first 20 % in a common order that puts frequent tokens last.  Partners share no
   token before the first listed one that both have, so the tokens from there on bound
   how many they share.  Listed tokens of the same documents count as one.
2. Documents that share a listed token are compared with one of them, and then with
   a few drawn ones.  The links found this way partition similar documents
   into groups.
3. The matrix records which listed tokens occur in which group, and each group keeps
   the union of its members' tokens as a bitmap.  For a document and a group that share
   a listed token, the bitmap bounds how many tokens the document can share with any
   member.  Only groups whose bound reaches the threshold are opened and their members
   compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import BooleanType

from chargeline.llm.components import components
from chargeline.llm.heavy_hitters import Summary
from chargeline.llm.shingles import shingle_sets
from chargeline.llm.tables import column, read, stored, stored_by_key

#: Least Jaccard similarity of a link, in percent.
THRESHOLD = 80

#: Further documents per token that all others are compared with before groups are opened.
CENTRES = 4

#: Tokens that can be known as frequent; bounds what is broadcast (8 bytes each).
FREQUENT_TOKENS = 1 << 18

#: Tokens that a task can keep in its summary of frequent ones.
COUNTED_TOKENS = 1 << 20

#: Tokens counted at once before they enter the summary of frequent tokens.
COUNTED_AT_ONCE = 2_000_000


def listed(n: int) -> int:
    """Of n tokens in a common order, how many must hold one that a partner shares."""
    return n - -(-THRESHOLD * n // 100) + 1


def bitmap(tokens: np.ndarray) -> bytes:
    """Which hash positions the tokens take, in at least two bits per token."""
    bits = np.zeros(max(64, 1 << int(2 * len(tokens) - 1).bit_length()), bool)
    bits[tokens & (len(bits) - 1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def resized(bits: np.ndarray, size: int) -> np.ndarray:
    """A bitmap for another number of positions; it still covers all its tokens."""
    if len(bits) > size:
        return np.bitwise_or.reduce(bits.reshape(-1, size), 0)
    return np.tile(bits, size // len(bits))


def missing(own: bytes, other: bytes) -> int:
    """At least so many of the own tokens are not among the other ones."""
    a, b = np.frombuffer(own, np.uint8), np.frombuffer(other, np.uint8)
    return int(np.bitwise_count(a & ~resized(b, len(a))).sum())


def frequent_tokens(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that many documents share, with their counts, by a Misra-Gries summary over
    all documents.  They only decide the common order, so a missed one or a low count
    costs time, not links."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, waiting, size = Summary(COUNTED_TOKENS), [], 0
        for batch in batches:
            for tokens in shingle_sets(batch.column(0)):
                waiting.append(tokens)
                size += len(tokens)
                if size >= COUNTED_AT_ONCE:
                    summary.add(np.concatenate(waiting))
                    waiting, size = [], 0
        summary.add(np.concatenate([np.empty(0, np.int64), *waiting]))
        often = summary.counts > 1
        yield pa.RecordBatch.from_arrays([pa.array(summary.values[often]), pa.array(summary.counts[often])],
                                         ["token", "count"])

    counted = stored(documents.select("text").mapInArrow(count, "token long, count long").groupBy("token").agg(
        F.sum("count").alias("count")), "token-counts")
    # The executors cut the counts at the lowest power of a root of two that leaves few enough tokens.
    size = F.floor(4 * F.log2("count"))
    sizes = counted.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    left, least = FREQUENT_TOKENS, math.inf
    for row in sizes:
        left -= row["count"]
        if left < 0:
            break
        least = row["size"]
    most = counted.filter(size >= least).toPandas().sort_values("token")
    return most["token"].to_numpy(np.int64), most["count"].to_numpy(np.int64)


def profiles(documents: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``key``, ``n_shingles``, ``tokens_id`` (equal for equal
    token sets, by a 64-bit digest) and ``bits``."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(t), int.from_bytes(blake2b(t.tobytes(), digest_size=8).digest(), "little", signed=True),
                     bitmap(t)) for t in shingle_sets(batch.column("text"))]
            size, tokens_id, bits = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array(size, pa.int64()), pa.array(tokens_id, pa.int64()),
                 pa.array(bits, pa.binary())], ["doc_id", "key", "n_shingles", "tokens_id", "bits"])

    return documents.mapInArrow(profile, f"doc_id {kind}, key long, n_shingles long, tokens_id long, bits binary")


def listed_tokens(documents: DataFrame, frequent: np.ndarray, counts: np.ndarray) -> DataFrame:
    """``token``, ``tokens_id``, ``n_shingles`` and ``rest`` (tokens from this one on) for the
    listed tokens of all different token sets.  The common order is by count, then by hash."""
    names = ["token", "tokens_id", "n_shingles", "rest"]

    def rows(parts: list[tuple[np.ndarray, int, int]]) -> pa.RecordBatch:
        lengths = [len(tokens) for tokens, _, _ in parts]
        sizes = np.array([size for _, _, size in parts], np.int32)
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([tokens for tokens, _, _ in parts])),
            pa.array(np.repeat(np.array([owner for _, owner, _ in parts], np.int64), lengths)),
            pa.array(np.repeat(sizes, lengths)),
            pa.array(np.concatenate([np.arange(size, size - n, -1, dtype=np.int32) for size, n in zip(sizes, lengths)]))], names)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            parts, waiting = [], 0
            for own in shingle_sets(batch.column(0)):
                owner = int.from_bytes(blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)
                if not len(own) or owner in done:
                    continue
                done.add(owner)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, own), len(frequent) - 1)
                    often = frequent[at] == own
                    own = np.concatenate([own[~often], own[often][np.argsort(counts[at[often]], kind="stable")]])
                parts.append((own[:listed(len(own))], owner, len(own)))
                waiting += listed(len(own))
                if waiting > 200_000:
                    yield rows(parts)
                    parts, waiting = [], 0
            if parts:
                yield rows(parts)

    return documents.select("text").mapInArrow(explode, "token long, tokens_id long, n_shingles int, rest int")


def shared_tokens(owners: DataFrame) -> DataFrame:
    """The listed tokens that several token sets have, one row per set.  Tokens of the same
    owners become one, named by a digest of the owners: of these tokens, two owners share
    the first one too, which has the most tokens from there on."""
    token, owner = Window.partitionBy("token"), F.xxhash64("tokens_id")
    half = lambda value: F.sum(value.bitwiseAND(F.lit(0xFFFFFFFF))).over(token)
    known = owners.withColumns({"least": F.min("tokens_id").over(token), "most": F.max("tokens_id").over(token),
                                "low": half(owner), "high": half(F.shiftrightunsigned(owner, 32))})
    return (known.filter("least < most").withColumn("token", F.xxhash64("least", "most", "low", "high"))
            .groupBy("token", "tokens_id").agg(F.max("n_shingles").alias("n_shingles"), F.max("rest").alias("rest")))


def can_link(a_size: int, b_size: int, a_bits: bytes, b_bits: bytes) -> bool:
    """Whether sizes and bitmaps leave room for the least similarity."""
    shared = -(-THRESHOLD * (a_size + b_size) // (100 + THRESHOLD))
    return (shared <= min(a_size, b_size) and missing(a_bits, b_bits) <= a_size - shared
            and missing(b_bits, a_bits) <= b_size - shared)


def can_hold_partner(size: int, bits: bytes, union: bytes) -> bool:
    """Whether a group with this union may have a member similar to the document."""
    return missing(bits, union) < listed(size)


def linked(pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b`` of tokens_id) that really reach the threshold.  Sizes and
    bitmaps rule out most others before any text is read again.  ``texts`` is stored by
    ``key``, so that only the pairs move to their texts."""
    side = lambda name: sets.select(F.col("tokens_id").alias(name), F.col("n_shingles").alias(f"{name}_size"),
                                    F.col("bits").alias(f"{name}_bits"), F.col("key").alias(f"{name}_key"))
    likely = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                    .filter(F.udf(can_link, BooleanType(), useArrow=True)("a_size", "b_size", "a_bits", "b_bits"))
                    .select("a", "b", "a_key", "b_key"), "likely-pairs")
    compared = (likely.join(texts.select(F.col("key").alias("a_key"), F.col("text").alias("a_text")), "a_key")
                .join(texts.select(F.col("key").alias("b_key"), F.col("text").alias("b_text")), "b_key"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(shingle_sets(batch.column("a_text")), shingle_sets(batch.column("b_text"))):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= THRESHOLD * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return stored(compared.select("a", "b", "a_text", "b_text").mapInArrow(verify, "a long, b long").distinct(), "links")


def group_matrix(matrix: DataFrame, groups: DataFrame) -> DataFrame:
    """The cells (``token``, ``tokens_id``, ``group``, ``n_shingles``, ``rest``) of tokens that
    several groups have.  ``groups`` are the components of the links so far."""
    groups = groups.select(F.col("node").alias("tokens_id"), "component")
    token = Window.partitionBy("token")
    cells = (matrix.join(groups, "tokens_id", "left").withColumn("group", F.coalesce("component", "tokens_id"))
             .withColumns({"first": F.min("group").over(token), "last": F.max("group").over(token)}))
    return stored(cells.filter("first < last").select("token", "tokens_id", "group", "n_shingles", "rest"), "token-group-matrix")


def enough_left(a: str, b: str) -> Column:
    """Whether two sets can reach the threshold with the tokens from a shared one on.
    ``a`` and ``b`` prefix the columns ``n_shingles`` and ``rest``."""
    size = F.col(f"{a}n_shingles").cast("long") + F.col(f"{b}n_shingles")
    return (100 + THRESHOLD) * F.least(f"{a}rest", f"{b}rest").cast("long") >= THRESHOLD * size


def other_centres(cells: DataFrame) -> DataFrame:
    """Pairs of each document with further documents of its tokens that are not in its
    group yet: the one that shares most listed tokens with others, and drawn ones.  Loose
    copies often resemble only their original.  It has no changes of its own, so that it
    shares more listed tokens than they do.  The number of pairs grows with the matrix only."""
    token = Window.partitionBy("token")
    draws = range(CENTRES)
    cells = cells.join(cells.groupBy("tokens_id").agg(F.count("*").alias("cells")), "tokens_id")
    order = [-F.col("cells"), *[F.xxhash64("tokens_id", F.lit(i)) for i in draws[1:]]]
    drawn = cells.withColumns({f"centre{i}": F.min(F.struct(order[i].alias("draw"), "tokens_id", "group", "n_shingles", "rest"))
                               .over(token) for i in draws})
    pairs = drawn.select("tokens_id", "group", "n_shingles", "rest", F.explode(F.array(*[f"centre{i}" for i in draws])).alias("centre"))
    return (pairs.filter(F.expr("group <> centre.group") & enough_left("", "centre."))
            .select(F.least("tokens_id", "centre.tokens_id").alias("a"), F.greatest("tokens_id", "centre.tokens_id").alias("b"))
            .distinct())


def unions(members: DataFrame) -> DataFrame:
    """Each group's union of member bitmaps (``group``, ``bits``).  Tasks first unite
    what they read, so that a large group meets as one row from each of them."""
    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        united: dict[int, np.ndarray] = {}
        for batch in batches:
            for group, bits in zip(batch.column("group").to_pylist(), batch.column("bits").to_pylist()):
                own, known = np.frombuffer(bits, np.uint8), united.get(group)
                if known is not None:
                    size = max(len(own), len(known))
                    own = resized(own, size) | resized(known, size)
                united[group] = own
        yield pa.RecordBatch.from_arrays([pa.array(list(united), pa.int64()),
                                          pa.array([b.tobytes() for b in united.values()], pa.binary())], ["group", "bits"])

    kind = "group long, bits binary"
    return members.select("group", "bits").mapInArrow(unite, kind).repartition("group").mapInArrow(unite, kind)


def similar_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach, its own included), ``key`` and ``kept`` (true for one row of each
    component).

    A text of one to four words has one token, the whole sequence.  Texts without words,
    null and empty ones, have none and link with nothing.  Equal texts link.  Of rows
    that repeat an id and a text, all carry ``kept`` when one does.  An empty table gives
    an empty result; other columns are ignored.
    """
    texts = documents.select(column(id_column).alias("doc_id"), column(text_column).alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text"))
    known = stored(profiles(texts), "token-profiles")
    matrix = stored(shared_tokens(listed_tokens(texts, *frequent_tokens(texts))), "token-owners")
    sets = stored(known.join(matrix.select("tokens_id").distinct(), "tokens_id").groupBy("tokens_id").agg(
        F.min_by(F.struct("n_shingles", "bits", "key"), "key").alias("of")).select("tokens_id", "of.*"), "token-sets")

    # One text for each token set that may have a partner; keys repeat where rows do.
    texts = stored_by_key(texts.select("key", "text").join(sets.select("key"), "key", "left_semi").dropDuplicates(["key"]), "key", "compared-texts")

    first = F.min(F.struct("tokens_id", "n_shingles", "rest")).over(Window.partitionBy("token"))
    links = linked(matrix.withColumn("first", first).filter(F.expr("tokens_id <> first.tokens_id") & enough_left("", "first."))
                   .select(F.least("tokens_id", "first.tokens_id").alias("a"), F.greatest("tokens_id", "first.tokens_id").alias("b"))
                   .distinct(), sets, texts)
    groups = components(links)
    groups = components(linked(other_centres(group_matrix(matrix, groups)), sets, texts), groups)
    cells = group_matrix(matrix, groups)
    grouped = sets.join(cells.select("tokens_id", "group").distinct(), "tokens_id")

    columns = cells.groupBy("token", F.col("group").alias("other")).agg(F.struct(
        F.max("tokens_id").alias("last"), F.min("n_shingles").alias("n_shingles"), F.max("rest").alias("rest")).alias("member"))
    met = stored(cells.join(columns, "token").filter(F.expr("group <> other and tokens_id < member.last") & enough_left("", "member."))
                 .select("token", "tokens_id", "n_shingles", "rest", "other"), "met-groups")
    opened = stored(met.select("tokens_id", "other").distinct().join(grouped.select("tokens_id", "n_shingles", "bits"), "tokens_id")
                    .join(unions(grouped).select(F.col("group").alias("other"), F.col("bits").alias("union")), "other")
                    .filter(F.udf(can_hold_partner, BooleanType(), useArrow=True)("n_shingles", "bits", "union")).select("tokens_id", "other"), "opened-groups")
    asked = met.join(opened, ["tokens_id", "other"], "left_semi")
    members = cells.select("token", F.col("group").alias("other"), F.struct("tokens_id", "n_shingles", "rest").alias("member"))
    far = linked(asked.join(members, ["token", "other"]).filter(F.expr("tokens_id < member.tokens_id") & enough_left("", "member."))
                 .select(F.col("tokens_id").alias("a"), F.col("member.tokens_id").alias("b")).distinct(), sets, texts)

    reached = components(far, groups).withColumnRenamed("node", "tokens_id")
    rows = known.drop("bits").join(reached, "tokens_id", "left").withColumn("root", F.coalesce("component", "tokens_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")).alias("first")
    rows = rows.filter("n_shingles > 0").join(
        rows.filter("n_shingles > 0").groupBy("root").agg(first), "root").unionByName(
        rows.filter("n_shingles = 0").withColumn("first", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")))
    return rows.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "key",
                       (F.col("key") == F.col("first.key")).alias("kept"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents in a corpus."""
    return similar_groups(read(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def distinct_documents(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id
    stays, and of rows that repeat it, one."""
    found = stored(similar_groups(documents).select("key", "kept"), "near-duplicates")
    key = F.xxhash64(column("doc_id"), column("text"))
    rows = documents.select(F.struct(*[column(c) for c in documents.columns]).alias("row"), key.alias("key"))
    rows = rows.join(found.filter("not kept").select("key"), "key", "left_anti")
    repeated = found.filter("kept").groupBy("key").count().filter("count > 1").select("key")
    repeated = stored(repeated, "repeated-rows")
    once = rows.join(repeated, "key", "left_anti").unionByName(rows.join(repeated, "key").dropDuplicates(["key"]))
    return once.select("row.*")
