"""Cutting a corpus into shards of bounded size by extendible hashing.

A directory maps hash prefixes to shards.  Starting from one shard, only those that
hold more bytes than the limit split on one more hash bit.  All work is on
DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chargeline.llm.tables import column, packed, read, stored

SHARD_BYTES = 64 * 1024 * 1024

#: Hash bits drawn from a document's content; the others tell repeated rows apart.
CONTENT_BITS = 40
HASH_BITS = 63

#: Directory entries are first counted this many bits below the expected depth of a shard.
SPARE_BITS = 5


def hash_bits(id_column: Column, text: Column) -> Column:
    """63 bits: 40 from id and text, then 23 from the row's place in the input."""
    low = HASH_BITS - CONTENT_BITS
    content = F.shiftleft(F.shiftrightunsigned(F.xxhash64(id_column, text), 64 - CONTENT_BITS), low)
    return content.bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - low))


def prefix(bits: int) -> Column:
    return F.shiftright("hash", HASH_BITS - bits)


def split_level(rows: DataFrame, above: int, bits: int, limit: int) -> DataFrame:
    """Directory entries for all prefixes of ``bits`` bits: ``entry``, and the ``depth``
    and ``shard_bytes`` of the first enclosing bucket that fits the limit, looked for
    below depth ``above``.  ``depth`` is null where even the entry itself is too large."""
    entries = rows.groupBy(prefix(bits).alias("entry")).agg(F.sum("bytes").alias("bytes"))
    buckets = entries.select("entry", "bytes", F.explode(F.sequence(F.lit(above), F.lit(bits))).alias("depth"))
    bucket = F.expr(f"shiftright(entry, {bits} - depth)")
    fitting = (buckets.groupBy("depth", bucket.alias("bucket")).agg(F.sum("bytes").alias("shard_bytes"))
               .filter(F.col("shard_bytes") <= limit))
    return (buckets.withColumn("bucket", bucket).join(fitting, ["depth", "bucket"], "left")
            .groupBy("entry").agg(F.min(F.when(F.col("shard_bytes").isNotNull(), F.struct("depth", "shard_bytes")))
                                  .alias("shard"), F.first("bytes").alias("entry_bytes")))


def assign(documents: DataFrame, limit: int = SHARD_BYTES, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """Per input row the struct ``row`` with its ``bytes`` (UTF-8 length of the text),
    ``shard`` (the hash bits that all its documents share, as 0s and 1s; empty when one
    shard holds everything) and ``shard_bytes``.

    No shard holds more than ``limit`` bytes, except that a document above the limit has
    a shard to itself, named by all its hash bits.  Null and empty texts have 0 bytes.
    Repeated rows count separately and may part.  An empty table gives an empty result.
    """
    rows = packed(documents, bytes=F.coalesce(F.octet_length(column(text_column)), F.lit(0)).cast("long"),
                  hash=hash_bits(column(id_column), column(text_column)))
    return assign_rows(rows, limit)


def assign_rows(rows: DataFrame, limit: int) -> DataFrame:
    """``assign`` for rows with known ``bytes`` and ``hash``."""
    large = F.col("bytes") > limit
    open_rows = rows.filter(~large).select("bytes", "hash")
    total = open_rows.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    above, bits = 0, min(HASH_BITS, math.ceil(math.log2(max(1.0, total / limit))) + SPARE_BITS)
    placed = rows.withColumn("place", F.when(large, F.struct(F.lit(HASH_BITS).alias("depth"),
                                                             F.col("bytes").alias("shard_bytes"))))
    while True:
        level = stored(split_level(open_rows, above, bits, limit), "shard-directory")
        placed = (placed.withColumn("entry", prefix(bits)).join(level.select("entry", "shard"), "entry", "left")
                  .withColumn("place", F.coalesce("place", "shard")).drop("entry", "shard"))
        full = level.filter(F.col("shard").isNull())
        left = full.agg(F.sum("entry_bytes")).first()[0]
        if left is None or bits == HASH_BITS:
            break
        open_rows = (open_rows.withColumn("entry", prefix(bits)).join(full.select("entry"), "entry", "left_semi")
                     .drop("entry"))
        above = bits + 1
        bits = min(HASH_BITS, max(bits, CONTENT_BITS) + math.ceil(math.log2(max(1.0, left / limit))) + SPARE_BITS)
    depth = F.col("place.depth")
    bucket = F.expr(f"shiftright(hash, {HASH_BITS} - place.depth)")
    return placed.select("row", "bytes",
                         F.when(depth == 0, F.lit("")).otherwise(F.lpad(F.bin(bucket), depth, F.lit("0"))).alias("shard"),
                         F.col("place.shard_bytes").alias("shard_bytes"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document of a corpus, for writing files that one training
    worker can load whole."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    rows = packed(documents, bytes=F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"),
                  hash=hash_bits(F.col("doc_id"), F.col("text")))
    rows = stored(rows.withColumn("row", F.struct("row.doc_id")), "document-sizes")
    return assign_rows(rows, SHARD_BYTES).select("row.doc_id", "bytes", "shard", "shard_bytes")


def sharded_documents(documents: DataFrame, limit: int = SHARD_BYTES, order: list[Column] | None = None) -> DataFrame:
    """The documents with their ``shard`` (in place of any column of that name), each
    shard's rows together and sorted by ``order``, columns of the input or its files."""
    place = F.struct(*[c.alias(f"by{i}") for i, c in enumerate(order or [F.lit(0)])])
    names = [c for c in documents.columns if c != "shard"]
    rows = packed(documents, bytes=F.coalesce(F.octet_length(column("text")), F.lit(0)).cast("long"),
                  hash=hash_bits(column("doc_id"), column("text")), place=place)
    rows = rows.withColumn("row", F.struct("row", "place")).drop("place")
    return (assign_rows(rows, limit).select("row", "shard").repartition("shard").sortWithinPartitions("shard", "row.place")
            .select(*[F.col("row.row").getField(c).alias(c) for c in names], "shard"))
