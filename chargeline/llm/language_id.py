"""Language identification by compression.

Each language has a zstandard compressor primed with sample text of that language as
a raw-content dictionary.  A text belongs to the language whose compressor makes it
smallest.  Texts for which the two best sizes hardly differ are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from chargeline.llm.tables import column, packed, read

UNKNOWN = "und"

#: Documents behind one language's dictionary, each whole.
SAMPLE_DOCUMENTS = 40

#: Texts are compressed in blocks of this many bytes, so that the dictionary, not
#: the text's own repetitions, decides the size of long texts.
BLOCK_BYTES = 4_096

#: Lazy matching over a window that spans dictionary and block.
COMPRESSION = dict(window_log=20, hash_log=16, chain_log=16, search_log=4, min_match=4, target_length=32,
                   strategy=zstandard.STRATEGY_LAZY, write_content_size=False)

#: Only letters and white space tell languages apart.
OTHER_ASCII = bytes(i for i in range(128) if not chr(i).isalpha() and not chr(i).isspace())

#: Smallest score that is accepted.
LEAST_SCORE = 0.4


def letters(text: str) -> bytes:
    return text.lower().encode("utf-8", "replace").translate(None, OTHER_ASCII)


def dictionaries(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 lang_column: str = "lang") -> dict[str, bytes]:
    """Sample text per language from labelled documents.  The sample is drawn by a hash
    of the id and holds about ``SAMPLE_DOCUMENTS`` documents of a language, and never
    more than twice as many.  Rows without a language or a letter teach nothing; of
    equal draws the smaller text comes first."""
    rows = labelled.select(column(lang_column).alias("lang"), column(text_column).alias("text"),
                           F.xxhash64(column(id_column)).alias("draw")).filter("lang is not null and text rlike '\\\\p{L}'")
    shares = rows.groupBy("lang").agg((1.5 * SAMPLE_DOCUMENTS / F.count(F.lit(1))).alias("share"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    # One row per language is broadcast, so that only the sample is shuffled.
    drawn = (rows.join(F.broadcast(shares), "lang").filter(F.pmod("draw", F.lit(1_000_000)) < F.col("share") * 1_000_000)
             .withColumn("place", place).filter(F.col("place") <= 2 * SAMPLE_DOCUMENTS)
             .orderBy("lang", "place").select("lang", "text"))
    texts: dict[str, list[bytes]] = {}
    for row in drawn.collect():
        texts.setdefault(row["lang"], []).append(letters(row["text"]))
    return {lang: b"\n".join(own) for lang, own in texts.items()}


def compressors(texts: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    made, parameters = {}, zstandard.ZstdCompressionParameters(**COMPRESSION)
    for lang, text in texts.items():
        sample = zstandard.ZstdCompressionDict(text, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        sample.precompute_compress(compression_params=parameters)
        made[lang] = zstandard.ZstdCompressor(dict_data=sample, compression_params=parameters)
    return made


def classify(data: bytes, by_language: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
    """The language with the smallest compressed size, and a score: the share of the
    best language when each byte saved makes a language twice as likely."""
    sizes = np.array([sum(len(c.compress(data[i:i + BLOCK_BYTES])) for i in range(0, len(data), BLOCK_BYTES))
                      for c in by_language.values()], float)
    best = int(sizes.argmin())
    return list(by_language)[best], float(1 / np.exp2(np.maximum(sizes[best] - sizes, -60)).sum())


def identify(documents: DataFrame, texts: dict[str, bytes], text_column: str = "text") -> DataFrame:
    """Per input row the struct ``row``, ``lang_pred`` (a language of ``texts``), ``score``
    (0 to 1) and ``accepted`` (false when the margin to the next language is narrow).

    Texts that are null or have no letter get ``und``, score 0, and are not accepted.
    Without any sample text every row gets that result.  An empty table stays empty.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_language = compressors(texts)
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                data = letters(text) if text else b""
                found.append(classify(data, by_language) if data and texts else (UNKNOWN, 0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["row", "lang_pred", "score"])

    rows = packed(documents, text=F.when(column(text_column).rlike(r"\p{L}"), column(text_column)))
    kind = rows.schema["row"].dataType.simpleString()
    return (rows.mapInArrow(predict, f"row {kind}, lang_pred string, score double")
            .withColumn("accepted", F.col("score") >= LEAST_SCORE))


def held_out(id_column: Column) -> Column:
    """A third of the documents, kept apart to measure accuracy."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of a corpus, learned from two thirds of the labels."""
    documents = read(spark, folder, "documents").select("doc_id", "lang", "text")
    texts = dictionaries(documents.filter(~held_out(F.col("doc_id"))))
    found = identify(documents.select("doc_id", "text"), texts)
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def identified_documents(documents: DataFrame) -> DataFrame:
    """The documents whose language is recognised."""
    found = identify(documents, dictionaries(documents))
    return found.filter("accepted").select("row.*")
