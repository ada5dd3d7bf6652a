"""The corpus pipeline on a small made-up corpus, stage by stage."""

from pyspark.sql import functions as F

import corpus_pipeline
from chargeline.llm.curriculum import mixed_documents
from chargeline.llm.sharding import sharded_documents
from chargeline.llm.tables import stored
from tests.llm.corpus import prose

SPEECH = {"xx": "ba ke lo mi ru ta ve zo", "yy": "shan dri pol quen gro flu"}


def write_corpus(spark, folder):
    rows = [(i, prose(i, 60 + i % 40, SPEECH["xy"[i % 2] * 2]), "xy"[i % 2] * 2, f"s{i % 3}", 0) for i in range(240)]
    item = prose(999, 30, SPEECH["xx"])
    rows += [(300, rows[3][1], "yy", "s1", 0), (301, rows[5][1] + " ba", "yy", "s1", 0), (302, None, None, None, None),
             (303, f"{prose(400, 30, SPEECH['xx'])} {item}", "xx", "s0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return rows


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch):
    rows = write_corpus(spark, scratch)
    result = corpus_pipeline.run(spark, scratch)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    kept = {r.doc_id for r in result.collect()}
    assert not kept & {300, 301, 302, 303}
    assert len(kept) > 0.6 * len(rows)  # the mix leaves out part of the large sources


def test_shards_keep_the_reading_order(spark, scratch):
    write_corpus(spark, scratch)
    mixed = stored(mixed_documents(spark.read.parquet(f"{scratch}/documents.parquet")), "mixed")
    file = F.col("_metadata.file_name")
    place = {r.doc_id: [] for r in mixed.select("doc_id").distinct().collect()}
    for i, r in enumerate(mixed.select("doc_id").orderBy(file, F.col("_metadata.row_index")).collect()):
        place[r.doc_id].append(i)
    shards = sharded_documents(mixed, 20_000, [F.length(file), file, F.col("_metadata.row_index")])
    seen = {}
    for r in stored(shards, "shards").select("doc_id", "shard").orderBy(file, F.col("_metadata.row_index")).collect():
        seen.setdefault(r.shard, []).append(r.doc_id)
    assert len(seen) > 3 and sum(map(len, seen.values())) == mixed.count()
    for ids in seen.values():
        at = -1
        for i in ids:
            at = min(p for p in place[i] if p > at)
