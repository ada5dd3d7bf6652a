"""Quality voting and the filter audit against plain Python over small corpora."""

import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from chargeline.llm.filter_audit import edges, failure_counts, interactions
from chargeline.llm.quality_rules import default_rules, estimate_accuracies, judged
from tests.llm.corpus import documents, prose

WORD = r"[^ \t-\r]+"


def sentences(seed, n):
    words = prose(seed, n).split()
    return " ".join(w.capitalize() + "." if i % 9 == 0 else w for i, w in enumerate(words))


def expected_counts(text):
    words = re.findall(WORD, text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_counts_equal_plain_python(spark):
    run = prose(1, 8)
    odd = [f"{run} {run}", f"{run} x {run} y {run}", "a " * 40, "a b " * 9, f"{run}\n{run}\r\n{run}", "\n \n\n", "😀 é b #1 |",
           f"{prose(3, 20)} {run} {prose(4, 30)}\n{run} {prose(5, 5)}"]
    docs = documents(spark).unionByName(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"), allowMissingColumns=True)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = judged(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        counts = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert counts == expected_counts(texts[row.doc_id]), texts[row.doc_id]
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert not (row.base_failed and row.kept)
    assert judged(docs.limit(0)).count() == 0


def test_votes_tell_prose_from_junk(spark):
    good = [sentences(i, 60 + i) for i in range(120)]
    junk = [[" ".join(w + "&&&" for w in sentences(i, 60).split()), " ".join(w.upper() + "!!" for w in sentences(i, 60).split()),
             " | ".join(prose(i, 50).split())][i % 3] for i in range(30)]
    rows = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    kept = {r.doc_id for r in judged(rows).filter("kept").collect()}
    assert kept == set(range(len(good)))


def test_accuracies_are_learned_from_agreement(spark):
    names = list(default_rules())[:4]
    # Made-up votes: three rules agree on every text, the fourth is right half the time.
    rows = [(v, v, v, w) for v, w in [(1, 1)] * 40 + [(1, -1)] * 40 + [(-1, 1)] * 10 + [(-1, -1)] * 10]
    found = estimate_accuracies(spark.createDataFrame(rows, names), names)
    assert abs(found.prior - 0.8) < 0.03
    assert min(found.on_good[n] for n in names[:3]) > 0.95 and abs(found.on_good[names[3]] - 0.5) < 0.1


def brute_force_audit(rows, labels):
    first = {}
    for r in rows:
        first.setdefault(r.text or "", []).append(r.doc_id)
    failed = []
    for r in rows:
        text = r.text or ""
        words = re.findall(WORD, text)
        failed.append((r.lang or "", {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": min(first[text]) < r.doc_id}, *labels.get(r.doc_id, (0, 0))))
    result, removed_by = {}, Counter()
    for part in {f[0] for f in failed}:
        own = [f for f in failed if f[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [f for f in left if f[1][name]]
                left = [f for f in left if not f[1][name]]
                failing = [f for f in own if f[1][name]]
                removed_by[part, name] += len(gone)
                result[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(sum(f[1].values()) == 1 for f in failing),
                    sum(f[2] for f in gone), sum(f[3] for f in gone))
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def test_audit_equals_walking_all_orders(spark):
    docs = documents(spark).dropDuplicates(["doc_id"]).withColumn(
        "lang", F.when(F.col("doc_id") % 4 == 0, None).otherwise(F.concat(F.lit("l"), F.col("doc_id") % 3))).withColumn(
        "text", F.when(F.col("doc_id") % 5 == 0, F.upper("text")).when(F.col("doc_id") % 7 == 0, F.concat("text", F.lit("#"))).otherwise(F.col("text")))
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 30, 2)}
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(1, None, None)], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley)
           for r in interactions(failure_counts(docs, marks), "ABCDE").collect()}
    assert got == brute_force_audit(docs.collect(), labels)
    assert interactions(failure_counts(docs.limit(0), marks), "ABCDE").count() == 0


def test_every_order_crosses_one_edge_per_step():
    assert sum(orders for _, _, orders in edges(4)) == 24 * 4
    assert all(sum(orders for before, _, orders in edges(4) if bin(before).count("1") == k) == 24 for k in range(4))
