"""Exact duplicates, near duplicates and repeated passages against brute force."""

import random
import re
from hashlib import sha256

import numpy as np
from hypothesis import given, settings, strategies as st

from chargeline.llm.components import components
from chargeline.llm.exact_dedup import duplicate_groups
from chargeline.llm.heavy_hitters import Summary
from chargeline.llm import repeated_passages
from chargeline.llm.ngram_join import distinct_documents, similar_groups
from chargeline.llm.suffix_array import suffix_array
from tests.llm.corpus import documents, prose


def test_exact_groups_match_brute_force(spark):
    docs = documents(spark)
    groups = {}
    for row in docs.collect():
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", row.text or ""), []).append(row.doc_id)
    for share in (0.001, 0.1):
        found = duplicate_groups(docs, frequent_share=share).collect()
        assert len(found) == docs.count()
        assert sum(r.kept for r in found) == len(groups)
        by_id = {r.doc_id: r for r in found}
        for text, ids in groups.items():
            for i in ids:
                assert (by_id[i].keep_id, by_id[i].group_size) == (min(ids), len(ids))
                assert by_id[i].text_sha256 == sha256(text.encode()).hexdigest()
    assert duplicate_groups(docs.limit(0)).count() == 0


@given(st.lists(st.integers(0, 30), max_size=300), st.integers(1, 8))
def test_summary_misses_no_frequent_value(values, capacity):
    summary = Summary(capacity)
    for i in range(0, len(values), 50):
        summary.add(np.array(values[i:i + 50], np.int64))
    held = dict(zip(summary.values.tolist(), summary.counts.tolist()))
    assert len(held) <= capacity
    for value in set(values):
        assert values.count(value) - len(values) / (capacity + 1) <= held.get(value, 0) <= values.count(value)


def token_set(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def brute_force_components(rows):
    sets, root = {r.doc_id: token_set(r.text) for r in rows}, {r.doc_id: r.doc_id for r in rows}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_similar_groups_match_brute_force(spark):
    docs = documents(spark)
    expected = brute_force_components(docs.collect())
    found = similar_groups(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({root for _, root in expected.values()})


def test_loose_copies_match_brute_force(spark):
    draw, rows = random.Random(4), []
    shared = prose(70, 90)
    for family in range(12):
        words = prose(family, draw.randint(40, 120)).split()
        for _ in range(12):
            copy = list(words)
            for _ in range(draw.randint(0, len(words) // 25)):
                copy[draw.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy[draw.randint(0, 5):])))
    rows += [(len(rows) + i, f"{prose(200 + i, 5 + i)} {shared}") for i in range(25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert found == brute_force_components(docs.collect())


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (90, 95)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == dict.fromkeys(range(41), 0) | {90: 90, 95: 90, 100: 90}


@settings(max_examples=200)
@given(st.binary(max_size=60).map(lambda b: bytes(x % 3 for x in b)))
def test_suffix_array_orders_all_suffixes(text):
    order = suffix_array(np.frombuffer(text, np.uint8), len(text) + 1)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 20_000)
    docs = documents(spark)
    first, expected = {}, {}
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        data = (row.text or "").encode()
        cut = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i:i + 50], row.doc_id) < row.doc_id:
                cut[i:i + 50] = b"\1" * 50
        expected[row.doc_id] = (len(data), sum(cut), len(bytes(cut).replace(b"\0", b" ").split()),
                                bytes(b for b, c in zip(data, cut) if not c))
    found = repeated_passages.without_repeats(docs).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert repeated_passages.without_repeats(docs.limit(0)).count() == 0
