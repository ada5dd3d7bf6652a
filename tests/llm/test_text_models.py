"""Language, toxicity, license, benchmark and page operators on made-up texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargeline.llm import decontamination
from chargeline.llm.decontamination import (LEAST_LIKENESS, SLOTS, clean_documents, common_subsequence, leaked_items, learning_texts,
                                            passages_of, slots_of, unit, word_weights, words_of)
from chargeline.llm.language_id import dictionaries, document_languages, identify
from chargeline.llm.license_scan import align, scan
from chargeline.llm.page_blocks import page_blocks
from chargeline.llm.page_text import extract, fit, main_texts
from chargeline.llm.toxicity import fit as fit_severity, grade
from tests.llm.corpus import documents, prose

NORTH, SOUTH = "thar skel vund grim holt frey", "luma cora dile sano vita melo"


def test_language_of_held_out_texts(spark):
    rows = [(i, prose(i, 40, NORTH if i % 2 else SOUTH), "no" if i % 2 else "so") for i in range(60)]
    texts = dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(100, prose(900, 30, NORTH)), (101, prose(901, 3000, SOUTH)), (102, None), (103, ""), (104, "12 + 3 = 15"), (104, "12 + 3 = 15")]
    found = identify(spark.createDataFrame(odd, "doc_id long, text string"), texts).select("row.doc_id", "lang_pred", "accepted")
    assert sorted(map(tuple, found.collect())) == [(100, "no", True), (101, "so", True), (102, "und", False), (103, "und", False),
                                                   (104, "und", False), (104, "und", False)]


def test_language_accuracy_on_a_corpus(spark, small_root):
    labels = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, small_root).filter("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9


def test_severity_grows_with_the_grade(spark):
    # Made-up insults stand for toxic words of two degrees.
    texts = [prose(i, 30) + ("", " grumbus", " vilefang")[i % 3] for i in range(450)]
    model = fit_severity(texts, [i % 3 for i in range(450)])
    assert model.thresholds == sorted(model.thresholds)
    odd = [(1, prose(500, 50)), (2, prose(501, 50) + " Grumbus!"), (3, prose(502, 50) + " vilefang"), (4, None), (5, "")]
    found = {r.doc_id: r for r in grade(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert [found[i].toxic for i in range(1, 6)] == [False, True, True, False, False]
    assert found[1].severity < 0.5 < found[2].severity < 1.5 < found[3].severity
    assert fit_severity(["a"], [0]).grades("a")[0] < 0.01


def test_patience_alignment_finds_notices(spark):
    assert align("a b x c d".split(), "a b c d".split()) == [(0, 0), (1, 1), (3, 2), (4, 3)]
    texts = [prose(1, 50) + " Released under the\nMIT License. " + prose(2, 50), "licensed under CC BY-NC 4.0, licensed under CC BY-NC 4.0",
             "the license under the license", None, "", "Licensed under the Apache license version 2.0"]
    found = scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "mit"), (1, "cc-by-nc"), (1, "cc-by-nc"), (5, "apache-2.0")]
    assert [(r.first_word, r.end_word) for r in found if r.doc_id == 0] == [(50, 55)]


def test_licenses_that_differ_in_a_word(spark):
    program = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public "
               "License as published by the Free Software Foundation; either version {} of the License, or any later version.")
    work = "This work is licensed under the GNU {}General Public License{}"
    texts = {"Licensed under CC BY-NC-ND 4.0": "cc-by-nc-nd", "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
             "Licensed under CC BY-ND 4.0": "cc-by-nd", "Licensed under CC BY NC 4.0": "cc-by-nc", "Licensed under CC BY 3.0": "cc-by",
             "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License": "cc-by-nc-nd",
             work.format("", ", version 2"): "gpl-2.0", work.format("", " version 3.0"): "gpl-3.0", work.format("", " v3"): "gpl-3.0",
             work.format("", ""): "gpl", work.format("Lesser ", ", version 2.1"): "lgpl-2.1", work.format("Affero ", ", version 3"): "agpl-3.0",
             program.format("", 2): "gpl-2.0", program.format("", 3): "gpl-3.0", program.format("Lesser ", 3): "lgpl-3.0",
             "Released under the ISC License": "isc", "Licensed under the MIT License": "mit", "Licensed under CC0 1.0": "cc0-1.0"}
    found = scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts.values()))


def test_license_titles_and_identifiers(spark):
    texts = {"MIT License": "mit", "SPDX-License-Identifier: MIT": "mit", "Licensed under Apache-2.0": "apache-2.0",
             "GNU General Public License v3.0": "gpl-3.0", "Distributed under the terms of the GNU GPL version 2 or later": "gpl-2.0",
             "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0", "GNU Lesser General Public License v2.1": "lgpl-2.1",
             "GNU Affero General Public License version 3": "agpl-3.0", "SPDX-License-Identifier: CC-BY-NC-4.0": "cc-by-nc",
             "Apache License\nVersion 2.0, January 2004": "apache-2.0", "BSD 3-Clause License": "bsd", "Mozilla Public License Version 2.0": "mpl-2.0"}
    clean = ["MIT gave a license", "a license from MIT", "licensed under contract", "general public and license"]
    found = scan(spark.createDataFrame(list(enumerate([*texts, *clean])), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts.values()))


def test_benchmark_items_are_found_when_reworded(spark):
    items = [(i, prose(700 + i, 40) + ". " + prose(800 + i, 6) + ".") for i in range(5)] + [(9, None), (10, "")]
    words = items[2][1].split()
    reworded = " ".join(w for i, w in enumerate(words) if i % 9)
    docs = documents(spark).select("doc_id", "text").union(spark.createDataFrame(
        [(201, f"{prose(1, 37)} {items[0][1].upper()} {prose(2, 90)}"), (202, f"{prose(3, 400)} {reworded}"),
         (203, " ".join(words[:15]) + " " + prose(4, 80))], "doc_id long, text string"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = leaked_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(201, 0), (202, 2)]
    assert clean_documents(docs, benchmark).count() == docs.count() - 2
    assert leaked_items(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_are_found_in_many_documents(spark):
    items = [(i, prose(700 + i, 40) + ". " + prose(800 + i, 6) + ".") for i in range(5)]
    rows = [(i, f"{prose(i, 60)} {items[3][1] if i % 3 == 0 else ''} {prose(i + 300, 50)}") for i in range(150)]
    found = leaked_items(spark.createDataFrame(rows, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, 3) for i in range(0, 150, 3)]


def test_short_reworded_items_are_found_that_plain_word_vectors_miss(spark):
    # A third of the words is replaced, evenly, so that text and answer keep their least share.
    items = [(i, f"{prose(700 + i, 15)}. {prose(800 + i, 5)}.") for i in range(40)]
    reworded = [" ".join(prose(10_000 + 50 * i + k, 1) if k % 3 == 1 else w for k, w in enumerate(text.split())) for i, text in items]
    rows = [(i, f"{prose(i, 71)} {text} {prose(i + 300, 50)}") for i, text in enumerate(reworded)]
    rows += [(i, prose(i, 150)) for i in range(1000, 1400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert len(found) >= 0.9 * len(items) and all(doc == item for doc, item in found)

    weights, total = word_weights(docs)
    assert total == len(rows)
    vectors = lambda text: unit(np.stack([np.bincount(slots_of(p), minlength=SLOTS) * weights for p in passages_of(words_of(text))]))
    plain = sum((vectors(rows[i][1]) @ vectors(text).T).max() >= LEAST_LIKENESS for i, text in items)
    assert plain < 0.9 * len(found)


def test_latent_space_is_learned_from_all_documents(spark):
    docs = spark.range(5000).selectExpr("id AS key", "IF(id % 5 = 4, NULL, concat('text ', id)) AS text")
    items = spark.createDataFrame([("item 1",), ("item 2",)], "text string")
    learned = learning_texts(docs, 5000, items).collect()
    assert sorted(r.text for r in learned) == sorted(["item 1", "item 2", *(f"text {i}" for i in range(5000) if i % 5 != 4)])
    assert {r.weight for r in learned if r.text.startswith("item")} == {0.5}


def test_benchmark_items_are_found_in_capitals(spark):
    items = [(i, prose(700 + i, 46, "bé lö çà mi üß ñu") + ".") for i in range(5)]
    docs = [(i, f"{prose(i, 60)} {text.upper()} {prose(i + 300, 50)}") for i, text in items]
    found = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.common) for r in found) == [(i, i, 1.0) for i in range(5)]


def test_common_subsequence():
    found = common_subsequence(words_of("the cat sat on a mat"), words_of("the dog sat on the mat"))
    assert found.tolist() == [True, False, True, True, False, True]


def test_blocks_of_a_page_without_the_end_of_its_head():
    for start in ("<body><p>", "<p>", "<span>", ""):
        page = f"<html><head>\n<meta charset=utf-8><title>Not this</title><style>p {{}}</style>\n{start}First.<p>Second."
        assert [block.text for block in page_blocks(page)] == ["First.", "Second."]


def test_formulas_stay_in_their_paragraph():
    page = ("<p>Half is <math><semantics><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation encoding='application/x-tex'>\\frac12"
            "</annotation></semantics></math>.</p>")
    assert [block.text for block in page_blocks(page)] == ["Half is 1 2."]


@pytest.fixture(scope="module")
def labeller():
    # Made-up pages with marked articles.
    pages = [f"<title>t</title><nav><a href=x>{prose(i, 2)}</a></nav><article><h1>{prose(i, 5)}</h1><p>{prose(i + 1, 30)}.</p>"
             f"<p>{prose(i + 2, 20)}.</p></article><footer>{prose(i, 4)}</footer>" for i in range(100)]
    return fit(pages)


def test_main_text_of_pages(spark, labeller):
    page = ("<header>Site</header><main><h1>A  &amp; B</h1><p>First\n part of <b>it</b>.<br><p>Second part of it.</p></main>"
            "<div class='comments'><p>I liked this.</p></div><script>var x = '</p>';</script><form>Mail</form>")
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old"), (3, "", "old")], "page_id long, html string, text string")
    found = sorted(map(tuple, extract(pages, labeller).collect()))
    text = "A & B\nFirst part of it.\nSecond part of it."
    assert found == [(1, text, len(text)), (2, "", 0), (3, "", 0), (3, "", 0)]


def test_items_and_cells_end_only_their_own_kind():
    page = "<ul class=menu><li>A<ol><li>B<li>C</ol><li>D</ul><table><tr><td>E<table><tr><td>F</table>G<td>H</table>"
    lists, cells = ("ul", ".menu", "li"), ("table", "tr", "td")
    assert [(b.text, b.path) for b in page_blocks(page)] == [
        ("A", lists), ("B", (*lists, "ol", "li")), ("C", (*lists, "ol", "li")), ("D", lists),
        ("E", cells), ("F", cells * 2), ("G", cells), ("H", cells)]


def test_main_text_of_layouts_that_were_not_learned(labeller):
    # Made-up pages; what belongs to the main text begins with "Yes".
    menu = "<nav><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></nav>"
    after = "<div class='post-comments'><ul><li><p>I liked this one.<li><p>So did I.</ul></div><footer><p>Imprint</footer>"
    yes = [f"Yes {prose(i, 3 + 7 * (i % 3))}." for i in range(7)]
    layouts = [
        "<article><h1>{}</h1><p>{}</p><ul><li>{}<ul><li>{}</ul><li>{}</ul><p>{}</p><p>{}</article>",
        "<article><h2>{}</h2><table><tr><th>{}<th>{}<tr><td>{}<td>{}</table><p>{}<p>{}</article>",
        "<article><div>{}</div><div>{}</div>{}<div class=box>{}</div><pre>{}</pre><dl><dt>{}<dd>{}</dl></article>",
        "<div class=story><h1>{}</h1><p>{}<p>{}<ul><li>{}</ul><blockquote>{}</blockquote><p>{}<p>{}</div>",
        "<h1>{}</h1><p>{}<p>{}<p>{}<p>{}<p>{}<p>{}"]
    pages = [f"<body>{menu}{layout.format(*yes)}{after}" for layout in layouts]
    assert main_texts([*pages, *(layout.format(*yes) for layout in layouts)], labeller) == ["\n".join(yes)] * 2 * len(layouts)


def test_pages_without_marks_are_learned_from_too():
    pages = [f"<body><div><a href=x>{prose(i, 2)}</a></div><div><h1>{prose(i, 4)}</h1><p>{prose(i + 1, 40)}.</p></div>" for i in range(60)]
    text = prose(900, 30)
    assert main_texts([f"<body><div><a href=x>Home</a></div><div><p>{text}</p><p>{text}</p></div>"], fit(pages)) == [f"{text}\n{text}"]


def test_no_leaks_in_empty_or_repeated_documents(spark):
    item = f"{prose(1, 30)}. {prose(2, 5)}."
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kind = "doc_id long, text string, key string, item_id int, likeness string"
    docs = spark.createDataFrame([(1, item, "k", 0, "l"), (1, item, "k", 0, "l"), (None, item, None, None, None), (2, None, "k", 0, "l"),
                                  (3, "", "k", 0, "l"), (4, prose(3, 9000), "k", 0, "l")], kind)
    assert sorted(str(r.doc_id) for r in leaked_items(docs, benchmark).collect()) == ["1", "1", "None"]
    assert sorted(r.doc_id for r in clean_documents(docs, benchmark).collect()) == [2, 3, 4]
    assert clean_documents(docs, benchmark).columns == docs.columns
    assert leaked_items(docs.limit(0), benchmark).count() == 0


def test_passages_without_an_items_words_are_no_candidates():
    alike = np.vstack([np.ones((SLOTS, 4), np.float32), np.zeros((1, 4), np.float32)])
    index = decontamination.index_of(alike, decontamination.items_of([{"item_id": 7, "text": "one two three four five"}]))
    texts = [words_of(text) for text in ("six seven eight nine ten", "", "zero five four three two one")]
    first = np.cumsum([0, *map(len, texts)])
    assert [(text, near, item) for text, near, item, _ in index.candidates(np.concatenate(texts), first)] == [(2, slice(5, 11), 0)]
