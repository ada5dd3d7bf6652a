"""Finding benchmark items in training documents by latent semantic retrieval.

Overlapping passages of documents and benchmark items are TF-IDF vectors, with document
frequencies from the whole corpus.  A randomised SVD of the passages of all items and all
documents gives a latent space of few dimensions, in which words that occur together lie
close.  Every passage of every document is projected into it, and those whose
cosine with an item's passage is high are candidates.  A candidate is a leak when document
and item share a long common subsequence of words, and the item's last sentence (its
answer) is among them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from chargeline.llm.shingles import UNPUNCTUATED, blocks, mixed, text_bytes, word_hashes
from chargeline.llm.tables import column, packed, read, stored

#: A passage has two strides of words; each stride begins a new passage.
STRIDE = 24

#: Words are hashed to this many slots, and passages projected to this many dimensions.
SLOTS = 1 << 14
DIMENSIONS = 128

#: Dimensions that passages are added up in before the main ones are found.
SKETCHED = 2 * DIMENSIONS

#: Documents whose passages are added up before the sums travel, in at least so many parts,
#: and slots whose sums travel together.
DOCUMENTS_A_PART = 1 << 15
LEAST_PARTS = 8
SLOTS_AT_ONCE = 1 << 10

#: Least cosine between a passage and one of an item in the latent space.
LEAST_LIKENESS = 0.55

#: Share of an item's words, and of its answer's, in the common subsequence.
LEAST_COMMON = 0.6
LEAST_ANSWER = 0.5

#: About how many passages of items are searched for in one pass over the corpus.  Their
#: projections take 16 MB.
PASSAGES_AT_ONCE = 1 << 15

#: Strides whose word vectors are added up at once, so that the sums stay in the cache,
#: and cosines that are held at once.
STRIDES_AT_ONCE = 256
COSINES_AT_ONCE = 1 << 22

SENTENCE_END = re.compile(r"(?<=[.!?])\s+")


def caseless(text: Column) -> Column:
    """A text in small letters of any script, with ss for ß, whose capital is mostly SS."""
    return F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))


def words_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), UNPUNCTUATED)[0]


def slots_of(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(SLOTS)).astype(np.int64)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


@dataclass
class Item:
    """A benchmark item: its word hashes, and how many of them form the answer."""
    name: int
    words: np.ndarray
    answer: int


def items_of(rows: list) -> list[Item]:
    items = []
    for row in rows:
        words = words_of(row["text"])
        if len(words):
            answer = len(words_of(SENTENCE_END.split(row["text"].strip())[-1]))
            items.append(Item(row["item_id"], words, answer or len(words)))
    return items


def word_weights(documents: DataFrame) -> tuple[np.ndarray, int]:
    """Inverse document frequencies of the words' slots over all documents, and the number
    of documents.  None is zero: the words of an item that leaked into many documents are
    common for that reason."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(SLOTS, np.int64), 0
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            total += len(batch)
            for a, b in blocks(offsets):
                own = offsets[a:b + 1]
                words, first = word_hashes(data[own[0]:own[-1]], own - own[0], UNPUNCTUATED)
                document = np.repeat(np.arange(b - a), np.diff(first))
                counts += np.bincount(np.unique(document * SLOTS + slots_of(words)) % SLOTS, minlength=SLOTS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, -1)), pa.array(np.append(counts[held], total))],
                                         ["slot", "documents"])

    sums = dict(map(tuple, documents.select("text").mapInArrow(count, "slot long, documents long").groupBy("slot")
                    .agg(F.sum("documents")).collect()))
    total = sums.pop(-1, 0)
    counts = np.zeros(SLOTS)
    counts[list(sums)] = list(sums.values())
    return (np.log((total + 1) / (counts + 1)) + 0.1).astype(np.float32), total


def passages_of(words: np.ndarray) -> list[np.ndarray]:
    """Words in overlapping passages of at most two strides."""
    return [words[i:i + 2 * STRIDE] for i in range(0, max(1, len(words) - STRIDE), STRIDE)]


def learning_texts(documents: DataFrame, total: int, items: DataFrame) -> DataFrame:
    """The texts of all items and all documents, each with its ``weight``: items and
    documents count alike in total."""
    weighed = lambda rows, count: rows.select("text", F.lit(1 / max(1, count)).alias("weight")).filter("text is not null")
    parts = max(LEAST_PARTS, -(-total // DOCUMENTS_A_PART))
    return weighed(items, items.count()).union(weighed(documents, total)).coalesce(parts)


def add_passages(sketch: np.ndarray, words: np.ndarray, first: np.ndarray, shares: np.ndarray, weights: np.ndarray) -> None:
    """Add the passages of several texts to a sketch (slot, dimension) of the passage matrix:
    each to one dimension and with one sign, both drawn by a hash of text and place.
    Passages count alike whatever their words weigh, so that none of common words is lost."""
    strides = -(-np.diff(first) // STRIDE)
    begins = np.concatenate([[0], np.cumsum(strides)])
    text = np.repeat(np.arange(len(strides)), np.diff(first))
    stride = begins[text] + (np.arange(len(words)) - first[text]) // STRIDE
    slots = slots_of(words)
    squares = np.bincount(stride, weights[slots].astype(float) ** 2, begins[-1])
    owner = np.repeat(np.arange(len(strides)), strides)
    followed = np.append(owner[1:] == owner[:-1], False)
    squares[followed] += squares[1:][followed[:-1]]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words, dtype=np.uint64)])[first]
    drawn = mixed(np.diff(sums)[owner] + np.arange(len(owner), dtype=np.uint64) - begins[owner].astype(np.uint64))
    drawn = mixed(drawn * np.uint64(0x9E3779B97F4A7C15))
    scale = np.sqrt(shares[owner] / strides[owner] / squares) * np.where(drawn >> np.uint64(63), 1, -1)
    dimension = (drawn % np.uint64(SKETCHED)).astype(np.int64)
    own = sketch.reshape(-1)
    np.add.at(own, slots * SKETCHED + dimension[stride], (weights[slots] * scale[stride]).astype(np.float32))
    # A passage goes on through the stride after the one that it begins with.
    later = np.flatnonzero(stride > begins[text])
    slots, before = slots[later], stride[later] - 1
    np.add.at(own, slots * SKETCHED + dimension[before], (weights[slots] * scale[before]).astype(np.float32))


def latent_basis(texts: DataFrame, weights: np.ndarray) -> np.ndarray:
    """An orthonormal basis (slot, dimension) of the texts' TF-IDF passages by randomised
    SVD: passages are added up at random in few dimensions, in parts where the texts are,
    the parts are added up on the executors, and the sums give the main directions."""
    kind = "begin long, part binary"

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((SLOTS, SKETCHED), np.float32)
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for a, b in blocks(offsets):
                own = offsets[a:b + 1]
                words, first = word_hashes(data[own[0]:own[-1]], own - own[0], UNPUNCTUATED)
                add_passages(sketch, words, first, batch.column(1).to_numpy()[a:b], weights)
        begins = range(0, SLOTS, SLOTS_AT_ONCE)
        yield pa.RecordBatch.from_arrays([pa.array(begins, pa.int64()), pa.array(
            [sketch[i:i + SLOTS_AT_ONCE].tobytes() for i in begins], pa.binary())], ["begin", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for begin, part in zip(*[column.to_pylist() for column in batch.columns]):
                totals[begin] = totals.get(begin, 0) + np.frombuffer(part, np.float32)
        for begin, total in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([begin]), pa.array([total.tobytes()], pa.binary())], ["begin", "part"])

    sketch = np.zeros((SLOTS, SKETCHED), np.float32)
    for row in texts.mapInArrow(sketched, kind).repartition("begin").mapInArrow(add, kind).collect():
        sketch[row["begin"]:row["begin"] + SLOTS_AT_ONCE] = np.frombuffer(row["part"], np.float32).reshape(-1, SKETCHED)
    left, values, _ = np.linalg.svd(sketch, full_matrices=False)
    return (left * (values > 1e-6 * max(values.max(), 1e-30)))[:, :DIMENSIONS]


def common_subsequence(text: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Which words of an item are in a longest common subsequence with a text."""
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full, row = (1 << len(item)) - 1, (1 << len(item)) - 1
    rows = [row]
    for word in text.tolist():
        hit = row & masks.get(word, 0)
        row = ((row + hit) | (row - hit)) & full
        rows.append(row)
    found, i, j = np.zeros(len(item), bool), len(text), len(item) - 1
    length = lambda bits, upto: upto + 1 - (bits & ((2 << upto) - 1)).bit_count()
    while i and j >= 0:
        if length(rows[i - 1], j) == length(rows[i], j):
            i -= 1
        elif masks.get(int(text[i - 1]), 0) >> j & 1:
            found[j] = True
            i, j = i - 1, j - 1
        else:
            j -= 1
    return found


@dataclass
class LatentIndex:
    """Items, the slots of their words, and their passages in the latent space.  ``vectors``
    has a row per slot, and a last one of zeros for places without a word."""
    vectors: np.ndarray
    items: list[Item]
    slots: list[np.ndarray]
    owners: np.ndarray
    passages: np.ndarray

    def project(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The passages of several texts in the latent space, and each text's first one."""
        strides = -(-np.diff(first) // STRIDE)
        begins = np.concatenate([[0], np.cumsum(strides)])
        text = np.repeat(np.arange(len(strides)), np.diff(first))
        place = np.arange(len(words)) - first[text]
        held = np.full((begins[-1], STRIDE), SLOTS)
        held[begins[text] + place // STRIDE, place % STRIDE] = slots_of(words)
        sums = np.zeros((len(held), self.vectors.shape[1]), np.float32)
        for i in range(0, len(held), STRIDES_AT_ONCE):
            for own in held[i:i + STRIDES_AT_ONCE].T:
                sums[i:i + STRIDES_AT_ONCE] += self.vectors[own]
        followed = np.ones(len(held), bool)
        followed[begins[1:][strides > 0] - 1] = False
        following = np.flatnonzero(followed)
        sums[following] += sums[following + 1]
        return unit(sums), begins

    def candidates(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, slice, int, float]]:
        """Text, words near by, item and likeness for each passage of several texts that resembles
        an item, if enough of the item's words are near by, whatever their order.  Whole texts
        are checked first, as many of their passages resemble the same items."""
        passages, begins = self.project(words, first)
        slots, seen, edges = slots_of(words), np.zeros(SLOTS, bool), first.tolist()

        def enough(own: np.ndarray, items: list[int]) -> list[bool]:
            seen[own] = True
            found = [np.count_nonzero(seen[self.slots[item]]) >= LEAST_COMMON * len(self.slots[item]) for item in items]
            seen[own] = False
            return found

        step = max(1, COSINES_AT_ONCE // len(self.passages))
        for i in range(0, len(passages), step):
            likeness = passages[i:i + step] @ self.passages.T
            rows, found = np.nonzero(likeness >= LEAST_LIKENESS)
            texts = np.searchsorted(begins, i + rows, "right") - 1
            pairs, pair = np.unique(texts * len(self.items) + self.owners[found], return_inverse=True)
            text_of, item_of = np.divmod(pairs, len(self.items))
            likely = np.zeros(len(pairs), bool)
            changes = np.flatnonzero(np.diff(text_of, prepend=-1, append=-1)).tolist()
            for a, b in zip(changes[:-1], changes[1:]):
                likely[a:b] = enough(slots[edges[text_of[a]]:edges[text_of[a] + 1]], item_of[a:b].tolist())
            left = np.flatnonzero(likely[pair])
            starts = first[texts[left]] + (i + rows[left] - begins[texts[left]]) * STRIDE
            for k, text, start, item in zip(left.tolist(), texts[left].tolist(), starts.tolist(), item_of[pair[left]].tolist()):
                reach = len(self.slots[item])
                near = slice(max(edges[text], start - reach), min(edges[text + 1], start + 2 * STRIDE + reach))
                if enough(slots[near], [item])[0]:
                    yield text, near, item, float(likeness[rows[k], found[k]])

    def leaks(self, words: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], tuple[float, float]]:
        """Leaked items by text and item, with likeness and the share of common words."""
        found: dict[tuple[int, int], tuple[float, float]] = {}
        for text, near, index, likeness in self.candidates(words, first):
            item = self.items[index]
            common = common_subsequence(words[near], item.words)
            if (common.mean() >= LEAST_COMMON and common[-item.answer:].mean() >= LEAST_ANSWER
                    and common.mean() > found.get((text, index), (0.0, 0.0))[1]):
                found[text, index] = likeness, float(common.mean())
        return found


def index_of(vectors: np.ndarray, items: list[Item]) -> LatentIndex:
    parts = [(i, passage) for i, item in enumerate(items) for passage in passages_of(item.words)]
    latent = unit(np.stack([vectors[slots_of(passage)].sum(0) for _, passage in parts]))
    return LatentIndex(vectors, items, [slots_of(item.words) for item in items], np.array([i for i, _ in parts]), latent)


def latent_vectors(documents: DataFrame, items: DataFrame) -> np.ndarray:
    """A weighted vector per slot, and one of zeros."""
    weights, total = word_weights(documents)
    basis = latent_basis(learning_texts(documents, total, items), weights)
    return np.concatenate([weights[:, None] * basis, np.zeros((1, DIMENSIONS), np.float32)])


def leaked_items(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item that it contains: ``doc_id``, ``key`` (hash
    of id and text), ``item_id``, ``likeness`` and ``common`` (share of the item's words).

    Case and punctuation do not count.  Documents without a leak, also null and empty ones,
    have no row; nor have items without words.  Repeated documents repeat their rows.
    Without items, or without documents, the result is empty.  One pass over the documents
    searches for up to ``PASSAGES_AT_ONCE`` passages of items, so that an index always fits
    into a task; only a larger benchmark takes further passes.
    """
    rows = documents.select(column(id_column).alias("doc_id"), F.xxhash64(column(id_column), column(text_column)).alias("key"),
                            caseless(column(text_column)).alias("text"))
    items = benchmark.select("item_id", caseless(F.col("text")).alias("text")).filter("text is not null")
    strides = F.ceil(F.size(F.split("text", r"[\s\p{Punct}]+")) / STRIDE) - 1
    passages = items.agg(F.sum(F.greatest(strides, F.lit(1)))).first()[0] or 0
    count = -(-passages // PASSAGES_AT_ONCE)
    kind = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, key long, item_id long, likeness double, common double"
    found = documents.sparkSession.createDataFrame([], kind)
    vectors = latent_vectors(rows, items) if count else None
    for block in range(count):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block)
        known = items_of(own.orderBy("item_id", "text").collect())
        if known:
            found = found.unionByName(search(rows, index_of(vectors, known), kind))
    return found


def search(rows: DataFrame, index: LatentIndex, kind: str) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            documents, leaks = [], []
            for a, b in blocks(offsets):
                own = offsets[a:b + 1]
                words, first = word_hashes(data[own[0]:own[-1]], own - own[0], UNPUNCTUATED)
                for (text, item), (likeness, common) in index.leaks(words, first).items():
                    documents.append(a + text)
                    leaks.append((index.items[item].name, likeness, common))
            names, likeness, common = zip(*leaks) if leaks else ((), (), ())
            taken = batch.select(["doc_id", "key"]).take(pa.array(documents, pa.int64()))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(names, pa.int64()), pa.array(likeness, pa.float64()),
                                              pa.array(common, pa.float64())], ["doc_id", "key", "item_id", "likeness", "common"])

    return rows.mapInArrow(find, kind)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents of a corpus contain."""
    return leaked_items(read(spark, folder, "documents"), read(spark, folder, "benchmark")).drop("key")


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item."""
    leaks = stored(leaked_items(documents, benchmark).select("key").distinct(), "leaking-documents")
    rows = packed(documents, key=F.xxhash64(column("doc_id"), column("text")))
    return rows.join(leaks, "key", "left_anti").select("row.*")
