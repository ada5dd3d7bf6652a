"""Removing passages that an earlier document already has, found with suffix arrays.

Documents are dealt into parts of bounded size.  Windows of ``LENGTH`` bytes are grouped
by their anchor, and anchors that only one document has are dropped.  The windows of the
others are gathered in shards, each shard is ordered by an induced suffix sort, and
windows that stand side by side with equal bytes form a class.  The smallest document
id of a class keeps the passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from chargeline.llm.anchors import anchored_windows
from chargeline.llm.shingles import text_bytes
from chargeline.llm.suffix_array import repeated, suffix_array
from chargeline.llm.tables import column, read

#: Bytes that a passage must share with an earlier document.
LENGTH = 50

#: Text in one part, and about the text behind one shard.
PART_BYTES = 6_000_000

LAST = np.iinfo(np.int64).max


def ordered(part: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """A part's documents in a fixed order, their ids (null as the largest number), and
    all their bytes with the documents' offsets."""
    part = part.sort_by([("rank", "ascending"), ("key", "ascending")]).combine_chunks()
    texts = part.column("text").combine_chunks() if len(part) else pa.array([], pa.string())
    data, offsets = text_bytes(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts)
    return part, part.column("rank").to_numpy(), data[offsets[0]:offsets[-1]], offsets - offsets[0]


def arrays(table: pa.Table, name: str, kind=np.int64) -> list[np.ndarray]:
    return [np.frombuffer(value, kind) for value in table.column(name).to_pylist()]


def joined(parts: list[np.ndarray], kind=np.int64) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *parts])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def dealt(values: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the anchors by shard, the shards that occur, and where each begins."""
    shard = (values.view(np.uint64) >> np.uint64(20)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    names, begins = np.unique(shard[order], return_index=True)
    return order, names.astype(np.int64), np.append(begins, len(order))


def part_anchors(part: pa.Table, shards: int) -> pa.Table:
    """The different anchors of a part by shard, and whether several documents have them."""
    _, ranks, data, offsets = ordered(part)
    anchors, first, _ = anchored_windows(data, offsets, LENGTH)
    owner = ranks[np.searchsorted(offsets, first, "right") - 1]
    order = np.lexsort((owner, anchors))
    anchors, owner = anchors[order], owner[order]
    begins = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])[:len(anchors)])
    ends = np.append(begins[1:], len(anchors)) - 1
    several = owner[begins] != owner[ends[:len(begins)]]
    anchors = anchors[begins]
    order, names, begins = dealt(anchors, shards)
    cuts = list(zip(begins[:-1], begins[1:]))
    return pa.table({"shard": pa.array(names), "part": pa.array(np.repeat(part.column("part")[0].as_py(), len(names)), pa.int64()),
                     "anchors": pa.array([anchors[order[a:b]].tobytes() for a, b in cuts], pa.binary()),
                     "several": pa.array([several[order[a:b]].tobytes() for a, b in cuts], pa.binary())})


def shared_anchors(shard: pa.Table) -> pa.Table:
    """For each part, those of its anchors in a shard that several documents have."""
    own, several = arrays(shard, "anchors"), joined(arrays(shard, "several", bool), bool)
    anchors, place, count = np.unique(joined(own), return_inverse=True, return_counts=True)
    shared = count > 1
    shared[place[several]] = True
    kept = [o[s].tobytes() for o, s in zip(own, np.split(shared[place], np.cumsum([len(o) for o in own])[:-1]))]
    return pa.table({"part": shard.column("part"), "anchors": pa.array(kept, pa.binary())})


def part_passages(part: pa.Table, wanted: pa.Table, shards: int) -> pa.Table:
    """The text around each shared anchor of a part, by shard: the passages' bytes, sizes,
    document ids and places.  A passage that a smaller document of the part has in the
    same form need not travel; its windows are known to be repeated."""
    names = ["shard", "part", "text", "sizes", "ranks", "starts", "known"]
    if not len(part) or not len(wanted):
        return pa.table({n: pa.array([], pa.int64() if n in names[:2] else pa.binary()) for n in names})
    _, ranks, data, offsets = ordered(part)
    anchors, first, last = anchored_windows(data, offsets, LENGTH)
    shared = np.isin(anchors, joined(arrays(wanted, "anchors")))
    anchors, first, last = anchors[shared], first[shared], last[shared]
    order, shard_names, begins = dealt(anchors, shards)
    rows = []
    for name, a, b in zip(shard_names.tolist(), begins[:-1], begins[1:]):
        starts, sizes = first[order[a:b]], last[order[a:b]] - first[order[a:b]] + LENGTH
        owner = ranks[np.searchsorted(offsets, starts, "right") - 1]
        text, ends = data[ranges(starts, sizes)].tobytes(), np.cumsum(sizes).tolist()
        seen: dict[bytes, int] = {}
        own = owner.tolist()
        new = np.array([seen.setdefault(text[end - size:end], rank) == rank
                        for end, size, rank in zip(ends, sizes.tolist(), own)], bool)
        known = np.stack([starts[~new], starts[~new] + sizes[~new]], 1)
        rows.append((name, part.column("part")[0].as_py(), data[ranges(starts[new], sizes[new])].tobytes(), sizes[new].tobytes(),
                     owner[new].tobytes(), starts[new].tobytes(), known.tobytes()))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table({n: pa.array(c, pa.int64() if n in names[:2] else pa.binary()) for n, c in zip(names, columns)})


def first_owners(text: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """For every place of a shard's text the smallest document id that has the same
    ``LENGTH`` bytes, by suffix array; ``ranks`` has the id behind each place."""
    order = suffix_array(text, LENGTH)
    same = repeated(text, order, LENGTH)
    begins = np.flatnonzero(np.concatenate([[True], ~same]))
    owners = np.empty(len(text), np.int64)
    owners[order] = np.repeat(np.minimum.reduceat(ranks[order], begins), np.diff(np.append(begins, len(order))))
    return owners


def repeated_spans(shard: pa.Table) -> pa.Table:
    """For each part, the spans of a shard's passages that a smaller document has too."""
    sizes, ranks, starts = (joined(arrays(shard, name)) for name in ("sizes", "ranks", "starts"))
    counts = [len(s) for s in arrays(shard, "sizes")]
    known = arrays(shard, "known")
    spans = [np.empty(0, np.int64)] * len(counts)
    if len(sizes):
        text = b"".join(shard.column("text").to_pylist())
        ends = np.cumsum(sizes)
        different: dict[bytes, int] = {}
        kind = np.array([different.setdefault(text[end - size:end], len(different))
                         for end, size in zip(ends.tolist(), sizes.tolist())], np.int64)
        least = np.full(len(different), LAST)
        np.minimum.at(least, kind, ranks)
        lengths = np.array([len(t) + 1 for t in different], np.int64)
        places = np.cumsum(lengths) - lengths
        owners = first_owners(np.frombuffer(b"\xff".join(different) + b"\xff", np.uint8), np.repeat(least, lengths))
        windows = sizes - LENGTH + 1
        again = owners[ranges(places[kind], windows)] < np.repeat(ranks, windows)
        border = np.zeros(len(again) + 1, bool)
        border[np.cumsum(windows)] = border[0] = True
        rises = np.flatnonzero(again & (border[:-1] | ~np.concatenate([[False], again[:-1]])))
        falls = np.flatnonzero(again & (border[1:] | ~np.concatenate([again[1:], [False]])))
        passage = np.searchsorted(np.cumsum(windows), rises, "right")
        shift = starts[passage] - (np.cumsum(windows) - windows)[passage]
        found = np.stack([rises + shift, falls + shift + LENGTH], 1)
        spans = np.split(found, np.searchsorted(passage, np.cumsum(counts)[:-1]))
    return pa.table({"part": shard.column("part"),
                     "spans": pa.array([s.tobytes() + k.tobytes() for s, k in zip(spans, known)], pa.binary())})


def part_without(part: pa.Table, spans: pa.Table) -> pa.Table:
    """A part's documents without the repeated spans."""
    part, _, data, offsets = ordered(part)
    cut = joined(arrays(spans, "spans")).reshape(-1, 2)
    depth = np.bincount(cut[:, 0], minlength=len(data) + 1) - np.bincount(cut[:, 1], minlength=len(data) + 1)
    removed = np.cumsum(depth)[:-1] > 0
    begins = removed & ~np.concatenate([[False], removed[:-1]])[:len(removed)]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = removed[inner]
    per_document = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
    kept = data[~removed].tobytes()
    ends = np.cumsum(np.diff(offsets) - per_document(removed)).tolist()
    return pa.table({"doc_id": part.column("doc_id"), "n_bytes": pa.array(np.diff(offsets)),
                     "n_removed": pa.array(per_document(removed), pa.int64()), "n_spans": pa.array(per_document(begins), pa.int64()),
                     "kept": pa.array([kept[a:b] for a, b in zip([0, *ends], ends)], pa.binary())})


def without_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``: the
    UTF-8 bytes left after cutting every byte that lies in a run of 50 bytes which also
    starts in a document with a smaller id.

    Runs are looked for in the input texts, not in what is left, and never reach over the
    end of a document.  Null texts are empty.  Null ids count as the largest.  Rows with
    the same id do not cut each other.  An empty table gives an empty result; other
    columns are ignored.  Ids are whole numbers.
    """
    text = F.coalesce(column(text_column), F.lit(""))
    size = documents.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    parts = int(size // PART_BYTES) + 1
    key = F.xxhash64(column(id_column), text)
    rows = documents.select(F.pmod(key, F.lit(parts)).alias("part"), key.alias("key"),
                            column(id_column).cast("long").alias("doc_id"),
                            F.coalesce(column(id_column).cast("long"), F.lit(LAST)).alias("rank"), text.alias("text"))
    by_part = rows.groupBy("part")
    anchors = by_part.applyInArrow(lambda part: part_anchors(part, parts),
                                   "shard long, part long, anchors binary, several binary")
    wanted = anchors.groupBy("shard").applyInArrow(shared_anchors, "part long, anchors binary")
    passages = by_part.cogroup(wanted.groupBy("part")).applyInArrow(
        lambda part, shared: part_passages(part, shared, parts),
        "shard long, part long, text binary, sizes binary, ranks binary, starts binary, known binary")
    spans = passages.groupBy("shard").applyInArrow(repeated_spans, "part long, spans binary")
    return by_part.cogroup(spans.groupBy("part")).applyInArrow(
        part_without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document of a corpus repeats earlier documents, and a digest of
    what is left."""
    left = without_repeats(read(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
