"""Remove passages that an earlier document already has, byte for byte.

Every 50-byte string has an anchor: of its 16-byte pieces, the one with the least
hash.  Equal strings have equal anchors, so strings are dealt to buckets by anchor
and compared only there.  Neighbouring strings with one anchor travel together as
one segment.  Anchors are counted first: strings whose anchor only one document has
can't repeat and stay where they are, and where an anchor would bring too much text
into one bucket, its strings are dealt singly, by all of their bytes.  In a bucket
the strings are suffixes that a merge sort brings together.  It compares two of them in a few steps: prefix hashes and a binary
search give the length that they have in common, and the next byte decides.
Strings that look equal are compared byte by byte before anything is removed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import small_side, stored

MATCH_BYTES = 50
ANCHOR_BYTES = 16
# Texts are read in chunks of this size, and there is a bucket for each so many bytes of text.  A task needs about
# 100 times as much memory.
CHUNK_BYTES = 1 << 20
BUCKET_BYTES = 1 << 19
# So many buckets travel together and are compared one after the other, and a task collects so many bytes for them before it
# sends any: the rows sent are then few, also where a large corpus has countless chunks and buckets.
BUCKETS_TOGETHER = 4
SENT_BYTES = 1 << 24
# Anchors are counted together for so many bytes of text.
COUNTED_BYTES = 1 << 22
_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = 24


@functools.lru_cache(maxsize=1)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full((1 << bits) - 1, x, np.uint64)])
                 for x in (base, pow(base, -1, 1 << 64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Suffixes:
    """Bytes with prefix hashes, to compare the strings that start anywhere in them."""

    def __init__(self, data: np.ndarray, base: int = _BASE):
        powers, self.inverse = _powers(base, max(22, int(len(data)).bit_length()))
        self.data = np.r_[data, np.zeros(MATCH_BYTES + 8, np.uint8)]
        self.prefix = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * powers[:len(data)])]

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.prefix[start + length] - self.prefix[start]) * self.inverse[start]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the strings at a and b have in common, up to a full match."""
        length = np.zeros(len(a), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            tried = np.minimum(length + step, MATCH_BYTES)
            length = np.where(self.hashes(a, tried) == self.hashes(b, tried), tried, length)
        return length

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the bytes themselves are the same."""
        equal = np.ones(len(a), bool)
        for i in range(int(np.max(length, initial=0))):
            equal &= (self.data[a + i] == self.data[b + i]) | (i >= length) if np.ndim(length) else (
                self.data[a + i] == self.data[b + i])
        return equal

    def sorted(self, starts: np.ndarray) -> np.ndarray:
        """`starts` in the order of the strings there: by their first 8 bytes, then a merge sort of equal ones."""
        first = np.zeros(len(starts), np.uint64)
        for i in range(8):
            first = first << np.uint64(8) | self.data[starts + i]
        by_first = np.argsort(first, kind="stable")
        order, first = starts[by_first], first[by_first]
        edges = np.flatnonzero(np.r_[True, first[1:] != first[:-1], True])
        begin, end = np.repeat(edges[:-1], np.diff(edges)), np.repeat(edges[1:], np.diff(edges))
        width = 1
        while len(at := np.flatnonzero(end - begin > width)):
            run = (at - begin[at]) // width
            own, other = begin[at] + run * width, begin[at] + (run ^ 1) * width
            low, high = np.minimum(other, end[at]), np.minimum(other + width, end[at])
            start_low, later = low.copy(), run % 2 == 1
            left = np.flatnonzero(low < high)
            while len(left):
                middle = (low[left] + high[left]) // 2
                a, b = order[middle], order[at[left]]
                length = self.common(a, b)
                before = np.where(length == MATCH_BYTES, later[left], self.data[a + length] < self.data[b + length])
                low[left] = np.where(before, middle + 1, low[left])
                high[left] = np.where(before, high[left], middle)
                left = left[low[left] < high[left]]
            merged = order.copy()
            merged[np.minimum(own, np.where(later, other, own)) + (at - own) + (low - start_low)] = order[at]
            order, width = merged, width * 2
        return order


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers from each start on, `counts` of them."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def earliest_holders(data: np.ndarray, starts: np.ndarray, docs: np.ndarray, base: int = _BASE) -> np.ndarray:
    """For the 50-byte string at each start, the least document among the equal strings."""
    text, least = Suffixes(data, base), docs.copy()
    hashes = text.hashes(starts, MATCH_BYTES)
    by_hash = np.argsort(hashes)
    twin = np.diff(hashes[by_hash]) == 0
    repeated = np.sort(by_hash[np.r_[twin, False] | np.r_[False, twin]])  # a string without a twin has no equal
    if not len(repeated):
        return least
    order = text.sorted(starts[repeated])
    equal = text.common(order[1:], order[:-1]) == MATCH_BYTES
    if not text.same(order[1:][equal], order[:-1][equal], MATCH_BYTES).all():
        return earliest_holders(data, starts, docs, base + 2)  # two strings share a hash: take another one
    number = repeated[np.searchsorted(starts[repeated], order)]
    first = np.flatnonzero(np.r_[True, ~equal])
    least[number] = np.repeat(np.minimum.reduceat(docs[number], first), np.diff(np.r_[first, len(order)]))
    return least


def _segments(text: Suffixes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, anchor hash) of every segment of the documents that end at `ends`."""
    size = int(ends[-1])
    if size < MATCH_BYTES:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    pieces = _mixed(text.hashes(np.arange(size - ANCHOR_BYTES + 1), ANCHOR_BYTES))
    mask = np.uint64((1 << _PLACE_BITS) - 1)
    least = pieces & ~mask | np.arange(len(pieces), dtype=np.uint64)
    span, wanted = 1, MATCH_BYTES - ANCHOR_BYTES + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    anchor = (least & mask).astype(np.int64)
    doc = np.searchsorted(ends, np.arange(len(anchor)), "right")
    inside = np.arange(len(anchor)) + MATCH_BYTES <= ends[doc]
    new = inside & np.r_[True, (anchor[1:] != anchor[:-1]) | ~inside[:-1] | (doc[1:] != doc[:-1])]
    start = np.flatnonzero(new)
    count = np.bincount(np.cumsum(new)[inside] - 1, minlength=len(start))
    return start, count + MATCH_BYTES - 1, _mixed(pieces[anchor[start]])


def _chunks(chunk_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of (doc_id, offset, bytes) of about that size; longer texts are cut with an overlap, so no string is lost."""
    held, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            whole = (text.as_py() or "").encode()
            for at in range(0, max(1, len(whole) - MATCH_BYTES + 1), chunk_bytes):
                part = whole[at:at + chunk_bytes + MATCH_BYTES - 1]
                if len(part) >= MATCH_BYTES:
                    held.append((doc_id, at, part))
                    size += len(part)
                if size >= chunk_bytes:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def _joined(starts: np.ndarray, ends: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
    """Spans as rows, with touching ones of a document joined."""
    order = np.lexsort((starts, docs))
    starts, ends, docs = starts[order], ends[order], docs[order]
    new = np.r_[True, (docs[1:] != docs[:-1]) | (starts[1:] > ends[:-1])] if len(docs) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    ends = np.maximum.reduceat(ends, first) if len(first) else ends
    return pa.record_batch([pa.array(docs[first]), pa.array(starts[first]), pa.array(ends)], ["doc_id", "start", "end"])


def _records(text: Suffixes, chunk: list[tuple[int, int, bytes]], shared: np.ndarray,
             hot: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, length, anchor, doc, place, content hash) of a chunk's segments under shared anchors.

    Segments under a hot anchor, and those that a document repeats, come as single
    strings.  For a hot anchor the string's own hash takes the anchor's place.
    """
    ends = np.cumsum([len(x[2]) for x in chunk])
    start, length, anchor = _segments(text, ends)
    known = np.isin(anchor, shared)
    start, length, anchor = start[known], length[known], anchor[known]
    docs = np.array([x[0] for x in chunk])
    doc, content = docs[np.searchsorted(ends, start, "right")], text.hashes(start, length)
    order = np.lexsort((doc, length, content))
    again = np.flatnonzero((np.diff(content[order]) == 0) & (np.diff(length[order]) == 0) & (np.diff(doc[order]) == 0))
    single = np.isin(content, content[order[again]]) | np.isin(anchor, hot)
    counts = np.where(single, length - MATCH_BYTES + 1, 1)
    start, length, anchor = _ranges(start, counts), np.repeat(np.where(single, MATCH_BYTES, length), counts), np.repeat(
        anchor, counts)
    content = text.hashes(start, length)
    anchor = np.where(np.isin(anchor, hot), _mixed(content), anchor)
    part = np.searchsorted(ends, start, "right")
    place = start - np.r_[0, ends[:-1]][part] + np.array([x[1] for x in chunk])[part]
    return start, length, anchor, docs[part], place, content


def _reduced(text: Suffixes, records: tuple[np.ndarray, ...]) -> tuple[tuple[np.ndarray, ...], pa.RecordBatch]:
    """What has to be sent of a chunk's records, and the spans that a lesser document of the chunk settles.

    Sent are (start, length, anchor, doc, place, reach).  A string that its document
    repeats is sent once, followed by its other places with length 0.  Places that
    touch are one, and `reach` is how many bytes they cover.
    """
    start, length, anchor, doc, place, content = records
    order = np.lexsort((place, doc, length, content))
    start, length, anchor, doc, place, content = (x[order] for x in records)
    new = np.r_[True, (content[1:] != content[:-1]) | (length[1:] != length[:-1])][:len(start)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    other = np.flatnonzero(~new)
    equal = np.zeros(len(start), bool)
    equal[other] = text.same(start[other], start[first[other]], length[other])
    later = equal & (doc != doc[first])
    spans = _joined(place[later], place[later] + length[later], doc[later])
    twin = equal & ~later & (length == MATCH_BYTES)
    joined = twin & np.r_[False, (equal | new)[:-1] & (place[1:] <= place[:-1] + MATCH_BYTES)][:len(start)]
    sent = np.flatnonzero(~later & ~joined)
    last = np.maximum.accumulate(np.where(~later, np.arange(len(start)), 0))
    last = last[np.r_[sent[1:] - 1, len(start) - 1]] if len(sent) else sent
    reach = place[last] + length[last] - place[sent]
    # A string whose hash is another's stands between that one and its places: bring those together again.
    follows = twin[sent]
    apart = np.argsort(np.where(follows | new[sent], first[sent], len(start) + sent), kind="stable")
    sent, reach, follows = sent[apart], reach[apart], follows[apart]
    return (start[sent], np.where(follows, 0, length[sent]), anchor[sent], doc[sent], place[sent], reach), spans


_pack = zstandard.ZstdCompressor(3).compress
_unpack = zstandard.ZstdDecompressor().decompress
_CHUNKS = "doc_ids binary, places binary, ends binary, texts binary"


def _written(chunk_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each chunk of the documents as one row."""
    for chunk in _chunks(chunk_bytes, batches):
        doc_ids, places, texts = zip(*chunk)
        row = [np.array(doc_ids), np.array(places), np.cumsum([len(x) for x in texts]), b"".join(texts)]
        yield pa.record_batch([pa.array([_pack(x)]) for x in row], [x.split()[0] for x in _CHUNKS.split(", ")])


def _read(row: dict) -> list[tuple[int, int, bytes]]:
    """The chunk that `_written` made a row of."""
    doc_ids, places, ends = (np.frombuffer(_unpack(row[c]), np.int64).tolist() for c in ("doc_ids", "places", "ends"))
    texts = _unpack(row["texts"])
    return [(doc, at, texts[a:b]) for doc, at, a, b in zip(doc_ids, places, [0, *ends], ends)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each key begins in it."""
    order = np.argsort(keys, kind="stable")
    return order, np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])[:len(keys)]


def _anchors(text: Suffixes, chunk: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
    """(anchor, least doc, greatest doc, size) of a chunk; segments with the same bytes count once in the size."""
    ends = np.cumsum([len(x[2]) for x in chunk])
    start, length, anchor = _segments(text, ends)
    if not len(start):
        return anchor, *(np.zeros(0, np.int64),) * 3
    doc = np.array([x[0] for x in chunk])[np.searchsorted(ends, start, "right")]
    order = np.lexsort((text.hashes(start, length), anchor))
    anchor, doc, length = anchor[order], doc[order], length[order]
    content = text.hashes(start[order], length)
    new = np.r_[True, anchor[1:] != anchor[:-1]]
    first = np.flatnonzero(new)
    size = np.where(new | np.r_[True, content[1:] != content[:-1]], length, 0)
    return anchor[first], np.minimum.reduceat(doc, first), np.maximum.reduceat(doc, first), np.add.reduceat(size, first)


def _list_anchors(numbers: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(number, chunk, anchors): the anchors of each chunk as `_anchors` gives them, by the number of their group."""
    for row in _rows(batches):
        chunk = _read(row)
        found = _anchors(Suffixes(np.frombuffer(b"".join(x[2] for x in chunk), np.uint8)), chunk)
        number = (found[0] % np.uint64(numbers)).astype(np.int64)
        order, first = _groups(number)
        own = [_pack(np.stack([x[part].view(np.int64) for x in found])) for part in np.split(order, first[1:]) if len(part)]
        yield pa.record_batch([pa.array(number[order][first]), pa.array([row["chunk"]] * len(own), pa.int64()),
                               pa.array(own, pa.binary())], ["number", "chunk", "anchors"])


def _count_anchors(rows: pa.Table, bucket_bytes: int) -> pa.Table:
    """(chunk, shared, hot): of each chunk's anchors those that several documents have, and of these the hot ones.

    Hot are anchors that would bring more text into their bucket than is planned for one.
    """
    listed = [np.frombuffer(_unpack(x), np.int64).reshape(4, -1) for x in rows["anchors"].to_pylist()]
    anchor, least, greatest, size = np.concatenate(listed, axis=1)
    order, first = _groups(anchor)
    counts = np.diff(np.r_[first, len(order)])
    shared, hot = np.zeros((2, len(order)), bool)
    shared[order] = np.repeat(np.minimum.reduceat(least[order], first) < np.maximum.reduceat(greatest[order], first), counts)
    hot[order] = np.repeat(np.add.reduceat(size[order], first) > bucket_bytes, counts)
    cuts = np.cumsum([x.shape[1] for x in listed])[:-1]
    columns = [[part[flag].tobytes() for part, flag in zip(np.split(anchor, cuts), np.split(flags, cuts))]
               for flags in (shared, shared & hot)]
    found = pa.table([rows["chunk"], *(pa.array(x, pa.binary()) for x in columns)], ["chunk", "shared", "hot"])
    return found.filter(pc.greater(pc.binary_length(found["shared"]), 0))


_SEGMENTS = {"doc_ids": np.int64, "starts": np.int64, "lengths": np.uint8, "reaches": np.uint32, "numbers": np.uint8, "bytes": np.uint8}
_DEALT = f"bucket long, {', '.join(f'{c} binary' for c in _SEGMENTS)}, doc_id long, start long, end long"


def _deal(buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments under shared anchors by bucket, and spans that a document of the same chunk already settles.

    Of equal segments in a chunk only those of the least document go on, so a passage
    in countless documents reaches its bucket once per chunk.  `bucket` stands for
    BUCKETS_TOGETHER buckets; `numbers` tells them apart.
    """
    types = {"long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(x.split()[0], types[x.split()[1]]) for x in _DEALT.split(", ")])
    held: dict[int, list[tuple[bytes, ...]]] = {}
    size = 0

    def sent() -> pa.RecordBatch:
        columns = [pa.array([_pack(b"".join(x)) for x in column]) for column in zip(*(zip(*parts) for parts in held.values()))]
        return pa.record_batch([pa.array(list(held)), *columns, *[pa.nulls(len(held), pa.int64())] * 3], schema=schema)

    for row in _rows(batches):
        chunk = _read(row)
        shared, hot = (np.frombuffer(b"".join(x[c] for x in row["counted"]), np.uint64) for c in ("shared", "hot"))
        data = np.frombuffer(b"".join(x[2] for x in chunk), np.uint8)
        text = Suffixes(data)
        (start, length, anchor, doc, place, reach), spans = _reduced(text, _records(text, chunk, shared, hot))
        if spans.num_rows:
            empty = [pa.nulls(spans.num_rows, pa.binary())] * len(_SEGMENTS)
            yield pa.record_batch([pc.bit_wise_and(spans["doc_id"], (1 << 62) - 1), *empty, *spans.columns], schema=schema)
        bucket = (anchor % np.uint64(buckets)).astype(np.int64)
        number = anchor // np.uint64(buckets) % np.uint64(BUCKETS_TOGETHER)
        order, first = _groups(bucket)
        for own in np.split(order, first[1:]) if len(order) else ():
            values = doc[own], place[own], length[own], reach[own], number[own], data[_ranges(start[own], length[own])]
            part = tuple(x.astype(kind).tobytes() for x, kind in zip(values, _SEGMENTS.values()))
            held.setdefault(int(bucket[own[0]]), []).append(part)
            size += sum(map(len, part))
        if size >= SENT_BYTES:
            yield sent()
            held.clear()
            size = 0
    if held:
        yield sent()


def _settle(rows: pa.Table) -> pa.Table:
    """The spans of segments whose strings also start in an earlier document, bucket by bucket, and those settled before."""
    settled = rows.filter(pc.is_valid(rows["doc_id"])).select(["doc_id", "start", "end"])
    rows = rows.filter(pc.is_null(rows["doc_id"]))
    if not rows.num_rows:
        return settled
    doc, place, length, reach, number, data = (
        np.frombuffer(b"".join(_unpack(x) for x in rows[name].to_pylist()), kind) for name, kind in _SEGMENTS.items())
    length, reach = length.astype(np.int64), reach.astype(np.int64)
    at = np.cumsum(length) - length
    order, first = _groups(number)
    found = [_repeated(doc[own], place[own], length[own], reach[own], data[_ranges(at[own], length[own])])
             for own in np.split(order, first[1:])]
    return pa.concat_tables([settled, pa.Table.from_batches(found)])


def _repeated(doc: np.ndarray, place: np.ndarray, length: np.ndarray, reach: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
    """The spans of one bucket's segments whose strings also start in an earlier document."""
    counts = np.maximum(length - MATCH_BYTES + 1, 0)
    starts = _ranges(np.cumsum(length) - length, counts)
    docs, places = np.repeat(doc, counts), _ranges(place, counts)
    found = earliest_holders(data, starts, docs) < docs
    ends = places + MATCH_BYTES + np.repeat(reach - length, counts)
    more = np.flatnonzero(length == 0)  # further places of the string before them
    more = more[found[np.cumsum(counts)[more] - 1]]
    return _joined(np.r_[places[found], place[more]], np.r_[ends[found], place[more] + reach[more]],
                   np.r_[docs[found], doc[more]])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the byte ranges to remove, as an array of (start, end), not yet joined over segments."""
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, numbers = (max(1, -(-total // size)) for size in (BUCKET_BYTES * BUCKETS_TOGETHER, COUNTED_BYTES))
    chunks = stored(docs.mapInArrow(functools.partial(_written, CHUNK_BYTES), _CHUNKS).withColumn(
        "chunk", F.monotonically_increasing_id()), "chunks")
    listed = chunks.mapInArrow(functools.partial(_list_anchors, numbers), "number long, chunk long, anchors binary")
    planned = BUCKET_BYTES
    counted = stored(listed.groupBy("number").applyInArrow(
        lambda rows: _count_anchors(rows, planned), "chunk long, shared binary, hot binary"), "anchors")
    by_chunk = counted.groupBy("chunk").agg(F.collect_list(F.struct("shared", "hot")).alias("counted"))
    dealt = chunks.join(by_chunk, "chunk").mapInArrow(functools.partial(_deal, buckets), _DEALT)
    spans = dealt.groupBy(F.pmod("bucket", F.lit(buckets)).alias("number")).applyInArrow(
        _settle, "doc_id long, start long, end long")
    return spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document; `kept` holds the remaining bytes.

    A byte goes if a 50-byte string over it also starts in a document with a smaller
    doc_id.  Strings are judged on the input and never cross documents.  A null text
    is empty.  Rows without a doc_id are left whole, and repeated rows are one
    document.
    """
    @F.pandas_udf("array<struct<start:long,end:long>>")
    def joined(spans: pd.Series) -> pd.Series:
        found = []
        for own in spans:
            start, end = np.array([(x["start"], x["end"]) for x in own]).T
            reach = np.maximum.accumulate(end)
            first = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
            found.append([{"start": a, "end": b} for a, b in zip(start[first].tolist(), reach[np.r_[
                first[1:] - 1, len(own) - 1]].tolist())])
        return pd.Series(found)

    spans = stored(repeated_spans(docs).select("doc_id", joined("spans").alias("_spans")), "spans")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            whole, own = (text or "").encode(), [] if own is None else own
            edges = [0, *[x[side] for x in own for side in ("start", "end")], len(whole)]
            kept = b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(whole), len(whole) - len(kept), len(own), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select("doc_id", "text").join(small_side(spans), "doc_id", "left").select(
        "doc_id", cut("text", "_spans").alias("x")).select("doc_id", "x.*")
