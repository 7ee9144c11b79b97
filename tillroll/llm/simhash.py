"""Near-duplicate documents by SimHash fingerprints and covering hash tables.

Two fingerprints that differ in at most `radius` bits always meet: every bit
position carries a non-zero code of radius + 1 bits, and table v compares the
positions whose code has an odd number of bits in common with v.  For any
`radius` positions some v has an even number in common with all their codes, so
table v ignores exactly the bits that differ.  No pair is missed, unlike with
random bit samples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.tables import stored

BITS = 64
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
HASH_SEED = 42
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's 64-bit SimHash: a bit is 1 if more than half the shingles' hashes have it.

    Words are runs without ASCII white space, with A-Z in lower case.  A text with
    fewer words than a shingle has one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    ones, total = np.zeros(BITS, np.int64), len(words) - size + 1
    for at in range(0, total, _SHINGLES_AT_ONCE):
        part = words[at:at + _SHINGLES_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter((xxh64_intdigest(s, HASH_SEED) for s in shingles), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): each document's fingerprint as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "bits"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(run, "doc_id long, bits long")


def covering_masks(radius: int = MAX_BIT_DISTANCE) -> list[int]:
    """The positions that each table compares, as unsigned 64-bit masks."""
    codes = 2 ** (radius + 1) - 1
    return [sum(1 << i for i in range(BITS) if (v & (1 + i % codes)).bit_count() % 2) for v in range(1, codes + 1)]


def links_within_runs(bits: np.ndarray, ends: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within `radius` bits inside each run of one table key.

    `ends[i]` is the end of the run that holds position i.  Every pair of a run is
    compared, but only links that join two groups are returned, so a run of m
    fingerprints gives fewer than m links.
    """
    parent = np.arange(len(bits))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    plain = bits.view(np.uint64)  # bits of negative numbers are not counted as they are
    links, step, left = [], 1, np.flatnonzero(ends - np.arange(len(bits)) > 1)
    while len(left):
        near = left[np.bitwise_count(plain[left] ^ plain[left + step]) <= radius]
        near = near[parent[near] != parent[near + step]]
        for i in near:
            a, b = sorted((root(i), root(i + step)))
            if a != b:
                parent[b] = a
                links.append((int(bits[i]), int(bits[i + step])))
        if len(near):
            while not np.array_equal(parent, higher := parent[parent]):
                parent = higher
        step += 1
        left = left[ends[left] - left > step]
    return links


def near_pairs(distinct: DataFrame, radius: int = MAX_BIT_DISTANCE) -> DataFrame:
    """(a, b): links between the distinct fingerprints `bits` that keep every near pair connected."""
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in covering_masks(radius)]
    tables = F.array(*[F.struct(F.lit(i).alias("number"), F.col("bits").bitwiseAND(F.lit(m)).alias("key"))
                       for i, m in enumerate(signed)])
    keyed = distinct.select("bits", F.explode(tables).alias("t")).select("t.number", "t.key", "bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def linked(rows: pa.Table) -> pa.RecordBatch:
            number, key, bits = (rows[c].to_numpy() for c in ("number", "key", "bits"))
            starts = np.flatnonzero(np.r_[True, (number[1:] != number[:-1]) | (key[1:] != key[:-1])])
            sizes = np.diff(np.r_[starts, len(bits)])
            pairs = np.array(links_within_runs(bits, np.repeat(starts + sizes, sizes), radius),
                             np.int64).reshape(-1, 2)
            return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            last = (batch["number"][-1], batch["key"][-1])
            if held and (held[0]["number"][0], held[0]["key"][0]) == last:
                held.append(batch)
                continue
            same = (batch["number"].to_numpy() == last[0].as_py()) & (batch["key"].to_numpy() == last[1].as_py())
            cut = int(np.argmax(same))
            if held or cut:
                yield linked(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = [batch.slice(cut)]
        if held:
            yield linked(pa.Table.from_batches(held))

    return keyed.repartition("number", "key").sortWithinPartitions("number", "key", "bits").mapInArrow(
        run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          radius: int = MAX_BIT_DISTANCE) -> DataFrame:
    """(doc_id, bits, component_id) for every document.

    Documents whose fingerprints differ in at most `radius` bits are linked, and
    component_id is the smallest doc_id reachable over links.  Copies share one
    fingerprint and are compared once, however many there are.  Null and empty
    texts have fingerprint 0 and are linked like any other.  A null doc_id keeps
    its row and never names a component that has another id.  Only the columns
    doc_id and text are read.  An empty table gives no rows.
    """
    marked = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash")
    group = components(near_pairs(distinct, radius)).withColumnRenamed("node", "bits")
    placed = stored(distinct.join(group, "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")), "simhash")
    least = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(least, "component").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                      radius: int = MAX_BIT_DISTANCE) -> DataFrame:
    """`docs` without those that have a near duplicate with a smaller doc_id in their group.

    All columns stay as they are.  Documents without a doc_id are kept.
    """
    later = near_duplicate_groups(docs, shingle_words, radius).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
