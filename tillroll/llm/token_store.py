"""Token ids in binary shard files with constant-time access by document key.

A shard file holds, one after the other:

- the ids of its documents in ascending key order, raw and little-endian,
- the keys, as 64-bit integers in the same order,
- the index: bit vectors of a minimal perfect hash, then one slot per key with a
  fingerprint of the key, where its ids start in the shard, and how many they are,
- a JSON description of these parts and, in the last 8 bytes, its length.

The hash tries each key in a bit vector; keys that meet go on to the next, smaller
one.  A key's slot number is the number of set bits before its own, so no slot is
empty and no key is stored in the index.  The fingerprint turns away unknown keys.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.encoding import END_ID, encoder
from tillroll.llm.tables import stored
from tillroll.session import run_dir

SLOT = np.dtype([("fingerprint", "<u4"), ("start", "<u8"), ("count", "<u8")])
BITS_PER_KEY = 2
MANIFEST = "first_key long, path string, n_docs long, n_ids long"


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key that differs from seed to seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Gives n distinct keys the numbers 0 to n - 1 in a few bits per key."""

    def __init__(self, words: list[np.ndarray]):
        self.words = words
        ones = [np.bitwise_count(w).astype(np.int64) for w in words]
        ends = np.cumsum([0, *(int(x.sum()) for x in ones)])
        self.before = [end + np.cumsum(x) - x for end, x in zip(ends, ones)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        words: list[np.ndarray] = []
        while len(keys):
            size = -(-len(keys) * BITS_PER_KEY // 64) * 64
            place = (_mixed(keys, len(words)) % np.uint64(size)).astype(np.int64)
            hits = np.bincount(place, minlength=size)
            words.append(np.packbits(hits == 1, bitorder="little").view("<u8"))
            keys = keys[hits[place] > 1]
        return cls(words)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; -1, or any number, for a key that was not there when the hash was built."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for seed, (words, before) in enumerate(zip(self.words, self.before)):
            place = _mixed(keys[left], seed) % np.uint64(len(words) * 64)
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            hit = (words[word] >> bit & np.uint64(1)).astype(bool)
            lower = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (before[word] + np.bitwise_count(lower))[hit]
            left = left[~hit]
        return found


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, -2) >> np.uint64(32)).astype("<u4")


class ShardWriter:
    """Writes one shard file; memory holds 24 bytes per document, never the ids."""

    def __init__(self, path: str, id_type: str):
        system, place = fs.FileSystem.from_uri(path)
        system.create_dir(place.rpartition("/")[0])
        self.file, self.id_type = system.open_output_stream(place), np.dtype(id_type)
        self.keys: list[int] = []
        self.counts: list[int] = []

    def add(self, key: int, ids: np.ndarray) -> None:
        self.file.write(ids.astype(self.id_type).tobytes())
        self.keys.append(key)
        self.counts.append(len(ids))

    def close(self) -> int:
        """Write the index; returns how many ids the shard holds."""
        keys, counts = np.array(self.keys, "<i8"), np.array(self.counts, "<u8")
        starts = np.cumsum(counts) - counts
        distinct, first = np.unique(keys, return_index=True)
        index = PerfectHash.build(distinct)
        slots = np.empty(len(distinct), SLOT)
        at = index.numbers(distinct)
        slots["fingerprint"][at], slots["start"][at], slots["count"][at] = (
            _fingerprints(distinct), starts[first], counts[first])
        about = json.dumps({"id_type": self.id_type.str, "n_ids": int(counts.sum()), "n_docs": len(keys),
                            "n_slots": len(slots), "levels": [len(w) for w in index.words]}).encode()
        for part in (keys, *index.words, slots):
            self.file.write(part.tobytes())
        self.file.write(about + len(about).to_bytes(8, "little"))
        self.file.close()
        return int(counts.sum())


class Shard:
    """An open shard file.  `get` finds a document's ids with one read."""

    def __init__(self, path: str):
        system, place = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        about = json.loads(self.file.read_at(length, size - 8 - length))
        self.id_type = np.dtype(about["id_type"])
        at = about["n_ids"] * self.id_type.itemsize
        rest = self.file.read_at(size - 8 - length - at, at)
        self.keys = np.frombuffer(rest, "<i8", about["n_docs"])
        at, words = self.keys.nbytes, []
        for count in about["levels"]:
            words.append(np.frombuffer(rest, "<u8", count, at))
            at += 8 * count
        self.index = PerfectHash(words)
        self.slots = np.frombuffer(rest, SLOT, about["n_slots"], at)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, count) of each key's ids in the shard; count is -1 for an unknown key."""
        at = self.index.numbers(keys)
        known = at >= 0
        known[known] = self.slots["fingerprint"][at[known]] == _fingerprints(keys[known])
        start, count = np.zeros(len(keys), np.int64), np.full(len(keys), -1)
        start[known], count[known] = self.slots["start"][at[known]], self.slots["count"][at[known]]
        return start, count

    def read(self, start: int, count: int) -> np.ndarray:
        width = self.id_type.itemsize
        return np.frombuffer(self.file.read_at(count * width, start * width), self.id_type)

    def get(self, key: int) -> np.ndarray | None:
        """The ids of one document, or None if the shard does not hold it."""
        start, count = self.find(np.array([key]))
        return None if count[0] < 0 else self.read(int(start[0]), int(count[0]))


def write_token_store(docs: DataFrame, tokenizer_path: str, folder: str, id_type: str = "<u2") -> DataFrame:
    """Write the ids of `docs` to shard files in `folder`; returns the manifest, one row per shard.

    Documents are in ascending doc_id order within and across shards.  Only files
    in the manifest count: a task that runs twice leaves a file nobody reads.  A
    null text has only the end id; rows without a doc_id have no key and are left out.
    Repeated rows are one document.  A doc_id with two different texts is an error,
    since a key can only find one of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, path = encoder(tokenizer_path, keeps_space=True).encode, None, f"{folder}/{uuid.uuid4().hex}.ids"
        end, last = END_ID.to_bytes(4, "little"), None
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                shard = shard or ShardWriter(path, id_type)
                ids = encode(text.as_py() or "") + end
                if shard.keys and shard.keys[-1] == doc_id:
                    if ids != last:
                        raise ValueError(f"doc_id {doc_id} has more than one text")
                    continue
                shard.add(doc_id, np.frombuffer(ids, "<u4"))
                last = ids
        if shard:
            n_ids = shard.close()
            yield pa.record_batch([pa.array([shard.keys[0]]), pa.array([path]), pa.array([len(shard.keys)]),
                                   pa.array([n_ids])], ["first_key", "path", "n_docs", "n_ids"])

    ordered = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text").repartitionByRange(
        "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(run, MANIFEST), "token-manifest")


def read_token_store(manifest: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, looked up by key in the shard files.

    start counts the ids of all documents before it; the checksum is over the ids
    as little-endian unsigned 32-bit integers.
    """
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("first_key", "path").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["base"].to_pylist()):
                shard = Shard(path)
                starts, counts = shard.find(shard.keys)
                sums = [zlib.crc32(shard.read(int(a), int(n)).astype("<u4").tobytes()) for a, n in zip(starts, counts)]
                yield pa.record_batch([pa.array(shard.keys), pa.array(starts + base), pa.array(counts),
                                       pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    shards = manifest.select("path", before.alias("base"))
    return shards.repartition(max(1, manifest.count())).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def new_store(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Write `docs` to a new folder in the cluster's shared storage; returns the manifest."""
    return write_token_store(docs, tokenizer_path, run_dir(docs.sparkSession, "token-store"))
