"""Pack documents into fixed-length training sequences with a grouping genetic algorithm.

A candidate solution says which sequence each piece goes to.  Crossover copies
whole well-filled sequences from one parent into another, removes the duplicates
this makes, and best-fits the displaced pieces.  Pieces are dealt by hash into
blocks of bounded size.  Several islands work on each block with populations of
their own, and after each epoch an island's best solution moves to the next one.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.encoding import END_ID, encoder
from tillroll.llm.tables import stored

SEQUENCE_TOKENS = 2048
BLOCK_PIECES = 8192
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 8
INJECTED_SHARE = 0.3
_ID_BYTES = 4


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's ids with an end id, cut only where too long.

    A null text counts as empty and has the end id alone.
    """
    step = sequence_tokens * _ID_BYTES
    end = END_ID.to_bytes(_ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_path, keeps_space=False).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                rows += [(doc_id, at // step, at // _ID_BYTES, len(ids[at:at + step]) // _ID_BYTES,
                          zlib.crc32(ids[at:at + step])) for at in range(0, len(ids), step)]
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


class Block:
    """The packing problem of one block: piece lengths and the room of a sequence."""

    def __init__(self, lengths: np.ndarray, room: int):
        self.lengths, self.room = lengths, room
        self.fewest = -(-int(lengths.sum()) // room)

    def best_fit(self, bins: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Put the pieces in `order` into the fullest sequence that has room, opening new ones as needed.

        `bins` numbers the sequences of the other pieces from 0 without gaps.
        """
        kept = np.bincount(bins[bins >= 0], weights=self.lengths[bins >= 0]).astype(int)
        by_room: dict[int, list[int]] = {}
        for number, left in enumerate((self.room - kept).tolist()):
            by_room.setdefault(left, []).append(number)
        open_rooms = sum(1 << left for left in by_room)
        opened, bins = len(kept), bins.copy()
        for piece, length in zip(order.tolist(), self.lengths[order].tolist()):
            fitting = open_rooms >> length
            if fitting:
                left = length + (fitting & -fitting).bit_length() - 1
                number = by_room[left].pop()
                if not by_room[left]:
                    open_rooms ^= 1 << left
                    del by_room[left]
            else:
                left, number, opened = self.room, opened, opened + 1
            bins[piece] = number
            left -= length
            if left not in by_room:
                by_room[left] = []
                open_rooms |= 1 << left
            by_room[left].append(number)
        return bins

    def fitness(self, bins: np.ndarray) -> tuple[int, float]:
        """Fewer sequences first, then more uneven filling, which leaves room in one place."""
        fill = np.bincount(bins, weights=self.lengths)
        return -len(fill), float((fill ** 2).sum())

    def crossover(self, into: np.ndarray, donor: np.ndarray, luck: random.Random) -> np.ndarray:
        """`into` with well-filled sequences of `donor`; what they displace is placed anew by best fit."""
        fill = np.bincount(donor, weights=self.lengths)
        best = np.argsort(-fill, kind="stable")[:max(1, len(fill) // 2)].tolist()
        chosen = np.zeros(len(fill), bool)
        chosen[luck.sample(best, max(1, int(len(fill) * INJECTED_SHARE)) if len(best) > 1 else 1)] = True
        injected = chosen[donor]
        broken = np.zeros(into.max() + 1, bool)
        broken[into[injected]] = True
        fill = np.bincount(into, weights=self.lengths)
        broken[np.argmin(fill)] = True  # the emptiest sequence is always tried again
        child = np.where(injected, donor + len(fill), np.where(broken[into], -1, into))
        placed = child >= 0
        child[placed] = np.unique(child[placed], return_inverse=True)[1]
        displaced = np.flatnonzero(~placed)
        return self.best_fit(child, displaced[np.argsort(-self.lengths[displaced], kind="stable")])

    def evolve(self, guests: list[np.ndarray], luck: random.Random) -> list[np.ndarray]:
        """The island's solutions, best first, after one epoch that starts from `guests` and new ones."""
        people = list(guests)
        while len(people) < POPULATION:
            noise = np.array([luck.random() for _ in self.lengths]) * len(people) * 0.1
            people.append(self.best_fit(np.full(len(self.lengths), -1), np.argsort(-self.lengths * (1 - noise),
                                                                                  kind="stable")))
            if people[-1].max() + 1 == self.fewest:
                break
        people.sort(key=self.fitness, reverse=True)
        for _ in range(GENERATIONS):
            if people[0].max() + 1 == self.fewest:
                break
            into, donor = luck.sample(people, 2)
            people = sorted([*people, self.crossover(into, donor, luck)], key=self.fitness, reverse=True)[:POPULATION]
        return people


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """`pieces` (doc_id, piece, length and any more) with sequence_id and offset.

    A sequence holds at most `sequence_tokens` tokens, without gaps.  A block that
    has reached the fewest sequences its lengths allow stops early.  `pieces`
    should be a stored table: it is counted and then read.
    """
    blocks = max(1, -(-pieces.count() // BLOCK_PIECES))
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))
    dealt = pieces.groupBy(block.alias("block")).agg(F.sort_array(F.collect_list(F.struct(
        "length", *[c for c in pieces.columns if c != "length"]))).alias("pieces"))

    @F.pandas_udf("array<array<int>>")
    def epoch(lengths: pd.Series, guests: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series([[x.astype(np.int32) for x in Block(np.asarray(own), sequence_tokens).evolve(
            [np.asarray(g, np.int64) for g in given], random.Random(int(seed)))]
            for own, given, seed in zip(lengths, guests, seeds)])

    @F.pandas_udf("array<long>")
    def offsets(lengths: pd.Series, bins: pd.Series) -> pd.Series:
        found = []
        for own, chosen in zip(lengths, bins):
            order = np.argsort(chosen, kind="stable")
            before = np.cumsum(own[order]) - own[order]
            first = np.r_[True, np.diff(chosen[order]) != 0]
            place = np.empty(len(own), np.int64)
            place[order] = before - np.maximum.accumulate(np.where(first, before, 0))
            found.append(place)
        return pd.Series(found)

    lengths = F.col("pieces")["length"]
    none = F.array().cast("array<array<int>>")
    islands = dealt.select("block", lengths.alias("lengths"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias(
        "island")).withColumn("solutions", none)
    fewest = F.ceil(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b) / sequence_tokens)
    finished = None
    for number in range(EPOCHS):
        seed = F.xxhash64("block", "island", F.lit(number))
        islands = stored(islands.withColumn("solutions", epoch("lengths", "solutions", seed)), "islands")
        best = islands.select("block", F.col("solutions")[0].alias("bins"), (F.array_max(F.col("solutions")[0]) + 1).alias(
            "used"), fewest.alias("fewest")).groupBy("block").agg(F.min_by("bins", "used").alias("bins"), (
                F.min("used") <= F.first("fewest")).alias("done"))
        last = number == EPOCHS - 1
        ended = best if last else best.where("done")
        finished = ended if finished is None else finished.unionByName(ended)
        if not last:
            open_blocks = islands.join(best.where("not done").select("block"), "block", "left_semi")
            guests = open_blocks.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.slice(
                "solutions", 1, 1).alias("guest"))
            islands = open_blocks.join(guests, ["block", "island"]).withColumn("solutions", F.concat(
                "guest", F.slice("solutions", 1, POPULATION - 1))).drop("guest")

    placed = dealt.join(finished, "block").select("block", "pieces", "bins", offsets(lengths, "bins").alias("offsets"))
    rows = placed.select("block", F.explode(F.arrays_zip("pieces", "bins", "offsets")).alias("x"))
    return rows.select(*[F.col(f"x.pieces.{c}").alias(c) for c in pieces.columns],
                       (F.col("block") * (1 << 20) + F.col("x.bins")).alias("sequence_id"), F.col("x.offsets").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Only the columns doc_id and text are read.  Repeated rows are packed each on
    their own, and an empty table gives no rows.
    """
    return pack(stored(token_pieces(docs, tokenizer_path, sequence_tokens), "pieces"), sequence_tokens)
