"""How the corpus filters interact: what each removes alone, after others, and in any order.

Every document is checked against five filters, and a bit mask says which it fails.
Four filters look at the text alone.  The fifth fails copies of an earlier document's
text.  It is answered by radix tries: texts are range-partitioned by prefixes, which
are longer where many texts begin alike, and each partition inserts its full texts into
a compressed trie whose terminals hold the smallest id.  All figures of the audit then
follow from the number of documents per mask.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import small_side, stored

FILTERS = "ABCDE"
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = (1 << i for i in range(5))
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10

# Texts that share a prefix are told apart by a longer one while they hold more than this.
MAX_PREFIX_BYTES = 1024 * 1024
PARTITION_BYTES = 16 * 1024 * 1024
FIRST_PREFIX = 16
PREFIX_GROWTH = 8

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CONTINUATION = bytes(range(0x80, 0xC0))


def failed_filters(text: bytes) -> int:
    """The mask of the four filters that judge a text by itself.

    Words are runs without ASCII white space.  An empty text is short and nothing else.
    """
    words = text.split()
    size = len(text)
    capitals = size - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUATION))
    return (SHORT * (len(words) < MIN_WORDS)
            | REPETITIVE * (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words))
            | CAPITALS * (100 * capitals > MAX_CAPITAL_PERCENT * characters)
            | SYMBOLS * (len(text.translate(None, b"#$%&*|")) < size))


def _first_difference(a: bytes, b: bytes, low: int, high: int) -> int:
    """The first position from `low` on where a and b differ; `high` if there is none before it."""
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed trie of whole texts.

    A node stands for the first `end` bytes of its `text`; nodes below it go on from
    there.  Only the first of equal texts is held.
    """

    def __init__(self) -> None:
        self.root = [b"", 0, {}, None]  # text, end, nodes below by their next byte, terminal
        self.smallest: list[int] = []

    def _terminal(self, node: list, key: int) -> int:
        if node[3] is None:
            node[3] = len(self.smallest)
            self.smallest.append(key)
        elif key < self.smallest[node[3]]:
            self.smallest[node[3]] = key
        return node[3]

    def insert(self, text: bytes, key: int) -> int:
        """The number of the text's terminal, which keeps the smallest key inserted there."""
        node, at, size = self.root, 0, len(text)
        while at < size:
            below = node[2].get(text[at])
            if below is None:
                below = node[2][text[at]] = [text, size, {}, None]
                return self._terminal(below, key)
            end = below[1]
            if text[at:end] != below[0][at:end]:
                cut = _first_difference(text, below[0], at, min(size, end))
                middle = [below[0], cut, {below[0][cut]: below}, None]
                node[2][text[at]] = below = middle
            node, at = below, below[1]
        return self._terminal(node, key)


def _checked(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed, text) for every document.

    text is null where the copy filter is already decided: for documents without an id,
    which are no copies, and for those whose batch has the same text under a smaller id.
    So a text that a third of the corpus repeats goes on once per batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            smallest: dict[bytes, int] = {}
            for key, text in zip(ids, texts):
                if key is not None and key <= smallest.get(text, key):
                    smallest[text] = key
            masks: dict[bytes, int] = {}
            failed, open_texts = [], []
            for key, text in zip(ids, texts):
                if text not in masks:
                    masks[text] = failed_filters(text)
                later = key is not None and key > smallest[text]
                failed.append(masks[text] | COPY * later)
                open_texts.append(None if later or key is None else text)
            yield pa.record_batch([batch["doc_id"], batch["part"], pa.array(failed, pa.int32()),
                                   pa.array(open_texts, pa.binary())], ["doc_id", "part", "failed", "text"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, part string, failed int, text binary")


def with_prefix_length(texts: DataFrame, max_bytes: int = MAX_PREFIX_BYTES) -> DataFrame:
    """`texts` with `prefix_length`: how much of a text is needed to name a group of at most `max_bytes`.

    Prefixes that too many texts share are counted again at eight times the length, and
    only for those texts.  It ends where a group is small or its texts have no more bytes.
    """
    length, rest, found = FIRST_PREFIX, texts, texts.withColumn("prefix_length", F.lit(FIRST_PREFIX))
    while True:
        prefix = F.substring("text", 1, length)
        heavy = stored(rest.groupBy(prefix.alias("_prefix")).agg(
            F.sum(F.octet_length("text")).alias("size"), F.max(F.octet_length("text")).alias("longest")).where(
            (F.col("size") > max_bytes) & (F.col("longest") > length)).select("_prefix"), "text_prefixes")
        if heavy.isEmpty():
            return found
        heavy = small_side(heavy)
        longer = length * PREFIX_GROWTH
        found = found.join(heavy, (F.col("prefix_length") == length) & (prefix == F.col("_prefix")), "left").withColumn(
            "prefix_length", F.when(F.col("_prefix").isNull(), F.col("prefix_length")).otherwise(longer)).drop("_prefix")
        rest = rest.join(heavy, prefix == F.col("_prefix"), "left_semi")
        length = longer


def _copies_marked(texts: DataFrame, max_prefix_bytes: int, partition_bytes: int) -> DataFrame:
    """(doc_id, part, failed), where failed has COPY if a smaller doc_id has the same text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held, terminals = TextTrie(), [], []
        for batch in batches:
            keys, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            terminals.append(np.fromiter((trie.insert(t, k) for t, k in zip(texts, keys)), np.int64, len(keys)))
            held.append(batch.select(["doc_id", "part", "failed"]))
        smallest = np.array(trie.smallest, np.int64)
        for batch, terminal in zip(held, terminals):
            copy = batch["doc_id"].to_numpy() > smallest[terminal]
            failed = pa.array(batch["failed"].to_numpy() | np.where(copy, COPY, 0).astype(np.int32))
            yield pa.record_batch([batch["doc_id"], batch["part"], failed], ["doc_id", "part", "failed"])

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return with_prefix_length(texts, max_prefix_bytes).repartitionByRange(
        1 + size // partition_bytes, F.expr("substring(text, 1, prefix_length)")).select(
        "doc_id", "part", "failed", "text").mapInArrow(run, "doc_id long, part string, failed int")


def filter_results(docs: DataFrame, max_prefix_bytes: int = MAX_PREFIX_BYTES,
                   partition_bytes: int = PARTITION_BYTES) -> DataFrame:
    """(doc_id, part, failed) for every document: its language and the mask of the filters it fails.

    A null text counts as empty and a null language as ''.  Rows repeated under one doc_id
    are no copies of each other.  A document without a doc_id is no copy and makes none.
    Other columns are ignored, and an empty table gives no rows.
    """
    checked = stored(_checked(docs), "filter_audit")
    decided = checked.where("text is null").select("doc_id", "part", "failed")
    return decided.unionByName(_copies_marked(checked.where("text is not null"), max_prefix_bytes, partition_bytes))


def _in_every_order(masks: pd.DataFrame) -> pd.DataFrame:
    """The 600 rows of one part from its document counts per mask: five steps of each of the 120 orders."""
    failed, counts = masks["failed"].to_numpy(), masks[["docs", "good", "toxic"]].to_numpy()
    rows, removed_by = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        earlier = 0
        for step, letter in enumerate(order, 1):
            own = 1 << FILTERS.index(letter)
            fails, gone = failed & own != 0, failed & earlier != 0
            removed, good, toxic = counts[fails & ~gone].sum(0)
            rows.append(("".join(order), step, counts[~fails & ~gone, 0].sum(), removed, counts[fails & gone, 0].sum(),
                         counts[failed == own, 0].sum(), good, toxic))
            removed_by[letter] += removed
            earlier |= own
    table = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                        "good_lost", "toxic_lost"])
    shapley = [removed_by[order[step - 1]] for order, step in zip(table["filter_order"], table["step"])]
    return table.assign(part=masks["part"].iloc[0], shapley=shapley)


def audit_filters(docs: DataFrame, labels: DataFrame, max_prefix_bytes: int = MAX_PREFIX_BYTES,
                  partition_bytes: int = PARTITION_BYTES) -> DataFrame:
    """What every filter removes at every place in every order, per language.

    `labels` has doc_id, quality and toxic; documents without a label count as neither good
    nor toxic, and of repeated labels the highest values count.  One row per part, order and
    step: kept after the step, removed there, redundant (removed earlier), unique_fails
    (failing this filter alone), good_lost and toxic_lost among the removed, and shapley,
    what the filter removes summed over all orders.
    """
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    masks = filter_results(docs, max_prefix_bytes, partition_bytes).join(known, "doc_id", "left").groupBy(
        "part", "failed").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    # A part has 32 masks at most.
    return masks.groupBy("part").applyInPandas(
        _in_every_order, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                         "unique_fails long, good_lost long, toxic_lost long, shapley long")
