"""Find benchmark passages in documents, as a prefix-filtered join of word windows.

A benchmark item is cut into windows of 13 consecutive words.  A document can hold
a window only if it holds the window's rarest word, so that word is the only one
that has to be joined.  A hit fixes where the window would start; it is looked at
again only if the window fits into the document there, and counts only if every
word is the same.  All steps are Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import is_small, small_side, stored

WINDOW_WORDS = 13
MIN_HIT_SHARE = 0.05
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The text's words: runs of a-z, 0-9 and characters beyond ASCII, after lower-casing A-Z.  Null has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def item_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(window, item_ids): each distinct window with the items that hold it, ids as sorted strings.

    An item with fewer words than a window is one window; an item without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
    items = items.where(F.size("words") > 0)
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    starts = items.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    return starts.groupBy(F.slice("words", F.col("at") + 1, window_words).alias("window")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"))


def _rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(word, before, after, window, item_ids): each window by its rarest word in the documents,
    with the number of its words before and after that one."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = docs.select(F.explode(words(F.col("text"))).alias("word")).join(small_side(vocabulary), "word").groupBy(
        "word").agg(F.count(F.lit(1)).alias("uses"))
    placed = windows.select("window", "item_ids", F.posexplode("window").alias("before", "word"))
    rare = placed.join(counts, "word").groupBy("window").agg(
        F.count(F.lit(1)).alias("known"), F.first("item_ids").alias("item_ids"),
        F.min(F.struct("uses", "word", "before")).alias("rarest")).where(F.col("known") == F.size("window"))
    return rare.select("rarest.word", "rarest.before", (F.size("window") - F.col("rarest.before")).alias("after"),
                       "window", "item_ids")


def window_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, hits): for documents that hold benchmark windows, an array of (at, size, item_ids).

    `at` is the zero-based number of the window's first word in the document.
    """
    docs_words = docs.where("doc_id is not null").select(
        "doc_id", F.monotonically_increasing_id().alias("row"), words(F.col("text")).alias("words"))
    windows = stored(item_windows(benchmark, window_words), "benchmark-windows")
    rare = stored(_rarest_words(docs, windows), "benchmark-words")

    def placed(*columns: str) -> DataFrame:
        return docs_words.select("doc_id", *columns, F.size("words").alias("n_words"),
                                 F.posexplode("words").alias("place", "word"))

    at = F.col("place") - F.col("before")
    fits = (at >= 0) & (F.col("place") + F.col("after") <= F.col("n_words"))

    def same(at: Column, window: Column) -> Column:
        return F.slice("words", at + 1, F.size(window)) == window

    if is_small(rare):
        # No word leaves its document, so each window is compared where it is found.  `row` tells rows with one id apart.
        found = placed("row", "words").join(F.broadcast(rare), "word").where(fits).where(same(at, F.col("window")))
        return found.groupBy("doc_id", "row").agg(F.collect_list(F.struct(
            at.alias("at"), F.size("window").alias("size"), "item_ids")).alias("hits")).drop("row")

    candidates = placed().join(rare, "word").where(fits).select(
        "doc_id", F.struct(at.alias("at"), "window", "item_ids").alias("candidate"))
    by_doc = stored(candidates.groupBy("doc_id").agg(F.collect_set("candidate").alias("candidates")), "candidates")
    checked = docs_words.join(small_side(by_doc), "doc_id").select("doc_id", F.transform(
        F.filter("candidates", lambda found: same(found["at"], found["window"])), lambda found: F.struct(
            found["at"].alias("at"), F.size(found["window"]).alias("size"), found["item_ids"].alias("item_ids"))
    ).alias("hits"))
    return checked.where(F.size("hits") > 0)


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                  min_hit_share: float = MIN_HIT_SHARE) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids, contaminated) for every document.

    n_hit counts the words inside any occurrence of a benchmark window, item_ids
    lists the items found (as strings, sorted), and a document is contaminated if
    at least `min_hit_share` of its words are hit.  A null text has no words.  A
    document without an id is counted but never matched.  Items without an id hit
    words but are not listed.  An empty benchmark contaminates nothing.  Repeated
    rows stay, each with the same result; if their texts differ, the hits are those
    of the text with the most.
    """
    hits = window_hits(docs, benchmark, window_words)
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "hits", lambda x: F.sequence(x["at"], x["at"] + x["size"] - 1)))))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda x: x["item_ids"]))))
    found = stored(hits.groupBy("doc_id").agg(F.max(F.struct(
        covered.cast("long").alias("n_hit"), items.alias("item_ids"))).alias("most")).select("doc_id", "most.*"), "hits")
    sized = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return sized.join(small_side(found), "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * F.lit(min_hit_share).cast("decimal(9,6)"))).alias("contaminated"))


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without contaminated documents; columns and other rows stay as they are."""
    bad = stored(contamination(docs, benchmark).where("contaminated").select("doc_id"), "contaminated")
    return docs.join(small_side(bad), "doc_id", "left_anti").select(*docs.columns)
