"""Quality rules for documents, with a check of how far a text is from its language's usual make-up.

Base rules count repeated lines and phrases.  The other check compares two
histograms of a document with those of its language in the whole corpus: the
kinds of its characters and its common words.  Their Jensen-Shannon distance is
0 for equal histograms and 1 for disjoint ones.  Short texts are not judged by a
histogram that they cannot fill.  All steps are Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import small_side, stored

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEATED_PERCENT = 20
COMMON_WORDS = 40
MIN_CHARS_TO_COMPARE = 100
MIN_WORDS_TO_COMPARE = 50
MAX_CHAR_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.5
SYMBOLS = "#*$%&|<>"
_SPACE = r"[ \t-\r]+"
_CHAR_KINDS = {"capitals": r"\p{Lu}", "digits": r"\p{N}", "marks": r"[.,;:?'\"()\-]", "symbols": r"[^\p{L}\p{N}\s.,;:?'\"()\-]"}


def _repeated_words(hashes: Column) -> Column:
    """How many words lie in a window that occurs twice; `hashes` has (hash, place) of every window, sorted."""
    last = F.size(hashes) - 1
    places = F.sort_array(F.transform(F.filter(F.sequence(F.lit(0), last), lambda i: (
        (i > 0) & (hashes[F.greatest(i - 1, F.lit(0))]["hash"] == hashes[i]["hash"]))
        | ((i < last) & (hashes[F.least(i + 1, last)]["hash"] == hashes[i]["hash"]))), lambda i: hashes[i]["place"]))
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
    return F.when(last < 0, 0).otherwise(F.aggregate(places, start, lambda sofar, at: F.struct(
        (sofar["total"] + at + WINDOW_WORDS - F.greatest(at, sofar["end"])).alias("total"),
        (at + WINDOW_WORDS).alias("end")), lambda sofar: sofar["total"]))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang ('' if null), the counts of the base rules and `kinds`, the characters of each kind."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text.alias("text"), F.array_remove(
        F.split(text, _SPACE), "").alias("words"), F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]")).alias(
            "lines"))
    last = F.size("words") - WINDOW_WORDS
    windows = F.when(last < 0, F.array().cast("array<struct<hash:bigint,place:int>>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.struct(F.xxhash64(
            F.slice("words", i + 1, WINDOW_WORDS)).alias("hash"), i.alias("place"))))
    counted = split.select("*", F.sort_array(windows).alias("windows"),
                           F.length(F.array_join("words", "")).cast("long").alias("word_chars"))
    rare = [F.regexp_count("text", F.lit(pattern)).cast("long") for pattern in _CHAR_KINDS.values()]
    return counted.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), "word_chars",
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.array(*rare, F.length("text") - F.col("word_chars")).alias("kinds"), F.length("text").cast("long").alias("n_chars"))


def _words_by_doc(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.explode(
        F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")


def common_words(docs: DataFrame, count: int = COMMON_WORDS) -> DataFrame:
    """(lang, word): each language's most used words over all its texts, the first in binary order of equals."""
    uses = _words_by_doc(docs).groupBy("lang", "word").count()
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    return uses.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("lang", "word")


def _divergence(p: Column, q: Column) -> Column:
    """One bin's part of the Jensen-Shannon divergence in bits."""
    half = (p + q) / 2
    return (F.when(p > 0, p * F.log2(p / half)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / half)).otherwise(0.0)) / 2


def _distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(F.lit(0.0), divergence))


def _char_distances(counts: DataFrame) -> DataFrame:
    """`counts` with char_distance, from the shares of each kind of character and of letters."""
    kinds = range(len(_CHAR_KINDS) + 1)
    own = [F.col("kinds")[i] / F.col("n_chars") for i in kinds]
    # The median document: odd ones with many symbols would pull a mean towards themselves.  Shares are rounded, so
    # that their counts stay few and the exact median is the same however the rows are dealt.
    usual = stored(counts.where(F.col("n_chars") >= MIN_CHARS_TO_COMPARE).groupBy("lang").agg(F.array(
        *[F.percentile(F.round(x, 4), 0.5) for x in own]).alias("usual")), "usual-characters")
    expected = [F.col("usual")[i] for i in kinds]
    bins = [*zip(own, expected), (1 - sum(own, F.lit(0.0)), 1 - sum(expected, F.lit(0.0)))]
    distance = _distance(sum((_divergence(p, q) for p, q in bins), F.lit(0.0)))
    return counts.join(small_side(usual), "lang", "left").withColumn(
        "char_distance", F.when(F.col("n_chars") >= MIN_CHARS_TO_COMPARE, distance)).drop("usual")


def _word_distances(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, word_distance): from the shares of the language's common words and of all others."""
    common = stored(common_words(docs).withColumn("common", F.lit(True)), "common-words")
    used = stored(_words_by_doc(docs).join(small_side(common), ["lang", "word"], "left").groupBy(
        "doc_id", "lang", F.when(F.col("common"), F.col("word")).alias("word")).agg(
            F.count(F.lit(1)).alias("uses")), "word-uses")
    by_word = used.groupBy("lang", "word").agg(F.sum("uses").alias("uses"))
    usual = stored(by_word.groupBy("lang").agg(F.sum("uses").alias("all"), F.map_from_entries(F.sort_array(F.collect_list(F.struct(
        F.coalesce("word", F.lit("")), "uses")))).alias("usual")), "usual-words")
    own = used.groupBy("doc_id", "lang").agg(F.sum("uses").alias("total"), F.map_from_entries(F.collect_list(F.struct(
        F.coalesce("word", F.lit("")), "uses"))).alias("own"))

    def part(word: Column, uses: Column) -> Column:
        return _divergence(F.coalesce(F.col("own")[word], F.lit(0)) / F.col("total"), uses / F.col("all"))

    parts = F.map_values(F.transform_values("usual", part))
    distance = _distance(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b))
    return own.join(small_side(usual), "lang").select("doc_id", "lang", F.when(
        F.col("total") >= MIN_WORDS_TO_COMPARE, distance).alias("word_distance"))


def quality(docs: DataFrame) -> DataFrame:
    """The counts of the base rules, both distances, base_failed and kept for every document.

    A document is compared with all documents of the same `lang`; those without one
    form a group of their own.  A null text has no words and fails the base rules.
    char_distance and word_distance are null where the text is too short to compare,
    and then they keep the document.  Rows repeated under one doc_id are judged together
    by their words, and so are rows without one.
    """
    counts = _char_distances(stored(text_counts(docs), "text-counts"))
    words = _word_distances(docs).withColumnsRenamed({"doc_id": "_id", "lang": "_lang"})
    found = counts.join(words, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("lang") == F.col("_lang")), "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    usual = (F.coalesce("char_distance", F.lit(0.0)) <= MAX_CHAR_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "char_distance",
                        "word_distance", failed.alias("base_failed"), (~failed & usual).alias("kept"))
