"""Remove lines that nearly repeat an earlier line anywhere in the corpus.

This is an exact set-similarity join.  With the words of each set in order of
rarity, two sets with a Jaccard similarity of at least t (0.75 or more) have two
neighbours in common among the rarest 2 * (1 - t) of either: a word that only one of
them has parts one pair of shared neighbours at most, and they share more words than
that.  So only pairs of rare neighbours are joined.  Few lines have such a pair in
common by chance, however large the corpus is.  Survivors are compared in full.  All
steps are Spark's own expressions.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import small_side, stored

MIN_SIMILARITY = 0.8
# Sets that are less similar needn't have neighbours in common, so they are joined by single words.
_NEIGHBOURS_FROM = 0.75
# Word counts are kept per hash bucket.  Buckets only set the order in which words are joined: that changes how
# many candidates there are, never which pairs are found.
RARITY_BUCKETS = 1 << 16
# White space that separates words, beside the blank and the line end.
_BLANKS = "\t\x0b\x0c\r"
_LEVEL_BITS = 6
# Signatures have 64 bits for each of so many classes of words: enough to tell lines of 200 words apart.
SIGNATURE_PARTS = 2
_LINE = ["doc_id", "line_no"]
_SIGNATURE = [f"bits_{i}" for i in range(SIGNATURE_PARTS)]
# Lines meet in so many rounds, each for a part of the words, so that only one part is on the executors' disks at a time.
ROUNDS = 5


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line): every line that has a word, in lower case and with single blanks for other white space."""
    text = F.lower("text")
    for blank in _BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    lines = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return lines.where(F.trim("line") != "")


def _bucket(word: Column) -> Column:
    return word.bitwiseAND(F.lit(RARITY_BUCKETS - 1)).cast("int")


def _rarest_first(lines: DataFrame) -> Column:
    """`hashes` as numbers that sort by how often their buckets occur in all lines, rarest first."""
    words = lines.select(F.explode(F.split("line", " ")).alias("word"))
    counts = dict(words.groupBy(_bucket(F.xxhash64("word"))).count().collect())
    levels = ",".join(str(counts.get(i, 0).bit_length() << (63 - _LEVEL_BITS)) for i in range(RARITY_BUCKETS))
    level = F.split(F.lit(levels), ",").cast("array<long>")
    return F.sort_array(F.transform("hashes", lambda w: level[_bucket(w)].bitwiseOR(
        F.shiftrightunsigned(w, _LEVEL_BITS + 1))))


def _signature(words: str) -> list[Column]:
    """Bits that stand for a set of words: one for each word's hash, flipped once per word."""
    def part(i: int) -> Column:
        own = F.filter(words, lambda w: w.bitwiseAND(F.lit(SIGNATURE_PARTS - 1)) == i)
        return F.aggregate(own, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(w, 33).cast("int"))))

    return [part(i).alias(name) for i, name in enumerate(_SIGNATURE)]


def _least_overlap(size: Column, other: Column, similarity: float) -> Column:
    """Words that two sets of these sizes must share to be similar enough."""
    return F.ceil((size + other) * (similarity / (1 + similarity)) - 1e-9)


def _may_be_near(similarity: float) -> Column:
    """Whether two lines x and y can be similar if they meet at the first neighbours that they share.

    Then the words right before these differ, so lines that share many words meet a few
    times, not at each of them.  The signatures of two sets that differ in n words differ
    in n bits at most.
    """
    differing = functools.reduce(operator.add, [
        F.bit_count(F.col(f"x.{bits}").bitwiseXOR(F.col(f"y.{bits}"))) for bits in _SIGNATURE])
    needed = _least_overlap(F.col("x.size"), F.col("y.size"), similarity)
    return ((F.col("x.word") == F.col("y.word"))
            & ((F.col("x.before") == 0) | (F.col("x.before") != F.col("y.before")))
            & (F.least("x.size", "y.size") >= F.greatest("x.size", "y.size") * similarity - 1e-9)
            & (differing <= F.col("x.size") + F.col("y.size") - 2 * needed))


def _met(entries: DataFrame, condition: Column, columns: list[str], name: str) -> DataFrame:
    """The `columns` of entries x that have an entry y at the same word for which `condition` holds."""
    found = None
    for i in range(ROUNDS):
        part = entries.where(F.pmod("word", F.lit(ROUNDS)) == i)
        met = stored(part.alias("x").join(part.alias("y"), condition, "left_semi").select(*columns), name)
        found = met if found is None else found.unionByName(met)
    return found


def line_sets(docs: DataFrame, similarity: float) -> DataFrame:
    """Every line that has a word as a set of words: hashes of the set, its size, its signature and its rarest words."""
    lines = _lines(docs)
    hashes = F.array_distinct(F.transform(F.split("line", " "), lambda w: F.xxhash64(w)))
    hashed = lines.select(*_LINE, F.array_remove(hashes, F.xxhash64(F.lit(""))).alias("hashes"))
    others = F.size("words") * (1 - similarity) + 1e-9
    prefix_size = (F.floor(others * 2) + 2 if similarity >= _NEIGHBOURS_FROM else F.floor(others) + 1).cast("int")
    return hashed.select(*_LINE, _rarest_first(lines).alias("words")).select(
        *_LINE, F.xxhash64("words").alias("same"), F.hash("words").alias("same_too"), F.size("words").alias("size"),
        *_signature("words"), F.slice("words", F.lit(1), prefix_size).alias("prefix"))


def rare_neighbours(sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs of rare neighbours of every line, one row each: `word` stands for both, `before` is the word before them."""
    prefix, place = F.col("prefix"), F.col("place")
    before = F.when(place > 0, prefix[F.greatest(place - 1, F.lit(0))]).otherwise(0)
    words = sets.select("*", F.posexplode("prefix").alias("place", "word"))
    if similarity >= _NEIGHBOURS_FROM:
        words = words.where(place < F.size(prefix) - 1).withColumn("word", F.xxhash64("word", prefix[place + 1]))
    return words.select(*_LINE, "size", *_SIGNATURE, "word", before.alias("before"))


def meeting_places(sets: DataFrame, similarity: float) -> DataFrame:
    """The rare neighbours at which a line may meet another line that is similar."""
    words = rare_neighbours(sets, similarity)
    other = F.struct("x.doc_id", "x.line_no") != F.struct("y.doc_id", "y.line_no")
    return _met(words, _may_be_near(similarity) & other, words.columns, "meeting-lines")


def repeated_lines(docs: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, line_no): lines whose word set has the given Jaccard similarity with that of an earlier line.

    Lines are ordered by doc_id, then line number from 0.  Lines without a
    word are left alone.
    """
    lines = stored(line_sets(docs, similarity), "lines")

    # Lines with equal word sets: only the earliest goes on.
    same = ["same", "same_too"]
    rest = [c for c in lines.columns if c not in same]
    sets = stored(lines.groupBy(*same).agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*rest)).alias("first")).select(
        *same, "copies", "first.*"), "line-sets")
    shared = stored(sets.where("copies > 1").select(*same, F.struct(*_LINE).alias("first")), "shared-lines")
    copied = stored(lines.select(*_LINE, *same).join(small_side(shared), same).where(F.struct(*_LINE) != F.col("first")).select(
        *_LINE), "copied-lines")

    # First find the places where a line may meet a partner, from short rows.  Only these get the line's words.
    meeting = meeting_places(sets, similarity)
    paired = stored(meeting.select(*_LINE).distinct(), "paired-lines")
    some = docs.join(small_side(stored(paired.select("doc_id").distinct(), "paired-documents")), "doc_id", "left_semi")
    words = F.array_distinct(F.array_remove(F.split("line", " "), ""))
    whole = stored(_lines(some).join(small_side(paired), _LINE, "left_semi").select(
        *_LINE, F.array_join(words, " ").alias("whole")), "paired-words")
    full = meeting.join(small_side(whole), _LINE)
    earlier = F.struct("y.doc_id", "y.line_no") < F.struct("x.doc_id", "x.line_no")
    alike = F.size(F.array_intersect(F.split("x.whole", " "), F.split("y.whole", " "))) >= _least_overlap(
        F.col("x.size"), F.col("y.size"), similarity)
    similar = _met(full, _may_be_near(similarity) & earlier & alike, _LINE, "similar-lines").distinct()
    return copied.unionByName(similar)


def without_repeated_lines(docs: DataFrame, similarity: float = MIN_SIMILARITY) -> DataFrame:
    """`docs` with repeated lines cut from `text`, plus n_lines_removed.

    The first of all similar lines stays, with the rest of every text.  A text of
    which every line is removed becomes empty, and its row stays.  Null texts stay
    null, and rows without a doc_id stay as they are.
    """
    gone = stored(repeated_lines(docs, similarity).groupBy("doc_id").agg(
        F.collect_list("line_no").alias("_gone")), "removed-lines")
    found = docs.join(small_side(gone), "doc_id", "left").withColumn("_lines", F.split("text", "\n"))
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.col("_lines")[i]), "\n"))
    removed = F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long")
    others = [c for c in docs.columns if c not in ("text", "n_lines_removed")]
    return found.select(*others, text.alias("text"), removed.alias("n_lines_removed"))
