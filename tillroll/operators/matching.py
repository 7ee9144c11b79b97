"""Matching names that were typed by hand to the masters, despite slips.

Two names are as far apart as the characters to insert, delete or replace.  If that is at
most k, then cutting the master's name into k + 1 pieces leaves at least one piece whole in
the typed name, shifted by no more than k places.  So names are joined on equal pieces, and
only pairs that share one are compared in full.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sizing import checked_broadcast

MAX_EDITS = 3


def folded(name: str) -> Column:
    """The name with ASCII letters in lower case and all else as it is."""
    return F.translate(F.col(name), string.ascii_uppercase, string.ascii_lowercase)


def _piece_bounds(length: Column, piece: Column, pieces: int) -> tuple[Column, Column]:
    """(start, size) of one of `pieces` nearly equal pieces of a name, the longer ones last."""
    size, longer = F.floor(length / pieces), length % pieces
    before = F.greatest(F.lit(0), piece - (pieces - longer))
    return (piece * size + before).cast("int"), (size + (piece >= pieces - longer).cast("int")).cast("int")


def nearest_names(typed: DataFrame, masters: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """(name, id, edits, candidates): the master nearest to each different typed name, given as `folded`.

    `typed` has the column typed and `masters` the columns id and name.  Of several masters
    at the least distance the least id is taken, and candidates counts their rows.  Names
    without a master within `max_edits` have no row.
    """
    numbers = F.sequence(F.lit(0), F.lit(max_edits))
    known = masters.where("name is not null").groupBy(folded("name").alias("master")).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("rows"))
    start, size = _piece_bounds(F.char_length("master"), F.col("piece"), max_edits + 1)
    pieces = known.select("*", F.explode(numbers).alias("piece")).select(
        "master", "id", "rows", "piece", F.char_length("master").alias("length"),
        F.substring("master", start + 1, size).alias("text"))

    own = F.char_length("name")
    lengths = F.sequence(F.greatest(F.lit(0), own - max_edits), own + max_edits)
    start, size = _piece_bounds(F.col("length"), F.col("piece"), max_edits + 1)
    at = start + F.col("shift")
    # Edits before the piece shift it, and edits after it make up the rest of the difference in length.
    possible = (F.abs("shift") + F.abs(own - F.col("length") - F.col("shift")) <= max_edits) & (at >= 0) & (at + size <= own)
    names = typed.where("typed is not null").select(folded("typed").alias("name")).distinct()
    probes = names.select("name", F.explode(lengths).alias("length")).select(
        "*", F.explode(numbers).alias("piece")).select(
        "*", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))).alias("shift")).where(possible).select(
        "name", "length", "piece", F.substring("name", at + 1, size).alias("text"))
    pairs = probes.join(checked_broadcast(pieces), ["length", "piece", "text"]).select(
        "name", "master", "id", "rows").distinct()
    near = pairs.withColumn("edits", F.levenshtein("name", "master", max_edits)).where("edits >= 0")
    best = near.groupBy("name", "edits").agg(F.min("id").alias("id"), F.sum("rows").alias("candidates")).groupBy("name").agg(
        F.min(F.struct("edits", "id", "candidates")).alias("best"))
    return best.select("name", "best.id", "best.edits", "best.candidates")


def match_hand_entries(entries: DataFrame, stores: DataFrame, products: DataFrame,
                       max_edits: int = MAX_EDITS) -> DataFrame:
    """Each entry with the store and product its names most likely mean.

    edits tells how far the nearest name is, and more than one candidate at that distance
    makes the match doubtful.  An entry whose nearest name is farther than `max_edits`, or
    that has no name, gets no code.
    """
    out = entries
    for name, masters, code, prefix in (
            ("store", stores.select(F.col("store_id").alias("id"), F.col("store").alias("name")), "store_id", "store"),
            ("item", products.select(F.col("product_code").alias("id"), F.col("product_name").alias("name")),
             "product_code", "item")):
        found = nearest_names(entries.select(F.col(name).alias("typed")), masters, max_edits).select(
            F.col("name").alias("_name"), F.col("id").alias(code), F.col("edits").alias(f"{prefix}_edits"),
            F.col("candidates").alias(f"{prefix}_candidates"))
        out = out.join(found, folded(name) == F.col("_name"), "left").drop("_name")
    return out
