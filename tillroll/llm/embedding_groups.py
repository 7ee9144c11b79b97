"""Near-duplicate embeddings by an exact metric range join.

Vectors of length 1 with cosine c are sqrt(2 - 2c) apart, so the wanted pairs lie within
a radius.  Pivots divide the vectors of a label into cells, each vector going to the
nearest.  By the triangle inequality a vector can have a partner in another cell only if
it is nearly as close to that cell's pivot as to its own; such vectors are copied there.
Every vector then meets all its partners in its own cell, and cells join independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.tables import stored

MIN_COSINE = 0.98
# So many different vectors at most are held at once: 16 MB for each 64 dimensions.
MAX_CELL = 32_768
# Candidates are compared in blocks of this many.
_BLOCK = 256
_SLACK = 1e-9


def _unit_vectors(column: pa.Array | pd.Series) -> np.ndarray:
    """The vectors in double precision, scaled to length 1; all have the same number of components."""
    rows = np.array(column.to_pylist() if isinstance(column, pa.Array) else list(column), np.float64)
    # Dividing by the largest component first keeps squares of huge or tiny ones in range.
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable() -> Column:
    """True for vectors that can link: finite, not zero, with an id and a label."""
    return F.coalesce(F.expr(
        "vec_id is not null and label is not null and size(embedding) > 0 "
        "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
        "and exists(embedding, x -> x <> 0)"), F.lit(False))


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members, distinct): vec_id with `first_id`, the least id of equal vectors, and one row per different vector.

    Equal means the same label and components; they are told apart by 128 bits of hash.
    """
    keyed = vectors.select("vec_id", F.xxhash64("label", "embedding").alias("h1"),
                           F.xxhash64(F.lit(1), "embedding", "label").alias("h2"))
    groups = stored(keyed.groupBy("h1", "h2").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies")),
                    "vectors")
    distinct = vectors.join(groups, F.col("vec_id") == F.col("first_id")).dropDuplicates(["first_id"]).select(
        "first_id", "copies", F.struct("label", F.size("embedding").alias("size")).alias("space"), "embedding")
    return keyed.join(groups, ["h1", "h2"]).select("vec_id", "first_id"), stored(distinct, "vectors")


def choose_pivots(distinct: DataFrame, max_cell: int) -> dict[tuple, np.ndarray]:
    """Pivots for every label with more than `max_cell` different vectors, two for each full cell.

    They are vectors of the label, taken in hash order of their ids.
    """
    sizes = distinct.groupBy("space").count().where(F.col("count") > max_cell)
    wanted = {tuple(r["space"]): 2 * -(-r["count"] // max_cell) for r in sizes.collect()}
    found = {}
    for space, count in wanted.items():
        rows = distinct.where((F.col("space.label") == space[0]) & (F.col("space.size") == space[1])).orderBy(
            F.xxhash64("first_id"), "first_id").limit(count).select("embedding").collect()
        found[space] = _unit_vectors(pd.Series([r[0] for r in rows]))
    return found


def deal_to_cells(distinct: DataFrame, pivots: dict[tuple, np.ndarray], radius: float) -> DataFrame:
    """(space, cell, native, first_id, copies, embedding): each vector in its own cell and where it may have partners.

    A vector v of pivot p can lie within `radius` of a vector of pivot q only if
    d(v,q)^2 - d(v,p)^2 <= 2 * radius * d(p,q).  This follows from the triangle inequality
    for the distance to the border between the cells.
    """
    held = distinct.sparkSession.sparkContext.broadcast(pivots)

    @F.pandas_udf("array<int>")
    def cells(spaces: pd.DataFrame, vectors: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(vectors))
        for space, rows in spaces.groupby(["label", "size"]).groups.items():
            if (centres := held.value.get(tuple(space))) is None:
                continue
            at = spaces.index.get_indexer(rows)
            square = 2 - 2 * _unit_vectors(vectors.iloc[at]) @ centres.T
            own = square.argmin(1)
            between = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[own]
            near = square - square[np.arange(len(at)), own][:, None] <= 2 * radius * between + _SLACK
            near[np.arange(len(at)), own] = False
            for i, home, others in zip(at, own, near):
                out.iat[i] = [int(home), *np.flatnonzero(others).tolist()]
        return out

    return distinct.withColumn("cells", cells("space", "embedding")).select(
        "space", F.posexplode("cells").alias("place", "cell"), "first_id", "copies", "embedding").withColumn(
        "native", F.col("place") == 0).drop("place")


class CellJoin:
    """Counts links of a cell's own vectors and gathers links that keep their groups connected."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, min_cosine: float):
        self.ids, self.vectors, self.min_cosine = ids, vectors, min_cosine
        self.links = np.zeros(len(ids), np.int64)
        self.group = np.arange(len(ids))
        self.pairs: list[tuple[int, int]] = []

    def compare(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> None:
        """Compare own vectors with candidates, each of which comes once; every one meets itself too.

        A candidate is linked to one own vector of each group it touches, which joins those
        groups: there are fewer links than own vectors and candidates together.
        """
        near = vectors @ self.vectors.T >= self.min_cosine
        self.links += copies @ near
        for i in np.flatnonzero(near.any(1)):
            own = np.flatnonzero(near[i])
            groups, first = np.unique(self.group[own], return_index=True)
            self.pairs += [(int(ids[i]), int(self.ids[own[f]])) for f in first if self.ids[own[f]] != ids[i]]
            if len(groups) > 1:
                self.group[np.isin(self.group, groups[1:])] = groups[0]


def join_cells(dealt: DataFrame, min_cosine: float, max_cell: int) -> DataFrame:
    """Rows (first_id, links) for every vector and (first_id, other) for links that connect them.

    A cell with more than `max_cell` own vectors is joined in parts: each part holds some
    of them and sees all candidates.  Own vectors come first, so candidates pass by in blocks.
    """
    counts = stored(dealt.where("native").groupBy("space", "cell").agg(
        F.ceil(F.count(F.lit(1)) / max_cell).cast("int").alias("parts")), "vectors")
    own_part = F.pmod(F.xxhash64("first_id"), F.col("parts")).cast("int")
    parts = dealt.join(counts, ["space", "cell"]).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn(
        "own", F.col("native") & (F.col("part") == own_part))

    columns = ["label", "size", "cell", "part"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, own, join = None, [], None

        def started() -> CellJoin:
            found = CellJoin(np.concatenate([o[0] for o in own]), np.concatenate([o[2] for o in own]), min_cosine)
            for block in own:
                found.compare(*block)
            return found

        def results(join: CellJoin) -> pa.RecordBatch:
            pairs = np.array(join.pairs, np.int64).reshape(-1, 2)
            return pa.record_batch([
                pa.array(np.r_[join.ids, pairs[:, 0]]), pa.array(np.r_[join.links, pairs[:, 1]]),
                pa.array(np.arange(len(join.ids) + len(pairs)) < len(join.ids))], ["first_id", "value", "counted"])

        for batch in batches:
            keys = pa.table({c: batch[c] for c in (*columns, "own")}).to_pandas()
            changes = np.flatnonzero((keys != keys.shift()).any(axis=1))
            cuts = sorted({*changes.tolist(), *range(0, batch.num_rows, _BLOCK), batch.num_rows})
            for low, high in zip(cuts, cuts[1:]):
                *now, is_own = keys.iloc[low]
                if now != key:
                    if own:
                        yield results(join or started())
                    key, own, join = now, [], None
                rows = batch.slice(low, high - low)
                block = (rows["first_id"].to_numpy(), rows["copies"].to_numpy(), _unit_vectors(rows["embedding"]))
                if is_own:
                    own.append(block)
                elif own:
                    join = join or started()
                    join.compare(*block)
        if own:
            yield results(join or started())

    return parts.select("space.label", "space.size", "cell", "part", "own", "first_id", "copies", "embedding").repartition(
        *columns).sortWithinPartitions(*columns, F.desc("own"), "first_id").mapInArrow(
        run, "first_id long, value long, counted boolean")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, max_cell: int = MAX_CELL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vector, from columns vec_id, embedding and label.

    Vectors with equal labels link if their cosine is at least `min_cosine`.  n_links counts
    the others linked directly, component_id is the least vec_id reachable, and the vector
    of that id is kept.  Vectors that are null, empty or zero or hold null or non-finite
    components, and those without a label or of another size, link with nothing.  Rows
    repeated under one vec_id count as separate vectors.  A row without a vec_id links
    with nothing and is kept.  An empty table gives no rows.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    members, distinct = distinct_vectors(vectors.where(usable()))
    # A little farther than the exact radius, so that rounding loses no pair.
    radius = np.sqrt(max(0.0, 2 - 2 * min_cosine)) + _SLACK
    dealt = deal_to_cells(distinct, choose_pivots(distinct, max_cell), radius)
    joined = stored(join_cells(dealt, min_cosine, max_cell), "vectors")
    group = components(joined.where("not counted").select(F.col("first_id").alias("a"), F.col("value").alias("b")))
    found = joined.where("counted").join(group, F.col("first_id") == F.col("node"), "left").select(
        "first_id", (F.col("value") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    linked = members.join(found, "first_id").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable()).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
