"""Near-duplicate embeddings against a comparison of all pairs."""

import numpy as np
import pytest

from tests.conftest import assert_same_rows
from tillroll.llm.embedding_groups import choose_pivots, deal_to_cells, distinct_vectors, near_duplicate_vectors, usable

SCHEMA = "vec_id long, label int, embedding array<float>, cell string, copies int"


def linked(rows, min_cosine=0.98):
    """All pairs compared one by one."""
    good = {r[0]: (r[1], np.array(r[2], float)) for r in rows if r[1] is not None and r[2] and all(
        x is not None and np.isfinite(x) for x in r[2]) and any(r[2])}
    group, links = {r[0]: r[0] for r in rows}, dict.fromkeys((r[0] for r in rows), 0)
    for a, (label, u) in good.items():
        for b, (other, v) in good.items():
            if a < b and label == other and len(u) == len(v) and \
                    u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= min_cosine:
                links[a] += 1
                links[b] += 1
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return [(i, links[i], group[i], group[i] == i) for i in links]


def made_up(n: int, dims: int) -> list[tuple]:
    """Random vectors, some of them in chains of near copies, and one that many rows repeat."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(n, dims))
    for i in range(1, n):
        if i % 3:
            vectors[i] = vectors[i - 1] + rng.normal(size=dims) * 0.1
    vectors[n // 2: n // 2 + n // 5] = vectors[0] * 2
    return [(i, int(i % 7 == 0), v.astype(np.float32).tolist(), "x", 1) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("max_cell", [8, 40, 10_000])
def test_links_and_groups_equal_all_pairs(spark, max_cell):
    rows = made_up(300, 3)
    rows += [(1000, None, [1.0, 2.0, 3.0], "", 1), (1001, 0, None, "", 1), (1002, 0, [0.0, 0.0, 0.0], "", 1),
             (1003, 0, [1.0, None, 3.0], "", 1), (1004, 0, [1.0, float("nan"), 3.0], "", 1), (1005, 0, [], "", 1),
             (1006, 0, [1.0, float("inf"), 3.0], "", 1), (1007, 0, [1.0, 2.0], "", 1), (1008, 0, [2.0, 4.0], "", 1)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), max_cell=max_cell)
    assert_same_rows(found.collect(), linked(rows))


def test_every_near_pair_meets_in_the_cell_of_each(spark):
    vectors = spark.createDataFrame(made_up(300, 8), SCHEMA).selectExpr(
        "vec_id", "label", "cast(embedding as array<double>) embedding").where(usable())
    _, distinct = distinct_vectors(vectors)
    pivots = choose_pivots(distinct, 30)
    radius = np.sqrt(0.04) + 1e-9
    rows = deal_to_cells(distinct, pivots, radius).toPandas()
    assert rows["native"].sum() == distinct.count() and rows["cell"].nunique() > 5
    # Cells are worth having only if most vectors stay out of most of them.
    assert len(rows) < distinct.count() * rows["cell"].nunique() / 2


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
