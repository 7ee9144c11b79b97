"""Names matched through shared pieces against a comparison with every master."""

import random

import pytest

from tests.conftest import assert_same_rows
from tillroll.operators.matching import match_hand_entries, nearest_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def lower(name: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in name)


def slips(rng: random.Random, name: str, count: int) -> str:
    for _ in range(count):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "x", "特", name[at:at + 1] * 2]) + name[at + rng.choice([0, 1]):]
    return name


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_nearest_names_equal_a_comparison_with_all(spark, max_edits):
    rng = random.Random(11)
    # Made-up names, short ones and repeats among them; typed names carry up to five slips.
    masters = ["", "a", "Tea", "TEA", "Tee", "お茶", "Éclair 4"] + [
        rng.choice(["Tofu", "Rice", "国産", "Soap "]) + rng.choice(["", " Value", " 特選"]) + f" {i % 40}" for i in range(80)]
    typed = {slips(rng, rng.choice(masters), rng.randrange(6)) for _ in range(300)} | {"", "éclair 4", "tea"}
    expected = []
    for name in {lower(t) for t in typed}:
        near = [(edits(name, lower(m)), i) for i, m in enumerate(masters)]
        least = min(near)[0]
        if least <= max_edits:
            expected.append((name, min(i for d, i in near if d == least), least, sum(d == least for d, _ in near)))
    found = nearest_names(spark.createDataFrame([(t,) for t in [*typed, None]], "typed string"),
                          spark.createDataFrame([*enumerate(masters), (999, None)], "id long, name string"), max_edits)
    assert_same_rows(found.collect(), expected)


def test_entries_keep_their_rows_and_doubtful_matches_show(spark):
    entries = spark.createDataFrame([(1, "mori markt", "Tea 1"), (2, None, "various"), (3, "Mori Market", None)],
                                    "entry_id long, store string, item string")
    stores = spark.createDataFrame([(7, "Mori Market"), (8, "Mori Markets")], "store_id long, store string")
    products = spark.createDataFrame([("P2", "Tea 2"), ("P3", "Tea 3")], "product_code string, product_name string")
    found = match_hand_entries(entries, stores, products).select(
        "entry_id", "store_id", "store_edits", "store_candidates", "product_code", "item_edits", "item_candidates")
    assert_same_rows(found.collect(), [(1, 7, 1, 1, "P2", 1, 2), (2, None, None, None, None, None, None),
                                       (3, 7, 0, 1, None, None, None)])
