"""The filter audit against plain loops over documents and orders."""

import re
from itertools import permutations

from hypothesis import given
from hypothesis import strategies as st

from tests.conftest import assert_same_rows
from tillroll.llm.filter_audit import TextTrie, audit_filters, failed_filters, filter_results

SCHEMA = "doc_id long, text string, lang string, part string, failed int"
LABELS = "doc_id long, quality int, toxic int"


def fails(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(letter for letter, failed in {
        "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search("[#$%&*|]", text)}.items() if failed)


def documents() -> list[tuple]:
    """Made-up texts: shared long starts, copies in another order than their ids, nulls."""
    words = [f"w{i}" for i in range(120)]
    start = "the same opening line " * 40
    texts = [" ".join(words), " ".join(words[:60] * 2), "SHOUT " * 3, "a # b", "", None, start, start + "a", start + "b",
             start + "b é", " ".join(words) + " | 本 x", "X" + "x" * 9, "X" + "x" * 8]
    rows = [(500 - 7 * i, texts[i % len(texts)], ["en", "de", None, ""][i % 4], "p", 0) for i in range(60)]
    return rows + [(rows[0][0], *rows[0][1:]), (None, "a # b", "en", "p", 0)]


def checked(rows: list[tuple]) -> list[tuple]:
    copies = lambda i, t: i is not None and any(
        j is not None and j < i and (u or "") == (t or "") for j, u, *_ in rows)
    return [(i, lang or "", fails(text or "") + "E" * copies(i, text)) for i, text, lang, *_ in rows]


def test_masks_equal_the_rules(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for limits in ({}, {"max_prefix_bytes": 50, "partition_bytes": 2000}):
        found = filter_results(docs, **limits).collect()
        assert_same_rows([(r.doc_id, r.part, "".join(x for i, x in enumerate("ABCDE") if r.failed >> i & 1))
                          for r in found], checked(rows))


def test_audit_equals_filtering_in_every_order(spark):
    rows = documents()
    labels = [(i, i % 2, int(i % 3 == 0)) for i, *_ in rows[:40] if i is not None] + [(10_000, 1, 1), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    expected = []
    for part in ("en", "de", ""):
        docs = [(i, f) for i, p, f in checked(rows) if p == part]
        removed = dict.fromkeys("ABCDE", 0)
        own = []
        for order in permutations("ABCDE"):
            left = docs
            for step, x in enumerate(order, 1):
                gone = [d for d in left if x in d[1]]
                redundant = sum(x in f for _, f in docs) - len(gone)
                left = [d for d in left if x not in d[1]]
                removed[x] += len(gone)
                own.append([part, "".join(order), step, len(left), len(gone), redundant, sum(f == x for _, f in docs),
                            sum(i is not None and i in good for i, _ in gone),
                            sum(i is not None and i in toxic for i, _ in gone), x])
        expected += [(*r[:-1], removed[r[-1]]) for r in own]
    found = audit_filters(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, LABELS))
    assert_same_rows(found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                                  "good_lost", "toxic_lost", "shapley").collect(), expected)


def test_no_documents(spark):
    labels = spark.createDataFrame([(1, 1, 1)], LABELS)
    assert audit_filters(spark.createDataFrame([], SCHEMA), labels).collect() == []


@given(st.lists(st.tuples(st.text("ab", max_size=6), st.integers(0, 50))))
def test_trie_keeps_the_smallest_key_of_each_text(entries):
    trie = TextTrie()
    terminals = [trie.insert(text.encode(), key) for text, key in entries]
    for (text, _), terminal in zip(entries, terminals):
        assert trie.smallest[terminal] == min(k for t, k in entries if t == text)


@given(st.text("aB #\t\n  é", max_size=40))
def test_single_text_filters(text):
    assert failed_filters(text.encode()) == sum(1 << "ABCD".index(x) for x in fails(text))
