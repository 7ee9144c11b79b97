"""Each operator against a brute-force version or a round trip, on small texts made up for the tests."""

import math
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tillroll.llm import (decontaminate, html_text, language, line_dedup, packing, quality_classifier, quality_rules,
                          simhash, substrings, tables, token_store)

VOCABULARY = [a + b for a in "ka lo mi re tu so ve na".split() for b in "n r st l m é".split()]


def made_up_rows(count=60, seed=5):
    """Random texts with copies, near copies, repeated lines, and null, empty and odd ones."""
    luck = random.Random(seed)
    rows = []
    for i in range(count):
        if rows and luck.random() < 0.3:
            words = (luck.choice(rows)[1] or "").split(" ")
            words[luck.randrange(len(words))] = luck.choice(VOCABULARY)
            rows.append((i, " ".join(words)))
        else:
            rows.append((i, "\n".join(" ".join(luck.choices(VOCABULARY, k=luck.randint(1, 30)))
                                      for _ in range(luck.randint(1, 5)))))
    return rows + [(count, None), (count + 1, ""), (count + 2, " \n\t "), (count + 3, "ÉA  b\x0bc"), (count + 4, rows[0][1])]


def test_fingerprints_link_exactly_the_pairs_within_the_radius(texts):
    rows = made_up_rows(150)
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(texts(rows), radius=6).collect()}
    bits = {i: simhash.fingerprint(t) for i, t in rows}
    group = {i: i for i in bits}
    for _ in bits:  # spread the least id until nothing changes
        spread = {i: min(group[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 6) for i in bits}
        if spread == group:
            break
        group = spread
    assert {i: r.component_id for i, r in found.items()} == group
    assert len(set(group.values())) < len(group)


def test_every_small_difference_is_ignored_by_some_table():
    luck, masks = random.Random(1), simhash.covering_masks(3)
    for _ in range(2000):
        changed = sum(1 << i for i in luck.sample(range(64), 3))
        assert any(mask & changed == 0 for mask in masks)


def test_near_duplicates_keep_the_first_document_and_all_columns(texts):
    docs = texts([(3, "a b c d"), (1, "a b c d"), (2, "other words than these"), (None, "a b c d")])
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, None}


def test_repeated_lines_match_a_comparison_of_all_lines(texts):
    rows, seen, expected = made_up_rows(120), [], set()
    for doc_id, text in rows:
        for number, line in enumerate((text or "").split("\n")):
            words = [w for w in re.split("[ \t-\r]+", line.lower()) if w]
            if words:
                own = set(words)
                if any(len(own & other) >= 0.8 * len(own | other) - 1e-9 for other in seen):
                    expected.add((doc_id, number))
                seen.append(own)
    assert {tuple(r) for r in line_dedup.repeated_lines(texts(rows)).collect()} == expected
    assert expected


def test_only_similar_lines_are_compared_in_full(texts):
    luck = random.Random(7)
    words = [a + b for a in VOCABULARY for b in VOCABULARY]
    rows = [(i, " ".join(luck.sample(words, luck.choice((30, 60, 120))))) for i in range(400)]
    rows.append((400, rows[0][1].rsplit(" ", 1)[0]))
    sets = line_dedup.line_sets(texts(rows), 0.8)
    assert {r.doc_id for r in line_dedup.meeting_places(sets, 0.8).collect()} == {0, 400}


def test_few_different_lines_meet_however_many_there_are(texts):
    luck = random.Random(11)
    words = [a + b for a in VOCABULARY for b in VOCABULARY]
    rows = [(i, " ".join(luck.sample(words, 20))) for i in range(3000)]
    places = line_dedup.rare_neighbours(line_dedup.line_sets(texts(rows), 0.8), 0.8).groupBy("word").count().collect()
    lines = sum(r["count"] for r in places)
    assert sum(r["count"] ** 2 for r in places) < 2 * lines  # five of 2,304 words a line would put six lines at each


@pytest.mark.parametrize("similarity", [0.5, 0.75, 0.9])
def test_repeated_lines_are_found_at_any_similarity(texts, similarity):
    luck, rows, seen, expected = random.Random(4), [], [], set()
    for i in range(150):
        own = set(luck.choice(seen)) if seen and luck.random() < 0.7 else set(luck.sample(VOCABULARY, luck.randint(1, 25)))
        own = own - set(luck.sample(sorted(own), luck.randint(0, len(own) // 4))) | set(luck.sample(VOCABULARY, luck.randint(0, 3)))
        if any(len(own & other) >= similarity * len(own | other) - 1e-9 for other in seen):
            expected.add((i, 0))
        seen.append(own)
        rows.append((i, " ".join(sorted(own))))
    assert {tuple(r) for r in line_dedup.repeated_lines(texts(rows), similarity).collect()} == expected


def test_removed_lines_leave_the_rest_of_the_text(texts):
    line = "one two three four five six"
    found = {r.doc_id: r for r in line_dedup.without_repeated_lines(
        texts([(1, f"top\n{line}\nend"), (2, f"{line.upper()}\nown"), (3, line), (4, None), (None, line)])).collect()}
    assert [found[i].text for i in (1, 2, 3, 4, None)] == [f"top\n{line}\nend", "own", "", None, line]
    assert found[2].n_lines_removed == 1


def test_short_lines_and_lines_without_spaces_are_removed_too(texts):
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(texts(
        [(1, "Read more\n\n同じ行がもう一度出ます。\nown"), (2, "read more\n\n同じ行がもう一度出ます。\nother")])).collect()}
    assert found == {1: "Read more\n\n同じ行がもう一度出ます。\nown", 2: "\nother"}


def test_benchmark_windows_are_found_wherever_they_occur(spark, texts):
    rows, luck = made_up_rows(80), random.Random(3)
    items = [(i, " ".join(luck.choices(VOCABULARY, k=n))) for i, n in enumerate((40, 13, 14, 3, 1, 20))] + [(9, None)]
    rows += [(200 + i, f"x {items[i][1].upper()[5:]}, y {items[0][1]}") for i in range(6)]
    docs = texts(rows)

    def words(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", low)

    windows = {}
    for item_id, text in items:
        own = words(text)
        for at in range(max(1, len(own) - 12)) if own else ():
            windows.setdefault(tuple(own[at:at + 13]), set()).add(str(item_id))
    expected = {}
    for doc_id, text in rows:
        own, hit, ids = words(text), set(), set()
        for window, holders in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    ids |= holders
        expected[doc_id] = (len(own), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(own))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contamination(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found} == expected


def test_repeated_rows_with_benchmark_text_stay_as_many(spark, texts):
    text = " ".join(VOCABULARY[:20])
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    found = decontaminate.contamination(texts([(1, text)] * 3 + [(2, "other")]), benchmark).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit) for r in found) == [(1, 20, 20)] * 3 + [(2, 1, 0)]


def test_documents_stay_where_they_are_while_benchmark_windows_are_compared(spark, texts, monkeypatch):
    monkeypatch.setattr(tables, "MAX_ROWS", 20)
    text = " ".join(VOCABULARY[:13])
    # Thirty documents have the words of the window in another order, and one has the window.
    docs = texts([(i, " ".join(VOCABULARY[12::-1] + VOCABULARY[12::-1])) for i in range(30)] + [(30, f"x {text}")])
    hits = decontaminate.window_hits(docs, spark.createDataFrame([(1, text)], "item_id long, text string"))
    assert [(r.doc_id, [tuple(h) for h in r.hits]) for r in hits.collect()] == [(30, [(1, 13, ["1"])])]
    assert "SortMergeJoin" not in hits._jdf.queryExecution().toString()


def test_a_large_benchmark_is_found_as_well(spark, texts, monkeypatch):
    text = " ".join(VOCABULARY[:20])
    docs = texts([(1, f"x {text}"), (1, f"{text[:60]} y"), (2, text[::-1]), (None, text)])
    benchmark = spark.createDataFrame([(1, text), (2, text[3:])], "item_id long, text string")
    small = decontaminate.contamination(docs, benchmark).collect()
    monkeypatch.setattr(tables, "MAX_ROWS", 0)
    large = decontaminate.contamination(docs, benchmark).collect()
    assert sorted(map(str, small)) == sorted(map(str, large))
    assert {r.n_hit for r in small if r.doc_id == 1} == {20}


def edged_rows(count):
    """Made-up texts that share a passage with different words around it."""
    luck = random.Random(8)
    return [(1000 + i, f"{' '.join(luck.choices(VOCABULARY, k=12))} {'shared passage ' * 2 + 'of all these texts ' * 3}"
             f"{' '.join(luck.choices(VOCABULARY, k=12))}") for i in range(count)]


def test_no_anchor_decides_the_size_of_a_bucket():
    def chunks_and_anchors(rows):
        batch = pa.record_batch([[i for i, _ in rows], [t for _, t in rows]], ["doc_id", "text"])
        for written in substrings._written(1 << 20, iter([batch])):
            row = written.to_pylist()[0]
            chunk = substrings._read(row)
            text = substrings.Suffixes(np.frombuffer(b"".join(x[2] for x in chunk), np.uint8))
            yield row, substrings._anchors(text, chunk)

    def largest(rows, hot):
        sizes = Counter()
        for row, (anchors, *_) in chunks_and_anchors(rows):
            counted = [{"shared": anchors.tobytes(), "hot": hot.tobytes()}]
            for dealt in substrings._deal(64, iter([pa.RecordBatch.from_pylist([row | {"counted": counted}])])):
                for sent in dealt.to_pylist():
                    if sent["doc_id"] is None:
                        sizes[sent["bucket"]] += sum(len(zstandard.decompress(sent[c])) for c in ("bytes", "starts"))
        return max(sizes.values()), sum(sizes.values())

    none = np.zeros(0, np.uint64)
    for repeated in ("-", "ab", "made-up period "):
        assert largest([(1, repeated * 20_000)], none)[1] < 10_000
    rows = edged_rows(2000)
    hot = np.concatenate([anchors[sizes > 10_000] for _, (anchors, _, _, sizes) in chunks_and_anchors(rows)])
    size, total = largest(rows, hot)
    assert len(hot) and size < 3 * total / 64
    assert largest(rows, none)[0] > 5 * largest(rows, none)[1] / 64


def test_segments_of_many_chunks_are_sent_in_few_rows():
    batch = pa.record_batch([list(range(300)), [t for _, t in edged_rows(300)]], ["doc_id", "text"])
    chunks = [row for written in substrings._written(5000, iter([batch])) for row in written.to_pylist()]
    counted = []
    for row in chunks:
        chunk = substrings._read(row)
        text = substrings.Suffixes(np.frombuffer(b"".join(x[2] for x in chunk), np.uint8))
        counted.append([{"shared": substrings._anchors(text, chunk)[0].tobytes(), "hot": b""}])
    rows = [pa.RecordBatch.from_pylist([row | {"counted": own}]) for row, own in zip(chunks, counted)]
    sent = [r for dealt in substrings._deal(64, iter(rows)) for r in dealt.to_pylist() if r["doc_id"] is None]
    assert len(chunks) > 5 and len(sent) <= 64


def test_only_anchors_of_several_documents_are_shared():
    listed = [[(5, 1, 1, 90), (6, 1, 1, 300), (7, 1, 2, 60)], [(5, 1, 1, 90), (8, 3, 3, 60), (9, 3, 3, 150)],
              [(8, 4, 4, 60), (9, 4, 4, 70)]]
    rows = pa.table({"chunk": [10, 11, 12], "anchors": [zstandard.compress(np.array(x).T.tobytes()) for x in listed]})
    found = {r["chunk"]: [np.frombuffer(r[c], np.int64).tolist() for c in ("shared", "hot")]
             for r in substrings._count_anchors(rows, 200).to_pylist()}
    assert found == {10: [[7], []], 11: [[8, 9], [9]], 12: [[8, 9], [9]]}


def test_repeated_passages_match_a_search_of_all_strings(texts, monkeypatch):
    monkeypatch.setattr(substrings, "COUNTED_BYTES", 5000)
    monkeypatch.setattr(substrings, "CHUNK_BYTES", 700)  # several chunks, and texts longer than one
    monkeypatch.setattr(substrings, "BUCKET_BYTES", 2000)  # some anchors are too large for so small a bucket
    rows = [*made_up_rows(60), (300, "ab" * 900), (301, "x" + "ab" * 40), (302, "c" * 2000), (303, "c" * 49), (304, "c" * 50),
            (305, "a longer period than one string has, made up for this test; " * 9 + "c" * 70),
            (306, "start a longer period than one string has, made up for this test; " * 9), *edged_rows(60)]
    seen, expected = set(), {}
    for doc_id, text in rows:
        own, gone = (text or "").encode(), set()
        for at in range(len(own) - 49):
            if own[at:at + 50] in seen:
                gone.update(range(at, at + 50))
        seen.update(own[at:at + 50] for at in range(len(own) - 49))
        kept = bytes(x for i, x in enumerate(own) if i not in gone)
        expected[doc_id] = (len(own), len(gone), sum(i - 1 not in gone for i in gone), kept)
    found = substrings.without_repeated_passages(texts(rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_packing_places_every_token_once_without_gaps(texts, tokenizer):
    rows = [*made_up_rows(80), (90, "made up: a<|endoftext|>b <|startoftext|> c")]
    found = packing.pack_documents(texts(rows), tokenizer("word_bpe_49k.json"), 64).collect()
    from tokenizers import Tokenizer
    direct = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for doc_id, text in rows:
        ids = np.array(direct.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in own] == [
            (i, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes())) for i, at in enumerate(range(0, len(ids), 64))]
    sequences = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert len(sequences) <= math.ceil(sum(sequences.values()) / 64) * 1.05 + 1


def test_evolution_never_needs_more_sequences_than_best_fit():
    lengths = np.random.default_rng(2).integers(400, 1100, 1500)
    block = packing.Block(lengths, 2048)
    plain = block.best_fit(np.full(len(lengths), -1), np.argsort(-lengths, kind="stable"))
    best = block.evolve([], random.Random(1))[0]
    assert np.bincount(best, weights=lengths).max() <= 2048
    assert best.max() < plain.max()


def test_token_store_finds_every_document_by_key(texts, tokenizer, tmp_path):
    from tokenizers import Tokenizer
    direct = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = [*made_up_rows(50), (70, "  two  spaces \n\n and <|endoftext|> "), (-5, "negative key")]
    manifest = token_store.write_token_store(texts(rows), tokenizer("byte_bpe_50k.json"), str(tmp_path / "store"))
    shards = [token_store.Shard(r.path) for r in manifest.collect()]
    found, at = {r.doc_id: r for r in token_store.read_token_store(manifest).collect()}, 0
    for doc_id, text in sorted(rows):
        ids = np.array(direct.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        held = [x for s in shards if (x := s.get(doc_id)) is not None]
        assert len(held) == 1 and held[0].tolist() == ids.tolist()
        assert tuple(found[doc_id]) == (doc_id, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert all(s.get(987654321) is None for s in shards)


def test_token_store_holds_repeated_rows_once_and_rejects_a_second_text(texts, tokenizer, tmp_path):
    def write(rows, name):
        return token_store.write_token_store(texts(rows), tokenizer("byte_bpe_50k.json"), str(tmp_path / name))

    found = token_store.read_token_store(write([(1, "some text"), (2, "more"), (1, "some text")], "repeated")).collect()
    assert sorted((r.doc_id, r.start, r.n_tokens) for r in found) == [(1, 0, 3), (2, 3, 2)]
    with pytest.raises(Exception, match="doc_id 1 has more than one text"):
        write([(1, "some text"), (1, "another text")], "two-texts")


def test_languages_are_told_apart_on_held_out_texts(spark):
    luck = random.Random(4)
    sounds = {"aa": "ka lo mi re", "bb": "sch ung ein tz"}
    rows = [(i, " ".join("".join(luck.choices(sounds[lang].split(), k=3)) for _ in range(8)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)] + [(500, None, None), (501, "12 !", "aa"), (502, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id % 4 <> 2"))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[:120])
    assert {found[i].lang_pred for i in (500, 501, 502)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())


def test_quality_counts_and_unusual_texts(texts):
    rows = [*made_up_rows(80), (200, " ".join(VOCABULARY * 3)), (201, "\n".join(["a b | c"] * 4)),
            (202, "%% ".join(random.Random(1).choices(VOCABULARY, k=90)))]
    found = {r.doc_id: r for r in quality_rules.quality(texts(rows)).collect()}
    for doc_id, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert not found[202].kept and not found[202].base_failed


def test_quality_is_the_same_however_the_rows_are_dealt(texts):
    docs = texts(made_up_rows(80))
    first, second = (sorted(map(str, quality_rules.quality(d).collect())) for d in (docs, docs.repartition(7).sort("text")))
    assert first == second


def test_common_words_are_counted_exactly(texts):
    words = Counter(w for _, t in made_up_rows(60) for w in re.findall(r"[^\W\d_]+", (t or "").lower()))
    expected = sorted(words, key=lambda w: (-words[w], w.encode()))[:7]
    assert {r.word for r in quality_rules.common_words(texts(made_up_rows(60)), 7).collect()} == set(expected)


def test_grades_follow_telling_words(spark):
    luck = random.Random(6)
    telling = {0: "awful", 1: "meh", 2: "fine"}
    rows = [(i, " ".join([*luck.choices(VOCABULARY, k=20), telling[i % 3]]), i % 3) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, grade int")
    model = quality_classifier.learn_grades(docs.drop("grade"), docs.where("doc_id < 450").select("doc_id", "grade"), 3)
    assert list(model.thresholds) == sorted(model.thresholds)
    found = quality_classifier.grade(docs, model).where("doc_id >= 450").collect()
    right = [r.kept == (r.grade == 2) for r in found if r.grade is not None]
    assert sum(right) >= 0.95 * len(right)


def test_rated_documents_may_be_empty_or_null(spark):
    rows = [(i, [None, "", "good text", "bad"][i % 4], i % 3, "x") for i in range(80)] + [(0, None, 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int, _grade string")
    ratings = docs.select("doc_id", "grade").unionByName(spark.createDataFrame([(None, 1), (1, None)], "doc_id long, grade int"))
    for known in (ratings, ratings.where("doc_id % 4 < 2"), ratings.limit(0)):
        found = quality_classifier.grade(docs, quality_classifier.learn_grades(docs, known, 3))
        assert found.columns == [*docs.columns, "expected_grade", "top_probability", "kept"]
        assert found.where("expected_grade between 0 and 2 and _grade = 'x'").count() == 81


# A made-up page with the parts that surround an article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><p>Site, name</p></header>
<nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice"><p>We use cookies, and more cookies, always.</p></div>
<div id="main"><div class="post"><h1>The &eacute;t&eacute; story</h1><p>First, a   long
paragraph, with commas &amp; words, of some length, so that it scores.<p>Second <b>bold</b> one, also long enough, to count.
<form><input><button>Send</button></form><ul><li>item one</li><li>item two</li></ul></div>
<div class="sidebar"><p>Other, stories, here</p></div></div>
<section id="comments"><article class="comment"><p>Nice, very nice, thanks, a lot, for this, great, text.</p></article></section>
<footer><p>Copyright, all rights</p></footer><script>var a = "<p>no</p>";</script>"""


def test_article_text_without_what_surrounds_it():
    assert html_text.main_text(PAGE) == (
        "The été story\nFirst, a long paragraph, with commas & words, of some length, so that it scores.\n"
        "Second bold one, also long enough, to count.\nitem one\nitem two")


@pytest.mark.parametrize("start, end", [
    ('<div class="layout has-sidebar"><article>', "</article></div>"),
    ('<div id="content" class="no-sidebar">', "</div>"),
    ('<article class="post comments-open">', "</article>"),
    ('<div class="page-widget"><div class="inner">', "</div></div>"),
    ('<div class="sidebar-right"><main>', "</main></div>"),
])
def test_names_of_parts_on_wrappers_do_not_drop_the_article(start, end):
    text = "A made-up paragraph, long enough, to be the article."
    around = '<div class="sidebar"><p>Other, things</p></div>'
    replies = f'<section id="comments">{"<div class=comment><p>Long, made-up, reply, of a reader</p></div>" * 9}</section>'
    page = f"<body>{around}{start}<p>{text}</p><p>{text}</p>{end}{replies}</body>"
    assert html_text.main_text(page) == f"{text}\n{text}"


@pytest.mark.parametrize("start, end", [
    ("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"), ('<div class="story">', "</div>"),
    ("", "")])
def test_short_and_outlying_parts_of_an_article_stay(start, end):
    long = "A made-up paragraph, with commas, that is long enough, to score far more, than the others."
    page = (f"<body><nav><a href=/>Home</a></nav>{start}<div><p>A short introduction.</p></div><div><section>"
            f"{f'<p>{long}</p>' * 10}</section><section><p>A short end.</p></section></div>{end}"
            "<div><a href=/1>Another page</a> <a href=/2>One more</a></div></body>")
    assert html_text.main_text(page).split("\n") == ["A short introduction.", *[long] * 10, "A short end."]


@pytest.mark.parametrize("page", [None, "", "<", "<p", "</p></div>", "<script>x", "<div>" * 5000 + "deep"])
def test_broken_pages_do_not_fail(page):
    assert html_text.main_text(page) in ("", "deep", "<", "<p")


@pytest.mark.parametrize("part", ["<b>made up<hr>", '<div class="ad-{}">made up', "<p>made up<i>"])
def test_time_to_read_a_page_grows_with_its_length(part):
    def seconds(parts):
        page = "".join(part.format("".join(chr(97 + int(x)) for x in str(i))) for i in range(parts))
        times = []
        for _ in range(3):
            start = time.process_time()
            html_text.main_text(page)
            times.append(time.process_time() - start)
        return min(times)

    assert seconds(32_000) < 16 * seconds(4_000)  # 8 times the length; each element looking at all others takes 64 times


def test_empty_tables_give_no_rows(spark, texts, tokenizer):
    docs = texts([(1, "a")]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (simhash.near_duplicate_groups(docs), line_dedup.without_repeated_lines(docs),
                  decontaminate.contamination(docs, benchmark), substrings.without_repeated_passages(docs),
                  quality_rules.quality(docs), packing.pack_documents(docs, tokenizer("word_bpe_49k.json"))):
        assert found.count() == 0
