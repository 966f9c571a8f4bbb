"""Corpus operators against brute force on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from kirana.llm import (bpe, exact_dedup, line_dedup, near_duplicates, packing, pii, quality, substring_dedup, topk,
                        transcripts)

SCHEMA = "doc_id long, text string, source string, text_sha256 string, quality_score int"
WORDS = "red blue green stone river cloud table seven eight north wind paper house light".split()


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


TEXTS = [None, "", " \n\t ", "short", prose(1, 300), prose(1, 300), prose(1, 300) + " ", prose(1, 299) + " changed",
         prose(2, 120), "it's they'reland 'tis\n\n  done!'s  été 你好 123abc x", "a" * 700, prose(3, 4000),
         "write to ann.b+c@mail.example.com or +1 (555) 010-2233, host 10.0.0.300 and 10.1.2.3"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "s1" if i % 3 else None, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, prose(2, 120), "s2", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_exact_copies_keep_the_longest_then_the_smallest_id(documents):
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(documents).collect()}
    assert len(rows) == len(TEXTS) + 1
    assert [rows[i].keep_id for i in (0, 1, 2)] == [2, 2, 2]
    assert [rows[i].keep_id for i in (4, 5, 6)] == [6, 6, 6] and rows[4].group_size == 3
    assert rows[None].keep_id == 8 and not rows[None].kept


def test_tokens_equal_both_tokenizer_libraries_and_decode(documents, ranks):
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = bpe.merged_by_ranks(ranks).merge
    for row in bpe.round_trip(documents.where("doc_id IS NOT NULL"), ranks).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == encode(text) == reference.encode(text, add_special_tokens=False).ids
        assert bytes(row.decoded) == text.encode()


def test_boundaries_follow_the_split_pattern(ranks):
    import regex
    rng = random.Random(5)
    texts = ["".join(rng.choices("'''sstrevlmd  \n!1éA　", k=rng.randint(0, 25))) for _ in range(3000)]
    cache = bpe.Merged(lambda piece: [len(piece)])
    sizes, counts = bpe.encode_texts(texts, cache)
    expected = [[len(m) for m in regex.findall(bpe.SPLIT, t)] for t in texts]
    assert counts.tolist() == [len(e) for e in expected]
    assert sizes.tolist() == [n for e in expected for n in e]


def test_packing_keeps_every_token_once_and_fills_sequences(documents, ranks):
    encode = bpe.merged_by_ranks(ranks).merge
    rows = packing.pack_documents(documents.where("doc_id IS NOT NULL"), ranks, 64, 4).collect()
    ids = {i: np.array([*encode(t or ""), 1], dtype="<u4") for i, t in enumerate(TEXTS)}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length])
    for doc, own in ids.items():
        pieces = sorted((r.start, r.length) for r in rows if r.doc_id == doc)
        assert [a for a, _ in pieces] == list(np.cumsum([0, *(n for _, n in pieces)]))[:-1]
        assert sum(n for _, n in pieces) == len(own)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert all(n == 64 or n & (n - 1) == 0 for n in filled.values())


def test_windows_meet_target_proportions_while_sources_last(spark, ranks):
    rows = [(i, "word " * (20 + i % 7), ("web", "books", "code", None)[i % 4]) for i in range(400)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    targets = {"web": 3, "books": 1, "code": 1}
    pieces = packing.pack_documents(documents, ranks, 64, 4, targets=targets).collect()
    sent, source = {}, {i: s for i, _, s in rows}
    for r in pieces:  # 64 divides a window, so pieces of full sequences lie in one
        sent.setdefault(r.sequence_id // 4, Counter())[source[r.doc_id]] += r.length
    total, every = Counter(), Counter()
    for window in sent.values():
        every.update(window)
    for number, window in sorted(sent.items()):
        total.update(window)
        if total["web"] == every["web"]:
            break
        assert all(abs(total[s] - (number + 1) * 256 * share / 5) <= 4 for s, share in targets.items()) and not total[None]
    assert number > 5 and every.keys() == {"web", "books", "code", None}
    last = max(r.sequence_id for r in pieces if source[r.doc_id] is not None)
    assert min(r.sequence_id for r in pieces if source[r.doc_id] is None) >= last - 4
    whole = {r.doc_id: r.doc_tokens for r in pieces}
    assert sum(whole.values()) == sum(r.length for r in pieces) and len(whole) == len(rows)


def test_mixtures_send_every_token_once():
    rng = random.Random(8)
    for _ in range(60):
        totals = [rng.choice([1, 7, rng.randint(1, 4000)]) for _ in range(rng.randint(1, 6))]
        targets = rng.choice([None, [rng.choice([0.0, 0.2, 1.0, rng.random()]) for _ in totals]])
        mixture, places = packing.Mixture(totals, 64, 16, targets), []
        for queue, total in enumerate(totals):
            start = 0
            while start < total:
                length = min(total - start, rng.randint(1, 90))
                places += [(s, o + i) for _, n, s, o in mixture.pieces(queue, start, length) for i in range(n)]
                start += length
        assert len(set(places)) == len(places) == sum(totals)


def test_suffix_order_finds_repeated_strings():
    rng = random.Random(3)
    for trial in range(40):
        length = rng.choice([3, 5, 8])
        strings = [bytes(rng.choices(b"ab" if trial % 2 else b"abcd", k=rng.randint(0, 40))) for _ in range(rng.randint(1, 9))]
        windows, at = [], 0
        for s in strings:
            windows += [(at + i, s[i:i + length]) for i in range(len(s) - length + 1)]
            at += len(s)
        times = Counter(w for _, w in windows)
        assert substring_dedup.repeated_starts(strings, length).tolist() == [p for p, w in windows if times[w] > 1]


def test_suffix_order_sorts_what_follows_an_anchor_at_once():
    rng = random.Random(5)
    for _ in range(40):
        heads = ["".join(rng.choices("ab", k=rng.randint(0, 5))) for _ in range(9)]
        strings = [f"{head}{rng.choice('XY')}{''.join(rng.choices('ab', k=rng.randint(0, 5)))}".encode() for head in heads]
        places, at = [], 0
        for head, s in zip(heads, strings):
            places += [(at + i, s[i:i + 5]) for i in range(len(head) + 1) if len(head) < i + 5 <= len(s)]
            at += len(s)
        times = Counter(w for _, w in places)
        found = substring_dedup.repeated_starts(strings, 5, [len(head) for head in heads])
        assert [p for p, _ in places if p in set(found.tolist())] == [p for p, w in places if times[w] > 1]


def test_strings_that_repeat_in_a_crowded_part_are_found_as_stretches(spark, monkeypatch):
    passage = prose(20, 90)
    texts = [f"{prose(100 + i, 50)} {passage} {prose(200 + i, 50)}" for i in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tables, keep = {}, substring_dedup.stored

    def noted(df, name):
        tables[name] = keep(df, name)
        return tables[name]

    monkeypatch.setattr(substring_dedup, "stored", noted)
    removed = {r.n_removed for r in substring_dedup.without_repeats(rows, crowd=50).collect()}
    assert min(removed) >= len(passage)
    places = tables["repeated-places"].where("high IS NOT NULL AND text_key IS NOT NULL")
    # each string of the passage has 60 places, of which hardly any is compared on its own
    assert places.join(tables["repeated-strings"], ["high", "low"], "left_semi").count() < len(texts)


def test_repeated_passages_equal_brute_force(documents):
    texts = [(t or "").encode() for t in TEXTS]
    windows = Counter(t[i:i + 200] for t in [*texts, texts[8]] for i in range(len(t) - 199))
    for r in substring_dedup.without_repeats(documents).where("doc_id IS NOT NULL").collect():
        text, gone = texts[r.doc_id], np.zeros(len(texts[r.doc_id]), dtype=bool)
        for i in range(len(text) - 199):
            if windows[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert bytes(r.kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (r.n_removed, r.n_spans) == (gone.sum(), (np.diff(np.r_[0, gone.astype(int)]) == 1).sum())


def test_crowded_passages_are_cut_without_one_suffix_order(spark, monkeypatch):
    passage = prose(20, 90)
    texts = [f"{prose(100 + i, 50)} {passage} {prose(200 + i, 50)}" for i in range(40)]
    texts += [texts[0], passage[:250] + prose(300, 40), "ab" * 400, prose(301, 80)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    windows = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))

    def no_order(strings, length):
        raise AssertionError(f"{len(strings)} fragments of crowded anchors in one suffix order")

    monkeypatch.setattr(substring_dedup, "repeated_starts", no_order)
    for r in substring_dedup.without_repeats(rows, crowd=1).collect():
        text = texts[r.doc_id]
        gone = {j for i in range(len(text) - 199) if windows[text[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(r.kept).decode() == "".join(c for j, c in enumerate(text) if j not in gone)


def test_near_duplicates_link_changed_copies(documents):
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(documents).collect()}
    assert {rows[i].class_id for i in (4, 5, 6, 7)} == {4} and rows[7].n_links == 3
    assert rows[None].class_id == 8 and rows[8].n_links == 1
    assert rows[0].class_id == 0 and rows[1].n_links == 0 and rows[11].n_links == 0


def test_large_buckets_are_compared_block_by_block(spark):
    base = prose(9, 400).split()
    rows = [(i, " ".join([*base[:i * 9], f"w{i}", *base[i * 9 + 1:]])) for i in range(40)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), small=4, block=8)
    assert {(r.class_id, r.n_links) for r in found.collect()} == {(0, 39)}


def test_personal_data_base_rules():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choices("ab1.@_ -20", k=rng.randint(0, 40)))
        expected = [(0, *m.span()) for m in email.finditer(text)]
        expected += [(1, *m.span()) for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s for s in pii.base_spans(text) if s[0] < 2] == expected
    assert pii.base_spans("4111 1111-1111 1111")[0] == (2, 0, 19)
    assert pii.redact("mail a@b.co now", frozenset()) == "mail <email> now"


def test_personal_data_keeps_every_row(documents):
    rows = {r.doc_id: r.spans for r in pii.personal_data(documents).collect()}
    assert len(rows) == len(TEXTS) + 1 and rows[0] == []
    assert [s.kind for s in rows[12] if s.base] == [0, 3, 1]


def test_quality_separates_noise_from_prose(spark):
    rows = [(i, prose(i, 60) if i % 2 else "".join(random.Random(i).choices("#$%&!?", k=300)), i % 2) for i in range(120)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(500, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 80] + [(None, 1)], "doc_id long, quality int")
    model = quality.fit_quality(documents, labels)
    scores = {r.doc_id: r.score for r in quality.with_quality(documents, model, "score").collect()}
    assert all((scores[i] >= 0.7) == bool(q) for i, _, q in rows) and 0 <= scores[500] <= 1


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(300)]
    rows += [(300, None), (350, [float("nan")] * 8), (400, [None] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = topk.top_matches(vectors, "vec_id % 50 = 0", block=16, pack_rows=64, query_rows=4).collect()
    matrix = np.array([np.floor(256 * np.array(v)) for _, v in rows[:300]], dtype=np.int64)
    expected = set()
    for q in range(0, 300, 50):
        score = matrix @ matrix[q]
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        expected |= {(q, n + 1, i, int(score[i])) for n, i in enumerate(order)}
    assert {tuple(r) for r in found} == expected


def test_repeated_ids_have_matches_of_their_own(spark):
    rng = np.random.default_rng(5)
    rows = [(i // 2, rng.integers(-3, 4, size=6 if i % 3 else 4).astype(float).tolist(), i) for i in range(240)]
    rows += [(50, rows[100][1], 500), (None, [1.0], 501), (7, [], 502)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, asked long").repartition(5)
    found = topk.top_matches(vectors, "vec_id % 50 = 0", k=3, block=8, pack_rows=32, query_rows=3)
    matrix = np.array([[256 * x for x in v] + [0] * (6 - len(v)) for _, v, _ in rows[:241]], dtype=np.int64)
    ids, expected = np.array([i for i, _, _ in rows[:241]]), []
    for q in np.flatnonzero(ids % 50 == 0):
        score = matrix @ matrix[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:3]
        expected += [(int(ids[q]), n, int(ids[i]), int(score[i])) for n, i in enumerate(best, start=1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert "CartesianProduct" in found._jdf.queryExecution().toString()  # no pack is shuffled or broadcast


def test_boilerplate_lines_go_and_others_stay(spark):
    shared = "subscribe to our letter today"
    rows = [(i, f"own line number {i} of this text\n{shared}\nshort", f"site{i % 12}") for i in range(24)]
    rows += [(90, None, None), (91, "a line that two sites have", "site1"), (92, "a line that two sites have", "site2")]
    found = {r.doc_id: r for r in line_dedup.without_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), min_chars=15).collect()}
    assert found[3].text == "own line number 3 of this text\nshort" and found[3].n_removed == 1
    assert found[90].text == "" and found[91].n_removed == 0 and len(found) == len(rows)


def test_short_boilerplate_lines_go_and_blank_lines_stay(spark):
    rows = [(i, f"own line {i}\nRead more\n\n \r\nOk", f"site{i % 12}" if i % 12 < 9 or i < 12 else "site0") for i in range(24)]
    rows += [(90, "Few\nRead more", "site1")]
    found = {r.doc_id: r for r in line_dedup.without_boilerplate(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[3].text == "own line 3\n\n \r" and found[3].n_removed == 2
    assert found[90].text == "Few"


def test_rows_with_equal_turns_are_cut_into_chunks(spark, monkeypatch):
    # made-up turns: one conversation with a single turn number, one without numbers, and rows without a conversation
    turns = [(c, t, None, f"line {i % 70} of it") for c, t in ((1, 3), (2, None), (None, 0)) for i in range(300)]
    turns += [(3, t, ("user", "assistant")[t % 2], f"turn {t}") for t in range(100)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    order = transcripts.in_order(rows.selectExpr("*", "coalesce(conv_id, -1) conv", "conv_id IS NULL no_conv", "turn at"))
    places = {}
    for r in order.collect():
        places.setdefault(r.conv_id, []).append((r.place, r.at or 0, r.text))
    for conv, own in places.items():
        own.sort()
        assert [p for p, _, _ in own] == list(range(100 if conv == 3 else 300))
        assert [o[1:] for o in own] == sorted(o[1:] for o in own)

    whole = transcripts.key_groups

    def small_groups(batches, keys):
        for group in whole(batches, keys):
            assert group.num_rows <= 32 + 2 * 8
            yield group

    monkeypatch.setattr(transcripts, "key_groups", small_groups)
    found = transcripts.parse_transcripts(rows, chunk=32, context=8).collect()
    assert Counter((r.conv_id, r.turn) for r in found) == Counter((c, t) for c, t, _, _ in turns)


def test_hidden_speakers_are_recovered(spark):
    turns = [(c, t, None if (c + t) % 4 == 0 else ("user", "assistant")[t % 2], prose(c * 50 + t, 8 if t % 2 == 0 else 90))
             for c in range(30) for t in range(6)]
    turns += [(99, 0, None, "User: hello there?\nAssistant: hi")]
    found = transcripts.parse_transcripts(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = found.collect()
    assert all(r.role == ("user", "assistant")[r.turn % 2] for r in rows if r.conv_id < 99)
    assert [(r.part, r.role) for r in rows if r.conv_id == 99] == [(0, "user"), (1, "assistant")]
    assert len(rows) == len(turns) + 1


def test_empty_tables_give_empty_results(spark, ranks):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_duplicates(empty).count() == bpe.round_trip(empty, ranks).count() == 0
    assert near_duplicates.near_duplicates(empty).count() == packing.pack_documents(empty, ranks).count() == 0
    assert substring_dedup.without_repeats(empty).count() == pii.personal_data(empty).count() == 0
    assert line_dedup.without_boilerplate(empty).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert topk.top_matches(vectors, "true").count() == 0
    assert transcripts.parse_transcripts(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_pipeline_keeps_columns_and_drops_copies(documents, tmp_path):
    kept = exact_dedup.keep_one_copy(documents.sparkSession, documents, "")
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {2, 3, 6, 7, 8, 9, 10, 11, 12}
    assert hashlib.sha256(b"").hexdigest() in {r.text_sha256 for r in exact_dedup.exact_duplicates(documents).collect()}


def test_shingles_are_the_distinct_runs_of_five_words():
    texts = ["", "a", " .", "a b", "A b, c d E", "a b c d e a b c d e", "ß_É É9 x² Ⅷ", "İx y", "one two three four five six"]

    def plain(text):
        words = re.findall(r"\w+", text.lower())
        size = min(5, len(words))
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()

    sets = near_duplicates.shingle_sets(texts)
    assert [len(s) for s in sets] == [len(plain(t)) for t in texts]
    for a, left in zip(sets, texts):
        for b, right in zip(sets, texts):
            assert len(np.intersect1d(a, b)) == len(plain(left) & plain(right))
