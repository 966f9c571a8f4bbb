"""Spelling variants against a comparison of all words. All words are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np

from kirana.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(times: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in times if one_edit(w, v)] for w in times}
    form = {}
    for word, own in near.items():
        best = min(own, key=lambda v: (-times[v], v), default=None)
        form[word] = best if best and times[best] >= 2 * times[word] else None

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), times[w], len(near[w]), times.get(form[w])) for w in times}


def random_words(seed: int, number: int) -> dict[str, int]:
    rng, words = random.Random(seed), {}
    while len(words) < number:
        word = "".join(rng.choices("abcéÿ", k=rng.randint(5, 8)))
        words[word] = int(3 * rng.paretovariate(0.7))
    return words


def test_variants_equal_a_comparison_of_all_words(spark):
    times = random_words(1, 1500) | {"x" * 400: 3, "x" * 401: 9, "zzzzz": 3, "abcde": 6, "abcdef": 12, "abcdefg": 24, "abcdefgh": 48}
    words = spark.createDataFrame(list(times.items()), "word string, n long")
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == expected(times)


def test_small_cells_and_a_small_sample_change_nothing(spark):
    times = random_words(2, 900)
    words = spark.createDataFrame(list(times.items()), "word string, n long")
    found = spelling.near_words(words, cell_words=40, sample_words=200).collect()
    assert len(found) == len(set(found))
    assert {(r.word, r.near) for r in found} == {(a, b) for a in times for b in times if one_edit(a, b)}


def test_words_with_equal_letters_are_compared_in_blocks():
    rng = random.Random(3)
    words = sorted({"".join(rng.sample("abcdefg", 7)) for _ in range(400)})
    letters = np.frombuffer("".join(words).encode(), dtype=np.uint8).reshape(-1, 7)
    assert len(spelling.near_in_cell(letters, letters, block_bytes=3000)[0]) == 0


def test_words_are_counted_with_their_slips(spark):
    rng = random.Random(5)
    texts = [None, "", "ÀBCDE àbcde été×÷ über-Straße " * 3, "a" * 50_000] + [
        " ".join(rng.choices(["Stone", "river", "tables", "ab", "Ärger"], k=300)) for _ in range(8)]
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 2)] * 2, "doc_id long, text string, n int")
    times: Counter = Counter()
    for doc, text, _ in documents.collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc}:{run}".encode())
            times[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    assert {r.word: r.n for r in spelling.written_words(documents).collect()} == {
        w: n for w, n in times.items() if len(w) >= 5 and n >= 3}


def test_no_words_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.spelling_variants(spelling.written_words(empty)).count() == 0
