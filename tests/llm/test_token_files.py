"""Token files against plain arrays and the tokenizer library. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest

from kirana.llm import token_files
from kirana.llm.token_files import WaveletMatrix

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("size,top", [(0, 4), (1, 1), (7, 2), (512, 9), (1025, 3), (5000, 50257)])
def test_matrix_reads_counts_and_finds_tokens_as_an_array_does(size, top):
    ids = np.random.default_rng(size).integers(0, top, size)
    matrix = WaveletMatrix.build(ids, max(1, (top - 1).bit_length()))
    matrix = WaveletMatrix(matrix.size, matrix.bits, matrix.planes.tobytes(), matrix.ones.tobytes())
    assert (matrix.decode() == ids).all()
    if size:
        assert (matrix.access(np.arange(size)) == ids).all()
    for token in {*ids[:5].tolist(), 0, top - 1, top + 10**6}:
        assert matrix.select(token).tolist() == np.flatnonzero(ids == token).tolist()
        places = [0, size // 3, size]
        assert matrix.rank(token, places).tolist() == [int((ids[:p] == token).sum()) for p in places]


def test_files_hold_every_document_in_order(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    rng = random.Random(3)
    texts = [None, "", "a<|endoftext|>b", "x" * 3000, "it's  été\n\n 你好 12"] + [
        " ".join(rng.choices(["red", "stone", "river", "Ωmega", "7"], k=rng.randint(1, 400))) for _ in range(60)]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "no id", None), (3, "again", None)]
    rng.shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    path = tempfile.mkdtemp() + "/tokens"
    token_files.write_token_files(documents, TOKENIZER, path, end_id=0, shard_tokens=500)
    files = spark.read.parquet(path)
    assert files.count() > 3

    found = sorted(token_files.read_documents(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    expected = sorted((-1 if d is None else d, tokenizer.encode(t or "", add_special_tokens=False).ids + [0]) for d, t, _ in rows)
    own = [np.frombuffer(r.ids, "<u4").tolist() for r in found]
    assert sorted((-1 if r.doc_id is None else r.doc_id, ids) for r, ids in zip(found, own)) == expected
    assert [r.start for r in found] == np.cumsum([0, *map(len, own)]).tolist()[:-1]
    assert all(r.n_tokens == len(ids) for r, ids in zip(found, own))

    token = tokenizer.encode(" river", add_special_tokens=False).ids[0]
    places = sorted((r.doc_id, r.place) for r in token_files.token_occurrences(files, token).collect())
    assert places == sorted((r.doc_id, i) for r, ids in zip(found, own) for i, x in enumerate(ids) if x == token)


def test_no_documents_give_no_tokens(spark):
    path = tempfile.mkdtemp() + "/tokens"
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, path)
    assert token_files.read_documents(spark.read.parquet(path)).count() == 0


def test_single_pre_tokens_merge_as_in_the_library():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    merged, bits = token_files.merged_by_tokenizer(TOKENIZER)
    pieces = [chr(c) for c in (*range(0x500), 0x20AC, 0x4F60, 0x1F600, 0x10FFFF)] + [" river", "'ll", " été", "好好", "\n\n", "12345"]
    assert [np.frombuffer(merged[p], "<u4").tolist() for p in pieces] == [tokenizer.encode(p, add_special_tokens=False).ids for p in pieces]
    assert bits == 16
