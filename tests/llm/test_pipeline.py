"""The whole pipeline over small tables. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

GOOD = "river stone cloud table north wind paper house light garden window morning letter bridge".split()
JUNK = "click buy cheap win prize casino viagra free bonus deal".split()


def test_pipeline_packs_one_copy_of_every_good_document(spark, tmp_path):
    rng = random.Random(6)
    good = {i: " ".join(rng.choices(GOOD, k=120)) for i in range(60)}
    junk = {100 + i: " ".join(rng.choices(JUNK, k=120)) for i in range(60)}
    copies = {200: good[0], 201: good[0] + "\n", 202: good[1] + " more", 203: good[2] + " ann@mail.example.com"}
    texts = good | junk | copies
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 100), 0) for i in texts if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(str(tmp_path / "labels.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    packed = {r.doc_id for r in pieces}
    assert not packed & set(junk)
    assert len(packed) == 60  # of each group of copies one stays
    for group in ({0, 200, 201}, {1, 202}, {2, 203}):
        assert len(packed & group) == 1
    for doc in packed:
        own = [r for r in pieces if r.doc_id == doc]
        assert sum(r.length for r in own) == own[0].doc_tokens
