"""Near duplicates: a chosen-path similarity join on five-word shingles.

Sets that share many shingles often sample the same one.  Every run sends
each set down a path of sampled shingles and splits the bucket there while it
is large; small buckets are compared in full.  A pair of the wanted
similarity stays together with a known probability, so enough runs find it
almost surely.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.components import components
from kirana.llm.shared import key_groups, map_batches, read_table, slice_hashes, small_batches, stored

ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ values >> np.uint64(29)


@lru_cache(1)
def _in_words() -> np.ndarray:
    """Which code points are part of words: letters, numbers and the underscore."""
    return np.fromiter((c == 0x5F or chr(c).isalnum() for c in range(0x110000)), dtype=bool, count=0x110000)


def _word_runs(word: np.ndarray, size: int) -> np.ndarray:
    out = np.full(len(word) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        out = _mix(out * ODD + word[i:len(word) - size + 1 + i])
    return out


def shingle_sets(texts: list[str], words: int = 5) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words, case and punctuation aside.

    A shorter text has one shingle of all its words, a text without words none.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("".join(t + " " for t in lowered).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    inside = _in_words()[codes]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = np.cumsum(np.fromiter(map(len, lowered), dtype=np.int64, count=len(texts)) + 1)
    cuts = np.searchsorted(np.flatnonzero(begins), np.append(0, ends)).tolist()
    if not cuts[-1]:
        return [np.zeros(0, dtype=np.uint64)] * len(texts)
    word = slice_hashes(codes[inside], np.flatnonzero(begins[inside]))
    runs = _word_runs(word, min(words, len(word)))
    return [np.unique(runs[a:b - words + 1]) if b - a >= words else _word_runs(word[a:b], b - a)[:b - a]
            for a, b in zip(cuts, cuts[1:])]


def chosen_paths(shingles: np.ndarray, runs: int, levels: int) -> np.ndarray:
    """For every run the set's path: at each level the shingle with the smallest hash joins it."""
    seeds = (_mix(np.arange(1, runs * levels + 1, dtype=np.uint64) * ODD) >> np.uint64(32)).astype(np.uint32)[:, None]
    halves, every = (shingles >> np.uint64(32)).astype(np.uint32), np.arange(runs * levels)
    lowest = np.full(runs * levels, np.iinfo(np.uint32).max, dtype=np.uint32)
    chosen = np.zeros(runs * levels, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        hashed = (halves[at:at + 4096] ^ seeds) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x85EBCA77)
        first = hashed.argmin(axis=1)
        lower = hashed[every, first] <= lowest
        lowest[lower], chosen[lower] = hashed[every, first][lower], shingles[at + first[lower]]
    paths = chosen.reshape(runs, levels)
    for level in range(1, levels):
        paths[:, level] = _mix(paths[:, level - 1] * ODD + paths[:, level])
    return paths.reshape(-1).view(np.int64)


def compare(sets: list[np.ndarray], sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Which pairs of sets have at least that Jaccard similarity, by counting shared members."""
    members, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    often = np.bincount(place, minlength=len(members)) > 1
    column, shared = np.cumsum(often) - 1, np.zeros((len(sets), len(sets)), dtype=np.float32)
    keep = often[place]
    owner, column = owner[keep], column[place[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 2048
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        shared += held @ held.T
    union = sizes[:, None] + sizes[None, :] - shared
    return shared >= similarity * union - 1e-6


def _local_roots(linked: np.ndarray) -> np.ndarray:
    root = np.arange(len(linked))
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        if (lower == root).all():
            return root
        root = lower


def _set_table(documents: DataFrame, runs: int, levels: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            keys, counts, members, paths = [], [], [], []
            for shingles in shingle_sets([t or "" for t in batch.column(1).to_pylist()]):
                keys.append(hashlib.md5(shingles.tobytes()).digest())
                # half of each hash is enough to compare two sets, and halves what is stored
                half = (shingles >> np.uint64(32)).astype("<u4")
                half = half[np.append(True, half[1:] != half[:-1])[:len(half)]]
                counts.append(len(half))
                members.append(half.tobytes())
                paths.append(chosen_paths(shingles, runs, levels))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(counts, pa.int32()),
                 pa.array(members, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
                ["doc_id", "set_key", "shingles", "members", "paths"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return stored(map_batches(documents.select("doc_id", "text"), sets,
                              f"doc_id {kind}, set_key binary, shingles int, members binary, paths array<long>")
                  .withColumn("row", F.monotonically_increasing_id()), "shingle-sets")


def _buckets(nodes: DataFrame, runs: int, levels: int, small: int) -> DataFrame:
    """``row, run, bucket, in_bucket``: where each set ends in every run in which it has company."""
    open_rows = nodes.select("row", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.slice("paths", r * levels + 1, levels))).alias("run", "path"))
    ends = None
    for level in range(levels):
        path = F.col("path")[level]
        crowd = stored(open_rows.groupBy("run", path.alias("bucket")).agg(F.count(F.lit(1)).alias("in_bucket"))
                       .where("in_bucket > 1"), "buckets")
        placed = open_rows.withColumn("bucket", path).join(crowd.hint("merge"), ["run", "bucket"])
        done = placed if level == levels - 1 else placed.where(F.col("in_bucket") <= small)
        done = done.select("row", "run", "bucket", "in_bucket")
        ends = done if ends is None else ends.unionByName(done)
        open_rows = stored(placed.where(F.col("in_bucket") > small).select("row", "run", "path"), "open-buckets")
        if open_rows.isEmpty():
            break
    return stored(ends, "bucket-ends")


def near_duplicates(documents: DataFrame, similarity: float = 0.8, recall: float = 0.9999,
                    levels: int = 3, small: int = 64, block: int = 1024) -> DataFrame:
    """One row per document: its class of near duplicates and its number of links.

    ``class_id`` is the smallest id connected to the document by links,
    ``n_links`` the number of other documents at least ``similarity`` alike.
    Documents with equal shingle sets are one node of the join.  The number
    of runs follows from ``recall`` for a pair of just that similarity whose
    buckets split at every level; most find each other earlier.  A bucket
    that stays large is compared block against block in separate groups, and
    only counts and one edge per linked set leave a group, never its pairs.
    A pair that meets in several runs counts in the first.

    Texts without words (null and empty ones too) are alone in their class,
    with no links.  Rows with null ids take part; a class of only those has
    a null class id.  Repeated rows are copies.  Other columns are ignored.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** levels))
    table = _set_table(documents, runs, levels)
    nodes = stored(table.where("shingles > 0").groupBy("set_key").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "nodes")
    # every table here grows with the corpus, so none is ever broadcast
    ends = _buckets(table.select("row", "paths").join(nodes.select("row").hint("merge"), "row"), runs, levels, small)

    # a bucket whose members all shared one bucket in an earlier run has no new pairs
    met = stored(ends.groupBy("row").agg(F.array(*[
        F.coalesce(F.max(F.when(F.col("run") == r, F.col("bucket"))), F.lit(0)) for r in range(runs)]).alias("met")), "met")
    seen = ends.join(met.join(nodes.select("row", "copies").hint("merge"), "row").hint("merge"), "row")
    together = [(F.min(F.col("met")[r]) == F.max(F.col("met")[r])) & (F.min(F.col("met")[r]) != 0)
                & (F.lit(r) < F.col("run")) for r in range(runs - 1)]
    old = F.lit(False)
    for test in together:
        old = old | test
    fresh = stored(seen.groupBy("run", "bucket").agg(old.alias("old")).where("NOT old").drop("old"), "fresh")
    blocks = F.ceil(F.col("in_bucket") / block).cast("int")
    own = F.pmod(F.xxhash64("row"), F.ceil(F.col("in_bucket") / block)).cast("int")
    cells = (seen.join(fresh.hint("merge"), ["run", "bucket"]).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("row", "copies", "run", "bucket", "met", "block", F.least("block", "other").alias("low_block"),
                     F.greatest("block", "other").alias("high_block")))
    sets = table.select("row", "shingles", "members").hint("merge")
    keys = ["run", "bucket", "low_block", "high_block"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, keys):
            if group.num_rows < 2:
                continue
            rows, copies = group["row"].to_numpy(), group["copies"].to_numpy()
            linked = compare([np.frombuffer(m, dtype="<u4") for m in group["members"].to_pylist()],
                             group["shingles"].to_numpy().astype(np.int64), similarity)
            np.fill_diagonal(linked, False)
            side = group["block"].to_numpy()
            if group["low_block"][0] != group["high_block"][0]:
                linked &= side[:, None] != side[None, :]
            root = _local_roots(linked)
            met = np.stack(group["met"].to_pylist())[:, :group["run"][0].as_py()]
            for r in range(met.shape[1]):
                linked &= (met[:, None, r] != met[None, :, r]) | (met[:, None, r] == 0)
            links = linked @ copies
            out = (links > 0) | (root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(rows[out]), pa.array(links[out].astype(np.int64)),
                                              pa.array(rows[root][out])], ["row", "links", "other"])

    found = stored(map_batches(cells.join(sets, "row").repartition(*keys).sortWithinPartitions(*keys),
                               link, "row long, links long, other long"), "links")
    roots = components(found.where("row <> other").select(F.greatest("row", "other").alias("high"),
                                                          F.least("row", "other").alias("low")))
    counts = found.groupBy("row").agg(F.sum("links").alias("links"))
    rooted = stored(nodes.join(roots, F.col("row") == F.col("node"), "left").join(counts, "row", "left").select(
        "set_key", "first_id", F.coalesce("root", "row").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "rooted")
    classes = stored(rooted.groupBy("root").agg(F.min("first_id").alias("class_id")), "classes")
    by_set = stored(rooted.join(classes, "root").select("set_key", "class_id", "n_links"), "set-classes")
    alone = table.where("shingles = 0").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return (table.where("shingles > 0").select("doc_id", "set_key").join(by_set, "set_key")
            .select("doc_id", "class_id", "n_links").unionByName(alone))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents with the smallest id of their class, unchanged; rows without an id stay."""
    kept = near_duplicates(documents).where("doc_id = class_id").select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi").unionByName(documents.where("doc_id IS NULL"))
