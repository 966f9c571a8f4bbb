"""Text quality from labelled examples: nearest-neighbour voting in a latent semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.shared import free_name, map_batches, read_table, small_batches

#: Buckets for each of the two term families: character trigrams and their shapes.
BUCKETS = 2048


@lru_cache(1)
def _symbols() -> tuple[np.ndarray, np.ndarray]:
    """For every code point up to U+FFFF a folded letter, and its shape: letter case, digit or the sign itself."""
    folded, shape = np.arange(1 << 16, dtype=np.uint32), np.arange(1 << 16, dtype=np.uint32)
    for code in range(1 << 16):
        c = chr(code)
        if c.isalnum():
            folded[code] = ord(c.lower()[0])
            shape[code] = 1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else 4
    return folded, shape


def term_counts(texts: list[str]) -> np.ndarray:
    """Damped counts of hashed terms, a row per text; texts under three characters have none."""
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    row = np.repeat(np.arange(len(texts), dtype=np.int64), sizes)
    out = []
    for table in _symbols():
        s = table[np.minimum(codes, 0xFFFF)]
        mixed = (s[:-2] * np.uint32(0x9E3779B1) ^ s[1:-1] * np.uint32(0x85EBCA77) ^ s[2:] * np.uint32(0xC2B2AE3D))
        mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(21)
        inside = row[:-2] == row[2:]
        cells = row[:-2][inside] * BUCKETS + mixed[inside]
        out.append(np.bincount(cells, minlength=len(texts) * BUCKETS).reshape(len(texts), BUCKETS))
    return np.log1p(np.concatenate(out, axis=1)).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass(frozen=True)
class QualityModel:
    """What every task gets: term weights, the latent axes and the labelled vectors (a few MB at most)."""

    weights: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def score(self, texts: list[str]) -> np.ndarray:
        """Share of label 1 among the most similar examples, weighted by cosine; texts without terms get the prior."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(texts), prior)
        cosine = _unit(_unit(term_counts(texts) * self.weights) @ self.axes) @ self.examples.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        votes = np.maximum(np.take_along_axis(cosine, near, axis=1), 0).astype(np.float64) ** 4
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-30), prior)


def fit_quality(documents: DataFrame, labels: DataFrame, max_examples: int = 2048, rank: int = 64,
                neighbours: int = 25) -> QualityModel:
    """Latent semantic vectors of at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id, quality``; the sample is the labelled ids with
    the smallest hashes, so it is the same on every run.  Only the sampled
    documents' term counts come to the driver (8 KB each).  Rows with a null
    id or label are not used; without any labels every score is 0.5.
    """
    sample = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", max_rows=256):
            counts = term_counts([t or "" for t in batch.column(1).to_pylist()]).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tobytes() for c in counts], pa.binary())],
                                             ["quality", "counts"])

    chosen = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    rows = map_batches(chosen.select(F.col("quality").cast("int"), "text"), count,
                       "quality int, counts binary").collect()
    if not rows:
        empty = np.zeros((0, rank), dtype=np.float32)
        return QualityModel(np.zeros(2 * BUCKETS, np.float32), empty, empty, np.zeros(0), neighbours)
    counts = np.stack([np.frombuffer(r.counts, dtype=np.float16) for r in rows]).astype(np.float32)
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    terms = _unit(counts * weights)
    values, vectors = np.linalg.eigh(terms @ terms.T)  # singular vectors from the smaller side
    top = np.argsort(-values)[:min(rank, int((values > 1e-6).sum()) or 1)]
    axes = terms.T @ (vectors[:, top] / np.sqrt(np.maximum(values[top], 1e-6)))
    return QualityModel(weights, axes.astype(np.float32), _unit(terms @ axes).astype(np.float32),
                        np.array([r.quality for r in rows], dtype=np.float64), neighbours)


def with_quality(documents: DataFrame, model: QualityModel, out: str, text_col: str = "text") -> DataFrame:
    """``documents`` with the new column ``out``: every text's score from 0 to 1, higher for better text.

    All rows and columns stay; null texts count as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col, max_rows=512):
            scores = shared.value.score([t or "" for t in batch.column(place).to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, out])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return map_batches(documents, score, f"{schema}, `{out}` double")


def held_out(doc_id: str = "doc_id"):
    """A quarter of the ids, by hash, whose labels are only for measuring."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, learnt without the held-out labels."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(documents, read_table(spark, folder, "labels").where(~held_out()))
    return with_quality(documents, model, "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def keep_good_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents whose text scores at least 0.7, unchanged."""
    model = fit_quality(documents, read_table(spark, folder, "labels").where(~held_out()))
    out = free_name(documents, "quality_score")
    return with_quality(documents, model, out).where(F.col(out) >= 0.7).drop(out)
