"""Exact top-k search over integer vectors with block-at-a-time pruning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.shared import map_batches, read_table, stored

#: Floating-point products are exact as long as sums stay below this.
EXACT = float(1 << 53)
#: Score of a place that no vector has taken yet.
NONE = np.iinfo(np.int64).min

#: Vectors of one pack: row numbers, ids, which of them are queries, and one integer row each.
Pack = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
PACK_SCHEMA = "dims int, number string, rows binary, ids binary, asked binary, matrix binary"


def _pack_row(rows: np.ndarray, ids: np.ndarray, asked: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    """A pack as one table row, its numbers in the narrowest type that holds them."""
    number = next(t for t in ("<i2", "<i4", "<i8") if np.iinfo(t).min <= matrix.min() and matrix.max() <= np.iinfo(t).max)
    values = [matrix.shape[1], number, *(a.tobytes() for a in (rows, ids, asked, matrix.astype(number)))]
    fields = [f.split() for f in PACK_SCHEMA.split(", ")]
    kinds = {"int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds[kind]) for v, (_, kind) in zip(values, fields)], [name for name, _ in fields])


def _unpack(dims: int, number: str, rows: bytes, ids: bytes, asked: bytes, matrix: bytes) -> Pack:
    return (np.frombuffer(rows, dtype="<i8"), np.frombuffer(ids, dtype="<i8"), np.frombuffer(asked, dtype=bool),
            np.frombuffer(matrix, dtype=number).reshape(-1, dims).astype(np.int64))


def _joined(packs: list[Pack]) -> Pack:
    width = max(p[3].shape[1] for p in packs)
    return (*(np.concatenate([p[i] for p in packs]) for i in range(3)),
            np.concatenate([np.pad(p[3], ((0, 0), (0, width - p[3].shape[1]))) for p in packs]))


def _vector_packs(vectors: DataFrame, pack_rows: int) -> DataFrame:
    """Up to ``pack_rows`` vectors of neighbouring ids in one row."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, pack_rows):
                rows, ids, asked, lists = batch.slice(at, pack_rows).columns
                sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                matrix = np.zeros((len(rows), int(sizes.max())), dtype=np.int64)
                matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.floor(256 * lists.flatten().to_numpy().astype(np.float64))
                yield _pack_row(rows.to_numpy(), ids.to_numpy(), asked.to_numpy(zero_copy_only=False).astype(bool), matrix)

    return stored(map_batches(vectors, pack, PACK_SCHEMA), "vector-packs")


def _query_packs(packs: DataFrame, query_rows: int) -> DataFrame:
    """The queries among the packed vectors, about ``query_rows`` in one row."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Pack] = []
        for batch in batches:
            for row in batch.to_pylist():
                pack = _unpack(**row)
                if pack[2].any():
                    held.append(tuple(part[pack[2]] for part in pack))
                while held and sum(len(p[0]) for p in held) >= query_rows:
                    whole = _joined(held)
                    yield _pack_row(*(part[:query_rows] for part in whole))
                    held = [tuple(part[query_rows:] for part in whole)] if len(whole[0]) > query_rows else []
        if held:
            yield _pack_row(*_joined(held))

    return stored(map_batches(packs, gather, PACK_SCHEMA), "query-packs")


class BestMatches:
    """The ``k`` best ``(score, id)`` of each query of a pack so far, best first."""

    def __init__(self, queries: Pack, k: int):
        self.rows, self.ids, _, self.queries = queries
        self.scores = np.full((len(self.rows), k), NONE, dtype=np.int64)
        self.found = np.full((len(self.rows), k), np.iinfo(np.int64).max, dtype=np.int64)

    def search(self, pack: Pack, block: int) -> None:
        """Score the queries against another pack, as far as its blocks can still bring a better match.

        The maximum (for negative weights the minimum) of every dimension in a
        block bounds any score there.  Each query visits blocks in the order of
        these sums and stops when the next bound is below its k-th score.
        """
        rows, ids, _, vectors = pack
        width, k = max(self.queries.shape[1], vectors.shape[1]), self.scores.shape[1]
        queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (self.queries, vectors))
        if float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width < EXACT:
            queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
        starts = np.arange(0, len(ids), block)
        highs, lows = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
        bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        for turn in range(len(starts)):
            chosen, kth = order[:, turn], self.scores[:, -1]
            # an equal bound can still bring a smaller id
            active = np.flatnonzero((kth == NONE) | (bounds[np.arange(len(queries)), chosen] >= kth))
            if not len(active):
                break
            for b in np.unique(chosen[active]):
                who, at = active[chosen[active] == b], slice(starts[b], starts[b] + block)
                scores = (queries[who] @ vectors[at].T).astype(np.int64)
                scores[self.rows[who][:, None] == rows[at][None, :]] = NONE
                scores = np.concatenate([self.scores[who], scores], axis=1)
                names = np.concatenate([self.found[who], np.broadcast_to(ids[at], (len(who), len(ids[at])))], axis=1)
                top = np.lexsort((names, -np.maximum(scores, NONE + 1)))[:, :k]
                self.scores[who], self.found[who] = np.take_along_axis(scores, top, 1), np.take_along_axis(names, top, 1)

    def result(self) -> pa.RecordBatch:
        real, k = self.scores != NONE, self.scores.shape[1]
        columns = [np.repeat(self.rows, k)[real.ravel()], np.repeat(self.ids, k)[real.ravel()], self.found[real], self.scores[real]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_row", "query_id", "vec_id", "score"])


def top_matches(vectors: DataFrame, asked: Column | str, k: int = 5, block: int = 256,
                pack_rows: int = 4096, query_rows: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest integer inner products of each query, ties to smaller ids.

    ``vectors`` has ``vec_id`` and ``embedding``; its rows that meet the
    condition ``asked`` are the queries.  A component x counts as
    floor(256 x).  Vectors are packed in blocks of neighbouring ids.  Every
    task keeps a part of the packs and lets packs of queries pass, each
    carrying its k-th scores from pack to pack; only the few best matches of a
    task are shuffled.

    Vectors that are null or empty, or hold a null or non-finite component,
    take no part, nor do rows without an id; a shorter vector has zeros behind
    it.  A row is never its own match, but other rows of its id are, as often
    as they occur, and every query row has matches of its own.  A query
    without candidates has no rows, and an empty table gives none.  Components
    must be small enough for a score to fit a long.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    condition = F.expr(asked) if isinstance(asked, str) else asked
    usable = (vectors.select(F.col("vec_id").cast("long"), "embedding", F.coalesce(condition, F.lit(False)).alias("asked"))
              .where(F.col("vec_id").isNotNull() & sound & (F.size("embedding") > 0))
              .repartitionByRange("vec_id").sortWithinPartitions("vec_id")
              .select(F.monotonically_increasing_id().alias("row"), "vec_id", "asked", "embedding"))
    packs = _vector_packs(usable, pack_rows)
    queries = _query_packs(packs, query_rows)
    width = len(queries.columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for i in range(batch.num_rows):
                values = [c[i].as_py() for c in batch.columns]
                if best is None or best.rows.tobytes() != values[2]:
                    if best is not None:
                        yield best.result()
                    best = BestMatches(_unpack(*values[:width]), k)
                best.search(_unpack(*values[width:]), block)
        if best is not None:
            yield best.result()

    # the stated queries against all vectors, pack by pack: both sides are read where they are stored
    passing = queries.toDF(*[f"query_{c}" for c in queries.columns]).hint("shuffle_replicate_nl").crossJoin(packs)
    best = map_batches(passing, search, "query_row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_matches(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0")
