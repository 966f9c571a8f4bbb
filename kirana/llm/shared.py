"""Helpers the corpus operators share: tables in, stored intermediates, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from kirana.session import run_dir, ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    Cuts the lineage, fixes anything computed at random or by partition, and
    gives the planner real sizes to choose joins by.
    """
    path = run_dir(df.sparkSession, name) + "/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, each: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package made importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(each, schema)


def small_batches(batches: Iterator[pa.RecordBatch], column: str,
                  max_bytes: int = 4 << 20, max_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Slices whose ``column`` holds at most ``max_bytes`` of text (a longer text comes alone)."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            stop = min(stop, start + max_rows)
            yield batch.slice(start, stop - start)
            start = stop


def slice_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice from one start to the next: the sum of hashes of its characters and places."""
    mixed = codes.astype(np.uint64) << np.uint64(32)
    mixed += np.arange(len(codes), dtype=np.uint64)
    mixed -= np.repeat(starts.astype(np.uint64), np.diff(starts, append=len(codes)))
    for factor in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93):
        mixed *= np.uint64(factor)
        mixed ^= mixed >> np.uint64(32)
    return np.add.reduceat(mixed, starts)


def list_array(flat: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """One list per row from the concatenated values and each row's number of them."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``name_1, name_2, ...`` that no column of ``df`` has in any case."""
    taken, out, n = {c.lower() for c in df.columns}, name, 0
    while out.lower() in taken:
        n += 1
        out = f"{name}_{n}"
    return out


def key_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, one table at a time, from batches sorted by ``keys`` (non-null numbers)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows, dtype=bool)
        for name, column in zip(keys, columns):
            changed[1:] |= column[1:] != column[:-1]
            changed[0] |= bool(held) and held[-1][name][-1].as_py() != column[0]
        cuts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        for i, (start, stop) in enumerate(zip(cuts, cuts[1:])):
            if i and held:
                yield pa.Table.from_batches(held)
                held = []
            if stop > start:
                held.append(batch.slice(start, stop - start))
    if held:
        yield pa.Table.from_batches(held)
