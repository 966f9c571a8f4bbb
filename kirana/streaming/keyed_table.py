"""A stored table with one current row per key, which each micro-batch updates for the keys it changed.

The table consists of folders ``whole_at=G/batch_id=N``.  Batch ``N`` writes
the current rows of the keys it changed; every so many batches all rows are
written, which starts a new ``G``, and the last ``G`` alone is the table.  A
batch that is run again after a failure replaces its own folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.sources.paths import folder_numbers

#: A reader combines the rows of this many batches at most.
BATCHES_PER_WHOLE = 20


def _latest(spark: SparkSession, path: str, before: int | None) -> tuple[int, list[int]] | None:
    """The last complete start of the table and the batches since, of those before a given one."""
    for start in sorted(folder_numbers(spark, path, "whole_at"), reverse=True):
        batches = [n for n in folder_numbers(spark, f"{path}/whole_at={start}", "batch_id") if before is None or n < before]
        if start in batches:
            return start, sorted(batches)
    return None


def _rows(spark: SparkSession, path: str, schema: str, start: int, batches: list[int]) -> DataFrame:
    """The latest row of every key (the schema's first column) in the given batches."""
    folder = f"{path}/whole_at={start}"
    written = (spark.read.schema(f"{schema}, batch_id long").option("basePath", folder)
               .parquet(*[f"{folder}/batch_id={n}" for n in batches]))
    key, *values = written.columns[:-1]
    return written.groupBy(key).agg(F.max_by(F.struct(*values), "batch_id").alias("row")).select(key, "row.*")


def current_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table as it is now; ``schema`` starts with the key."""
    last = _latest(spark, path, None)
    return _rows(spark, path, schema, *last) if last else spark.createDataFrame([], schema)


def update_rows(changes: DataFrame, path: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge a micro-batch's rows with the current ones of the same keys and write the result.

    ``changes`` has one row per key (its first column) in the table's schema.
    ``merge`` makes one row per key from rows of which at most two share a key.
    """
    spark, key = changes.sparkSession, changes.columns[0]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changes.schema.fields)
    last = _latest(spark, path, batch_id)
    start = last[0] if last and len(last[1]) < BATCHES_PER_WHOLE else batch_id
    new = changes
    if last:
        before = _rows(spark, path, schema, *last)
        if start != batch_id:
            changed = changes.select(F.col(key).alias("_changed"))
            before = before.join(changed, F.col(key).eqNullSafe(F.col("_changed")), "left_semi")
        new = merge(before.unionByName(changes))
    new.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in changes.schema.fields]) \
        .write.mode("overwrite").parquet(f"{path}/whole_at={start}/batch_id={batch_id}")
