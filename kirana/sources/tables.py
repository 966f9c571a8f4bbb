"""Read the source tables of a folder of Parquet files under declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.schemas import TABLES
from kirana.sources.paths import path_exists


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def require_tables(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Fail up front, naming every missing input rather than the first."""
    missing = [n for n in names if not path_exists(spark, table_path(folder, n))]
    if missing:
        raise FileNotFoundError(
            f"missing input tables in {folder}: {', '.join(missing)}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table, read with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    require_tables(spark, folder, list(names))
    return [read_table(spark, folder, n) for n in names]
