"""Questions about paths that any store Spark can read answers: local, file: URIs, HDFS, object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    store, where = _file_system(spark, path)
    return store.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    store, where = _file_system(spark, path)
    return store.exists(where) and store.getFileStatus(where).isDirectory()


def make_folder(spark: SparkSession, path: str) -> None:
    store, where = _file_system(spark, path)
    store.mkdirs(where)


def folder_numbers(spark: SparkSession, path: str, key: str) -> list[int]:
    """The numbers ``N`` of the folders ``key=N`` in ``path`` that a finished job wrote, or that hold such folders."""
    store, where = _file_system(spark, path)
    if not store.exists(where):
        return []
    found = []
    for status in store.listStatus(where):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{key}="):
            inner = [s.getPath().getName() for s in store.listStatus(status.getPath())]
            if "_SUCCESS" in inner or any("=" in n for n in inner):
                found.append(int(name.partition("=")[2]))
    return found


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The path itself if it is a file, else the files in the folder that hold data."""
    store, where = _file_system(spark, path)
    if not store.getFileStatus(where).isDirectory():
        return [path]
    files = [s.getPath() for s in store.listStatus(where) if not s.isDirectory()]
    return sorted(f.toString() for f in files if not f.getName().startswith(("_", ".")))


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a UTF-8 file, without a byte-order mark."""
    store, where = _file_system(spark, path)
    java = spark.sparkContext._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(store.open(where), "UTF-8"))
    try:
        return (reader.readLine() or "").lstrip("\ufeff")
    finally:
        reader.close()
