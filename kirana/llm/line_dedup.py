"""Boilerplate lines: lines that many different sites repeat are removed from documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.shared import read_table, stored


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def boilerplate_lines(lines: DataFrame, min_sites: int, margin: float = 0.25) -> DataFrame:
    """``line_hash`` of every line found on at least ``min_sites`` distinct sites.

    HyperLogLog sketches of the sites merge per line during aggregation.
    Lines whose estimate is within ``margin`` of the threshold (far beyond
    the sketch's error) are counted exactly; the others are decided by it.
    """
    spread = stored(lines.where("site IS NOT NULL").groupBy("line_hash")
                    .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", 12)).alias("sites"))
                    .where(F.col("sites") >= min_sites * (1 - margin)), "line-spread")
    near = spread.where(F.col("sites") <= min_sites * (1 + margin)).select("line_hash")
    exact = (lines.where("site IS NOT NULL").join(near, "line_hash", "left_semi").distinct()
             .groupBy("line_hash").count().where(F.col("count") >= min_sites).select("line_hash"))
    sure = spread.where(F.col("sites") > min_sites * (1 + margin)).select("line_hash")
    return stored(sure.unionByName(exact), "boilerplate")


def without_boilerplate(documents: DataFrame, site_col: str = "source", min_sites: int = 10,
                        min_chars: int = 1) -> DataFrame:
    """``doc_id, n_lines, n_removed, text`` of every document after boilerplate lines are cut.

    Lines are compared without outer white space; empty ones and those under
    ``min_chars`` characters are kept.  Documents without
    a site do not count towards a line's spread but are cleaned like the
    rest.  A null text has one empty line and becomes empty.  Rows that repeat an
    id and text are cleaned alike; other columns are ignored.  The flags of a
    document's lines are joined to it by id and a hash of its text.
    """
    rows = documents.select("doc_id", F.col(site_col).cast("string").alias("site"), "text",
                            F.xxhash64("doc_id", "text").alias("text_key"))
    lines = (rows.select("text_key", "site", F.posexplode(_lines("text")).alias("line_no", "line"))
             .withColumn("line", F.btrim("line", F.lit(" \t\r\f\v"))).where(F.length("line") >= max(1, min_chars))
             .select("text_key", "site", "line_no", F.unhex(F.md5("line")).alias("line_hash")))
    boilerplate = boilerplate_lines(lines.select("site", "line_hash"), min_sites)
    cut = (lines.join(boilerplate, "line_hash", "left_semi").groupBy("text_key")
           .agg(F.collect_set("line_no").alias("cut")))
    # positions to one flag per line, so that filtering stays linear in the number of lines
    marked = rows.join(cut, "text_key", "left").withColumn("lines", _lines("text")).withColumn(
        "flags", F.when(F.col("cut").isNotNull(), _flags(F.array_sort("cut"), F.size("lines"))))
    kept = F.when(F.col("flags").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line, i: F.substring(F.col("flags"), i + 1, F.lit(1)) == "0"))
    return marked.select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                         F.coalesce(F.size("cut"), F.lit(0)).cast("long").alias("n_removed"),
                         F.array_join(kept, "\n").alias("text"))


def _flags(cut: Column, size: Column) -> Column:
    """A text of one 0 or 1 per line, from the sorted positions of the lines to cut."""
    gaps = F.transform(cut, lambda at, i: F.concat(F.repeat(F.lit("0"), (at - F.when(i > 0, F.get(cut, i - 1)).otherwise(-1) - 1).cast("int")), F.lit("1")))
    return F.rpad(F.array_join(gaps, ""), size, F.lit("0"))


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that ten or more sources share."""
    return without_boilerplate(read_table(spark, folder, "documents"))
