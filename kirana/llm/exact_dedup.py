"""Exact duplicates: texts that are equal once white space is deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.shared import read_table, stored

#: Characters deleted before texts are compared: space, tab, line feed, vertical tab, form feed, return.
IGNORED = " \t\n\x0b\x0c\r"


def without_spaces(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), IGNORED, "")


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the copy that stays of its group.

    Documents are grouped by a 128-bit hash of the normalised text *and* the
    text itself, so a hash collision cannot join different texts; repeated
    copies are already combined on the map side and a hot group reaches the
    shuffle as one row per task.  The longest original text stays, then the
    smallest id.  The groups are then joined to the documents' fingerprints;
    that join has one narrow row per document and its hot groups are split by
    the adaptive skew join.

    Null texts count as empty, and empty texts are copies of each other.  A
    null id stays only where its group has no other longest text; rows that
    repeat an id are separate copies.  Other columns are ignored.  An empty
    table gives an empty result.
    """
    rows = documents.select(F.col(id_col).alias("doc_id"),
                            F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
                            without_spaces(F.col(text_col)).alias("normalised"))
    fingerprint = F.unhex(F.md5("normalised")).alias("content_hash")
    # structs compare field by field: longest first, ids before null, then the smallest id
    rank = F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"))
    groups = (rows.groupBy(fingerprint, "normalised")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min(rank).alias("first"))
              .select("content_hash", F.sha2("normalised", 256).alias("text_sha256"),
                      F.col("first.doc_id").alias("keep_id"), "group_size"))
    prints = rows.select("doc_id", fingerprint, F.sha2("normalised", 256).alias("text_sha256"))
    return (prints.join(stored(groups, "exact-groups"), ["content_hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of the copy that stays, its group's size and the text's digest."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def keep_one_copy(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that stay of their group of copies, unchanged.

    Rows are matched by id and digest, nulls included, and a row repeated
    with its id stays once.
    """
    kept = exact_duplicates(documents).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_digest")).distinct()
    named = documents.toDF(*[f"c{i}" for i in range(len(documents.columns))])  # no name can clash with the digest's
    doc_id, text = (named[f"c{documents.columns.index(c)}"] for c in ("doc_id", "text"))
    digest = F.sha2(without_spaces(text), 256)
    rows = named.withColumn("digest", digest).join(
        kept, doc_id.eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest")), "left_semi")
    return (rows.dropDuplicates([f"c{documents.columns.index('doc_id')}", "digest"]).drop("digest")
            .toDF(*documents.columns))
