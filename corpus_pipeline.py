"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.llm import exact_dedup, near_duplicates, packing, pii, quality
from kirana.llm.shared import read_table, stored

#: Each stage takes (spark, documents, folder of tables); all but the last return documents with the same columns.
STAGES = [
    ("quality classifier", quality.keep_good_documents),
    ("exact dedup", exact_dedup.keep_one_copy),
    ("n-gram Jaccard join", near_duplicates.keep_one_of_each),
    ("PII", pii.redact_documents),
    ("packing", packing.pack_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each one's result is written before the next reads it."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
