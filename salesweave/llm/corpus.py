"""Readers for the corpus tables in a data directory, and helpers for joining results back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, ifnull, lit, struct, xxhash64

from salesweave.sources.formats import repartition_if_needed
from salesweave.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# The join key includes a hash of the text, so a duplicate or null id never gets another text's result.
DOCUMENT_KEYS = ("doc_id", "version")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_corpus_table(spark, data_dir, "documents"), by=["doc_id"]
    )


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read (doc_id, label) rows, where 1 marks a good document and 0 a bad one."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one label per document, ignoring null ids and labels other than 0 and 1. Conflicts resolve to 0."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    return valid_labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("label").alias("label")
    )


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select doc_id, text (empty if null) and `extra_cols`. Other columns are dropped to avoid name collisions."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        ifnull("text", lit("")).alias("text"),
        *extra_cols,
    )


def version() -> Column:
    return xxhash64(ifnull("text", lit(""))).alias("version")


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select DOCUMENT_KEYS and the whole `row` as a struct, which `select("row.*")` restores for any column names."""
    return docs.select("doc_id", version(), struct("*").alias("row"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo `num_folds`, equals `fold`. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
