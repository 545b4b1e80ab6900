"""Readers for the tables in a corpus directory, and column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the doc_id and text of every document."""
    return read_documents(spark, data_dir).select("doc_id", "text")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels (doc_id, quality, toxic) of the annotated documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (item_id, text) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``doc_id`` hashes to ``fold`` (CRC-32 of its string form). False for nulls."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def bounded_sample(df: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """Sample the ``limit`` rows with the lowest ``key`` hashes, or all rows if there are fewer.

    Rows with high hashes are filtered out map-side, so few reach the final task.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 11) / float(
        1 << 53
    )
    threshold = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(hash_fraction < threshold)
        .orderBy(hash_fraction, *df.columns)
        .limit(limit)
    )


def apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to filter rows or rewrite ``text``, adding or changing no other column."""
    packed = docs.select("text", F.struct(*docs.drop("text").columns).alias("others"))
    return transform(packed).select("text", "others.*").select(*docs.columns)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
