"""Pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory that also holds
the labels and the benchmark. Every stage except the last preserves the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.corpus import read_benchmark, read_documents, read_labels
from curbside.llm.decontamination import remove_overlaps
from curbside.llm.mixing import (
    cyclic_weights,
    repeat_documents,
    repetition_rates,
    word_count,
)
from curbside.llm.near_duplicates import drop_near_duplicates
from curbside.llm.quality import filter_high_quality, train_quality_model
from curbside.llm.token_store import load_word_encoder, write_tokens
from curbside.session import materialize, create_scratch_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels and drop the documents it rejects."""
    return filter_high_quality(
        docs, train_quality_model(docs, read_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    cleaned_df = remove_overlaps(docs, read_benchmark(spark, sf_dir))
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *docs.columns
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its share of 150% of the total word count; copies keep their ID."""
    rates = repetition_rates(docs, cyclic_weights(docs), word_count())
    return repeat_documents(docs, rates)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token store to ``output`` or a scratch directory and return its checksums."""
    output_dir = output or create_scratch_dir(spark, "tokens")
    return write_tokens(docs, load_word_encoder(), output_dir).checksums()


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages in order, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return materialize(encode(spark, docs, sf_dir, output), "token_output")
