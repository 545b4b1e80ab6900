"""Mix sources to target weights by upsampling or downsampling documents, without Python UDFs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm.corpus import read_documents, unique_column_name
from curbside.operators.joins import join_nulls_equal
from curbside.session import interim, materialize

MIX_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
    FROM documents
), sources AS (
    SELECT source, CAST(sum(size) AS BIGINT) AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (1.5 * sum(source_size) OVER () - coalesce(2 * sum(source_size) OVER smaller, 0))
           / (sum(weight) OVER () - coalesce(sum(weight) OVER smaller, 0)) AS level
    FROM sources
    WINDOW smaller AS (ORDER BY source_size / weight, source
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT doc_id, size, source_size,
       CAST(least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS DOUBLE) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. Returns 0 for null."""
    return F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (3, 1, 2)) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by code point, nulls last.

    Sources can have high cardinality (e.g. crawl hosts), so they are ranked per range partition.
    """
    order = F.asc_nulls_last("source")
    partitioned = docs.select("source").distinct().repartitionByRange(order)
    sources = materialize(
        partitioned.withColumn("part", F.spark_partition_id()), "sources"
    )
    partition_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets = (
        sources.groupBy("part").count().select("part", partition_offset.alias("before"))
    )
    rank = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = F.lit([float(weight) for weight in cycle])[rank % len(cycle)]
    return sources.join(offsets, "part").select("source", weight.alias("weight"))


def repetition_rates(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_share: float = 1.5,
    max_epochs: float = 2.0,
) -> DataFrame:
    """Return ``source``, ``source_size``, ``target`` and ``rate`` (target / size) for each source.

    A budget of ``budget_share`` times the total ``size`` is allocated in proportion to ``weights``.
    Each target is capped at ``max_epochs`` times its source's size. The excess is redistributed by
    weight, or left unallocated once all sources are capped. Null is treated as a regular source.
    Sources with no positive weight or no tokens get rate 0; duplicate weight entries are summed.
    """
    source_sizes = docs.groupBy("source").agg(
        F.zeroifnull(F.sum(size)).alias("source_size")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    with interim(docs.sparkSession) as store:
        sources = store(
            join_nulls_equal(
                source_sizes, source_weights, ["source"], "left"
            ).withColumns(
                {
                    "weight": F.greatest("weight", F.lit(0.0)),
                    "cap": F.col("source_size") * float(max_epochs),
                }
            )
        )
        target = F.least(
            "cap", F.col("weight") * _solve_tokens_per_weight(sources, budget_share)
        )
        rate = F.zeroifnull(F.try_divide(target, "source_size"))
        rates = sources.select(
            "source", "source_size", target.alias("target"), rate.alias("rate")
        )
        return materialize(rates, "rates")


def _solve_tokens_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Solve for tokens per unit weight by water-filling, until no more sources reach their cap."""
    tokens_per_weight = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * tokens_per_weight
        capped_tokens = F.sum(F.when(is_capped, F.col("cap")).otherwise(0))
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        estimate_expr = F.try_divide(
            F.sum("source_size") * budget_share - capped_tokens, uncapped_weight
        )
        next_estimate = sources.agg(estimate_expr).first()[0]
        if next_estimate is None or next_estimate <= tokens_per_weight:
            return tokens_per_weight
        tokens_per_weight = next_estimate


def repeat_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit floor(rate) copies of each document, plus one more with probability ``rate % 1``.

    Columns are unchanged. Sampling uses a hash of ``seed`` and ``doc_id``, not the text, so it is
    deterministic across reruns and task retries, and rows with equal or null ids get the same draw.
    Spark broadcasts ``rates`` if it is small enough and otherwise splits skewed sources.
    """
    source_col, rate_col, copy_col = (
        unique_column_name(docs, name) for name in ("source", "rate", "copy")
    )
    rate_lookup = rates.select(
        F.col("source").alias(source_col), F.col("rate").alias(rate_col)
    )
    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(
        1 << 53
    )
    n_copies = (
        F.floor(rate_col) + (uniform_draw < F.col(rate_col) % 1).cast("int")
    ).cast("int")
    return (
        docs.join(rate_lookup, F.col("source").eqNullSafe(F.col(source_col)))
        .withColumn(
            copy_col, F.explode(F.when(n_copies > 0, F.sequence(F.lit(1), n_copies)))
        )
        .drop(source_col, rate_col, copy_col)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled (``taken``) per document for a 150% corpus budget and a two-epoch cap."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    doc_sizes = materialize(docs, "sizes")
    rates = repetition_rates(doc_sizes, cyclic_weights(doc_sizes), F.col("size"))
    samples_by_doc = repeat_documents(doc_sizes, rates).groupBy("doc_id")
    sample_totals = samples_by_doc.agg(
        F.sum("size").alias("taken"), F.count("*").alias("copies")
    )
    return (
        join_nulls_equal(doc_sizes, rates, ["source"])
        .join(sample_totals, "doc_id", "left")
        .fillna(0, ["taken", "copies"])
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    )
