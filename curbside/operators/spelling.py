"""Fuzzy matching of misspelled names against a reference list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.text import normalize_name


def fuzzy_match_name(
    df: DataFrame, name_col: str, names: DataFrame, max_distance: int
) -> DataFrame:
    """Add the best match from single-column ``names`` as ``nearest``, with its edit ``distance``.

    Matching ignores case and surrounding spaces, and ties go to the name that sorts first. Both
    columns are null if no name is within ``max_distance``. ``df`` must have no duplicate rows. Each
    edit changes the length by at most one, so only names of similar length are compared.
    """
    length = F.length(normalize_name("_name"))
    names_by_length = (
        names.toDF("_name")
        .distinct()
        .withColumn(
            "_length",
            F.explode(F.sequence(length - max_distance, length + max_distance)),
        )
    )
    distance = F.levenshtein(normalize_name(name_col), normalize_name("_name"))
    candidate = F.struct(distance.alias("distance"), F.col("_name").alias("nearest"))
    return (
        df.join(
            names_by_length,
            F.length(normalize_name(name_col)) == F.col("_length"),
            "left",
        )
        .groupBy(*df.columns)
        .agg(F.min(F.when(distance <= max_distance, candidate)).alias("_best"))
        .select(*df.columns, "_best.nearest", "_best.distance")
    )
