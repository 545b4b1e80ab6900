"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a SetSketch per document, and deduplicate identical shingle sets to one representative.
2. Assign the representatives to LSH buckets by banding the sketch registers.
3. Compare each with its *centre*, the highest-centrality document that shares a bucket with it.
   This connects a dense cluster of any size with one comparison per member.
4. Compare all other pairs that share a bucket in bounded-size tiles, so no candidate is skipped
   and no bucket has to fit in one task. Documents whose centres have the same centre form a
   *family*, whose pairs are compared once rather than in each of the many buckets they share.

Each comparison filters on the joint likelihood of the two sketches, then verifies the match on the
full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from curbside.llm.corpus import read_texts, unique_column_name
from curbside.llm.set_sketch import SetSketch
from curbside.llm.similarity import SimilarityConfig, to_star_edges
from curbside.llm.tasks import Batches, Columns, map_groups, map_tasks, slices
from curbside.operators.graphs import connected_components
from curbside.operators.joins import join_aggregate
from curbside.session import Materializer, interim, materialize

# Approximate number of shingles per tile side. Each set counts as at least _MIN_WEIGHT shingles.
TILE_SHINGLES = 1 << 20
_MIN_WEIGHT = 1 << 11
_LINKS_PER_PART = 1 << 20
_EDGE_SCHEMA = "a long, b long"


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component.

    Words are split on ASCII whitespace. A text shorter than the shingle size yields one shingle.
    Null or blank texts yield none and, like rows with a null id, never match. Rows that share an
    id are treated as one document, which can match through any of their texts. Other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with interim(docs.sparkSession) as store:
        all_sketches = store(_compute_sketches(texts, similarity))
        valid_sketches = all_sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        representative = F.min(F.struct("doc_id", "n_shingles", "registers")).alias(
            "first"
        )
        unique_sketches = store(
            valid_sketches.groupBy("set_id")
            .agg(representative)
            .select("set_id", "first.*")
        )
        members = store(_bucket_members(unique_sketches, similarity))
        shingle_sets = store(_candidate_shingle_sets(texts, members, similarity))

        def find_edges(tiles: DataFrame) -> DataFrame:
            with_sketches = tiles.join(unique_sketches.drop("set_id"), "doc_id")
            schema = "tile long, doc_id long, partners array<long>"
            candidates = map_groups(
                with_sketches, ["tile", "band"], similarity.likely_pairs, schema
            )
            with_shingles = candidates.join(shingle_sets, "doc_id")
            return map_groups(
                with_shingles, ["tile"], similarity.confirmed_links, _EDGE_SCHEMA
            )

        centres = store(_assign_centres(members))
        centre_edges = store(find_edges(_central_pairs(centres)))
        candidate_groups = store(
            _build_candidate_groups(members, centres, centre_edges)
        )
        remaining_edges = find_edges(
            _build_comparison_tiles(candidate_groups, tile_shingles, store)
        )
        with_representative = valid_sketches.join(
            unique_sketches.selectExpr("set_id", "doc_id AS original"), "set_id"
        )
        exact_match_edges = with_representative.select("doc_id", "original").filter(
            "doc_id != original"
        )
        edges = store(centre_edges.union(remaining_edges).union(exact_match_edges))

        component_id = F.coalesce("component", "doc_id")
        result = all_sketches.join(
            _find_components(edges), F.expr("doc_id = node"), "left"
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the smallest id in each cluster."""
    duplicate_id_col = unique_column_name(docs, "dropped_id")
    duplicates = (
        find_near_duplicates(docs, similarity)
        .filter("NOT kept")
        .select("doc_id")
        .toDF(duplicate_id_col)
    )
    return docs.join(
        duplicates.hint("shuffle_hash"),
        F.col("doc_id") == F.col(duplicate_id_col),
        "left_anti",
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[Columns]:
        sketch = SetSketch(similarity.bands * similarity.band_registers)
        for batch in slices(batches):
            shingle_sets = similarity.shingle_sets(batch["text"])
            registers = [sketch.of(shingles).tobytes() for shingles in shingle_sets]
            set_ids = [*map(xxh3_128_digest, shingle_sets)]
            yield [batch["doc_id"], set_ids, [*map(len, shingle_sets)], registers]

    schema = "doc_id long, set_id binary, n_shingles long, registers binary"
    return map_tasks(texts, sketch_batches, schema)


def _bucket_members(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of each LSH bucket that holds more than one document.

    A document's ``centrality`` is the total size of its shared buckets.
    """
    band_width = similarity.band_registers
    band_values = F.substring("registers", F.col("band") * band_width + 1, band_width)
    banded = sketches.withColumn(
        "band", F.explode(F.lit([*range(similarity.bands)]))
    ).select(
        F.xxhash64("band", band_values).alias("bucket"), "band", "doc_id", "n_shingles"
    )
    shared_buckets = banded.groupBy("bucket").count().filter("count > 1")
    return (
        join_aggregate(banded, shared_buckets.hint("shuffle_hash"), "bucket")
        .withColumn("centrality", F.sum("count").over(Window.partitionBy("doc_id")))
        .drop("count")
    )


def _candidate_shingle_sets(
    texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` for the documents that share a bucket with another document."""

    def shingle_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches):
            yield [
                batch["doc_id"],
                [
                    shingles.tobytes()
                    for shingles in similarity.shingle_sets(batch["text"])
                ],
            ]

    candidate_texts = texts.join(
        members.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "semi"
    )
    return map_tasks(candidate_texts, shingle_batches, "doc_id long, shingles binary")


def _assign_centres(members: DataFrame) -> DataFrame:
    """Assign each document the highest-centrality member of its buckets, possibly itself."""
    bucket_centres = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "doc_id")).alias("best")
    )
    return (
        join_aggregate(members, bucket_centres, "bucket")
        .groupBy("doc_id")
        .agg(
            F.max("best")["doc_id"].alias("centre"),
            F.max("n_shingles").alias("n_shingles"),
        )
    )


def _central_pairs(centres: DataFrame) -> DataFrame:
    """Build one tile per (document, centre) pair, excluding self-pairs."""
    stack_expr = "stack(2, doc_id, true, centre, false) AS (doc_id, is_left)"
    pairs = centres.filter("doc_id != centre").selectExpr("doc_id AS tile", stack_expr)
    return pairs.selectExpr("*", "0 AS band", "doc_id AS kin", "is_left AS is_outsider")


def _build_candidate_groups(
    members: DataFrame, centres: DataFrame, centre_edges: DataFrame
) -> DataFrame:
    """Return the LSH buckets plus one extra bucket per family.

    Documents with the same ``kin`` value are not compared within a bucket. In an LSH bucket,
    ``kin`` is the family id. In a family bucket, documents that matched the same centre share it.
    """
    is_centre_edge = F.expr(
        "a = greatest(doc_id, centre) AND b = least(doc_id, centre)"
    )
    families = centres.join(
        centres.selectExpr("doc_id AS centre", "centre AS family"), "centre"
    )
    family_buckets = families.join(centre_edges, is_centre_edge, "left").selectExpr(
        "xxhash64(family) AS bucket",
        "0 AS band",
        "doc_id",
        "n_shingles",
        "nvl2(a, centre, doc_id) AS kin",
    )
    lsh_buckets = members.join(families.selectExpr("doc_id", "family AS kin"), "doc_id")
    return family_buckets.unionByName(lsh_buckets.drop("centrality"))


def _build_comparison_tiles(
    candidate_groups: DataFrame, tile_shingles: int, store: Materializer
) -> DataFrame:
    """Split each bucket's comparisons into bounded-size tiles.

    The tiles pair documents outside the largest ``kin`` group (left) with the whole bucket (right).
    """
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT))
    bucket_splits = (
        candidate_groups.groupBy("bucket", "kin")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max_by("kin", "weight").alias("largest"),
            F.ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias(
                "left_parts"
            ),
            F.ceil(F.sum("weight") / tile_shingles).alias("right_parts"),
        )
        .filter("left_parts > 0")
    )
    sides = F.when(F.col("is_outsider"), F.lit([True, False])).otherwise(F.lit([False]))
    salt = F.pmod(F.xxhash64("doc_id"), F.expr("IF(is_left, left_parts, right_parts)"))
    opposite_salts = F.sequence(
        F.lit(0), F.expr("IF(is_left, right_parts, left_parts) - 1")
    )
    tile_coords = F.when(F.col("is_left"), F.array(salt, "other")).otherwise(
        F.array("other", salt)
    )
    return (
        candidate_groups.join(store(bucket_splits), "bucket")
        .withColumn("is_outsider", F.expr("kin != largest"))
        .withColumn("is_left", F.explode(sides))
        .withColumn("other", F.explode(opposite_salts))
        .withColumn("tile", F.xxhash64("bucket", tile_coords))
        .select("tile", "band", "doc_id", "kin", "is_left", "is_outsider")
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of ``edges``.

    Bounded-size partitions are first reduced to star graphs, which saves join iterations.
    """
    num_partitions = max(1, math.ceil(edges.count() / _LINKS_PER_PART))
    partitioned_edges = edges.withColumn(
        "part", F.pmod(F.xxhash64("a"), F.lit(num_partitions))
    )
    star_edges = map_groups(
        partitioned_edges,
        ["part"],
        lambda group: to_star_edges(group["a"], group["b"]),
        _EDGE_SCHEMA,
    )
    return connected_components(star_edges)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all documents using two-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(
        read_texts(spark, data_dir), SimilarityConfig(shingle_words=2)
    )
