"""Exact BM25 top-k batch search over a corpus. Queries may be entire documents.

Each task indexes the documents it reads, so no text is shuffled. Document frequencies and lengths
are aggregated across all shards to make scores comparable. Every query block is run against every
shard, and the per-shard results are merged into the global top k.

A first pass searches a few shards. Each query's k-th best score becomes its pruning threshold for
the remaining shards, which then fully score few documents and return even fewer.

Shards and query blocks are stored and joined in chunks. Spark holds about ten copies of a row
between the file scan and Python, many of them off-heap, so multi-megabyte rows must be avoided.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.block_max import Postings, QueryBlock, BM25Searcher, term_counts
from curbside.llm.corpus import read_texts
from curbside.llm.tasks import Batches, Columns, map_groups, map_tasks, slices
from curbside.operators.joins import join_aggregate
from curbside.operators.ranking import top_per_group
from curbside.session import interim, materialize, create_scratch_dir

_SHARD_SCHEMA = (
    "piece int, documents long, words long, terms array<long>, frequencies array<int>,"
    " postings binary"
)
_QUERY_BLOCK_SCHEMA = "block long, piece int, queries binary, floors map<long, double>"
_NUM_CHUNKS = 64
# Write each shard or query block as one file with one row group, so one task reads all its chunks.
_CHUNKED_WRITE_OPTIONS = {
    "maxRecordsPerFile": _NUM_CHUNKS,
    "parquet.block.size": 1 << 30,
    "parquet.page.size": 1 << 17,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}

# A query block and its score thresholds, keyed by query id.
QueryBlockWithThresholds = tuple[QueryBlock, dict[int, float]]


@dataclass(frozen=True)
class SearchIndex:
    """A sharded inverted index stored in ``folder``, with one Parquet file per shard."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str, shard_postings: int = 3 << 20
    ) -> SearchIndex:
        """Index every row with a non-null ``doc_id``, including duplicates.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
        Null and empty texts count as documents but never match. Extra columns are ignored.
        """

        def build_shards(batches: Batches) -> Iterator[Columns]:
            for shard in Postings.shards(slices(batches), shard_postings):
                yield from _serialize_shard(shard)

        shards = map_tasks(_select_docs_with_ids(docs), build_shards, _SHARD_SCHEMA)
        shards.write.options(**_CHUNKED_WRITE_OPTIONS).parquet(folder)
        return cls(docs.sparkSession, folder)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_terms: int = 1 << 20,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` hits.

        Each query has a ``doc_id`` and a ``text``, and every occurrence of a term counts. Rows that
        share an id form one query. Queries with a null id or no indexed terms have no matches.
        Scores have six decimal places, and ties are broken by the lower document id.
        """
        if k < 1:
            raise ValueError("k must be positive")
        shards = self.spark.read.schema(_SHARD_SCHEMA).parquet(self.folder)
        num_docs, num_words = shards.agg(F.sum("documents"), F.sum("words")).first()
        avg_doc_length = num_words / num_docs if num_words else 1.0

        def search_partition(batches: Batches) -> Iterator[Columns]:
            chunks = (chunk for batch in batches for chunk in batch.to_pylist())
            for _, shard_chunks in groupby(chunks, itemgetter("shard")):
                postings, query_blocks = _deserialize_shard_and_queries(shard_chunks)
                searcher = BM25Searcher(postings, avg_doc_length, k1, b)
                for block, thresholds in query_blocks:
                    doc_ids, scores = zip(*searcher.search(block, k, thresholds))
                    query_ids = np.repeat(block.ids, [*map(len, doc_ids)])
                    yield [query_ids, np.concatenate(doc_ids), np.concatenate(scores)]
                del searcher, postings

        def search_shards(selected_shards: DataFrame, blocks: DataFrame) -> DataFrame:
            # Each task reads one partition of each side from storage, with no shuffle or broadcast.
            named_shards = selected_shards.selectExpr(
                "_metadata.file_name AS shard", "piece", "postings"
            )
            tiles = named_shards.join(blocks.hint("shuffle_replicate_nl"), "piece")
            return map_tasks(
                tiles, search_partition, "query_id long, doc_id long, score double"
            )

        def select_top_k(hits: DataFrame) -> DataFrame:
            return top_per_group(
                hits, ["query_id"], [F.desc("score"), "doc_id"], k, "rank"
            )

        with interim(self.spark) as store:
            term_weights = store(_weighted_terms(queries, shards, num_docs or 0))
            num_blocks = max(1, math.ceil(term_weights.count() / block_terms))
            block_id = F.pmod(F.xxhash64("query_id"), F.lit(num_blocks)).alias("block")
            blocks = store(
                _pack_query_blocks(term_weights.select("*", block_id)),
                **_CHUNKED_WRITE_OPTIONS,
            )
            is_first_pass = _is_first_pass_shard(shards)
            first_pass_hits = store(
                select_top_k(search_shards(shards.filter(is_first_pass), blocks))
            )
            kth_hits = first_pass_hits.filter(F.col("rank") == k).select("*", block_id)
            blocks = store(
                _with_score_thresholds(blocks, kth_hits), **_CHUNKED_WRITE_OPTIONS
            )
            top_hits = select_top_k(
                first_pass_hits.drop("rank").union(
                    search_shards(shards.filter(~is_first_pass), blocks)
                )
            )
            return materialize(
                top_hits.select("query_id", "rank", "doc_id", "score"), "matches"
            )


def _serialize_shard(shard: Postings) -> Iterator[Columns]:
    """Yield one row per chunk of ``shard``, each with a slice of the shard's statistics."""
    stat_chunks = (
        np.array_split(x, _NUM_CHUNKS)
        for x in (shard.lengths, shard.terms, shard.frequencies)
    )
    for chunk_id, (lengths, *other_fields) in enumerate(
        zip(*stat_chunks, shard.packed(_NUM_CHUNKS))
    ):
        yield [
            [value] for value in (chunk_id, len(lengths), lengths.sum(), *other_fields)
        ]


def _deserialize_shard_and_queries(
    rows: Iterable[dict],
) -> tuple[Postings, Iterator[QueryBlockWithThresholds]]:
    """Reassemble one shard and its query blocks from rows of joined chunks."""
    postings = {}
    blocks = defaultdict(dict)
    thresholds = defaultdict(dict)
    for row in rows:
        postings[row["piece"]] = row["postings"]
        blocks[row["block"]][row["piece"]] = row["queries"]
        thresholds[row["block"]].update(row["floors"] or ())
    chunk_ids = range(_NUM_CHUNKS)
    query_blocks = (
        (
            QueryBlock.unpacked(map(blocks[block_id].pop, chunk_ids)),
            thresholds[block_id],
        )
        for block_id in blocks
    )
    return Postings.unpacked(map(postings.pop, chunk_ids)), query_blocks


def _is_first_pass_shard(shards: DataFrame) -> Column:
    """Return a predicate selecting about sqrt(n) of n shards, which minimises total hits."""
    file_names = sorted(path.rpartition("/")[2] for path in shards.inputFiles())
    return F.col("_metadata.file_name").isin(
        file_names[:: math.isqrt(len(file_names)) + 1]
    )


def _with_score_thresholds(blocks: DataFrame, kth_hits: DataFrame) -> DataFrame:
    """Attach per-query thresholds to each block's first chunk, keeping its chunks contiguous."""
    score_by_query = F.map_from_entries(F.collect_list(F.struct("query_id", "score")))
    thresholds = kth_hits.groupBy("block").agg(
        score_by_query.alias("floors"), F.lit(0).alias("piece")
    )
    joined = blocks.drop("floors").join(thresholds, ["block", "piece"], "left")
    return joined.repartition("block").sortWithinPartitions("block")


def _weighted_terms(queries: DataFrame, shards: DataFrame, num_docs: int) -> DataFrame:
    """Return each query's indexed terms with their count and inverse document frequency."""

    def tokenize(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches):
            query_indices, terms, counts = term_counts(batch["text"])
            yield [batch["doc_id"].take(query_indices), terms, counts]

    terms = map_tasks(
        _select_docs_with_ids(queries), tokenize, "query_id long, term long, n int"
    )
    doc_frequencies = (
        shards.select(
            F.inline(F.arrays_zip("terms", "frequencies")).alias("term", "frequency")
        )
        .groupBy("term")
        .agg(F.sum("frequency").alias("frequency"))
    )
    idf = F.log1p((num_docs - F.col("frequency") + 0.5) / (F.col("frequency") + 0.5))
    return join_aggregate(terms, doc_frequencies, "term").select(
        *terms.columns, idf.alias("rarity")
    )


def _pack_query_blocks(term_weights: DataFrame) -> DataFrame:
    def pack_block(rows: pa.Table) -> Columns:
        block_id = rows["block"][0].as_py()
        chunks = QueryBlock.of(rows).packed(_NUM_CHUNKS)
        return [
            [block_id] * _NUM_CHUNKS,
            [*range(_NUM_CHUNKS)],
            chunks,
            [None] * _NUM_CHUNKS,
        ]

    return map_groups(term_weights, ["block"], pack_block, _QUERY_BLOCK_SCHEMA)


def _select_docs_with_ids(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text").dropna(subset="doc_id")


def most_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches for every 20th document, using its full text as the query."""
    docs = read_texts(spark, data_dir)
    index = SearchIndex.build(docs, f"{create_scratch_dir(spark, 'search')}/index")
    return index.search(docs.filter("doc_id % 20 = 0"))
