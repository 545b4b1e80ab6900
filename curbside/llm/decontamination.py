"""Detect and remove benchmark contamination in training documents.

Documents and benchmark items are normalised to words: runs of ASCII letters, digits and non-ASCII
characters, with A to Z lowercased. The items are indexed in a broadcast suffix automaton that each
task matches its documents against, so the corpus is never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.corpus import apply_text_transform, read_benchmark, read_texts
from curbside.llm.suffix_automaton import SuffixAutomaton
from curbside.llm.tasks import Columns, annotate
from curbside.llm.words import NOT_ALPHANUMERIC, EncodedWords
from curbside.session import materialize

# The marker counts as a word, so the text around a removed span can't form a new match.
GAP_MARK = "…"

_WORD = re.compile(f"[^{re.escape(NOT_ALPHANUMERIC.decode())}]+")
_OVERLAP_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "hit_spans array<struct<start: long, end: long>>, cleaned_text string"
)

Span = tuple[int, int]

BENCHMARK_OVERLAP_SQL = r"""
WITH normalised AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM normalised WHERE is_item AND len(words) > 0
), runs AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[i : i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM normalised JOIN sizes ON NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item, unnest(range(d.first, d.first + d.size)) AS place
    FROM runs d JOIN runs i USING (run) WHERE i.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       items IS NOT NULL AS contaminated
FROM normalised LEFT JOIN totals USING (id) WHERE NOT is_item
"""


class ItemMatcher:
    """A suffix automaton over benchmark items, with its word-to-symbol vocabulary."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float):
        words = EncodedWords.split(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        symbols = [
            codes.tolist() for codes in np.split(words.codes, words.bounds[1:])[:-1]
        ]
        self._automaton = SuffixAutomaton(symbols, min_words, min_coverage)
        self._vocabulary = words.vocabulary
        self._ids = items["item_id"].to_pylist()

    def matches(self, words: EncodedWords) -> Iterator[tuple[int, Span, Iterable[str]]]:
        """Yield the row index, word span and item ids of each matching window."""
        code_to_symbol = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        symbols = code_to_symbol[words.codes]
        # Out-of-vocabulary words end any match: split on them and skip segments that are too short.
        oov_indices = np.flatnonzero(symbols < 0)
        starts = np.sort(np.concatenate([words.bounds[:-1], oov_indices + 1]))
        ends = np.sort(np.concatenate([words.bounds[1:], oov_indices]))
        long_enough = ends - starts >= self._automaton.shortest_window
        rows = np.searchsorted(words.bounds, starts[long_enough], "right") - 1
        for row, start, end in zip(
            rows.tolist(), starts[long_enough].tolist(), ends[long_enough].tolist()
        ):
            for first, last, item_indices in self._automaton.windows_in(
                symbols[start:end].tolist()
            ):
                offset = start - int(words.bounds[row])
                yield row, (first + offset, last + offset), map(
                    self._ids.__getitem__, item_indices
                )


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Find spans that match at least ``min_words`` words, or a ``min_coverage`` share, of an item.

    Adds ``n_words``; ``n_hit``, the number of matched words; ``hit_spans``, their word ranges
    (zero-based, end-exclusive); the sorted ``item_ids``; and ``cleaned_text``, the text with each
    span replaced by ``GAP_MARK``, or null if nothing matched. Null texts have no words, items
    without words match nothing, and null item ids become empty strings. Rows are matched
    independently.

    An automaton uses up to 100 bytes of memory per byte of item text. Items are hash-partitioned
    into shards of about ``automaton_bytes``, with one automaton and one corpus pass per shard.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    items = items.select(F.ifnull(F.col("item_id").cast("string"), F.lit("")), "text")
    items = items.toDF("item_id", "text").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(total_bytes / automaton_bytes)
    for shard in range(n_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        matcher = ItemMatcher(
            shard_items.filter("text != ''").toArrow(), min_words, min_coverage
        )
        match_fn = partial(
            _match_batch, docs.sparkSession.sparkContext.broadcast(matcher), shard > 0
        )
        docs = annotate(
            materialize(docs, "overlaps") if shard else docs, match_fn, _OVERLAP_SCHEMA
        )
    return docs


def _match_batch(
    matcher: Broadcast[ItemMatcher], resumed: bool, docs: pa.RecordBatch
) -> Columns:
    words = EncodedWords.split(docs["text"], NOT_ALPHANUMERIC)
    windows: dict[int, list[Span]] = defaultdict(list)
    item_ids: dict[int, set[str]] = defaultdict(set)
    for row in np.flatnonzero(docs["n_hit"]).tolist() if resumed else ():
        windows[row] = [
            (span["start"], span["end"]) for span in docs["hit_spans"][row].as_py()
        ]
        item_ids[row] = set(docs["item_ids"][row].as_py())
    for row, window, matched_ids in matcher.value.matches(words):
        windows[row].append(window)
        item_ids[row].update(matched_ids)

    rows = range(docs.num_rows)
    spans = [_merge_spans(windows.get(row, [])) for row in rows]
    return [
        words.lengths,
        [sum(end - start for start, end in row_spans) for row_spans in spans],
        [sorted(item_ids.get(row, ())) for row in rows],
        spans,
        [
            _remove_spans(docs["text"][row].as_py(), spans[row]) if spans[row] else None
            for row in rows
        ],
    ]


def _merge_spans(windows: list[Span]) -> list[Span]:
    spans: list[Span] = []
    for start, end in sorted(windows):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def _remove_spans(text: str, spans: list[Span]) -> str:
    word_offsets = np.fromiter(
        (word.span() for word in _WORD.finditer(text)), (np.int64, 2)
    )
    segment_starts = [0, *(word_offsets[end - 1, 1] for _, end in spans)]
    segment_ends = [*(word_offsets[start, 0] for start, _ in spans), len(text)]
    return GAP_MARK.join(
        text[start:end] for start, end in zip(segment_starts, segment_ends)
    )


def remove_overlaps(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    max_hit_share: float = 0.5,
) -> DataFrame:
    """Remove the spans found by ``find_overlaps`` from ``docs``, keeping the same columns.

    A document is dropped if the spans cover more than ``max_hit_share`` of its words. Documents
    without a match, including null and empty ones, are unchanged.
    """

    def decontaminate(texts: DataFrame) -> DataFrame:
        overlaps = find_overlaps(texts, items, min_words, min_coverage)
        filtered_docs = overlaps.filter(
            F.col("n_hit") <= F.col("n_words") * max_hit_share
        )
        return filtered_docs.withColumn("text", F.coalesce("cleaned_text", "text"))

    return apply_text_transform(docs, decontaminate)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark 10-gram or an entire shorter item."""
    return find_overlaps(
        read_texts(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
