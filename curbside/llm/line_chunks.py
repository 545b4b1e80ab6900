"""Deduplicate multi-line passages across a corpus without Python UDFs.

Texts are split by content-defined chunking, with boundaries at the local minima of a rolling hash
over the line hashes. A boundary depends only on nearby lines, so a passage is chunked the same way
wherever it occurs, and inserting or deleting lines does not shift other boundaries.

A short passage, or the edge of a long one, may not fill a chunk. To catch these, each sliding
*window* of the minimum chunk length is counted like a chunk, and a text is also split where a run
of repeated windows starts or ends. Only chunks and windows with a duplicate hash are compared byte
for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.corpus import let, read_texts, unique_column_name
from curbside.operators.joins import join_aggregate
from curbside.session import interim, materialize

# Polynomial rolling hash parameters. The prime modulus is small enough to avoid overflow.
_HASH_BASE = 1_000_003
_HASH_MODULUS = (1 << 31) - 1


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Deduplicate passages of at least ``min_lines`` lines, keeping the first by id and line.

    Returns ``docs`` with the deduplicated ``text``, ``n_lines`` (before removal),
    ``removed_chunks`` and ``removed_lines``. Chunks have at least ``min_lines`` lines and on
    average about twice as many; the rolling hash covers ``window`` lines. Lines are split on line
    feeds and compared exactly. A removed part of a chunk counts as one chunk. A window that
    overlaps its first occurrence is kept.

    Null texts, texts shorter than ``min_lines`` and whitespace-only chunks are unchanged. A text
    becomes empty if all its chunks are removed. Rows with the same id and text count as one
    document and get the same result. Null ids sort first, and ties on id are broken by text hash.
    """
    if min_lines < 2 or window < 1:
        raise ValueError(
            "chunks need at least two lines, and the rolling hash at least one"
        )
    names = ("key", "suspects", "firsts", "removed")
    key, candidates_col, first_seen_col, removed_col = (
        unique_column_name(docs, name) for name in names
    )

    def join_chunks(df: DataFrame, chunks: DataFrame, output_col: str) -> DataFrame:
        # Both joins and the byte comparison share one shuffle of the texts, which are never sorted.
        return df.join(chunks.toDF(key, output_col).hint("shuffle_hash"), key, "left")

    candidates = _chunks_with_repeated_hash(docs, min_lines, window)
    with_candidates = join_chunks(
        docs.withColumn(key, _document_key()), candidates, candidates_col
    )
    with_first_seen = join_chunks(
        with_candidates,
        _first_occurrences(with_candidates, key, candidates_col),
        first_seen_col,
    )

    retained_chunks = _with_overlapping_copies(
        F.coalesce(first_seen_col, F.array()), min_lines
    )
    duplicate_chunks = F.coalesce(
        F.array_except(candidates_col, retained_chunks), F.array()
    )
    has_duplicates = F.size(removed_col) > 0
    n_removed_chunks = _count_pieces(
        F.col(removed_col), chunk_ranges(_lines(), min_lines, window)
    )
    output_cols = {
        "text": F.when(has_duplicates, _remove_lines(F.col(removed_col))).otherwise(
            F.col("text")
        ),
        "n_lines": F.zeroifnull(F.array_size(_lines())).cast("long"),
        "removed_chunks": F.when(has_duplicates, n_removed_chunks)
        .otherwise(0)
        .cast("long"),
        "removed_lines": F.size(removed_col).cast("long"),
    }
    with_removals = with_first_seen.withColumn(
        removed_col, _line_numbers(duplicate_chunks)
    )
    return with_removals.withColumns(output_cols).drop(
        key, candidates_col, first_seen_col, removed_col
    )


def chunk_ranges(lines: Column, min_lines: int, window: int) -> Column:
    """Split the ``lines`` array into chunks, as structs of ``first`` (zero-based) and ``length``."""

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def hash_window(pos: Column) -> Column:
            window_hashes = F.slice(
                line_hashes, F.greatest(pos + 1 - window // 2, F.lit(1)), window
            )
            return F.aggregate(
                window_hashes,
                F.lit(0).cast("long"),
                lambda acc, x: (acc * _HASH_BASE + x) % _HASH_MODULUS,
            )

        return F.transform(line_hashes, lambda _, pos: hash_window(pos))

    def find_boundaries(hashes: Column) -> Column:
        def is_boundary(pos: Column) -> Column:
            offsets = [offset for offset in range(1 - min_lines, min_lines) if offset]
            neighbours = [hashes[pos + offset] for offset in offsets]
            # Runs of identical lines have no strict local minimum, so split at fixed intervals.
            all_equal = F.least(hashes[pos], *neighbours) == F.greatest(
                hashes[pos], *neighbours
            )
            return (hashes[pos] < F.least(*neighbours)) | (
                all_equal & (pos % min_lines == 0)
            )

        n_lines = F.size(hashes)
        positions = F.when(
            n_lines >= 2 * min_lines, F.sequence(F.lit(min_lines), n_lines - min_lines)
        )
        return F.array_append(
            F.coalesce(F.filter(positions, is_boundary), F.array()), n_lines
        )

    def build_ranges(boundaries: Column) -> Column:
        def build_range(end: Column, index: Column) -> Column:
            start = F.zeroifnull(F.get(boundaries, index - 1))
            return F.struct(start.alias("first"), (end - start).alias("length"))

        return F.transform(boundaries, build_range)

    line_hashes = F.transform(
        lines, lambda line: F.pmod(F.xxhash64(line), F.lit(_HASH_MODULUS))
    )
    return let(
        let(let(line_hashes, compute_rolling_hashes), find_boundaries), build_ranges
    )


def _chunks_with_repeated_hash(
    docs: DataFrame, min_lines: int, window: int
) -> DataFrame:
    """Collect the ``chunks`` and windows with a duplicate hash for each ``document`` that has any."""

    def hash_chunks(lines: Column) -> Column:
        def build_entry(chunk: Column) -> Column:
            digest = let(_chunk_text(lines, chunk), _chunk_hash)
            return F.struct(chunk.alias("chunk"), digest.alias("hash"))

        ranges = chunk_ranges(lines, min_lines, window)
        chunks = F.transform(
            ranges, lambda chunk: _pack_chunk(chunk["first"], chunk["length"])
        )
        starts = F.sequence(F.lit(0), F.size(lines) - min_lines)
        windows = F.transform(
            starts, lambda start: _pack_chunk(start, F.lit(min_lines))
        )
        entries = F.transform(F.array_union(chunks, windows), build_entry)
        return F.when(F.size(lines) >= min_lines, entries)

    hashed_docs = docs.select(
        _document_key().alias("document"), let(_lines(), hash_chunks).alias("entries")
    )
    with interim(docs.sparkSession) as store:
        chunks = store(
            hashed_docs.select("document", F.inline("entries")).dropna(subset="hash")
        )
        duplicate_hashes = (
            chunks.groupBy("hash").count().filter("count > 1").select("hash")
        )
        candidates = join_aggregate(
            chunks, duplicate_hashes.hint("merge"), "hash"
        ).groupBy("document")
        return materialize(
            candidates.agg(F.collect_set("chunk").alias("chunks")), "suspects"
        )


def _first_occurrences(docs: DataFrame, key: str, candidates_col: str) -> DataFrame:
    """Return, per ``document``, the candidate ``chunks`` with no earlier byte-identical chunk."""

    def extract_contents(lines: Column) -> Column:
        return F.transform(
            candidates_col,
            lambda chunk: F.struct(
                chunk.alias("chunk"), _chunk_text(lines, chunk).alias("content")
            ),
        )

    return (
        docs.filter(F.col(candidates_col).isNotNull())
        .select(
            "doc_id",
            F.col(key).alias("document"),
            let(_lines(), extract_contents).alias("entries"),
        )
        .select("doc_id", "document", F.inline("entries"))
        .groupBy("content")
        .agg(F.min(F.struct("doc_id", "document", "chunk")).alias("first"))
        .groupBy(F.col("first.document").alias("document"))
        .agg(F.collect_list("first.chunk").alias("chunks"))
    )


def _with_overlapping_copies(chunks: Column, min_lines: int) -> Column:
    """Extend ``chunks`` with identical windows that start inside them, e.g. when a line repeats."""

    def find_copies(lines: Column) -> Column:
        def find_chunk_copies(chunk: Column) -> Column:
            start, length = _unpack_chunk(chunk)
            shifted = F.array(
                *(_pack_chunk(start + offset, length) for offset in range(1, min_lines))
            )
            return F.filter(
                shifted,
                lambda other: _chunk_text(lines, other) == _chunk_text(lines, chunk),
            )

        return F.flatten(F.transform(chunks, find_chunk_copies))

    return F.concat(chunks, let(_lines(), find_copies))


def _count_pieces(line_numbers: Column, ranges: Column) -> Column:
    """Count the ``line_numbers`` that start a consecutive run or one of the chunk ``ranges``."""
    continuations = F.array_except(
        F.transform(line_numbers, lambda n: n + 1), ranges["first"]
    )
    return F.size(F.array_except(line_numbers, continuations))


def _line_numbers(chunks: Column) -> Column:
    def expand_chunk(chunk: Column) -> Column:
        start, length = _unpack_chunk(chunk)
        return F.sequence(start, start + length - 1)

    return F.array_distinct(F.flatten(F.transform(chunks, expand_chunk)))


def _remove_lines(line_numbers: Column) -> Column:
    """Return the text without the lines at ``line_numbers``."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining, lambda n: lines[n]), "\n")

    return let(_lines(), join_remaining_lines)


def _chunk_hash(content: Column) -> Column:
    return F.when(content.rlike(r"\S"), F.xxhash64(content))


def _document_key() -> Column:
    """Combine the document id and text hash into a single string key for Spark to partition by."""
    return F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text")))


def _pack_chunk(start: Column, length: Column) -> Column:
    """Pack a chunk into a long; Spark's array set operations are linear for numbers, not structs."""
    return F.shiftleft(start.cast("long"), 32) + length


def _unpack_chunk(chunk: Column) -> tuple[Column, Column]:
    return F.shiftright(chunk, 32).cast("int"), (chunk % (1 << 32)).cast("int")


def _lines() -> Column:
    return F.split("text", "\n")


def _chunk_text(lines: Column, chunk: Column) -> Column:
    start, length = _unpack_chunk(chunk)
    return F.array_join(F.slice(lines, start + 1, length), "\n")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, removing multi-line passages that occur earlier in the corpus."""
    return remove_repeated_chunks(read_texts(spark, data_dir))
