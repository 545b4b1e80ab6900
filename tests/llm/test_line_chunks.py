from __future__ import annotations

import re
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from curbside.llm import line_chunks
from curbside.llm.line_chunks import (
    chunk_ranges,
    deduplicated_lines,
    remove_repeated_chunks,
)
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    get_physical_plan,
    generate_text,
    rows,
    uses_python_udf,
    stored,
    add_conflicting_columns,
)


def collect_chunks(spark, texts, min_lines=2, window=2) -> list[list[str]]:
    ranges = chunk_ranges(F.split("text", "\n"), min_lines, window)
    doc_rows = collect_sorted_rows(
        make_documents(spark, texts).select("doc_id", "text", ranges)
    )
    return [
        [
            "\n".join(text.split("\n")[start : start + length])
            for start, length in doc_ranges
        ]
        for _, text, doc_ranges in doc_rows
    ]


def deduplicate_sequentially(spark, texts) -> list[str]:
    first_seen, results = {}, []
    for doc_id, (text, chunks) in enumerate(
        zip(texts, collect_chunks(spark, texts), strict=True)
    ):
        lines, removed = text.split("\n"), set()
        boundaries = accumulate((chunk.count("\n") + 1 for chunk in chunks), initial=0)
        windows = [(start, start + 2) for start in range(len(lines) - 1)]
        for start, end in sorted({*pairwise(boundaries), *windows}):
            passage = "\n".join(lines[start:end])
            is_duplicate = first_seen.setdefault(passage, (doc_id, end)) <= (
                doc_id,
                start,
            )
            if is_duplicate and "\n" in passage and not passage.isspace():
                removed.update(range(start, end))
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return results


def generate_page(rng: Random, num_lines: int) -> str:
    return "\n".join(generate_text(rng, 6) for _ in range(num_lines))


@pytest.mark.parametrize(("min_lines", "window"), [(2, 2), (3, 4)])
def test_chunks_cover_text_and_are_shift_resistant(spark, min_lines, window):
    rng = Random(1)
    passage = generate_page(rng, 200)
    texts = [
        passage,
        f"{generate_page(rng, 7)}\n{passage}\n{generate_page(rng, 2)}",
        "\n".join(["spam"] * 31),
    ]
    chunked = collect_chunks(spark, texts, min_lines, window)
    assert ["\n".join(chunks) for chunks in chunked] == texts
    assert all(
        chunk.count("\n") + 1 >= min_lines for chunks in chunked for chunk in chunks
    )
    assert len(chunked[0]) > 30 and set(chunked[0][1:-2]) <= set(chunked[1])
    assert len(chunked[2]) == 31 // min_lines


def test_keeps_duplicate_passage_only_in_first_document(spark):
    rng = Random(2)
    passage = generate_page(rng, 60)
    texts = [
        f"{generate_page(rng, n + 1)}\n{passage}\n{generate_page(rng, 5)}"
        for n in range(6)
    ]
    texts.append(generate_page(rng, 40))
    result = collect_sorted_rows(remove_repeated_chunks(make_documents(spark, texts)))
    assert [row[1] for row in result] == deduplicate_sequentially(spark, texts)
    removed_lines = [row[-1] for row in result]
    assert removed_lines[0] == removed_lines[-1] == 0 and all(
        count == 60 for count in removed_lines[1:-1]
    )


@pytest.mark.parametrize("min_lines", [2, 3])
def test_fully_removes_short_duplicates_regardless_of_context(spark, min_lines):
    rng, texts, expected = Random(5), [], []
    for length in range(1, 6):
        passage = generate_page(rng, length)
        for occurrence in range(8):
            before, after = (
                [generate_text(rng, 6) for _ in range(rng.randrange(5))]
                for _ in range(2)
            )
            texts.append("\n".join([*before, passage, *after]))
            should_remove = occurrence > 0 and length >= min_lines
            expected.append("\n".join(before + after) if should_remove else texts[-1])
    result = remove_repeated_chunks(make_documents(spark, texts), min_lines)
    assert collect_sorted_rows(result, "doc_id", "text") == list(enumerate(expected))


def test_handles_nested_and_overlapping_passages(spark):
    texts = ["a b c d e", "a b c d e", "x b c y d e z", "s s s", "t t t t t t t"]
    texts = [text.replace(" ", "\n") for text in texts]
    result = remove_repeated_chunks(make_documents(spark, texts))
    actual = collect_sorted_rows(
        result, "doc_id", "text", "removed_lines", "removed_chunks"
    )
    assert [row[1].replace("\n", "") for row in actual] == [
        "abcde",
        "",
        "xyz",
        "sss",
        "tt",
    ]
    duplicate_segments = re.findall(
        "[b-e]+", " ".join(collect_chunks(spark, texts)[2]).replace("\n", "")
    )
    assert [row[2:] for row in actual[2:]] == [
        (4, len(duplicate_segments)),
        (0, 0),
        (5, 2),
    ]


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_chunks, "_chunk_hash", lambda content: F.lit(0))
    rng = Random(3)
    texts = [generate_page(rng, 20), generate_page(rng, 20)]
    result = remove_repeated_chunks(make_documents(spark, [*texts, texts[0]]))
    assert collect_sorted_rows(result, "doc_id", "text") == list(
        enumerate([*texts, ""])
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_page(Random(4), 40_000)
    unchanged = [
        *enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]),
        (None, "a\nb"),
        (50, long_text),
        (50, long_text),
    ]
    docs = rows(spark, [*unchanged, (51, "a\nb"), (52, long_text)])
    result = remove_repeated_chunks(
        add_conflicting_columns(docs, "suspects", "document", "chunk", "n_lines")
    )
    assert not uses_python_udf(result)
    expected = rows(spark, [*unchanged, (51, ""), (52, "")])
    assert collect_sorted_rows(
        result, "doc_id", "text", "suspects"
    ) == collect_sorted_rows(add_conflicting_columns(expected, "x"))
    assert remove_repeated_chunks(make_documents(spark, [])).isEmpty()


def test_sample_corpus_matches_sequential_deduplication(spark, small_dir):
    texts = [text for _, text in sorted(stored(small_dir).items())]
    result = deduplicated_lines(spark, small_dir)
    assert (
        [row[1] for row in collect_sorted_rows(result)]
        == deduplicate_sequentially(spark, texts)
        != texts
    )
    assert "ReusedExchange" in get_physical_plan(result)
