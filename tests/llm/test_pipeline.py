from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from curbside.llm.corpus import read_benchmark, read_documents
from curbside.llm.decontamination import find_overlaps
from curbside.llm.token_store import TokenStore
from curbside.session import materialize
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    rows,
    stored,
    add_conflicting_columns,
    words_of,
)
from tests.llm.test_near_duplicates import brute_force_near_duplicates


def test_each_stage_processes_previous_stage_output(spark, tmp_path, medium_dir):
    stage_dfs = [read_documents(spark, medium_dir)]
    for name, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], medium_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, high_quality, deduplicated, decontaminated, mixed = (
        collect_sorted_rows(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    labels = stored(medium_dir, "labels", "quality")
    num_correct = sum(
        (doc_id in dict(high_quality)) == label for doc_id, label in labels.items()
    )
    assert num_correct > 0.97 * len(labels)
    assert list(dict(deduplicated)) == [
        row[0] for row in brute_force_near_duplicates(dict(high_quality), 5) if row[-1]
    ]

    benchmark = read_benchmark(spark, medium_dir)
    uncontaminated = collect_sorted_rows(
        find_overlaps(stage_dfs[2], benchmark).filter("n_hit = 0"), "doc_id", "text"
    )
    assert set(uncontaminated) < set(decontaminated)
    assert find_overlaps(stage_dfs[3], benchmark).filter("n_hit > 0").isEmpty()
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()

    words_before, words_after = (
        sum(len(words_of(text)) for _, text in docs) for docs in (decontaminated, mixed)
    )
    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)

    assert collect_sorted_rows(stage_dfs[-1], "doc_id") == [
        (doc_id,) for doc_id, _ in mixed
    ]
    assert collect_sorted_rows(
        run(spark, medium_dir, str(tmp_path))
    ) == collect_sorted_rows(stage_dfs[-1])
    assert TokenStore(spark, str(tmp_path)).index().count() == len(mixed)


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_stages_handle_edge_case_rows_and_empty_input(spark, small_dir, name, stage):
    docs = rows(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")])
    edge_case_docs = add_conflicting_columns(
        docs, "score", "kept", "n_hit", "rate", "start"
    ).withColumns(
        {
            "source": F.when(F.col("doc_id") > 4, "web"),
            "n_chars": F.lit(None).cast("long"),
        }
    )
    result = stage(spark, edge_case_docs, small_dir)
    assert name == "token_output" or result.dtypes == edge_case_docs.dtypes
    assert set(collect_sorted_rows(result, "doc_id")) <= set(
        collect_sorted_rows(edge_case_docs, "doc_id")
    )
    assert stage(spark, edge_case_docs.limit(0), small_dir).isEmpty()
