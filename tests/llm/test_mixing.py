from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbside.llm.mixing import (
    MIX_TARGETS_SQL,
    cyclic_weights,
    repeat_documents,
    repetition_rates,
    source_mix,
    word_count,
)
from curbside.session import clone_session
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    make_documents,
    uses_python_udf,
    add_conflicting_columns,
    words_of,
)


def make_token_counts(spark, *rows):
    return make_df(spark, "doc_id long, source string, tokens long", rows)


def test_word_count_splits_on_ascii_whitespace(spark):
    counts = make_documents(spark, EDGE_CASE_TEXTS).select("doc_id", word_count())
    assert collect_sorted_rows(counts) == [
        (n, len(words_of(text))) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_weights_cycle_in_code_point_order_across_partitions(spark):
    uncoalesced_session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    sources = [*sorted(["", "B", "a", "é", "\uffff", "😀", *map(str, range(50))]), None]
    weights = cyclic_weights(
        make_token_counts(
            uncoalesced_session, *((0, source, 1) for source in sources * 2)
        )
    )
    assert dict(weights.collect()) == {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)
    }


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    docs = make_token_counts(
        spark, (1, "a", 10), (2, "b", 890), (3, "c", 0), (4, None, 100), (5, "d", None)
    )
    rates = repetition_rates(docs, cyclic_weights(docs), F.col("tokens"))
    expected = [
        (None, 100, 200.0, 2.0),
        ("a", 10, 20.0, 2.0),
        ("b", 890, 1280.0, 1280 / 890),
    ]
    assert_same_rows(
        collect_sorted_rows(rates), [*expected, ("c", 0, 0.0, 0.0), ("d", 0, 0.0, 0.0)]
    )


def test_source_without_weight_has_zero_rate_despite_unused_budget(spark):
    docs = make_token_counts(spark, (1, "a", 10), (2, "b", 90), (3, "c", 5))
    weights = make_df(
        spark, "source string, weight double", [("a", 1.0), ("c", None), ("z", 9.0)]
    )
    rates = repetition_rates(docs, weights, F.col("tokens"))
    assert collect_sorted_rows(rates, "source", "rate") == [
        ("a", 2.0),
        ("b", 0.0),
        ("c", 0.0),
    ]


def test_repeats_documents_by_rate_regardless_of_partitioning(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'a', NULL) AS source"
    )
    rates = make_df(spark, "source string, rate double", [("a", 2.25), (None, 0.5)])
    mixed = collect_sorted_rows(repeat_documents(docs, rates))
    copy_histogram = Counter(Counter(row for row in mixed if row[1]).values())
    assert set(copy_histogram) == {2, 3} and copy_histogram[3] == pytest.approx(
        2_500, rel=0.06
    )
    assert sum(source is None for _, source in mixed) == pytest.approx(5_000, rel=0.04)
    assert mixed == collect_sorted_rows(repeat_documents(docs.repartition(5), rates))
    assert mixed != collect_sorted_rows(repeat_documents(docs, rates, seed=1))


def test_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = add_conflicting_columns(
        make_token_counts(spark, (1, "a", 1), (1, "a", 1), (None, "a", 1)),
        "RATE",
        "copy",
    )
    mixed = repeat_documents(
        docs, repetition_rates(docs, cyclic_weights(docs), F.lit(1), 2)
    )
    assert mixed.columns == docs.columns and collect_sorted_rows(
        mixed
    ) == collect_sorted_rows(docs.union(docs))


def test_empty_input_returns_empty_mix(spark):
    docs = make_token_counts(spark)
    assert repeat_documents(
        docs, repetition_rates(docs, cyclic_weights(docs), F.lit(1))
    ).isEmpty()


def test_sample_corpus_mix_matches_targets(spark, medium_dir):
    mix = source_mix(spark, medium_dir)
    assert_matches_corpus_sql(mix, MIX_TARGETS_SQL, medium_dir)
    assert not uses_python_udf(mix) and mix.filter("taken > 2 * size").isEmpty()
    normalized_error = F.expr(
        "abs(sum(taken) - max(target)) / sqrt(sum(size * size) / 4)"
    )
    assert all(
        error < 4 for _, error in mix.groupBy("source").agg(normalized_error).collect()
    )
