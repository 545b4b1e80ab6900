from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from curbside.llm.corpus import bounded_sample
from curbside.llm.tasks import slices, sum_over_tasks
from curbside.llm.words import NOT_ALPHANUMERIC, WHITESPACE, EncodedWords
from tests.compare import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_TEXTS, terms_of, words_of


@settings(max_examples=300)
@given(st.lists(st.none() | st.text(" \n\x1f,aBé😀", max_size=8), max_size=6))
@example(EDGE_CASE_TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    for separators, reference_split in [
        (WHITESPACE, words_of),
        (NOT_ALPHANUMERIC, terms_of),
    ]:
        words = EncodedWords.split(sliced, separators)
        decoded = [
            word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
        ]
        actual = [
            decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
        assert actual == [*map(reference_split, texts)]


def test_slices_respect_size_limit_and_isolate_oversized_text():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d", ""]})
    assert [batch_slice.num_rows for batch_slice in slices([batch], 4)] == [3, 1, 2]


def test_arrays_are_summed_over_all_tasks(spark):
    def accumulate(counts, batches):
        for batch in batches:
            np.add.at(counts, (batch["id"].to_numpy() % 50_000, 1), -1)

    total = sum_over_tasks(
        spark.range(150_000, numPartitions=4), accumulate, (50_000, 2)
    )
    assert (total == [0, -3]).all()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    ids = spark.range(5_000).toDF("doc_id")
    sample = collect_sorted_rows(bounded_sample(ids, 40))
    assert len(sample) == 40 and sample == collect_sorted_rows(
        bounded_sample(ids.repartition(3), 40)
    )
    assert bounded_sample(ids, 5_000).count() == 5_000
