from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from curbside.llm.network import MLPClassifier, fit_temperature
from curbside.llm.quality import (
    filter_high_quality,
    quality_scores,
    score_quality,
    train_quality_model,
)
from curbside.llm.random_indexing import WordVectors
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    rows,
    stored,
    add_conflicting_columns,
)


def make_labels(spark, pairs):
    return make_df(spark, "doc_id long, quality int", pairs)


def test_words_with_same_context_have_same_vector(spark):
    texts = [
        "drink tea now",
        "drink milk now",
        "one red car",
        generate_text(Random(1), 500),
    ]
    vectors = WordVectors.learn(make_documents(spark, texts))
    tea, milk, red = vectors.pooled(pa.array(["tea", "milk", "red"]))[:, :32]
    assert tea @ milk == pytest.approx(1) and tea @ red < 0.8


def test_mlp_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(8_000, 2))
    x, y = features.T
    true_probs = 1 / (1 + np.exp(2 * (abs(x - y) - abs(x + y))))
    labels = (rng.random(8_000) < true_probs).astype(int)
    predicted_probs = MLPClassifier.fit(features[:6_000], labels[:6_000]).probabilities(
        features[6_000:]
    )
    assert ((predicted_probs > 0.5) == (x * y > 0)[6_000:]).mean() > 0.93
    assert np.abs(predicted_probs - true_probs[6_000:]).mean() < 0.03


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.logistic(size=20_000) < logits).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_edge_case_scores_depend_only_on_text(spark):
    rng = Random(4)
    clean_texts = [generate_text(rng, 80) for _ in range(60)]
    # Synthetic texts, deliberately corrupted for this test.
    corrupted_texts = [generate_text(rng, 80).replace(" ", "### ") for _ in range(60)]
    doc_rows = [
        *enumerate(
            [
                *clean_texts,
                *corrupted_texts,
                *EDGE_CASE_TEXTS,
                generate_text(rng, 200_000),
            ]
        ),
        *[(None, clean_texts[0])] * 2,
    ]
    docs = add_conflicting_columns(rows(spark, doc_rows), "score", "quality", "others")
    labels = [(n, int(n < 60)) for n in range(0, 120, 2)] + [
        (1, None),
        (None, 0),
        (3, 7),
        (999, 0),
    ]
    model = train_quality_model(docs, make_labels(spark, labels), max_examples=50)
    scores = collect_sorted_rows(score_quality(docs, model), "text", "score")
    assert len(scores) == len(doc_rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == pytest.approx(dict(scores)[""])
    assert_same_rows(scores, [(text, dict(scores)[text]) for text, _ in scores])

    filtered = filter_high_quality(docs, model)
    assert filtered.columns == docs.columns and filtered.exceptAll(docs).isEmpty()
    assert {row.text for row in filtered.collect()} & {
        *clean_texts,
        *corrupted_texts,
    } == set(clean_texts)


def test_model_without_training_data_accepts_all_documents(spark):
    empty_docs = make_documents(spark, [])
    model = train_quality_model(empty_docs, make_labels(spark, []))
    scored = score_quality(make_documents(spark, ["a"]), model)
    assert collect_sorted_rows(scored, "score", "predicted") == [(0.5, 1)]
    assert filter_high_quality(empty_docs, model).isEmpty()


def test_sample_corpus_held_out_accuracy(spark, medium_dir):
    labels = stored(medium_dir, "labels", "quality")
    scored = quality_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    for label in (0, 1):
        held_out = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in held_out) >= 0.9 * len(held_out) > 0
        )
