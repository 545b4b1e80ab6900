from __future__ import annotations

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from curbside.llm import lm_scoring
from curbside.llm.context_mixing import (
    CodeLengthScorer,
    ContextCounts,
    MixerTrainer,
    Mixer,
    extract_events,
    extract_next_byte_counts,
)
from curbside.llm.lm_scoring import language_model_scores, score_documents, train_model
from curbside.llm.words import mix64
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    rows,
    stored,
    add_conflicting_columns,
    words_of,
)

BASELINE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def compute_unigram_scores(train_texts, eval_docs):
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    total = counts.total()
    for doc_id, text in eval_docs:
        token_counts = [counts[token] for token in [*words_of(text), None]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, score


def extract_bit_contexts(text):
    """Yield ``(states, bit)`` per bit, pairing five contexts with the byte's preceding bits."""
    data = b" " * 7 + " ".join([*words_of(text), "\n"]).encode()
    for offset in range(7, len(data)):
        history, bits = data[offset - 7 : offset], f"{data[offset]:08b}"
        word = history[max(history.rfind(b" "), 0) :]
        contexts = [*enumerate([*(history[-order:] for order in range(1, 5)), word])]
        for bit_index, bit in enumerate(bits):
            yield [(context, bits[:bit_index]) for context in contexts], int(bit)


def compute_uniform_mix_scores(train_texts, eval_texts):
    counts = Counter(
        (state, bit)
        for text in train_texts
        for states, bit in extract_bit_contexts(text)
        for state in states
    )

    def log_probability(states, bit):
        odds_against = [
            (counts[state, 1 - bit] + 0.3) / (counts[state, bit] + 0.3)
            for state in states
        ]
        return -math.log10(1 + math.prod(odds_against) ** (1 / len(states)))

    return [
        sum(log_probability(*entry) for entry in extract_bit_contexts(text))
        for text in eval_texts
    ]


def make_coder(table, mixer, texts) -> CodeLengthScorer:
    events = np.unique(extract_events(texts)[0])
    return CodeLengthScorer(events, mixer.costs(table, events))


@pytest.fixture(scope="module")
def learnt(small_dir):
    """Return context counts, a mixer averaged from two trainers, and held-out sample texts."""
    texts = sorted(
        {text.encode() for text in stored(small_dir).values()}, key=zlib.crc32
    )
    events, counts = np.unique(extract_events(texts[40:])[0], return_counts=True)
    table = ContextCounts(*extract_next_byte_counts(events, counts))
    trainers = [MixerTrainer(), MixerTrainer()]
    for shard_id, trainer in enumerate(trainers):
        shard_mask = mix64(events >> 8) % 2 == shard_id
        trainer.learn(table, events[shard_mask], counts[shard_mask])
    mixer = MixerTrainer.averaged(sum(trainer.summary() for trainer in trainers))
    return table, mixer, texts[:40]


def test_event_context_covers_four_bytes_or_word_prefix():
    events, sizes = extract_events([b"To  overlonger", b""])
    event_bytes = [event.to_bytes(8).lstrip(b"\0") for event in events.tolist()]
    assert (
        list(sizes) == [15, 1]
        and bytes(event[-1] for event in event_bytes) == b"to overlonger \n\n"
    )
    assert event_bytes[::4] == [b"    t", b"to ov", b" overlo", b"erlonger"]


def test_next_byte_probabilities_sum_to_one(learnt):
    table, mixer, held_out = learnt
    for event in extract_events(held_out[:1])[0][:30]:
        costs = mixer.costs(table, event >> 8 << 8 | np.arange(256, dtype=np.uint64))
        assert np.exp2(-costs).sum() == pytest.approx(1, abs=1e-4)


def test_trained_mixer_outperforms_uniform_weights_and_zlib_on_held_out_text(learnt):
    table, mixer, held_out = learnt
    bits = make_coder(table, mixer, held_out).bits(held_out)[0]
    assert (
        bits.sum()
        < 0.95 * make_coder(table, Mixer.untrained(), held_out).bits(held_out)[0].sum()
    )
    assert bits.sum() < 0.8 * sum(
        8 * len(zlib.compress(text.lower())) for text in held_out
    )


def test_cached_costs_match_recomputed_costs(learnt):
    table, mixer, held_out = learnt
    texts = [*held_out, b"\0" * 20]
    scorer = make_coder(table, mixer, texts)
    expected = [
        mixer.costs(table, extract_events([text])[0]).sum(dtype=float) for text in texts
    ]
    for _ in range(2):
        assert scorer.bits(texts)[0] == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize("slots", [64, 1 << 16])
def test_context_counts_are_exact_regardless_of_broadcast_size(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(lm_scoring, "_EVENTS_PER_SHARD", 1000)
    monkeypatch.setattr(lm_scoring, "_trained_mixer", lambda *_: Mixer.untrained())
    rng = Random(2)
    train_texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 100) for _ in range(10))]
    eval_texts = [*train_texts, generate_text(rng, 100), "wholly unforeseeable 語"]
    model = train_model(make_documents(spark, train_texts), slots)
    scores = dict(
        collect_sorted_rows(
            score_documents(make_documents(spark, eval_texts), model), "doc_id", "score"
        )
    )
    assert [*scores.values()] == pytest.approx(
        compute_uniform_mix_scores(train_texts, eval_texts), rel=1e-5
    )
    assert 0 < len(model.common.value[0]) <= slots


@pytest.mark.parametrize("common_words", [0, 50])
def test_baseline_is_exact_regardless_of_broadcast_size(spark, common_words):
    rng = Random(1)
    train_texts = [
        *EDGE_CASE_TEXTS,
        "x" * 100,
        *(generate_text(rng, 200) for _ in range(30)),
    ]
    eval_docs = [
        *enumerate(train_texts),
        (None, "ba new"),
        (None, "ba new"),
        (3, generate_text(rng, 200_000)),
    ]
    model = train_model(make_documents(spark, train_texts), 1 << 16, common_words)
    assert len(model.words.common.value) <= common_words
    scores = score_documents(
        add_conflicting_columns(rows(spark, eval_docs), "row", "score"), model
    )
    assert_same_rows(
        collect_sorted_rows(scores, *BASELINE_COLUMNS),
        list(compute_unigram_scores(train_texts, eval_docs)),
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scores, "score")
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    model = train_model(make_documents(spark, []), slots=1 << 10)
    scores = score_documents(make_documents(spark, ["ab c"]), model)
    assert collect_sorted_rows(scores, *BASELINE_COLUMNS, "bits_per_byte") == [
        (0, 3, 0, 0, 0.0, pytest.approx(8))
    ]
    assert score_documents(make_documents(spark, []), model).isEmpty()


def test_sample_corpus_scoring_excludes_held_out_split_from_training(spark, medium_dir):
    texts = stored(medium_dir)
    scores = language_model_scores(spark, medium_dir)
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    assert_same_rows(
        collect_sorted_rows(scores, *BASELINE_COLUMNS),
        list(compute_unigram_scores(train_texts, texts.items())),
    )
    held_out_scores = dict(
        collect_sorted_rows(scores.filter("held_out"), "doc_id", "bits_per_byte")
    )
    assert (
        set(held_out_scores) == held_out_ids
        and np.median([*held_out_scores.values()]) < 2.5
    )
    # The baseline never encodes the bytes of out-of-vocabulary words, so only a good model gets close.
    assert (
        scores.filter("held_out").selectExpr("sum(score) / sum(base_score)").first()[0]
        < 1.06
    )
