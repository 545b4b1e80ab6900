"""Score documents by their likelihood under a language model trained on the corpus.

Uses the ``context_mixing`` model, with an exact unigram model as the baseline.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.context_mixing import (
    END_OF_TEXT,
    CodeLengthScorer,
    ContextCounts,
    MixerTrainer,
    Mixer,
    extract_contexts,
    extract_events,
    extract_next_byte_counts,
)
from curbside.llm.corpus import in_fold, read_texts
from curbside.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_groups,
    map_tasks,
    slices,
    sum_over_tasks,
)
from curbside.llm.words import EncodedWords, to_bytes_list
from curbside.session import interim, materialize

_EVENTS_PER_SHARD = 1 << 19


@dataclass(frozen=True)
class WordCounts:
    """Unigram counts of the training texts, including the ``END_OF_TEXT`` token.

    A bounded number of ``common`` words is broadcast. The ``rare`` words remain in a DataFrame.
    """

    common: Broadcast[pa.Table]
    rare: DataFrame
    ends: int
    total: int
    distinct: int


@dataclass(frozen=True)
class LanguageModel:
    """Exact counts per context, the mixer trained on them, and the baseline's unigram counts.

    ``contexts`` has one row per ``context`` in the training texts. Each entry in ``followers`` is
    packed as ``count * 256 + byte``. ``common`` holds the most frequent events and their costs.
    """

    contexts: DataFrame
    mixer: Mixer
    common: Broadcast[tuple[np.ndarray, np.ndarray]]
    words: WordCounts


def train_model(
    docs: DataFrame, slots: int = 1 << 22, max_common_words: int = 1 << 19
) -> LanguageModel:
    """Train on every byte of every ``text``, treating nulls as empty and counting duplicate rows.

    Context counts are stored in a DataFrame that grows with the corpus. The costs of at most
    ``slots`` events and the counts of at most ``max_common_words`` words are broadcast to reduce
    joins, which does not affect scores. With no training text, every bit has probability 0.5.
    """
    texts = docs.select("text")

    def count_events(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches, 2 * SLICE_BYTES):
            events, _ = extract_events(to_bytes_list(batch["text"]))
            yield np.unique(events.view(np.int64), return_counts=True)

    with interim(docs.sparkSession) as store:
        partial_counts = map_tasks(texts, count_events, "event long, n long")
        events = store(partial_counts.groupBy("event").agg(F.sum("n").alias("n")))
        contexts = _count_contexts(events)
        mixer = _trained_mixer(events, contexts)
        common_costs = _broadcast_common_costs(events, contexts, mixer, slots)
    return LanguageModel(
        contexts, mixer, common_costs, _count_words(texts, max_common_words)
    )


def _count_contexts(events: DataFrame) -> DataFrame:
    def count_next_bytes(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield extract_next_byte_counts(
                _events_to_numpy(batch), batch["n"].to_numpy()
            )

    pairs = map_tasks(
        events, count_next_bytes, "context long, byte long, n long"
    ).groupBy("context", "byte")
    counts = pairs.agg(F.sum("n").alias("n")).groupBy("context")
    packed_counts = F.collect_list(F.col("n") * 256 + F.col("byte")).alias("followers")
    return materialize(counts.agg(packed_counts), "context-counts")


def _map_shards(
    events: DataFrame,
    contexts: DataFrame,
    shard_fn: Callable[[pa.Table, ContextCounts], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``shard_fn`` to bounded shards of distinct events, each with its context counts.

    Events are hash-partitioned by their history; at most 256 events share the same history.
    """

    def list_contexts(shard: pa.Table) -> Columns:
        shard_contexts = pc.unique(extract_contexts(_events_to_numpy(shard)).ravel())
        return [pa.repeat(shard["shard"][0], len(shard_contexts)), shard_contexts]

    def process_shard(shard: pa.Table) -> Columns:
        context_rows = shard.select(["context", "followers"]).drop_null()
        packed_counts = pc.list_flatten(context_rows["followers"]).to_numpy()
        lengths = pc.list_value_length(context_rows["followers"]).to_numpy()
        context_keys = np.repeat(context_rows["context"].to_numpy(), lengths)
        context_counts = ContextCounts(
            context_keys, packed_counts & 255, packed_counts >> 8
        )
        return shard_fn(
            shard.drop_columns(context_rows.column_names).drop_null(), context_counts
        )

    n_shards = max(1, math.ceil(events.count() / _EVENTS_PER_SHARD))
    history = F.shiftright("event", 8)
    sharded = events.withColumn("shard", F.pmod(F.xxhash64(history), F.lit(n_shards)))
    lookup_keys = map_groups(
        sharded, ["shard"], list_contexts, "shard long, context long"
    )
    combined = sharded.unionByName(
        lookup_keys.join(contexts, "context"), allowMissingColumns=True
    )
    return map_groups(combined, ["shard"], process_shard, schema)


def _trained_mixer(events: DataFrame, contexts: DataFrame) -> Mixer:
    """Train one online learner per shard of events and average the results."""

    def train_shard(shard: pa.Table, context_counts: ContextCounts) -> Columns:
        trainer = MixerTrainer()
        trainer.learn(context_counts, _events_to_numpy(shard), shard["n"].to_numpy())
        summary = trainer.summary()
        return [np.arange(len(summary)), summary]

    if events.isEmpty():
        return Mixer.untrained()
    summaries = _map_shards(events, contexts, train_shard, "cell long, value double")
    totals = summaries.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return MixerTrainer.averaged(totals.sort_by("cell")["value"].to_numpy())


def _costs(events: DataFrame, contexts: DataFrame, mixer: Mixer) -> DataFrame:
    """Compute the ``cost`` in bits of each of the distinct ``events``, including unseen ones."""

    def score_shard(shard: pa.Table, context_counts: ContextCounts) -> Columns:
        return [shard["event"], mixer.costs(context_counts, _events_to_numpy(shard))]

    return _map_shards(
        events.select("event"), contexts, score_shard, "event long, cost float"
    )


def _broadcast_common_costs(
    events: DataFrame, contexts: DataFrame, mixer: Mixer, slots: int
) -> Broadcast[tuple[np.ndarray, np.ndarray]]:
    bucket = F.floor(F.log2("n") * 4).alias("level")
    histogram = sorted(events.groupBy(bucket).count().collect(), reverse=True)
    is_common = bucket > _rare_level_cutoff(
        np.array(histogram, np.int64).reshape(-1, 2), slots
    )
    common_costs = _costs(events.filter(is_common), contexts, mixer).toArrow()
    event_keys = _events_to_numpy(common_costs)
    costs = common_costs["cost"].to_numpy()
    order = np.argsort(event_keys)
    return events.sparkSession.sparkContext.broadcast((event_keys[order], costs[order]))


def _rare_level_cutoff(histogram: np.ndarray, capacity: int) -> int:
    """Return the first frequency bucket at which the cumulative size exceeds ``capacity``, or -1.

    Rows of ``histogram`` start with (bucket, size) and are sorted by bucket, descending.
    """
    return int(histogram[np.cumsum(histogram[:, 1]) > capacity, 0].max(initial=-1))


def _events_to_numpy(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return rows["event"].to_numpy().view(np.uint64)


def _count_words(texts: DataFrame, max_common_words: int) -> WordCounts:
    def count_unigrams(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches, 4 * SLICE_BYTES):
            words = EncodedWords.split(batch["text"])
            yield [words.vocabulary, np.bincount(words.codes)]
            yield [[END_OF_TEXT], [batch.num_rows]]

    partial_counts = map_tasks(texts, count_unigrams, "word binary, n long").groupBy(
        "word"
    )
    counts = materialize(partial_counts.agg(F.sum("n").alias("n")), "word-counts")
    # Always treat long words as rare, so the broadcast size is also bounded in bytes.
    bucket = (
        F.when(F.length("word") <= 64, F.floor(F.log2("n") * 4))
        .otherwise(-1)
        .alias("level")
    )
    n_end_tokens = F.sum(F.when(F.col("word") == END_OF_TEXT, F.col("n")).otherwise(0))
    histogram = (
        counts.groupBy(bucket).agg(F.count("*"), F.sum("n"), n_end_tokens).collect()
    )
    histogram = np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 4)
    is_common = bucket > _rare_level_cutoff(histogram, max_common_words)
    common_counts = counts.filter(is_common).toArrow().combine_chunks()
    vocab_size, n_tokens, n_end_tokens = histogram[:, 1:].sum(axis=0).tolist()
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(common_counts)
    return WordCounts(
        broadcast_counts, counts.filter(~is_common), n_end_tokens, n_tokens, vocab_size
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the ``doc_id`` and the likelihood of the full ``text`` for each row of ``docs``.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended;
    a null or empty text has only that token. ``score`` is the log10 probability of the tokens under
    the mixing model, and ``bits_per_byte`` is their code length divided by ``n_bytes``.
    ``base_score`` is the log10 probability under an add-one smoothed unigram model trained on
    ``train_tokens`` tokens; ``n_known`` of the ``n_tokens`` are in its vocabulary. Duplicate rows
    and null ids are scored normally; other columns are ignored.
    """
    common_costs = model.common
    common_counts = model.words.common

    def score_batches(batches: Batches) -> Iterator[Columns]:
        scorer = CodeLengthScorer(*common_costs.value)
        for batch in slices(batches, 2 * SLICE_BYTES):
            sub_batches = slices([batch], SLICE_BYTES // 4)
            results = [
                scorer.bits(to_bytes_list(sub_batch["text"]))
                for sub_batch in sub_batches
            ]
            bits, sizes, rare_events = zip(*results)
            mixer_cols = [
                np.concatenate(bits),
                np.concatenate(sizes),
                pa.concat_arrays(rare_events),
            ]
            unigram_cols = _look_up_common(
                EncodedWords.split(batch["text"]), common_counts.value
            )
            yield [batch["doc_id"], *mixer_cols, *unigram_cols]

    schema = (
        "doc_id long, bits double, n_bytes long, rare_events array<long>, "
        "n_words long, n_common long, common_logs double, others array<binary>"
    )
    scored = map_tasks(
        docs.select(F.col("doc_id").cast("long"), "text"), score_batches, schema
    )
    scored = materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "scores"
    )

    unigrams = model.words
    rare_word_stats = (
        scored.select("row", F.explode("others").alias("word"))
        .join(unigrams.rare, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"),
        )
    )
    n_tokens = F.col("n_words") + 1
    log_count_sum = (
        F.col("common_logs") + F.zeroifnull("rare_logs") + math.log10(unigrams.ends + 1)
    )
    bits = F.col("bits") + F.zeroifnull("rare_bits")
    joined = scored.join(rare_word_stats, "row", "left").join(
        _sum_rare_event_costs(scored, model), "row", "left"
    )
    return joined.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_common") + F.zeroifnull("n_rare") + int(unigrams.ends > 0)).alias(
            "n_known"
        ),
        F.lit(unigrams.total).cast("long").alias("train_tokens"),
        (
            log_count_sum
            - n_tokens * math.log10(unigrams.total + unigrams.distinct + 1)
        ).alias("base_score"),
        (-bits * math.log10(2)).alias("score"),
        "n_bytes",
        (bits / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _sum_rare_event_costs(scored: DataFrame, model: LanguageModel) -> DataFrame:
    """Sum the costs of the non-broadcast events for each ``row``."""
    rare_events = scored.select("row", F.explode("rare_events").alias("event"))
    with interim(scored.sparkSession) as store:
        distinct_events = store(rare_events.select("event").distinct())
        costs = materialize(
            _costs(distinct_events, model.contexts, model.mixer), "rare-costs"
        )
    return (
        rare_events.join(costs, "event")
        .groupBy("row")
        .agg(F.sum("cost").alias("rare_bits"))
    )


def _look_up_common(words: EncodedWords, common_counts: pa.Table) -> Columns:
    """Look up each text's words in ``common_counts``.

    Returns the word count, the match count, the matches' summed log10(count + 1), and the
    unmatched words.
    """
    vocab_indices = pc.index_in(
        common_counts["word"].cast(pa.large_binary()), words.vocabulary
    )
    counts = np.zeros(len(words.vocabulary))
    counts[vocab_indices.drop_null().to_numpy()] = (
        common_counts["n"].filter(vocab_indices.is_valid()).to_numpy()
    )
    log_counts = np.log10(counts + 1)[words.codes]
    unmatched_indices = np.flatnonzero(log_counts == 0)
    offsets = np.searchsorted(unmatched_indices, words.bounds)
    return [
        words.lengths,
        words.lengths - np.diff(offsets),
        np.bincount(words.owners(), log_counts, len(words.lengths)),
        pa.ListArray.from_arrays(
            offsets, words.vocabulary.take(words.codes[unmatched_indices])
        ),
    ]


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on six of seven folds and score all documents, flagging the ``held_out`` fold."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold(2, 7)
    scores = score_documents(docs, train_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
