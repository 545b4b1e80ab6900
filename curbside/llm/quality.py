"""Document quality classification using pooled random-indexing vectors and a small MLP."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.corpus import (
    bounded_sample,
    in_fold,
    apply_text_transform,
    read_labels,
    read_texts,
)
from curbside.llm.network import MLPClassifier
from curbside.llm.random_indexing import WordVectors
from curbside.llm.tasks import Batches, Columns, annotate, map_tasks, slices


@dataclass(frozen=True)
class QualityModel:
    """Fixed-size broadcast word vectors and the classifier trained on them."""

    vectors: Broadcast[WordVectors]
    network: MLPClassifier


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> QualityModel:
    """Train word vectors on all ``docs`` and a classifier on the ``quality`` column of ``labels``.

    The classifier is fitted on at most ``max_examples`` labelled documents, sampled by hash. Labels
    other than 0 and 1, and labels of unknown documents, are ignored. Features use only the text.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(WordVectors.learn(docs))

    def featurize(batches: Batches) -> Iterator[Columns]:
        for batch in slices(batches):
            features = vectors.value.pooled(batch["text"]).astype(np.float32)
            yield [
                batch["doc_id"],
                batch["quality"],
                [row.tobytes() for row in features],
            ]

    valid_labels = labels.filter("quality IN (0, 1)").select(
        "doc_id", F.col("quality").cast("int")
    )
    sampled_labels = F.broadcast(bounded_sample(valid_labels, max_examples))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(
        sampled_labels, "doc_id"
    )
    featurized = map_tasks(
        texts, featurize, "doc_id long, quality int, features binary"
    )
    deduplicated = featurized.groupBy("doc_id", "quality").agg(
        F.min("features").alias("features")
    )
    examples = deduplicated.toArrow().sort_by(
        [("doc_id", "ascending"), ("quality", "ascending")]
    )

    flat_features = np.frombuffer(
        b"".join(examples["features"].to_pylist()), np.float32
    )
    features = flat_features.reshape(len(examples), vectors.value.width)
    return QualityModel(
        vectors, MLPClassifier.fit(features, examples["quality"].to_numpy())
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (probability of high quality) and ``predicted`` (1 if ``score >= 0.5``).

    Null and empty texts are scored as texts with no words. Rows are scored independently, without
    a shuffle. A model trained without labels scores every text 0.5.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        scores = model.network.probabilities(model.vectors.value.pooled(batch["text"]))
        return [scores, (scores >= 0.5).astype(np.int32)]

    return annotate(docs, score_batch, "score double, predicted int")


def filter_high_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows of ``docs`` predicted to be high quality, with the same columns."""
    return apply_text_transform(
        docs, lambda texts: score_quality(texts, model).filter("predicted = 1")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the labels and score all documents; ``held_out`` flags the rest."""
    docs = read_texts(spark, data_dir)
    held_out = in_fold(1, 3)
    model = train_quality_model(docs, read_labels(spark, data_dir).filter(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
