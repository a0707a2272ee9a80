"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Scaling by the log-count ratio lets discriminative features carry more weight under the same regularization penalty
(Wang and Manning, 2012). Character n-grams need no vocabulary or tokenizer, and tolerate inflection and misspelling.
Features are rates per thousand characters, so chance matches do not accumulate in a long, non-toxic text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    pmod,
    udf,
    when,
    xxhash64,
)

from voltfare.config import SEED
from voltfare.llm.per_text import HASH_MULTIPLIER, apply_text_udf, normalize_letters
from voltfare.operators.joins import repartition_for_parallelism
from voltfare.sources.scratch import materialize, temporary_tables

SHORTEST_GRAM, LONGEST_GRAM = 4, 7
BUCKET_BITS = 21
# Added to the text length when computing rates, to dampen the rates of very short texts.
PADDING_CHARS = 300
# Additive smoothing: the pseudocount for every n-gram, split between the classes in proportion to their sizes.
SMOOTHING = 4.0
# Cap parallelism: the sample is small, and every counting task emits a table as large as the hash space.
MAX_TRAINING_TASKS = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on a seeded sample of at most ``max_examples`` labels and the top ``features`` n-grams."""

    max_examples: int = 40_000
    features: int = 4_096
    penalty: float = 1.0
    iterations: int = 60
    seed: int = SEED


@dataclass(frozen=True, eq=False)
class Classifier:
    """A fitted model: the hash buckets of the selected n-grams, their log-count ratios, and the regression weights."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def _columns(self) -> np.ndarray:
        bucket_to_index = np.full(1 << BUCKET_BITS, -1, np.int32)
        bucket_to_index[self.buckets] = np.arange(len(self.buckets))
        return bucket_to_index

    def features(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scaled values of the features present in the text."""
        letters = normalize_letters(text)
        indices = self._columns[ngram_buckets(letters)]
        indices, counts = np.unique(indices[indices >= 0], return_counts=True)
        return indices, self.ratios[indices] * counts * 1000 / (
            len(letters) + PADDING_CHARS
        )

    def probability(self, text: bytes) -> float:
        """Return the predicted probability that the text is toxic."""
        indices, values = self.features(text)
        return (
            1 + math.tanh((self.intercept + self.weights[indices] @ values) / 2)
        ) / 2


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> Classifier:
    """Fit on the documents whose ``doc_id`` is labelled 0 or 1 in ``label_col``. Other labels and null ids are ignored.

    Examples are deduplicated by text and label. If a class has no example containing a letter, the model falls back to
    the prior: every text gets the smoothed fraction of toxic examples, or 0.1 if there are no examples at all.
    """
    labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).filter(col("label").isin(0, 1))
    labels = labels.dropna().distinct()
    sample_key = pmod(xxhash64(lit(training.seed), "doc_id"), 2**40)
    # Downsample first, so that the exact limit has few rows to sort.
    downsampled = labels.filter(
        sample_key < 2**40 * (2 * training.max_examples + 100) / max(labels.count(), 1)
    )
    sampled_labels = broadcast(
        downsampled.orderBy(sample_key, "doc_id", "label").limit(training.max_examples)
    )
    with temporary_tables(docs.sparkSession):
        examples = (
            docs.select("doc_id", col("text").cast("binary"))
            .join(sampled_labels, "doc_id")
            .drop("doc_id")
        )
        num_partitions = min(
            docs.sparkSession.sparkContext.defaultParallelism, MAX_TRAINING_TASKS
        )
        examples = materialize(
            examples.distinct().repartition(num_partitions), "examples"
        ).coalesce(num_partitions)
        num_rows, num_toxic = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        buckets, ratios = _log_count_ratios(examples, training.features)
        prior = Classifier(
            buckets,
            ratios,
            np.zeros(len(buckets)),
            math.log((num_toxic + 0.1) / (num_rows - num_toxic + 0.9)),
        )
        if not len(buckets):
            return prior

        @udf(returnType=VectorUDT(), useArrow=True)
        def vectorize(text: bytes | None) -> SparseVector:
            return SparseVector(len(buckets), *prior.features(text or b""))

        vectors = examples.select(
            vectorize("text").alias("features"),
            "label",
            xxhash64("text", "label").alias("place"),
        )
        # One sorted partition fixes the summation order for a deterministic fit (at most max_examples x features entries).
        vectors = (
            materialize(vectors, "vectors").coalesce(1).sortWithinPartitions("place")
        )
        reg_param = training.penalty / num_rows
        model = LogisticRegression(
            regParam=reg_param, maxIter=training.iterations, standardization=False
        ).fit(vectors)
        return replace(
            prior, weights=model.coefficients.toArray(), intercept=model.intercept
        )


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, based only on the text.

    A null or empty text scores like one without features. Duplicate texts get identical scores; no ranking is applied.
    """
    return repartition_for_parallelism(docs).withColumn(
        "score", apply_text_udf(classifier.probability, "double")
    )


def ngram_buckets(letters: np.ndarray) -> np.ndarray:
    """Return the hash bucket of every character n-gram."""
    hashes, buckets = letters * HASH_MULTIPLIER, []
    for length in range(2, LONGEST_GRAM + 1):
        hashes = (hashes[:-1] + letters[length - 1 :]) * HASH_MULTIPLIER
        if length >= SHORTEST_GRAM:
            buckets.append(hashes >> np.uint64(64 - BUCKET_BITS))
    return np.concatenate(buckets).view(np.int64)


def _log_count_ratios(
    examples: DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top ``num_features`` buckets by G-test statistic, and return them with their log-count ratios."""
    counts = examples.mapInArrow(
        _count_documents, "bucket bigint, clean bigint, toxic bigint"
    )
    counts = counts.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    counts = materialize(counts, "grams")
    clean_total, toxic_total = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean_total or not toxic_total:
        return np.empty(0, np.int64), np.empty(0)

    fractions = {
        "clean": clean_total / (clean_total + toxic_total),
        "toxic": toxic_total / (clean_total + toxic_total),
    }

    def g_test_term(class_col: str) -> Column:
        expected = (col("clean") + col("toxic")) * fractions[class_col]
        return when(
            col(class_col) > 0, col(class_col) * log(col(class_col) / expected)
        ).otherwise(0)

    def log_rate(class_col: str) -> Column:
        return log(col(class_col) / fractions[class_col] + SMOOTHING)

    top_buckets = counts.orderBy(
        desc(g_test_term("clean") + g_test_term("toxic")), "bucket"
    ).limit(num_features)
    selected = top_buckets.select(
        "bucket", (log_rate("toxic") - log_rate("clean")).alias("ratio")
    ).toArrow()
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's document frequency in a partition's distinct clean and toxic texts."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            # With fancy indexing, += increments a bucket only once even if its index is repeated.
            counts[int(label)][
                ngram_buckets(normalize_letters(text.as_py() or b""))
            ] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]}
    )
