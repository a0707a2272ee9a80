"""Word shingling and the Jaccard similarity threshold for near-duplicate detection.

In DataFrames, a shingle set is identified by the ``set`` column, a struct of its ``size`` and ``digest``.
"""

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame

from voltfare.llm.per_text import HASH_MULTIPLIER, apply_text_udf, run_starts

Values = TypeVar("Values", np.ndarray, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: shingle sets must have a Jaccard similarity of at least ``min_percent`` percent."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent between 1 and 100"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles as sorted 64-bit hashes. A text shorter than a shingle is treated as one."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(word_hashes))):
            hashes = hashes[:-1] * HASH_MULTIPLIER + word_hashes[offset:]
        hashes = np.sort(hashes.view(np.int64))
        return hashes[run_starts(hashes)]

    def prefix_length(self, size: int) -> int:
        """Return the prefix filter length: one more than the number of shingles a matching set can be missing."""
        return size * (100 - self.min_percent) // 100 + 1

    def holds(self, size_sum: Values, symmetric_diff_size: Values) -> Values:
        """Check whether two sets meet the threshold, given their summed sizes and symmetric difference size."""
        return (100 - self.min_percent) * size_sum >= (
            100 + self.min_percent
        ) * symmetric_diff_size


def digest(shingles: np.ndarray) -> int:
    """Return a signed 64-bit hash that, together with the size, identifies a shingle set."""
    return xxhash.xxh3_64_intdigest(shingles) - 2**63


def build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per ``set``, with sorted ``shingles`` replacing the document. Deduplicates map-side first."""
    deduplicated = texts.drop("doc_id").dropDuplicates(["set"])
    return deduplicated.withColumn(
        "shingles", apply_text_udf(similarity.shingles, "array<bigint>")
    ).drop("text")
