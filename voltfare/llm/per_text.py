"""An Arrow UDF wrapper for per-text Python functions, and NumPy helpers for code-point arrays."""

import unicodedata
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SPACE = ord(" ")
# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Lookup table of letters and combining marks by code point. No letters lie beyond it, and its last entry is False.
_IS_WORD_CHAR = np.array(
    [unicodedata.category(chr(code_point))[0] in "LM" for code_point in range(0x33500)]
)


def apply_text_udf(func: Callable[[bytes], Any], result_type: str) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each row's ``text`` in Arrow batches. Nulls are passed as empty bytes."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py() or b"") for text in texts], arrow_type)

    return process_batch(col("text").cast("binary"))


def decode_utf8(text: bytes) -> str:
    """Decode UTF-8 text, substituting replacement characters for invalid bytes."""
    return text.decode(errors="replace")


def normalize_letters(text: bytes) -> np.ndarray:
    """Return the code points of the lowercased letters, with a single space before, between and after words."""
    code_points = np.frombuffer(
        f" {decode_utf8(text).lower()} ".encode("utf-32-le"), np.uint32
    )
    is_word_char = _IS_WORD_CHAR.take(code_points, mode="clip")
    keep_mask = is_word_char | np.concatenate(([True], is_word_char[:-1]))
    return np.where(is_word_char, code_points, SPACE)[keep_mask].astype(np.uint64)


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate(
            ([len(sorted_values) > 0], sorted_values[1:] != sorted_values[:-1])
        )
    )


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given spans."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
