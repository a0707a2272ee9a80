"""Column expressions for tokenizing text into words and lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    split,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Scripts that are written without spaces: Thai and Lao, Myanmar, Khmer, kana, and Han.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{FF66}-\x{FF9F}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}"
)


def word_count(text: Column) -> Column:
    """Count the words in the text. Null input returns 0."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def lines(text: Column) -> Column:
    """Split the text on line feeds. Null input returns null."""
    return split(text, "\n")


def normalized_words(text: Column) -> Column:
    """Tokenize the text into lowercase alphanumeric words, ignoring punctuation, spacing and case.

    In scripts written without spaces, each character is its own token.
    """
    word_chars = r"\p{L}\p{M}\p{N}"
    pattern = rf"[a-z0-9[{word_chars}&&[^{UNSPACED_SCRIPT_RANGES}]]]+|[\P{{ASCII}}&&[{word_chars}]]"
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(pattern), 0)
