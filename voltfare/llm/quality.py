"""Text quality rules, applied as a short-circuit cascade.

A document is kept if no rule rejects it, so rule order affects only the cost, never the result. The cascade is
planned on a sample: it profiles each rule's runtime and rejections, then greedily picks the rule that rejects the
most remaining documents per second.
"""

import re
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from voltfare.config import SEED
from voltfare.llm.per_text import decode_utf8, apply_text_udf
from voltfare.llm.rows import temp_column_name
from voltfare.operators.joins import repartition_for_parallelism

SAMPLE_ROWS = 2_000
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
_LETTER = re.compile(r"[^\W\d_]")


class TextMetrics:
    """Text metrics used by the quality rules. Each metric is computed lazily and cached."""

    def __init__(self, text: bytes) -> None:
        self.text = text
        self.words = text.split()
        self.n_words = len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Total number of code points across all words."""
        return len(decode_utf8(b"".join(self.words)))

    @cached_property
    def n_symbols(self) -> int:
        """Number of markup and decoration characters (``SYMBOLS``)."""
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Non-blank lines of the text."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by repeated trigrams, including each trigram's first occurrence."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(REPEAT_WINDOW))))
        counts = Counter(ngrams)
        if len(counts) == len(ngrams):
            return 0
        is_repeated = np.fromiter(map(counts.__getitem__, ngrams), np.int64) > 1
        return np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW)))

    @cached_property
    def word_counts(self) -> Counter[bytes]:
        """Frequency of each word."""
        return Counter(self.words)

    @cached_property
    def n_letterless_words(self) -> int:
        """Number of words that contain no letter in any script."""
        candidates = (word for word in self.word_counts if not word[:1].isalpha())
        return sum(
            self.word_counts[word]
            for word in candidates
            if not _LETTER.search(decode_utf8(word))
        )

    @cached_property
    def n_capital_words(self) -> int:
        """Number of all-uppercase words."""
        return sum(map(str.isupper, decode_utf8(b" ".join(self.words)).split(" ")))


Rule = Callable[[TextMetrics], bool]

# Each rule returns True to reject a text. All rules are language-agnostic, and none enforces a maximum text length.
RULES: Mapping[str, Rule] = {
    "too_short": lambda text: text.n_words < 50,
    "repeated_phrases": lambda text: 100 * text.n_repeat_words > 50 * text.n_words,
    "repeated_lines": lambda text: 100 * text.n_dup_lines > 50 * len(text.lines),
    "one_word_dominates": lambda text: 100 * max(text.word_counts.values(), default=0)
    > 30 * text.n_words,
    "symbols": lambda text: 100 * text.n_symbols > 10 * text.n_words,
    "odd_word_length": lambda text: not 3 * text.n_words
    <= text.word_chars
    <= 12 * text.n_words,
    "few_letters": lambda text: 100 * text.n_letterless_words > 20 * text.n_words,
    "shouting": lambda text: 100 * text.n_capital_words > 50 * text.n_words,
}


def apply_rules(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the ``TextMetrics`` counts listed in ``report``.

    ``rejected_by`` is the first rule that rejected the document, or null if it was kept. When several rules would
    reject a document, it depends on the profiled rule order; ``kept`` never does. Null and empty texts have no words,
    so the default rules reject them. Each row is evaluated independently, including duplicates.
    """
    result_col = temp_column_name()
    evaluated = repartition_for_parallelism(docs).withColumn(
        result_col, _evaluate_rules(docs, rules, report, sample_rows)
    )
    return evaluated.withColumns(
        {name: col(result_col)[name] for name in (*report, "kept", "rejected_by")}
    ).drop(result_col)


def filter_by_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the rows that ``apply_rules`` would keep, with the input schema unchanged."""
    return docs.filter(_evaluate_rules(docs, rules, (), sample_rows)["kept"])


def plan_cascade(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[str]:
    """Return the rule names in evaluation order, based on profiling about ``sample_rows`` documents.

    Rules that reject none of the remaining sample come last, cheapest first. An empty sample preserves the input order.
    """
    names = list(rules)
    predicates = list(rules.values())

    def profile_rules(text: bytes) -> tuple[list[bool], list[float]]:
        rejected, seconds = [], []
        for predicate in predicates:
            metrics = TextMetrics(text)
            start_time = time.perf_counter()
            rejected.append(bool(predicate(metrics)))
            seconds.append(time.perf_counter() - start_time)
        return rejected, seconds

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), SEED
    )
    trials = sample.select(
        apply_text_udf(
            profile_rules, "rejected array<boolean>, seconds array<double>"
        ).alias("trial")
    )
    seconds = array(
        *(F.sum(col("trial.seconds")[rule_idx]) for rule_idx in range(len(names)))
    )
    outcomes = (
        trials.groupBy("trial.rejected")
        .agg(count("*").alias("docs"), seconds.alias("seconds"))
        .collect()
    )

    def rule_priority(rule_idx: int) -> tuple[float, float]:
        cost = sum(outcome.seconds[rule_idx] for outcome in outcomes) + 1e-9
        return (
            sum(outcome.docs for outcome in outcomes if outcome.rejected[rule_idx])
            / cost,
            -cost,
        )

    order: list[int] = []
    while len(order) < len(names):
        order.append(
            max(
                (rule_idx for rule_idx in range(len(names)) if rule_idx not in order),
                key=rule_priority,
            )
        )
        outcomes = [outcome for outcome in outcomes if not outcome.rejected[order[-1]]]
    return [names[rule_idx] for rule_idx in order]


def _evaluate_rules(
    docs: DataFrame, rules: Mapping[str, Rule], report: Sequence[str], sample_rows: int
) -> Column:
    cascade = [(name, rules[name]) for name in plan_cascade(docs, rules, sample_rows)]

    def evaluate_text(text: bytes) -> tuple:
        metrics = TextMetrics(text)
        rejected_by = next(
            (name for name, predicate in cascade if predicate(metrics)), None
        )
        return (
            rejected_by is None,
            rejected_by,
            *(getattr(metrics, name) for name in report),
        )

    return apply_text_udf(
        evaluate_text,
        ", ".join(
            [
                "kept boolean",
                "rejected_by string",
                *(f"{name} bigint" for name in report),
            ]
        ),
    )
