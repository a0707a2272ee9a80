"""Mix sources to target weights using systematic sampling.

Each document in a source has an expected copy count of ``target / size``. A running total of those counts is computed
per source and shifted by a random offset, and a document is emitted once for each integer its interval crosses. The
actual copy count is therefore always the floor or ceiling of the expected count.

Documents are ordered from longest to shortest, so a source's rounding error is at most the word count of its longest
document. When that is significant, the expected counts are rescaled incrementally: after each *long* document, the
subsequent ones share only the remaining word budget.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    rint,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from voltfare.config import SEED
from voltfare.functions.numeric import clip
from voltfare.llm import text
from voltfare.llm.rows import (
    join_to_documents,
    with_row_number,
    document_key,
    temp_column_name,
)
from voltfare.operators.joins import join_skewed
from voltfare.operators.ranking import with_running_total
from voltfare.sources.scratch import materialize, temporary_tables

# Expected copies are summed in fixed point, so the sample does not depend on how the rows are partitioned.
FIXED_POINT, UNITS = "decimal(15,9)", 10**9
# A document is long if it exceeds 1 / LONG_DOCS_PER_SOURCE of its source's words, which bounds their number.
LONG_DOCS_PER_SOURCE = 512
CONTENT_COLUMNS = ("text", "source")


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    The output has ``budget`` times the corpus's word count. Each source is capped at ``max_repeats`` times its own.
    """

    budget: float = 1.0
    max_repeats: int = 3
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.budget < 0 or not 1 <= self.max_repeats < 1_000_000:
            raise ValueError(
                "budget must not be negative, and max_repeats must lie between 1 and a million"
            )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``pattern`` round-robin to the sources in code-point order, nulls last."""
    ranked = with_running_total(
        docs.select("source").distinct(), lit(1), [col("source").asc_nulls_last()]
    )
    weights = lit([float(weight) for weight in pattern])
    return ranked.select(
        "source", weights[(col("before") % len(pattern)).cast("int")].alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``row, source, size, source_size, target, expected, copies`` per row, with sizes and targets in words.

    ``weights`` has the columns ``source`` and ``weight``. Null is treated as a regular source. Sources without a
    positive weight and documents without words are never sampled. Ties in size are broken by a seeded hash.
    Duplicate rows are all counted and sampled individually.
    """
    with temporary_tables(docs.sparkSession) as persist_result:
        doc_sizes = docs.select(
            document_key(CONTENT_COLUMNS),
            struct("source").alias("origin"),
            text.word_count(col("text")),
        )
        doc_sizes = doc_sizes.toDF("row", "origin", "size").withColumn(
            "serial", monotonically_increasing_id()
        )
        doc_sizes = materialize(doc_sizes, "sizes")
        targets = source_targets(doc_sizes, weights, config).withColumn(
            "random_offset", _sampling_offset(config)
        )
        join_weight = 1 + length(col("origin").cast("string")) / 64
        sort_keys = [
            -col("size"),
            xxhash64(lit(config.seed), "row"),
            col("row"),
            col("serial"),
        ]
        doc_targets = join_skewed(doc_sizes, targets, ["origin"], weight=join_weight)
        rescaled = materialize(
            _rescale_for_long_documents(doc_targets, sort_keys, config),
            "long-documents",
        )

        source_rates = targets.join(rescaled.select("origin", "rate"), "origin", "left")
        doc_rates = join_skewed(doc_sizes, source_rates, ["origin"], weight=join_weight)
        doc_rates = doc_rates.join(rescaled.select(inline("long")), "serial", "left")
        rate = when(
            col("size") > 0, coalesce("rate", col("target") / col("source_size"))
        ).otherwise(0)
        doc_rates = doc_rates.withColumn(
            "expected", coalesce(col("units") / UNITS, rate).cast(FIXED_POINT)
        )

        cumulative = with_running_total(
            doc_rates.drop("units", "rate"), col("expected"), sort_keys, ["origin"]
        )
        start = col("before") + (col("random_offset") / UNITS).cast(FIXED_POINT)
        copies = (
            (floor(start + col("expected")) - floor(start)).cast("int").alias("copies")
        )
        return persist_result(
            cumulative.select(
                "row",
                "origin.source",
                "size",
                "source_size",
                "target",
                "expected",
                copies,
            ),
            "mix",
        )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row by its copy count from ``plan_mix``, leaving its columns unchanged."""
    copies_col, extras_col, row_number_col = (temp_column_name() for _ in range(3))
    min_copies = F.min("copies")
    copy_counts = plan_mix(docs, weights, config).groupBy("row")
    copy_counts = copy_counts.agg(
        min_copies.alias(copies_col),
        (F.sum("copies") - min_copies * count("*")).alias(extras_col),
    )
    copy_counts = materialize(
        copy_counts.filter(col(copies_col) + col(extras_col) > 0), "taken"
    )
    sampled = join_to_documents(docs, copy_counts, "inner", CONTENT_COLUMNS)
    has_extras = col(extras_col) > 0
    if not copy_counts.filter(has_extras).isEmpty():
        # Only some of the rows in each of these duplicate groups get an extra copy.
        duplicates = with_row_number(
            sampled.filter(has_extras), document_key(CONTENT_COLUMNS), row_number_col
        )
        duplicates = duplicates.withColumn(
            copies_col,
            col(copies_col) + (col(row_number_col) < col(extras_col)).cast("int"),
        )
        sampled = sampled.filter(~has_extras).union(duplicates.drop(row_number_col))
    return sampled.withColumn(
        copies_col, explode(array_repeat(lit(0), copies_col))
    ).drop(copies_col, extras_col)


def source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return ``origin, source_size, target``, allocating by weight and redistributing the excess of capped sources.

    Uses water-filling: every target is ``min(level * weight, cap)``. Each iteration raises the level by distributing
    the remaining budget over the uncapped sources, and collects only one aggregate row regardless of the source count.
    """
    weights = weights.filter(col("weight").between(0, 1e300))
    weights = weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sources.join(weights, "origin", "left").fillna({"weight": 0.0}), "sources"
    )

    cap = col("source_size") * config.max_repeats
    level = 0.0
    while True:
        is_capped = level * col("weight") >= cap
        totals = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        )
        total_words, capped_words, uncapped_weight = (
            value or 0 for value in totals.first()
        )
        next_level = (
            (config.budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + 1e-12):
            return sources.select(
                "origin",
                "source_size",
                least(level * col("weight"), cap).alias("target"),
            )
        level = next_level


def _sampling_offset(config: MixConfig) -> Column:
    """Return the seeded starting offset of a source's running total, in fixed-point units."""
    return pmod(xxhash64(lit(config.seed), "origin"), UNITS)


def _rescale_for_long_documents(
    doc_targets: DataFrame, sort_keys: list[Column], config: MixConfig
) -> DataFrame:
    """For each source with ``long`` documents, compute their expected copies and the sampling ``rate`` of the rest.

    A long document's expected count, in fixed-point units, is its proportional share of the remaining word budget. It
    is clipped so that rounding up cannot exceed the target and rounding down cannot leave a shortfall too large for
    the shorter documents to fill. If both bounds cannot hold, the count with the smaller error is used.
    """

    def sample_document(acc: Column, doc: Column) -> Column:
        size = doc["size"]
        remaining_budget = acc["owed"]
        remaining_words = acc["words"] - doc["size"]
        nearest_copies = floor(
            (remaining_budget - config.max_repeats * remaining_words / 2) / size + 0.5
        )
        min_copies = least(
            ceil((remaining_budget - config.max_repeats * remaining_words) / size),
            nearest_copies,
        )
        expected = clip(
            remaining_budget / acc["words"],
            min_copies,
            greatest(floor(remaining_budget / size), nearest_copies),
        )
        units = rint(clip(expected, 0, config.max_repeats) * UNITS).cast("long")
        end_position = acc["position"] + units
        return struct(
            (end_position % UNITS).alias("position"),
            (remaining_budget - size * floor(end_position / UNITS)).alias("owed"),
            remaining_words.alias("words"),
            concat(acc["units"], array(units)).alias("units"),
        )

    long_docs = doc_targets.filter(
        col("size") * LONG_DOCS_PER_SOURCE > col("source_size")
    )
    sorted_docs = sort_array(
        collect_list(struct(struct(*sort_keys), "serial", "size"))
    ).alias("docs")
    initial_state = struct(
        col("random_offset").alias("position"),
        col("target").alias("owed"),
        col("source_size").alias("words"),
        array().cast("array<bigint>").alias("units"),
    )
    docs_by_source = long_docs.groupBy(
        "origin", "source_size", "target", "random_offset"
    ).agg(sorted_docs)
    sampled = docs_by_source.select(
        "origin",
        "docs.serial",
        inline(array(aggregate("docs", initial_state, sample_document))),
    )
    rate = clip(try_divide("owed", "words"), 0, config.max_repeats)
    return sampled.select(
        "origin", arrays_zip("serial", "units").alias("long"), rate.alias("rate")
    )
