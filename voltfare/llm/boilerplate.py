"""Remove boilerplate lines that appear across many sites.

A line repeated on a single site may be real content, while one found on many sites is a cookie banner or a footer.
Distinct sites per line are estimated with HyperLogLog sketches, built per task and merged during aggregation.
Exact counts are computed only for lines whose estimate is too close to the threshold to be conclusive.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from voltfare.llm import text
from voltfare.llm.rows import join_to_documents, document_key, temp_column_name
from voltfare.operators.joins import join_skewed
from voltfare.sources.scratch import materialize, temporary_tables

MIN_SITES = 5
SKETCH_BITS = 10
# Estimates more than this many standard errors from the threshold skip the exact count.
MARGIN_STD_ERRORS = 7


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``.

    ``removed_lines`` holds their zero-based indices. Lines are trimmed for comparison, and blank lines are always kept.
    Documents with a null site are cleaned but do not contribute to the counts. Duplicate documents and rows count once
    per site. Null text stays null, and text consisting only of boilerplate becomes empty.
    """
    with temporary_tables(docs.sparkSession) as persist:
        lines = materialize(hash_lines(docs, site_col), "lines")
        boilerplate = materialize(
            find_boilerplate_lines(lines, min_sites, sketch_bits).select("line"),
            "boilerplate",
        )
        matches = join_skewed(lines.drop("site"), boilerplate, ["line"], "semi")
        removals = persist(
            matches.groupBy("row").agg(
                sort_array(collect_set("number")).alias("removed_lines")
            ),
            "cuts",
        )

    lines_col = temp_column_name()
    joined = join_to_documents(docs, removals, weight=1 + size("removed_lines") / 8)
    joined = joined.withColumn(
        lines_col, when(col("removed_lines").isNotNull(), text.lines(col("text")))
    )
    retained_indices = array_except(
        sequence(lit(0), size(lines_col) - 1), "removed_lines"
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda index: col(lines_col)[index]), "\n"
    )
    empty_array = array().cast("array<int>")
    output_cols = {
        "text": coalesce(cleaned_text, "text"),
        "removed_lines": coalesce("removed_lines", empty_array),
    }
    return joined.withColumns(output_cols).drop(lines_col)


def hash_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return ``row, site, number, line`` for each non-blank line, where ``line`` is a 96-bit hash."""
    exploded = posexplode(text.lines(col("text"))).alias("number", "line")
    lines = docs.select(
        document_key(),
        when(col(site_col).isNotNull(), xxhash64(site_col)).alias("site"),
        exploded,
    )
    lines = lines.withColumn("line", btrim("line", lit(" \t\r\f\v"))).filter(
        col("line") != ""
    )
    return lines.withColumn(
        "line", struct(xxhash64("line").alias("high"), F.hash("line").alias("low"))
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``line, sites, exact`` for line hashes on at least ``min_sites`` sites; ``exact`` flags exact counts."""
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = math.exp(MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    with_site = lines.filter(col("site").isNotNull())
    estimates = with_site.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites")
    )
    estimates = materialize(
        estimates.filter(col("sites") >= math.floor(min_sites / margin)), "spread"
    )

    is_borderline = col("sites") <= math.ceil(min_sites * margin)
    borderline = join_skewed(
        with_site, estimates.filter(is_borderline).select("line"), ["line"], "semi"
    )
    exact_counts = (
        borderline.groupBy("line")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    approx_counts = estimates.filter(~is_borderline).withColumn("exact", lit(False))
    return approx_counts.unionByName(exact_counts.withColumn("exact", lit(True)))
