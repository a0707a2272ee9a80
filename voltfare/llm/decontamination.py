"""Find short benchmark items inside long documents using MinHash containment search.

An item is *contained* in a document that has at least ``min_percent`` percent of the item's word shingles. Jaccard
similarity misses these matches because a leaked question is a tiny fraction of a long page, so the search is asymmetric.

1. Items are partitioned by size, in powers of two. An item's signature is its bottom-k MinHash, where k exceeds the
   number of missing shingles allowed at the partition's largest size. This guarantees no false negatives.
   Items shorter than a shingle get one partition per length, with that length as the shingle *width*.
2. Each partition has a maximum signature hash and a minimum document length. For each width, a document's sketch holds
   its hashes up to the maximum across the partitions it is long enough for. Sketches are joined to the signatures.
3. An item is a candidate if its missing signature hashes do not exceed its total allowance of missing shingles. Only
   candidates are verified against all their shingles, in a join on document and shingle that spreads the work across
   tasks even when one page contains many items.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from voltfare.llm import text
from voltfare.llm.rows import join_to_documents, document_key
from voltfare.operators.joins import (
    fits_broadcast,
    join_skewed,
    join_skewed_single_pass,
    repartition_for_parallelism,
)
from voltfare.sources.scratch import materialize, temporary_tables

# Pad signatures beyond the minimum for full recall, so that one coincidental match does not produce a candidate.
EXTRA_SIGNATURE_HASHES = 3
# Shingles in more than this many items are common phrases. Signatures rank them last to limit candidate fan-out.
COMMON_PHRASE_ITEMS = 8
MIN_HASH_VALUE = -(2**63)


@dataclass(frozen=True)
class ContainmentRule:
    """Shingle width and containment threshold that define a benchmark leak."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and min_percent between 1 and 100"
            )

    def may_lack(self, size: Column) -> Column:
        """Return how many of an item's shingles can be missing from a document that still counts as containing it."""
        return floor(size * (100 - self.min_percent) / 100)


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``row, item_id, containment, item_words`` for each benchmark item (``item_id, text``) in each document.

    Words are case-insensitive runs of letters and digits, or single characters in scripts without spaces. Items shorter
    than a shingle must match in full. Such matches may be coincidental, so ``item_words`` reports the item's length.
    Items with null text or no words never match. Duplicate documents and items are reported once.
    """
    with temporary_tables(docs.sparkSession) as persist:
        shingled_items = materialize(_build_item_shingle_sets(items, rule), "items")
        item_sets = shingled_items.select("item", "width", "wanted").dropDuplicates(
            ["item"]
        )
        signatures = materialize(_build_signatures(item_sets, rule), "signatures")
        partitions = (
            signatures.groupBy("width", "min_words")
            .agg(F.max("hash").alias("ceiling"))
            .collect()
        )
        texts = docs.select("doc_id", "text")
        candidates = materialize(
            _find_candidates(texts, signatures, partitions), "candidates"
        )

        overlaps = (
            _shared_shingles(texts, candidates, item_sets, partitions)
            .groupBy("row", "item", "size")
            .count()
        )
        size, n_shared = col("size"), col("count")
        leaks = overlaps.filter(size - n_shared <= rule.may_lack(size)).withColumn(
            "containment", n_shared / size
        )
        with_ids = join_skewed(
            leaks,
            shingled_items.select("item", "item_id", "item_words").distinct(),
            ["item"],
        )
        best_matches = with_ids.groupBy("row", "item_id").agg(
            F.max(struct("containment", "item_words")).alias("best")
        )
        return persist(best_matches.select("row", "item_id", "best.*"), "leaks")


def decontaminate(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop documents containing any benchmark item, however short. Documents with null or empty text are kept."""
    return join_to_documents(
        docs, find_leaks(docs, items, rule).select("row").distinct(), "anti"
    )


def _shingle_hash_at(start: Column, width: int) -> Column:
    """Hash ``width`` elements of ``words`` beginning at ``start``, or the remaining ones if there are fewer."""
    return xxhash64(*(get("words", start + offset) for offset in range(width)))


def _build_item_shingle_sets(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Compute each item's shingle hashes (``wanted``) and their ``width``. Identical sets share an ``item`` key."""
    tokenized = items.select(
        "item_id", text.normalized_words(col("text")).alias("words")
    ).filter(F.size("words") > 0)
    width = least(F.size("words"), lit(rule.shingle_words))
    starts = sequence(lit(0), F.size("words") - width)
    hashes = array_distinct(
        transform(starts, lambda start: _shingle_hash_at(start, rule.shingle_words))
    )
    sets = tokenized.select(
        "item_id",
        F.size("words").alias("item_words"),
        width.alias("width"),
        hashes.alias("wanted"),
    )
    return sets.withColumn("item", xxhash64(sort_array("wanted")))


def _build_signatures(item_sets: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return one row per item and signature hash, with the hits ``needed`` and the partition's ``width, min_words``."""
    hashes = item_sets.select(
        "item", "width", F.size("wanted").alias("size"), explode("wanted").alias("hash")
    )
    common_phrases = (
        hashes.groupBy("hash").count().filter(col("count") > COMMON_PHRASE_ITEMS)
    )
    rank = row_number().over(
        Window.partitionBy("item").orderBy(col("count").asc_nulls_first(), "hash")
    )
    ranked = join_skewed(hashes, common_phrases, ["hash"], "left").withColumn(
        "rank", rank
    )

    min_size = F.pow(2, length(F.bin("size")) - 1).cast("long")
    signature_length = least(
        rule.may_lack(2 * min_size - 1) + EXTRA_SIGNATURE_HASHES, col("size")
    )
    return ranked.filter(col("rank") <= signature_length).select(
        "hash",
        "item",
        "width",
        (signature_length - rule.may_lack(col("size"))).alias("needed"),
        (min_size - rule.may_lack(min_size) + col("width") - 1).alias("min_words"),
    )


def _document_shingles(texts: DataFrame, partitions: list[Row]) -> DataFrame:
    """Return ``row, n_words, start, hash, ceiling`` for every document shingle at each width in ``partitions``.

    ``ceiling`` is the maximum signature hash across the partitions of that width that the document is long enough for.
    It is never null, because Spark would evaluate the null check first and tokenize the text again to do so.
    """
    widths = sorted({part.width for part in partitions}) or [1]
    n_words = col("n_words")
    start = col("start")

    def build_ceiling_col(width: int) -> Column:
        ceilings = (
            when(n_words >= part.min_words, part.ceiling)
            for part in partitions
            if part.width == width
        )
        return reduce(greatest, ceilings, lit(MIN_HASH_VALUE)).alias(f"ceiling_{width}")

    def build_shingle_cols(width: int) -> list[Column]:
        shingle_hash = when(start + width <= n_words, _shingle_hash_at(start, width))
        return [shingle_hash.alias("hash"), col(f"ceiling_{width}").alias("ceiling")]

    tokenized = texts.select(
        document_key(), text.normalized_words(col("text")).alias("words")
    )
    starts = when(n_words >= widths[0], sequence(lit(0), n_words - widths[0]))
    with_ceilings = tokenized.withColumn("n_words", F.size("words")).select(
        "*", *map(build_ceiling_col, widths)
    )
    # Avoid a second generator in the common single-width case, to keep the work in the codegen inner loop.
    shingle_cols = (
        [inline(array(*(struct(*build_shingle_cols(width)) for width in widths)))]
        if widths[1:]
        else build_shingle_cols(widths[0])
    )
    return with_ceilings.withColumn("start", explode(starts)).select(
        "row", "n_words", "start", *shingle_cols
    )


def _find_candidates(
    texts: DataFrame, signatures: DataFrame, partitions: list[Row]
) -> DataFrame:
    """Return ``row, item`` pairs where the document matches enough of the item's signature hashes."""
    sketches = _document_shingles(
        repartition_for_parallelism(texts), partitions
    ).filter(col("hash") <= col("ceiling"))
    hits = join_skewed_single_pass(
        sketches.drop("ceiling"), signatures, ["hash"], "inner"
    )
    hits = hits.filter(col("n_words") >= col("min_words"))
    hit_counts = hits.groupBy("row", "item", "needed").agg(
        count_distinct("hash").alias("hits")
    )
    return hit_counts.filter(col("hits") >= col("needed")).select("row", "item")


def _shared_shingles(
    texts: DataFrame, candidates: DataFrame, item_sets: DataFrame, partitions: list[Row]
) -> DataFrame:
    """Return ``row, item, size`` once for each shingle shared by a document and a candidate item."""
    doc_shingles = _document_shingles(
        join_to_documents(texts, candidates.select("row").distinct(), "semi"),
        partitions,
    )
    if fits_broadcast(
        all_item_hashes := item_sets.select(explode("wanted").alias("hash"))
    ):
        doc_shingles = doc_shingles.join(broadcast(all_item_hashes), "hash", "semi")
    item_shingles = join_skewed(
        candidates, item_sets, ["item"], weight=1 + F.size("wanted") / 8
    )
    item_shingles = item_shingles.select(
        "row", "item", F.size("wanted").alias("size"), explode("wanted").alias("hash")
    )
    return item_shingles.join(
        doc_shingles.select("row", "hash").distinct().hint("merge"),
        ["row", "hash"],
        "semi",
    )
