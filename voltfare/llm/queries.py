"""Predefined corpus queries. Each applies one operator, with production settings, to the tables in a directory."""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    count,
    crc32,
    lit,
    min_by,
    size,
    struct,
)

from voltfare.llm import (
    boilerplate,
    decontamination,
    forest,
    jaccard,
    language,
    mixing,
    quality,
    search,
    sharding,
    surrogates,
    toxicity,
)
from voltfare.llm.rows import join_to_documents
from voltfare.llm.shingles import SimilarityConfig
from voltfare.llm.text import UNSPACED_SCRIPT_RANGES

SURROGATE_KEY_SETTING = "spark.voltfare.surrogates.secret"
# This key is public and only suitable for testing. For real data, configure a secret key with the setting above.
TRIAL_KEY = "voltfare trial key"
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the file or directory ``name.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, and count the lines removed from each document."""
    cleaned = boilerplate.remove_boilerplate(read_corpus_table(spark, data_dir))
    return cleaned.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed_lines")
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates, and report the count and types of the entities replaced in each document."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        warnings.warn(
            f"anyone can test guesses against these surrogates; set {SURROGATE_KEY_SETTING}",
            stacklevel=2,
        )
    pseudonymized = surrogates.replace_personal_data(
        read_corpus_table(spark, data_dir), key.encode()
    )
    entity_types = array_join(array_sort(array_distinct("surrogates.kind")), ",")
    entity_count = size("surrogates").cast("long")
    return pseudonymized.select(
        "doc_id", "text", entity_count.alias("n_entities"), entity_types.alias("kinds")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of matched items, the best match and its length."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    match_order = struct(-col("containment"), "item_id")
    leak_stats = leaks.groupBy("row").agg(
        count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        *(min_by(name, match_order).alias(name) for name in ("item_id", "item_words")),
    )
    joined = join_to_documents(docs, leak_stats).fillna(0, ["n_items", "containment"])
    return joined.select(
        "doc_id", (col("n_items") > 0).alias("contaminated"), *leak_stats.columns[1:]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with source weights cycling 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "row.doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from profiles trained on 80% of the corpus; the rest is marked ``held_out``."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _in_fold(0, of=5))
    predictions = language.identify_languages(
        docs, language.learn_profiles(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    groups = jaccard.similarity_groups(
        read_corpus_table(spark, data_dir), count_links=False
    )
    return groups.select("row.doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, whether it is too short or repetitive, and whether it passes all rules."""
    evaluated = quality.apply_rules(
        read_corpus_table(spark, data_dir), report=BASE_COUNTS
    )
    base_failed = (col("n_words") < 50) | (
        100 * col("n_repeat_words") > 50 * col("n_words")
    )
    return evaluated.select(
        "doc_id", *BASE_COUNTS, base_failed.alias("base_failed"), "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on 75% of the corpus; the rest is ``held_out``."""
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", _in_fold(2, of=4).alias("held_out")
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(2, of=4))
    scored = toxicity.score_toxicity(docs, toxicity.train_classifier(docs, labels))
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, co-locating identical texts where they fit."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "text_crc32", crc32(col("text").cast("binary"))
    )
    sharded = sharding.assign_shards(
        docs, sharding.link_by_key(docs, coalesce("text", lit("")))
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at a threshold of 0.8 on four-word shingles, and flag the document to keep per group."""
    groups = forest.near_copy_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    )
    is_canonical = col("row.doc_id").eqNullSafe(col("component_id")).alias("kept")
    return groups.select("row.doc_id", "n_shingles", "component_id", is_canonical)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten lexical matches for each benchmark item, which also surfaces paraphrased leaks."""
    return search.search(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a row's id hashes to the given fold. Rows with a null id belong to every fold."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % of == fold, lit(True)
    )


# Reference implementations of three of the queries in DuckDB SQL.
BOILERPLATE_FREE_TEXTS_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, line, number, trim(line, e' \t\r\f' || chr(11)) AS bare
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, number)
), shared AS (
    SELECT bare FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 5
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (shared.bare IS NULL), '') AS text,
        count(shared.bare) AS n_removed_lines
    FROM lines LEFT JOIN shared ON lines.bare = shared.bare GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
BENCHMARK_LEAKS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id,
        regexp_extract_all(regexp_replace(lower(text), '[{UNSPACED_SCRIPT_RANGES}]', ' \0 ', 'g'), '[\pL\pM\pN]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE item_id IS NOT NULL AND len(words) > 0
), placed AS (
    SELECT doc_id, item_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), runs AS (
    SELECT doc_id, item_id, (count(*) OVER (PARTITION BY doc_id, item_id))::INTEGER AS item_words,
        list(word) OVER (PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed
), shingles AS (
    SELECT DISTINCT doc_id, item_id, item_words, array_to_string(run[:width], ' ') AS shingle
    FROM runs, widths WHERE width <= len(run) AND (item_id IS NULL OR width = least(item_words, 5))
), wanted AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS size FROM shingles WHERE item_id IS NOT NULL
), leaks AS (
    SELECT shingles.doc_id, wanted.item_id, wanted.item_words, count(*) / size AS containment
    FROM shingles JOIN wanted USING (shingle) GROUP BY 1, 2, 3, size HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    coalesce(max(containment), 0) AS containment, first(item_id ORDER BY containment DESC, item_id) AS item_id,
    first(item_words ORDER BY containment DESC, item_id) AS item_words
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""
BENCHMARK_SEARCH_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
), counts AS (
    SELECT doc_id, item_id, translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
        count(*) AS tf
    FROM texts, unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS split(term)
    GROUP BY ALL
), postings AS (
    SELECT doc_id, term, tf, sum(tf) OVER (PARTITION BY doc_id) AS length, count(*) OVER (PARTITION BY term) AS df,
        count(DISTINCT doc_id) OVER () AS n_docs, sum(tf) OVER () AS n_terms
    FROM counts WHERE item_id IS NULL
), scores AS (
    SELECT item_id, postings.doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * postings.tf // (1000 * postings.tf + 8 * (10 + 90 * length * n_docs // n_terms)))
    )::BIGINT AS score
    FROM postings JOIN counts USING (term) WHERE item_id IS NOT NULL GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
