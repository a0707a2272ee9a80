"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length one to three. The distance between a document and a
language is the out-of-place measure: the sum of rank differences over the n-grams in the document's profile.
Each n-gram is encoded by bit-packing its code points into one integer, so distinct n-grams never collide.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, row_number, xxhash64

from voltfare.errors import InputError
from voltfare.llm.per_text import (
    SPACE,
    decode_utf8,
    apply_text_udf,
    run_starts,
    normalize_letters,
    spans,
)
from voltfare.llm.rows import temp_column_name
from voltfare.operators.joins import repartition_for_parallelism
from voltfare.sources.scratch import materialize

UNDETERMINED = "und"
LANGUAGE_PROFILE_NGRAMS = 1_000
DOCUMENT_PROFILE_NGRAMS = 300
# Every task holds all profiles in memory. This limit is enough for thousands of languages.
MAX_PROFILE_ROWS = 5_000_000
RANKING_GROUPS = 256
MAX_BUFFERED_NGRAMS = 2_000_000
CODE_POINT_BITS = np.uint64(21)


def learn_profiles(
    labelled_docs: DataFrame, grams: int = LANGUAGE_PROFILE_NGRAMS
) -> DataFrame:
    """Return ``lang, gram, rank`` for each language's most frequent n-grams across its texts, ranked from 0.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time. Frequency ties are
    broken by n-gram length and then by code points.
    """
    texts = labelled_docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), col("text").cast("binary")
    )
    partial_counts = repartition_for_parallelism(texts).mapInArrow(
        _count_by_language, "lang string, gram bigint, count bigint"
    )
    ranked = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    # Two-stage top-k: rank within hash buckets first, so that no task sorts all the n-grams of a language.
    for partition_cols in (["lang", pmod(xxhash64("gram"), RANKING_GROUPS)], ["lang"]):
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(desc("count"), "gram")
        )
        ranked = ranked.withColumn("rank", rank).filter(col("rank") <= grams)
    return materialize(
        ranked.select("lang", "gram", (col("rank") - 1).alias("rank")), "profiles"
    )


def identify_languages(
    docs: DataFrame, profiles: DataFrame, grams: int = DOCUMENT_PROFILE_NGRAMS
) -> DataFrame:
    """Add ``lang_pred``, the language with the nearest profile, and ``score`` (1 for equal ranks, 0 for no overlap).

    Only the text is used. Ties go to the first language by name. Null texts and texts without letters are labelled
    ``und`` with score 0, as is every text when there are no profiles.
    """
    profile_table = (
        profiles.select("lang", "gram", "rank")
        .limit(MAX_PROFILE_ROWS + 1)
        .toArrow()
        .sort_by("gram")
    )
    if len(profile_table) > MAX_PROFILE_ROWS:
        raise InputError(
            f"the profiles have more than {MAX_PROFILE_ROWS} rows; does lang hold languages?"
        )
    languages, language_indices = np.unique(
        profile_table["lang"].to_numpy(), return_inverse=True
    )
    known_grams = profile_table["gram"].to_numpy().astype(np.uint64)
    known_ranks = profile_table["rank"].to_numpy()
    max_distance = max(grams, known_ranks.max(initial=0) + 1)

    def predict_language(text: bytes) -> tuple[str, float]:
        if not len(languages) or not any(map(str.isalpha, decode_utf8(text))):
            return UNDETERMINED, 0.0
        doc_grams, counts = count_ngrams(text)
        doc_profile = doc_grams[np.argsort(-counts, kind="stable")[:grams]]
        match_starts = np.searchsorted(known_grams, doc_profile)
        match_counts = np.searchsorted(known_grams, doc_profile, "right") - match_starts
        match_indices = spans(match_starts, match_counts)
        rank_distances = np.abs(
            known_ranks[match_indices]
            - np.repeat(np.arange(len(doc_profile)), match_counts)
        )
        # An n-gram missing from a language's profile gets the maximum distance, so only matches add to the score.
        scores = np.bincount(
            language_indices[match_indices],
            max_distance - rank_distances,
            len(languages),
        )
        return languages[scores.argmax()], scores.max() / (
            max_distance * len(doc_profile)
        )

    prediction_col = temp_column_name()
    predictions = repartition_for_parallelism(docs).withColumn(
        prediction_col,
        apply_text_udf(predict_language, "lang_pred string, score double"),
    )
    return predictions.withColumns(
        {name: col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)


def count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted distinct n-grams and their counts. Each lies within a word and its surrounding spaces."""
    letters = normalize_letters(text)
    bigrams = letters[:-1] << CODE_POINT_BITS | letters[1:]
    trigrams = bigrams[:-1] << CODE_POINT_BITS | letters[2:]
    in_word = letters != SPACE
    grams = np.sort(
        np.concatenate((letters[in_word], bigrams, trigrams[in_word[1:-1]]))
    )
    starts = run_starts(grams)
    return grams[starts], np.diff(starts, append=len(grams))


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language, flushing whenever the buffer reaches its size limit."""
    counts_by_lang, buffer_size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            counts_by_lang[lang].append(
                ngram_counts := count_ngrams(text.as_py() or b"")
            )
            buffer_size += len(ngram_counts[0]) + 32
            if buffer_size >= MAX_BUFFERED_NGRAMS:
                yield from (_sum_ngram_counts(*item) for item in counts_by_lang.items())
                counts_by_lang, buffer_size = defaultdict(list), 0
    yield from (_sum_ngram_counts(*item) for item in counts_by_lang.items())


def _sum_ngram_counts(
    lang: str, doc_counts: list[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    grams, counts = (
        np.concatenate(column).astype(np.int64) for column in zip(*doc_counts)
    )
    encoded_grams = pa.array(grams).dictionary_encode()
    totals = np.bincount(encoded_grams.indices.to_numpy(), counts).astype(np.int64)
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(totals)),
            "gram": encoded_grams.dictionary,
            "count": totals,
        }
    )
