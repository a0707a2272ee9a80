"""Pseudonymize personal data (PII) with surrogates derived from a secret key.

Masking with a tag destroys what a model could learn from a text: coreference, and what an address looks like. Here
each entity is replaced by a synthetic one of the same kind, gender, script and format. Across the whole corpus,

- all mentions of one entity get the same surrogate, regardless of formatting or capitalization,
- different entities get different surrogates, and
- no surrogate collides with a real entity in the corpus.

Supported kinds are given and family names, street, e-mail and IP addresses, phone, card, social security and bank
account numbers, and secrets such as access tokens. Name detection is not limited to a known list: see ``people``.
"""

from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    signum,
    sort_array,
    struct,
    udf,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from voltfare.llm.entities import find_mentions
from voltfare.llm.lookalikes import propose, match_original_format
from voltfare.llm.names import FAMILY_NAME, GIVEN_NAME, NAME_KINDS
from voltfare.llm.per_text import decode_utf8, apply_text_udf
from voltfare.llm.rows import join_to_documents, document_key, temp_column_name
from voltfare.operators.joins import join_skewed, repartition_for_parallelism
from voltfare.sources.scratch import materialize, temporary_tables

MAX_ATTEMPTS = 200
# A candidate name is a common word if it occurs in lower case at least once per this many documents using it as a name.
NAME_TO_LOWERCASE_RATIO = 4
ENTITY_KEYS = ["kind", "value"]
# Matches a lowercase word in running text, but not part of an address, a path or an identifier.
_LOWERCASE_WORD_PATTERN = r"(?<!\S)\p{Ll}++(?=[,.;:!?)]*+(?!\S))"
_MENTIONS_SCHEMA = "array<struct<start: int, end: int, kind: string, value: string, gender: int, doubts: array<string>>>"
_REWRITTEN_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize ``text`` and add ``surrogates``: the kind, start and end of each in the new text, in code points.

    The result is deterministic for a given key and corpus, and an entity keeps its surrogate across corpora unless it
    collides. Anyone with the key can test guesses, so keep it secret. Texts without personal data, including null or
    empty ones, are unchanged and have no spans. Duplicate rows are rewritten identically.
    """
    if not key:
        raise ValueError("the key must not be empty")
    with temporary_tables(docs.sparkSession) as persist_result:
        detected = apply_text_udf(
            lambda text: find_mentions(decode_utf8(text)), _MENTIONS_SCHEMA
        )
        texts = repartition_for_parallelism(docs.select("doc_id", "text"))
        mentions = texts.select(document_key(), inline_outer(detected)).where(
            col("kind").isNotNull()
        )
        mentions = materialize(
            _confirmed_mentions(
                materialize(mentions.distinct(), "possible-mentions"), texts
            ),
            "mentions",
        )
        entities = mentions.groupBy(*ENTITY_KEYS).agg(
            signum(F.sum("gender")).cast("int").alias("gender")
        )
        replacements = join_skewed(
            mentions,
            choose_surrogates(entities, key),
            ENTITY_KEYS,
            weight=1 + length("value") / 32,
        )
        edit = struct("start", "end", *ENTITY_KEYS, "surrogate")
        edits_col = temp_column_name()
        doc_edits = persist_result(
            replacements.groupBy("row").agg(
                sort_array(collect_list(edit)).alias(edits_col)
            ),
            "edits",
        )

    joined = join_to_documents(
        docs, doc_edits, weight=1 + length(col(edits_col).cast("string")) / 32
    )
    rewritten = col(edits_col)
    output_cols = {
        "text": coalesce(rewritten["text"], "text"),
        "surrogates": coalesce(rewritten["spans"], array()),
    }
    return (
        joined.withColumn(edits_col, _edited_text_column(col(edits_col)))
        .withColumns(output_cols)
        .drop(edits_col)
    )


def choose_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Return ``kind, value, surrogate`` for distinct entities that have a ``gender`` column.

    Each pass generates one candidate per entity. A candidate is rejected if it is a real entity or already assigned,
    and a duplicate candidate goes to the first entity. Only unassigned entities are retried, so passes shrink quickly.
    """
    pending = materialize(entities, "entities")
    reserved = pending.select(col("value").alias("surrogate"))
    assignments = []
    for attempt in range(MAX_ATTEMPTS):
        candidate = udf(
            partial(propose, key, attempt=attempt), "string", useArrow=True
        )(*ENTITY_KEYS, "gender")
        candidates = pending.withColumn("surrogate", candidate).groupBy("surrogate")
        candidates = candidates.agg(F.min(struct(*ENTITY_KEYS)).alias("entity")).join(
            reserved, "surrogate", "anti"
        )
        assignments.append(
            assigned := materialize(
                candidates.select("entity.*", "surrogate"), "surrogates"
            )
        )
        pending = materialize(pending.join(assigned, ENTITY_KEYS, "anti"), "entities")
        if pending.isEmpty():
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(assigned.select("surrogate"))
    raise RuntimeError(
        f"the corpus leaves no {pending.first().kind} value free to serve as a surrogate"
    )


def _confirmed_mentions(mentions: DataFrame, texts: DataFrame) -> DataFrame:
    """Drop unconfirmed mentions, and give each name its majority kind so that it maps to a single surrogate."""
    ambiguous_words = mentions.select("row", "start", explode("doubts").alias("word"))
    false_positives = join_skewed(
        ambiguous_words, _find_common_words(ambiguous_words, texts), ["word"], "semi"
    )
    supported = mentions.where(col("doubts").isNotNull()).join(
        false_positives, ["row", "start"], "anti"
    )
    confirmed = mentions.drop("doubts").join(
        supported.select("row", "value").distinct(), ["row", "value"], "semi"
    )
    confirmed = materialize(confirmed, "standing")
    is_name = col("kind").isin(*NAME_KINDS)
    majority_kind = when(
        2 * count_if(col("kind") == GIVEN_NAME) > count("*"), GIVEN_NAME
    ).otherwise(FAMILY_NAME)
    kinds = confirmed.where(is_name).groupBy("value").agg(majority_kind.alias("kind"))
    return confirmed.where(~is_name).unionByName(
        join_skewed(confirmed.where(is_name).drop("kind"), kinds, ["value"])
    )


def _find_common_words(ambiguous_words: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ambiguous words that occur in lower case too often in the corpus to be names."""
    doc_counts = materialize(
        ambiguous_words.groupBy("word").agg(count_distinct("row").alias("named")),
        "doubted",
    )
    if doc_counts.isEmpty():
        return doc_counts
    words = texts.select(
        explode(regexp_extract_all("text", lit(_LOWERCASE_WORD_PATTERN), 0)).alias(
            "word"
        )
    )
    word_counts = words.groupBy("word").count().join(doc_counts, "word")
    return materialize(
        word_counts.where(NAME_TO_LOWERCASE_RATIO * col("count") >= col("named")),
        "ordinary-words",
    )


def _edited_text_column(edits: Column) -> Column:
    """Return the edited ``text`` and its ``spans``. Rows without edits yield null, and their text stays in the JVM."""
    result_type = to_arrow_type(DataType.fromDDL(_REWRITTEN_SCHEMA))

    @arrow_udf(_REWRITTEN_SCHEMA)
    def rewrite(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        has_edits = edit_lists.is_valid()
        rewritten = map(
            _apply_edits,
            texts.filter(has_edits).to_pylist(),
            edit_lists.drop_null().to_pylist(),
        )
        indices = pc.subtract(pc.cumulative_sum(has_edits.cast(pa.int64())), 1)
        return pa.array(list(rewritten), result_type).take(
            pc.if_else(has_edits, indices, None)
        )

    return rewrite(when(edits.isNotNull(), col("text").cast("binary")), edits)


def _apply_edits(text: bytes, edits: list[dict]) -> tuple[str, list[tuple]]:
    original = decode_utf8(text)
    parts = []
    spans = []
    cursor = 0
    output_length = 0
    for start, end, kind, value, surrogate in map(dict.values, edits):
        replacement = match_original_format(original[start:end], kind, value, surrogate)
        parts += [original[cursor:start], replacement]
        output_length += start - cursor + len(replacement)
        spans.append((kind, output_length - len(replacement), output_length))
        cursor = end
    return "".join(parts) + original[cursor:], spans
