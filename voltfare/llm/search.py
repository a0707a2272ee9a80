"""Ranked lexical search: BM25 top-k retrieval using tiled dense matrix multiplication.

A score is the sum, over a query's terms, of the term's *weight* (IDF) times its *impact* (normalized term frequency)
in the document. Both are integers, so scores are exact and rankings do not depend on summation order.

1. Queries are split into blocks of bounded size. One corpus scan per block extracts that block's query terms.
2. Each query tile has its own small vocabulary. Its weights over that vocabulary and the impacts of a document tile
   are dense float64 matrices, multiplied with BLAS. The number of terms per product is capped so that sums stay
   below 2^53, where doubles are exact, and the products are accumulated as integers.
3. Each tile emits every hit at or above its k-th best score, and each task keeps its top k per query. Only those are
   shuffled, so neither very common terms nor heavily duplicated documents create a hot key.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    log,
    octet_length,
    row_number,
    size,
)

from voltfare.llm.per_text import apply_text_udf, spans
from voltfare.operators.joins import join_skewed, repartition_for_parallelism
from voltfare.operators.ranking import with_running_total
from voltfare.sources.scratch import drop_materialized, materialize, temporary_tables
from voltfare.sources.store import create_empty_df

WEIGHT_UNITS, IMPACT_UNITS = 1_000, 1_000_000
MAX_EXACT_DOUBLE_INT = 2**53
# Per-query overhead counted toward the block size, in addition to the query text.
QUERY_BYTES = 32
_HITS_SCHEMA = "query bigint, doc_id bigint, score bigint"
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class ScoringConfig:
    """Maximum hits per query, and the BM25 parameters k1 (in tenths) and b (in percent)."""

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "top must be positive, k1_tenths not negative, and b_percent between 0 and 100"
            )


@dataclass(frozen=True)
class TilingConfig:
    """Tile dimensions and query block size in bytes. These affect runtime and memory usage, never the result."""

    queries: int = 64
    docs: int = 512
    terms: int = 1_024
    block_bytes: int = 2 * 2**20

    def __post_init__(self) -> None:
        if min(self.queries, self.docs, self.terms, self.block_bytes) < 1:
            raise ValueError("all sizes must be positive")


@dataclass(frozen=True)
class Postings:
    """A sparse term-document matrix with ``texts`` columns and entries sorted by term."""

    terms: np.ndarray
    owners: np.ndarray
    values: np.ndarray
    texts: int

    @classmethod
    def of(cls, terms: np.ndarray, values: np.ndarray, lengths: np.ndarray) -> Self:
        """Build postings from concatenated per-text entries, where ``lengths`` holds each text's entry count."""
        order = np.argsort(terms)
        return cls(
            terms[order],
            np.repeat(np.arange(len(lengths)), lengths)[order],
            values[order],
            len(lengths),
        )

    def dense(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the rows for the terms in ``vocabulary`` as a dense matrix."""
        starts = np.searchsorted(self.terms, vocabulary)
        lengths = np.searchsorted(self.terms, vocabulary, side="right") - starts
        indices = spans(starts, lengths)
        matrix = np.zeros((len(vocabulary), self.texts))
        matrix[np.repeat(np.arange(len(vocabulary)), lengths), self.owners[indices]] = (
            self.values[indices]
        )
        return matrix


def search(
    docs: DataFrame,
    items: DataFrame,
    scoring: ScoringConfig = ScoringConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top documents for each query (``item_id, text``) as ``item_id, rank, doc_id, score``.

    Ranks start at 1. Only positive scores are returned, so null or empty queries and documents never match. Ties are
    broken by ascending ``doc_id``, nulls last. Every row of ``docs`` is a document, including duplicates, and every
    distinct row of ``items`` is a query. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = repartition_for_parallelism(docs.select(col("doc_id").cast("long"), "text"))
    with temporary_tables(spark) as persist:
        distinct_items = (
            items.select("item_id", col("text").cast("binary"))
            .dropna(subset=["text"])
            .distinct()
        )
        with_offsets = with_running_total(
            distinct_items, octet_length("text") + QUERY_BYTES, ["text", "item_id"]
        )
        queries = materialize(
            with_offsets.withColumnRenamed("before", "query"), "queries"
        )

        block, hits = floor(col("query") / tiling.block_bytes), create_empty_df(
            spark, f"{_HITS_SCHEMA}, rank int"
        )
        for (block_id,) in queries.select(block).distinct().collect():
            block_queries = (
                queries.filter(block == block_id)
                .select("query", "text")
                .toArrow()
                .sort_by("query")
            )
            hits = hits.union(_search_block(texts, block_queries, scoring, tiling))
        item_hits = join_skewed(hits, queries.select("query", "item_id"), ["query"])
        return persist(item_hits.select("item_id", "rank", "doc_id", "score"), "hits")


def tokenize(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A to Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def tile_scores(weights: Postings, impacts: Postings, max_terms: int) -> np.ndarray:
    """Compute the exact score matrix for a query tile against a document tile."""
    max_product = max(1, int(weights.values.max(initial=0)) * IMPACT_UNITS)
    chunk_size = min(max_terms, (MAX_EXACT_DOUBLE_INT - 1) // max_product)
    vocabulary = np.unique(weights.terms)
    scores = np.zeros((weights.texts, impacts.texts), np.int64)
    for start in range(0, len(vocabulary), chunk_size):
        terms = vocabulary[start : start + chunk_size]
        scores += (weights.dense(terms).T @ impacts.dense(terms)).astype(np.int64)
    return scores


def _search_block(
    texts: DataFrame, queries: pa.Table, scoring: ScoringConfig, tiling: TilingConfig
) -> DataFrame:
    """Return the top hits for one block of queries as ``query, doc_id, score, rank``."""
    term_to_id: dict[bytes, int] = {}
    query_terms = [
        np.array(
            [
                term_to_id.setdefault(term, len(term_to_id))
                for term in dict.fromkeys(tokenize(text))
            ],
            np.int32,
        )
        for text in queries["text"].to_pylist()
    ]
    counts = apply_text_udf(
        partial(_count_terms, term_to_id),
        "length bigint, terms array<int>, counts array<int>",
    )
    term_counts = materialize(
        texts.select("doc_id", counts.alias("counted")).select("doc_id", "counted.*"),
        "term-counts",
    )

    n_docs, n_terms = term_counts.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()
    idf = floor(WEIGHT_UNITS * log((2 * n_docs + 2) / (2 * count("*") + 1))).alias(
        "weight"
    )
    idf_table = (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .agg(idf)
        .toArrow()
    )
    weights = np.zeros(len(term_to_id), np.int64)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()

    tiles = []
    for start in range(0, len(query_terms), tiling.queries):
        tile_slice = slice(start, start + tiling.queries)
        terms = np.concatenate(query_terms[tile_slice])
        lengths = np.array(list(map(len, query_terms[tile_slice])))
        tiles.append(
            (
                queries["query"][tile_slice].to_numpy(),
                Postings.of(terms, weights[terms], lengths),
            )
        )
    ranker = _Ranker(tiles, n_docs, n_terms, scoring, tiling)
    candidates = term_counts.filter(size("terms") > 0).mapInArrow(
        ranker.best_of_task, _HITS_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), asc_nulls_last("doc_id"))
    )
    hits = materialize(
        candidates.withColumn("rank", rank).filter(col("rank") <= scoring.top),
        "block-hits",
    )
    drop_materialized(term_counts)
    return hits


def _count_terms(
    numbers: dict[bytes, int], text: bytes
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return a text's token count, and the ids and frequencies of its terms found in the ``numbers`` vocabulary."""
    terms = tokenize(text)
    term_ids = np.fromiter(map(numbers.get, terms, repeat(-1)), np.int32, len(terms))
    unique_ids, counts = np.unique(term_ids[term_ids >= 0], return_counts=True)
    return len(terms), unique_ids, counts.astype(np.int32)


@dataclass(frozen=True)
class _Ranker:
    """Per-task top-k ranker, holding each tile's query ids and weights along with the corpus statistics."""

    tiles: list[tuple[np.ndarray, Postings]]
    documents: int
    all_terms: int
    scoring: ScoringConfig
    tiling: TilingConfig

    def best_of_task(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        empty_hits = pa.table(
            dict.fromkeys(("query", "doc_id", "score"), pa.array([], pa.int64()))
        )
        top_hits = [empty_hits] * len(self.tiles)
        tile_size = self.tiling.docs
        for docs in (
            batch.slice(start, tile_size)
            for batch in batches
            for start in range(0, len(batch), tile_size)
        ):
            impacts = self._impacts(docs)
            for tile_idx, (query_ids, weights) in enumerate(self.tiles):
                scores = tile_scores(weights, impacts, self.tiling.terms)
                kth = max(len(docs) - self.scoring.top, 0)
                rows, columns = np.nonzero(
                    scores >= np.partition(scores, kth)[:, kth, None].clip(1)
                )
                hits = {
                    "query": query_ids[rows],
                    "doc_id": docs["doc_id"].take(columns),
                    "score": scores[rows, columns],
                }
                top_hits[tile_idx] = self._leaders(
                    pa.concat_tables([top_hits[tile_idx], pa.table(hits)])
                )
        yield from pa.concat_tables(top_hits).combine_chunks().to_batches()

    def _impacts(self, docs: pa.RecordBatch) -> Postings:
        """Compute tf / (tf + k1 * (1 - b + b * length / avgdl)) in millionths, with the length norm in whole percent."""
        b = self.scoring.b_percent
        n_entries = docs["terms"].value_lengths().to_numpy()
        norms = [
            100 - b + b * length * self.documents // self.all_terms
            for length in docs["length"].to_pylist()
        ]
        scaled_tf = 1_000 * docs["counts"].flatten().to_numpy().astype(np.int64)
        impacts = (
            IMPACT_UNITS
            * scaled_tf
            // (scaled_tf + self.scoring.k1_tenths * np.repeat(norms, n_entries))
        )
        return Postings.of(docs["terms"].flatten().to_numpy(), impacts, n_entries)

    def _leaders(self, hits: pa.Table) -> pa.Table:
        sorted_hits = hits.sort_by(
            [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
        )
        query_ids = sorted_hits["query"].to_numpy()
        return sorted_hits.filter(
            np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids)
            < self.scoring.top
        )
