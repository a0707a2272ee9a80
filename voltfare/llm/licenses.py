"""Detect the license of every file in a directory tree using TF-IDF cosine similarity and inheritance.

Candidate passages are extracted from each file: lines with legal keywords, individually and as header blocks, plus
the paragraphs and full text of license files. Each distinct passage becomes a sparse TF-IDF vector of unigrams and
bigrams, and a join on the terms gives its cosine similarity to every template. A file that declares no license
inherits one from the nearest ancestor directory that has a license file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    get,
    greatest,
    length,
    lit,
    log,
    lower,
    max_by,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from voltfare.llm import text
from voltfare.llm.license_templates import default_templates
from voltfare.llm.rows import join_to_documents, document_key
from voltfare.operators.joins import join_skewed, repartition_for_parallelism
from voltfare.sources.scratch import materialize, temporary_tables

MIN_COSINE = 0.65
UNRECOGNIZED = "NOASSERTION"
# Maximum number of other lines between two legal lines in the same header block.
HEADER_GAP = 3
CONTENT_COLUMNS = ("text", "path")
LICENSE_COLUMNS = ("license", "license_score", "license_path")

_LEGAL_KEYWORDS = r"(?i)licen[cs]|copyright|rights\W+reserved|warrant|permission|redistribut|public\W+domain|\bCC[ -]?(?:BY|0)\b"
_LICENSE_FILE = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser))?$"
_COPYRIGHT_HOLDER = r"copyright\W+(?:c\W+)?\d{4}.*?(?=all rights|licens|released|\n|$)"
# Matches a clause stating that a license does not apply.
_LICENSE_NEGATION = (
    r"(?:\bnot|n['’]t|\bno longer)\s+(?:licensed|released|distributed|available|covered)\s+(?:under|by)\b"
    r".*?(?=[.;](?:\s|$)|\bbut\b|\n|$)"
)
_TOKEN = r"\p{L}+|\d+(?:\.[1-9])?"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Add ``license, license_score, license_path, license_origin`` to files with a slash-separated ``path``.

    ``templates`` has the columns ``license`` and ``text``. The origin is ``stated`` or ``inherited``, the score is the
    cosine similarity, and the path points to the file that declares the license; all are null if no license applies.
    The match with the highest ``substance`` is selected, so "All rights reserved" above a grant does not override it;
    ties are broken by name. A license file that matches no template yields ``NOASSERTION`` and still overrides those
    in ancestor directories. Files without a path are excluded from inheritance, and files without text declare nothing.
    """
    spark = files.sparkSession
    normalized_path = regexp_replace(
        regexp_replace("path", r"(?<![^/])\./", ""), r"^/+|/+(?=/)", ""
    )
    keyed = files.select(
        document_key(CONTENT_COLUMNS), normalized_path.alias("path"), "text"
    )
    keyed = keyed.withColumn(
        "governs", coalesce(col("path").rlike(_LICENSE_FILE), lit(False))
    )
    with temporary_tables(spark) as persist_result:
        passages = materialize(
            _extract_passages(repartition_for_parallelism(keyed)), "passages"
        )
        unique_passages = (
            passages.filter(col("text").isNotNull())
            .select("passage", "text")
            .dropDuplicates(["passage"])
        )
        matches = match_templates(
            unique_passages,
            default_templates(spark) if templates is None else templates,
        )
        matches = materialize(matches.filter(col("cosine") >= min_cosine), "matches")

        passage_matches = join_skewed(
            passages.drop("text"), matches, ["passage"], "left"
        )
        stated_license = struct(
            coalesce(-col("substance"), lit(0)).alias("order"),
            coalesce("license", lit(UNRECOGNIZED)).alias("license"),
            col("cosine").alias("license_score"),
            col("path").alias("license_path"),
        )
        stated_license = F.min(
            when(col("license").isNotNull() | col("governs"), stated_license)
        ).alias("own")
        stated = passage_matches.groupBy(
            "row", "governs", regexp_replace("path", "[^/]*$", "").alias("directory")
        ).agg(stated_license)
        stated = materialize(stated, "stated")

        inherited = materialize(_nearest_license_files(stated), "inherited")
        joined = join_skewed(
            stated, inherited, ["directory"], "left", weight=_path_weight()
        )
        origin = when(col("own").isNotNull(), "stated").when(
            col("above").isNotNull(), "inherited"
        )
        resolved = joined.select(
            "row",
            coalesce("own", "above").alias("found"),
            origin.alias("license_origin"),
        )
        resolved = resolved.dropna().select(
            "row", *(f"found.{name}" for name in LICENSE_COLUMNS), "license_origin"
        )
        resolved = persist_result(resolved.dropDuplicates(["row"]), "licenses")
    return join_to_documents(
        files,
        resolved,
        content=CONTENT_COLUMNS,
        weight=2 + coalesce(length("license_path"), lit(0)) / 64,
    )


def match_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the best match for each passage (``passage, text``) that shares a term with a template.

    The output columns are ``passage, license, cosine, substance``. Terms used by fewer licenses get a higher IDF
    weight. ``substance`` is the cosine similarity multiplied by the L2 norm of the template vector.
    """
    templates = templates.select("license", "text").dropna().distinct()
    template_key = struct("license", xxhash64("text").alias("wording")).alias(
        "template"
    )
    template_terms = materialize(
        _term_frequencies(templates.select(template_key, "text"), "template"),
        "template-terms",
    )
    num_licenses = template_terms.select("template.license").distinct().count()
    doc_frequencies = template_terms.groupBy("term").agg(
        count_distinct("template.license").alias("users")
    )

    def compute_tfidf(terms: DataFrame, id_col: str) -> DataFrame:
        idf = 1 + log((1 + num_licenses) / (1 + coalesce("users", lit(0))))
        term_stats = join_skewed(terms, doc_frequencies, ["term"], "left")
        weight = (col("frequency") * idf).alias(f"{id_col}_weight")
        return materialize(
            term_stats.select(id_col, "term", weight), f"{id_col}-vectors"
        )

    def compute_norms(vectors: DataFrame, id_col: str) -> DataFrame:
        return vectors.groupBy(id_col).agg(
            sqrt(F.sum(col(f"{id_col}_weight") ** 2)).alias(f"{id_col}_length")
        )

    template_vectors = compute_tfidf(template_terms, "template")
    passage_vectors = compute_tfidf(_term_frequencies(passages, "passage"), "passage")
    postings = template_vectors.join(
        compute_norms(template_vectors, "template"), "template"
    )
    dot_products = join_skewed(passage_vectors, postings, ["term"]).groupBy(
        "passage", "template", "template_length"
    )
    dot_products = dot_products.agg(
        F.sum(col("passage_weight") * col("template_weight")).alias("product")
    )
    # Round so that floating-point summation order cannot break ties differently between runs.
    cosine = F.round(col("product") / col("passage_length") / col("template_length"), 9)
    weighted_score = F.round(cosine * col("template_length"), 6).alias("substance")
    best_match = F.min(
        struct(
            (-cosine).alias("order"),
            "template.license",
            cosine.alias("cosine"),
            weighted_score,
        )
    )
    top_matches = (
        dot_products.join(compute_norms(passage_vectors, "passage"), "passage")
        .groupBy("passage")
        .agg(best_match.alias("best"))
    )
    return top_matches.select(
        "passage", "best.license", "best.cosine", "best.substance"
    )


def _extract_passages(files: DataFrame) -> DataFrame:
    """Return ``row, path, governs, passage, text`` per passage. Files without passages get one row with null text."""
    legal_text = when(col("governs") | col("text").rlike(_LEGAL_KEYWORDS), col("text"))
    lines = col("lines")
    legal_line_numbers = col("legal")
    annotated = files.withColumn("lines", text.lines(legal_text))
    line_numbers = transform(
        lines, lambda line, line_number: when(line.rlike(_LEGAL_KEYWORDS), line_number)
    )
    annotated = annotated.withColumn("legal", array_compact(line_numbers))

    def find_block_boundaries(step: int) -> Column:
        def is_boundary(line_number: Column, index: Column) -> Column:
            return coalesce(
                F.abs(get(legal_line_numbers, index + step) - line_number)
                > HEADER_GAP + 1,
                lit(True),
            )

        return F.filter(legal_line_numbers, is_boundary)

    def extract_block(first: Column, last: Column) -> Column:
        return array_join(F.slice(lines, first + 1, last - first + 1), "\n")

    def extract_padded_block(first: Column, last: Column) -> Column:
        """Include one line of context on each side, since a sentence may cross the block boundary."""
        return extract_block(greatest(first - 1, lit(0)), last + 1)

    blocks = (
        zip_with(find_block_boundaries(-1), find_block_boundaries(1), extract)
        for extract in (extract_block, extract_padded_block)
    )
    headers = concat(
        transform(legal_line_numbers, lambda line_number: lines[line_number]), *blocks
    )
    license_file_passages = concat(headers, array("text"), split("text", r"\n\s*\n"))
    passage_text = explode_outer(
        array_distinct(when(col("governs"), license_file_passages).otherwise(headers))
    )
    passages = annotated.select("row", "path", "governs", passage_text.alias("text"))
    # Give each file without passages its own join key to avoid skewing them all into one partition.
    return passages.withColumn(
        "passage", xxhash64(coalesce("text", col("row").cast("string")))
    )


def _term_frequencies(texts: DataFrame, id_col: str) -> DataFrame:
    """Return log-scaled unigram and bigram frequencies as ``<id_col>, term, frequency``.

    Copyright notices, negated license clauses and ".0" version suffixes are stripped before tokenizing.
    """
    normalized = replace(lower("text"), lit("licenc"), lit("licens"))
    normalized = regexp_replace(
        normalized, rf"{_COPYRIGHT_HOLDER}|{_LICENSE_NEGATION}|(?<=\d)\.0", " "
    )
    tokenized = texts.select(
        id_col, regexp_extract_all(normalized, lit(_TOKEN), 0).alias("words")
    )
    bigrams = transform(
        "words", lambda word, index: concat(word, lit(" "), get("words", index + 1))
    )
    terms = tokenized.select(
        id_col, explode(concat("words", array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(id_col, xxhash64("term").alias("term")).agg(
        (1 + log(count("*"))).alias("frequency")
    )


def _nearest_license_files(stated: DataFrame) -> DataFrame:
    """Return ``directory, above``: the match for the license file in each directory or its nearest ancestor."""
    directory_licenses = (
        stated.filter("governs").groupBy("directory").agg(F.min("own").alias("above"))
    )
    directory_licenses = materialize(directory_licenses, "governed")
    directories = stated.select(col("directory").alias("below")).dropna().distinct()
    directories = directories.withColumn(
        "depth", explode(sequence(lit(0), regexp_count("below", lit("/"))))
    )
    path_segments = F.slice(split("below", "(?<=/)"), 1, col("depth"))
    ancestors = directories.withColumn("directory", array_join(path_segments, ""))
    candidates = join_skewed(
        ancestors, directory_licenses, ["directory"], weight=_path_weight()
    )
    return candidates.groupBy(col("below").alias("directory")).agg(
        max_by("above", "depth").alias("above")
    )


def _path_weight() -> Column:
    return 2 + length("directory") / 32
