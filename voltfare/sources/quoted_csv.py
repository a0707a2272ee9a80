"""Parallel reader for CSV files whose quoted cells may contain line breaks.

Spark's built-in reader uses a single task per multiline file, because a line alone does not show whether it starts a
record. That depends on whether a quote is open, and therefore on all preceding lines. However, a line's exit state can
be computed for both possible entry states (outside or inside quotes), and these transitions compose like a running
quote count:

1. The files are scanned once as plain text, in input splits. Each task tracks the quote state through its split for
   both entry states. This is a cumulative sum in NumPy, which receives only the state flags, not the text.
2. A window over one row per split composes the transitions within each file to resolve each split's entry state.
3. Single-line records need no shuffle. Only the lines of multiline records are shuffled for reassembly.

The resulting records match those of a sequential parser, even when a quote is misplaced.
"""

from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    max_by,
    pmod,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from voltfare.errors import InputError
from voltfare.functions.numeric import coalesce_zero
from voltfare.functions.parsing import pushdown_barrier
from voltfare.operators.joins import join_skewed_with_size
from voltfare.sources.scratch import materialize, materialize_counting

STATES = OUTSIDE, INSIDE = 0, 1
# Broadcast size of a file path row and of a split metadata row, as multiples of a narrow row.
PATH_WEIGHT, SPLIT_WEIGHT = 8, 2

# A quote opens a quoted cell only at the cell's start, and a doubled quote is an escape. These patterns never backtrack.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_PATTERN = rf'(?:{_CELL_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}'
_ENDS_IN_QUOTES_PATTERNS = {
    OUTSIDE: rf"\A{_UNCLOSED_QUOTE_PATTERN}\z",
    INSIDE: rf'\A{_QUOTED_TEXT_PATTERN}(?:"[^,]*+,{_UNCLOSED_QUOTE_PATTERN})?+\z',
}
_EMPTY_LINES = ("", "\r")
# A line's position in its split and whether it is the split's first non-empty line. Then, for each entry state of the
# split, the quote state after the line and the offset back to the first line of its record.
_LINE_MARKERS_SCHEMA = "place bigint, leads boolean, state_0 int, back_0 bigint, state_1 int, back_1 bigint"


class CsvContent(NamedTuple):
    """Parsed CSV input: one row per non-empty ``file``, and one per record with its ``file`` and starting ``line_no``."""

    files: DataFrame
    records: DataFrame


def read_quoted_csv(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> CsvContent:
    """Read a CSV file, or a directory recursively. ``columns`` maps the required headers to output column names.

    Each file has its own header line, with columns in any order; for duplicate headers, the leftmost is used. Cells
    are preserved verbatim as strings. Empty cells and cells missing from a short record are null, but ``""`` is an
    empty string. Lines end in LF or CRLF, and empty lines between records are skipped. A missing path, a missing
    column or an unclosed quote raises an ``InputError``.
    """
    lines = materialize(_scan(spark, path), "csv-lines")
    splits_with_headers = _with_headers(
        _resolve_split_offsets(lines), lines, list(columns)
    )
    is_invalid = (array_min("places") < 0) | col("unclosed").isNotNull()
    splits, split_count, (invalid_count,) = materialize_counting(
        splits_with_headers, "csv-splits", is_invalid
    )
    if split_count == 0:
        raise InputError(f"the CSV input is missing: there is no text at {path}")
    if invalid_count:
        first_invalid = splits.filter(is_invalid).orderBy("file").first()
        if missing_headers := [
            header for header, index in zip(columns, first_invalid.places) if index < 0
        ]:
            raise InputError(f"{first_invalid.file} lacks {', '.join(missing_headers)}")
        raise InputError(
            f"{first_invalid.file}: a quote in the record at line {first_invalid.unclosed} is never closed"
        )

    lookup = splits.select(
        "split", "entry", "shift", "carried", "header_line_no", "places"
    )
    records = _assemble_records(
        join_skewed_with_size(lines, lookup, ["split"], split_count * SPLIT_WEIGHT)
    )
    records = records.select(
        "file", "line_no", "places", pushdown_barrier(cells=_split_cells(col("line")))
    )
    values = (
        _parse_cell(get("cells", col("places")[i])).alias(name)
        for i, name in enumerate(columns.values())
    )
    return CsvContent(
        splits.select("file").distinct(), records.select("file", "line_no", *values)
    )


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its markers, ``file``, ``split`` ID and the split's byte offset ``start``."""
    try:
        text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise InputError(
            f"the CSV input is missing: there is nothing at {path}"
        ) from error
    file = col("_metadata.file_path")
    start = col("_metadata.file_block_start")
    line = col("line")
    lines = text_df.select(file, start, xxhash64(file, start), "value").toDF(
        "file", "start", "split", "line"
    )
    exit_states = (
        when(
            line.contains('"'), line.rlike(_ENDS_IN_QUOTES_PATTERNS[state]).cast("int")
        ).otherwise(state)
        for state in STATES
    )
    markers = _build_line_markers(col("split"), ~line.isin(*_EMPTY_LINES), *exit_states)
    return lines.withColumn("marks", markers).select(*lines.columns, "marks.*")


def _build_line_markers(
    split: Column, has_text: Column, exit_if_outside: Column, exit_if_inside: Column
) -> Column:
    """Build a ``_LINE_MARKERS_SCHEMA`` struct from each line's two possible exit states. Lines must be in scan order."""

    def track_quote_state(
        previous: dict,
        non_empty: np.ndarray,
        if_outside: np.ndarray,
        if_inside: np.ndarray,
    ) -> dict[str, np.ndarray]:
        indices = np.arange(len(non_empty))
        positions = previous["place"] + 1 + indices
        flips = np.cumsum(if_outside > if_inside)
        last_reset = np.maximum.accumulate(
            np.where(if_outside == if_inside, indices, -1)
        )
        markers = {
            "place": positions,
            "leads": non_empty & (previous["filled"] + np.cumsum(non_empty) == 1),
        }
        for entry_state in STATES:
            previous_state = previous[f"state_{entry_state}"]
            previous_start = previous["place"] - previous[f"back_{entry_state}"]
            states = (
                np.where(
                    last_reset < 0, previous_state, (if_outside - flips)[last_reset]
                )
                + flips
            ) % 2
            record_starts = np.maximum.accumulate(
                np.where(
                    np.append(previous_state, states[:-1]) == OUTSIDE,
                    positions,
                    previous_start,
                )
            )
            markers |= {
                f"state_{entry_state}": states.astype(np.int32),
                f"back_{entry_state}": positions - record_starts,
            }
        return markers

    @arrow_udf(_LINE_MARKERS_SCHEMA)
    def mark_lines(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        initial_state = {
            "place": 0,
            "filled": 0,
            "state_0": OUTSIDE,
            "back_0": 0,
            "state_1": INSIDE,
            "back_1": 0,
        }
        state_by_split = {}
        for batch in batches:
            split_ids, *flags = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            chunks = []
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(split_ids)) + 1, len(split_ids)]
            ):
                previous = state_by_split.get(split_ids[start], initial_state)
                markers = track_quote_state(
                    previous, *(column[start:end] for column in flags)
                )
                seen_text = previous["filled"] + markers["leads"].sum()
                state_by_split = {
                    split_ids[start]: {"filled": seen_text}
                    | {name: values[-1] for name, values in markers.items()}
                }
                chunks.append(pa.record_batch(markers).to_struct_array())
            yield pa.concat_arrays(chunks)

    # A row's markers depend on the preceding rows, so Spark must not push filters below this UDF.
    return mark_lines.asNondeterministic()(
        split, has_text, exit_if_outside, exit_if_inside
    )


def _resolve_split_offsets(lines: DataFrame) -> DataFrame:
    """Return one row per split with its ``entry`` quote state and its line offset in the file, ``shift``.

    ``carried`` is the starting line of the last record that begins before the split, and ``unclosed`` is the starting
    line of a record still open at end of file. Each split preserves, flips or resets the quote state, so the state
    follows from the parity of the flips since the last reset.
    """
    file_window = Window.partitionBy("file").orderBy("start")
    running_window, preceding_window = (
        file_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (Window.currentRow, -1)
    )
    last_markers = (
        max_by(f"{marker}_{state}", "place").alias(f"{marker}_{state}")
        for marker in ("state", "back")
        for state in STATES
    )
    if_outside = col("state_0")
    if_inside = col("state_1")
    flips = col("flips")
    base_state = last(
        when(if_outside == if_inside, if_outside - flips), ignorenulls=True
    ).over(running_window)
    is_unclosed = lead("start").over(file_window).isNull() & (
        _select_marker_for_entry_state("state") == INSIDE
    )
    return (
        lines.groupBy("file", "start", "split")
        .agg(F.max("place").alias("place"), *last_markers)
        .withColumn(
            "shift", coalesce_zero(F.sum("place").over(preceding_window)).cast("long")
        )
        .withColumn("flips", count_if(if_outside > if_inside).over(running_window))
        .withColumn("exit", pmod(coalesce(base_state, lit(OUTSIDE)) + flips, 2))
        .withColumn("entry", lag("exit", default=OUTSIDE).over(file_window))
        .withColumn(
            "carried",
            last(_record_start_in_split(), ignorenulls=True).over(preceding_window),
        )
        .withColumn(
            "unclosed", when(is_unclosed, coalesce(_record_start_in_split(), "carried"))
        )
    )


def _with_headers(
    splits: DataFrame, lines: DataFrame, required_headers: list[str]
) -> DataFrame:
    """Add each file's ``header_line_no`` and the indices of the required columns as ``places`` (-1 if missing)."""
    first_lines = lines.filter("leads").select(
        "split", col("place").alias("lead"), "line"
    )
    header_candidate = when(
        col("lead").isNotNull(),
        struct((col("shift") + col("lead")).alias("line_no"), "line"),
    )
    with_header = splits.join(first_lines, "split", "left").withColumn(
        "header", F.min(header_candidate).over(Window.partitionBy("file"))
    )
    header_names = transform(_split_cells(col("header.line")), _parse_cell)
    column_indices = array(
        *(
            coalesce_zero(array_position(header_names, header)).cast("int") - 1
            for header in required_headers
        )
    )
    with_header = with_header.withColumns(
        {"header_line_no": col("header.line_no"), "places": column_indices}
    )
    return with_header.drop("header", "line")


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Return ``file, line_no, places, line`` for every record after the header, reassembling multiline records."""
    record_keys = ["file", "line_no", "places"]
    lines = lines.withColumn(
        "line_no", coalesce(_record_start_in_split(), "carried")
    ).filter("line_no > header_line_no")
    is_single_line = (_select_marker_for_entry_state("back") == 0) & (
        _select_marker_for_entry_state("state") == OUTSIDE
    )
    sorted_lines = sort_array(
        collect_list(struct(col("shift") + col("place"), "line"))
    )["line"]
    multiline_records = (
        lines.filter(~is_single_line)
        .groupBy(*record_keys)
        .agg(array_join(sorted_lines, "\n"))
    )
    return (
        lines.filter(is_single_line & ~col("line").isin(*_EMPTY_LINES))
        .select(*record_keys, "line")
        .union(multiline_records)
    )


def _select_marker_for_entry_state(marker: str) -> Column:
    return when(col("entry") == OUTSIDE, col(f"{marker}_{OUTSIDE}")).otherwise(
        col(f"{marker}_{INSIDE}")
    )


def _record_start_in_split() -> Column:
    """Return the line number where each line's record starts, or null if it starts in an earlier split."""
    start_position = col("place") - _select_marker_for_entry_state("back")
    return when(start_position > 0, col("shift") + start_position)


def _split_cells(record: Column) -> Column:
    stripped = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    return regexp_extract_all(concat(lit(","), stripped), lit(f",({_CELL_PATTERN})"), 1)


def _parse_cell(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.endswith('"'), unquoted).when(
        cell != "", cell
    )
