"""Repair chat logs so that every conversation alternates between user and assistant.

The input has one row per turn: ``conv_id, turn, role, text``. A turn's *fault* is the first of these that applies:

- ``blank``: its text is null or only whitespace,
- ``duplicate``: an earlier turn of the conversation has the same role and text,
- ``truncated``: its text does not end in a full stop, an exclamation mark or a question mark.

Blank and duplicate turns are deleted. Other turns are kept, relabelled or deleted, and empty turns are inserted, to
minimise the total edit cost; see ``turn_edits``. Planning sends only one character per turn to Python.

Conversations are processed in *segments* of bounded size. Nearly all fit in one segment, so their text is shuffled only
once. Segments of longer conversations are planned in parallel, after a scan over their cost matrices determines each
segment's entry state and suffix costs. Segmentation does not change the result.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    flatten,
    floor,
    get,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    row_number,
    sha2,
    signum,
    size,
    sort_array,
    struct,
    transform,
    udf,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from voltfare.llm.text import WORD_PATTERN
from voltfare.llm.turn_edits import (
    DELETE,
    INSERT,
    OPENING,
    OTHER_ROLE,
    STATES,
    UNUSABLE,
    EditCosts,
    EditPlanner,
    min_plus,
)
from voltfare.operators.joins import join_skewed
from voltfare.operators.ranking import with_running_total
from voltfare.sources.scratch import materialize, temporary_tables

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
# Approximate maximum turns per segment. Every BYTES_PER_TURN bytes of a turn's text count as one extra turn.
SEGMENT_TURNS = 4_096
BYTES_PER_TURN = 1_024

_SENTENCE_END = r"[.!?][\x20\x09-\x0D]*+\z"
_VALID_ROLE_PAIR = "s(?=u)|u(?=a)|a(?=u)"
_PLAN_SCHEMA = (
    "array<struct<edit: string, cost: bigint, state: int, role: string, place: int>>"
)


def plan_repairs(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Build the edit plan for each conversation, for use with ``repaired_turns`` or ``repair_report``.

    Turns are ordered by ``turn``, role and text, each with nulls first. Roles are identified by their first letter, and
    a null or empty role is never kept. Rows with a null ``conv_id`` form one conversation. Repeated rows count as
    duplicates. Cost ties are broken by the lexicographic order of the edit codes. Empty input produces an empty plan.
    """
    rows = turns.select(
        struct("conv_id").alias("conversation"), struct("*").alias("given")
    )
    tiebreakers = (
        col("given")[name].cast("string")
        for name in turns.columns
        if name not in ("turn", "role", "text")
    )
    order_by = [col("given.turn"), col("given.role"), col("given.text"), *tiebreakers]
    editor = EditPlanner(costs)

    sizes = rows.groupBy("conversation").agg(F.sum(_weight()).alias("weight"))
    long_keys = materialize(
        sizes.where(col("weight") > segment_turns).drop("weight"), "long-conversations"
    )
    if long_keys.isEmpty():
        return _plan_unsegmented(rows, order_by, editor)
    short_rows, long_rows = (
        join_skewed(rows, long_keys, ["conversation"], how, salt_by=())
        for how in ("anti", "semi")
    )
    return _plan_unsegmented(short_rows, order_by, editor).union(
        _plan_segmented(long_rows, order_by, editor, segment_turns)
    )


def repaired_turns(plan: DataFrame) -> DataFrame:
    """Return the repaired turns, with ``turn`` renumbered from 0 and an ``edit`` code of K, R or I.

    Other columns pass through unchanged. Inserted turns have empty text and nulls in those columns.
    """
    output_steps = plan.select(
        "conv_id",
        "first_turn",
        posexplode(_steps_excluding(DELETE)).alias("place", "step"),
    )
    updated_cols = {
        "conv_id": col("conv_id"),
        "turn": col("first_turn") + col("place"),
        "role": col("step.role"),
        "text": coalesce("step.given.text", lit("")),
        "edit": col("step.edit"),
    }
    input_cols = {
        name: col("step.given")[name]
        for name in output_steps.select("step.given.*").columns
    }
    return output_steps.select(
        *(column.alias(name) for name, column in (input_cols | updated_cols).items())
    )


def repair_report(plan: DataFrame) -> DataFrame:
    """Return one row per conversation with its fault counts, repair cost, edits and output checksum.

    ``gaps`` counts missing turn numbers between the minimum and maximum, ``illegal`` counts invalid role transitions,
    and each fault has its own count column. ``audit`` has one letter per edit. ``repaired_sha256`` hashes the repaired
    ``role:text`` lines. Partial SHA-256 hashes cannot be merged, so unlike ``repaired_turns``, this streams all
    segments of a long conversation through a single task.
    """
    input_steps = _steps_excluding(INSERT)
    turn_numbers = array_distinct(array_compact(input_steps["given"]["turn"]))
    turn_bounds = array_distinct(
        array_compact(array(array_min("numbers"), array_max("numbers")))
    )
    lines = transform(
        _steps_excluding(DELETE),
        lambda step: concat_ws(
            ":", step["role"], coalesce(step["given"]["text"], lit(""))
        ),
    )
    segments = plan.withColumn("numbers", turn_numbers).select(
        "conv_id",
        "segment",
        "whole",
        turn_bounds.alias("end_turns"),
        (size("numbers") - size(turn_bounds)).alias("inner_turns"),
        *(
            _count_occurrences(col("steps.fault"), fault).alias(fault)
            for fault in FAULTS
        ),
        aggregate(
            "steps.cost", lit(0).cast("long"), lambda total, cost: total + cost
        ).alias("cost"),
        array_join("steps.edit", "").alias("audit"),
        array_join(transform(input_steps["given"]["role"], _role_symbol), "").alias(
            "speakers"
        ),
        array_join(lines, "\n").cast("binary").alias("transcript"),
    )
    unsegmented = (
        segments.where("whole")
        .withColumn("transcript", sha2("transcript", 256))
        .drop("segment", "whole")
    )
    span = array_max("end_turns").cast("decimal(20)") - array_min("end_turns") + 1
    gaps = when(
        size("end_turns") > 0, span - size("end_turns") - col("inner_turns")
    ).otherwise(0)
    return unsegmented.unionByName(
        _merge_segment_stats(segments.where(~col("whole")))
    ).select(
        "conv_id",
        gaps.try_cast("long").alias("gaps"),
        *FAULTS,
        (length("speakers") - 1 - regexp_count("speakers", lit(_VALID_ROLE_PAIR)))
        .cast("long")
        .alias("illegal"),
        "cost",
        "audit",
        col("transcript").alias("repaired_sha256"),
    )


def _plan_unsegmented(
    rows: DataFrame, order_by: list[Column], editor: EditPlanner
) -> DataFrame:
    plan_type = to_arrow_type(DataType.fromDDL(_PLAN_SCHEMA))

    @arrow_udf(_PLAN_SCHEMA)
    def plan_edits(symbols: pa.Array) -> pa.Array:
        patterns = symbols.dictionary_encode()
        return pa.array(
            map(editor.plan, patterns.dictionary.to_pylist()), plan_type
        ).take(patterns.indices)

    indexed = rows.select("conversation.conv_id", "given").repartition("conv_id")
    indexed = indexed.withColumn(
        "place", row_number().over(Window.partitionBy("conv_id").orderBy(*order_by))
    )
    first_occurrence = F.min("place").over(
        Window.partitionBy("conv_id", "given.role", "given.text")
    )
    conversations = _collect_segment_turns(
        indexed.withColumn("first_said", first_occurrence), "conv_id"
    )
    return conversations.select(
        "conv_id",
        lit(0).cast("long").alias("segment"),
        lit(True).alias("whole"),
        lit(0).cast("long").alias("first_turn"),
        _build_steps(plan_edits("symbols")),
    )


def _plan_segmented(
    rows: DataFrame, order_by: list[Column], editor: EditPlanner, segment_turns: int
) -> DataFrame:
    @udf(returnType="array<array<double>>", useArrow=True)
    def compute_cost_matrix(symbols: str) -> list[list[float]]:
        return editor.crossing_costs(symbols).tolist()

    @udf(returnType="array<struct<state: int, turns: bigint>>", useArrow=True)
    def compute_exit_states(
        symbols: str, onward: list[float] | None
    ) -> list[tuple[int, int]]:
        plans = (editor.plan(symbols, state, onward) for state in STATES)
        return [
            (steps[-1].state, sum(step.edit != DELETE for step in steps))
            for steps in plans
        ]

    keys = ["conversation", "segment"]
    with temporary_tables(rows.sparkSession) as persist:
        segments = persist(
            _collect_segment_turns(
                _assign_segments(rows, order_by, segment_turns), *keys
            ),
            "segments",
        )
        cost_matrices = segments.select(
            *keys, "symbols", compute_cost_matrix("symbols").alias("onward")
        )
        suffix_step = partial(_propagate_suffix_costs, editor)
        suffix_costs = _scan(
            cost_matrices,
            "conversation",
            desc("segment"),
            "onward",
            suffix_step,
            "array<double>",
        )
        exit_states = suffix_costs.repartition(*keys).withColumn(
            "entry", compute_exit_states("symbols", "onward")
        )
        entry_states = _scan(
            exit_states,
            "conversation",
            asc("segment"),
            "entry",
            _propagate_entry_state,
            "struct<state: int, turns: bigint>",
        )
        entry_states = persist(entry_states.drop("symbols"), "entries")
    return segments.join(entry_states, keys).select(
        "conversation.conv_id",
        "segment",
        lit(False).alias("whole"),
        col("entry.turns").alias("first_turn"),
        _build_steps(
            udf(editor.plan, _PLAN_SCHEMA, useArrow=True)(
                "symbols", "entry.state", "onward"
            )
        ),
    )


def _assign_segments(
    rows: DataFrame, order_by: list[Column], segment_turns: int
) -> DataFrame:
    """Add ``place``, ``segment`` and ``first_said`` without sending a whole conversation to a single task."""
    with_ids = materialize(
        rows.withColumn("serial", monotonically_increasing_id()), "long-turns"
    )
    indexed = with_running_total(
        with_ids, _weight(), [*order_by, "serial"], ["conversation"]
    )
    dedup_key = struct(
        "conversation", "given.role", sha2("given.text", 256).alias("digest")
    ).alias("said")
    indexed = materialize(
        indexed.select(
            "conversation", "given", col("before").alias("place"), dedup_key
        ),
        "placed-turns",
    )
    occurrences = indexed.groupBy("said").agg(
        F.min("place").alias("first_said"), count("*").alias("times")
    )
    joined = join_skewed(
        indexed,
        occurrences.where("times > 1"),
        ["said"],
        "left",
        weight=lit(4),
        salt_by=["place"],
    )
    return joined.withColumn("segment", floor(col("place") / segment_turns))


def _collect_segment_turns(indexed_turns: DataFrame, *segment_keys: str) -> DataFrame:
    """Return one row per segment with its sorted ``turns`` and their ``symbols``."""
    text = coalesce("given.text", lit(""))
    fault = (
        when(~text.rlike(WORD_PATTERN), BLANK)
        .when(col("place") > col("first_said"), DUPLICATE)
        .when(~text.rlike(_SENTENCE_END), TRUNCATED)
    )

    def encode_turn(turn: Column) -> Column:
        role_symbol = _role_symbol(turn["given"]["role"])
        symbol = when(turn["fault"].isNull(), role_symbol).when(
            turn["fault"] == TRUNCATED, upper(role_symbol)
        )
        return symbol.otherwise(UNUSABLE)

    turns = collect_list(struct("place", fault.alias("fault"), "given"))
    sorted_turns = array_sort(
        turns, lambda left, right: signum(left["place"] - right["place"]).cast("int")
    )
    segments = indexed_turns.groupBy(*segment_keys).agg(sorted_turns.alias("turns"))
    return segments.withColumn(
        "symbols", array_join(transform("turns", encode_turn), "")
    )


def _merge_segment_stats(segments: DataFrame) -> DataFrame:
    """Aggregate segment statistics into one row per conversation, replacing ``transcript`` with its hash."""

    def concat_in_order(name: str) -> Column:
        return array_join(
            sort_array(collect_list(struct("segment", name)))[name], ""
        ).alias(name)

    hashed = _scan(
        segments, "conv_id", asc("segment"), "transcript", _accumulate_hash, "string"
    )
    return hashed.groupBy("conv_id").agg(
        array_distinct(flatten(collect_list("end_turns"))).alias("end_turns"),
        *(F.sum(name).alias(name) for name in ("inner_turns", *FAULTS, "cost")),
        concat_in_order("audit"),
        concat_in_order("speakers"),
        max_by("transcript", "segment").alias("transcript"),
    )


def _scan(
    segments: DataFrame,
    key_col: str,
    order_by: Column,
    value_col: str,
    step_fn: Callable[[Any, Any], tuple],
    result_type: str,
) -> DataFrame:
    """Run a stateful scan over each conversation's segments, replacing ``value_col`` with the results.

    ``step_fn`` takes the accumulator (initially None) and a value, and returns the new accumulator and output value.
    """
    schema = (
        segments.drop(value_col)
        .withColumn(value_col, lit(None).cast(result_type))
        .schema
    )
    arrow_type = to_arrow_type(schema[value_col].dataType)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = acc = None
        for batch in batches:
            results = []
            for key, value in zip(batch[key_col].to_pylist(), batch[value_col]):
                acc, result = step_fn(
                    acc if key == current_key else None, value.as_py()
                )
                current_key = key
                results.append(result)
            yield batch.drop_columns([value_col]).append_column(
                value_col, pa.array(results, arrow_type)
            )

    return (
        segments.repartition(key_col)
        .sortWithinPartitions(key_col, order_by)
        .mapInArrow(scan_partition, schema)
    )


def _propagate_suffix_costs(
    editor: EditPlanner, onward: np.ndarray | None, crossing: list[list[float]]
) -> tuple:
    """Accumulate suffix costs and emit the minimum costs of all later segments, or None for the last segment."""
    return (
        min_plus(
            np.array(crossing), editor.closing_costs if onward is None else onward
        ),
        onward,
    )


def _propagate_entry_state(entry: tuple[int, int] | None, exits: list[dict]) -> tuple:
    """Advance the state and emit the segment's entry state and the number of repaired turns before it."""
    state, turn_offset = entry or (OPENING, 0)
    return (exits[state]["state"], turn_offset + exits[state]["turns"]), (
        state,
        turn_offset,
    )


def _accumulate_hash(running: Any, lines: bytes) -> tuple:
    """Update the running hash and emit the digest of all lines through the end of this segment."""
    if lines and running:
        running.update(b"\n" + lines)
    elif lines:
        running = hashlib.sha256(lines)
    return running, (running or hashlib.sha256()).hexdigest()


def _build_steps(plan: Column) -> Column:
    """Build ``steps``: each edit with its cost, resulting role, and its turn's fault and input row (``given``)."""

    def enrich_step(step: Column) -> Column:
        turn = get("turns", step["place"])
        role = coalesce(step["role"], turn["given"]["role"]).alias("role")
        edit_fields = (step[name].alias(name) for name in ("edit", "cost"))
        return struct(
            *edit_fields, role, *(turn[name].alias(name) for name in ("fault", "given"))
        )

    return transform(plan, enrich_step).alias("steps")


def _steps_excluding(edit: str) -> Column:
    return F.filter("steps", lambda step: step["edit"] != edit)


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("long")


def _role_symbol(role: Column) -> Column:
    return when(role.substr(1, 1).isin(*"sua"), role.substr(1, 1)).otherwise(OTHER_ROLE)


def _weight() -> Column:
    return 1 + floor(coalesce(octet_length("given.text"), lit(0)) / BYTES_PER_TURN)
