"""Repair conversation structure so that a chat template can be applied.

A valid conversation is either empty, or has an optional system turn followed by user/assistant
turn pairs. Roles are matched by their first letter. A repair is the minimum-cost sequence of edits
that produces a valid conversation: Keep, Rerole, Delete, or Insert (an empty turn). It is computed
as a shortest path through a lattice with one layer per turn, whose states track the accepted prefix.

Each search is limited to one segment of turns. Multi-segment conversations are ordered with a
distributed sort, and each segment is contracted into a single layer. The contracted layers are
searched recursively to find the states in which the shortest path enters and exits each segment.
"""

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    right,
    row_number,
    rtrim,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from cohortloom.llm.batches import Batches
from cohortloom.llm.frames import text_digest
from cohortloom.llm.lattice import (
    Edge,
    Layer,
    find_shortest_path,
    contract_layers,
    trace_path,
)
from cohortloom.operators.joins import broadcast_if_small, join_on
from cohortloom.operators.ordering import number_rows
from cohortloom.sources.workspace import materialize

SEGMENT_TURNS = 1_024
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_WHITESPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_VALID_ROLE_PAIRS = ("su", "ua", "au")
_DIGEST_COLUMN = "repaired_sha256"

# A complete conversation starts and ends in ``_OUTSIDE``. The other states track the last role.
_OUTSIDE, _SYSTEM, _USER, _ASSISTANT = range(4)
_TRANSITIONS = {
    (_OUTSIDE, "s"): _SYSTEM,
    (_OUTSIDE, "u"): _USER,
    (_SYSTEM, "u"): _USER,
    (_USER, "a"): _ASSISTANT,
    (_ASSISTANT, "u"): _USER,
}
# A turn's symbol is its role initial plus flags for truncated, blank/duplicate and last turns.
_TRUNCATED, _WORTHLESS, _LAST = "~", "-", "$"
_STEP_TYPE = pa.struct({"edit": pa.string(), "role": pa.string(), "cost": pa.int64()})
_CHOICE_TYPE = pa.struct(
    {"first": pa.int32(), "last": pa.int32(), "steps": pa.list_(_STEP_TYPE)}
)


class EditCosts(NamedTuple):
    """Cost of each edit type, plus the penalty for retaining a truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def _apply_edits(
    symbol: str, state: int, edits: str, costs: EditCosts
) -> tuple[int | None, list[tuple]]:
    """Apply ``edits`` to one turn and return the new state (None if invalid) and the edit steps."""
    steps = []
    penalty = costs.truncated * (_TRUNCATED in symbol)
    for edit in edits:
        expected_role = "assistant" if state == _USER else "user"
        if edit == "D":
            steps.append(("Delete", None, costs.delete))
        elif edit == "I":
            state = _TRANSITIONS.get((state, expected_role[0]))
            steps.append(("Insert", expected_role, costs.insert))
        elif _WORTHLESS in symbol:
            state = None
        elif edit == "R":
            state = _TRANSITIONS.get((state, expected_role[0]))
            steps.append(("Rerole", expected_role, costs.rerole + penalty))
        else:
            state = _TRANSITIONS.get((state, symbol[0]))
            steps.append(("Keep", None, penalty))
    if _LAST in symbol:
        state = _OUTSIDE if state in (_OUTSIDE, _ASSISTANT) else None
    return state, steps


def _build_layer(symbol: str, costs: EditCosts) -> Layer:
    """Build the layer for a turn, or for a contracted segment whose symbol is a JSON edge list.

    Insertions attach to the following turn, or to the last turn if none follows. More than two
    consecutive insertions are never optimal.
    """
    if symbol.startswith("["):
        return [Edge(*edge) for edge in json.loads(symbol)]
    inserts = ("", "I", "II")
    suffixes = inserts if _LAST in symbol else ("",)
    labels = [
        prefix + edit + suffix
        for prefix in inserts
        for edit in "DKR"
        for suffix in suffixes
    ]
    best_edges = {}
    for source in range(_ASSISTANT + 1):
        for label in labels:
            target, steps = _apply_edits(symbol, source, label, costs)
            if target is not None:
                edge = Edge(source, target, sum(cost for *_, cost in steps), label)
                best_edges[source, target] = min(
                    edge, best_edges.get((source, target), edge)
                )
    return list(best_edges.values())


def _choose_edges(batches: Batches, costs: EditCosts) -> Batches:
    """Add each row's edge as ``choice``. A segment's first row has all its symbols in ``shape``."""
    get_layer = lru_cache(64)(partial(_build_layer, costs=costs))

    @lru_cache(256)
    def search_segment(shape: str, start_state: int, end_state: int) -> list[tuple]:
        symbols = shape.split(" ")
        layers = list(map(get_layer, symbols))
        edges = trace_path(
            layers, start_state, find_shortest_path(layers, start_state, end_state)[1]
        )
        return [
            (
                source,
                target,
                (
                    None
                    if symbol[0] == "["
                    else _apply_edits(symbol, source, label, costs)[1]
                ),
            )
            for symbol, (source, target, _, label) in zip(symbols, edges)
        ]

    search_cols = ["shape", "first", "last"]
    path = iter(())
    for batch in batches:
        choices = []
        for shape, start_state, end_state in zip(
            *batch.select(search_cols).to_pydict().values()
        ):
            if shape is not None:
                path = iter(search_segment(shape, start_state, end_state))
            choices.append(next(path))
        yield batch.drop_columns(search_cols).append_column(
            "choice", pa.array(choices, _CHOICE_TYPE)
        )


def _contract_segments(layers: DataFrame, costs: EditCosts) -> DataFrame:
    """Contract each segment of ``layers`` into a single layer."""

    @arrow_udf("string")
    def contract_segments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_layer = lru_cache(64)(partial(_build_layer, costs=costs))
        for segments in batches:
            edge_lists = (
                contract_layers(list(map(get_layer, symbols.as_py())))
                for symbols in segments
            )
            yield pa.array(
                (json.dumps(edges, separators=(",", ":")) for edges in edge_lists),
                pa.string(),
            )

    symbols = sort_array(collect_list(struct("place", "symbol")))["symbol"]
    segments = layers.groupBy("conv_id", "segment").agg(symbols.alias("symbols"))
    return segments.select(
        "conv_id",
        col("segment").alias("place"),
        contract_segments("symbols").alias("symbol"),
    )


def _search_best_path(
    layers: DataFrame, max_layers: int, size: int, costs: EditCosts
) -> DataFrame:
    """Add the shortest-path ``choice`` to ``layers``, given up to ``max_layers`` per conversation."""
    layers = layers.withColumn("segment", expr(f"place div {size}"))
    if max_layers <= size:
        layers = layers.withColumns(dict.fromkeys(("first", "last"), lit(_OUTSIDE)))
    else:
        layers = materialize(layers)
        segment_choices = _search_best_path(
            _contract_segments(layers, costs), -(-max_layers // size), size, costs
        )
        boundary_states = segment_choices.selectExpr(
            "conv_id", "place AS segment", "choice.first", "choice.last"
        )
        layers = join_on(layers, boundary_states, ["conv_id", "segment"], "inner")
    segment_window = Window.partitionBy("conv_id", "segment").orderBy("place")
    unbounded_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shape = concat_ws(" ", collect_list("symbol").over(unbounded_window))
    fields = [
        *layers.drop("first", "last").schema,
        StructField("choice", from_arrow_type(_CHOICE_TYPE)),
    ]
    return (
        layers.withColumn("shape", when(col("place") % size == 0, shape))
        .sortWithinPartitions("conv_id", "segment", "place")
        .mapInArrow(partial(_choose_edges, costs=costs), StructType(fields))
    )


def _turn_order() -> list[Column]:
    # A distributed sort samples its keys, so use a prefix and digest instead of the full text.
    return [col("turn"), col("role"), substring("text", 1, 100), col("digest")]


def _turn_context() -> Column:
    """Return the turn number and role initial needed to validate the next turn."""
    return struct("turn", substring("role", 1, 1).alias("initial"))


def _index_short_conversations(turns: DataFrame) -> DataFrame:
    """Add ``place`` (index), ``before`` (previous turn), ``seen`` (duplicate) and ``final``."""
    turn_window = Window.partitionBy("conv_id").orderBy(*_turn_order())
    duplicate_window = Window.partitionBy("conv_id", "role", "digest").orderBy("place")
    return turns.select(
        "*",
        (row_number().over(turn_window) - 1).cast("long").alias("place"),
        lag(_turn_context()).over(turn_window).alias("before"),
        lead("digest").over(turn_window).isNull().alias("final"),
    ).withColumn("seen", row_number().over(duplicate_window) > 1)


def _index_long_conversations(turns: DataFrame) -> DataFrame:
    """Index turns like :func:`_index_short_conversations`, but let conversations span partitions."""
    # Salt the sort key with the partition ID so duplicate rows can spread across tasks.
    ordered = turns.withColumn("part", spark_partition_id())
    ordered = ordered.orderBy("conv_id", *_turn_order(), "part").drop("part")
    numbered = number_rows(ordered, "number")
    first_occurrences = numbered.groupBy("conv_id", "role", "digest").agg(
        F.min("number").alias("number")
    )
    previous_turns = numbered.select(
        expr("number + 1 AS number"), _turn_context().alias("before")
    )
    row_bounds = numbered.groupBy("conv_id").agg(
        expr("min(number) low"), expr("max(number) high")
    )
    return (
        join_on(numbered, broadcast_if_small(row_bounds), ["conv_id"], "inner")
        .join(first_occurrences.selectExpr("number", "true AS new"), "number", "left")
        .join(previous_turns, "number", "left")
        .selectExpr(
            *turns.columns,
            "number - low AS place",
            "if(number > low, before, NULL) AS before",
            "number = high AS final",
            "new IS NULL AS seen",
        )
    )


def _diagnose_turns(indexed_turns: DataFrame) -> DataFrame:
    """Compute the ``fault``, ``gaps``, ``illegal`` and ``symbol`` columns for indexed turns."""
    trimmed = rtrim("text", lit(_WHITESPACE))
    initial = substring("role", 1, 1)
    fault = (
        when(trimmed == "", "blank")
        .when(col("seen"), "duplicate")
        .when(~right(trimmed, lit(1)).isin(*_SENTENCE_ENDS), "truncated")
    )
    symbol = concat_ws(
        "",
        when(initial.isin("s", "u", "a"), initial).otherwise("x"),
        when(col("fault") == "truncated", _TRUNCATED),
        when(col("fault") != "truncated", _WORTHLESS),
        when(col("final"), _LAST),
    )
    is_valid_transition = concat("before.initial", initial).isin(*_VALID_ROLE_PAIRS)
    return indexed_turns.withColumn("fault", fault).select(
        *("conv_id", "place", "turn", "role", "text", "fault"),
        expr("greatest(turn - before.turn - 1, 0) AS gaps"),
        is_valid_transition.eqNullSafe(False).alias("illegal"),
        symbol.alias("symbol"),
    )


def build_edit_script(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Compute the minimum-cost repair of each conversation in ``turns`` (conv_id, turn, role, text).

    Returns one row per ``edit``, sequenced within a ``conv_id`` by ``place`` and ``step``, with its
    ``cost``, the resulting ``role`` and ``text``, and the original ``turn`` and ``old_role``. Ties
    in cost are broken by the lexicographic order of the edit initials.

    A turn's ``fault`` is the first match among ``blank`` (ASCII whitespace only), ``duplicate``
    (same role and text as an earlier turn) and ``truncated`` (does not end in ``.``, ``!`` or
    ``?``). Blank and duplicate turns are always deleted. ``gaps`` counts the turn numbers skipped
    before a turn, and ``illegal`` flags an invalid role transition from the previous turn.

    Turns are ordered by number (nulls first), then by role, text prefix and digest. Null roles and
    texts are treated as empty strings, and rows with a null ``conv_id`` form one conversation.
    Repeated rows count as duplicates. Texts are compared in full, regardless of length. Extra
    columns are ignored, and empty input produces empty output.
    """
    if min(costs) < 0 or costs.insert == 0 or segment_turns < 2:
        raise ValueError(
            "no cost may be negative, inserting must cost, and segments need 2 turns"
        )
    normalized = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    ).select("*", text_digest())
    long_convs = broadcast_if_small(
        normalized.groupBy("conv_id").count().where(f"count > {segment_turns}")
    )
    max_turns = long_convs.agg(F.max("count")).first()[0]
    long_convs = long_convs.drop("count")
    short_convs = (
        join_on(normalized, long_convs, ["conv_id"], "anti")
        if max_turns
        else normalized
    )
    choices = _search_best_path(
        _diagnose_turns(_index_short_conversations(short_convs)),
        segment_turns,
        segment_turns,
        costs,
    )
    if max_turns:
        indexed_turns = _index_long_conversations(
            join_on(normalized, long_convs, ["conv_id"], "semi")
        )
        choices = choices.unionByName(
            _search_best_path(
                _diagnose_turns(indexed_turns), max_turns, segment_turns, costs
            )
        )

    is_original_turn = col("done.edit") != "Insert"
    return choices.select("*", posexplode("choice.steps").alias("step", "done")).select(
        *("conv_id", "place", "step", "done.edit", "done.cost"),
        coalesce("done.role", "role").alias("role"),
        when(is_original_turn, col("text")).otherwise("").alias("text"),
        when(is_original_turn, col("turn")).alias("turn"),
        when(is_original_turn, col("role")).alias("old_role"),
        when(is_original_turn, col("fault")).alias("fault"),
        when(is_original_turn, col("gaps")).otherwise(0).alias("gaps"),
        (is_original_turn & col("illegal")).alias("illegal"),
    )


def apply_edit_script(script: DataFrame) -> DataFrame:
    """Return the ``role`` and ``text`` of the repaired turns, keyed by ``place`` and ``step``."""
    return script.where("edit <> 'Delete'").select(
        "conv_id", "place", "step", "role", "text"
    )


def _hash_lines(batches: Batches) -> Batches:
    """Replace each ``line`` with the running SHA-256 digest of its conversation."""
    for batch in batches:
        digests = []
        for is_first_row, line in zip(batch["opening"].to_pylist(), batch["line"]):
            if is_first_row:
                hasher, separator = hashlib.sha256(), b""
            if line.is_valid:
                hasher.update(separator + line.as_py())
                separator = b"\n"
            digests.append(hasher.hexdigest())
        yield batch.drop_columns("line").append_column(
            _DIGEST_COLUMN, pa.array(digests, pa.string())
        )


def _with_digests(script: DataFrame) -> DataFrame:
    lines = script.selectExpr(
        *("conv_id", "place", "step", "edit", "cost", "fault", "gaps", "illegal"),
        "place = 0 AND step = 0 AS opening",
        "if(edit = 'Delete', NULL, binary(role || ':' || text)) AS line",
    )
    fields = [*lines.drop("line").schema, StructField(_DIGEST_COLUMN, StringType())]
    ordered = lines.repartition("conv_id").sortWithinPartitions(
        "conv_id", "place", "step"
    )
    return ordered.mapInArrow(_hash_lines, StructType(fields))


def build_repair_report(script: DataFrame, digest: bool = False) -> DataFrame:
    """Return each conversation's ``COUNT_COLUMNS`` totals and its edit initials as ``audit``.

    ``digest`` adds ``repaired_sha256``, a hash of the repaired turns as ``role:text`` lines. SHA-256
    must be computed sequentially, so this streams each conversation through a single task.
    """
    edits = (
        _with_digests(script) if digest else script.withColumn(_DIGEST_COLUMN, lit(""))
    )
    edits = edits.selectExpr(
        "conv_id",
        "struct(place, step) AS position",
        *("gaps", *(f"int(fault <=> '{name}') AS {name}" for name in FAULT_TYPES)),
        *("int(illegal) AS illegal", "cost", "left(edit, 1) AS audit", _DIGEST_COLUMN),
    )
    audit_parts = sort_array(collect_list(struct("position", "audit")))
    aggregations = [
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        concat_ws("", audit_parts["audit"]).alias("audit"),
        max_by(_DIGEST_COLUMN, "position").alias(_DIGEST_COLUMN),
    ]
    segment = expr(f"position.place div {SEGMENT_TURNS} AS segment")
    segment_totals = edits.groupBy("conv_id", segment).agg(*aggregations)
    report = (
        segment_totals.withColumnRenamed("segment", "position")
        .groupBy("conv_id")
        .agg(*aggregations)
    )
    return report if digest else report.drop(_DIGEST_COLUMN)
