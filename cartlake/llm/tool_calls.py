"""Convert chat logs with tool calls into training transcripts using only Spark SQL.

Tool results are joined to their calls by id and placed after them. Calls are topologically sorted by dependency, and
their arguments are validated against the tool schemas. Each message is serialized as canonical JSON: sorted keys, no
optional whitespace, and no null fields. Invalid messages are kept and annotated with their validation errors.
"""

import json
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    flatten,
    forall,
    isnull,
    length,
    lit,
    map_contains_key,
    map_entries,
    parse_json,
    posexplode,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import StructType

from cartlake.llm.expressions import let
from cartlake.operators.joins import lookup_join, union_all
from cartlake.operators.ordering import SMALL_GROUP_ROWS, ordered_scan
from cartlake.sinks.scratch import materialize

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<id string, name string, arguments string, depends_on array<string>>>, tool_call_id string"
)
ROLES = ("system", "user", "assistant", "tool")

# Maps each JSON Schema type to a regex matching the prefix of the corresponding Spark variant type names.
_VARIANT_TYPE_PATTERNS = {
    "object": "OBJECT",
    "array": "ARRAY",
    "string": "STRING",
    "integer": r"BIGINT|DECIMAL\([0-9]+,0\)",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
    "null": "VOID",
}
_ANNOTATION_KEYWORDS = {"title", "description", "default", "examples"}


def link_tool_calls(
    messages: DataFrame,
    tool_schemas: Mapping[str, Mapping],
    small_group: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Link tool results to their calls, then validate, reorder and serialize the messages.

    Returns one row per message with ``conv_id``, ``position``, ``turn``, ``role``, ``n_calls``, ``json`` and
    ``problems``. ``messages`` must have the columns of ``MESSAGES_SCHEMA``, and ``tool_schemas`` maps each tool name
    to the JSON Schema of its arguments.

    Positions are zero-based and follow turn order, except that tool results (messages with a ``tool_call_id``) follow
    the calling message, in call order. The error codes in ``problems`` are ``unknown_role``, ``unknown_tool``,
    ``malformed_arguments``, ``invalid_arguments``, ``cyclic_dependency``, ``unresolved_dependency`` (the dependency is
    missing or in a later message), ``duplicate_call_id``, ``unanswered_call``, ``duplicate_result`` and
    ``orphan_result``.

    Identical rows are deduplicated. Null turns sort last, and ties are broken by a content hash. Messages with a null
    ``conv_id`` form one conversation, and a null call id never matches. Text is not truncated, and long conversations
    are distributed across tasks. Extra columns are ignored, and empty input yields no rows.
    """
    typed = messages.select(
        *(
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(MESSAGES_SCHEMA)
        )
    )
    sort_key = expr(
        "struct(turn IS NULL AS last, nvl(turn, 0) AS turn, xxhash64(to_json(struct(*))) AS tie)"
    )
    deduped = typed.distinct().withColumn("place", sort_key)
    sorted_calls = let(
        coalesce(array_compact("tool_calls"), array()), _topological_sort
    )
    deduped = materialize(
        deduped.withColumn(
            "tool_calls",
            transform(sorted_calls, lambda call: _validate_call(call, tool_schemas)),
        )
    )

    calls = deduped.select(
        "conv_id", "place", posexplode("tool_calls").alias("rank", "call")
    )
    calls = calls.selectExpr(
        "conv_id",
        "place",
        "rank",
        "call.id AS tool_call_id",
        "call.name",
        "call.depends_on",
    )
    links = materialize(_links(calls, deduped))
    joined = _join_links(deduped, links)
    joined = lookup_join(
        joined,
        _find_link_problems(calls, links),
        ["conv_id", "place"],
        match_nulls=True,
    )

    message_problems = array(
        when(~coalesce(col("role").isin(*ROLES), lit(False)), "unknown_role"),
        when(
            expr("(role = 'tool' OR tool_call_id IS NOT NULL) AND first_call IS NULL"),
            "orphan_result",
        ),
        when(col("n_results") > 1, "duplicate_result"),
    )
    problems = concat(
        message_problems,
        flatten("tool_calls.problems"),
        coalesce("link_problems", array()),
    )
    serialized = joined.select(
        "conv_id",
        expr(
            "struct(nvl(first_call.place, place) AS after, nvl(first_call.rank, -1) AS rank, place) AS order"
        ),
        "turn",
        "role",
        size("tool_calls").cast("long").alias("n_calls"),
        _canonical_json().alias("json"),
        sort_array(array_distinct(array_compact(problems))).alias("problems"),
    )
    numbered = ordered_scan(
        serialized,
        ["conv_id"],
        ["order"],
        running={"number": lit(1)},
        small_group=small_group,
    )
    return numbered.selectExpr(
        "conv_id",
        "number - 1 AS position",
        "turn",
        "role",
        "n_calls",
        "json",
        "problems",
    )


def build_transcripts(
    linked_messages: DataFrame, part_messages: int = 256
) -> DataFrame:
    """Aggregate ``link_tool_calls`` output into one JSON array per conversation, splitting long ones into parts."""
    parts = linked_messages.groupBy(
        "conv_id", expr(f"position DIV {part_messages}").alias("part")
    )
    sorted_json = sort_array(collect_list(struct("position", "json")))["json"]
    return parts.agg(
        count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        sort_array(array_distinct(flatten(collect_set("problems")))).alias("problems"),
        concat(lit("["), array_join(sorted_json, ","), lit("]")).alias("json"),
    )


def matches_json_schema(value: Column, schema: Mapping) -> Column:
    """Return whether a variant column satisfies a JSON Schema. Unsupported keywords raise ``ValueError``."""
    fields = value.try_cast("map<string, variant>")
    items = value.try_cast("array<variant>")
    properties = schema.get("properties", {})

    def has_type(*types: str) -> Column:
        return schema_of_variant(value).rlike(
            "^(?:" + "|".join(_VARIANT_TYPE_PATTERNS[name] for name in types) + ")"
        )

    def all_of(conditions) -> Column:
        return reduce(lambda acc, condition: acc & condition, conditions, lit(True))

    def is_allowed_property(
        name: Column, field: Column, subschema: Mapping | bool
    ) -> Column:
        return name.isin(*properties) | (
            lit(subschema)
            if isinstance(subschema, bool)
            else matches_json_schema(field, subschema)
        )

    validators = {
        "type": lambda types: has_type(*([types] if isinstance(types, str) else types)),
        "enum": lambda options: to_json(value).isin(*map(_canonical_constant, options)),
        "minimum": lambda minimum: ~has_type("number")
        | (value.try_cast("double") >= minimum),
        "maximum": lambda maximum: ~has_type("number")
        | (value.try_cast("double") <= maximum),
        "minLength": lambda min_length: ~has_type("string")
        | (length(value.cast("string")) >= min_length),
        "maxLength": lambda max_length: ~has_type("string")
        | (length(value.cast("string")) <= max_length),
        "pattern": lambda pattern: ~has_type("string")
        | value.cast("string").rlike(pattern),
        "items": lambda subschema: ~has_type("array")
        | forall(items, lambda item: matches_json_schema(item, subschema)),
        "required": lambda names: ~has_type("object")
        | all_of(map_contains_key(fields, name) for name in names),
        "properties": lambda subschemas: ~has_type("object")
        | all_of(
            ~map_contains_key(fields, name)
            | matches_json_schema(fields[name], subschema)
            for name, subschema in subschemas.items()
        ),
        "additionalProperties": lambda subschema: ~has_type("object")
        | forall(
            map_entries(fields),
            lambda entry: is_allowed_property(entry["key"], entry["value"], subschema),
        ),
    }
    if unsupported := schema.keys() - validators.keys() - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported keywords in a tool's schema: {sorted(unsupported)}"
        )
    return all_of(
        validators[keyword](argument)
        for keyword, argument in schema.items()
        if keyword in validators
    )


def _canonical_constant(value: object) -> Column:
    return to_json(parse_json(lit(json.dumps(value))))


def _topological_sort(calls: Column) -> Column:
    """Sort one message's calls by dependency using Kahn's algorithm.

    Each pass emits, in input order, the calls with no pending dependency in the same message. Calls that are part of
    a cycle or depend on one are placed last and flagged as ``cyclic``.
    """

    def make_state(emitted: Column, pending: Column, made_progress: Column) -> Column:
        return struct(
            emitted.alias("taken"),
            pending.alias("waiting"),
            made_progress.alias("going"),
        )

    def emit_ready_calls(state: Column, _: Column) -> Column:
        def next_state(blocking_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return coalesce(
                    arrays_overlap(call["depends_on"], blocking_ids), lit(False)
                )

            ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
            return make_state(
                concat(state["taken"], ready),
                F.filter(state["waiting"], is_blocked),
                size(ready) > 0,
            )

        dependency_ids = flatten(array_compact(state["waiting"]["depends_on"]))
        return when(
            state["going"],
            let(array_intersect(dependency_ids, state["waiting"]["id"]), next_state),
        ).otherwise(state)

    def finalize(state: Column) -> Column:
        sorted_calls = concat(state["taken"], state["waiting"])
        return transform(
            sorted_calls,
            lambda call, rank: call.withField("cyclic", rank >= size(state["taken"])),
        )

    return aggregate(
        calls,
        make_state(F.slice(calls, 1, 0), calls, lit(True)),
        emit_ready_calls,
        finalize,
    )


def _validate_call(call: Column, tool_schemas: Mapping[str, Mapping]) -> Column:
    """Add a ``problems`` field with the errors that can be detected without looking at other messages."""

    def validate_arguments(arguments: Column) -> Column:
        error = when(arguments.isNull(), "malformed_arguments")
        for name, schema in tool_schemas.items():
            error = error.when(
                call["name"] == name,
                when(~matches_json_schema(arguments, schema), "invalid_arguments"),
            )
        return error.otherwise("unknown_tool")

    problems = array(
        let(try_parse_json(call["arguments"]), validate_arguments),
        when(call["cyclic"], "cyclic_dependency"),
    )
    return call.withField("problems", problems)


def _links(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate to one row per conversation and call id, with ``first_call``, ``n_made`` and ``n_results``."""
    call_structs = calls.selectExpr(
        "conv_id", "tool_call_id", "struct(place, rank, name) AS call"
    )
    references = union_all(
        [call_structs, messages.select("conv_id", "tool_call_id")]
    ).filter("tool_call_id IS NOT NULL")
    return references.groupBy("conv_id", "tool_call_id").agg(
        F.min("call").alias("first_call"),
        count("call").alias("n_made"),
        count_if(isnull("call")).alias("n_results"),
    )


def _join_links(df: DataFrame, links: DataFrame) -> DataFrame:
    """Hash join ``links`` on the call id. Null ids bypass the join to avoid skew from long conversations."""
    with_call_id = df.filter("tool_call_id IS NOT NULL")
    joined = lookup_join(
        with_call_id,
        links.hint("shuffle_hash"),
        ["conv_id", "tool_call_id"],
        match_nulls=True,
    )
    return union_all([joined, df.filter("tool_call_id IS NULL")])


def _find_link_problems(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return duplicate call id, unanswered call and unresolved dependency errors, one row per affected message."""
    linked_calls = _join_links(calls, links)
    dependencies = _join_links(
        calls.selectExpr("conv_id", "place", "explode(depends_on) AS tool_call_id"),
        links,
    )
    problems_sql = "array(IF(n_made > 1, 'duplicate_call_id', NULL), IF(n_results > 0, NULL, 'unanswered_call'))"
    call_problems = linked_calls.selectExpr(
        "conv_id", "place", f"explode(array_compact({problems_sql})) AS problem"
    )
    unresolved = dependencies.filter("first_call IS NULL OR first_call.place > place")
    problems = call_problems.union(
        unresolved.selectExpr("conv_id", "place", "'unresolved_dependency'")
    )
    return problems.groupBy("conv_id", "place").agg(
        collect_set("problem").alias("link_problems")
    )


def _canonical_json() -> Column:
    """Serialize a message as canonical JSON.

    Parsing arguments as a variant sorts their keys recursively. Malformed arguments are kept as a string.
    """

    def canonicalize_call(call: Column) -> Column:
        dependency_ids = sort_array(array_distinct(call["depends_on"]))
        return struct(
            coalesce(
                try_parse_json(call["arguments"]), call["arguments"].cast("variant")
            ).alias("arguments"),
            when(size(dependency_ids) > 0, dependency_ids).alias("depends_on"),
            call["id"].alias("id"),
            call["name"].alias("name"),
        )

    calls = when(size("tool_calls") > 0, transform("tool_calls", canonicalize_call))
    content = col("text").alias("content")
    message = struct(
        content, "first_call.name", "role", "tool_call_id", calls.alias("tool_calls")
    )
    return to_json(message, {"ignoreNullFields": "true"})
