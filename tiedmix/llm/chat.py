"""Format chats for training, validating each tool call and placing its result after it.

Logs record results in completion order, often several turns after the call. An assistant turn may
contain ``<tool_call>{"id", "name", "arguments"}</tool_call>`` blocks, and a tool turn may contain
``<tool_response>{"tool_call_id", "content"}</tool_response>`` blocks. An argument of the form
``{"$ref": id}`` references another call's result and creates a dependency on that call.

Calls and results are joined on conversation and call id, so linking never collects a whole
conversation.
"""

from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    floor,
    inline,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from tiedmix.llm.chat_turns import Turn, read_turn, references, format_turn
from tiedmix.llm.frames import (
    require,
    checkpoint_frame,
    checkpoint_lookup,
    text_or_empty,
    text_udf,
)
from tiedmix.llm.json_values import canonical, check_schema
from tiedmix.plans.frames import arrow_schema

_TOOL_REFS_SCHEMA = "calls array<string>, results array<struct<id string, result string>>, ids array<string>"
_FORMATTED_TURN_SCHEMA = (
    "messages array<string>, n_calls long, n_linked long, problems array<string>"
)


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to canonical JSON messages.

    ``tools`` maps each tool name to the JSON Schema of its arguments. Returns one row per turn with
    ``conv_id``, ``turn``, ``messages``, ``n_calls``, ``n_linked`` and ``problems``. Calls are sorted
    in dependency order, and their results are moved from their original turns to follow in the
    same order. Nothing is dropped: content that cannot be linked or parsed stays in place and is
    reported in ``problems``.

    Input rows are deduplicated. Null texts and roles are treated as empty, null ids form a single
    conversation and null turn numbers sort last. If calls or results share an id, the first is
    used. Ties on turn number are broken by a content hash.
    """
    for schema in tools.values():
        check_schema(schema)
    role = lower(trim(text_or_empty("role")))
    text = make_valid_utf8(text_or_empty())
    sort_key = struct(
        isnull("turn").alias("last"), "turn", xxhash64(role, text).alias("content")
    )
    extract_refs_udf = text_udf(
        partial(_extract_tool_refs, pa.struct(arrow_schema(_TOOL_REFS_SCHEMA))),
        _TOOL_REFS_SCHEMA,
        "tool_mentions",
    )
    turns = checkpoint_frame(
        turns.select(
            struct("conv_id").alias("chat"),
            sort_key.alias("place"),
            role.alias("role"),
            text.alias("text"),
        )
        .dropDuplicates(["chat", "place"])
        .withColumn("mentions", extract_refs_udf("text", "role"))
    )

    calls = turns.select("chat", "place", explode("mentions.calls").alias("id"))
    results = turns.select("chat", "place", inline("mentions.results"))
    first_calls = calls.groupBy("chat", "id").agg(F.min("place").alias("call"))
    first_results = results.groupBy("chat", "id").agg(
        F.min(struct("place", "result")).alias("answer")
    )
    call_result_pairs = checkpoint_frame(
        first_calls.hint("shuffle_hash").join(first_results, ["chat", "id"], "full")
    )

    link = struct(
        "id",
        _relative_position(col("call")).alias("called"),
        _relative_position(col("answer.place")).alias("answered"),
        when(col("call") == col("place"), col("answer.result")).alias("result"),
    )
    links = (
        turns.select("chat", "place", explode("mentions.ids").alias("id"))
        .join(call_result_pairs, ["chat", "id"], "left")
        .groupBy("chat", "place")
        .agg(collect_list(link).alias("links"))
    )
    format_udf = text_udf(
        partial(_format_turns, pa.struct(arrow_schema(_FORMATTED_TURN_SCHEMA)), tools),
        _FORMATTED_TURN_SCHEMA,
        "messages",
    )
    return (
        turns.join(links, ["chat", "place"], "left")
        .select(
            "chat.conv_id",
            "place.turn",
            format_udf("text", "role", "links").alias("written"),
        )
        .select("conv_id", "turn", "written.*")
    )


def build_transcripts(linked_turns: DataFrame, turns_per_part: int = 4096) -> DataFrame:
    """Aggregate the turns from `link_tool_calls` into canonical ``{"messages": [...]}`` documents.

    Returns ``conv_id``, ``part``, ``transcript``, the message, call and link counts, all
    ``problems``, and ``valid`` (true if there are no problems). To bound row size, ``part`` is the
    turn number divided by ``turns_per_part``. A part that still has more than twice that many
    turns, due to duplicate or null turn numbers, is split by hash across several rows.
    """
    require(turns_per_part >= 1, "turns_per_part must be at least 1")
    part_key = struct("conv_id", floor(col("turn") / turns_per_part).alias("part"))
    linked_turns = checkpoint_frame(linked_turns.withColumn("part", part_key))
    split_counts = linked_turns.groupBy("part").agg(
        ceil(count("*") / (2 * turns_per_part)).alias("n_rows")
    )
    sorted_turns = sort_array(collect_list(struct("turn", "messages")))
    transcript_json = concat(
        lit('{"messages":['), array_join("messages", ","), lit("]}")
    )
    return (
        linked_turns.join(
            checkpoint_lookup(split_counts.where("n_rows > 1")), "part", "left"
        )
        .groupBy("part", pmod(xxhash64("turn", "messages"), "n_rows"))
        .agg(
            flatten(sorted_turns["messages"]).alias("messages"),
            F.sum("n_calls").alias("n_calls"),
            F.sum("n_linked").alias("n_linked"),
            sort_array(array_distinct(flatten(collect_set("problems")))).alias(
                "problems"
            ),
        )
        .select(
            "part.*",
            transcript_json.alias("transcript"),
            size("messages").cast("long").alias("n_messages"),
            "n_calls",
            "n_linked",
            "problems",
            (size("problems") == 0).alias("valid"),
        )
    )


def _relative_position(other: Column) -> Column:
    """Return -1, 0 or 1 if ``other`` is before, at or after this row's ``place``; null if null."""
    current = col("place")
    return when(other < current, -1).when(other == current, 0).when(other > current, 1)


def _parse_turns(texts: pa.Array, roles: pa.Array) -> list[Turn]:
    return list(map(read_turn, roles.to_pylist(), texts.to_pylist()))


def _extract_tool_refs(
    returned: pa.DataType, texts: pa.Array, roles: pa.Array
) -> pa.Array:
    rows = []
    for turn in _parse_turns(texts, roles):
        call_ids = {call["id"] for call in turn.calls}
        results_by_id = {}
        for result in turn.results:
            results_by_id.setdefault(
                result["tool_call_id"], canonical(result["content"])
            )
        dependency_ids = references([call["arguments"] for call in turn.calls])
        rows.append(
            (
                list(call_ids),
                list(results_by_id.items()),
                list(call_ids | results_by_id.keys() | dependency_ids),
            )
        )
    return pa.array(rows, returned)


def _format_turns(
    returned: pa.DataType,
    tools: Mapping,
    texts: pa.Array,
    roles: pa.Array,
    links: pa.Array,
) -> pa.Array:
    links_by_id = [
        {link["id"]: link for link in turn_links or ()}
        for turn_links in links.to_pylist()
    ]
    return pa.array(
        [
            format_turn(*pair, tools)
            for pair in zip(_parse_turns(texts, roles), links_by_id)
        ],
        returned,
    )
