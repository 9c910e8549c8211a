"""Parse the tool calls and results in a chat turn, and format the turn as messages."""

import heapq
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

from tiedmix.llm.json_values import canonical, get_children, parse_json, iter_violations

ROLES = ("system", "user", "assistant", "tool")


@dataclass
class Turn:
    """A parsed turn: its text content, well-formed calls and results, and validation problems."""

    role: str
    content: str
    calls: list[dict] = field(default_factory=list)
    results: list[dict] = field(default_factory=list)
    problems: set[str] = field(default_factory=set)


def read_turn(role: str, text: str) -> Turn:
    """Parse a turn, extracting calls from assistant text and results from tool text.

    Malformed blocks stay in the content, as do blocks in the turns of other roles.
    """
    turn = Turn(role, text, problems=set() if role in ROLES else {"unknown_role"})
    if role == "assistant":
        turn.calls = _extract_blocks(turn, "tool_call", _parse_call)
    elif role == "tool":
        turn.results = _extract_blocks(turn, "tool_response", _parse_result)
    return turn


def is_reference(value: object) -> bool:
    """Return whether an argument is a ``{"$ref": id}`` reference to a call's result."""
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$ref"), str)
    )


def references(value: object) -> set[str]:
    """Return the ids of all calls referenced in a value, including nested references."""
    if is_reference(value):
        return {_normalize_id(value["$ref"])}
    return set().union(*map(references, get_children(value)))


def sort_calls_topologically(calls: list[dict]) -> tuple[list[dict], bool]:
    """Return the calls in topological order, and whether there is a dependency cycle.

    Ties are broken by input order. Calls that are part of a cycle, or depend on one, come last.
    """
    first_index_by_id = {call["id"]: i for i, call in reversed(list(enumerate(calls)))}
    dependents = defaultdict(list)
    in_degree = [0] * len(calls)
    for i, call in enumerate(calls):
        for dependency_id in references(call["arguments"]):
            if dependency_id in first_index_by_id:
                dependents[first_index_by_id[dependency_id]].append(i)
                in_degree[i] += 1
    ready = [i for i, degree in enumerate(in_degree) if not degree]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for i in dependents[order[-1]]:
            in_degree[i] -= 1
            if not in_degree[i]:
                heapq.heappush(ready, i)
    unresolved = [i for i, degree in enumerate(in_degree) if degree]
    return [calls[i] for i in order + unresolved], bool(unresolved)


def format_turn(
    turn: Turn, links: Mapping[str, dict], tools: Mapping[str, Mapping]
) -> dict:
    """Return a turn's canonical ``messages``, its call and link counts, and its ``problems``.

    ``links`` maps each id in the turn to the relative positions of its first call and first result:
    ``called`` and ``answered`` are -1, 0 or 1 for before, in or after this turn, or None if absent.
    """
    problems = set(turn.problems)
    linked_results = []
    seen_ids = set()
    calls, has_cycle = sort_calls_topologically(turn.calls)
    if has_cycle:
        problems.add("dependency_cycle")
    for call in calls:
        problems |= _validate_arguments(call, links, tools)
        link = links[call["id"]]
        if link["called"] != 0 or call["id"] in seen_ids:
            problems.add("repeated_call_id")
        elif link["answered"] is None:
            problems.add("missing_result")
        else:
            response = {
                "tool_call_id": call["id"],
                "content": parse_json(link["result"]),
            }
            linked_results.append({"role": "tool", "name": call["name"], **response})
            if link["answered"] < 0:
                problems.add("result_before_call")
        seen_ids.add(call["id"])

    unlinked_results = []
    for result in turn.results:
        link = links[result["tool_call_id"]]
        if (
            link["called"] is None
            or link["answered"] != 0
            or result["tool_call_id"] in seen_ids
        ):
            problems.add(
                "orphan_result" if link["called"] is None else "repeated_result"
            )
            unlinked_results.append({"role": "tool", **result})
        seen_ids.add(result["tool_call_id"])

    turn_message = {"role": turn.role, "content": turn.content} | (
        {"tool_calls": calls} if calls else {}
    )
    messages = [turn_message] if turn.content or not turn.results else []
    if turn.role == "tool" and messages:
        problems.add("orphan_result")
    return {
        "messages": [
            canonical(message)
            for message in messages + linked_results + unlinked_results
        ],
        "n_calls": len(calls),
        "n_linked": len(linked_results),
        "problems": sorted(problems),
    }


def _validate_arguments(
    call: dict, links: Mapping[str, dict], tools: Mapping
) -> set[str]:
    positions = {
        links[dependency_id]["called"]
        for dependency_id in references(call["arguments"])
    }
    problems = {
        {None: "unknown_dependency", 1: "later_dependency"}[pos]
        for pos in positions - {-1, 0}
    }
    if call["name"] not in tools:
        return problems | {"unknown_tool"}
    violations = iter_violations(call["arguments"], tools[call["name"]], is_reference)
    return problems | {f"bad_argument:{keyword}" for keyword in violations}


def _extract_blocks(turn: Turn, tag: str, parse_block) -> list[dict]:
    open_tag, close_tag = f"<{tag}>", f"</{tag}>"
    prefix, *segments = turn.content.split(open_tag)
    text_parts, blocks = [prefix], []
    for segment in segments:
        payload, _, suffix = segment.partition(close_tag)
        try:
            blocks.append(parse_block(parse_json(payload)))
            text_parts.append(suffix)
        except (ValueError, KeyError, TypeError):
            turn.problems.add(f"malformed_{tag}")
            text_parts.append(open_tag + segment)
    if blocks:
        turn.content = "".join(text_parts).strip()
    return blocks


def _parse_call(block: dict) -> dict:
    call = {"id": _normalize_id(block["id"]), "name": _normalize_id(block["name"])}
    arguments = block.get("arguments", {})
    return call | {
        "arguments": parse_json(arguments) if isinstance(arguments, str) else arguments
    }


def _parse_result(block: dict) -> dict:
    return {
        "tool_call_id": _normalize_id(block["tool_call_id"]),
        "content": block["content"],
    }


def _normalize_id(value: object) -> str:
    if type(value) not in (str, int):
        raise TypeError("an identifier is a string or an integer")
    return str(value).encode(errors="backslashreplace").decode()
