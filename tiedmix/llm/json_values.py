"""Strict JSON parsing, canonical serialization and validation for the tool JSON Schema subset."""

import json
import math
import re
from collections.abc import Callable, Iterator, Mapping

from tiedmix.llm.frames import require

MAX_DEPTH = 64

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each keyword to the JSON type it applies to and a predicate of (value, keyword argument).
_KEYWORD_VALIDATORS = {
    "minimum": ("number", lambda value, limit: value >= limit),
    "maximum": ("number", lambda value, limit: value <= limit),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "anyOf",
    "items",
    "properties",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_json(text: str) -> object:
    """Parse JSON, converting whole numbers to integers.

    Raises ValueError for malformed JSON, non-finite numbers or excessive nesting.
    """
    try:
        value = json.loads(
            text, parse_float=_parse_number, parse_constant=_parse_number
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    level = [value]
    for _ in range(MAX_DEPTH):
        if not (level := [child for parent in level for child in get_children(parent)]):
            return value
    raise ValueError("nested too deeply")


def canonical(value: object) -> str:
    """Serialize a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return text.encode(errors="backslashreplace").decode()


def get_children(value: object) -> list:
    """Return an object's values or an array's elements, or an empty list for a scalar."""
    if isinstance(value, dict):
        return list(value.values())
    return value if isinstance(value, list) else []


def check_schema(schema: Mapping | bool) -> None:
    """Reject a schema with an unknown type or a keyword `iter_violations` would silently ignore."""
    if isinstance(schema, bool):
        return
    unknown = (
        schema.keys()
        - _KEYWORD_VALIDATORS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    )
    require(not unknown, f"unsupported schema keywords: {sorted(unknown)}")
    require(
        set(_get_type_names(schema)) <= _JSON_TYPES.keys(),
        f"unknown type in {schema.get('type')!r}",
    )
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in (
        *subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        check_schema(subschema)


def iter_violations(
    value: object,
    schema: Mapping | bool,
    is_exempt: Callable[[object], bool] = lambda value: False,
) -> Iterator[str]:
    """Yield the keyword of each schema constraint that a parsed value violates.

    Values matching ``is_exempt`` skip validation, unless their schema is ``False``.
    """
    if schema is False:
        yield "forbidden"
    if isinstance(schema, bool) or is_exempt(value):
        return
    if not any(type(value) in _JSON_TYPES[name] for name in _get_type_names(schema)):
        yield "type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield "enum"
    if all(
        any(iter_violations(value, option, is_exempt))
        for option in schema.get("anyOf", [True])
    ):
        yield "anyOf"
    for keyword, (json_type, is_valid) in _KEYWORD_VALIDATORS.items():
        if (
            keyword in schema
            and type(value) in _JSON_TYPES[json_type]
            and not is_valid(value, schema[keyword])
        ):
            yield keyword
    if isinstance(value, list):
        for item in value:
            yield from iter_violations(item, schema.get("items", True), is_exempt)
    if isinstance(value, dict):
        fallback_schema = schema.get("additionalProperties", True)
        for name, member in value.items():
            yield from iter_violations(
                member,
                schema.get("properties", {}).get(name, fallback_schema),
                is_exempt,
            )


def _get_type_names(schema: Mapping) -> list[str]:
    names = schema.get("type", list(_JSON_TYPES))
    return [names] if isinstance(names, str) else names


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number
