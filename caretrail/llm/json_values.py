"""Strict parsing, canonical serialisation and schema validation for tool call JSON."""

import json
import math
import re
from collections.abc import Iterator, Mapping

_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Non-recursive JSON Schema constraints, as keyword -> (applicable JSON type, predicate).
_LIMIT_CHECKS = {
    "minimum": ("number", lambda value, limit: value >= limit),
    "maximum": ("number", lambda value, limit: value <= limit),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, names: all(name in value for name in names)),
}
_KEYWORDS = {
    *_LIMIT_CHECKS,
    "type",
    "enum",
    "anyOf",
    "items",
    "properties",
    "additionalProperties",
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}

REFERENCE_KEY = "$result"

Schema = Mapping | bool


def parse(text: str) -> object:
    """Parse JSON, rejecting duplicate keys and non-finite numbers. 2.0 is parsed as 2."""
    return json.loads(
        text,
        object_pairs_hook=_parse_object,
        parse_float=_parse_number,
        parse_constant=_parse_number,
    )


def canonical(value: object) -> str:
    """Serialise a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def iter_references(value: object) -> Iterator[str]:
    """Recursively yield the call id of each ``{"$result": id}`` reference in a value."""
    if _is_reference(value):
        yield value[REFERENCE_KEY]
    elif isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from iter_references(child)


def violations(value: object, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield the path and keyword of each schema violation. References match any type."""
    if schema is False:
        yield f"{path} unexpected"
    if isinstance(schema, bool) or _is_reference(value):
        return
    types = schema.get("type", list(_JSON_TYPES))
    type_names = [types] if isinstance(types, str) else types
    if not any(type(value) in _JSON_TYPES[name] for name in type_names):
        yield f"{path} type"
    if "enum" in schema and canonical(value) not in map(canonical, schema["enum"]):
        yield f"{path} enum"
    if all(
        any(violations(value, subschema)) for subschema in schema.get("anyOf", [True])
    ):
        yield f"{path} anyOf"
    for keyword, (json_type, predicate) in _LIMIT_CHECKS.items():
        if (
            keyword in schema
            and type(value) in _JSON_TYPES[json_type]
            and not predicate(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from violations(item, schema.get("items", True), f"{path}[{index}]")
    elif isinstance(value, dict):
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from violations(
                value[name], properties.get(name, additional_schema), f"{path}.{name}"
            )


def validate_schema_keywords(schema: Schema) -> None:
    """Raise ``ValueError`` for unsupported keywords, which ``violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(f"Unsupported JSON Schema keywords: {sorted(unsupported)}")
    nested_schemas = [
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    ]
    for subschema in (
        *nested_schemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", []),
    ):
        validate_schema_keywords(subschema)


def _is_reference(value: object) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(REFERENCE_KEY), str)
    )


def _parse_object(pairs: list[tuple[str, object]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("An object repeats a key")
    return members


def _parse_number(text: str) -> int | float:
    if not math.isfinite(number := float(text)):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) < 2**53 else number
