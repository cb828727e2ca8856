"""Strict parsing, canonical serialization and schema validation of JSON values."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import Any

Schema = dict[str, Any] | bool

_MAX_DEPTH = 100
_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}

# Keywords that bound a value or its length, mapped to the types they apply to and the comparison that must hold.
_BOUNDS = {
    "minimum": ((int, float), operator.ge),
    "maximum": ((int, float), operator.le),
    "exclusiveMinimum": ((int, float), operator.gt),
    "exclusiveMaximum": ((int, float), operator.lt),
    "minLength": ((str,), operator.ge),
    "maxLength": ((str,), operator.le),
    "minItems": ((list,), operator.ge),
    "maxItems": ((list,), operator.le),
}
_ANNOTATIONS = {"$schema", "default", "description", "examples", "format", "title"}
_KEYWORDS = {
    "additionalProperties",
    "anyOf",
    "const",
    "enum",
    "items",
    "pattern",
    "properties",
    "required",
    "type",
}


def parse(text: str) -> Any:
    """Parse a JSON string, converting whole numbers to integers.

    Raises ValueError for input with no canonical form: duplicate keys, non-finite numbers, unpaired surrogates or
    nesting deeper than 100 levels.
    """

    def build_object(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
        if len(obj := dict(pairs)) < len(pairs):
            raise ValueError("a key is repeated")
        return obj

    def parse_number(literal: str) -> float | int:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    try:
        value = json.loads(
            text, object_pairs_hook=build_object, parse_float=parse_number
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    canonical(value, _MAX_DEPTH).encode()
    return value


def canonical(value: Any, most_depth: float = math.inf) -> str:
    """Serialize to canonical JSON (RFC 8785), so equal values give equal bytes. Integers beyond 2**53 stay exact."""
    if most_depth < 0:
        raise ValueError("nested too deeply")
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        return (
            "{"
            + ",".join(
                f"{canonical(key)}:{canonical(value[key], most_depth - 1)}"
                for key in keys
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(canonical(item, most_depth - 1) for item in value) + "]"
    if isinstance(value, str):
        return json.encoder.encode_basestring(value)
    if not isinstance(value, float):
        return json.dumps(value)
    if not math.isfinite(value):
        raise ValueError("a number is not finite")
    normalized = Decimal(repr(value + 0.0)).normalize()
    return format(normalized, "f" if not value or 1e-6 <= abs(value) < 1e21 else "e")


def check_schema(schema: Schema) -> None:
    """Raise ValueError if a JSON Schema uses keywords that `violations` does not enforce."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _KEYWORDS - _BOUNDS.keys() - _ANNOTATIONS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    re.compile(schema.get("pattern", ""))
    nested_schemas = schema.get("items", True), schema.get("additionalProperties", True)
    for subschema in (
        *nested_schemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        check_schema(subschema)


def violations(
    value: Any, schema: Schema, is_unresolved: Callable[[Any], bool], path: str = "$"
) -> Iterator[str]:
    """Yield the path and keyword of each schema violation. Values matching `is_unresolved` are not known yet and pass."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or is_unresolved(value):
        return
    yield from (
        f"{path}: {keyword}"
        for keyword, constraint in schema.items()
        if not _holds(keyword, constraint, value, is_unresolved)
    )
    if isinstance(value, dict):
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from violations(value[key], subschema, is_unresolved, f"{path}.{key}")
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from violations(
                item, schema.get("items", True), is_unresolved, f"{path}[{index}]"
            )


def _holds(
    keyword: str, constraint: Any, value: Any, is_unresolved: Callable[[Any], bool]
) -> bool:
    match keyword:
        case "type":
            allowed_types = (
                {constraint} if isinstance(constraint, str) else set(constraint)
            )
            return _TYPE_NAMES[type(value)] in allowed_types or (
                type(value) is int and "number" in allowed_types
            )
        case "const":
            return canonical(value) == canonical(constraint)
        case "enum":
            return canonical(value) in map(canonical, constraint)
        case "pattern":
            return (
                not isinstance(value, str) or re.search(constraint, value) is not None
            )
        case "anyOf":
            return any(
                not any(violations(value, subschema, is_unresolved))
                for subschema in constraint
            )
    types, compare = _BOUNDS.get(keyword, ((), None))
    return type(value) not in types or compare(
        len(value) if isinstance(value, str | list) else value, constraint
    )
