"""Strict JSON parsing and exact JSON serialization."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_SENTINEL = f"mark_{uuid.uuid4().hex}"


def _parse(
    text: Column, schema: str, finalize: Callable[[Column, Column], Column]
) -> Column:
    """Parse once, then call `finalize` with the value and whether it was exactly one valid object.

    `from_json` stops after the first value and ignores trailing content. To detect that, the input
    is wrapped in an array between two random sentinels and must parse as the only other element.
    """
    element_schema = ", ".join(filter(None, [schema, f"{_SENTINEL} boolean"]))
    sentinel_json = f'{{"{_SENTINEL}":true}}'
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"values":[{sentinel_json},'), text, F.lit(f",{sentinel_json}]}}")
        ),
        f"values array<struct<{element_schema}>>, error string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        before, value, after = (F.get(parsed["values"], index) for index in range(3))
        is_single = (
            (F.array_size(parsed["values"]) == 3) & before[_SENTINEL] & after[_SENTINEL]
        )
        is_valid = parsed["error"].isNull() & is_single & value.isNotNull()
        return finalize(value.dropFields(_SENTINEL) if schema else value, is_valid)

    return F.transform(F.array(envelope), unwrap)[0]


def parse_object(text: Column, schema: str) -> Column:
    """Parse exactly one complete JSON object into a struct; null for any other input.

    A field with a type mismatch becomes null. Only inputs that fail validation are parsed a second
    time, to distinguish type mismatches from malformed JSON.
    """
    is_well_formed = _parse(text, "", lambda _, is_valid: is_valid)
    return _parse(
        text, schema, lambda value, is_valid: F.when(is_valid | is_well_formed, value)
    )


def parse_typed_object(text: Column, schema: str) -> Column:
    """Like `parse_object`, but a field of the wrong type makes the whole object null."""
    return _parse(text, schema, lambda value, is_valid: F.when(is_valid, value))


def build_struct(**fields: object) -> Column:
    """Build a struct from columns and literals, preserving argument order."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def to_compact_json(value: Column) -> Column:
    """Serialize to JSON without extra whitespace, keeping null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
