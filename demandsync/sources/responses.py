"""Read the response log for write calls, which may contain duplicates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandsync.functions.json_text import (
    parse_object,
    parse_typed_object,
    build_struct,
)
from demandsync.functions.status import is_success

# One element per request line: {"<section>": [{"<field>": ["<message>"]}]}. Messages are parsed as
# variants, because a string column would also accept numbers and objects.
_ERROR_JSON_SCHEMA = (
    "errors struct<lines array<map<string, array<map<string, array<variant>>>>>>"
)
_REQUEST_JSON_SCHEMA = "lines array<struct<product_id bigint, line_text string>>"


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by `response_id`. Duplicates are identical, so any copy can be kept."""
    return responses.dropDuplicates(["response_id"])


def _flat_map(array_col: Column, func: Callable[..., Column]) -> Column:
    return F.flatten(F.transform(array_col, func))


def _extract_line_messages(line: Column, index: Column) -> Column:
    """Extract one request line's error messages, or null if any nested array or object is null."""

    def extract_field_messages(section: Column, field: Column) -> Column:
        field_path = F.concat(section["key"], F.lit("."), field["key"])

        def build_message(value: Column) -> Column:
            text = F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
            return build_struct(pos=index + 1, field=field_path, message=text)

        return F.transform(field["value"], build_message)

    def extract_section_messages(section: Column) -> Column:
        fields = _flat_map(section["value"], lambda entry: F.map_entries(entry))
        return _flat_map(fields, lambda field: extract_field_messages(section, field))

    return _flat_map(F.map_entries(line), extract_section_messages)


def scan_response_errors(responses: DataFrame) -> DataFrame:
    """Return one row per error message of each failed write, matched to its request line.

    A failure with no messages or an unexpected body schema yields one row with the raw body.
    """
    body = parse_typed_object(F.col("body"), _ERROR_JSON_SCHEMA)
    failures = deduplicate_responses(responses.filter(~is_success())).withColumns(
        {
            "messages": _flat_map(body["errors"]["lines"], _extract_line_messages),
            "sent": parse_object(F.col("request_body"), _REQUEST_JSON_SCHEMA)["lines"],
        }
    )
    all_messages_valid = F.forall(
        "messages", lambda entry: entry["message"].isNotNull()
    )
    errors = failures.select(
        "*", F.inline_outer(F.when(all_messages_valid, F.col("messages")))
    )
    request_line = F.try_element_at("sent", "pos")
    return errors.select(
        "response_id",
        "customer_id",
        "ref",
        "method",
        "status",
        "pos",
        request_line["product_id"].alias("product_id"),
        request_line["line_text"].alias("line_text"),
        "field",
        F.coalesce("message", "body").alias("message"),
    )
