"""String predicates, normalization and templating."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check for null, empty or only Unicode whitespace; `trim` misses tabs and no-break spaces."""
    return ~coalesce_empty(text).rlike(r"(?U)\S")


def fold_case(text: Column | str) -> Column:
    """Lowercase and normalize Greek final sigma, so a string and its prefixes fold consistently."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def render_template(template: str, **values: Column) -> Column:
    """Render the template, replacing each `{name}` placeholder with the matching column."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(values[name].cast("string"))
    return F.concat(*parts)
