"""Reading members of JSON text columns.

JSON snapshots in the shop tables are free text: members can be missing,
JSON null, nested, or the whole text can be cut off. The helpers parse the text
once into a variant and look at the member's JSON type, so an object is never
mistaken for a string that happens to start with a brace.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_text(text: Column | str) -> Column:
    """Variant of a JSON text; null for null or invalid text."""
    return F.try_parse_json(_col(text))


def _member(parsed: Column, key: str) -> tuple[Column, Column]:
    member = F.try_variant_get(parsed, f"$['{key}']", "variant")
    return member, F.schema_of_variant(member)


def variant_string_member(parsed: Column, key: str) -> Column:
    """The member's value when it is a JSON string, else null."""
    member, kind = _member(parsed, key)
    return F.when(kind == F.lit("STRING"), F.try_variant_get(member, "$", "string"))


def json_string_member(text: Column | str, key: str) -> Column:
    """``variant_string_member`` on JSON text."""
    return variant_string_member(parse_json_text(text), key)


def _top_level_number(key: str, depth: int = 4) -> str:
    """A pattern for the number of a member, passing over strings and over objects nested ``depth`` deep."""
    passed = text = r'[^{}"]++|"(?:[^"\\]|\\.)*+"'
    for _ in range(depth):
        passed = rf"{text}|\{{(?:{passed})*+\}}"
    return rf'^\s*\{{(?:{passed})*?"{re.escape(key)}"\s*:\s*(-?[0-9][0-9.eE+-]*)'


def json_scalar_text(text: Column | str, key: str) -> Column:
    """The member as text when it is a scalar: strings unquoted, numbers and
    booleans exactly as they are written. Null for missing members, JSON null,
    objects, arrays and invalid JSON."""
    member, kind = _member(parse_json_text(text), key)
    nested = kind.startswith("OBJECT") | kind.startswith("ARRAY")
    # A parsed number has lost its spelling, so it is looked up in the text.
    written = F.regexp_extract(_col(text), _top_level_number(key), 1)
    spelled = F.when(written != "", written)
    plain = F.try_variant_get(member, "$", "string")
    is_number = ~kind.isin("STRING", "BOOLEAN", "VOID")
    return F.when(kind.isNotNull() & ~nested, F.when(is_number, F.coalesce(spelled, plain)).otherwise(plain))


def json_top_keys(text: Column | str) -> Column:
    """Top-level keys of a JSON object, or of element 0 of an array when that is
    an object; null for anything else or invalid JSON."""
    c = _col(text)
    return F.coalesce(F.json_object_keys(c), F.json_object_keys(F.get_json_object(c, "$[0]")))
