"""Decoding of the JSON result records stored in search-result slots."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only the domain field of a record is materialized; the parser skips the rest.
_RECORD_SCHEMA = "ARRAY<STRUCT<domain: VARIANT>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_object(value: str | Column) -> Column:
    """The record as a struct with its raw `domain` field; NULL if the value is not one JSON object.

    The parser stops after the first value of a text. So the record is read as the first element
    of an array that ends in an empty object: anything after the record breaks or lengthens it.
    """
    parsed = F.from_json(F.concat(F.lit("["), _col(value), F.lit("\n,{}]")), _RECORD_SCHEMA, _STRICT_JSON)
    return F.when(F.size(parsed) == 2, parsed.getItem(0))


def record_domain_field(value: str | Column) -> Column:
    """The raw `domain` field of a record as a VARIANT; NULL if the value is not a JSON object."""
    return record_object(value).getField("domain")


def record_domain(value: str | Column) -> Column:
    """The string field `domain` of a JSON object record, kept exactly.

    NULL when the value is not a JSON object (white space around it is allowed), or when the
    field is missing, null or not a string. An empty string stays empty; callers drop it.
    """
    field = record_domain_field(value)
    return F.when(
        F.schema_of_variant(field) == F.lit("STRING"),
        F.variant_get(field, "$", "string"),
    )


def record_problem(value: str | Column) -> Column:
    """Why a record yields no domain: 'not_object', 'no_domain', 'empty_domain', or NULL if it does."""
    record = record_object(value)
    field = record.getField("domain")
    is_string = F.coalesce(F.schema_of_variant(field) == F.lit("STRING"), F.lit(False))
    domain = F.variant_get(field, "$", "string")
    return (
        F.when(record.isNull(), F.lit("not_object"))
        .when(~is_string, F.lit("no_domain"))
        .when(domain == F.lit(""), F.lit("empty_domain"))
    )
