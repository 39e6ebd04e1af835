"""Parsing of message payloads ``"<event_ms>,<hits>"``.

A payload is valid when key and value are present and the value, split on
',', has at least two fields whose first two are each an optional sign and
ASCII digits only, fitting a signed 64-bit integer.  Further fields are
ignored whatever they hold.  Anything else is rejected with the first reason
that applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign then ASCII digits to the very end ('\z': a trailing newline
# must not pass, as it would with '$').
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Both leading fields valid in one match: sign and digits, ',', sign and
# digits, then a further ',' or the end of the payload.
PAYLOAD_PATTERN = r"^[+-]?[0-9]+,[+-]?[0-9]+(?:,|\z)"

# Rejection reasons, in the order they are tested.
REASONS = ("null_key", "null_value", "missing_field", "not_integer", "overflow")


def payload_fields(value) -> Column:
    """The payload split on ','; select it once and pass the column around.

    Parsing refers to the fields several times.  Selecting the split as its
    own column keeps Catalyst from inlining the payload expression into every
    use (which would recompute an encoded or generated payload per use).
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.split(value, ",", -1)


def _fields(value: Column) -> tuple[Column, Column, Column]:
    parts = F.split(value, ",", -1)
    return F.size(parts), F.get(parts, 0), F.get(parts, 1)


def _from_parts(parts: Column) -> tuple[Column, Column, Column]:
    return F.size(parts), F.get(parts, 0), F.get(parts, 1)


def parsed_columns(value, parts: Column | None = None) -> tuple[Column, Column]:
    """(event_ms, hits) as BIGINT; null unless both fields are valid integers.

    One anchored pattern checks both fields at once; Catalyst copies these
    expressions into every filter that uses them, so they are kept to a
    single regular-expression match each.  ``parts`` is the already selected
    :func:`payload_fields` column, if any.
    """
    value = F.col(value) if isinstance(value, str) else value
    _, first, second = _fields(value) if parts is None else _from_parts(parts)
    first_n, second_n = first.try_cast("bigint"), second.try_cast("bigint")
    ok = value.rlike(PAYLOAD_PATTERN) & first_n.isNotNull() & second_n.isNotNull()
    return F.when(ok, first_n), F.when(ok, second_n)


def reject_reason(key, value, parts: Column | None = None) -> Column:
    """Why a message is rejected, or null when it parses."""
    key = F.col(key) if isinstance(key, str) else key
    value = F.col(value) if isinstance(value, str) else value
    n, first, second = _fields(value) if parts is None else _from_parts(parts)
    return (
        F.when(key.isNull(), F.lit("null_key"))
        .when(value.isNull(), F.lit("null_value"))
        .when((n < 2) | (first == "") | (second == ""), F.lit("missing_field"))
        .when(
            ~first.rlike(INTEGER_PATTERN) | ~second.rlike(INTEGER_PATTERN),
            F.lit("not_integer"),
        )
        .when(
            first.try_cast("bigint").isNull() | second.try_cast("bigint").isNull(),
            F.lit("overflow"),
        )
    )
