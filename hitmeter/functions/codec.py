"""Form encoding of key parts and document ids.

Keys on the wire are ``enc(group) + ':' + enc(client)``.  ``enc`` is HTML form
encoding of the UTF-8 bytes: letters, digits and ``. - * _`` stay, space becomes
``+`` and every other byte becomes ``%XX`` with upper-case hex (``~`` included).
That is exactly Spark's ``url_encode``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The replacement character a UTF-8 decoder puts in for malformed bytes.
_REPLACEMENT = "�"
# A '%' that is not followed by two hex digits makes a part undecodable.
_BAD_ESCAPE = "%(?![0-9A-Fa-f]{2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def form_encode(c) -> Column:
    """Form-encode a string column (null stays null)."""
    return F.url_encode(_col(c))


def _replacements(c: Column) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit(_REPLACEMENT), F.lit("")))


def form_decode(c) -> Column:
    """Undo form encoding: '+' to space, '%XX' to a byte, the bytes read as UTF-8.

    Characters that are not escapes stay as they are, so raw unencoded text
    decodes mostly to itself.  The result is null when a '%' is not followed by
    two hex digits or when the decoded bytes are not valid UTF-8.
    """
    c = _col(c)
    decoded = F.try_url_decode(c)
    # An escaped U+FFFD is valid; any further one stands for bytes that are not.
    written = F.regexp_count(c, F.lit("(?i)%EF%BF%BD"))
    return (
        F.when(c.rlike(_BAD_ESCAPE), F.lit(None).cast("string"))
        .when(_replacements(decoded) > _replacements(c) + written, F.lit(None).cast("string"))
        .otherwise(decoded)
    )


def split_key(c) -> tuple[Column, Column]:
    """Raw (group, client) parts of a key, split at its first ':'.

    Both parts are null when the key holds no ':'.
    """
    c = _col(c)
    has_colon = F.instr(c, ":") > 0
    group = F.when(has_colon, F.substring_index(c, ":", 1))
    client = F.when(has_colon, F.substring(c, F.instr(c, ":") + 1, F.lit(2**31 - 1)))
    return group, client


def key_group(c) -> Column:
    """Text of a key before its first ':' as stored, or the whole key."""
    return F.substring_index(_col(c), ":", 1)
