"""Column expressions shared by the operators; all run JVM-side."""

from hitmeter.functions.codec import form_decode, form_encode, key_group, split_key
from hitmeter.functions.payload import parsed_columns, reject_reason

__all__ = [
    "form_decode",
    "form_encode",
    "key_group",
    "parsed_columns",
    "reject_reason",
    "split_key",
]
