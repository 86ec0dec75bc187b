"""Column-level functions: payload decoding, JSON fields, text, and user-code hooks."""

from rivulet.functions.payload import (
    decode_utf8,
    key_value_map,
    parse_object,
    json_int,
    json_string,
    parse_epoch,
    event_type,
    user_id,
    api_event_columns,
    page_view_columns,
)
from rivulet.functions.text import tokens, append_suffix, escape_delimited, delimited_line

__all__ = [
    "decode_utf8",
    "key_value_map",
    "parse_object",
    "json_int",
    "json_string",
    "parse_epoch",
    "event_type",
    "user_id",
    "api_event_columns",
    "page_view_columns",
    "tokens",
    "append_suffix",
    "escape_delimited",
    "delimited_line",
]
