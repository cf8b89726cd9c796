"""Scalar column expressions shared by batch and streaming plans."""

from zoneflow.functions.payload import (
    DROPPED,
    FAILED,
    OK,
    STATUSES,
    UNICODE_WHITESPACE,
    base64_bytes,
    classify,
    decode_failure,
    decode_payload,
    dedupe_last,
    encode_ndjson,
    lowercase_entries,
    lowercase_keys,
    object_entries,
    object_json,
    parse_object,
    sales_decimal,
    strip_unicode,
    utf8_text,
    value_text,
)

__all__ = [
    "DROPPED",
    "FAILED",
    "OK",
    "STATUSES",
    "UNICODE_WHITESPACE",
    "base64_bytes",
    "classify",
    "decode_failure",
    "decode_payload",
    "dedupe_last",
    "encode_ndjson",
    "lowercase_entries",
    "lowercase_keys",
    "object_entries",
    "object_json",
    "parse_object",
    "sales_decimal",
    "strip_unicode",
    "utf8_text",
    "value_text",
]
