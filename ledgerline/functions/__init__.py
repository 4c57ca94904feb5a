"""Column expressions shared by the batch and streaming jobs."""

from ledgerline.functions.envelope import (
    decode_envelopes, classify, KEPT, DDL, REJECTED,
)
from ledgerline.functions.lines import (
    scrub_control_chars, encode_line, delimited_field, strip_braces, delete_flag_op,
)
from ledgerline.functions.days import event_day, utc_day_of_timestamp

__all__ = [
    "decode_envelopes", "classify", "KEPT", "DDL", "REJECTED",
    "scrub_control_chars", "encode_line", "delimited_field", "strip_braces",
    "delete_flag_op", "event_day", "utc_day_of_timestamp",
]
