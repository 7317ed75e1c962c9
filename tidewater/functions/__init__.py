"""Column expressions shared by the operators."""

from tidewater.functions.json import CORRUPT, is_malformed, parse_strict, with_corrupt_field
from tidewater.functions.positions import entry_is_valid, entry_offset, entry_partition, format_positions
from tidewater.functions.text import payload_text

__all__ = [
    "CORRUPT",
    "entry_is_valid",
    "entry_offset",
    "entry_partition",
    "format_positions",
    "is_malformed",
    "parse_strict",
    "payload_text",
    "with_corrupt_field",
]
