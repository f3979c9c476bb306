"""Column expressions shared by the operators."""

from lexifield.functions.text import (
    LETTERS,
    LETTERS_AND_APOSTROPHES,
    strip_whitespace,
    tokenize,
    trim_control,
)
from lexifield.functions.divergence import LN2, js_term, clamp_js

__all__ = [
    "LETTERS",
    "LETTERS_AND_APOSTROPHES",
    "strip_whitespace",
    "tokenize",
    "trim_control",
    "LN2",
    "js_term",
    "clamp_js",
]
