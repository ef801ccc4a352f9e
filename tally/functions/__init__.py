"""Column expressions shared by batch and streaming jobs."""

from tally.functions.formatting import fixed6, list_text
from tally.functions.tokens import CLEAN_DELETE_CHARS, clean_tokens, space_tokens

__all__ = [
    "CLEAN_DELETE_CHARS",
    "clean_tokens",
    "fixed6",
    "list_text",
    "space_tokens",
]
