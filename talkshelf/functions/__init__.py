"""Column expressions shared by many jobs."""

from talkshelf.functions.counters import parse_count, leading_year
from talkshelf.functions.nested import first_uploads_playlist

__all__ = [
    "first_uploads_playlist",
    "leading_year",
    "parse_count",
]
