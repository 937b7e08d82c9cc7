"""Expressions over saved service responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_uploads_playlist(items: str | Column = "items") -> Column:
    """Uploads playlist id of the first channel in a saved channel lookup.

    Null when the item list is null or empty, or any level on the way is null.
    """
    items = F.col(items) if isinstance(items, str) else items
    first = F.get(items, 0)
    return first.getField("contentDetails").getField("relatedPlaylists").getField("uploads")
