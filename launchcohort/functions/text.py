"""Search-text matching on names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_pattern(text: str) -> str:
    """A LIKE pattern for 'contains text', where %, * and _ in the text act as wildcards.

    ``*`` is an alias of ``%``; the escape character is doubled so every other character,
    backslash included, is literal.
    """
    body = text.replace("\\", "\\\\").replace("*", "%")
    return f"%{body}%"


def name_contains(name: Column, text: str) -> Column:
    """Case-insensitive containment of the search text in the name; a null name fails.

    Both sides are lower-cased with Unicode rules, so 'TESTING' and 'Testing' both match.
    """
    return F.coalesce(name.ilike(like_pattern(text)), F.lit(False))


def optional_name_filter(name: Column, text: str | None) -> Column:
    """name_contains, or no filter at all when the text is absent or empty."""
    if not text:
        return F.lit(True)
    return name_contains(name, text)
