"""Text normalisation for matching near-miss spellings against a vocabulary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any white-space character: ASCII space, tab and line breaks, every Unicode
# space separator (no-break space included) and the byte-order mark.
WHITE = r"[\s\p{Z}\x{FEFF}]"


def squash(text: Column) -> Column:
    """Lower-case ``text`` and strip every white-space character from it."""
    return F.lower(F.regexp_replace(text, WHITE + "+", ""))


def trim_white(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, f"^{WHITE}+|{WHITE}+$", "")
