"""Visit-date parsing.

Field exports type dates by hand. A date is accepted when the text before its
first space is a four-digit year, a month and a valid day, separated
consistently by ``-`` or by ``/``. Anything else (US ``mm/dd/yyyy`` order,
blanks, nulls, impossible days such as 30 February) is unparseable and becomes
null, so that it can be quarantined instead of silently misread.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year, month and day with one separator used twice.
DATE_SHAPE = r"^[0-9]{4}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}\z"


def _date_part(text: Column) -> Column:
    return F.substring_index(text, " ", 1)


def visit_date_parses(text: Column) -> Column:
    """True when ``text`` holds a readable visit date; never null."""
    return F.coalesce(parse_visit_date(text).isNotNull(), F.lit(False))


def parse_visit_date(text: Column) -> Column:
    """Parse a visit-date text column into a DateType column, null when unreadable."""
    part = _date_part(text)
    # Once the shape is checked, Spark's own date cast reads one- or two-digit
    # months and days and gives null for impossible dates; it is much cheaper
    # than a pattern-based parse.
    parsed = F.try_to_date(F.translate(part, "/", "-"))
    return F.when(part.rlike(DATE_SHAPE), parsed)
