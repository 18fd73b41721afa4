"""Date parsing and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"


def parse_date(c: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text as a date; NULL when NULL or not a valid date.

    Only ten-character text of eight digits and two dashes is cast; the cast
    then accepts exactly the valid ``yyyy-MM-dd`` dates. This gives the same
    result as parsing with the pattern, at the cost of a plain cast.
    """
    c = F.col(c) if isinstance(c, str) else c
    shaped = (F.length(c) == 10) & c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, c.try_cast("date"))


def parse_date_with_pattern(c: Column | str) -> Column:
    """The same parse through the ``yyyy-MM-dd`` pattern parser (slower; kept as the definition)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(c, ISO_DATE)


def month_text(d: Column | str) -> Column:
    """A date as ``yyyy-MM`` text; NULL for NULL."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, "yyyy-MM")
