"""Calendar month and semester expressions. Each takes a date column name and returns null for a null date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEMESTER_NO = "int((month({}) + 5) DIV 6)"


def month_start(date_col: str) -> Column:
    """Truncate a date or a timestamp without time zone to the first day of its month."""
    return F.trunc(date_col, "month")


def month_number(date_col: str) -> Column:
    """Return a sequential month index, so consecutive months differ by one across year boundaries."""
    return F.expr(f"12 * year({date_col}) + month({date_col})")


def month_label(date_col: str) -> Column:
    """Format the month as `yyyy-MM`."""
    return F.date_format(date_col, "yyyy-MM")


def semester_no(date_col: str) -> Column:
    """Return 1 for January to June and 2 for July to December."""
    return F.expr(_SEMESTER_NO.format(date_col))


def semester_label(date_col: str) -> Column:
    """Format the semester as it appears on the statement, e.g. `Semestre_1_2023`."""
    return F.expr(
        f"concat('Semestre_', {_SEMESTER_NO.format(date_col)}, '_', year({date_col}))"
    )
