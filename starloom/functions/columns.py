"""Column expressions for sale attributes.

Every function takes and returns a ``Column``; strings are column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A whole number as delivered: optional surrounding white space, an optional
# minus sign and 1 to ``digits`` ASCII digits.
def _whole_number_pattern(digits: int) -> str:
    return rf"^\s*(-?[0-9]{{1,{digits}}})\s*$"


def parse_whole_number(c: Column | str, digits: int = 18) -> Column:
    """Text to bigint, or NULL when the text is not a plain whole number.

    Surrounding white space is ignored. Inner spaces, separators, decimal
    points and words such as ``n/a`` give NULL. At most 18 digits always fit
    in a bigint, so the cast can never fail.
    """
    c = _col(c)
    pattern = _whole_number_pattern(digits)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1).cast("bigint"))


def revenue_decimal(c: Column | str, digits: int = 16) -> Column:
    """Text to decimal(18,2) for whole numbers of up to ``digits`` digits."""
    c = _col(c)
    pattern = _whole_number_pattern(digits)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1).cast("decimal(18,2)"))


def model_category(model_id: Column | str) -> Column:
    """Text before the first hyphen, or the whole ID when it has none."""
    return F.substring_index(_col(model_id), "-", 1)


def model_name(model_id: Column | str) -> Column:
    """Text between the first and second hyphen ('a-b-c' gives 'b').

    NULL when the ID has no hyphen; an empty token stays ''.
    """
    c = _col(model_id)
    return F.when(F.instr(c, "-") > 0, F.substring_index(F.substring_index(c, "-", 2), "-", -1))


def hyphen_count(c: Column | str) -> Column:
    c = _col(c)
    return (F.length(c) - F.length(F.replace(c, F.lit("-"), F.lit("")))).cast("int")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL for a NULL operand or a zero divisor."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def revenue_per_unit(revenue: Column | str, units: Column | str) -> Column:
    return safe_ratio(revenue, units)


def sale_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The calendar date of three parts, NULL when a part is NULL or the date
    does not exist (day 32, 30 February, 29 February outside leap years).

    ``make_date`` raises on such input under ANSI mode, so it only runs on
    parts already known to be valid.
    """
    y, m, d = _col(year), _col(month), _col(day)
    month_ok = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    last_day = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(month_ok, F.when(d <= last_day, F.make_date(y, m, d)))


# White space that name normalization removes: space, tab, carriage return
# and line feed.
_NAME_SPACE = r"[ \t\r\n]+"


def normalize_name(c: Column | str) -> Column:
    """Trim, collapse inner white space to one space and upper-case with full
    Unicode case mapping; a blank value becomes NULL.

    The result does not depend on the case or spacing of the input, and
    normalizing twice equals normalizing once.
    """
    collapsed = F.regexp_replace(_col(c), _NAME_SPACE, " ")
    return F.nullif(F.upper(F.trim(collapsed)), F.lit(""))
