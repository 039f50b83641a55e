"""Scalar column expressions.

All of them compile to JVM expressions inside whole-stage code generation;
none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def model_category(model_id: str | Column = "Model_ID") -> Column:
    """The text before the first hyphen-minus: whole value without one, '' when it leads."""
    return F.substring_index(_col(model_id), "-", 1)


def revenue_per_unit(revenue: str | Column = "Revenue",
                     units: str | Column = "Units_Sold") -> Column:
    """Revenue over units as an unrounded double; null for null inputs or zero units."""
    return F.try_divide(_col(revenue).cast("double"), _col(units).cast("double"))


def strip_blanks(text: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs and the like)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


# A decimal number in plain notation: optional sign, digits with an
# optional fraction, or a bare fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def whole_number(text: str | Column, target: T.DataType) -> tuple[Column, Column]:
    """Convert text to an integral type, truncating any fraction toward zero.

    Returns ``(value, failed)``: ``failed`` is true when the text is not a
    number or does not fit ``target``; null text gives a null value and
    never fails. Surrounding blanks are ignored.
    """
    raw = _col(text)
    trimmed = strip_blanks(raw)
    is_number = trimmed.rlike(NUMBER_PATTERN)
    sign = F.regexp_extract(trimmed, r"^([+-]?)", 1)
    digits = F.regexp_extract(trimmed, r"^[+-]?([0-9]*)", 1)
    integral = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    converted = F.when(is_number, integral.try_cast(target))
    failed = raw.isNotNull() & converted.isNull()
    return converted, failed


def sale_day(date_id: str | Column = "Date_ID") -> Column:
    """The calendar day that an identifier of 'DT' and eight digits names; null if it names none."""
    day = F.try_to_date(F.substring(_col(date_id), 3, 8), "yyyyMMdd")
    return F.when(_col(date_id).rlike(r"\ADT[0-9]{8}\z") & (F.year(day) >= 1), day)


def date_id_problem(date_id: str | Column = "Date_ID", year: str | Column = "Year",
                    month: str | Column = "Month", day: str | Column = "Day") -> Column:
    """Classify a day identifier: 'null', 'malformed', 'mismatch' or 'ok'.

    Well formed means 'DT' and eight digits naming a real calendar day;
    a mismatch is a well-formed identifier whose day parts are missing or differ.
    """
    d = _col(date_id)
    digits = F.substring(d, 3, 8)
    parsed = F.try_to_date(digits, "yyyyMMdd")
    well_formed = d.rlike(r"\ADT[0-9]{8}\z") & parsed.isNotNull()
    parts_agree = (
        (_col(year) == F.year(parsed))
        & (_col(month) == F.month(parsed))
        & (_col(day) == F.dayofmonth(parsed))
    )
    return (
        F.when(d.isNull(), F.lit("null"))
        .when(~well_formed, F.lit("malformed"))
        .when(F.coalesce(parts_agree, F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
