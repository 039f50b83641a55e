"""Column expressions used across the jobs; all are built-in Spark functions."""

from starkiln.functions.columns import (
    date_id_problem,
    model_category,
    revenue_per_unit,
    sale_day,
    strip_blanks,
    whole_number,
)

__all__ = ["date_id_problem", "model_category", "revenue_per_unit", "sale_day", "strip_blanks", "whole_number"]
