"""Column expressions shared by the jobs."""

from cinelytics.functions.columns import (
    cast_numeric,
    month_start,
    period_label,
    profit_pct,
    release_year,
    split_field,
    utc_date,
    utc_year,
    week_start,
    word_count,
    year_prefix,
)
