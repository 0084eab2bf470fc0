"""Column expressions and preset rules."""

from marquee.functions.text import (
    base_title,
    duration_bucket,
    duration_minutes,
    duration_seasons,
    key,
    match_key,
    parse_added_date,
    recode_rating,
    rounded_ratio,
    scrub_name,
)

__all__ = [
    "base_title",
    "duration_bucket",
    "duration_minutes",
    "duration_seasons",
    "key",
    "match_key",
    "parse_added_date",
    "recode_rating",
    "rounded_ratio",
    "scrub_name",
]
