"""Preset cleaning rules of the catalog model."""

from __future__ import annotations

# Rating codes (as lower-cased keys) mapped to their labels; the first rule
# that lists a code wins, so "tv-pg" is a Teens 13+ code.
RATING_RULES: list[tuple[str, list[str]]] = [
    ("All Ages", ["all", "g", "all_ages", "tv-y", "tv-g"]),
    ("Kids 7+", ["7+", "tv-y7"]),
    ("Teens 13+", ["pg-13", "tv-pg", "tv-14", "13+"]),
    ("Teens 16+", ["16+", "16", "ages_16_"]),
    ("Adults 18+", ["r", "tv-ma", "18+", "ages_18_", "nc-17"]),
    ("Parental Guide", ["pg"]),
    ("Not Rated", ["nr", "tv-nr", "unrated", "not_rate"]),
]
# A missing rating is reported as not rated; unknown codes give NULL.
RATING_WHEN_NULL = "Not Rated"

# Film length buckets in minutes: below 60 Short, 60-90 Medium, 91-120 Long,
# above 120 Very Long.
BUCKET_SHORT_BELOW = 60
BUCKET_MEDIUM_MAX = 90
BUCKET_LONG_MAX = 120

# Placeholder for a missing list value (director, cast, country, genre).
FALLBACK_LABEL = "Unknown"

# A genre label that itself contains the list separator, so splitting the
# genre list breaks it apart; the pieces (as keys) and the repaired label.
BROKEN_GENRE_PIECES = ["arts", "entertainment", "and culture"]
REPAIRED_GENRE = "Arts, Entertainment and Culture"

# Placeholder for remaining NULL text attributes in reports.
NOT_AVAILABLE = "Not_available"
