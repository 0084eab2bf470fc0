"""Column expressions shared by every catalog job.

All of them are built from Spark built-ins, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.rules import (
    BUCKET_LONG_MAX,
    BUCKET_MEDIUM_MAX,
    BUCKET_SHORT_BELOW,
    FALLBACK_LABEL,
    RATING_RULES,
    RATING_WHEN_NULL,
)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key(c: str | Column) -> Column:
    """Comparison key for catalog text: lower-cased, trailing spaces removed.

    Two values are "the same" for grouping and joining when their keys are
    equal; leading spaces and accents still count.
    """
    return F.lower(F.rtrim(col(c)))


def match_key(c: str | Column) -> Column:
    """Key used to match alias rules: trimmed on both sides, lower-cased."""
    return F.lower(F.trim(col(c)))


def base_title(title: str | Column) -> Column:
    """Trimmed text before the first '(' so that editions share one base title."""
    return F.trim(F.substring_index(col(title), "(", 1))


def recode_rating(rating: str | Column) -> Column:
    """Map a delivered rating code to one of seven labels; first rule wins."""
    k = key(rating)
    expr = F.when(col(rating).isNull(), F.lit(RATING_WHEN_NULL))
    for label, codes in RATING_RULES:
        expr = expr.when(k.isin(*codes), F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def _has_season(duration: str | Column) -> Column:
    return F.lower(col(duration)).contains("season")


def duration_minutes(duration: str | Column) -> Column:
    """Film length: the digits before the first space, unless the text names seasons."""
    lead = F.substring_index(col(duration), " ", 1)
    return F.when(~_has_season(duration) & lead.rlike(r"^[0-9]+\z"), lead.try_cast("int"))


def duration_bucket(duration: str | Column, minutes: str | Column) -> Column:
    m = col(minutes)
    return (
        F.when(_has_season(duration), F.lit("TV Show"))
        .when(m < BUCKET_SHORT_BELOW, F.lit("Short"))
        .when(m <= BUCKET_MEDIUM_MAX, F.lit("Medium"))
        .when(m <= BUCKET_LONG_MAX, F.lit("Long"))
        .when(m > BUCKET_LONG_MAX, F.lit("Very Long"))
        .otherwise(F.lit("Unknown"))
    )


def duration_seasons(duration: str | Column, type_: str | Column) -> Column:
    """Season count: the leading integer, for series whose duration names seasons."""
    lead = F.regexp_extract(col(duration), r"^([0-9]+)", 1)
    return F.when(_has_season(duration) & (key(type_) == "tv show"), lead.try_cast("int"))


def parse_added_date(c: str | Column) -> Column:
    """`Month d, yyyy` first, then ISO `yyyy-mm-dd`; anything else is NULL."""
    t = F.trim(col(c))
    return F.coalesce(F.try_to_date(t, "MMMM d, yyyy"), F.try_to_date(t, "yyyy-MM-dd"))


def scrub_name(c: str | Column) -> Column:
    """Clean one performer token.

    Quotes and apostrophes go; a leading run of '?' (and the spaces after it)
    goes; a token left with no letter or digit in any script becomes
    'Unknown'; the rest is trimmed.
    """
    no_quotes = F.translate(col(c), "\"'", "")
    stripped = F.when(no_quotes.startswith("?"), F.regexp_replace(no_quotes, r"^\?+ *", "")).otherwise(no_quotes)
    return (
        F.when(stripped.isNull() | ~stripped.rlike(r"[\p{L}\p{N}]"), F.lit(FALLBACK_LABEL))
        .otherwise(F.trim(stripped))
    )


def name_letters_key(c: str | Column) -> Column:
    """Lower-cased name with everything but letters and digits removed."""
    return F.regexp_replace(F.lower(col(c)), r"[^\p{L}\p{N}]", "")


def collapse_spaces_lower(c: str | Column) -> Column:
    """Lower-cased name with runs of spaces collapsed to one."""
    return F.regexp_replace(F.lower(col(c)), " +", " ")


def rounded_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """num / den rounded half away from zero to `places` decimals, exactly.

    Works in decimal integer arithmetic so a value that lies exactly on a
    rounding boundary is never pushed the wrong way by binary floating point.
    Inputs must be non-negative.
    """
    scale = 10**places
    n = col(num).cast("decimal(38,0)")
    d = col(den).cast("decimal(38,0)")
    a = n * F.lit(2 * scale) + d
    b = d * F.lit(2)
    # floor(a / b) without a rounded intermediate quotient
    scaled = (a - F.pmod(a, b)) / b
    return scaled.cast("double") / F.lit(float(scale))
