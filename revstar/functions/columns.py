"""Column expressions shared by the models and checks.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment cut-offs on the 1-5 star rating.
POSITIVE_AT_LEAST = 4
NEGATIVE_AT_MOST = 2

# Reviewer activity tiers by number of distinct products reviewed.
POWER_REVIEWER_ABOVE = 10
ACTIVE_REVIEWER_ABOVE = 3

# Impact tiers by rating-to-helpfulness correlation.
HIGH_IMPACT_ABOVE = 0.3
MEDIUM_IMPACT_ABOVE = 0.1

# Correlations and scores are rounded to this many decimals before they are
# compared with a threshold, so equivalent formulas agree on the tier.
COMPARE_DECIMALS = 9

SENTIMENTS = ("positive", "negative", "neutral")
IMPACT_TIERS = ("high_impact", "medium_impact", "low_impact")
REVIEWER_TIERS = ("power_reviewer", "active_reviewer", "casual_reviewer")



def col(c: Column | str) -> Column:
    """A column from a name or an existing column."""
    return F.col(c) if isinstance(c, str) else c


def is_helpful(votes: Column | str) -> Column:
    """True when a review got at least one helpful vote; NULL votes give false."""
    return F.coalesce(col(votes) > 0, F.lit(False))


def mentions(text: Column | str, word: str) -> Column:
    """Case-insensitive substring test; NULL text gives false."""
    return F.coalesce(F.lower(col(text)).contains(word.lower()), F.lit(False))


def review_length(text: Column | str) -> Column:
    """Characters of the text, padding included; NULL stays NULL."""
    return F.length(col(text))


def sentiment(rating: Column | str) -> Column:
    """``positive`` at 4 or more, ``negative`` at 2 or less, else ``neutral`` (NULL too)."""
    r = col(rating)
    return (F.when(r >= POSITIVE_AT_LEAST, F.lit("positive"))
            .when(r <= NEGATIVE_AT_MOST, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def reviewer_tier(products: Column | str) -> Column:
    """Activity tier from the number of distinct products reviewed."""
    p = col(products)
    return (F.when(p > POWER_REVIEWER_ABOVE, F.lit("power_reviewer"))
            .when(p > ACTIVE_REVIEWER_ABOVE, F.lit("active_reviewer"))
            .otherwise(F.lit("casual_reviewer")))


def impact_tier(corr: Column | str) -> Column:
    """Impact tier from the rating-to-votes correlation, rounded first; NULL is low."""
    c = F.round(col(corr), COMPARE_DECIMALS)
    return (F.when(c > HIGH_IMPACT_ABOVE, F.lit("high_impact"))
            .when(c > MEDIUM_IMPACT_ABOVE, F.lit("medium_impact"))
            .otherwise(F.lit("low_impact")))


def seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a zone-free timestamp, independent of the session zone."""
    return F.timestamp_add("SECOND", seconds, F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")))


def review_time_from_millis(millis: Column | str) -> Column:
    """Epoch milliseconds to a timestamp cut down to whole seconds."""
    m = col(millis).cast("long")
    whole_seconds = ((m - F.pmod(m, F.lit(1000))) / 1000).cast("long")
    return seconds_to_timestamp(whole_seconds)


def review_month(ts: Column | str) -> Column:
    """First instant of the timestamp's calendar month; NULL stays NULL."""
    return F.trunc(col(ts), "month").cast("timestamp_ntz")


def tenure_days(first: Column | str, last: Column | str) -> Column:
    """Whole 24-hour periods from first to last, as a double."""
    return F.timestamp_diff("DAY", col(first), col(last)).cast("double")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole hours from start to end (total hours, not the hour field)."""
    return F.timestamp_diff("HOUR", col(start), col(end))


def hour_field(start: Column | str, end: Column | str) -> Column:
    """Hour component (0 to 23) of the interval end - start, days split off."""
    return (F.timestamp_diff("HOUR", col(start), col(end))
            - 24 * F.timestamp_diff("DAY", col(start), col(end)))


def fractional_hours(start: Column | str, end: Column | str) -> Column:
    """Exact hours from start to end as a double."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / 3.6e9


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Floating-point division, NULL on a zero or NULL divisor."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def z_score(x: Column | str, mean: Column | str, stddev: Column | str) -> Column:
    """Standard score, NULL on a zero or NULL deviation."""
    return F.try_divide(col(x) - col(mean), col(stddev))


def ts_literal(value) -> Column:
    """A zone-free timestamp literal from a datetime or ISO text."""
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.to_timestamp_ntz(F.lit(text))
