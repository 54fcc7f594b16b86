"""Column expressions for derived title attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelyard.functions.columns import look_up
from reelyard.functions.text import strip
from reelyard.vocabulary import CERTIFICATE_ALIASES, UNKNOWN

# Start year of each era, in descending order. Earlier years belong to EARLIEST_ERA.
ERAS = {
    2020: "2020s",
    2015: "2015–2019",
    2010: "2010–2014",
    2000: "2000s",
    1990: "1990s",
}
EARLIEST_ERA = "Pre-1990"
FIRST_RECENT_YEAR = 2018

# Percentiles of a batch's votes at which the Medium and High popularity tiers begin.
MEDIUM_TIER_PERCENT = 33
HIGH_TIER_PERCENT = 66


def decade(year: Column) -> Column:
    return F.coalesce(
        F.concat((F.floor(year / 10) * 10).cast("string"), F.lit("s")), F.lit(UNKNOWN)
    )


def era(year: Column) -> Column:
    label = F.when(year.isNull(), UNKNOWN)
    for start_year, name in ERAS.items():
        label = label.when(year >= start_year, name)
    return label.otherwise(EARLIEST_ERA)


def era_ordinal(label: Column) -> Column:
    """Return the era's 1-based chronological position, or 0 for an unrecognized label."""
    return F.array_position(F.lit([EARLIEST_ERA, *reversed(ERAS.values())]), label)


def is_recent(year: Column) -> Column:
    """Flag recent years. Returns 1 or 0 rather than a boolean because reports sum the flag."""
    return F.when(year >= FIRST_RECENT_YEAR, 1).otherwise(0)


def vote_weighted_score(rating: Column, votes: Column) -> Column:
    """Compute ``rating * log10(votes + 1)``, rounded half even to 3 decimal places."""
    return F.rint(rating * F.log10(votes + 1.0) * 1000) / 1000


def popularity_tier(
    votes: Column, medium_threshold: Column, high_threshold: Column
) -> Column:
    return (
        F.when(votes >= high_threshold, "High")
        .when(votes >= medium_threshold, "Medium")
        .otherwise("Low")
    )


def runtime_category(minutes: Column) -> Column:
    return (
        F.when(minutes.isNull(), UNKNOWN)
        .when(minutes < 60, "Short (<1h)")
        .when(minutes <= 90, "Standard (1–1.5h)")
        .when(minutes <= 120, "Long (1.5–2h)")
        .otherwise("Epic (2h+)")
    )


def derived_columns(
    medium_threshold: Column, high_threshold: Column
) -> dict[str, Column]:
    """Build all six derived columns from year, imdb_rating, votes, runtime_min and the batch's vote thresholds."""
    year, votes = F.col("year"), F.col("votes")
    return {
        "decade": decade(year),
        "era": era(year),
        "is_recent": is_recent(year),
        "vote_weighted_score": vote_weighted_score(F.col("imdb_rating"), votes),
        "popularity_tier": popularity_tier(votes, medium_threshold, high_threshold),
        "runtime_category": runtime_category(F.col("runtime_min")),
    }


def normalize_certificate(certificate: Column | str) -> Column:
    """Trim and uppercase the certificate, then resolve aliases. Null becomes "UNKNOWN"."""
    normalized = F.upper(strip(F.coalesce(certificate, F.lit(UNKNOWN))))
    return F.coalesce(look_up(CERTIFICATE_ALIASES, normalized), normalized)
