"""Column expressions for resolving, validating and grouping platform names."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelyard.functions.columns import as_column, look_up
from reelyard.vocabulary import (
    FILE_NAME_PLATFORMS,
    NOT_AVAILABLE,
    OTHER,
    PLATFORM_GROUPS,
    PROVIDER_NAMES,
    UNKNOWN,
)


def platform_group(
    platform: Column | str, groups: Sequence[str] = PLATFORM_GROUPS
) -> Column:
    """Return the platform if it is in ``groups``, otherwise "Other"."""
    platform = as_column(platform)
    return F.when(platform.isin(*groups), platform).otherwise(OTHER)


def is_valid_platform(platform: Column | str) -> Column:
    """Build a filter that excludes nulls, empty strings and the placeholder for lookups with no results."""
    return ~as_column(platform).isin("", NOT_AVAILABLE)


def provider_platform(provider_id: Column, provider_name: Column) -> Column:
    """Return the provider's canonical name, falling back to ``provider_name`` and then to ``Provider_<id>``."""
    id_str = provider_id.cast("string")
    return F.coalesce(
        look_up(PROVIDER_NAMES, id_str),
        provider_name,
        F.concat(F.lit("Provider_"), id_str),
    )


def file_platform(path: Column | str) -> Column:
    """Infer the platform from a feed file's base name, defaulting to "Unknown"."""
    base_name = F.lower(F.substring_index(path, "/", -1))
    matches = [
        F.when(base_name.contains(keyword), platform)
        for keyword, platform in FILE_NAME_PLATFORMS.items()
    ]
    return F.coalesce(*matches, F.lit(UNKNOWN))
