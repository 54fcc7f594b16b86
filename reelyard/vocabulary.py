"""Labels and lookup values shared by the catalog, its sources and its dashboards."""

MOVIE = "movie"
TV_SHOW = "tv_show"
CONTENT_TYPES = (MOVIE, TV_SHOW)

UNKNOWN = "Unknown"
NOT_AVAILABLE = "Not Available"
OTHER = "Other"

HTTP_OK = 200

# Strings treated as null in external CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Age certificates recognized in the inline list items of a detail page.
PAGE_CERTIFICATES = (
    "G",
    "PG",
    "PG-13",
    "R",
    "NC-17",
    "U",
    "UA",
    "A",
    "U/A",
    "TV-MA",
    "TV-14",
    "TV-PG",
    "TV-G",
    "Not Rated",
)

# Maps uppercased certificate variants to their canonical catalog values.
CERTIFICATE_ALIASES = {
    "U/A": "UA",
    "NOT RATED": "Unrated",
    "NR": "Unrated",
    "UNRATED": "Unrated",
}

# Platforms that are reported under their own name; all others are grouped as "Other".
PLATFORM_GROUPS = (
    "Netflix",
    "Amazon Prime Video",
    "Disney+ Hotstar",
    "Apple TV+",
    "Hotstar",
    NOT_AVAILABLE,
)

# Maps provider IDs from the watch provider API to catalog platform names.
PROVIDER_NAMES = {
    8: "Netflix",
    11: "MUBI",
    119: "Amazon Prime Video",
    122: "Hotstar",
    232: "ZEE5",
    283: "Crunchyroll",
    315: "SonyLIV",
    337: "Disney+ Hotstar",
    350: "Apple TV+",
    384: "HBO Max",
    386: "Peacock",
    531: "Paramount+",
    1773: "JioCinema",
}

# Monetization types and regions to read from a provider response, both in priority order.
MONETIZATIONS = ("flatrate", "free", "ads", "rent", "buy")
REGIONS = ("IN", "US")
SUBSCRIPTION = "flatrate"

# Maps keywords in a feed's file name to platforms. The first matching entry takes precedence.
FILE_NAME_PLATFORMS = {
    "netflix": "Netflix",
    "prime": "Amazon Prime Video",
    "amazon": "Amazon Prime Video",
    "disney": "Disney+ Hotstar",
    "hotstar": "Disney+ Hotstar",
    "apple": "Apple TV+",
    "hulu": "Hulu",
    "hbo": "HBO Max",
    "peacock": "Peacock",
    "paramount": "Paramount+",
}

# ID prefix and source label for feed titles, and defaults for missing ratings and vote counts.
FEED_ID_PREFIX = "KGL_"
FEED_SOURCE = "kaggle"
PLACEHOLDER_RATING = 7.0
PLACEHOLDER_VOTES = 10_000
