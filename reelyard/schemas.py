"""Schemas for the landing tables, genre rules and catalog tables."""

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
TINYINT = ByteType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
RATING = DecimalType(3, 1)
SCORE = DecimalType(8, 3)
TOTAL = DecimalType(18, 3)


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Landing tables. The first column of each is a unique key that reflects ingestion order.

SITE_PAGES = struct_of(
    page_id=BIGINT, url=STRING, fetched_at=TIMESTAMP, status=INT, html=STRING
)

SEARCH_RESPONSES = struct_of(
    response_id=BIGINT,
    title=STRING,
    year=INT,
    kind=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
)

PROVIDER_RESPONSES = struct_of(
    response_id=BIGINT,
    tmdb_id=BIGINT,
    kind=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
)

RAW_TITLES = struct_of(
    src_seq=BIGINT,
    rank=STRING,
    imdb_id=STRING,
    title=STRING,
    year=STRING,
    imdb_rating=STRING,
    votes=STRING,
    content_type=STRING,
    runtime_min=STRING,
    genres=STRING,
    certificate=STRING,
    plot=STRING,
    scraped_at=TIMESTAMP,
)

RAW_OFFERS = struct_of(
    src_seq=BIGINT,
    title=STRING,
    imdb_id=STRING,
    content_type=STRING,
    platform=STRING,
    platform_group=STRING,
    monetization=STRING,
    presentation=STRING,
    region=STRING,
    fetched_at=TIMESTAMP,
)

FEED_FILES = struct_of(
    file_id=BIGINT, file_name=STRING, sent_at=TIMESTAMP, content=STRING
)

FEED_SCORED = struct_of(
    src_seq=BIGINT,
    file_name=STRING,
    id=STRING,
    title=STRING,
    type=STRING,
    release_year=INT,
    age_certification=STRING,
    runtime=INT,
    genres=STRING,
    imdb_score=DOUBLE,
    imdb_votes=DOUBLE,
)

FEED_LISTED = struct_of(
    src_seq=BIGINT,
    file_name=STRING,
    show_id=STRING,
    type=STRING,
    title=STRING,
    release_year=INT,
    rating=STRING,
    listed_in=STRING,
)

GENRE_TERMS = struct_of(
    term=STRING,
    is_standard=BOOLEAN,
    is_page_genre=BOOLEAN,
    repair_genre=STRING,
    feed_genre=STRING,
)

# Catalog tables. Title attributes are denormalized onto offer and genre rows so that reports need no joins.

TITLES = struct_of(
    imdb_id=STRING,
    title=STRING,
    content_type=STRING,
    year=SMALLINT,
    decade=STRING,
    era=STRING,
    is_recent=TINYINT,
    imdb_rating=RATING,
    votes=INT,
    vote_weighted_score=SCORE,
    popularity_tier=STRING,
    runtime_min=SMALLINT,
    runtime_category=STRING,
    genres=STRING,
    genre_primary=STRING,
    certificate=STRING,
    plot=STRING,
    rank=SMALLINT,
    created_at=TIMESTAMP,
)

PLATFORMS = struct_of(
    imdb_id=STRING,
    title=STRING,
    content_type=STRING,
    platform=STRING,
    platform_group=STRING,
    monetization=STRING,
    presentation=STRING,
    imdb_rating=RATING,
    year=SMALLINT,
    genre_primary=STRING,
    vote_weighted_score=SCORE,
    is_recent=TINYINT,
    created_at=TIMESTAMP,
)

GENRE_MAP = struct_of(
    imdb_id=STRING,
    title=STRING,
    genre=STRING,
    imdb_rating=RATING,
    year=SMALLINT,
    content_type=STRING,
)

CATALOG_TABLES = {"titles": TITLES, "platforms": PLATFORMS, "genre_map": GENRE_MAP}

TABLES = {
    "site_pages": SITE_PAGES,
    "search_responses": SEARCH_RESPONSES,
    "provider_responses": PROVIDER_RESPONSES,
    "raw_titles": RAW_TITLES,
    "raw_offers": RAW_OFFERS,
    "feed_files": FEED_FILES,
    "feed_scored": FEED_SCORED,
    "feed_listed": FEED_LISTED,
    "genre_terms": GENRE_TERMS,
    **CATALOG_TABLES,
}

TITLE_COLUMNS = [name for name in TITLES.names if name != "created_at"]
OFFER_COLUMNS = [name for name in PLATFORMS.names if name != "created_at"]
RAW_TITLE_COLUMNS = [
    name for name in RAW_TITLES.names if name not in ("src_seq", "scraped_at")
]
RAW_OFFER_COLUMNS = [
    name for name in RAW_OFFERS.names if name not in ("src_seq", "fetched_at")
]
