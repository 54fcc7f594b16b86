"""Small tables sampled from pools of edge-case values, skewed so that one ID has a third of the rows.

All pages, responses and files are synthetic test data, including the deliberately malformed ones.
"""

import csv
import io
import json
import math
import random
from decimal import Decimal

from tests.support import timestamp_at

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

STORED_IDS = [f"tt{number}" for number in range(1, 70)] + ["KGL_1", "KGL_s2"]
IDS = (
    ["tt1"] * 25
    + STORED_IDS[:25]
    + [f"tt9{number:02}" for number in range(20)]
    + [None, None, "", "TT1", "tt2 "]
)
NAMES = [
    "Alpha",
    "alpha",
    "Alpah",
    "Été",
    "ete",
    "Zebra",
    "zébra",
    "von Berg",
    "NA",
    'Say "hi", Jo',
    "夜の海",
    "ΟΔΟΣ",
]
NAMES += [f"The Long Night {number}" for number in range(12)]
TITLES = [
    *NAMES,
    *[f"Other {number}" for number in range(25)],
    "Alpha ",
    f"{NO_BREAK}Zebra\t",
    "夜の山",
    "",
    " ",
    None,
]
TYPES = ["movie"] * 6 + ["tv_show"] * 4 + ["Movie", "short", "", None]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "N/A",
    "NaN",
    "inf",
    "-Infinity",
    "7d",
    "1,234",
    "0x10",
    "1e999",
    "١٢",
    "1 2",
    ".",
]
PLATFORMS = ["Netflix"] * 3 + [
    "Hotstar",
    "Apple TV+",
    "MUBI",
    "ZEE5",
    "netflix",
    f"Netflix{WIDE_SPACE}",
]
PLATFORMS += ["Not Available", " ", "", None]
GROUPS = [
    "Netflix",
    "Netflix",
    "Hotstar",
    "Hulu",
    "hulu",
    "Other",
    "OTHER",
    "Not Available",
    "",
    None,
]
GENRES = ["Drama"] * 4 + [
    "Crime",
    "Comedy",
    "Sport",
    "Epic",
    "Heist",
    "drama",
    "Twisty",
]
GENRES += ["Unknown", "UNKNOWN", "", None]
GENRE_STRINGS = [
    "Drama",
    "Epic|Gangster|Twisty|Crime|Drama",
    " Crime | Crime|",
    "|Heist",
    "|",
    " ",
    "",
    None,
]
GENRE_STRINGS += [
    "Drama,Crime",
    "drama|Shōnen",
    "Sports Documentary|Comedy",
    f"Comedy{NO_BREAK}|Unknown",
]
FEED_GENRES = [
    *GENRE_STRINGS,
    "['Drama', 'Crime']",
    "['epic']",
    "[]",
    "['Sports Documentary', 'Heist', 'Epic']",
]
CERTIFICATES = [
    None,
    "",
    " ",
    " u/a ",
    "Not Rated",
    "nr",
    "PG-13",
    "Approved",
    "unknown",
    "nan",
]
FILE_NAMES = ["in/Netflix.csv"] * 3 + [
    "in/hulu_vs_prime.csv",
    "netflix/other.csv",
    "pineapple.csv",
]
HTTP_STATUSES = [200] * 7 + [404, 503, None]
MALFORMED_BODIES = [
    None,
    "",
    "{}",
    "null",
    "[]",
    "<html>Wait</html>",
    '{"results":[{"id":1}',
]
MALFORMED_BODIES += [
    '{"results":[{"id":1}]}' + trailing for trailing in (" x", "}", "}]", ",{}")
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(count: int, **pools) -> list[dict]:
        """Generate rows from per-column pools, each a sequence to sample from or a callable returning a value."""
        return [
            {
                name: pool() if callable(pool) else rng.choice(pool)
                for name, pool in pools.items()
            }
            for _ in range(count)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 4)

    def random_timestamp():
        return timestamp_at(
            hours=rng.choice([0, 1, 12, 24, 25, 48, 72]),
            microseconds=rng.choice([0, 0, 0, -1, 1_500_000]),
        )

    years = [None, 1989, 1990, 2009, 2014, 2015, 2018, 2020, 2020, 2020]
    ratings = [
        None,
        *map(
            Decimal,
            [
                "0.0",
                "5.5",
                "7.0",
                "7.0",
                "7.0",
                "7.4",
                "8.5",
                "9.1",
                "10.0",
                "-1.3",
                "99.9",
            ],
        ),
    ]
    scores = [
        None,
        *map(
            Decimal,
            ["0", "28", "28", "28.001", "12.345", "40.005", "-3.5", "99999.999"],
        ),
    ]
    title_pools = dict(
        imdb_id=IDS, title=TITLES, content_type=TYPES, imdb_rating=ratings, year=years
    )
    offer_pools = dict(
        monetization=["flatrate", "flatrate", "rent", "", None],
        presentation=["hd", "", None],
    )
    feed_pools = dict(file_name=FILE_NAMES, title=TITLES, release_year=years)
    feed_pools["type"] = ["MOVIE", "Movie", "show", "TV Show", " SHOW", None]
    feed_ids = [None, "", "1", "s2", "hot", "hot", "hot", *map(str, range(10, 30))]

    titles = generate_rows(
        len(STORED_IDS),
        title=[*NAMES, " Padded ", ""],
        content_type=["movie", "movie", "tv_show"],
        year=years,
        decade=["1990s", None],
        era=["Pre-1990", "2000s", "2015–2019", "2020s", "unknown", "", None],
        is_recent=[0, 1, None],
        imdb_rating=ratings,
        votes=[None, -1, 0, 9, 500, 10_000, 10_000, 2_147_483_647],
        vote_weighted_score=scores,
        popularity_tier=["High", "Low", None],
        runtime_min=[None, 45, 90, 91, 32_767],
        runtime_category=["Short (<1h)", "Epic (2h+)", "Unknown", "", None],
        genres=GENRE_STRINGS,
        genre_primary=GENRES,
        certificate=CERTIFICATES,
        plot=[
            None,
            "",
            "...",
            "A thief plans a heist.",
            "Two sisters\r\nquarrel. " * 2_000,
        ],
    )
    titles = [row | {"imdb_id": imdb_id} for row, imdb_id in zip(titles, STORED_IDS)]
    titles[-1] |= {
        "content_type": "short",
        "genre_primary": "Alone",
        "vote_weighted_score": None,
        "year": -32_768,
    }

    raw_titles = generate_rows(
        150,
        rank=[*INVALID_NUMBERS, "1", "2.9", "250", "40000", "3e9"],
        imdb_id=IDS,
        title=TITLES,
        year=[None, "tbd", "1994", "1994.0", " 2020", "2020", "2017.9", "-5", "99999"],
        imdb_rating=[
            *INVALID_NUMBERS,
            "0",
            "6.65",
            "8.1",
            "8.2",
            "+7.",
            ".5e1",
            f"9.3{NO_BREAK}",
            "10",
            "99.96",
            "-2.25",
        ],
        votes=[
            *INVALID_NUMBERS,
            "0",
            "9",
            "12.9",
            "1.2e+04",
            "-3",
            "-1",
            "500",
            "500",
            "3000000000",
            "1e19",
        ],
        content_type=TYPES,
        runtime_min=[
            *INVALID_NUMBERS,
            "48",
            "49.0",
            "59.9",
            "60",
            "90",
            "90.5",
            "120",
            "121",
            "40000",
        ],
        genres=GENRE_STRINGS,
        certificate=CERTIFICATES,
        plot=[
            None,
            "",
            " padded\t",
            'He said "no",\nthen\r\nleft\\',
            'back\\"slash\r',
            "None",
            "long " * 5_000,
        ],
        scraped_at=random_timestamp,
    )
    raw_offers = generate_rows(
        260,
        title=TITLES,
        imdb_id=IDS,
        content_type=TYPES,
        platform=PLATFORMS,
        region=["IN", "US", None],
        fetched_at=random_timestamp,
        **offer_pools,
    )
    platforms = generate_rows(
        200,
        platform=PLATFORMS,
        platform_group=GROUPS,
        genre_primary=GENRES,
        vote_weighted_score=scores,
        is_recent=[0, 1, None],
        **title_pools,
        **offer_pools,
    )
    scored_rows = generate_rows(
        90,
        id=feed_ids,
        age_certification=CERTIFICATES,
        runtime=[None, 0, 59, 90, 200],
        genres=FEED_GENRES,
        imdb_score=[None, math.nan, math.inf, 4.99, 5.0, 6.65, 7.7, 8.0, 120.0],
        imdb_votes=[None, math.nan, -math.inf, -2.5, 0.9, 77.0, 1234.5, 5e9],
        **feed_pools,
    )
    misspelled_rows = [
        scored_rows[0]
        | {
            "title": title["title"] + suffix,
            "type": "MOVIE",
            "release_year": title["year"],
            "imdb_score": 8.0,
        }
        for title, suffix in zip(titles, ["x", "😀é", "xyz"] * 10)
    ]
    up_to_date_offer = titles[3] | {"platform": "MUBI"}
    feed_offer = {"imdb_id": "KGL_hot", "platform": "Netflix"}
    response_pools = dict(
        kind=["movie", "movie", "tv"], fetched_at=random_timestamp, status=HTTP_STATUSES
    )
    return {
        "titles": titles,
        "platforms": add_duplicates(platforms) + [up_to_date_offer, feed_offer],
        "genre_map": add_duplicates(generate_rows(200, genre=GENRES, **title_pools))
        + [{"imdb_id": "KGL_hot", "genre": "Drama"}],
        "raw_titles": add_duplicates(raw_titles),
        "raw_offers": add_duplicates(raw_offers),
        "feed_scored": add_duplicates(scored_rows + misspelled_rows),
        "feed_listed": add_duplicates(
            generate_rows(
                50,
                show_id=feed_ids,
                rating=CERTIFICATES,
                listed_in=FEED_GENRES,
                **feed_pools,
            )
        ),
        "feed_files": add_duplicates(
            generate_rows(
                30,
                file_name=FILE_NAMES,
                sent_at=random_timestamp,
                content=lambda: _random_feed_file(rng),
            )
        ),
        "search_responses": add_duplicates(
            generate_rows(
                400,
                title=TITLES,
                year=[None, 1994, 2020],
                body=lambda: _random_search_body(rng),
                **response_pools,
            )
        ),
        "provider_responses": add_duplicates(
            generate_rows(
                70,
                tmdb_id=range(1, 16),
                body=lambda: _random_provider_body(rng),
                **response_pools,
            )
        ),
        "site_pages": add_duplicates(
            [
                row | _random_page(rng)
                for row in generate_rows(
                    160, fetched_at=random_timestamp, status=HTTP_STATUSES
                )
            ]
        ),
        "genre_terms": _build_genre_terms(),
    }


def _build_genre_terms() -> list[dict]:
    terms = [
        (genre, True, True, genre, genre)
        for genre in ("Drama", "Crime", "Comedy", "Sport", "Documentary")
    ]
    terms += [
        ("News", False, True, None, None),
        ("Epic", False, False, "Drama", "Drama"),
        ("EPIC", False, False, "Crime", "Sport"),
        ("Gangster", False, False, "Crime", "Crime"),
        ("Heist", False, False, "Crime", None),
        ("Shōnen", False, False, "Comedy", None),
        ("Sports Documentary", False, False, "Sport", "Documentary"),
    ]
    return [
        dict(
            zip(
                ["term", "is_standard", "is_page_genre", "repair_genre", "feed_genre"],
                term,
            )
        )
        for term in terms
    ]


def _random_search_body(rng: random.Random) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(MALFORMED_BODIES)
    hits = [
        {"id": rng.choice([1, 1, 1, *range(1, 18), "3", 2.5, None])}
        for _ in range(rng.choice([0, 1, 1, 2, 3]))
    ]
    return json.dumps({"results": hits})


def _random_provider_body(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_BODIES)

    def random_provider():
        fields = {
            "provider_id": rng.choice([8, 119, 9001, 9002, None]),
            "provider_name": rng.choice(["Netflix", "Shop", "Shop ", "", None]),
        }
        return {name: value for name, value in fields.items() if rng.random() < 0.85}

    def random_region_offers():
        monetizations = rng.sample(
            ["buy", "rent", "ads", "free", "flatrate", "cinema"], rng.randrange(4)
        )
        return {"link": "/watch"} | {
            name: [random_provider() for _ in range(rng.randrange(4))]
            for name in monetizations
        }

    regions = rng.sample(["IN", "US", "in", "DE"], rng.randint(1, 4))
    return json.dumps(
        {"results": {region: random_region_offers() for region in regions}}
    )


def _random_feed_file(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice([None, "", BOM, "\n\r\n", "name,price\nTea,3\n"])
    pools = {
        "title": [*TITLES, "two\nlines", "cr\r\nlf", "back\\"],
        "type": ["SHOW", "TV Show", "Movie", "None"],
    }
    pools |= {
        "release_year": ["2020", "1994.7", "soon", ""],
        "note": ['a "quoted", note', ""],
    }
    if rng.random() < 0.6:
        pools |= {
            "id": ["1", "a", "b", "c", "d", "NA", ""],
            "genres": FEED_GENRES,
            "runtime": ["90.5", "null"],
        }
        pools |= {
            "imdb_score": ["4.9", " 5 ", "6.65", "8", "nan", "7d"],
            "imdb_votes": ["", "12.9", "1e3", "77", "x"],
        }
    else:
        pools |= {
            "show_id": ["s2", "a", "s7", "s8", ""],
            "listed_in": FEED_GENRES,
            "rating": CERTIFICATES,
        }
    columns = rng.sample(sorted(pools), len(pools) - rng.randrange(2)) + rng.choice(
        [[], ["title"]]
    )

    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([0, 0, csv.QUOTE_ALL]),
    )
    writer.writerows(
        [[]] * rng.randrange(2)
        + [[rng.choice([name, name.upper(), f" {name} "]) for name in columns]]
    )
    for _ in range(rng.randrange(12)):
        fields = [rng.choice(pools[name]) for name in columns] + ["surplus"]
        writer.writerow(
            fields[
                : rng.choice(
                    [0, 2, len(columns), len(columns), len(columns), len(fields)]
                )
            ]
        )
    return (
        rng.choice(["", BOM])
        + buffer.getvalue()
        + rng.choice(["", "", 'a 5" disk,b', '"never closed,\nx'])
    )


def _random_page(rng: random.Random) -> dict:
    def sample_fragments(*fragments: str) -> str:
        return "".join(rng.sample(fragments, rng.randint(0, len(fragments))))

    def random_chart_item(start_tag: str, end_tag: str) -> str:
        imdb_id = rng.choice(IDS[20:35] + [""])
        rating = rng.choice(
            ["9.3", "8<!-- -->.1&nbsp;(2M)", " 7 ", "", "n/a", "(1)", "NaN"]
        )
        votes = rng.choice(
            ["4.1M", "Rating: 9.3", "(1,234,567)", "450 k", "1.2.3", "none", ""]
        )
        heading = rng.choice(
            ["1. Dr. No", "Tom &amp; Jo", "2. <b>Al</b> pha", "", f"3. Title {imdb_id}"]
        )
        return (
            start_tag
            + sample_fragments(
                f'<a href="/title/{imdb_id}/?a=1&amp;b=>" class="x ipc-title-link-wrapper">'
                f'<h3 class="ipc-title__text">\n {heading} </h3></a>',
                f"<a href=/title/{imdb_id}/ >4. Plain {imdb_id}</a>",
                rng.choice(
                    [
                        '<a class="ipc-title-link-wrapper">no link</a>',
                        '<a href="/list/x/">List</a>',
                        "<br/><img>",
                    ]
                ),
                f'<SPAN CLASS="cli-title-metadata-item">{rng.choice(["1994–1996", "1899", "x2001 2020", "TBA"])}</SPAN>',
                f"<div data-testid='ratingGroup--imdb-rating' aria-label='{votes}'>"
                f'<span class="{rng.choice(["ipc-rating-star--imdb", "ipc-rating-star--imdb2"])}">{rating}</span></div>',
            )
            + end_tag
        )

    ignored_markup = """<script>x = '<li class="ipc-metadata-list-summary-item ipc-inline-list__item">9h 9m';</script>"""
    ignored_markup += '<!-- <div data-testid="plot">An old plot that is long enough to count</div> -->'
    if rng.random() < 0.3:
        url = rng.choice(
            ["/chart/top/?list=1"] * 3 + ["/chart/top/?list=2", "/chart/toptv/?list=1"]
        )
        layouts = [
            ('<li class="ipc-metadata-list-summary-item">', "</li>"),
            ('<td class="titleColumn">', "</td>"),
        ]
        page_layouts = rng.choice([layouts[:1], layouts[:1], layouts[1:], layouts])
        body = "".join(
            random_chart_item(*rng.choice(page_layouts))
            for _ in range(rng.randrange(14))
        )
    else:
        url = f"/title/{rng.choice(IDS[20:31])}/" + rng.choice([""] * 9 + ["reviews/"])
        json_ld = {
            "genre": rng.choice(
                [
                    "drama",
                    ["Twisty", " CRIME", 5, None, "News", "crime"],
                    ["Twisty"],
                    None,
                    {"a": 1},
                ]
            ),
            "contentRating": rng.choice(["r ", "", 13, None]),
            "description": rng.choice(
                [
                    "Too short to count..",
                    " Just long enough: 😀 ",
                    "😀" * 20,
                    ["x" * 30],
                ]
            ),
        }
        script = rng.choice(
            [json.dumps(json_ld)] * 4
            + [json.dumps(json_ld)[:-1], json.dumps([json_ld])]
        )
        item_texts = [
            "2h 22m",
            "45m",
            "1h",
            "2 h<!-- -->5 m",
            "Watch from home",
            "99999999999m",
            "pg",
            " PG ",
            "U/A",
        ]
        list_items = [
            f'<li class="ipc-inline-list__item">{text}</li>' for text in item_texts
        ]
        chips = [
            f'<span class="ipc-chip__text">{text}</span>'
            for text in [*"abcdef", "", "comedy"]
        ]
        certificates = ["Rated <span> TV-14 </span>", "<span></span>x", "G"]
        content_attributes = ['content=" A &amp; B "', 'content=""', "", 'content=" "']
        plots = [
            '<span data-testid="plot-xl">Add a plot</span>',
            '<span role="presentation">A plot &lt;shown&gt; on the <i>page</i> itself</span>',
            "<p><b><span>A plot inside a paragraph's span</span></b></p>",
            "Bare text of the plot element",
        ]
        body = sample_fragments(
            f'<script type="application/ld+json">{script}</script>',
            rng.choice(
                [
                    '<script type="application/ld+json">{"genre": "Sport"}</script>',
                    "",
                    "",
                ]
            ),
            f'<a href="/search/title/?genres=x">{rng.choice(["sport", "Twisty"])}</a>',
            f'<div data-testid="genres">{sample_fragments(*chips)}</div>',
            f'<div data-testid="certificate">{rng.choice(certificates)}</div>',
            f'<ul class="ipc-inline-list">{sample_fragments(*list_items)}</ul>',
            f"<ol>{rng.choice(list_items)}</ol>{chips[-1]}",
            f'<section data-testid="plot">{sample_fragments(*plots)}</section>',
            f'<meta property="og:description" {rng.choice(content_attributes)}>',
            '<meta name="description" content="Plain description">',
        )
    html = f"<!DOCTYPE html><html><body>{ignored_markup}{body}" + rng.choice(
        ["</body></html>", ""]
    )
    return {
        "url": f"https://films.example{url}",
        "html": None if rng.random() < 0.05 else html,
    }
