"""Pure-Python reference implementations for results that SQL cannot express, using standard library parsers."""

import csv
import io
import json
import math
import re
from decimal import Decimal, InvalidOperation
from html.parser import HTMLParser

from reelyard.vocabulary import FILE_NAME_PLATFORMS, MISSING_TOKENS, PAGE_CERTIFICATES
from tests.support import read_rows


class Node:
    def __init__(self, tag, attributes):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    def all(self, tag=None, css_class=None, **attributes):
        """Return matching descendants in document order. ``testid`` is an alias for ``data-testid``."""
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                child_attrs = child.attributes | {
                    "testid": child.attributes.get("data-testid")
                }
                classes = (child_attrs.get("class") or "").split()
                if (
                    tag in (None, child.tag)
                    and css_class in (None, *classes)
                    and attributes.items() <= child_attrs.items()
                ):
                    matches.append(child)
                matches += child.all(tag, css_class, **attributes)
        return matches

    def text(self):
        parts = [
            child.text() if isinstance(child, Node) else child.strip()
            for child in self.children
        ]
        return "" if self.tag == "script" else "".join(parts)


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Node(None, {})
        self.path = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.path[-1].children.append(Node(tag, attrs))
        if tag not in ("meta", "link", "img", "br"):
            self.path.append(self.path[-1].children[-1])

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def find_descendants(nodes, *selectors, **attributes):
    return [
        descendant
        for node in nodes
        for descendant in node.all(*selectors, **attributes)
    ]


def first_text(nodes):
    return nodes[0].text() if nodes else None


def first_attribute(nodes, name):
    return nodes[0].attributes.get(name) if nodes else None


def parse_number(text):
    if text is None or not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text.strip()
    ):
        return None
    return float(text.strip()) if math.isfinite(float(text.strip())) else None


def is_successful_fetch(page):
    return page["status"] == 200 and page["html"] is not None


def extract_detail_id(page):
    match = re.search(r"/title/([^/]+)/\Z", page["url"])
    return match and match[1]


def read_pages_by_fetch_time(data_dir):
    return sorted(
        read_rows(data_dir, "site_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )


def parse_chart_items(page):
    if not is_successful_fetch(page) or not re.search("/chart/top(tv)?/", page["url"]):
        return []
    is_movie = "/chart/toptv/" not in page["url"]
    root = TreeBuilder(page["html"]).root
    items = root.all("li", "ipc-metadata-list-summary-item") or (
        root.all("td", "titleColumn") if is_movie else []
    )
    rows = []
    for rank, item in enumerate(items, 1):
        rating_groups = item.all(testid="ratingGroup--imdb-rating")
        links, spans = (
            (item.all("a"), find_descendants(rating_groups, "span"))
            if is_movie
            else ([], [])
        )
        rows.append(
            {
                "page_id": page["page_id"],
                "rank": rank,
                "content_type": "movie" if is_movie else "tv_show",
                "title_text": first_text(item.all("h3", "ipc-title__text") + links),
                "year_text": first_text(item.all("span", "cli-title-metadata-item")),
                "rating_text": first_text(
                    item.all("span", "ipc-rating-star--imdb") + spans
                ),
                "votes_text": first_attribute(rating_groups, "aria-label"),
                "href": first_attribute(
                    item.all("a", "ipc-title-link-wrapper") + links, "href"
                ),
            }
        )
    return rows


def parse_chart_titles(page):
    rows = []
    for item in parse_chart_items(page):
        rating = (
            parse_number(item["rating_text"].partition("(")[0])
            if item["rating_text"]
            else 0.0
        )
        prefix, separator, remainder = (item["title_text"] or "").partition(". ")
        years = [
            word
            for word in re.findall(r"\w+", item["year_text"] or "")
            if re.fullmatch("(19|20)[0-9]{2}", word)
        ]
        if rating is not None:
            rows.append(
                {name: item[name] for name in ("page_id", "rank", "content_type")}
                | {
                    "imdb_id": (
                        item["href"].split("/")[2]
                        if "/title/" in (item["href"] or "")
                        else ""
                    ),
                    "title": remainder if separator else prefix,
                    "year": int(years[0]) if years else None,
                    "imdb_rating": rating,
                    "votes": parse_vote_count(item["votes_text"] or ""),
                }
            )
    return rows


def parse_vote_count(text):
    for digits, suffix in re.findall(
        r"([0-9.]+)\s*([km]?)", text.lower().replace(",", "")
    )[:1]:
        try:
            return int(Decimal(digits).scaleb({"": 0, "k": 3, "m": 6}[suffix]))
        except InvalidOperation:
            break
    return 0


def parse_page_details(page, page_genres):
    root = TreeBuilder(page["html"]).root
    try:
        json_ld = json.loads(
            root.all("script", type="application/ld+json")[0].children[0]
        )
    except (IndexError, ValueError):
        json_ld = None
    json_ld = json_ld if isinstance(json_ld, dict) else {}
    string_fields = {
        name: value for name, value in json_ld.items() if isinstance(value, str)
    }

    chips = [
        chip.text()
        for chip in find_descendants(
            root.all(testid="genres"), "span", "ipc-chip__text"
        )
    ]
    links = [
        link.text()
        for link in root.all("a")
        if "/search/title/?genres=" in link.attributes.get("href", "")
    ]
    json_ld_genres = (
        json_ld["genre"]
        if isinstance(json_ld.get("genre"), list)
        else [string_fields.get("genre")]
    )
    genre_lookup = {genre.lower(): genre for genre in page_genres}
    genres_by_source = [
        [genre_lookup.get(str(tag).strip().lower()) for tag in tags]
        for tags in (json_ld_genres, links, chips)
    ]
    genre_candidates = [
        dict.fromkeys(filter(None, genres)) for genres in genres_by_source
    ] + [chips[:5]]

    containers = root.all(testid="certificate")
    certificates = [
        node.text() for node in find_descendants(containers, "span") + containers
    ]
    certificates += filter(None, [string_fields.get("contentRating")])
    inline_items = [item.text() for item in root.all("li", "ipc-inline-list__item")]
    certificates += [text for text in inline_items if text in PAGE_CERTIFICATES]

    containers = root.all(testid="plot")
    spans = find_descendants(containers, "span", testid="plot-xl") + find_descendants(
        containers, "span", role="presentation"
    )
    visible_plot = first_text(
        spans + find_descendants(find_descendants(containers, "p"), "span") + containers
    )
    plots = [
        text
        for text in (visible_plot, string_fields.get("description"))
        if len(text or "") > 20
    ]
    meta_tags = root.all("meta", property="og:description") + root.all(
        "meta", name="description"
    )
    meta_description = first_attribute(meta_tags, "content")
    plots += [meta_description.strip()] if meta_description else []

    items = [
        item.text()
        for item in find_descendants(
            root.all("ul", "ipc-inline-list"), "li", "ipc-inline-list__item"
        )
    ]
    duration = next(
        (
            text
            for text in items
            if {"h", "m"} <= set(text) or re.fullmatch("[0-9]+m", text)
        ),
        "",
    )
    match = re.fullmatch(r"([0-9]+)\s*h\s*([0-9]+)\s*m", duration) or re.fullmatch(
        "()([0-9]+)m", duration
    )
    minutes = int(match[1] or 0) * 60 + int(match[2]) if match else math.inf

    return {
        "runtime_min": minutes if minutes < 2**31 else None,
        "genres": next(
            ("|".join(genres) for genres in genre_candidates if genres), None
        ),
        "certificate": next(iter(certificates), None),
        "plot": next(iter(plots), None),
    }


def read_page_genres(data_dir):
    return [
        row["term"]
        for row in read_rows(data_dir, "genre_terms")
        if row["is_page_genre"]
    ]


def extract_raw_titles(data_dir):
    """Extract raw titles from each page's latest successful fetch, sorted movies first, then by chart and rank."""
    successful_pages = [
        page for page in read_pages_by_fetch_time(data_dir) if is_successful_fetch(page)
    ]
    detail_pages = {
        extract_detail_id(page): page
        for page in successful_pages
        if extract_detail_id(page)
    }
    page_genres = read_page_genres(data_dir)
    rows = []
    for url, chart in {page["url"]: page for page in successful_pages}.items():
        for title in parse_chart_titles(chart):
            del title["page_id"]
            detail_page = detail_pages.get(title["imdb_id"], {"html": ""})
            rows.append(
                title
                | {"chart_url": url}
                | parse_page_details(detail_page, page_genres)
            )
    return sorted(
        rows, key=lambda row: (row["content_type"], row["chart_url"], row["rank"])
    )


def parse_feed_file(file):
    """Return a feed file's platform, format, header and parsed records."""
    text = (file["content"] or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    header, *rows = [
        fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
    ] or [[]]
    header = [name.strip().lower() for name in header]
    feed_format = (
        "scored"
        if "imdb_score" in header
        else "listed" if "listed_in" in header else "unknown"
    )
    base_name = file["file_name"].split("/")[-1].lower()
    platform = next(
        (name for keyword, name in FILE_NAME_PLATFORMS.items() if keyword in base_name),
        "Unknown",
    )

    output_columns = "feed_id title type release_year certificate genres runtime imdb_score imdb_votes".split()
    source_columns = {
        "scored": "id title type release_year age_certification genres runtime imdb_score imdb_votes".split(),
        "listed": "show_id title type release_year rating listed_in".split(),
    }
    records = []
    for record_no, fields in enumerate(
        rows if feed_format in source_columns else [], 1
    ):
        padded = fields + [""] * len(header)
        values = {name: padded[header.index(name)] for name in header}
        mapped_values = {
            column: values.get(source)
            for column, source in zip(output_columns, source_columns[feed_format])
        }
        cleaned_values = {
            column: value
            for column, value in mapped_values.items()
            if value not in MISSING_TOKENS
        }
        metadata = {
            "file_id": file["file_id"],
            "record_no": record_no,
            "format": feed_format,
        }
        records.append(metadata | dict.fromkeys(output_columns) | cleaned_values)
    return {
        "platform": platform,
        "format": feed_format,
        "header": header,
        "records": records,
    }


def edit_distance(source, target):
    previous = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        current = [row]
        for column, target_char in enumerate(target, 1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (source_char != target_char),
                )
            )
        previous = current
    return previous[-1]


def greedy_set_cover(sets):
    steps, covered = [], set()
    while any(members - covered for members in sets.values()):
        name = min(sets, key=lambda name: (-len(sets[name] - covered), name))
        steps.append((name, len(sets[name] - covered)))
        covered |= sets[name]
    return steps
