"""Tests for reading, sampling, matching and merging third-party feeds."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelyard.plans.merge import load_feed_titles, merge_feed_files
from reelyard.queries import feeds as queries
from reelyard.queries import feeds_sql, streams
from reelyard.queries.sql_terms import STORED_TITLE_COLUMNS
from reelyard.sources.catalog import Catalog
from reelyard.sources.deliveries import Deliveries, read_deliveries
from reelyard.transforms import feed_files, feeds
from tests import brute_force
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    executed_plans,
    read_rows,
    collect_rows,
    run_sql,
    settings,
    table,
    to_sorted_tuples,
    write_tables,
    write_text,
)


def read_parsed_feed_files(data_dir):
    return [
        file | brute_force.parse_feed_file(file)
        for file in read_rows(data_dir, "feed_files")
    ]


def test_dispatch_matches_the_csv_module(spark, data_dir):
    columns = ["file_id", "file_name", "platform", "format", "header"]
    expected = [
        {name: file[name] for name in columns}
        for file in read_parsed_feed_files(data_dir)
    ]

    assert_same_rows(queries.feed_dispatch(spark, data_dir), expected)


def test_scan_matches_the_csv_module(spark, data_dir):
    expected = [
        record
        for file in read_parsed_feed_files(data_dir)
        for record in file["records"]
    ]

    assert_same_rows(queries.feed_scan(spark, data_dir), expected)


def test_feed_stream_deduplicates_files_by_name_and_content(spark, data_dir):
    deliveries_by_file = defaultdict(list)
    for file in read_parsed_feed_files(data_dir):
        deliveries_by_file[file["file_name"], file["content"]].append(file)

    def is_usable(record):
        return (
            record["format"] == "listed"
            or (brute_force.parse_number(record["imdb_score"]) or 0) >= 5
        )

    expected = [
        {name: deliveries[0][name] for name in ("file_name", "platform", "format")}
        | {
            "file_id": min(file["file_id"] for file in deliveries),
            "deliveries": len(deliveries),
            "first_sent_at": min(file["sent_at"] for file in deliveries),
            "records": len(deliveries[0]["records"]),
            "usable_records": sum(map(is_usable, deliveries[0]["records"])),
        }
        for deliveries in deliveries_by_file.values()
    ]

    assert_same_rows(streams.stream_feed_files(spark, data_dir), expected)


def test_merging_files_matches_merging_parsed_records(spark, data_dir):
    records_by_format = {"scored": [], "listed": []}
    for file in read_parsed_feed_files(data_dir):
        for record in file["records"]:
            numeric_columns = ("release_year", "runtime", "imdb_score", "imdb_votes")
            numbers = {
                name: brute_force.parse_number(record[name]) for name in numeric_columns
            }
            feed_id = record["feed_id"] or f"{file['file_id']}_{record['record_no']}"
            records_by_format[file["format"]].append(
                record
                | numbers
                | {
                    name: None if numbers[name] is None else int(numbers[name])
                    for name in ("release_year", "runtime")
                }
                | {
                    "src_seq": file["file_id"] * 10_000 + record["record_no"],
                    "id": feed_id,
                    "show_id": feed_id,
                }
                | {
                    "file_name": f"{file['file_id']}/{file['file_name']}",
                    "listed_in": record["genres"],
                }
                | {
                    "age_certification": record["certificate"],
                    "rating": record["certificate"],
                }
            )
    titles_sql = f"""
        SELECT * EXCLUDE (created_at) FROM titles
        UNION ALL
        SELECT {STORED_TITLE_COLUMNS} FROM ({feeds_sql.FEED_ENRICH})
        SEMI JOIN ({feeds_sql.FEED_NEW_TITLES}) USING (src_seq) ANTI JOIN titles USING (imdb_id)
        QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY src_seq) = 1"""
    tables = {
        f"feed_{fmt}": build_arrow_table(f"feed_{fmt}", rows)
        for fmt, rows in records_by_format.items()
    }
    expected = run_sql(titles_sql, data_dir, **tables)

    assert expected.num_rows > len(read_rows(data_dir, "titles"))
    assert_same_rows(queries.merge_feed(spark, data_dir), expected)

    unknown_file_ids = {
        str(file["file_id"])
        for file in read_parsed_feed_files(data_dir)
        if file["platform"] == "Unknown"
    }
    for record in (*records_by_format["scored"], *records_by_format["listed"]):
        record["file_name"] += "netflix" * (
            record["file_name"].partition("/")[0] in unknown_file_ids
        )
    tables = {
        f"feed_{fmt}": build_arrow_table(f"feed_{fmt}", rows)
        for fmt, rows in records_by_format.items()
    }
    offers_sql = f"""
        SELECT * EXCLUDE (created_at) FROM platforms
        UNION ALL SELECT * FROM ({feeds_sql.FEED_OFFERS}) ANTI JOIN platforms USING (imdb_id, platform)"""
    assert_same_rows(
        queries.merge_named_feed(spark, data_dir),
        run_sql(offers_sql, data_dir, **tables),
    )


def test_near_matches_equal_brute_force_results(spark, data_dir):
    titles_by_type_and_year = defaultdict(list)
    for title in read_rows(data_dir, "titles"):
        if title["year"] is not None and title["title"].strip():
            titles_by_type_and_year[title["content_type"], title["year"]].append(
                (title["imdb_id"], title["title"])
            )
    expected = []
    for row in collect_rows(run_sql(feeds_sql.FEED_NEW_TITLES, data_dir)):
        candidates = [
            (
                brute_force.edit_distance(row["title"].lower(), title.strip().lower()),
                imdb_id,
                title,
            )
            for imdb_id, title in titles_by_type_and_year[
                row["content_type"], row["year"]
            ]
            if abs(len(title.strip().lower()) - len(row["title"].lower())) <= 2
        ]
        if row["title"] and candidates and min(candidates)[0] <= 2:
            best_match = dict(
                zip(["distance", "stored_id", "stored_title"], min(candidates))
            )
            expected.append(
                {name: row[name] for name in ("feed", "src_seq", "title")} | best_match
            )

    assert expected
    assert_same_rows(queries.feed_near_matches(spark, data_dir), expected)


def test_sample_is_uniform_and_has_expected_size_per_file(spark, large_dir):
    eligible_by_file = defaultdict(dict)
    for feed in ("scored", "listed"):
        for row in read_rows(large_dir, f"feed_{feed}"):
            if feed == "listed" or 5 <= (row["imdb_score"] or 0) < float("inf"):
                eligible_by_file[feed, row["file_name"]][row["src_seq"]] = row["title"]
    sampled_by_file = defaultdict(list)
    for row in collect_rows(queries.feed_sample(spark, large_dir)):
        sampled_by_file[row["feed"], row["file_name"]].append(row)

    assert sampled_by_file.keys() == eligible_by_file.keys()
    assert any(
        len(sampled_by_file[file]) < len(titles)
        for file, titles in eligible_by_file.items()
    )
    for file, titles in eligible_by_file.items():
        rows, sample_size = sampled_by_file[file], min(
            len(titles), {"scored": 500, "listed": 300}[file[0]]
        )
        assert sorted(row["draw"] for row in rows) == list(range(1, sample_size + 1))
        assert len({row["src_seq"] for row in rows}) == sample_size
        assert all(
            titles[row["src_seq"]] == row["title"]
            and row["eligible_rows"] == len(titles)
            for row in rows
        )
        if sample_size < len(titles):
            median_seq = sorted(titles)[len(titles) // 2]
            assert (
                0.35
                <= sum(row["src_seq"] < median_seq for row in rows) / sample_size
                <= 0.65
            )


def test_sample_depends_on_the_seed_but_not_on_partitioning(spark):
    records = feeds.listed_records(
        table(spark, "feed_listed", [{"file_name": "a.csv", "title": "Same"}] * 200)
    )

    def collect_sample(df, seed):
        return to_sorted_tuples(
            feeds.sample(df, ["file_name"], ["src_seq"], {"listed": 20}, seed),
            "draw",
            "src_seq",
        )

    assert collect_sample(records.coalesce(1), 1) == collect_sample(
        records.orderBy(F.desc("src_seq")).repartition(7), 1
    )
    assert collect_sample(records, 1) != collect_sample(records, 2)


@pytest.fixture
def catalog(spark, tmp_path, workspace):
    stored_titles = [{"imdb_id": "tt1", "title": "Alpha", "content_type": "movie"}]
    return Catalog.copy_of(
        spark,
        write_tables(tmp_path / "stored", titles=stored_titles),
        workspace.catalog,
    )


def test_read_deliveries_is_independent_of_split_size_and_directory(
    spark, awkward_dir, tmp_path
):
    # Synthetic files with mixed line endings, quoted newlines, missing IDs, and random sequences of CSV punctuation.
    rng = random.Random(0)
    header = "show_id,title,listed_in"
    contents = [
        file["content"]
        for file in read_rows(awkward_dir, "feed_files")
        if file["content"]
    ]
    contents += [f"{header}\r\ns1,A,Drama\ns2,B,Drama\n,C,Drama\n"]
    contents += ['title,listed_in,show_id\n"A\r\nB",x,s1\r\nC,y,s2\r\n']
    contents += [
        f'\ufeff\r\n{header}\n1,"{"long\n\n" * 400}",x\n2,last,"open\n',
        f"\ufeff{header}\n1,cut,x\r",
    ]
    contents += [
        f"{header}\n" + "".join(rng.choices(['"', ",", "\n", "\r\n", "\r", "é"], k=900))
        for _ in range(6)
    ]
    files = [
        {"file_name": f"{index}.csv", "content": text}
        for index, text in enumerate(contents)
    ]
    files_df = table(spark, "feed_files", files)
    columns = [
        F.substring_index("file_name", "/", -1),
        "record_no",
        "format",
        *feed_files.FIELD_NAMES,
    ]
    expected = to_sorted_tuples(feed_files.scan_records(files_df), *columns)
    file_ids = []

    for folder, split_bytes in (
        ("here", "128m"),
        ("else where", str(max(sum(map(len, contents)) // 40, 300))),
    ):
        for index, text in enumerate(contents):
            write_text(tmp_path / folder / f"{index}.csv", text)
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            deliveries = read_deliveries(spark, [str(tmp_path / folder)])
        assert (
            to_sorted_tuples(
                feed_files.scan_records(deliveries.files, deliveries.records), *columns
            )
            == expected
        )
        file_ids.append(dict(to_sorted_tuples(deliveries.files, "file_id", columns[0])))

    assert file_ids[0] == file_ids[1] and len(file_ids[0]) == len(contents)


def test_merge_uses_caller_supplied_platform(
    spark, catalog, rules, workspace, tmp_path
):
    path = write_text(
        tmp_path / "titles.csv", "show_id,title,listed_in\ns1,Beta,Drama\n"
    )

    merge_feed_files(
        catalog, read_deliveries(spark, [path], platform="MUBI"), rules, workspace
    )

    assert to_sorted_tuples(
        catalog.snapshot().table("platforms"), "imdb_id", "platform"
    ) == [("KGL_s1", "MUBI")]


def test_merge_respects_per_file_sample_size(spark, catalog, rules, workspace):
    content = "title,listed_in\n" + "".join(
        f"Title {index},Drama\n" for index in range(30)
    )
    files_df = table(
        spark, "feed_files", [{"file_name": "hulu.csv", "content": content}]
    )

    result = merge_feed_files(
        catalog, Deliveries(files_df), rules, workspace, sample_sizes={"listed": 4}
    )

    assert result.rows_added == {"titles": 4, "platforms": 4, "genre_map": 4}


def test_load_feed_titles_is_idempotent(spark, catalog, rules):
    rows = [
        {"file_name": "hulu.csv", "show_id": "s1", "title": title, "listed_in": "Drama"}
        for title in "AB"
    ]
    titles = feeds.enrich_titles(
        feeds.normalize_records(
            feeds.listed_records(table(spark, "feed_listed", rows)), rules
        ),
        ["file_name"],
    )

    assert load_feed_titles(catalog, titles, ["src_seq"]).rows_added == {
        "titles": 1,
        "platforms": 2,
        "genre_map": 2,
    }
    assert set(load_feed_titles(catalog, titles, ["src_seq"]).rows_added.values()) == {
        0
    }


@pytest.fixture
def linkable_dir(tmp_path):
    # The titles and their offers are synthetic test data.
    stored = [
        ("tt1", "Lone"),
        ("tt2", "Twin"),
        ("tt3", "twin "),
        ("tt4", "Twice"),
        ("tt4", "Twice"),
        ("tt5", ""),
    ]
    stored += [("tt6", None), (None, "No id"), ("tt7", "Half"), (None, "Half")]
    listed = [
        ("hulu", title, 2000)
        for title in (" LONE", "lone", "Twin", "Twice", "", None, "No id", "Half")
    ]
    listed += [
        ("netflix", "Lone", 2000),
        ("netflix", "No id", 2000),
        ("other", "Lone", 2000),
    ]
    listed += [("peacock", "Lone", year) for year in (None, 2000 + 2**16)]
    offers = [
        ("tt1", "Netflix"),
        ("tt1", "Netflix"),
        (None, "Netflix"),
        ("tt1", None),
        ("tt1", "Mubi"),
    ]
    return write_tables(
        tmp_path / "linkable",
        files=2,
        titles=[
            {"imdb_id": key, "title": title, "content_type": "movie", "year": 2000}
            for key, title in stored
        ],
        platforms=[{"imdb_id": key, "platform": platform} for key, platform in offers],
        feed_listed=[
            {"file_name": name, "title": title, "release_year": year}
            for name, title, year in listed
        ],
        feed_scored=[],
    )


def test_linking_handles_null_and_duplicate_ids_and_invalid_years(
    spark, as_on_a_cluster, linkable_dir, workspace
):
    added_offers = queries.link_feed_offers(spark, linkable_dir, workspace.root)

    assert to_sorted_tuples(
        added_offers, "imdb_id", "title", "platform", "year", "feed_rows"
    ) == [
        (None, None, "Hulu", 2000, 1),
        ("tt1", "Lone", "Hulu", 2000, 2),
    ]
    assert queries.link_feed_offers(spark, linkable_dir, workspace.root).isEmpty()


def test_linking_shuffles_titles_once_and_pushes_down_platform_filter(
    spark, as_on_a_cluster, linkable_dir
):
    with executed_plans(spark) as plans:
        queries.link_feed_offers(spark, linkable_dir)

    nodes = [node for plan in plans for node in plan]
    # One shuffle for the titles, one to count the feed rows, and one to join those counts to the titles.
    assert sum(node.startswith("Exchange") and "text#" in node for node in nodes) == 3
    assert any(
        node.startswith("FileScan") and "In(platform, [Hulu,Netflix])" in node
        for node in nodes
    )
