import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelyard.llm import line_dedup, queries, queries_sql
from reelyard.llm.line_dedup import remove_boilerplate_lines, url_host
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    build_rows_with_edge_cases,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_rows,
    collect_rows,
    run_sql,
    settings,
    to_sorted_tuples,
)


def test_boilerplate_is_detected_per_host(spark):
    small_host_rows = [(n, f"menu\nstory {n}\n\n  menu\r") for n in range(3)]
    large_host_rows = [(10 + n, f"story {n}" + "\nmenu" * (n < 3)) for n in range(6)]
    docs_df = create_documents_df(
        spark, small_host_rows + large_host_rows, source=["small"] * 3 + ["large"] * 6
    )

    stripped_df = remove_boilerplate_lines(docs_df, max_ratio=0.5, min_pages=3)

    expected = [(n, f"story {n}\n", 2) for n in range(3)] + [
        (doc_id, text, 0) for doc_id, text in large_host_rows
    ]
    assert (
        to_sorted_tuples(stripped_df, "doc_id", "text", "n_lines_removed") == expected
    )


def test_duplicate_pages_and_within_page_repeats_are_not_boilerplate(spark):
    rows = [(n, "same\nsame\nsame\npage") for n in range(8)]

    stripped_df = remove_boilerplate_lines(
        create_documents_df(spark, rows, source=["a"] * 8), min_pages=2
    )

    assert to_sorted_tuples(stripped_df, "doc_id", "text") == rows


def test_edge_cases_and_skewed_host_match_reference_sql(spark, without_broadcasts):
    texts = [f"header\nbody {n % 50}\n\nfooter {n % 3}" for n in range(200)]
    rows = build_rows_with_edge_cases(
        [*texts, "header", "header\n" * 100_000 + "the end"]
    )
    sources = [["hot", "hot", None, "cold"][n % 4] for n in range(len(rows))]
    docs_df = create_documents_df(spark, rows, source=sources, lang=["en"] * len(rows))

    stripped_df = queries.with_char_counts(remove_boilerplate_lines(docs_df))

    expected = run_sql(
        queries_sql.BOILERPLATE_LINES, "", documents=docs_df.drop("page").toArrow()
    )
    assert_same_rows(stripped_df.select(*expected.column_names), expected)
    assert_conflicting_columns_preserved(collect_rows(stripped_df))


def test_texts_are_not_shuffled_when_many_pages_have_boilerplate(spark, tmp_path):
    text_col = F.format_string("menu\nstory %d", "id").alias("text")
    spark.range(5_000).select(
        "id", text_col, (F.col("id") % 3).alias("source")
    ).write.parquet(f"{tmp_path}/docs")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        stripped_df = remove_boilerplate_lines(spark.read.parquet(f"{tmp_path}/docs"))

        assert "hashpartitioning" not in get_physical_plan(stripped_df)
        assert to_sorted_tuples(stripped_df, "id", "text", "n_lines_removed") == [
            (n, f"story {n}", 1) for n in range(5_000)
        ]


@pytest.mark.parametrize("max_listed_lines", [8, 1_000])
def test_boilerplate_of_any_length_is_removed(spark, monkeypatch, max_listed_lines):
    monkeypatch.setattr(line_dedup, "_MAX_LISTED_LINES", max_listed_lines)
    lengths = [*range(18), 255, 256, 257] * 2
    rows = [
        (n, "".join(f"link {k}\n" for k in range(length)) + f"\nstory {n}")
        for n, length in enumerate(lengths)
    ]

    stripped_df = remove_boilerplate_lines(
        create_documents_df(spark, rows, source=lengths), min_pages=2
    )

    expected = [(n, f"\nstory {n}", length) for n, length in enumerate(lengths)]
    assert (
        to_sorted_tuples(stripped_df, "doc_id", "text", "n_lines_removed") == expected
    )


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    table = pa.Table.from_pylist(read_rows(sample_dir, "documents"))

    stripped_df = queries.boilerplate_lines(spark, sample_dir)

    assert_same_rows(
        stripped_df, run_sql(queries_sql.BOILERPLATE_LINES, sample_dir, documents=table)
    )
    assert stripped_df.filter("n_lines_removed > 0").count() > 0
    assert "Python" not in get_physical_plan(stripped_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_boilerplate_lines(create_documents_df(spark, [], source=[])).count() == 0
    )


def test_url_host_extracts_normalized_host(spark):
    urls = [
        "https://WWW.Example.org:8080/a?b",
        "http://shop.example.org",
        "not a url",
        None,
    ]

    hosts = (
        spark.range(1)
        .select(*[url_host(F.lit(url).cast("string")) for url in urls])
        .first()
    )

    assert tuple(hosts) == ("example.org", "shop.example.org", None, None)
