import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    apply_random_edits,
    generate_words,
    build_rows_with_edge_cases,
)
from tests.llm.test_jaccard_join import brute_force_jaccard_components
from tests.llm.test_quality_rules import reference_counts
from tests.support import (
    get_physical_plan,
    read_rows,
    collect_rows,
    settings,
    to_sorted_tuples,
)

STAGES = dict(corpus_pipeline.STAGES)


def create_full_documents_df(spark, rows: list[tuple]):
    sources = [["a", "a", None][n % 3] for n in range(len(rows))]
    docs_df = create_documents_df(
        spark, rows, source=sources, lang=sources, kept=sources, topic=sources
    )
    return docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")


def test_pipeline_produces_filtered_deduplicated_tokenized_sample(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    low_quality_ids = {
        row["doc_id"] for row in read_rows(sample_dir, "labels") if row["quality"] == 0
    }

    result_rows = collect_rows(corpus_pipeline.run(spark, sample_dir))

    output_ids = [row["doc_id"] for row in result_rows]
    assert 0.3 * len(texts) < len(set(output_ids)) == len(output_ids) < 0.5 * len(texts)
    assert not any(
        reference_counts(texts[doc_id])["base_failed"] for doc_id in output_ids
    )
    assert len(low_quality_ids.intersection(output_ids)) <= 1
    assert not any(
        row["n_links"]
        for row in brute_force_jaccard_components(
            [(doc_id, texts[doc_id]) for doc_id in output_ids], 5, 90
        )
    )
    assert all(
        row["n_tokens"] == len(row["ids"]) == len(row["decoded"].split(" "))
        for row in result_rows
    )


@pytest.mark.parametrize("name", STAGES)
@pytest.mark.parametrize(
    "rows",
    [
        [],
        build_rows_with_edge_cases(
            [" ".join(generate_words(random.Random(0), 50_000))]
        ),
    ],
    ids=["empty", "odd"],
)
def test_stage_preserves_input_columns(spark, sample_dir, name, rows):
    docs_df = create_full_documents_df(spark, rows)

    result_df = STAGES[name](spark, docs_df, sample_dir)

    if name == corpus_pipeline.STAGES[-1][0]:
        assert len(collect_rows(result_df)) == len(rows)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert_conflicting_columns_preserved(result_rows := collect_rows(result_df))
        assert all(
            row["kept"] == row["topic"] == row["source"] for row in result_rows
        ) and bool(result_rows) == bool(rows)


def test_dedup_stages_remove_boilerplate_and_duplicates(spark, sample_dir):
    rng = random.Random(2)
    bodies = [generate_words(rng, 100) for _ in range(20)]
    texts = [
        " ".join(words)
        for words in [*bodies, apply_random_edits(rng, bodies[3], 1), bodies[4]]
    ]
    docs_df = create_full_documents_df(
        spark, list(enumerate([*(f"Site menu\n{text}" for text in texts), "Site menu"]))
    )

    stripped_df = corpus_pipeline.strip_boilerplate(spark, docs_df, sample_dir)
    deduplicated_df = corpus_pipeline.keep_one_of_each(spark, stripped_df, sample_dir)

    assert to_sorted_tuples(deduplicated_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in enumerate(texts[:20])
    ]


def test_strip_boilerplate_does_not_shuffle_texts(spark, sample_dir, tmp_path):
    columns = (
        "id AS doc_id",
        "concat('Site menu', chr(10), 'story ', id) AS text",
        "string(id % 3) AS source",
    )
    spark.range(5_000).selectExpr(*columns).write.parquet(f"{tmp_path}/docs")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        stripped_df = corpus_pipeline.strip_boilerplate(
            spark, spark.read.parquet(f"{tmp_path}/docs"), sample_dir
        )

        assert "hashpartitioning" not in get_physical_plan(stripped_df)
        assert to_sorted_tuples(stripped_df, "doc_id", "text") == [
            (n, f"story {n}") for n in range(5_000)
        ]
