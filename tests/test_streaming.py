"""Streaming jobs end with the same tables however their input is cut, and whenever they are stopped."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelyard.queries import streams_sql
from reelyard.sources.table_set import TableSet, tier_and_part
from reelyard.sources.tables import read_table, stream_table
from reelyard.streaming.feeds import FeedIntake
from reelyard.streaming.offers import CurrentOffers, DailyOffers, PlatformKpis
from reelyard.streaming.titles import LookupDelays, NewTitles
from tests.support import (
    append_parquet_file,
    build_arrow_table,
    assert_same_rows,
    timestamp_at,
    run_sql,
    table,
    to_sorted_tuples,
)

# Each job: its input tables, whether it also reads the stored titles, and the statement of its result.
JOBS = {
    NewTitles: (["raw_titles"], True, streams_sql.NEW_TITLES),
    CurrentOffers: (["raw_offers"], False, streams_sql.CURRENT_OFFERS),
    DailyOffers: (["raw_offers"], False, streams_sql.DAILY_OFFERS),
    PlatformKpis: (["raw_offers"], True, streams_sql.STREAMED_PLATFORM_KPIS),
    LookupDelays: (["raw_titles", "raw_offers"], False, streams_sql.LOOKUP_DELAYS),
    FeedIntake: (["feed_files"], False, None),
}


@pytest.mark.parametrize("job_type", JOBS, ids=lambda job_type: job_type.__name__)
def test_shuffled_batches_a_stop_and_a_replay_change_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, job_type
):
    inputs, reads_titles, statement = JOBS[job_type]
    arguments = [read_table(spark, awkward_dir, "titles")] if reads_titles else []
    for name in inputs:
        rows = pq.read_table(f"{awkward_dir}/{name}.parquet")
        shuffled = random.Random(1).sample(range(rows.num_rows), rows.num_rows)
        for part in range(4):
            append_parquet_file(
                tmp_path / "arriving", name, rows.take(shuffled[part::4])
            )

    def run():
        job = job_type(
            spark, str(tmp_path / "job"), *arguments, compact_every=2, buckets=3
        )
        streams = [
            stream_table(spark, str(tmp_path / "arriving"), name, files_per_batch=1)
            for name in inputs
        ]
        job.catch_up(job.events(*streams) if job_type is LookupDelays else streams[0])
        return job

    # Batch 1 is stopped once before its commit, and once after it but before Spark has noted it as done.
    publish = TableSet._publish
    stops = ["after", "before"]

    def stopping(self, base, folders, notes):
        stop = stops.pop() if notes["batch_id"] == 1 else None
        if stop != "before":
            publish(self, base, folders, notes)
        if stop:
            raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(TableSet, "_publish", stopping)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="stopped"):
                run()
    job = run()

    assert job.state().snapshot.notes["batch_id"] == 3
    unused = {Path(folder.removeprefix("file:")) for folder in job.unused_folders()}
    in_use = {
        folder
        for file in job.result().inputFiles()
        for folder in Path(file.removeprefix("file://")).parents
    }
    assert unused and unused.isdisjoint(in_use)
    if statement:
        assert_same_rows(job.result(), run_sql(statement, awkward_dir))
    else:
        at_once = job_type(spark, str(tmp_path / "at once"))
        at_once.apply_batch(read_table(spark, awkward_dir, inputs[0]), 0)
        assert_same_rows(job.result(), at_once.result())


def apply(spark, job, name, *batches):
    for rows in batches:
        job.apply_batch(table(spark, name, rows), job.state().snapshot.version)


@pytest.mark.parametrize(
    "job_type", [CurrentOffers, DailyOffers], ids=lambda job_type: job_type.__name__
)
def test_small_batches_neither_read_nor_rewrite_untouched_partitions(
    spark, tmp_path, monkeypatch, job_type
):
    job = job_type(spark, str(tmp_path), compact_every=2, buckets=8)
    history = [
        {
            "imdb_id": f"tt{n}",
            "platform": "Netflix",
            "fetched_at": timestamp_at(days=n % 8),
        }
        for n in range(200)
    ]
    later = [
        [
            {
                "imdb_id": "tt7",
                "platform": f"P{n % 2}",
                "fetched_at": timestamp_at(days=7, minutes=n),
            }
        ]
        for n in range(1, 6)
    ]
    apply(spark, job, "raw_offers", history)
    before = job.state().snapshot.folders
    read_folders = TableSet.read_folders
    read = set()

    with monkeypatch.context() as patch:
        patch.setattr(
            TableSet,
            "read_folders",
            lambda *call: read.update(call[-1]) or read_folders(*call),
        )
        apply(spark, job, "raw_offers", *later)

    (touched,) = {tier_and_part(folder)[1] for folder in read}
    for name, folders in job.state().snapshot.folders.items():
        assert {
            tier_and_part(folder)[1] for folder in set(folders) ^ set(before[name])
        } == {touched}
        assert len(before[name]) == 8 and len(folders) == 9
    everything = build_arrow_table("raw_offers", [*history, *(row for (row,) in later)])
    assert_same_rows(
        job.result(), run_sql(JOBS[job_type][-1], str(tmp_path), raw_offers=everything)
    )


def test_a_lower_sequence_number_wins_late_and_invalid_rows_are_kept_aside(
    spark, tmp_path
):
    job = NewTitles(
        spark, str(tmp_path), table(spark, "titles", [{"imdb_id": "stored"}])
    )
    movie = {"imdb_id": "tt1", "content_type": "movie"}
    early = [
        movie | {"src_seq": 9, "title": "Second"},
        movie | {"src_seq": 1, "title": " "},
    ]
    late = [
        movie | {"src_seq": 5, "title": " First "},
        movie | {"src_seq": 6, "imdb_id": "stored", "title": "Old"},
    ]

    apply(spark, job, "raw_titles", early, late)

    assert to_sorted_tuples(job.result(), "src_seq", "title") == [(5, "First")]
    assert to_sorted_tuples(job.state().table("invalid_rows"), "src_seq", "reason") == [
        (1, "missing_title")
    ]


def test_offers_go_with_an_empty_lookup_and_only_a_newer_one_brings_them_back(
    spark, tmp_path
):
    job = CurrentOffers(spark, str(tmp_path))

    def after(day, *platforms):
        lookup = [
            {"imdb_id": "tt1", "platform": name, "fetched_at": timestamp_at(days=day)}
            for name in platforms
        ]
        apply(spark, job, "raw_offers", lookup)
        return [name for (name,) in to_sorted_tuples(job.result(), "platform")]

    assert after(1, "MUBI") == ["MUBI"]
    assert after(1, "Netflix") == ["MUBI", "Netflix"]
    assert after(3, "Not Available") == []
    assert after(2, "MUBI") == []
    assert after(4, "MUBI") == ["MUBI"]


def test_a_file_sent_again_is_staged_once(spark, tmp_path):
    job = FeedIntake(spark, str(tmp_path))
    scored = {"file_name": "a.csv", "content": "title,imdb_score\nGood,8\nPoor,2\n"}
    unknown = {"file_name": "b.csv", "content": None}

    apply(
        spark,
        job,
        "feed_files",
        [scored | {"file_id": 7}, unknown | {"file_id": 8}],
        [scored, scored, unknown],
    )

    assert to_sorted_tuples(
        job.result(), "file_id", "deliveries", "records", "usable_records"
    ) == [(1, 3, 2, 1), (3, 2, 0, 0)]
    assert to_sorted_tuples(job.state().table("staged_records"), "title") == [("Good",)]
    assert to_sorted_tuples(job.state().table("unrecognized_files"), "file_name") == [
        ("b.csv",)
    ]


def test_a_running_job_picks_up_new_files(spark, tmp_path):
    offer = {"imdb_id": "tt1", "platform": "Netflix"}
    append_parquet_file(
        tmp_path, "raw_offers", build_arrow_table("raw_offers", [offer])
    )
    job = DailyOffers(spark, str(tmp_path / "job"))
    query = job.start(
        stream_table(spark, str(tmp_path), "raw_offers"), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        pq.write_table(
            build_arrow_table("raw_offers", [offer]), tmp_path / "next.parquet"
        )
        Path(tmp_path / "next.parquet").rename(
            tmp_path / "raw_offers.parquet/next.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert to_sorted_tuples(job.result(), "offers", "title_count", "repeats") == [
        (1, 1, 1)
    ]
