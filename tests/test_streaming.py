"""Test that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

import pytest

from creditroll.queries import inputs
from creditroll.sources.dumps import stream_dump
from creditroll.sources.tables import read_table, stream_with_schema
from creditroll.streaming import dumps, edits, searches
from creditroll.streaming.control import Stream
from tests.brute_force import get_expectations
from tests.brute_force.files import records_of_file
from tests.odd_tables import timestamp_at, generate_edge_case_rows, write_rows
from tests.support import assert_rows_equal, create_df


def get_expected_rows(query_name, tables):
    return get_expectations()[query_name][1](tables)


def delete_last_commit(stream_dir):
    """Delete the latest checkpoint commit to simulate a crash after a micro-batch is written but before it is committed."""
    commits_dir = stream_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(commit.name) for commit in commits_dir.iterdir() if commit.name.isdigit()
    )
    for filename in (
        str(last_batch_id),
        f".{last_batch_id}.crc",
        f"{last_batch_id}.crc",
    ):
        (commits_dir / filename).unlink(missing_ok=True)


@pytest.fixture
def run_with_stops(spark, tmp_path):
    """Return a runner that streams a table in three parts, stopping after each and replaying the second micro-batch."""

    def run(table_name, start_query):
        rows = generate_edge_case_rows()[table_name]
        config = Stream(str(tmp_path / "stream"), partitions=2)
        for part in range(3):
            write_rows(
                tmp_path / "input" / f"{part}.parquet", table_name, rows[part::3]
            )
            start_query(
                stream_with_schema(spark, str(tmp_path / "input"), table_name), config
            ).awaitTermination()
            if part == 1:
                delete_last_commit(tmp_path / "stream")
        return config

    return run


def test_dump_parsing_matches_batch(spark, odd, tmp_path):
    (tmp_path / "input").mkdir()
    config = Stream(str(tmp_path / "stream"), partitions=2)
    for part in range(2):
        for file in odd["dump_files"][part::2]:
            (tmp_path / "input" / f"export{file['file_id']}.xml").write_bytes(
                (file["xml"] or "").encode()
            )
        dumps.start_dump_parsing(
            stream_dump(spark, str(tmp_path / "input")), config
        ).awaitTermination()
        delete_last_commit(tmp_path / "stream")
    assert_rows_equal(
        dumps.read_parsed_records(spark, config).drop("file"),
        get_expected_rows("parse_dump_to_csv", odd),
    )
    corrupt_statuses = [
        (status,)
        for file in odd["dump_files"]
        for status, row in records_of_file(file["xml"])
        if not row
    ]
    assert_rows_equal(
        dumps.read_corrupt_records(spark, config).select("status"), corrupt_statuses
    )


def test_film_upserts_match_batch(spark, odd, run_with_stops):
    snapshot_df = read_table(spark, odd.folder, "wiki_pages")
    config = run_with_stops(
        "page_edits",
        lambda df, config: edits.start_film_upserts(df, snapshot_df, config),
    )
    assert_rows_equal(
        edits.get_film_table(spark, config).read(),
        get_expected_rows("stream_film_upserts", odd),
    )


def test_saved_search_alerts_match_batch(spark, odd, run_with_stops):
    clauses_df = read_table(spark, odd.folder, "search_clauses")
    config = run_with_stops(
        "page_edits", lambda df, config: edits.start_alerts(df, clauses_df, config)
    )
    assert_rows_equal(
        edits.get_alert_table(spark, config).read(),
        get_expected_rows("stream_saved_search_alerts", odd),
    )


def test_search_answers_match_batch(spark, odd, run_with_stops):
    index = inputs.save_and_reload_index(spark, odd.folder)
    config = run_with_stops(
        "search_requests", lambda df, config: searches.start_answers(df, index, config)
    )
    assert_rows_equal(
        searches.read_answers(spark, config),
        get_expected_rows("stream_search_answers", odd),
    )


def test_hourly_volume_matches_batch_and_preserves_session_conf(
    spark, odd, run_with_stops
):
    term_stats_df = inputs.index(spark, odd.folder).term_stats
    original_conf = spark.conf.getAll
    config = run_with_stops(
        "search_requests",
        lambda df, config: searches.start_volume_counts(df, term_stats_df, config),
    )
    assert_rows_equal(
        searches.get_volume_table(spark, config).read(),
        get_expected_rows("stream_search_volume", odd),
    )
    assert spark.conf.getAll == original_conf


def test_hourly_volume_counts_late_and_duplicate_requests_once(spark, tmp_path):
    config = Stream(str(tmp_path / "stream"), partitions=1)
    term_stats_df = create_df(
        spark, "field string, term string, df bigint", [("title", "red moon", 1)]
    )
    for part, minutes in enumerate([[0, 600_000], [0, 1, 290, 600_000]]):
        rows = [
            (minute, 1, timestamp_at(minute), "1", "Red Moon") for minute in minutes
        ]
        write_rows(tmp_path / "input" / f"{part}.parquet", "search_requests", rows)
        requests_df = stream_with_schema(
            spark, str(tmp_path / "input"), "search_requests"
        )
        searches.start_volume_counts(
            requests_df, term_stats_df, config
        ).awaitTermination()
    expected_rows = [
        (timestamp_at(minute), "title", n_requests, 0)
        for minute, n_requests in {0: 2, 240: 1, 600_000: 1}.items()
    ]
    assert_rows_equal(searches.get_volume_table(spark, config).read(), expected_rows)
