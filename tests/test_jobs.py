"""End-to-end job tests covering output files, failure handling and reruns."""

import pytest

from creditroll.cli import main
from creditroll.jobs import indexing, parsing, snapshots
from creditroll.operators.index import postings_with_stats
from creditroll.sources.packed_csv import read_packed_csv
from creditroll.sources.tables import read_table
from tests.brute_force import files, pages
from tests.odd_tables import timestamp_at
from tests.support import (
    assert_rows_equal,
    films_of,
    collect_rows,
    raise_simulated_failure,
)


@pytest.fixture
def dumps(odd, tmp_path):
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    for file in odd["dump_files"]:
        (dump_dir / f"export{file['file_id']}.xml").write_bytes(
            (file["xml"] or "").encode()
        )
    return str(dump_dir)


def record_statuses(tables, split_records):
    return [
        status
        for file in tables["dump_files"]
        for status, _ in split_records(file["xml"])
    ]


def test_cli_pipeline_from_dump_to_search_results(spark, odd, dumps, tmp_path, capsys):
    csv_path, combined_path, index_path = (
        str(tmp_path / name) for name in ("csv", "combined", "index")
    )
    (tmp_path / "csv" / "_temporary").mkdir(parents=True)
    (tmp_path / "csv" / "part-left-over.csv").write_text("id,title,text\n1,Stale,x\n")
    assert main(["parse", dumps, csv_path], spark) == 0
    assert_rows_equal(read_packed_csv(spark, csv_path), files.parse_dump_to_csv(odd))
    statuses = record_statuses(odd, files.records_of_file)
    expected_reasons = [
        (status,) for status in statuses if status in ("truncated", "malformed")
    ]
    assert_rows_equal(
        spark.read.parquet(f"{csv_path}/{parsing.QUARANTINE_DIR}").select("reason"),
        expected_reasons,
    )

    (tmp_path / "more.csv").write_text(
        "id,title,text\n999,Blue Sun (film),director=Elena Engel\nid,title,text\n"
    )
    assert (
        main(["combine", csv_path, str(tmp_path / "more.csv"), combined_path], spark)
        == 0
    )
    assert ("header",) in collect_rows(
        spark.read.parquet(f"{combined_path}/{indexing.REJECTED_DIR}").select("reason")
    )
    assert main(["index-csv", combined_path, index_path], spark) == 0
    assert main(["search", index_path, "2", "elena engle~"], spark) == 0
    stdout = capsys.readouterr().out
    assert stdout.startswith("1 films")
    assert "title: Blue Sun (film)\ndirector: Elena Engel" in stdout


def test_exported_report_supports_title_lookups(spark, odd, dumps, tmp_path, capsys):
    assert main(["export-report", dumps, str(tmp_path)], spark) == 0
    assert capsys.readouterr().out == f"{len(files.export_credit_report(odd))} films\n"
    assert (
        main(["lookup", str(tmp_path / parsing.REPORT_DIR), "GREEN STAR (FILM)"], spark)
        == 0
    )
    assert capsys.readouterr().out == "MOVIE NAME: Green Star (film)\nmusic = Al\n"


def test_multiline_title_is_sanitized_and_recorded_as_altered(spark, dumps, tmp_path):
    parsing.export_credit_report(spark, dumps, str(tmp_path))
    report = "".join(
        part.read_text() for part in (tmp_path / parsing.REPORT_DIR).glob("part-*")
    )
    assert report.count("MOVIE NAME: Two  Lines\nmusic = Al\n\n") == 2
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / parsing.ALTERED_TITLES_DIR)),
        [(501, "Two\n\nLines")] * 2,
    )


def test_failed_write_returns_nonzero_exit_code(spark, dumps, tmp_path):
    (tmp_path / "file").write_text("")
    assert main(["parse", dumps, str(tmp_path / "file" / "csv")], spark) == 1


def test_rejects_output_path_containing_input(spark, dumps, tmp_path):
    assert main(["parse", dumps, str(tmp_path)], spark) == 1
    assert list((tmp_path / "dumps").iterdir())


def test_validation_quarantines_all_invalid_records(spark, odd, tmp_path):
    parsing.validate_dumps(
        read_table(spark, odd.folder, "dump_files"), str(tmp_path / "out")
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out"))
    assert quarantine_df.columns == ["file_id", "file_name", "reason", "record"]
    statuses = record_statuses(odd, files.dump_records)
    assert_rows_equal(
        quarantine_df.select("reason"),
        [(status,) for status in statuses if status != "usable"],
    )


def test_merging_edits_is_incremental_and_idempotent(spark, odd, tmp_path):
    edits_df = read_table(spark, odd.folder, "page_edits")
    snapshots.create_page_table(
        read_table(spark, odd.folder, "wiki_pages"), str(tmp_path)
    )
    for batch_filter in ("rev_id >= 100", "rev_id < 100", "rev_id >= 50"):
        snapshots.merge_page_edits(edits_df.filter(batch_filter), str(tmp_path))
    assert_rows_equal(
        snapshots.get_page_table(spark, str(tmp_path)).read(),
        pages.merge_page_edits(odd),
    )
