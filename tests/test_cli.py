"""Tests that each CLI command dispatches to its job with the correct arguments."""

import pytest

from creditroll.cli import main
from creditroll.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def places(spark, odd, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    for subdir, table, column in (
        ("dumps", "dump_files", "xml"),
        ("reports", "report_files", "report"),
    ):
        (input_dir / subdir).mkdir()
        (input_dir / subdir / "all-1.txt").write_bytes(
            "".join(row[column] or "" for row in odd[table]).encode()
        )
    (input_dir / "1.json").write_text('{"cut": 0}')
    (input_dir / "old.csv").write_text("id,title,text\n1,Red Moon,[director=Al]\n")
    table_paths = {table: f"{odd.folder}/{table}.*" for table in SCHEMAS}
    assert (
        main(
            ["index-snapshot", table_paths["wiki_pages"], str(input_dir / "index")],
            spark,
        )
        == 0
    )
    assert (
        main(["refresh", table_paths["page_edits"], str(input_dir / "index")], spark)
        == 0
    )
    file_paths = {
        "directory": str(input_dir / "1.json"),
        "csv": str(input_dir / "old.csv"),
    }
    return (
        table_paths
        | file_paths
        | {subdir: str(input_dir / subdir) for subdir in ("dumps", "reports", "index")}
    )


@pytest.mark.parametrize(
    "command",
    [
        "load-dump {dumps}",
        "validate {dump_files}",
        "summarize --parts 0 {dumps}",
        "merge-edits {wiki_pages} {page_edits}",
        "search-batch {index} {search_clauses}",
        "lookup-batch {reports} {title_requests}",
        "lookup-by-directory {reports} {directory} {title_requests}",
        "migrate {csv}",
        "release-facts {wiki_pages}",
        "run {dumps} {search_clauses}",
        "follow-dumps {dumps}",
        "follow-edits {wiki_pages} {page_edits}",
        "follow-alerts {search_clauses} {page_edits}",
        "follow-searches {index} {search_requests}",
        "follow-volume {index} {search_requests}",
    ],
    ids=lambda command: command.split()[0],
)
def test_command_writes_output(spark, places, tmp_path, command):
    assert (
        main([*(arg.format(**places) for arg in command.split()), str(tmp_path)], spark)
        == 0
    )
    assert list(tmp_path.rglob("part-*"))


def test_queries_run_by_name(spark, odd, capsys):
    assert main(["query", "count_films", odd.folder], spark) == 0
    assert "n_films" in capsys.readouterr().out
    assert main(["query", "count_books", odd.folder], spark) == 1


@pytest.mark.parametrize(
    "arguments", [["music", "al"], ["title", "(red"], ["title", "/[a-/"]]
)
def test_invalid_search_returns_nonzero_exit_code(spark, places, arguments):
    assert main(["search", places["index"], *arguments], spark) == 1
