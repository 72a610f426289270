"""Tests for the command-line interface."""

import pytest

from skillmarket import cli
from skillmarket.queries.catalog import QUERIES

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_passes_options_to_query(spark, odd_dir, folder):
    assert cli.main(["top_skills", odd_dir, "--n", "2", "--save", folder]) == 0
    assert spark.read.parquet(folder).count() == 2


def test_load_without_output_dir_logs_warning(odd_dir, run_log):
    assert cli.main(["fetch_raw_postings", odd_dir]) == 0
    assert "without --output" in run_log.text


def test_prints_sql_results(odd_dir, capsys):
    assert (
        cli.main(
            [
                "open_warehouse",
                odd_dir,
                "--statement",
                "SELECT * FROM companies WHERE company_id = 2",
            ]
        )
        == 0
    )
    assert "Acme GmbH" in capsys.readouterr().out


def test_failure_sets_exit_code_and_is_logged(tmp_path):
    log_file = tmp_path / "run.log"
    assert (
        cli.main(["top_skills", str(tmp_path / "absent"), "--log-file", str(log_file)])
        == 1
    )
    assert "top_skills failed" in log_file.read_text()


def test_reads_database_config_from_file(tmp_path):
    # The URL and password are fake test values.
    (tmp_path / "db").write_text(
        "# reporting\nurl = jdbc:postgresql://db.example/jobs?ssl=true\n\npassword=a=b\n"
    )
    database = cli.read_database(str(tmp_path / "db"))
    assert (database.url, database.properties) == (
        "jdbc:postgresql://db.example/jobs?ssl=true",
        {"password": "a=b"},
    )
