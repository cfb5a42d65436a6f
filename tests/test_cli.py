"""Tests for the command-line interface."""

import pytest

from panelcast import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)


def test_lists_jobs_with_descriptions_when_no_job_is_given(capsys):
    cli.main([])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(cli.get_jobs())


def test_job_applies_settings_and_writes_output(spark, odd_dir, tmp_path, capsys):
    cli.main(
        [
            "city_clusters",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path),
            "--set",
            "markets=1",
        ]
    )
    assert "cluster_city" in capsys.readouterr().out
    assert (
        spark.read.parquet(f"{tmp_path}/result")
        .select("feed", "cluster_city")
        .distinct()
        .count()
        == 2
    )
    assert (tmp_path / "stores").is_dir()


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["nothing", "--data", "anywhere"], "no job named nothing"),
        (["visit_panel"], "--data is required"),
        (["visit_panel", "--data", "anywhere", "--set", "colour=red"], "colour"),
        (["interim_tables_build", "--data", "/no/such/folder"], "is missing"),
        (["visit_panel", "--data", "/no/such/folder"], "does not exist"),
    ],
)
def test_invalid_arguments_exit_with_error_message(arguments, message, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code and message in capsys.readouterr().err
