import pytest

from stratalog.cli import discover_queries, main
from stratalog.plans import history, snapshots
from tests.support import assert_rows_equal


def test_runs_query_with_options_and_writes_output(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("stratalog.cli.build_session", lambda master: spark)
    main(
        [
            "snapshot_as_of",
            odd_dir,
            "--version",
            "7",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")),
        history.snapshot_as_of(spark, odd_dir, version=7),
    )


def test_diff_command_compares_two_tables(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("stratalog.cli.build_session", lambda master: spark)
    old_path, new_path = (
        f"{odd_dir}/{name}.parquet" for name in ("snap_base", "snap_ours")
    )
    main(
        [
            "diff",
            old_path,
            new_path,
            "--keys",
            "record_id",
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")),
        snapshots.snapshot_diff(spark, odd_dir),
    )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())
