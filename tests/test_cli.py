"""The command line lists every job and runs one."""

from loglens.__main__ import main


def test_runs_a_job(spark, sf001, capsys):
    assert main(["blocked_connections", sf001, "--rows", "1"]) == 0
    assert "blocked" in capsys.readouterr().out
