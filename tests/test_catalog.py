"""The job catalog and command line."""

from __future__ import annotations

from promosight.__main__ import main


def test_command_line_lists(capsys):
    assert main(["--list"]) == 0
    assert "revenue_kpis" in capsys.readouterr().out.split()
