"""Tests for the command-line interface."""

import pytest

from stockflow.catalog import REPORTS, STORES, STREAMS
from stockflow.cli import main, parse_arguments

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_list_command_prints_all_jobs(capsys):
    main(["list"])
    assert {*REPORTS, *STORES, *STREAMS} <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("session --output o", "missing parameters: checkpoint"),
        ("rerun --data-dir d --output o --execution-date 2024-02-30", "2024-02-30"),
        ("morning --data-dir d --output o --run-date 2024-03-04", "unrecognized"),
    ],
)
def test_rejects_invalid_arguments(capsys, line, complaint):
    with pytest.raises(SystemExit):
        parse_arguments(line.split())
    assert complaint in capsys.readouterr().err
