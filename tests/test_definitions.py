"""Validate jobs that can be expressed in SQL against their reference definitions."""

import importlib
import inspect
import pkgutil
from pathlib import Path

import pytest

from stockflow import models, plans, streaming
from stockflow.sources.tables import empty
from tests.comparison import DEFINITIONS, evaluate


def _discover_functions(*packages) -> dict:
    """Return the functions defined in ``packages``, keyed by name."""
    modules = [
        importlib.import_module(module.name)
        for package in packages
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }


FUNCTIONS = _discover_functions(models, plans, streaming)
JOBS = {name: function for name, function in FUNCTIONS.items() if name in DEFINITIONS}

# The output schema that downstream consumers of each job depend on.
_EXPECTED_COLUMN_LINES = (
    Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)
EXPECTED_COLUMNS = dict(line.split(": ") for line in _EXPECTED_COLUMN_LINES)


@pytest.mark.parametrize("name", sorted(EXPECTED_COLUMNS.keys() - JOBS.keys()))
def test_jobs_without_sql_definition_match_expected_schema(spark, empty_dir, name):
    assert (
        FUNCTIONS[name](spark, empty_dir).dtypes
        == empty(spark, EXPECTED_COLUMNS[name]).dtypes
    )
