"""Run the corpus operator tests with production query execution settings."""

import pytest


@pytest.fixture(autouse=True)
def adaptive_plans(production_plans):
    """Enable adaptive query execution and whole-stage codegen for all tests in this directory."""
