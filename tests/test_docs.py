"""Tests that the query guide documents every query."""

from pathlib import Path

from fleetlens.plans.catalog import all_plans


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_plans() if f"`{name}`" not in guide] == []
