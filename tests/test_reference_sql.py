"""Every job that has DuckDB reference SQL must return exactly its rows."""

import importlib

import pytest

from tests.compare import diff, duck

MODULES = ["sightings", "batches", "running", "history", "feed", "pages", "tables", "trends", "activity", "vocabulary"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"repopulse.plans.{m}")
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_") and hasattr(mod, name[:-4].lower()):
                out.append(pytest.param(mod, name[:-4].lower(), getattr(mod, name), id=name[:-4].lower()))
    return out


@pytest.mark.parametrize("mod,query,sql", _cases())
def test_matches_reference_on_odd_rows(spark, odd_dir, mod, query, sql):
    assert diff(getattr(mod, query)(spark, odd_dir), duck(odd_dir), sql) == ""


@pytest.mark.parametrize("query", ["first_seen", "batch_star_stats", "top_words", "language_summary"])
def test_matches_reference_at_smallest_scale(spark, small_dir, query):
    case = next(c for c in _cases() if c.id == query)
    mod, name, sql = case.values
    assert diff(getattr(mod, name)(spark, small_dir), duck(small_dir), sql) == ""
