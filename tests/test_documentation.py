"""Check that the documentation lists every job and query."""

from pathlib import Path

from matchform.cli import JOBS
from matchform.queries.catalog import get_all_queries

ROOT = Path(__file__).parents[1]


def test_readme_lists_every_job():
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [job for job in JOBS if f"`{job}`" not in readme] == []


def test_every_query_is_listed_with_its_description():
    query_docs = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    for name, query in get_all_queries().items():
        assert f"`{name}`" in query_docs
        assert query.__doc__.splitlines()[0] in query_docs
