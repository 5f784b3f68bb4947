"""Compare each query with its SQL definition on realistic, messy and empty feeds."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchform.queries import definitions
from matchform.queries.catalog import get_all_queries
from tests.support.compare import assert_same_rows, defined

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if definitions.exists(name)]

# Reports that return a fixed number of rows even on empty input.
EMPTY_INPUT_ROW_COUNTS = {"approx_player_coverage": 1, "feature_inflation": 6}


@pytest.fixture(scope="module")
def answers(request, spark, sample, messy, empty):
    """Start the selected tests' queries concurrently, since each alone leaves most cores idle."""
    folders = {"sample": sample, "messy": messy, "empty": empty}

    def run_query(name: str, feeds: str):
        return QUERIES[name](spark, folders[feeds]).toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["feeds"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(request, answers, name, feeds):
    expected = defined(name, request.getfixturevalue(feeds))
    actual = answers[name, feeds].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert feeds == "empty" or len(expected) > 0
