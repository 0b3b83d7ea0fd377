"""Compare each query that has reference SQL against that SQL on typical, edge-case and empty tables."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import salesweave
from salesweave.statements import load_sql
from tests.support import assert_matches_sql


def _find_sql_backed_functions() -> list:
    """Return the functions that have a SQL file of the same name in their package's sql directory."""
    functions = []
    for module_info in pkgutil.walk_packages(salesweave.__path__, "salesweave."):
        module = importlib.import_module(module_info.name)
        for path in sorted(Path(module.__file__).parent.glob("sql/*.sql")):
            function = getattr(module, path.stem, None)
            if getattr(function, "__module__", None) == module.__name__:
                functions.append(function)
    return functions


SQL_BACKED_FUNCTIONS = _find_sql_backed_functions()


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since one query on such small tables leaves most cores idle."""

    def compare(query, data_dir):
        assert_matches_sql(query(spark, data_dir), load_sql(query.__name__), data_dir)

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    cases = [(params["query"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (query, tables): pool.submit(compare, query, request.getfixturevalue(tables))
        for query, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query", SQL_BACKED_FUNCTIONS, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
