"""Check that every query with a reference SQL statement matches DuckDB's result for that statement.

Each query runs on the stored tables with default settings, and on edge-case tables with an unusual
time zone and settings that force the distributed code paths.
"""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugeline import queries
from tests.comparing import assert_matches_sql
from tests.layouts import DISTRIBUTED_LAYOUT


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = vars(importlib.import_module(module_info.name))
        for name, statement in members.items():
            if name.endswith("_SQL"):
                query = members[name.removesuffix("_SQL").lower()]
                yield pytest.param(query, statement, id=query.__name__)


@pytest.fixture(scope="module")
def comparisons(request, spark, stored_tables, awkward_tables):
    """Yield a future per selected test. They run concurrently because one small query leaves cores idle."""
    cases = {
        "stored": (stored_tables, {}),
        "awkward": (
            awkward_tables,
            {**DISTRIBUTED_LAYOUT, "spark.sql.session.timeZone": "Asia/Kathmandu"},
        ),
    }

    def compare(tables, query, statement) -> int:
        (data_dir, settings), session = cases[tables], spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return assert_matches_sql(query(session, data_dir), statement, data_dir)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["stored", "awkward"])
@pytest.mark.parametrize(("query", "statement"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(request, comparisons, tables, query, statement):
    assert comparisons[request.node.name].result() > 0
