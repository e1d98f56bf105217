"""Check that every query with a reference SQL statement returns exactly the same results."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_reference_sql, get_physical_plan
from tickbars.plans.slices import SAMPLE_FRACTION, SAMPLE_FRACTION_SETTING
from tickbars.queries import get_query_catalog, sql
from tickbars.session import session_setting

# Operators that are quadratic in the row count or call Python for each row.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def check_query(spark, name: str, data_dir: str) -> None:
    result = get_query_catalog()[name](spark, data_dir)
    plan = get_physical_plan(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_matches_reference_sql(result, name, data_dir)


def run_checks_concurrently(
    request, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Run a class's selected checks in a thread pool, since one small query leaves most cores idle."""
    tests = (test for test in request.session.items if test.cls is request.cls)
    query_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(check, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


class TestOnRecordedData:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, data_dir):
        with session_setting(spark, SAMPLE_FRACTION_SETTING, str(SAMPLE_FRACTION)):
            yield from run_checks_concurrently(
                request, lambda name: check_query(spark, name, data_dir)
            )

    @pytest.mark.parametrize("name", sql.list_sql_queries())
    def test_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestOnAwkwardDataWithSaltedJoins:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, awkward_dir):
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            yield from run_checks_concurrently(
                request, lambda name: check_query(spark, name, awkward_dir)
            )

    @pytest.mark.parametrize("name", sql.list_sql_queries())
    def test_matches_reference_sql(self, checks, name):
        checks[name].result()


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, empty_dir):
        def check(name: str) -> None:
            if name in sql.list_sql_queries():
                check_query(spark, name, empty_dir)
            else:
                assert get_query_catalog()[name](spark, empty_dir).collect() == []

        yield from run_checks_concurrently(request, check)

    @pytest.mark.parametrize("name", get_query_catalog())
    def test_matches_reference_sql_or_returns_no_rows(self, checks, name):
        checks[name].result()
