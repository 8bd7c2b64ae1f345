"""Test each built-in query on realistic, edge-case and empty data, against any reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from starsift.errors import MissingInputError
from starsift.queries.directory import discover_queries, get_reference_sql
from tests.compare import assert_matches_sql, executed_plan, rows

QUERIES = discover_queries()

# Edge-case data uses a time zone far from UTC and disables auto-broadcast, so joins shuffle as
# they would on large tables.
SETTINGS = {
    "small_data": {},
    "awkward_data": {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
    "empty_data": {},
}

# These queries raise MissingInputError when there are no input files.
FILE_BASED_QUERIES = {
    "ingest_review_files",
    "ingest_undeclared_fields",
    "read_review_csv",
    "analysis_from_csv_fallback",
}

# Physical plan nodes that do not scale to large tables or that run outside the JVM.
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "ExistingRDD",
)


def check(spark: SparkSession, name: str, data: str, folder: str) -> None:
    session = spark.newSession()
    for setting, value in SETTINGS[data].items():
        session.conf.set(setting, value)
    if data == "empty_data" and name in FILE_BASED_QUERIES:
        with pytest.raises(MissingInputError):
            QUERIES[name](session, folder)
        return

    result_df = QUERIES[name](session, folder)
    if reference_sql := get_reference_sql(QUERIES[name]):
        assert_matches_sql(result_df, reference_sql, folder)
    else:
        assert rows(result_df) or data == "empty_data"
    plan = executed_plan(result_df)
    assert [node for node in FORBIDDEN_PLAN_NODES if node in plan] == []


@pytest.fixture(scope="module")
def checks(request, spark) -> dict[tuple[str, str], Future]:
    """Run the selected checks concurrently, since small jobs mostly wait for the scheduler."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            check, spark, folder=request.getfixturevalue(case["data"]), **case
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SETTINGS)
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, data):
    checks[name, data].result()
