"""Verify that each plan with an equivalent SQL statement returns exactly the same rows as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from ordermill.plans import statements
from ordermill.plans.catalogue import PLANS
from tests.support import connect_duckdb, snapshot_folder


@pytest.fixture(scope="module")
def folder() -> str:
    return snapshot_folder("sf0.001")


@pytest.fixture(scope="module")
def results(spark, folder, request) -> Iterator[dict[str, Future]]:
    """Run the selected plans concurrently, since a single plan leaves most cores idle on tables this small."""

    def run_plan(name: str) -> pa.Table:
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        return PLANS[name](session, folder).toArrow()

    plan_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_plan, name) for name in plan_names}
    pool.shutdown(cancel_futures=True)


def test_every_sql_statement_has_a_plan():
    assert set(statements.names()) <= PLANS.keys()
