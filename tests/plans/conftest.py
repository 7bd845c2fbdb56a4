"""Fixtures that run plans against three datasets: sample, edge-case ("awkward") and empty.

A test selects a plan with the ``plan`` parameter and receives its output through the ``result`` fixture.
Query planning dominates the runtime of small jobs, so the plans required by the selected tests are
submitted up front and run concurrently.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from rowtide.plans.index import all_plans
from tests.support.awkward import generate_edge_case_tables, write_tables
from tests.support.duck import DuckDBTables
from tests.support.sessions import LARGE_DATA_CONF, create_isolated_session

_MAX_CONCURRENT_PLANS = 6
_SPARK_CONF_BY_DATASET = {
    "awkward": {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "Asia/Kathmandu"}
}


@pytest.fixture(params=["awkward", "sf0.001", "empty"])
def data_set(request: pytest.FixtureRequest) -> str:
    return request.param


@pytest.fixture(scope="package")
def folders(
    spark: SparkSession, samples: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, Path]:
    return {
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
        **{
            scale_factor: samples / scale_factor
            for scale_factor in ("sf0.001", "sf0.01", "sf0.1")
        },
    }


@pytest.fixture(scope="package")
def runs(
    request: pytest.FixtureRequest, spark: SparkSession, folders: dict[str, Path]
) -> Iterator[dict[tuple[str, str], Future]]:
    def run_plan(plan: str, data_set: str) -> pa.Table:
        return all_plans()[plan](
            create_isolated_session(spark, _SPARK_CONF_BY_DATASET.get(data_set, {})),
            str(folders[data_set]),
        ).toArrow()

    # A session's first foreachBatch call initializes its callbacks. That is not thread-safe, so do it up front.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    test_params = (
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    )
    required_runs = dict.fromkeys(
        (params["plan"], params["data_set"]) for params in test_params
    )
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_PLANS)
    yield {run_key: pool.submit(run_plan, *run_key) for run_key in required_runs}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(runs: dict[tuple[str, str], Future], plan: str, data_set: str) -> pa.Table:
    return runs[plan, data_set].result()


@pytest.fixture(scope="package")
def opened(folders: dict[str, Path]) -> dict[str, DuckDBTables]:
    return {name: DuckDBTables(data_dir) for name, data_dir in folders.items()}


@pytest.fixture
def tables(opened: dict[str, DuckDBTables], data_set: str) -> DuckDBTables:
    return opened[data_set]
