from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from kinscore.sources.warehouse import Warehouse
from tests.support import data_dir, create_local_session
from tests.warehouses import generate_edge_case_tables, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_local_session(str(tmp_path_factory.mktemp("spark")))


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    return {
        "sample": data_dir("sf0.01"),
        "large sample": data_dir("sf0.1"),
        "odd": write_warehouse(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
        ),
        "empty": write_warehouse(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins to simulate large inputs."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def warehouse_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Warehouse]:
    """Return a factory that builds a warehouse from rows per table, defaulting to one store and one coffee product."""
    coffee = {
        "product_id": 1,
        "cat_l0": "Drinks",
        "cat_l1": "Hot drinks",
        "cat_l2": "Coffee",
        "brand": "Zorvelle",
    }
    defaults = {
        "stores": [{"store_id": 1, "store_format": "MD", "region": "North"}],
        "products": [coffee],
    }

    def build(**tables: list[dict]) -> Warehouse:
        return Warehouse.from_folder(
            spark,
            write_warehouse(tmp_path_factory.mktemp("tables"), {**defaults, **tables}),
        )

    return build


@pytest.fixture(scope="module")
def started_queries(
    request: pytest.FixtureRequest, spark: SparkSession, folders: dict[str, str]
) -> Iterator[dict]:
    """Run the queries for the module's selected tests concurrently, since small queries leave most cores idle."""

    def run_query(query: Callable, source: str) -> pa.Table:
        return query(spark, folders[source]).toArrow()

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (test.callspec.params["query"], test.callspec.params["source"])
        for test in tests
    )
    pool = ThreadPoolExecutor(8)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries: dict, query: Callable, source: str) -> pa.Table:
    """Return the result of the test's ``query`` on the warehouse named by its ``source`` parameter."""
    return started_queries[query, source].result()
