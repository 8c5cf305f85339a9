import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from hazecast.cli import discover_jobs
from hazecast.runtime import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with DST and a half-hour offset to expose time-zone-dependent arithmetic."""
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("hazecast tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}/.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="module")
def job_results(request, spark):
    """Yield a future for each selected test in the module, keyed by its `name` (job) and `tables` parameters.

    Small jobs are dominated by single-threaded query planning, so they are submitted up front and run concurrently.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        case["tables"]: request.getfixturevalue(case["tables"]) for case in cases
    }

    def run_job(name: str, tables: str) -> pa.Table:
        return discover_jobs()[name](spark, data_dirs[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)
