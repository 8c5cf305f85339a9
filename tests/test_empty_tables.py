"""With registered models but no readings, every job runs and returns no rows unless its row count is fixed."""

import pytest

from hazecast.cli import discover_jobs
from hazecast.sources.schemas import SCHEMAS
from tests.support import write_input_table, read_records

REGISTRY_TABLES = (
    "model_versions",
    "model_artifacts",
    "sequence_artifacts",
    "metric_files",
)
REGISTRY_JOBS = (
    "union_metrics",
    "champion_per_horizon",
    "promote_champions",
    "production_models",
)
FIXED_ROW_COUNTS = {
    "column_profile": 17,
    "dataset_overview": 1,
    "fitted_scaling": 96,
    "training_serving_skew": 96,
}


@pytest.fixture(scope="module")
def empty_dir(odd_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS.keys() - {"features"}:
        write_input_table(
            data_dir,
            name,
            read_records(odd_dir, name) if name in REGISTRY_TABLES else [],
        )
    return str(data_dir)


@pytest.mark.parametrize("name", sorted(discover_jobs().keys() - REGISTRY_JOBS))
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_job_runs_on_empty_tables(job_results, name, tables):
    assert job_results[name, tables].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
