"""Check jobs against their reference SQL, including on edge-case rows and after a failure."""

import inspect
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from millrace.locations import Location
from millrace.plans.catalog import JOBS
from millrace.plans.specifications import load_specifications
from tests.comparing import assert_matches_sql
from tests.odd_logs import generate_edge_case_rows, write_logs

SQL_BY_JOB = load_specifications()
STREAMING_JOBS = [
    name for name in SQL_BY_JOB if "feed" in inspect.signature(JOBS[name]).parameters
]
TEXT_FILE_JOBS = {"word_count", "csv_table_query", "landing_files_report"}


@contextmanager
def failure_in_second_batch():
    """Inject a stream failure right after the second micro-batch commits its first table."""
    original_commit = Location.commit

    def commit_and_fail(location, name, write_fn):
        committed = original_commit(location, name, write_fn)
        if name == "batch=1":
            raise OSError("lost the cluster")
        return committed

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "commit", commit_and_fail)
        with pytest.raises(StreamingQueryException, match="lost the cluster"):
            yield


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_sql_on_sample_logs(spark, data_dir, name):
    input_dir = str(data_dir / "sf0.001")
    assert_matches_sql(JOBS[name](spark, input_dir), SQL_BY_JOB[name], input_dir)


@pytest.mark.parametrize(
    "name", [name for name in SQL_BY_JOB if name not in STREAMING_JOBS]
)
def test_batch_job_matches_sql_on_edge_case_logs(spark, odd_dir, sliced, name):
    assert assert_matches_sql(JOBS[name](spark, odd_dir), SQL_BY_JOB[name], odd_dir) > 0


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streaming_job_recovers_on_edge_case_logs(
    spark, odd_dir, sliced, tmp_path, name
):
    with failure_in_second_batch():
        JOBS[name](spark, odd_dir, str(tmp_path))
    assert (
        assert_matches_sql(
            JOBS[name](spark, odd_dir, str(tmp_path)), SQL_BY_JOB[name], odd_dir
        )
        > 0
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_logs(
        tmp_path_factory.mktemp("empty"),
        dict.fromkeys(generate_edge_case_rows(seed=1), []),
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() - TEXT_FILE_JOBS))
def test_job_handles_empty_logs(spark, empty_dir, name):
    result_df = JOBS[name](spark, empty_dir)
    if name in SQL_BY_JOB:
        assert_matches_sql(result_df, SQL_BY_JOB[name], empty_dir)
    else:
        assert result_df.isEmpty()
