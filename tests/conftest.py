import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from marginbook.jobs import JOBS
from marginbook.session import build_session, using_settings
from marginbook.sources import files

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        "marginbook tests",
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def results(request, spark, tables_dir):
    """Run the module's parametrized jobs on ``tables_dir`` and yield their futures by job name.

    Query planning dominates the runtime on small tables, so several jobs run concurrently.
    """
    tests = [test for test in request.session.items if test.path == request.path]
    job_names = [
        test.callspec.params["name"] for test in tests if "results" in test.fixturenames
    ]

    def run_job(name):
        return JOBS[name](spark, tables_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(using_settings(spark, settings))


@pytest.fixture
def interrupt(monkeypatch):
    """Run a job with a simulated crash just before or just after a table commit."""

    def run_with_failure(job, table, change=1, after=False):
        original_create_text = files.create_text

        def fail_at_commit_marker(spark, path, text):
            should_fail = path.endswith(f"/{table}/markers/{change}.json")
            if after or not should_fail:
                original_create_text(spark, path, text)
            if should_fail:
                raise RuntimeError("simulated stop")

        with monkeypatch.context() as patch:
            patch.setattr(files, "create_text", fail_at_commit_marker)
            with pytest.raises(Exception, match="simulated stop"):
                job()

    return run_with_failure
