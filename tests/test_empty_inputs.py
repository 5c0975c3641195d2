import pytest

from marginbook.jobs import JOBS
from tests.support import write_tables


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("name", JOBS)
def test_empty_inputs_produce_empty_result(results, name):
    assert results[name].result().num_rows == 0
