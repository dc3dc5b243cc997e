import os
import sys
import tempfile
import time

os.environ["TZ"] = "UTC"
time.tzset()

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from ledgerflow.session import build_session
    scratch = tempfile.mkdtemp(prefix="ledgerflow-tests-")
    s = build_session("ledgerflow-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": scratch,
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def planted_dir(spark, tmp_path_factory):
    from tests import builders
    folder = str(tmp_path_factory.mktemp("planted"))
    return builders.write_tables(spark, folder, messages=builders.planted_messages())
