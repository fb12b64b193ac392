"""Shared fixtures for the Spark session and test data directories."""

import pytest

from tests.odd_inputs.batches import AREAS, BATCH_TABLES, CODE_LISTS
from tests.odd_inputs.flat_files import FLAT_FILES
from tests.odd_inputs.json_files import JSON_FILES
from tests.odd_inputs.xml_files import XML_FILES
from tests.support import make_input_df, sample_data, write_data_dir
from wattloom.session import build_session
from wattloom.sinks.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        # Inputs are tiny, so favor fast JIT compilation over peak performance.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A fractional-hour UTC offset with DST exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return sample_data("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    file_tables = {
        "market_xml_files": XML_FILES,
        "market_json_files": JSON_FILES,
        "market_flat_files": FLAT_FILES,
    }
    tables = {"areas": AREAS, "code_lists": CODE_LISTS, **BATCH_TABLES, **file_tables}
    return write_data_dir(tmp_path_factory.mktemp("odd"), tables)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def areas(spark):
    return make_input_df(spark, "areas", AREAS)


@pytest.fixture
def code_lists(spark):
    return make_input_df(spark, "code_lists", CODE_LISTS)
