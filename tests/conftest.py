import io
import os
from types import FunctionType

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer

from tests import awkward_tables, made_up
from tillbook.session import build_session
from tillbook.sources.store import Archive
from tillbook.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Keep the small test tables in multiple partitions, as large tables would be.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def task_code_travels_with_its_job():
    """Fail any job whose Python tasks would import this package, since it may not be installed on executors."""

    class ImportCheckingPickler(cloudpickle.Pickler):
        def reducer_override(self, value):
            reduced = super().reducer_override(value)
            if reduced is NotImplemented and isinstance(value, (type, FunctionType)):
                assert not value.__module__.startswith(
                    "tillbook"
                ), f"{value} would be imported by a task"
            return reduced

    def dumps(serializer, value) -> bytes:
        ImportCheckingPickler(buffer := io.BytesIO()).dump(value)
        return buffer.getvalue()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", dumps)
        yield


@pytest.fixture
def configure(spark):
    """Return a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def table(spark):
    """Return a factory that builds an exported table from rows specifying only the columns relevant to the test."""
    return lambda name, *rows: spark.createDataFrame(
        made_up.make_arrow_table(name, rows), SCHEMAS[name]
    )


@pytest.fixture
def answer_to(spark, tmp_path):
    """Return a function that runs a query on the given table rows and returns the result sorted with nulls last."""

    def run_query(query, **rows_by_table) -> list:
        result_rows = query(
            spark, made_up.write_tables(tmp_path / "exports", **rows_by_table)
        ).collect()
        return sorted(
            result_rows, key=lambda row: [(value is None, value) for value in row]
        )

    return run_query


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, str(tmp_path / "archive"))
