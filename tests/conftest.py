import os

import pytest
from pyspark.sql import DataFrameWriter

from guildbook.distributed.workspace import TASK_ROWS_SETTING
from guildbook.session import local_session
from tests.support.odd_rows import generate_edge_case_tables
from tests.support.tables import write_export


@pytest.fixture(scope="session")
def spark():
    session = local_session(
        4,
        {
            # Use a large, fractional UTC offset to check that no result depends on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "3",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_export():
    """Return the path to a realistic export with 100 users."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_export():
    """Return the path to an export large enough to evaluate estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory):
    """Write a small export with nulls, broken references, ties, redeliveries and edge-case text."""
    return write_export(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def export(tmp_path_factory):
    """Return a factory that writes the given rows as an export, leaving all other tables empty."""
    return lambda **tables: write_export(tmp_path_factory.mktemp("export"), tables)


@pytest.fixture
def late_broadcasts(spark):
    """Plan shuffle joins and let AQE convert them to broadcast joins, as it may on large input."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def limit_task_rows(spark):
    """Yield a setter for the per-task row limit, so small input can exercise large-input paths."""
    yield lambda max_rows: spark.conf.set(TASK_ROWS_SETTING, str(max_rows))
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written as Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return plans


@pytest.fixture
def written_inputs(monkeypatch):
    """Capture the name of each input file, once per Parquet write that reads it."""
    file_names = []
    original_write = DataFrameWriter.parquet

    def capture_inputs(writer, *args, **kwargs):
        file_names.extend([os.path.basename(file) for file in writer._df.inputFiles()])
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_inputs)
    return file_names
