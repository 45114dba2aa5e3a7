import os
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from gamesift.plans.index import discover_queries
from gamesift.session import build_session
from gamesift.sources.inputs import Inputs
from gamesift.sources.tables import Table
from gamesift.sources.warehouse import Warehouse
from tests.builders import collect_tuples, write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
        # On a local filesystem, the default manager spawns a process for every checkpoint file.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_inputs(spark, tmp_path_factory):
    """Return a factory that writes the given rows as raw input tables, leaving all other tables empty."""
    return lambda **tables: Inputs(
        spark, write_tables(tmp_path_factory.mktemp("inputs"), **tables)
    )


@pytest.fixture
def result(spark, make_inputs):
    """Return a function that runs a query on the given tables and collects the selected columns (all by default)."""
    return lambda query, *columns, **tables: collect_tuples(
        discover_queries()[query](spark, make_inputs(**tables).data_dir), *columns
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def stop_writing():
    """Return a context manager that injects a failure into a table's final write step and expects the job to fail."""

    @contextmanager
    def inject_write_failure(table_name: str):
        def with_failure(method):
            def write(table: Table, *args):
                if table.path.endswith(f"/{table_name}"):
                    raise OSError("stopped for the test")
                return method(table, *args)

            return write

        patcher = patch.multiple(
            Table,
            _publish=with_failure(Table._publish),
            append=with_failure(Table.append),
        )
        with patcher, pytest.raises(Exception, match="stopped for the test"):
            yield

    return inject_write_failure
