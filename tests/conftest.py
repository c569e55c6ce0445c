import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hearthmill import cli
from hearthmill.distributed.lookups import create_local_dataframe
from hearthmill.plans.outputs import OutputFolder
from hearthmill.queries import load_duckdb_sql, discover_queries
from hearthmill.queries.inputs import QueryInputs
from hearthmill.session import build_session
from hearthmill.sources.catalog import SCHEMAS
from tests.comparing import connect_duckdb
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset so that tests fail if a result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(data_root, tmp_path_factory) -> str:
    """Return a directory of the sf0.01 tables with handwritten edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS.get(name, []), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def small_folder(data_root, tmp_path_factory):
    """Return a factory for sf0.001 data directories. Each keyword overrides a table with rows or a transform function."""

    def create_data_dir(**overrides) -> str:
        data_dir = tmp_path_factory.mktemp("small")
        for name in SCHEMAS:
            table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
            override = overrides.get(name, lambda original: original)
            updated_table = (
                override(table)
                if callable(override)
                else pa.Table.from_pylist(override, table.schema)
            )
            pq.write_table(updated_table, data_dir / f"{name}.parquet")
        return str(data_dir)

    return create_data_dir


@pytest.fixture(scope="session")
def rows_of(spark):
    """Return a factory that builds a DataFrame from dicts using an input table's schema. Omitted columns are null."""

    def create_df(table: str, records: list[dict]):
        columns = [field.split()[0].strip("`") for field in SCHEMAS[table].split(", ")]
        return create_local_dataframe(
            spark,
            [[record.get(name) for name in columns] for record in records],
            SCHEMAS[table],
        )

    return create_df


@pytest.fixture(scope="session")
def result(spark, folder):
    """Return a function that runs a named query on `folder` and returns a pandas DataFrame, cached per session."""
    return cache(
        lambda name: discover_queries()[name](spark, folder).toArrow().to_pandas()
    )


@pytest.fixture(scope="session")
def by_sql(folder):
    """Return a function that loads a table from `folder`, or a named DuckDB query's result, as a pandas DataFrame."""
    connection = connect_duckdb(folder)
    return cache(
        lambda name: connection.sql(
            f"FROM {name}" if name in SCHEMAS else load_duckdb_sql(name)
        ).df()
    )


@pytest.fixture(scope="session")
def features(spark, folder):
    return QueryInputs(spark, folder).stored_features()


@pytest.fixture(scope="session")
def small_features(spark, data_root):
    return QueryInputs(spark, str(data_root / "sf0.001")).stored_features()


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def with_settings(spark):
    """Yield a function that sets Spark session configs, which are unset on teardown."""
    conf_keys = []

    def set_conf(settings: dict[str, str]) -> None:
        conf_keys.extend(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in conf_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(with_settings):
    """Disable AQE partition coalescing so that small shuffles span multiple partitions, as they would on a cluster."""
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a function that runs the CLI and returns its captured stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli
