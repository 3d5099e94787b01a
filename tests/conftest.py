import os
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerlake.session import local_session
from ledgerlake.sources.rates import read_rates
from ledgerlake.storage.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a large UTC offset with DST to verify that results don't depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_tables(sample_root) -> str:
    """Return the path to a realistic ledger dataset of about 30,000 log rows."""
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def rates(spark):
    return read_rates(spark)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run_on(spark, tmp_path):
    """Run a predefined query on bronze rows and other input tables. USD defaults to 0.5 EUR."""

    def run_query(query, *bronze_rows, **tables):
        tables.setdefault("fx_rates", [("EUR", Decimal(1)), ("USD", Decimal("0.5"))])
        return query(
            spark,
            write_input_tables(tmp_path, bronze_transactions=bronze_rows, **tables),
        )

    return run_query


@pytest.fixture
def as_if_huge(spark):
    for name, value in LARGE_DATA_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_DATA_SETTINGS:
        spark.conf.unset(name)
