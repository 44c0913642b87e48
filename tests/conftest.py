"""Shared fixtures: a local SparkSession and test data directories."""

import pytest

from orgweave.operators import (
    paths,
)
from orgweave.plans.profiling import sources
from orgweave.sources.tables import SCHEMAS, Tables
from tests.odd_tables import CONFIGURATION, odd_tables
from tests.support import local_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Directory of small edge-case tables, skewed so that one location has a third of the rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), odd_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Directory of tables that are empty except for the rules and the zip code directory."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, []) | CONFIGURATION
    )


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles run in multiple tasks, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
