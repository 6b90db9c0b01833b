"""Shared fixtures for Spark sessions and source tables."""

import pytest

from sunledger.session import build_session
from tests.sample_tables import GOLDEN_TABLES, make_edge_case_tables
from tests.support import shared_tables_path, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that plans small tables as large ones and varies settings that must not affect results.

    Automatic broadcast joins and partition coalescing are disabled, and hot key detection always runs.
    """
    session = spark.newSession()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.caseSensitive": "true",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.jsonGenerator.ignoreNullFields": "false",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def golden_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("golden"), GOLDEN_TABLES)


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("odd"), make_edge_case_tables(), files=2
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["given", "odd"])
def setting(request, spark, strained, odd_source):
    """Return (session, source): `spark` with the shared sf0.01 tables, or `strained` with the edge-case tables."""
    return (
        (spark, shared_tables_path("sf0.01"))
        if request.param == "given"
        else (strained, odd_source)
    )
