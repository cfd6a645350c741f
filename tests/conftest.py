"""Shared fixtures."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse import get_session
from tallyhouse.session import temporary_settings
from tests import shops
from tests.support import CLUSTER_LIKE_CONF, sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving, which must not affect results."""
    session = get_session(
        {
            "spark.master": "local[4]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            # The tests run thousands of tiny stages, so UI tracking overhead dominates run time.
            "spark.sql.ui.retainedExecutions": "1",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    with temporary_settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def small_shop() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return shops.write_dataset(
        tmp_path_factory.mktemp("awkward"), *shops.generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory, small_shop) -> str:
    return shops.write_empty_copy(small_shop, tmp_path_factory.mktemp("empty"))
