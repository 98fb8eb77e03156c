import os
from pathlib import Path

import pytest

from innledger.distributed.groups import TASK_ROWS_CONF
from innledger.session import build_session
from tests.support.datasets import Dataset
from tests.support.plans import PlanCheckedDataset
from tests.support.small_hotel import make_small_hotel
from tests.support.tangled_chain import generate_hotel_chain


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "2g",
        "spark.buffer.pageSize": "1m",
        # Results must not depend on the time zone, so use one with DST transitions at midnight.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """A session that forces large-table code paths on small data: no broadcasts, many partitions, tiny tasks."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_CONF, "30")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    return Dataset(spark, Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tangled(spark, tmp_path_factory):
    tables = generate_hotel_chain(seed=int(os.environ.get("TEST_SEED", 1)))
    return PlanCheckedDataset.write(spark, tmp_path_factory.mktemp("tangled"), tables)


@pytest.fixture(scope="session")
def cramped(cramped_spark, tangled):
    return Dataset(cramped_spark, tangled.path)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return Dataset.write(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data(request):
    """Return the dataset fixture named by the test's indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def hotel_with(spark, tmp_path_factory):
    """Return a factory that builds the small hotel dataset with extra rows."""
    return lambda **extra_rows: Dataset.write(
        spark, tmp_path_factory.mktemp("hotel"), make_small_hotel(**extra_rows)
    )


@pytest.fixture(scope="session")
def hotel(hotel_with):
    return hotel_with()
