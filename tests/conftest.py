import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests import shops
from tillroll.plans.outputs import Outputs
from tillroll.queries import churn, end_to_end, forecasts
from tillroll.session import build_session, temporary_settings


@pytest.fixture(scope="session")
def spark():
    """Use three shuffle partitions with AQE coalescing disabled, so even small inputs span multiple tasks."""
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample shops sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return shops.write_input_tables(
        tmp_path_factory.mktemp("awkward"), **shops.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return shops.write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def in_background(spark):
    """Run `func(session, *args)` in a thread with isolated config and temp views. Small jobs run well concurrently."""
    pool = ThreadPoolExecutor(7)
    yield lambda func, *args: pool.submit(func, spark.newSession(), *args)
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def full_fits(in_background, medium_shop, awkward_shop) -> dict[str, Future]:
    """Return futures, by name, for queries that train full tree ensembles. They are slow, so they run concurrently."""
    data_dir_by_query = {
        churn.churn_training: medium_shop,
        churn.churn_cross_validation: medium_shop,
        churn.churn_forward_backtest: medium_shop,
        end_to_end.end_to_end_run: medium_shop,
        forecasts.revenue_forecast_backtest: medium_shop,
        forecasts.product_boosted_forecast: medium_shop,
        forecasts.country_forecast_backtest: awkward_shop,
    }
    return {
        query.__name__: in_background(query, data_dir)
        for query, data_dir in data_dir_by_query.items()
    }


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "out"))


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))
