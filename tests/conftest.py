import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from gaugeline.session import build_session, using_settings
from gaugeline.streaming import batches
from tests.layouts import SMALL_INPUT_LAYOUT, DISTRIBUTED_LAYOUT
from tests.made_up import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        # Tests are dominated by start-up rather than hot loops, so the optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def stored_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(using_settings(spark, settings))


@pytest.fixture
def spread_out(configure):
    configure(DISTRIBUTED_LAYOUT)


@pytest.fixture(
    params=[SMALL_INPUT_LAYOUT, DISTRIBUTED_LAYOUT], ids=["compact", "spread_out"]
)
def any_layout(request, configure):
    configure(request.param)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def held(monkeypatch) -> list[tuple[int, str]]:
    """Record the row count and analyzed plan of every DataFrame that a batch caches, in call order."""
    original_hold, calls = batches.Batch.hold, []

    def hold_and_record(batch, df):
        cached_df = original_hold(batch, df)
        calls.append(
            (cached_df.count(), df._jdf.queryExecution().analyzed().toString())
        )
        return cached_df

    monkeypatch.setattr(batches.Batch, "hold", hold_and_record)
    return calls


@pytest.fixture
def crashes(monkeypatch):
    """Fail the first batch after one of its writes, and the second after all of them."""
    original_run_together = batches.run_together
    attempts = []

    def run_with_failures(spark, writes):
        attempts.append(len(attempts))
        results = original_run_together(
            spark, writes[:1] if attempts[-1] == 0 else writes
        )
        if attempts[-1] in (0, 2):
            raise RuntimeError("made-up crash before the batch is committed")
        return results

    monkeypatch.setattr(batches, "run_together", run_with_failures)
    yield
    assert len(attempts) > 3
