"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import io
import os
import pickle
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import AbstractContextManager, contextmanager, redirect_stdout, suppress
from glob import glob
from unittest.mock import patch

import pytest
from pyspark import Broadcast, SparkContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from nearkin import build_session
from nearkin.settings import COMPONENTS, DEFAULT_STATE, Limit
from nearkin.sources.versions import VersionStore
from tests.awkward_site import write_edge_case_site
from tests.brute_force import LsaModel, SiteTables, load_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to catch jobs that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("nearkin-tests", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def unbroadcast(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(autouse=True)
def plain_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Reject broadcasts that need this package to unpickle. Test executors have it installed, but others may not."""
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc: SparkContext, value: object) -> Broadcast:
        if b"nearkin." in pickle.dumps(value):
            raise TypeError("a broadcast value refers to a class of this package")
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)


@pytest.fixture(scope="session")
def small_site() -> str:
    """Return a dataset path with a few thousand reviews, enough to exercise truncation, vocabulary pruning and training."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SITE") or "sf0.01"
    )


@pytest.fixture(scope="session")
def site(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to the smallest dataset plus edge-case rows, or TEST_DATA_DIR/TEST_SITE if TEST_SITE is set."""
    if site_name := os.environ.get("TEST_SITE"):
        return os.path.join(os.environ["TEST_DATA_DIR"], site_name)
    folder = tmp_path_factory.mktemp("site")
    write_edge_case_site(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), folder)
    return str(folder)


@pytest.fixture
def set_limit(spark: SparkSession) -> Iterator[Callable[[Limit, int], None]]:
    """Lower a size limit for one test so that small inputs exercise the large-data code path."""
    overridden_keys = []

    def override_limit(limit: Limit, value: int) -> None:
        overridden_keys.append(limit.key)
        spark.conf.set(limit.key, str(value))

    yield override_limit
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def k() -> int:
    """Return a component count well below the matrix rank for the site's largest state."""
    return COMPONENTS if os.environ.get("TEST_SITE") else 12


@pytest.fixture(scope="session")
def tables(site: str) -> SiteTables:
    return load_tables(site)


@pytest.fixture(scope="session")
def model(tables: SiteTables, k: int) -> LsaModel:
    """Return the brute-force LSA model for the default state."""
    return tables.model(DEFAULT_STATE, k)


@pytest.fixture
def all_plans(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[DataFrame], str]:
    """Provide a function that returns the physical plans of the test's actions and writes, then the given DataFrame's."""
    dataframe_cls = type(spark.range(0))
    plan_buffer = io.StringIO()
    stdout_lock = threading.Lock()

    def capture_plan(df: DataFrame) -> DataFrame:
        with stdout_lock, redirect_stdout(plan_buffer):
            df.explain("formatted")
        return df

    def with_plan_capture(action: Callable) -> Callable:
        return lambda df, *args: action(capture_plan(df), *args)

    for name in ("checkpoint", "collect", "count", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
        )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    return with_plan_capture(lambda _: plan_buffer.getvalue())


@pytest.fixture
def count_jobs(spark: SparkSession) -> Iterator[Callable[[Callable[[], object]], int]]:
    """Provide a function that counts the Spark jobs triggered by an action."""
    sc = spark.sparkContext

    def count(action: Callable[[], object]) -> int:
        sc.setJobGroup(group_id := uuid.uuid4().hex, "counted")
        action()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(group_id))

    yield count
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.fixture
def shuffled_bytes(spark: SparkSession) -> Callable[[Callable[[], object]], int]:
    """Measure an action's shuffle write size. Files are polled during the action because Spark soon deletes them."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    patterns = [f"{local_dir}/*/shuffle_*.data" for local_dir in local_dirs]

    def get_file_sizes() -> dict[str, int]:
        sizes = {}
        for path in (path for pattern in patterns for path in glob(pattern)):
            with suppress(FileNotFoundError):
                sizes[path] = os.path.getsize(path)
        return sizes

    def measure(action: Callable[[], object]) -> int:
        initial_sizes, observed_sizes = get_file_sizes(), {}
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(action)
            while wait([future], 0.2).not_done:
                observed_sizes |= get_file_sizes()
            future.result()
        return sum(
            size
            for path, size in (observed_sizes | get_file_sizes()).items()
            if path not in initial_sizes
        )

    return measure


@pytest.fixture
def stop_before_publishing() -> Callable[[str], AbstractContextManager[None]]:
    """Inject and expect a job failure after a version's tables are written but before its manifest is."""

    @contextmanager
    def inject_failure(failing_folder: str) -> Iterator[None]:
        write_manifest = VersionStore._write_manifest

        def write_or_fail(store: VersionStore, folder: str, content: str) -> None:
            if folder == failing_folder:
                raise InterruptedError("stopped by the test")
            write_manifest(store, folder, content)

        with patch.object(VersionStore, "_write_manifest", write_or_fail):
            with pytest.raises(
                (InterruptedError, StreamingQueryException), match="stopped by the test"
            ):
                yield

    return inject_failure
