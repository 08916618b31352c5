"""The Spark session and the cluster services that every job relies on."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from posixpath import normpath
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from nightrate.sources.files import HadoopFiles

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
# The request streams remember every id, which outgrows the heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative fits run many short jobs, and these three trim the fixed cost of each.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    **_ROCKSDB_SETTINGS,
}

_setup_lock = threading.RLock()
_shipped_to: set[str] = set()


def build_session(master: str | None = None, settings: dict[str, str] | None = None):
    """Start or join a session with the settings that suit these jobs."""
    builder = SparkSession.builder.appName("nightrate").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_state_store(spark: SparkSession) -> None:
    """Give a session that was built elsewhere the same state store, unless it has chosen one."""
    for key, value in _ROCKSDB_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach."""
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        current = context.getCheckpointDir()
        if named and normpath(urlparse(named).path or "/") not in (current or ""):
            context.setCheckpointDir(named)
        elif current is None and context.master.startswith("local"):
            context.setCheckpointDir(tempfile.mkdtemp(prefix="nightrate-"))
        elif current is None:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        return context.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path in the shared folder."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    context = spark.sparkContext
    root = Path(__file__).parent
    with _setup_lock:
        # A package that is no folder was loaded from an archive that Spark already hands out.
        if context.applicationId in _shipped_to or not root.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in root.rglob("*.py"):
                archive.write(module, module.relative_to(root.parent))
        path = scratch_path(spark, "nightrate") + ".zip"
        HadoopFiles(spark).write_bytes(path, buffer.getvalue())
        context.addPyFile(path)
        _shipped_to.add(context.applicationId)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent chains of Spark jobs side by side and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [step.result() for step in running]


def computed_once(method: Callable[[Any], Any]) -> property:
    """A cached property that concurrent steps can share: latecomers wait for the first."""

    def get(owner):
        slots = owner.__dict__.setdefault("_computed", {})
        lock, result = slots.setdefault(method.__name__, (threading.Lock(), []))
        with lock:
            if not result:
                result.append(method(owner))
        return result[0]

    return property(get, doc=method.__doc__)
