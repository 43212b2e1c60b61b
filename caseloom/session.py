"""SparkSession setup and helpers for shared scratch space, code distribution and concurrent jobs."""

import io
import logging
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseloom.sources import filesystem

log = logging.getLogger(__name__)

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM won't JIT-compile methods over 8000 bytes, so skip whole-stage codegen for such stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 12

_lock = threading.RLock()
_scratch_roots: dict[tuple[str, str], str] = {}
_shipped_app_ids: set[str] = set()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("caseloom").config(
        map=SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting it as the checkpoint directory if unset.

    On a cluster, it must be configured through ``spark.checkpoint.dir``. Only local mode, which
    runs on a single machine, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="caseloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch root under the shared directory. It is deleted on exit."""
    key = spark.sparkContext.applicationId, get_shared_dir(spark)
    with _lock:
        if key not in _scratch_roots:
            _scratch_roots[key] = filesystem.create_temp_dir(
                spark, f"{key[1]}/caseloom"
            )
        return _scratch_roots[key]


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the scratch space."""
    return (
        f"{_scope_folder.get() or get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Results must be written elsewhere."""
    with filesystem.temporary_folder(spark, get_scratch_root(spark)) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path under the shared directory."""
    output_path = (
        output_dir or f"{get_shared_dir(spark)}/caseloom/output-{uuid.uuid4().hex}"
    )
    log.info("Results go to %s", output_path)
    return output_path


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, avoiding recomputation on reuse.

    Unlike a cache, the table survives executor loss and gives downstream queries column pruning
    and accurate size statistics for choosing join strategies.
    """
    path = path or new_scratch_dir(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    path = new_scratch_dir(spark, "table")
    with scratch_scope(spark):
        return materialize(build(), path)


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark workloads in a thread pool and return their results in input order."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _lock:
        package_dir = Path(__file__).parent
        imported_from_archive = not package_dir.is_dir()
        if imported_from_archive or sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = f"{get_scratch_root(spark)}/code-{uuid.uuid4().hex}.zip"
        filesystem.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(filesystem.qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)
