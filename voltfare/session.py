"""SparkSession setup and concurrent job execution."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Boosting allocates millions of short-lived objects, which suit a small young generation.
# Wide schemas generate large methods, which the JIT compiler skips by default.
_JVM_OPTIONS = "-XX:+UseParallelGC -XX:NewRatio=8 -XX:+UseTransparentHugePages -XX:-DontCompileHugeMethods"
# These settings reduce runtime and scratch storage without affecting results.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Only takes effect when Python launches the JVM.
    "spark.driver.extraJavaOptions": _JVM_OPTIONS,
}
SINGLE_MACHINE_CONF = {
    # The default page size scales with the heap, so every short task would have to zero large memory pages.
    "spark.buffer.pageSize": "4m",
    # Every stage broadcasts its task binary. Without network transfer, compression and checksums only add overhead.
    "spark.broadcast.blockSize": "256k",
    "spark.broadcast.checksum": "false",
    "spark.broadcast.compress": "false",
    "spark.shuffle.checksum.enabled": "false",
}
MAX_CONCURRENT_JOBS = 12


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended config. If ``master`` is omitted, spark-submit sets it."""
    local_conf = (
        SINGLE_MACHINE_CONF if (master or "").partition("[")[0] == "local" else {}
    )
    builder = SparkSession.builder.appName("voltfare").config(
        map={**RECOMMENDED_CONF, **local_conf, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return a task count that fully utilizes the cluster, regardless of data size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_together(
    spark: SparkSession,
    jobs: Sequence[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Iterative jobs such as model fits leave most executors idle between their short stages, so running them
    concurrently improves utilization. Each job inherits the caller's job group, so cancelling it cancels them all.
    """
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
