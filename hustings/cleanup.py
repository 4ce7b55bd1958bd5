"""Periodic cleanup that limits driver JVM memory usage in long-running sessions.

Query planning and compilation leave memory that is freed but not returned to the OS: the heap stays
at its peak size, and the C allocator retains memory used by the JIT compiler. Over a cycle this
grows to several times the live data and counts against the container's memory limit. Spark's own
periodic GC runs every 30 minutes and cannot be reconfigured on a running session.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Event, Thread

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

CLEANUP_SECONDS = 10.0

# GC is slow on a large heap, so the interval grows to cap cleanup at this fraction of the run time.
MAX_TIME_SHARE = 0.04

_TRIM_COMMAND = "systemTrimNativeHeap"

_cleanup_active: ContextVar[bool] = ContextVar("regular_cleanup", default=False)


@contextmanager
def regular_cleanup(spark: SparkSession) -> Iterator[None]:
    """Call :func:`release_memory` about every :data:`CLEANUP_SECONDS` while the context is active.

    Nested contexts reuse the outer context's cleanup thread, so wrapping successive cycles also
    covers the work between them without adding overhead to each cycle.
    """
    if _cleanup_active.get():
        yield
        return
    stop_event = Event()

    def run_cleanup_loop() -> None:
        elapsed = 0.0
        while not stop_event.wait(max(CLEANUP_SECONDS, elapsed / MAX_TIME_SHARE)):
            start_time = time.monotonic()
            release_memory(spark)
            elapsed = time.monotonic() - start_time

    cleanup_thread = Thread(
        target=run_cleanup_loop, name="hustings-cleanup", daemon=True
    )
    cleanup_thread.start()
    token = _cleanup_active.set(True)
    try:
        yield
    finally:
        _cleanup_active.reset(token)
        stop_event.set()
        cleanup_thread.join()


def release_memory(spark: SparkSession) -> None:
    """Return unused JVM memory to the OS. GC also lets Spark drop unused broadcasts and shuffles."""
    spark._jvm.java.lang.System.gc()
    try:
        logger.debug(
            "trimmed the native heap: %s", _run_jvm_command(spark, _TRIM_COMMAND)
        )
    except Py4JJavaError:
        logger.debug("this JVM cannot trim its native heap")


def _run_jvm_command(spark: SparkSession, name: str) -> str:
    """Run a ``jcmd`` diagnostic command inside the driver JVM and return its output."""
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = name
    # Py4J cannot access the methods of the platform MBeanServer class, only those of its interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    return invoke_method.invoke(mbean_server, arguments)
