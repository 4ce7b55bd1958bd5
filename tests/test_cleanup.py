"""Test that long-running jobs release memory retained by completed queries."""

from __future__ import annotations

import threading
import time

import pytest

from hustings import cleanup
from hustings.config import ReportRules, Scope
from hustings.jobs import cycle
from hustings.sources.tables import TableFolder
from tests.rows import NOW, day

RULES = ReportRules(as_of=day("12-12"))


@pytest.fixture(autouse=True)
def short_interval(monkeypatch) -> None:
    monkeypatch.setattr(cleanup, "CLEANUP_SECONDS", 0.01)


def count_cleanup_threads() -> int:
    return sum(thread.name == "hustings-cleanup" for thread in threading.enumerate())


def test_scoped_cycle_collects_old_generation_garbage_during_stage(
    spark, warehouse, empty_dir, monkeypatch
):
    jvm_object = spark._jvm.java.lang.Object()
    weak_ref = spark._jvm.java.lang.ref.WeakReference(jvm_object)
    # Promote the object to the old generation so that the JVM's frequent minor GCs don't collect it.
    spark._jvm.java.lang.System.gc()
    spark.sparkContext._gateway.detach(jvm_object)

    def wait_for_gc(*_):
        deadline = time.monotonic() + 60
        while not weak_ref.refersTo(None) and time.monotonic() < deadline:
            time.sleep(0.05)
        raise InterruptedError("freed" if weak_ref.refersTo(None) else "kept")

    monkeypatch.setattr(cycle, "ingest_batch", wait_for_gc)
    with pytest.raises(InterruptedError, match="freed"):
        cycle.run_cycle(warehouse, TableFolder(spark, empty_dir), RULES, NOW, Scope())
    assert count_cleanup_threads() == 0


@pytest.mark.parametrize(
    ("command", "said"),
    [
        (cleanup._TRIM_COMMAND, "trimmed the native heap"),
        ("noSuchCommand", "cannot trim"),
    ],
)
def test_trims_native_heap_if_jvm_supports_command(
    spark, monkeypatch, caplog, command, said
):
    monkeypatch.setattr(cleanup, "_TRIM_COMMAND", command)
    with caplog.at_level("DEBUG", cleanup.logger.name):
        cleanup.release_memory(spark)
    assert said in caplog.text


def test_slow_cleanup_backs_off(spark, monkeypatch):
    calls, called = [], threading.Event()

    def slow_release(_):
        time.sleep(0.2)
        calls.append(True)
        called.set()

    monkeypatch.setattr(cleanup, "release_memory", slow_release)
    with cleanup.regular_cleanup(spark):
        assert called.wait(30)
        time.sleep(0.3)
    assert len(calls) == 1


def test_nested_contexts_share_one_cleanup_thread(spark):
    with cleanup.regular_cleanup(spark):
        for _ in range(2):
            with cleanup.regular_cleanup(spark):
                assert count_cleanup_threads() == 1
            assert count_cleanup_threads() == 1
    assert count_cleanup_threads() == 0
    with cleanup.regular_cleanup(spark):
        assert count_cleanup_threads() == 1
