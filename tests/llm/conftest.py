"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from hustings.llm import placement


@pytest.fixture
def corpus_dir(sample_dirs) -> str:
    return str(sample_dirs / "sf0.01")


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable size-based broadcast joins for the duration of a test."""
    monkeypatch.setattr(placement, "BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
