"""Deterministic train/test splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEST_SPLIT_MODULUS = 5


def holdout_split(label_col: str, ad_id_col: str, unknown: str) -> Column:
    """Assign labelled rows to ``"train"`` or ``"test"``, and unlabelled rows to ``unknown``.

    Splitting by ad id keeps assignments stable across runs. All three groups get predictions.
    """
    return (
        F.when(F.isnull(label_col), unknown)
        .when(F.col(ad_id_col) % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
