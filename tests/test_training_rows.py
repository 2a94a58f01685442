"""How training rows are dealt out before forests are fitted."""

from __future__ import annotations

from datetime import date

import pytest

from riskweave.operators import training


class Fitted(Exception):
    """Ends a job where it would fit a forest."""


@pytest.fixture()
def fitted_partitions(monkeypatch) -> list[int]:
    """Partitions of the rows that a pipeline was to be fitted on."""
    seen = []

    class Pipeline:
        def fit(self, rows):
            seen.append(rows.rdd.getNumPartitions())
            raise Fitted

    monkeypatch.setattr(training, "risk_pipeline", lambda **_: (Pipeline(), None))
    return seen


def one_partition(spark):
    rows = [(i % 2, date(2020, 1, 1)) for i in range(20)]
    return spark.createDataFrame(rows, "is_fraud int, period_start date").coalesce(1)


def test_large_forests_are_fitted_one_at_a_time():
    assert training.fits_at_once(training.ROWS_FOR_PARALLEL_FITS, 4) == 4
    assert training.fits_at_once(training.ROWS_FOR_PARALLEL_FITS + 1, 4) == 1
