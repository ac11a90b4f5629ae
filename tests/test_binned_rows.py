"""Tests for worker overhead when computing histograms over binned rows."""

import gc

from starcast.operators import binned_rows
from starcast.shipping import ship_library


def test_worker_excludes_modules_from_gc_after_computing_histograms(spark):
    def is_module_scanned_by_gc(_):
        binned_rows._compute_histograms_by_model((1, 2), {}, {}, {})
        return any(obj is binned_rows for obj in gc.get_objects())

    ship_library(spark)
    assert spark.sparkContext.parallelize([0], 1).map(
        is_module_scanned_by_gc
    ).collect() == [False]
