"""Workspace helpers: partition spreading and lineage cuts."""

from __future__ import annotations

import os

import pytest

from riskweave.plans.workspace import ROWS_PER_PARTITION, materialize, spread


def test_spread_depends_on_its_parameter_alone(spark):
    for before in (1, 6):
        rows = spark.range(100).repartition(before)
        assert spread(rows, 4).rdd.getNumPartitions() == 4
        assert spread(rows).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_spread_bounds_the_rows_of_a_partition(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    most = usual * ROWS_PER_PARTITION
    assert spread(spark.range(100), rows=most).rdd.getNumPartitions() == usual
    assert spread(spark.range(100), rows=most + 1).rdd.getNumPartitions() == usual + 1
    assert spread(spark.range(100), 4, rows=most + 1).rdd.getNumPartitions() == 4


def test_materialize_refuses_existing_path_unless_asked(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    assert materialize(spark.range(5), path).count() == 5
    with pytest.raises(Exception):
        materialize(spark.range(3), path)
    assert materialize(spark.range(3), path, overwrite=True).count() == 3
