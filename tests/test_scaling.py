"""Tests for physical plan properties that affect scalability but not query results."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from binatlas import scratch
from binatlas.plans import catalog, community, metrics
from binatlas.primitives.joins import with_group_aggregates
from binatlas.session import run_in_parallel
from tests.helpers import get_executed_plan, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_with_group_aggregates_uses_skew_join_for_hot_key(spark):
    df = spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 9 = 0, id % 50, 0) AS key", "id"
    )
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, NO_BROADCAST_CONF | low_skew_threshold_conf):
        assert "skew=true" in get_executed_plan(
            with_group_aggregates(df, ["key"], total=F.sum("id"))
        )


def test_mag_table_uses_only_aggregates_and_equi_joins_over_two_pruned_scans(
    spark, awkward_dir
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(catalog.unfiltered_mag_table(spark, awkward_dir))
    assert not re.search(
        "Python|Arrow|Window|Broadcast|Cartesian|SinglePartition", plan
    )
    assert sorted(re.findall(r"ReadSchema: struct<(.*rname.*)>", plan)) == [
        "rname:string,endpos:string",
        "sample_id:string,rname:string,numreads:string",
    ]


def test_per_sample_coverage_is_shuffled_once(spark, awkward_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(metrics.reads_per_bin(spark, awkward_dir))
    # Expect two exchanges above the coverage scan: rows for the join, then only sums per sample and bin.
    plan_above_scan = plan[
        : plan.index("struct<sample_id:string,rname:string,numreads:string>")
    ]
    agg_keys, join_keys = re.findall(
        r"Exchange hashpartitioning\((.*)", plan_above_scan
    )
    assert (
        "contig" in join_keys
        and "sample_id" not in join_keys
        and "contig" not in agg_keys
    )


@pytest.mark.parametrize(
    "query",
    [
        metrics.abundance_per_sample,
        community.alpha_diversity,
        community.top_mags_per_sample,
        community.core_genera,
        community.species_accumulation,
    ],
)
def test_coverage_is_scanned_once_when_reused(spark, awkward_dir, query):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(query(spark, awkward_dir))
    assert len(re.findall("ReadSchema: .*numreads", plan)) == 1


def test_top_mags_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(community.top_mags_per_sample(spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert spark.conf.get("spark.checkpoint.dir") in materialized_df.inputFiles()[0]


def test_scope_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.Scope(spark) as scope:
        (inner_df,) = run_in_parallel(
            spark, lambda: scratch.materialize(spark.range(2))
        )
        inner_file = Path(inner_df.inputFiles()[0].removeprefix("file:"))
        retained_df = scope.keep(inner_df)
        assert inner_file.exists()
    assert not inner_file.exists() and (outer_df.count(), retained_df.count()) == (1, 2)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)
