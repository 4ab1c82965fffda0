"""Tests for physical plan structure, including the plans of a query's intermediate staged tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from metrolens.operators.relational import join_lookup
from metrolens.plans.catalog import discover_queries


@pytest.fixture
def plans_of(spark, sample_data, monkeypatch, capsys):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **options):
        writer._df.explain("formatted")
        original_write(writer, *args, **options)

    def capture_plans(name: str, scale: str = "sf0.001") -> str:
        discover_queries()[name](spark, str(sample_data / scale)).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plans


def extract_operators(plans: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plans, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    ["ward_energy_summary", "aqi_emergency", "traffic_gridlock", "gridlock_episodes"],
)
def test_query_uses_single_shuffle(plans_of, name):
    assert extract_operators(plans_of(name, "sf0.1")).count("Exchange") == 1


def test_route_enrichment_broadcasts_small_route_table_without_shuffle(plans_of):
    final_operators = extract_operators(
        plans_of("route_enrichment").rpartition("== Physical Plan ==")[2]
    )
    assert "BroadcastHashJoin" in final_operators and "Exchange" not in final_operators


@pytest.mark.parametrize(
    "name", ["accident_replay", "bus_stop_discovery", "route_shape_inference"]
)
def test_spatial_grid_joins_use_sort_merge_join(plans_of, name):
    joins = re.findall(r"^\(\d+\) (\w+)\nLeft keys.*cube", plans_of(name), re.MULTILINE)
    assert set(joins) == {"SortMergeJoin"}


def test_route_shape_inference_shuffles_pings_once_and_never_by_seq(plans_of):
    plans = plans_of("route_shape_inference")
    assert (
        len(re.findall(r"^\(\d+\) Exchange\nInput.*event_time", plans, re.MULTILINE))
        == 1
    )
    assert "hashpartitioning(seq" not in plans and "Expand" not in extract_operators(
        plans
    )


def test_join_lookup_splits_skewed_key_when_lookup_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    pings_df = session.range(0, 300_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 5000) AS route"
    )
    joined_df = join_lookup(
        pings_df, session.range(5000).selectExpr("id AS route", "-id AS value"), "route"
    )
    assignments_pdf = (
        joined_df.selectExpr("*", "spark_partition_id() AS task").toArrow().to_pandas()
    )
    assert (
        assignments_pdf.task[assignments_pdf.route == 0].value_counts().max()
        < 300_000 / 3 / 4
    )
