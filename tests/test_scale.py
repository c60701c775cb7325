"""Tests for the query plan properties that let the jobs scale on a large cluster."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.made_up import at, to_multiset, day, create_df
from wardhouse.marts.billing import billing_change_detection
from wardhouse.marts.fees.splits import compute_residual_fees
from wardhouse.marts.pharmacy.dispenses import build_dispense_headers
from wardhouse.operators.asof import asof_join
from wardhouse.operators.joins import having_key, lacking_key, lookup
from wardhouse.operators.ranking import get_first_per_key
from wardhouse.operators.sets import apply_to_distinct_rows
from wardhouse.plans.tables import Table
from wardhouse.sources.extracts import Extracts
from wardhouse.sources.schemas import (
    CATALOG_OBJECTS,
    PATIENT_RECORDS,
    PRESCRIPTIONS,
    SERVICE_ORDERS,
)
from wardhouse.storage.folders import spooled

NUM_ROWS = 120_000


@pytest.fixture
def cluster(spark):
    """Return a session that treats small data as large: no automatic broadcast joins and a 16 KB skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    return session


@pytest.fixture
def skewed(cluster):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return cluster.range(0, NUM_ROWS, numPartitions=8).selectExpr(
        "id", "id * (id % 2) AS k", "xxhash64(id) AS payload"
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_read_schemas(df):
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return " ".join(
        scans.apply(index).requiredSchema().catalogString()
        for index in range(scans.size())
    )


def max_partition_rows(df):
    """Return the row count of the largest partition."""
    partition_ids = df.select(
        F.spark_partition_id().alias("task"), "payload"
    ).toArrow()["task"]
    return max(entry["counts"].as_py() for entry in partition_ids.value_counts())


@pytest.mark.parametrize(
    ("join", "first_known"), [(lookup, 0), (having_key, 0), (lacking_key, 1)]
)
def test_join_with_deduplicated_table_splits_skewed_key(
    cluster, skewed, join, first_known
):
    lookup_df = get_first_per_key(
        cluster.range(first_known, 1000).selectExpr("id AS k", "1 AS v"), ["k"], ["v"]
    )
    windowed_df = get_first_per_key(
        join(skewed, lookup_df, ["k"]), ["k", "id"], ["payload"]
    )
    assert max_partition_rows(join(skewed, lookup_df, ["k"])) < NUM_ROWS / 6
    assert max_partition_rows(windowed_df) < NUM_ROWS / 6


def test_asof_join_splits_skewed_key_within_one_bucket(cluster, skewed):
    events_df = skewed.withColumn("t", F.expr("TIMESTAMP_NTZ '2024-03-01 12:00:00'"))
    history_df = cluster.range(100).selectExpr(
        "id % 10 AS k", "timestampadd(DAY, id, TIMESTAMP_NTZ '2024-01-01') AS since"
    )
    joined_df = asof_join(events_df, history_df, ["k"], "t", "since")
    assert max_partition_rows(joined_df) < NUM_ROWS / 6
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", get_executed_plan(joined_df)
    )


def test_deduplication_applies_partial_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(
        get_first_per_key(skewed, ["k"], ["id"])
    ).split("Exchange")[1]
    assert re.search("WindowGroupLimit .*Partial", pre_shuffle_plan)


def test_apply_to_distinct_rows_restores_duplicates_without_skew(skewed):
    df = skewed.select(F.least("k", F.lit(5)).alias("payload"))
    restored_df = apply_to_distinct_rows(
        df, lambda distinct_df: distinct_df.filter("payload != 3")
    )
    assert to_multiset(restored_df.groupBy("payload").count()) == to_multiset(
        [(0, NUM_ROWS // 2), (1, 1), (5, NUM_ROWS // 2 - 2)]
    )
    assert max_partition_rows(restored_df) < NUM_ROWS / 6


def count_shuffled_rows(df):
    """Execute the DataFrame and return the number of rows written by each shuffle."""
    df.toArrow()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().finalPhysicalPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        nodes += [node.plan()] if node.nodeName().endswith("QueryStage") else children
    return counts


def test_small_batch_does_not_shuffle_target_table(spark, warehouse):
    table = Table("numbers", "id bigint, v int", key=("id",))
    warehouse.merge(table, spark.range(NUM_ROWS).withColumn("v", F.lit(0)))
    warehouse.merge(table, create_df(spark, table.columns, [(5, 1)]))
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    with spooled(
        create_df(session, table.columns, [(5, 1), (77, 1), (-1, 1)])
    ) as batch_df:
        changes_df = replace(warehouse, spark=session).changes(table, batch_df)
        assert max(count_shuffled_rows(changes_df)) < 10
        assert to_multiset(changes_df, "id", "change_type") == to_multiset(
            [(5, "unchanged"), (77, "modified"), (-1, "inserted")]
        )


def test_large_batch_and_target_table_are_each_shuffled_once(cluster, warehouse):
    table = Table("numbers", "id bigint, v int", key=("id",))
    warehouse = replace(warehouse, spark=cluster)
    warehouse.merge(table, cluster.range(NUM_ROWS).withColumn("v", F.lit(0)))
    with spooled(cluster.range(NUM_ROWS // 2).withColumn("v", F.lit(1))) as batch_df:
        # The third shuffle contains only the batch's keys.
        assert sorted(count_shuffled_rows(warehouse.changes(table, batch_df))) == [
            NUM_ROWS // 2,
            NUM_ROWS // 2,
            NUM_ROWS,
        ]


def test_change_detection_reuses_deduplication_shuffles(cluster, data_dir):
    assert (
        len(
            count_shuffled_rows(
                billing_change_detection(cluster, str(data_dir / "sf0.001"))
            )
        )
        == 2
    )


def test_fee_split_prunes_columns_pushes_down_filter_and_shuffles_once(spark, data_dir):
    source = Extracts(spark, str(data_dir / "sf0.001"))
    fees_df = compute_residual_fees(
        source.current(SERVICE_ORDERS), source.current(CATALOG_OBJECTS)
    )
    plan = get_executed_plan(
        fees_df.select("order_id", "role_no", "clinician_fee", "facility_fee")
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "StringStartsWith(order_id,00)" in plan
    assert not re.search("mart_lines|accounts|purchases|BatchEval|ArrowEval", plan)


def test_dispense_headers_prune_drug_lines_from_scan(spark, data_dir):
    source = Extracts(spark, str(data_dir / "sf0.001"))
    headers_df = build_dispense_headers(
        source.current(PRESCRIPTIONS), source.current(PATIENT_RECORDS)
    )
    assert "payor_pay" in get_read_schemas(
        headers_df
    ) and "drug_lines" not in get_read_schemas(headers_df)


def test_lookback_prunes_poll_partitions(spark, tmp_path):
    polls_df = create_df(
        spark,
        SERVICE_ORDERS.columns,
        [
            {"order_id": "1", "polled_at": at(poll_date)}
            for poll_date in ("03-01", "03-09")
        ],
    )
    source = Extracts(spark, str(tmp_path), since=day("03-05"))
    polls_df.write.partitionBy("polled_at").parquet(source.path(SERVICE_ORDERS))
    recent_df = source.recent(SERVICE_ORDERS)
    assert to_multiset(recent_df, "polled_at") == to_multiset([(at("03-09"),)])
    assert re.search(
        r"PartitionFilters: \[[^]]*polled_at", get_executed_plan(recent_df)
    )


def test_linked_records_are_filtered_before_ranking_polls(spark, data_dir):
    source = Extracts(spark, str(data_dir / "sf0.01"))
    billed_order_df = (
        source.rows(SERVICE_ORDERS)
        .filter("billing_id != ''")
        .orderBy("order_id")
        .limit(1)
    )
    linked_df = source.linked_to(
        SERVICE_ORDERS, billed_order_df, by=["billing_id"]
    ).select("order_id", "status")
    assert 0 < max(count_shuffled_rows(linked_df)) < 50
