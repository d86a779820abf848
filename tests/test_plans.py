"""Tests that query plans are correct on every code path and stay balanced when one key has a third of the rows."""

import itertools
import random
from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.samples import frame, plan_of
from tillstream.plans.joins import (
    BROADCAST_LIMIT_SETTING,
    RepeatedJoin,
    join_lookup,
    checkpoint_with_size,
)
from tillstream.plans.ordered import with_index, with_running_totals
from tillstream.plans.scratch import (
    SHARED_FOLDER_SETTING,
    checkpoint_partitioned,
    get_shared_folder,
    staged,
)
from tillstream.plans.sieves import Sieve, join_with_bloom_filter, narrow_hash
from tillstream.session import fallback_settings

ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on key 0, using 12 shuffle partitions and AQE disabled."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    with fallback_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield spark.range(ROWS, numPartitions=24).selectExpr(
            "id", "if(id % 3 = 0, 0, id) AS key"
        )
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def max_partition_row_count(df):
    return max(
        count
        for _, count in collect_rows(
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, no_broadcasts, how):
    df = spark.range(300, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 20, 7)) AS key"
    )
    lookup = spark.range(0, 30, 2).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        join_lookup(df, lookup, ["key"], how), collect_rows(df.join(lookup, "key", how))
    )


@pytest.mark.parametrize("how", ["inner", "semi", "anti"])
def test_bloom_filter_join_matches_plain_join(spark, no_broadcasts, how):
    df = spark.range(300).selectExpr("nullif(id % 50, 7) AS key", "id")
    lookup = spark.range(0, 30, 7).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        join_with_bloom_filter(df, checkpoint_with_size(lookup), ["key"], how),
        collect_rows(df.join(lookup, "key", how)),
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_df, _ = Sieve(spark.range(10_000).select(narrow_hash("id"))).split(
        spark.range(200_000), narrow_hash("id")
    )
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id < 10000)", "count_if(id >= 10000)"
    ).first()
    assert true_positives == 10_000
    assert false_positives < 20


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(spark):
    df = spark.range(9)
    lookup = checkpoint_with_size(
        spark.range(10).selectExpr("id", "array(repeat('x', 1000)) AS wide")
    )
    assert lookup.size_bytes > 10_000
    assert "BroadcastHashJoin" in plan_of(join_lookup(df, lookup, ["id"]))
    with fallback_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert "Broadcast" not in plan_of(join_lookup(df, lookup, ["id"]))


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed, no_broadcasts):
    assert (
        max_partition_row_count(
            join_lookup(skewed, spark.range(ROWS).toDF("key"), ["key"])
        )
        < ROWS / 5
    )


def test_row_numbering_spreads_hot_key_across_partitions(skewed):
    indexed_df = with_index(skewed, ["key"], "id DIV 100", ["id"], "place")
    assert indexed_df.where("place != if(key = 0, id DIV 3, 0)").isEmpty()
    assert max_partition_row_count(indexed_df.where("place >= 0")) < ROWS / 5


def test_repeated_join_shuffles_only_the_lookups(spark, no_broadcasts):
    with ExitStack() as stack:
        repeated_join = RepeatedJoin(
            spark.range(90).selectExpr("id % 9 AS id"), ["id"], stack
        )
        for size in (3, 6):
            joined_df = repeated_join.join(checkpoint_with_size(spark.range(size)))
            assert len(joined_df.collect()) == 10 * size
            final_plan = plan_of(joined_df).rpartition("\n+- == Initial Plan ==")[0]
            assert final_plan.count("ENSURE_REQUIREMENTS") == 1


@pytest.mark.parametrize("chosen", [None, "true", "false"])
def test_checkpoint_preserves_partitioning_and_aqe_setting(spark, chosen):
    setting = "spark.sql.adaptive.enabled"
    df = spark.range(90).selectExpr("nullif(id % 3, 0) AS key")
    with fallback_settings(spark, {setting: chosen} if chosen else {}):
        with pytest.raises(Exception, match="executors are lost"):
            checkpoint_partitioned(
                df.selectExpr("int(raise_error('the executors are lost'))")
            )
        counts = checkpoint_partitioned(df.repartition("key")).groupBy("key").count()
        assert spark.conf.get(setting, None) == chosen
        assert "Exchange" not in plan_of(counts)
        assert_same_rows(counts, [(None, 30), (1, 30), (2, 30)])


def test_staged_files_are_partitioned_by_flag(spark):
    df = spark.range(90, numPartitions=1).selectExpr(
        "id", "nullif(id % 3, 0) = 1 AS flag"
    )
    with staged(df, split_by="flag") as staged_df:
        assert_same_rows(staged_df, collect_rows(df))
        files = staged_df.select("_metadata.file_path", "flag").distinct().collect()
        assert len(files) == len(dict(files)) == 3


@pytest.mark.parametrize("inclusive", [False, True])
def test_running_totals_match_python_reference(spark, inclusive):
    rng = random.Random(4)
    rows = [
        (rng.choice(("a", "a", None)), position, rng.choice((None, None, -2, 5)))
        for position in range(0, 400, 3)
    ]
    expected = []
    for key, position, value in rows:
        preceding_rows = itertools.takewhile(
            lambda row: row[1] < position + inclusive, rows
        )
        values = [
            row[2] for row in preceding_rows if row[0] == key and row[2] is not None
        ]
        expected.append(
            (
                key,
                position,
                value,
                sum(values) if values else None,
                min(values, default=None),
            )
        )
    df = frame(spark, rng.sample(rows, len(rows)), "key string, at int, value int")
    aggregations = {"total": ("sum", "value"), "least": ("min", "value")}
    assert_same_rows(
        with_running_totals(
            df, ["key"], "at DIV 10", ["at"], inclusive, **aggregations
        ),
        expected,
    )


def mock_cluster_session(settings, checkpoint_dirs):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_uses_configured_shared_folder():
    checkpoint_dirs = []
    assert (
        get_shared_folder(
            mock_cluster_session(
                {SHARED_FOLDER_SETTING: "hdfs:/shared"}, checkpoint_dirs
            )
        )
        == "hdfs:/shared"
    )
    assert checkpoint_dirs == ["hdfs:/shared"]


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_cluster_session({}, []))
