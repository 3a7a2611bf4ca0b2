"""Tests that salting spreads hot keys across tasks without changing results."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattermap.operators import skew
from chattermap.plans import embeddings, network, ranking, timelines
from chattermap.plans.analysis import Options, TopicAnalysis
from chattermap.sources.inputs import Dataset
from chattermap.sources.tables import Output
from tests.support import assert_same_rows, get_physical_plan, run_sql

NUM_ROWS = 24_000


@pytest.fixture(autouse=True)
def as_on_large_tables(settings, monkeypatch):
    """Disable auto-broadcast joins and partition coalescing, and lower the hot key threshold."""
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 20)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def make_skewed_df(spark, hot_key: str = "7") -> DataFrame:
    """Return a DataFrame in which half of the rows are exact duplicates with the hot key."""
    return spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS key", "IF(id % 2 = 0, 0, id % 13) AS value"
    )


def max_partition_fraction(df: DataFrame) -> float:
    return (
        max(count for _, count in df.groupBy(F.spark_partition_id()).count().collect())
        / NUM_ROWS
    )


@pytest.mark.parametrize(
    "how, hot_key", [("inner", "7"), ("left_semi", "7"), ("left", "NULL")]
)
def test_salted_join_matches_unsalted_join_and_balances_partitions(spark, how, hot_key):
    df = make_skewed_df(spark, hot_key)
    lookup_df = spark.range(1, NUM_ROWS, 3).selectExpr(
        "CAST(id AS INT) AS key", "id * 2 AS found"
    )
    unsalted_df = df.join(lookup_df, "key", how)
    salted_df = skew.join_lookup(df, lookup_df, "key", how)
    assert_same_rows(salted_df, unsalted_df)
    assert max_partition_fraction(unsalted_df) >= 0.5
    assert max_partition_fraction(salted_df) < 0.25


def test_uniform_keys_are_not_salted(spark):
    assert skew.KeyLoad.measure(spark.range(NUM_ROWS), "id") == skew.KeyLoad(
        "id", NUM_ROWS, {}
    )


def test_rows_per_salt_stay_below_mean_partition_size(spark, settings, monkeypatch):
    monkeypatch.setattr(skew, "MIN_KEY_BUCKETS", 16)
    settings({"spark.sql.shuffle.partitions": "100"})
    assert (
        max(skew.KeyLoad.measure(make_skewed_df(spark), "key").salts.values())
        >= 4 * 100 / 2
    )


def test_key_loads_share_one_scan_and_match_individual_measurements(
    spark, odd_dir, scans
):
    dataset = Dataset(spark, odd_dir)
    loads = [dataset.post_loads[key] for key in ("post_key", "fid")]
    assert scans["posts"].value == pytest.approx(1) and all(
        load.salts for load in loads
    )
    assert loads == [skew.KeyLoad.measure(dataset.posts, load.key) for load in loads]


def ranking_to_representatives(spark, data_dir: str) -> None:
    analysis = TopicAnalysis(
        Dataset(spark, data_dir), Output(spark), Options(clusters=2)
    )
    ranked = analysis.ranking()
    embedded = analysis.embedding(ranked)
    analysis.representatives(ranked, embedded, analysis.clustering(embedded))


@pytest.mark.parametrize(
    "job",
    [embeddings.user_embeddings, timelines.user_posts, ranking_to_representatives],
)
def test_joins_within_job_share_post_skew_statistics(spark, odd_dir, monkeypatch, job):
    accessed_loads = []
    original_getitem = skew.KeyLoads.__getitem__

    def recording_getitem(loads: skew.KeyLoads, key: str) -> skew.KeyLoad:
        accessed_loads.append(loads)
        return original_getitem(loads, key)

    monkeypatch.setattr(skew.KeyLoads, "__getitem__", recording_getitem)
    job(spark, odd_dir)
    assert len(accessed_loads) > len(set(accessed_loads)) == 1


def test_repartition_by_load_splits_only_hot_keys(spark):
    df = make_skewed_df(spark)
    repartitioned_df = skew.repartition_by_load(df, skew.KeyLoad.measure(df, "key"))
    assert max_partition_fraction(repartitioned_df) < 0.25
    key_partition_count = (
        repartitioned_df.select("key", F.spark_partition_id()).distinct().count()
    )
    assert NUM_ROWS / 2 < key_partition_count <= NUM_ROWS / 2 + 8


@pytest.mark.parametrize("join", [skew.join_small, skew.semi_join])
def test_lookup_is_broadcast_only_within_row_limit(spark, join):
    df = make_skewed_df(spark)
    lookup_df = spark.range(100).toDF("key")
    broadcast_df = join(df, lookup_df, "key", max_rows=100)
    shuffled_df = join(df, lookup_df, "key", max_rows=99)
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert_same_rows(broadcast_df, shuffled_df)


@pytest.mark.parametrize("count", [3, 500])
def test_top_rows_are_ranked_with_limit_below_or_above_row_count(spark, count):
    top_df = skew.get_top_rows(spark.range(100, numPartitions=7), [F.desc("id")], count)
    assert_same_rows(
        top_df, spark.range(max(100 - count, 0), 100).selectExpr("id", "100 - id rank")
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_per_group_applies_partial_limit_before_final_shuffle(spark, count):
    df = make_skewed_df(spark).selectExpr("key % 3 AS key", "value")
    top_df = skew.get_top_per_group(df, "key", ["value"], count)
    rank_col = F.row_number().over(Window.partitionBy("key").orderBy("value"))
    assert_same_rows(top_df, df.withColumn("rank", rank_col).where(f"rank <= {count}"))
    assert "Partial" in get_physical_plan(top_df) or "_salt" in get_physical_plan(
        top_df
    )


@pytest.mark.parametrize("max_rows, shuffled", [(100, False), (4, True)])
def test_ranks_are_consecutive_across_hot_group_partitions(spark, max_rows, shuffled):
    df = make_skewed_df(spark).selectExpr("key % 5 AS key", "nullif(value, 3) AS value")
    order_by = [F.desc_nulls_last("value")]
    rank_col = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    ranked_df = skew.rank_in_group(df, "key", order_by, max_rows)
    assert ("Broadcast" not in get_physical_plan(ranked_df)) == shuffled
    assert_same_rows(ranked_df, df.withColumn("rank", rank_col))


@pytest.mark.parametrize(
    "job, sql",
    [
        (ranking.top_users, ranking.TOP_USERS_SQL),
        (timelines.user_posts, timelines.USER_POSTS_SQL),
        (embeddings.all_user_embeddings, embeddings.ALL_USER_EMBEDDINGS_SQL),
        (network.reply_threads, network.REPLY_THREADS_SQL),
    ],
    ids=["top_users", "user_posts", "all_user_embeddings", "reply_threads"],
)
@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_salted_jobs_match_reference_sql(spark, settings, odd_dir, job, sql, adaptive):
    settings({"spark.sql.adaptive.enabled": adaptive})
    assert_same_rows(job(spark, odd_dir), run_sql(odd_dir, sql))
