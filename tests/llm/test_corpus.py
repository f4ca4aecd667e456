"""Tests for the helpers that limit broadcast and collect sizes."""

from pyspark.sql.functions import col

from lanecast.llm import corpus


def test_broadcasts_lookup_only_within_row_limit(spark, with_settings, monkeypatch):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 5)
    for n_rows, is_broadcast in [(5, True), (6, False)]:
        joined_df = spark.range(20).join(
            corpus.broadcast_if_small(spark.range(n_rows)), "id"
        )
        assert (
            "BroadcastHashJoin"
            in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == is_broadcast
        assert joined_df.count() == n_rows


def test_top_by_count_keeps_or_drops_ties_together(spark):
    counts_df = spark.range(7).select((col("id") / 2).cast("int").alias("n"))
    row_counts = [
        corpus.top_by_count(counts_df, col("n"), limit).count()
        for limit in (0, 1, 2, 3, 7)
    ]
    assert row_counts == [0, 1, 1, 3, 7]
