"""Physical plans have the shape the jobs are designed for."""

from quarry.operators import text
from quarry.plans import numbers, points, words
from quarry.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(numbers.sum_of_squares(spark, sf001))
    assert "ReadSchema: struct<l_quantity:double>" in plan


def test_word_count_is_one_exchange_with_partial_aggregate(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    plan = _plan(text.word_count(docs, "text"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_salted_count_has_two_rounds(spark, sf001):
    plan = _plan(words.word_count_salted(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 3  # copies, buckets, words


def test_labels_are_computed_before_any_shuffle(spark, sf001):
    plan = _plan(points.assign_nearest(spark, sf001))
    labels = plan.index("MapInArrow")
    # the only exchange below the labelling is none: points are not moved to meet centers
    assert "Exchange" not in plan[labels:].split("BroadcastExchange")[0]


def test_global_maximum_is_broadcast(spark, sf001):
    plan = _plan(numbers.normalize_by_max(spark, sf001))
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_repeats_removed_by_hash_aggregate(spark, sf001):
    plan = _plan(numbers.series_profile(spark, sf001))
    assert "SortAggregate" not in plan


def test_partitioned_count_keeps_parallelism(spark, sf001):
    plan = _plan(words.word_count_partitioned(spark, sf001))
    # parts are a column: no exchange fixes the number of tasks to k
    assert "REPARTITION_BY_NUM" not in plan
    assert plan.count("Exchange hashpartitioning") == 3  # copies, (part, word), word
