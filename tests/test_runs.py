"""Longest runs when one group dominates: split across tasks, same answer as a sequential count."""

import datetime
import random

from pyspark.sql import functions as F

from tarmac.operators.runs import longest_runs


def brute(flags):
    best = cur = 0
    for f in flags:
        cur = cur + 1 if f else 0
        best = max(best, cur)
    return best


def test_hot_group_is_split_and_counted_exactly(spark):
    rng = random.Random(5)
    day = datetime.date(2021, 1, 4)
    rows = [(day, "HOT", i, bool(rng.random() < 0.8)) for i in range(6000)]
    rows += [(day, f"T{j}", i, bool(rng.random() < 0.5)) for j in range(20) for i in range(5)]
    rows += [(day, None, 1, True), (None, "T0", 1, True)]
    df = spark.createDataFrame(rows, "d date, tail string, pos int, late boolean")
    got = {(r.d, r.tail): (r.rows, r.flagged, r.longest_run) for r in longest_runs(df, ["d", "tail"], ["pos"], "late", 8).collect()}
    groups = {}
    for d, t, p, f in rows:
        groups.setdefault((d, t), []).append((p, f))
    for key, legs in groups.items():
        flags = [f for _, f in sorted(legs)]
        assert got[key] == (len(flags), sum(flags), brute(flags)), key
    spread = (
        df.repartitionByRange(8, "d", "tail", "pos")
        .filter(F.col("tail") == "HOT")
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert spread > 1


def test_a_group_over_many_batches_is_one_run(spark):
    day, size = datetime.date(2021, 1, 4), "spark.sql.execution.arrow.maxRecordsPerBatch"
    df = spark.createDataFrame([(day, "HOT", i, i != 70) for i in range(200)], "d date, tail string, pos int, late boolean")
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        got = longest_runs(df, ["d", "tail"], ["pos"], "late", 2).collect()
    finally:
        spark.conf.set(size, before)
    assert [(r.rows, r.flagged, r.longest_run) for r in got] == [(200, 199, 129)]
