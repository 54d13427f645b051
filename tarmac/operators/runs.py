"""Longest run of consecutive flagged rows per group, safe when one group is huge.

Rows are range-partitioned on the group and ordering columns together, so a
group too big for one task is split across tasks at ordering boundaries. Each
task sorts its rows and summarises, batch by batch, every group segment it
holds (rows, flagged rows, leading run, trailing run, longest run, all flagged)
with vectorised pandas; the segments of a group are then merged in order
with an associative rule, JVM-side:

    best(A + B)   = max(best A, best B, trailing A + leading B)
    leading(A+B)  = n A + leading B   if A is all flagged, else leading A
    trailing(A+B) = n B + trailing A  if B is all flagged, else trailing B
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_SCHEMA = "_g0 {t0}, _g1 {t1}, _pid int, n long, k long, lead long, trail long, best long, full boolean, _batch long"


def _segments(group_cols):
    """The per-task summariser, self-contained so that it ships to workers by value."""
    g = list(group_cols)

    def summarise_frame(pdf):
        import numpy as np
        import pandas as pd

        flag = pdf["_flag"].astype(bool).to_numpy()
        same = np.ones(len(pdf), dtype=bool)
        for c in g:
            v = pdf[c].to_numpy()
            same[1:] &= (v[1:] == v[:-1]) | (pd.isna(v[1:]) & pd.isna(v[:-1]))
        same[0] = False
        seg = np.cumsum(~same) - 1
        starts = np.flatnonzero(~same)
        frame = pd.DataFrame({"seg": seg, "nf": (~flag).astype(np.int64), "f": flag.astype(np.int64)})
        frame["breaks"] = frame.groupby("seg")["nf"].cumsum()
        runs = frame.groupby(["seg", "breaks"], sort=True)["f"].sum()
        m = range(len(starts))
        opening = runs[runs.index.get_level_values(1) == 0]
        out = pd.DataFrame(
            {
                "_g0": pdf[g[0]].to_numpy()[starts],
                "_g1": pdf[g[1]].to_numpy()[starts],
                "_pid": pdf["_pid"].to_numpy()[starts],
                "n": frame.groupby("seg").size().reindex(m, fill_value=0).to_numpy(),
                "k": frame.groupby("seg")["f"].sum().reindex(m, fill_value=0).to_numpy(),
                "lead": pd.Series(opening.to_numpy(), index=opening.index.get_level_values(0))
                .reindex(m, fill_value=0)
                .to_numpy(),
                "trail": runs.groupby(level=0).last().reindex(m, fill_value=0).to_numpy(),
                "best": runs.groupby(level=0).max().reindex(m, fill_value=0).to_numpy(),
            }
        )
        out["full"] = out["k"] == out["n"]
        return out

    def summarise(batches):
        # A group that goes on in the next batch gets a segment there too; they are merged like those of two tasks.
        for number, pdf in enumerate(batches):
            if not pdf.empty:
                yield summarise_frame(pdf).assign(_batch=number)

    return summarise


def longest_runs(df: DataFrame, group_cols, order_cols, flag_col: str, partitions: int = None) -> DataFrame:
    """(group..., rows, flagged, longest_run) with runs of `flag_col` true in `order_cols` order.

    `group_cols` are two columns; NULL group values form their own group.
    """
    g0, g1 = group_cols
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [g0, g1, *order_cols]
    rows = df.select(*order, F.coalesce(F.col(flag_col), F.lit(False)).alias("_flag"))
    ranged = rows.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(
        "_pid", F.spark_partition_id()
    )
    types = dict(rows.dtypes)
    schema = SEGMENT_SCHEMA.format(t0=types[g0], t1=types[g1])
    segs = ranged.select(g0, g1, "_flag", "_pid").mapInPandas(_segments([g0, g1]), schema)
    parts = segs.groupBy("_g0", "_g1").agg(
        F.array_sort(F.collect_list(F.struct("_pid", "_batch", "n", "k", "lead", "trail", "best", "full"))).alias("_s")
    )
    zero = F.struct(
        F.lit(0).cast("long").alias("n"),
        F.lit(0).cast("long").alias("k"),
        F.lit(0).cast("long").alias("lead"),
        F.lit(0).cast("long").alias("trail"),
        F.lit(0).cast("long").alias("best"),
        F.lit(True).alias("full"),
    )

    def merge(a, b):
        return F.struct(
            (a["n"] + b["n"]).alias("n"),
            (a["k"] + b["k"]).alias("k"),
            F.when(a["full"], a["n"] + b["lead"]).otherwise(a["lead"]).alias("lead"),
            F.when(b["full"], b["n"] + a["trail"]).otherwise(b["trail"]).alias("trail"),
            F.greatest(a["best"], b["best"], a["trail"] + b["lead"]).alias("best"),
            (a["full"] & b["full"]).alias("full"),
        )

    total = F.aggregate("_s", zero, merge)
    return parts.select(
        F.col("_g0").alias(g0),
        F.col("_g1").alias(g1),
        total["n"].alias("rows"),
        total["k"].alias("flagged"),
        total["best"].cast("int").alias("longest_run"),
    )
