"""Model jobs: held-out accuracy of the risk model, stable cause-mix clusters."""

import os

from pyspark.sql import functions as F

from tarmac.operators.models import fit_and_score, score_schedule
from tarmac.plans import inputs
from tarmac.plans.models import airline_cause_clusters


def test_risk_model_beats_chance_on_later_flights(spark, data_dir):
    silver = inputs.silver(spark, os.path.join(data_dir, "sf0.01"))
    scores, auc = fit_and_score(silver, holdout_months=3)
    # The tables carry little schedule-time signal (late share 22-33% across airports and hours),
    # so the bar is: better than chance, and calibrated on months the model never saw.
    assert auc > 0.5
    stats = scores.agg(
        F.min("late_probability"), F.max("late_probability"), F.avg("late_probability"),
        F.avg(F.col("arrived_late").cast("double")), F.count(F.lit(1)),
    ).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0 and stats[4] > 0
    assert abs(stats[2] - stats[3]) < 0.03
    trained_until = silver.agg(F.max("flight_date")).first()[0]
    assert scores.agg(F.max("flight_date")).first()[0] == trained_until


def test_cause_clusters_cover_every_airline_month_and_repeat(spark, data_dir):
    silver = inputs.silver(spark, os.path.join(data_dir, "sf0.001"))
    a = airline_cause_clusters(silver)
    b = airline_cause_clusters(silver)
    assert a.count() == silver.filter("is_cancelled = false AND arr_delay > 0").select("year_month", "airline_code").distinct().count()
    assert a.select("cluster").distinct().count() <= 4
    assert a.exceptAll(b).count() == 0


def test_future_schedule_is_scored_without_outcomes(spark, data_dir, scratch):
    silver = inputs.silver(spark, os.path.join(data_dir, "sf0.001"))
    fit_and_score(silver, model_path=f"{scratch}/model")
    future = silver.filter("flight_date is not null").limit(40)
    future = future.withColumns({"is_arr_del15": F.lit(None).cast("boolean"), "is_cancelled": F.lit(None).cast("boolean")})
    rows = score_schedule(future, f"{scratch}/model").collect()
    assert len(rows) == 40 and all(0 < r.late_probability < 1 for r in rows)
