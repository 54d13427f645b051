"""Published views show what the jobs of the same figures return, also after a refresh."""

import os

from tarmac.plans import gold as G
from tarmac.plans import inputs
from tarmac.plans.refresh import full_refresh, read_silver
from tarmac.plans.reporting import publish_views


def test_views_follow_the_stored_tables_in_another_session(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    bronze, airports = inputs.bronze(spark, root), inputs.airports(spark, root)
    full_refresh(spark, bronze.limit(500), airports)
    names = publish_views(spark)
    full_refresh(spark, bronze, airports)
    silver, reader = read_silver(spark), spark.newSession()
    expected = [
        G.airline_scorecard(G.airline_monthly_kpis(silver)),
        G.monthly_delay_trend(silver),
        G.airport_map(G.airport_monthly_performance(silver)),
    ]
    for name, want in zip(names, expected):
        got = reader.read.table(name)
        assert got.dtypes == want.dtypes
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())), name
