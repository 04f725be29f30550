"""Running totals and places against plain Python, over groups that span many tasks."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import functions as F

from rollfeat.operators.running import places, running_sums
from rollfeat.session import new_run_dir


def test_totals_and_places_within_groups(spark):
    rows = [("hot" if i % 3 else None if i % 2 else f"g{i % 5}", i * 7919 % 5003, i % 11) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, at int, v int").repartition(9)
    work = new_run_dir(spark, "test_running")
    found = places(running_sums(df, ["g"], [F.desc("at")], {"total": "v"}, f"{work}/sums"), ["g"], ["at"], f"{work}/places").collect()
    expected = {}
    for g, group in groupby(sorted(rows, key=lambda r: (str(r[0]), -r[1])), key=lambda r: r[0]):
        group, total = list(group), 0
        for i, (_, at, v) in enumerate(group):
            total += v
            expected[g, at] = (total, len(group) - i)
    assert {(r.g, r["at"]): (r.total, r.place) for r in found} == expected and len(found) == len(rows)


def test_places_over_the_whole_table(spark):
    df = spark.range(1000).select((1000 - F.col("id")).alias("x"))
    found = places(df, [], ["x"], f"{new_run_dir(spark, 'test_running')}/all", "nth").collect()
    assert len(found) == 1000 and all(r.x == r.nth for r in found)
