"""Values in time order, rankings and sketches against plain Python, on made-up rows and the given tables."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from scalelab.operators.timelines import fill_from_earlier, running_total, with_day
from scalelab.plans import post_trends
from scalelab.plans.post_tags import tag_rank
from scalelab.plans.posts import load_posts
from tests.conftest import data_dir


def test_filling_again_changes_nothing_and_later_rows_have_no_say(spark):
    rng = random.Random(3)
    start = datetime(2024, 1, 1)
    rows = [
        (i, rng.choice([1, 1, 1, 2]), start + timedelta(hours=rng.randrange(200)), rng.choice([None, float("nan"), rng.random()]))
        for i in range(400)
    ]
    rows += rows[:40]  # sent twice
    fill = lambda df: fill_from_earlier(with_day(df, "s", "at", "id"), "s", "at", "id", ["v"])
    table = spark.createDataFrame(rows, "id long, s int, at timestamp_ntz, v double")
    once = fill(table).checkpoint()
    missing = lambda v: v is None or v != v
    for r in once.collect():
        own = rows[r["id"]][3]
        earlier = [x for x in rows if x[1] == r["s"] and x[2] < r["at"] and not missing(x[3])]
        latest = max(earlier, key=lambda x: (x[2], x[0]), default=None)
        if not missing(own):
            assert (r["v"], r["n_filled"], r["oldest_fill_seconds"]) == (own, 0, None)
        elif latest is None:
            assert (r["v"], r["n_filled"], r["oldest_fill_seconds"]) == (None, 0, None)
        else:
            assert (r["v"], r["n_filled"], r["oldest_fill_seconds"]) == (latest[3], 1, (r["at"] - latest[2]).total_seconds())
    assert once.count() == 400
    assert fill(once.drop("n_filled", "oldest_fill_seconds")).select("id", "v").exceptAll(once.select("id", "v")).count() == 0


def test_running_total_goes_on_from_range_to_range(spark):
    rows = spark.range(1000).select(F.col("id"), (F.col("id") % 7 - 3).alias("v")).repartition(6)
    found = {r["id"]: r["total"] for r in running_total(rows, "id", "v", "total").collect()}
    assert [found[i] for i in range(1000)] == np.cumsum(np.arange(1000) % 7 - 3).tolist()


def test_new_questions_join_the_stored_summaries(spark):
    posts = load_posts(spark, data_dir("sf0.1"))
    first = F.col("post_id") % 3 == 0
    summaries = post_trends.month_summaries(posts.where(~first), post_trends.month_summaries(posts.where(first)))
    asked = {}
    for owner, at in posts.where("owner_user_id IS NOT NULL").select("owner_user_id", "post_creation_date").collect():
        asked.setdefault(at.year * 12 + at.month - 1, set()).add(owner)
    found = post_trends.asker_estimates(summaries).collect()
    assert {r["month"] for r in found} == {date(m // 12, m % 12 + 1, 1) for m in asked}
    for r in found:
        month = r["month"].year * 12 + r["month"].month - 1
        year = set().union(*[asked.get(month - i, set()) for i in range(12)])
        before = asked.get(month - 1, set())
        assert abs(r["askers"] - len(asked[month])) <= max(1, 0.05 * len(asked[month]))
        assert abs(r["askers_year"] - len(year)) <= max(1, 0.05 * len(year))
        assert abs(r["returning"] - len(asked[month] & before)) <= max(1, 0.05 * len(asked[month] | before))


def test_tag_rank_solves_its_equations(spark):
    rng = random.Random(5)
    names = [f"t{i}" for i in range(40)]
    questions = [rng.sample(names[:30], rng.randint(1, 5)) + ["everywhere"] * (i % 2) for i in range(200)]
    questions += [["alone"], ["alone"], ["left out"], ["pair a", "pair b"]]
    found = {r["tag"]: r["score"] for r in tag_rank(spark.createDataFrame([(q,) for q in questions], "tags array<string>")).collect()}
    tags = sorted(found)
    together = np.array([[sum(a in q and b in q for q in questions) * (a != b) for b in tags] for a in tags], float)
    weight = together.sum(axis=1)
    flow = np.where(weight[:, None] > 0, together / np.maximum(weight, 1)[:, None], 1 / len(tags))
    direct = np.linalg.solve(np.eye(len(tags)) - 0.85 * flow.T, np.full(len(tags), 0.15 / len(tags)))
    assert np.allclose([found[t] for t in tags], direct, rtol=1e-6)
    assert tag_rank(spark.createDataFrame([], "tags array<string>")).count() == 0
    alone = tag_rank(spark.createDataFrame([(["x"],), (["y"],)], "tags array<string>")).collect()
    assert [r["score"] for r in alone] == [0.5, 0.5]
