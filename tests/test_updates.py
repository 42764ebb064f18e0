"""Merging newer exports into staged tables, and forecasts of closing."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from scalelab.plans import post_forecast
from scalelab.plans.posts import load_posts
from scalelab.sources import files, updates

from .conftest import data_dir

D = data_dir()
SCHEMA = "id long, name string, tags array<string>"


def rows(df) -> dict:
    collected = df.collect()
    found = {r["id"]: (r["name"], r["tags"]) for r in collected}
    assert len(found) == len(collected)
    return found


def test_updates_equal_a_dictionary(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(updates, "BLOCK_KEYS", 10)
    rng = np.random.default_rng(1)
    path = f"{tmp_path}/table"

    def made_up(keys):
        names, tags = ["a", "b", None], [["x"], ["x", None], [], None]
        return {int(k): (names[rng.integers(3)], tags[rng.integers(4)]) for k in keys}

    def frame(table: dict):
        return spark.createDataFrame([(k, *v) for k, v in table.items()] * 2, SCHEMA)  # every line twice

    expected = made_up(range(-15, 40))
    updates.stage_table(frame(expected), path, "id")
    for low, high in ((-20, -5), (30, 60), (0, 3)):
        export = made_up(range(low, high))
        changes = {r["id"]: r["change"] for r in updates.update_table(spark, path, frame(export), "id").collect()}
        assert changes == {
            k: "added" if k not in expected else "unchanged" if expected[k] == v else "changed" for k, v in export.items()
        }
        expected |= export
        assert rows(updates.read_staged(spark, path)) == expected
    files = sorted(tmp_path.rglob("*.parquet"))
    again = updates.update_table(spark, path, frame(export), "id")
    assert {r["change"] for r in again.collect()} == {"unchanged"}
    assert sorted(tmp_path.rglob("*.parquet")) == files  # nothing was written
    assert not list(tmp_path.glob("table/_version=1/_block=1"))  # an untouched block is not copied


def test_updates_of_empty_tables(spark, tmp_path):
    path = f"{tmp_path}/table"
    updates.stage_table(spark.createDataFrame([(1, "a", None)], SCHEMA), path, "id")
    assert updates.update_table(spark, path, spark.createDataFrame([], SCHEMA), "id").count() == 0
    assert rows(updates.read_staged(spark, path)) == {1: ("a", None)}
    updates.stage_table(spark.createDataFrame([], SCHEMA), f"{tmp_path}/empty", "id")
    assert rows(updates.read_staged(spark, f"{tmp_path}/empty")) == {}
    updates.update_table(spark, f"{tmp_path}/empty", spark.createDataFrame([(1, "a", ["x"])], SCHEMA), "id")
    assert rows(updates.read_staged(spark, f"{tmp_path}/empty")) == {1: ("a", ["x"])}
    with pytest.raises(Exception, match="a row has no id"):
        updates.update_table(spark, path, spark.createDataFrame([(None, "a", None)], SCHEMA), "id")


def test_forecast_is_made_for_the_newest_questions_and_ranks_them(spark, tmp_path):
    got = post_forecast.post_status_forecast(spark, D, f"{tmp_path}/forecast").toPandas().set_index("post_id")
    asked = duckdb.sql(f"""
        SELECT DISTINCT ON (post_id) post_id, post_creation_date AS asked, lower(trim(open_status, ' \r\n\t')) <> 'open' AS closed
        FROM '{D}/forum_posts.parquet'
    """).df().set_index("post_id")
    known = post_forecast.questions_with_record(load_posts(spark, D)).select("post_id").toPandas().post_id
    usable = asked.loc[known].reset_index().sort_values(["asked", "post_id"])
    newest = usable.tail(-(-len(usable) // 5))
    assert sorted(got.index) == sorted(newest.post_id)
    assert (got.closed.loc[newest.post_id] == newest.closed.to_numpy()).all()
    assert got.p_closed.between(0, 1).all()
    closed, left_open = got.p_closed[got.closed == 1].to_numpy(), got.p_closed[got.closed == 0].to_numpy()
    wins = (closed[:, None] > left_open).mean() + (closed[:, None] == left_open).mean() / 2
    assert abs(spark.read.parquet(f"{tmp_path}/forecast/report").first()[0] - wins) < 1e-9
    assert wins > 0.5


def recorded_partitions(spark, monkeypatch, module, name) -> list[int]:
    """Shuffle partitions in force whenever ``module.name`` is called."""
    monkeypatch.setattr(files, "TASK_ROWS", 10, raising=False)
    seen, write = [], getattr(module, name)

    def record(*args):
        seen.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        write(*args)

    monkeypatch.setattr(module, name, record)
    return seen


def test_updates_of_large_tables_use_more_tasks(spark, tmp_path, monkeypatch):
    seen = recorded_partitions(spark, monkeypatch, updates, "_write_version")
    table = spark.range(200).withColumn("name", F.lit("a"))
    updates.stage_table(table, f"{tmp_path}/table", "id")
    updates.update_table(spark, f"{tmp_path}/table", table.where("id < 5").withColumn("name", F.lit("b")), "id")
    assert seen == [20, 20]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_forecast_of_large_tables_uses_more_tasks(spark, tmp_path, monkeypatch):
    seen = recorded_partitions(spark, monkeypatch, post_forecast, "write_parquet")
    posts = load_posts(spark, data_dir("sf0.001")).limit(120)
    posts.write.parquet(f"{tmp_path}/forum_posts.parquet")
    post_forecast.post_status_forecast(spark, str(tmp_path))
    assert seen[0] == 12
