"""Small operators on tables built here, checked against plain Python.

All values are made up for the tests; they include nulls, repeated keys and
repeated rows on purpose.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from scalelab.functions.arrays import probability_columns
from scalelab.operators.clean import attach_by_key, drop_empty_text
from scalelab.operators.ordering import first_rows
from scalelab.operators.profile import count_distinct, count_distinct_values, describe_quartiles
from scalelab.sources.files import read_counts, sql_query, write_counts

ROWS = [
    (1, "a", 3.0, None),
    (2, None, None, "x"),
    (2, None, None, "x"),
    (3, "", -1.5, "y"),
    (4, "b", 10.0, None),
    (5, "a", 0.0, "z"),
]
DDL = "k int, s string, v double, t string"


@pytest.fixture()
def table(spark):
    return spark.createDataFrame(ROWS, DDL)


def test_empty_text_is_dropped(table):
    assert sorted(r["k"] for r in drop_empty_text(table, "s").collect()) == [1, 4, 5]


def test_attach_by_key_keeps_every_left_row(spark, table):
    other = spark.createDataFrame([(1, "one"), (2, "two"), (9, "nine")], "k int, name string")
    got = sorted((r["k"], r["name"]) for r in attach_by_key(table, other, "k").collect())
    names = {1: "one", 2: "two"}
    assert got == sorted((r[0], names.get(r[0])) for r in ROWS)


def test_distinct_counts(table):
    agg = table.agg(count_distinct("s").alias("d"), count_distinct_values("s").alias("dv")).first()
    values = [r[1] for r in ROWS]
    assert agg["d"] == len({v for v in values if v is not None})
    assert agg["dv"] == len(set(values))


def test_first_rows_follow_the_key(table):
    assert [r["k"] for r in first_rows(table, 2, ["k"]).collect()] == [1, 2]


def test_describe_quartiles_against_numpy(spark):
    values = [5.0, None, 1.0, 1.0, 7.5, -2.0, 3.0, 3.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = describe_quartiles(df, ["x"]).first()
    xs = np.array([v for v in values if v is not None])
    assert row["count"] == len(xs)
    assert row["mean"] == pytest.approx(xs.mean())
    assert row["std"] == pytest.approx(xs.std(ddof=1))
    for name, q in (("p25", 25), ("p50", 50), ("p75", 75)):
        assert row[name] == pytest.approx(np.percentile(xs, q))
    assert (row["min"], row["max"]) == (xs.min(), xs.max())


def test_sql_query_names_the_view(spark, table):
    got = sql_query(spark, table, "made_up_rows", "SELECT count(*) AS n FROM made_up_rows WHERE t = 'x'").first()
    assert got["n"] == sum(r[3] == "x" for r in ROWS)


def test_counts_file_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="counts-test-")
    counts = spark.createDataFrame([("b", 2), ("a", 5), ("é,x", 1), ("", 3)], "word string, count bigint")
    out = os.path.join(folder, "counts")
    write_counts(counts.repartition(2), out)
    assert sorted(tuple(r) for r in read_counts(spark, out).collect()) == sorted(tuple(r) for r in counts.collect())
    for name in os.listdir(out):
        if name.startswith("part-"):
            with open(os.path.join(out, name), encoding="utf-8") as fh:
                keys = [line.split("\t")[0] for line in fh.read().splitlines()]
            assert keys == sorted(keys)


def test_probability_columns_add_their_sum(spark):
    row = spark.range(1).select(*probability_columns(F.array(F.lit(0.25), F.lit(0.75)), 2)).first()
    assert (row["p0"], row["p1"], row["prob_sum"]) == (0.25, 0.75, 1.0)


@pytest.mark.parametrize("accuracy", [10, 200, 10000])
def test_exact_quantiles_match_numpy_with_a_hot_value(spark, accuracy):
    from scalelab.operators.profile import _stacked_values, _values_at_ranks, exact_quantiles

    rng = np.random.default_rng(11)
    n = 6000
    a = rng.normal(size=n).round(2)
    a[: n // 3] = 0.5  # a third of all values are one value
    b = rng.integers(-50, 50, size=n).astype(float)
    rows = [(float(x), None if i % 7 == 0 else float(y)) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double").repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    bracketed = exact_quantiles(df, ["a", "b"], probs, accuracy).collect()
    present = {"a": a, "b": np.array([r[1] for r in rows if r[1] is not None])}
    got = {(r["column_name"], r["prob"]): r["value"] for r in bracketed}
    for c, xs in present.items():
        for p in probs:
            assert got[(c, p)] == pytest.approx(np.percentile(xs, p * 100), rel=1e-12, abs=1e-12)
    # The full-sort path used when a bracket misses its rank gives the same values.
    ranks = {0: {0, n // 2, n - 1}}
    full = _values_at_ranks(_stacked_values(df, ["a"]), ranks)
    s = np.sort(a)
    assert [full[(0, r)] for r in sorted(ranks[0])] == [s[0], s[n // 2], s[n - 1]]
