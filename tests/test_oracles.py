"""Jobs whose result SQL can state exactly, compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from scalelab.plans import  posts
from tests.conftest import DATA_ROOT, assert_matches_sql, data_dir

SCALES = ["sf0.01"] + (["odd"] if os.path.isdir(os.path.join(DATA_ROOT, "odd")) else [])


def test_profile_counts_same_through_sql_and_dataframe(spark):
    d = data_dir("sf0.01")
    via_sql = posts.post_profile_counts(spark, d).first().asDict()
    direct = posts.profile_counts(posts.load_posts(spark, d)).first().asDict()
    assert via_sql == direct
    assert via_sql["n_columns"] == 15


@pytest.mark.parametrize("scale", SCALES)
def test_status_by_band_matches_sql_for_its_cut_points(spark, scale):
    d = data_dir(scale)
    loaded = posts.load_posts(spark, d)
    cuts = posts.reputation_cuts(loaded)
    got = posts.status_by_band(loaded, cuts)
    assert_matches_sql(got, posts.STATUS_BY_BAND_SQL_TEMPLATE.format(cuts=list(cuts)), d)


def test_reputation_bands_partition_the_fixed_status_rows(spark):
    d = data_dir("sf0.01")
    rows = posts.post_status_by_reputation_band(spark, d).collect()
    bands = sorted({(r["band"], r["band_low"], r["band_high"], r["band_posts"]) for r in rows})
    assert 1 < len(bands) <= 10
    for (_, _, hi, _), (_, lo, _, _) in zip(bands, bands[1:]):
        assert hi < lo
    n_fixed = posts.load_posts(spark, d).where(posts.F.col("open_status").isin(list(posts.STATUS_LEVELS))).count()
    assert sum(b[3] for b in bands) == n_fixed
    for band, *_ in bands:
        mine = [r for r in rows if r["band"] == band]
        assert len(mine) == len(posts.STATUS_LEVELS)
        assert abs(sum(r["share"] for r in mine) - 1.0) < 1e-12
