"""Click-cap jobs against their DuckDB statements, plus cap boundary cases."""

import pytest
from eventlens.plans import ad_clicks as ac

from conftest import assert_same_rows, duck

CASES = [
    (ac.ad_clicks_capped, ac.AD_CLICKS_CAPPED_SQL),
    (ac.ad_click_status, ac.AD_CLICK_STATUS_SQL),
    (ac.ad_click_blacklist_warnings, ac.AD_CLICK_BLACKLIST_WARNINGS_SQL),
    (ac.ad_click_cap_replay, ac.AD_CLICK_CAP_REPLAY_SQL),
    (ac.ad_click_province_counts, ac.AD_CLICK_PROVINCE_COUNTS_SQL),
    (ac.ad_hourly_clicks, ac.AD_HOURLY_CLICKS_SQL),
    (ac.click_spam_daily_summary, ac.CLICK_SPAM_DAILY_SUMMARY_SQL),
    (ac.province_click_quality_hourly, ac.PROVINCE_CLICK_QUALITY_HOURLY_SQL),
    (ac.top_ads_per_province_daily, ac.TOP_ADS_PER_PROVINCE_DAILY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, query, sql, which):
    base = small_dir if which == "small" else odd_dir
    assert_same_rows(query(spark, base), sql, base)


def _clicks(spark, rows):
    return spark.createDataFrame(
        rows, "user_id long, ad_id long, province string, city string, ts long, seq long")


def test_cap_boundaries(spark):
    base = 1_791_158_400
    rows = [(1, 7, "north", "a", base + i, i) for i in range(101)]          # 101 clicks
    rows += [(2, 7, "north", "a", base + i, 1000 + i) for i in range(100)]  # exactly 100
    rows += [(1, 8, "north", "a", base + i, 2000 + i) for i in range(5)]    # other ad
    rows += [(1, 7, "north", "a", base + 86_400, 3000)]                     # next day
    rows += [(3, None, None, None, base, 4000 + i) for i in range(102)]     # null ad id
    clicks = _clicks(spark, rows)
    passed = ac.capped_clicks(clicks).groupBy("user_id", "ad_id", "day").count()
    got = {(r.user_id, r.ad_id, str(r.day)): r["count"] for r in passed.collect()}
    assert got[(1, 7, "2026-10-05")] == 100
    assert got[(2, 7, "2026-10-05")] == 100
    assert got[(1, 8, "2026-10-05")] == 5
    assert got[(1, 7, "2026-10-06")] == 1
    assert got[(3, None, "2026-10-05")] == 100
    warned = sorted((r.user_id, r.ad_id) for r in ac.blacklist_warnings(clicks).collect())
    assert warned == [(1, 7), (3, None)]


def test_province_variants(spark, odd_dir):
    rep = ac.province_variant_report(spark, odd_dir).toPandas()
    con = duck(odd_dir)
    want = con.execute("SELECT province, count(*) AS n FROM ad_clicks "
                       "WHERE province IS NOT NULL GROUP BY 1").fetchdf()
    assert sorted(rep.province) == sorted(want.province)
    assert dict(zip(rep.province, rep.clicks)) == dict(zip(want.province, want.n))
    # Equal canonical forms share one variant count, which is the group size.
    sizes = rep.groupby("canonical").province.count()
    assert (rep.variants == rep.canonical.map(sizes)).all()
    for p, c in zip(rep.province, rep.canonical):
        assert c == c.strip().lower()


def test_canonical_ignores_case_space_and_form(spark):
    # Made-up spellings of one place name: decomposed accent, case, spaces.
    names = ["Ærøby", "  ærøby ", "Århus", "Århus", "ÅRHUS\t"]
    df = spark.createDataFrame([(n,) for n in names], "province string")
    from eventlens.functions.text import canonical_name
    got = [r.c for r in df.select(canonical_name("province").alias("c")).collect()]
    assert got[0] == got[1] == "ærøby"
    assert got[2] == got[3] == got[4] == "århus"
