"""The command-line jobs write the same rows as the library functions."""

import os
import tempfile

from eventlens import jobs
from eventlens.plans import ad_clicks, hot_items, logins, quality, raw_logs
from eventlens.sources.tables import read_table

from conftest import canon


def _same(spark, path, df):
    got = canon(spark.read.parquet(path).toPandas())
    want = canon(df.toPandas())
    assert got.equals(want)


def test_hot_items_and_clicks_from_tables(spark, small_dir):
    out = tempfile.mkdtemp(prefix="eventlens-cli-")
    jobs.run(["hot-items", "--input", small_dir, "--output", f"{out}/hot"], spark)
    _same(spark, f"{out}/hot/ranked", hot_items.hot_items_top5(spark, small_dir))
    jobs.run(["ad-clicks", "--input", small_dir, "--output", f"{out}/ads", "--max-clicks", "1",
              "--slide", "5 minutes"], spark)
    _same(spark, f"{out}/ads/warnings", ad_clicks.ad_click_blacklist_warnings(spark, small_dir, 1))
    jobs.run(["login-alerts", "--detector", "pattern", "--within", "1 day",
              "--input", small_dir, "--output", f"{out}/log"], spark)
    _same(spark, f"{out}/log/alerts", logins.login_fail_pattern(spark, small_dir, "1 day"))


def test_login_pattern_from_text_files(spark, odd_dir):
    import duckdb
    con = duckdb.connect()
    rows = con.execute(f"SELECT file, line_no, line FROM '{odd_dir}/log_lines.parquet' "
                       "WHERE starts_with(file, 'login/') ORDER BY file, line_no").fetchall()
    root = tempfile.mkdtemp(prefix="eventlens-text-")
    by_file = {}
    for f, _, line in rows:
        by_file.setdefault(f, []).append(line)
    for f, lines in by_file.items():
        path = os.path.join(root, f)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    out = tempfile.mkdtemp(prefix="eventlens-cli-")
    jobs.run(["login-alerts", "--detector", "pattern", "--format", "text", "--within", "1 day",
              "--input", root, "--output", out], spark)
    _same(spark, f"{out}/alerts", raw_logs.login_fail_pattern_from_log_files(spark, odd_dir, "1 day"))
    quarantine = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantine == raw_logs.bad_log_lines(spark, odd_dir).where("file LIKE 'login/%'").count() > 0
    jobs.run(["parse", "--kind", "login", "--input", root, "--output", f"{out}/parsed"], spark)
    rows = spark.read.parquet(f"{out}/parsed/rows")
    want = raw_logs.parse_login_log(spark, odd_dir)
    assert canon(rows.drop("line_no").toPandas()).equals(canon(want.drop("line_no").toPandas()))
    assert spark.read.parquet(f"{out}/parsed/quarantine").count() == quarantine


def test_bad_times_are_set_aside(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="eventlens-cli-")
    jobs.run(["check-times", "--table", "ad_clicks", "--input", odd_dir, "--output", out], spark)
    bad = spark.read.parquet(f"{out}/quarantine")
    found = quality.timestamp_validation(spark, odd_dir).where("table_name = 'ad_clicks'")
    assert canon(bad.select("seq", "ts", "reason").toPandas()).equals(
        canon(found.select("seq", "ts", "reason").toPandas()))
    assert spark.read.parquet(f"{out}/rows").count() + bad.count() == read_table(spark, odd_dir, "ad_clicks").count()


def test_stream_command_appends_alerts(spark, small_dir):
    out = tempfile.mkdtemp(prefix="eventlens-cli-")
    jobs.run(["stream", "--job", "consecutive-fails", "--input", small_dir, "--output", out], spark)
    stored = spark.read.parquet(f"{out}/output/alerts").drop("batch")
    assert canon(stored.toPandas()).equals(canon(logins.consecutive_login_fails(spark, small_dir).toPandas()))


def test_ranking_from_stored_views(spark, small_dir):
    out = tempfile.mkdtemp(prefix="eventlens-cli-")
    for _ in range(2):  # events that come again add nothing
        jobs.run(["store-views", "--input", small_dir, "--output", f"{out}/store"], spark)
    jobs.run(["hot-items", "--format", "stored", "--input", f"{out}/store", "--size", "7 days", "--slide", "1 day",
              "--output", f"{out}/week"], spark)
    events = read_table(spark, small_dir, "user_behavior").where("ts BETWEEN 946684800 AND 4102444799")
    _same(spark, f"{out}/week/ranked", hot_items.top_items(events.dropDuplicates(["seq"]), 5, "7 days", "1 day"))
