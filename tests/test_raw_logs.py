"""Raw log parsing, quarantine and the end-to-end jobs from text."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventlens.plans import raw_logs as rl
from eventlens.sources.logs import bad_lines, parse_lines, read_log_files

from conftest import assert_same_rows, duck

CASES = [
    (rl.parse_behavior_log, rl.PARSE_BEHAVIOR_LOG_SQL),
    (rl.parse_click_log, rl.PARSE_CLICK_LOG_SQL),
    (rl.parse_login_log, rl.PARSE_LOGIN_LOG_SQL),
    (rl.log_file_summary, rl.LOG_FILE_SUMMARY_SQL),
    (rl.hot_items_from_log_files, rl.HOT_ITEMS_FROM_LOG_FILES_SQL),
    (rl.ad_click_counts_from_log_files, rl.AD_CLICK_COUNTS_FROM_LOG_FILES_SQL),
    (rl.login_fail_pattern_from_log_files, rl.LOGIN_FAIL_PATTERN_FROM_LOG_FILES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_dir, odd_dir, query, sql, which):
    base = small_dir if which == "small" else odd_dir
    assert_same_rows(query(spark, base), sql, base)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_good_and_bad_partition_the_lines(spark, small_dir, odd_dir, which):
    base = small_dir if which == "small" else odd_dir
    good = sum(getattr(rl, f"parse_{k}_log")(spark, base).count()
               for k in ("behavior", "click", "login"))
    bad = rl.bad_log_lines(spark, base)
    total = duck(base).execute("SELECT count(*) FROM log_lines").fetchone()[0]
    assert good + bad.count() == total
    assert bad.where(F.col("reason").isNull()).count() == 0


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def test_damaged_lines(spark):
    f = "behavior/dt=2026-10-05/c1.csv"
    rows = [
        (f, 1, "\ufeff1,2,3,pv,1791158400"),           # byte-order mark
        (f, 2, "user_id,item_id,category_id,behavior,ts"),  # header line
        (f, 3, "1,2,3,pv,1791158400\r"),               # carriage return
        (f, 4, "1,2,3,pv"),                            # missing field
        (f, 5, "1,2,3,pv,1791158400,extra," + "x" * 3000),  # extra fields
        (f, 6, " 1,2,3,pv,1791158400"),                # space
        (f, 7, '"1",2,3,pv,1791158400'),               # quoted
        (f, 8, ""),                                    # empty
        (f, 9, "+1,-2,3,,-5"),                         # signs, empty behaviour
        (f, 10, "1,2,99999999999,pv,5"),               # category beyond INT
        ("other/x.csv", 1, "1,2,3,pv,5"),              # unknown kind
    ]
    lines = _lines(spark, rows)
    good = {r.line_no: r for r in parse_lines(lines, "behavior").collect()}
    assert sorted(good) == [5, 9]
    assert good[9].user_id == 1 and good[9].item_id == -2 and good[9].behavior == ""
    assert good[9].ts == -5
    reasons = {(r.file, r.line_no): r.reason for r in bad_lines(lines).collect()}
    assert len(reasons) == 9
    assert reasons[(f, 4)] == "too_few_fields" and reasons[(f, 8)] == "too_few_fields"
    assert reasons[(f, 1)] == "bad_user_id" and reasons[(f, 3)] == "bad_ts"
    assert reasons[(f, 10)] == "bad_category_id"
    assert reasons[("other/x.csv", 1)] == "unknown_kind"


def test_file_reader_round_trip(spark, odd_dir):
    """Writing the lines as files and reading them back gives the same rows."""
    con = duck(odd_dir)
    rows = con.execute("SELECT file, line_no, line FROM log_lines ORDER BY file, line_no").fetchall()
    root = tempfile.mkdtemp(prefix="eventlens-logs-")
    by_file = {}
    for file, no, line in rows:
        by_file.setdefault(file, []).append((no, line))
    expected = set()
    for file, items in by_file.items():
        items.sort()
        # Files hold the lines in line order; numbering restarts per file.
        path = os.path.join(root, file)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(line for _, line in items) + "\n")
        expected.update((file, i + 1, line) for i, (_, line) in enumerate(items))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_log_files(spark, root, root=root)
        got_rows = {(r.file, r.line_no, r.line) for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got_rows == expected


def test_lines_stay_where_they_are_read(spark, tmp_path):
    """A file's lines don't gather in one task to be numbered."""
    (tmp_path / "a.csv").write_text("1\n2\n")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = read_log_files(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
