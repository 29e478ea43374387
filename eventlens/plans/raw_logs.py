"""Jobs over the raw log lines: parsing, quarantine, per-file summaries and
the three main jobs run end to end from text.

The end-to-end jobs use line position as arrival order: files in code-point
order of their path, then line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.plans.ad_clicks import blacklist_warnings, capped_clicks, province_counts
from eventlens.plans.hot_items import top_items
from eventlens.plans.logins import fail_pattern
from eventlens.sources.logs import bad_lines, checked_lines, parse_lines
from eventlens.sources.tables import read_table

TABLE = "log_lines"


def _lines(spark, base_dir):
    return read_table(spark, base_dir, TABLE)


def parse_behavior_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed behaviour events from the good lines of behaviour log files."""
    return parse_lines(_lines(spark, base_dir), "behavior")


def parse_click_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed ad clicks from the good lines of click log files."""
    return parse_lines(_lines(spark, base_dir), "click")


def parse_login_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed login attempts from the good lines of login log files."""
    return parse_lines(_lines(spark, base_dir), "login")


def bad_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that fail their file kind's layout, with the first failing check."""
    return bad_lines(_lines(spark, base_dir))


def log_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: lines, bad lines, time range of good lines, last line number."""
    checked = checked_lines(_lines(spark, base_dir))
    ts_index = {"behavior": 4, "click": 4, "login": 3}
    good_ts = None
    for kind, i in ts_index.items():
        expr = F.when(F.col("kind") == kind, F.col("_parts").getItem(i).try_cast("bigint"))
        good_ts = expr if good_ts is None else F.coalesce(good_ts, expr)
    good_ts = F.when(F.col("reason").isNull(), good_ts)
    return (checked.groupBy("file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("reason").isNotNull()).alias("bad"),
                 F.min(good_ts).alias("first_ts"), F.max(good_ts).alias("last_ts"),
                 F.max("line_no").alias("max_line_no")))


def hot_items_from_log_files(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """Top five viewed items per sliding hour, from raw behaviour lines."""
    return top_items(parse_lines(_lines(spark, base_dir), "behavior"), n)


def ad_click_counts_from_log_files(spark: SparkSession, base_dir: str,
                                   max_count: int = 100) -> DataFrame:
    """Capped province counts per sliding hour (5 s slide), from raw click lines."""
    clicks = parse_lines(_lines(spark, base_dir), "click")
    return province_counts(capped_clicks(clicks, max_count, order=("file", "line_no")))


def ad_click_warnings_from_log_files(spark: SparkSession, base_dir: str,
                                     max_count: int = 100) -> DataFrame:
    """The second output of the click job run from raw lines: spam warnings."""
    return blacklist_warnings(parse_lines(_lines(spark, base_dir), "click"), max_count)


def login_fail_pattern_from_log_files(spark: SparkSession, base_dir: str,
                                      within="2 seconds") -> DataFrame:
    """Quick consecutive failure pairs in event-time order, from raw login lines."""
    logins = parse_lines(_lines(spark, base_dir), "login")
    return fail_pattern(logins, 2, within, order=("ts", "file", "line_no"))


# ---------------------------------------------------------------- reference SQL

_NUM = "regexp_full_match({f}, '[+-]?[0-9]+')"


def _parse_sql(kind: str, fields: list[tuple[str, str]]) -> str:
    n = len(fields)
    checks, cols = [], []
    for i, (name, typ) in enumerate(fields, start=1):
        f = f"p[{i}]"
        if typ == "string":
            cols.append(f"{f} AS {name}")
        else:
            checks.append(f"{_NUM.format(f=f)} AND try_cast({f} AS {typ}) IS NOT NULL")
            cols.append(f"try_cast({f} AS {typ}) AS {name}")
    return f"""
WITH s AS (SELECT file, line_no, string_split(line, ',') AS p FROM log_lines
           WHERE starts_with(file, '{kind}/'))
SELECT file, line_no, {', '.join(cols)} FROM s
WHERE len(p) >= {n} AND {' AND '.join(checks)}
"""


PARSE_BEHAVIOR_LOG_SQL = _parse_sql("behavior", [
    ("user_id", "BIGINT"), ("item_id", "BIGINT"), ("category_id", "INTEGER"),
    ("behavior", "string"), ("ts", "BIGINT")])
PARSE_CLICK_LOG_SQL = _parse_sql("click", [
    ("user_id", "BIGINT"), ("ad_id", "BIGINT"), ("province", "string"), ("city", "string"),
    ("ts", "BIGINT")])
PARSE_LOGIN_LOG_SQL = _parse_sql("login", [
    ("user_id", "BIGINT"), ("ip", "string"), ("event", "string"), ("ts", "BIGINT")])

HOT_ITEMS_FROM_LOG_FILES_SQL = f"""
WITH b AS ({PARSE_BEHAVIOR_LOG_SQL}),
v AS (SELECT item_id, ts * 1000 AS t FROM b WHERE behavior = 'pv'),
c AS (SELECT item_id, (t - ((t % 300000) + 300000) % 300000) + 300000 * k AS window_end,
             count(*)::BIGINT AS count FROM v, range(1, 13) AS r(k) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, item_id) AS rank
      FROM c)
SELECT window_end, rank::INT AS rank, item_id, count FROM r WHERE rank <= 5
"""

AD_CLICK_COUNTS_FROM_LOG_FILES_SQL = f"""
WITH c AS ({PARSE_CLICK_LOG_SQL}),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id,
        (TIMESTAMP '1970-01-01' + to_seconds(ts))::DATE ORDER BY file, line_no) AS no FROM c),
e AS (SELECT province, (ts * 1000 - (((ts * 1000) % 5000) + 5000) % 5000) + 5000 * k AS we
      FROM n, range(1, 721) AS r(k) WHERE no <= 100)
SELECT strftime(make_timestamp(we * 1000), '%Y-%m-%d %H:%M:%S') || '.0' AS window_end,
       province, count(*)::BIGINT AS count
FROM e GROUP BY we, province
"""

LOGIN_FAIL_PATTERN_FROM_LOG_FILES_SQL = f"""
WITH l AS ({PARSE_LOGIN_LOG_SQL}),
a AS (SELECT user_id, ts, coalesce(event = 'fail', false) AS f,
             lead(coalesce(event = 'fail', false)) OVER w AS nf, lead(ts) OVER w AS nt
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY ts, file, line_no))
SELECT user_id, ts AS first_fail_time, nt AS last_fail_time, 'login fail' AS warning_msg
FROM a WHERE f AND nf AND nt - ts < 2
"""

LOG_FILE_SUMMARY_SQL = f"""
WITH g AS (
  SELECT file, line_no, ts FROM ({PARSE_BEHAVIOR_LOG_SQL})
  UNION ALL SELECT file, line_no, ts FROM ({PARSE_CLICK_LOG_SQL})
  UNION ALL SELECT file, line_no, ts FROM ({PARSE_LOGIN_LOG_SQL})),
a AS (SELECT l.file, l.line_no, g.ts, g.line_no IS NOT NULL AS good
      FROM log_lines l LEFT JOIN g ON l.file = g.file AND l.line_no = g.line_no)
SELECT file, count(*)::BIGINT AS lines, count(*) FILTER (WHERE NOT good)::BIGINT AS bad,
       min(ts) AS first_ts, max(ts) AS last_ts, max(line_no) AS max_line_no
FROM a GROUP BY file
"""
