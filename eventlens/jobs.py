"""Command-line entry points: read an input location, run a job, write its outputs.

    python -m eventlens.jobs hot-items --input /data/tables --output /data/out/hot
    python -m eventlens.jobs hot-items --input /data/logs --format text --output /data/out/hot
    python -m eventlens.jobs store-views --input /data/new_events --output /data/store
    python -m eventlens.jobs hot-items --input /data/store --format stored --size "7 days" --slide "1 day" --output /data/out/week
    python -m eventlens.jobs ad-clicks --input /data/tables --output /data/out/clicks
    python -m eventlens.jobs channel-stats --input /data/tables --output /data/out/channels
    python -m eventlens.jobs login-alerts --detector pattern --input /data/tables --output /data/out/a
    python -m eventlens.jobs parse --kind click --input /data/logs --output /data/out/parsed
    python -m eventlens.jobs check-times --table ad_clicks --input /data/tables --output /data/out/checked
    python -m eventlens.jobs stream --job ad-clicks --every "10 seconds" --input /data/tables --output /data/out/s
    python -m eventlens.jobs hot-items-live --every "10 seconds" --input /data/logs --output /data/out/live
    python -m eventlens.jobs ad-clicks-live --every "10 seconds" --input /data/logs --output /data/out/clicks_live
    python -m eventlens.jobs login-alerts-live --every "10 seconds" --input /data/logs --output /data/out/alerts_live

``--input`` is a folder of event tables (Parquet, named after the table) or,
with ``--format text``, a folder of raw comma-separated log files laid out as
``{kind}/dt={day}/{collector}.csv``.  ``store-views`` adds the views of new events to a
store of counts, which ``hot-items`` ranks with ``--format stored``.  Every job writes Parquet under
``--output``: one folder per labelled output, plus ``quarantine`` for the bad
lines of text input.  Defaults are the values the jobs were designed with.

The streaming commands run until they are stopped when given ``--every``; without it
they take what is there and end.  Their state and outputs live under ``--output``, so
starting one again with the same folders goes on where it stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.ad_clicks import blacklist_warnings, capped_clicks, province_counts
from eventlens.plans.hot_items import leaderboard_text, top_items
from eventlens.plans.logins import consecutive_fails, fail_bursts, fail_pattern
from eventlens.plans.marketing import channel_window_counts
from eventlens.plans.quality import split_by_time
from eventlens.plans.view_store import add_views, stored_top_items, stored_views
from eventlens.session import prepare
from eventlens.sources.logs import bad_lines, parse_lines, read_log_files, with_arrival_seq
from eventlens.sources.tables import SCHEMAS, read_table
from eventlens.streaming import jobs as streams
from eventlens.streaming.live import live_ad_clicks, live_leaderboard, live_login_alerts

KIND_OF_TABLE = {"user_behavior": "behavior", "ad_clicks": "click", "login_events": "login"}

#: What the streaming command runs: the table each job follows, and the job.
STREAMS = {
    "hot-items": ("user_behavior", streams.hot_items_stream_job),
    "ad-clicks": ("ad_clicks", streams.ad_click_stream_job),
    "channel-stats": ("market_events", streams.channel_stats_stream_job),
    "consecutive-fails": ("login_events", streams.consecutive_fails_stream_job),
    "fail-pattern": ("login_events", streams.fail_pattern_stream_job),
    "fail-bursts": ("login_events", streams.fail_bursts_stream_job),
    "cart-reminders": ("user_behavior", streams.cart_reminders_stream_job),
}


def _events(spark: SparkSession, args, table: str) -> tuple[DataFrame, list[str], DataFrame | None]:
    """The job's typed events, their arrival order, and bad lines if read from text."""
    if args.format == "text":
        lines = read_log_files(spark, args.input, root=args.input)
        kind = KIND_OF_TABLE[table]
        mine = lines.where(lines.file.startswith(kind + "/"))
        return with_arrival_seq(parse_lines(mine, kind)), ["seq"], bad_lines(mine)
    return read_table(spark, args.input, table), ["seq"], None


def _write(df: DataFrame, path: str, mode: str) -> None:
    df.write.mode(mode).parquet(path)


def run(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventlens.jobs")
    sub = parser.add_subparsers(dest="job", required=True)

    def common(p, *formats):
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--format", choices=["table", "text", *formats], default="table")
        p.add_argument("--mode", default="errorifexists",
                       help="Spark save mode for the outputs")

    p = sub.add_parser("store-views", help="add the views of new events to a store of counts per item and five minutes")
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)

    p = sub.add_parser("hot-items", help="top viewed items per sliding window")
    common(p, "stored")
    p.add_argument("--n", type=int, default=5)
    p.add_argument("--size", default="1 hour")
    p.add_argument("--slide", default="5 minutes")
    p.add_argument("--behavior", default="pv")

    p = sub.add_parser("ad-clicks", help="capped province counts and spam warnings")
    common(p)
    p.add_argument("--max-clicks", type=int, default=100)
    p.add_argument("--size", default="1 hour")
    p.add_argument("--slide", default="5 seconds")

    p = sub.add_parser("channel-stats", help="marketing events per channel per sliding window")
    common(p)
    p.add_argument("--size", default="1 day")
    p.add_argument("--slide", default="5 seconds")
    p.add_argument("--exclude", default="uninstall", help="comma-separated behaviours to drop")

    p = sub.add_parser("login-alerts", help="login failure detectors")
    common(p)
    p.add_argument("--detector", choices=["burst", "consecutive", "pattern"], default="burst")
    p.add_argument("--min-fails", type=int, default=2)
    p.add_argument("--within", default="2 seconds")
    p.add_argument("--mode-of-burst", dest="burst_mode", default="anchored",
                   choices=["anchored", "per_failure", "trailing"])
    p.add_argument("--times", type=int, default=2)

    p = sub.add_parser("parse", help="typed rows of raw log files, bad lines set aside")
    p.add_argument("--kind", choices=list(KIND_OF_TABLE.values()), required=True)
    common(p)

    p = sub.add_parser("check-times", help="a table without missing or impossible times, those set aside")
    p.add_argument("--table", choices=[t for t in SCHEMAS if t != "log_lines"], required=True)
    common(p)

    def follow(p):
        p.add_argument("--input", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--every", help="look for new files this often until stopped, e.g. '10 seconds'")
        p.add_argument("--files-per-batch", type=int, default=1000)

    p = sub.add_parser("stream", help="a job over a table folder that files are added to")
    p.add_argument("--job", dest="stream", choices=list(STREAMS), required=True)
    follow(p)

    p = sub.add_parser("hot-items-live", help="print a leaderboard whenever a window of the log files closes")
    follow(p)
    p.add_argument("--n", type=int, default=5)
    p.add_argument("--size", default="1 hour")
    p.add_argument("--slide", default="5 minutes")
    p.add_argument("--behavior", default="pv")
    p.add_argument("--lateness", default="1 day", help="how far behind the newest event a view may come")

    p = sub.add_parser("ad-clicks-live", help="capped province counts and spam warnings of click log files")
    follow(p)
    p.add_argument("--max-clicks", type=int, default=100)
    p.add_argument("--size", default="1 hour")
    p.add_argument("--slide", default="5 seconds")

    p = sub.add_parser("login-alerts-live", help="the alerts of all login detectors on login log files")
    follow(p)
    p.add_argument("--min-fails", type=int, default=2)
    p.add_argument("--within", default="2 seconds")

    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"eventlens-{args.job}").getOrCreate()
    prepare(spark)
    out = args.output.rstrip("/")

    bad = None
    if args.job == "store-views":
        add_views(read_table(spark, args.input, "user_behavior"), f"{out}/views")
    elif args.job == "hot-items":
        if args.format == "stored":
            ranked = stored_top_items(stored_views(spark, f"{args.input.rstrip('/')}/views"), args.n, args.size, args.slide)
        else:
            events, _, bad = _events(spark, args, "user_behavior")
            ranked = top_items(events, args.n, args.size, args.slide, args.behavior)
        _write(ranked, f"{out}/ranked", args.mode)
        _write(leaderboard_text(spark.read.parquet(f"{out}/ranked")), f"{out}/reports", args.mode)
    elif args.job == "parse":
        lines = read_log_files(spark, f"{args.input.rstrip('/')}/{args.kind}", root=args.input)
        _write(parse_lines(lines, args.kind), f"{out}/rows", args.mode)
        bad = bad_lines(lines)
    elif args.job == "check-times":
        good, bad = split_by_time(read_table(spark, args.input, args.table), args.table)
        _write(good, f"{out}/rows", args.mode)
    elif args.job == "stream":
        table, job = STREAMS[args.stream]
        job(spark, streams.table_stream(spark, args.input, table, args.files_per_batch), root=out,
            final=False, every=args.every)
    elif args.job == "hot-items-live":
        live_leaderboard(spark, args.input, args.n, args.size, args.slide, args.behavior, args.lateness,
                         args.files_per_batch, root=out, final=False, every=args.every, show=True)
    elif args.job == "ad-clicks-live":
        live_ad_clicks(spark, args.input, args.max_clicks, args.size, args.slide, args.files_per_batch, root=out,
                       final=False, every=args.every)
    elif args.job == "login-alerts-live":
        live_login_alerts(spark, args.input, args.within, args.min_fails, args.files_per_batch, root=out,
                          final=False, every=args.every)
    elif args.job == "ad-clicks":
        clicks, order, bad = _events(spark, args, "ad_clicks")
        passed = capped_clicks(clicks, args.max_clicks, order=order)
        _write(province_counts(passed, args.size, args.slide), f"{out}/counts", args.mode)
        _write(blacklist_warnings(clicks, args.max_clicks), f"{out}/warnings", args.mode)
    elif args.job == "channel-stats":
        events = read_table(spark, args.input, "market_events")
        exclude = tuple(v for v in args.exclude.split(",") if v)
        _write(channel_window_counts(events, args.size, args.slide, exclude), f"{out}/counts",
               args.mode)
    else:
        logins, _, bad = _events(spark, args, "login_events")
        if args.detector == "burst":
            alerts = fail_bursts(logins, args.min_fails, args.within, args.burst_mode)
        elif args.detector == "consecutive":
            alerts = consecutive_fails(logins, args.within)
        else:
            alerts = fail_pattern(logins, args.times, args.within)
        _write(alerts, f"{out}/alerts", args.mode)
    if bad is not None:
        _write(bad, f"{out}/quarantine", args.mode)


if __name__ == "__main__":
    run()
