"""Streaming jobs agree with the batch jobs and survive a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airtime.operators.credits import HOST_SLOTS
from airtime.operators.eligibility import ELIGIBLE_COLUMNS
from airtime.plans import jobs, scoring
from airtime.sources.readers import Tables
from airtime.streaming import (
    land_eligible_lines,
    streaming_attribute_affinity,
    streaming_host_affinity,
    streaming_weekly_scores,
    weekly_host_lines,
)
from airtime.streaming.landing import land_lines, landed_window
from tests.conftest import assert_same_rows, tables_dir


def _write_feed(spark, base, feed, months=None):
    """Split order lines into one file per arrival month, oldest first."""
    lines = Tables(spark, base).order_lines()
    all_months = sorted(
        r[0] for r in lines.select(F.date_format("loaded_at", "yyyy-MM")).distinct().collect()
    )
    for m in all_months if months is None else [x for x in all_months if x in months]:
        lines.where(F.date_format("loaded_at", "yyyy-MM") == m).coalesce(1).write.mode("overwrite").parquet(
            f"{feed}/loaded={m}"
        )
    return all_months


@pytest.fixture(scope="module")
def base():
    return tables_dir("sf0.001")


def test_streamed_host_affinity_equals_batch(spark, tmp_path, base):
    feed = str(tmp_path / "feed")
    _write_feed(spark, base, feed)
    t = Tables(spark, base)
    as_of = jobs.latest_snapshot_week(t)
    streamed = streaming_host_affinity(
        spark, f"{feed}/*", t.showings(), str(tmp_path / "state"), str(tmp_path / "scores"),
        str(tmp_path / "ck"), as_of=as_of, max_files_per_trigger=4,
    )
    batch = jobs.host_affinity(spark, base, as_of=as_of)
    assert streamed.count() > 0
    assert_same_rows(streamed.collect(), batch.select(*streamed.columns).collect(), streamed.columns)


def test_streamed_attribute_affinity_equals_batch(spark, tmp_path, base):
    feed = str(tmp_path / "feed")
    _write_feed(spark, base, feed)
    t = Tables(spark, base)
    as_of = jobs.latest_snapshot_week(t)
    dims = ("show_brand", "brand", "department")
    streamed = streaming_attribute_affinity(
        spark, f"{feed}/*", t.showings(), str(tmp_path / "state"),
        {d: str(tmp_path / f"scores_{d}") for d in dims}, str(tmp_path / "ck"),
        as_of=as_of, max_files_per_trigger=8, refresh_every=1000,
    )
    for dim, job in (
        ("show_brand", jobs.show_brand_affinity),
        ("brand", jobs.brand_affinity),
        ("department", jobs.department_affinity),
    ):
        got = streamed.where(F.col("dimension") == dim).drop("dimension")
        want = job(spark, base, as_of=as_of).select(
            "cust_id", F.col(dim).alias("value"), "orders", "spend", "share", "baseline",
            F.col(f"{dim}_affinity_score").alias("score"),
        )
        assert got.count() > 0
        assert_same_rows(got.collect(), want.collect(), got.columns)


def test_sink_restart_writes_each_line_once(spark, tmp_path, base):
    feed = str(tmp_path / "feed")
    months = _write_feed(spark, base, feed, months=[])
    first, rest = months[: len(months) // 2], months[len(months) // 2 :]
    _write_feed(spark, base, feed, months=first)
    t = Tables(spark, base)
    table, ck = str(tmp_path / "eligible"), str(tmp_path / "ck")
    land_eligible_lines(spark, f"{feed}/*", t.showings(), table, ck, max_files_per_trigger=3)
    # A second run on the same checkpoint with nothing new adds nothing.
    land_eligible_lines(spark, f"{feed}/*", t.showings(), table, ck)
    _write_feed(spark, base, feed, months=rest)
    landed = land_eligible_lines(spark, f"{feed}/*", t.showings(), table, ck, max_files_per_trigger=3)
    as_of = jobs.latest_snapshot_week(t)
    import datetime as dt

    window = landed.where(
        (F.col("order_week") >= F.lit(as_of - dt.timedelta(days=364))) & (F.col("order_week") < F.lit(as_of))
    ).select(*ELIGIBLE_COLUMNS)
    expected = jobs.eligible_sales(spark, base, as_of=as_of)
    assert_same_rows(window.collect(), expected.collect(), list(ELIGIBLE_COLUMNS))


def test_weekly_counts_restart_without_double_counting(spark, tmp_path, base):
    feed = str(tmp_path / "feed")
    months = _write_feed(spark, base, feed, months=[])
    _write_feed(spark, base, feed, months=months[:7])
    t = Tables(spark, base)
    table, ck = str(tmp_path / "weekly"), str(tmp_path / "ck")
    weekly_host_lines(spark, f"{feed}/*", t.showings(), table, ck, max_files_per_trigger=2)
    _write_feed(spark, base, feed, months=months[7:])
    resumed = weekly_host_lines(spark, f"{feed}/*", t.showings(), table, ck, max_files_per_trigger=2)

    feed2 = str(tmp_path / "feed2")
    _write_feed(spark, base, feed2)
    once = weekly_host_lines(
        spark, f"{feed2}/*", t.showings(), str(tmp_path / "weekly2"), str(tmp_path / "ck2")
    )
    assert resumed.count() > 0
    assert_same_rows(resumed.collect(), once.collect(), resumed.columns)

    # Brute force in pandas, straight from the tables.
    import pandas as pd

    ol = pd.read_parquet(f"{base}/order_lines.parquet")
    sh = pd.read_parquet(f"{base}/showings.parquet")
    q = ol[
        (ol.broadcast_influenced == "Influenced")
        & (ol.company == "MAIN")
        & (ol.order_cancel_reason_group_code.fillna(0) != -100)
        & ol.calculated_order_total.notna()
        & (ol.calculated_order_total != 0)
    ].merge(sh, on="showing_id")
    week = q.order_date_time.dt.normalize() - pd.to_timedelta(q.order_date_time.dt.weekday, unit="D")
    q = q.assign(week=week)[q.loaded_at < week + pd.Timedelta(days=21)]
    expected = {}
    for _, r in q.iterrows():
        for h in {h for h in (r.host_full_name_1, r.host_full_name_2) if isinstance(h, str) and h != ""}:
            key = (r.week.to_pydatetime(), h)
            expected[key] = expected.get(key, 0) + 1
    got = {(r["week_start"], r["host"]): r["lines"] for r in resumed.collect()}
    assert got == expected


def test_streamed_host_affinity_resumes_without_double_counting(spark, tmp_path, base):
    feed = str(tmp_path / "feed")
    months = _write_feed(spark, base, feed, months=[])
    _write_feed(spark, base, feed, months=months[: len(months) // 2])
    t = Tables(spark, base)
    as_of = jobs.latest_snapshot_week(t)
    args = (t.showings(), str(tmp_path / "state"), str(tmp_path / "scores"), str(tmp_path / "ck"))
    streaming_host_affinity(spark, f"{feed}/*", *args, as_of=as_of, max_files_per_trigger=3)
    # Running again with nothing new changes nothing.
    streaming_host_affinity(spark, f"{feed}/*", *args, as_of=as_of)
    _write_feed(spark, base, feed, months=months[len(months) // 2 :])
    resumed = streaming_host_affinity(spark, f"{feed}/*", *args, as_of=as_of, max_files_per_trigger=3)
    batch = jobs.host_affinity(spark, base, as_of=as_of)
    assert_same_rows(resumed.collect(), batch.select(*resumed.columns).collect(), resumed.columns)


def _lines_until(spark, base, folder, loaded_before):
    """A copy of the tables that scoring reads, with only the lines loaded before a time."""
    t = Tables(spark, base)
    lines = t.order_lines().where(F.col("loaded_at") < F.lit(loaded_before).cast("timestamp_ntz"))
    lines.write.parquet(f"{folder}/order_lines.parquet")
    t.showings().write.parquet(f"{folder}/showings.parquet")
    return folder


def test_scores_are_right_after_every_batch(spark, tmp_path, base, monkeypatch):
    """The table written after each micro-batch equals the batch job over the lines read so far."""
    from airtime.streaming import affinity

    feed, table = str(tmp_path / "feed"), str(tmp_path / "scores")
    months = _write_feed(spark, base, feed)[-4:]
    seen = []
    land = affinity.note_progress

    def noted(batch, state, batch_id):
        if batch_id > 0:
            seen.append(spark.read.parquet(table).collect())
        return land(batch, state, batch_id)

    monkeypatch.setattr(affinity, "note_progress", noted)
    as_of = jobs.latest_snapshot_week(Tables(spark, base))
    final = streaming_host_affinity(
        spark, f"{feed}/*", Tables(spark, base).showings(), str(tmp_path / "state"), table, str(tmp_path / "ck"),
        as_of=as_of, max_files_per_trigger=1,
    )
    for rows, month in zip(seen[-3:], months[1:]):
        until = _lines_until(spark, base, str(tmp_path / month), f"{month}-01")
        expected = jobs.host_affinity(spark, until, as_of=as_of)
        assert rows
        assert_same_rows(rows, expected.collect(), final.columns)


def test_weeks_are_published_as_known_on_their_monday(spark, tmp_path, base):
    feed = str(tmp_path / "feed")
    months = _write_feed(spark, base, feed, months=[])
    args = (Tables(spark, base).showings(), str(tmp_path / "state"), str(tmp_path / "weekly"), str(tmp_path / "ck"))
    weeks = dict(first="2024-05-13", last="2024-07-01", max_files_per_trigger=2)
    _write_feed(spark, base, feed, months=months[:17])
    early = streaming_weekly_scores(spark, f"{feed}/*", *args, **weeks, feed_ends=False).collect()
    assert {str(r.week_of) for r in early} == {"2024-05-13", "2024-05-20", "2024-05-27"}
    _write_feed(spark, base, feed, months=months[17:])
    got = streaming_weekly_scores(spark, f"{feed}/*", *args, **weeks)
    assert set(early) <= set(got.collect())
    for monday in ("2024-05-20", "2024-06-17", "2024-07-01"):
        until = _lines_until(spark, base, str(tmp_path / monday), monday)
        expected = jobs.host_affinity(spark, until, as_of=monday).select("cust_id", "host", "host_affinity_score")
        assert expected.count() > 0
        assert_same_rows(got.where(F.col("week_of") == monday).drop("week_of").collect(), expected.collect(), expected.columns)


def test_weekly_counts_wait_for_their_allowance(spark, tmp_path, base):
    feed = str(tmp_path / "feed")
    months = _write_feed(spark, base, feed, months=[])
    _write_feed(spark, base, feed, months=months[:6])
    args = (Tables(spark, base).showings(), str(tmp_path / "weekly"), str(tmp_path / "ck"))
    closed = weekly_host_lines(spark, f"{feed}/*", *args, max_files_per_trigger=1, feed_ends=False)
    latest = Tables(spark, base).order_lines().where(F.date_format("loaded_at", "yyyy-MM") <= months[5]).agg(F.max("loaded_at")).first()[0]
    import datetime as dt

    published = {r.week_start for r in closed.collect()}
    assert published and all(week + dt.timedelta(days=21) <= latest for week in published)
    assert max(published) + dt.timedelta(days=28) > latest
    everything = {r.week_start for r in weekly_host_lines(spark, f"{feed}/*", *args).collect()}
    assert published < everything


def _joins_by_broadcast(df):
    return "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_landed_lines_are_not_joined_by_sending_all_showings(spark, base):
    """Each micro-batch would send them again."""
    from airtime.streaming.feed import qualifying_stream

    t = Tables(spark, base)
    assert not _joins_by_broadcast(qualifying_stream(t.order_lines(), t.showings()))


def test_affinity_does_not_send_all_showings(spark, tmp_path, base):
    t = Tables(spark, base)
    land_lines(t.order_lines(), str(tmp_path), 0, "MAIN")
    window = landed_window(spark, str(tmp_path), t.showings(), ("sps", "brand"), jobs.latest_snapshot_week(t))
    assert not _joins_by_broadcast(window)


def test_a_refresh_reads_landed_lines_and_showings_once(spark, tmp_path, base):
    """Shares and baselines start with the same lines and showings."""
    t = Tables(spark, base)
    land_lines(t.order_lines(), str(tmp_path), 0, "MAIN")
    window = landed_window(spark, str(tmp_path), t.showings(), ("sps", *HOST_SLOTS), jobs.latest_snapshot_week(t))
    scores = scoring.affinity(window, "host")
    assert scores.collect()
    ran = scores._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("FileScan parquet") == 2


def test_weekly_counts_do_not_send_all_showings(spark, tmp_path, base, monkeypatch):
    from airtime.streaming import weekly

    feed, seen, write = str(tmp_path / "feed"), [], weekly.write_batch
    _write_feed(spark, base, feed, months=["2023-03"])
    monkeypatch.setattr(weekly, "write_batch", lambda df, *args: (seen.append(_joins_by_broadcast(df)), write(df, *args)))
    weekly_host_lines(spark, f"{feed}/*", Tables(spark, base).showings(), str(tmp_path / "weekly"), str(tmp_path / "ck"))
    assert seen == [False]
