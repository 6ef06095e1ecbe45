"""Jobs that store, export or resume, and the approximate statistics."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from airtime.operators.credits import HOST_SLOTS, attribute_credit
from airtime.plans import jobs
from airtime.plans.campaigns import campaign_audience_batch
from airtime.sources.readers import Tables, load_source
from airtime.sources.schemas import CUSTOMER_CONTACTS, ORDER_LINES
from airtime.sources.writers import store_partitioned
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def small():
    return tables_dir("sf0.001")


def test_publishing_twice_replaces(spark, workspace, small):
    first = jobs.publish_host_scores(spark, small, workspace=workspace).collect()
    second = jobs.publish_host_scores(spark, small, workspace=workspace).collect()
    assert len(first) > 0 and sorted(first) == sorted(second)


def test_publishing_all_four_tables(spark, workspace, small):
    out = jobs.publish_attribute_scores(spark, small, workspace=workspace)
    dims = {r.dimension for r in out.select("dimension").distinct().collect()}
    assert dims == {"show_brand", "brand", "department", "host"}
    host = spark.read.parquet(f"{workspace}/tables/host_affinity_score")
    assert host.columns == ["cust_id", "host", "host_affinity_score"]
    assert host.count() == out.where(F.col("dimension") == "host").count()


def test_export_keeps_leading_zeros_and_nulls(spark, workspace, small):
    audience = jobs.target_customer_list(spark, small, workspace=workspace, num_total=50)
    name = "OPAL_HARBOR_CUSTOMER_LIST_50"
    schema = "cust_id long, " + ", ".join(f"{f.name} string" for f in CUSTOMER_CONTACTS.fields[1:])
    exported = _read_export(spark, schema, f"{workspace}/exports/audiences/{name}")
    expected = audience.orderBy("position").select(*exported.columns).collect()
    assert exported.collect() == expected
    assert any(r.primary_zip5 and r.primary_zip5.startswith("0") for r in expected) or all(
        r.primary_zip5 is None or len(r.primary_zip5) == 5 for r in expected
    )
    # A second export of the same name replaces the first.
    jobs.target_customer_list(spark, small, workspace=workspace, num_total=50)
    assert _read_export(spark, schema, f"{workspace}/exports/audiences/{name}").count() == len(expected)


def _read_export(spark, schema, path):
    # Read back with the writer's conventions: untrimmed, "" is an empty string.
    return (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .schema(schema)
        .csv(path)
    )


def test_target_list_fails_before_reading_without_lead(spark, workspace):
    with pytest.raises(ValueError):
        jobs.target_customer_list(spark, "/nonexistent", show_brand=None, department=None, workspace=workspace)


def test_snapshot_store_replaces_only_written_weeks(spark, tmp_path, small):
    t = Tables(spark, small)
    location = str(tmp_path / "clv")
    values = t.lifetime_values()
    store_partitioned(values, location, "week_of")
    last = values.agg(F.max("week_of")).first()[0]
    one_week = values.where(F.col("week_of") == last).limit(5)
    stored = store_partitioned(one_week, location, "week_of")
    assert stored.where(F.col("week_of") == last).count() == 5
    assert stored.where(F.col("week_of") != last).count() == values.where(F.col("week_of") != last).count()


def test_history_rerun_replaces_only_its_weeks(spark, workspace, small):
    last = jobs.latest_snapshot_week(Tables(spark, small))
    full = jobs.host_affinity_history(spark, small, first=last - dt.timedelta(days=14), last=last, workspace=workspace)
    columns = full.columns
    full_rows = full.collect()
    weeks = {r.week_of for r in full_rows}
    assert weeks == {last - dt.timedelta(days=14), last - dt.timedelta(days=7), last}
    again = jobs.host_affinity_history(spark, small, first=last, last=last, workspace=workspace).collect()
    stored = spark.read.parquet(f"{workspace}/tables/host_affinity_history")
    assert sorted(stored.select(*columns).collect()) == sorted(full_rows)
    for week in weeks:
        expected = jobs.host_affinity(spark, small, as_of=week).select("cust_id", "host", "host_affinity_score")
        got = [tuple(r)[1:] for r in full_rows if r.week_of == week]
        assert sorted(got) == sorted(tuple(r) for r in expected.collect())
    assert len(again) == sum(1 for r in full_rows if r.week_of == last)


def test_load_fails_on_undeclared_types(spark, tmp_path):
    bad = str(tmp_path / "bad")
    spark.range(3).select(F.col("id").cast("string").alias("customer_id")).write.parquet(bad)
    with pytest.raises(Exception):
        load_source(spark, "order_lines", bad).collect()


def test_load_keeps_every_row(spark):
    base = tables_dir("odd")
    import pyarrow.parquet as pq

    assert jobs.load_order_lines(spark, base).count() == pq.read_metadata(f"{base}/order_lines.parquet").num_rows
    assert jobs.load_order_lines(spark, base).schema == ORDER_LINES


def test_host_reach_within_five_percent(spark):
    base = tables_dir("sf0.01")
    lines = jobs.eligible_sales(spark, base)
    credits = attribute_credit(lines, "host", HOST_SLOTS)
    exact = {r.host: r.n for r in credits.groupBy("host").agg(F.count_distinct("cust_id").alias("n")).collect()}
    approx = {r.host: r.approx_customers for r in jobs.approx_host_reach(spark, base).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_quantiles_within_rank_bounds(spark):
    base = tables_dir("sf0.01")
    scores = jobs.host_affinity(spark, base).where(F.col("host_affinity_score").isNotNull())
    by_host = {}
    for r in scores.collect():
        by_host.setdefault(r.host, []).append(r.host_affinity_score)
    for r in jobs.approx_affinity_quantiles(spark, base).collect():
        values = sorted(by_host[r.host])
        n = len(values)
        target = math.ceil(r.percentile * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_clv_sample_size_is_binomial(spark):
    base = tables_dir("sf0.01")
    t = Tables(spark, base)
    week = jobs.latest_snapshot_week(t)
    n = t.lifetime_values().where(F.col("week_of") == week).count()
    got = jobs.clv_bernoulli_sample(spark, base).count()
    p = 0.01
    assert abs(got - p * n) <= 4 * math.sqrt(n * p * (1 - p))


def test_lifetime_value_model_beats_the_mean_on_held_out_customers(spark):
    out = jobs.lifetime_value_model(spark, tables_dir("sf0.01"))
    row = out.select("holdout_rmse", "baseline_rmse").first()
    assert row.holdout_rmse < 0.8 * row.baseline_rmse
    assert out.where(F.col("predicted_ltv").isNull()).count() == 0


def test_campaign_batch_resumes_without_redoing_requests(spark, tmp_path, small):
    t = Tables(spark, small)
    requests = t.campaign_requests().orderBy("request_id").limit(8)
    args = (t.score_tables(), t.lifetime_values(), t.contacts())
    root = str(tmp_path / "batch")
    campaign_audience_batch(requests.limit(4), *args, root)
    resumed = campaign_audience_batch(requests, *args, root)
    done = spark.read.parquet(f"{root}/done")
    assert done.count() == done.select("request_id").distinct().count()
    fresh = campaign_audience_batch(requests, *args, str(tmp_path / "fresh"))
    assert sorted(resumed.collect()) == sorted(fresh.collect())
    rejected = {r.request_id for r in spark.read.parquet(f"{root}/rejected").collect()}
    ok = {r.request_id for r in resumed.select("request_id").distinct().collect()}
    assert not (rejected & ok)


def test_campaign_batch_lists_equal_single_builds(spark, tmp_path, small):
    from airtime.operators.reports import load_campaign_requests
    from airtime.plans.audience import AudienceRequest, build_audience

    t = Tables(spark, small)
    requests = t.campaign_requests().orderBy("request_id").limit(6)
    args = (t.score_tables(), t.lifetime_values(), t.contacts())
    batch = campaign_audience_batch(requests, *args, str(tmp_path / "batch"))
    accepted = load_campaign_requests(requests).where(F.col("status") == "ok").collect()
    assert accepted
    for row in accepted:
        request = AudienceRequest(
            as_of=row.requested_at.date(), seed=row.sample_seed, num_total=row.num_total,
            show_brand=row.show_brand, brand=row.brand, department=row.department, host=row.host,
        )
        single = build_audience(*args, request).collect()
        listed = batch.where(F.col("request_id") == row.request_id).drop("request_id").collect()
        assert sorted(listed) == sorted(single)


def test_load_source_reads_other_formats_into_the_declared_schema(spark, tmp_path):
    contacts = Tables(spark, tables_dir("sf0.001")).contacts()
    path = str(tmp_path / "contacts_csv")
    contacts.write.option("header", True).csv(path)
    loaded = load_source(spark, "customer_contacts", path, format="csv", header="true")
    assert loaded.schema == CUSTOMER_CONTACTS
    assert loaded.count() == contacts.count()
    zips = {r.primary_zip5 for r in loaded.collect() if r.primary_zip5}
    assert any(z.startswith("0") for z in zips) or all(len(z) == 5 for z in zips)


def test_campaign_overlap_against_brute_force(spark, tmp_path, small):
    from airtime.plans.campaigns import campaign_overlap_report

    t = Tables(spark, small)
    lists = campaign_audience_batch(
        t.campaign_requests().orderBy("request_id").limit(10), t.score_tables(), t.lifetime_values(), t.contacts(),
        str(tmp_path / "batch"),
    )
    members = {}
    for r in lists.select("request_id", "cust_id").collect():
        members.setdefault(r.request_id, set()).add(r.cust_id)
    counts = {}
    for custs in members.values():
        for c in custs:
            counts[c] = counts.get(c, 0) + 1
    got = {r.request_id: r for r in campaign_overlap_report(lists).collect()}
    assert set(got) == set(members)
    for rid, custs in members.items():
        r = got[rid]
        assert r.customers == len(custs)
        assert r.shared_customers == sum(1 for c in custs if counts[c] > 1)
        assert r.max_lists_per_customer == max(counts[c] for c in custs)
        assert r.mean_lists_per_customer == pytest.approx(sum(counts[c] for c in custs) / len(custs))


def test_missing_column_in_one_file_is_an_error(spark, tmp_path):
    lines = Tables(spark, tables_dir("sf0.001")).order_lines().limit(20)
    lines.write.parquet(str(tmp_path / "lines"))
    lines.drop("company").write.mode("append").parquet(str(tmp_path / "lines"))
    with pytest.raises(ValueError, match="company"):
        load_source(spark, "order_lines", str(tmp_path / "lines"))


def test_history_clears_weeks_that_score_nobody(spark, workspace, small):
    last = jobs.latest_snapshot_week(Tables(spark, small))
    assert jobs.host_affinity_history(spark, small, first=last, last=last, workspace=workspace).count() > 0
    empty = jobs.host_affinity_history(spark, small, first=last, last=last, company="NONE", workspace=workspace)
    assert empty.count() == 0


def test_campaigns_with_one_name_keep_their_own_exports(spark, tmp_path, small):
    import os

    t = Tables(spark, small)
    requests = t.campaign_requests().where("request_id in (7022, 7024)")
    root = str(tmp_path / "batch")
    lists = campaign_audience_batch(requests, t.score_tables(), t.lifetime_values(), t.contacts(), root)
    for request_id in (7022, 7024):
        (name,) = os.listdir(f"{root}/exports/request_id={request_id}")
        exported = spark.read.option("header", True).csv(f"{root}/exports/request_id={request_id}/{name}")
        expected = {r.cust_id for r in lists.where(F.col("request_id") == request_id).collect()}
        assert {int(r.cust_id) for r in exported.collect()} == expected


def test_audience_lists_have_ten_thousand_places():
    assert jobs.AUDIENCE_SIZE == jobs.TIER_LIST_SIZE == 10_000


def test_folded_table_is_replaced_and_read_back(spark, workspace, small):
    jobs.publish_folded_affinity(spark, small, workspace=workspace)
    stored = jobs.publish_folded_affinity(spark, small, workspace=workspace)
    computed = jobs.folded_host_affinity(spark, small)
    assert stored.columns == computed.columns
    assert sorted(stored.collect(), key=lambda r: r.cust_id) == sorted(computed.collect(), key=lambda r: r.cust_id)
