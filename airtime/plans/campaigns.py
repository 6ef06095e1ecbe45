"""Every stored campaign request in one resumable job.

Requests are control data (one row per campaign). The lists of all requests
come from one plan: each tier reads its tables once, whatever the number of
requests, and ranks customers inside each request. The lists are then exported
one by one under their campaign names. A marker per request records that it
finished and from which request and input files; a rerun after a stop skips what
is marked and unchanged and builds only the rest, giving the same files.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from airtime.functions.dates import week_start_date
from airtime.functions.sampling import BUCKETS, sample_bucket
from airtime.functions.text import normalise_request
from airtime.operators.reports import load_campaign_requests
from airtime.operators.tiers import TIER_COLUMNS, contacts_by_customer
from airtime.plans import audience as quotas
from airtime.plans.audience import LEAD_ORDER, AudienceRequest
from airtime.sources.writers import export_audience

#: Parts in which the candidates of one request are cut before they meet.
PARTS = 16
DONE = "export_name string, built_from string, run string, finished_at timestamp, request_id long"


def request_terms(requests: DataFrame) -> DataFrame:
    """Each request's values in the spelling of the score tables, its week and the places of its tiers."""
    given = lambda c: F.trim(c) != ""
    lead_dim = F.coalesce(*[F.when(given(d), F.lit(d)) for d in LEAD_ORDER])
    lead_value = F.coalesce(*[F.when(given(d), normalise_request(d, F.col(d))) for d in LEAD_ORDER])
    places = lambda pct: F.floor(F.col("num_total").cast("long") * pct / 100)
    by_department = F.col("lead_dim") == "department"
    return requests.withColumn("lead_dim", lead_dim).select(
        "request_id",
        "num_total",
        "sample_seed",
        week_start_date(F.col("requested_at")).alias("week"),
        "lead_dim",
        lead_value.alias("lead_value"),
        F.when(given("department") & ~by_department, normalise_request("department", F.col("department"))).alias("department"),
        F.when(given("host"), normalise_request("host", F.col("host"))).alias("host"),
        places(F.when(by_department, quotas.DEPARTMENT_LEAD_POOL_PCT).otherwise(quotas.LEAD_POOL_PCT)).alias("lead_pool"),
        places(F.when(by_department, quotas.DEPARTMENT_LEAD_PCT).otherwise(quotas.LEAD_PCT)).alias("lead_places"),
        places(F.lit(quotas.DEPARTMENT_PCT)).alias("department_places"),
        places(F.lit(quotas.LIFETIME_VALUE_PCT)).alias("value_places"),
        places(F.lit(quotas.HOST_PCT)).alias("host_places"),
    )


def first_places(df: DataFrame, group: str, order: Sequence[Column], places: str) -> DataFrame:
    """The first ``places`` rows of each group with their ``tier_rank``.

    Each group is first cut in ``PARTS`` parts by customer, so even a value that
    most customers have never meets in one task as a whole.
    """
    part = F.pmod(F.xxhash64("cust_id"), F.lit(PARTS))
    within = F.row_number().over(Window.partitionBy(group, part).orderBy(*order))
    cut = df.withColumn("tier_rank", within).where(F.col("tier_rank") <= F.col(places))
    overall = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return cut.withColumn("tier_rank", overall).where(F.col("tier_rank") <= F.col(places))


def campaign_lists(
    requests: DataFrame,
    scores: dict[str, DataFrame],
    lifetime_values: DataFrame,
    contacts: DataFrame,
    fraction: float = 0.01,
    low: float = 800,
    high: float = 1200,
) -> DataFrame:
    """The lists of all runnable ``requests``: ``request_id`` and the columns of a single audience.

    Each list equals what ``build_audience`` gives for its request alone.
    """
    terms = request_terms(requests)
    values = lifetime_values.select(
        F.col("customer_id").alias("cust_id"), F.col("week_of").alias("week"), F.col("exp_trans_5yr_ltv").alias("clv")
    )
    contactable = contacts.select(F.col("customer_id").alias("cust_id"))
    by_score = [F.col("score").desc_nulls_first(), F.col("cust_id")]
    by_value = [F.col("clv").desc_nulls_first(), F.col("cust_id")]

    def scored(dim: str) -> DataFrame:
        return scores[dim].select(F.lit(dim).alias("lead_dim"), F.col(dim).alias("value"), "cust_id", F.col(f"{dim}_affinity_score").alias("score"))

    leads = scored("show_brand").union(scored("brand")).union(scored("department")).withColumnRenamed("value", "lead_value")
    pool = leads.join(terms, ["lead_dim", "lead_value"]).join(values, ["week", "cust_id"])
    lead = first_places(first_places(pool, "request_id", by_score, "lead_pool"), "request_id", by_value, "lead_places")

    in_department = scored("department").withColumnRenamed("value", "department").drop("lead_dim").join(terms, "department")
    department = first_places(
        in_department.join(values, ["week", "cust_id"], "left_semi"), "request_id", by_score, "department_places"
    )

    # Requests of one week share the most valuable customers, requests for one host its best ones.
    wanted = terms.groupBy("week").agg(F.max("value_places").alias("most"))
    valuable = values.where("clv is not null").join(wanted, "week").join(contactable, "cust_id", "left_semi")
    value = first_places(valuable, "week", by_value, "most").join(terms, "week").where("tier_rank <= value_places")

    wanted = terms.groupBy("host").agg(F.max("host_places").alias("most"))
    fans = scored("host").withColumnRenamed("value", "host").where("score is not null").join(wanted, "host")
    host = first_places(fans.join(contactable, "cust_id", "left_semi"), "host", by_score, "most")
    host = host.drop("lead_dim").join(terms, "host").where("tier_rank <= host_places")

    band = values.where((F.col("clv") > low) & (F.col("clv") < high)).join(terms, "week")
    band = band.withColumn("bucket", sample_bucket(F.col("sample_seed"), F.col("cust_id")))
    band = band.where(F.col("bucket") < int(round(fraction * BUCKETS, 6))).join(contactable, "cust_id", "left_semi")
    sample = first_places(band, "request_id", [F.col("bucket"), F.col("cust_id")], "num_total")

    stacked = None
    for tier, rows in enumerate((lead, department, value, host, sample), start=1):
        rows = rows.select("request_id", "num_total", "cust_id", F.lit(tier).alias("tier"), "tier_rank")
        stacked = rows if stacked is None else stacked.union(rows)
    # Rows equal in all columns are one, at its earliest place.
    first = (
        stacked.groupBy("request_id", "num_total", "cust_id")
        .agg(F.min(F.struct("tier", "tier_rank")).alias("first"))
        .join(contacts_by_customer(contacts), "cust_id")
        .groupBy("request_id", "num_total", *TIER_COLUMNS)
        .agg(F.min("first").alias("first"))
    )
    position = F.row_number().over(Window.partitionBy("request_id").orderBy("first"))
    return (
        first.withColumn("position", position)
        .where(F.col("position") <= F.col("num_total"))
        .select("request_id", *TIER_COLUMNS, F.col("first.tier").cast("int").alias("tier"), F.col("position").cast("int"))
    )


def _read_or_none(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def _tables_version(spark: SparkSession, tables: list[DataFrame]) -> str:
    """Changes whenever a file behind one of the tables does; contents are not read."""
    files = sorted({file for table in tables for file in table.inputFiles()})
    plans = [table.semanticHash() for table in tables if not table.inputFiles()]
    if not files:
        return str(plans)
    seen = spark.read.format("binaryFile").load(files).select("path", "length", "modificationTime")
    return f"{sorted(map(tuple, seen.collect()))} {plans}"


def campaign_audience_batch(
    requests: DataFrame,
    scores: dict[str, DataFrame],
    lifetime_values: DataFrame,
    contacts: DataFrame,
    root: str,
    fraction: float = 0.01,
    parallel: int = 8,
) -> DataFrame:
    """Build and export the list of every runnable request under ``root``.

    Layout: ``root/exports/request_id=<id>/<LEAD>_CUSTOMER_LIST_<n>`` (delimited text),
    ``root/lists/run=<run>/request_id=<id>`` (the list with tier and position),
    ``root/done`` (finished request ids with their run) and ``root/rejected``
    (rejected requests with their reason). Returns one row per (request_id, position).
    """
    spark = requests.sparkSession
    root = root.rstrip("/")
    checked = load_campaign_requests(requests)
    rejected = checked.where(F.col("status") != "ok").select(
        "request_id", F.col("status").alias("reason")
    )
    rejected.write.mode("overwrite").parquet(f"{root}/rejected")

    version = _tables_version(spark, [*scores.values(), lifetime_values, contacts])
    done_table = _read_or_none(spark, f"{root}/done", DONE)
    done = {} if done_table is None else {(r["request_id"], r["built_from"]): r["run"] for r in done_table.collect()}

    runnable = checked.where(F.col("status") == "ok").orderBy("request_id").collect()
    built_from = {
        row["request_id"]: hashlib.md5(f"{row} {fraction} {version}".encode()).hexdigest() for row in runnable
    }
    pending = [row for row in runnable if (row["request_id"], built_from[row["request_id"]]) not in done]

    if pending:
        run = uuid.uuid4().hex
        wanted = spark.createDataFrame(pending, checked.schema)
        lists = campaign_lists(wanted, scores, lifetime_values, contacts, fraction)
        lists.repartition("request_id").write.partitionBy("request_id").parquet(f"{root}/lists/run={run}")
        stored = spark.read.schema(lists.schema).parquet(f"{root}/lists/run={run}")

        def export(row) -> None:
            rid = row["request_id"]
            values = {dim: row[dim] for dim in ("show_brand", "brand", "department")}
            name = AudienceRequest(row["requested_at"].date(), row["sample_seed"], row["num_total"], **values).export_name()
            export_audience(stored.where(F.col("request_id") == rid), f"{root}/exports/request_id={rid}/{name}")
            marker = [(name, built_from[rid], run, dt.datetime.now())]
            marked = spark.createDataFrame(marker, DONE.removesuffix(", request_id long")).coalesce(1)
            marked.write.mode("overwrite").parquet(f"{root}/done/request_id={rid}")

        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            for _ in pool.map(export, pending):
                pass
        done |= {(row["request_id"], built_from[row["request_id"]]): run for row in pending}

    runs = [(rid, done[rid, built]) for rid, built in built_from.items()]
    lists = None if not runs else _read_or_none(spark, f"{root}/lists", f"{LISTS}, run string")
    if lists is None:
        return spark.createDataFrame([], LISTS)
    current = spark.createDataFrame(runs, "request_id long, run string")
    return lists.join(F.broadcast(current), ["request_id", "run"], "left_semi").drop("run")


LISTS = (
    "request_id long, cust_id long, full_name string, primary_address1 string, "
    "primary_address2 string, primary_city string, primary_state string, primary_zip5 string, "
    "primary_country string, primary_phone string, primary_email string, tier int, position int"
)


def campaign_overlap_report(lists: DataFrame) -> DataFrame:
    """Per campaign list: customers, how many also appear in other lists,
    and how many lists its customers appear in on average and at most.

    Lists are counted per customer with one aggregation and joined back, so
    no pairs of lists are ever formed, however many lists a customer is in.
    """
    members = lists.select("request_id", "cust_id").distinct()
    per_customer = members.groupBy("cust_id").agg(F.count(F.lit(1)).alias("lists"))
    return (
        members.join(per_customer, "cust_id")
        .groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("lists") > 1, 1)).alias("shared_customers"),
            F.avg("lists").alias("mean_lists_per_customer"),
            F.max("lists").alias("max_lists_per_customer"),
        )
    )
