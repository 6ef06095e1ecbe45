"""Readers that conform every input to its declared schema."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.sources.schemas import REQUIRED, SCHEMAS


def load_source(
    spark: SparkSession,
    name: str,
    location: str,
    format: str = "parquet",
    check_files: bool = True,
    **options: str,
) -> DataFrame:
    """Read one input table with its declared schema.

    A table without one of the declared columns is an error. ``check_files``
    also looks for single files without a required one, which takes a Spark job:
    jobs that read a table again and again leave it out.

    ``format`` is any Spark data source (``parquet``, ``csv``, ``json``,
    ``orc`` ...). For ``jdbc`` pass ``location`` as the table name and the
    connection in ``options`` (``url``, and ``partitionColumn``,
    ``lowerBound``, ``upperBound``, ``numPartitions`` for a parallel read);
    the result is then cast to the declared schema.
    """
    schema = SCHEMAS[name]
    if format == "jdbc":
        df = spark.read.format("jdbc").options(dbtable=location, **options).load()
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    loaded = spark.read.schema(schema).format(format).options(**options).load(location)
    if format in ("parquet", "orc"):
        check_table_columns(loaded, location, format)
        if check_files:
            check_file_columns(loaded, [c for c in REQUIRED[name] if c in loaded.columns])
    return loaded


def check_table_columns(loaded: DataFrame, location: str, format: str) -> None:
    """Raise ``ValueError`` if the table lacks a column that ``loaded`` declares; it would read as null.

    Spark looks at one file for this, however many there are.
    """
    try:
        there = {c.lower() for c in loaded.sparkSession.read.format(format).load(location).columns}
    except AnalysisException:  # a folder without files has no columns to compare
        return
    absent = [c for c in loaded.columns if c.lower() not in there]
    if absent:
        raise ValueError(f"{location} has no column {', '.join(absent)}")


def check_file_columns(loaded: DataFrame, required: list[str]) -> None:
    """Raise ``ValueError`` if some file holds no value at all in a ``required`` column.

    The search for nulls runs in Spark tasks, and file statistics let it skip
    files that have none. Only if there are nulls are values counted by file.
    """
    missing = reduce(or_, [F.col(c).isNull() for c in required])
    if loaded.where(missing).isEmpty():
        return
    filled = loaded.groupBy(F.col("_metadata.file_path").alias("file")).agg(*[F.count(c).alias(c) for c in required])
    fault = filled.where(reduce(or_, [F.col(c) == 0 for c in required])).first()
    if fault:
        raise ValueError(f"{fault['file']} has no values in {', '.join(c for c in required if fault[c] == 0)}")


@dataclass(frozen=True)
class Tables:
    """The input tables of one installation, stored as ``<base>/<name>.parquet``."""

    spark: SparkSession
    base: str
    format: str = "parquet"

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.{self.format}"

    def read(self, name: str) -> DataFrame:
        return load_source(self.spark, name, self.path(name), self.format, check_files=False)

    def order_lines(self) -> DataFrame:
        return self.read("order_lines")

    def showings(self) -> DataFrame:
        return self.read("showings")

    def contacts(self) -> DataFrame:
        return self.read("customer_contacts")

    def lifetime_values(self) -> DataFrame:
        return self.read("lifetime_values")

    def campaign_requests(self) -> DataFrame:
        return self.read("campaign_requests")

    def scores(self, dim: str) -> DataFrame:
        return self.read(f"{dim}_affinity_score")

    def score_tables(self) -> dict[str, DataFrame]:
        return {dim: self.scores(dim) for dim in ("show_brand", "brand", "department", "host")}
