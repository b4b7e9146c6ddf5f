"""Load the feed's history from the paged documents API, one calendar month at a time.

Every month is a task of its own and a partition of the landing table. A month whose pages can't
all be had keeps its error there and is pulled again by the next run; finished months are not.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulewatch.session import ship_package
from rulewatch.sources.api import DEFAULT_URL, page_params, page_url, published_between, total_pages

# Gives the text of one response for the API address and its request parameters.
PageFetcher = Callable[[str, dict], str]

_LANDED = "slice_start date, page int, raw_json string, _ingested_at timestamp_ntz, _source_file string, error string"


def months_between(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """The first day of every calendar month from ``first`` to ``last``, as ``slice_start``."""
    start, end = F.trunc(F.lit(first), "month"), F.trunc(F.lit(last), "month")
    return spark.range(1).select(F.explode(F.sequence(start, end, F.expr("interval 1 month"))).alias("slice_start"))


def _pull_month(start: dt.date, fetch: PageFetcher, url: str):
    """All pages of one month as landing rows; an error ends the month with a row that tells it."""
    end = start.replace(day=calendar.monthrange(start.year, start.month)[1])
    page, total = 1, 1
    while page <= total:
        params = page_params(page) | published_between(start, end)
        body = error = None
        try:
            body = fetch(url, params)
            total = total_pages(body)
        except Exception as problem:  # whatever went wrong, the month is told apart and pulled again
            error = f"{type(problem).__name__}: {problem}"
        yield start, page, body, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), page_url(url, params), error
        if error:
            return
        page += 1


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(_LANDED).option("basePath", folder).parquet(f"{folder}/slice_start=*")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LANDED)  # nothing has been landed yet


def failed_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months that are not complete, with the page that failed and its error."""
    return _landed(spark, folder).where(F.col("error").isNotNull()).select("slice_start", "page", "error")


def landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of all complete months: landing rows with their ``slice_start``."""
    pages = _landed(spark, folder)
    return pages.join(F.broadcast(failed_months(spark, folder)), "slice_start", "left_anti").select(  # a row per month at most
        "slice_start", "raw_json", "_ingested_at", "_source_file")


def backfill(months: DataFrame, fetch: PageFetcher, folder: str, url: str = DEFAULT_URL) -> DataFrame:
    """Land all pages of the ``months`` that ``folder`` does not hold completely; returns the failed months.

    A page that is not valid JSON or does not tell ``total_pages`` makes its month fail.
    """
    spark = months.sparkSession
    ship_package(spark)
    complete = landed_pages(spark, folder).select("slice_start").distinct()
    todo = months.join(complete, "slice_start", "left_anti")

    def run(batches):
        for batch in batches:
            for start in batch["slice_start"]:
                for row in _pull_month(start, fetch, url):
                    yield pd.DataFrame([row], columns=["slice_start", "page", "raw_json", "_ingested_at", "_source_file", "error"])

    # The months to pull are few and must be known before their partitions are replaced.
    starts = [r.slice_start for r in todo.collect()]
    if starts:
        tasks = spark.createDataFrame([(s,) for s in starts], "slice_start date").repartition(len(starts), "slice_start")
        (tasks.mapInPandas(run, _LANDED).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slice_start").parquet(folder))
    return failed_months(spark, folder)
