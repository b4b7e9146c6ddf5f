"""Ask a model about the texts of a table, and keep its replies so that no text is sent twice.

A model is a plain Python callable over a pandas Series of texts that returns one reply each.
``ask`` sends every row's text. ``ask_once`` sends each distinct text that its store has no
reply for: repeated deliveries, later jobs and reruns find the reply there.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulewatch.session import run_dir, ship_package, write_parallelism

# Texts that a model gets in one call, so that its memory does not follow the size of Arrow batches.
TEXTS_AT_A_TIME = 1_000

def ask(df: DataFrame, text: Column, out: str, model: Callable[[pd.Series], object],
        reply_type: T.DataType = T.StringType()) -> DataFrame:
    """Run ``model`` over ``text`` in Arrow batches and add its reply as column ``out``.

    The model gets up to ``TEXTS_AT_A_TIME`` texts in one call. What was asked is not sent back.
    """
    ship_package(df.sparkSession)
    staged = df.withColumn("_asked", text)
    kept = [field for field in staged.schema.fields if field.name != "_asked"]

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_A_TIME):
                pdf = batch.iloc[at:at + TEXTS_AT_A_TIME]
                replies = pd.Series(list(model(pdf["_asked"])), index=pdf.index, dtype=object)
                yield pdf.drop(columns="_asked").assign(**{out: replies})

    return staged.mapInPandas(run, T.StructType([*kept, T.StructField(out, reply_type, True)]))


def stored_replies(spark: SparkSession, store: str, reply_type: T.DataType = T.StringType()) -> DataFrame:
    """All replies in ``store`` as ``text_key`` (SHA-256 of what was asked) and ``reply``."""
    schema = T.StructType([T.StructField("text_key", T.StringType()), T.StructField("reply", reply_type)])
    try:
        return spark.read.schema(schema).parquet(store)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)  # nothing has been asked yet


def ask_once(df: DataFrame, text: Column, out: str, model: Callable[[pd.Series], object], store: str,
             reply_type: T.DataType = T.StringType(), context: str = "") -> DataFrame:
    """``ask``, but only for distinct texts without a reply in the folder ``store``.

    A store belongs to one model. ``context`` is what the reply depends on besides the text, such
    as the labels to choose from. Null texts are not sent and get a null reply. A text to which the
    model replies null gets null too, and the next job asks again. The model runs when this
    function is called, not when the result is read.
    """
    spark = df.sparkSession
    run = run_dir(spark, "model-replies")
    keyed = df.withColumn("_text_key", F.sha2(F.concat(F.lit(f"{context}\n"), text), 256))
    (keyed.where("_text_key is not null").select(F.col("_text_key").alias("text_key"), text.alias("text"))
     .dropDuplicates(["text_key"]).write.parquet(f"{run}/texts"))
    texts = spark.read.parquet(f"{run}/texts")
    # A few MB of texts can be hours of work for a model: the explicit count keeps them spread out.
    unknown = texts.join(stored_replies(spark, store, reply_type), "text_key", "left_anti").repartition(
        write_parallelism(spark), "text_key")
    ask(unknown.select("text_key", F.col("text").alias("_asked")), F.col("_asked"), "reply", model, reply_type).where("reply is not null").select(
        "text_key", "reply").write.mode("append").parquet(store)
    # Jobs that ran at the same time may both have asked; one reply counts. Written, so that a small
    # table is broadcast and a text that very many rows share is split by the skew handling of joins.
    (stored_replies(spark, store, reply_type).join(texts.select("text_key"), "text_key", "left_semi")
     .groupBy(F.col("text_key").alias("_text_key")).agg(F.min("reply").alias(out)).write.parquet(f"{run}/replies"))
    return keyed.join(spark.read.parquet(f"{run}/replies"), "_text_key", "left").drop("_text_key")
