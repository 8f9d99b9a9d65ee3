"""Turn the documents table into packed training sequences, one stage after another.

Every stage but the last returns documents in the columns of the input; each is
written as Parquet and read again as the next one's input, so a lost executor
repeats part of one stage only.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.mixing import mixed_documents
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import good_documents
from ledgerlens.llm.simhash import one_of_each_group
from ledgerlens.llm.substring_dedup import remove_repeated_passages
from ledgerlens.llm.tables import documents
from ledgerlens.session import write_and_read

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
BATCH_ROWS = 500


def in_small_batches(stage: Stage) -> Stage:
    """Let Spark hand BATCH_ROWS rows at a time to Python, from here on and also when the stage's result is written.

    Spark and Python each hold a whole batch per task, and texts are much wider
    than the rows that Spark's default is made for.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
        return stage(spark, docs, tables_dir)

    return run_stage


@in_small_batches
def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return one_of_each_group(docs)


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that repeat across documents; texts without any stay as they are."""
    # Other columns travel in one of their own, so their names cannot clash with those that the cut adds.
    cut = remove_repeated_passages(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text"))
    values = {c: F.col("row").getField(c) for c in docs.columns if c != "text"} | {"text": F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in values:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        values["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(values["n_chars"])
    return cut.filter("n_removed = 0 OR n_removed < n_words").select(*(values[c].alias(c) for c in docs.columns))


@in_small_batches
def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixed_documents(docs)


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens; pieces with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_target_weights),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over the documents table."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = write_and_read(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
