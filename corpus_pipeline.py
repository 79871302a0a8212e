"""From raw documents to packed training sequences, one stored stage after another.

Each stage is a function of ``(spark, docs, sf_dir)``. Its result is written as
Parquet and read again as the documents of the next stage, so a lost executor or
a restart never repeats more than one stage. All stages but the last return the
columns of ``documents``; the last returns the place of every piece of text in
the training sequences. Rows without a ``doc_id`` pass the stages like others, rows that
repeat one are documents of their own, extra columns are left out, and an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlake.context import new_workspace
from dinerlake.llm import bpe, language_id, near_duplicates, packing, repeated_lines, toxicity
from dinerlake.llm.jobs import tokenizer_file
from dinerlake.llm.key_filter import split_by_keys
from dinerlake.plans.build import table_file
from dinerlake.sources.tables import materialize, read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def language_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled rows teach."""
    docs = docs.select(*COLUMNS)
    found = language_id.identify(docs, language_id.learn(docs), keep=COLUMNS)
    return found.where(~F.col("rejected")).select(*COLUMNS)


def toxicity_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.learn(docs, read_table(spark, table_file(sf_dir, "labels")))
    return toxicity.score(docs.select(*COLUMNS), model, keep=COLUMNS).where("predicted = 0").select(*COLUMNS)


def repeated_lines_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut line runs that an earlier document holds; documents left without text go."""
    cut = repeated_lines.delete_repeated_lines(docs.select(*COLUMNS), new_workspace(spark, "repeated-lines"))
    left = cut.where((F.col("lines_deleted") == 0) | (F.trim("text") != ""))
    changed = F.when(F.col("lines_deleted") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed).select(*COLUMNS)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the least id.

    Rows are told apart by a number of their own, so repeated and null ids do no harm.
    """
    workdir = new_workspace(spark, "near-duplicates")
    docs = materialize(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), f"{workdir}/numbered")
    groups = near_duplicates.near_duplicate_documents(docs.select(F.col("row").alias("doc_id"), "text"), workdir, percent=80)
    groups = groups.select(F.col("doc_id").alias("row"), "component_id").join(docs.select("row", "doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first.row")
    dropped = materialize(docs.select("row").join(kept, "row", "left_anti"), f"{workdir}/dropped")
    possible, others = split_by_keys(docs, dropped, "row")
    return possible.join(dropped, "row", "left_anti").select(*COLUMNS).union(others.select(*COLUMNS))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4,096."""
    pieces = packing.token_pieces(docs, bpe.load_encoder(tokenizer_file()))
    return packing.pack(pieces, new_workspace(spark, "packing"))


STAGES = [
    ("language_id", language_stage),
    ("toxicity", toxicity_stage),
    ("repeated_lines", repeated_lines_stage),
    ("near_duplicates", near_duplicate_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of ``sf_dir``; returns the last stage's stored result."""
    workdir = new_workspace(spark, "corpus-pipeline")
    docs = read_table(spark, table_file(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{workdir}/{name}")
    return docs
