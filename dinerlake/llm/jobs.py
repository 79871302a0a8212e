"""Runnable jobs over a folder of text tables: each takes ``(spark, data_dir)``.

``data_dir`` holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as
``<name>.parquet``. Each job reads whole tables and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlake.context import new_workspace
from dinerlake.llm import (
    bpe,
    exact_search,
    language_id,
    main_text,
    packing,
    repeated_lines,
    toxicity,
    vector_duplicates,
    vector_search,
    web_archive,
)
from dinerlake.llm import near_duplicates as near
from dinerlake.plans.build import table_file
from dinerlake.sources.tables import materialize, read_table


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_file(data_dir, name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose five-word shingles overlap by 85 % or more."""
    return near.near_duplicate_documents(_table(spark, data_dir, "documents"), new_workspace(spark, "near-duplicates"))


def _remainder(divisor: int) -> Column:
    """A fixed fold number of each document, from the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = _remainder(3) == 1
    models = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic; a fifth of the labels is held out from learning."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = _remainder(5) == 0
    model = toxicity.learn(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.token_digests(_table(spark, data_dir, "documents"), bpe.load_encoder(tokenizer_file()))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in as few sequences of 4,096 tokens as possible."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), bpe.load_encoder(tokenizer_file()))
    return packing.pack(pieces, new_workspace(spark, "packing"))


def delete_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs of 50 words or more that an earlier place already holds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_lines.delete_repeated_lines(docs, new_workspace(spark, "repeated-lines"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without menus, notices, comments and other page furniture."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and describe each capture."""
    workdir = new_workspace(spark, "web-archive")
    web_archive.write_archives(_table(spark, data_dir, "pages"), f"{workdir}/archives", workdir)
    captures = web_archive.assemble(web_archive.read_archives(spark, f"{workdir}/archives"))
    page_id = F.nullif(F.col("metadata.fields")["page-id"], F.lit("")).cast("long")
    captures = materialize(captures.withColumn("page_id", page_id), f"{workdir}/captures")
    holders = captures.where("response.type = 'response'").select(
        F.col("capture_id").alias("holder"), F.col("page_id").alias("refers_to")
    )
    return captures.join(holders, F.col("response.refers_to") == F.col("holder"), "left").select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        "refers_to",
        F.col("response.target_uri").alias("url"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product, for every twentieth vector."""
    is_query = F.col("vec_id") % 20 == 0
    workdir = new_workspace(spark, "vector-search")
    return vector_search.nearest_by_product(_table(spark, data_dir, "embeddings"), is_query, workdir)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is 0.93 or more."""
    workdir = new_workspace(spark, "vector-duplicates")
    return vector_duplicates.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), workdir)


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the largest integer inner product, for every fiftieth vector."""
    workdir = new_workspace(spark, "exact-search")
    return exact_search.largest_products(_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0", workdir)
