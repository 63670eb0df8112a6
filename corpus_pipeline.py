"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir) and returns the
documents it keeps, with the columns of ``documents``; the last returns the packed
sequences. ``run`` writes every stage's result as Parquet and hands the stored rows
to the next stage, so a stopped run loses no more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.line_dedup import drop_repeated_lines
from wardlake.llm.mixing import mixed_documents
from wardlake.llm.packing import pack_documents
from wardlake.llm.quality_rules import quality_signals
from wardlake.llm.queries import DOCUMENT_END, TOKENIZER_FILE
from wardlake.llm.simhash import drop_near_duplicates
from wardlake.sources.scratch import work_location
from wardlake.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.filter(quality_signals("text")["kept"])


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document or line has already; ``n_chars`` follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for, in training order."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences, each from one document and without padding."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), DOCUMENT_END)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir`` and returns the packed sequences.

    The stages' tables are written below a new folder of the shared checkpoint directory.
    """
    folder = work_location(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
