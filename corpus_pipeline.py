"""Prepare a training corpus from raw documents: filter, deduplicate, mask, mix and encode.

Each stage reads what the one before it kept. Between stages the documents are
written as Parquet to the shared folder, so a lost executor costs at most the
stage that runs.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.languages import in_known_languages
from salescast.llm.mixing import mixed_documents
from salescast.llm.near_duplicates import near_duplicate_components
from salescast.llm.personal_data import mask_personal_data
from salescast.llm.pieces import encode_pieces
from salescast.session import job_dir
from salescast.sources.tables import scan_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is in no known language."""
    return in_known_languages(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles, 80 %)."""
    kept = near_duplicate_components(docs).where("kept").select("doc_id")
    return docs.select(F.struct("*").alias("row")).join(kept, F.col("row.doc_id") == F.col("doc_id"), "left_semi").select("row.*")


def mask_persons(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights; documents of scarce sources repeat."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document of the mix."""
    return encode_pieces(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("MinHash near-dedup", keep_one_of_each_group),
    ("PII", mask_persons),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the encoded mix."""
    docs = scan_table(spark, data_dir, "documents")
    folder = job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = posixpath.join(folder, f"stage{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
