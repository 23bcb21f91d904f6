"""From raw documents to packed training sequences.

Each stage takes (session, documents so far, folder of tables) and returns what it keeps, with the columns of documents;
the last returns the place of every kept document's tokens. ``run`` writes each stage's result to the shared folder of
the session and reads it again for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityloom.llm import queries
from entityloom.llm.language import UNDETERMINED, language
from entityloom.llm.mixing import mix_documents
from entityloom.llm.packing import pack_documents
from entityloom.llm.simhash import keep_one_per_group
from entityloom.llm.tokens import tokenizer_path
from entityloom.session import run_dir
from entityloom.sources.tables import table_path

# Below this share of its letters' probability a document's likeliest language is a guess.
LEAST_LANGUAGE_SCORE = 0.35


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the model tells; texts without letters go."""
    told = language(docs["text"], queries.language_model(spark, sf_dir))
    judged = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), told.alias("told"))
    return judged.filter((F.col("told.lang") != UNDETERMINED) & (F.col("told.score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likelier clean than toxic."""
    return queries.toxicity_model(spark, sf_dir).score(docs).filter("score < 0.5").select("row.*")


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group whose fingerprints differ in three bits at most."""
    return keep_one_per_group(docs, width=3, radius=3)


def mixed_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use documents as often as the wanted shares of good and poor text ask."""
    return mix_documents(docs, queries.quality_domains(spark, sf_dir), queries.QUALITY_TARGETS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=1024)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", no_near_duplicates),
    ("mixing", mixed_by_quality),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
