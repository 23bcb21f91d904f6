"""The operators with production settings, each over its whole table: functions of (session, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import table_path
from .divergence import source_divergence
from .language import fit_language_model, language
from .mixing import document_rates
from .packing import pack_documents
from .quantised import near_duplicate_vectors
from .simhash import near_duplicate_groups
from .token_store import read_tokens, write_tokens
from .tokens import tokenizer_path
from .toxicity import fit_toxicity_model
from .url_rules import filter_pages
from .vptree import nearest
from .whitening import whiten

# Host, path and verdict of the rules that decide which pages a crawl may use.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash of three-word shingles and its group of documents within three bits."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"), width=3, radius=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), capacity=1024)


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The deciding rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_pages(_table(spark, folder, "pages"), rules)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every vector whose id is divisible by 100."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"), k=10, factor=1.0)


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a new compressed store and read back where each one's ids stand."""
    path = run_dir(spark, "token_store")
    write_tokens(_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"), vocabulary=49_408)
    return read_tokens(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def held_out(key: str = "doc_id"):
    """Whether a document is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str):
    """Toxicity learned from the labelled documents that are not held out."""
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").filter(~held_out())
    return fit_toxicity_model(_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def language_model(spark: SparkSession, folder: str):
    """Languages learned from the documents that are not held out."""
    return fit_language_model(_table(spark, folder, "documents").filter(~held_out()))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity_model(spark, folder).score(docs)
    return scored.select(
        "row.doc_id", held_out("row.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    told = language(F.col("text"), language_model(spark, folder))
    return (
        _table(spark, folder, "documents")
        .select("doc_id", told.alias("told"))
        .select("doc_id", held_out().alias("held_out"), F.col("told.lang").alias("lang_pred"), "told.score")
    )


# Wanted shares of the corpus's words by the quality that the labels tell.
QUALITY_TARGETS = {"good": 0.95, "poor": 0.05}


def quality_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled documents' domains: good or poor text."""
    return _table(spark, folder, "labels").select(
        "doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain")
    )


def mix_to_quality_targets(spark: SparkSession, folder: str) -> DataFrame:
    """How often every document is used so that good and poor text come in the wanted shares."""
    rates = document_rates(_table(spark, folder, "documents"), quality_domains(spark, folder), QUALITY_TARGETS)
    return rates.drop("text_hash")


def link_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's group of vectors that are near by cosine, and which one of the group stays."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), least_cosine=0.95)


def audit_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return source_divergence(_table(spark, folder, "documents"), least_docs=30, top=50)


def whiten_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the four leading components of all vectors, each scaled to unit variance."""
    return whiten(_table(spark, folder, "embeddings"), components=4)
