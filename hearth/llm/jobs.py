"""Corpus jobs over a folder of tables: each reads its whole table and returns one row per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import contamination, jaccard, language, neighbours, packing, personal, repeats, scoring, search, secrets, similar
from hearth.sources.tables import table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def connect_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents belong together because their sets of 4-word shingles overlap by 85 % or more."""
    return jaccard.near_duplicates(documents(spark, folder), size=4, percent=85)


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words that recur, and a digest of the words that stay."""
    kept = repeats.remove_repeats(documents(spark, folder), length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each token piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack(packing.tokenised_pieces(documents(spark, folder), packing.vocabulary(), 2048), 2048)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document."""
    return secrets.scan_secrets(documents(spark, folder))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out third."""
    docs = documents(spark, folder).select("doc_id", "text", "lang", F.coalesce(language.fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"))
    model = language.fit(docs.where("not held_out"))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under models of the corpus without the held-out tenth."""
    docs = documents(spark, folder)
    return scoring.score(docs.select("doc_id", "text", F.coalesce(language.fold("doc_id", 10) == 0, F.lit(False)).alias("held_out")))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, the words that reveal whom it belongs to, and a digest of the text without them."""
    return personal.scan_personal(documents(spark, folder)).withColumn("sanitised_sha256", F.sha2("sanitised", 256)).drop("sanitised")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, copied or paraphrased."""
    return contamination.find_contamination(documents(spark, folder), spark.read.parquet(table_path(folder, "benchmark")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(spark.read.parquet(table_path(folder, "embeddings")), F.col("vec_id") % 20 == 0)


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that rank highest for every benchmark item."""
    return search.search(search.build_index(documents(spark, folder)), spark.read.parquet(table_path(folder, "benchmark")), k=10)


def link_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings of the same label are near duplicates, and how many each one has."""
    return similar.link_similar(spark.read.parquet(table_path(folder, "embeddings")), cosine=0.93)
