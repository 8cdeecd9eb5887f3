"""The corpus jobs: each takes (spark, tables_dir) and returns one DataFrame.

Every job reads the whole table ``documents`` of the folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapledger.llm import decontamination, exact_dedup, interpolation, line_dedup, packing, paragraph_dedup, ranking, secrets, sharding, simhash, toxicity, vectors


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def remainder(doc_id: Column, divisor: int) -> Column:
    """The fold of a document, by a checksum of its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a test item of the table ``benchmark``."""
    leaks = decontamination.find_leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return leaks.withColumn("containment", F.col("shared") / F.col("shingles"))


def template_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_dedup.drop_recurring_lines(documents(spark, tables_dir)).select("doc_id", "text")


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Model:
    """A model learned from the labels outside fold 1 of 3."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(remainder(F.col("doc_id"), 3) != 1)
    return toxicity.train(documents(spark, tables_dir), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic; fold 1 of 3 is never learned from."""
    scores = toxicity.score_texts(documents(spark, tables_dir), toxicity_model(spark, tables_dir))
    return scores.select("doc_id", (remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable a word model finds each document; part 1 of 5 is never learned from."""
    scored = interpolation.score_texts(documents(spark, tables_dir), remainder(F.col("doc_id"), 5))
    return scored.select("doc_id", (F.col("part") == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training windows of 1,024 tokens."""
    pieces = packing.pack_documents(documents(spark, tables_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each text to keep, and which rows to drop."""
    found = exact_dedup.exact_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def hash_tree_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document among 40, and among 41 after growth."""
    placed = sharding.assign_shards(documents(spark, tables_dir), sharding.even_tree(40), sharding.even_tree(41))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard", "region", "rack")


def credential_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text: counts by kind and the place of every part."""
    found = secrets.find_secrets(documents(spark, tables_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    rank = F.array(*map(F.lit, secrets.KINDS))
    order = lambda s: F.struct(s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
    every = F.array_sort(F.transform(F.concat("strong", "linked"), order))
    return found.select(
        "doc_id",
        *map(count, secrets.STRONG),
        F.sha2(listed(F.col("strong")).cast("binary"), 256).alias("base_sha256"),
        listed(every).alias("spans"),
        F.size("linked").cast("bigint").alias("n_linked"),
    )


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by 64-bit fingerprints."""
    found = simhash.near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that shares a passage with another, and what to remove from it."""
    return paragraph_dedup.repeated_passages(documents(spark, tables_dir))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every vector of the table ``embeddings``."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each item of the table ``benchmark`` best."""
    return ranking.rank_documents(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
