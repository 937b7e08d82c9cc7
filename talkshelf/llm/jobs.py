"""The corpus operators bound to a folder of input tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkshelf.llm.collocations import collocations
from talkshelf.llm.decontamination import benchmark_hits
from talkshelf.llm.exact_duplicates import exact_duplicates
from talkshelf.llm.mixing import mix_sources
from talkshelf.llm.near_duplicates import near_duplicate_classes
from talkshelf.llm.personal_data import find_personal_data
from talkshelf.llm.quality import score_quality
from talkshelf.llm.repeated_lines import without_repeated_lines
from talkshelf.llm.sharding import assign_shards
from talkshelf.llm.token_counts import count_tokens
from talkshelf.llm.toxicity import score_toxicity
from talkshelf.llm.vector_clusters import cluster_vectors
from talkshelf.llm.web_archives import read_archives, write_archives
from talkshelf.session import scratch_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document go into a mix of the sources with weights 1, 2, 3 in turn."""
    return mix_sources(_table(spark, base, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Classes of documents that share at least 85% of their 4-word shingles."""
    return near_duplicate_classes(_table(spark, base, "documents"), ngram=4, similarity=85)


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document once lines found in three or more documents are kept in one only."""
    return without_repeated_lines(_table(spark, base, "documents"), least_length=20, least_documents=3).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def equal_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose texts are equal but for blanks, and which of them stays."""
    return exact_duplicates(_table(spark, base, "documents"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats passages of ten words from the benchmark, and from how many items."""
    hits = benchmark_hits(_table(spark, base, "documents"), _table(spark, base, "benchmark"), window=10)
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers, URLs and credentials in each document."""
    return find_personal_data(_table(spark, base, "documents"))


def document_tokens(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of each document; ``tokenizer`` defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(_table(spark, base, "documents"), path, limit=2048)


def archived_pages(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The web pages written to WARC archives in ``path``, by default a scratch folder, and read back."""
    pages = _table(spark, base, "pages")
    path = path or scratch_path(spark, "archives")
    write_archives(pages, path, least_bytes=0)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).filter("last").select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind)
    )


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """The quality classifier's score of each document and whether it stays."""
    return score_quality(_table(spark, base, "documents"), sample_rows=10_000)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels; the rest is held out for tests."""
    documents, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    scores = score_toxicity(documents, labels.filter(~held_out), sample_rows=20_000)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 firmest phrases of two to four words in each language of the documents."""
    return collocations(_table(spark, base, "documents"), longest=4, least=30, top=2000, contained=80)


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """The cluster of each embedding after three rounds of moving 16 centroids, with a hash of its centroid."""
    clusters = cluster_vectors(_table(spark, base, "embeddings"), "vec_id", "embedding", dimensions=64, clusters=16, rounds=3)
    return clusters.select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )


def sharded_documents(spark: SparkSession, base: str) -> DataFrame:
    """The place of each document in eight shards of nearly equal size."""
    return assign_shards(_table(spark, base, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
