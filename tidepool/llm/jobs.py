"""The corpus jobs: each applies one operator to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import warc
from tidepool.llm.chats import render_conversations
from tidepool.llm.inner_product import top_inner_products
from tidepool.llm.line_dedup import remove_repeated_passages
from tidepool.llm.main_text import extract_articles
from tidepool.llm.mixing import mix_sources
from tidepool.llm.nearest import nearest_vectors
from tidepool.llm.packing import pack_documents
from tidepool.llm.phrases import find_phrases
from tidepool.llm.secrets import find_secrets
from tidepool.llm.simhash import near_duplicate_groups
from tidepool.llm.toxicity import fit_toxicity, score_toxicity
from tidepool.session import scratch_path
from tidepool.sources.tables import read_table

TOXIC_FROM = 0.7


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its near-duplicates."""
    found = near_duplicate_groups(read_table(spark, folder, "documents", ["doc_id", "text"]))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that no longer one continues, as chat text."""
    return render_conversations(read_table(spark, folder, "conversations"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into web archives, and list what the archives hold."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: how many of each known form, and where all of them are.

    base_sha256 identifies the spans of the known forms, so that two scans can be compared.
    """
    found = find_secrets(read_table(spark, folder, "documents", ["doc_id", "text"]))
    known = F.filter("spans", lambda s: s["kind"] != "random")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        count("random"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into training sequences."""
    return pack_documents(read_table(spark, folder, "documents", ["doc_id", "text"]))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier one has."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in an order that keeps every source near its target weight."""
    return mix_sources(read_table(spark, folder, "documents"))


def largest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth embedding, in whole numbers."""
    vectors = read_table(spark, folder, "embeddings", ["vec_id", "embedding"])
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), scale=256, k=5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a third of the labels is held out to judge by."""
    docs = read_table(spark, folder, "documents", ["doc_id", "text"])
    number = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    held_out = F.coalesce(number % 3 == 1, F.lit(False))
    labels = read_table(spark, folder, "labels", ["doc_id", "toxic"])
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out)))
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"),
        (score >= TOXIC_FROM).cast("int").alias("predicted"), "toxicity.evidence",
    )


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    found = find_phrases(read_table(spark, folder, "documents", ["text", "lang"]))
    return found.withColumnRenamed("language", "lang")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without menus, adverts, comments and the like."""
    found = extract_articles(read_table(spark, folder, "pages", ["page_id", "url", "html"]))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
