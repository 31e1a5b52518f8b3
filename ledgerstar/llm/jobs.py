"""The corpus jobs: each reads its tables from a folder and returns one result table.

The folder holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as
``<table>.parquet``. Jobs that learn from documents hold some of them out by a checksum of
their id, so that the result can be judged on documents that training never saw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.centroids import cluster_vectors, inertia
from ledgerstar.llm.class_lm import score_texts
from ledgerstar.llm.decontamination import find_leaks
from ledgerstar.llm.html_extraction import extract_main_text, fit_extractor
from ledgerstar.llm.importance_resampling import resample
from ledgerstar.llm.jaccard_join import similar_documents
from ledgerstar.llm.language_id import fit_languages, identify_languages
from ledgerstar.llm.licenses import scan_licenses
from ledgerstar.llm.line_dedup import remove_boilerplate
from ledgerstar.llm.mixing import mix_sources
from ledgerstar.llm.nearest_neighbours import nearest_neighbours
from ledgerstar.llm.repeated_text import remove_repeats
from ledgerstar.llm.storage import save
from ledgerstar.llm.toxicity import fit_toxicity, labelled_documents, score_toxicity


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id falls in ``part`` of ``parts``."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part, F.lit(False))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90 % alike."""
    return similar_documents(read(spark, folder, "documents"), words_per_shingle=3, percent=90)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 1.5 times the corpus takes of each document, with sources weighted 5, 2 and 1 in turn."""
    mix = mix_sources(read(spark, folder, "documents"), share=1.5, repeats=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "finish")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the benchmark passages that they contain."""
    leaks = find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return leaks.select("doc_id", "contaminated", F.col("leaks.item_id").alias("item_ids"), F.get("leaks", F.lit(0))["coverage"].alias("coverage"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the boilerplate lines of their source."""
    return remove_boilerplate(read(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    return nearest_neighbours(read(spark, folder, "embeddings"), F.col("id") % 20 == 0, k=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read(spark, folder, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", F.col("confidence").alias("score"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """License and rights statements of every document."""
    return scan_licenses(read(spark, folder, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word", F.col("phrase_labels").alias("base_labels"),
        "labels", "score", "detections",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read(spark, folder, "pages")
    return extract_main_text(pages, fit_extractor(pages)).withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    scored = score_toxicity(docs, fit_toxicity(labelled_documents(docs, labels, ~held_out(3, 1))))
    return scored.select(
        "doc_id", held_out(3, 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "passages",
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a class-based model learned from four fifths of them."""
    scored = score_texts(read(spark, folder, "documents"), ~held_out(5, 1))
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents with at least 20 words, drawn by how much their word pairs resemble the benchmark's."""
    drawn = resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), percent=25, least_words=20, seed=7)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 8 centroids for every embedding of 64 components, with a checksum of the centroid."""
    assigned, centroids = cluster_vectors(read(spark, folder, "embeddings"), clusters=8, rounds=10, seed=3)
    assigned = save(assigned, "clusters")
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    found = inertia(assigned).join(centroids.select("cluster", digest), "cluster")
    return assigned.join(F.broadcast(found), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur more than once, as a checksum."""
    cut = remove_repeats(read(spark, folder, "documents"), length=200)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
