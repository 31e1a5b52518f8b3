"""Prepare a document corpus for language-model training, stage by stage.

``run`` applies ``STAGES`` to the table ``documents`` of a folder. Each stage is written to the
session's shared checkpoint folder before the next one reads it, so a lost executor costs at most
the tasks of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstar.llm.decontamination import remove_leaks
from ledgerstar.llm.jaccard_join import keep_one_per_group
from ledgerstar.llm.jobs import read
from ledgerstar.llm.line_dedup import remove_boilerplate
from ledgerstar.llm.mixing import mixed_documents
from ledgerstar.llm.storage import save
from ledgerstar.llm.toxicity import fit_toxicity, labelled_documents, remove_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic passages; the labels of the folder teach what is toxic."""
    return remove_toxic(docs, fit_toxicity(labelled_documents(docs, read(spark, sf_dir, "labels"))))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that too many pages of a source repeat."""
    return remove_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 % alike."""
    return keep_one_per_group(docs, words_per_shingle=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the folder's benchmark."""
    return remove_leaks(docs, read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; ``mix_words`` says how much is taken of each document."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus after all stages."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
