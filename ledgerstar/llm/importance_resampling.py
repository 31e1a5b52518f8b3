"""Draw documents that look like a target corpus, by importance resampling of hashed n-grams.

An untrained pre-tokeniser splits each lower-cased text into words with their byte offsets. Every run
of one or two neighbouring words is a feature and falls into a bucket by its CRC-32. How much more
often the target fills a bucket than the documents do is the bucket's gain; a document's weight is the
mean gain of its features. Adding Gumbel noise to the weights and taking the highest sums draws
documents without replacement in proportion to the exponential of their weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from ledgerstar.llm.storage import save
from ledgerstar.operators.keys import surrogate_key

#: What stands between words: every ASCII character but digits and small letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_offsets(splitter: pre_tokenizers.PreTokenizer, text: str) -> list[tuple[int, int]]:
    """Where the words of ``text`` begin and end in its UTF-8 bytes."""
    pieces = PreTokenizedString(text)
    splitter.pre_tokenize(pieces)
    return [offsets for _, offsets, _ in pieces.get_splits("original", "byte")]


def feature_buckets(data: bytes, offsets: list[tuple[int, int]], run: int, buckets: int) -> np.ndarray:
    """Buckets of all runs of 1 to ``run`` neighbouring words, joined by one space."""
    words = [data[begin:end] for begin, end in offsets]
    sums = [crc32(word) for word in words]
    found = list(sums)
    for size in range(2, run + 1):
        sums = [crc32(word, crc32(b" ", before)) for before, word in zip(sums, words[size - 1 :])]
        found += sums
    return (np.array(found, np.uint32) % np.uint32(buckets)).astype(np.uint32)


def _features(run: int, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = pre_tokenizers.Split(Regex(BETWEEN_WORDS), behavior="removed")
        for batch in batches:
            counts, packed = [], []
            for text in batch.column("text"):
                data = (text.as_py() or "").encode().lower()  # bytes.lower() changes A-Z only
                offsets = word_offsets(splitter, data.decode())
                counts.append(len(offsets))
                packed.append(feature_buckets(data, offsets, run, buckets).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "n_words", "buckets"]
            )

    return read


def hashed_features(docs: DataFrame, run: int = 2, buckets: int = 10_000) -> DataFrame:
    """``doc_id`` (long), ``n_words`` and ``buckets``: the bucket of every feature, as packed 32-bit numbers."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_features(run, buckets), "doc_id long, n_words long, buckets binary")


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bucket numbers of a packed column, and how many each row has."""
    rows = [np.frombuffer(row.as_buffer(), np.uint32) for row in column]
    return np.concatenate([np.zeros(0, np.uint32), *rows]), np.array([len(row) for row in rows], np.int64)


def bucket_counts(features: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """How many features of the table fall into each bucket; each task sends one row for each bucket it met."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(_unpacked(batch.column("buckets"))[0], minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(total[met])], ["bucket", "n"])

    sums = features.select("buckets").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for row in sums.collect():  # at most one row for each bucket
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier the target fills each bucket, each count raised by one."""
    size, wanted = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * size / ((s + 1.0) * wanted))) for s, t in zip(corpus, target)], np.int64)


def weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``: the mean gain of the features, rounded down; 0 without any."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sizes = _unpacked(batch.column("buckets"))
            sums = np.concatenate([[0], np.cumsum(gains[found])])
            ends = np.cumsum(sizes)
            weight = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(sizes), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    return features.mapInArrow(add, "doc_id long, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, run: int = 2, buckets: int = 10_000
) -> DataFrame:
    """Draw ``percent`` of the documents that have at least ``least_words`` words, preferring those like ``target``.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are ignored. Returns one row
    for each document: ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` (weight and noise) and ``rank``, 1 for
    the highest score, with the smaller id first on a tie and null for documents that aren't drawn. The noise follows
    from ``seed`` and the id alone, so a rerun draws the same documents. A null text has no words. A row without an
    id counts among the features of the corpus, but has no score and is never drawn; rows that repeat an id are drawn
    one by one. An empty target makes all its buckets equally likely.
    """
    features = save(hashed_features(docs, run, buckets), "features")
    wanted = hashed_features(target.select(F.lit(0).alias("doc_id"), "text"), run, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = save(weigh(features, gains).withColumn("score", F.col("weight") + noise), "scores")

    eligible = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = scored.where(eligible).count() * percent // 100
    ordered = surrogate_key(scored.where(eligible).withColumn("_down", -F.col("score")), ["_down", "doc_id"], "rank").drop("_down")
    ranked = ordered.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")))
