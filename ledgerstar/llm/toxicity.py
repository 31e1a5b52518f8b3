"""Toxic passages as maximum-scoring segments of token log-odds.

A token's weight is the log-odds of toxic against clean documents under a Dirichlet prior. The
prior of a word is what is known of its beginning, and that of a longer beginning what is known
of a shorter one, so inflected forms that training never saw take the weight of their stem. One
linear scan finds every maximal segment of positive total weight. How high such totals come by
chance follows an extreme-value distribution, fitted on clean documents; what a document's
segments have above that level decides its score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.storage import save
from ledgerstar.llm.text import text_blocks, word_beginnings

#: Beginnings of words, in bytes, that have a weight of their own.
STEMS = (4, 5, 6)
#: Most labelled documents that the weights are learned from.
FIT_DOCUMENTS = 24_000
#: Documents that a stem or word must be in to have a weight of its own.
LEAST_DOCUMENTS = 4
#: Documents that the prior of a token counts for.
PRIOR = 1.0
#: What each token costs a segment, so that segments end where the evidence does.
DRIFT = 0.5


@dataclass
class ToxicityModel:
    """Token weights, the chance level of segment totals and the final scale."""

    keys: np.ndarray
    weights: np.ndarray
    rate: float = 1.0
    level: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def token_weights(self, hashes: np.ndarray) -> np.ndarray:
        """Weight of each word: that of its longest known beginning.

        A word that only repeats the one before it is no further evidence.
        """
        weight = np.zeros(hashes.shape[1], np.float32)
        if len(self.keys):
            for row in hashes:
                at = np.minimum(np.searchsorted(self.keys, row), len(self.keys) - 1)
                known = self.keys[at] == row
                weight[known] = self.weights[at[known]]
            weight[1:][hashes[-1, 1:] == hashes[-1, :-1]] = 0
        return weight - np.float32(DRIFT)

    def surplus(self, totals: list[float], length: int) -> float:
        """What the segment totals of a text have above the chance level of its length, as a logarithm."""
        least = np.log(max(length, 1)) / self.rate + self.level
        return float(np.log1p(sum(max(0.0, total - least) for total in totals)))

    def score(self, totals: list[float], length: int) -> float:
        value = self.slope * self.surplus(totals, length) + self.offset
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def maximal_segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (begin, end, total) of a weight sequence.

    Each positive weight opens a candidate. A candidate joins earlier ones back to the last that
    begins at a lower running total, unless that one also ends at least as high.
    """
    running = np.concatenate([[0.0], np.cumsum(weights, dtype=np.float64)])
    stack: list[list] = []
    for at in np.flatnonzero(weights > 0).tolist():
        new = [at, at + 1, running[at], running[at + 1]]
        while True:
            below = len(stack) - 1
            while below >= 0 and stack[below][2] >= new[2]:
                below = stack[below][4]
            if below < 0 or stack[below][3] >= new[3]:
                stack.append([*new, below])
                break
            new = [stack[below][0], new[1], stack[below][2], new[3]]
            del stack[below:]
    return [(begin, end, high - low) for begin, end, low, high, _ in stack]


def text_segments(column: pa.Array, model: ToxicityModel):
    """For each text of a column the number of its words and its maximal segments."""
    for block in text_blocks(column):
        hashes, first = word_beginnings(block, STEMS)
        weights = model.token_weights(hashes)
        for i in range(block.count):
            yield int(first[i + 1] - first[i]), maximal_segments(weights[first[i] : first[i + 1]])


def _token_counts(labelled: DataFrame) -> DataFrame:
    """Toxic and clean documents with each stem and word, and the next shorter stem."""

    def summed(parts):
        joined = np.concatenate(parts, axis=1)
        keys, at, where = np.unique(joined[0], return_index=True, return_inverse=True)
        sums = [np.bincount(where, joined[row].astype(float), len(keys)).astype(np.int64) for row in (2, 3)]
        return pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(joined[1][at].view(np.int64)), *map(pa.array, sums)],
            ["token", "stem", "toxic", "clean"],
        )

    def count(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for block in text_blocks(batch.column(0)):
                parts = [np.zeros((4, 0), np.uint64)]
                hashes, first = word_beginnings(block, STEMS)
                above = np.concatenate([np.zeros((1, hashes.shape[1]), np.uint64), hashes[:-1]])
                for i in range(block.count):
                    own = slice(first[i], first[i + 1])
                    keys, at = np.unique(hashes[:, own].ravel(), return_index=True)
                    flag = np.full(len(keys), toxic[block.first + i], np.uint64)
                    parts.append(np.stack([keys, above[:, own].ravel()[at], flag, 1 - flag]))
                yield summed(parts)

    counts = labelled.select("text", "toxic").mapInArrow(count, "token long, stem long, toxic long, clean long")
    return counts.groupBy("token", "stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _weights(counts: pa.Table, toxic: int, clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of the tokens, shortest stems first, each with its stem's odds as prior."""
    keys = counts.column("token").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    stems = counts.column("stem").to_numpy().view(np.uint64)[order]
    bad = counts.column("toxic").to_numpy()[order] / max(toxic, 1)
    good = counts.column("clean").to_numpy()[order] / max(clean, 1)
    share = np.full(len(keys), np.nan)
    above = np.minimum(np.searchsorted(keys, stems), max(len(keys) - 1, 0))
    known = keys[above] == stems if len(keys) else np.zeros(0, bool)
    prior = PRIOR / max(toxic + clean, 1) * 2
    for _ in range(len(STEMS) + 1):
        base = np.where(known, share[above], 0.5)
        ready = np.isnan(share) & ~np.isnan(base)
        share[ready] = ((bad + prior * base) / (bad + good + prior))[ready]
    share = np.clip(np.nan_to_num(share, nan=0.5), 1e-6, 1 - 1e-6)
    return keys, np.log(share / (1 - share)).astype(np.float32)


def fit_toxicity(labelled: DataFrame, most: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Learn a model from ``text`` and ``toxic`` (0 or 1) of labelled documents.

    At most about ``most`` documents are used, chosen by a hash of their text. The chance level and
    the scale are fitted on one half of them with weights from the other half; the final weights
    come from both. Without documents of both labels every text scores 0.
    """
    labelled = labelled.where("text IS NOT NULL AND toxic IS NOT NULL").select("text", "toxic", F.xxhash64("text").alias("draw"))
    total = labelled.count()
    chosen = labelled.where(F.pmod("draw", F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(total, 1))))
    chosen = save(chosen.withColumn("half", F.pmod(F.shiftright("draw", 24), F.lit(2))), "labelled")
    sizes = {(r.half, int(r.toxic)): r["count"] for r in chosen.groupBy("half", "toxic").count().collect()}
    toxic, clean = sizes.get((0, 1), 0), sizes.get((0, 0), 0)
    if not (toxic and clean and sizes.get((1, 1)) and sizes.get((1, 0))):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0, np.float32), slope=0.0, offset=-30.0)
    enough = F.col("toxic") + F.col("clean") >= LEAST_DOCUMENTS
    half = save(_token_counts(chosen.where("half = 0")), "tokens")
    model = ToxicityModel(*_weights(half.where(enough).toArrow(), toxic, clean))
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def measure(batches):
        for batch in batches:
            rows = list(text_segments(batch.column(0), shared.value))
            totals = [[total for *_, total in segments] for _, segments in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([n for n, _ in rows], pa.int64()), pa.array(totals, pa.list_(pa.float64()))],
                ["toxic", "length", "totals"],
            )

    rest = chosen.where("half = 1").select("text", F.col("toxic").cast("int").alias("toxic"))
    rows = rest.mapInArrow(measure, "toxic int, length long, totals array<double>").collect()
    highest = np.array([max(r.totals, default=0.0) for r in rows])
    length = np.array([max(r.length, 1) for r in rows])
    label = np.array([r.toxic for r in rows], float)
    base = highest[label == 0]
    # Moments of the extreme-value distribution: deviation = pi / (rate * sqrt(6)), mean = level + 0.5772 / rate.
    middle = base <= np.quantile(base, 0.98)
    model.rate = float(np.pi / (np.sqrt(6) * max(base[middle].std(), 0.1)))
    model.level = float((base - np.log(length[label == 0]) / model.rate)[middle].mean() - 0.5772 / model.rate)
    surplus = np.array([model.surplus(r.totals, r.length) for r in rows])
    model.slope, model.offset = _logistic(surplus, label)
    both = half.union(_token_counts(chosen.where("half = 1"))).groupBy("token", "stem")
    both = both.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(enough)
    model.keys, model.weights = _weights(both.toArrow(), toxic + sizes[1, 1], clean + sizes[1, 0])
    return model


def _logistic(value: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression with a slight pull to zero."""
    design, beta, pull = np.stack([value, np.ones_like(value)], axis=1), np.zeros(2), 0.1

    def loss(beta: np.ndarray) -> float:
        line = design @ beta
        return float(np.logaddexp(0, line).sum() - label @ line + pull / 2 * beta @ beta)

    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        bend = (design.T * (chance * (1 - chance))) @ design + pull * np.eye(2)
        step = np.linalg.solve(bend, design.T @ (label - chance) - pull * beta)
        size = 1.0
        while size > 1e-4 and loss(beta + size * step) > loss(beta):
            size /= 2
        beta = beta + size * step
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every text: ``doc_id``, ``toxicity`` (0 to 1) and ``passages``.

    ``passages`` holds the segments above the chance level as (first word, end, total weight). Every
    input row gives one row; null and empty texts have no words and score lowest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64()), ("weight", pa.float64())]))

    def scan(batches):
        model = shared.value
        for batch in batches:
            scores, passages = [], []
            for length, segments in text_segments(batch.column(1), model):
                scores.append(model.score([total for *_, total in segments], length))
                passages.append([{"begin": b, "end": e, "weight": w} for b, e, w in segments if model.surplus([w], length) > 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(passages, kind)], ["doc_id", "toxicity", "passages"]
            )

    schema = "doc_id long, toxicity double, passages array<struct<begin: bigint, end: bigint, weight: double>>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def labelled_documents(docs: DataFrame, labels: DataFrame, only: Column | None = None) -> DataFrame:
    """Texts with their ``toxic`` label; ``only`` is a condition on ``doc_id``."""
    flags = labels.select("doc_id", "toxic").where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    flags = flags if only is None else flags.where(only)
    flags = flags.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(flags, "doc_id")


def remove_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.7) -> DataFrame:
    """``docs`` without the rows whose text scores ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def keep(batches):
        model = shared.value
        for batch in batches:
            rows = text_segments(batch.column(place), model)
            mild = [model.score([total for *_, total in segments], length) < least for length, segments in rows]
            yield batch.filter(pa.array(mild, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
