"""Text scores from a Brown class-based n-gram model.

Words belong to classes. A text's probability is the product, over its words, of the chance of the
word's class after the class before it and the chance of the word within its class.

Every word that training has more than once gets a class by its neighbours:

1. The exchange method deals the most frequent words to classes: each in turn moves to the class in
   which the training text becomes likeliest.
2. Spark counts the classes before and after every other word, and each moves to the class that makes
   these neighbours likeliest. This is repeated, as more neighbours have a class by then.

A fixed number of frequent words is sent to every task. All others keep their counts and classes in a
table, and what they add to a score is found by joining them with it. A word before which such a word
stands is only told that an infrequent word came before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.storage import save
from ledgerstar.llm.text import text_blocks, words

#: Frequent words that are sent to every task.
COMMON_WORDS = 200_000
#: Most frequent words, whose classes are found first and by exchange.
SEEDS = 500
#: Classes of repeated words (at most 126). One more class has the words that training has once or never.
CLASSES = 48
#: How often frequent words choose their class anew before all others do.
ROUNDS = 2
#: A word is known by its hash without the lowest 8 bits; they are free for the class of a neighbour.
LOW = 255
#: What tells a class after a word from a class before it.
AFTER = 128
#: Number that stands for the end of a text among the words.
END = np.uint64(0)
#: What each word's count is raised by.
ADDED = 0.5
#: Distinct values that a task holds while it counts them.
HELD_VALUES = 500_000


@dataclass
class Vocabulary:
    """Frequent words by hash, with their counts and labels; all other words have the label ``rare``."""

    keys: np.ndarray
    counts: np.ndarray
    labels: np.ndarray
    rare: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and label of each word; 0 and the rare label for words that aren't frequent."""
        if not len(self.keys):
            return np.zeros(len(hashes), np.int64), np.full(len(hashes), self.rare)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        known = self.keys[at] == hashes
        return np.where(known, self.counts[at], 0), np.where(known, self.labels[at], self.rare)

    def before(self, labels: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Label before each word of a block; a text begins after an end."""
        earlier = np.roll(labels, 1)
        earlier[first[:-1]] = self.find(np.array([END]))[1][0]
        return earlier


@dataclass
class ClassModel:
    """Frequent words with their classes, and log10 chances of classes after classes.

    ``words`` has every training word: ``word``, ``n`` and ``class``. ``sizes`` are the raised counts of
    each class's words; the last class also has one unseen word.
    """

    vocabulary: Vocabulary
    words: DataFrame
    after: np.ndarray
    sizes: np.ndarray


def _ended_words(block) -> tuple[np.ndarray, np.ndarray]:
    """Words of a block with an end after each text, and the position at which each text begins."""
    hashes, first = words(block)
    hashes = np.maximum(hashes & ~np.uint64(LOW), np.uint64(LOW + 1))
    return np.insert(hashes, first[1:], END), first + np.arange(len(first))


def _merged(tallies: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    values, n = (np.concatenate(part) for part in zip(*tallies))
    order = np.argsort(values)
    values, n = values[order], n[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[starts], np.add.reduceat(n, starts)


def _tallied(parts: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``value`` and ``n``, its count in all parts; a value comes again when too many are held at once."""

    def rows(values, n):
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(n)], ["value", "n"])

    tallies, held = [], 0
    for part in parts:
        if len(part):
            tallies.append(np.unique(part, return_counts=True))
            held += len(tallies[-1][0])
        if held > HELD_VALUES:
            tallies = [_merged(tallies)]
            held = len(tallies[0][0])
            if held > HELD_VALUES // 2:
                yield rows(*tallies[0])
                tallies, held = [], 0
    if tallies:
        yield rows(*_merged(tallies))


def _count_values(texts: DataFrame, values) -> DataFrame:
    """``value`` and ``n``: how often ``values(words, starts of texts)`` gives each value over all texts."""

    def count(batches):
        yield from _tallied(values(*_ended_words(block)) for batch in batches for block in text_blocks(batch.column(0)))

    return texts.select("text").mapInArrow(count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame, common: int, seeds: int) -> Vocabulary:
    """The most frequent words; the first ``seeds`` have their rank as label, the others ``seeds``."""
    top = counts.where("n > 1").orderBy(F.desc("n"), "value").limit(common).toArrow()
    keys, n = top.column("value").to_numpy().view(np.uint64), top.column("n").to_numpy()
    rank = np.empty(len(keys), np.int64)
    rank[np.lexsort((keys, -n))] = np.arange(len(keys))
    order = np.argsort(keys)
    return Vocabulary(keys[order], n[order], np.minimum(rank, seeds)[order], seeds)


def _pair_counts(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """How often each label follows each other label."""
    size = vocabulary.rare + 1
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def pairs(hashes, first):
        labels = shared.value.find(hashes)[1]
        return (shared.value.before(labels, first) * size + labels).astype(np.uint64)

    table = _count_values(texts, pairs).toArrow()
    found = np.zeros(size * size)
    found[table.column("value").to_numpy()] = table.column("n").to_numpy()
    return found.reshape(size, size)


def _entropy(counts: np.ndarray, axis=None) -> np.ndarray:
    return np.sum(counts * np.log(np.maximum(counts, 1)), axis=axis)


def exchange_classes(pairs: np.ndarray, clustered: int, classes: int, rounds: int = 6) -> np.ndarray:
    """Class of each symbol; the first ``clustered`` symbols are dealt to ``classes`` by exchange.

    Every later symbol keeps a class of its own. The measure is the log-likelihood of the class
    sequence: sum of N(g, h) log N(g, h) less those of the class totals.
    """
    symbols = len(pairs)
    group = np.concatenate([np.arange(clustered) % classes, classes + np.arange(symbols - clustered)])
    size = classes + symbols - clustered
    table = np.zeros((size, size))
    np.add.at(table, (group[:, None], group[None, :]), pairs)

    def gain(table: np.ndarray) -> float:
        return _entropy(table) - _entropy(table.sum(axis=0)) - _entropy(table.sum(axis=1))

    for _ in range(rounds):
        moved = 0
        for word in range(clustered):
            if not pairs[word].any() and not pairs[:, word].any():
                continue
            old = group[word]
            follow = np.bincount(group, pairs[word], size)
            lead = np.bincount(group, pairs[:, word], size)
            own = pairs[word, word]
            follow[old] -= own
            lead[old] -= own

            def place(at: int, sign: int) -> None:
                table[at] += sign * follow
                table[:, at] += sign * lead
                table[at, at] += sign * own

            place(old, -1)
            rows, columns = table[:classes] + follow, table[:, :classes].T + lead
            corner = table.diagonal()[:classes]
            change = _entropy(rows, 1) - _entropy(table[:classes], 1) + _entropy(columns, 1) - _entropy(table[:, :classes].T, 1)
            cross = np.arange(classes)
            for part in (corner + follow[cross], corner + lead[cross]):
                change -= part * np.log(np.maximum(part, 1)) - corner * np.log(np.maximum(corner, 1))
            both = corner + follow[cross] + lead[cross] + own
            change += both * np.log(np.maximum(both, 1)) - corner * np.log(np.maximum(corner, 1))
            # Wherever the word goes, its neighbours' classes get their pairs with it back.
            totals = (table.sum(axis=1) + lead)[:classes], (table.sum(axis=0) + follow)[:classes]
            for sums, more in zip(totals, (follow.sum() + own, lead.sum() + own)):
                change -= (sums + more) * np.log(np.maximum(sums + more, 1)) - sums * np.log(np.maximum(sums, 1))
            new = int(np.argmax(change))
            new = old if change[new] <= change[old] + 1e-9 else new
            place(new, 1)
            group[word] = new
            moved += new != old
        if not moved:
            break
    return group


def _neighbours(texts: DataFrame, vocabulary: Vocabulary, everything: bool) -> DataFrame:
    """``word`` and ``near``: how often each class stands before it, and (from ``AFTER`` on) after it.

    Covers the frequent words, or ``everything``. An end is followed by the beginning of its own text.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def values(hashes, first):
        n, labels = shared.value.find(hashes)
        later = np.roll(labels, -1)
        later[first[1:] - 1] = labels[first[:-1]]
        chosen = slice(None) if everything else n > 0
        near = [shared.value.before(labels, first), later + AFTER]
        return np.concatenate([hashes[chosen] | part[chosen].astype(np.uint64) for part in near])

    near = F.struct(F.col("value").bitwiseAND(F.lit(LOW)).alias("class"), "n")
    return _count_values(texts, values).groupBy(F.col("value").bitwiseAND(F.lit(~LOW)).alias("word")).agg(
        F.collect_list(near).alias("near"))


def _choose_classes(near: DataFrame, kept: Vocabulary, table: np.ndarray) -> DataFrame:
    """The class of each word that makes its neighbours likeliest: ``word``, ``n``, ``class`` and ``near``.

    ``table`` says how often each class follows each other one. Words of ``kept`` keep their class, and a
    word that occurs once gets the last one.
    """
    classes = len(table) - 1

    def chances(pairs: np.ndarray) -> np.ndarray:
        """Log chance of each neighbour class (row) beside a word of each class (column)."""
        single = (pairs.sum(axis=1, keepdims=True) + 1) / (pairs.sum() + len(pairs))
        return np.log((pairs + 5 * single) / (pairs.sum(axis=0) + 5))[:, :classes]

    shared = near.sparkSession.sparkContext.broadcast((kept, chances(table), chances(table.T)))

    def choose(batches):
        kept, before, after = shared.value
        for batch in batches:
            lists, rows = batch.column(1), batch.num_rows
            items = lists.flatten()
            row = np.repeat(np.arange(rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            seen = np.bincount(row * (LOW + 1) + items.field(0).to_numpy(), items.field(1).to_numpy(), rows * (LOW + 1))
            seen = seen.reshape(rows, LOW + 1)
            earlier, later = seen[:, : classes + 1], seen[:, AFTER : AFTER + classes + 1]
            n = earlier.sum(axis=1)
            best = np.where(n > 1, np.argmax(earlier @ before + later @ after, axis=1), classes)
            known, own = kept.find(batch.column(0).to_numpy().view(np.uint64))
            best = np.where((known > 0) & (own < classes), own, best)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n.astype(np.int64)), pa.array(best.astype(np.int64)), lists], ["word", "n", "class", "near"]
            )

    return near.mapInArrow(choose, "word long, n long, class long, near array<struct<class: bigint, n: bigint>>")


def _class_pairs(found: DataFrame, classes: int) -> np.ndarray:
    """How often a word of each class (column) follows each class (row)."""
    pairs = found.select("class", F.explode("near").alias("near")).where(F.col("near.class") < AFTER)
    sums = pairs.groupBy(F.col("near.class").alias("before"), "class").agg(F.sum("near.n").alias("n")).toArrow()
    table = np.zeros((classes + 1, classes + 1))
    table[sums.column("before").to_numpy(), sums.column("class").to_numpy()] = sums.column("n").to_numpy()
    return table


def fit_class_model(
    texts: DataFrame, counts: DataFrame, classes: int = CLASSES, seeds: int = SEEDS, common: int = COMMON_WORDS, rounds: int = ROUNDS
) -> ClassModel:
    """Learn classes and chances from the training texts and their word counts."""
    vocabulary = _vocabulary(counts, common, seeds)
    pairs = _pair_counts(texts, vocabulary)
    group = exchange_classes(pairs, seeds, classes)
    table = np.zeros((classes + 1, classes + 1))
    np.add.at(table, (group[:, None], group[None, :]), pairs)
    vocabulary = replace(vocabulary, labels=group[vocabulary.labels], rare=classes)
    first = vocabulary
    for _ in range(rounds):
        found = save(_choose_classes(_neighbours(texts, vocabulary, False), first, table), "classes")
        table = _class_pairs(found, classes)
        chosen = found.select("word", "class").toArrow()
        labels = np.full(len(vocabulary.keys), classes)
        labels[np.searchsorted(vocabulary.keys, chosen.column(0).to_numpy().view(np.uint64))] = chosen.column(1).to_numpy()
        vocabulary = replace(vocabulary, labels=labels)
    found = save(_choose_classes(_neighbours(texts, vocabulary, True), vocabulary, table), "classes")
    table = _class_pairs(found, classes)
    single = (table.sum(axis=0) + 1) / (table.sum() + len(table))
    after = np.log10((table + 5 * single) / (table.sum(axis=1, keepdims=True) + 5))
    sizes = np.zeros(classes + 1)
    for row in found.groupBy("class").agg(F.sum(F.col("n") + ADDED).alias("size")).collect():
        sizes[row["class"]] = row["size"]
    sizes[classes] += ADDED
    # A class without words has no chance to be told from one with a single unseen word.
    return ClassModel(vocabulary, found.select("word", "n", "class"), after, np.maximum(sizes, ADDED))


def score_texts(docs: DataFrame, training: Column, **settings: int) -> DataFrame:
    """Log10 probability of every text under a class-based model of the training texts.

    ``docs`` needs ``doc_id`` and ``text``; ``training`` is a condition on its rows that picks the texts to
    learn from; ``settings`` are those of ``fit_class_model``. Returns for each row: ``doc_id``, ``training``,
    ``n_tokens`` (words and one end), ``n_known`` (tokens that training has), ``train_tokens``, ``base_score``
    (each token by its raised share of all training tokens) and ``score`` (the class-based model). A null
    text counts as empty: one end. The perplexity of a text is 10 ** (-score / n_tokens).
    """
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    texts = docs.where("training")
    counts = save(_count_values(texts, lambda hashes, first: hashes), "words")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("distinct")).first()
    model = fit_class_model(texts, counts, **settings)
    # Log10 chance of a class after another, for one count of a word of that class.
    shares = model.after - np.log10(model.sizes)
    least, whole = float(np.log10(ADDED)), float(np.log10(total.n + ADDED * (total.distinct + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, shares))

    def scan(batches):
        vocabulary, shares = shared.value
        for batch in batches:
            columns = [[] for _ in range(5)]
            for block in text_blocks(batch.column(1)):
                hashes, first = _ended_words(block)
                n, labels = vocabulary.find(hashes)
                before = vocabulary.before(labels, first)
                rare, raised = n == 0, np.log10(n + ADDED)
                for column, values in zip(columns, (~rare, np.where(rare, 0, raised - whole), shares[before, labels] + raised)):
                    column.extend(np.add.reduceat(values.astype(float), first[:-1]).tolist())
                columns[3].extend(np.diff(first).tolist())
                places = hashes | before.astype(np.uint64)
                columns[4].extend(np.unique(places[a:b][rare[a:b]], return_counts=True) for a, b in zip(first[:-1], first[1:]))
            ends = np.cumsum([0] + [len(keys) for keys, _ in columns[4]]).astype(np.int32)
            keys = np.concatenate([np.zeros(0, np.uint64)] + [keys for keys, _ in columns[4]]).view(np.int64)
            times = np.concatenate([np.zeros(0, np.int64)] + [times for _, times in columns[4]])
            items = pa.StructArray.from_arrays([pa.array(keys), pa.array(times)], ["place", "times"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(columns[3], pa.int64()), pa.array(columns[0], pa.float64()),
                 pa.array(columns[1], pa.float64()), pa.array(columns[2], pa.float64()), pa.ListArray.from_arrays(pa.array(ends), items)],
                ["doc_id", "training", "n_tokens", "known", "base", "score", "rare"],
            )

    schema = ("doc_id long, training boolean, n_tokens long, known double, base double, score double, "
              "rare array<struct<place: bigint, times: bigint>>")
    partial = save(docs.mapInArrow(scan, schema).withColumn("row", F.monotonically_increasing_id()), "partial")
    rare = partial.select("row", F.explode("rare").alias("rare")).select(
        "row", F.col("rare.place").bitwiseAND(F.lit(~LOW)).alias("word"), F.col("rare.place").bitwiseAND(F.lit(LOW)).alias("before"), "rare.times")
    # Up to here an infrequent word counted as unseen; this is what its own class and count change.
    gains = shares - shares[:, -1:]
    before, own = np.indices(gains.shape)
    gains = docs.sparkSession.createDataFrame(pa.table({"before": before.ravel(), "class": own.ravel(), "change": gains.ravel()}))
    raised = F.log10(F.col("n") + ADDED) - least
    found = rare.join(model.words, "word").join(F.broadcast(gains), ["before", "class"]).groupBy("row").agg(
        F.sum("times").alias("more"),
        F.sum(F.col("times") * raised).alias("gain"),
        F.sum(F.col("times") * (raised + F.col("change"))).alias("class_gain"),
    )
    unseen = F.col("n_tokens") - F.col("known")
    return partial.join(found, "row", "left").select(
        "doc_id",
        "training",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).cast("long").alias("n_known"),
        F.lit(total.n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("gain", F.lit(0.0)) + unseen * F.lit(least - whole)).alias("base_score"),
        (F.col("score") + F.coalesce("class_gain", F.lit(0.0))).alias("score"),
    )
