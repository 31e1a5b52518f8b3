"""Find benchmark passages in documents by greedy string tiling.

Runs of words that a document and a passage share seed the search (rolling hashes, as in
the Karp-Rabin method). The longest match whose words are all unmarked is marked as a tile,
again and again, until no match of the least length is left. Tiles may come in any order, so
a passage with its sentences moved about is covered as well as an exact copy.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.storage import save
from ledgerstar.llm.text import shingles, text_blocks, words

#: Bytes of passages that one scan of the documents looks for.
BLOCK_BYTES = 8 << 20


@dataclass
class PassageIndex:
    """Word runs of some passages, sorted by hash."""

    ids: np.ndarray
    lengths: np.ndarray
    seeds: np.ndarray
    passage: np.ndarray
    place: np.ndarray
    run: int

    @classmethod
    def build(cls, ids: list[int], texts: list[str], run: int) -> PassageIndex:
        lengths, seeds, passage, place = [], [], [], []
        for block in text_blocks(pa.array(texts, pa.large_string())):
            hashes, first = words(block)
            for i in range(block.count):
                own = hashes[first[i] : first[i + 1]]
                lengths.append(len(own))
                if len(own) >= run:
                    seeds.append(shingles(own, run))
                    passage.append(np.full(len(seeds[-1]), block.first + i))
                    place.append(np.arange(len(seeds[-1])))
        empty = [np.zeros(0, np.int64)]
        joined = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(joined, kind="stable")
        return cls(np.array(ids), np.array(lengths), joined[order], np.concatenate(empty + passage)[order],
                   np.concatenate(empty + place)[order], run)

    def matches(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``runs``, position in the index) with equal word runs."""
        if not len(self.seeds):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        low = np.searchsorted(self.seeds, runs)
        hit = np.flatnonzero(self.seeds[np.minimum(low, len(self.seeds) - 1)] == runs)
        count = np.searchsorted(self.seeds, runs[hit], "right") - low[hit]
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(hit, count), np.repeat(low[hit], count) + offset


def tiled_words(text_at: np.ndarray, passage_at: np.ndarray, run: int) -> int:
    """Passage words that greedy tiling covers, given where runs of ``run`` words match."""
    order = np.lexsort((text_at, text_at - passage_at))
    text_at, passage_at = text_at[order], passage_at[order]
    new = np.ones(len(text_at), bool)
    new[1:] = (np.diff(text_at) != 1) | (np.diff(text_at - passage_at) != 0)
    begin = np.flatnonzero(new)
    length = np.diff(np.append(begin, len(text_at))) + run - 1
    heap = [(-n, p, t) for n, p, t in zip(length.tolist(), passage_at[begin].tolist(), text_at[begin].tolist())]
    heapq.heapify(heap)
    in_text, in_passage = set(), set()
    while heap:
        size, p, t = heapq.heappop(heap)
        free = [i for i in range(-size) if p + i not in in_passage and t + i not in in_text]
        if len(free) == -size:
            in_passage.update(range(p, p - size))
            in_text.update(range(t, t - size))
            continue
        while free:  # what earlier tiles have left of this match
            end = 1
            while end < len(free) and free[end] == free[0] + end:
                end += 1
            if end >= run:
                heapq.heappush(heap, (-end, p + free[0], t + free[0]))
            free = free[end:]
    return len(in_passage)


def leaked_passages(column: pa.Array, index: PassageIndex, coverage: float) -> list[list[tuple[int, float]]]:
    """For each text the passages that it covers to at least ``coverage``, with the coverage."""
    found = []
    for block in text_blocks(column):
        hashes, first = words(block)
        runs = shingles(hashes, index.run) if len(hashes) >= index.run else hashes[:0]
        at, seed = index.matches(runs)
        text = np.searchsorted(first, at, "right") - 1
        whole = at + index.run <= first[text + 1] if len(at) else np.zeros(0, bool)
        at, seed, text = at[whole], seed[whole], text[whole]
        rows = [[] for _ in range(block.count)]
        order = np.lexsort((index.passage[seed], text))
        at, seed, text = at[order], seed[order], text[order]
        pair = np.stack([text, index.passage[seed]])
        edges = np.flatnonzero(np.any(np.diff(pair, axis=1) != 0, axis=0)) + 1
        for part in np.split(np.arange(len(at)), edges) if len(at) else []:
            passage = index.passage[seed[part[0]]]
            places = np.unique(index.place[seed[part]])
            most = len(np.unique((places[:, None] + np.arange(index.run)).ravel()))
            need = coverage * index.lengths[passage]
            if most >= need:
                covered = tiled_words(at[part], index.place[seed[part]], index.run)
                if covered >= need:
                    rows[text[part[0]]].append((int(index.ids[passage]), covered / int(index.lengths[passage])))
        found += rows
    return found


def _indexes(passages: DataFrame, run: int):
    """Indexes over blocks of the passages, each small enough to be sent to every task."""
    table = save(passages.where("text IS NOT NULL AND item_id IS NOT NULL").select("item_id", "text"), "passages")
    total = table.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // BLOCK_BYTES))
    for number in range(blocks):
        rows = table.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number).collect()
        yield PassageIndex.build([r.item_id for r in rows], [r.text for r in rows], run)


def find_leaks(docs: DataFrame, passages: DataFrame, run: int = 5, coverage: float = 0.5) -> DataFrame:
    """Benchmark passages that documents contain.

    ``docs`` needs ``doc_id`` and ``text``, ``passages`` needs ``item_id`` and ``text``; other columns
    are ignored. Returns one row for each row of ``docs``: ``doc_id``, ``leaks`` (array of item_id and
    coverage, best first) and ``contaminated``. A passage counts when tiles of at least ``run`` words
    cover at least ``coverage`` of its words. Passages with fewer words, null texts and empty texts
    match nothing. The passages are the query set: they go to the tasks in blocks of bounded size, and
    each block is held against all documents.
    """
    item = "array<struct<item_id: bigint, coverage: double>>"
    found = docs.select("doc_id", "text", F.lit(None).cast(item).alias("leaks"))
    for index in _indexes(passages, run):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def scan(batches, shared=shared):
            for batch in batches:
                new = leaked_passages(batch.column(1), shared.value, coverage)
                rows = [(old or []) + [{"item_id": i, "coverage": c} for i, c in more]
                        for old, more in zip(batch.column(2).to_pylist(), new)]
                kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())]))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, kind)], ["doc_id", "text", "leaks"])

        found = found.mapInArrow(scan, f"doc_id long, text string, leaks {item}")
    best = F.expr("array_sort(leaks, (a, b) -> CASE WHEN a.coverage != b.coverage THEN IF(a.coverage > b.coverage, -1, 1) "
                  "WHEN a.item_id < b.item_id THEN -1 WHEN a.item_id > b.item_id THEN 1 ELSE 0 END)")
    return found.select("doc_id", best.alias("leaks"), (F.size("leaks") > 0).alias("contaminated"))


def remove_leaks(docs: DataFrame, passages: DataFrame, run: int = 5, coverage: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark passage (see ``find_leaks``)."""
    place = docs.columns.index("text")
    for index in _indexes(passages, run):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches, shared=shared):
            for batch in batches:
                clean = [not leaks for leaks in leaked_passages(batch.column(place), shared.value, coverage)]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
