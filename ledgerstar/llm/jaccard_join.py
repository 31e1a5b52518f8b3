"""Exact similarity join of documents under the Jaccard distance of their word shingles.

The distance 1 - |A & B| / |A | B| is a metric, so the join works as a metric-space
join. Two steps come before it, and neither loses a link:

* Documents with the same shingle set count as one point.
* Shingles have one common order. Linked sets differ by few shingles, so they share some of
  those that come first in each. Sets that share enough of these, directly or through
  others, form a region; there are no links between regions. Every common order gives the
  same links, and one with rare shingles first gives small regions. How rare shingles and
  their words are is learned from a bounded number of texts. Passages that many texts quote
  can still hold a large region together, so such a region is divided once more by the exact
  number of its sets that have each shingle.

Inside a region, pivots do the rest. Points within reach of a pivot are linked to it and
so to each other. A point further away can only have partners whose distance to the pivot
differs by at most the reach (the triangle inequality), so only these are kept for the
next pivot. Regions that are too large for one task are first dealt to the Voronoi cells
of several pivots; points near a border are copied to the cells that a partner may be in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.graph import connected_components
from ledgerstar.llm.storage import save
from ledgerstar.llm.text import mix, shingles, text_blocks, words

#: Texts from which the order of shingles is learned; it decides how large regions are, never what is linked.
ORDER_TEXTS = 10_000
#: Leading bits of a hash by which its frequency is looked up.
ORDER_BITS = 22
#: Shingles of all points of a region that one task joins by itself.
REGION_SHINGLES = 1_000_000
#: Pivots that a larger region is dealt to.
PIVOTS = 8
#: Pivots that a task measures in one pass over a region.
PIVOTS_AT_ONCE = 32
#: Cells of the table of points by common shingles that a task may hold; larger regions use the sorted pairs.
TABLE_CELLS = 5_000_000
#: Rows of document numbers that may be broadcast.
BROADCAST_ROWS = 1_000_000


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values, np.uint64).view(np.int64)


def word_sequences(column: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text of a column."""
    for block in text_blocks(column):
        hashes, first = words(block)
        for i in range(block.count):
            yield hashes[first[i] : first[i + 1]]


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted shingle hashes of each text of a column."""
    for sequence in word_sequences(column):
        yield np.unique(shingles(sequence, size))


def run_frequencies(docs: DataFrame, size: int) -> dict[int, np.ndarray]:
    """How common single words and runs of ``size`` words are, in powers of two, by the leading bits of their hash.

    They are counted over about ``ORDER_TEXTS`` different texts; a run that only one of them has counts as 0.
    """
    every = max(1, docs.count() // ORDER_TEXTS)
    texts = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("text").distinct()

    def scan(batches):
        for batch in batches:
            for length in {1, size}:
                runs = _signed(np.concatenate([*shingle_sets(batch.column(0), length), np.zeros(0, np.uint64)]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(runs), length, np.int32)), pa.array(runs)], ["length", "run"])

    owners = texts.mapInArrow(scan, "length int, run long").groupBy("length", "run").agg(F.count("*").alias("owners"))
    place = F.shiftrightunsigned("run", 64 - ORDER_BITS).alias("place")
    common = owners.where("owners > 1").groupBy("length", place).agg(F.max("owners").alias("owners")).toArrow()
    length, place, count = (common.column(name).to_numpy() for name in ("length", "place", "owners"))
    found = {}
    for n in {1, size}:
        found[n] = np.zeros(1 << ORDER_BITS, np.uint8)
        found[n][place[length == n]] = np.minimum(np.log2(count[length == n]), 15)
    return found


def ordered_shingles(sequence: np.ndarray, size: int, frequencies: dict[int, np.ndarray]) -> np.ndarray:
    """The shingles of a text as sorted numbers: first those that are rare, and of these first those of rare words."""
    runs = shingles(sequence, size)
    leading = np.uint64(64 - ORDER_BITS)
    of_word = frequencies[1][shingles(sequence, 1) >> leading].astype(np.uint64)
    of_words = np.zeros(len(runs), np.uint64)
    for i in range(min(size, len(sequence))):
        of_words += of_word[i : i + len(runs)]
    of_run = frequencies[size][runs >> leading].astype(np.uint64)
    return np.unique(of_run << np.uint64(60) | np.minimum(of_words, np.uint64(255)) << np.uint64(52) | runs >> np.uint64(12))


def set_identity(hashes: np.ndarray) -> int:
    """One 64-bit number for a whole shingle set."""
    with np.errstate(over="ignore"):
        return int(_signed(mix(np.array([mix(hashes).sum() + np.uint64(len(hashes))], np.uint64)))[0])


def may_lack(size: int, percent: int) -> int:
    """Most shingles of a set of ``size`` that a set linked to it can lack."""
    return size * (100 - percent) // 100


def required_keys(size: int, percent: int) -> int:
    """Keys that a set of ``size`` shingles shares with each linked set that isn't smaller."""
    return may_lack(size, percent) // 4 + 1


def first_keys(ordered: np.ndarray, percent: int) -> np.ndarray:
    """The shingles of a set that come first, as many as a linked set can lack and those it has to share."""
    size = len(ordered)
    if size * (100 - percent) < percent:  # too small for a link to any other set
        return np.zeros(0, np.uint64)
    return ordered[: may_lack(size, percent) + required_keys(size, percent)]


def _required_of_any(percent: int) -> Column:
    """``required_keys`` of the smallest set that a set of ``n_shingles`` may be linked to."""
    smallest = F.floor(F.col("n_shingles") * percent / 100)
    return F.floor(F.floor(smallest * (100 - percent) / 100) / 4) + 1


def document_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): set size, set identity and first shingles."""
    frequencies = run_frequencies(docs, size)

    def scan(batches):
        for batch in batches:
            counts, ids, keys = [], [], []
            for sequence in word_sequences(batch.column(1)):
                hashes = np.unique(shingles(sequence, size))
                counts.append(len(hashes))
                ids.append(set_identity(hashes) if len(hashes) else None)
                keys.append(_signed(first_keys(ordered_shingles(sequence, size, frequencies), percent)))
            ends = np.cumsum([0, *map(len, keys)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.int64()), lists],
                ["doc_id", "n_shingles", "set_id", "keys"],
            )

    return docs.mapInArrow(scan, "doc_id long, n_shingles long, set_id long, keys array<long>")


def candidate_regions(sets: DataFrame, percent: int) -> DataFrame:
    """Sets that share enough keys with others to have a link: ``set_id`` and ``region``."""
    keys = sets.where("size(keys) > 0").select("set_id", "n_shingles", F.explode("keys").alias("key"))
    same = Window.partitionBy("key")
    ends = [F.min("set_id").over(same).alias("low"), F.max("set_id").over(same).alias("high")]
    found = (
        keys.select("*", *ends)
        .where("low != high")
        .groupBy("set_id", "n_shingles")
        .agg(F.collect_set("key").alias("keys"))
        .where(F.size("keys") >= _required_of_any(percent))
    )
    return _held_together(save(found.select("set_id", F.lit(0).alias("region"), "keys"), "keys"))


def _held_together(found: DataFrame) -> DataFrame:
    """New regions of the sets of ``found`` (set_id, region, keys) that keys join within a region."""
    # Keys that only one of the remaining sets has join nothing.
    rest = found.select("set_id", "region", F.explode("keys").alias("key"))
    low = rest.groupBy("region", "key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low != high")
    links = rest.join(low, ["region", "key"]).select(F.col("set_id").alias("a"), F.col("low").alias("b"))
    return connected_components(links.distinct()).select(F.col("node").alias("set_id"), F.col("component").alias("region"))


def divide_by_rare_shingles(table: DataFrame, percent: int) -> DataFrame:
    """Divide regions by the shingles that the fewest of their sets have.

    ``table`` has each set once: ``region``, ``set_id`` and ``shingles``. A passage that many texts
    quote comes last in this order, so it joins only sets that consist of little else. Sets
    that can have no link are left out.
    """

    def spread(batches):
        for batch in batches:
            sets = [np.frombuffer(value.as_buffer(), np.int64) for value in batch.column(2)]
            ends = np.cumsum([0, *map(len, sets)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*sets, np.zeros(0, np.int64)])))
            sizes = pa.array(np.diff(ends), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], sizes, lists], ["region", "set_id", "n_shingles", "keys"])

    each = table.select("region", "set_id", "shingles").mapInArrow(
        spread, "region long, set_id long, n_shingles long, keys array<long>"
    )
    each = each.select("region", "set_id", "n_shingles", F.explode("keys").alias("key"))
    owners = F.count("*").over(Window.partitionBy("region", "key"))
    shared = each.withColumn("owners", owners).where("owners > 1").groupBy("region", "set_id", "n_shingles")
    shared = shared.agg(F.sort_array(F.collect_list(F.struct("owners", "key"))).alias("shared"))
    lack = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    # Shingles that no other set has come first of all.
    first = lack + F.floor(lack / 4) + 1 - (F.col("n_shingles") - F.size("shared"))
    keys = F.slice("shared", F.lit(1), F.greatest(first, F.lit(0)).cast("int"))["key"]
    found = shared.select("region", "set_id", "n_shingles", keys.alias("keys"))
    found = save(found.where(F.size("keys") >= _required_of_any(percent)).select("set_id", "region", "keys"), "rare")
    return table.drop("region").join(_held_together(found), "set_id").select("region", "set_id", "shingles")


def region_sets(docs: DataFrame, sets: DataFrame, regions: DataFrame, size: int) -> DataFrame:
    """The shingles of each set in a region, taken from one of its documents."""
    chosen = save(sets.join(regions, "set_id").groupBy("set_id", "region").agg(F.min("doc_id").alias("chosen")), "chosen")
    few = chosen.count() <= BROADCAST_ROWS
    texts = docs.join(F.broadcast(chosen) if few else chosen, docs["doc_id"] == chosen["chosen"])

    def scan(batches):
        for batch in batches:
            rows = [[], [], []]
            for i, hashes in enumerate(shingle_sets(batch.column(2), size)):
                if len(hashes) and set_identity(hashes) == batch.column(0)[i].as_py():
                    for row, value in zip(rows, (batch.column(1)[i].as_py(), set_identity(hashes), hashes.tobytes())):
                        row.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int64()), pa.array(rows[2], pa.binary())],
                ["region", "set_id", "shingles"],
            )

    read = texts.select("set_id", "region", "text").mapInArrow(scan, "region long, set_id long, shingles binary")
    return read.dropDuplicates(["region", "set_id"])


class _Points:
    """The shingle sets of some points, joined end to end."""

    def __init__(self, column: pa.ChunkedArray):
        sets = [np.frombuffer(value.as_buffer(), np.uint64) for value in column]
        self.sets = sets
        self.size = np.array([len(s) for s in sets])
        self.begin = np.cumsum(self.size) - self.size
        self.flat = np.concatenate(sets)

    def common(self, other: np.ndarray) -> np.ndarray:
        """Shingles that each point shares with ``other``."""
        at = np.minimum(np.searchsorted(other, self.flat), len(other) - 1)
        return np.add.reduceat((other[at] == self.flat).astype(np.int64), self.begin)


def _shared_with(pivots: np.ndarray, place: np.ndarray, owner: np.ndarray, shingle_count: int, point_count: int) -> np.ndarray:
    """Shingles that each point (row) shares with each pivot (column), from (shingle, point) pairs sorted by point."""
    number = np.full(point_count, -1)
    number[pivots] = np.arange(len(pivots))
    has = np.zeros((shingle_count, len(pivots)), np.uint8)
    of_pivot = number[owner] >= 0
    has[place[of_pivot], number[owner[of_pivot]]] = 1
    common = np.zeros((point_count, len(pivots)), np.int64)
    begin = np.flatnonzero(np.diff(owner, prepend=-1))
    if len(begin):
        common[owner[begin]] = np.add.reduceat(has[place], begin, axis=0, dtype=np.int32)
    return common


def link_region(points: _Points, percent: int) -> list[tuple[int, int]]:
    """Links that hold together exactly the points that all links would hold together.

    Some pivots at a time are measured against all points that are left, with one pass over the shingles
    that more than one point has. The pivots then leave, and so does each point all of whose possible
    partners are linked to the same pivot as itself. Points that hold together already need no more
    links, so pivots come from the smallest groups first and the search ends when one group is left.
    """
    reach = 1 - percent / 100
    shared, place, count = np.unique(points.flat, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(points.size)), points.size)
    several = count[place] > 1
    place, owner = place[several], owner[several]
    table = None
    kept = np.flatnonzero(count > 1)
    if len(points.size) * len(kept) <= TABLE_CELLS:
        table = np.zeros((len(points.size), len(kept)), np.float32)
        table[owner, np.searchsorted(kept, place)] = 1
    links, left, group = [], np.ones(len(points.size), bool), np.arange(len(points.size))
    while len(np.unique(group[left])) > 1:
        rows = np.flatnonzero(left)
        rarest = np.argsort(np.bincount(group)[group[rows]], kind="stable")
        pivots = np.sort(rows[rarest[:: max(1, len(rows) // PIVOTS_AT_ONCE) if not links else 1][:PIVOTS_AT_ONCE]])
        if table is None:
            own = left[owner]
            place, owner = place[own], owner[own]
            common = _shared_with(pivots, place, owner, len(shared), len(left))
        else:
            common = np.rint(table @ table[pivots].T).astype(np.int64)
        # Shingles that only the pivot has aren't counted above, yet it shares them with itself.
        common[pivots, np.arange(len(pivots))] = points.size[pivots]
        common = common[rows]
        union = points.size[rows, None] + points.size[pivots] - common
        near = 100 * common >= percent * union
        distance = 1 - common / union
        for k, pivot in enumerate(pivots):
            groups, first = np.unique(group[rows[near[:, k]]], return_index=True)
            if len(groups) > 1:
                links += [(pivot, other) for other in rows[near[:, k]][first] if group[other] != group[pivot]]
                group[np.isin(group, groups)] = groups[0]
        edge = np.where(near, np.inf, distance).min(axis=0)
        left[rows[(near & (distance + reach < edge - 1e-9)).any(axis=1)]] = False
        left[pivots] = False
    return links


def _join_regions(table: DataFrame, percent: int) -> DataFrame:
    """Join regions that fit a task each."""

    def join(group: pa.Table) -> pa.Table:
        ids = group.column("set_id").to_numpy()
        links = np.array(link_region(_Points(group.column("shingles")), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return table.groupBy("region").applyInArrow(join, "a long, b long")


def _deal_to_pivots(table: DataFrame, weights: DataFrame, percent: int) -> DataFrame:
    """Measure the points of large regions against pivots and deal them to the pivots' cells.

    Returns rows of (region, set_id, shingles, pivot, distance, near) where ``region`` is the
    new cell. Each region is handled in parts of bounded size, each of which gets the pivots.
    """
    reach = 1 - percent / 100
    far = 0.5
    parts = F.ceil(F.col("weight") / REGION_SHINGLES).cast("int")
    picks = (
        table.select("region", "set_id", F.struct(F.xxhash64("set_id", "region").alias("order"), "set_id").alias("pick"))
        .groupBy("region", F.pmod(F.col("pick.order"), F.lit(PIVOTS)).alias("slot"))
        .agg(F.min("pick.set_id").alias("set_id"))
        .select("region", "set_id")
    )
    pivots = table.join(picks, ["region", "set_id"]).join(weights, "region")
    pivots = pivots.select("region", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), "set_id", "shingles")
    pivots = save(pivots, "pivots")
    members = table.join(weights, "region").select(
        "region", F.pmod(F.xxhash64("set_id"), parts).cast("int").alias("part"), "set_id", "shingles"
    )
    schema = "region long, set_id long, shingles binary, pivot long, distance double, near boolean"

    def deal(group: pa.Table, chosen: pa.Table) -> pa.Table:
        out = {name: [] for name in ("region", "set_id", "shingles", "pivot", "distance", "near")}
        if len(group):
            ids, names = group.column("set_id").to_numpy(), chosen.column("set_id").to_numpy()
            points = _Points(group.column("shingles"))
            sets = _Points(chosen.column("shingles")).sets
            common = np.stack([points.common(s) for s in sets])
            union = points.size + np.array([len(s) for s in sets])[:, None] - common
            distance, near = 1 - common / union, 100 * common >= percent * union
            least = distance.min(axis=0)
            cell = (least <= far) & (distance <= least + 2 * reach + 1e-9)
            region = group.column("region")[0].as_py()
            shingled = group.column("shingles").to_pylist()
            for p, i in zip(*np.nonzero(cell)):
                row = (_cell_number(region, names[p]), ids[i], shingled[i], names[p], distance[p, i], near[p, i])
                for values, value in zip(out.values(), row):
                    values.append(value)
            for i in np.flatnonzero(least > far - reach - 1e-9):
                row = (_cell_number(region, 0), ids[i], shingled[i], None, None, False)
                for values, value in zip(out.values(), row):
                    values.append(value)
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.float64(), pa.bool_())
        return pa.table({name: pa.array(values, kind) for (name, values), kind in zip(out.items(), kinds)})

    return members.groupBy("region", "part").cogroup(pivots.groupBy("region", "part")).applyInArrow(deal, schema)


def _cell_number(region: int, pivot: int) -> int:
    pair = np.array([region, pivot], np.int64).view(np.uint64)
    return int(_signed(mix(mix(pair[:1]) + pair[1:]))[0])


def _join_parts(table: DataFrame, weights: DataFrame, percent: int) -> DataFrame:
    """Join large regions that pivots can't thin out, every part with every part."""
    parts = F.ceil(2 * F.col("weight") / REGION_SHINGLES).cast("int")
    dealt = table.join(weights, "region").withColumn("part", F.pmod(F.xxhash64("set_id"), parts).cast("int"))
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    dealt = dealt.withColumn("other", other).select(
        F.xxhash64("region", F.least("part", "other"), F.greatest("part", "other")).alias("region"), "set_id", "shingles"
    )
    return _join_regions(dealt, percent)


def exact_links(regions: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets that connect all sets which links of ``percent`` connect."""
    reach = 1 - percent / 100
    found, before = [], None
    regions = save(regions, "regions")
    while True:
        weights = regions.groupBy("region").agg(F.sum(F.length("shingles") / 8).alias("weight"))
        weights = save(weights, "weights")
        large = weights.where(F.col("weight") > REGION_SHINGLES)
        small = weights.where(F.col("weight") <= REGION_SHINGLES)
        found.append(_join_regions(regions.join(small.select("region"), "region", "left_semi"), percent))
        total = large.agg(F.sum("weight")).first()[0]
        if total is None:
            break
        rest = regions.join(large.select("region"), "region", "left_semi")
        if before is None:
            before = float("inf")
            regions = save(divide_by_rare_shingles(rest, percent), "regions")
            continue
        if total > 0.7 * before:
            found.append(_join_parts(rest, large, percent))
            break
        before = total
        dealt = save(_deal_to_pivots(rest, large, percent), "cells")
        found.append(dealt.where("near AND set_id != pivot").select(F.col("pivot").alias("a"), F.col("set_id").alias("b")))
        outer = dealt.where("NOT near").groupBy("region").agg(F.min("distance").alias("edge"))
        kept = dealt.join(outer, "region").where((~F.col("near")) | (F.col("distance") + reach >= F.col("edge") - 1e-9))
        regions = save(kept.where("pivot IS NULL OR set_id != pivot").select("region", "set_id", "shingles"), "regions")
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def similar_documents(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are held together by links of at least ``percent`` similarity.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row
    for each input row: ``doc_id``, ``n_shingles`` (size of its set) and ``component_id``,
    the smallest doc_id that links lead to. A text with fewer words than a shingle has its
    whole word sequence as its one shingle. A text without words, or a null text, has an
    empty set and is its own component. Rows with equal texts are linked. ``percent`` is from 50
    to 100.
    """
    if not 50 <= percent <= 100:
        raise ValueError(f"percent must be from 50 to 100, not {percent}")
    docs = docs.select("doc_id", "text")
    sets = save(document_sets(docs, words_per_shingle, percent), "sets")
    regions = candidate_regions(sets, percent)
    links = save(exact_links(region_sets(docs, sets, regions, words_per_shingle), percent), "exact")
    groups = connected_components(links)
    member = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("component")
    )
    first = member.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("first"))
    return member.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )


def keep_one_per_group(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest id stays.

    All columns are kept. Documents without words all stay, and so do rows without a doc_id.
    Of rows that repeat a doc_id and its text, all stay or all go.
    """
    groups = similar_documents(docs, words_per_shingle, percent)
    gone = save(groups.where("doc_id != component_id").select(F.col("doc_id").alias("_gone")).distinct(), "gone")
    few = gone.count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(gone) if few else gone, docs["doc_id"] == gone["_gone"], "left_anti")
