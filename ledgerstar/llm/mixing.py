"""Mix the sources of a corpus to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, followed by the same
documents again, as often as they may repeat. A document's virtual finish time is the
number of words that its source has sent by its end, divided by the source's target. All
queues are sorted together by virtual finish time, and the mix ends where the words add up
to the total budget. A source reaches its target at time 1; the document that it is sending
then is queued in parts, so that a long one doesn't keep the source far from its target.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstar.llm.storage import save

#: Weights that the sources get in turn, in code-point order of their names.
WEIGHTS = (5, 2, 1)
#: Documents that one slot of a source's shuffled order holds on average.
SLOT_ROWS = 4096
#: Most parts of the document that a source is sending when it reaches its target.
PARTS = 1000
#: Documents whose place in the mix may be broadcast.
BROADCAST_ROWS = 1_000_000

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, where a word is a run of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, share: float = 1.5, repeats: float = 2.0, weights: tuple[int, ...] = WEIGHTS
) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has one row for each source: ``source`` and ``source_size``. The targets add up
    to ``share`` times all sizes, in proportion to the weights, but none is above ``repeats``
    times its source's size; what is cut off goes to the other sources by weight. With the
    sources in order of size for weight, those that are cut come first, so one pass finds the
    common level of the others. Adds ``target``.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("_weight", weight).withColumn("_most", F.col("source_size") * F.lit(float(repeats)))
    upward = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = upward.rowsBetween(Window.unboundedPreceding, -1)
    after = upward.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_weight").over(after)
    leveled = ranked.withColumn("_level", level)
    place = F.struct(F.col("_most") / F.col("_weight"), F.col("_level").alias("level"))
    free = F.when(F.col("_level") * F.col("_weight") < F.col("_most"), place)
    common = leveled.withColumn("_common", F.min(free).over(everything)["level"])
    target = F.when(F.col("_common").isNull(), F.col("_most")).otherwise(F.least("_most", F.col("_common") * F.col("_weight")))
    return common.withColumn("target", target).select(*sizes.columns, "target")


def queue(placed: DataFrame, repeats: int) -> DataFrame:
    """All that the sources may send: ``source``, ``words`` and virtual ``finish`` time.

    ``placed`` has ``source``, ``size``, ``source_size``, ``target`` and ``start``, the words of the
    source before the document.
    """
    turn = F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("turn")
    sent = placed.where("size > 0").select("source", "size", "source_size", "target", "start", turn).select(
        "source", "size", "target", (F.col("start") + F.col("turn") * F.col("source_size")).alias("begin")
    )
    reaches = (F.col("begin") < F.col("target")) & (F.col("begin") + F.col("size") > F.col("target"))
    parts = F.when(reaches, F.least("size", F.lit(PARTS))).otherwise(1).cast("long")
    part = F.explode(F.sequence(F.lit(1).cast("long"), parts)).alias("part")
    edge = [F.expr(f"size * (part - {back}) div parts") for back in (0, 1)]
    return sent.withColumn("parts", parts).select("*", part).select(
        "source", (edge[0] - edge[1]).alias("words"), ((F.col("begin") + edge[0]) / F.col("target")).alias("finish")
    )


def sent_by_source(queued: DataFrame, budget: int) -> DataFrame:
    """Words that each source has sent when ``budget`` words have been sent in order of finish time.

    One range sort orders everything. Each task adds up its own range; the sums of the ranges, one row
    for each task, say how much was sent before it. Equal times go in order of the sources.
    """

    def add_up(batches):
        total = 0
        for batch in batches:
            ends = pc.add(pc.cumulative_sum(batch.column(1)), total)
            if len(ends):
                total = ends[-1].as_py()
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], ends], ["source", "words", "range", "sent"])

    ordered = queued.repartitionByRange("finish", "source").sortWithinPartitions("finish", "source")
    ordered = ordered.select("source", "words", F.spark_partition_id().cast("long").alias("range"))
    ordered = save(ordered.mapInArrow(add_up, "source string, words long, range long, sent long"), "queue")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ordered.groupBy("range").agg(F.max("sent").alias("all"))
    ranges = ranges.select("range", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before"))
    left = F.lit(budget) - F.col("before") - F.col("sent") + F.col("words")
    taken = F.greatest(F.lit(0).cast("long"), F.least("words", left))
    return ordered.join(F.broadcast(ranges), "range").groupBy("source").agg(F.sum(taken).alias("sent"))


def mix_sources(
    docs: DataFrame,
    share: float = 1.5,
    repeats: int = 2,
    weights: tuple[int, ...] = WEIGHTS,
    seed: int = 42,
) -> DataFrame:
    """The words that the mix takes of every document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored. A null
    source is a source of its own, a null text has no words. Returns one row for each input
    row: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (of its source), ``taken``
    (repeats counted, at most ``repeats`` times its size) and ``finish`` (virtual time at which
    the document is first complete; null if it isn't taken whole). The shuffled order follows from
    ``seed`` and the document, so a rerun takes the same words.

    No queue is sorted in one task: documents fall into slots of the shuffled order, the sums of
    the slots give each slot's start, and only the documents of one slot are put in order.
    """
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).withColumn("order", order)
    sized = save(sized, "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_rows"))
    sources = save(source_targets(sources, share, repeats, weights), "sources")

    few_sources = sources.count() <= 100_000
    slots = F.ceil(F.col("_rows") / SLOT_ROWS)
    slotted = sized.alias("d").join(
        F.broadcast(sources).alias("s") if few_sources else sources.alias("s"),
        F.col("d.source").eqNullSafe(F.col("s.source")),
    ).select("doc_id", "d.source", "size", "order", "source_size", "target",
             F.pmod(F.shiftright("order", 20), slots).alias("slot"))
    sums = slotted.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "slot", F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("slot_start"))
    within = Window.partitionBy("source", "slot").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        slotted.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .alias("d")
        .join(starts.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")) & (F.col("d.slot") == F.col("t.slot")))
        .select("doc_id", "d.source", "size", "source_size", "target", (F.col("slot_start") + F.col("ahead")).alias("start"))
    )
    placed = save(placed, "placed")
    budget = sources.agg(F.sum("target")).first()[0] or 0.0
    sent = sent_by_source(queue(placed, repeats), int(budget + 1e-6))
    sent = sources.alias("s").join(sent.alias("q"), F.col("s.source").eqNullSafe(F.col("q.source")), "left").select(
        F.col("s.source").alias("_source"), F.coalesce("q.sent", F.lit(0)).alias("sent")
    )
    sent = save(sent, "sent")
    placed = placed.join(F.broadcast(sent) if few_sources else sent, F.col("source").eqNullSafe(F.col("_source")))
    taken = F.lit(0)
    for turn in range(repeats):
        begin = F.col("start") + turn * F.col("source_size")
        taken = taken + F.greatest(F.lit(0), F.least(F.col("size"), F.col("sent") - begin))
    # A source without words has no target; its documents are complete from the start.
    finish = F.coalesce(F.try_divide(F.col("start") + F.col("size"), F.col("target")), F.lit(0.0))
    whole = F.when(F.col("start") + F.col("size") <= F.col("sent"), finish)
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), whole.alias("finish"))


def mixed_documents(docs: DataFrame, share: float = 1.5, repeats: int = 2) -> DataFrame:
    """``docs`` as the mix takes them, sorted by virtual finish time.

    Documents of which no word is taken are left out. Adds ``mix_words``, the words taken of the
    document, repeats counted; columns of that name in the input are replaced.
    """
    plan = mix_sources(docs, share, repeats).where("taken > 0 OR size = 0").groupBy("doc_id")
    plan = plan.agg(F.max("taken").alias("_taken"), F.min("finish").alias("_finish")).withColumnRenamed("doc_id", "_id")
    plan = save(plan, "plan")
    names = [name for name in docs.columns if name != "mix_words"]
    few = plan.count() <= BROADCAST_ROWS
    joined = docs.join(F.broadcast(plan) if few else plan, docs["doc_id"].eqNullSafe(plan["_id"]))
    return joined.orderBy(plan["_finish"].asc_nulls_last(), plan["_id"]).select(*[docs[n] for n in names], plan["_taken"].alias("mix_words"))
