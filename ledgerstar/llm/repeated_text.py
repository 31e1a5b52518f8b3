"""Find every byte string of a given length that occurs more than once in a corpus, by prefix-free parsing.

A rolling hash runs over each text. In every window of the wanted length, the stretch of half that length with
the smallest hash is the trigger. Neighbouring windows mostly share their trigger and make up one phrase, so the
text is parsed into phrases whose borders depend on nothing but the text around them: equal passages are parsed
alike, wherever they stand. The dictionary holds each distinct phrase once, however often the corpus repeats it.

A window can only occur twice if its trigger does. Where all phrases of a trigger are equal, the dictionary tells
at once that the whole phrase is repeated. Only where phrases with the same trigger differ are they cut into parts
of a few windows, with what these windows share as the parts' trigger, and the parts that still differ into single
windows. That happens once for each entry of the dictionary rather than for each place in the corpus.

A suffix array would bring equal windows next to each other by sorting; here a hash brings them together, since
their order among different windows isn't needed. So no group has to be sorted or held in one place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.storage import save
from ledgerstar.llm.text import mix, text_blocks
from ledgerstar.operators.lookups import bounded_broadcast, is_small

#: Windows that are hashed at a time.
PIECE = 1 << 17
#: Windows in a part of a phrase, for each time that phrases are cut.
PARTS = (8, 1)
#: Stretches of text that may be sent to every task.
BROADCAST_SPANS = 1_000_000

PLACES = "a long, b long, begin long, windows long, lead long, times long, trigger long, phrase long"
SPANS = "array<struct<begin: long, end: long>>"

_FACTOR = 0x9E3779B97F4A7C15
_CODES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


@cache
def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class RollingHash:
    """Hashes of any stretches of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        size = 1 << int(len(data)).bit_length()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _powers(_FACTOR, size)[: len(data)], out=self.sums[1:])
        self.back = _powers(pow(_FACTOR, -1, 1 << 64), size)

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``begin`` to before ``end``, for each pair."""
        return mix((self.sums[end] - self.sums[begin]) * self.back[begin] + (end - begin).astype(np.uint64))


def last_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in each run of ``width`` values; the last one on a tie."""
    place, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        later = values[step:] <= values[:-step]
        place = np.where(later, place[step:], place[:-step])
        values = np.where(later, values[step:], values[:-step])
        span += step
    return place


def phrases(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Phrases of joined texts: text, first window, count of windows, where the trigger follows, hashes of trigger and phrase.

    Text ``i`` lies from ``bounds[i]`` to before ``bounds[i + 1]``; a text shorter than ``length`` has no phrase.
    """
    half = length // 2
    for begin in range(0, max(len(data) - length + 1, 0), PIECE):
        piece = data[begin : begin + PIECE + length - 1]
        start = np.arange(len(piece) - length + 1)
        text = np.searchsorted(bounds, start + begin, "right") - 1
        start, text = (part[start + begin + length <= bounds[text + 1]] for part in (start, text))
        if not len(start):
            continue
        rolling, at = RollingHash(piece), np.arange(len(piece) - half + 1)
        anchors = rolling.of(at, at + half)
        trigger = last_smallest(anchors, length - half + 1)[start]
        first = np.flatnonzero(np.diff(trigger, prepend=-1))
        count = np.diff(first, append=len(start))
        low, chosen = start[first], trigger[first]
        phrase = mix(rolling.of(low, low + count + length - 1) + (chosen - low).astype(np.uint64))
        yield text[first], low + begin - bounds[text[first]], count, chosen - low, anchors[chosen], phrase


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _places(batch: pa.RecordBatch, rows: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Places in the texts that stand in ``rows`` of ``batch``, with the columns of ``PLACES``."""
    own = batch.select(["a", "b"]).take(pa.array(rows))
    names = [part.split()[0] for part in PLACES.split(", ")]
    return pa.RecordBatch.from_arrays([*own.columns, *(pa.array(np.ascontiguousarray(c).view(np.int64)) for c in columns)], names)


def _parse(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The phrases of whole texts."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                for text, begin, windows, lead, trigger, phrase in phrases(block.data, block.bounds, length):
                    yield _places(batch, text + block.first, begin, windows, lead, np.ones_like(begin), trigger, phrase)

    return parse


def parts(begin: np.ndarray, windows: np.ndarray, lead: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Cut phrases into parts: the phrase's number, where the part's full row of windows begins, its first and last window.

    Parts have up to ``size`` windows and begin at multiples of ``size`` from the phrase's trigger. Equal windows of
    phrases with the same trigger so lie in parts whose full rows of windows begin at the same place before them.
    """
    lowest, highest = -lead // size, (windows - 1 - lead) // size
    count = highest - lowest + 1
    owner = np.repeat(np.arange(len(begin)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + lowest[owner]
    row = (begin + lead)[owner] + place * size
    return owner, row, np.maximum(row, begin[owner]), np.minimum(row + size, (begin + windows)[owner]) - 1


def _cut_phrases(length: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Parts of up to ``size`` windows of the asked phrases of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(len(batch)):
                data = np.frombuffer(batch.column("text")[number].as_py().encode(), np.uint8)
                asked = batch.column("asked")[number].values
                begin, windows, lead, times = (asked.field(name).to_numpy() for name in ("begin", "windows", "lead", "times"))
                order = np.argsort(begin)
                for some in np.array_split(order, len(data) // PIECE + 1):
                    if not len(some):
                        continue
                    low, high = int(begin[some].min()), int((begin[some] + windows[some]).max()) + length - 1
                    rolling = RollingHash(data[low:high])
                    owner, row, first, last = parts(begin[some] - low, windows[some], lead[some], size)
                    shared = rolling.of(row + size - 1, row + length)
                    phrase = mix(rolling.of(first, last + length) + (first - row).astype(np.uint64))
                    ahead = (begin + lead)[some][owner] - low - first
                    yield _places(batch, np.full(len(owner), number), first + low, last - first + 1, ahead, times[some][owner], shared, phrase)

    return cut


def _named(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with two hashes that together tell rows apart, nulls included; equal rows share them."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("a"), F.xxhash64("text", "doc_id").alias("b")
    )


def _settle(found: DataFrame, last: bool) -> tuple[DataFrame, DataFrame | None]:
    """Places of phrases that are repeated as a whole, and the dictionary of those whose windows must be compared.

    An entry of the dictionary stands for all places of its phrase: ``times`` counts them and the other columns name one.
    """
    places = save(found, "places")
    triggers = places.groupBy("trigger").agg(F.sum("times").alias("n"), F.min("phrase").alias("low"), F.max("phrase").alias("high"))
    triggers = save(triggers.where("n > 1").select("trigger", (F.col("low") != F.col("high")).alias("differ")), "triggers")
    repeated = places.join(triggers.hint("merge"), "trigger")  # triggers grow with the corpus
    if last:
        return repeated, None
    repeated = save(repeated, "repeated")
    differing = repeated.where("differ")
    one = F.min(F.struct("a", "b", "begin", "windows", "lead")).alias("at")
    dictionary = save(differing.groupBy("phrase").agg(F.sum("times").alias("times"), one), "dictionary")
    common = bounded_broadcast(dictionary.where("times > 1").select("phrase"))
    return repeated.where("NOT differ").unionByName(differing.join(common, "phrase")), dictionary


def repeated_spans(named: DataFrame, length: int) -> DataFrame:
    """``a``, ``b`` and ``spans`` of each text with repeats: begin and end of stretches that repeated strings cover."""
    texts, spans = named.select("a", "b", "text"), []
    found, dictionary = _settle(texts.mapInArrow(_parse(length), PLACES), last=False)
    for size in (*PARTS, None):
        spans.append(found.select("a", "b", "begin", (F.col("begin") + F.col("windows") + length - 1).alias("end")))
        if size is None:
            break
        phrase = F.struct("begin", "windows", "lead", "times")
        asked = dictionary.select("at.*", "times").groupBy("a", "b").agg(F.collect_list(phrase).alias("asked"))
        asked = F.broadcast(asked) if is_small(dictionary, BROADCAST_SPANS) else asked
        cut = texts.join(asked, ["a", "b"]).select("a", "b", "text", "asked").mapInArrow(_cut_phrases(length, size), PLACES)
        found, dictionary = _settle(cut, last=size == 1)
        found = found.where("times = 1")  # the other places are known from the phrase that was cut
    united = reduce(DataFrame.union, spans).groupBy("a", "b").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return united.mapInArrow(_join_spans, f"a long, b long, spans {SPANS}")


def joined_spans(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest stretches that cover the same bytes, in order; stretches that touch are joined."""
    order = np.argsort(begin)
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    opens = np.flatnonzero(np.concatenate([[True], begin[1:] > reach[:-1]]))
    return begin[opens], reach[np.append(opens[1:], len(begin)) - 1]


def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        joined = []
        for spans in batch.column("spans"):
            begin, end = joined_spans(*(spans.values.field(name).to_numpy() for name in ("begin", "end")))
            joined.append([{"begin": b, "end": e} for b, e in zip(begin.tolist(), end.tolist())])
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([*batch.select(["a", "b"]).columns, pa.array(joined, kind)], ["a", "b", "spans"])


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, spans in zip(batch.column("text"), batch.column("removed")):
            data = text.as_py().encode()
            edges = [0, *(edge for span in spans.as_py() for edge in (span["begin"], span["end"])), len(data)]
            kept.append(b"".join(data[begin:end] for begin, end in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "removed"]).columns, pa.array(kept, pa.binary())], ["doc_id", "removed", "kept"])


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove from every text each byte that a string of ``length`` bytes covers which starts anywhere else too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts are taken as UTF-8, and a repeat may lie in
    the same text and overlap itself. Returns one row for each input row: ``doc_id``, ``removed`` (the longest removed
    stretches, from byte ``begin`` to before ``end``) and ``kept`` (the other bytes, joined; a cut may divide a character).
    All copies go, the first one too. A null text is empty, and a text shorter than ``length`` stays as it is. Rows that
    are equal count as copies of each other. Stretches are told apart by 64-bit hashes.
    """
    named = _named(docs)
    spans = save(repeated_spans(named, length), "spans")
    few = (spans.agg(F.sum(F.size("spans"))).first()[0] or 0) <= BROADCAST_SPANS
    found = named.join(F.broadcast(spans) if few else spans, ["a", "b"], "left")
    removed = F.coalesce("spans", F.array().cast(SPANS)).alias("removed")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return found.select("doc_id", "text", removed).mapInArrow(_keep_rest, f"doc_id {kind}, removed {SPANS}, kept binary")
