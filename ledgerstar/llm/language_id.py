"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to four bytes. A byte is coded in the longest
context that the tree has; if it never followed that context in training, an escape is coded and
the context loses its oldest byte, down to the empty context and at last to all 256 bytes alike.
A context that n bytes of k kinds followed gives each byte its count in n + k parts and the escape
k parts. The trees are frozen after training, so the code length of a text is exact and the same
wherever it is computed. The language that codes a text in the fewest bits is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.text import TextBlock, text_blocks

#: Most documents of one language that its tree is learned from.
FIT_DOCUMENTS = 2_000
#: Bytes of the longest context.
ORDER = 4
#: Bytes that are coded at a time.
PIECE_BYTES = 1 << 17
UNDETERMINED = "und"

_LETTERS = np.array([chr(byte).isalpha() and byte < 128 for byte in range(256)])


def _last(strings: np.ndarray, size: int) -> np.ndarray:
    """The last ``size`` bytes of packed strings."""
    return strings & np.uint64((1 << 8 * size) - 1)


def context_strings(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every byte, piece by piece: its text, and the byte packed behind its longest context, with the length of both."""
    for begin in range(0, len(block.data), PIECE_BYTES):
        place = np.arange(begin, min(begin + PIECE_BYTES, len(block.data)))
        text = np.searchsorted(block.bounds, place, "right") - 1
        length = np.minimum(place - block.bounds[text], ORDER) + 1
        lead = min(begin, ORDER)
        data = np.concatenate([np.zeros(ORDER - lead, np.uint8), block.data[begin - lead : place[-1] + 1]]).astype(np.uint64)
        packed = data[ORDER:].copy()
        for back in range(1, ORDER + 1):
            packed |= np.where(length > back, data[ORDER - back : len(data) - back], np.uint64(0)) << np.uint64(8 * back)
        yield text, packed, length


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands, and whether it is there at all."""
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


@dataclass
class TreeLevel:
    """The contexts of one length in the trees of all languages; a column is a language.

    ``strings`` are the contexts with a byte that followed them in some language and ``bits`` what that
    byte costs, escapes included. ``escapes`` is what leaving each of ``contexts`` costs, 0 in a
    language that doesn't have it.
    """

    strings: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass
class LanguageModel:
    """The context trees of all languages, shortest contexts first."""

    names: list[str]
    levels: list[TreeLevel]

    def code_lengths(self, block: TextBlock) -> np.ndarray:
        """Bits of each text (row) under each language (column)."""
        sums = np.zeros((block.count, len(self.names)))
        if not self.names:
            return sums
        for text, packed, length in context_strings(block):
            # A text repeats most of its strings, so each different one is looked up once.
            different, place = np.unique(packed | length.astype(np.uint64) << np.uint64(48), return_inverse=True)
            packed, length = _last(different, ORDER + 1), different >> np.uint64(48)
            bits, uncoded = np.zeros((len(packed), len(self.names)), np.float32), np.ones(len(packed), bool)
            for size in range(len(self.levels), 0, -1):
                level, rows = self.levels[size - 1], np.flatnonzero(uncoded & (length >= size))
                strings = _last(packed[rows], size)
                at, known = _find(level.strings, strings)
                bits[rows[known]] += level.bits[at[known]]
                uncoded[rows[known]] = False
                rows, strings = rows[~known], strings[~known]
                at, known = _find(level.contexts, strings >> np.uint64(8))
                bits[rows[known]] += level.escapes[at[known]]
            bits[uncoded] += 8
            first = np.flatnonzero(np.diff(text, prepend=-1))
            sums[text[first]] += np.add.reduceat(bits[place], first, axis=0, dtype=np.float64)
        return sums


def context_trees(languages: int, lang: np.ndarray, packed: np.ndarray, length: np.ndarray, n: np.ndarray) -> list[TreeLevel]:
    """Trees from how often (``n``) each byte followed its longest context in each language (``lang``)."""
    counts, strings, seen = [], np.zeros(0, np.uint64), np.zeros((0, languages))
    for size in range(ORDER + 1, 0, -1):
        # What followed a context also followed the same one without its oldest byte.
        own = length == size
        added = np.zeros((own.sum(), languages))
        added[np.arange(len(added)), lang[own]] = n[own]
        longer = seen
        strings, group = np.unique(np.concatenate([packed[own], _last(strings, size)]), return_inverse=True)
        seen = np.zeros((len(strings), languages))
        np.add.at(seen, group, np.concatenate([added, longer]))
        counts.append((strings, seen))
    levels = []
    for size, (strings, seen) in enumerate(reversed(counts), 1):
        contexts, first, group = np.unique(strings >> np.uint64(8), return_index=True, return_inverse=True)
        kinds = np.add.reduceat((seen > 0).astype(float), first, axis=0)
        parts = np.add.reduceat(seen, first, axis=0) + kinds
        escapes = np.log2(np.maximum(parts, 1) / np.maximum(kinds, 1))
        shorter = levels[-1].bits[_find(levels[-1].strings, _last(strings, size - 1))[0]] if levels else 8.0
        bits = np.where(seen > 0, np.log2(np.maximum(parts[group], 1) / np.maximum(seen, 1)), escapes[group] + shorter)
        levels.append(TreeLevel(strings, bits.astype(np.float32), contexts, escapes.astype(np.float32)))
    return levels


def fit_languages(labelled: DataFrame, most: int = FIT_DOCUMENTS) -> LanguageModel:
    """Learn one tree for each value of ``lang`` from its texts.

    ``labelled`` needs ``text`` and ``lang``; rows with a null are left out. A language with more than
    ``most`` documents is learned from about so many, chosen by a hash of their text.
    """
    rows = labelled.where("text != '' AND lang IS NOT NULL").select("text", "lang")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("size"))
    drawn = rows.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(1_000_000.0) * most / F.col("size")
    )

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for block in text_blocks(batch.column(0)):
                for text, packed, length in context_strings(block):
                    of_byte = langs[block.first : block.first + block.count][text]
                    for name in set(langs[block.first + np.unique(text)]):
                        own = of_byte == name
                        strings, n = np.unique(packed[own] | length[own].astype(np.uint64) << np.uint64(48), return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(n), pa.string()), pa.array(strings.view(np.int64)), pa.array(n)], ["lang", "string", "n"]
                        )

    counts = drawn.select("text", "lang").mapInArrow(count, "lang string, string long, n long")
    table = counts.groupBy("lang", "string").agg(F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return LanguageModel([], [])
    names, lang = np.unique(table.column("lang").to_numpy(), return_inverse=True)
    string = table.column("string").to_numpy().astype(np.uint64)
    levels = context_trees(len(names), lang, _last(string, 6), string >> np.uint64(48), table.column("n").to_numpy())
    return LanguageModel(names.tolist(), levels)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every text: ``doc_id``, ``lang_pred`` and ``confidence`` (0 to 1).

    Every input row gives one row. A null text or one without a letter is ``und`` with confidence 0, and so
    is every text if the model knows no language. Confidence is the share of the best language when the
    others are weighed by how many bits more they need. On a tie the first name in order wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for block in text_blocks(batch.column(1)):
                lengths = model.code_lengths(block)
                simple = np.concatenate([[0], np.cumsum(_LETTERS[block.data])])
                letters = simple[block.bounds[1:]] - simple[block.bounds[:-1]]
                for i in range(block.count):
                    if not letters[i]:
                        text = block.data[block.bounds[i] : block.bounds[i + 1]].tobytes().decode("utf-8", "replace")
                    if not model.names or not (letters[i] or any(map(str.isalpha, text))):
                        names.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    best = int(np.argmin(lengths[i]))
                    names.append(model.names[best])
                    scores.append(float(1 / np.exp2(np.maximum(lengths[i, best] - lengths[i], -500)).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "confidence"]
            )

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, lang_pred string, confidence double")
