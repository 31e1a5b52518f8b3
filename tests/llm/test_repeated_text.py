import random
from collections import Counter

import numpy as np
import pytest

from ledgerstar.llm.repeated_text import last_smallest, phrases, remove_repeats
from tests.llm.corpora import CLASHING, odd_rows, rows_of, sentence


def brute_force(texts, length):
    """Removed stretches and kept bytes of each text, from a count of all its strings."""
    data = [(text or "").encode() for text in texts]
    seen = Counter(own[i : i + length] for own in data for i in range(len(own) - length + 1))
    result = []
    for own in data:
        gone = [False] * len(own)
        for i in range(len(own) - length + 1):
            if seen[own[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        edges = [i for i in range(len(own) + 1) if (i > 0 and gone[i - 1]) != (i < len(own) and gone[i])]
        result.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, out in zip(own, gone) if not out)))
    return result


def found(spark, texts, length):
    docs = spark.createDataFrame(rows_of(texts), CLASHING).repartition(6)
    rows = {row.doc_id: ([tuple(span) for span in row.removed], bytes(row.kept)) for row in remove_repeats(docs, length).collect()}
    return [rows[i] for i in range(len(texts))]


def mutated(rng, text):
    """``text`` with some characters changed, so that equal stretches of all lengths remain."""
    return "".join(rng.choice("abc é") if rng.random() < 0.01 else c for c in text)


@pytest.mark.parametrize("length", [20, 51, 200])
def test_repeats_equal_brute_force(spark, length):
    rng = random.Random(length)
    base = [sentence(rng, rng.randint(5, 200)) for _ in range(12)]
    passage = sentence(rng, 40)
    texts = base + [mutated(rng, rng.choice(base)) for _ in range(30)] + [base[0], base[1] + base[1]]
    texts += [sentence(rng, 9) + passage + sentence(rng, 9) for _ in range(8)]
    texts += ["a" * 700, "ab" * 300, "x" + "ab" * 101, "é" * 150, "", None, passage[:length], "short"]
    assert found(spark, texts, length) == brute_force(texts, length)


def test_last_smallest():
    values = np.random.default_rng(2).integers(0, 9, 400).astype(np.uint64)
    expected = [max(range(i, i + 37), key=lambda j: (-int(values[j]), j)) for i in range(len(values) - 36)]
    assert last_smallest(values, 37).tolist() == expected


def test_every_window_lies_in_one_phrase():
    data = np.frombuffer(sentence(random.Random(6), 60_000).encode(), np.uint8)
    bounds = np.array([0, 150, 150, 250_000, len(data)])
    windows = [(int(t), int(b) + i) for text, begin, count, *_ in phrases(data, bounds, 200) for t, b, c in zip(text, begin, count) for i in range(c)]
    assert windows == [(t, i) for t in range(4) for i in range(bounds[t + 1] - bounds[t] - 199)]


def test_odd_and_empty_tables(spark):
    docs = spark.createDataFrame(odd_rows(), CLASHING)
    rows = remove_repeats(docs, 200).collect()
    assert len(rows) == docs.count() and sum(row.doc_id is None for row in rows) == 1
    assert remove_repeats(docs.where("false")).count() == 0
