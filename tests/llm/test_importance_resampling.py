import hashlib
import math
import random
import re
import zlib
from collections import Counter

from ledgerstar.llm.importance_resampling import resample
from tests.llm.corpora import CLASHING, lower, odd_rows, rows_of, sentence


def features(text, buckets):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return [zlib.crc32(run.encode()) % buckets for run in runs], len(words)


def brute_force(rows, targets, percent, buckets=10_000):
    """Weights, scores and ranks by the definition, one document at a time."""
    found = {row[0]: features(row[1], buckets) for row in rows}
    corpus = Counter(b for own, _ in found.values() for b in own)
    target = Counter(b for text in targets for b in features(text, buckets)[0])
    size, wanted = sum(corpus.values()) + buckets, sum(target.values()) + buckets
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * size / ((corpus[b] + 1) * wanted))) for b in corpus}
    result = {}
    for doc_id, (own, words) in found.items():
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        result[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long_enough = sorted((d for d, (_, words) in found.items() if words >= 20), key=lambda d: (-result[d][2], d))
    for place, doc_id in enumerate(long_enough[: len(long_enough) * percent // 100]):
        result[doc_id][3] = place + 1
    return result


def test_draw_equals_brute_force(spark):
    rng = random.Random(8)
    texts = [sentence(rng, rng.randint(1, 80)) for _ in range(120)]
    texts += ["Ünï-çödé ÉTÉ été_x2 " * 12, "A,B;c d" * 30, None, "", "...", "word " * 19, "word " * 20, texts[0], "\x00null\x7fbytes\x80 " * 9]
    targets = [texts[3], texts[5] + " extra", None]
    rows = rows_of(texts)
    docs = spark.createDataFrame(rows, CLASHING).repartition(7)
    drawn = resample(docs, spark.createDataFrame([(t, 1) for t in targets], "text string, doc_id long"), percent=40)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in drawn.collect()} == brute_force(rows, targets, 40)


def test_draw_prefers_the_target(spark):
    rng = random.Random(3)
    near, far = sentence(rng, 40).split(), sentence(rng, 40).split()
    rows = rows_of([" ".join(rng.choices(near if i % 2 else far, k=300)) for i in range(200)])
    target = spark.createDataFrame([(" ".join(rng.choices(near, k=30_000)),)], "text string")
    drawn = resample(spark.createDataFrame(rows, CLASHING), target, percent=25).where("rank IS NOT NULL").collect()
    assert len(drawn) == 50 and sum(r.doc_id % 2 for r in drawn) >= 40


def test_odd_and_empty_tables(spark):
    docs = spark.createDataFrame(odd_rows(), CLASHING)
    drawn = resample(docs, docs.where("false"), percent=100).collect()
    assert len(drawn) == docs.count()
    assert [(r.score, r["rank"]) for r in drawn if r.doc_id is None] == [(None, None)]
    assert resample(docs.where("false"), docs).count() == 0
