import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from ledgerstar.llm.class_lm import exchange_classes, score_texts
from ledgerstar.llm.language_id import fit_languages, identify_languages
from ledgerstar.llm.nearest_neighbours import nearest_neighbours
from ledgerstar.llm.text import text_blocks
from ledgerstar.llm.toxicity import fit_toxicity, maximal_segments, remove_toxic, score_toxicity
from tests.llm.corpora import CLASHING, odd_rows, rows_of, sentence, split_words


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[11] = vectors[10]  # a tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5020, [0.0] * 16), (5040, [math.nan] * 16), (5060, [None] * 16), (20, vectors[20].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("id") % 20 == 0, k=10).collect()
    best = {}
    for r in got:
        assert abs(r.score - float(vectors[r.query_id] @ vectors[r.vec_id])) < 1e-9 and r.query_id != r.vec_id
        best.setdefault(r.query_id, []).append((r.rank, r.vec_id))
    hits = 0
    for q in range(0, 3000, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        assert [rank for rank, _ in sorted(best[q])] == list(range(1, 11))
        hits += len({v for _, v in best[q]} & set(np.lexsort((np.arange(3000), -scores))[:10].tolist()))
    assert set(best) == set(range(0, 3000, 20)) and hits >= 0.9 * 10 * 150
    assert nearest_neighbours(table.where("false"), F.col("id") % 20 == 0).count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(9)
    # Two made-up languages with letters of different frequency.
    make = {"xa": "aab cca bba ca ac", "yo": "oob cco bbo co oc"}
    rows = [(i, " ".join(rng.choices(make[lang].split(), k=30)), lang) for i, lang in enumerate(["xa", "yo"] * 40)]
    model = fit_languages(spark.createDataFrame([*rows[:40], (99, None, "xa"), (98, "text", None)], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([*rows[40:], (200, None, "xa"), (201, "12 … 34", "xa"), (202, "", "xa")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert all(got[i].lang_pred == lang and got[i].confidence > 0.5 for i, _, lang in rows[40:])
    assert [got[i].lang_pred for i in (200, 201, 202)] == ["und"] * 3
    empty = fit_languages(docs.where("false"))
    assert {r.lang_pred for r in identify_languages(docs, empty).collect()} == {"und"}
    assert identify_languages(spark.createDataFrame(odd_rows(), CLASHING), model).count() == len(odd_rows())


def coded_bits(followers: dict, text: bytes) -> float:
    """Bits of a text, byte by byte: escape until a context is found that the byte has followed."""
    bits = 0.0
    for i, byte in enumerate(text):
        for size in range(min(i, 4), -1, -1):
            seen = followers.get(text[i - size : i], Counter())
            parts = seen.total() + len(seen)
            if seen[byte]:
                bits -= math.log2(seen[byte] / parts)
                break
            bits -= math.log2(len(seen) / parts) if seen else 0
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_coder_that_works_byte_by_byte(spark, monkeypatch):
    monkeypatch.setattr("ledgerstar.llm.language_id.PIECE_BYTES", 37)  # texts are divided at any place
    rng = random.Random(2)
    known = [("aa", sentence(rng, 40)), ("aa", "ab"), ("bb", sentence(rng, 30) + " çé"), ("bb", ""), ("bb", "Z")] + [("cc", "xyxyxz" * 9)]
    model = fit_languages(spark.createDataFrame(known, "lang string, text string"))
    texts = [sentence(rng, 20), "", "a", "ça va?", "xyxyxyq", None, known[0][1], "\x00☃"]
    got = np.concatenate([model.code_lengths(block) for block in text_blocks(pa.array(texts))])
    assert model.names == ["aa", "bb", "cc"] and got.shape == (len(texts), 3)
    for column, name in enumerate(model.names):
        followers = {}
        for text in (t.encode() for lang, t in known if lang == name):
            for i, size in itertools.product(range(len(text)), range(5)):
                if size <= i:
                    followers.setdefault(text[i - size : i], Counter())[text[i]] += 1
        assert np.allclose(got[:, column], [coded_bits(followers, (t or "").encode()) for t in texts], rtol=1e-5)


def segments_by_definition(weights: list[float]) -> list[tuple[int, int]]:
    """The highest-scoring run (shortest on a tie), then the same to its left and right."""
    runs = [(sum(weights[a:b]), -(b - a), a, b) for a, b in itertools.combinations(range(len(weights) + 1), 2)]
    if not runs or max(runs)[0] <= 0:
        return []
    _, _, a, b = max(runs)
    return segments_by_definition(weights[:a]) + [(a, b)] + [(x + b, y + b) for x, y in segments_by_definition(weights[b:])]


def test_maximal_segments():
    rng = random.Random(8)
    for _ in range(300):
        weights = [rng.uniform(-3, 3) for _ in range(rng.randint(0, 14))]
        got = [(a, b) for a, b, _ in maximal_segments(np.array(weights))]
        assert got == segments_by_definition(weights)


def test_toxic_texts_are_found(spark):
    rng, rows = random.Random(6), []
    for i in range(600):
        words, toxic = sentence(rng, 40).split(), i % 4 == 0
        for _ in range(5 * toxic):
            words[rng.randrange(40)] = rng.choice(("grobix", "grobixes", "snarfel"))  # made-up insults
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table.where("doc_id < 400"))
    got = {r.doc_id: r.toxicity for r in score_toxicity(table, model).collect()}
    right = sum((got[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[400:])
    assert right >= 0.95 * 200
    docs = spark.createDataFrame(odd_rows(), CLASHING)
    assert remove_toxic(docs, model).count() == docs.count()
    assert fit_toxicity(table.where("toxic = 0")).score([5.0], 10) < 0.01


def test_base_scores_and_better_model(spark):
    rng = random.Random(7)
    # Words of two kinds take turns, which single-word counts can't tell.
    texts = [" ".join(rng.choice((f"a{rng.randint(0, 9)}", f"a{rng.randint(0, 9)}") if k % 2 else (f"b{rng.randint(0, 9)}",)) for k in range(40)) for _ in range(80)]
    texts += [None, "", "never seen Words"]
    docs = spark.createDataFrame(rows_of(texts), CLASHING)
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 60).collect()}
    counts = Counter(w for t in texts[:60] for w in [*split_words(t), ""])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        tokens = [*split_words(text), ""]
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert abs(got[i].base_score - want) < 1e-6
    assert all(got[i].score > got[i].base_score + 5 for i in range(60, 80))
    assert score_texts(docs, F.lit(False)).count() == len(texts)


def test_exchange_ends_where_no_move_helps():
    rng = np.random.default_rng(4)
    pairs = rng.poisson(3, (13, 13)) + 20.0 * (np.arange(13)[:, None] % 2 != np.arange(13) % 2)

    def likelihood(group):
        table = np.zeros((4, 4))
        np.add.at(table, (group[:, None], group[None, :]), pairs)
        return sum(np.sum(sign * t * np.log(np.maximum(t, 1))) for sign, t in ((1, table), (-1, table.sum(0)), (-1, table.sum(1))))

    group = exchange_classes(pairs, clustered=12, classes=3, rounds=50)
    assert group[12] == 3
    for word, other in itertools.product(range(12), range(3)):
        moved = group.copy()
        moved[word] = other
        assert likelihood(moved) <= likelihood(group) + 1e-6


def test_infrequent_words_get_classes_too(spark):
    rng = random.Random(3)
    # 150 words of each of two kinds take turns: who knows the kinds has half the words to choose from.
    texts = [" ".join(f"{'ab'[k % 2]}{int(150 * rng.random() ** 2)}" for k in range(200)) for _ in range(150)]
    docs = spark.createDataFrame(rows_of(texts), CLASHING)
    got = score_texts(docs, F.col("doc_id") < 120, classes=4, seeds=20, common=80).where("NOT training").collect()
    base, model = (10 ** (-sum(r[c] for r in got) / sum(r.n_tokens for r in got)) for c in ("base_score", "score"))
    assert len(got) == 30 and model < 0.75 * base
