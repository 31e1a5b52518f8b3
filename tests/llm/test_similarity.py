import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerstar.llm import jaccard_join
from ledgerstar.llm.graph import connected_components
from ledgerstar.llm.jaccard_join import keep_one_per_group, similar_documents
from ledgerstar.llm.text import text_blocks, words
from tests.llm.corpora import CLASHING, odd_rows, rows_of, sentence, split_words


def test_words_are_split_and_folded():
    texts = ["One two\tONE", None, "", " é É one\n", "one"]
    hashes, first = next((words(b) for b in text_blocks(pa.array(texts))))
    assert np.diff(first).tolist() == [len(split_words(t)) for t in texts]
    assert hashes[0] == hashes[2] == hashes[5] == hashes[6] and len(set(hashes.tolist())) == 4


def test_components_of_chains_and_stars(spark):
    links = [(1, 2), (2, 3), (3, 4), (4, 5), (9, 7), (9, 8), (6, 6), (None, 1)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 7: 7, 8: 7, 9: 7}


def brute_force(texts: dict, size: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        w = split_words(text)
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    low = {i: i for i in texts}

    def top(i):
        while low[i] != i:
            i = low[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                low[y] = x
    return {i: (len(sets[i]), top(i)) for i in texts}


@pytest.mark.parametrize("limit", [1_000_000, 300])
@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (2, 50)])
def test_groups_equal_brute_force(spark, monkeypatch, limit, size, percent):
    """Families whose members drift apart, so that many pairs lie close to the limit."""
    monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", limit)
    rng, texts = random.Random(3), []
    for length in (4, 12, 40, 90, 150):
        base = sentence(rng, length).split()
        for _ in range(9):
            for _ in range(rng.choice((0, 1, 1, 2))):
                base[rng.randrange(length)] = sentence(rng, 1)
            texts.append(" ".join(base))
    got = similar_documents(spark.createDataFrame(rows_of(texts), CLASHING), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(dict(enumerate(texts)), size, percent)


def test_a_quoted_passage_does_not_hold_a_region_together(spark):
    """Made-up sets: a third of each is common to all; only the two of a pair are alike beyond that."""
    rng, rows = np.random.default_rng(5), []
    quoted = rng.integers(0, 1 << 60, 40)
    for i in range(0, 40, 2):
        own = rng.integers(0, 1 << 60, 80)
        rows += [(7, i + k, bytearray(np.sort(np.concatenate([quoted, own[k:]])).tobytes())) for k in (0, 1)]
    rows.append((7, 99, bytearray(np.sort(np.concatenate([quoted, rng.integers(0, 1 << 60, 80)])).tobytes())))
    table = spark.createDataFrame(rows, "region long, set_id long, shingles binary")
    got = jaccard_join.divide_by_rare_shingles(table, 80).collect()
    assert {r.set_id: r.region for r in got} == {i: i - i % 2 for i in range(40)}


def test_common_phrases_do_not_hold_texts_together(spark):
    """Made-up texts: half of each consists of phrases that most texts use; only the last two are alike beyond that."""
    rng = random.Random(8)
    phrases = [" ".join(f"usual{i}x{k}" for k in range(6)) for i in range(40)]
    texts = [" ".join(rng.sample(phrases, 20) + [f"own{i}x{k}" for k in range(120)]) for i in range(60)]
    texts.append(texts[-1] + " more")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = jaccard_join.document_sets(docs, 3, 90).cache()
    regions = jaccard_join.candidate_regions(sets, 90).collect()
    alike = {r.set_id for r in sets.where("doc_id >= 59").collect()}
    assert {r.set_id for r in regions} == alike and len({r.region for r in regions}) == 1


@pytest.mark.parametrize("cells", [25_000_000, 0])
def test_sets_with_text_of_their_own_keep_their_links(monkeypatch, cells):
    """More sets than one pass has pivots; in each pair one set has appended shingles that no other set has."""
    monkeypatch.setattr(jaccard_join, "TABLE_CELLS", cells)
    rng, sets = np.random.default_rng(2), []
    for _ in range(60):
        whole = rng.integers(0, 1 << 60, 100).astype(np.uint64)
        sets += [np.sort(whole), np.sort(whole[:92])]
    sets = [sets[i] for i in rng.permutation(len(sets))]
    links = jaccard_join.link_region(jaccard_join._Points(pa.chunked_array([[s.tobytes() for s in sets]], pa.binary())), 90)
    pairs = {(a, b) for a in range(len(sets)) for b in range(a) if len(np.intersect1d(sets[a], sets[b])) >= 90}
    assert len(pairs) == 60 and {(max(link), min(link)) for link in links} == pairs


def test_odd_rows(spark):
    docs = spark.createDataFrame(odd_rows(), CLASHING)
    got = [(r.doc_id, r.component_id) for r in similar_documents(docs).collect()]
    assert sorted(got, key=str) == sorted([(i, i) for i in range(8)] + [(8, 7), (7, 7), (None, None)], key=str)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert similar_documents(docs.where("false")).count() == 0


@pytest.mark.parametrize("percent", [49, 101])
def test_similarity_that_would_lose_links_is_refused(spark, percent):
    with pytest.raises(ValueError, match="from 50 to 100"):
        similar_documents(spark.createDataFrame(odd_rows(), CLASHING), percent=percent)
