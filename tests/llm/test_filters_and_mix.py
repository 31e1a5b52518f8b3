import heapq
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerstar.llm.decontamination import find_leaks, remove_leaks, tiled_words
from ledgerstar.llm.line_dedup import remove_boilerplate
from ledgerstar.llm.mixing import mix_sources, mixed_documents, queue, sent_by_source
from tests.llm.corpora import CLASHING, odd_rows, rows_of, sentence, split_words


def test_mix_meets_targets_and_reruns_agree(spark):
    rng, rows = random.Random(1), []
    for source, count in (("a", 40), ("b", 400), ("c", 80), (None, 30)):
        rows += [(len(rows) + i, sentence(rng, rng.randint(1, 60)), "en", source, 0, 0, 0.0, 0, 0) for i in range(count)]
    docs = spark.createDataFrame(rows, CLASHING)
    mix = mix_sources(docs).collect()
    assert sorted(map(tuple, mix), key=str) == sorted(map(tuple, mix_sources(docs.repartition(3)).collect()), key=str)
    size = {r[0]: len(split_words(r[1])) for r in rows}
    assert all(r.size == size[r.doc_id] and 0 <= r.taken <= 2 * r.size for r in mix)
    targets, taken = {r.source: r.target for r in mix}, {}
    for r in mix:
        taken[r.source] = taken.get(r.source, 0) + r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets)
    assert abs(sum(targets.values()) - 1.5 * sum(size.values())) < 1e-6 * sum(size.values())
    # By hand: "a" is cut at twice its size, the others share the rest as 2 to 1 to 5 as far as they can.
    assert targets["a"] == 2 * sum(size[r[0]] for r in rows if r[3] == "a")


def test_words_sent_equal_a_queue_served_one_by_one(spark):
    rng = random.Random(8)
    sizes = {"a": [rng.randint(1, 30) for _ in range(40)], "b": [700, 3, 900], None: [rng.randint(0, 9) for _ in range(25)], "z": [5]}
    targets = {"a": 800.5, "b": 1000.25, None: 60.0, "z": 10.0}
    placed = [(s, n, sum(of), targets[s], sum(of[:i])) for s, of in sizes.items() for i, n in enumerate(of)]
    placed = spark.createDataFrame(placed, "source string, size long, source_size long, target double, start long")
    got = {r.source: r.sent for r in sent_by_source(queue(placed, 2), 1870).collect()}

    waiting, sent = [], dict.fromkeys(sizes, 0)
    for source, of in sizes.items():
        at = 0
        for size in of * 2:
            # The document that reaches the target goes word by word, the others whole.
            for words in [1] * size if at < targets[source] < at + size else [size] * (size > 0):
                at += words
                heapq.heappush(waiting, (at / targets[source], source or "", source, words))
    left = 1870
    while left:
        _, _, source, words = heapq.heappop(waiting)
        sent[source] += min(words, left)
        left -= min(words, left)
    assert got == sent and all(abs(sent[s] - targets[s]) <= 1 for s in sizes)


def test_source_without_words_joins_the_mix(spark):
    docs = spark.createDataFrame(rows_of(["", None], "blank") + [(9, "some words here", "en", "full", 0, 0, 0.0, 0, 0)], CLASHING)
    mix = {row.doc_id: (row.taken, row.target, row.finish) for row in mix_sources(docs).collect()}
    assert mix[0] == mix[1] == (0, 0.0, 0.0) and mix[9][0] == 4
    assert mixed_documents(docs).count() == 3


def test_mix_of_odd_rows(spark):
    docs = spark.createDataFrame(odd_rows(), CLASHING)
    assert mix_sources(docs).count() == docs.count()
    assert mix_sources(docs.where("false")).count() == 0
    assert mixed_documents(docs).columns == [*docs.columns, "mix_words"]


def test_tiles_cover_moved_parts():
    # The text has passage words 5-9 first and then 0-4: two tiles of five.
    assert tiled_words(text_at=np.array([0, 5]), passage_at=np.array([5, 0]), run=5) == 10


def tiled_by_definition(text: str, passage: str, run: int) -> int:
    """Mark the longest match of unmarked letters (the first in the passage, then in the text, on a tie) until none is left."""
    in_text, in_passage = set(), set()
    while True:
        best = (0, 0, 0)
        for p in range(len(passage)):
            for t in range(len(text)):
                n = 0
                while (p + n < len(passage) and t + n < len(text) and passage[p + n] == text[t + n]
                       and p + n not in in_passage and t + n not in in_text):
                    n += 1
                best = max(best, (n, -p, -t))
        if best[0] < run:
            return len(in_passage)
        in_passage |= {i - best[1] for i in range(best[0])}
        in_text |= {i - best[2] for i in range(best[0])}


def test_tiles_equal_their_definition():
    rng = random.Random(13)
    for _ in range(200):
        run = rng.randint(2, 4)
        text, passage = ("".join(rng.choices("abc", k=rng.randint(0, 24))) for _ in range(2))
        at = [(t, p) for t in range(len(text) - run + 1) for p in range(len(passage) - run + 1) if text[t : t + run] == passage[p : p + run]]
        text_at, passage_at = np.array(at, np.int64).reshape(-1, 2).T
        assert tiled_words(text_at, passage_at, run) == tiled_by_definition(text, passage, run)


def test_leaks_whole_moved_and_partial(spark):
    rng = random.Random(2)
    passage, other = sentence(rng, 40).split(), sentence(rng, 50).split()
    filler = [sentence(rng, 60) for _ in range(4)]
    texts = [
        f"{filler[0]} {' '.join(passage).upper()} {filler[1]}",
        f"{' '.join(passage[20:])} {filler[2]} {' '.join(passage[:20])}",
        f"{filler[0]} {' '.join(passage[:10])}",
        filler[3],
        None,
        "",
    ]
    docs = spark.createDataFrame(rows_of(texts), CLASHING)
    passages = spark.createDataFrame([(7, " ".join(passage)), (8, " ".join(other)), (9, None), (None, "x y"), (10, "short one")], "item_id long, text string")
    got = {r.doc_id: [x.item_id for x in r.leaks] for r in find_leaks(docs, passages).collect()}
    assert got == {0: [7], 1: [7], 2: [], 3: [], 4: [], 5: []}
    kept = remove_leaks(docs, passages)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert remove_leaks(docs, passages.where("false")).count() == 6
    assert find_leaks(docs.where("false"), passages).count() == 0


def test_boilerplate_goes_and_copies_stay(spark):
    rng = random.Random(4)
    texts = [f"{sentence(rng, 20)}\nRead more on our site" for _ in range(20)]
    copy = f"{sentence(rng, 30)}\n{sentence(rng, 12)}"
    texts += [copy] * 30 + ["Read more on our site", None, "", "lone line"]
    docs = spark.createDataFrame(rows_of(texts), CLASHING)
    out = remove_boilerplate(docs, ratio=0.2)
    got = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == docs.columns and len(got) == len(texts)
    assert all(got[i] == texts[i].split("\n")[0] for i in range(20))
    assert all(got[i] == texts[i] for i in range(20, len(texts)))
    assert out.where(F.col("n_chars") != F.length("text")).count() == 0
    assert remove_boilerplate(spark.createDataFrame(odd_rows(), CLASHING)).count() == len(odd_rows())
    assert remove_boilerplate(docs.where("false")).count() == 0


def test_lines_that_go_equal_a_plain_count(spark):
    rng, pages = random.Random(14), []
    for source, count in (("big", 90), ("small", 6), (None, 25)):
        common = [sentence(rng, 3) for _ in range(12)]
        for _ in range(count):
            lines = [rng.choice(["", " "]) + line for k, line in enumerate(common) if rng.random() < 0.4 / (k + 1)]
            lines += [sentence(rng, 6) for _ in range(rng.randint(0, 2))] + rng.choices(["", " "], k=rng.randint(0, 2))
            rng.shuffle(lines)
            pages.append((source, "\n".join(lines)))
    pages += pages[:9]  # copies
    different, having = {}, {}
    for source, text in pages:
        own = tuple(dict.fromkeys(line.strip(" ") for line in text.split("\n") if line.strip(" ")))
        if own and own not in different.setdefault(source, set()):
            different[source].add(own)
            for line in own:
                having[source, line] = having.get((source, line), 0) + 1
    want = []
    for source, text in pages:
        kept = [x for x in text.split("\n") if not (n := having.get((source, x.strip(" ")), 0)) >= 3 or n <= 0.1 * len(different[source])]
        want.append("\n".join(kept) if "".join(kept).strip(" ") else text)
    docs = spark.createDataFrame([(i, text, "en", source, 0, 0, 0.0, 0, 0) for i, (source, text) in enumerate(pages)], CLASHING)
    got = {r.doc_id: r.text for r in remove_boilerplate(docs, ratio=0.1).collect()}
    assert got == dict(enumerate(want)) and 20 < sum(a != b for a, (_, b) in zip(want, pages)) < len(pages)


def test_long_notice_on_short_pages_goes(spark):
    """The notice is the longest line of every page that has it."""
    rng = random.Random(11)
    notice, texts = sentence(rng, 80), [sentence(rng, 12) for _ in range(60)]
    docs = spark.createDataFrame(rows_of([f"{text}\n{notice}" for text in texts]), CLASHING)
    assert {r.doc_id: r.text for r in remove_boilerplate(docs).collect()} == dict(enumerate(texts))


def test_footer_of_a_small_site_goes(spark):
    rng = random.Random(12)
    texts = [sentence(rng, 20) for _ in range(7)]
    docs = spark.createDataFrame(rows_of([f"{text}\nAbout this site" for text in texts]), CLASHING)
    assert {r.doc_id: r.text for r in remove_boilerplate(docs).collect()} == dict(enumerate(texts))
