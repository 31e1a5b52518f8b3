"""License and rights statements in documents, by ordered signature rules.

A text is reduced to its words. Rules are regular expressions over these words, each with a keyword,
a priority and a label; only rules whose keyword begins a word of the text are tried on it. A detection that lies
within one of a higher priority is suppressed, so the general rule for a family stays silent where a
rule for the exact version has matched.

Everything here is DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters, digits and all characters beyond ASCII; capital A-Z are lower-cased before.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases whose places are counted one by one, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: License families: label, keyword, and how the name is written in words. Each way to write it has a word that begins with the keyword.
FAMILIES = (
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e(?: v(?:ersion)? ?3(?: 0)?)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[sc]e v(?:ersion)? ?2 1"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public licen[sc]e v(?:ersion)? ?3(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e"),
    ("gpl-2.0", "gnu", r"gnu (?:general public licen[sc]e|gpl) v(?:ersion)? ?2(?: 0)?"),
    ("gpl-3.0", "gnu", r"gnu (?:general public licen[sc]e|gpl) v(?:ersion)? ?3(?: 0)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?: ?(?:v(?:ersion)? ?)?3(?: 0)?)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?(?:v(?:ersion)? ?)?2 1"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl ?(?:v(?:ersion)? ?)?3(?: 0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: ?(?:v(?:ersion)? ?)?2(?: 0)?)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?(?:v(?:ersion)? ?)?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?(?:v(?:ersion)? ?)?3(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gfdl", "documentation", r"gnu free documentation licen[sc]e"),
    ("apache-2.0", "apache", r"apache(?: software)? licen[sc]e v(?:ersion)? ?2(?: 0)?|apache 2 0"),
    ("apache", "apache", r"apache(?: software)? licen[sc]e"),
    ("mit", "mit", r"mit(?: x11)? licen[sc]e|mit"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[sc]e)?"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd licen[sc]e|bsd"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e v(?:ersion)? ?2(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e v(?:ersion)? ?2(?: 0)?"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("cddl", "cddl", r"cddl(?: 1 [01])?"),
    ("artistic", "artistic", r"artistic licen[sc]e(?: 2 0)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e"),
    ("boost", "boost", r"boost software licen[sc]e(?: 1 0)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [234] [05])?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [234] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [234] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [234] [05])?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [234] [05])?"),
    ("cc-by", "cc", r"cc by(?: [234] [05])?"),
    ("cc-by-nc-nd", "creative", r"creative commons attribution non ?commercial no ?deriv\w+"),
    ("cc-by-nc-sa", "creative", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative", r"creative commons attribution no ?deriv\w+"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike"),
    ("cc-by", "creative", r"creative commons attribution"),
    ("public-domain", "domain", r"public domain"),
)
#: Short identifiers, written as in FAMILIES. By themselves they may mean something else, so they only count in a statement.
IDENTIFIERS = (
    ("gfdl", "gfdl", r"gfdl(?: 1 [123])?"),
    ("isc", "isc", r"isc"),
    ("mpl-2.0", "mpl", r"mpl ?(?:v(?:ersion)? ?)?2(?: 0)?"),
    ("mpl", "mpl", r"mpl(?: 1 [01])?"),
    ("epl-2.0", "epl", r"epl ?(?:v(?:ersion)? ?)?2(?: 0)?"),
    ("epl", "epl", r"epl(?: 1 0)?"),
    ("artistic", "artistic", r"artistic [12] 0"),
    ("zlib", "zlib", r"zlib"),
    ("boost", "bsl", r"bsl 1 0"),
)
#: Ways in which a text says that a family applies to it, strongest first; {} is the name.
STATEMENTS = (
    r"spdx licen[sc]e identifier (?:{})",
    r"(?:licen[sc]ed|released|distributed|published|available|provided) (?:under|subject to) (?:the )?(?:terms of )?(?:the |an? )?(?:{})",
    r"(?:subject to|under) the (?:terms(?: and conditions)? of the )?(?:{})",
    r"(?:permission is (?:hereby )?granted|redistribution)(?: [^ ]+){{0,12}} (?:{})",
    r"(?:dedicated to|placed in(?:to)?) the (?:{})",
    r"(?:{}) (?:applies|govern\w*|as published by)",
)
#: Statements that name no family: priority, label, keyword, expression.
GENERAL = (
    (40, "mit", "sublicense", r"without restriction including without limitation the rights to use copy modify merge publish distribute sublicense"),
    (40, "bsd", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    (40, "isc", "permission", r"permission to use copy modify and or distribute this software for any purpose"),
    (30, "gpl", "general", r"general public licen[sc]e"),
    (20, "proprietary", "proprietary", r"proprietary(?: and)? confidential|confidential(?: and)? proprietary"),
    (20, "reserved", "rights", r"(?:all|some) rights reserved"),
    (10, "copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d"),
)
#: A bare name counts as a statement only if it can't be an ordinary word.
ORDINARY = frozenset({"mit", "bsd", "isc", "apache", "public-domain"})


def signature_rules() -> list[tuple[int, str, str, str]]:
    """All rules as (priority, label, keyword, expression): each statement for each family, bare names and general ones."""
    rules = list(GENERAL)
    for place, (label, keyword, name) in enumerate(FAMILIES + IDENTIFIERS):
        exact = 100 - place
        for strength, statement in enumerate(STATEMENTS):
            rules.append((1000 * (len(STATEMENTS) - strength) + exact, label, keyword, statement.format(name)))
        if label not in ORDINARY and place < len(FAMILIES):
            rules.append((100 + exact, label, keyword, f"(?:{name})"))
    return rules


def normal_words(text: Column) -> Column:
    """The words of a text in lower case, each between single blanks."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, _GAP, " ")), F.lit(" "))


def _word_number(words: Column) -> Column:
    """Number of words in a piece of ``normal_words``."""
    return F.length(words) - F.length(F.replace(words, F.lit(" "))) - 1


_DETECTIONS = "array<struct<priority: int, label: string, start: int, end: int>>"


def _rule_array(rules: list[tuple[int, str, str, str]], keyword: str) -> Column:
    own = [rule for rule in rules if rule[2] == keyword]
    return F.array(*[
        F.struct(F.lit(priority).alias("priority"), F.lit(label).alias("label"), F.lit(f"(?<= )(?:{expression})(?= )").alias("expression"))
        for priority, label, _, expression in own
    ])


def _matches(words: Column, rule: Column) -> Column:
    """All places at which a rule matches: its priority and label with start and end."""
    matches = F.regexp_extract_all(words, rule["expression"], F.lit(0))
    pieces = F.call_function("split", words, rule["expression"], F.lit(-1))
    spans = F.aggregate(
        F.arrays_zip(F.slice(pieces, 1, F.size(matches)).alias("piece"), matches.alias("match")),
        F.array().cast(_DETECTIONS),
        lambda spans, next_one: F.array_append(
            spans,
            _span(rule, F.when(F.size(spans) > 0, F.element_at(spans, -1)["end"]).otherwise(0) + F.length(next_one["piece"]), next_one["match"]),
        ),
    )
    return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_DETECTIONS))


def _span(rule: Column, start: Column, match: Column) -> Column:
    return F.struct(
        rule["priority"].alias("priority"), rule["label"].alias("label"), start.cast("int").alias("start"),
        (start + F.length(match)).cast("int").alias("end"),
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License statements of every text.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row for each input row: ``doc_id``, ``n_words``,
    ``n_phrases`` (places of the phrases in ``PHRASES``), ``first_word`` and ``last_word`` (their smallest and
    largest start, counted in words from 0, null without any), ``phrase_labels``, ``labels`` (those and the labels of
    the rules; both sorted, comma-joined, empty without any), ``detections`` (label, start and end in ``normal_words``)
    and ``score`` (0 to 1, how explicit the strongest statement is). A null text counts as empty.
    """
    texts = docs.select("doc_id", normal_words(F.col("text")).alias("words"))
    count = F.when(F.col("words") == "  ", 0).otherwise(_word_number(F.col("words")))
    rules = signature_rules()
    keywords = sorted({keyword for *_, keyword, _ in rules})
    gate = F.filter(F.array(*[F.lit(k) for k in keywords]), lambda k: F.contains(F.col("words"), F.concat(F.lit(" "), k)))
    present = F.when(F.col("words").rlike(f" (?:{'|'.join(keywords)})"), gate)
    starts = []
    for phrase in PHRASES:
        pieces = F.split("words", f"(?<= ){phrase}(?= )")
        before = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda piece: F.length(piece) - F.length(F.replace(piece, F.lit(" "))))
        width = len(phrase.split())
        # Words ahead of place i: those of the pieces before it and of the i phrases in between.
        sums = F.aggregate(
            before,
            F.struct(F.lit(-1).cast("int").alias("at"), F.array().cast("array<int>").alias("all")),
            lambda state, n: F.struct(
                (state["at"] + n + F.when(F.size(state["all"]) > 0, width - 1).otherwise(0)).cast("int").alias("at"),
                F.array_append(state["all"], (state["at"] + n + F.when(F.size(state["all"]) > 0, width - 1).otherwise(0)).cast("int")).alias("all"),
            ),
            lambda state: state["all"],
        )
        has = F.contains(F.col("words"), F.lit(f" {phrase} "))
        starts.append(F.when(has, sums).otherwise(F.array().cast("array<int>")))
    labels = [F.when(F.size(F.col("starts")[i]) > 0, F.lit(label)) for i, label in enumerate(PHRASES.values())]
    scanned = (
        texts.select("doc_id", "words", count.cast("long").alias("n_words"), present.alias("keywords"), F.array(*starts).alias("starts"))
        .withColumn("all", F.flatten("starts"))
        .select("doc_id", "words", "n_words", "keywords", F.size("all").cast("long").alias("n_phrases"),
                F.array_min("all").cast("long").alias("first_word"), F.array_max("all").cast("long").alias("last_word"),
                F.array_compact(F.array(*labels)).alias("base"))
    )
    rules_of = F.create_map(*[part for keyword in keywords for part in (F.lit(keyword), _rule_array(rules, keyword))])
    tried = F.flatten(F.transform("keywords", lambda keyword: F.element_at(rules_of, keyword)))
    found = F.flatten(F.transform(tried, lambda rule: _matches(F.col("words"), rule)))
    kept = F.filter("found", lambda one: ~F.exists("found", lambda other: (other["priority"] > one["priority"])
                                                   & (other["start"] <= one["start"]) & (other["end"] >= one["end"])))
    strongest = F.array_max(F.transform("kept", lambda one: one["priority"]))
    either = F.array_union("base", F.transform("kept", lambda one: one["label"]))
    return (
        scanned.withColumn("found", F.coalesce(found, F.array().cast(_DETECTIONS)))
        .withColumn("kept", kept)
        .select(
            "doc_id", "n_words", "n_phrases", "first_word", "last_word",
            F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("phrase_labels"),
            F.array_join(F.array_sort(F.array_distinct(either)), ",").alias("labels"),
            F.col("kept").alias("detections"),
            F.least(F.lit(1.0), F.coalesce(strongest, F.lit(0)) / (1000.0 * len(STATEMENTS))).alias("score"),
        )
    )
