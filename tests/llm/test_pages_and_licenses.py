import random
import re
import time

import numpy as np
import pytest

from ledgerstar.llm.html_extraction import extract_main_text, fit_extractor, main_text, parse_page
from ledgerstar.llm.licenses import FAMILIES, IDENTIFIERS, PHRASES, scan_licenses
from tests.llm.corpora import CLASHING, lower, odd_rows, rows_of, sentence

#: Made-up pages: one that declares its parts by tag, and others that the trees never saw.
TAGGED = (
    "<html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href='/'>Home {0}</a></li></ul></nav>"
    "<div class=ad>Buy {0} now</div><article><h1>Title {0}</h1><p>First  part &amp; more,\n with <b>bold</b> words.<p>Second part {0}.</article>"
    "<script>var x = '<p>no</p>';</script><footer>&copy; site {0}</footer></body></html>"
)
CASES = {
    TAGGED.format(77): "Title 77\nFirst part & more, with bold words.\nSecond part 77.",
    "<div id=header>Site</div><div class=story><p>Some story, told at length.</p><div class=comments><p>Nice!</p></div></div>": "Some story, told at length.",
    "<main><p>Text</p><form><p>Your name</p></form><aside>Side</aside><p>End</main>": "Text\nEnd",
    "": "",
    None: "",
    "<nav>only a menu": "",
}


@pytest.fixture(scope="module")
def trees(spark):
    return fit_extractor(spark.createDataFrame([(i, "u", TAGGED.format(i)) for i in range(60)], "page_id long, url string, html string"))


def test_main_text(spark, trees):
    pages = spark.createDataFrame([(i, None, page) for i, page in enumerate(CASES)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(pages, trees).collect()}
    assert got == dict(enumerate(CASES.values()))
    assert fit_extractor(pages.where("false")) is None
    assert extract_main_text(pages.where("false"), None).count() == 0


def test_furniture_without_telling_names_goes(spark):
    """The trees learn from declared parts what menus look like, and know them in plain elements; all pages are made up."""
    rng = random.Random(13)

    def page(menu: str, content: str) -> tuple[str, str]:
        links = "".join(f"<li><a href='/'>{sentence(rng, rng.randint(1, 3))}</a></li>" for _ in range(rng.randint(3, 9)))
        parts = [f"{sentence(rng, rng.randint(15, 60))}." for _ in range(rng.randint(2, 6))]
        blocks = [f"<{menu}><ul>{links}</ul></{menu.split()[0]}>", f"<{content}>{''.join(f'<p>{p}</p>' for p in parts)}</{content.split()[0]}>"]
        return "".join(rng.sample(blocks, 2)), "\n".join(parts)

    rows = [(i, "u", page("nav", "article")[0]) for i in range(200)]
    trees = fit_extractor(spark.createDataFrame(rows, "page_id long, url string, html string"))
    for names in (("div class=x1", "div class=x2"), ("div", "section")):
        for _ in range(20):
            html, text = page(*names)
            assert main_text(html, trees) == text


def test_text_after_unended_hidden_elements_stays():
    for hidden in ("<svg width='1'/>", "<math />", "<object data=x>", "<canvas>", "<noscript>", "<svg><text>no</text></svg>", "<canvas><canvas>"):
        assert main_text(f"<p>Before</p>{hidden}<p>After</p>", None) == "Before\nAfter"
    assert main_text("<p>Before</p><svg/><p>Between</p><svg>no</svg><p>After</p>", None) == "Before\nBetween\nAfter"
    assert main_text("<p>Before</p><script>var x = 1;<p>no</p>", None) == "Before"


def test_phrases_equal_brute_force_and_rules_add_labels(spark):
    texts = [
        "CC BY cc-by x General Public License; all rights reserved cc by", "released under the GNU General Public License version 3.",
        "Licensed under CC BY-SA 4.0", "mit freundlichen", "Released under the MIT License.", None, "", "...", "occ by cc bye",
    ]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows_of(texts), CLASHING)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        at = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        want = (len(words), len(at), min((k for k, _ in at), default=None), max((k for k, _ in at), default=None))
        assert (got[i].n_words, got[i].n_phrases, got[i].first_word, got[i].last_word) == want
        assert got[i].phrase_labels == ",".join(sorted({label for _, label in at})) and 0 <= got[i].score <= 1
    assert [got[i].labels for i in range(9)] == ["cc-by,gpl,reserved", "gpl,gpl-3.0", "cc-by,cc-by-sa", "", "mit", "", "", "", ""]
    assert scan_licenses(spark.createDataFrame(odd_rows(), CLASHING)).count() == len(odd_rows())


#: License names as texts write them, with the label that each must get in a statement.
NAMES = {
    "AGPL-3.0": "agpl-3.0", "GNU Affero General Public License v3": "agpl-3.0", "LGPL-2.1": "lgpl-2.1", "LGPLv3": "lgpl-3.0", "LGPL": "lgpl",
    "GNU Lesser General Public License v2.1": "lgpl-2.1", "GNU Lesser General Public License version 3": "lgpl-3.0",
    "GNU Lesser General Public License": "lgpl", "GNU General Public License v2": "gpl-2.0", "GNU General Public License v3": "gpl-3.0",
    "GPLv2": "gpl-2.0", "GPL2": "gpl-2.0", "GPL-2.0-only": "gpl-2.0", "GPLv3": "gpl-3.0", "GNU GPLv3": "gpl-3.0", "GPL3": "gpl-3.0", "GPL": "gpl",
    "GNU Free Documentation License": "gfdl", "GFDL-1.3": "gfdl", "Apache-2.0": "apache-2.0", "Apache License": "apache", "MIT": "mit",
    "BSD-2-Clause": "bsd-2-clause", "BSD-3-Clause": "bsd-3-clause", "BSD License": "bsd", "ISC License": "isc", "ISC": "isc",
    "Mozilla Public License 2.0": "mpl", "Mozilla Public License v2.0": "mpl-2.0", "MPL-2.0": "mpl-2.0", "MPL-1.1": "mpl",
    "Eclipse Public License v2.0": "epl-2.0", "Eclipse Public License": "epl", "EPL-2.0": "epl-2.0", "EPL-1.0": "epl", "CDDL-1.0": "cddl",
    "Artistic License 2.0": "artistic", "Artistic-2.0": "artistic", "zlib License": "zlib", "Zlib": "zlib", "Boost Software License": "boost",
    "BSL-1.0": "boost", "Unlicense": "unlicense", "WTFPL": "wtfpl", "CC0-1.0": "cc0", "CC-BY-NC-ND-4.0": "cc-by-nc-nd",
    "CC-BY-NC-SA-4.0": "cc-by-nc-sa", "CC-BY-NC-4.0": "cc-by-nc", "CC-BY-ND-4.0": "cc-by-nd", "CC-BY-SA-4.0": "cc-by-sa", "CC-BY-4.0": "cc-by",
    "Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc", "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa", "Creative Commons Attribution": "cc-by", "public domain": "public-domain",
}


def test_every_license_name_passes_the_keywords(spark):
    plain = {name: " ".join(re.findall(r"[a-z0-9]+", name.lower())) for name in NAMES}
    for label, _, expression in FAMILIES + IDENTIFIERS:
        assert any(NAMES[name] == label and re.match(expression, words) for name, words in plain.items()), expression
    texts = [f"{start} {name}" for name in NAMES for start in ("SPDX-License-Identifier:", "Licensed under the")]
    got = {r.doc_id: r.labels.split(",") for r in scan_licenses(spark.createDataFrame(rows_of([*texts, "EPL table, MPL unit"]), CLASHING)).collect()}
    wrong = {text: got[i] for i, text in enumerate(texts) if list(NAMES.values())[i // 2] not in got[i]}
    assert not wrong and got[len(texts)] == [""]


def test_broken_tags_take_no_time():
    quotes = " ".join("'x'" if i % 3 else '"y' for i in range(10_000))
    began = time.perf_counter()
    for page in (f"<p>Text</p><b {quotes}", "<p>Text</p>" + "<b " * 100_000, f"<p>Text</p><b {quotes}>" * 3, '<i ">' * 50_000):
        parse_page(page)
    assert time.perf_counter() - began < 5
    assert [text for _, text in parse_page("<p>Seen</p><!-- a > b <p>Unseen")[1]] == ["Seen"]


def test_declared_content_stays_whole():
    class Against:
        def log_odds(self, features):
            return np.full(len(features), -9.0)

    page = "<nav>Menu</nav><article><h1>Title</h1><ul><li><a href='/a'>One</a></li><li><a href='/b'>Two</a></li></ul><p>Ok.</p></article>"
    assert main_text(page, Against()) == "Title\nOne\nTwo\nOk."
