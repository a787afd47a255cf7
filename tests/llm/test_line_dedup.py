"""Boilerplate lines against plain counting, and what near copies of a page must not change.

All pages are made up for the test from random words.
"""

import random
from collections import Counter, defaultdict

from touchline.llm.line_dedup import PRIOR_PAGES, RATIO, drop_boilerplate

DOCS = "doc_id long, text string, source string"


def _line(rng, words=12):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(words))


def _edited(rng, lines):
    """A copy in which one word of each third line is another one."""
    return [line if i % 3 else " ".join(w if k != 4 else "".join(rng.choices("xyz", k=6)) for k, w in enumerate(line.split()))
            for i, line in enumerate(lines)]


def test_near_copies_keep_their_lines_and_boilerplate_goes(spark):
    rng = random.Random(11)
    original = [_line(rng) for _ in range(12)]
    menu = _line(rng, 8)
    pages = [[_line(rng) for _ in range(9)] + ([menu] if i % 5 == 0 else []) for i in range(120)]
    copies = [_edited(rng, original) for _ in range(60)]
    rows = [(i, "\n".join(lines), "site") for i, lines in enumerate(pages + copies)]
    got = {r.doc_id: r for r in drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    for i, lines in enumerate(pages + copies):
        assert got[i].text.split("\n") == [line for line in lines if line != menu]
        assert got[i].lines_dropped == (menu in lines)


def test_lines_go_by_their_part_of_the_pages(spark):
    rng = random.Random(12)
    common = [_line(rng) for _ in range(25)]
    pages = [(site, [_line(rng, 400)] + [line for k, line in enumerate(common) if rng.random() < (k % 5) * weight])
             for site, n, weight in (("a", 150, 0.05), ("b", 40, 0.04), ("c", 3, 0.2), ("d", 1, 0.25), (None, 25, 0.03))
             for _ in range(n)]
    held, total, everywhere = defaultdict(Counter), Counter(), Counter()
    for site, lines in pages:
        total[site] += 1
        held[site].update(set(lines))
        everywhere.update(set(lines))

    def stays(site, line):
        own, others = held[site][line], len(pages) - total[site]
        prior = PRIOR_PAGES * (everywhere[line] - own) / others
        return own == 1 or (own - 1 + prior) / (total[site] - 1 + PRIOR_PAGES) <= RATIO

    rows = [(i, "\n".join(lines), site) for i, (site, lines) in enumerate(pages)]
    got = {r.doc_id: r.text for r in drop_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {i: "\n".join(line for line in lines if stays(site, line)) for i, (site, lines) in enumerate(pages)}
    dropped = {(site, line) for site, lines in pages for line in lines if not stays(site, line)}
    assert len(dropped) > 10 and any(site == "c" for site, _ in dropped)
