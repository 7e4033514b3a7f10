"""Line dedup against a plain Python version."""

from __future__ import annotations

import random
import re

import pytest

from conftest_llm import make_docs
from riskatlas.llm import line_dedup


SPACE = " \t\n\x0b\x0c\r"


def brute_force(rows, min_words):
    """Cleaned texts in id order; ids must be distinct."""
    seen, out = {}, {}
    for doc, text in sorted(rows):
        pieces = re.split(r"(?<=\n)|(?<=\x20)(?=[a-d])", text or "")
        filled = [i for i, p in enumerate(pieces) if p.strip(SPACE)]
        covered = set()
        for k in range(len(filled) - 2):
            window = tuple(pieces[i].strip(SPACE) for i in filled[k : k + 3])
            if seen.setdefault(window, (doc, k)) != (doc, k):
                covered |= {k, k + 1, k + 2}
        gone, run = set(), []
        for k in range(len(filled) + 1):
            if k in covered:
                run.append(filled[k])
            else:
                repeated = "".join(pieces[i] for i in run)
                if len(repeated.split()) >= min_words or repeated.count("\n") >= 2:
                    gone |= set(run)
                run = []
        out[doc] = text if not gone else "".join(p for i, p in enumerate(pieces) if i not in gone)
    return out


@pytest.mark.parametrize("min_words", [1, 7])
def test_same_as_brute_force(spark, min_words):
    """The texts are made up from few lines, so that windows repeat and overlap."""
    lines = ["Alpha one.", "Beta two and a half.", "Gamma.", "", "Delta four! be calm? Zeta", "Eta\t"]
    rows = [(d, "\n".join(lines[(d * 7 + k * k * (d % 5 + 1)) % 6] for k in range(d % 11))) for d in range(60)]
    rows += [(60, None), (61, ""), (62, "A. B. C. D."), (63, "x A. B. C. E."), (64, "a b c d a b c d a b c d"), (65, "so a b c d")]
    got = line_dedup.dedup_lines(make_docs(spark, [(d, t, "s") for d, t in rows]), min_words)
    assert {r.doc_id: r.text for r in got.collect()} == brute_force(rows, min_words)


def test_passages_inside_sentences(spark):
    """A made-up passage of 50 words goes from the middle of later sentences; their own words stay."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
    text = lambda n: [word() for _ in range(n)]
    docs, own = [], {}
    for i in range(0, 200, 2):
        passage, before, after = text(50), text(40), text(40)
        docs += [(i, " ".join(text(30) + passage + text(30)), "s"), (i + 1, " ".join(before + passage + after), "s")]
        own[i + 1] = (set(before) | set(after), set(passage))
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(make_docs(spark, docs)).collect()}
    assert all(got[d] == t for d, t, _ in docs if d % 2 == 0)
    assert all(mine <= set(got[d].split()) for d, (mine, _) in own.items())
    left = sorted(len(passage & set(got[d].split())) for d, (_, passage) in own.items())
    assert left[50] <= 12 and left[90] <= 30


def test_odd_rows(odd_docs, odd_rows):
    out = line_dedup.dedup_lines(odd_docs)
    assert out.columns == [*odd_docs.columns, "n_removed"]
    rows = {r.doc_id: r for r in out.collect()}
    assert out.count() == len(odd_rows)
    assert rows[5].n_removed == 0 and rows[9].n_removed == 0
    assert rows[6].text == "An own start.\nAn own end \U0001f600 é."
    assert rows[10].text == ""
    assert line_dedup.dedup_lines(odd_docs.limit(0)).count() == 0


def test_scraps_of_copies_go_and_own_text_stays(spark):
    """Made-up texts: a copy with one word changed goes; a document keeps its own half and its own n_removed column."""
    word = lambda i: "abcdefgh"[i % 8] + f"x{i}"
    first, own = " ".join(map(word, range(200))), " ".join(map(word, range(900, 1100)))
    edited = first.replace(word(90), "other")
    rows = [(1, first, 7, -1), (2, edited, 7, -1), (3, f"{own} {first}", 7, -1), (4, "short", 7, -1), (5, None, 7, -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed int, n_chars long")
    kept = line_dedup.keep_own_text(docs)
    got = {r.doc_id: r for r in kept.collect()}
    assert kept.columns == docs.columns and set(got) == {1, 3, 4, 5}
    assert got[1].text == first and own in got[3].text and len(got[3].text) < len(own) + 60
    assert all(r.n_removed == 7 and r.n_chars == (None if r.text is None else len(r.text)) for r in got.values())
