"""Small made-up documents with the odd cases every corpus operator must handle."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row string, size long, target double"


def make_docs(spark, rows):
    """Documents from (doc_id, text, source), with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, "x", -1, 0.5) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    """Made up for the tests: NULLs, empty and long texts, copies, repeated rows and missing ids."""
    long = " ".join(f"w{i % 977}x{i % 13}" for i in range(9000))
    para = "First line of it.\nSecond line here now.\nThird line ends."
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, long, "b"),
        (4, long, None),
        (5, para, None),
        (6, "An own start.\n" + para + "\nAn own end \U0001f600 é.", "a"),
        (7, "x y z v w x y z v w " * 9, "b"),
        (8, " \t\n ", "c"),
        (9, "one two three four five six seven eight nine ten eleven", "b"),
        (9, "one two three four five six seven eight nine ten eleven", "b"),
        (None, "no id but some words in it, enough to pass the rule of ten", "a"),
        (10, para + "\n" + para, ""),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return make_docs(spark, odd_rows)
