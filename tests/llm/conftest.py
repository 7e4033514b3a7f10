"""Fixtures of the corpus operator tests."""

from conftest_llm import odd_docs, odd_rows

__all__ = ["odd_docs", "odd_rows"]
