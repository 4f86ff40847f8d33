"""Tests that every query with a reference SQL statement returns the same rows as that statement in DuckDB."""

from __future__ import annotations

from importlib import import_module
from inspect import getmembers, isfunction

import pytest

from tests.support import assert_matches_sql, create_duckdb


def _sql_query_cases() -> list:
    cases = []
    for topic in (
        "month",
        "history",
        "matching",
        "cycle",
        "intake",
        "changes",
        "quality",
        "analysis",
    ):
        query_module, sql_module = (
            import_module(f"rollcall.queries.{name}")
            for name in (topic, f"{topic}_sql")
        )
        for name, query in getmembers(query_module, isfunction):
            if query.__module__ == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                cases.append(
                    pytest.param(query, getattr(sql_module, name.upper()), id=name)
                )
    return cases


@pytest.mark.parametrize(("query", "sql"), _sql_query_cases())
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), create_duckdb(data_dir), sql)
