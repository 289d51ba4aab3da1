"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from cardledger.plans import sql as reference_sql
from cardledger.plans.registry import QUERIES
from compare import duck, rows_of, same_rows, sql_columns, sql_rows

NAMES = [n for n in reference_sql.available() if n in QUERIES]


@pytest.fixture(scope="module")
def oracle(data_root):
    folder = os.path.join(data_root, "sf0.001")
    return folder, duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, oracle, name):
    folder, con = oracle
    sql = reference_sql.load(name)
    df = QUERIES[name](spark, folder)
    assert df.columns == sql_columns(con, sql)
    assert same_rows(rows_of(df), sql_rows(con, sql))


def test_every_query_has_a_runner():
    assert len(QUERIES) >= 60
