"""Spark queries against independent DuckDB SQL over the same tables (sf0.01)."""

import math

import duckdb
import pytest

from patmine.operators import bibliography, labels, proximity, sections
from patmine.plans import queries as Q

TABLES = ["patent_sections", "search_responses", "patent_labels", "term_patterns", "lemma_forms"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _compare(spark_df, duck, sql):
    got = _rows(tuple(r) for r in spark_df.collect())
    want = _rows(duck.execute(sql).fetchall())
    assert len(got) > 0
    assert got == want


CASES = [
    ("assemble", lambda s, r: Q.patents(s, r), sections.ASSEMBLED_PATENTS_SQL),
    ("dedup_by_key", Q.dedup_by_key, sections.LATEST_SECTION_ROWS_SQL),
    ("coverage", Q.section_coverage_report, sections.SECTION_COVERAGE_SQL),
    ("quarantine", Q.validate_section_rows, sections.QUARANTINED_SECTION_ROWS_SQL),
    ("strip_markup", Q.strip_markup, sections.MARKUP_FREE_SQL),
    ("validate_labels", Q.validate_labels, labels.LABEL_STATUS_SQL),
    ("refetch_list", Q.refetch_list, bibliography.REFETCH_LIST_SQL),
    ("split_sentences", Q.split_sentences, proximity.SENTENCES_SQL.format(patents=sections.ASSEMBLED_PATENTS_SQL)),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_against_duckdb(spark, sf001, duck, name, query, sql):
    _compare(query(spark, sf001), duck, sql)
