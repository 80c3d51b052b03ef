"""Physical plans: filters reach the scan, aggregates combine before shuffles, no Python in hot paths."""

from __future__ import annotations

import contextlib
import io

from sparktally.plans import cells, corpus, domains, puts


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_word_count_combines_before_the_shuffle_without_python(spark, tables):
    plan = plan_of(corpus.run_word_count(spark, tables))
    assert "partial_count" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_column_scan_pushes_family_and_qualifier(spark, tables):
    plan = plan_of(cells.run_column_scan(spark, tables))
    assert "EqualTo(family,content)" in plan and "EqualTo(qualifier,)" in plan


def test_key_range_reaches_the_scan(spark, tables):
    plan = plan_of(cells.run_key_range(spark, tables))
    assert "GreaterThanOrEqual(row_key,1)" in plan and "LessThan(row_key,3)" in plan


def test_row_get_reaches_the_scan(spark, tables):
    plan = plan_of(domains.run_row_get(spark, tables))
    assert "EqualTo(row_key,kw000000000042)" in plan


def test_slot_filter_reaches_the_scan_and_decoding_stays_in_the_jvm(spark, tables):
    plan = plan_of(domains.run_domain_counts_ranked(spark, tables))
    assert "In(qualifier, [RANK_1" in plan and "EqualTo(family,DATA)" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_count_by_key_reads_one_column(spark, tables):
    plan = plan_of(puts.run_count_by_key(spark, tables))
    assert "ReadSchema: struct<target:string>" in plan


def test_only_two_crawls_of_a_keyword_from_each_task_are_compared(spark, tables):
    plan = plan_of(domains.run_keyword_churn(spark, tables))
    assert "dense_rank(version" in plan and "2, Partial" in plan
