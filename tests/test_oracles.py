"""Every table-reading job against the DuckDB statement that states its result, at sf0.01."""

from __future__ import annotations

import pytest

from sparktally.plans import cells, corpus, crawls, domains, networks, pairs, puts, writes

from .compare import same_rows
from .conftest import duck_over

CASES = {
    "word_count": (corpus.run_word_count, corpus.WORD_COUNT_SQL, True),
    "document_word_count": (corpus.run_document_word_count, corpus.DOCUMENT_WORD_COUNT_SQL, False),
    "tokenize": (corpus.run_tokenize, corpus.TOKENIZE_SQL, False),
    "sum_by_key": (corpus.run_sum_by_key, corpus.TOKENS_PER_FILE_SQL, False),
    "words_by_count": (corpus.run_words_by_count, corpus.WORDS_BY_COUNT_SQL, True),
    "top_words": (corpus.run_top_words, corpus.TOP_WORDS_SQL, True),
    "vocabulary_size": (corpus.run_vocabulary_size, corpus.VOCABULARY_SIZE_SQL, False),
    "word_count_per_file": (corpus.run_word_count_per_file, corpus.WORD_COUNT_PER_FILE_SQL, False),
    "file_stats": (corpus.run_file_stats, corpus.FILE_STATS_SQL, False),
    "word_file_frequency": (corpus.run_word_file_frequency, corpus.WORD_FILE_FREQUENCY_SQL, False),
    "stale_count_keys": (corpus.run_stale_count_keys, corpus.STALE_COUNT_KEYS_SQL, False),
    "count_diff": (corpus.run_count_diff, corpus.COUNT_DIFF_SQL, False),
    "column_scan": (cells.run_column_scan, cells.COLUMN_SCAN_SQL, False),
    "key_range": (cells.run_key_range, cells.KEY_RANGE_SQL, False),
    "value_equals": (cells.run_value_equals, cells.VALUE_EQUALS_SQL, False),
    "value_any_of": (cells.run_value_any_of, cells.VALUE_ANY_OF_SQL, False),
    "first_cell": (cells.run_first_cell, cells.FIRST_CELL_SQL, False),
    "conditional_scan": (cells.run_conditional_scan, cells.CONDITIONAL_SCAN_SQL, True),
    "word_count_by_lang": (cells.run_word_count_by_lang, cells.WORD_COUNT_BY_LANG_SQL, False),
    "to_cells": (cells.run_to_cells, cells.TO_CELLS_SQL, False),
    "table_census": (cells.run_table_census, cells.TABLE_CENSUS_SQL, False),
    "family_scan": (domains.run_family_scan, domains.FAMILY_SCAN_SQL, False),
    "row_get": (domains.run_row_get, domains.ROW_GET_SQL, False),
    "rank_slots": (domains.run_rank_slots, domains.RANK_SLOTS_SQL, False),
    "extract_domain": (domains.run_extract_domain, domains.EXTRACT_DOMAIN_SQL, False),
    "sort_by_count": (domains.run_domain_counts_ranked, domains.DOMAIN_RANK_SQL, True),
    "invert_pairs": (domains.run_invert_pairs, domains.INVERT_PAIRS_SQL, False),
    "top_domains": (domains.run_top_domains, domains.TOP_DOMAINS_SQL, True),
    "count_histogram": (domains.run_count_histogram, domains.COUNT_HISTOGRAM_SQL, False),
    "domain_share": (domains.run_domain_share, domains.DOMAIN_SHARE_SQL, False),
    "domain_reach": (domains.run_domain_reach, domains.DOMAIN_REACH_SQL, False),
    "rank_list": (domains.run_rank_list, domains.RANK_LIST_SQL, False),
    "keyword_domain_count": (domains.run_keyword_domain_count, domains.KEYWORD_DOMAIN_COUNT_SQL, False),
    "domain_slot_histogram": (domains.run_domain_slot_histogram, domains.DOMAIN_SLOT_HISTOGRAM_SQL, False),
    "domain_mean_slot": (domains.run_domain_mean_slot, domains.DOMAIN_MEAN_SLOT_SQL, False),
    "domain_rank_by_day": (domains.run_domain_rank_by_day, domains.DOMAIN_RANK_BY_DAY_SQL, False),
    "domain_rank_delta": (domains.run_domain_rank_delta, domains.DOMAIN_RANK_DELTA_SQL, False),
    "family_to_map": (domains.run_family_to_map, domains.FAMILY_TO_MAP_SQL, False),
    "column_census": (domains.run_column_census, domains.COLUMN_CENSUS_SQL, False),
    "widest_rows": (domains.run_widest_rows, domains.WIDEST_ROWS_SQL, True),
    "split_points": (domains.run_split_points, domains.SPLIT_POINTS_SQL, False),
    "cell_history": (domains.run_cell_history, domains.CELL_HISTORY_SQL, True),
    "domain_rank_by_engine": (domains.run_domain_rank_by_engine, domains.DOMAIN_RANK_BY_ENGINE_SQL, False),
    "keyword_churn": (domains.run_keyword_churn, domains.KEYWORD_CHURN_SQL, False),
    "count_by_key": (puts.run_count_by_key, puts.COUNT_BY_KEY_SQL, False),
    "put_dedup": (puts.run_put_dedup, puts.PUT_DEDUP_SQL, False),
    "put_validation": (puts.run_put_validation, puts.PUT_VALIDATION_SQL, False),
    "batch_report": (puts.run_batch_report, puts.BATCH_REPORT_SQL, False),
    "late_puts": (puts.run_late_puts, puts.LATE_PUTS_SQL, False),
    "batch_put": (writes.run_batch_put, writes.BATCH_PUT_SQL, False),
    "create_and_load": (writes.run_create_and_load, writes.CREATE_AND_LOAD_SQL, False),
    "table_create": (writes.run_table_create, writes.TABLE_CREATE_SQL, False),
    "counts_upsert": (writes.run_counts_upsert, writes.COUNTS_UPSERT_SQL, False),
    "table_word_count": (writes.run_table_word_count, writes.TABLE_WORD_COUNT_SQL, False),
    "latest_cells": (writes.run_latest_cells, domains.LATEST_CELLS_SQL, False),
    "version_trim": (writes.run_version_trim, writes.VERSION_TRIM_SQL, False),
    "corrupt_rank_records": (writes.run_corrupt_rank_records, domains.CORRUPT_SLOTS_SQL, False),
    "domain_rank": (writes.run_domain_rank, domains.DOMAIN_RANK_SQL, True),
    "table_export_text": (writes.run_table_export_text, writes.TABLE_EXPORT_TEXT_SQL, False),
    "text_sink": (writes.run_text_sink, writes.TEXT_SINK_SQL, False),
    "word_weights": (corpus.run_word_weights, corpus.WORD_WEIGHTS_SQL, False),
    "competing_domains": (domains.run_competing_domains, domains.COMPETING_DOMAINS_SQL, False),
    "slot_tenure": (domains.run_slot_tenure, domains.SLOT_TENURE_SQL, False),
    "put_lag": (puts.run_put_lag, puts.PUT_LAG_SQL, False),
    "put_bursts": (puts.run_put_bursts, puts.PUT_BURSTS_SQL, False),
    "cell_changes": (puts.run_cell_changes, puts.CELL_CHANGES_SQL, False),
    "word_pairs": (pairs.run_word_pairs, pairs.WORD_PAIRS_SQL, False),
    "phrase_search": (pairs.run_phrase_search, pairs.PHRASE_SEARCH_SQL, False),
    "lookalike_domains": (networks.run_lookalike_domains, networks.LOOKALIKE_DOMAINS_SQL, False),
    "domain_groups": (networks.run_domain_groups, networks.DOMAIN_GROUPS_SQL, False),
    "keyword_gaps": (networks.run_keyword_gaps, networks.KEYWORD_GAPS_SQL, False),
    "crawl_similarity": (crawls.run_crawl_similarity, crawls.CRAWL_SIMILARITY_SQL, False),
    "word_index": (writes.run_word_index, writes.WORD_INDEX_SQL, False),
    "refresh_results": (writes.run_refresh_results, writes.REFRESH_RESULTS_SQL, False),
    "seqfile_sink": (writes.run_seqfile_sink, domains.DOMAIN_COUNTS_SQL, False),
}


@pytest.fixture(scope="module")
def duck(tables):
    return duck_over(tables)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, tables, duck, name):
    job, sql, ordered = CASES[name]
    df = job(spark, tables)
    got = [tuple(r) for r in df.collect()]
    rel = duck.execute(sql)
    assert df.columns == [d[0] for d in rel.description]
    want = rel.fetchall()
    assert len(got) == len(want)
    assert same_rows(got, want)
    if ordered:
        from .compare import as_rows

        assert as_rows(got) == as_rows(want)


ODD_CASES = [
    "word_count", "file_stats", "count_diff", "column_scan", "first_cell", "word_count_by_lang",
    "table_census", "extract_domain", "domain_rank_delta", "keyword_churn", "put_validation",
    "batch_report", "late_puts", "batch_put", "version_trim", "table_export_text",
    "word_weights", "competing_domains", "slot_tenure", "put_lag", "word_index", "refresh_results",
    "put_bursts", "cell_changes", "word_pairs", "phrase_search", "lookalike_domains", "domain_groups", "keyword_gaps",
    "crawl_similarity",
]


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_statement_on_odd_rows(spark, data_root, name):
    """The same comparison on small tables full of NULLs, repeated rows and repeated keys."""
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    job, sql, _ = CASES[name]
    got = [tuple(r) for r in job(spark, odd).collect()]
    want = duck_over(odd).execute(sql).fetchall()
    assert same_rows(got, want)
