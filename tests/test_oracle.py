"""Every job with reference SQL returns the same multiset of rows as DuckDB, on the
regular tables and on the small copy with nulls, copies and repeated keys."""

from __future__ import annotations

import os

import pytest

from loglens.plans import archives, filters, registry_jobs, streams, traffic, uploads, words
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = {
    "extract_host": (traffic.extract_host, traffic.EXTRACT_HOST_SQL),
    "split_fields": (traffic.split_fields, traffic.SPLIT_FIELDS_SQL),
    "host_counts": (traffic.host_counts, traffic.HOST_COUNTS_SQL),
    "malformed_lines": (traffic.malformed_lines, traffic.MALFORMED_LINES_SQL),
    "host_variant_groups": (traffic.host_variant_groups, traffic.HOST_VARIANT_GROUPS_SQL),
    "batch_preview": (traffic.batch_preview, traffic.BATCH_PREVIEW_SQL),
    "traffic_host_counts": (traffic.traffic_host_counts, traffic.TRAFFIC_HOST_COUNTS_SQL),
    "traffic_top_hosts": (traffic.traffic_top_hosts, traffic.TRAFFIC_TOP_HOSTS_SQL),
    "host_first_seen": (traffic.host_first_seen, traffic.HOST_FIRST_SEEN_SQL),
    "window_host_counts": (traffic.window_host_counts, traffic.WINDOW_HOST_COUNTS_SQL),
    "window_counts": (traffic.window_counts, traffic.WINDOW_COUNTS_SQL),
    "offset_ranges": (traffic.offset_ranges, traffic.OFFSET_RANGES_SQL),
    "offset_gaps": (traffic.offset_gaps, traffic.OFFSET_GAPS_SQL),
    "replayed_messages": (traffic.replayed_messages, traffic.REPLAYED_MESSAGES_SQL),
    "late_messages": (traffic.late_messages, traffic.LATE_MESSAGES_SQL),
    "whitelist_seed": (registry_jobs.whitelist_seed, registry_jobs.WHITELIST_SEED_SQL),
    "whitelist_load_file": (registry_jobs.whitelist_load_file, registry_jobs.WHITELIST_LOAD_FILE_SQL),
    "registry_rebuild": (registry_jobs.registry_rebuild, registry_jobs.REGISTRY_REBUILD_SQL),
    "registry_merge_counts": (registry_jobs.registry_merge_counts,
                              registry_jobs.REGISTRY_MERGE_COUNTS_SQL),
    "registry_merge_counts_zero": (registry_jobs.registry_merge_counts_zero,
                                   registry_jobs.REGISTRY_MERGE_COUNTS_ZERO_SQL),
    "log_file_host_registry": (registry_jobs.log_file_host_registry,
                               registry_jobs.LOG_FILE_HOST_REGISTRY_SQL),
    "registry_put": (registry_jobs.registry_put, registry_jobs.REGISTRY_PUT_SQL),
    "registry_purge": (registry_jobs.registry_purge, registry_jobs.REGISTRY_PURGE_SQL),
    "registry_glob_scan": (registry_jobs.registry_glob_scan, registry_jobs.REGISTRY_GLOB_SCAN_SQL),
    "registry_listing": (registry_jobs.registry_listing, registry_jobs.REGISTRY_LISTING_SQL),
    "registry_keys": (registry_jobs.registry_keys, registry_jobs.REGISTRY_KEYS_SQL),
    "registry_import": (registry_jobs.registry_import, registry_jobs.REGISTRY_IMPORT_SQL),
    "registry_total": (registry_jobs.registry_total, registry_jobs.REGISTRY_TOTAL_SQL),
    "registry_status_summary": (registry_jobs.registry_status_summary,
                                registry_jobs.REGISTRY_STATUS_SUMMARY_SQL),
    "host_ranking": (registry_jobs.host_ranking, registry_jobs.HOST_RANKING_SQL),
    "host_top_k": (registry_jobs.host_top_k, registry_jobs.HOST_TOP_K_SQL),
    "host_ranking_report": (registry_jobs.host_ranking_report, registry_jobs.HOST_RANKING_REPORT_SQL),
    "classify_hosts": (registry_jobs.classify_hosts, registry_jobs.CLASSIFY_HOSTS_SQL),
    "registry_lookup": (registry_jobs.registry_lookup, registry_jobs.REGISTRY_LOOKUP_SQL),
    "new_host_traffic": (registry_jobs.new_host_traffic, registry_jobs.NEW_HOST_TRAFFIC_SQL),
    "whitelist_coverage": (registry_jobs.whitelist_coverage, registry_jobs.WHITELIST_COVERAGE_SQL),
    "second_filter_export": (filters.second_filter_export, filters.SECOND_FILTER_EXPORT_SQL),
    "second_filter_whitelist_scope": (filters.second_filter_whitelist_scope,
                                      filters.SECOND_FILTER_WHITELIST_SCOPE_SQL),
    "bloom_build": (filters.bloom_build, filters.BLOOM_BUILD_SQL),
    "second_filter_bloom": (filters.second_filter_bloom, filters.SECOND_FILTER_BLOOM_SQL),
    "bloom_filter_loss": (filters.bloom_filter_loss, filters.BLOOM_FILTER_LOSS_SQL),
    "tokenize": (words.tokenize, words.TOKENIZE_SQL),
    "word_counts": (words.word_counts, words.WORD_COUNTS_SQL),
    "host_archive": (archives.host_archive, archives.HOST_ARCHIVE_SQL),
    "host_archive_window_report": (streams.host_archive_window_report, streams.HOST_ARCHIVE_WINDOW_REPORT_SQL),
    "registry_lifecycle": (registry_jobs.registry_lifecycle, registry_jobs.REGISTRY_LIFECYCLE_SQL),
    "whitelist_near_misses": (registry_jobs.whitelist_near_misses, registry_jobs.WHITELIST_NEAR_MISSES_SQL),
    "log_scan": (uploads.log_scan, uploads.LOG_SCAN_SQL),
    "log_intake": (uploads.log_intake, uploads.LOG_INTAKE_SQL),
    "registry_snapshot_history": (uploads.registry_snapshot_history, uploads.REGISTRY_SNAPSHOT_HISTORY_SQL),
    "registry_change_feed": (uploads.registry_change_feed, uploads.REGISTRY_CHANGE_FEED_SQL),
    "registry_node_merge": (registry_jobs.registry_node_merge, registry_jobs.REGISTRY_NODE_MERGE_SQL),
    "pattern_traffic": (registry_jobs.pattern_traffic, registry_jobs.PATTERN_TRAFFIC_SQL),
    "message_registry_as_of": (registry_jobs.message_registry_as_of, registry_jobs.MESSAGE_REGISTRY_AS_OF_SQL),
    "domain_tree_traffic": (traffic.domain_tree_traffic, traffic.DOMAIN_TREE_TRAFFIC_SQL),
    "host_archive_lookup": (archives.host_archive_lookup, archives.HOST_ARCHIVE_LOOKUP_SQL),
    "second_filter_text_roundtrip": (uploads.second_filter_text_roundtrip,
                                     uploads.SECOND_FILTER_TEXT_ROUNDTRIP_SQL),
}


def _folders():
    root = data_root()
    return [f for f in (f"{root}/sf0.01", f"{root}/odd") if os.path.isdir(f)]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name):
    job, sql = CASES[name]
    for folder in _folders():
        assert_same(job(spark, folder), folder, sql)
