"""Each job against its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from kirana.plans import batch, corrections, events, handover, streams, timeseries
from tests.compare import compare_with_sql
from tests.conftest import duck_views

CASES = {
    "customer_revenue": (batch.customer_revenue, batch.CUSTOMER_REVENUE_SQL, False),
    "customer_revenue_filled": (batch.customer_revenue_filled, batch.CUSTOMER_REVENUE_FILLED_SQL, True),
    "customer_revenue_report": (batch.customer_revenue_report, batch.CUSTOMER_REVENUE_REPORT_SQL, True),
    "revenue_totals": (batch.revenue_totals, batch.REVENUE_TOTALS_SQL, False),
    "count_transactions": (batch.count_transactions, batch.COUNT_TRANSACTIONS_SQL, False),
    "parallel_customer_revenue": (batch.parallel_customer_revenue, batch.JOINABLE_CUSTOMER_REVENUE_SQL, False),
    "sales_kpis": (batch.sales_kpis, batch.SALES_KPIS_SQL, False),
    "payment_mix": (batch.payment_mix, batch.PAYMENT_MIX_SQL, False),
    "top_customers": (batch.top_customers, batch.TOP_CUSTOMERS_SQL, False),
    "monetization_report": (batch.monetization_report, batch.MONETIZATION_REPORT_SQL, False),
    "cross_sell_products": (batch.cross_sell_products, batch.CROSS_SELL_PRODUCTS_SQL, False),
    "backfill_missing_events": (events.backfill_missing_events, events.BACKFILL_MISSING_EVENTS_SQL, False),
    "stream_current_orders": (streams.stream_current_orders, events.STREAM_CURRENT_ORDERS_SQL, False),
    "payment_labels": (batch.payment_labels, batch.PAYMENT_LABELS_SQL, False),
    "order_date_range": (batch.order_date_range, batch.ORDER_DATE_RANGE_SQL, False),
    "parse_order_dates": (batch.parse_order_dates, batch.PARSE_ORDER_DATES_SQL, False),
    "transaction_view": (batch.transaction_view, batch.TRANSACTION_VIEW_SQL, False),
    "list_transactions": (batch.list_transactions, batch.LIST_TRANSACTIONS_SQL, False),
    "conform_charge_requests": (batch.conform_charge_requests, batch.CONFORM_CHARGE_REQUESTS_SQL, False),
    "charge_ids": (batch.charge_ids, batch.CHARGE_IDS_SQL, False),
    "charge_ledger": (batch.charge_ledger, batch.CHARGE_LEDGER_SQL, False),
    "customer_history": (timeseries.customer_history, timeseries.CUSTOMER_HISTORY_SQL, False),
    "export_customer_revenue": (handover.export_customer_revenue, handover.EXPORT_CUSTOMER_REVENUE_SQL, False),
    "balanced_order_layout": (handover.balanced_order_layout, handover.BALANCED_ORDER_LAYOUT_SQL, False),
    "repair_audit_trail": (corrections.repair_audit_trail, corrections.REPAIR_AUDIT_TRAIL_SQL, False),
    "net_revenue_statement": (corrections.net_revenue_statement, corrections.NET_REVENUE_STATEMENT_SQL, False),
    "customer_cohorts": (timeseries.customer_cohorts, timeseries.CUSTOMER_COHORTS_SQL, False),
    "project_customer_dimension": (batch.project_customer_dimension, batch.PROJECT_CUSTOMER_DIMENSION_SQL, False),
    "star_join": (batch.star_join, batch.STAR_JOIN_SQL, False),
    "enrich_orders": (batch.enrich_orders, batch.ENRICH_ORDERS_SQL, False),
    "foreign_key_orphans": (batch.foreign_key_orphans, batch.FOREIGN_KEY_ORPHANS_SQL, False),
    "join_audit": (batch.join_audit, batch.JOIN_AUDIT_SQL, False),
    "build_working_dataset": (batch.working_dataset_checks, batch.WORKING_DATASET_CHECKS_SQL, False),
    "batch_customer_lookup": (batch.batch_customer_lookup, batch.BATCH_CUSTOMER_LOOKUP_SQL, False),
    "customer_entitlements": (batch.customer_entitlements, batch.CUSTOMER_ENTITLEMENTS_SQL, False),
    "customer_lookup": (batch.customer_lookup, batch.CUSTOMER_LOOKUP_SQL, False),
    "table_profile": (batch.table_profile, batch.TABLE_PROFILE_SQL, False),
    "primary_key_check": (batch.primary_key_check, batch.PRIMARY_KEY_CHECK_SQL, False),
    "database_validation": (batch.database_validation, batch.DATABASE_VALIDATION_SQL, False),
    "partition_strategy_report": (batch.partition_strategy_report, batch.PARTITION_STRATEGY_REPORT_SQL, False),
    "key_skew": (batch.key_skew, batch.KEY_SKEW_SQL, False),
    "validate_aggregate": (batch.validate_aggregate, batch.VALIDATE_AGGREGATE_SQL, False),
    "daily_revenue": (timeseries.daily_revenue, timeseries.DAILY_REVENUE_SQL, False),
    "monthly_revenue": (timeseries.monthly_revenue, timeseries.MONTHLY_REVENUE_SQL, False),
    "category_revenue_trend": (timeseries.category_revenue_trend, timeseries.CATEGORY_REVENUE_TREND_SQL, False),
    "customer_spending_windows": (timeseries.customer_spending_windows,
                                  timeseries.CUSTOMER_SPENDING_WINDOWS_SQL, False),
    "revenue_by_payment_method": (events.revenue_by_payment_method, events.REVENUE_BY_PAYMENT_METHOD_SQL, False),
    "replay_determinism": (events.replay_determinism, events.REPLAY_DETERMINISM_SQL, False),
    "dedupe_events": (events.dedupe_events, events.DEDUPE_EVENTS_SQL, False),
    "replay_cutoff": (events.replay_cutoff, events.REPLAY_CUTOFF_SQL, False),
    "replay_from_time": (events.replay_from_time, events.REPLAY_FROM_TIME_SQL, False),
    "event_scan": (events.event_scan, events.EVENT_SCAN_SQL, False),
    "consumer_lag_report": (events.consumer_lag_report, events.CONSUMER_LAG_REPORT_SQL, False),
    "delivery_audit": (events.delivery_audit, events.DELIVERY_AUDIT_SQL, False),
    "shard_balance": (events.shard_balance, events.SHARD_BALANCE_SQL, False),
    "order_event_ids": (events.order_event_ids, events.ORDER_EVENT_IDS_SQL, False),
    "chronological_order": (events.chronological_order, events.CHRONOLOGICAL_ORDER_SQL, False),
    "key_set_diff": (events.key_set_diff, events.KEY_SET_DIFF_SQL, False),
    "normalize_customer_keys": (events.normalize_customer_keys, events.NORMALIZE_CUSTOMER_KEYS_SQL, False),
    "stream_customer_revenue": (streams.stream_customer_revenue, events.STREAM_CUSTOMER_REVENUE_SQL, False),
    "stream_replay": (streams.stream_replay, events.STREAM_CUSTOMER_REVENUE_SQL, False),
    "stream_payment_mix": (streams.stream_payment_mix, events.STREAM_PAYMENT_MIX_SQL, False),
    "stream_daily_revenue": (streams.stream_daily_revenue, events.STREAM_DAILY_REVENUE_SQL, False),
    "stream_high_value_alerts": (streams.stream_high_value_alerts, events.STREAM_HIGH_VALUE_ALERTS_SQL, False),
    "stream_audit_log": (streams.stream_audit_log, events.STREAM_AUDIT_LOG_SQL, False),
    "route_customer_keys": (events.route_customer_keys, events.ROUTE_CUSTOMER_KEYS_SQL, False),
    "assign_offsets": (events.assign_offsets, events.ASSIGN_OFFSETS_SQL, False),
    "publish_sale_events": (events.publish_sale_events, events.PUBLISH_SALE_EVENTS_SQL, False),
    "column_profile": (batch.column_profile, batch.COLUMN_PROFILE_SQL, False),
    "source_eligibility": (batch.source_eligibility, batch.SOURCE_ELIGIBILITY_SQL, False),
    "resolve_event_fields": (events.resolve_event_fields, events.RESOLVE_EVENT_FIELDS_SQL, False),
    "replay_report": (events.replay_report, events.REPLAY_REPORT_SQL, False),
    "reconcile_batch_stream": (streams.reconcile_batch_stream, events.RECONCILE_BATCH_STREAM_SQL, False),
    "three_way_reconciliation": (streams.three_way_reconciliation, events.THREE_WAY_RECONCILIATION_SQL, False),
    "ingest_order_records": (batch.ingest_order_records, batch.INGEST_ORDER_RECORDS_SQL, False),
    "parse_amounts": (batch.parse_amounts, batch.PARSE_AMOUNTS_SQL, False),
    "profile_source_tables": (batch.profile_source_tables, batch.PROFILE_SOURCE_TABLES_SQL, False),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder, sf001, odd_dir):
    job, sql, ordered = CASES[name]
    path = sf001 if folder == "sf0.01" else odd_dir
    con = duck_views(path)
    compare_with_sql(job(spark, path), con, sql, ordered=ordered)
