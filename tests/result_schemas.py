"""Expected output schema of each report, which downstream consumers depend on."""

RESULT_SCHEMAS = {
    "approx_active_customers": "activity_day date, active_1d bigint, active_7d bigint, active_30d bigint",
    "approx_campaign_overlap": (
        "campaign_a string, campaign_b string, combined_customers bigint, shared_customers bigint"
    ),
    "approx_order_value_quantiles": (
        "year_month string, order_rows bigint, p50 decimal(14,4), p90 decimal(14,4), p99 decimal(14,4)"
    ),
    "archive_audit": (
        "date_year int, line_count bigint, wrong_period bigint, unusable_numbers bigint, wrong_amount bigint, "
        "unknown_product bigint, also_live bigint"
    ),
    "archive_rollover": (
        "order_year int, order_month int, line_count bigint, order_count bigint, total_sales decimal(31,2)"
    ),
    "bought_together": (
        "product_a bigint, product_b bigint, pair_baskets bigint, baskets_a bigint, baskets_b bigint, "
        "confidence double, lift double"
    ),
    "campaign_lift_report": (
        "campaign_id string, contacted_customers bigint, held_out_customers bigint, contacted_mean double, "
        "held_out_mean double, lift double, lift_std_error double, prior_lift double, extra_revenue double"
    ),
    "campaign_performance": (
        "campaign_id string, channel string, interaction_count bigint, open_count bigint, click_count bigint, "
        "unsubscribe_count bigint, reached_customers bigint, clicking_customers bigint, click_rate double"
    ),
    "category_price_index": (
        "category string, year_month string, matched_products bigint, price_link double, price_index double"
    ),
    "category_sales_forecast": "category string, forecast_day date, actual_units bigint, forecast_units double",
    "channel_removal_attribution": "channel string, touch_count bigint, removal_effect double, credit_share double",
    "churn_model": "customer_id bigint, lapsed boolean, churn_probability double",
    "churn_risk_job": (
        "customer_id bigint, total_orders bigint, last_order_date timestamp_ntz, days_since_last_purchase int, "
        "avg_order_gap double"
    ),
    "churn_rule_backtest": (
        "cutoff_date date, assessed bigint, flagged bigint, lapsed bigint, flagged_and_lapsed bigint, "
        "flag_precision double, flag_recall double"
    ),
    "clean_customers": (
        "customer_id bigint, first_name string, last_name string, email string, phone string, address string, "
        "city string, state string, zip_code string, country string, created_at timestamp_ntz"
    ),
    "clean_orders": (
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, total_amount decimal(10,2)"
    ),
    "cohort_retention": (
        "cohort_month string, months_since int, active_customers bigint, cohort_size bigint, retention_share double"
    ),
    "customer_clusters": (
        "customer_id bigint, recency_days int, order_count bigint, total_spent decimal(24,4), cluster_id int"
    ),
    "customer_erasure_job": (
        "table_name string, rows_deleted bigint, rows_unlinked bigint, row_count bigint, customer_count bigint"
    ),
    "customer_identity_groups": "customer_id bigint, person_id bigint, account_count bigint",
    "customer_master_job": (
        "person_id bigint, account_count bigint, first_name string, last_name string, email string, phone string, "
        "address string, city string, state string, zip_code string, country string, created_at timestamp_ntz, "
        "order_count bigint, total_spent decimal(20,2)"
    ),
    "customer_monthly_trend": (
        "customer_id bigint, order_year int, order_month int, orders_per_month bigint, monthly_spent decimal(31,2), "
        "previous_month_spent decimal(31,2), spending_growth_pct decimal(35,2), avg_order_value decimal(25,6)"
    ),
    "customer_overview": (
        "customer_id bigint, spent_365d decimal(24,4), orders_365d bigint, last_order_date timestamp_ntz, "
        "avg_order_gap double, churn_risk boolean, logins_30d bigint, addresses_30d bigint, clicks_90d bigint, "
        "open_tickets_90d bigint"
    ),
    "customer_quarantine": "customer_id bigint, email string, reason string, lenient_accepts boolean",
    "customer_segments": (
        "customer_id bigint, purchase_count bigint, total_spent decimal(31,2), last_order_date timestamp_ntz, "
        "customer_segment string"
    ),
    "customer_spend_forecast": (
        "customer_id bigint, previous_spend decimal(24,4), actual_spend decimal(24,4), predicted_spend double"
    ),
    "engagement_profile_chained": (
        "customer_id bigint, emails_opened bigint, emails_clicked bigint, ad_clicks bigint, ad_views bigint, "
        "purchases bigint, total_spent decimal(24,4), total_ticket bigint, open_ticket bigint, resolved_ticket bigint"
    ),
    "engagement_profile_job": (
        "customer_id bigint, emails_opened bigint, emails_clicked bigint, ad_clicks bigint, ad_views bigint, "
        "purchases bigint, total_spent decimal(24,4), total_ticket bigint, open_ticket bigint, resolved_ticket bigint"
    ),
    "engagement_profile_nullable": (
        "customer_id bigint, emails_opened bigint, emails_clicked bigint, ad_clicks bigint, ad_views bigint, "
        "purchases bigint, total_spent decimal(24,4), total_ticket bigint, open_ticket bigint, resolved_ticket bigint"
    ),
    "flatten_interactions": (
        "customer_id bigint, campaign_id string, opens int, clicks int, interaction_id string, "
        "occurred_at timestamp_ntz, channel string, action string"
    ),
    "fraud_flag_backfill": "customer_id bigint, first_day date, last_day date, flagged_days int",
    "fraud_model": "review_id bigint, customer_id bigint, is_fraud boolean, fraud_score double",
    "fraud_rings": "customer_id bigint, ring_id bigint, ring_size bigint, confirmed_count bigint, hops_to_fraud int",
    "fraud_risk_spread": "customer_id bigint, confirmed boolean, risk double",
    "fraud_screening_job": "customer_id bigint",
    "fraud_signal_evidence": (
        "customer_id bigint, unique_ips bigint, total_attempts bigint, order_count bigint, total_spent decimal(24,4), "
        "suspicious_logins boolean, high_risk_orders boolean"
    ),
    "fraud_threshold_sweep": (
        "ip_limit int, attempt_limit int, spend_limit int, order_limit int, true_positives bigint, "
        "false_positives bigint, false_negatives bigint, true_negatives bigint"
    ),
    "frequent_product_sets": "product_ids string, set_size int, basket_count bigint, support double",
    "heavy_login_addresses": "ip_address string, failed_attempts bigint, accounts_tried bigint",
    "job_audit_log": (
        "job_name string, status string, record_count bigint, start_time timestamp, end_time timestamp, "
        "log_ts timestamp"
    ),
    "key_integrity_report": (
        "child_table string, key_column string, child_rows bigint, null_rows bigint, orphan_rows bigint, "
        "orphan_keys bigint, multiplied_rows bigint, joined_rows bigint"
    ),
    "last_click_attribution": "campaign_id string, channel string, order_count bigint, revenue decimal(24,4)",
    "login_table_append": "login_day date, row_count bigint, login_count bigint, customer_count bigint",
    "lookalike_customers": "customer_a bigint, customer_b bigint, shared_products bigint, similarity double",
    "migration_comparison_job": (
        "table_name string, legacy_rows bigint, default_rows bigint, only_legacy bigint, only_default bigint"
    ),
    "monthly_spend_refresh": "customer_id bigint, year_month string, order_count bigint, total_spent decimal(24,4)",
    "nightly_refresh_job": "job_name string, table_name string, row_count bigint",
    "order_csv_ingest": (
        "file_name string, order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, "
        "total_amount decimal(14,4), bad_line string"
    ),
    "order_login_context": (
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, login_id bigint, ip_address string, "
        "device_id string, new_device boolean, failed_attempts bigint"
    ),
    "order_quarantine": (
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, total_amount decimal(14,4), "
        "reason string"
    ),
    "order_status_history": (
        "order_id bigint, version_no int, status string, is_deleted boolean, valid_from timestamp_ntz, "
        "valid_to timestamp_ntz, change_count bigint"
    ),
    "order_total_reconciliation": (
        "order_id bigint, header_total decimal(14,4), line_count bigint, line_total decimal(31,2), "
        "difference decimal(34,4), finding string"
    ),
    "order_upsert": (
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, total_amount decimal(14,4)"
    ),
    "peak_sales_months": "year_month string, monthly_product_sales decimal(31,2)",
    "prepare_tables_job": "table_name string, row_count bigint, customer_count bigint",
    "price_elasticity": "product_id bigint, line_count bigint, price_count bigint, elasticity double, intercept double",
    "product_monthly_growth": (
        "order_year int, order_month int, product_id bigint, product_name string, category string, "
        "total_quantity_sold bigint, total_sales_amount decimal(31,2), previous_month_sales decimal(31,2), "
        "month_over_month_growth_pct decimal(35,2)"
    ),
    "product_price_trends": (
        "product_id bigint, year_month string, units bigint, min_price decimal(10,2), max_price decimal(10,2), "
        "avg_price double, price_ratio double, avg_price_3m double"
    ),
    "product_recommendations": "customer_id bigint, offer_rank int, product_id bigint, score double",
    "product_revenue_classes": (
        "product_id bigint, total_sales decimal(31,2), sales_rank bigint, cumulative_share double, revenue_class string"
    ),
    "quality_gate": "table_name string, key_column string, record_count bigint, null_keys bigint, verdict string",
    "rfm_scores": (
        "customer_id bigint, recency_days int, order_count bigint, total_spent decimal(24,4), recency_score int, "
        "frequency_score int, spend_score int"
    ),
    "sales_fact": (
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, product_id bigint, quantity int, "
        "unit_price decimal(10,2), sales_amount decimal(21,2), order_year int, order_month int"
    ),
    "sales_rollup": (
        "detail_level int, sales_year int, country string, category string, line_count bigint, order_count bigint, "
        "customer_count bigint, total_sales decimal(31,2)"
    ),
    "sales_trends_job": "table_name string, row_count bigint, control_total decimal(38,2)",
    "segment_migration": (
        "from_segment string, to_segment string, customer_count bigint, spent_before decimal(38,2), "
        "spent_after decimal(38,2)"
    ),
    "similar_customer_records": "customer_a bigint, customer_b bigint, edit_distance int",
    "stream_abandoned_carts": "usage_id bigint, customer_id bigint, product_id bigint, used_at timestamp_ntz",
    "stream_channel_engagement": (
        "activity_day date, campaign_id string, emails_opened bigint, emails_clicked bigint, ad_views bigint, "
        "ad_clicks bigint, other_interactions bigint"
    ),
    "stream_clean_orders": (
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, status string, total_amount decimal(10,2)"
    ),
    "stream_fraud_alerts": (
        "customer_id bigint, flagged_at timestamp_ntz, unique_ips bigint, total_attempts bigint, order_count bigint, "
        "total_spent decimal(24,4)"
    ),
    "stream_login_bursts": (
        "customer_id bigint, period_start timestamp_ntz, total_attempts bigint, failed_attempts bigint, "
        "unique_ips bigint"
    ),
    "stream_order_cadence": (
        "customer_id bigint, total_orders bigint, last_order_date timestamp_ntz, days_since_last_purchase int, "
        "avg_order_gap double, churn_risk boolean"
    ),
    "stream_usage_sessions": (
        "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, action_count bigint, "
        "products_viewed bigint, checked_out boolean"
    ),
    "ticket_backlog_daily": (
        "category string, report_day date, opened bigint, resolved bigint, backlog bigint, median_hours double"
    ),
    "ticket_category_model": "ticket_id string, known_category string, predicted_category string",
    "ticket_json_export": (
        "ticket_id string, customer_id bigint, opened_at timestamp_ntz, resolved_at timestamp_ntz, status string, "
        "category string, priority string, description string"
    ),
    "top_customers_job": (
        "country string, customer_id bigint, full_name string, email string, total_spent decimal(24,4), "
        "total_orders bigint, last_purchase_date timestamp_ntz, spending_rank int"
    ),
    "top_customers_matching_country": (
        "customer_id bigint, total_spent decimal(24,4), total_orders bigint, last_purchase_date timestamp_ntz, "
        "first_name string, last_name string, email string, phone string, address string, city string, state string, "
        "zip_code int, country string, created_at timestamp_ntz, spending_rank int"
    ),
    "top_spender_purchases": (
        "customer_id bigint, year_month string, line_count bigint, product_name string, category string, "
        "monthly_sales decimal(31,2)"
    ),
    "top_spender_yoy": (
        "customer_id bigint, product_id bigint, product_name string, category string, sales_year int, sales_month int, "
        "monthly_sales decimal(31,2), prev_year_sales decimal(31,2), yoy_growth_percent decimal(35,2)"
    ),
    "usage_funnel": (
        "usage_day date, platform string, visitors bigint, viewed bigint, carted bigint, checked_out bigint"
    ),
    "winback_list": (
        "customer_id bigint, email string, customer_segment string, total_spent decimal(31,2), "
        "days_since_last_purchase int"
    ),
    "yearly_retention": (
        "current_year int, total_customers_current_year bigint, retained_customers bigint, "
        "retention_rate_pct decimal(5,2)"
    ),
}

# Sort column for each report that guarantees its row order (descending, nulls last).
DESCENDING_SORT_COLUMNS = {
    "churn_risk": "days_since_last_purchase",
    "churn_risk_job": "days_since_last_purchase",
    "engagement_profile": "total_spent",
    "engagement_profile_chained": "total_spent",
    "engagement_profile_job": "total_spent",
    "engagement_profile_nullable": "total_spent",
    "peak_sales_months": "monthly_product_sales",
}
