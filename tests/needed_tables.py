"""Input table dependencies for each query. Unlisted queries may depend on any table."""

# Each entry lists tables (without the `raw_` prefix), followed by the queries that depend only on those tables.
_QUERIES_BY_TABLES = """
export_records:
    build_from_database ingest_coercion_audit load_export_to_database stream_ingest_order_items

geolocation_points:
    geolocation_first_per_zip

order_updates:
    order_status_history stream_order_tracker

customers:
    brz_customers customer_identity_groups

order_items:
    brz_order_items products_bought_together stream_seller_tiers

order_payments:
    brz_order_payments

order_reviews:
    brz_order_reviews

orders:
    brz_orders open_order_backlog

products:
    brz_products

sellers:
    brz_sellers

category_translation products:
    slv_products_translated

order_updates orders:
    upsert_orders

customers orders:
    approx_delivery_percentiles cohort_retention customer_distribution

order_items orders:
    check_delivery_days check_non_negative_amounts check_not_null delivery_days_histogram monthly_on_time_rate
    monthly_sales orders_by_status product_recommendations sales_peak_days seasonality seller_dispatch_delays
    seller_tier_history stream_daily_sales

order_items sellers:
    seller_concentration sellers_by_tier_and_state

order_payments orders:
    check_accepted_values payment_mix_by_month

order_reviews orders:
    review_complaint_topics stream_late_review_alerts

category_translation order_items products:
    gld_dim_products top_products_per_category

customers order_items orders:
    customer_clusters customer_kpis person_segments repeat_order_value_uplift

order_items order_payments orders:
    payment_reconciliation

order_items order_reviews orders:
    check_review_range delivery_kpis_by_month delivery_review_buckets delivery_review_correlation delivery_vs_review
    executive_kpis_by_period late_review_impact review_score_drivers seller_adjusted_rating

order_items order_reviews sellers:
    gld_dim_sellers top_sellers

category_translation order_items orders products:
    approx_distinct_rollup category_revenue_forecast revenue_month_over_month

customers order_items order_reviews orders:
    geography_summary gld_dim_customers segment_order_value

customers order_items orders sellers:
    late_delivery_risk

order_items order_payments order_reviews orders:
    gld_fact_orders slv_orders_enriched

order_items order_reviews orders sellers:
    seller_revenue_vs_review

order_items orders products sellers:
    revenue_reconciliation

category_translation order_items order_reviews orders products:
    category_performance category_revenue

order_updates order_items order_payments order_reviews orders:
    incremental_fact_refresh

customers order_items orders products sellers:
    check_relationships check_unique_keys

geolocation_points customers order_items order_reviews orders sellers:
    shipping_distance_bands

category_translation customers order_items order_reviews orders products sellers:
    measures_by_slicer month_over_month_measure refresh_dashboard_datasets sliced_measures

customers order_items order_payments order_reviews orders products sellers:
    raw_column_profile

category_translation customers order_items order_payments order_reviews orders products sellers:
    build_warehouse publish_checked_star publish_warehouse_catalog run_quality_suite
"""

REQUIRED_TABLES = {
    query: tables.split()
    for tables, queries in (
        entry.split(":") for entry in _QUERIES_BY_TABLES.split("\n\n")
    )
    for query in queries.split()
}
