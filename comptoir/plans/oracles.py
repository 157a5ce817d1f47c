"""Independent SQL statements of what some models return.

Each statement runs on an embedded analytical engine over the raw tables
registered as views under their own names, and serves the tests as a second
derivation of the model.
"""

from comptoir.plans import analysis, finance, marketing, sales, stock, support

ORACLE_SQL: dict[str, str] = {
    "stock_article_dimension": stock.STOCK_ARTICLE_DIMENSION_SQL,
    "stock_movement_fact": stock.STOCK_MOVEMENT_FACT_SQL,
    "stock_balance": stock.STOCK_BALANCE_SQL,
    "lowest_stock": stock.LOWEST_STOCK_SQL,
    "stock_kpis": stock.STOCK_KPIS_SQL,
    "stock_flows": stock.STOCK_FLOWS_SQL,
    "stockout_periods": stock.STOCKOUT_PERIODS_SQL,
    "sales_mix_variance": sales.SALES_MIX_VARIANCE_SQL,
    "closed_month_restatement": sales.CLOSED_MONTH_RESTATEMENT_SQL,
    "movement_article_check": stock.MOVEMENT_ARTICLE_CHECK_SQL,
    "supplier_cdc_apply": finance.SUPPLIER_CDC_APPLY_SQL,
    "stg_suppliers": finance.STG_SUPPLIERS_SQL,
    "supplier_changes_since": finance.SUPPLIER_CHANGES_SINCE_SQL,
    "stg_ledger": finance.STG_LEDGER_SQL,
    "payables_by_account": finance.PAYABLES_BY_ACCOUNT_SQL,
    "stg_contacts": marketing.STG_CONTACTS_SQL,
    "send_fact": marketing.SEND_FACT_SQL,
    "campaign_engagement": marketing.CAMPAIGN_ENGAGEMENT_SQL,
    "engaged_segment_export": marketing.ENGAGED_SEGMENT_EXPORT_SQL,
    "stg_customers": sales.STG_CUSTOMERS_SQL,
    "stg_orders": sales.STG_ORDERS_SQL,
    "stg_discounts": sales.STG_DISCOUNTS_SQL,
    "budget_variance": sales.BUDGET_VARIANCE_SQL,
    "revenue_year_to_date": sales.REVENUE_YEAR_TO_DATE_SQL,
    "monthly_cross_domain_summary": analysis.MONTHLY_CROSS_DOMAIN_SUMMARY_SQL,
    "profit_and_loss": analysis.PROFIT_AND_LOSS_SQL,
    "executive_kpis": analysis.EXECUTIVE_KPIS_SQL,
    "latest_period": analysis.LATEST_PERIOD_SQL,
    "quality_drift": analysis.QUALITY_DRIFT_SQL,
    "quality_scorecard": analysis.QUALITY_SCORECARD_SQL,
    "conformity_rate": analysis.CONFORMITY_RATE_SQL,
    "not_null_checks": analysis.NOT_NULL_CHECKS_SQL,
    "accepted_values_checks": analysis.ACCEPTED_VALUES_CHECKS_SQL,
    "order_amount_check": sales.ORDER_AMOUNT_CHECK_SQL,
    "top_customers": sales.TOP_CUSTOMERS_SQL,
    "stg_tickets": support.STG_TICKETS_SQL,
    "ticket_fact": support.TICKET_FACT_SQL,
    "support_kpis": support.SUPPORT_KPIS_SQL,
    "tickets_by_status_priority": support.TICKETS_BY_STATUS_PRIORITY_SQL,
    "tickets_created_vs_resolved": support.TICKETS_CREATED_VS_RESOLVED_SQL,
}
