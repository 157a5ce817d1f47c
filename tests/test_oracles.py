"""Each model with an SQL statement of its own equals that statement."""

import pytest

from comptoir.plans import analysis, finance, marketing, sales, stock, support
from comptoir.plans.oracles import ORACLE_SQL
from tests.compare import assert_same

JOBS = {
    "stock_article_dimension": stock.stock_article_dimension,
    "stock_movement_fact": stock.stock_movement_fact,
    "stock_balance": stock.stock_balance,
    "lowest_stock": stock.lowest_stock,
    "stock_kpis": stock.stock_kpis,
    "stock_flows": stock.stock_flows,
    "stockout_periods": stock.stockout_periods,
    "sales_mix_variance": sales.sales_mix_variance,
    "closed_month_restatement": sales.closed_month_restatement,
    "movement_article_check": stock.movement_article_check,
    "supplier_cdc_apply": finance.supplier_cdc_apply,
    "stg_suppliers": finance.stg_suppliers,
    "supplier_changes_since": finance.supplier_changes_since,
    "stg_ledger": finance.stg_ledger,
    "payables_by_account": finance.payables_by_account,
    "stg_contacts": marketing.stg_contacts,
    "send_fact": marketing.send_fact,
    "campaign_engagement": marketing.campaign_engagement,
    "engaged_segment_export": marketing.engaged_segment_export,
    "stg_customers": sales.stg_customers,
    "stg_orders": sales.stg_orders,
    "stg_discounts": sales.stg_discounts,
    "budget_variance": sales.budget_variance,
    "revenue_year_to_date": sales.revenue_year_to_date,
    "monthly_cross_domain_summary": analysis.monthly_cross_domain_summary,
    "profit_and_loss": analysis.profit_and_loss,
    "executive_kpis": analysis.executive_kpis,
    "latest_period": analysis.latest_period,
    "quality_drift": analysis.quality_drift,
    "quality_scorecard": analysis.quality_scorecard,
    "conformity_rate": analysis.conformity_rate,
    "not_null_checks": analysis.not_null_checks,
    "accepted_values_checks": analysis.accepted_values_checks,
    "order_amount_check": sales.order_amount_check,
    "top_customers": sales.top_customers,
    "stg_tickets": support.stg_tickets,
    "ticket_fact": support.ticket_fact,
    "support_kpis": support.support_kpis,
    "tickets_by_status_priority": support.tickets_by_status_priority,
    "tickets_created_vs_resolved": support.tickets_created_vs_resolved,
}


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_model_equals_sql(spark, data_dir, name, scale):
    import os

    base = os.path.join(data_dir, scale)
    if scale == "odd" and not os.path.isdir(base):
        pytest.skip("no odd tables")
    assert_same(JOBS[name](spark, base), base, ORACLE_SQL[name])
