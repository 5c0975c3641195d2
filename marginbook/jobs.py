"""Registry of jobs by name. Each job takes a SparkSession and the input data directory."""

from marginbook.analytics import (
    advertising,
    assortment,
    audits,
    market,
    reliability,
    returns,
    sales,
    statements,
)
from marginbook.models import (
    ad_lift,
    demand,
    elasticity,
    return_risk,
    segments,
    unit_costs,
)
from marginbook.plans import (
    corrections,
    delivery,
    ingest,
    manifest,
    merges,
    nightly,
    refresh,
    reports,
)
from marginbook.streaming import ads as streaming_ads
from marginbook.streaming import fetches as streaming_fetches
from marginbook.streaming import ledger as streaming_ledger
from marginbook.streaming import payloads as streaming_payloads
from marginbook.streaming import refresh as streaming_refresh

_ALL_JOBS = (
    reports.daily_pnl,
    reports.daily_pnl_conserved,
    reports.ledger_line_measures,
    reports.daily_ledger_report,
    reports.current_catalog,
    reports.mean_unit_cost,
    reports.storage_by_sku,
    reports.acceptance_by_sku,
    reports.ad_spend_total,
    reports.ad_spend_by_sku,
    reports.charged_campaign_stats,
    reports.paid_ad_charges,
    reports.ad_allocation_days,
    reports.feed_status,
    reports.feed_outages,
    ingest.payload_validation,
    ingest.payload_schema_drift,
    ingest.ingest_ledger_json,
    ingest.ingest_catalog_json,
    ingest.ingest_fee_json,
    ingest.ingest_ad_charges_json,
    ingest.ingest_ad_stats_json,
    ingest.import_cost_workbooks,
    ingest.import_report_csv,
    ingest.repair_report_history,
    refresh.resume_points,
    refresh.pending_days,
    refresh.incremental_refresh,
    refresh.rebuild_period,
    refresh.restate_late_days,
    corrections.apply_report_corrections,
    corrections.republish_corrected_reports,
    nightly.nightly_report_run,
    nightly.load_journal,
    manifest.landing_manifest,
    delivery.export_report_csv,
    delivery.append_report_csv,
    delivery.landed_files_to_report,
    merges.merge_ledger_payloads,
    merges.merge_cost_uploads,
    merges.catalog_subject_history,
    advertising.profit_with_actual_ads,
    advertising.campaign_return_on_spend,
    assortment.abc_xyz_classes,
    assortment.idle_stock_spells,
    assortment.storage_by_warehouse,
    assortment.sku_launch_cohorts,
    assortment.product_identity_groups,
    audits.ledger_quality_checks,
    audits.unbooked_operations,
    audits.storage_charge_audit,
    audits.acceptance_reconciliation,
    audits.ad_charge_reconciliation,
    audits.sku_master_gaps,
    audits.penalty_reasons,
    market.approx_active_skus,
    market.approx_price_quantiles,
    market.commission_benchmark,
    reliability.provisional_profit_days,
    reliability.ledger_arrival_lag,
    reliability.repeated_line_impact,
    reliability.foreign_currency_sales,
    reliability.report_formula_audit,
    reliability.report_reconciliation,
    returns.buyout_and_return_rates,
    returns.return_to_sale_matching,
    returns.order_outcomes,
    sales.brand_size_sales,
    sales.rolling_sku_sales,
    sales.price_change_events,
    sales.daily_sales_anomalies,
    sales.price_volume_bridge,
    statements.monthly_pnl_statement,
    statements.sku_unit_economics,
    statements.break_even_prices,
    statements.best_and_worst_skus,
    statements.payout_debt_carry,
    statements.quarterly_tax_statement,
    ad_lift.ad_sales_lift,
    demand.sku_demand_forecast,
    elasticity.price_elasticity,
    return_risk.return_risk_scores,
    segments.sku_segments,
    unit_costs.impute_unit_costs,
    streaming_ads.stream_ad_charge_windows,
    streaming_ads.stream_charged_campaign_spend,
    streaming_fetches.stream_day_readiness,
    streaming_fetches.stream_fetch_sessions,
    streaming_ledger.stream_ledger_totals,
    streaming_ledger.stream_latest_lines,
    streaming_payloads.stream_payload_ingest,
    streaming_refresh.stream_refresh,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
