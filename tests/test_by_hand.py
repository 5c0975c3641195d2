"""Test jobs against hand-calculated results, with boundary cases at and near each threshold."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from marginbook.jobs import JOBS
from tests.support import (
    multiset,
    make_ad_charge,
    day,
    fetch,
    line,
    night_after,
    make_sale,
    make_ad_stats,
    make_storage_fee,
    make_tenant,
    write_tables,
)
from tests.worked_example import TABLES

APRIL_FIRST = day(32)
CASES = {}


def register_case(job, columns, *expected_rows, **tables):
    """Register a job's expected rows for the given columns. Inputs default to the worked example."""
    CASES[job] = columns.split(), expected_rows, tables or TABLES


def make_existing_report_row(day_number, sku, sales="100", payout="80"):
    """Build a CSV report row with the measures of a single default sale."""
    measures = f"0;0;1;0;{sales};0;90;90;80;0;0;0;0;0;{payout};5.4;4.5;0;0;74.6;70.1;20"
    return f"{day(day_number)};RUB;Shirts;{sku};{measures}"


DUPLICATED_SALE = make_sale(1, 1, rid=1)

register_case(
    "daily_ledger_report",
    "load_date sku sold_qty payable",
    (day(1), 101, 2, 1600),
    (day(1), 102, -1, -300),
    (day(1), 103, 0, 0),
    (day(3), 101, 1, 800),
    *((day(n), sku, 0, 0) for n in (2, 3) for sku in (101, 102, 103)),
)
register_case(
    "ledger_line_measures",
    "report_date sku brand op_class sold_qty sales returns payable logistics",
    (day(2), 7, "ЁЖ", "return", -2, -200, -180, -160, 0),
    (day(1), None, None, "other", 0, 0, 0, 0, 0),
    ledger_lines=[
        make_sale(
            2, " 007.0", 2, operation="return", brand_name="ёж", date_from="01.03.2025"
        ),
        make_sale(1, "7.5", operation="продажа", delivery_rub=5),
    ],
)
register_case(
    "current_catalog",
    "sku subject",
    (101, "Shirts"),
    (102, "Shoes"),
    *[(103, "Hats")] * 2,
)
register_case(
    "mean_unit_cost",
    "sku unit_cost n_rows",
    (101, 400, 3),
    (102, 1000, 1),
    (999, 50, 1),
)
register_case(
    "storage_by_sku",
    "sku storage n_lines",
    *[(101, 10, 2), (101, 5, 1), (101, 10, 1), (104, 7, 1), (104, 7, 1)],
)
register_case(
    "acceptance_by_sku",
    "sku acceptance_fee n_lines",
    (None, 6, 3),
    acceptance_fees=[
        {"tenant": "a", "load_date": day(1), "total": fee} for fee in (3, 3, None)
    ],
)
register_case(
    "ad_spend_total",
    "load_date n_campaigns ad_total",
    (day(1), 2, 300),
    (day(2), 1, 80),
)
register_case(
    "ad_spend_by_sku", "sku ad_spend", (101, 190), (102, 50), (103, 60), (101, 80)
)
register_case(
    "charged_campaign_stats",
    "load_date advert_id sku spend",
    *[
        (day(1), 1, 101, 190),
        (day(1), 1, 102, 50),
        (day(1), 2, 103, 60),
        (day(2), 1, 101, 80),
    ],
)
register_case(
    "stream_charged_campaign_spend", "advert_id spend", (1, 240), (2, 60), (1, 80)
)
register_case(
    "stream_ledger_totals",
    "tenant n_lines sales payable",
    *[("a", 6, 1500, 1300), ("a", 1, 1000, 800), ("a", 1, 100, 80), ("b", 1, 100, 80)],
)
register_case(
    "stream_latest_lines",
    "first_landed_at n_versions quantity",
    (night_after(1), 2, 5),
    ledger_lines=[
        {**DUPLICATED_SALE, "landed_at": night_after(9), "quantity": 5},
        DUPLICATED_SALE,
        DUPLICATED_SALE,
    ],
)
register_case(
    "stream_ad_charge_windows",
    "window_start charged",
    *((datetime(2025, 3, 1, hour), 5) for hour in (3, 9, 15, 21)),
    ad_charges=[
        make_ad_charge(1, 1, 5, at=datetime(2025, 3, 1, 21)),
        make_ad_charge(1, 1, 9),
    ],
)
register_case(
    "paid_ad_charges",
    "business_date paid not_paid",
    (day(1), 1, 4),
    (day(2), 2, 0),
    ad_charges=[
        make_ad_charge(1, 1, 1, at=datetime(2025, 3, 1, 20, 59, 59)),
        make_ad_charge(1, 1, 2, "Счёт", at=datetime(2025, 3, 1, 21)),
        make_ad_charge(1, 1, 4, "Счет"),
    ],
)
register_case(
    "ad_allocation_days",
    "total_sales ad_total allocation ad_ratio",
    *[(1500, 300, "pro_rata", 0.2), (0, 80, "residual", None), (1000, 0, "none", 0)],
)
register_case(
    "storage_charge_audit",
    "billed charged_again not_deducted profit_overstated",
    (39, 10, 7, -3),
)
register_case(
    "sku_master_gaps", "tenant sku sales storage", ("a", 104, 0, 14), ("b", 101, 100, 0)
)
register_case(
    "quarterly_tax_statement", "returns realized tax vat_ytd", (-1350, 2250, 135, 112.5)
)
register_case(
    "monthly_pnl_statement",
    "grain subject sales profit_after_vat margin",
    ("subject", "Shirts", 2000, 27, 0.0135),
    ("subject", "Tops", 1000, 291, 0.291),
    ("subject", "Shoes", -500, 779.5, None),
    ("subject", "Hats", 0, 0, None),
    ("subject", None, 0, -87, None),
    *((grain, None, 2500, 1010.5, 0.4042) for grain in ("month", "tenant", "all")),
)
register_case(
    "sku_unit_economics",
    "sku profit fees_per_unit taxes_per_unit return_on_cost",
    (101, 318, 785 / 3, 99, 0.265),
    *(
        (sku, profit, None, None, None)
        for sku, profit in [(102, 779.5), (103, 0), (104, -7)]
    ),
)
register_case(
    "break_even_prices",
    "sku mean_price retained_share costs_per_unit break_even_price room_to_discount",
    (101, 1000, 0.701, 595, 595 / 0.701, 318 / 2103),
)
register_case(
    "best_and_worst_skus",
    "side place sku",
    ("best", 1, 102),
    ("best", 2, 101),
    ("worst", 1, 104),
)
register_case(
    "profit_with_actual_ads",
    "sku allocated_ads actual_ads actual_profit",
    *[(0, 80, 0, 0), (101, 400, 270, 448), (102, -100, 50, 629.5), (103, 0, 60, -60)],
    (104, 0, 0, -7),
)
register_case(
    "campaign_return_on_spend",
    "advert_id spend credited_sales",
    *[(1, 7, 70.000004), (2, 3, 30.000002), (3, 2, -0.000001), (4, 7, -0.000002)],
    ledger_lines=[
        make_sale(1, 1, 1, 100.000005),
        *(make_sale(1, n, 1, 1e-6, "return") for n in (2, 3)),
    ],
    ad_charges=[make_ad_charge(1, n) for n in (1, 2, 3, 4)],
    ad_stats=[
        make_ad_stats(1, n, [spend])
        for n, spend in enumerate([{1: 7}, {1: 3}, {2: 1, 3: 1}, {2: 2, 3: 5}], start=1)
    ],
)
register_case(
    "order_outcomes",
    "outcome n_orders payable logistics",
    *[
        ("returned", 1, 0, 0),
        ("kept", 1, 80, 0),
        ("refused", 1, 0, 9),
        ("open", 1, 0, 4),
    ],
    ledger_lines=[
        *[
            DUPLICATED_SALE,
            DUPLICATED_SALE,
            make_sale(2, 1, operation="return", rid=1),
            make_sale(1, 1, rid=2),
        ],
        line(1, 1, "logistics", rid=3, return_amount=1, delivery_rub=9),
        line(1, 1, "logistics", rid=4, rrd_id=0, delivery_rub=50),
        line(
            1, 1, "logistics", rid=4, rrd_id=0, delivery_rub=4, landed_at=night_after(3)
        ),
    ],
)
register_case(
    "return_to_sale_matching",
    "rid sale_date days_to_return excess_refund",
    (1, day(1), 3, 8),
    (2, None, None, None),
    ledger_lines=[
        *[DUPLICATED_SALE, make_sale(5, 1, rid=1)],
        *(make_sale(4, 1, 1, 110, "return", rid=order_id) for order_id in (1, 2)),
    ],
)
register_case(
    "repeated_line_impact",
    "n_superseded excess_sold_qty excess_sales",
    (2, 2, 200),
    ledger_lines=[
        DUPLICATED_SALE,
        DUPLICATED_SALE,
        {**DUPLICATED_SALE, "landed_at": night_after(2), "quantity": 5},
    ],
)
register_case(
    "ledger_arrival_lag",
    "lag_days n_lines share_landed",
    (1, 3, 0.75),
    (5, 1, 1),
    ledger_lines=[
        make_sale(1, 1),
        make_sale(2, 1),
        make_sale(3, 1),
        make_sale(1, 1, landed_at=night_after(5)),
    ],
)
register_case(
    "foreign_currency_sales",
    "currency sales share_of_sales",
    ("KZT", 100, 0.25),
    (None, 100, 0.25),
    ledger_lines=[
        make_sale(1, 1, currency_name=currency)
        for currency in ("RUB", "RUB", "KZT", None)
    ],
)
register_case(
    "provisional_profit_days",
    "load_date storage_missing ads_missing usual_storage usual_ads",
    (day(3), True, False, 15, None),
    tenants=[make_tenant()],
    fetch_log=[
        fetch(n, 500 if (n, feed) == (3, "storage") else 200, feed)
        for n in (1, 2, 3)
        for feed in ("ledger", "storage", "ads")
    ],
    storage_fees=[make_storage_fee(1, 1, 10), make_storage_fee(2, 1, 20)],
)
register_case(
    "storage_by_warehouse", "n_skus product_days storage daily_fee", (2, 5, 39, 7.8)
)
register_case(
    "price_change_events",
    "sku load_date price_change units_before units_after",
    (1, day(8), 0.05, 2, 4),
    (3, day(9), -0.05, 0, 1),
    ledger_lines=[
        *[
            make_sale(1, 1, 2),
            make_sale(8, 1, 3, 105),
            make_sale(14, 1, 1, 105),
            make_sale(15, 1, 1, 105),
        ],
        *[
            make_sale(1, 2),
            make_sale(2, 2, 1, 104.999999),
            make_sale(1, 3),
            make_sale(9, 3, 1, 95),
        ],
    ],
)
register_case(
    "abc_xyz_classes",
    "sku share_before abc variation xyz",
    *[(1, 0, "A", 0.5, "X"), (2, 0.8, "B", 1, "Y"), (3, 0.95, "C", 0.6, "Y")],
    ledger_lines=[
        *[make_sale(3, 1, 1, 20), make_sale(10, 1, 3, 20), make_sale(3, 2, 1, 15)],
        *[make_sale(3, 3, 1, 1), make_sale(10, 3, 4, 1)],
    ],
)
register_case(
    "idle_stock_spells",
    "sku first_date last_date idle_days last_sale_date",
    (1, day(2), day(17), 14, day(1)),
    ledger_lines=[
        make_sale(1, 1),
        make_sale(5, 1, operation="return"),
        make_sale(15, 3),
    ],
    storage_fees=[
        make_storage_fee(n, sku, 1)
        for sku, last_day in [(1, 17), (2, 18), (3, 16)]
        for n in [*range(2, 15), last_day]
    ],
)
register_case(
    "ad_charge_reconciliation",
    "advert_id difference status",
    *[(1, 2, "matched"), (2, -2, "matched"), (3, 2.000001, "differs")],
    *[(4, -10, "stats_only"), (5, 1, "charge_only")],
    ad_charges=[
        make_ad_charge(1, 1, 12),
        make_ad_charge(1, 2, 8),
        make_ad_charge(1, 3, 12.000001),
        make_ad_charge(1, 5),
    ],
    ad_stats=[make_ad_stats(1, n, [{1: 10}]) for n in (1, 2, 3, 4)],
)
LAST_SALES = {"on": 150, "above": 150.000001, "below": 49.999999}
register_case(
    "daily_sales_anomalies",
    "tenant n_history median_sales spread verdict",
    *[
        ("on", 14, 100, 10, "normal"),
        ("above", 14, 100, 10, "high"),
        ("below", 14, 100, 10, "low"),
    ],
    tenants=[make_tenant(name) for name in LAST_SALES],
    fetch_log=[fetch(n, tenant=name) for name in LAST_SALES for n in range(1, 16)],
    ledger_lines=[
        make_sale(n, 1, 1, price, tenant=name)
        for name, last_price in LAST_SALES.items()
        for n, price in enumerate([90, 110] * 7 + [last_price], start=1)
    ],
)
register_case(
    "brand_size_sales",
    "brand sold_qty returned_qty n_skus",
    ("ЁЖ", 2, 1, 1),
    ledger_lines=[
        make_sale(1, 1, 3, brand_name="ёж"),
        make_sale(2, "1.0", 1, 5, "return", brand_name="Ёж"),
    ],
)
register_case(
    "rolling_sku_sales",
    "load_date sales_7d sales_prior_7d sales_28d growth",
    *[
        (day(1), 100, 0, 100, None),
        (day(8), 300, 100, 400, 2),
        (day(29), 100, 0, 400, None),
    ],
    ledger_lines=[make_sale(1, 1), make_sale(8, 1, 3), make_sale(29, 1)],
)
register_case(
    "buyout_and_return_rates",
    "tenant sku refusal_rate return_rate logistics_per_unit",
    *[
        ("a", 101, 1 / 3, 0.2, 37.5),
        ("a", 102, None, None, None),
        ("b", 101, None, 0, 0),
    ],
)
register_case(
    "price_volume_bridge",
    "month_start volume_effect price_effect gained_effect lost_effect",
    (APRIL_FIRST, 100, 30, 7, -5),
    ledger_lines=[
        make_sale(1, 1, 2),
        make_sale(32, 1, 3, 110),
        make_sale(1, 2, 1, 5),
        make_sale(32, 3, 1, 7),
    ],
)
register_case(
    "payout_debt_carry",
    "week_start debt_in transferred debt_out transferred_to_date",
    *[(day(3), 0, 80, 0, 80), (day(10), 0, 0, 30, 80), (day(24), 30, 50, 0, 130)],
    tenants=[make_tenant()],
    fetch_log=[fetch(9), fetch(10), fetch(24)],
    ledger_lines=[make_sale(9, 1), line(10, 1, "Штраф", penalty=30), make_sale(24, 1)],
)
register_case(
    "penalty_reasons",
    "reason n_lines charged reversed",
    ("брак #", 2, 9, -4),
    ledger_lines=[
        line(1, 1, "Штраф", penalty=amount, bonus_type_name=reason)
        for amount, reason in [(9, " Брак\t12"), (-4, "БРАК  3 "), (0, "none")]
    ],
)
register_case(
    "unbooked_operations",
    "op_class likely_class unbooked_payable unbooked_logistics",
    ("sale", "sale", 0, 5),
    ("other", "sale", 80, 0),
    ledger_lines=[
        make_sale(1, 1, delivery_rub=5),
        make_sale(1, 1, operation="продажа "),
    ],
)
register_case(
    "ledger_quality_checks",
    "n_rows n_bad_sku n_bad_date n_late n_flagged n_repeats",
    (4, 1, 1, 1, 2, 1),
    ledger_lines=[
        DUPLICATED_SALE,
        DUPLICATED_SALE,
        make_sale(1, "?", date_from=""),
        make_sale(1, 1, landed_at=night_after(2)),
    ],
)
register_case(
    "acceptance_reconciliation",
    "sku difference status",
    *[
        (1, 0, "matched"),
        (2, -1, "differs"),
        (3, -3, "report_only"),
        (None, 1, "ledger_only"),
    ],
    ledger_lines=[make_sale(1, sku, acceptance=1) for sku in (1, 2, None)],
    acceptance_fees=[
        dict(tenant="a", load_date=day(9), nm_id=n, total=n) for n in (1, 2, 3)
    ],
)
register_case(
    "commission_benchmark",
    "tenant median_rate n_cheaper excess_commission",
    *[("a", 0.15, 0, -5), ("b", 0.15, 0, -5), ("c", 0.15, 2, 5), ("d", 0.15, 3, 25)],
    ledger_lines=[
        make_sale(1, 1, tenant=t, ppvz_for_pay=n)
        for t, n in zip("abcd", (90, 90, 80, 60))
    ],
)
register_case(
    "sku_launch_cohorts",
    "cohort_week age_weeks cohort_size selling_share units",
    (day(10), 0, 2, 1, 3),
    (day(10), 1, 2, 0.5, 1),
    ledger_lines=[
        make_sale(1, 1),
        make_sale(14, 2),
        make_sale(15, 3),
        make_sale(22, 3),
        make_sale(16, 4),
        make_sale(22, 4),
    ],
)
LAST_TWO_DAYS = {
    "tenants": [make_tenant()],
    "fetch_log": [
        fetch(60),
        fetch(60, 500),
        fetch(60, 400, "storage"),
        fetch(61, 400, "ads"),
    ],
}
register_case(
    "feed_status",
    "status n_attempts",
    *[("ok", 2), ("failed", 1), ("empty", 1), *[("missing", 0)] * 5],
    **LAST_TWO_DAYS,
)
register_case(
    "feed_outages",
    "feed n_days n_failed ongoing",
    *[("ledger", 1, 0, True), ("storage", 2, 1, True)],
    *[("acceptance", 2, 0, True), ("ads", 1, 0, False)],
    **LAST_TWO_DAYS,
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a future for each selected case. Jobs run concurrently as they mostly wait on Spark."""
    selected_tests = (
        test for test in request.session.items if test.path == request.path
    )
    job_names = [test.callspec.params["job"] for test in selected_tests]

    def run_case(job, data_dir):
        columns, _, tables = CASES[job]
        return (
            JOBS[job](spark, write_tables(str(data_dir), **tables))
            .select(*columns)
            .collect()
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(run_case, job, tmp_path_factory.mktemp(job))
            for job in job_names
        }


def round_rows(rows):
    return multiset(
        *(
            tuple(round(v, 9) if isinstance(v, float) else v for v in row)
            for row in rows
        )
    )


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_calculated_result(outcomes, job):
    assert round_rows(outcomes[job].result()) == round_rows(CASES[job][1])
