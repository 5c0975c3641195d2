"""Validate estimates against exact results, held-out data or a known simulated effect."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from marginbook.analytics import market
from marginbook.models import ad_lift, elasticity, segments, unit_costs
from marginbook.operators.ledger import is_operation
from marginbook.plain_sql import render_statement
from marginbook.sources.feeds import read_table, read_tables
from marginbook.sources.files import materialize
from tests.support import (
    make_ad_charge,
    make_unit_cost,
    connect_duckdb,
    day,
    make_sale,
    make_ad_stats,
    read_output_table,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def sold(sample_dir):
    lines = connect_duckdb(sample_dir).sql(render_statement("measured_lines"))
    return lines.filter("op_class = 'sale'").df(date_as_object=True)


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, sample_dir):
    exact_counts = connect_duckdb(sample_dir).sql(
        f"""SELECT ['subject_week', 'subject', 'week', 'all'][grouping(subject, monday) + 1],
                   subject, monday, count(*), count(DISTINCT sku), count(DISTINCT rid)
            FROM (SELECT *, date_trunc('week', load_date)::DATE AS monday
                  FROM ({render_statement("measured_lines")}) WHERE op_class = 'sale')
            GROUP BY CUBE (subject, monday)"""
    )
    expected = {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=3)
        for row in exact_counts.fetchall()
    }
    actual = market.approx_active_skus(spark, sample_dir).collect()
    assert {tuple(row[:4]): tuple(row[4:]) for row in actual} == expected


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices = np.random.default_rng(1).lognormal(6, 1, 20_000).round(2)
    lines = [make_sale(1, 1, price=price) for price in prices.tolist()]
    write_tables(
        data_dir,
        ledger_lines=[
            *lines,
            make_sale(1, 1, price=0),
            make_sale(1, 1, 1, 5, "return"),
        ],
    )
    (quantiles,) = market.approx_price_quantiles(spark, data_dir).collect()
    assert (quantiles.n_lines, quantiles.min_price, quantiles.max_price) == (
        20_000,
        min(prices),
        max(prices),
    )
    for name, probability in market.PRICE_QUANTILES.items():
        assert quantiles[name] in prices
        assert np.mean(prices <= quantiles[name]) == pytest.approx(
            probability, abs=0.005
        )


def test_cost_estimates_outperform_global_ratio_baseline(spark, sample_dir, output_dir):
    estimates_pdf = unit_costs.impute_unit_costs(
        spark, sample_dir, output_dir
    ).toPandas()
    labeled_pdf = estimates_pdf.dropna()
    baseline = (
        labeled_pdf.mean_price
        * (labeled_pdf.known_cost / labeled_pdf.mean_price).median()
    )
    predictions = (labeled_pdf.predicted_cost, baseline)
    errors = [
        (prediction / labeled_pdf.known_cost - 1).abs().median()
        for prediction in predictions
    ]
    assert (estimates_pdf.predicted_cost > 0).all() and errors[0] <= 0.9 * errors[1]
    reported_metrics = read_output_table(
        spark, output_dir, "cost_estimate_errors"
    ).first()
    assert list(reported_metrics) == pytest.approx(
        [len(labeled_pdf), *errors], rel=0.02
    )


def test_known_cost_does_not_leak_into_its_own_estimate(spark, sample_dir):
    tables = read_tables(spark, sample_dir, "ledger_lines", "unit_costs")
    products_df = materialize(unit_costs.product_prices(*tables))
    is_target_sku = col("sku") == products_df.dropna().first().sku
    perturbed_cost = col("known_cost") * when(is_target_sku, 100).otherwise(1)
    before, after = (
        values(unit_costs.estimate_costs(df).filter(is_target_sku), "predicted_cost")
        for df in (products_df, products_df.withColumn("known_cost", perturbed_cost))
    )
    assert before == after


@pytest.mark.parametrize(
    ("n_known", "estimate"), [(19, None), (20, pytest.approx(40, rel=0.001))]
)
def test_cost_imputation_requires_minimum_sample_size(
    spark, data_dir, n_known, estimate
):
    lines = [make_sale(1, sku, subject=None) for sku in range(30)]
    write_tables(
        data_dir,
        ledger_lines=lines,
        unit_costs=[make_unit_cost(sku, 40) for sku in range(n_known)],
    )
    actual = unit_costs.impute_unit_costs(spark, data_dir).collect()
    assert [row.predicted_cost for row in actual] == [estimate] * 30


def test_segment_clusters_are_compact_and_converged(spark, sample_dir, output_dir):
    segments_pdf = segments.sku_segments(spark, sample_dir, output_dir).toPandas()
    features = pd.concat(
        [np.log(segments_pdf[["units", "mean_price"]]), segments_pdf.return_rate],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments_pdf.segment).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        len(centroids)
        == read_output_table(spark, output_dir, "segment_centres").count()
        == 6
    )
    assert np.mean(squared_distances.argmin(axis=1) == segments_pdf.segment) >= 0.97
    assert (
        squared_distances[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.45 * (features**2).to_numpy().sum()
    )


def test_elasticity_uses_within_product_slope(spark, data_dir):
    """Doubling the price cuts units sold by 75% for two products with very different volumes."""
    lines = [
        make_sale(3, 1, 8, 100),
        make_sale(10, 1, 2, 200),
        make_sale(3, 2, 400, 500),
        make_sale(10, 2, 100, 1000),
    ]
    lines += [
        make_sale(3, 3, 5, 70),
        make_sale(3, 4, 1, subject="Hats"),
        make_sale(10, 4, 9, subject="Hats"),
    ]
    result_df = elasticity.price_elasticity(
        spark, write_tables(data_dir, ledger_lines=lines)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        ("Hats", 1, 2, None),
        ("Shirts", 2, 4, -2),
    ]


def test_identical_products_share_a_segment(spark, data_dir):
    write_tables(data_dir, ledger_lines=[make_sale(1, sku, 3, 0.1) for sku in range(9)])
    assert len(values(segments.sku_segments(spark, data_dir), "segment")) == 1


def test_ad_lift_recovers_simulated_effect_controlling_for_discounts(spark, data_dir):
    """Campaigns 1 and 2 are confounded by trend, weekends and discounts. Only 1 has an effect."""
    rng = np.random.default_rng(1)
    lines = []
    ad_stats = []
    true_lift = 0
    for sku in range(1, 81):
        campaign = 1 + sku % 2
        for day_number in range(1, 71):
            is_weekend = day(day_number).weekday() >= 5
            is_advertised = day_number > 30 and rng.random() < (
                0.8 if is_weekend else 0.3
            )
            price = 80 if rng.random() < (0.7 if is_advertised else 0.2) else 100
            baseline_units = (
                (3 + sku % 5)
                * (1.4 if is_weekend else 1)
                * 1.005**day_number
                * (price / 100) ** -1.5
            )
            lift_units = 0.5 * baseline_units if is_advertised and campaign == 1 else 0
            true_lift += lift_units
            lines.append(
                make_sale(
                    day_number,
                    sku,
                    int(rng.poisson(baseline_units + lift_units)),
                    price,
                )
            )
            if is_advertised:
                ad_stats.append(make_ad_stats(day_number, campaign, [{sku: 10}]))
    charges = [
        make_ad_charge(day_number, campaign)
        for day_number in range(1, 71)
        for campaign in (1, 2, 3, 4)
    ]
    unsold_sku_stats = make_ad_stats(1, 3, [{999: 10}])
    always_advertised_stats = [
        make_ad_stats(day_number, 4, [{998: 10}]) for day_number in range(1, 11)
    ]
    ad_stats += [unsold_sku_stats, *always_advertised_stats]
    lines += [make_sale(day_number, 998, 10) for day_number in range(1, 11)]
    write_tables(data_dir, ledger_lines=lines, ad_charges=charges, ad_stats=ad_stats)

    effective, ineffective, unsold, pooled = (
        ad_lift.ad_sales_lift(spark, data_dir).sort("advert_id").collect()
    )
    assert effective.lift_units == pytest.approx(true_lift, rel=0.1)
    assert (
        abs(ineffective.lift_units)
        < 2 * ineffective.lift_units_error
        < 0.15 * true_lift
    )
    assert (unsold.spend, unsold.measured_spend, unsold.lift_units) == (10, 0, 0)
    # Category-level ad lift is about 25%, which accounts for 20 of these 100 units.
    assert (
        pooled.lift_units == pytest.approx(20, abs=4) and pooled.lift_units_error > 35
    )
