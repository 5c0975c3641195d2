"""Three days of synthetic data for one seller, small enough to verify every result by hand."""

from tests.support import (
    make_ad_charge,
    make_unit_cost,
    fetch,
    line,
    make_catalog_page,
    make_sale,
    make_ad_stats,
    make_storage_fee,
    make_tenant,
)

TABLES = dict(
    tenants=[make_tenant()],
    fetch_log=[
        *map(fetch, (1, 1, 3)),
        fetch(2, 204),
        fetch(4, 500),
        fetch(1, tenant="b"),
    ],
    ledger_lines=[
        make_sale(1, 101, 3, 1000),
        make_sale(1, 101, 1, 1000, "return"),
        line(1, 101, "logistics", delivery_rub=150, delivery_amount=3, return_amount=1),
        make_sale(1, 102, 1, 500, "return", subject="Shoes"),
        line(1, 102, "compensation", subject="Shoes", quantity=1, ppvz_for_pay=100),
        line(
            1, 102, "Штраф", subject="Shoes", ppvz_for_pay=77, penalty=50, acceptance=20
        ),
        make_sale(3, 101, 1, 1000, subject="Tops"),
        make_sale(4, 101),
        make_sale(1, 101, tenant="b"),
    ],
    catalog_pages=[
        make_catalog_page((101, "Shirts"), (102, "Shoes"), (103, "Hats"), (103, "Hats"))
    ],
    unit_costs=[
        *(make_unit_cost(101, c) for c in (300, 500, None)),
        make_unit_cost(102, 1000),
        make_unit_cost(999, 50),
    ],
    storage_fees=[
        *(
            make_storage_fee(day_number, 101, amount)
            for day_number, amount in [(1, 4), (1, 6), (2, 5), (3, 10)]
        ),
        *(make_storage_fee(day_number, 104, 7) for day_number in (1, 2)),
    ],
    ad_charges=[
        make_ad_charge(1, 1, 200),
        make_ad_charge(1, 1, 40, "Бонусы"),
        make_ad_charge(1, 2, 70),
        make_ad_charge(2, 1),
    ],
    ad_stats=[
        make_ad_stats(1, 1, [{101: 100, 102: 50}, {101: 90}], [{101: 999}]),
        make_ad_stats(1, 2, [{103: 60}]),
        make_ad_stats(1, 3, [{101: 500}]),
        make_ad_stats(2, 1, [{101: 80}]),
    ],
)
