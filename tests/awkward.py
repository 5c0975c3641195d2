"""Synthetic tables that exercise the edge cases the schemas allow.

Keys have low cardinality, so collisions are frequent. Any value may be null, negative or use all
six decimal places. Rows are duplicated, and tenant names are awkward to use in file paths.
"""

import random
from datetime import timedelta
from decimal import Decimal

from tests import support

TENANTS = ["007", "Ёж & Co/%41 +x=y@z.json", "_hidden", "no rates"]
SKUS = [0, 1, 1, 1, 2, 2, 3, 4, -5, None]
SUBJECTS = ["Shirts", "Shirts", "Shirts", "shirts ", ' Sets "a"; b\\', "", "0", None]
OPERATIONS = [
    *["sale"] * 5,
    "return",
    "return",
    "logistics",
    "compensation",
    " продажа",
    None,
]
EDGE_CASE_DATES = [None, "2025-02-30", "1.3.2025", "1582-10-10", "9999-12-31"]
DAYS = range(20, 62)
LINE_AMOUNTS = (
    "retail_price_withdisc_rub",
    "retail_amount",
    "ppvz_for_pay",
    "delivery_rub",
    "penalty",
    "acceptance",
)


class _RandomDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def money(self):
        micros = self.randrange(-(10**8), 10 ** self.pick(9, 9, 9, 12))
        return self.pick(None, 0, 100, 100, *[Decimal(micros).scaleb(-6)] * 6)

    def owner(self):
        return {"on": self.choice(DAYS), "tenant": self.choice(TENANTS)}

    def some(self, count, make_row):
        rows = [make_row() for _ in range(count)]
        return rows + self.sample(rows, count // 10)

    def line(self):
        day_key, sku = self.owner(), self.choice(SKUS)
        if day_key["on"] > 45:
            sku = self.pick(sku, sku, 20, 21)
        report_date = support.day(
            day_key["on"] + self.pick(0, 0, 0, 0, 0, -1, -120, 40)
        )
        return support.line(
            **day_key,
            sku=(
                sku
                if sku is None
                else self.pick(sku, sku, f"{sku}.0", f" {sku}\t", f"{sku}.5")
            ),
            operation=self.choice(OPERATIONS),
            subject=self.choice(SUBJECTS),
            landed_at=support.night_after(
                day_key["on"], hours=self.pick(0, 0, 0, 21, 22, 100)
            ),
            date_from=self.pick(*[report_date.isoformat()] * 12, *EDGE_CASE_DATES),
            currency_name=self.pick("RUB", "RUB", "RUB", "RUB", "KZT", "", None),
            barcode=self.pick(
                None, "0", *(f"{(sku or 0) // 2 + 7}{suffix}" for suffix in ("0", "e1"))
            ),
            brand_name=self.pick("Straße", "STRASSE", "ёж", None),
            ts_name=self.pick("M", "m", None),
            quantity=self.pick(1, 1, 1, 2, 3, 0, -1, None),
            delivery_amount=self.pick(0, 1, None),
            return_amount=self.pick(0, 0, 1, None),
            rid=self.pick(None, 1, *range(2, 40)),
            bonus_type_name=self.pick(None, " ", "Акт  12\n№3", "акт 7 №44 "),
            **{name: self.money() for name in LINE_AMOUNTS},
        )

    def correction(self, line):
        corrected_at = line["landed_at"] + timedelta(days=self.pick(1, 9))
        return {
            **line,
            "landed_at": corrected_at,
            "ppvz_for_pay": self.money(),
            "rid": self.pick(1, 2),
        }

    def fetch(self):
        day_key = self.owner()
        return support.fetch(
            **day_key,
            status=self.pick(200, 204, 400, 429, 500, None),
            feed=self.pick("storage", "ads", "acceptance", "Ledger"),
            at=support.night_after(day_key["on"], minutes=self.randrange(0, 60, 5)),
        )

    def page(self):
        cards = [
            (self.choice(SKUS), self.choice(SUBJECTS))
            for _ in range(self.pick(0, 3, 6))
        ]
        return support.make_catalog_page(
            *cards, None, on=self.pick(1, 20, 40, 62), tenant=self.choice(TENANTS)
        )

    def storage_fee(self):
        sku = self.pick(*SKUS, *[99] * 12)
        fee = support.make_storage_fee(**self.owner(), sku=sku, amount=self.money())
        return {
            **fee,
            "warehouse": self.pick("North", "South", None),
            "total": self.money(),
        }

    def charge(self):
        day_key = self.owner()
        charged_at = support.night_after(day_key["on"], hours=self.randrange(24))
        return support.make_ad_charge(
            **day_key,
            campaign=self.pick(1, 2, None),
            amount=self.money(),
            paid_by=self.pick("Баланс", "Счёт", "Счет", None),
            at=self.pick(charged_at, charged_at - timedelta(microseconds=1), None),
        )

    def stats(self):
        def make_apps():
            spend_by_sku = {
                self.choice(SKUS): self.money() for _ in range(self.randrange(4))
            }
            return self.pick(
                None,
                [],
                [spend_by_sku],
                [spend_by_sku],
                [spend_by_sku, None, spend_by_sku],
            )

        day_key = self.owner()
        days = [make_apps() for _ in range(self.pick(0, 1, 1, 2))]
        return support.make_ad_stats(
            day_key["on"], self.pick(1, 2, None), *days, tenant=day_key["tenant"]
        )

    def payload(self):
        product = {"nmId": self.pick(1, "2", "", 1.5), "sum": self.money(), "SUM": 1}
        records_by_feed = {
            "ledger": [{**self.line(), "rrd_id": self.pick(None, *range(1, 9), 10**6)}],
            "storage": [
                {"nmId": self.choice(SKUS), "warehousePrice": self.money()},
                {},
            ],
            "acceptance": [{"NMID": 1, "total": self.money(), "promo": {"on": True}}],
            "ad_charges": [
                {"advertId": 1, "updTime": "2025-03-09T02:30:00.5+03:00", "updSum": 2}
            ],
            "ad_stats": [
                {"advertId": 1, "days": [None, {"apps": [{"nms": [None, product]}]}]}
            ],
            "catalog": {"cards": [{"nmID": self.choice(SKUS), "subjectName": "[new]"}]},
            "unknown": [{"any": [1]}],
        }
        feed = self.choice(list(records_by_feed))
        body = self.pick(
            *[records_by_feed[feed]] * 8,
            None,
            " ",
            "null",
            "[]",
            "{}",
            "[{",
            '["wait"]',
        )
        return support.make_payload(feed, body, **self.owner())
