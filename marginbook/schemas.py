"""Schemas of the input tables and the profit report."""

MONEY_TYPE = "decimal(18,6)"
RATE_TYPE = "decimal(9,6)"
# A cost in a workbook may be far larger than any amount in the feeds.
COST_TYPE = "decimal(26,6)"
# Monetary sums keep a scale of 6 and use the maximum precision to avoid overflow.
AMOUNT_TYPE = "decimal(38,6)"

# Settlement line fields required in every saved response.
SETTLEMENT_FIELDS = {
    "date_from": "string",
    "currency_name": "string",
    "subject_name": "string",
    "nm_id": "string",
    "barcode": "string",
    "brand_name": "string",
    "ts_name": "string",
    "supplier_oper_name": "string",
    "quantity": "bigint",
    "delivery_amount": "bigint",
    "return_amount": "bigint",
    "retail_price_withdisc_rub": MONEY_TYPE,
    "retail_amount": MONEY_TYPE,
    "ppvz_for_pay": MONEY_TYPE,
    "delivery_rub": MONEY_TYPE,
    "penalty": MONEY_TYPE,
    "acceptance": MONEY_TYPE,
}

_DAY_KEY_SCHEMA = {"tenant": "string", "load_date": "date"}
_PRODUCT_SPEND_TYPE = f"struct<nm_id:bigint,spend:{MONEY_TYPE}>"

TABLE_SCHEMAS = {
    "tenants": {"tenant": "string", "tax_rate": RATE_TYPE, "vat_rate": RATE_TYPE},
    "ledger_lines": {
        "rrd_id": "bigint",
        **_DAY_KEY_SCHEMA,
        "landed_at": "timestamp_ntz",
        **SETTLEMENT_FIELDS,
        "rid": "bigint",
        "bonus_type_name": "string",
    },
    "catalog_pages": {
        "tenant": "string",
        "snapshot_date": "date",
        "cards": "array<struct<nm_id:bigint,subject_name:string>>",
    },
    "storage_fees": {
        **_DAY_KEY_SCHEMA,
        "nm_id": "bigint",
        "warehouse": "string",
        "warehouse_price": MONEY_TYPE,
    },
    "acceptance_fees": {**_DAY_KEY_SCHEMA, "nm_id": "bigint", "total": MONEY_TYPE},
    "ad_charges": {
        **_DAY_KEY_SCHEMA,
        "advert_id": "bigint",
        "upd_time": "timestamp_ntz",
        "payment_type": "string",
        "upd_sum": MONEY_TYPE,
    },
    "ad_stats": {
        **_DAY_KEY_SCHEMA,
        "advert_id": "bigint",
        "stat_days": f"array<struct<apps:array<struct<nms:array<{_PRODUCT_SPEND_TYPE}>>>>>",
    },
    "unit_costs": {"tenant": "string", "sku": "bigint", "unit_cost": MONEY_TYPE},
    "fetch_log": {
        "fetch_id": "bigint",
        **_DAY_KEY_SCHEMA,
        "feed": "string",
        "http_status": "int",
        "fetched_at": "timestamp_ntz",
    },
    "feed_payloads": {
        "payload_id": "bigint",
        **_DAY_KEY_SCHEMA,
        "feed": "string",
        "landed_at": "timestamp_ntz",
        "body": "string",
    },
    "cost_workbooks": {
        "tenant": "string",
        "file_name": "string",
        "uploaded_at": "timestamp_ntz",
        "content": "binary",
    },
    "report_lines": {"tenant": "string", "line_no": "bigint", "line_text": "string"},
}

# Identifies a tenant-day, the unit in which reports are computed, stored and overwritten.
DAY_KEY = ["tenant", "load_date"]
PRODUCT_KEY = ["tenant", "sku"]
REPORT_DIMENSIONS = ["report_date", "currency", "subject", "sku"]
REPORT_GRAIN = [*DAY_KEY, *REPORT_DIMENSIONS]

LEDGER_COUNTS = ["refused_qty", "delivered_qty", "sold_qty", "returned_qty"]
LEDGER_AMOUNTS = [
    "sales",
    "returns",
    "gross_realized",
    "realized",
    "payable",
    "logistics",
    "penalties",
    "acceptance",
]
LEDGER_MEASURES = [*LEDGER_COUNTS, *LEDGER_AMOUNTS]
REPORT_AMOUNTS = [
    *LEDGER_AMOUNTS,
    "storage",
    "ad_cost",
    "payout",
    "tax",
    "vat",
    "unit_cost",
    "cogs",
    "profit_before_vat",
    "profit_after_vat",
    "commission",
]


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
