"""Builders for small input tables and shared test assertions. All values are synthetic."""

import io
import itertools
import json
import zipfile
from collections import Counter
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from marginbook import plain_sql
from marginbook.jobs import JOBS
from marginbook.operators.ledger import OPERATIONS
from marginbook.schemas import TABLE_SCHEMAS
from marginbook.sources.feeds import declared_schema, get_table_path
from marginbook.sources.store import OutputStore

_id_counter = itertools.count(1)


def day(day_number):
    """Return the date for a day number, where day 1 is 1 March 2025."""
    return date(2025, 3, 1) + timedelta(days=day_number - 1)


def night_after(day_number, **offset):
    return datetime.combine(day(day_number + 1), time(2)) + timedelta(**offset)


def make_tenant(name="a"):
    return {"tenant": name, "tax_rate": 0.06, "vat_rate": 0.05}


def line(on, sku, operation, tenant="a", subject="Shirts", **fields):
    return {
        "rrd_id": next(_id_counter),
        "tenant": tenant,
        "load_date": day(on),
        "landed_at": night_after(on),
        "date_from": day(on).isoformat(),
        "currency_name": "RUB",
        "subject_name": subject,
        "nm_id": None if sku is None else str(sku),
        "supplier_oper_name": OPERATIONS.get(operation, operation),
        **fields,
    }


def make_sale(on, sku, quantity=1, price=100, operation="sale", **fields):
    amounts = {
        "quantity": quantity,
        "retail_price_withdisc_rub": price,
        "retail_amount": price * quantity * 0.9,
        "ppvz_for_pay": price * quantity * 0.8,
    }
    return line(on, sku, operation, **{**amounts, **fields})


def fetch(on, status=200, feed="ledger", tenant="a", at=None):
    return {
        "fetch_id": next(_id_counter),
        "tenant": tenant,
        "load_date": day(on),
        "feed": feed,
        "http_status": status,
        "fetched_at": at or night_after(on),
    }


def make_catalog_page(*cards, on=1, tenant="a"):
    card_records = [
        card and {"nm_id": card[0], "subject_name": card[1]} for card in cards
    ]
    return {"tenant": tenant, "snapshot_date": day(on), "cards": card_records}


def make_storage_fee(on, sku, amount, tenant="a"):
    return {
        "tenant": tenant,
        "load_date": day(on),
        "nm_id": sku,
        "warehouse_price": amount,
    }


def make_ad_charge(on, campaign, amount=1, paid_by="Баланс", tenant="a", at=None):
    return {
        "tenant": tenant,
        "load_date": day(on),
        "advert_id": campaign,
        "upd_time": at,
        "payment_type": paid_by,
        "upd_sum": amount,
    }


def make_ad_stats(on, campaign, *days, tenant="a"):
    """Build an ad stats row. Each day is a list of apps, and each app maps SKU to spend."""

    def make_app_stats(spend_by_sku):
        return spend_by_sku and {
            "nms": [
                {"nm_id": sku, "spend": spend} for sku, spend in spend_by_sku.items()
            ]
        }

    stat_days = [
        {"apps": apps and [make_app_stats(spend_by_sku) for spend_by_sku in apps]}
        for apps in days
    ]
    return {
        "tenant": tenant,
        "load_date": day(on),
        "advert_id": campaign,
        "stat_days": stat_days,
    }


def make_unit_cost(sku, amount, tenant="a"):
    return {"tenant": tenant, "sku": sku, "unit_cost": amount}


def make_payload(feed, body, on=1, tenant="a", at=None):
    return {
        "payload_id": next(_id_counter),
        "tenant": tenant,
        "load_date": day(on),
        "feed": feed,
        "landed_at": at or night_after(on),
        "body": body if isinstance(body, str | None) else json.dumps(body, default=str),
    }


def make_report_row(on, sku=1, subject="Shirts"):
    return ";".join([day(on).isoformat(), "RUB", subject, str(sku), *["1"] * 22])


def xlsx(sheet_data, shared_strings=""):
    """Build an XLSX workbook whose first tab is sheet2.xml; sheet1.xml is an empty second tab."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f"""<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>
            <sheet name="Costs" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="a" Type="{rels_ns}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{rels_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/>
            </Relationships>""",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData>"
        "</worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_xlsx_text_row(*values):
    cells = (
        f'<c t="inlineStr"><is><t>{escape(str(value))}</t></is></c>' for value in values
    )
    return f"<row>{''.join(cells)}</row>"


def _coerce_decimals(value, data_type):
    """Recursively convert numbers to Decimal wherever the Arrow type is decimal."""
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value)).quantize(Decimal("0.000001"))
    if pa.types.is_list(data_type):
        return [_coerce_decimals(item, data_type.value_type) for item in value]
    if pa.types.is_struct(data_type):
        return {
            field.name: _coerce_decimals(value.get(field.name), field.type)
            for field in data_type
        }
    return value


def _write_parquet(path, name, table_rows):
    schema = to_arrow_schema(declared_schema(name))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    coerced_rows = [_coerce_decimals(row, pa.struct(schema)) for row in table_rows]
    pq.write_table(pa.Table.from_pylist(coerced_rows, schema), path)


def write_tables(data_dir, **tables):
    """Write the given input tables, and create any other missing input tables as empty."""
    for name in TABLE_SCHEMAS:
        if name in tables or not Path(get_table_path(data_dir, name)).exists():
            _write_parquet(get_table_path(data_dir, name), name, tables.get(name, []))
    return data_dir


def append_input_files(data_dir, **tables):
    """Append a Parquet file to each given input table. The tables must be stored as directories."""
    for name, table_rows in tables.items():
        _write_parquet(
            f"{get_table_path(data_dir, name)}/{next(_id_counter)}.parquet",
            name,
            table_rows,
        )


def values(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def multiset(*rows):
    return Counter(rows)


def read_output_table(spark, output_dir, name):
    return OutputStore(spark, output_dir).table(name).read()


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(get_table_path(data_dir, name))
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(name)
    return connection


def run_reference_sql(name, data_dir):
    return (
        connect_duckdb(data_dir).sql(plain_sql.render_statement(name)).to_arrow_table()
    )


def _to_sorted_rows(table):
    def sort_key(row):
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            f"{v + 0.0:.6g}" if isinstance(v, float) else repr(v) for v in floats_last
        ]

    return sorted((tuple(row.values()) for row in table.to_pylist()), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match, ignoring row order and floating-point rounding error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        approx_values = (
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == expected_row or actual_row == tuple(approx_values)


def assert_matches_sql(spark, job_name, data_dir, *args):
    """Run a job and assert that its result matches the reference SQL."""
    actual = JOBS[job_name](spark, data_dir, *args).toArrow()
    assert_same_rows(actual, run_reference_sql(job_name, data_dir))
    return actual


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
