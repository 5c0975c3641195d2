"""Settlement lines: cleaning, classification and signed measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, upper, when

from marginbook.functions.dates import iso_date
from marginbook.functions.numbers import sum_columns, whole_number
from marginbook.schemas import LEDGER_MEASURES, REPORT_GRAIN

# Marketplace operation name for each class used in the report; all other names map to "other".
OPERATIONS = {
    "sale": "Продажа",
    "return": "Возврат",
    "compensation": "Добровольная компенсация при возврате",
    "logistics": "Логистика",
}

# A day's lines normally land the next night. Late-arriving lines miss that day's report.
LATE_AFTER_DAYS = 2

# Per-line SQL expression for each measure. The source reports returns as positive numbers.
_MEASURE_EXPRESSIONS = {
    "refused_qty": "return_amount",
    "delivered_qty": "delivery_amount",
    "sold_qty": "CASE op_class WHEN 'sale' THEN quantity WHEN 'return' THEN -quantity END",
    "returned_qty": "CASE op_class WHEN 'return' THEN quantity END",
    "sales": """CASE op_class WHEN 'sale' THEN quantity WHEN 'return' THEN -quantity END
                * retail_price_withdisc_rub""",
    "returns": "CASE op_class WHEN 'return' THEN -retail_amount END",
    "gross_realized": "CASE op_class WHEN 'sale' THEN retail_amount END",
    "realized": """CASE op_class WHEN 'sale' THEN retail_amount
                                 WHEN 'return' THEN -retail_amount END""",
    "payable": """CASE WHEN op_class IN ('sale', 'compensation') THEN ppvz_for_pay
                       WHEN op_class = 'return' THEN -ppvz_for_pay END""",
    "logistics": "CASE op_class WHEN 'logistics' THEN delivery_rub END",
    "penalties": "penalty",
    "acceptance": "acceptance",
}


def is_operation(*op_classes: str) -> Column:
    """Return whether a raw line is in one of the given classes. Supports predicate pushdown."""
    return col("supplier_oper_name").isin(
        *(OPERATIONS[op_class] for op_class in op_classes)
    )


def classify_operation(
    op_name: Column, names_by_class: dict[str, str] = OPERATIONS
) -> Column:
    """Map an operation name to its class by exact match, defaulting to "other"."""
    matches = [
        when(op_name == known_name, op_class)
        for op_class, known_name in names_by_class.items()
    ]
    return coalesce(*matches, lit("other"))


def is_late() -> Column:
    """Return whether a line arrived too late for the first report of its day."""
    return datediff(col("landed_at").cast("date"), "load_date") >= LATE_AFTER_DAYS


def add_line_measures(lines: DataFrame) -> DataFrame:
    """Add normalized dimensions, ``op_class`` and the twelve non-null measures to raw lines."""
    classified = lines.withColumns(
        {
            "report_date": coalesce(iso_date(col("date_from")), "load_date"),
            "currency": col("currency_name"),
            "subject": col("subject_name"),
            "sku": whole_number(col("nm_id")),
            "barcode": whole_number(col("barcode")),
            "brand": upper("brand_name"),
            "size_name": col("ts_name"),
            "op_class": classify_operation(col("supplier_oper_name")),
        }
    )
    return classified.withColumns(
        {
            name: expr(f"coalesce({sql}, 0)")
            for name, sql in _MEASURE_EXPRESSIONS.items()
        }
    )


def get_product_lines(lines: DataFrame, *op_classes: str) -> DataFrame:
    """Return lines of the given operation classes with a non-null SKU, with measures added."""
    return add_line_measures(lines.filter(is_operation(*op_classes))).filter(
        "sku IS NOT NULL"
    )


def get_priced_sales(lines: DataFrame) -> DataFrame:
    """Return product sale lines with a positive quantity and price, with measures added."""
    return get_product_lines(
        lines.filter("quantity > 0 AND retail_price_withdisc_rub > 0"), "sale"
    )


def aggregate_daily_measures(measures: DataFrame) -> DataFrame:
    """Sum line-level or partially aggregated measures to the report grain."""
    return measures.groupBy(*REPORT_GRAIN).agg(*sum_columns(*LEDGER_MEASURES))
