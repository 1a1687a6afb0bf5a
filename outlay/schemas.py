"""Explicit schemas for the input, staging and warehouse tables. Types are never inferred."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(18, 2)
SPEND = DecimalType(38, 2)

# The staging columns in published order, each with its declared length (None: no limit).
DECLARED_LENGTHS = {
    "department": 200,
    "entity": 200,
    "date_of_payment": 50,
    "expense_type": 200,
    "expense_area": 300,
    "supplier": 400,
    "transaction_number": 100,
    "amount": 50,
    "description": None,
    "supplier_post_code": 50,
    "supplier_type": 50,
    "contract_number": 100,
    "project_code": 100,
    "expenditure_type": 200,
    "source_file": 100,
}

STAGING_COLUMNS = tuple(DECLARED_LENGTHS)
# The columns of a source record, and the subset required in every layout.
LINE_COLUMNS = STAGING_COLUMNS[:14]
REQUIRED_COLUMNS = STAGING_COLUMNS[:12]


def _schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return _schema(**dict.fromkeys(names, StringType()))


STAGING = text_schema(STAGING_COLUMNS)

CLEAN_COLUMNS = _schema(
    clean_date=DateType(),
    clean_amount=AMOUNT,
    clean_supplier=StringType(),
    clean_dept=StringType(),
    clean_expense_type=StringType(),
    clean_expense_area=StringType(),
)

TABLES = {
    "payment_extracts": STAGING,
    "payment_extracts_short": text_schema((*REQUIRED_COLUMNS, "source_file")),
    "corrected_extracts": STAGING,
    "extract_files": _schema(
        delivery_id=LongType(),
        file_name=StringType(),
        published_at=TimestampType(),
        file_encoding=StringType(),
        file_bytes=BinaryType(),
    ),
    "blocklist_xml": _schema(list_id=LongType(), xml_text=StringType()),
    "blocklist_names": _schema(supplier_name=StringType()),
    "fact_invoice": _schema(
        date_key=LongType(),
        supplier_key=LongType(),
        expense_type_key=LongType(),
        expense_area_key=LongType(),
        amount=AMOUNT,
    ),
    "dim_date": _schema(
        date_key=LongType(),
        full_date=DateType(),
        cal_day=IntegerType(),
        cal_month=IntegerType(),
        month_name=StringType(),
        cal_quarter=IntegerType(),
        cal_year=IntegerType(),
    ),
    "dim_supplier": _schema(supplier_key=LongType(), supplier_name=StringType()),
    "dim_expense_type": _schema(expense_type_key=LongType(), expense_type=StringType()),
    "dim_expense_area": _schema(expense_area_key=LongType(), expense_area=StringType()),
}
