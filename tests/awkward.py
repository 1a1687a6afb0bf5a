"""Small input tables sampled from a few edge-case values, so that ties and collisions are common.

All names, codes and corrupted text are synthetic.
"""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from outlay.functions.dates import MONTH_NAMES
from outlay.schemas import LINE_COLUMNS, REQUIRED_COLUMNS, TABLES

MARKER = "Personal Expense, Name Withheld"

SUPPLIERS = [
    *(
        "ELM LTD",
        "elm ltd ",
        " Elm Ltd",
        "ELMLTD",
        "ELM\tLTD",
        "ELM\xa0LTD",
        "ELM LTD.",
        "ELM LDT",
    ),
    *(
        "OAK & ASH",
        "oak & ash  ",
        " OAK & ASH",
        "OAK&ASH",
        "OAK &amp; ASH",
        "O'YEW – FIR",
    ),
    *(
        "CAFÉ ØST",
        "café øst",
        "CAFE OST",
        "𝔉ir",
        'Say "Pine", Inc\\',
        "Two\r\nLines",
        "#Hash",
    ),
    *(
        MARKER,
        MARKER.upper() + " ",
        " " + MARKER,
        "withheld",
        "",
        " ",
        "\t",
        None,
        "LONG " * 90,
    ),
    *(f"FIRM {letter}" for letter in "ABCDEFGHIJKL"),
]
TYPES = [
    "Rent",
    "RENT ",
    " Rent",
    'Grants "Open"',
    "Plant/Tools",
    "Café",
    "a\tb",
    "",
    " ",
    None,
]
AREAS = [
    *(
        "North",
        "north ",
        "North - Stores",
        "NORTH - Stores - Day",
        "North -  - X",
        " - Y",
        "Z - ",
    ),
    *(f"Unit {number}" for number in range(12)),
    *("", None),
]
DATES = [
    *(
        "03-07-2015",
        "3/7/2015",
        " 04.07.2015 ",
        "10-07-2015",
        "11/07-2015",
        "31-12-2015",
    ),
    *(
        "01-01-2016",
        "29-02-2016",
        "15-07-2016",
        "01-04-2013",
        "01-01-0001",
        "10-10-1582",
    ),
    *(
        "31-12-9999",
        "01-01-0000",
        "29-02-2015",
        "03-07-15",
        "2015-07-03",
        "03-07-2015\n",
        "",
        None,
    ),
]
AMOUNTS = [
    *(
        "£100.00",
        "100",
        '"100"',
        " 100. ",
        "-£100",
        "£1,234.50",
        "1.005",
        "-1.005",
        ".5",
        "+5.",
    ),
    *(
        "0",
        "-0.001",
        "1.234,56",
        "9999999999999999.994",
        "9999999999999999.995",
        "(12.00)",
    ),
    *("1e3", "12\n", "\t12", "١٢", ".", "-", "N/A", "", None),
]
FILES = [
    "a_2015-07.csv",
    "a_2015-12.csv",
    "A_2015-07.csv",
    "b_2015-13.csv",
    "notes.txt",
    "",
]
DELIVERED_FILES = [
    *(
        "a_2015-11.csv",
        "a_2016-02.csv",
        "A_2016-02.csv",
        "b_c_2016-01.csv",
        "b_c_2016-03.csv",
    ),
    *(
        "d_2016-02.csv",
        "d_2016-03.csv",
        "_2016-01.csv",
        "d_2061-01.csv",
        "e_2016-13.csv",
    ),
    *("office.csv", ""),
]

_CHOICES = {
    "department": ["Canals", "CANALS ", "Tides", "", None],
    "entity": ["Board", "board ", "Agency", None],
    "date_of_payment": DATES,
    "expense_type": TYPES,
    "expense_area": AREAS,
    "supplier": SUPPLIERS + ["BIG SUPPLIER"] * 20,
    "transaction_number": ["1", "01", "2", "3", "", None],
    "amount": AMOUNTS + ["£100.00"] * 15,
    "description": [
        "Toner",
        "Rail fares, first",
        'He said "no"',
        "a\nb",
        "a\r\n\r\nb",
        "",
        None,
    ],
    "supplier_type": ["Small", None],
    "project_code": ["P1", None],
    "expenditure_type": ["Running", None],
}


def random_payment_line(rng: random.Random) -> dict:
    if rng.random() < 0.03:
        return {"description": rng.choice(["stray cell", None])}
    line = {column: rng.choice(values) for column, values in _CHOICES.items()}
    district = rng.randrange(150)
    post_codes = [f"XA{district} 1AA", f"xa{district}1aa", *["N/A", "", None] * 5]
    line["supplier_post_code"] = rng.choice(post_codes)
    line["contract_number"] = rng.choice(["K1", "k 1", "K1", "K2", "N/A", None])
    return line


def _random_extract(rng: random.Random, size: int) -> list[dict]:
    lines = [random_payment_line(rng) for _ in range(size)]
    lines += rng.choices(lines, k=size // 8)
    return [{**line, "source_file": rng.choice(FILES)} for line in lines]


def _random_corrections(rng: random.Random) -> list[dict]:
    """Generate corrections: two updated files, one never loaded, and one redelivered blank."""
    files = [FILES[0], FILES[4], "late_2015-07.csv"]
    lines = [
        {**line, "source_file": rng.choice(files)} for line in _random_extract(rng, 150)
    ]
    new_members = {
        "supplier": "NEWCOMER",
        "expense_area": "South",
        "date_of_payment": "02-02-2016",
    }
    return [*lines, lines[0] | new_members, {"source_file": FILES[1]}]


def _random_delivery(rng: random.Random, delivery_id: int, lines: list[dict]) -> dict:
    columns = list(rng.choice([LINE_COLUMNS, LINE_COLUMNS, REQUIRED_COLUMNS]))
    columns = rng.choice(
        [columns] * 5 + [columns + ["notes"], columns + ["amount"], columns[1:]]
    )
    if rng.random() < 0.3:
        rng.shuffle(columns)
    format_header = rng.choice(
        [str.title, lambda name: name.upper().replace("_", " ") + " "]
    )
    records = [[format_header(column) for column in columns]]
    for line in rng.choices(lines, k=rng.choice([0, 5, 15, 30])):
        values = [line.get(column) for column in columns]
        records.append(
            rng.choice([values] * 12 + [values[1:], values + ["x"], [], [""]])
        )
    if rng.random() < 0.2:
        records.insert(0, rng.choice([[], ["Payments of the month"]]))

    line_end = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(records)
    content = buffer.getvalue().removesuffix(rng.choice(["", line_end]))
    encodings = [("utf-8", "UTF-8"), ("utf-8-sig", None), ("latin-1", "ISO-8859-1")] * 3
    mismatches = [
        ("latin-1", "UTF-8"),
        ("utf-8", "ISO-8859-1"),
        ("utf-8-sig", "ISO-8859-1"),
    ]
    actual_encoding, declared_encoding = rng.choice(encodings + mismatches)
    return {
        "delivery_id": delivery_id,
        "file_name": rng.choice(DELIVERED_FILES),
        "published_at": datetime(2017, 1, 1, tzinfo=UTC)
        + timedelta(hours=9 * rng.randrange(8)),
        "file_encoding": declared_encoding,
        "file_bytes": (
            content.encode(actual_encoding, "replace") if delivery_id % 20 else b""
        ),
    }


XML_LISTS = [
    '<Suppliers><Supplier SupplierName=" oak & ash"/><Supplier SupplierName="FIRM A"/></Suppliers>',
    '<?xml version="1.0"?>\n<Suppliers><Supplier SupplierName=“O\'YEW — FIR”/></Suppliers>\n',
    '<Suppliers><Supplier SupplierName="OAK &amp; ASH"/><Supplier SupplierName=" "/></Suppliers>',
    '<Suppliers><Supplier/><Supplier suppliername="FIRM B"/><Supplier SupplierName="FIRM\tA">'
    "<Note>twice</Note></Supplier></Suppliers>",
    '<Suppliers><Lifted><Supplier SupplierName="FIRM C"/></Lifted><supplier SupplierName="FIRM C"/>'
    '<!-- <Supplier SupplierName="FIRM C"/> --></Suppliers>',
    '<Payees><Supplier SupplierName="FIRM D"/></Payees>',
    '<Suppliers><Supplier SupplierName="FIRM E"/>',
    '<Suppliers><Supplier SupplierName="FIRM F"/></Suppliers> and more',
    "<Suppliers><Supplier SupplierName='FIRM G'/></Suppliers>",
    "<Suppliers/><Suppliers/>",
    "<Suppliers/>",
    "",
    None,
    '<Suppliers><Supplier SupplierName="FIRM H" Entity=" BOARD" ExpenseArea="north"/>'
    '<Supplier SupplierName="firm h" Entity="Nobody"/>'
    '<Supplier SupplierName="FIRM I" Entity="Agency"/>'
    '<Supplier SupplierName="FIRM J" ExpenseArea=""/></Suppliers>',
]
TEXT_BLOCKLIST = [
    "Elm Ltd",
    "ELM\xa0LTD",
    "Elm Ltd",
    "FIRM A",
    "CAFÉ OST",
    "Fir",
    "Unpaid",
    " ",
    None,
]


def make_dim_date_row(day: date) -> dict:
    return {
        "date_key": day.year * 10000 + day.month * 100 + day.day,
        "full_date": day,
        "cal_day": day.day,
        "cal_month": day.month,
        "month_name": MONTH_NAMES[day.month - 1],
        "cal_quarter": (day.month + 2) // 3,
        "cal_year": day.year,
    }


def _random_warehouse(rng: random.Random) -> dict[str, list[dict]]:
    offsets = (0, 1, 29, 30, 31, 120, 270, 276, 365, 366, 400, 640)
    tables = {
        "dim_date": [
            make_dim_date_row(date(2013, 4, 1) + timedelta(days)) for days in offsets
        ]
    }
    foreign_keys = {
        "date_key": [row["date_key"] for row in tables["dim_date"]] + [20121212, None]
    }
    for table, key_col, name_col, values in (
        ("dim_supplier", "supplier_key", "supplier_name", SUPPLIERS[:-6]),
        ("dim_expense_type", "expense_type_key", "expense_type", TYPES[:5] + TYPES[6:]),
        ("dim_expense_area", "expense_area_key", "expense_area", AREAS[:-4] + [""]),
    ):
        names = [value for value in values if value is not None]
        surrogate_keys = rng.sample(range(2**33, 2**33 + 100), len(names))
        tables[table] = [
            {key_col: key, name_col: name} for key, name in zip(surrogate_keys, names)
        ]
        # Leave one member unreferenced, and add an orphan foreign key just above the maximum.
        foreign_keys[key_col] = (
            surrogate_keys[:2] + surrogate_keys[3:] + [max(surrogate_keys) + 1, None]
        )
    amounts = [
        Decimal(text)
        for text in ("100", "100", "100", "-100", "50.5", "0.01", "0", "9000")
    ]
    tables["fact_invoice"] = [
        {key_col: rng.choice(values) for key_col, values in foreign_keys.items()}
        | {"amount": rng.choice([*amounts, None, None])}
        for _ in range(700)
    ]
    tables["fact_invoice"] += rng.choices(tables["fact_invoice"], k=60)
    return tables


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    delivered_lines = [random_payment_line(rng) for _ in range(60)]
    return {
        "payment_extracts": _random_extract(rng, 900),
        "payment_extracts_short": _random_extract(rng, 200),
        "extract_files": [
            _random_delivery(rng, i, delivered_lines) for i in range(1, 61)
        ],
        "blocklist_xml": [
            {"list_id": i, "xml_text": text} for i, text in enumerate(XML_LISTS)
        ],
        "blocklist_names": [{"supplier_name": name} for name in TEXT_BLOCKLIST],
        **_random_warehouse(rng),
        "corrected_extracts": _random_corrections(rng),
    }


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])), path)


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir``; omitted tables are written empty."""
    for table in TABLES:
        write_file(data_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(data_dir)


def csv_text(lines: list[dict], columns: tuple[str, ...] = LINE_COLUMNS) -> str:
    """Serialize lines as a well-formed CSV extract with the given columns."""
    buffer = io.StringIO()
    records = ([line.get(column) for column in columns] for line in lines)
    csv.writer(buffer).writerows([[column.title() for column in columns], *records])
    return buffer.getvalue()
