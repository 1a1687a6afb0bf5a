"""DuckDB SQL fragments shared by the reference queries.

They favor clarity and deliberately take a different approach from the Spark code, so the two
implementations cross-check each other.
"""

from outlay.schemas import LINE_COLUMNS, REQUIRED_COLUMNS

LINE_COLUMNS_SQL = ", ".join(LINE_COLUMNS)
WITHHELD_NAME_MARKER = "'personal expense, name withheld'"
PLACEHOLDER_NAME_KEYS = "('', 'personalexpense,namewithheld')"


def member(name: str) -> str:
    """Return SQL that lowercases a name and trims trailing spaces."""
    return f"lower(rtrim({name}, ' '))"


def lower_trim(name: str) -> str:
    """Return SQL that lowercases a name and trims leading and trailing spaces."""
    return f"lower(trim({name}, ' '))"


def normalized(name: str) -> str:
    """Return SQL that lowercases a name and removes spaces, tabs and non-breaking spaces."""
    return f"translate(lower({name}), ' ' || chr(9) || chr(160), '')"


def dimension_with_display_names(table: str, key: str, name: str) -> str:
    """Return a subquery that maps each dimension key to the display name used in reports."""
    display_name = f"min(rtrim({name}, ' ')) OVER (PARTITION BY {member(name)})"
    return f"(SELECT {key}, {display_name} AS {name} FROM {table})"


SUPPLIERS = dimension_with_display_names(
    "dim_supplier", "supplier_key", "supplier_name"
)
EXPENSE_TYPES = dimension_with_display_names(
    "dim_expense_type", "expense_type_key", "expense_type"
)
EXPENSE_AREAS = dimension_with_display_names(
    "dim_expense_area", "expense_area_key", "expense_area"
)

STAGED = "(FROM payment_extracts UNION ALL BY NAME FROM payment_extracts_short)"

CLEAN_DATE = """CASE
    WHEN regexp_full_match(date_of_payment, ' *[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4} *')
        AND NOT contains(date_of_payment, '0000')
    THEN try_strptime(translate(date_of_payment, '/. ', '--'), '%d-%m-%Y')::DATE END"""

_BARE_AMOUNT = """trim(translate(amount, '£,"', ''), ' ')"""
CLEAN_AMOUNT = f"""CASE
    WHEN regexp_full_match({_BARE_AMOUNT}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
    THEN try_cast(try_cast({_BARE_AMOUNT} AS DECIMAL(38, 2)) AS DECIMAL(18, 2)) END"""

IS_BLANK = "coalesce(department, entity, expense_type, supplier, amount) IS NULL"


def clean_lines_sql(lines: str) -> str:
    """Return a subquery that drops blank lines and adds the typed columns."""
    return f"""(
    SELECT *, {CLEAN_DATE} AS clean_date, {CLEAN_AMOUNT} AS clean_amount,
        if({member("supplier")} = {WITHHELD_NAME_MARKER}, 'WITHHELD', supplier) AS clean_supplier,
        department AS clean_dept, expense_type AS clean_expense_type,
        expense_area AS clean_expense_area
    FROM {lines} WHERE NOT ({IS_BLANK}))"""


CLEANED = clean_lines_sql(STAGED)

# Matches only the XML subset used by blocklists: a declaration, comments, elements and text.
_XML_TOKEN = r'^<\?xml [^>]*\?>|<!--(?:-?[^-])*-->|</\w+\s*>|<\w+(?:\s+\w+\s*=\s*"[^"<]*")*\s*/?>|[^<]+'
XML_LISTS = rf"""(
WITH repaired AS (
    SELECT list_id,
        replace(translate(replace(xml_text, '&', '&amp;'), '–—“”', '--""'), '''', '&apos;') AS xml
    FROM blocklist_xml),
tokens AS (
    SELECT list_id, unnest(found) AS token, generate_subscripts(found, 1) AS place
    FROM (SELECT list_id, regexp_extract_all(xml, '{_XML_TOKEN}') AS found FROM repaired)),
tags AS (
    SELECT *, regexp_extract(token, '^</?(\w+)', 1) AS element,
        regexp_matches(token, '^<\w') AS opens,
        token LIKE '</%' OR (opens AND token LIKE '%/>') AS closes
    FROM tokens),
nested AS (
    SELECT *, sum(opens::INT - closes::INT) OVER (PARTITION BY list_id ORDER BY place)
        + closes::INT AS depth
    FROM tags),
paired AS (
    SELECT *, last_value(if(opens, element, NULL) IGNORE NULLS)
        OVER (PARTITION BY list_id, depth ORDER BY place) AS last_opened
    FROM nested),
documents AS (
    SELECT list_id, sum(length(token)) AS covered,
        count_if(opens) = count_if(closes) AND count_if(opens AND depth = 1) = 1
            AND bool_and(NOT closes OR element IS NOT DISTINCT FROM last_opened)
            AND bool_and(depth > 0 OR regexp_matches(token, '^(<[?!]|\s*$)')) AS balanced,
        bool_or(depth = 1 AND element = 'Suppliers') AS is_list,
        list(token ORDER BY place) FILTER (opens AND depth = 2 AND element = 'Supplier') AS found
    FROM paired GROUP BY list_id)
SELECT list_id, xml AS repaired_text,
    coalesce(balanced AND covered = length(xml), false) AS well_formed,
    CASE WHEN well_formed THEN coalesce(if(is_list, found, NULL), []) END AS entries
FROM repaired LEFT JOIN documents USING (list_id))"""


def xml_attribute(tag: str, name: str) -> str:
    """Return SQL that extracts an attribute value from an opening tag, or null if absent."""
    raw_value = rf"""regexp_extract_all({tag}, '\s{name}\s*=\s*"([^"]*)"', 1)[1]"""
    return rf"""regexp_replace({raw_value}, '\r\n|[\t\r\n]', ' ', 'g')
        .replace('&apos;', '''').replace('&amp;', '&')"""


XML_ENTRIES = f"""(
SELECT list_id, generate_subscripts(entries, 1)::INT AS entry_number,
    {xml_attribute("unnest(entries)", "SupplierName")} AS supplier_name
FROM {XML_LISTS})"""


def on_xml_list(name: str) -> str:
    """Return a SQL predicate that checks whether a name is on an XML blocklist."""
    blocked_names = f"SELECT {lower_trim('x.supplier_name')} FROM {XML_ENTRIES} x"
    return f"coalesce({lower_trim(name)} IN ({blocked_names}), false)"


def on_typed_list(name: str) -> str:
    """Return a SQL predicate that checks whether a name is on the name blocklist."""
    blocked_names = f"SELECT {normalized('t.supplier_name')} FROM blocklist_names t"
    return f"coalesce({normalized(name)} IN ({blocked_names}), false)"


OUTCOME = f"""CASE WHEN {on_xml_list("supplier")} THEN 'xml_list'
    WHEN {on_typed_list("supplier")} THEN 'name_list' ELSE 'kept' END"""


def kept(lines: str) -> str:
    """Return a subquery that cleans the lines and excludes blocked suppliers."""
    return f"(FROM {clean_lines_sql(lines)} WHERE {OUTCOME} = 'kept')"


KEPT = kept(STAGED)

# Match hex-encoded UTF-8, in order: a complete character, a truncated sequence, or any byte.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}|ED[89].)"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F[123]{_UTF8_CONTINUATION_BYTE}|F48.)"
_UTF8_CHARACTER = f"[0-7].|(?:C[2-9A-F]|D.|{_UTF8_THREE_BYTE_PREFIX}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}){_UTF8_CONTINUATION_BYTE}"
_UTF8_SEQUENCE = f"{_UTF8_CHARACTER}|{_UTF8_THREE_BYTE_PREFIX}|{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION_BYTE})?|.."

_DECODED_TEXT = f"""CASE WHEN file_encoding = 'ISO-8859-1'
    THEN array_to_string([
        if(part < '8', decode(unhex(if(part < '8', part, ''))), chr(('0x' || part[:2])::INT))
        FOR part IN regexp_extract_all(hex(file_bytes), '(?:[0-7].)+|..')], '')
    ELSE array_to_string([
        decode(unhex(if(regexp_full_match(part, '(?:{_UTF8_CHARACTER})+'), part, 'EFBFBD')))
        FOR part IN regexp_extract_all(
            regexp_replace(hex(file_bytes), '^EFBBBF', ''), '(?:[0-7].)+|{_UTF8_SEQUENCE}')], '') END"""

CSV_RECORDS = rf"""(
WITH split AS (
    SELECT delivery_id,
        [line FOR line IN regexp_extract_all({_DECODED_TEXT}, '(?:[^"\n]|"[^"]*")+') IF line <> chr(13)]
            AS found
    FROM extract_files),
records AS (
    SELECT delivery_id, generate_subscripts(found, 1) AS place,
        regexp_replace(unnest(found), '\r$', '') AS record
    FROM split)
SELECT delivery_id, place,
    [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record || ',', '((?:[^",]|"[^"]*")*),', 1)] AS fields
FROM records)"""

CSV_HEADERS = f"""(
SELECT delivery_id, file_name, published_at,
    [replace({lower_trim("heading")}, ' ', '_') FOR heading IN coalesce(fields, [])] AS header,
    [name FOR name IN header IF list_contains({list(LINE_COLUMNS)}, name)] AS known,
    list_has_all(header, {list(REQUIRED_COLUMNS)}) AND len(known) = list_unique(known) AS accepted
FROM extract_files LEFT JOIN (FROM {CSV_RECORDS} WHERE place = 1) USING (delivery_id))"""

_COLUMNS_BY_HEADER = ", ".join(
    f"nullif(fields[list_position(header, '{c}')], '') AS {c}" for c in LINE_COLUMNS
)
IMPORTED = f"""(
SELECT delivery_id, {_COLUMNS_BY_HEADER}, file_name AS source_file
FROM {CSV_RECORDS} JOIN {CSV_HEADERS} USING (delivery_id)
WHERE accepted AND place > 1 AND len(fields) = len(header))"""

CURRENT_DELIVERIES = f"""(
SELECT file_name, delivery_id FROM {CSV_HEADERS} WHERE accepted
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY published_at DESC, delivery_id DESC) = 1
)"""

CURRENT_ROWS = f"(FROM {IMPORTED} SEMI JOIN {CURRENT_DELIVERIES} USING (delivery_id))"
