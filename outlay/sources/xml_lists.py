"""Hand-edited XML lists of barred suppliers: ``<Suppliers><Supplier SupplierName="…"/>…``.

Spark's ``from_xml`` accepts text after the root and ignores the case of names, and ``xpath``
fails the job on a broken document. Each list therefore goes through a strict XML parser, in Arrow
batches. This is the only Python that the spend jobs run on executors.
"""

from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Replacements, applied in order: ampersand, en and em dash, curly double quotes, apostrophe.
XML_REPAIRS = (
    ("&", "&amp;"),
    ("–", "-"),
    ("—", "-"),
    ("“", '"'),
    ("”", '"'),
    ("'", "&apos;"),
)

# Element path of a blocklist entry, and the mapping from output column to XML attribute.
ENTRY_PATH = ["Suppliers", "Supplier"]
ATTRIBUTES = {
    "supplier_name": "SupplierName",
    "entity": "Entity",
    "expense_area": "ExpenseArea",
}


def read_xml_lists(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each UTF-8 file as one document, using its path as ``list_id``."""
    files_df = spark.read.text(paths, wholetext=True)
    return files_df.selectExpr("_metadata.file_path AS list_id", "value AS xml_text")


def sanitize_xml(text: Column | str) -> Column:
    """Escape or normalize characters introduced by word processors and manual edits.

    Every ``&`` is escaped, including those in existing entities, so skip this for valid XML.
    """
    for search, replacement in XML_REPAIRS:
        text = F.replace(text, F.lit(search), F.lit(replacement))
    return text


def _parse(text_col: str) -> Column:
    """Parse each document into a struct of ``entries`` and ``error_message``, one of them null.

    The functions are nested so that they are pickled by value and executors don't need this
    package installed.
    """

    def parse_document(document: str | None) -> dict:
        if document is None:
            return {"error_message": "no document"}
        entries, element_stack = [], []

        def handle_start_element(element: str, attributes: dict[str, str]) -> None:
            element_stack.append(element)
            if element_stack == ENTRY_PATH:
                entries.append(tuple(map(attributes.get, ATTRIBUTES.values())))

        parser = expat.ParserCreate()
        parser.StartElementHandler = handle_start_element
        parser.EndElementHandler = lambda element: element_stack.pop()
        try:
            parser.Parse(document, True)
        except expat.ExpatError as error:
            return {"error_message": str(error)}
        return {"entries": entries}

    entry_type = pa.struct(dict.fromkeys(ATTRIBUTES, pa.string()))
    result_type = pa.struct(
        {"entries": pa.list_(entry_type), "error_message": pa.string()}
    )

    @F.arrow_udf(from_arrow_type(result_type))
    def parse_documents(documents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_document(doc) for doc in documents.to_pylist()], result_type
        )

    # Keeps the optimizer from inlining the UDF into filters, which would parse everything twice.
    return parse_documents.asNondeterministic()(text_col)


def validate_xml(documents_df: DataFrame, repair: bool = True) -> DataFrame:
    """Return one row per blocklist with its repaired text, parse status, and entries or error."""
    text = sanitize_xml("xml_text") if repair else F.col("xml_text")
    parsed_df = (
        documents_df.select("list_id", text.alias("repaired_text"))
        .withColumn("parsed", _parse("repaired_text"))
        .select("list_id", "repaired_text", "parsed.*")
    )
    return parsed_df.withColumns(
        {
            "well_formed": F.col("error_message").isNull(),
            "supplier_names": F.col("entries.supplier_name"),
            "entry_count": F.array_size("entries").cast("bigint"),
        }
    )


def parse_entries_and_errors(documents_df: DataFrame, repair: bool = True) -> DataFrame:
    """Return one row per entry of a well-formed blocklist and one error row per malformed one."""
    entries_df = validate_xml(documents_df, repair).select(
        "list_id",
        F.posexplode_outer("supplier_names").alias("entry_number", "supplier_name"),
        "error_message",
    )
    return entries_df.withColumn("entry_number", F.col("entry_number") + 1).where(
        F.col("entry_number").isNotNull() | F.col("error_message").isNotNull()
    )


def shred_xml_blocklist(documents_df: DataFrame, repair: bool = True) -> DataFrame:
    """Flatten well-formed blocklists into ``list_id``, ``entry_number`` and ``supplier_name``."""
    parsed_df = parse_entries_and_errors(documents_df, repair)
    return parsed_df.where(F.col("error_message").isNull()).drop("error_message")


def parse_scoped_entries(documents_df: DataFrame, repair: bool = True) -> DataFrame:
    """Return each entry's ``supplier_name`` with its ``entity`` and ``expense_area`` scope."""
    return validate_xml(documents_df, repair).select(F.inline("entries"))
