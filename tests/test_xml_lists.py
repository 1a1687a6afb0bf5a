from xml.etree import ElementTree

import pytest

from outlay import Blocklists, OutputFolder, new_load
from outlay.errors import DataQualityError
from outlay.plans.blocklists import MALFORMED_LISTS, XML_BLOCKLIST, load_blocklists
from outlay.queries.auditing import xml_blocklist_validate
from outlay.queries.inputs_sql import XML_LISTS
from outlay.schemas import TABLES
from outlay.sources.xml_lists import shred_xml_blocklist
from tests.compare import assert_same_as_sql, sort_rows


def documents(spark, *xml_texts):
    return spark.createDataFrame(list(enumerate(xml_texts)), TABLES["blocklist_xml"])


def make_xml_list(*names):
    entries = "".join(f'<Supplier SupplierName="{name}"/>' for name in names)
    return f"<Suppliers>{entries}</Suppliers>"


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir", "empty_dir"])
def test_validation_matches_sql_and_element_tree(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    validation_df = xml_blocklist_validate(spark, data_dir)
    reference_sql = (
        f"SELECT * EXCLUDE (entries), len(entries) AS entry_count FROM {XML_LISTS}"
    )
    assert_same_as_sql(validation_df.drop("error_message"), reference_sql, data_dir)
    for row in validation_df.collect():
        if row.well_formed:
            assert row.error_message is None
            ElementTree.fromstring(row.repaired_text)
        else:
            assert row.error_message
            with pytest.raises(ElementTree.ParseError):
                ElementTree.fromstring(row.repaired_text or "")


def test_repair_treats_ampersands_as_literals(spark):
    xml_df = documents(
        spark, make_xml_list("OAK & ASH", "OAK &amp; ASH", " O'YEW – FIR\n")
    )
    assert sort_rows(shred_xml_blocklist(xml_df)) == [
        (0, 1, "OAK & ASH"),
        (0, 2, "OAK &amp; ASH"),
        (0, 3, " O'YEW - FIR "),
    ]


def test_valid_xml_parses_with_repair_disabled(spark):
    xml_df = documents(
        spark, "<Suppliers><Supplier SupplierName='OAK &amp; ASH'/></Suppliers>"
    )
    assert sort_rows(shred_xml_blocklist(xml_df)) == []
    assert sort_rows(shred_xml_blocklist(xml_df, repair=False)) == [(0, 1, "OAK & ASH")]


def test_encoding_declaration_does_not_corrupt_decoded_text(spark):
    declarations = (
        f'<?xml version="1.0" encoding="{encoding}"?>'
        for encoding in ("ISO-8859-1", "UTF-16")
    )
    xml_df = documents(
        spark, *(declaration + make_xml_list("CAFÉ") for declaration in declarations)
    )
    assert sort_rows(shred_xml_blocklist(xml_df)) == [(0, 1, "CAFÉ"), (1, 1, "CAFÉ")]


def test_reports_malformed_blocklists_and_loads_valid_ones(spark, output, caplog):
    xml_df = documents(spark, make_xml_list("ELM"), make_xml_list("OAK")[:-3], None)
    with new_load(spark, output) as load:
        load_blocklists(load, Blocklists(xml_df))
    folder = OutputFolder(spark, output)
    assert sort_rows(folder.table(XML_BLOCKLIST)) == [(0, 1, "ELM")]
    assert sort_rows(folder.table(MALFORMED_LISTS).select("list_id")) == [(1,), (2,)]
    assert "2 malformed" in caplog.text


def test_fail_on_malformed_aborts_load(spark, output):
    blocklists = Blocklists(
        documents(spark, make_xml_list("OAK")[:-3]), fail_on_malformed=True
    )
    with pytest.raises(DataQualityError), new_load(spark, output) as load:
        load_blocklists(load, blocklists)
    assert OutputFolder(spark, output).version == 0
