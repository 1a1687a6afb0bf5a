"""Load supplier blocklists."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.errors import DataQualityError
from outlay.operators.screening import BlockedNames
from outlay.sources.output import Load
from outlay.sources.xml_lists import parse_entries_and_errors, shred_xml_blocklist

log = logging.getLogger(__name__)

XML_BLOCKLIST = "xml_blocklist"
MALFORMED_LISTS = "malformed_lists"


@dataclass(frozen=True)
class Blocklists:
    """Raw blocklist inputs: XML documents, manually entered names, or both.

    ``repair_xml`` is meant for hand-edited documents; disable it for valid XML. Malformed documents
    are reported and skipped, so their suppliers are not blocked. Set ``fail_on_malformed`` to fail
    the job instead.
    """

    xml_documents: DataFrame | None = None
    typed_names: DataFrame | None = None
    repair_xml: bool = True
    fail_on_malformed: bool = False

    def barred_names(self) -> BlockedNames:
        """Return the blocked names without writing tables or reporting errors."""
        if self.xml_documents is None:
            return BlockedNames(typed=self.typed_names)
        entries = shred_xml_blocklist(self.xml_documents, self.repair_xml)
        return BlockedNames(entries, self.typed_names)


def load_blocklists(load: Load, blocklists: Blocklists) -> BlockedNames:
    """Parse each XML list once, write its entries or errors, and return the blocked names."""
    load.forget(XML_BLOCKLIST, MALFORMED_LISTS)
    if blocklists.xml_documents is None:
        return blocklists.barred_names()
    outputs = load.route(
        parse_entries_and_errors(blocklists.xml_documents, blocklists.repair_xml),
        F.when(F.isnull("error_message"), XML_BLOCKLIST).otherwise(MALFORMED_LISTS),
        {
            XML_BLOCKLIST: ("list_id", "entry_number", "supplier_name"),
            MALFORMED_LISTS: ("list_id", "error_message"),
        },
    )
    counts = load.row_counts()
    log.info("Loaded %d entries from the XML lists", counts[XML_BLOCKLIST])
    if counts[MALFORMED_LISTS]:
        message = f"{counts[MALFORMED_LISTS]} malformed XML list(s), reported in"
        message = f"{message} {load.folders(MALFORMED_LISTS)[0]}"
        if blocklists.fail_on_malformed:
            raise DataQualityError(message)
        log.warning("Skipped %s", message)
    return BlockedNames(outputs[XML_BLOCKLIST], blocklists.typed_names)
