"""Audit queries for extracts, blocklists, supplier names, payments and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from outlay.audits import blocklists, extracts, payments, repairs, suppliers, warehouse
from outlay.queries import inputs
from outlay.sources.tables import read_table
from outlay.sources.xml_lists import (
    parse_scoped_entries,
    shred_xml_blocklist,
    validate_xml,
)


def blank_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank rows in staging, before and after cleaning.

    Returns a single row. ``empty_rows_left`` should be 0; any other value means that cleaning
    failed to drop a completely empty row.
    """
    return extracts.count_blank_rows(inputs.read_staged(spark, data_dir))


def rejected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows whose payment date cannot be parsed.

    One row per failure, with the source file and raw date for the publisher to correct. These rows
    are loaded but excluded from monthly reports.
    """
    return extracts.find_invalid_dates(inputs.read_cleaned(spark, data_dir))


def rejected_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows whose amount cannot be parsed.

    One row per failure, with the source file and raw amount for the publisher to correct. These
    rows are included in payment counts but not in totals.
    """
    return extracts.find_invalid_amounts(inputs.read_cleaned(spark, data_dir))


def date_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose repairs for unparsed dates that match a known alternative format.

    One row per repairable record, with the matching ``rule``: timestamp, spreadsheet serial number,
    year-first, month-first and so on. No data is changed until the publisher confirms.
    """
    return repairs.propose_date_repairs(inputs.read_cleaned(spark, data_dir))


def amount_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose repairs for amounts that a load would fail to parse or parse incorrectly.

    One row per repairable record, with the matching ``rule``. Parentheses and ``CR`` indicate a
    credit. For ``1.234,50``, the proposed 1234.50 is shown alongside the 1.23 a load would produce.
    """
    return repairs.propose_amount_repairs(inputs.read_cleaned(spark, data_dir))


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview 50 cleaned rows alongside their raw values.

    Takes arbitrary rows to avoid a full scan. Useful for spot-checking how a new source is parsed.
    """
    return extracts.preview(inputs.read_cleaned(spark, data_dir))


def withheld_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which variants of the withheld-name marker a load leaves unmasked.

    One row per raw supplier name, with its row count. ``missed_by_final_rule`` flags markers with
    leading spaces, which are only masked with ``--lenient-mask``.
    """
    return extracts.find_masked_names(inputs.read_staged(spark, data_dir))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column and count values that exceed its declared length.

    One row per column, with null, blank and distinct counts. Oversized values are loaded without
    truncation, but would not fit in a database that enforces the declared lengths.
    """
    return extracts.profile_columns(inputs.read_staged(spark, data_dir))


def extract_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid values, missing suppliers and out-of-period rows in each extract.

    One row per source file, to identify publishers that need follow-up. Late and future-dated rows
    are counted only if the file name ends in its month, as in ``canals_2015-07.csv``.
    """
    return extracts.summarize_quality_by_file(inputs.read_cleaned(spark, data_dir))


def repeated_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payment rows and the excess spend they add.

    One row per group of records that match on every column except the source file. Loads do not
    deduplicate, so ``excess_amount`` shows how much reports may be overstated.
    """
    return extracts.find_duplicate_lines(inputs.read_cleaned(spark, data_dir))


def xml_blocklist_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each XML blocklist and report its repaired text, parse status and entry count.

    One row per blocklist, with any parser error. Run this after editing a blocklist: loads skip
    malformed lists, leaving their suppliers unblocked.
    """
    results = validate_xml(read_table(spark, data_dir, "blocklist_xml"))
    return results.select(
        "list_id", "repaired_text", "well_formed", "entry_count", "error_message"
    )


def xml_blocklist_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 50 XML blocklist entries to verify that they parsed correctly.

    One row per entry, in blocklist order, with the supplier name after XML repair.
    """
    entries = shred_xml_blocklist(read_table(spark, data_dir, "blocklist_xml"))
    return entries.orderBy("list_id", "entry_number").limit(50)


def count_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries in the XML blocklists and the name blocklist.

    Returns a single row. Duplicates and entries without a name are included, so the counts can be
    reconciled manually against the source lists.
    """
    return blocklists.count_entries(inputs.barred_names(spark, data_dir))


def count_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each blocklist pass would remove, as a dry run of screening.

    Returns a single row. Rows that match both blocklist types are attributed to the XML
    blocklists, which take precedence.
    """
    blocked = inputs.barred_names(spark, data_dir)
    return blocklists.count_excluded(inputs.read_cleaned(spark, data_dir), blocked)


def find_listed_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers in the extracts that appear on the name blocklist.

    One row per matched supplier, as spelled in the extracts. Matching ignores only case and
    trailing spaces, so it is stricter than the matching used by the purge.
    """
    names = read_table(spark, data_dir, "blocklist_names")
    return blocklists.filter_suppliers_by_name(
        inputs.read_staged(spark, data_dir), names
    )


def blocklist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to every matching entry on the name blocklist.

    One row per match, with both raw names as an audit trail for a purge. A supplier that is listed
    twice produces two rows per payment.
    """
    names = read_table(spark, data_dir, "blocklist_names")
    return blocklists.find_blocklist_matches(inputs.read_staged(spark, data_dir), names)


def blocklist_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match suppliers to the name blocklist to catch typos and punctuation differences.

    One row per unlisted supplier and blocklist entry whose normalized names are within an edit
    distance of 2. The search is exhaustive.
    """
    names = read_table(spark, data_dir, "blocklist_names")
    return blocklists.find_fuzzy_matches(inputs.read_staged(spark, data_dir), names)


def blocklist_address_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suppliers transitively linked to a blocked supplier by shared post codes.

    One row per linked name, with the nearest blocked name and its distance in ``hops`` (0 for
    blocked names). Helps identify successor companies operating from the same address.
    """
    names = read_table(spark, data_dir, "blocklist_names")
    return suppliers.find_address_links(inputs.read_staged(spark, data_dir), names)


def blocklist_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the suppliers on the XML blocklists with those on the name blocklist.

    One row per normalized name in either source, with its entry count in each, so that maintainers
    can reconcile the lists.
    """
    return blocklists.compare_blocklists(inputs.barred_names(spark, data_dir))


def blocked_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend by blocked supplier.

    One row per normalized name, with its first and last payment dates. These payments were made
    but are excluded from the reports.
    """
    blocked = inputs.barred_names(spark, data_dir)
    return blocklists.summarize_blocked_spend(
        inputs.read_staged(spark, data_dir), blocked
    )


def blocklist_scope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much spend excluded by the XML blocklists falls outside their entries' scope.

    One row per blocked name and ``scope``: ``listed_area``, ``listed_entity`` or ``elsewhere``.
    Screening matches on name only, so an entry for one unit also excludes spend in all the others.
    """
    entries = parse_scoped_entries(read_table(spark, data_dir, "blocklist_xml"))
    return blocklists.summarize_spend_by_scope(
        inputs.read_cleaned(spark, data_dir), entries
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source file's rows by outcome: blank, blocked or loaded.

    One row per source file and outcome, with row count and spend. The counts sum to the extract
    row count, and the ``kept`` counts sum to a load's fact count.
    """
    blocked = inputs.barred_names(spark, data_dir)
    return blocklists.reconcile_load(inputs.read_staged(spark, data_dir), blocked)


def distinct_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw supplier names that pass screening, in alphabetical order.

    One row per name, numbered from 1. Intended for manual review to find suppliers that should
    have been blocked.
    """
    blocked = inputs.barred_names(spark, data_dir)
    return suppliers.list_distinct_suppliers(
        inputs.read_staged(spark, data_dir), blocked
    )


def supplier_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier names with whitespace variants and propose a canonical spelling for each.

    One row per normalized name that would create multiple supplier dimension members. The most
    frequent spelling is proposed.
    """
    return suppliers.find_spelling_variants(inputs.read_staged(spark, data_dir))


def supplier_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled and renamed suppliers by shared addresses and contracts.

    One row per normalized name, with its cluster's key (the minimum name) and size. Clusters are
    connected components in which names are linked if they share both a post code and a contract.
    """
    return suppliers.cluster_supplier_names(inputs.read_staged(spark, data_dir))


def firm_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by firm across all of its supplier names.

    One row per cluster from ``supplier_identity_clusters``, before screening. A firm whose spend is
    only partly blocked is still being loaded under another name.
    """
    clusters = suppliers.cluster_supplier_names(inputs.read_staged(spark, data_dir))
    return suppliers.summarize_firm_spend(
        inputs.read_cleaned(spark, data_dir),
        inputs.barred_names(spark, data_dir),
        clusters.selectExpr("name_key", "cluster_key AS firm_key"),
    )


def suspected_double_payments(
    spark: SparkSession, data_dir: str, *, days: int = 7
) -> DataFrame:
    """Flag suspected duplicate payments: same supplier and amount, different transaction number.

    One row per flagged payment, with the number of matches that day or in the preceding ``days``
    days (default 7). Records that were only published twice and withheld names are not flagged.
    """
    return payments.find_suspected_duplicate_payments(
        inputs.read_cleaned(spark, data_dir), days
    )


def credit_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each credit to the latest payment that it could reverse.

    One row per credit with a date and supplier key. The matched payment has the same key and the
    opposite amount; ``payment_date`` is null for unmatched credits.
    """
    return payments.match_credits(inputs.warehouse(spark, data_dir))


def payment_outliers(
    spark: SparkSession, data_dir: str, *, spreads: int = 3
) -> DataFrame:
    """Find payments that are high outliers for their expense type.

    One row per payment more than ``spreads`` interquartile ranges (default 3) above its type's
    upper quartile, which catches misplaced decimal points. The quartiles are exact.
    """
    return payments.find_payment_outliers(
        inputs.warehouse(spark, data_dir).facts, spreads
    )


def audit_sample(
    spark: SparkSession, data_dir: str, *, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of payments (default 1%), stratified by expense area.

    One row per sampled fact. Sample sizes are rounded up so that every area is represented. The
    same files and seed produce the same sample on any cluster.
    """
    return payments.draw_audit_sample(
        inputs.warehouse(spark, data_dir).facts, one_in, seed
    )


def warehouse_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored dimension keys and the referential integrity of the fact table.

    One row per dimension, counting violations of constraints that a database would enforce but
    Parquet does not. Violations do not fail the job.
    """
    return warehouse.check_keys(inputs.warehouse(spark, data_dir))


def split_purchases(
    spark: SparkSession, data_dir: str, *, approval_limit: int = 5000
) -> DataFrame:
    """Flag purchases that appear to be split to stay under an approval limit.

    One row per entity, supplier and day where transactions individually below ``approval_limit``
    (default 5,000 pounds) sum to at least that limit.
    """
    return payments.find_split_purchases(
        inputs.read_cleaned(spark, data_dir), approval_limit
    )


def leading_digit_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the leading digits of each expense area's amounts against Benford's law.

    One row per area. Fabricated amounts, or amounts set just below a limit, skew the distribution.
    The deviation is unreliable for areas with fewer than a few hundred payments.
    """
    return payments.leading_digit_screen(inputs.warehouse(spark, data_dir))


def supplier_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each supplier's post code history.

    One row per normalized name and post code, with first and last payment dates and whether it
    replaced or overlapped earlier post codes. A new address can indicate payment diversion.
    """
    return suppliers.build_address_history(inputs.read_cleaned(spark, data_dir))
