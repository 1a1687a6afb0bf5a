import pytest

from outlay import NameMask
from outlay.audits.blocklists import find_blocklist_matches, count_excluded
from outlay.operators.cleaning import clean_staging
from outlay.operators.screening import BlockedNames
from outlay.operators.staging import ensure_columns, union_extracts
from outlay.queries import auditing, inputs
from outlay.schemas import CLEAN_COLUMNS, STAGING
from outlay.sources.typed_lists import blocklist_from_names
from tests.awkward import MARKER
from tests.compare import sort_rows, collect_rows


def make_supplier_lines(spark, *suppliers):
    return spark.createDataFrame(
        [{"supplier": s, "amount": "1"} for s in suppliers], STAGING
    )


def test_union_matches_columns_by_name_and_fills_missing_with_null(spark):
    reordered_df = spark.createDataFrame(
        [("5", "Elm", "x")] * 2, ["amount", "supplier", "unknown"]
    )
    staged_df = union_extracts([reordered_df, make_supplier_lines(spark, "Oak")])
    assert staged_df.schema == STAGING
    assert sort_rows(staged_df.select("supplier", "amount", "project_code")) == [
        ("Elm", "5", None),
        ("Elm", "5", None),
        ("Oak", "1", None),
    ]


def test_ensure_columns_preserves_existing_columns(spark):
    partial_df = spark.createDataFrame([("kept", "Elm")], ["other", "clean_supplier"])
    result_df = ensure_columns(ensure_columns(partial_df, CLEAN_COLUMNS), CLEAN_COLUMNS)
    assert collect_rows(result_df) == [("kept", "Elm", None, None, None, None, None)]


def test_drops_row_only_when_all_essential_columns_are_null(spark):
    rows = [
        {"description": "stray"},
        {"amount": "5"},
        {"entity": ""},
        {"source_file": "a.csv"},
    ]
    cleaned_df = clean_staging(spark.createDataFrame(rows, STAGING))
    assert sort_rows(cleaned_df.select("entity", "amount")) == [(None, "5"), ("", None)]


def test_cleaning_adds_declared_columns_and_is_idempotent(spark, awkward_dir):
    cleaned_df = inputs.read_cleaned(spark, awkward_dir)
    recleaned_df = clean_staging(cleaned_df)
    assert recleaned_df.schema.fields == STAGING.fields + CLEAN_COLUMNS.fields
    assert sort_rows(recleaned_df) == sort_rows(cleaned_df)


@pytest.mark.parametrize(
    ("mask", "expected"),
    [
        (NameMask(), ["WITHHELD", f" {MARKER}", " Private ", None]),
        (NameMask(lenient=True), ["WITHHELD", "WITHHELD", " Private ", None]),
        (
            NameMask("private", "X", lenient=True),
            [f"{MARKER.upper()} ", f" {MARKER}", "X", None],
        ),
    ],
)
def test_masks_supplier_names(spark, mask, expected):
    staged_df = make_supplier_lines(
        spark, f"{MARKER.upper()} ", f" {MARKER}", " Private ", None
    )
    assert [
        row.clean_supplier for row in clean_staging(staged_df, mask).collect()
    ] == expected


def test_xml_and_text_blocklists_use_different_matching_rules(spark):
    blocklist_df = blocklist_from_names(spark, ["ELM LTD", "ELM LTD", None])
    blocked_names = BlockedNames(xml=blocklist_df, typed=blocklist_df)
    expected = {
        " elm ltd ": "xml_list",
        "ELMLTD": "name_list",
        "ELM\tLTD": "name_list",
        "ELM\xa0LTD": "name_list",
        "ELM LTD.": "kept",
        None: "kept",
    }
    staged_df = make_supplier_lines(spark, *expected)
    assert sort_rows(
        blocked_names.with_outcome(staged_df).select("supplier", "outcome")
    ) == sort_rows(expected.items())
    assert sort_rows(blocked_names.exclude(staged_df).select("supplier")) == [
        (None,),
        ("ELM LTD.",),
    ]
    assert collect_rows(count_excluded(staged_df, blocked_names)) == [(1, 3, 2)]
    assert find_blocklist_matches(staged_df, blocklist_df).count() == 8
    assert find_blocklist_matches(
        blocked_names.exclude(staged_df), blocklist_df
    ).isEmpty()


def test_blocklists_match_raw_name_not_mask_token(spark):
    cleaned_df = clean_staging(make_supplier_lines(spark, MARKER))
    assert (
        BlockedNames(typed=blocklist_from_names(spark, ["WITHHELD"]))
        .exclude(cleaned_df)
        .count()
        == 1
    )
    assert (
        BlockedNames(typed=blocklist_from_names(spark, [MARKER]))
        .exclude(cleaned_df)
        .count()
        == 0
    )


def test_staging_preview_returns_fifty_cleaned_rows(spark, awkward_dir):
    preview_df = auditing.staging_preview(spark, awkward_dir)
    assert preview_df.count() == 50
    assert preview_df.exceptAll(
        inputs.read_cleaned(spark, awkward_dir).select(preview_df.columns)
    ).isEmpty()
