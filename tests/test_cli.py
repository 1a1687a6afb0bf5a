"""End-to-end CLI tests, from synthetic input files to exported reports."""

import os
from pathlib import Path

import pytest

from outlay import OutputFolder
from outlay.cli import main
from outlay.plans.deliveries import CURRENT_STAGING
from outlay.queries.catalog import discover_queries
from outlay.schemas import REQUIRED_COLUMNS
from tests.awkward import MARKER, csv_text
from tests.compare import sort_rows

pytestmark = pytest.mark.usefixtures("spark")


def write_extract(
    path: Path, payment_date: str, amounts: dict[str, int], **csv_options
) -> str:
    rows = [
        {
            "date_of_payment": payment_date,
            "supplier": supplier,
            "amount": f"£{amount:,}",
        }
        for supplier, amount in amounts.items()
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(csv_text(rows, **csv_options), encoding="utf-8")
    return str(path)


def test_initial_load_then_merge(spark, tmp_path, output, capsys):
    july = write_extract(
        tmp_path / "july.csv", "01-07-2015", {"Elm": 1000, "Oak & Ash": 900, MARKER: 70}
    )
    august = write_extract(
        tmp_path / "august.csv",
        "01-08-2015",
        {"ELM ": 500, "F ir": 9000, "Yew": 9000, "Pine": 5},
        columns=REQUIRED_COLUMNS,
    )
    xml_blocklist = tmp_path / "barred.xml"
    text_blocklist = tmp_path / "barred.txt"
    xml_blocklist.write_text(
        '<Suppliers><Supplier SupplierName="OAK & ASH"/></Suppliers>', "utf-8-sig"
    )
    text_blocklist.write_text("FIR\r\n\r\n", "utf-8-sig")
    options = ["--output", output, "--token", "PRIVATE", "--bar", "yew"]
    options += ["--xml-list", str(xml_blocklist), "--typed-list", str(text_blocklist)]

    assert main(["load", july, *options]) == 0
    assert main(["load", july, august, "--merge", *options]) == 0
    top_suppliers_df = OutputFolder(spark, output).table("top_suppliers_overall")
    assert sort_rows(top_suppliers_df) == [("Elm", 1500), ("PRIVATE", 70), ("Pine", 5)]

    assert main(["compact", output]) == 0
    assert main(["show", output, "barred_by_xml_list"]) == 0
    assert "Oak & Ash" in capsys.readouterr().out


def test_consecutive_closes_append_months_and_apply_correction(
    spark, empty_dir, tmp_path, output
):
    july = write_extract(tmp_path / "july.csv", "01-07-2015", {"Elm": 1000, "Oak": 900})
    august = write_extract(tmp_path / "august.csv", "01-08-2015", {"Elm": 5})
    corrected_july = write_extract(
        tmp_path / "again" / "july.csv", "01-07-2015", {"Elm": 100, "Oak": 900}
    )
    assert main(["close", empty_dir, july, "--output", output]) == 0
    second_close_args = [
        "close",
        empty_dir,
        august,
        "--corrected",
        corrected_july,
        "--bar",
        "Oak",
    ]
    assert main([*second_close_args, "--output", output]) == 0
    assert sort_rows(OutputFolder(spark, output).table("top_suppliers_overall")) == [
        ("Elm", 105)
    ]


def test_loaded_warehouse_can_be_purged_and_queried(spark, tmp_path, output, capsys):
    july = write_extract(
        tmp_path / "july.csv", "01-07-2015", {"Elm": 1000, "Oak": 900, "Yew": 21}
    )
    assert main(["load", july, "--output", output]) == 0
    assert main(["purge", output, "--bar", "ELM"]) == 0
    top_suppliers_df = OutputFolder(spark, output).table("top_suppliers_overall")
    assert sort_rows(top_suppliers_df) == [("Oak", 900), ("Yew", 21)]

    total_sql = (
        "SELECT sum(amount) FROM fact_invoice JOIN dim_supplier USING (supplier_key)"
    )
    for command in (["sql", output, total_sql], ["query", "spend_overview", output]):
        capsys.readouterr()
        assert main(command) == 0
        assert "|921.00" in capsys.readouterr().out


def test_corrections_refresh_reports(spark, tmp_path, output):
    def read_top_suppliers():
        return sort_rows(OutputFolder(spark, output).table("top_suppliers_overall"))

    july = write_extract(tmp_path / "july.csv", "01-07-2015", {"Elm": 1000, "Oak": 900})
    august = write_extract(tmp_path / "august.csv", "01-08-2015", {"Elm": 50})
    assert main(["load", july, august, "--output", output, "--bar", "oak"]) == 0
    write_extract(tmp_path / "august.csv", "01-08-2015", {"Elm": 5})
    assert main(["load", august, "--restate", "--output", output]) == 0
    assert read_top_suppliers() == [("Elm", 1005)]
    assert main(["reinstate", output]) == 0
    assert read_top_suppliers() == [("Elm", 1005), ("Oak", 900)]
    assert main(["withdraw", output, "august.csv", "juli.csv"]) == 1
    assert main(["withdraw", output, "july.csv"]) == 0
    assert read_top_suppliers() == [("Elm", 5)]


def test_load_fails_when_new_file_exceeds_max_failure_share(
    spark, tmp_path, output, capsys
):
    july = write_extract(tmp_path / "july.csv", "2015-07-01", {"Elm": 1, "Oak": 2})
    august = write_extract(tmp_path / "august.csv", "01-08-2015", {"Elm": 3})
    threshold_options = ["--merge", "--output", output, "--max-failure-share", "0.2"]
    assert main(["load", july, august, *threshold_options]) == 1
    assert "2 of the 2 lines of july.csv" in capsys.readouterr().err
    assert OutputFolder(spark, output).row_counts() == {}

    # Once loaded without the threshold, the file no longer blocks later loads.
    assert main(["load", july, "--output", output]) == 0
    assert main(["load", july, august, *threshold_options]) == 0


def test_load_fails_with_message_on_missing_file(tmp_path, output, capsys):
    assert main(["load", str(tmp_path / "absent.csv"), "--output", output]) == 1
    assert "absent.csv" in capsys.readouterr().err


def test_strict_load_fails_with_message_on_malformed_blocklist(
    tmp_path, output, capsys
):
    july = write_extract(tmp_path / "july.csv", "01-07-2015", {"Elm": 1})
    (tmp_path / "cut.xml").write_text("<Suppliers>")
    strict_options = ["--xml-list", str(tmp_path / "cut.xml"), "--fail-on-malformed"]
    assert main(["load", july, "--output", output, *strict_options]) == 1
    assert "1 malformed XML list" in capsys.readouterr().err


def test_dashboard_uses_latest_delivery_per_file_name(spark, tmp_path, output):
    inbox = tmp_path / "inbox"
    write_extract(
        inbox / "unusable.csv", "01-07-2015", {"Oak": 1}, columns=("supplier",)
    )
    for mtime, amount in ((2000, 20), (1000, 10)):
        path = write_extract(
            inbox / str(mtime) / "july.csv", "01-07-2015", {"Elm": amount}
        )
        os.utime(path, (mtime, mtime))
        assert main(["dashboard", str(inbox), "--output", output]) == 0
        folder = OutputFolder(spark, output)
        assert sort_rows(folder.table("spend_overview")) == [(20, 1, 1)]
        assert sort_rows(folder.table("quarantine").select("source_file")) == [
            ("unusable.csv",)
        ]


def test_merge_refreshes_dashboard(spark, tmp_path, output):
    write_extract(tmp_path / "inbox" / "july.csv", "01-07-2015", {"Elm": 20})
    august = write_extract(tmp_path / "august.csv", "01-08-2015", {"Oak": 5})
    assert main(["dashboard", str(tmp_path / "inbox"), "--output", output]) == 0
    assert main(["load", august, "--merge", "--output", output]) == 0
    assert sort_rows(OutputFolder(spark, output).table("spend_overview")) == [
        (25, 2, 2)
    ]


def test_watch_imports_each_delivery_once(spark, tmp_path, output, capsys):
    inbox = tmp_path / "inbox"
    for mtime, amount in ((1000, 10), (2000, 20)):
        path = write_extract(
            inbox / str(mtime) / "july 2015.csv", "01-07-2015", {"Elm": amount}
        )
        os.utime(path, (mtime, mtime))
        assert main(["watch", str(inbox), "--output", output]) == 0
        staged_df = OutputFolder(spark, output).table(CURRENT_STAGING)
        assert sort_rows(staged_df.select("source_file", "amount")) == [
            ("july 2015.csv", f"£{amount}")
        ]
    assert OutputFolder(spark, output).row_count("deliveries") == 2
    assert (
        main(["sql", output, "SELECT collect_list(amount) FROM current_staging"]) == 0
    )
    assert "[£20]" in capsys.readouterr().out


def test_query_publishes_result(spark, awkward_dir, output):
    assert (
        main(["query", "top_suppliers_overall", awkward_dir, "--output", output]) == 0
    )
    assert OutputFolder(spark, output).row_counts() == {"top_suppliers_overall": 3}


def test_query_accepts_only_its_own_settings(spark, awkward_dir, output, capsys):
    query_args = ["query", "top_suppliers_overall", awkward_dir, "--output", output]
    assert main([*query_args, "--set", "k=5"]) == 0
    assert OutputFolder(spark, output).row_counts() == {"top_suppliers_overall": 5}
    assert main([*query_args, "--set", "days=5"]) == 1
    assert "has no setting days" in capsys.readouterr().err


def test_exports_reports_for_month_range(spark, awkward_dir, output):
    assert (
        main(
            ["report", awkward_dir, "--output", output, "--months", "201305", "201312"]
        )
        == 0
    )
    months_df = (
        OutputFolder(spark, output)
        .table("top_suppliers_monthly")
        .select("year", "month_name")
    )
    assert set(sort_rows(months_df)) == {
        (2013, "May"),
        (2013, "July"),
        (2013, "December"),
    }


def test_list_shows_every_query_with_summary(capsys):
    assert main(["list"]) == 0
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert summaries.keys() == discover_queries().keys()


@pytest.mark.parametrize("name", discover_queries())
def test_every_query_has_summary_and_details(capsys, name):
    assert main(["list", name]) == 0
    summary, _, details = capsys.readouterr().out.strip().partition("\n\n")
    assert summary and details
