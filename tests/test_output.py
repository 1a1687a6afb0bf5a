import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from outlay import OutputFolder, new_load
from outlay.errors import ConfigurationError, OutputFolderError
from outlay.plans.maintenance import compact, delete_rows, compact_small_folders
from outlay.session import session_settings, run_concurrently
from outlay.sources.formats import CSV
from outlay.sources.output import Load
from outlay.sources.scratch import materialize_with_count, shared_folder
from tests.compare import sort_rows


def ids(spark, output):
    return sorted(
        row.id for row in OutputFolder(spark, output).table("numbers").collect()
    )


def test_load_is_not_visible_until_published(spark, output):
    with new_load(spark, output) as load:
        load.replace("numbers", spark.range(2))
    with new_load(spark, output) as load:
        load.append("numbers", spark.range(2, 3))
        assert load.table("numbers").count() == 3
        assert ids(spark, output) == [0, 1]
    assert ids(spark, output) == [0, 1, 2]
    assert OutputFolder(spark, output).row_counts() == {"numbers": 3}


def test_replace_leaves_existing_files_unchanged(spark, output):
    with new_load(spark, output) as load:
        original_df = load.replace("numbers", spark.range(3))
    (Path(output) / "numbers" / "notes.txt").write_text("somebody else's file")
    files = {
        path: path.read_bytes() for path in Path(output).rglob("*") if path.is_file()
    }
    with new_load(spark, output) as load:
        load.replace("numbers", load.table("numbers").filter("id > 1"))
    assert ids(spark, output) == [2]
    assert original_df.count() == 3
    assert all(path.read_bytes() == content for path, content in files.items())


def test_only_first_of_two_concurrent_loads_is_published(spark, output):
    first = Load(spark, output)
    second = Load(spark, output)
    first.replace("numbers", spark.range(1))
    second.replace("numbers", spark.range(5))
    first.publish()
    with pytest.raises(OutputFolderError, match="another job"):
        second.publish()
    assert ids(spark, output) == [0]


def test_append_rejects_schema_mismatch(spark, output):
    load = Load(spark, output)
    load.append("numbers", spark.range(1))
    with pytest.raises(OutputFolderError, match="cannot append"):
        load.append("numbers", spark.range(1).toDF("other"))
    with pytest.raises(OutputFolderError, match="no published table"):
        load.table("letters")


def test_route_writes_matching_tables_and_leaves_others_empty(spark, output):
    df = spark.range(5).withColumn("twice", F.col("id") * 2)
    tables = {"small": ["id"], "large": ["id", "twice"], "unused": ["twice"]}
    with new_load(spark, output) as load:
        load.route(df, F.when(F.col("id") < 4, "small").otherwise("large"), tables)
    folder = OutputFolder(spark, output)
    assert [sort_rows(folder.table(name)) for name in tables] == [
        [(0,), (1,), (2,), (3,)],
        [(4, 8)],
        [],
    ]


def test_only_replaced_and_unpublished_folders_count_as_unused(spark, output):
    with new_load(spark, output) as first:
        first.replace("numbers", spark.range(1))
        first.route(
            spark.range(1), F.lit("filled"), {"empty": ["id"], "filled": ["id"]}
        )
    with new_load(spark, output) as second:
        second.replace("numbers", spark.range(2))
    unpublished = Load(spark, output)
    unpublished.replace("numbers", spark.range(3))
    expected = first.folders("numbers") + unpublished.folders("numbers")
    assert OutputFolder(spark, output).unused_folders() == expected


def test_compaction_preserves_rows_and_partitions(spark, output):
    for start in (0, 4, 8):
        with new_load(spark, output) as load:
            df = spark.range(start, start + 4).withColumn("odd", F.col("id") % 2)
            load.append("numbers", df, partition_by="odd")
    with new_load(spark, output) as load:
        assert compact(load) == ["numbers"]
    assert ids(spark, output) == list(range(12))
    assert len(OutputFolder(spark, output).table("numbers").inputFiles()) == 2


def test_compact_small_folders_skips_large_folder(spark, output):
    with new_load(spark, output) as load:
        load.append("numbers", spark.range(100))
        (large_folder,) = load.folders("numbers")
        for number in range(100, 108):
            load.append("numbers", spark.range(number, number + 1))
            compact_small_folders(load, "numbers", max_folders=4)
            assert len(load.folders("numbers")) <= 4
    assert large_folder in load.folders("numbers")
    assert ids(spark, output) == list(range(108))
    assert load.row_count("numbers") == load.rows_added["numbers"] == 108


def test_delete_rows_rewrites_only_affected_folders(spark, output):
    with new_load(spark, output) as load:
        for start in (0, 2, 4):
            df = spark.range(start, start + 2).withColumn("odd", F.col("id") % 2)
            load.append("numbers", df, partition_by="odd")
        original_folders = load.folders("numbers")
        assert delete_rows(load, "numbers", spark.range(3, 9)) == 3
    assert set(original_folders) & set(load.folders("numbers")) == {original_folders[0]}
    assert ids(spark, output) == [0, 1, 2]


def test_csv_export_round_trips_arbitrary_text(spark, output):
    rng = random.Random(3)
    tokens = [
        '"',
        ",",
        " ",
        "\n",
        "\r",
        "\r\n",
        "\\",
        "\t",
        "#",
        "é",
        "𝔉",
        "a",
        "\\N",
        "null",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(600)] + [
        None
    ] * 50
    rows = [tuple(rng.choices(texts, k=3)) for _ in range(2000)] + [(None, None, None)]
    with new_load(spark, output) as load:
        df = spark.createDataFrame(rows, "a string, b string, c string")
        assert sort_rows(load.replace("export", df, format=CSV)) == sort_rows(rows)

    records = []
    for path in Path(load.folders("export")[0]).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *body = csv.reader(file)
        assert header == ["a", "b", "c"]
        records += body
    assert sort_rows(records) == sort_rows(
        [value or "" for value in row] for row in rows
    )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        df, row_count = materialize_with_count(spark.range(7).distinct(), "numbers")
    assert row_count == 7
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
