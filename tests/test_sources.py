"""Tests for delimited file I/O, versioned outputs and the shared workspace."""

import time
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from fitloom.plans.news import read_news_csv
from fitloom.runtime import workspace
from fitloom.sources import delimited, versions
from tests.support import assert_rows_equal, read_csv_lines, settings


def test_reads_external_csv_with_inferred_schema(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_bytes(b'id,name,age\r\n1,"Doe, ""Jo""",2.5\r\n2,"two\r\nlines\\",\r\n')
    people_df = delimited.read_delimited(spark, str(path))
    assert people_df.dtypes == [("id", "int"), ("name", "string"), ("age", "double")]
    assert_rows_equal(people_df, [(1, 'Doe, "Jo"', 2.5), (2, "two\nlines\\", None)])


def test_multi_file_round_trip_preserves_row_order(spark, tmp_path, as_if_large):
    df = spark.range(200).withColumn("label", concat(lit("a,"), "id")).repartition(3)
    path = str(tmp_path / "labels")
    delimited.write_sorted_csv(df, "id", ["label"], path)
    lines = read_csv_lines(path)
    assert lines.count("label") > 1
    assert [line for line in lines if line != "label"] == [
        f'"a,{n}"' for n in range(200)
    ]
    numbered_df = delimited.with_row_numbers(
        delimited.read_delimited(spark, path), "id"
    )
    assert_rows_equal(numbered_df.select("id", "label"), df)
    assert_rows_equal(delimited.preview(spark, path, 2), [(0, "a,0"), (1, "a,1")])


def test_single_file_output_has_one_header_and_overwrites_existing(
    spark, tmp_path, as_if_large
):
    df = spark.range(200).withColumn("a,b", concat(lit('"'), "id")).repartition(3)

    def write_and_read_lines(input_df, header):
        path = str(tmp_path / "labels")
        delimited.write_sorted_csv(
            input_df, "id", ["a,b"], path, header, single_file=True
        )
        return (tmp_path / "labels.csv").read_text().splitlines()

    assert write_and_read_lines(df, header=True) == [
        '"a,b"',
        *[f'"""{n}"' for n in range(200)],
    ]
    assert write_and_read_lines(df.where("id = 7"), header=False) == ['"""7"']
    assert write_and_read_lines(df.limit(0), header=True) == ['"a,b"']


def test_large_csv_is_splittable_without_multiline_fields(spark, tmp_path):
    path = tmp_path / "news.csv"
    path.write_text(
        "title,source_domain,tweet_num\n" + "".join(f"t,d,{n}\n" for n in range(900))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        raw_df = delimited.read_delimited(spark, str(path), line_breaks_in_fields=False)
        assert raw_df.rdd.getNumPartitions() > 5
        articles_df = read_news_csv(spark, str(path), line_breaks_in_fields=False)
    assert_rows_equal(
        articles_df.select("row_no", "tweet_num"), zip(range(900), range(900))
    )


def test_write_delimited_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(AnalysisException):
        delimited.write_delimited(spark.range(1), str(tmp_path))
    assert (tmp_path / "kept.txt").read_text() == "kept"


def test_resolve_paths_uses_first_location_containing_all_files(spark, tmp_path):
    for path in ("first/a", "second/a", "second/b"):
        (tmp_path / path).mkdir(parents=True)
    first = str(tmp_path / "first")
    second = str(tmp_path / "second")
    assert delimited.resolve_paths(spark, "ab", [first, second]) == [
        f"{second}/a",
        f"{second}/b",
    ]
    with pytest.raises(FileNotFoundError, match="a, c. Looked in: .*first, .*second"):
        delimited.resolve_paths(spark, "ac", [first, second])


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    df = spark.range(3)
    folder = versions.VersionedFolder(spark, str(tmp_path))
    table = versions.AppendTable(folder, df.schema)

    def crash_after_writing(path):
        df.write.parquet(path)
        raise OSError("made-up crash")

    with pytest.raises(OSError, match="made-up crash"):
        folder.commit(crash_after_writing, 0)
    assert table.read().isEmpty()
    table.append(df, 0)
    table.append(df, 0)
    assert_rows_equal(table.read(), df)


def test_snapshots_preserve_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "SNAPSHOT_INTERVAL", 2)
    batches = [
        [(None, "a"), (1, "a")],
        [(1, None), (2, "b")],
        [(None, "c")],
        [(3, "d"), (2, "d")],
    ]
    batch_dfs = [
        spark.createDataFrame(rows, "key int, value string") for rows in batches
    ]
    folder = versions.VersionedFolder(spark, str(tmp_path))
    table = versions.KeyedTable(folder, batch_dfs[0].schema, ["key"])
    for batch_id, batch_df in enumerate(batch_dfs):
        table.upsert(batch_df, batch_id)
    assert_rows_equal(table.read(), [(None, "c"), (1, None), (2, "d"), (3, "d")])
    assert not any("version=1" in file for file in table.read().inputFiles())


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.scratch_folder(
        spark, "anything"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_metrics_are_recomputed_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr(workspace, "OBSERVATION_WAIT_SECONDS", 0.1)
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(3600)))
    assert workspace.checkpoint_with_metrics(spark.range(5), total=F.sum("id"))[1] == {
        "total": 10
    }
