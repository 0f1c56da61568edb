"""Test the CLI jobs end to end. All people, articles and sentences are synthetic."""

import io
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from fitloom.__main__ import main
from fitloom.sources.tables import read_table
from fitloom.sources.versions import VersionedFolder
from fitloom.streaming.scoring import VENUE_SCHEMA
from tests.made_up_pictures import write_files
from tests.support import read_csv_lines


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *flags, **options):
        options = {**options, "output": tmp_path / "out"}
        main([job, *flags, *[f"--{name}={value}" for name, value in options.items()]])
        return tmp_path / "out"

    return run_job


def read_report(output, name):
    header, *lines = read_csv_lines(output / "reports" / name)
    return pd.read_csv(
        io.StringIO("\n".join([header, *(row for row in lines if row != header)]))
    )


def test_customer_ids_default_to_row_position(run, tmp_path, capsys):
    pdf = pd.DataFrame(
        {"net.income": [f"{n},5" for n in range(80)], "plan type": ["a", "b"] * 40}
    )
    pdf.assign(target=[0.0] * 60 + [1.0] * 20).to_csv(
        tmp_path / "train.csv", index=False
    )
    pdf.iloc[[79, 0, 75]].to_csv(tmp_path / "test.csv", index=False)
    output = run("customers", train=tmp_path / "train.csv", test=tmp_path / "test.csv")
    assert read_csv_lines(output / "submission") == [
        "customer,target",
        "0,1",
        "1,0",
        "2,1",
    ]
    assert read_report(output, "validation_auc").auc.item() > 0.85
    assert sorted(read_report(output, "label_shares").share) == [0.25, 0.75]
    assert dict(read_report(output, "shapes")[["table", "n_rows"]].values) == {
        "train": 80,
        "test": 3,
    }
    assert read_report(output, "test_head")["net.income"].tolist() == [
        "79,5",
        "0,5",
        "75,5",
    ]
    assert "|position|customer|target|" in capsys.readouterr().out


def test_passenger_submission_is_sorted_by_id(spark, run, tmp_path):
    pdf = pd.DataFrame(
        {"PassengerId": range(60), "Name": 'Doe, "Jo"', "Sex": ["f", "m"] * 30}
    )
    pdf.assign(Survived=[1, 0] * 30).to_csv(tmp_path / "train.csv", index=False)
    pdf.iloc[[10, 9]].to_csv(tmp_path / "test.csv", index=False)
    files = {"train": tmp_path / "train.csv", "test": tmp_path / "test.csv"}
    output = run("passengers", "--single-file", "--no-line-breaks", **files)
    assert (
        output / "submission.csv"
    ).read_text() == "PassengerId,survived\n9,0\n10,1\n"
    unseen_df = spark.createDataFrame([("Roe", "f")], ["Name", "Sex"])
    assert (
        PipelineModel.load(str(output / "model"))
        .transform(unseen_df)
        .first()
        .prediction
        == 1
    )


def test_baseline_passenger_id_falls_back_to_name_then_position(run, tmp_path):
    pdf = pd.DataFrame(
        {"PassengerId": [8, 7], "Name": ['Z, "Jo"', " A"], "Sex": ["female", None]}
    )
    for n_dropped_cols, expected in enumerate(
        ["7,0\n8,1", '"Z, ""Jo""",1\n A,0', "0,1\n1,0"]
    ):
        pdf.iloc[:, n_dropped_cols:].to_csv(tmp_path / "test.csv", index=False)
        output = run("passenger-baseline", test=tmp_path / "test.csv")
        assert (
            output / "submission.csv"
        ).read_text() == f"PassengerId,survived\n{expected}\n"


def test_relation_predictions_preserve_input_order(spark, run, tmp_path):
    texts = [
        "A <e1>cat</e1> hosts <e2>fleas</e2>.",
        'A "<e1>cat</e1>" sees <e2>fleas</e2>.',
    ]
    pdf = pd.DataFrame({"text": texts * 10, "label": ["Host(e1,e2)", "Other"] * 10})
    pdf.to_csv(tmp_path / "labelled.tsv", sep="\t", index=False)
    pdf.text[[1, 0, 3]].to_csv(tmp_path / "unlabelled.tsv", sep="\t", index=False)
    output = run(
        "relations",
        "--validate",
        "--locations",
        str(tmp_path / "absent"),
        str(tmp_path),
    )
    assert read_csv_lines(output / "predictions") == [
        "label",
        "Other",
        '"Host(e1,e2)"',
        "Other",
    ]
    assert read_report(output, "validation_summary").macro_f1.item() == 1
    sentence_df = spark.createDataFrame([(texts[1],)], ["text"])
    assert (
        PipelineModel.load(str(output / "model")).transform(sentence_df).first()[-1]
        == "Other"
    )


def test_bill_submission_has_one_number_per_line(run, tmp_path):
    venues_pdf = pd.DataFrame(
        {"org_id": [str(2**64 - n) for n in range(30)], "city": "msk"}
    )
    venues_pdf = venues_pdf.assign(
        rating=4, average_bill=[1000, 1000, 9000] * 10, features_id=1
    )
    venues_pdf.assign(rubrics_id="2 3").to_csv(tmp_path / "venues.csv", index=False)
    output = run("bills", venues=tmp_path / "venues.csv", task="submit")
    assert read_csv_lines(output / "submission") == ["1000.0"] * 7
    assert read_report(output, "quality").rmse.tolist() == [0, 0]


def test_margins_job_reads_one_file_per_problem(run, tmp_path):
    files = {
        "good.txt": b"1\n4 5\n1\n8 5\n5 5\n",
        "cut.txt": b"1\n4 5\n",
        "empty.txt": b"",
    }
    write_files(
        tmp_path / "in",
        [{"path": name, "content": body} for name, body in files.items()],
    )
    output = run("margins", problems=tmp_path / "in", rule="tolerant")
    assert read_report(output, "margins").dropna().values.tolist() == [
        ["good.txt", True, 2, 1.0]
    ]
    assert sorted(read_report(output, "ill_formed").problem_id) == [
        "cut.txt",
        "empty.txt",
    ]


def test_refitted_model_scores_incoming_venues(spark, run, tmp_path):
    venues_pdf = pd.DataFrame(
        {"org_id": [1, 2, 3], "city": ["msk", None, None], "rubrics_id": "7"}
    )
    train_pdf = venues_pdf.assign(
        rating=4, average_bill=[2000, 500, 1000], features_id=""
    )
    train_pdf.to_csv(tmp_path / "venues.csv", index=False)
    (model_path,) = run("refit", venues=tmp_path / "venues.csv").glob("*/*/model")
    (tmp_path / "inbox").mkdir()
    venues_pdf.to_parquet(tmp_path / "inbox/first.parquet")
    options = {"schema": VENUE_SCHEMA, "columns": "org_id,prediction"}
    output = run("score", inbox=tmp_path / "inbox", model=model_path, **options)
    predictions_pdf = pd.read_parquet(output / "predictions").sort_values("org_id")
    assert predictions_pdf.prediction.tolist() == [2000, 750, 750]
