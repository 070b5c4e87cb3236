"""Test input discovery, CSV ingestion and output publishing."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from cardsieve import session
from cardsieve.errors import SchemaError
from cardsieve.plans.deliveries import merge
from cardsieve.plans.ingest import (
    export_transactions,
    exports_to_clean_table,
    ingest_exports,
)
from cardsieve.schema import Roles
from cardsieve.sources import folders
from cardsieve.sources.outputs import (
    JobOutput,
    published_location,
    read_output,
    read_report,
    resolve_location,
)
from cardsieve.sources.tables import find_first_available, read_transactions
from tests.made_up import make_csv_header, make_csv_record


def test_each_malformed_line_is_quarantined_with_its_reason(spark, tmp_path):
    # The corrupted lines are synthetic.
    cases = [
        (make_csv_record(amount=' "1e2" ', label="1.0") + "\r", None),
        (make_csv_record(amount="1,5"), "field_count"),
        (make_csv_record(amount='"15'), "field_count"),
        (make_csv_record(amount='"1,5"'), "number"),
        (make_csv_record(amount="1e999", label=2), "number"),
        (make_csv_header(), "number"),
        (make_csv_record(label=2), "label"),
    ]
    (tmp_path / "a.csv").write_bytes(
        "\n".join([make_csv_header(), *(line for line, _ in cases)]).encode()
    )
    for _ in range(2):
        records = ingest_exports(
            spark, [tmp_path / "a.csv"], tmp_path / "out"
        ).collect()
        assert [(row.line_no, row.amount, row.label) for row in records] == [
            (2, 100.0, 1)
        ]
        rejects = sorted(read_output(spark, tmp_path / "out", "quarantine").collect())
        assert [(row.line_text, row.reason) for row in rejects] == cases[1:]


def test_falls_back_to_next_source_only_when_input_is_missing(spark, tmp_path):
    for name in ("empty", "junk", "good"):
        (tmp_path / name).mkdir()
    (tmp_path / "empty" / "_SUCCESS").touch()
    (tmp_path / "junk" / "a.csv").write_text("not,the,header\n1,2,3\n")
    (tmp_path / "good" / "a.csv").write_text(
        f"{make_csv_header()}\n{make_csv_record()}\n"
    )
    sources = [tmp_path / name for name in ("absent", "empty", "junk", "good")]

    assert find_first_available(spark, sources) == str(tmp_path / "junk")
    with pytest.raises(SchemaError, match="no column time_s, v1"):
        read_transactions(spark, sources)
    with pytest.raises(Exception, match="No FileSystem for scheme"):
        find_first_available(spark, ["nonsense://host/a.csv", tmp_path / "good"])
    with pytest.raises(FileNotFoundError, match="None of these locations"):
        exports_to_clean_table(spark, sources[:2], tmp_path / "out")


def test_ingested_and_merged_tables_are_read_with_unique_ids(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join(
            [
                make_csv_header(),
                make_csv_record(amount=1),
                "",
                make_csv_record(amount=2),
            ]
        )
    )
    ingest_exports(spark, tmp_path / "a.csv", tmp_path / "out")
    ingested, _ = read_transactions(
        spark, published_location(tmp_path / "out", "transactions")
    )
    assert sorted(ingested.select("row_id", "amount").collect()) == [(0, 1.0), (1, 2.0)]

    table_path = str(tmp_path / "merged")
    merge(ingested, "main", table_path)
    merge(ingested.withColumn("amount", ingested.amount * 2), "late", table_path)
    merged, _ = read_transactions(spark, table_path)
    assert merged.columns == ingested.columns
    assert sorted(merged.select("row_id", "amount").collect()) == [
        (0, 1.0),
        (1, 2.0),
        (2, 4.0),
    ]


def test_parquet_without_ids_gets_row_ids_and_canonical_column_names(spark, tmp_path):
    pd.DataFrame({"cost": [5.0, 3.0, 4.0], "Time": 0.0, "bad": [0, 1, 0]}).to_parquet(
        tmp_path / "a.parquet"
    )
    actual, _ = read_transactions(
        spark, tmp_path, ["amount"], Roles(label="bad", amount="cost")
    )
    assert actual.columns == ["row_id", "amount", "time_s", "label"]
    assert sorted(actual.collect()) == [(0, 5, 0, 0), (1, 3, 0, 1), (2, 4, 0, 0)]


def test_interrupted_run_preserves_last_complete_run_and_existing_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not the job's")

    def run_job(n_rows: int, interrupt: bool = False) -> None:
        with JobOutput(spark, tmp_path) as output:
            output.write("numbers", spark.range(n_rows))
            if interrupt:
                raise InterruptedError

    run_job(1)
    with pytest.raises(InterruptedError):
        run_job(2, interrupt=True)
    assert read_output(spark, tmp_path, "numbers").count() == 1
    run_job(3)
    assert read_output(spark, tmp_path, "numbers").count() == 3
    assert read_report(spark, tmp_path) == {"table_rows": {"numbers": 3}}
    assert (
        len(list(tmp_path.glob("run-*/numbers"))) == 3
        and (tmp_path / "notes.txt").exists()
    )


@pytest.mark.parametrize("step", ["report.json", "_COMPLETE"])
def test_interrupted_publish_preserves_last_complete_run(
    spark, tmp_path, monkeypatch, step
):
    with JobOutput(spark, tmp_path) as output:
        output.write("numbers", spark.range(1))

    def write_or_interrupt(spark, location, text, original_write=folders.write_text):
        if location.endswith(step):
            raise InterruptedError
        original_write(spark, location, text)

    monkeypatch.setattr(folders, "write_text", write_or_interrupt)
    with pytest.raises(InterruptedError), JobOutput(spark, tmp_path) as output:
        output.write("numbers", spark.range(2))
    assert (
        read_output(spark, tmp_path, "numbers").count()
        == read_report(spark, tmp_path)["table_rows"]["numbers"]
        == 1
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert session.new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_falls_back_to_warehouse_without_checkpoint_dir():
    checkpoint_dirs = []
    stub_context = SimpleNamespace(
        getCheckpointDir=lambda: None, setCheckpointDir=checkpoint_dirs.append
    )
    stub_spark = SimpleNamespace(
        sparkContext=stub_context, conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"}
    )
    assert (
        [session.get_shared_dir(stub_spark)]
        == checkpoint_dirs
        == ["hdfs:///warehouse/scratch"]
    )
