import csv
import io
import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from corpusml.operators.deliveries import (
    FIELDS,
    parse_records_by_line,
    validate_records,
)
from corpusml.plans import intake
from corpusml.sources.schemas import SCHEMAS
from corpusml.sources.tables import Inputs
from tests.comparison import assert_rows_equal, get_query_plan
from tests.samples import EDGE_CASE_FILES, read_rows, create_df


def parse(body):
    """Parse CSV text with Python's reader, without treating a lone carriage return as a line ending."""
    reader = csv.reader(io.StringIO(re.sub("\r(?!\n)", "\ue000", body), newline=""))
    return [
        [field.replace("\ue000", "\r") for field in record]
        for record in reader
        if record
    ]


def expected_records(body):
    header, *records = parse(body) or [[]]
    for record in records:
        if len(record) != len(header):
            yield *[None] * len(FIELDS), "wrong_field_count"
            continue
        fields = dict(zip(header, record))
        status = "ok" if fields.get("target", "") in ("", "0", "1") else "bad_target"
        if not re.fullmatch("[0-9]{1,18}", fields.get("post_id", "")):
            status = "bad_id"
        yield *(fields.get(name) or None for name in FIELDS), status


def test_load_validates_records_and_quarantines_invalid_ones(spark, odd_data, tmp_path):
    files = read_rows(odd_data, "tweet_files")
    expected = [
        (file_id, *record)
        for file_id, _, body in files
        for record in expected_records(body)
    ]
    assert_rows_equal(
        intake.csv_load_validated(spark, odd_data, f"{tmp_path}/load"), expected
    )

    accepted = spark.read.parquet(f"{tmp_path}/load/verdict=accepted").collect()
    quarantined = spark.read.parquet(f"{tmp_path}/load/verdict=quarantined").collect()
    assert len(accepted) + len(quarantined) == len(expected)
    assert {row.status for row in accepted} == {"ok"}
    assert {row.status for row in quarantined} == {
        "wrong_field_count",
        "bad_id",
        "bad_target",
    }
    bodies = {name: body for _, name, body in files}
    assert all(row.record in bodies[row.file_name] for row in quarantined)


def test_load_reads_directory_and_does_not_overwrite_output(spark, tmp_path):
    input_dir = tmp_path / "delivered"
    input_dir.mkdir()
    for file_index, body in enumerate(EDGE_CASE_FILES):
        (input_dir / f"train_{file_index}.csv").write_bytes(body.encode())
    inputs = Inputs(exports={"tweet_files": str(input_dir)})

    loaded_df = intake.csv_load_validated(spark, inputs, f"{tmp_path}/load")
    assert_rows_equal(
        loaded_df.drop("file_id"),
        [record for body in EDGE_CASE_FILES for record in expected_records(body)],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        intake.csv_load_validated(spark, inputs, f"{tmp_path}/load")


def test_malformed_quotes_do_not_affect_other_records(spark):
    # Deliberately corrupted for this test.
    body = 'post_id,text\n1,a 5" nail\n2,"closed" early\n3,"never closed\n4,fine\n'
    records_df = validate_records(
        create_df(spark, SCHEMAS["tweet_files"], (1, "a.csv", body))
    )
    expected = [
        ("1", 'a 5" nail'),
        ("2", '"closed" early'),
        ("3", '"never closed'),
        ("4", "fine"),
    ]
    assert_rows_equal(records_df.select("post_id", "text"), expected)


def test_large_file_records_are_distributed_across_partitions(spark, many_partitions):
    n_records = 10_000
    body = "post_id,text\n" + "".join(
        f'{i},"two\nlines{"!" * 100}"\n' for i in range(n_records)
    )
    records_df = validate_records(
        create_df(spark, SCHEMAS["tweet_files"], (1, "a.csv", body))
    )
    rows = records_df.select(
        "post_id", "status", spark_partition_id().alias("task")
    ).collect()
    assert_rows_equal(
        [row[:2] for row in rows], [(str(i), "ok") for i in range(n_records)]
    )
    assert max(Counter(row.task for row in rows).values()) < n_records / 4


def test_header_listing(spark, odd_data):
    headers = [
        header
        for *_, body in read_rows(odd_data, "tweet_files")
        for header in parse(body)[:1]
    ]
    counts = Counter(column for header in headers for column in enumerate(header))
    assert_rows_equal(
        intake.csv_header_listing(spark, odd_data),
        [(*column, n) for column, n in counts.items()],
    )


def test_scan_by_line_keeps_every_line(spark, odd_data):
    scanned = intake.csv_scan_by_line(spark, odd_data).collect()
    lines = {
        file_id: [line for line in re.split("\r?\n", body) if line]
        for file_id, _, body in read_rows(odd_data, "tweet_files")
    }
    expected = [
        (file_id, i, line)
        for file_id in lines
        for i, line in enumerate(lines[file_id])
        if i
    ]
    assert_rows_equal(
        [(row.file_id, row.record_number, row.line) for row in scanned], expected
    )

    for row in (row for row in scanned if '"' not in row.line):
        header, fields = parse(lines[row.file_id][0])[0], row.line.split(",")
        assert row.is_malformed == (len(fields) != len(header))
        assert all(
            row[name] == (dict(zip(header, fields)).get(name) or None)
            for name in FIELDS
        )


@pytest.mark.parametrize(
    "job",
    [intake.csv_load_validated, intake.csv_scan_by_line, intake.csv_header_listing],
)
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []


def test_byte_order_mark_is_stripped_from_header(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("post_id,text\n1,fine\n", encoding="utf-8-sig")
    inputs = Inputs(exports={"tweet_files": str(tmp_path)})
    assert_rows_equal(
        intake.csv_load_validated(spark, inputs).select("post_id", "status"),
        [("1", "ok")],
    )
    assert_rows_equal(
        intake.csv_scan_by_line(spark, inputs).select("post_id", "is_malformed"),
        [("1", False)],
    )


def test_record_parsing_uses_single_file_scan(spark, small_data):
    files_df = spark.read.parquet(f"{small_data}/tweet_files.parquet")
    assert get_query_plan(validate_records(files_df)).count("FileScan") == 1
    assert (
        get_query_plan(intake.csv_scan_by_line(spark, small_data)).count("FileScan")
        == 1
    )


def test_scan_by_line_splits_large_file_across_partitions(spark, tmp_path):
    large_body = "\ntext,post_id\r\n" + "".join(
        f'"a, ""b""",{i}\r\n\n' for i in range(20_000)
    )
    bodies = [large_body, *EDGE_CASE_FILES]
    for file_index, body in enumerate(bodies):
        (tmp_path / f"{file_index}.csv").write_bytes(body.encode())
    expected_df = parse_records_by_line(
        create_df(spark, SCHEMAS["tweet_files"], *((0, "", body) for body in bodies))
    )
    columns = ["record_number", *FIELDS, "is_malformed"]

    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        scanned_df = intake.csv_scan_by_line(
            spark, Inputs(exports={"tweet_files": str(tmp_path)})
        )
        assert get_query_plan(scanned_df).count(
            "FileScan"
        ) == 1 and "hashpartitioning" not in get_query_plan(scanned_df)
        rows = scanned_df.select(*columns, spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows_equal([row[:-1] for row in rows], expected_df.select(columns).collect())
    assert len({row.task for row in rows if row.text == 'a, "b"'}) > 4
