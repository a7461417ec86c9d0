"""Tests for writing and reading many small text files."""

import gzip

import pytest

from tests.builders import collect_sorted_rows
from wattloom.sources.line_files import read_text_lines, write_text_lines


def test_writes_one_file_per_file_id_on_mounted_filesystem(spark, tmp_path):
    rows = [(1, 1, "é"), (-2, 1, None), (3, 1, "a\r")]
    lines_df = spark.createDataFrame(
        rows, "file_id long, line_no long, line_text string"
    )
    output_dir = tmp_path / "with space%20"
    write_text_lines(lines_df, str(output_dir), ["file_id", "line_no"])
    output_files = sorted(path for path in output_dir.rglob("*") if path.is_file())
    assert [path.parent.name for path in output_files] == [
        "file_id=-2",
        "file_id=1",
        "file_id=3",
    ]
    contents = [gzip.decompress(path.read_bytes()).decode() for path in output_files]
    assert contents == ["\n", "é\n", "a\r\n"]
    with pytest.raises(FileExistsError):
        write_text_lines(lines_df, str(output_dir), ["file_id", "line_no"])


def test_line_order_is_preserved_across_batches_and_part_files(spark, tmp_path):
    lines_df = spark.range(100_000).selectExpr(
        "id % 2 AS file_id", "id", "string(id) AS line_text"
    )
    write_text_lines(lines_df, str(tmp_path / "out"), ["file_id", "id"], "none")
    text = "".join(
        path.read_text() for path in sorted(tmp_path.glob("out/file_id=1/part-*"))
    )
    assert text == "".join(f"{n}\n" for n in range(1, 100_000, 2))


def test_hundreds_of_small_files_are_read_in_one_task(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    for file_id in range(400):
        (tmp_path / f"{file_id}.csv").write_text(f"line of {file_id}\n")
    lines_df = read_text_lines(session, str(tmp_path))
    assert len([path for path in lines_df.inputFiles() if "text-lines" in path]) == 1
    assert collect_sorted_rows(lines_df) == [
        (file_id, 1, f"line of {file_id}") for file_id in range(400)
    ]
