"""Numbers of lines in text files, on files that the test writes."""

import pytest
from tablelearn.sources.lines import numbered_lines


@pytest.fixture
def files(tmp_path):
    for name, count in [("a", 300), ("b", 0), ("c", 41)]:
        lines = ["header", *[f"{name} {i}" if i % 7 else "" for i in range(count)]]
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return str(tmp_path)


@pytest.mark.parametrize("split_bytes", ["128MB", "100B"])
@pytest.mark.parametrize("header", [True, False])
def test_lines_are_numbered_across_files_and_splits(spark, files, split_bytes, header):
    expected = [line for name, count in [("a", 300), ("b", 0), ("c", 41)]
                for line in ["header", *[f"{name} {i}" if i % 7 else "" for i in range(count)]][header:]]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = [(r["line"], r["text"]) for r in numbered_lines(spark, files, header).orderBy("line").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == list(enumerate(expected, 1))
