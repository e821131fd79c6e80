"""Tests for distributed CSV parsing against Python's CSV reader. All file contents are synthetic."""

import csv
import io
import random

import pytest

from hazecast.session import create_local_df
from hazecast.sources import csv_records
from hazecast.sources.backups import Backups
from hazecast.sources.csv_records import assemble_records, split_fields
from tests import builders
from tests.builders import hour


def read_plainly(content: str) -> list[list[str]] | None:
    """Parse ``content`` with ``csv.reader``, returning None if it has an unterminated quote.

    An unterminated quote is detected by appending a sentinel line, which the open field absorbs.
    """
    *records, last = filter(
        None, csv.reader(io.StringIO(f"{content}\nend", newline=""))
    )
    return records if last == ["end"] else None


def test_random_quotes_and_line_breaks_match_python_csv_reader(spark, either_route):
    rng = random.Random(0)
    tokens = ['"', '"', '""', ",", ',"', '",', "\n", "\n", "\r\n", "a", "é"]
    contents = [
        "".join(rng.choices(tokens, k=rng.choice([3, 12, 150]))) for _ in range(300)
    ]
    lines = [
        (n, *numbered_line)
        for n, content in enumerate(contents)
        for numbered_line in enumerate(content.split("\n"))
    ]
    records = assemble_records(
        create_local_df(spark, lines, "file int, place int, line string"), ["file"]
    )

    actual = [[] for _ in contents]
    sorted_records = records.orderBy("place")
    for file_id, fields in sorted_records.selectExpr(
        "file", split_fields("record")
    ).collect():
        actual[file_id].append(fields)
    expected = list(map(read_plainly, contents))
    assert [
        None if None in file_records else file_records for file_records in actual
    ] == expected
    assert 50 < expected.count(None) < 250


@pytest.mark.parametrize("source", ["folder", "table"])
def test_large_file_is_parsed_across_multiple_partitions(
    spark, tmp_path, monkeypatch, source
):
    # Some city names contain text that looks like extra records, and one spans many input splits.
    names = ["plain", 'say ""\r\n', f"\n{hour(-1)},decoy,7\n", "a,\n\nb"]
    cities = [f"{names[n % 4]}{n}" for n in range(3000)] + ["long\n" * 9000]
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows([hour(n), city, n] for n, city in enumerate(cities))
    content = f'timestamp,city,aqi\n{hour(-2)},5" gauge,-2\n{buffer.getvalue()}'

    monkeypatch.setattr(csv_records, "LINES_PER_FILE", 500)
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.hazecast.taskRows": "2000",
    }
    with builders.settings(spark, spark_conf):
        if source == "folder":
            (folder := tmp_path / "station_id=1").mkdir()
            (folder / "features.csv").write_bytes(content.encode())
            backups = Backups.from_folder(spark, str(tmp_path))
            assert (
                backups.records.select("place.file_block_start").distinct().count() > 5
            )
        else:
            files = create_local_df(
                spark, [(1, 1, "features.csv", content)], builders.BACKUPS_SCHEMA
            )
            backups = Backups.from_table(files)
        assert backups.records.selectExpr("spark_partition_id()").distinct().count() > 5
        parsed_pdf = builders.frame(backups.rows())
    actual = [
        [str(row.ts), row.city, f"{row.aqi:.0f}"] for row in parsed_pdf.itertuples()
    ]
    assert actual == read_plainly(content)[1:]
