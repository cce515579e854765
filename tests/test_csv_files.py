"""Large CSV files are read by many tasks, wherever their records are cut."""

import csv
import io
from collections import Counter

import pytest

from tracklang.settings import SOURCE_FIELDS
from tracklang.sources.csv_files import read_track_csv

# Made up for the test: line breaks, commas and quotes where they are hard to tell from those between records.
VALUES = ("Uno", "two\nlines", ' "quoted", with comma', "\n\n", 'a ""\n"b', "end\r\n", "AC\rDC", ",\n,", 'x",\n"y', " spaced ", "ñandú")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("block", [40, 500])
def test_records_that_cross_blocks_stay_whole(spark, tmp_path, end, block):
    rows = [(VALUES[i % 11], VALUES[i * 7 % 11], f"{VALUES[i // 11 % 11]}{i}") for i in range(121)]
    text = io.StringIO(newline="")
    csv.writer(text, lineterminator=end).writerows([SOURCE_FIELDS, *rows])
    path = tmp_path / "tracks.csv"
    path.write_bytes(text.getvalue().encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        got = read_track_csv(spark, str(path))
        assert got.rdd.getNumPartitions() > 1
        assert Counter(tuple(r) for r in got.collect()) == Counter(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_quotes_inside_plain_fields_open_nothing(spark, tmp_path):
    path = tmp_path / "tracks.csv"
    path.write_text('artist_name,release_name,song_name\nThe 7" Band,12" Mix,One\n\n"A\nB",C,D" \nlast,"open\nend,x')
    got = [tuple(r) for r in read_track_csv(spark, str(path)).collect()]
    assert Counter(got[:3]) == Counter([('The 7" Band', '12" Mix', "One"), ("A\nB", "C", 'D" '), ("last", "open\nend,x", None)])
