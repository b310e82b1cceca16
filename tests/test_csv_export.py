import os

from pyspark.sql import functions as F

from flowlens.sources import csv_export as X


def test_split_fields_quoting(spark):
    df = spark.createDataFrame([('a,"b,c","d""e",,',), (',x',), ('x,ab"c,d',), ('"q"',), ('a,,',)],
                               "line string")
    got = [r.f for r in df.select(X.split_fields(F.col("line")).alias("f")).collect()]
    assert got == [["a", "b,c", 'd"e', "", ""], ["", "x"], ["x", 'ab"c', "d"], ["q"], ["a", "", ""]]


def test_long_and_odd_quoted_fields(spark):
    long = 'x,' * 100_000
    df = spark.createDataFrame([(f'a,"{long}",b',), ('"' + '""' * 50_000 + '",c',), ('"a\u2028b",c',), ("a,b\r\r",)], "line string")
    got = [r.f for r in df.select(X.split_fields(X.strip_cr(F.col("line"))).alias("f")).collect()]
    assert got == [["a", long, "b"], ['"' * 50_000, "c"], ["a\u2028b", "c"], ["a", "b\r"]]


def _lines(spark):
    # A small export made up for the test: reordered headers, a missing
    # column, a carriage return, bad lines and a file that is not data.
    files = {
        "part-0.csv": ["id,proto,dur,spkts,stime", "1,tcp,1.5,3,2026-03-02 00:00:01.000001",
                       "2,udp,NaN,,2026-03-02 00:00:02.5\r", "", "3,tcp,1.0,n/a,2026-03-02 00:00:03",
                       "4,tcp,1.0", '5,"a,b",2.0,4,2026-03-02 00:00:05'],
        "part-1.csv": ["spkts,id,proto", "7,10,arp", "8,11,arp,extra"],
        "capture-000.log": ["export notes", "1,not a flow"],
    }
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_parse_aligns_columns_by_header(spark):
    parsed = X.parse_lines(_lines(spark)).persist()
    good = {(r.file_name, r.line_no): r for r in X.parsed_rows(parsed).collect()}
    assert set(good) == {("part-0.csv", 2), ("part-0.csv", 3), ("part-0.csv", 7), ("part-1.csv", 2)}
    r = good[("part-0.csv", 3)]
    assert r.id == 2 and r.spkts is None and r.dur != r.dur and r.stime is not None
    assert good[("part-0.csv", 7)].proto == "a,b"
    assert (good[("part-1.csv", 2)].spkts, good[("part-1.csv", 2)].id, good[("part-1.csv", 2)].dur) == (7, 10, None)
    bad = {(r.file_name, r.line_no): r.reason for r in X.rejected_lines(parsed).collect()}
    assert bad == {("part-0.csv", 5): "bad_value", ("part-0.csv", 6): "field_count",
                   ("part-1.csv", 3): "field_count"}
    report = {r.file_name: r for r in X.file_report(parsed).collect()}
    assert report["part-0.csv"].good_lines == 3 and report["part-0.csv"].bad_lines == 2
    assert report["part-0.csv"].empty_lines == 1
    assert report["capture-000.log"].is_data is False and report["capture-000.log"].header is None
    assert report["part-1.csv"].missing_columns.startswith("stime,srcip,sport")


def test_read_lines_numbers_each_file(spark, tmp_path):
    folder = tmp_path / "export"
    os.makedirs(folder)
    for name, count in (("part-a.csv", 50), ("part-b.csv", 3), ("notes.log", 2)):
        with open(folder / name, "w") as f:
            for i in range(1, count + 1):
                f.write(f"{name},{i}\n")
    lines = X.read_lines(spark, str(folder), "part-*").collect()
    assert len(lines) == 53
    assert all(r.line == f"{r.file_name},{r.line_no}" for r in lines)
