import gzip
import hashlib

import pytest

from flowlens.llm.warc import page_of, read_archive, read_archives, write_archives


@pytest.fixture
def pages(spark):
    # Pages made up for the test.
    long = "<p>" + "é" * 700 + "</p>"
    rows = [(i, f"http://a.example/{i}", f"<html>{i}\r\n\r\nWARC/1.1\r\n{'x' * i}</html>") for i in range(30)]
    rows += [(100, "u v\n", long), (107, None, long), (103, "w", long), (200, "s", "same"), (201, "s", "same"),
             (300, "n", None), (301, "n", ""), (None, "m", long)]
    return rows, spark.createDataFrame(rows, "page_id long, url string, html string")


def test_pages_come_back_as_written(spark, pages):
    rows, df = pages
    files = write_archives(df.repartition(3))
    got = {r.page: r for r in read_archives(files).withColumn("page", page_of("record_id"))
           .withColumn("source", page_of("refers_to")).collect()}
    assert len(got) == len(rows) and not any(r.problem for r in got.values())
    for page_id, _, html in rows:
        data = (html or "").encode()
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = page_id in (None, 100, 103)
        assert (r.record_type, r.source) == (("revisit", 107) if revisit else ("response", None))
        assert r.payload == (b"" if revisit else data)
    assert read_archives(write_archives(df.limit(0))).count() == 0


@pytest.mark.parametrize("packed", [True, False])
def test_reading_goes_on_after_damage(spark, pages, tmp_path, packed):
    _, df = pages
    path = write_archives(df.where("page_id < 30").coalesce(1)).first().archive
    records = list(read_archive(path))
    with open(path.removeprefix("file://"), "rb") as file:
        data = file.read()
    parts = [data[r["position"]:r["position"] + r["size"]] for r in records]
    parts = parts if packed else [gzip.decompress(p) for p in parts]
    # Deliberately corrupted: a flipped byte, a cut record, and junk at both ends.
    broken = bytearray(parts[5])
    broken[-20] ^= 0xFF
    damaged = [b"junk", *parts[:5], bytes(broken), *parts[6:9], parts[9][:len(parts[9]) // 2], *parts[10:], b"\x1f\x8b\x08WARC/1."]
    target = tmp_path / "damaged.warc"
    target.write_bytes(b"".join(damaged))
    found = list(read_archive(f"file://{target}"))
    whole = [r["record_id"] for r in found if not r["problem"]]
    assert whole == [r["record_id"] for i, r in enumerate(records) if i not in (5, 9)]
    assert sum(r["size"] for r in found) == target.stat().st_size
    assert sum(1 for r in found if r["problem"]) == 4
