import glob
import gzip
import hashlib

from marquee.llm.warc import read_archives, write_archives

LONG = "é" * 60
ROWS = [(5, "http://a/\n1", LONG, 0), (3, None, LONG, 0), (3, None, LONG, 0), (9, "u", LONG, 0), (7, "u", "short", 0), (8, "u", "short", 0),
        (1, "u", None, 0), (2, "u", "", 0), (None, "u", LONG, 0), (4, "u", "WARC/1.1\r\n\r\n\r\n" * 9, 0), (10**12, "u", "x" * 500_000, 0)]


def test_round_trip(frame, spark, tmp_path):
    pages = frame(ROWS, "page_id long, url string, html string, size int")
    manifest = write_archives(pages, str(tmp_path / "a"), shard_bytes=300, file_bytes=400).collect()
    got = read_archives(spark, str(tmp_path / "a")).collect()
    first = {}
    for page_id, _, html, _ in ROWS:
        if html and page_id is not None and len(html.encode()) >= 100:
            first[html] = min(page_id, first.get(html, page_id))
    expected = []
    for page_id, _, html, _ in ROWS:
        data = (html or "").encode()
        copy_of = first.get(html) if page_id is not None and first.get(html) != page_id else None
        expected.append((page_id or 0, len(data), hashlib.sha256(data).hexdigest(), copy_of or 0,
                         b"no payload" if copy_of else data))
    assert sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.refers_to or 0,
                   b"no payload" if r.payload is None else bytes(r.payload)) for r in got) == sorted(expected)
    assert all((r.record_type == "revisit") == (r.refers_to is not None) == (r.payload is None) for r in got)
    assert sum(m.records for m in manifest) == len(ROWS) and len(manifest) > 3
    for m in manifest:
        data = (tmp_path / "a" / m.file).read_bytes()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (m.bytes, m.sha256)
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\n")
    assert not glob.glob(str(tmp_path / "a" / ".pages*"))


def test_same_pages_give_the_same_files(frame, tmp_path):
    pages = frame(ROWS, "page_id long, url string, html string, size int")
    one = write_archives(pages, str(tmp_path / "a"), shard_bytes=300)
    two = write_archives(pages.repartition(7, "url"), str(tmp_path / "b"), shard_bytes=300)
    assert sorted(one.collect()) == sorted(two.collect())


def test_empty_table(frame, spark, tmp_path):
    write_archives(frame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).collect() == []
