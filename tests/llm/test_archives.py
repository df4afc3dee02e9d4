import gzip
import os
import random

import pytest

from tabulon.llm.archives import (ARCHIVED_PAGES_SQL, page_records, read_archives, record, run_archived_pages,
                                  write_archives)

from ..oracle import assert_same

PAGES = "page_id bigint, url string, html string, digest string, original bigint, size bigint"


def listed(spark, path):
    return spark.createDataFrame([(str(path), os.path.getsize(path))], "path string, size bigint")


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_equals_its_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(run_archived_pages(spark, root), root, ARCHIVED_PAGES_SQL)


def test_every_split_size_reads_every_record_once(spark, tmp_path):
    rng = random.Random(5)
    texts = [None, "", "x" * 99, "x" * 100, "x" * 100, "é" * 50, "é" * 50, "".join(chr(rng.randrange(32, 900)) for _ in range(30_000))]
    texts += ["".join(rng.choices("abc <>\n", k=rng.randrange(400))) for _ in range(40)]
    rows = [(i, f"http://example.com/ö {i}\r\n", t, "d", 7, 8) for i, t in enumerate(texts)]
    archives = write_archives(spark.createDataFrame(rows, PAGES).coalesce(1), str(tmp_path / "out"))
    assert archives.count() == 1
    whole = read_archives(archives).collect()
    assert [bytes(r.payload).decode() for r in sorted(whole, key=lambda r: r.offset)] == [
        "" if i in (4, 6) else t or "" for i, t in enumerate(texts)]
    for size in (97, 1000, 20_000):
        assert sorted(r.offset for r in read_archives(archives, size).select("offset").collect()) == sorted(r.offset for r in whole)
    said = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in page_records(read_archives(archives, 500)).collect()}
    assert said[2] == (99, "response", None) and said[3] == (100, "response", None)
    assert said[4] == (100, "revisit", 3) and said[6] == (100, "revisit", 5) and said[0] == said[1] == (0, "response", None)


def test_archive_inside_a_payload_is_not_read_as_records(spark, tmp_path):
    inner = b"".join(gzip.compress(record(i, "u", b"inner %d" % i, "0", None, "d")) for i in range(30))
    # uncompressed members, so that the inner archive's bytes can be seen in the outer one
    outer = [gzip.compress(record(i, "u", inner + b"tail" * 20, "0", None, "d"), compresslevel=0) for i in range(3)]
    path = tmp_path / "nested.warc.gz"
    path.write_bytes(b"".join(outer))
    size = len(outer[0]) + len(outer[1]) // 4  # the second range begins among inner members of the second record
    got = read_archives(listed(spark, path), size).collect()
    assert sorted(r.offset for r in got) == [0, len(outer[0]), len(outer[0]) + len(outer[1])]


def test_foreign_records_and_damage(spark, tmp_path):
    info = b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: a\r\nX-Note: b\r\n c\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    path = tmp_path / "foreign.warc.gz"
    path.write_bytes(gzip.compress(info))
    (row,) = read_archives(listed(spark, path)).collect()
    assert row.fields == {"warc-type": "warcinfo", "x-note": "a, b c", "content-length": "5"} and bytes(row.payload) == b"hello" and row.http == {}
    path.write_bytes(gzip.compress(info)[:-9])
    with pytest.raises(Exception, match="ends inside a record"):
        read_archives(listed(spark, path)).collect()
    path.write_bytes(b"")
    assert read_archives(listed(spark, path)).count() == 0


def test_rows_without_or_with_repeated_ids(spark, tmp_path):
    text = "same text " * 20
    rows = [(None, None, text, "d", 1, 1), (5, "u", text, "d", 1, 1), (5, "u", text, "d", 1, 1), (9, "u", text, None, 1, 1),
            (None, "u", "other " * 30, "d", 1, 1), (None, "u", "other " * 30, "d", 1, 1)]
    got = page_records(read_archives(write_archives(spark.createDataFrame(rows, PAGES), str(tmp_path / "a")))).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in got) == [
        (0, "response", 0), (0, "response", 0), (0, "revisit", 5), (5, "response", 0), (5, "response", 0), (9, "revisit", 5)]
    empty = write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "b"))
    assert page_records(read_archives(empty)).count() == 0
