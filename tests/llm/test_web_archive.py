"""Pages survive a round trip through the archive, and its files depend only on the pages."""

import base64
import gzip
import hashlib
import io
import os

import pytest

from marquee.llm import web_archive
from marquee.session import Stages

SCHEMA = "page_id long, url string, html string, first long, shard string, payload int"
PAGES = [
    (5, "https://example.org/ä?q=1\r\nWARC-Type: x", "<p>one</p>"), (3, "https://example.org/b", "<p>one</p>"),
    (9, None, None), (8, "", ""), (-4, "https://example.org/c", "long \r\n\r\n" * 200_000), (2**62, "u", "WARC/1.1\r\n\r\n"),
    (11, "u", "tiny"), (12, "u", "tiny")]


def _table(spark, pages):
    return spark.createDataFrame([(*p, 1, "s", 2) for p in pages], SCHEMA)


def _files(folder):
    return {name: open(f"{folder}/{name}", "rb").read() for name in os.listdir(folder) if name.endswith(".gz")}


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, scratch_dir, least):
    folder = f"{scratch_dir}/archive"
    web_archive.write_archive(_table(spark, PAGES), folder, Stages(spark, "test"), least_revisit_bytes=least)
    got = {r.page_id: r for r in web_archive.read_archive(spark, folder).collect()}
    assert got.keys() == {p[0] for p in PAGES}
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        first = min(i for i, _, h in PAGES if (h or "") == (html or "")) if len(payload) >= least else page_id
        record = got[page_id]
        assert record.payload_bytes == len(payload)
        assert record.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (record.record_type, record.refers_to) == (("response", None) if first == page_id else ("revisit", first))
        assert record.payload == (payload if first == page_id else None)
        assert record.url == (url if url is None else url.replace("\r", "%0D").replace("\n", "%0A").replace(" ", "%20"))


def test_files_depend_only_on_the_pages(spark, scratch_dir):
    pages = [(i * 7 % 1000, f"u{i}", f"<p>{hashlib.sha256(str(i).encode()).hexdigest() * (i % 9)}</p>") for i in range(1000)]
    found = []
    for name, order in (("a", pages), ("b", pages[::-1])):
        web_archive.write_archive(_table(spark, order).repartition(len(found) * 4 + 1), f"{scratch_dir}/{name}",
                                  Stages(spark, "test"), shard_bytes=300_000, file_bytes=20_000)
        found.append(_files(f"{scratch_dir}/{name}"))
    assert found[0] == found[1]
    assert len({name.split("-")[1] for name in found[0]}) > 2    # several shards
    assert any(name.endswith("-0001.warc.gz") for name in found[0])   # and several files in a shard
    ids = [r.page_id for r in web_archive.read_archive(spark, f"{scratch_dir}/a").collect()]
    assert sorted(ids) == sorted(p[0] for p in pages)
    assert not [name for name in os.listdir(f"{scratch_dir}/a") if name.startswith("written")]


def test_repeated_missing_and_no_pages(spark, scratch_dir):
    rows = [(1, "u", "x"), (1, "u", "x"), (2, "u", "x"), (None, "u", "x"), (None, "v", "y")]
    web_archive.write_archive(_table(spark, rows), f"{scratch_dir}/a", Stages(spark, "test"))
    got = web_archive.read_archive(spark, f"{scratch_dir}/a").collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to) for r in got) == [
        ("1", "response", None), ("1", "response", None), ("2", "revisit", 1), ("None", "response", None), ("None", "revisit", 1)]
    web_archive.write_archive(_table(spark, []), f"{scratch_dir}/b", Stages(spark, "test"))
    assert web_archive.read_archive(spark, f"{scratch_dir}/b").count() == 0


def test_refuses_a_folder_that_holds_an_archive_and_damaged_records(spark, scratch_dir):
    folder = f"{scratch_dir}/archive"
    web_archive.write_archive(_table(spark, PAGES[:1]), folder, Stages(spark, "test"))
    with pytest.raises(FileExistsError):
        web_archive.write_archive(_table(spark, PAGES), folder, Stages(spark, "test"))
    record = web_archive.page_record(1, "u", b"payload", 7, "AAAA", None, web_archive.CAPTURED_AT)
    # Deliberately corrupted for this test.
    damaged = gzip.compress(gzip.decompress(record).replace(b"payload\r\n\r\n", b"PAYLOAD\r\n\r\n"))
    with pytest.raises(ValueError, match="damaged"):
        list(web_archive.read_records(io.BytesIO(damaged)))
