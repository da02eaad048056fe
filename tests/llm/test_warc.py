import base64
import gzip
import hashlib
import io
import zlib

import pytest

from locusweave.llm.warc import inflated, normalise_archives, read_archives, read_records, split_records, write_archives


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def expected(rows, least=0):
    out = []
    for page_id, _, html in rows:
        same = [p for p, _, h in rows if (h or "") == (html or "") and p is not None]
        size = len((html or "").encode())
        first = min(same, default=None)
        revisit = size >= least and page_id is not None and first < page_id
        out.append((page_id, size, digest(html), "revisit" if revisit else "response", first if revisit else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("least", [0, 10])
def test_round_trip_of_all_pages(spark, tmp, least):
    # Made-up pages, with line breaks that look like the end of a record.
    html = ["<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\n\r\n", "<p>a</p>", "x" * 3_000_000, "\n", "<p>long enough</p>", "<p>long enough</p>"]
    rows = [(i * 5 % 9, "http://a b/\r\n" if i % 2 else None, h) for i, h in enumerate(html)] + [(None, None, "<p>a</p>"), (4, "u", html[8])]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int")
    write_archives(pages.repartition(3), f"{tmp}/whole", least_revisit_bytes=least)
    archives = normalise_archives(f"{tmp}/whole", f"{tmp}/single", spark)
    assert sum(r.records for r in archives.collect()) == len(rows)
    assert sorted(map(tuple, read_archives(archives).collect()), key=repr) == expected(rows, least)
    for r in archives.collect():
        with gzip.open(r.archive) as f:  # still an ordinary gzip file
            names = [fields["warc-record-id"] for fields, _ in split_records(iter([f.read()]))]
        assert [x["warc-record-id"] for x, _, _ in read_records(r.archive, set(names[-1:]))] == [n for n in names if n == names[-1]]


def test_streams_of_several_members_in_small_chunks(tmp):
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n1\r\n\r\n\r\n\r\n"
    with open(f"{tmp}/x.gz", "wb") as f:
        f.write(gzip.compress(record * 2) + gzip.compress(record))
    with open(f"{tmp}/x.gz", "rb") as f:
        assert [r for _, r in split_records(inflated(f, chunk=7))] == [record] * 3
    with pytest.raises(ValueError):
        list(split_records(iter([record[:-6]])))


def test_archive_cut_off_between_records_is_an_error():
    record = b"WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    packer = zlib.compressobj(wbits=31)
    whole_record = packer.compress(record) + packer.flush(zlib.Z_SYNC_FLUSH)  # made up: the rest of the stream is missing
    with pytest.raises(ValueError, match="gzip member"):
        list(split_records(inflated(io.BytesIO(whole_record))))


def test_empty_table(spark, tmp):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp}/whole")
    assert read_archives(normalise_archives(f"{tmp}/whole", f"{tmp}/single", spark)).count() == 0
