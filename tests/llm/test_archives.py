"""Conversion of web archives, over ARC files written here as the format describes them."""

from __future__ import annotations

import gzip
import os

import pytest

from martcheck.llm.archives import ArchiveError, convert_archives, parse_arc, read_warc, sha1_digest

_FIELDS_1 = b"URL IP-address Archive-date Content-type Archive-length\n"
_FIELDS_2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def _arc(version: int, records: list[tuple[bytes, bytes, bytes, bytes]]) -> bytes:
    """An ARC file of ``(url, time, type, block)``."""
    more = b"" if version == 1 else b" 200 - - 0 a.arc"
    about = b"%d 0 maker\n" % version + (_FIELDS_1 if version == 1 else _FIELDS_2)
    out = b"filedesc://a.arc 0.0.0.0 19970101000000 text/plain%s %d\n%s\n" % (more, len(about), about)
    for url, time, kind, block in records:
        out += b"%s 192.0.2.7 %s %s%s %d\n%s\n" % (url, time, kind, more, len(block), block)
    return out


def _http(payload: bytes) -> bytes:
    return b"HTTP/1.0 200 OK\r\nServer: made up\r\n\r\n" + payload


@pytest.fixture
def folder(spark, tmp_path):
    page, tricky = b"<p>one\r\n\r\ntwo</p>", b"\r\n\r\nWARC/1.1\r\n\xff\x00http://x 1.1.1.1 19990101000000 a/b 3\n"
    first = _arc(1, [(b"http://a/ b", b"19990102030405", b"text/html", _http(page)), (b"http://b", b"199901020304", b"text/html; x", _http(b"")),
                     (b"http://c", b"19990102030406", b"text/html", _http(tricky))])
    second = _arc(2, [(b"http://d", b"19980102030405", b"text/html", _http(page)), (b"ftp://e", b"20000101000000", b"text/plain", b"a file"),
                      (b"http://f", b"20000101000000", b"text/html", _http(b"")), (b"http://g", b"20000101000000", b"text/html", _http(b"z" * 9_000_000))])
    os.mkdir(tmp_path / "arc")
    (tmp_path / "arc/one.arc").write_bytes(first)
    (tmp_path / "arc/two.arc.gz").write_bytes(gzip.compress(second))
    convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    return {"page": page, "tricky": tricky, "path": tmp_path, "records": {r["url"]: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}}


def test_records_come_back_with_their_payloads(folder):
    records = folder["records"]
    assert len(records) == 7
    assert bytes(records["http://c"]["payload"]) == folder["tricky"]
    assert bytes(records["ftp://e"]["payload"]) == b"a file" and records["ftp://e"]["type"] == "resource"
    assert len(records["http://g"]["payload"]) == 9_000_000
    assert records["http://b"]["time"] == "1999-01-02T03:04:00Z"
    assert records["http://a/ b"]["headers"] == _http(b"").decode()


def test_later_captures_refer_to_the_first(folder):
    records = folder["records"]
    first, later = records["http://d"], records["http://a/ b"]
    assert (first["type"], first["refers_to"], bytes(first["payload"])) == ("response", None, folder["page"])
    assert (later["type"], later["refers_to"], bytes(later["payload"])) == ("revisit", first["record_id"], b"")
    assert later["payload_digest"] == first["payload_digest"] == sha1_digest(folder["page"])
    assert records["http://f"]["refers_to"] == records["http://b"]["record_id"]


def test_files_are_whole_records_in_a_row(folder):
    for path in (folder["path"] / "warc").glob("*.txt.gz"):
        content = gzip.decompress(path.read_bytes())
        assert not content or (content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n"))


def test_identifiers_are_the_same_each_time():
    content = _arc(1, [(b"http://a", b"19990102030405", b"text/html", _http(b"x"))] * 2)
    ids = [[row[0] for row in parse_arc(content, "a.arc")] for _ in range(2)]
    assert ids[0] == ids[1] and len(set(ids[0])) == 2


@pytest.mark.parametrize("content", [
    _arc(1, [(b"http://a", b"19990102030405", b"text/html", b"x" * 50)])[:-20],
    _arc(3, [(b"http://a", b"19990102030405", b"text/html", b"x")]),
    b"no archive\n"])
def test_broken_files_are_refused(content):
    with pytest.raises(ArchiveError):
        list(parse_arc(content, "a.arc"))


def test_an_empty_file_has_no_records():
    assert list(parse_arc(b"", "a.arc")) == [] == list(parse_arc(_arc(1, []), "a.arc"))
