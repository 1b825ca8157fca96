"""Archive web pages as WARC responses and derive metadata and plain-text records from them.

Every derived record names the response it was made from (``WARC-Refers-To``), repeats its
target, date and payload digest, and has digests of its own.  Record ids follow from the
content, so a rerun gives the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.arrays import slices

SCHEMA = "page_id long, record_id string, refers_to string, type string, target_uri string, date string, content_type string, payload_digest string, block_digest string, block binary"
COLUMNS = [part.split()[0] for part in SCHEMA.split(", ")]
TYPES = pa.schema([("page_id", pa.int64()), *((c, pa.string()) for c in COLUMNS[1:-1]), ("block", pa.binary())])
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
#: Elements whose content is no markup; they end at their own end tag only.
RAW = {"script", "style", "title", "textarea"}
#: Elements whose text a page does not show.
UNSEEN = {"script", "style", "title", "head", "noscript", "template"}
#: Elements that start a new line.
BLOCKS = set("p div br li ul ol tr td th table h1 h2 h3 h4 h5 h6 section article header footer nav main aside pre blockquote title body html".split())
#: The end of a tag, or a quote that starts a value.
TAG_STOP = re.compile(r""">|=\s*["']""")
HREF = re.compile(r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
CHARSET = re.compile(r"""charset\s*=\s*["']?([^\s;"']+)""", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id, kind: str, uri: str, date: str, content_type: str, block: bytes, payload: str, refers_to: str | None = None) -> dict:
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {page_id} {uri} {date} {refers_to} {digest(block)}')}>"
    return dict(zip(COLUMNS, (page_id, name, refers_to, kind, uri, date, content_type, payload, digest(block), block), strict=True))


class Page:
    """The title, the links and the shown text of a page, read in one pass.

    A comment, a quote or a raw element that never ends takes the rest of the page, as in a
    browser.  What was looked for in vain once is not looked for again, so the time
    grows with the page's length whatever it holds.
    """

    def __init__(self, source: str):
        self.title: str | None = None
        self.links: list[str] = []
        self.source, self.lower, self.absent = source, source.lower() if source.isascii() else re.sub("[A-Z]+", lambda m: m[0].lower(), source), set()
        text, at, unseen = [], 0, None
        while at < len(source):
            start = source.find("<", at)
            if start < 0:
                start = len(source)
            if unseen is None:
                text.append(source[at:start])
            tag = TAG.match(source, start)
            if tag is None:
                if source.startswith("<!--", start):
                    at = self._after("-->", start + 4)
                elif source.startswith(("<!", "<?", "</"), start):
                    at = self._after(">", start + 2)
                else:
                    at = start + 1
                    text += "<" if unseen is None and start < len(source) else ""
                continue
            closing, name = tag[1] == "/", tag[2].lower()
            at = self._tag_end(tag.end())
            if name in BLOCKS and unseen is None:
                text.append("\n")
            if closing:
                unseen = None if name == unseen else unseen
            elif name in RAW:
                end = self._find(f"</{name}", at)
                inner, at = source[at:end], end
                if name == "title" and self.title is None:
                    self.title = html.unescape(inner).strip()
                if name not in UNSEEN and unseen is None:
                    text.append(inner)
            elif name in UNSEEN and unseen is None and self._find(f"</{name}", at) < len(source):
                unseen = name
            elif name == "a" and (link := HREF.search(source, tag.end(), at)):
                self.links.append(html.unescape(next(filter(None, link.groups()), "")))
        lines = (" ".join(line.split()) for line in html.unescape("".join(text)).split("\n"))
        self.text = "\n".join(line for line in lines if line)

    def _find(self, what: str, at: int) -> int:
        """Where ``what`` (in lower case) comes next, or the end of the page."""
        found = -1 if what in self.absent else self.lower.find(what, at)
        if found < 0:
            self.absent.add(what)
            return len(self.source)
        return found

    def _after(self, what: str, at: int) -> int:
        return self._find(what, at) + len(what)

    def _tag_end(self, at: int) -> int:
        """The place after a tag; a ``>`` inside quotes does not end it."""
        while at < len(self.source):
            stop = TAG_STOP.search(self.source, at)
            if stop is None:
                return len(self.source)
            if stop[0] == ">":
                return stop.end()
            at = self._after(stop[0][-1], stop.end())
        return at


def plain_text(page: str) -> str:
    """What a page shows, a line for each block."""
    return Page(page).text


def body_text(headers: list[list[str]], body: bytes) -> str:
    """The page in a response body, by its stated content encoding and charset; UTF-8 if that is missing or unknown."""
    stated = {name.lower(): value for name, value in headers}
    try:
        for coding in reversed(stated.get("content-encoding", "").lower().replace(" ", "").split(",")):
            if coding in ("gzip", "x-gzip", "deflate"):
                body = zlib.decompress(body, zlib.MAX_WBITS | 32)
    except zlib.error:
        pass  # stated but not so
    charset = CHARSET.search(stated.get("content-type", ""))
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def response(page_id, uri: str, page: str, date: str) -> dict:
    body = page.encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n"
    return record(page_id, "response", uri, date, "application/http; msgtype=response", head.encode() + body, digest(body))


def derived(source: dict) -> list[dict]:
    """The metadata and conversion records of a response record."""
    head, _, body = source["block"].partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers = [[part.strip() for part in line.partition(":")[::2]] for line in lines]  # a name may come twice
    page = Page(body_text(headers, body))
    about = {
        "status": status, "headers": headers, "payload_digest": source["payload_digest"], "block_digest": source["block_digest"],
        "title": page.title, "links": page.links,
    }
    same = source["page_id"], source["target_uri"], source["date"], source["record_id"]
    page_id, uri, date, refers_to = same
    return [
        record(page_id, "metadata", uri, date, "application/json", json.dumps(about, ensure_ascii=False).encode(), source["payload_digest"], refers_to),
        record(page_id, "conversion", uri, date, "text/plain", page.text.encode(), source["payload_digest"], refers_to),
    ]


def serialize(row: dict) -> bytes:
    """A record as one gzip member of a WARC file."""
    fields = {
        "WARC-Type": row["type"], "WARC-Record-ID": row["record_id"], "WARC-Refers-To": row["refers_to"], "WARC-Target-URI": row["target_uri"], "WARC-Date": row["date"],
        "WARC-Payload-Digest": row["payload_digest"], "WARC-Block-Digest": row["block_digest"], "Content-Type": row["content_type"], "Content-Length": len(row["block"]),
    }
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + row["block"] + b"\r\n\r\n", mtime=0)


def _each(rows: DataFrame, text: int, make) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_pylist([made for row in part.to_pylist() for made in make(row)], TYPES)

    return rows.mapInArrow(work, SCHEMA)


def archive_pages(pages: DataFrame, date: str) -> DataFrame:
    """A response record for every page (page_id, url, html) fetched at ``date``.

    A null page is an empty body and a null address an empty target.  Repeated rows give equal
    records.  Other columns are ignored.
    """
    return _each(pages.select("page_id", "url", "html"), 2, lambda p: [response(p["page_id"], p["url"] or "", p["html"] or "", date)])


def derive(responses: DataFrame) -> DataFrame:
    """A metadata record and a conversion record for every response record."""
    return _each(responses.select(*COLUMNS), COLUMNS.index("block"), derived)


def page_derivatives(spark, data_dir: str, date: str = "2026-12-02T00:00:00Z") -> DataFrame:
    """The metadata and plain-text records of all pages."""
    return derive(archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), date))
