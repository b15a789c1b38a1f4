"""A Spark data source that runs queries against a hosted twin service and yields raw pages.

Register it once per session, then read with the short name::

    spark.dataSource.register(TwinQuerySource)
    pages = (spark.read.format("twinquery")
             .option("endpoint", "https://example.twins.net").option("tenantId", ...)
             .option("clientId", ...).option("clientSecret", ...)
             .option("queries", json.dumps(["SELECT * FROM DIGITALTWINS"])).load())

Each query is one input partition, fetched on an executor: the first request sends the query
text, later ones send only the continuation token, byte for byte, until the service returns
none. A query's pages arrive in order; disjoint queries run in parallel. The rows are pages
(query_idx, page_no, request_token, continuation_token, body); unpacking, inference and
decoding happen afterwards as ordinary DataFrame jobs. A retried task restarts its query, so
save the pages before inferring over all of them and decoding.

Option ``continuationToken`` starts from a saved token instead of the first page. As a stream
(``spark.readStream``), the position saved in the stream's checkpoint is each query's token, so a
stopped read goes on with the next page::

    pages = spark.readStream.format("twinquery").options(...).load()

``twins`` reads the same queries as one typed table with nested columns, from code or SQL. Its
schema comes from the first ``limit`` documents of each query, or from the caller::

    spark.dataSource.register(TwinTableSource)
    twins = spark.read.format("twins").options(..., limit=50).load()
    twins = spark.read.format("twins").schema("`$dtId` string, level double").options(...).load()
    spark.sql("CREATE TEMPORARY VIEW twins USING twins OPTIONS (endpoint '...', query '...', ...)")
"""

from __future__ import annotations

import importlib
import json
import runpy
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition, SimpleDataSourceStreamReader
from pyspark.sql.types import StructType

from twinlake.operators import plain
from twinlake.operators.decode import check_supported
from twinlake.sources.options import DEFAULT_SAMPLE_LIMIT, MAX_SAMPLE_LIMIT, MIN_SAMPLE_LIMIT

# Public constants of the hosted service and its identity provider.
API_VERSION = "2020-10-31"
SERVICE_RESOURCE = "0b07f429-9f4b-4714-9392-cc5e8e80c8b0"
TOKEN_URL = "https://login.microsoftonline.com/{tenant}/oauth2/token"
PAGE_SIZE = 100
REQUIRED = ("tenantid", "clientid", "clientsecret", "endpoint")


class OptionsError(ValueError):
    """Reader options that would be rejected before any request."""


class ServiceError(RuntimeError):
    """A failed request to the identity provider or the twin service."""


class RepeatedPage(ServiceError):
    """The service sent back a token that it was asked before; reading on would never end."""


def check_options(options: dict) -> dict:
    """Validate reader options (keys are case-insensitive); raise one error listing all problems."""
    o = {k.lower(): v for k, v in options.items()}
    problems = [f"missing option {k}" for k in REQUIRED if not str(o.get(k, "")).strip()]
    ep = str(o.get("endpoint", "")).strip()
    if ep:
        u = urllib.parse.urlparse(ep)
        if u.scheme.lower() != "https" or not u.netloc:
            problems.append("endpoint must be an https URL with a host")
    queries = json.loads(o["queries"]) if o.get("queries") else ([o["query"]] if o.get("query") is not None else [])
    if not queries:
        problems.append("missing option query")
    elif any(not str(q).strip() for q in queries):
        problems.append("query must not be blank")
    limit = str(o.get("limit", DEFAULT_SAMPLE_LIMIT)).strip()
    if not limit.isascii() or not limit.isdigit() or not MIN_SAMPLE_LIMIT <= int(limit) <= MAX_SAMPLE_LIMIT:
        problems.append(f"limit must be a whole number from {MIN_SAMPLE_LIMIT} to {MAX_SAMPLE_LIMIT}")
    if o.get("continuationtoken") is not None and len(queries) > 1:
        problems.append("continuationToken needs a single query")
    if problems:
        raise OptionsError("; ".join(problems))
    return {**o, "limit": int(limit or 0), "_queries": queries}


def http_transport(method: str, url: str, headers: dict, body: bytes, timeout: float = 60.0):
    """Send one HTTP request; returns (status, reason, text)."""
    req = urllib.request.Request(url, data=body, headers=headers, method=method)
    try:
        with urllib.request.urlopen(req, timeout=timeout) as r:
            return r.status, r.reason, r.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return e.code, e.reason, e.read().decode("utf-8", "replace")


def _load_transport(spec: str | None):
    """``module:function`` or ``/folder/file.py:function`` in place of ``http_transport``."""
    if not spec:
        return http_transport
    where, _, name = spec.rpartition(":")
    return runpy.run_path(where)[name] if where.endswith(".py") else getattr(importlib.import_module(where), name)


class Client:
    """Per-task client: one bearer token, reused until it expires."""

    def __init__(self, o: dict, send=None):
        self.o = o
        self.send = send or _load_transport(o.get("transport"))
        self.token = None
        self.expires = 0.0

    def bearer(self) -> str:
        if self.token and time.time() < self.expires - 60:
            return self.token
        form = urllib.parse.urlencode({
            "client_id": self.o["clientid"],
            "client_secret": self.o["clientsecret"],
            "resource": self.o.get("resource", SERVICE_RESOURCE),
            "grant_type": "client_credentials",
        }).encode("utf-8")
        url = self.o.get("tokenurl") or TOKEN_URL.format(tenant=urllib.parse.quote(self.o["tenantid"]))
        status, reason, text = self.send("POST", url, {"Content-Type": "application/x-www-form-urlencoded"}, form)
        if status != 200:
            raise ServiceError(f"token request failed: {status} {reason}")
        data = json.loads(text)
        self.token = data["access_token"]
        self.expires = float(data.get("expires_on", 0))
        return self.token

    def page(self, query: str, token: str | None):
        u = urllib.parse.urlparse(self.o["endpoint"])
        url = f"{u.scheme}://{u.netloc}/query?api-version={API_VERSION}"
        payload = {"continuationToken": token} if token is not None else {"query": query}
        headers = {
            "Authorization": f"Bearer {self.bearer()}",
            "Content-Type": "application/json",
            "max-items-per-page": str(PAGE_SIZE),
        }
        status, reason, text = self.send("POST", url, headers, json.dumps(payload).encode("utf-8"))
        if status != 200:
            raise ServiceError(f"query failed: {status} {reason}: {text}")
        try:
            body = json.loads(text)
        except ValueError:
            raise ServiceError("query result is not JSON") from None
        if not isinstance(body, dict) or not isinstance(body.get("value"), list):
            raise ServiceError("query result has no value array")
        return text, body.get("continuationToken")


class Page(NamedTuple):
    """One answered request: its number from 0, the token sent and the one received, and the body."""

    number: int
    request_token: str | None
    continuation_token: str | None
    body: str


def follow(client: Client, query: str, token: str | None = None) -> Iterator[Page]:
    """Pages of a query from ``token`` (None: the first page) to the last, each requested once."""
    number, sent = 0, set()
    while True:
        if hash(token) in sent:
            raise RepeatedPage("query result repeats a page")
        sent.add(hash(token))
        text, following = client.page(query, token)
        yield Page(number, token, following, text)
        if following is None:
            return
        number, token = number + 1, following


class _QueryPartition(InputPartition):
    def __init__(self, idx: int, query: str):
        super().__init__(idx)
        self.idx = idx
        self.query = query


class TwinQueryReader(DataSourceReader):
    def __init__(self, options: dict):
        self.o = check_options(options)

    def partitions(self):
        return [_QueryPartition(i, q) for i, q in enumerate(self.o["_queries"])]

    def read(self, partition):
        max_pages = int(self.o.get("maxpages", 0) or 0)
        for page in follow(Client(self.o), partition.query, self.o.get("continuationtoken")):
            yield (partition.idx, *page)
            if page.number + 1 == max_pages:
                return


class TwinQueryStream(SimpleDataSourceStreamReader):
    """One page of every unfinished query per batch; the position is each query's number of pages and next token."""

    def __init__(self, options: dict):
        self.o = check_options(options)
        self.client = Client(self.o)

    def initialOffset(self):
        return {str(i): [0, self.o.get("continuationtoken")] for i in range(len(self.o["_queries"]))}

    def read(self, start):
        rows, end = [], {}
        for i, (number, token) in start.items():
            if number < 0:
                end[i] = [number, None]
                continue
            text, following = self.client.page(self.o["_queries"][int(i)], token)
            rows.append((int(i), number, token, following, text))
            # A finished query keeps its place with a negative number.
            end[i] = [-1 if following is None else number + 1, following]
        return iter(rows), end

    def readBetweenOffsets(self, start, end):
        # Only for a batch that was planned, but not finished, before a restart.
        return self.read(start)[0]


class TwinQuerySource(DataSource):
    """Short name ``twinquery``; options as in :func:`check_options`, plus ``maxPages`` and ``transport``."""

    @classmethod
    def name(cls):
        return "twinquery"

    def schema(self):
        return "query_idx int, page_no long, request_token string, continuation_token string, body string"

    def reader(self, schema):
        return TwinQueryReader(self.options)

    def simpleStreamReader(self, schema):
        return TwinQueryStream(self.options)

    def __repr__(self):
        return "TwinQuerySource()"


class TwinTableReader(TwinQueryReader):
    def __init__(self, options: dict, schema: StructType):
        super().__init__(options)
        self.columns = plain.columns(schema)

    def read(self, partition):
        for _, _, _, _, body in super().read(partition):
            for doc in json.loads(body)["value"]:
                yield plain.decode_tuple(self.columns, doc)


class TwinTableSource(DataSource):
    """Short name ``twins``: the documents of all queries as typed columns, one row each.

    All options are checked before the first request. A caller's schema needs no sample.
    """

    @classmethod
    def name(cls):
        return "twins"

    def schema(self):
        o = check_options(self.options)
        client, sample = Client(o), []
        for query in o["_queries"]:
            left = o["limit"]
            for page in follow(client, query, o.get("continuationtoken")):
                docs = json.loads(page.body)["value"][:left]
                sample += docs
                left -= len(docs)
                if not left:
                    break
        schema = plain.infer(sample)
        if not schema.fields:
            raise ServiceError("no document to infer a schema from; name the columns yourself")
        return schema

    def reader(self, schema):
        check_supported(schema)
        return TwinTableReader(self.options, schema)

    def __repr__(self):
        return "TwinTableSource()"
