"""Saved pages in place of the live service, to check the paging reader over many queries at once.

Pages are laid out for look-up first: sorted by query and page in small blocks. A task lists the
tokens of a query once, with the block of each page. Requests follow the order of pages, so a
block mostly answers many in a row and is read once, however many pages a query has.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinlake.session import cut_lineage, scratch_path
from twinlake.sources import pages as P
from twinlake.sources.service import Client, RepeatedPage, ServiceError, follow
from twinlake.sources.typed_tables import file_system

# Queries in one folder of saved pages, about.
FOLDER = 1000
REQUESTS = "query_id long, request_no long, sent_token string, page_no long, documents long, outcome string"


class SavedPages:
    """Answers requests for one query as the service did; ``page_no`` is the last page that answered."""

    def __init__(self, pages: ds.Dataset, query_id: int):
        self.page_no, self.block, self.bodies = None, None, {}
        self.own = ds.field("query_id") == query_id
        self.blocks = [b for file in pages.get_fragments(self.own) for b in file.split_by_row_group(self.own, pages.schema)]
        self.place: dict[str | None, tuple[int, int]] = {}
        for i, block in enumerate(self.blocks):
            for p in block.to_table(pages.schema, columns=["request_token", "page_no"], filter=self.own).to_pylist():
                place = p["page_no"], i
                self.place[p["request_token"]] = min(place, self.place.get(p["request_token"], place))

    def page(self, page_no: int, block: int) -> tuple[str, str | None]:
        """Body and problem of a page; the last block read is kept."""
        if block != self.block:
            found = self.blocks[block].to_table(SAVED, columns=["page_no", "body", "problem"], filter=self.own)
            self.block, self.bodies = block, {p["page_no"]: (p["body"], p["problem"]) for p in found.to_pylist()}
        return self.bodies[page_no]

    def send(self, method: str, url: str, headers: dict, body: bytes, timeout: float = 0) -> tuple[int, str, str]:
        if "oauth2/token" in url:
            return 200, "OK", json.dumps({"access_token": "saved", "expires_on": 2**40})
        token, self.page_no = json.loads(body).get("continuationToken"), None
        if token not in self.place:
            return 404, "Not Found", ""
        self.page_no = self.place[token][0]
        body, problem = self.page(*self.place[token])
        return (200, "OK", body) if problem is None else (502, problem, "")


def requests(query_id: int, query: str, pages: ds.Dataset) -> Iterator[tuple]:
    """One row per request that reading a query takes, from the first page to where it ends."""
    saved = SavedPages(pages, query_id)
    client = Client({"endpoint": "https://saved", "tenantid": "", "clientid": "", "clientsecret": ""}, saved.send)
    number, token = 1, None
    try:
        for page in follow(client, query):
            number, token = page.number + 2, page.continuation_token
            documents = len(json.loads(page.body)["value"])
            yield query_id, page.number + 1, page.request_token, saved.page_no, documents, "end" if token is None else "next"
    except RepeatedPage:
        client.page(query, token)
        yield query_id, number, token, saved.page_no, None, "repeated"
    except ServiceError:
        yield query_id, number, token, saved.page_no, None, "no_page" if saved.page_no is None else "bad_page"


SAVED = pa.schema([("query_id", pa.int64()), ("request_token", pa.string()), ("page_no", pa.int64()), ("body", pa.string()), ("problem", pa.string())])


def replay(queries: DataFrame, pages: DataFrame) -> DataFrame:
    """Read every query (query_id, query_text) with the paging reader, answered by raw saved ``pages``."""
    path = scratch_path(queries.sparkSession, "replay")
    folders = queries.count() // FOLDER + 1
    folder = F.pmod(F.xxhash64("query_id"), F.lit(folders)).alias("folder")
    kept = P.dedupe_attempts(pages).join(queries.select("query_id"), "query_id", "left_semi")
    kept = kept.select("query_id", "request_token", "page_no", "body", P.page_problem(F.lit(200), "body").alias("problem"), folder)
    order = ["folder", "query_id", "page_no"]
    kept = cut_lineage(kept).repartitionByRange(*order).sortWithinPartitions(*order)
    kept.write.partitionBy("folder").option("parquet.block.size", 1 << 20).parquet(path)

    def read(batches):
        for b in batches:
            for folder, some in b.groupby("folder"):
                system, at = file_system(f"{path}/folder={folder}")
                # A folder without any page was never made.
                files = [f.path for f in system.get_file_info(fs.FileSelector(at, allow_not_found=True)) if f.path.endswith(".parquet")]
                stored = ds.dataset(files, schema=SAVED, filesystem=system, format="parquet")
                for q in some.itertuples():
                    rows = list(requests(q.query_id, q.query_text, stored))
                    yield pd.DataFrame(rows, columns=["query_id", "request_no", "sent_token", "page_no", "documents", "outcome"], dtype=object)

    return queries.select("query_id", "query_text", folder).repartition("query_id").mapInPandas(read, REQUESTS)
