"""A distributed reader for paged JSON APIs: many endpoints in one scan, failures as rows.

Each endpoint's pages 1, 2, ... are dealt to a few lanes, and each lane is a task of
its own: of four lanes, the second fetches pages 2, 6, 10 and so on. A lane ends at its
first page that is empty or not served, so every page before the end is fetched without
knowing their number, and at most one page a lane beyond it. A failure is a row like any
other and leaves the other endpoints alone.

Rows have the columns of recorded responses, so that the same rules judge both
(`operators.paging`). Paging is not a consistent snapshot and every read fetches anew,
so store the rows once and work from there, as `plans.live` does.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

HEADERS = {"Content-Type": "application/json"}
#: Answers that mean "try again".
PASSING = (429, 500, 502, 503, 504)
#: Stands for requests that no server answered; the reason takes the body's place.
NO_ANSWER = 0
_SCHEMA = "feed STRING, page INT, per_page INT, requested_at TIMESTAMP_NTZ, status INT, body STRING"


def fetch_page(url: str, headers: dict[str, str], timeout: float = 60.0) -> tuple[int, str]:
    """Status and body of one request. A missing file answers like a missing page."""
    try:
        with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout) as answer:
            return answer.status or 200, answer.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as refused:
        return refused.code, refused.read().decode("utf-8", "replace")
    except urllib.error.URLError as failed:
        return (404 if isinstance(failed.reason, FileNotFoundError) else NO_ANSWER), str(failed.reason)
    except OSError as failed:
        return NO_ANSWER, str(failed)


def has_records(status: int, body: str) -> bool:
    """Whether a page may be followed by another: it holds a JSON array that isn't empty."""
    try:
        found = json.loads(body) if status == 200 else None
    except ValueError:
        return False
    return isinstance(found, list) and bool(found)


class Lane(InputPartition):
    def __init__(self, feed: str, address: str, first: int) -> None:
        super().__init__((feed, first))
        self.feed, self.address, self.first = feed, address, first


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.feeds: dict[str, str] = json.loads(options["feeds"])
        self.headers: dict[str, str] = json.loads(options["headers"])
        self.per_page, self.lanes, self.retries = (int(options[k]) for k in ("per_page", "lanes", "retries"))
        self.pause = float(options["pause"])

    def partitions(self) -> list[Lane]:
        return [Lane(feed, address, first) for feed, address in self.feeds.items() for first in range(1, self.lanes + 1)]

    def read(self, lane: Lane) -> Iterator[tuple]:
        page, more = lane.first, True
        while more:
            url = lane.address.replace("{page}", str(page)).replace("{per_page}", str(self.per_page))
            for wait in [*(self.pause * 2**i for i in range(self.retries)), None]:
                sent = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, body = fetch_page(url, self.headers)
                if wait is None or status not in (*PASSING, NO_ANSWER):
                    break
                time.sleep(wait)
            yield lane.feed, page, self.per_page, sent, status, body
            page, more = page + self.lanes, has_records(status, body)


class PagedApiSource(DataSource):
    """Options: feeds and headers (JSON objects), per_page, lanes, retries and pause."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return _SCHEMA

    def reader(self, schema) -> PagedApiReader:
        return PagedApiReader(self.options)


def address_of(endpoint: str) -> str:
    """An endpoint's address with the query parameters page and per_page, unless it names their places itself."""
    return endpoint if "{page}" in endpoint else f"{endpoint}{'&' if '?' in endpoint else '?'}page={{page}}&per_page={{per_page}}"


def read_responses(
    spark: SparkSession, feeds: dict[str, str], per_page: int = 200, headers: dict[str, str] | None = None, lanes: int = 4, retries: int = 2, pause: float = 1.0
) -> DataFrame:
    """Fetch all pages of each feed: feed, page, per_page, requested_at, status and body.

    `feeds` maps names to addresses. `headers` go with every request, by default a
    JSON content type. Passing failures are tried `retries` more times, after `pause`
    seconds, then twice as many. `lanes` is also the greatest number of requests that
    one endpoint gets at a time.
    """
    spark.dataSource.register(PagedApiSource)
    addresses = {feed: address_of(endpoint) for feed, endpoint in feeds.items()}
    options = {"feeds": json.dumps(addresses), "headers": json.dumps(HEADERS if headers is None else headers)}
    return spark.read.format("paged_api").options(**options, per_page=per_page, lanes=lanes, retries=retries, pause=pause).load()
