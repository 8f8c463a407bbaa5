"""The rate-limited persons REST API as a distributed Spark source.

The API has no paging, so reads are sliced into birth-date windows (see
``operators.windows``) and every window is one request. Requests run on the
executors, never on the driver:

* ``fetch_requests`` turns a DataFrame of requests (for instance
  ``request_plan``'s output) into a DataFrame of outcomes with ``mapInPandas``;
* ``PersonsApiDataSource`` is a Python data source
  (``spark.read.format("persons_api")``) that plans one partition per group of
  windows of a single span. As a stream (``spark.readStream``) it fetches each window
  once and remembers in the checkpoint up to which date it has come.

Retry policy: a response is good when it is HTTP 200 with a JSON body; a read
timeout ends the request at once; any other failure (connection error, bad JSON,
non-200 status) is retried until ``max_attempts`` are used, waiting
``retry_sleep_s`` before each retry. Every decoded response is followed by the
throttle pause. With k tasks fetching at once, each task pauses k times longer,
so the cluster as a whole keeps to the API's rate.

The transport and the sleep function are injectable, so tests and offline runs
need no network.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

OUTCOME_FIELDS = [
    T.StructField("attempts", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("sleep_seconds", T.DoubleType()),
]


class TransportError(Exception):
    """A request got no usable response; ``kind`` is 'connection_error' or 'read_timeout'."""

    def __init__(self, kind: str, message: str = ""):
        super().__init__(message or kind)
        self.kind = kind


@dataclass(frozen=True)
class RetryPolicy:
    """Attempts, timeout and pauses of one request."""

    max_attempts: int = 4
    timeout_s: float = 30.0
    retry_sleep_s: float = 60.0
    throttle_s: float = 0.5


Transport = Callable[[str, float], tuple[int, str]]


@dataclass(frozen=True)
class HttpTransport:
    """Sends one HTTP request per URL, with headers (an access token, for instance) and a body if given."""

    method: str = "GET"
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    body: str | None = None

    def __call__(self, url: str, timeout_s: float) -> tuple[int, str]:
        """(status, body text). Connection failures and timeouts raise TransportError."""
        data = None if self.body is None else self.body.encode("utf-8")
        request = urllib.request.Request(url, data=data, headers=dict(self.headers), method=self.method)
        try:
            with urllib.request.urlopen(request, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace")
        except TimeoutError as e:
            raise TransportError("read_timeout", str(e)) from e
        except (urllib.error.URLError, ConnectionError, OSError) as e:
            raise TransportError("connection_error", str(e)) from e


def _decodes(body: str | None) -> bool:
    if body is None:
        return False
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


def fetch_one(url: str, transport: Transport, policy: RetryPolicy,
              sleep: Callable[[float], None] = time.sleep, throttle_scale: float = 1.0) -> dict:
    """Fetch one URL under ``policy``; the outcome as a dict of the ``OUTCOME_FIELDS``."""
    slept = 0.0
    status: int | None = None
    error: str | None = None
    for attempt in range(1, policy.max_attempts + 1):
        body = None
        try:
            status, body = transport(url, policy.timeout_s)
            error = None
        except TransportError as e:
            status, error = None, e.kind
            if e.kind == "read_timeout":
                return dict(attempts=attempt, outcome="failed", http_status=None, error=error, body=None,
                            sleep_seconds=slept)
        decoded = _decodes(body)
        if decoded:
            pause = policy.throttle_s * throttle_scale
            sleep(pause)
            slept += pause
        elif error is None:
            error = "invalid_json"
        if status == 200 and decoded:
            return dict(attempts=attempt, outcome="ok", http_status=status, error=None, body=body,
                        sleep_seconds=slept)
        if attempt < policy.max_attempts:
            sleep(policy.retry_sleep_s)
            slept += policy.retry_sleep_s
    return dict(attempts=policy.max_attempts, outcome="failed", http_status=status, error=error, body=None,
                sleep_seconds=slept)


def _ship_by_value(*objs) -> None:
    """Let executors unpickle these objects' modules without the package installed there."""
    for obj in objs:
        mod = importlib.import_module(getattr(obj, "__module__", __name__))
        if mod.__name__ not in ("builtins", "__main__"):
            cloudpickle.register_pickle_by_value(mod)


def fetch_requests(
    requests: DataFrame,
    transport: Transport = HttpTransport(),
    policy: RetryPolicy = RetryPolicy(),
    parallelism: int = 4,
    url_col: str = "url",
    sleep: Callable[[float], None] = time.sleep,
    chunk_rows: int = 64,
) -> DataFrame:
    """One outcome row per request row, fetched by ``parallelism`` concurrent tasks.

    The request columns are kept and the ``OUTCOME_FIELDS`` are added. The
    requests are spread round-robin over ``parallelism`` partitions; each task
    scales its throttle by ``parallelism`` so the global rate stays at the
    policy's. Responses leave the task every ``chunk_rows`` requests, so a task
    never holds more than that many bodies. The result should be written (or
    checkpointed) before it is used twice, so no request is sent again by a
    second action.
    """
    _ship_by_value(fetch_one, transport, sleep)
    out_schema = T.StructType(requests.schema.fields + OUTCOME_FIELDS)
    names = [f.name for f in OUTCOME_FIELDS]

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for lo in range(0, len(pdf), chunk_rows):
                part = pdf.iloc[lo:lo + chunk_rows]
                results = [fetch_one(u, transport, policy, sleep, float(parallelism)) for u in part[url_col]]
                out = part.copy()
                for n in names:
                    out[n] = [r[n] for r in results]
                out["attempts"] = out["attempts"].astype("int32")
                out["http_status"] = pd.array([r["http_status"] for r in results], dtype="Int32")
                yield out

    return requests.repartition(parallelism).mapInPandas(fetch_batches, out_schema)


# ---------------------------------------------------------------- Python data source

try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
except ImportError:  # older Spark without Python data sources
    DataSource = DataSourceReader = DataSourceStreamReader = InputPartition = object


def resolve_transport(options: Mapping[str, str]) -> Transport:
    """The function that option ``transport`` names as 'module:function', or else HTTP as the options say."""
    if spec := options.get("transport"):
        module, _, name = spec.partition(":")
        return getattr(importlib.import_module(module), name)
    headers = {k[len("header."):]: v for k, v in options.items() if k.lower().startswith("header.")}
    return HttpTransport(options.get("method", "GET"), headers, options.get("body"))


class WindowGroup(InputPartition):
    """Windows fetched by one task: (start, end) date strings."""

    def __init__(self, windows: list[tuple[str, str]]):
        self.windows = windows


class _WindowReader:
    """Cuts the span that the options name into windows and fetches them."""

    def __init__(self, options: dict):
        self.options = options

    def _span(self) -> tuple[dt.date, dt.date]:
        end = self.options.get("end_date") or self.options["as_of"]
        return dt.date.fromisoformat(self.options["start_date"]), dt.date.fromisoformat(end)

    def _windows(self, start: dt.date, end: dt.date) -> list[tuple[str, str]]:
        as_of = dt.date.fromisoformat(self.options["as_of"])
        step = int(self.options.get("interval_days", "365"))
        if step < 1:
            raise ValueError("interval_days must be at least 1")
        out = []
        d = start
        while d <= end:
            if d != as_of:
                out.append((d.isoformat(), min(d + dt.timedelta(days=step - 1), end).isoformat()))
            d += dt.timedelta(days=step)
        return out

    def _groups(self, windows: list[tuple[str, str]]) -> list[WindowGroup]:
        k = max(1, int(self.options.get("parallelism", "4")))
        return [WindowGroup(windows[i::k]) for i in range(k) if windows[i::k]]

    def read(self, partition):
        n = len(self._windows(*self._span()))
        quota = self.options.get("quantity") or int(self.options.get("target_rows", "30000")) // max(n - 1, 1)
        base = self.options.get("base_url", "https://persons-api.example.test/v2").rstrip("/")
        policy = RetryPolicy(
            max_attempts=int(self.options.get("max_attempts", "4")),
            retry_sleep_s=float(self.options.get("retry_sleep_s", "60")),
            throttle_s=float(self.options.get("throttle_s", "0.5")),
        )
        transport = resolve_transport(self.options)
        scale = float(self.options.get("parallelism", "4"))
        for ws, we in partition.windows:
            url = f"{base}/persons?_quantity={quota}&_birthday_start={ws}&_birthday_end={we}"
            r = fetch_one(url, transport, policy, time.sleep, scale)
            yield (ws, we, url, r["attempts"], r["outcome"], r["http_status"], r["error"], r["body"],
                   r["sleep_seconds"])


class PersonsApiReader(_WindowReader, DataSourceReader):
    """Plans window groups on the driver from the options and fetches them on executors."""

    def partitions(self):
        return self._groups(self._windows(*self._span()))


class PersonsApiStreamReader(_WindowReader, DataSourceStreamReader):
    """The same windows as a stream whose offset is the first birth date not fetched yet.

    A later run with a later ``end_date`` goes on where the last one ended. A micro-batch holds all
    open windows; one that failed is fetched again, a committed one never is.
    """

    def initialOffset(self) -> dict:
        return {"next": self._span()[0].isoformat()}

    def latestOffset(self) -> dict:
        return {"next": (self._span()[1] + dt.timedelta(days=1)).isoformat()}

    def partitions(self, start: dict, end: dict):
        last = dt.date.fromisoformat(end["next"]) - dt.timedelta(days=1)
        return self._groups(self._windows(dt.date.fromisoformat(start["next"]), last))


class PersonsApiDataSource(DataSource):
    """``spark.read.format("persons_api")``: one row per window with the raw response.

    Options: start_date, end_date (default as_of), as_of, interval_days,
    target_rows (or quantity, the persons per call), base_url, parallelism, max_attempts, retry_sleep_s, throttle_s,
    method, body, header.<name> and transport ('module:function', default HTTP).
    """

    @classmethod
    def name(cls) -> str:
        return "persons_api"

    def schema(self) -> str:
        return ("window_start string, window_end string, url string, attempts int, outcome string, "
                "http_status int, error string, body string, sleep_seconds double")

    def reader(self, schema):
        return PersonsApiReader(self.options)

    def streamReader(self, schema):
        return PersonsApiStreamReader(self.options)
