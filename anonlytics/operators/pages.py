"""Captured API responses: pick each request's page, check its envelope, unpack its persons.

The input is the extractor's HTTP log, one row per attempt. A log row written twice
shares its ``fetch_id`` and is kept once. Per request, at most four attempts count
(the retry budget). Everything is expressed with built-in JSON and higher-order
functions; per-request state is at most four attempts, gathered with a bounded
``collect_list``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anonlytics.functions.persons import parse_birth_date
from anonlytics.sources.tables import ENVELOPE

MAX_ATTEMPTS = 4
RETRY_SLEEP_S = 60.0
THROTTLE_S = 0.5


def is_json(body: Column) -> Column:
    """True when the whole text is one JSON value."""
    wrapped = F.concat(F.lit("["), body, F.lit("]"))
    return F.coalesce(F.try_parse_json(wrapped).isNotNull() & (F.json_array_length(wrapped) == 1), F.lit(False))


def is_json_object(body: Column) -> Column:
    """True when the whole text is one JSON object."""
    return is_json(body) & F.json_object_keys(body).isNotNull()


def distinct_attempts(log: DataFrame) -> DataFrame:
    """The log with every attempt once (copies share a fetch_id)."""
    return log.dropDuplicates(["fetch_id"])


def selected_pages(log: DataFrame, object_only: bool = True, keys: tuple[str, ...] = ("request_id",),
                   columns: tuple[str, ...] = ("fetch_id", "url", "window_start", "window_end")) -> DataFrame:
    """Per request, its lowest attempt (1..4) with HTTP 200, no error and a JSON body.

    Returns the ``keys`` that name a request, the ``columns`` of the attempt and the
    envelope parsed with the declared schema (``env``).
    """
    ok_body = is_json_object(F.col("body")) if object_only else is_json(F.col("body"))
    # Copies of a log row share their attempt, so the choice below takes one of them.
    candidates = log.where(
        (F.col("attempt") <= MAX_ATTEMPTS) & (F.col("http_status") == 200) & F.col("error").isNull() & ok_body
    )
    first = candidates.groupBy(*keys).agg(F.min_by(F.struct(*columns, "body"), F.col("attempt")).alias("p"))
    return first.select(*keys, *[f"p.{c}" for c in columns], F.from_json(F.col("p.body"), ENVELOPE).alias("env"))


def passes(env: Column) -> Column:
    """The envelope reports success: status exactly 'OK' and code 200."""
    return F.coalesce((env.getField("status") == "OK") & (env.getField("code") == 200), F.lit(False))


def envelope_filter(log: DataFrame) -> DataFrame:
    """Requests whose selected page passes: request_id, fetch_id, persons in its data."""
    pages = selected_pages(log)
    data = F.col("env.data")
    persons = F.when(data.isNull(), F.lit(0)).otherwise(F.size(data)).cast("int")
    return pages.where(passes(F.col("env"))).select("request_id", "fetch_id", persons.alias("persons"))


def dropped_pages(log: DataFrame) -> DataFrame:
    """Requests whose page was dropped, counted by the first reason that applies."""
    requests = log.select("request_id").distinct()
    pages = selected_pages(log)
    joined = requests.join(pages, "request_id", "left")
    env = F.col("env")
    reason = (
        F.when(F.col("fetch_id").isNull(), "no_page")
        .when(env.getField("status").isNull(), "no_status")
        .when(env.getField("status") != "OK", "status")
        .when(F.coalesce(env.getField("code") != 200, F.lit(True)), "code")
    )
    return (
        joined.select(reason.alias("reason")).where(F.col("reason").isNotNull())
        .groupBy("reason").agg(F.count(F.lit(1)).alias("requests"))
    )


def window_fill(log: DataFrame) -> DataFrame:
    """Per passing request: persons asked for, received, outside the window, without a valid birthday."""
    pages = selected_pages(log).where(passes(F.col("env")))
    ws = F.to_date("window_start")
    we = F.to_date("window_end")
    data = F.coalesce(F.col("env.data"), F.array().cast(T.ArrayType(ENVELOPE["data"].dataType.elementType)))

    def birth(p: Column) -> Column:
        return parse_birth_date(p.getField("birthday"))

    return pages.select(
        "request_id",
        F.regexp_extract("url", r"[?&]_quantity=([0-9]+)", 1).try_cast("bigint").alias("requested"),
        F.size(data).cast("bigint").alias("received"),
        F.size(F.filter(data, lambda p: (birth(p) < ws) | (birth(p) > we))).cast("bigint").alias("outside_window"),
        F.size(F.filter(data, lambda p: birth(p).isNull())).cast("bigint").alias("invalid_birthday"),
    )


def fetch_outcomes(log: DataFrame, max_attempts: int = MAX_ATTEMPTS, retry_sleep_s: float = RETRY_SLEEP_S,
                   throttle_s: float = THROTTLE_S) -> DataFrame:
    """Replay the retry policy over a scripted log: one outcome per request.

    An attempt succeeds with HTTP 200, no error and a JSON body; a read timeout
    ends the request at once; anything else is retried until ``max_attempts`` are
    used. The throttle follows every response whose body decodes, and each retry
    waits ``retry_sleep_s``.
    """
    a = distinct_attempts(log).where(F.col("attempt") <= max_attempts)
    body_ok = is_json(F.col("body"))
    success = (F.col("http_status") == 200) & F.col("error").isNull() & body_ok
    stop = F.coalesce(success, F.lit(False)) | F.coalesce(F.col("error") == "read_timeout", F.lit(False))
    per_request = a.groupBy("request_id").agg(
        F.min_by("url", "attempt").alias("url"),
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("attempt").alias("attempt"),
                    F.col("http_status").alias("http_status"),
                    F.col("error").alias("error"),
                    F.col("body").alias("body"),
                    body_ok.alias("decoded"),
                    F.coalesce(success, F.lit(False)).alias("success"),
                    stop.alias("stop"),
                )
            )
        ).alias("tries"),
    )
    stops = F.filter("tries", lambda t: t.getField("stop"))
    stop_at = F.when(F.size(stops) > 0, F.element_at(stops, 1).getField("attempt"))
    used = F.filter("tries", lambda t: stop_at.isNull() | (t.getField("attempt") <= stop_at))
    last = F.element_at(used, -1)
    decoded = F.size(F.filter(used, lambda t: t.getField("decoded")))
    return per_request.select(
        "request_id",
        "url",
        F.size(used).cast("int").alias("attempts"),
        F.when(last.getField("success"), "ok").otherwise("failed").alias("outcome"),
        last.getField("http_status").alias("http_status"),
        last.getField("error").alias("error"),
        F.when(last.getField("success"), last.getField("body")).alias("body"),
        (decoded.cast("double") * throttle_s + (F.size(used) - 1).cast("double") * retry_sleep_s).alias("sleep_seconds"),
    )


def page_persons(log: DataFrame, start_date: str | None = None) -> DataFrame:
    """All persons of passing pages, repeats kept (ids are page-local)."""
    if start_date is not None:
        log = log.where(F.to_date("window_start") >= F.to_date(F.lit(start_date)))
    pages = selected_pages(log, object_only=False).where(passes(F.col("env")))
    return pages.select(F.inline(F.col("env.data")))


def planned_pages(plan: DataFrame, log: DataFrame) -> DataFrame:
    """Every planned request with the persons of its passing page (``data``), NULL ``fetch_id`` if it has none.

    ``plan`` is a request plan; ``log`` holds the answers by span_id and window_no.
    """
    request = ("span_id", "window_no")
    passing = selected_pages(log, keys=request, columns=("fetch_id",)).where(passes(F.col("env")))
    return plan.join(passing.select(*request, "fetch_id", "env.data"), list(request), "left")


def extraction_yield(pages: DataFrame) -> DataFrame:
    """Per span of ``planned_pages``: windows, those without a page, persons asked for and received."""
    received = F.when(F.col("data").isNull(), 0).otherwise(F.size("data"))
    spans = pages.groupBy("span_id").agg(
        F.count(F.lit(1)).cast("int").alias("windows"),
        F.count_if(F.col("fetch_id").isNull()).cast("int").alias("missing_windows"),
        F.sum("quota").alias("requested"),
        F.sum(received).alias("received"),
    )
    return spans.withColumn("yield_pct", F.try_divide(F.col("received") * F.lit(100.0), F.col("requested").cast("double")))
