"""Landed kline pages to bar rows, rejects, quarantined elements and typed bars.

A landed page is one stored response of the candle endpoint. Its payload is
kept as text, so every parse happens here, on the executors, with Spark's
JSON functions: a page is *usable* when its payload is a JSON array, and each
array element is one candidate bar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.config import INTERVAL_MS

PAGE_COLS = ("page_id", "symbol", "interval", "landed_at")

# Text that reads as a finite decimal number: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# Up to 15 digits: epoch milliseconds that a timestamp can hold.
INTEGER_TEXT = r"^\s*-?0*\d{1,15}\s*$"


# A JSON string, or a number outside strings.
TOKENS = r'("(?:[^"\\]|\\.)*+")|(-?\d[\d.eE+-]*+)'
# Payloads that lose something when elements are simply read as text: strings that
# look like arrays, and numbers whose text is not how Spark would write them.
DELICATE = r'"\s*\[|[\[,:]\s*-?\d+[.eE]'


def page_elements(payload: Column) -> Column:
    """Each element's items as text, exactly as landed; null for elements that are not arrays.

    Elements are parsed inside the array, before any explode: the parsed
    fields then come out of the generator, so later checks on them cannot be
    pushed below it and each element is parsed exactly once.
    """
    plain = F.transform(F.from_json(payload, "array<string>"), lambda e: F.from_json(e, "array<string>"))
    # Quoting every number keeps its text: strings gain an empty string behind them first, and lose it again.
    quoted = F.regexp_replace(F.regexp_replace(payload, TOKENS, '$1"$2"'), r'("(?:[^"\\]|\\.)*+")""', "$1")
    items = lambda e: F.when(F.schema_of_variant(e).startswith("ARRAY"), F.try_variant_get(e, "$", "array<string>"))
    exact = F.when(F.json_array_length(payload).isNotNull(), F.transform(F.from_json(quoted, "array<variant>"), items))
    return F.when(payload.rlike(DELICATE), exact).otherwise(plain)


def page_rows(pages: DataFrame) -> DataFrame:
    """One row per element of every page whose payload is a JSON array.

    ``pos`` is the 1-based element position and ``fields`` the element's
    items as text (null when the element is not an array). Empty arrays,
    objects and unparsable payloads give no rows.
    """
    return pages.select(*PAGE_COLS, F.posexplode(page_elements(F.col("payload"))).alias("_p", "fields")).select(
        "page_id",
        (F.col("_p") + 1).cast("int").alias("pos"),
        "symbol",
        "interval",
        "landed_at",
        "fields",
    )


def rejects(pages: DataFrame) -> DataFrame:
    """Pages whose payload is not a JSON array, with a reason and the exchange message."""
    is_array = F.json_array_length("payload").isNotNull()
    is_object = F.json_object_keys("payload").isNotNull()
    message = F.when(
        is_object, F.coalesce(F.get_json_object("payload", "$.msg"), F.lit("Unknown error"))
    )
    return pages.where(~is_array).select(
        "page_id",
        "symbol",
        "interval",
        "landed_at",
        "http_status",
        F.when(is_object, F.lit("error_object")).otherwise(F.lit("unparsable")).alias("reason"),
        message.alias("message"),
    )


def _is_decimal(c: Column) -> Column:
    finite = F.abs(c.try_cast("double")) < F.lit(float("inf"))
    return F.coalesce(c.rlike(DECIMAL_TEXT) & finite, F.lit(False))


def element_problem(fields: Column) -> Column:
    """'shape', 'value' or null for a good element (12 items, integer time, five finite numbers)."""
    shape_ok = F.coalesce(F.size(fields) == 12, F.lit(False))
    values_ok = F.coalesce(F.get(fields, 0).rlike(INTEGER_TEXT), F.lit(False))
    for i in range(1, 6):
        values_ok = values_ok & _is_decimal(F.get(fields, i))
    return F.when(~shape_ok, F.lit("shape")).when(~values_ok, F.lit("value"))


def bad_rows(rows: DataFrame) -> DataFrame:
    """Elements of usable pages that cannot become a typed bar, with the reason."""
    return (
        rows.withColumn("reason", element_problem(F.col("fields")))
        .where(F.col("reason").isNotNull())
        .select("page_id", "pos", "symbol", "interval", "landed_at", "reason")
    )


def _bar_values() -> dict[str, Column]:
    """A good element's items as the values of a bar."""
    f = F.col("fields")
    prices = {c: F.get(f, k).cast("double") for k, c in enumerate(("open", "high", "low", "close", "volume"), 1)}
    return {"open_time": F.timestamp_millis(F.trim(F.get(f, 0)).cast("bigint"))} | prices


def typed_elements(rows: DataFrame) -> DataFrame:
    """Good elements as typed bars, one row per landing, with the landing order columns."""
    values = [v.alias(c) for c, v in _bar_values().items()]
    return rows.where(element_problem(F.col("fields")).isNull()).select("symbol", "interval", *values, "landed_at", "page_id")


def judged_elements(rows: DataFrame) -> DataFrame:
    """All elements with their ``reason`` as in :func:`bad_rows`; those without one have the values of a bar."""
    judged = rows.withColumn("reason", element_problem(F.col("fields")))
    values = [F.when(F.col("reason").isNull(), v).alias(c) for c, v in _bar_values().items()]
    return judged.select("page_id", "pos", "symbol", "interval", "landed_at", "reason", *values)


def valid_interval(c: Column) -> Column:
    return c.isin(*INTERVAL_MS.keys())


def latest_landing(elements: DataFrame) -> DataFrame:
    """One bar per (symbol, interval, open_time): values of the latest landing, ties to the larger page id.

    A grouped ``max_by`` keeps this a hash aggregate with map-side partial
    aggregation, so a series landed many times never collects in one task.
    """
    order = F.struct("landed_at", "page_id")
    vals = F.struct("open", "high", "low", "close", "volume")
    return (
        elements.groupBy("symbol", "interval", "open_time")
        .agg(F.max_by(vals, order).alias("_v"))
        .select("symbol", "interval", "open_time", "_v.*")
    )


def bars_from_pages(pages: DataFrame) -> DataFrame:
    """The typed bar table: good elements of pages with a known interval, latest landing winning."""
    rows = page_rows(pages.where(valid_interval(F.col("interval"))))
    return latest_landing(typed_elements(rows))


def revisions(pages: DataFrame) -> DataFrame:
    """Bars carried by two or more landings whose values differ, with first and final versions."""
    el = typed_elements(page_rows(pages.where(valid_interval(F.col("interval")))))
    order = F.struct("landed_at", "page_id")
    vals = F.struct("open", "high", "low", "close", "volume")
    return (
        el.groupBy("symbol", "interval", "open_time")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.count_distinct(vals).alias("versions"),
            F.min_by("close", order).alias("first_close"),
            F.max_by(vals, order).alias("_final"),
        )
        .where((F.col("landings") >= 2) & (F.col("versions") >= 2))
        .select(
            "symbol",
            "interval",
            "open_time",
            "landings",
            "versions",
            "first_close",
            F.col("_final.close").alias("final_close"),
            F.col("_final.volume").alias("final_volume"),
        )
    )


# Equivalent SQL (DuckDB, over a table named ``kline_pages``) stating what the page jobs return.
# The elements of usable pages with their judged problem (null for a good element).
_KLINE_ELEMENTS = r"""
WITH usable AS (
  SELECT page_id, symbol, "interval", landed_at, CAST(payload AS JSON) AS doc
  FROM kline_pages
  WHERE CASE WHEN json_valid(payload) THEN json_type(CAST(payload AS JSON)) = 'ARRAY' ELSE false END
), elems AS (
  SELECT page_id, symbol, "interval", landed_at,
         unnest(generate_series(1, CAST(json_array_length(doc) AS BIGINT))) AS pos,
         unnest(json_extract(doc, '$[*]')) AS elem
  FROM usable
), judged AS (
  SELECT *,
    CASE
      WHEN json_type(elem) <> 'ARRAY' OR json_array_length(elem) <> 12 THEN 'shape'
      WHEN coalesce(NOT regexp_full_match(json_extract_string(elem, '$[0]'), '\s*-?\d+\s*'), true)
        OR coalesce(NOT regexp_full_match(json_extract_string(elem, '$[1]'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*'), true)
        OR coalesce(NOT regexp_full_match(json_extract_string(elem, '$[2]'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*'), true)
        OR coalesce(NOT regexp_full_match(json_extract_string(elem, '$[3]'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*'), true)
        OR coalesce(NOT regexp_full_match(json_extract_string(elem, '$[4]'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*'), true)
        OR coalesce(NOT regexp_full_match(json_extract_string(elem, '$[5]'), '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*'), true)
      THEN 'value'
    END AS problem
  FROM elems
)
"""

KLINE_REJECTS_SQL = """
SELECT page_id, symbol, "interval", landed_at, http_status,
  CASE WHEN kind = 'OBJECT' THEN 'error_object' ELSE 'unparsable' END AS reason,
  CASE WHEN kind = 'OBJECT' THEN coalesce(json_extract_string(CAST(payload AS JSON), '$.msg'), 'Unknown error') END AS message
FROM (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(CAST(payload AS JSON)) END AS kind FROM kline_pages
) AS p
WHERE kind IS DISTINCT FROM 'ARRAY'
"""

KLINE_BAD_ROWS_SQL = _KLINE_ELEMENTS + """
SELECT page_id, CAST(pos AS INTEGER) AS pos, symbol, "interval", landed_at, problem AS reason
FROM judged WHERE problem IS NOT NULL
"""

BARS_FROM_PAGES_SQL = _KLINE_ELEMENTS + """
, typed AS (
  SELECT symbol, "interval", landed_at, page_id,
         make_timestamp(CAST(trim(json_extract_string(elem, '$[0]')) AS BIGINT) * 1000) AS open_time,
         CAST(json_extract_string(elem, '$[1]') AS DOUBLE) AS open,
         CAST(json_extract_string(elem, '$[2]') AS DOUBLE) AS high,
         CAST(json_extract_string(elem, '$[3]') AS DOUBLE) AS low,
         CAST(json_extract_string(elem, '$[4]') AS DOUBLE) AS close,
         CAST(json_extract_string(elem, '$[5]') AS DOUBLE) AS volume
  FROM judged
  WHERE problem IS NULL AND "interval" IN ('1m', '5m', '15m', '30m', '1h', '1d')
)
SELECT symbol, "interval", open_time, open, high, low, close, volume FROM typed
QUALIFY row_number() OVER (PARTITION BY symbol, "interval", open_time ORDER BY landed_at DESC, page_id DESC) = 1
"""

BAR_REVISIONS_SQL = BARS_FROM_PAGES_SQL.split("SELECT symbol, \"interval\", open_time, open, high, low, close, volume FROM typed")[0] + """
SELECT symbol, "interval", open_time, count(*) AS landings,
       count(DISTINCT (open, high, low, close, volume)) AS versions,
       arg_min(close, (landed_at, page_id)) AS first_close,
       arg_max(close, (landed_at, page_id)) AS final_close,
       arg_max(volume, (landed_at, page_id)) AS final_volume
FROM typed GROUP BY symbol, "interval", open_time
HAVING count(*) >= 2 AND count(DISTINCT (open, high, low, close, volume)) >= 2
"""
