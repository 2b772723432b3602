"""Landed responses: repeated landings, screening and embedded page state.

Responses are rows of a ``captures`` table (store, run, sequence, fetch time,
kind, URL, HTTP status, body, request context). Screening decides which are
usable, without dropping the others, so the reasons stay reportable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.functions.jsontext import json_kind

HTML_KINDS = ("category", "landing")
JSON_KINDS = ("listing", "detail")
INITIAL_STATE_MARKER = "window.__INITIAL_STATE__="

CAPTURE_COLUMNS = ("store", "run_id", "capture_seq", "fetched_at", "kind", "url", "status", "body", "context")


def dedup_captures(captures: DataFrame) -> DataFrame:
    """One row per ``capture_seq``; repeated landings are exact copies."""
    return captures.dropDuplicates(["capture_seq"])


def skip_reason(status: Column, kind: Column, body: Column) -> Column:
    """Why a response is not usable, or NULL when it is."""
    parsed = F.try_parse_json(body)
    return (
        F.when(status.isin(202, 403), F.lit("blocked"))
        .when(status == 404, F.lit("stale"))
        .when(status != 200, F.lit("other_status"))
        .when(kind.isin(*HTML_KINDS), F.lit(None))
        .when(body.isNull() | parsed.isNull(), F.lit("undecodable"))
        .when(json_kind(body) != "{", F.lit("stale"))
    )


def _screened(captures: DataFrame) -> DataFrame:
    return captures.withColumn(
        "skip_reason", skip_reason(F.col("status"), F.col("kind"), F.col("body"))
    ).withColumn("usable", F.col("skip_reason").isNull())


def screen_captures(captures: DataFrame) -> DataFrame:
    """Distinct captures with ``skip_reason`` and ``usable``.

    Bodies are judged before repeats are removed, so they are not shuffled unless the caller selects them.
    """
    return dedup_captures(_screened(captures))


def usable_captures(captures: DataFrame, stores=None, kinds=None) -> DataFrame:
    """Usable distinct captures, optionally of some stores and kinds (filters reach the scan)."""
    df = captures
    if stores is not None:
        df = df.filter(F.col("store").isin(*stores))
    if kinds is not None:
        df = df.filter(F.col("kind").isin(*kinds))
    return dedup_captures(_screened(df).filter("usable").drop("skip_reason", "usable"))


def minified(text: Column) -> Column:
    """Valid JSON text re-serialised without white space, keys in original order; else NULL."""
    return F.when(F.try_parse_json(text).isNotNull(), F.get_json_object(text, "$"))


def initial_state_text(body: Column) -> Column:
    """Text after the initial-state marker up to ``</script>``, less trailing space and one ``;``."""
    raw = F.regexp_extract(body, r"(?s)window\.__INITIAL_STATE__=(.*?)</script>", 1)
    return F.regexp_replace(F.regexp_replace(raw, r"\s+$", ""), ";$", "")


def next_data_text(body: Column) -> Column:
    return F.regexp_extract(body, r"""(?s)<script[^>]*\bid=["']__NEXT_DATA__["'][^>]*>(.*?)</script>""", 1)


def state_of(body: Column) -> Column:
    """The embedded JSON state of an HTML page as minified text, or NULL."""
    has_marker = F.contains(body, F.lit(INITIAL_STATE_MARKER))
    return F.when(has_marker, minified(initial_state_text(body))).otherwise(minified(next_data_text(body)))


def embedded_state(captures: DataFrame) -> DataFrame:
    """Per usable category or landing page: its embedded state and the next-data build id."""
    pages = usable_captures(captures, kinds=HTML_KINDS)
    has_marker = F.contains(F.col("body"), F.lit(INITIAL_STATE_MARKER))
    state = state_of(F.col("body"))
    build = F.when(~has_marker & state.isNotNull(), F.try_variant_get(F.try_parse_json(state), "$.buildId", "string"))
    return pages.select("capture_seq", "store", state.alias("state"), build.alias("build_id"))
