"""Client-id and session-key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagecast import specs


def normalize_client_id(raw: Column) -> Column:
    """Keep an id that starts with 'GA' (case-sensitive, untrimmed), else 'UNKNOWN' (null too)."""
    return F.when(raw.startswith("GA"), raw).otherwise(F.lit("UNKNOWN"))


def day_epoch_seconds(day: Column) -> Column:
    """Seconds from 1970-01-01T00:00Z to the start of ``day`` in UTC."""
    return F.unix_date(day).cast("long") * F.lit(86400)


def session_key(token: Column, client_id: Column, day: Column) -> Column:
    """``token.client_id.epoch_seconds_of_day``; a session crossing midnight gets two keys.

    A missing token gives a missing key rather than a shorter one.
    """
    return F.concat(token, F.lit("."), client_id, F.lit("."), day_epoch_seconds(day).cast("string"))


def segment(client_id: Column) -> Column:
    """The fetched segment of a client id ('GA1'..'GA9'), null for any other id."""
    return F.when(client_id.rlike("^GA[1-9]"), F.substring(client_id, 1, 3))


def in_fetched_segment(client_id: Column, segments=specs.SEGMENTS) -> Column:
    """True for client ids beginning with one of the fetched segment prefixes."""
    cond = F.lit(False)
    for prefix in segments:
        cond = cond | client_id.startswith(prefix)
    return cond


def client_id_from_cookie(cookie: Column, least_parts: int = 2) -> Column:
    """'GA' + the last two dot-separated parts of an analytics cookie value.

    Null when the cookie is null or has fewer than ``least_parts`` parts.  No
    trimming or case change.
    """
    parts = F.split(cookie, r"\.", -1)
    tail = F.concat(F.element_at(parts, -2), F.lit("."), F.element_at(parts, -1))
    return F.when(F.size(parts) >= least_parts, F.concat(F.lit("GA"), tail))


def valid_client_id(client_id: Column) -> Column:
    """Ids of ASCII letters, digits and dots, optionally with one trailing newline; null is invalid."""
    return F.coalesce(client_id.rlike(specs.VALID_CLIENT_ID_PATTERN), F.lit(False))
