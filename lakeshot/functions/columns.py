"""Column expressions shared by the jobs.

All of them are native Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.  Clock helpers work from the instant
(epoch microseconds) and are therefore independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Audit texts and defaults (output contract of the shared monitoring table).
UNAVAILABLE_TEXT = "indisponibilité donnée(s) source(s)"
UNKNOWN = "UNKNOWN"
UNKNOWN_NOTEBOOK = "UNKNOWN_NOTEBOOK"
AUDIT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DAY_KEY_FORMAT = "yyyyMMdd"
FILE_STAMP_FORMAT = "yyyyMMdd_HHmmss"
PARIS = "Europe/Paris"
# Snapshot names carry a stamp at a fixed UTC+1 offset, never daylight saving.
FILE_STAMP_OFFSET_HOURS = 1
DEFAULT_PREFIX = "hub_core"
DEFAULT_TAG = "API"



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(instant) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall clock of an instant, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def paris_wall_clock(instant) -> Column:
    """TIMESTAMP_NTZ holding the Europe/Paris wall clock, following daylight saving."""
    return F.convert_timezone(F.lit("UTC"), F.lit(PARIS), utc_wall_clock(instant))


def audit_time_text(instant) -> Column:
    """Paris wall-clock text with microseconds, as written in the audit table."""
    return F.date_format(paris_wall_clock(instant), AUDIT_TIME_FORMAT)


def day_key(instant) -> Column:
    """UTC calendar date of an instant as ``yyyyMMdd`` text."""
    return F.date_format(utc_wall_clock(instant), DAY_KEY_FORMAT)


def file_stamp(instant) -> Column:
    """Snapshot stamp: the instant plus one fixed hour as ``yyyyMMdd_HHmmss``."""
    shifted = F.timestamp_add("HOUR", F.lit(FILE_STAMP_OFFSET_HOURS), utc_wall_clock(instant))
    return F.date_format(shifted, FILE_STAMP_FORMAT)


def elapsed_seconds(start, end) -> Column:
    """Real elapsed seconds between two instants, microsecond precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def plus_millis(instant, millis) -> Column:
    """An instant shifted by a number of milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(millis), _col(instant))


def script_basename(path) -> Column:
    """Last ``/`` segment of a script path, or ``UNKNOWN_NOTEBOOK`` when unknown."""
    return F.coalesce(F.substring_index(_col(path), "/", -1), F.lit(UNKNOWN_NOTEBOOK))


def or_unknown(c) -> Column:
    """A run identifier as text, ``UNKNOWN`` when missing."""
    return F.coalesce(_col(c).cast("string"), F.lit(UNKNOWN))


def mask_row_count(status, count) -> Column:
    """Null the count of ``KO`` and ``IS`` rows; any other status keeps it."""
    return F.when(_col(status).isin("KO", "IS"), F.lit(None).cast("bigint")).otherwise(_col(count))


def classify_error(status, error) -> Column:
    """Audit error text: none for ``OK``, the unavailability text for ``IS``, else the error."""
    s = _col(status)
    return (
        F.when(s == F.lit("OK"), F.lit(None).cast("string"))
        .when(s == F.lit("IS"), F.lit(UNAVAILABLE_TEXT))
        .otherwise(_col(error))
    )


def json_line(*cols, timestamp_micros: bool = True) -> Column:
    """One JSON object per row, nulls written as null and text kept as Unicode."""
    options = {"ignoreNullFields": "false"}
    if timestamp_micros:
        options["timestampFormat"] = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        options["timestampNTZFormat"] = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    target = F.struct(*cols) if cols else F.struct("*")
    return F.to_json(target, options)


def one_object(line) -> Column:
    """The fields, as a map of texts, of a line that is exactly one JSON object; else null."""
    # Inside brackets, text before or after the object makes the line invalid or a longer list.
    listed = F.from_json(F.concat(F.lit("["), _col(line), F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    is_object = F.trim(_col(line), F.lit(" \t\r\n")).startswith("{") & (F.size(listed) == 1)
    return F.when(is_object, F.element_at(listed, 1))


def line_bytes(line) -> Column:
    """Bytes a line takes in a JSON Lines file: UTF-8 length plus the newline."""
    return F.octet_length(_col(line)).cast("bigint") + F.lit(1)


def snapshot_name(table, stamp, prefix: str = DEFAULT_PREFIX, tag: str = DEFAULT_TAG) -> Column:
    return F.concat(F.lit(prefix + "_"), _col(table), F.lit("_" + tag + "_FULL_"), _col(stamp), F.lit(".json"))


def table_in_dir(base, table) -> Column:
    """``{base}{table}/IN/`` by plain concatenation (the base ends in ``/``)."""
    return F.concat(_col(base), _col(table), F.lit("/IN/"))
