"""What changes between the full snapshots of a remote table (``snapshot_lines``).

Every load infers its schema afresh, so the same record may be written with other
types, key spellings or missing null fields in the next file. ``schema_drift`` reports
such changes of type; ``record_history`` sees through them and keeps one row for as long
as a record stayed the same, and ``record_changes`` tells which records came, went or
changed, and in which fields.

Lines are parsed in Arrow batches, since types and equal values are defined
recursively; grouping, ordering and comparing are left to Spark.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshot.sources.tables import load

# Kinds of JSON values, as bits of a mask; a field's type follows from all kinds seen.
BOOLEAN, INTEGER, BIG_INTEGER, FRACTION, TEXT, ARRAY, OBJECT = (1 << k for k in range(7))
INTEGERS = INTEGER | BIG_INTEGER
ELEMENT = "[]"


class Number(str):
    """A JSON number as written."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def parse(text: str):
    """A JSON value with its numbers as written; raises ValueError for anything else."""
    return json.loads(text, parse_int=Number, parse_float=Number, parse_constant=_refuse)


def parse_object(line: str) -> dict | None:
    """The line's JSON object, or None if it is something else."""
    try:
        value = parse(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def kind_of(value) -> int:
    """Kind of one value; 0 for null and empty text, which fit any type."""
    if value is None or value == "":
        return 0
    if isinstance(value, bool):
        return BOOLEAN
    if isinstance(value, Number):
        if not value.lstrip("-").isdigit():
            return FRACTION
        return INTEGER if len(value) < 19 or len(value) <= 20 and -(1 << 63) <= int(value) < 1 << 63 else BIG_INTEGER
    return TEXT if isinstance(value, str) else ARRAY if isinstance(value, list) else OBJECT


def add_kinds(value, path: tuple[str, ...], kinds: dict[tuple[str, ...], int]) -> None:
    """Add the kinds of a value and of all that it holds, by path; members are written ``.name``."""
    kinds[path] = kinds.get(path, 0) | kind_of(value)
    if isinstance(value, dict):
        for name, member in value.items():
            add_kinds(member, (*path, "." + name), kinds)
    elif isinstance(value, list):
        for element in value:
            add_kinds(element, (*path, ELEMENT), kinds)


def type_text(kinds: dict[tuple[str, ...], int], stored: bool = False) -> str | None:
    """Type of the value at the root path ``()``, or None if it has objects without members only.

    With ``stored``, the type is one that Spark can write: names are quoted, decimals have
    38 digits, and objects without members are kept as text.
    """
    inner: dict[str, dict] = {}
    for path, mask in kinds.items():
        if path:
            inner.setdefault(path[0], {})[path[1:]] = mask
    root = kinds.get((), 0)
    if root == BOOLEAN:
        return "boolean"
    if root and not root & ~INTEGERS:
        return ("decimal(38,0)" if stored else "decimal") if root & BIG_INTEGER else "bigint"
    if root and not root & ~(INTEGERS | FRACTION):
        return "double"
    if root == ARRAY:
        element = type_text(inner.get(ELEMENT, {}), stored)
        return element and f"array<{element}>"
    if root == OBJECT:
        members = [(quoted(name[1:]) if stored else name[1:], type_text(inner[name], stored)) for name in sorted(inner)]
        members = [f"{name}:{kind}" for name, kind in members if kind]
        return f"struct<{','.join(members)}>" if members else "string" if stored else None
    return "string"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _kind_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[tuple[str, str], dict] = {}
        for table, stamp, line in zip(*(c.to_pylist() for c in batch.columns)):
            kinds = found.setdefault((table, stamp), {})
            for name, value in (parse_object(line) or {}).items():
                add_kinds(value, (name,), kinds)
        rows = [(*key, path[0], path[1:], mask) for key, kinds in found.items() for path, mask in kinds.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], t) for k, t in enumerate([pa.string(), pa.string(), pa.string(), pa.list_(pa.string()), pa.int32()])],
            names=["source_table", "stamp", "field", "path", "kinds"],
        )


def field_types(lines: DataFrame, stored: bool = False) -> DataFrame:
    """Type of every top-level field in each snapshot of ``lines(source_table, stamp, line)``.

    Each batch sends one mask per path, not per value, and masks combine before the
    shuffle; what is gathered per field is as large as its type. ``stored``: see ``type_text``.
    """
    schema = "source_table string, stamp string, field string, path array<string>, kinds int"
    seen = lines.select("source_table", "stamp", "line").mapInArrow(_kind_batches, schema)
    merged = seen.groupBy("source_table", "stamp", "field", "path").agg(F.bit_or("kinds").alias("kinds"))
    per_field = merged.groupBy("source_table", "stamp", "field").agg(F.collect_list(F.struct("path", "kinds")).alias("seen"))
    to_type = F.udf(lambda seen: type_text({tuple(s["path"]): s["kinds"] for s in seen}, stored), "string")
    has_values = F.exists("seen", lambda s: ((F.size(s["path"]) == 0) & ~s["kinds"].isin(0, OBJECT)) | (F.size(s["path"]) > 0))
    return per_field.select("source_table", "stamp", "field", to_type("seen").alias("type"), *([has_values.alias("has_values")] if stored else []))


def schema_changes(lines: DataFrame) -> DataFrame:
    """Fields whose type differs between each table's last two snapshots, or that one of them lacks."""
    newest_first = Window.partitionBy("source_table").orderBy(F.desc("stamp"))
    stamps = lines.select("source_table", "stamp").distinct()
    last_two = (
        stamps.select("source_table", F.col("stamp").alias("new_stamp"), F.lead("stamp").over(newest_first).alias("old_stamp"), F.row_number().over(newest_first).alias("age"))
        .where("age = 1 AND old_stamp IS NOT NULL").drop("age")
    )
    compared = last_two.select("source_table", F.explode(F.array("old_stamp", "new_stamp")).alias("stamp"))
    types = field_types(lines.join(compared, ["source_table", "stamp"], "left_semi")).join(last_two, "source_table")
    type_at = lambda which: F.max(F.when(F.col("stamp") == F.col(which), F.col("type")))
    both = types.groupBy("source_table", "field", "old_stamp", "new_stamp").agg(type_at("old_stamp").alias("old_type"), type_at("new_stamp").alias("new_type"))
    return both.where(~F.col("old_type").eqNullSafe(F.col("new_type")))


def schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per remote table, the fields whose inferred type changed between its last two snapshots."""
    return schema_changes(load(spark, base_dir, "snapshot_lines"))


class RepeatedName(ValueError):
    """An object holds two names that are equal ignoring case."""


def _number(text: str) -> str:
    """The same text for all ways to write a number: digits and a power of ten."""
    mantissa, _, power = text.lower().partition("e")
    whole, _, fraction = mantissa.lstrip("-").partition(".")
    digits = (whole + fraction).lstrip("0")
    if not digits:
        return "0"
    short = digits.rstrip("0")
    return f"{'-' if text[0] == '-' else ''}{short}e{int(power or 0) - len(fraction) + len(digits) - len(short)}"


def plain(value):
    """A value in the one form that all its spellings share, to be compared as JSON text.

    Numbers become objects that no record can hold, with their exact value; text that is a number,
    boolean, array or object becomes that value; members that are null, empty text or
    empty objects are left out, and names are in lower case.
    """
    if isinstance(value, Number):
        return {"": _number(value)}
    if isinstance(value, str):
        if value and (value[0] in "-0123456789[{" or value in ("true", "false")) and value[-1] not in " \t\r\n":
            try:
                return plain(parse(value))
            except ValueError:
                return value
        return value
    if isinstance(value, list):
        return [plain(v) for v in value]
    if isinstance(value, dict):
        if len({name.lower() for name in value}) < len(value):
            raise RepeatedName
        members = {"." + name.lower(): plain(v) for name, v in value.items()}
        return {name: v for name, v in members.items() if v is not None and v != "" and v != {}}
    return value


def _one_of_each(pairs: list[tuple]) -> dict:
    """An object's members by lower-case name."""
    members = {name.lower(): value for name, value in pairs}
    if len(members) < len(pairs):
        raise RepeatedName
    return members


def parse_record(line: str) -> dict | None:
    """The line's JSON object with all names in lower case; None if it is something else or
    holds two names that are equal ignoring case, at any depth."""
    try:
        value = json.loads(line, parse_int=Number, parse_float=Number, parse_constant=_refuse, object_pairs_hook=_one_of_each)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def record_key(line: str) -> bytes | None:
    """A digest that lines share if they hold the same record; None if they hold none."""
    record = parse_record(line)
    return None if record is None else record_digest(record)


def record_digest(record: dict) -> bytes:
    return hashlib.blake2b(json.dumps(plain(record), sort_keys=True).encode(), digest_size=16).digest()


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.array([record_key(line) for line in batch.column("line").to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns, keys], names=[*batch.schema.names, "record"])


def history_of(lines: DataFrame) -> DataFrame:
    """One row per record and unbroken run of snapshots that hold it.

    ``lines(source_table, stamp, line_no, line)``; snapshots are numbered per table, and a
    run is where a record's snapshot numbers follow each other. No group is larger than
    a table's number of snapshots.
    """
    by_stamp = Window.partitionBy("source_table").orderBy("stamp")
    stamps = lines.select("source_table", "stamp").distinct().select(
        "source_table", "stamp", F.row_number().over(by_stamp).alias("snapshot"), F.lead("stamp").over(by_stamp).alias("next_stamp")
    )
    keyed = lines.select("source_table", "stamp", "line_no", "line").mapInArrow(
        _key_batches, "source_table string, stamp string, line_no bigint, line string, record binary"
    )
    once = keyed.where("record IS NOT NULL").groupBy("source_table", "stamp", "record").agg(F.min(F.struct("line_no", "line")).alias("first"))
    held = once.join(stamps, ["source_table", "stamp"])
    in_order = Window.partitionBy("source_table", "record").orderBy("snapshot")
    runs = held.withColumn("run", F.col("snapshot") - F.row_number().over(in_order)).groupBy("source_table", "record", "run").agg(
        F.min("stamp").alias("valid_from"), F.max_by("next_stamp", "snapshot").alias("valid_to"), F.min_by("first", "snapshot").alias("first")
    )
    return runs.select("source_table", "valid_from", "valid_to", "first.line_no", "first.line")


def record_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """From when to when each version of a record was part of its table's snapshots."""
    return history_of(load(spark, base_dir, "snapshot_lines"))


#: Members that may name a record, in order of preference.
KEY_NAMES = ("id", "event_id", "rate_id", "code")
#: Numbers with more zeros than this keep their power of ten when written as a key.
MOST_ZEROS = 400


def number_text(number: str) -> str:
    """A number from ``_number`` in plain digits: 12 for 12.0, 1200 for 1.2e3."""
    digits, _, power = number.partition("e")
    shift = int(power or 0)
    if not shift or abs(shift) > MOST_ZEROS:
        return number if shift else digits
    if shift > 0:
        return digits + "0" * shift
    sign, digits = ("-", digits[1:]) if digits[0] == "-" else ("", digits)
    digits = digits.rjust(1 - shift, "0")
    return f"{sign}{digits[:shift]}.{digits[shift:]}"


def key_and_digest(line: str, key_names: tuple[str, ...]) -> tuple[str, bytes] | None:
    """The key that names a line's record and a digest of its members; None if it has no key."""
    record = parse_record(line) or {}
    for name in key_names:
        value = record.get(name)
        if isinstance(value, str) and value:
            same = plain(value)
            text = number_text(same[""]) if isinstance(same, dict) and "" in same else value
            return text.encode(errors="backslashreplace").decode(), record_digest(record)
    return None


def changed_fields(old: str, new: str) -> list[str]:
    """Top-level names, in lower case and ascending, whose values differ between two records."""
    before, after = plain(parse_record(old)), plain(parse_record(new))
    return sorted(name[1:] for name in before.keys() | after.keys() if before.get(name) != after.get(name))


def changes_of(lines: DataFrame, key_names: tuple[str, ...] = KEY_NAMES) -> DataFrame:
    """What changed in every table from each snapshot to the next.

    ``lines(source_table, stamp, line_no, line)``. A record is named by the first of
    ``key_names`` that holds a number or text; of lines with one key the last counts. Lines
    without key, and those that are no object, are left out. Returns source_table, stamp (of
    the later snapshot), record_key, change (added, removed or changed) and fields.

    Records are compared by digests; only those that differ are parsed again, to name the
    fields. No group is larger than a table's number of snapshots.
    """
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [key_and_digest(line, key_names) or (None, None) for line in batch.column("line").to_pylist()]
            keys, digests = pa.array([k for k, _ in found], pa.string()), pa.array([d for _, d in found], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, keys, digests], names=[*batch.schema.names, "record_key", "record"])

    by_stamp = Window.partitionBy("source_table").orderBy("stamp")
    stamps = lines.select("source_table", "stamp").distinct().select(
        "source_table", "stamp", F.row_number().over(by_stamp).alias("snapshot"), F.lead("stamp").over(by_stamp).alias("next_stamp")
    )
    records = lines.select("source_table", "stamp", "line_no", "line").mapInArrow(
        keyed, "source_table string, stamp string, line_no bigint, line string, record_key string, record binary"
    )
    last = records.where("record_key IS NOT NULL").groupBy("source_table", "stamp", "record_key").agg(F.max(F.struct("line_no", "line", "record")).alias("last"))
    in_order = Window.partitionBy("source_table", "record_key").orderBy("snapshot")
    held = last.join(stamps, ["source_table", "stamp"]).select(
        "source_table", "record_key", "stamp", "next_stamp", "snapshot", F.lead("snapshot").over(in_order).alias("next_held"),
        F.lag(F.struct("snapshot", "last")).over(in_order).alias("before"), "last",
    )
    stays = F.col("before.snapshot") == F.col("snapshot") - 1
    arrived = (
        F.when((F.col("snapshot") > 1) & ~F.coalesce(stays, F.lit(False)), F.struct("stamp", F.lit("added").alias("change")))
        .when(stays & (F.col("before.last.record") != F.col("last.record")), F.struct("stamp", F.lit("changed").alias("change")))
    )
    gone = F.when(
        F.col("next_stamp").isNotNull() & ~F.coalesce(F.col("next_held") == F.col("snapshot") + 1, F.lit(False)),
        F.struct(F.col("next_stamp").alias("stamp"), F.lit("removed").alias("change")),
    )
    events = held.select("source_table", "record_key", F.explode(F.array_compact(F.array(arrived, gone))).alias("event"), F.col("before.last.line").alias("old"), F.col("last.line").alias("new"))
    differing = F.udf(lambda old, new: [] if old is None else changed_fields(old, new), "array<string>")
    is_change = F.col("event.change") == "changed"
    return events.select(
        "source_table", "event.stamp", "record_key", "event.change", differing(F.when(is_change, F.col("old")), F.when(is_change, F.col("new"))).alias("fields")
    )


def record_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records added, removed or changed from each snapshot of a table to its next, and in which fields."""
    return changes_of(load(spark, base_dir, "snapshot_lines"))
