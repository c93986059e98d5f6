"""Erasing persons from published snapshots.

Snapshots are kept for good, so a person who asks to be forgotten has to be taken out of
every past file. All records that mention one of the person's e-mail addresses go, and only
the files that hold such records are written anew.

Lines are matched by key: each ``@`` in a text gives the few addresses that may stand there,
which are joined with the wanted ones, so that neither side has to fit into memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshot.operators.snapshot_history import parse, parse_record
from lakeshot.plans import files
from lakeshot.plans.staging import escape_partition_value
from lakeshot.session import new_work_dir
from lakeshot.sources.tables import load

CONTACTS = "partner_contacts"

_AROUND_AT = re.compile(r"([\w.+-]*)@((?:[^\W_]|[.-])*)")
_NO_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def texts_of(value) -> Iterator[str]:
    """All names and text values in a parsed value, at any depth."""
    if isinstance(value, str):
        yield value
    elif isinstance(value, dict):
        for name, member in value.items():
            yield name
            yield from texts_of(member)
    elif isinstance(value, list):
        for element in value:
            yield from texts_of(element)


def line_texts(line: str) -> list[str]:
    """The texts of a JSON line with escapes decoded; any other line as it stands. In lower case."""
    try:
        return [text.lower() for text in texts_of(parse(line))]
    except ValueError:
        return [line.lower()]


def keys_in(text: str) -> set[str]:
    """What may stand around each ``@``: the whole word before it, and the domain up to any dot."""
    found = set()
    for before, domain in _AROUND_AT.findall(text):
        ends = [k for k, ch in enumerate(domain) if ch == "."] + [len(domain)]
        found.update(f"{before}@{domain[:end]}" for end in ends)
    return found


def address_key(address: str) -> str:
    """The key that every text with this address has, too."""
    before, domain = _AROUND_AT.findall(address)[-1]
    return f"{before}@{domain}"


def mentions(line: str, address: str) -> bool:
    """Whether a text of the line holds the address, and not as part of a longer one."""
    whole = re.compile(r"(?<![\w.+-])" + re.escape(address) + r"(?![^\W_]|-)")
    return any(whole.search(text) for text in line_texts(line))


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(line, key) for line in batch.column(0).to_pylist() if line for key in set().union(*map(keys_in, line_texts(line)))]
        encoded = [key.encode(errors="backslashreplace").decode() for _, key in found]
        yield pa.RecordBatch.from_arrays([pa.array([line for line, _ in found], pa.string()), pa.array(encoded, pa.string())], names=["line", "key"])


def _digest() -> F.Column:
    return F.sha2(F.coalesce("line", F.lit("")), 256)


def _write(lines: DataFrame, folder: str) -> None:
    """One file per table and stamp, its lines in order."""
    whole = lines.repartition("source_table", "stamp").sortWithinPartitions("source_table", "stamp", "line_no")
    whole.select("source_table", "stamp", F.col("line").alias("value")).write.partitionBy("source_table", "stamp").text(folder)


def snapshot_file(spark: SparkSession, folder: str, source_table: str | None, stamp: str | None) -> str | None:
    """The file of one snapshot below ``folder``, or None."""
    table, at = (_NO_PARTITION_VALUE if v is None else escape_partition_value(v) for v in (source_table, stamp))
    found = files.data_files(spark, f"{folder}/source_table={table}/stamp={at}", ".txt")
    return found[0] if found else None


def publish_without(spark: SparkSession, lines: DataFrame, addresses: DataFrame, folder: str) -> DataFrame:
    """Write snapshots as files, then erase all lines that mention one of the addresses.

    ``lines`` has source_table, stamp, line_no and line; ``addresses`` has address, compared
    ignoring case and outer white space (null, empty ones and those without ``@`` don't
    count). A file is replaced only once its new version is complete; the others stay as
    they are. What is kept between the steps are digests, never lines. Returns a row per
    snapshot: source_table, stamp, n_kept, n_erased.
    """
    lines = lines.select("source_table", "stamp", "line_no", "line")
    _write(lines, f"{folder}/snapshots")

    to_key, check = F.udf(address_key, "string"), F.udf(mentions, "boolean")
    wanted = addresses.select(F.lower(F.trim("address", F.lit(" \t\r\n"))).alias("address")).where("address LIKE '%@%'").distinct().withColumn("key", to_key("address"))
    found = lines.select("line").where(F.col("line").contains("@") | F.col("line").contains(r"\u0040")).mapInArrow(_key_batches, "line string, key string").join(wanted, "key")
    erased = found.where(check("line", "address")).select(_digest().alias("digest")).distinct().checkpoint()

    marked = lines.withColumn("digest", _digest()).join(erased.withColumn("gone", F.lit(True)), "digest", "left")
    counts = marked.groupBy("source_table", "stamp").agg(F.count_if(F.col("gone").isNull()).alias("n_kept"), F.count_if("gone").alias("n_erased")).checkpoint()
    concerned = counts.where("n_erased > 0").select(F.col("source_table").alias("t"), F.col("stamp").alias("s"))
    same = F.col("source_table").eqNullSafe(F.col("t")) & F.col("stamp").eqNullSafe(F.col("s"))
    _write(marked.where("gone IS NULL").join(concerned, same, "left_semi"), f"{folder}/rewritten")
    for table, stamp in concerned.collect():
        old, new = snapshot_file(spark, f"{folder}/snapshots", table, stamp), snapshot_file(spark, f"{folder}/rewritten", table, stamp)
        if new is None:  # no line is left
            new = f"{folder}/rewritten/empty"
            files.create_empty(spark, new)
        files.replace_file(spark, new, old)
    return counts


def departed_contacts(lines: DataFrame) -> DataFrame:
    """Addresses of contacts that the newest snapshot of the contacts no longer has."""
    def email(line: str | None) -> str | None:
        contact = (parse_record(line or "") or {}).get("contact")
        if isinstance(contact, str):  # a night's file may hold the object as text
            contact = parse_record(contact)
        address = contact.get("email") if isinstance(contact, dict) else None
        return address.strip().lower() if isinstance(address, str) else None

    contacts = lines.where(F.col("source_table") == CONTACTS)
    newest = contacts.agg(F.max("stamp").alias("newest"))
    held = contacts.select("stamp", F.udf(email, "string")("line").alias("address")).where("address <> ''").groupBy("address").agg(F.max("stamp").alias("last"))
    return held.join(newest, F.col("last") < F.col("newest")).select("address")


def erase_persons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Erase contacts who have left from all published snapshots."""
    lines = load(spark, base_dir, "snapshot_lines")
    return publish_without(spark, lines, departed_contacts(lines), new_work_dir(spark, "erasure"))
