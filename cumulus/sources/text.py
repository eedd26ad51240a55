"""Delimited text exports read under a declared schema, with a quarantine.

The schema is always declared, never inferred: inference costs an extra pass
and silently changes types when the data changes.  Rows whose fields do not
parse are kept aside with their raw line instead of failing the load or
turning into NULLs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_raw_line"
# Never occurs in data: makes only unquoted empty fields NULL, so a quoted
# empty string stays an empty string.
NULL_SENTINEL = "\u0001"
ISO_MICROS_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"


def read_csv_checked(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    landing: str,
    timestamp_format: str = ISO_MICROS_UTC,
    multi_line: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read CSV with a header line: (rows that parse, quarantined lines).

    Fields use double-quote quoting with doubled quotes inside; an empty
    unquoted field is NULL and ``""`` is an empty string.  Timestamps carry
    their offset, so the instant does not depend on the session time zone.
    ``multi_line`` allows newlines in quoted fields; large files are divided
    among tasks then too.

    The parse is landed once as Parquet at ``landing`` (a new folder); both
    outputs read the landed table, so the text is parsed a single time and
    the raw-line column can be queried on its own.
    """
    with_raw = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    options = {
        "header": "true",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_SENTINEL,
        "timestampFormat": timestamp_format,
    }
    if multi_line:
        parsed = F.from_csv("record", _ddl(with_raw), options | {"header": "false", "multiLine": "true"})
        df = csv_records(spark, path).select(parsed.alias("r")).select("r.*")
    else:
        df = spark.read.schema(with_raw).options(**options).csv(path)
    df.write.mode("overwrite").parquet(landing)
    df = spark.read.schema(with_raw).parquet(landing)
    rows = df.where(F.col(CORRUPT).isNull()).select(*schema.fieldNames())
    quarantine = df.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw_line"), *schema.fieldNames())
    return rows, quarantine


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)


#: A line that starts outside quotes and ends inside a quoted field.
OPEN_FIELD = r'^(?:(?:[^",][^,]*|"(?:[^"]|"")*"(?:[^",][^,]*)?)?,)*"(?:[^"]|"")*$'


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of CSV files but their headers as one ``record`` string,
    newlines in quoted fields included.

    Files are read in blocks.  Whether a block starts inside a quoted field
    depends on all blocks before it, so a first pass finds what each block does
    to an open and to a closed field.  Records that go on in another block are
    put together afterwards.
    """
    # Told apart by hash, as a path with every line would outweigh the text.
    source = [F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    lines = spark.read.option("lineSep", "\n").text(path).select(*source, F.col("value").cast("binary").alias("line"))
    quoted = lines.where(F.contains("line", F.lit(b'"')))
    crossing = _crossing(quoted.mapInArrow(_block_effects, "file long, block long, opens boolean, stays boolean, begins boolean").collect())
    found = lines.mapInArrow(lambda b: _join_lines(b, crossing), "file long, origin long, block long, record binary")
    records = found.where("origin IS NULL").select("record")
    if crossing:
        pieces = found.where("origin IS NOT NULL").groupBy("file", "origin").agg(F.array_sort(F.collect_list(F.struct("block", "record"))).alias("p"))
        records = records.union(pieces.select(F.array_join(F.transform("p", lambda p: p["record"].cast("string")), "\n").cast("binary")))
    text = records.select(F.col("record").cast("string").alias("t"))
    text = text.select(F.when(F.endswith("t", F.lit("\r")), F.expr("left(t, length(t) - 1)")).otherwise(F.col("t")).alias("record"))
    return text.where("record != ''")


def _open_after(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Whether a quoted field is open after each line, if none was open before
    the first line, and if one was."""
    opens, stays = np.zeros(len(lines), bool), np.ones(len(lines), bool)
    some = np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False))
    if len(some):
        texts = lines.take(pa.array(some))
        opens[some] = pc.match_substring_regex(texts, OPEN_FIELD).to_numpy(zero_copy_only=False)
        texts = pc.binary_join_element_wise(pa.scalar(b'"'), texts, pa.scalar(b""))
        stays[some] = pc.match_substring_regex(texts, OPEN_FIELD).to_numpy(zero_copy_only=False)
    # Some lines end alike either way; those after them toggle or keep that.
    sure = opens == stays
    toggles = np.cumsum(opens & ~stays) % 2 == 1
    at = np.maximum.accumulate(np.where(sure, np.arange(len(lines)), -1))
    base = np.where(at >= 0, opens[at] ^ toggles[at], False)
    return base ^ toggles, np.where(at >= 0, base, True) ^ toggles


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], pa.Array]]:
    """The lines of each file and block in a batch."""
    file, block = (batch.column(i).to_numpy() for i in range(2))
    cuts = [0, *(np.flatnonzero((np.diff(file) != 0) | (np.diff(block) != 0)) + 1).tolist(), len(file)]
    for i, j in zip(cuts, cuts[1:]):
        if i < j:
            yield (int(file[i]), int(block[i])), batch.column(2).slice(i, j - i)


def _block_effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block, whether a quoted field is open at its end if none was at its
    start (``opens``) or one was (``stays``); ``begins`` tells whether the one
    that is then open began in the block."""
    effects: dict[tuple[int, int], tuple[bool, bool, bool]] = {}
    for batch in batches:
        for key, lines in _runs(batch):
            after = _open_after(lines)
            opens, stays, begins = effects.get(key, (False, True, False))
            begins = begins or not stays or not after[int(stays)].all()
            effects[key] = bool(after[int(opens)][-1]), bool(after[int(stays)][-1]), begins
    rows = [(*key, *effect) for key, effect in effects.items()]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.bool_()]
    columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
    yield pa.RecordBatch.from_arrays(columns, ["file", "block", "opens", "stays", "begins"])


def _crossing(effects: list) -> dict[int, list[tuple[int, float]]]:
    """Per file, the first and last block of each record that lies in several.
    There is at most one for every block."""
    found: dict[int, list[tuple[int, float]]] = {}
    file, origin = None, None
    for e in sorted(effects):
        if e.file != file:
            file, origin = e.file, None
        if origin is None:
            origin = e.block if e.opens else None
        elif e.begins or not e.stays:
            found[file][-1] = (origin, e.block)
            origin = e.block if e.stays else None
        else:
            continue
        if origin is not None:
            found.setdefault(file, []).append((origin, float("inf")))
    return found


def _join_lines(batches: Iterator[pa.RecordBatch], crossing: dict[int, list[tuple[int, float]]]) -> Iterator[pa.RecordBatch]:
    """Records from lines; pieces of those in several blocks have an ``origin``,
    the block where the record starts."""

    def rows(key: tuple[int, int], origins: list, records: list | pa.Array) -> pa.RecordBatch:
        same = lambda value: pa.array(np.full(len(records), value))
        columns = [same(key[0]), pa.array(origins, pa.int64()), same(key[1]), records if isinstance(records, pa.Array) else pa.array(records, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["file", "origin", "block", "record"])

    key, origin, held, is_open, header = None, None, [], False, False
    for batch in batches:
        for at, lines in _runs(batch):
            if at != key:
                if held:
                    yield rows(key, [key[1] if origin is None else origin], [b"\n".join(held)])
                key, held, header = at, [], at[1] == 0
                origin = next((first for first, last in crossing.get(at[0], []) if first < at[1] <= last), None)
                is_open = origin is not None
            after = _open_after(lines)[int(is_open)]
            origins, records = [], []
            if not (is_open or header or after.any()):
                records, origins = lines, [None] * len(lines)
            else:
                texts, start = lines.to_pylist(), 0
                for end in (np.flatnonzero(~after) + 1).tolist():
                    record = b"\n".join([*held, *texts[start:end]])
                    held, start = [], end
                    if header and record.strip(b"\r"):
                        header = False
                        continue
                    records.append(record)
                    origins.append(origin)
                    origin = None
                held += texts[start:]
            is_open = bool(after[-1])
            yield rows(key, origins, records)
    if held:
        yield rows(key, [key[1] if origin is None else origin], [b"\n".join(held)])
