"""Landing CSV files: the hand-off between ingest and the report.

A landing file holds one poll round: one line per place polled, 26 fields
separated by ``;``, no header, CRLF line ends, times written
``yyyy-MM-dd'T'HH:mm:ss.SSSZ``.  Fields holding ``;`` or ``"`` are quoted.

* ``write_observations`` lands observation rows through Spark's CSV writer
  (committed output: files appear only when complete).
* ``restore_landing_files`` rebuilds landing files from a table of their
  lines (``file_name, line_no, line, file_mtime``), all in one folder, each
  under its own name and with its own arrival time.
* ``read_landing`` / ``stream_landing`` read a landing folder with the fixed
  schema — never inferred — keeping malformed lines as rows with nulls and
  their raw text in ``corrupt_record``.
* ``parse_landing_lines`` applies the same parser to lines already in a
  table (``from_csv``), for audits that need no files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from weatherlens.schemas import (
    CORRUPT_COLUMN,
    LANDING_TIME_FORMAT,
    OBSERVATION_NAMES,
    ddl,
    landing_schema,
)
from weatherlens.session import LISTING_TASKS, RECOMMENDED_CONF

CRLF = "\r\n"

# An unquoted empty field reads as null; a quoted empty field ("") reads as an
# empty string.  The null marker is set to a character that never occurs in a
# landing file, so only truly empty fields match it.
READ_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "header": "false",
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "timestampFormat": LANDING_TIME_FORMAT,
}

WRITE_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "header": "false",
    "lineSep": CRLF,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A line that holds only characters up to U+0020 is blank; the CSV reader skips it.
BLANK_LINE = r"^[\x00-\x20]*$"

# A whole field that is quoted and empty.
QUOTED_BLANK = r'(?<=^|;)""(?=;|$)'

# A field that begins with a quote, up to the closing one; a backslash escapes the sign after it.
QUOTED_FIELD = r'(?<=^|;)"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# A file may land long after its rows were polled, and still counts.
OLDEST_FILE = "36500d"


def utc_text(ts: Column, session_tz: str) -> Column:
    """A timestamp as landing text in UTC (``+0000``), whatever the session time zone."""
    wall = F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.concat(F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("+0000"))


def landing_rows(obs: DataFrame) -> DataFrame:
    """The 26 observation columns as landing text fields, in file order."""
    session_tz = obs.sparkSession.conf.get("spark.sql.session.timeZone")
    cols = [utc_text(F.col("datetime"), session_tz).alias("datetime")]
    cols += [F.col(c).cast("string").alias(c) for c in OBSERVATION_NAMES[1:]]
    return obs.select(*cols)


def write_observations(obs: DataFrame, folder: str, mode: str = "append", files: int | None = None) -> None:
    """Land observation rows as CSV files under ``folder``.

    ``files`` caps the number of output files of this write (one poll round is
    usually one file); by default the writer keeps the input partitioning.
    """
    rows = landing_rows(obs)
    if files is not None:
        rows = rows.repartition(files)
    rows.write.mode(mode).options(**WRITE_OPTIONS).csv(folder)


def restore_landing_files(lines: DataFrame, folder: str) -> None:
    """Write each file's lines, in ``line_no`` order and joined with CRLF, as ``folder/<file_name>``.

    Every file is written under a hidden name and then renamed, so that a
    stream that watches the folder sees whole files only, and a repeated task
    replaces what it wrote.  On a mounted folder, files get ``file_mtime`` as
    their modification time, which is the order in which streams read them.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root)
        rows = chain.from_iterable(zip(*[c.to_pylist() for c in batch.columns], strict=True) for batch in batches)
        for name, own in groupby(rows, key=lambda row: row[0]):
            hidden = f"{root}/.{name}.{uuid.uuid4().hex}"
            arrived = None
            with target.open_output_stream(hidden) as out:
                for place, (_, _, line, arrived) in enumerate(own):
                    out.write(((CRLF if place else "") + (line or "")).encode())
            if arrived is not None and isinstance(target, fs.LocalFileSystem):
                os.utime(hidden, ns=(arrived * 1000, arrived * 1000))
            target.move(hidden, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"file_name": [name]})

    folder = folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder
    written = (lines.select("file_name", "line_no", "line", F.unix_micros("file_mtime").alias("arrived"))
               .repartition("file_name").sortWithinPartitions("file_name", "line_no")
               .mapInArrow(write, "file_name string"))
    written.write.format("noop").mode("overwrite").save()


def _blank_numbers_as_null(parsed: DataFrame, compat: bool) -> DataFrame:
    """Take quoted empty fields as null where the column holds no text.

    The parser calls such lines malformed.  Only they are parsed once more,
    without the empty quotes, for the columns other than text.
    """
    schema = landing_schema(compat)
    line = F.col(CORRUPT_COLUMN)
    bare = F.from_csv(F.regexp_replace(line, QUOTED_BLANK, ""), F.lit(_text_ddl(compat)), READ_OPTIONS)
    again = F.col("_again")
    fields = {f.name: F.when(again.isNotNull(), again[f.name]).otherwise(F.col(f.name)).alias(f.name)
              for f in schema if f.dataType.simpleString() != "string"}
    fields[CORRUPT_COLUMN] = F.when(again.isNull() | again[CORRUPT_COLUMN].isNotNull(), line).alias(CORRUPT_COLUMN)
    return (parsed.withColumn("_again", F.when(line.rlike(QUOTED_BLANK), bare))
            .select(*[fields.get(c, F.col(c)) for c in parsed.columns]))


def _text_ddl(compat: bool) -> str:
    return ddl([(f.name, f.dataType.simpleString()) for f in landing_schema(compat)])


def _landed(files: DataFrame, compat: bool) -> DataFrame:
    rows = files.select(F.col("_metadata.file_name").alias("file_name"), *[f.name for f in landing_schema(compat)])
    return _blank_numbers_as_null(rows, compat)


def read_landing(spark: SparkSession, folder: str, compat: bool = False) -> DataFrame:
    """Batch read of a landing folder with the fixed schema (``compat`` as in ``observation_columns``)."""
    return _landed(spark.read.schema(landing_schema(compat)).options(**READ_OPTIONS).csv(folder), compat)


def stream_landing(spark: SparkSession, folder: str, compat: bool = False,
                   max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landing folder: new files in modification-time order.

    Landing files are small and many: ``max_bytes_per_trigger`` bounds a batch
    without cutting a backlog into very many.  The session gets a bound on its
    listing tasks unless it has one.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, RECOMMENDED_CONF[LISTING_TASKS])
    reader = spark.readStream.schema(landing_schema(compat)).options(**READ_OPTIONS).option("maxFileAge", OLDEST_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return _landed(reader.csv(folder), compat)


def parse_landing_lines(lines: DataFrame, compat: bool = False, keep_blank: bool = False) -> DataFrame:
    """Parse the lines of a lines table exactly as the landing reader parses files.

    Blank lines are dropped (the reader skips them) unless ``keep_blank``, in
    which case they stay with null fields.  The parsed fields come out of a
    generator, so filters on them (such as on ``corrupt_record``) are not
    pushed below it and each line is parsed once.
    """
    blank = F.col("line").rlike(BLANK_LINE)
    rows = lines if keep_blank else lines.where(~blank)
    parsed = F.when(~blank, F.from_csv(F.col("line"), F.lit(_text_ddl(compat)), READ_OPTIONS))
    empty = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in landing_schema(compat)])
    keep = [c for c in lines.columns if c != "line"]
    return _blank_numbers_as_null(rows.select(*keep, "line", F.inline(F.array(F.coalesce(parsed, empty)))), compat)


def split_fields(line: Column) -> Column:
    """The ``;``-separated fields of a line as written; separators inside a quoted field don't count."""
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(f";((?:{QUOTED_FIELD})?[^;]*)"), F.lit(1))


def field_count(line: Column) -> Column:
    """Number of ``;``-separated fields, separators inside quoted fields not counted."""
    outside = F.regexp_replace(line, QUOTED_FIELD, "")
    return (F.length(outside) - F.length(F.regexp_replace(outside, ";", "")) + 1).cast("int")
