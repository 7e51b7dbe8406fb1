"""Audits of landing files: per-file statistics, repeated deliveries, and
malformed lines with their repair.

These work on a table of landing lines (``file_name, line_no, line,
file_mtime``) and parse with the landing reader's own rules
(``parse_landing_lines``), so they need no files on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from weatherlens.functions.timecols import window_start
from weatherlens.operators.report import DEFAULT_PERIOD, default_aggregates
from weatherlens.schemas import CORRUPT_COLUMN, OBSERVATION_COLUMNS, OBSERVATION_NAMES, ddl
from weatherlens.sources.landing import BLANK_LINE, READ_OPTIONS, field_count, parse_landing_lines, split_fields

FIELDS = len(OBSERVATION_COLUMNS)


def landing_file_stats(lines: DataFrame) -> DataFrame:
    """Per file: non-blank and malformed line counts, time covered and arrival delay.

    One aggregation over the parsed lines (blank lines kept with null fields,
    so files holding only blank lines still get a row).
    """
    parsed = parse_landing_lines(lines.select("file_name", "line_no", "line", "file_mtime"), keep_blank=True)
    out = parsed.groupBy("file_name").agg(
        F.max("file_mtime").alias("file_mtime"),
        F.count_if(~blank_line()).alias("lines"),
        F.count(CORRUPT_COLUMN).alias("corrupt_lines"),
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
    )
    return out.select("file_name", "file_mtime", "lines", "corrupt_lines", "first_time", "last_time",
                      (F.unix_millis("file_mtime") - F.unix_millis("last_time")).alias("delay_ms"))


def file_contents(lines: DataFrame) -> DataFrame:
    """Per file: its whole text (lines in ``line_no`` order, CRLF-joined), a digest, line count and mtime.

    One poll file is a bounded group of lines, so assembling it in one task is
    safe; the digest then stands in for the text in the grouping below.
    """
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    files = lines.groupBy("file_name").agg(
        F.concat_ws("\r\n", F.transform(ordered, lambda x: x["line"])).alias("content"),
        F.count(F.lit(1)).alias("lines"),
        F.max("file_mtime").alias("file_mtime"),
    )
    return files.select("file_name", "lines", "file_mtime",
                        F.sha2("content", 256).alias("digest"), F.length("content").alias("size"))


def duplicate_landing_files(lines: DataFrame) -> DataFrame:
    """Files whose whole content equals that of an earlier-arriving file, with that original.

    The original of each content group is the first by (mtime, name): a
    partial aggregate, so a group of many copies costs one row per partition;
    the join back is on the digest, where AQE splits an oversized group.
    """
    files = file_contents(lines)
    originals = files.groupBy("digest", "size").agg(
        F.min(F.struct("file_mtime", "file_name")).alias("first"))
    joined = files.join(originals, ["digest", "size"])
    return (joined.where(F.col("file_name") != F.col("first.file_name"))
            .select("file_name", F.col("first.file_name").alias("original"), "lines"))


def landing_rejects(lines: DataFrame) -> DataFrame:
    """Malformed non-blank lines with why each fails and which columns do not parse.

    Each line is parsed twice with the reader's rules: once typed and once as
    26 plain strings.  A column is bad when its text is not empty but the typed
    value is missing.
    """
    text_ddl = ddl([(name, "string") for name, _ in OBSERVATION_COLUMNS])
    parsed = parse_landing_lines(lines.select("file_name", "line_no", "line"))
    bad = parsed.where(F.col(CORRUPT_COLUMN).isNotNull()) \
        .withColumn("_s", F.from_csv(F.col("line"), F.lit(text_ddl), READ_OPTIONS))
    flags = F.array(*[F.when((F.col(f"_s.{name}") != "") & F.col(name).isNull(), F.lit(name))
                      for name, _ in OBSERVATION_COLUMNS])
    fields = field_count(F.col("line"))
    reason = (F.when(fields < FIELDS, F.lit("short_row"))
              .when(fields > FIELDS, F.lit("extra_fields"))
              .otherwise(F.lit("bad_value")))
    return bad.select("file_name", "line_no", fields.alias("fields"), reason.alias("reason"),
                      F.filter(flags, lambda c: c.isNotNull()).alias("bad_columns"), "line")


def blank_line(line_col: str = "line"):
    return F.col(line_col).rlike(BLANK_LINE)


NAME_FIELD = OBSERVATION_NAMES.index("name")  # the status code follows it and ends the line


def _unquoted(field: Column) -> Column:
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    return F.when(field.rlike(r'(?s)^".*"$'), F.regexp_replace(inner, r'\\(["\\])', "$1")).otherwise(field)


def _with_repair(rejects: DataFrame) -> DataFrame:
    """Rejected lines with their repaired columns, and ``repaired``: whether every field parses then.

    In a line with too many fields, the last field of three digits that can be
    the status code is taken for it.  What stands before it, from the name's
    place on, is the name, and what follows is dropped.  A poll time without
    zone is read as UTC.
    """
    fields = F.transform(split_fields(F.col("line")), _unquoted)
    places = F.sequence(F.lit(NAME_FIELD + 1), F.size("_f") - 1)
    code = F.array_max(F.filter(places, lambda i: F.get("_f", i).rlike(r"^[0-9]{3}\z")))
    raw = split_fields(F.col("line"))
    time = F.when(F.get("_raw", F.lit(0)).rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
                  F.concat(F.translate(F.get("_raw", F.lit(0)), " ", "T"), F.lit(".000+0000"))).otherwise(F.get("_raw", F.lit(0)))
    long = F.size("_f") > FIELDS
    name = F.when(long, F.array_join(F.slice("_f", NAME_FIELD + 1, F.col("_code") - NAME_FIELD), ";"))
    # The parser gets a stand-in for a joined name, which may hold anything.
    rest = F.when(long, F.concat(F.slice("_raw", 2, NAME_FIELD - 1), F.array(F.lit("-"), F.get("_f", "_code")))).otherwise(F.slice("_raw", 2, FIELDS))
    prepared = (rejects.withColumn("_f", fields).withColumn("_raw", raw).withColumn("_code", F.when(long, code)).withColumn("_name", name)
                .withColumn("_line", F.array_join(F.concat(F.array(time), rest), ";")))
    kept = [*rejects.columns[:-1], F.col("line").alias("_given"), "_name"]
    parsed = parse_landing_lines(prepared.select(*kept, F.coalesce("_line", F.lit("-")).alias("line")), keep_blank=True)
    full_name = F.when(F.col("_name").isNull(), F.col("name")).when(F.col("_name") != "", F.col("_name"))
    return (parsed.withColumn("name", full_name).withColumn("line", F.col("_given"))
            .withColumn("repaired", F.col(CORRUPT_COLUMN).isNull()))


def repair_landing_rejects(lines: DataFrame) -> DataFrame:
    """The malformed lines whose data are intact, as typed rows: names with an unquoted separator, extra fields at the end, times without zone."""
    return _with_repair(landing_rejects(lines)).where("repaired").select("file_name", "line_no", *OBSERVATION_NAMES)


def remaining_landing_rejects(lines: DataFrame) -> DataFrame:
    """The malformed lines that :func:`repair_landing_rejects` leaves in quarantine, with their reason."""
    rejects = landing_rejects(lines)
    return _with_repair(rejects).where("not repaired").select(*rejects.columns)


def late_file_revisions(lines: DataFrame, lateness_seconds: int = 600, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Report windows that would change if landing files were ignored once they are too late.

    A line is late when its file arrived more than ``lateness_seconds`` after
    the end of its window.  Both reports come from one aggregation: the early
    one sees null in place of late values.
    """
    rows = parse_landing_lines(lines).where(F.col("datetime").isNotNull()).withColumn("_start", window_start(F.col("datetime"), period))
    delay = F.unix_micros("file_mtime") - F.unix_micros("_start")
    late = F.coalesce(delay > (period + lateness_seconds) * 1_000_000, F.lit(False))
    rows = (rows.select("name", "_start", "temp", "description", late.alias("_late"))
            .withColumn("_temp", F.when(~F.col("_late"), F.col("temp"))).withColumn("_description", F.when(~F.col("_late"), F.col("description"))))
    measures = ["avg", "diff", "desc"]
    both = rows.groupBy(F.col("name").alias("location"), F.col("_start").alias("datetime")).agg(
        F.count_if(~F.col("_late")).alias("early_rows"), F.count_if("_late").alias("late_rows"),
        *[a.alias(f"{m}_early") for m, a in zip(measures, default_aggregates("_temp", "_description"), strict=True)],
        *[a.alias(f"{m}_final") for m, a in zip(measures, default_aggregates(), strict=True)])
    changed = F.col("early_rows") == 0
    for m in measures:
        changed |= ~F.col(f"{m}_early").eqNullSafe(F.col(f"{m}_final"))
    return both.where((F.col("late_rows") > 0) & changed).select(
        "location", "datetime", "early_rows", "late_rows", *[f"{m}_{side}" for m in measures for side in ("early", "final")])
