"""Landing files: writing, reading with the fixed schema, malformed lines and audits."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from weatherlens.operators import landing as audits
from weatherlens.schemas import OBSERVATION_NAMES
from weatherlens.sources import landing
from weatherlens.sources.tables import read_table

LINE = ("2024-01-01T00:00:00.000+0000;-12.3456;45.6789;501;Rain;rain;10n;stations;280.5;1011;90;279.25;"
        "282.75;8000;3.5;200;80;1704067080;2;7001;ZZ;1704094200;1704126600;9001;Alder;200")
SHORT = ";".join(LINE.split(";")[:20])
EXTRA = LINE + ";x"
BAD = LINE.replace("280.5", "hot").replace("1704067080", "soon")
QUOTED = LINE.replace("Alder", '"Alder;East"')
UNQUOTED = LINE.replace("Alder", "Alder;East")


def lines_frame(spark):
    mtime = dt.datetime(2024, 1, 1, 0, 1, tzinfo=dt.timezone.utc)
    rows = [("a.csv", 1, LINE), ("a.csv", 2, ""), ("a.csv", 3, SHORT), ("b.csv", 1, EXTRA),
            ("b.csv", 2, BAD), ("b.csv", 3, QUOTED), ("b.csv", 4, UNQUOTED), ("c.csv", 1, "  ")]
    return spark.createDataFrame([(f, n, line, mtime) for f, n, line in rows],
                                 "file_name string, line_no int, line string, file_mtime timestamp")


def test_restore_and_read_landing(spark, scratch):
    folder = os.path.join(scratch, "landing")
    landing.restore_landing_files(lines_frame(spark), folder)
    rows = landing.read_landing(spark, folder).collect()
    assert len(rows) == 6
    by_key = {(r["file_name"], r["name"], r["corrupt_record"] is None): r for r in rows}
    good = by_key[("a.csv", "Alder", True)]
    assert good["temp"] == Decimal("280.50") and good["lon"] == Decimal("-12.3456")
    assert good["datetime"] == dt.datetime(2024, 1, 1)
    assert good["sys_type"] == 2 and good["sys_id"] == 7001
    assert by_key[("b.csv", "Alder;East", True)]["cod"] == "200"
    shifted = by_key[("b.csv", "Alder", False)]
    assert shifted["cod"] == "East"
    compat = landing.read_landing(spark, folder, compat=True).where(F.col("corrupt_record").isNull()).first()
    assert compat["temp"] == Decimal("281") and compat["lon"] == Decimal("-12")
    assert compat["sys_id"] == 2 and compat["sys_type"] == 7001


def test_lines_parse_like_files(spark, data_root, scratch):
    lines = read_table(spark, os.path.join(data_root, "odd"), "landing_lines")
    folder = os.path.join(scratch, "landing")
    landing.restore_landing_files(lines, folder)
    from_files = landing.read_landing(spark, folder).cache()
    from_lines = landing.parse_landing_lines(lines).select(*from_files.columns)
    assert from_files.exceptAll(from_lines).count() == 0
    assert from_lines.exceptAll(from_files).count() == 0


def test_rejects(spark):
    got = {(r["file_name"], r["line_no"]): r for r in audits.landing_rejects(lines_frame(spark)).collect()}
    assert set(got) == {("a.csv", 3), ("b.csv", 1), ("b.csv", 2), ("b.csv", 4)}
    assert got[("a.csv", 3)]["reason"] == "short_row" and got[("a.csv", 3)]["fields"] == 20
    assert got[("b.csv", 1)]["reason"] == "extra_fields"
    assert got[("b.csv", 2)]["reason"] == "bad_value"
    assert got[("b.csv", 2)]["bad_columns"] == ["temp", "dt"]
    assert got[("b.csv", 4)]["reason"] == "extra_fields" and got[("b.csv", 4)]["fields"] == 27


def lines_of(spark, *texts):
    return spark.createDataFrame([("a.csv", n, text, dt.datetime(2024, 1, 1)) for n, text in enumerate(texts)],
                                 "file_name string, line_no int, line string, file_mtime timestamp")


def test_quoted_empty_numbers_are_null(spark, scratch):
    blank = LINE.replace("280.5", '""').replace("Alder", '""')
    lines = lines_of(spark, blank, blank + ";x", blank.replace("1011", "high"))
    folder = os.path.join(scratch, "landing")
    landing.restore_landing_files(lines, folder)
    for compat in (False, True):
        rows = landing.read_landing(spark, folder, compat).collect()
        assert [r["temp"] for r in rows] == [None] * 3 and {r["name"] for r in rows} == {""} and {r["id"] for r in rows} == {9001}
        assert [r["corrupt_record"] is None for r in rows] == [True, False, False]
    got = [(r["line_no"], r["reason"], r["bad_columns"]) for r in audits.landing_rejects(lines).collect()]
    assert got == [(1, "extra_fields", []), (2, "bad_value", ["pressure"])]


def test_fields_are_counted_as_the_parser_splits_them(spark):
    names = {r'"a\";b"': 26, r'"a;b"': 26, 'a";"b': 27, '""': 26, ";": 27, r'"\\";b': 27}
    lines = lines_of(spark, *[LINE.replace("Alder", name) for name in names]).select("line_no", landing.field_count(F.col("line")).alias("n"),
                                                                                    F.size(landing.split_fields(F.col("line"))).alias("split"))
    assert [(r["n"], r["split"]) for r in lines.sort("line_no").collect()] == [(n, n) for n in names.values()]


def test_intact_rejects_are_repaired(spark):
    late = LINE.replace("2024-01-01T00:00:00.000+0000", "2024-01-01 00:00:07")
    lines = lines_of(spark, LINE, UNQUOTED, EXTRA, UNQUOTED + ";y;12", late, late.replace("Alder", "Alder; 404;East"), SHORT, BAD,
                     LINE[:-3] + "ok;OK", LINE.replace("280.5", "").replace("Alder", 'The "Old;Elm') + ";", LINE.replace("Alder", '"A;B";C'))
    repaired = {r["line_no"]: r for r in audits.repair_landing_rejects(lines).collect()}
    assert {n: r["name"] for n, r in repaired.items()} == {1: "Alder;East", 2: "Alder", 3: "Alder;East", 4: "Alder", 5: "Alder; 404;East",
                                                          9: 'The "Old;Elm', 10: "A;B;C"}
    assert {r["cod"] for r in repaired.values()} == {"200"} and repaired[5]["datetime"] == dt.datetime(2024, 1, 1, 0, 0, 7)
    assert repaired[9]["temp"] is None and repaired[1]["temp"] == Decimal("280.50")
    rest = audits.remaining_landing_rejects(lines).collect()
    assert {r["line_no"]: r["reason"] for r in rest} == {6: "short_row", 7: "bad_value", 8: "extra_fields"}


def test_repaired_and_remaining_lines_are_the_rejects(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "odd"), "landing_lines")
    key = ["file_name", "line_no"]
    parts = audits.repair_landing_rejects(lines).select(*key).unionAll(audits.remaining_landing_rejects(lines).select(*key))
    assert sorted(parts.collect()) == sorted(audits.landing_rejects(lines).select(*key).collect())


def test_file_stats(spark):
    got = {r["file_name"]: r for r in audits.landing_file_stats(lines_frame(spark)).collect()}
    assert (got["a.csv"]["lines"], got["a.csv"]["corrupt_lines"]) == (2, 1)
    assert (got["b.csv"]["lines"], got["b.csv"]["corrupt_lines"]) == (4, 3)
    assert got["c.csv"]["lines"] == 0 and got["c.csv"]["delay_ms"] is None
    assert got["a.csv"]["delay_ms"] == 60_000


def test_duplicate_files(spark):
    base = lines_frame(spark)
    later = base.where(F.col("file_name") == "a.csv").withColumn("file_name", F.lit("z.csv")) \
        .withColumn("file_mtime", F.col("file_mtime") + F.expr("INTERVAL 1 HOUR"))
    # same lines but one missing: not a copy
    partial = base.where((F.col("file_name") == "a.csv") & (F.col("line_no") < 3)) \
        .withColumn("file_name", F.lit("p.csv"))
    got = [tuple(r) for r in audits.duplicate_landing_files(base.unionByName(later).unionByName(partial)).collect()]
    assert got == [("z.csv", "a.csv", 3)]


def test_write_and_read_back_observations(spark, data_root, scratch):
    obs = read_table(spark, os.path.join(data_root, "odd"), "observations").select(*OBSERVATION_NAMES)
    folder = os.path.join(scratch, "landing")
    landing.write_observations(obs, folder)
    back = landing.read_landing(spark, folder).select(*OBSERVATION_NAMES)
    assert back.exceptAll(obs).count() == 0 and obs.exceptAll(back).count() == 0
    text = spark.read.text(folder, lineSep="\r\n").first()[0]
    assert text.count(";") >= 25 and "+0000" in text.split(";")[0]


def test_duplicate_files_with_a_hot_group(spark):
    # many deliveries of one poll file, plus a second file delivered twice
    base = lines_frame(spark).where(F.col("file_name") == "a.csv")
    start = dt.datetime(2024, 1, 1, 0, 1, tzinfo=dt.timezone.utc)
    hot = spark.createDataFrame(
        [(f"copy-{k:02d}.csv", r["line_no"], r["line"], start + dt.timedelta(minutes=k))
         for k in range(1, 41) for r in base.collect()],
        "file_name string, line_no int, line string, file_mtime timestamp")
    other = lines_frame(spark).where(F.col("file_name") == "b.csv")
    other_copy = other.withColumn("file_name", F.lit("b2.csv")).withColumn(
        "file_mtime", F.col("file_mtime") + F.expr("INTERVAL 1 DAY"))
    all_lines = base.unionByName(hot).unionByName(other).unionByName(other_copy)
    got = {r["file_name"]: r["original"] for r in audits.duplicate_landing_files(all_lines).collect()}
    assert got == {**{f"copy-{i:02d}.csv": "a.csv" for i in range(1, 41)}, "b2.csv": "b.csv"}


def test_round_trip_of_awkward_text(spark, scratch):
    from weatherlens.schemas import observation_schema

    # made-up place names chosen to stress quoting, escaping and empty text
    names = ['a\\b', 'a\\"b', 'ends\\', '"quoted"', 'x;y', ' pad ', '', 'é;"ü"', 'tab\there', 'a""b', '"', ';']
    schema = observation_schema()
    rows = []
    for i, name in enumerate(names):
        values = {f.name: None for f in schema}
        values.update(id=i, name=name, description=name)
        rows.append(tuple(values[f.name] for f in schema))
    rows.append(tuple(i if f.name == "id" else None for f in schema for i in [len(names)]))
    df = spark.createDataFrame(rows, schema)
    folder = os.path.join(scratch, "landing")
    landing.write_observations(df, folder)
    back = landing.read_landing(spark, folder).select(*OBSERVATION_NAMES)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_round_trip_of_random_text(spark, scratch):
    from hypothesis import given, settings, strategies as st

    from weatherlens.schemas import observation_schema

    # landing files hold one record per line, so text carries no line breaks;
    # NUL is the reader's null marker and never occurs in landing text
    text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n\x00"),
                   max_size=15)
    samples = []

    @settings(max_examples=150, deadline=None, derandomize=True)
    @given(st.one_of(st.none(), text), st.one_of(st.none(), text))
    def gather(name, description):
        samples.append((name, description))

    gather()
    schema = observation_schema()
    rows = []
    for i, (name, description) in enumerate(samples):
        values = {f.name: None for f in schema}
        values.update(id=i, name=name, description=description)
        rows.append(tuple(values[f.name] for f in schema))
    df = spark.createDataFrame(rows, schema)
    folder = os.path.join(scratch, "landing")
    landing.write_observations(df, folder)
    back = landing.read_landing(spark, folder).select(*OBSERVATION_NAMES)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
