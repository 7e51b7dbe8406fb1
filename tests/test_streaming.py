"""Streams equal their batch results, including across a stop and restart between batches."""

import datetime as dt
import io
import os
from decimal import Decimal

from pyspark.sql import DataFrame, functions as F

from weatherlens.operators import enrich, observations as ob, report
from weatherlens.sources import landing
from weatherlens.sources.tables import read_table
from weatherlens.streaming import ingest as stream_ingest
from weatherlens.streaming import report as stream_report


def same(a: DataFrame, b: DataFrame) -> bool:
    a, b = a.select(*b.columns), b
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def two_waves(df: DataFrame, folder: str):
    """Write ``df`` to ``folder`` in two halves of its stored order, yielding after each."""
    keyed = df.withColumn("_o", F.monotonically_increasing_id())
    cut = keyed.agg(F.percentile_approx("_o", 0.5)).first()[0]
    keyed.where(F.col("_o") <= cut).repartition(2).drop("_o").write.mode("append").parquet(folder)
    yield
    keyed.where(F.col("_o") > cut).repartition(2).drop("_o").write.mode("append").parquet(folder)
    yield


def run_observation_stream(spark, obs, scratch, start):
    source, table, checkpoint = (os.path.join(scratch, p) for p in ("source", "table", "checkpoint"))
    for _ in two_waves(obs, source):
        q = start(stream_report.stream_observations(spark, source, max_files_per_trigger=1), table, checkpoint)
        q.awaitTermination()
    return table


def test_stream_report_equals_batch(spark, data_root, scratch):
    obs = read_table(spark, os.path.join(data_root, "odd"), "observations")
    table = run_observation_stream(spark, obs, scratch,
                                   lambda s, t, c: stream_report.start_report(s, t, c, available_now=True))
    assert same(stream_report.read_report(spark, table), report.window_report(obs))


def test_stream_enriched_equals_batch(spark, data_root, scratch):
    obs = read_table(spark, os.path.join(data_root, "odd"), "observations")
    table = run_observation_stream(spark, obs, scratch,
                                   lambda s, t, c: stream_report.start_enriched_report(s, t, c, available_now=True))
    assert same(stream_report.read_report(spark, table), enrich.enriched_report(report.window_report(obs)))


def test_upsert_equals_batch(spark, data_root, scratch):
    obs = read_table(spark, os.path.join(data_root, "odd"), "observations")
    table = run_observation_stream(spark, obs, scratch,
                                   lambda s, t, c: stream_report.start_report_upsert(s, t, c, available_now=True))
    result = stream_report.read_upsert_table(spark, table)
    assert result.groupBy("location", "datetime").count().where("count > 1").count() == 0
    assert same(result, report.window_report(obs))


def test_latest_stream_equals_batch(spark, data_root, scratch):
    obs = read_table(spark, os.path.join(data_root, "odd"), "observations")
    table = run_observation_stream(spark, obs, scratch,
                                   lambda s, t, c: stream_report.start_latest_observation(s, t, c,
                                                                                        available_now=True))
    got = stream_report.read_latest_table(spark, table)
    expected = ob.latest_observation(obs)
    assert got.count() == expected.count()
    assert same(got.select("id", "datetime"), expected.select("id", "datetime"))


def test_landing_loader_loads_each_file_once(spark, data_root, scratch):
    lines = read_table(spark, os.path.join(data_root, "odd"), "landing_lines")
    folder, table, checkpoint = (os.path.join(scratch, p) for p in ("landing", "table", "checkpoint"))
    mtime = F.unix_micros("file_mtime")
    cut = lines.agg(F.percentile_approx(mtime, 0.5)).first()[0]
    for part in (lines.where(mtime <= cut), lines.where(mtime > cut)):
        landing.restore_landing_files(part, folder)
        stream_ingest.start_landing_loader(spark, folder, table, checkpoint, max_files_per_trigger=100,
                                           available_now=True).awaitTermination()
    loaded = spark.read.parquet(table)
    expected = landing.read_landing(spark, folder)
    assert same(loaded.drop("date"), expected)
    assert loaded.where(F.col("datetime").isNotNull() & (F.col("date") != F.to_date("datetime"))).count() == 0


LANDED = ("{time};1.5;2.5;500;Rain;{text};10n;stations;{temp};1011;90;270;290;8000;3.5;200;80;1704067080;2;7001;ZZ;"
          "1704094200;1704126600;9001;{name};200")


def landed(name, time, temp, text):
    return LANDED.format(name=name, time=f"2024-01-01T{time}.000+0000", temp=temp, text=text)


def test_live_landing_report_prints_all_windows_and_resumes(spark, scratch):
    # Made-up poll files: the last one arrives after a restart and revises the first window.
    files = [("1.csv", 1, landed("Alder", "10:00:05", "280.5", "rain, heavy")), ("1.csv", 2, landed("Birch", "10:00:05", "270.49", "")),
             ("1.csv", 3, "broken line"), ("2.csv", 1, landed("Alder", "10:01:05", "281", "mist")), ("3.csv", 1, landed("Alder", "10:00:35", "283.4", " heavy"))]
    rows = [(name, n, line, dt.datetime(2024, 1, 1, 11, int(name[0]), tzinfo=dt.timezone.utc)) for name, n, line in files]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string, file_mtime timestamp")
    folder, table, checkpoint = (os.path.join(scratch, p) for p in ("landing", "table", "checkpoint"))
    console = io.StringIO()
    for part in (lines.where("file_name < '3'"), lines.where("file_name > '3'")):
        landing.restore_landing_files(part, folder)
        stream_ingest.start_landing_report(spark, folder, table, checkpoint, max_files_per_trigger=1, available_now=True,
                                           compat=True, console=console).awaitTermination()
    at = dt.datetime(2024, 1, 1, 10, 0)
    got = {tuple(r) for r in stream_report.read_report(spark, table).collect()}
    assert got == {("Alder", at, Decimal("282"), Decimal("2"), " heavy"), ("Birch", at, Decimal("270"), Decimal("0"), ""),
                   ("Alder", at + dt.timedelta(minutes=1), Decimal("281"), Decimal("0"), "mist")}
    batches = console.getvalue().split("Batch ")[1:]
    assert [b.count("\n") - 1 for b in batches] == [2, 3, 3]  # each batch prints every window so far
    assert same(stream_report.read_report(spark, table), report.window_report(landing.read_landing(spark, folder, compat=True), compat=True))


def test_report_is_sent_compressed_and_printed_whole(spark):
    rows = [(f"Place {n % 50}" if n % 50 else None, dt.datetime(2024, 1, 1, 10, n // 50), Decimal(n), None) for n in range(2000)]
    table = spark.createDataFrame(rows, "location string, datetime timestamp, avg_temperature decimal(16,6), desc string")
    console = io.StringIO()
    stream_report.print_report(table, "Batch 0", console)
    ordered = sorted(rows, key=lambda r: (r[1], r[0] or ""))
    assert console.getvalue().splitlines() == ["Batch 0\tlocation\tdatetime\tavg_temperature\tdesc"] + [f"\t{a}\t{b}\t{c}.000000\t{d}" for a, b, c, d in ordered]
    assert stream_report.packed_lines(table).agg(F.sum(F.length("lines"))).first()[0] < len(console.getvalue()) / 4


def test_many_landing_files_are_listed_by_few_tasks(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.mkdir(folder)
    for n in range(300):
        with open(f"{folder}/{n}.csv", "w", encoding="utf-8") as file:
            file.write(landed("Alder", "10:00:05", "280.5", "mist"))
    query = stream_ingest.start_landing_loader(spark, folder, f"{scratch}/table", f"{scratch}/checkpoint", available_now=True)
    query.awaitTermination()
    assert spark.read.parquet(f"{scratch}/table").count() == 300
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert len(stages) > 1 and max(s.numTasks for s in stages) <= 100


def test_poller_fetches_each_enabled_location_per_tick(spark, scratch):
    import time

    from weatherlens.streaming.poll import start_poller

    locations = spark.createDataFrame(
        [(1, "Alder", True), (2, "Port Birch", True), (3, "Nowhere", True), (4, "Closed", False)],
        "location_id bigint, request string, enabled boolean")
    loc_path = os.path.join(scratch, "locations")
    locations.write.parquet(loc_path)

    def made_up_service(request):
        # a made-up service for the test: fails for one place, echoes the others
        if request == "Nowhere":
            return None, "city not found"
        return '{"name": "%s"}' % request, None

    responses = os.path.join(scratch, "responses")
    q = start_poller(spark, loc_path, made_up_service, responses, os.path.join(scratch, "checkpoint"),
                     interval="1 second")
    try:
        deadline = time.time() + 120
        while time.time() < deadline and len(q.recentProgress) < 3:
            time.sleep(1)
    finally:
        q.stop()
    got = spark.read.parquet(responses)
    polls = got.select("poll_batch").distinct().count()
    assert polls >= 1
    assert got.count() == 3 * polls
    assert got.select("fetch_id").distinct().count() == got.count()
    answers = {(r["query"], r["payload"]) for r in got.collect()}
    assert answers == {("Alder", '{"name": "Alder"}'), ("Port Birch", '{"name": "Port+Birch"}'), ("Nowhere", None)}


def test_registered_token_function_on_a_stream(spark, data_root, scratch):
    from weatherlens.functions.tokens import register_functions

    register_functions(spark)
    obs = read_table(spark, os.path.join(data_root, "odd"), "observations")
    table = os.path.join(scratch, "tokens")

    def start(s, t, c):
        rows = report.token_report(s, registered=True)
        return (rows.writeStream.outputMode("complete").option("checkpointLocation", c)
                .foreachBatch(lambda b, _: b.write.mode("overwrite").parquet(t))
                .trigger(availableNow=True).start())

    run_observation_stream(spark, obs, scratch, lambda s, t, c: start(s, table, c))
    assert same(spark.read.parquet(table), report.token_report(obs))


def test_watermark_report_emits_closed_windows_once(spark, scratch):
    import datetime as dt
    from decimal import Decimal

    from weatherlens.schemas import observation_schema

    schema = observation_schema()

    def rows(items):
        out = []
        for minute, second, temp in items:
            values = {f.name: None for f in schema}
            values.update(datetime=dt.datetime(2024, 1, 1, 0, minute, second, tzinfo=dt.timezone.utc),
                          name="Alder", temp=Decimal(temp), description="rain")
            out.append(tuple(values[f.name] for f in schema))
        return spark.createDataFrame(out, schema)

    source, table, checkpoint = (os.path.join(scratch, p) for p in ("source", "table", "checkpoint"))
    first = rows([(0, 10, "280.00"), (0, 40, "282.00"), (1, 10, "281.00"), (5, 10, "290.00")])
    late = rows([(0, 30, "300.00")])
    for batch in (first, late):
        batch.coalesce(1).write.mode("append").parquet(source)
        stream_report.start_watermark_report(stream_report.stream_observations(spark, source), table, checkpoint,
                                             lateness="1 minute", available_now=True).awaitTermination()
    got = sorted((r["datetime"].minute, r["avg_temperature"], r["temperature_diff"])
                 for r in spark.read.parquet(table).collect())
    # windows at 00:00 and 00:01 closed after the first batch; the late row is dropped; 00:05 is still open
    assert got == [(0, Decimal("281.000000"), Decimal("2.00")), (1, Decimal("281.000000"), Decimal("0.00"))]
