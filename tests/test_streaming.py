import datetime as dt
import os

from pyspark.sql import functions as F

from sluice.functions.checks import ERRORS
from sluice.sinks.outputs import read_output
from sluice.sources.files import declared_text_schema
from sluice.streaming import intake
from sluice.streaming import lines as line_reports

RULES = [("office", ["NOT_NULL"]), ("age", ["NOT_NULL", "IS_INT"])]
T0 = dt.datetime(2026, 2, 1, 10, 0, tzinfo=dt.timezone.utc)

# Made-up log lines with their arrival times (hours after T0).
LOG = [
    (0, '{"name": "Ana", "age": 31, "office": "X", "updated": "2026-02-01T09:00:00"}'),
    (0, ""),
    (1, '[{"name": "Bo", "age": 40}, {"name": "Bo", "age": "x", "office": "Y"}]'),
    (1, "{bad"),
    (2, '{"name": "Cy", "age": "7", "office": "Z", "updated": "2026-01-29T08:30:00"}'),
    (3, "[]"),
    (30, '{"name": "Di", "age": "8", "office": "Q", "updated": "not a time"}'),
]


def lines_frame(spark):
    rows = [(i, "landing/people", "people.json", i + 1, t, T0 + dt.timedelta(hours=h)) for i, (h, t) in enumerate(LOG)]
    return spark.createDataFrame(rows, line_reports.LINE_SCHEMA)


def run_stream(spark, tmp_dir, build, mode, waves):
    incoming, out, ckpt = f"{tmp_dir}/in", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    os.makedirs(incoming)
    query = (
        build(line_reports.line_stream(spark, incoming))
        .writeStream.outputMode(mode)
        .foreachBatch(lambda b, _: b.write.mode("overwrite").parquet(out))
        .option("checkpointLocation", ckpt)
        .start()
    )
    for i, wave in enumerate(waves):
        wave.coalesce(1).write.parquet(f"{tmp_dir}/stage{i}")
        for name in os.listdir(f"{tmp_dir}/stage{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{tmp_dir}/stage{i}/{name}", f"{incoming}/w{i}-{name}")
        query.processAllAvailable()
    query.stop()
    return spark.read.parquet(out)


def test_hourly_quality_stream_equals_batch(spark, tmp_dir):
    df = lines_frame(spark)
    batch = line_reports.hourly_quality(df, RULES)
    waves = [df.filter(F.col("line_id") < 3), df.filter(F.col("line_id") >= 3)]
    streamed = run_stream(spark, tmp_dir, lambda s: line_reports.hourly_quality(s, RULES), "complete", waves)
    expected = sorted(map(tuple, batch.collect()))
    assert sorted(map(tuple, streamed.collect())) == expected
    by_hour = {r.hour_start.hour: (r.lines, r.records, r.ko_records) for r in batch.collect()}
    assert by_hour[10] == (2, 1, 0)
    assert by_hour[11] == (2, 3, 3)
    assert by_hour[13] == (1, 0, 0)


def test_late_updates(spark):
    got = line_reports.late_updates(lines_frame(spark)).collect()
    assert len(got) == 1 and got[0].late_records == 1
    assert abs(got[0].max_lag_hours - (dt.datetime(2026, 2, 1, 12) - dt.datetime(2026, 1, 29, 8, 30)).total_seconds() / 3600) < 1e-9


def test_intake_by_notifications_reads_each_file_once(spark, tmp_dir):
    landing, manifest = f"{tmp_dir}/landing", f"{tmp_dir}/manifest"
    os.makedirs(landing)
    os.makedirs(manifest)
    # Made-up files, one with glob characters in its name.
    names = {"a.json": ['{"name": "A", "age": "1", "office": "X"}'] * 3, "g[0].json": ['{"name": "G", "age": "x"}'], "b c.json": ['{"name": "B", "age": 5, "office": "Y"}']}
    for name, content in names.items():
        with open(f"{landing}/{name}", "w") as f:
            f.write("\n".join(content) + "\n")
    schema = declared_text_schema(["name", "age", "office"], errors=True)
    out, ckpt = f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    query = intake.route_arrivals(intake.arrivals(spark, manifest), schema, RULES, [], f"{out}/ok", f"{out}/ko", ckpt)
    for i, name in enumerate(names):
        with open(f"{manifest}/.w{i}", "w") as f:
            f.write('{"path": "%s"}\n' % f"file:{landing}/{name}")
        os.rename(f"{manifest}/.w{i}", f"{manifest}/w{i}.json")
        query.processAllAvailable()
    query.stop()
    ok = read_output(spark, f"{out}/ok", "JSON", schema)
    ko = read_output(spark, f"{out}/ko", "JSON", schema)
    assert sorted((r.source_file, r.name) for r in ok.collect()) == [("a", "A")] * 3 + [("b c", "B")]
    assert [(r.source_file, list(r[ERRORS])) for r in ko.collect()] == [("g[0]", ["office: es nula", "age: no es int"])]
