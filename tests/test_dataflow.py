"""Dataflow documents run over small made-up folders of parcel records."""

import json
import os

import pytest
from pyspark.sql import functions as F

from sluice.functions.checks import ERRORS
from sluice.plans.dataflow import SchemaCache, run_dataflows
from sluice.plans.document import DocumentError, check_document
from sluice.plans.reports import sink_rows, source_rows, stale_cleanup_plan
from sluice.sinks.outputs import folder_summary, read_output, read_output_lines, stem_folders

# depot is required; kilos must be there and castable to an int.
PARCELS = [
    {"code": "p1", "kilos": 3, "depot": "NORTH"},
    {"code": "p2", "kilos": 40},
    {"code": "p3", "kilos": None, "depot": "SOUTH"},
    {"code": "p4", "kilos": "heavy", "depot": "SOUTH"},
    {"code": "p5", "kilos": "12.9", "depot": ""},
    {"kilos": 22, "depot": "WEST"},
    {"code": "p7"},
]
LIGHT = [("depot", "NOT_NULL"), ("kilos", "NOT_NULL"), ("kilos", "IS_INT")]


def check(source, *pairs):
    return {"name": "checks", "type": "VALIDATE_FIELDS", "params": {"input": source, "validations": [{"field": f, "validations": [c]} for f, c in pairs]}}


def label(source, *fields):
    added = [{"name": "label", "function": "CONCAT", "fields": list(fields), "separator": "/"}, {"name": "seen", "function": "CURRENT_TIMESTAMP"}]
    return {"name": "labels", "type": "ADD_FIELDS", "params": {"input": source, "addFields": added}}


def sink(source, path, status="OK", mode="OVERWRITE", **options):
    return {"name": f"{source} to {path}", "input": source, "paths": [path], "status": status, "saveMode": mode, **options}


def flow(sources, steps, sinks):
    return {"name": "f", "sources": [{"name": n, "path": p, **o} for n, p, o in sources], "transformations": steps, "sinks": sinks}


def parcels(steps=None, sinks=None, **source):
    """A document that checks and labels the parcels folder."""
    steps = [check("parcels", *LIGHT), label("parcels", "code", "depot")] if steps is None else steps
    sinks = [sink("parcels", "good"), sink("parcels", "bad", "KO")] if sinks is None else sinks
    return {"dataflows": [flow([("parcels", "in/parcels", source)], steps, sinks)]}


def lay(base, path, records):
    os.makedirs(os.path.dirname(f"{base}/{path}"), exist_ok=True)
    with open(f"{base}/{path}", "w") as f:
        f.writelines(json.dumps(r) + "\n" for r in records)


@pytest.fixture()
def base(tmp_dir):
    lay(tmp_dir, "in/parcels/monday.json", PARCELS)
    lay(tmp_dir, "in/parcels/_SUCCESS", [])
    return tmp_dir


def codes(spark, path):
    """Parcel codes by stem found under a sink path."""
    df = read_output(spark, path)
    return {} if df is None else {r.source_file: sorted(r.codes) for r in df.groupBy("source_file").agg(F.collect_list("code").alias("codes")).collect()}


def test_checks_labels_and_routes(spark, base):
    result = run_dataflows(spark, json.dumps(parcels()), base=base)
    rows = {r.code: r for r in source_rows(result, "parcels").collect()}
    assert {c: (r.status, r[ERRORS], r.label) for c, r in rows.items()} == {
        "p1": ("OK", [], "p1/NORTH"),
        "p2": ("KO", ["depot: es nula"], "p2"),
        "p3": ("KO", ["kilos: es nula", "kilos: no es int"], "p3/SOUTH"),
        "p4": ("KO", ["kilos: no es int"], "p4/SOUTH"),
        "p5": ("OK", [], "p5/"),
        None: ("OK", [], "WEST"),
        "p7": ("KO", ["depot: es nula", "kilos: es nula", "kilos: no es int"], "p7"),
    }
    assert len({r.seen for r in rows.values()}) == 1
    assert codes(spark, f"{base}/good") == {"monday": ["p1", "p5"]} and read_output(spark, f"{base}/good").count() == 3
    assert codes(spark, f"{base}/bad") == {"monday": ["p2", "p3", "p4", "p7"]}
    assert {(r.sink_path, r.status): r.rows for r in sink_rows(spark, result, base).collect()} == {("good", "OK"): 3, ("bad", "KO"): 4}


def test_csv_sink_of_a_single_file(spark, base):
    doc = {"dataflows": [flow([("one", "in/parcels/monday.json", {})], [check("one", ("depot", "NOT_NULL"))], [sink("one", "csv", format="CSV")])]}
    run_dataflows(spark, doc, base=base)
    lines = [r.line for r in read_output_lines(spark, f"{base}/csv").collect()]
    assert lines[0] == "code,depot,kilos" and len(lines) == 6


def test_checks_run_before_additions_whatever_the_order(spark, base):
    steps = parcels()["dataflows"][0]["transformations"]
    runs = [run_dataflows(spark, parcels(order), base=base, write=False) for order in (steps, steps[::-1])]
    first, second = (sorted(source_rows(r, "parcels").select("code", "status", ERRORS, "label").collect(), key=repr) for r in runs)
    assert first == second


def test_ko_sink_of_unvalidated_source_is_empty(spark, base):
    run_dataflows(spark, parcels(steps=[]), base=base)
    assert stem_folders(spark, f"{base}/bad") == []
    assert read_output(spark, f"{base}/good").count() == len(PARCELS)


def test_sinks_apply_in_document_order_across_sources(spark, base):
    lay(base, "in/late/monday.json", [{"code": "late", "kilos": 1}])
    sources = [("late", "in/late", {}), ("parcels", "in/parcels", {})]
    sinks = [
        sink("parcels", "added"), sink("late", "added", mode="APPEND"),
        sink("parcels", "replaced"), sink("late", "replaced"),
        sink("late", "kept", mode="APPEND"), sink("parcels", "kept", "KO", clearStale=True),
    ]
    run_dataflows(spark, {"dataflows": [flow(sources, [], sinks)]}, base=base)
    everything = sorted(p["code"] for p in PARCELS if "code" in p)
    assert codes(spark, f"{base}/added") == {"monday": sorted(["late", *everything])}
    assert codes(spark, f"{base}/replaced") == {"monday": ["late"]}
    # The last sink routes nothing and clears what the one before it wrote.
    assert codes(spark, f"{base}/kept") == {}


def test_replaced_output_leaves_all_sink_paths(spark, base):
    for _ in range(2):
        run_dataflows(spark, parcels(), base=base)
    lay(base, "in/parcels/monday.json", PARCELS[:1])
    run_dataflows(spark, parcels(sinks=[sink("parcels", "good", clearStale=True), sink("parcels", "bad", "KO", clearStale=True)]), base=base)
    files = [os.path.join(folder, f) for top in ("good", "bad") for folder, _, names in os.walk(f"{base}/{top}") for f in names if f.startswith("part")]
    assert len(files) == 1 and "/good/monday/" in files[0]


@pytest.mark.parametrize("single", [True, False])
def test_partitions_layout(spark, base, single):
    lay(base, "in/parcels/50% = a+b.json", PARCELS[:2])
    sinks = [sink("parcels", "good", layout="PARTITIONS", singleFile=single), sink("parcels", "bad", "KO", "APPEND", layout="PARTITIONS", singleFile=single)]
    for _ in range(2):
        run_dataflows(spark, parcels(sinks=sinks), base=base)
    assert codes(spark, f"{base}/good") == {"monday": ["p1", "p5"], "50% = a+b": ["p1"]}
    assert codes(spark, f"{base}/bad") == {"monday": sorted(["p2", "p3", "p4", "p7"] * 2), "50% = a+b": ["p2", "p2"]}
    assert [s for s, _ in stem_folders(spark, f"{base}/good")] == ["50% = a+b", "monday"]
    # A stem that gets no rows keeps its output.
    lay(base, "in/parcels/monday.json", PARCELS[1:2])
    run_dataflows(spark, parcels(sinks=sinks[:1]), base=base)
    assert codes(spark, f"{base}/good")["monday"] == ["p1", "p5"]


def test_dataflows_share_their_sources(spark, base):
    doc = parcels()
    doc["dataflows"].append(flow([], [check("parcels", ("code", "NOT_NULL"))], [sink("parcels", "other", "KO")]))
    run_dataflows(spark, doc, base=base)
    assert read_output(spark, f"{base}/other").filter(F.array_contains(ERRORS, "code: es nula")).count() == 1
    assert read_output(spark, f"{base}/other").count() == 5


def without(doc, *path):
    """The document less the value at a path."""
    inner = doc
    for key in path[:-1]:
        inner = inner[key]
    del inner[path[-1]]
    return doc


DEFECTS = {
    "no JSON": "{parcels",
    "no dataflows": {"dataflows": []},
    "no sinks": without(parcels(), "dataflows", 0, "sinks"),
    "no sink name": without(parcels(), "dataflows", 0, "sinks", 0, "name"),
    "no step name": without(parcels(), "dataflows", 0, "transformations", 0, "name"),
    "no separator": without(parcels(), "dataflows", 0, "transformations", 1, "params", "addFields", 0, "separator"),
    "missing path": {"dataflows": [flow([("parcels", "in/nowhere", {})], [], [])]},
    "same name twice": {"dataflows": [flow([("parcels", "in/parcels", {})] * 2, [], [])]},
    "wrong case": parcels([check("parcels", ("Depot", "NOT_NULL"))]),
    "check of an added field": parcels([check("parcels", ("label", "NOT_NULL")), label("parcels", "code")]),
    "unknown check": parcels([check("parcels", ("depot", "IS_DATE"))]),
    "unknown type": parcels([{**check("parcels"), "type": "VALIDATE"}]),
    "no fields": parcels([label("parcels")]),
    "unknown input": parcels(sinks=[sink("checks", "good")]),
    "unknown status": parcels(sinks=[sink("parcels", "good", "ok")]),
    "unknown mode": parcels(sinks=[sink("parcels", "good", mode="append")]),
    "unknown format": parcels(sinks=[sink("parcels", "good", format="csv")]),
    "unknown layout": parcels(sinks=[sink("parcels", "good", layout="FLAT")]),
}


def test_document_defects(spark, base):
    columns = SchemaCache(spark, base)
    assert check_document(parcels(), columns)[1] == []
    assert [name for name, doc in DEFECTS.items() if not check_document(doc, columns)[1]] == []


def test_refused_document_writes_nothing(spark, base):
    with pytest.raises(DocumentError):
        run_dataflows(spark, parcels(sinks=[sink("parcels", "good"), sink("parcels", "bad", format="csv")]), base=base)
    assert os.listdir(base) == ["in"]


def test_stale_cleanup_plan_matches_the_run(spark, base):
    doc = parcels(sinks=[sink("parcels", "good", clearStale=True), sink("parcels", "bad", "KO", clearStale=True)])
    lay(base, "in/parcels/clean.json", PARCELS[:1])
    run_dataflows(spark, doc, base=base)
    # The clean file's rows now fail, and the other file's rows now pass.
    lay(base, "in/parcels/clean.json", PARCELS[3:4])
    lay(base, "in/parcels/monday.json", PARCELS[:1])
    good, bad = (folder_summary(spark, f"{base}/{p}").select(F.lit(p).alias("sink_path"), F.col("source_file").alias("stem"), "rows") for p in ("good", "bad"))
    planned = stale_cleanup_plan(spark, run_dataflows(spark, doc, base=base, write=False), good.unionByName(bad))
    assert {tuple(r) for r in planned.collect()} == {("good", "clean", "OK", 1), ("bad", "monday", "KO", 4)}
    cleared = {(w.path.rsplit("/", 1)[-1], w.stem) for w in run_dataflows(spark, doc, base=base).written if w.action == "cleared"}
    assert cleared == {("good", "clean"), ("bad", "monday")}


def test_schema_scope_file_types_each_file_alone(spark, base):
    lay(base, "in/parcels/numbers.json", [{"code": "big", "kilos": 3000000000, "depot": "A"}, {"code": "half", "kilos": 48.5, "depot": "B"}])
    lay(base, "in/parcels/text.json", [{"code": "big text", "kilos": "3000000000", "depot": "C"}])
    found = {}
    for scope in ("SOURCE", "FILE"):
        run_dataflows(spark, parcels(schemaScope=scope), base=base, sink_base=f"{base}/{scope}")
        found[scope] = codes(spark, f"{base}/{scope}/good")
    # Typed alone, a file of numbers passes for every number; merged over the source, kilos are text and must fit in 32 bits.
    assert found["FILE"] == {"monday": ["p1", "p5"], "numbers": ["big", "half"]}
    assert found["SOURCE"] == {"monday": ["p1", "p5"], "numbers": ["half"]}
    lines = "".join(r.line for r in read_output_lines(spark, f"{base}/FILE/good").collect())
    assert '"kilos":48.5' in lines and '"kilos":"12.9"' in lines


def test_shared_source_is_parsed_once(spark, base):
    cache, doc = SchemaCache(spark, base), parcels(sinks=[])
    plan, _ = check_document(doc, cache)

    def rows():
        found = source_rows(run_dataflows(spark, doc, base, write=False, columns_of=cache), "parcels")
        return sorted((r.code or "", r.status) for r in found.select("code", "status").collect())

    with cache.kept([*plan.sources, *plan.sources]):
        first = rows()
        # Parsed again, the file would give one row.
        lay(base, "in/parcels/monday.json", PARCELS[:1])
        assert len(first) == len(PARCELS) and rows() == first
    assert not cache.frames(plan.sources[0])[0].is_cached
