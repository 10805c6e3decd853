"""Dataflow documents: parsing and the checks made before anything runs.

A document is JSON: {"dataflows": [{"name", "sources", "transformations",
"sinks"}, ...]}. All dataflows of one document share one namespace of
sources, so a step or sink of one dataflow may name another's source.

`check_document` lists every defect it finds; a document may run only when
the list is empty. Structural defects need no data. Field defects need each
source's columns, which `columns_of` supplies (usually the inferred schema of
the source, computed once per path).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import types as T

from sluice.functions.checks import CHECKS, IS_INT
from sluice.operators.fields import CONCAT, CURRENT_TIMESTAMP, FUNCTIONS
from sluice.operators.routing import OK, STATUSES
from sluice.sinks.writer import APPEND, LAYOUTS, PARTITIONS, SAVE_MODES
from sluice.sources.files import FORMATS, JSON, SCOPE_SOURCE, SCOPES

VALIDATE_FIELDS = "VALIDATE_FIELDS"
ADD_FIELDS = "ADD_FIELDS"
STEP_TYPES = (VALIDATE_FIELDS, ADD_FIELDS)


class DocumentError(ValueError):
    """A dataflow document that may not run, with every defect found."""

    def __init__(self, defects: list[str]):
        super().__init__("; ".join(defects))
        self.defects = defects


@dataclass(frozen=True)
class SourceSpec:
    name: str
    path: str
    fmt: str = JSON
    scope: str = SCOPE_SOURCE
    strict: bool = False


@dataclass(frozen=True)
class StepSpec:
    flow: int
    position: int
    name: str
    type: str
    input: str
    params: Mapping


@dataclass(frozen=True)
class SinkSpec:
    flow: int
    position: int
    name: str | None
    input: str
    status: str
    fmt: str
    mode: str
    paths: tuple[str, ...]
    options: Mapping = field(default_factory=dict)


@dataclass(frozen=True)
class Plan:
    """A checked document: sources, steps and sinks in document order."""

    sources: tuple[SourceSpec, ...]
    steps: tuple[StepSpec, ...]
    sinks: tuple[SinkSpec, ...]
    names: tuple[str, ...]

    def validations(self, source: str) -> list[list[tuple[str, list[str]]]]:
        return [
            [(r["field"], list(r["validations"])) for r in s.params.get("validations", [])]
            for s in self.steps
            if s.type == VALIDATE_FIELDS and s.input == source
        ]

    def additions(self, source: str) -> list[list[Mapping]]:
        return [list(s.params.get("addFields", [])) for s in self.steps if s.type == ADD_FIELDS and s.input == source]

    def checks(self) -> list[tuple[str, str, str]]:
        """(source, field, check) in the order they take effect."""
        out = []
        for s in self.steps:
            if s.type == VALIDATE_FIELDS:
                for r in s.params.get("validations", []):
                    for c in r["validations"]:
                        out.append((s.input, r["field"], c))
        return out


def parse(body: str | Mapping) -> Mapping:
    """The document as a dict; text is parsed as JSON."""
    if isinstance(body, Mapping):
        return body
    return json.loads(body)


def _is_text(v) -> bool:
    return isinstance(v, str) and v != ""


def structure(doc) -> tuple[Plan | None, list[str]]:
    """Check everything that needs no data; return the plan and the defects."""
    defects: list[str] = []
    if not isinstance(doc, Mapping):
        return None, ["document is not a JSON object"]
    flows = doc.get("dataflows")
    if not isinstance(flows, list) or not flows:
        return None, ["dataflows is missing or empty"]
    sources: list[SourceSpec] = []
    steps: list[StepSpec] = []
    sinks: list[SinkSpec] = []
    raw_steps: list[tuple[int, int, Mapping]] = []
    raw_sinks: list[tuple[int, int, Mapping]] = []
    for fi, flow in enumerate(flows):
        if not isinstance(flow, Mapping):
            defects.append(f"dataflow {fi} is not an object")
            continue
        for key in ("sources", "transformations", "sinks"):
            if not isinstance(flow.get(key), list):
                defects.append(f"dataflow {fi} lacks a list of {key}")
        for si, src in enumerate(flow.get("sources") or []):
            if not isinstance(src, Mapping) or not _is_text(src.get("name")) or not _is_text(src.get("path")):
                defects.append(f"dataflow {fi} source {si} lacks name or path")
                continue
            fmt = src.get("format", JSON)
            scope = src.get("schemaScope", SCOPE_SOURCE)
            if fmt not in FORMATS:
                defects.append(f"source {src['name']!r} has unknown format {fmt!r}")
            if scope not in SCOPES:
                defects.append(f"source {src['name']!r} has unknown schemaScope {scope!r}")
            strict = src.get("strictLines", False)
            if not isinstance(strict, bool):
                defects.append(f"source {src['name']!r} option strictLines must be true or false")
            sources.append(SourceSpec(src["name"], src["path"], fmt, scope, strict is True))
        for ti, step in enumerate(flow.get("transformations") or []):
            raw_steps.append((fi, ti, step))
        for ki, sink in enumerate(flow.get("sinks") or []):
            raw_sinks.append((fi, ki, sink))
    names = [s.name for s in sources]
    if not sources:
        defects.append("no source is defined")
    for n in sorted({n for n in names if names.count(n) > 1}):
        defects.append(f"source name {n!r} is defined more than once")
    known = set(names)
    for fi, ti, step in raw_steps:
        where = f"dataflow {fi} step {ti}"
        if not isinstance(step, Mapping):
            defects.append(f"{where} is not an object")
            continue
        params = step.get("params")
        if not _is_text(step.get("name")) or "type" not in step or not isinstance(params, Mapping) or "input" not in params:
            defects.append(f"{where} lacks name, type or params.input")
            continue
        kind, source = step["type"], params["input"]
        if kind not in STEP_TYPES:
            defects.append(f"{where} has unknown type {kind!r}")
            continue
        if source not in known:
            defects.append(f"{where} input {source!r} is not a source")
            continue
        if kind == VALIDATE_FIELDS:
            rules = params.get("validations")
            if not isinstance(rules, list):
                defects.append(f"{where} lacks a list of validations")
                continue
            for r in rules:
                if not isinstance(r, Mapping) or not _is_text(r.get("field")) or not isinstance(r.get("validations"), list):
                    defects.append(f"{where} has a malformed validation {r!r}")
                    continue
                for c in r["validations"]:
                    if c not in CHECKS:
                        defects.append(f"{where} has unknown check {c!r} on field {r['field']!r}")
        else:
            adds = params.get("addFields")
            if not isinstance(adds, list):
                defects.append(f"{where} lacks a list of addFields")
                continue
            for a in adds:
                if not isinstance(a, Mapping) or not _is_text(a.get("name")):
                    defects.append(f"{where} has an added field without a name")
                    continue
                fn = a.get("function")
                if fn not in FUNCTIONS:
                    defects.append(f"{where} field {a['name']!r} has unknown function {fn!r}")
                elif fn == CONCAT:
                    if not isinstance(a.get("separator"), str):
                        defects.append(f"{where} CONCAT {a['name']!r} lacks a separator")
                    fields = a.get("fields")
                    if not isinstance(fields, list) or not fields or not all(isinstance(x, str) for x in fields):
                        defects.append(f"{where} CONCAT {a['name']!r} has no fields")
        steps.append(StepSpec(fi, ti, step["name"], kind, source, params))
    for fi, ki, sink in raw_sinks:
        where = f"dataflow {fi} sink {ki}"
        if not isinstance(sink, Mapping):
            defects.append(f"{where} is not an object")
            continue
        if not _is_text(sink.get("name")):
            defects.append(f"{where} lacks a name")
        source = sink.get("input")
        if source not in known:
            defects.append(f"{where} input {source!r} is not a source")
        st = sink.get("status", OK)
        fmt = sink.get("format", JSON)
        mode = sink.get("saveMode", APPEND)
        if st not in STATUSES:
            defects.append(f"{where} has unknown status {st!r}")
        if fmt not in FORMATS:
            defects.append(f"{where} has unknown format {fmt!r}")
        if mode not in SAVE_MODES:
            defects.append(f"{where} has unknown saveMode {mode!r}")
        paths = sink.get("paths", [])
        if not isinstance(paths, list) or not all(_is_text(p) for p in paths):
            defects.append(f"{where} has malformed paths")
            paths = []
        options = {k: sink[k] for k in ("clearStale", "singleFile") if k in sink}
        for k, v in options.items():
            if not isinstance(v, bool):
                defects.append(f"{where} option {k} must be true or false")
        if "layout" in sink:
            options["layout"] = sink["layout"]
            if sink["layout"] not in LAYOUTS:
                defects.append(f"{where} has unknown layout {sink['layout']!r}")
            elif sink["layout"] == PARTITIONS and sink.get("clearStale"):
                defects.append(f"{where} cannot clear stale output in layout {PARTITIONS}")
        sinks.append(SinkSpec(fi, ki, sink.get("name"), source, st, fmt, mode, tuple(paths), options))
    plan = Plan(tuple(sources), tuple(steps), tuple(sinks), tuple(names))
    return plan, defects


def field_defects(plan: Plan, columns_of: Callable[[SourceSpec], T.StructType | None]) -> list[str]:
    """Defects that depend on the columns each source has when read."""
    defects: list[str] = []
    schemas: dict[str, T.StructType | None] = {}
    for s in plan.sources:
        schemas[s.name] = columns_of(s)
    for s in plan.sources:
        if schemas[s.name] is None:
            defects.append(f"source {s.name!r} path {s.path!r} does not exist")
    for source in {st.input for st in plan.steps}:
        schema = schemas.get(source)
        if schema is None or not schema.fields:
            # Missing paths are reported above; an empty source reads no rows,
            # so its steps have nothing to apply to.
            continue
        read = {f.name: f.dataType for f in schema.fields}
        for rules in plan.validations(source):
            for fld, checks in rules:
                if fld not in read:
                    defects.append(f"checked field {fld!r} is not a column of source {source!r}")
                elif IS_INT in checks and isinstance(read[fld], (T.ArrayType, T.StructType, T.MapType)):
                    defects.append(f"IS_INT cannot apply to nested field {fld!r} of source {source!r}")
        added: dict[str, T.DataType] = {}
        for adds in plan.additions(source):
            for a in adds:
                if a.get("function") == CONCAT:
                    for fld in a.get("fields") or []:
                        kind = added.get(fld, read.get(fld))
                        if fld not in read and fld not in added:
                            defects.append(f"CONCAT field {fld!r} is not a column of source {source!r}")
                        elif isinstance(kind, (T.StructType, T.MapType)):
                            defects.append(f"CONCAT cannot join struct field {fld!r} of source {source!r}")
                if a.get("function") == CURRENT_TIMESTAMP:
                    added[a["name"]] = T.TimestampType()
                elif a.get("function") == CONCAT:
                    added[a["name"]] = T.StringType()
    return defects


def check_document(body: str | Mapping, columns_of: Callable[[SourceSpec], T.StructType | None]) -> tuple[Plan | None, list[str]]:
    """Parse and check a document; return the plan and all defects found."""
    try:
        doc = parse(body)
    except (ValueError, TypeError) as exc:
        return None, [f"document is not JSON: {exc}"]
    plan, defects = structure(doc)
    if plan is None or defects:
        return plan, defects
    return plan, field_defects(plan, columns_of)


def subset(body: str | Mapping, sources: set[str]) -> dict:
    """The part of a document that concerns only the named sources.

    Each dataflow keeps those sources and the steps and sinks whose input is
    one of them; dataflows left without sources are dropped.
    """
    doc = parse(body)
    flows = []
    for flow in doc.get("dataflows", []):
        kept = [s for s in flow.get("sources", []) if s.get("name") in sources]
        if not kept:
            continue
        flows.append(
            {
                **flow,
                "sources": kept,
                "transformations": [t for t in flow.get("transformations", []) if (t.get("params") or {}).get("input") in sources],
                "sinks": [s for s in flow.get("sinks", []) if s.get("input") in sources],
            }
        )
    return {**doc, "dataflows": flows}
