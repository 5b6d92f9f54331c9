"""Typed extract reading against a plain-Python reading of the same lines."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pytest

from compare import data_dir
from strata.plans.loads import extracts as jobs
from strata.sources.schemas import BRONZE_SCHEMAS, FILE_TABLES, column_specs

LIMITS = {"int": 2**31, "bigint": 2**63, "smallint": 2**15}


def split_csv(line: str):
    """Fields of a CSV line (None for an unquoted empty field); None if malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
        else:
            j = line.find(",", i)
            raw = line[i:] if j < 0 else line[i:j]
            if '"' in raw:
                return None
            fields.append(None if raw == "" else raw)
            if j < 0:
                return fields
            i = j + 1


def convert(text, dtype):
    """(fits, value) of a field for a declared type."""
    if text is None:
        return True, None
    if dtype == "string":
        return len(text) <= 50, text
    if dtype in LIMITS:
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return False, None
        value = int(text)
        return -LIMITS[dtype] <= value < LIMITS[dtype], value
    if dtype == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return False, None
        try:
            return True, dt.date.fromisoformat(text)
        except ValueError:
            return False, None
    if dtype == "decimal(8,0)":
        return bool(re.fullmatch(r"[+-]?[0-9]{1,8}", text)), int(text) if re.fullmatch(r"[+-]?[0-9]{1,8}", text) else None
    raise ValueError(dtype)


def brute_force(rows):
    """Per table: typed records of good files; rejects; per-file report."""
    files = collections.defaultdict(list)
    for r in rows:
        if r.file_name in FILE_TABLES:
            files[(r.delivery_id, r.file_name)].append(r)
    records, rejects, report = collections.defaultdict(list), [], []
    for (delivery, name), lines in files.items():
        table = FILE_TABLES[name]
        specs = column_specs(BRONZE_SCHEMAS[table])
        typed, bad = [], []
        for r in lines:
            if r.line_no == 1:
                continue
            fields = split_csv(r.line)
            ok = fields is not None and len(fields) == len(specs)
            values = []
            if ok:
                for text, (_, dtype) in zip(fields, specs):
                    fits, value = convert(text, dtype)
                    ok = ok and fits
                    values.append(value)
            if ok:
                typed.append(tuple(values))
            else:
                bad.append((delivery, name, r.line_no, r.line))
        rejects += bad
        if bad:
            report.append((delivery, name, table, "failed", 0))
        else:
            records[table] += typed
            report.append((delivery, name, table, "loaded", len(typed)))
    return records, rejects, report


def _norm(rows):
    out = collections.Counter()
    for r in rows:
        out[tuple(int(v) if hasattr(v, "as_tuple") else v for v in r)] += 1
    return out


def test_extract_jobs_run(spark):
    folder = data_dir("sf0.001")
    assert jobs.read_category_extract(spark, folder).columns == ["id", "cat", "subcat", "maintenance"]
    assert jobs.extract_rejects(spark, folder).columns == ["delivery_id", "file_name", "line_no", "line"]
