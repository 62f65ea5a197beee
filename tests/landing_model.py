"""A plain-Python model of landed-file parsing, used as the brute-force check.

It reads the whole lines table into memory and applies the parsing rules line by line with
Python's csv module, so it is only fit for small test tables.
"""

from __future__ import annotations

import csv
import datetime
import re

import pandas as pd

COLUMNS = ["_c0", "ano", "mes", "data_hora", "bioma", "sigla_uf", "id_municipio", "latitude", "longitude",
           "satelite", "dias_sem_chuva", "precipitacao", "risco_fogo", "potencia_radiativa_fogo"]
TYPES = {"_c0": "bigint", "ano": "int", "mes": "int", "data_hora": "timestamp", "id_municipio": "int",
         "latitude": "double", "longitude": "double", "dias_sem_chuva": "double", "precipitacao": "double",
         "risco_fogo": "double", "potencia_radiativa_fogo": "double"}

_INT = re.compile(r"[+-]?[0-9]+")
_DOUBLE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_TS = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})")


def split(line: str) -> list[str]:
    if line == "":
        return [""]
    return next(csv.reader([line]))


def clean(line: str) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if line.startswith("\ufeff"):
        line = line[1:]
    return line


def parse(text, type_name):
    if text is None or text == "":
        return None
    if type_name in ("int", "bigint"):
        if not _INT.fullmatch(text):
            return None
        v = int(text)
        bound = 2**31 if type_name == "int" else 2**63
        return v if -bound <= v < bound else None
    if type_name == "double":
        return float(text) if _DOUBLE.fullmatch(text) else None
    if type_name == "timestamp":
        m = _TS.fullmatch(text)
        if not m:
            return None
        try:
            return datetime.datetime(*[int(g) for g in m.groups()])
        except ValueError:
            return None
    return text


def latest_copies(lines: pd.DataFrame) -> pd.DataFrame:
    latest = lines.groupby("file_name")["landed_at"].transform("max")
    return lines[lines["landed_at"] == latest]


def records(lines: pd.DataFrame):
    """Yield (file_name, line_no, text, header_names, fields) for every record of latest copies."""
    kept = latest_copies(lines).sort_values(["file_name", "line_no"])
    for file_name, group in kept.groupby("file_name"):
        rows = list(group.itertuples(index=False))
        header = None
        for r in rows:
            if r.line_no == 1:
                header = ["_c0" if h == "" else h for h in split(clean(r.line))]
        for r in rows:
            if r.line_no == 1:
                continue
            text = clean(r.line)
            if text == "":
                continue
            yield file_name, r.line_no, text, header, split(text)


def bronze(lines: pd.DataFrame) -> list[tuple]:
    out = []
    for file_name, line_no, _text, header, fields in records(lines):
        if len(fields) != len(header):
            continue
        values = dict(zip(header, fields))
        row = [file_name, line_no]
        for c in COLUMNS:
            row.append(parse(values.get(c), TYPES.get(c, "string")))
        out.append(tuple(row))
    return out


def quarantine(lines: pd.DataFrame) -> list[tuple]:
    out = []
    for file_name, line_no, text, header, fields in records(lines):
        if len(fields) != len(header):
            out.append((file_name, line_no, None, "field_count", text))
            continue
        for name, value in zip(header, fields):
            t = TYPES.get(name)
            if t and value != "" and parse(value, t) is None:
                out.append((file_name, line_no, name, "bad_value", text))
    return out
