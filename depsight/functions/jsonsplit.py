"""Split scanner log lines into the JSON objects written back to back on them.

Spark's JSON reader takes the first value of a string and ignores what
follows, so it can neither tell a clean one-object line from one with
trailing text nor read the second object on a line. This helper runs on
executors over Arrow batches; everything after the split (schema, filters,
grouping) is done by Spark itself.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

from depsight.functions.calls import once

SPLIT_TYPE = T.StructType([
    T.StructField("objects", T.ArrayType(T.StringType())),
    T.StructField("malformed", T.IntegerType()),
    T.StructField("blank", T.BooleanType()),
    T.StructField("single", T.BooleanType()),
])

_WS = " \t\r\n"


def split_line(line: str | None) -> tuple[list[str], int, bool, bool]:
    """(object texts, malformed segments, blank line, exactly one object)."""
    if line is None:
        return [], 0, True, False
    text = line.strip()
    if not text:
        return [], 0, True, False
    decoder = json.JSONDecoder()
    objects: list[str] = []
    malformed = 0
    pos = 0
    while pos < len(text):
        while pos < len(text) and text[pos] in _WS:
            pos += 1
        if pos >= len(text):
            break
        try:
            value, end = decoder.raw_decode(text, pos)
        except json.JSONDecodeError:
            malformed += 1
            break
        if isinstance(value, dict):
            objects.append(text[pos:end])
        else:
            malformed += 1
        pos = end
    single = len(objects) == 1 and malformed == 0
    return objects, malformed, False, single


@once
@F.pandas_udf(SPLIT_TYPE)
def _split(lines: pd.Series) -> pd.DataFrame:
    rows = [split_line(v) for v in lines]
    return pd.DataFrame({
        "objects": [r[0] for r in rows],
        "malformed": [r[1] for r in rows],
        "blank": [r[2] for r in rows],
        "single": [r[3] for r in rows],
    })


def split_objects(line: Column) -> Column:
    """Struct of (objects, malformed, blank, single) for a line column."""
    return _split(line)
