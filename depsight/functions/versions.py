"""PEP 440 versions and PEP 508 requirements as Spark columns.

Parsing uses the ``packaging`` library inside Arrow-batched pandas UDFs; the
result is a plain sortable string (or struct) so that every ordering,
comparison and join afterwards runs natively in Spark. Each batch memoises
repeated strings, since version texts such as ``1.0.0`` recur across packages.

Version sort key layout (compared as text): epoch, release numbers with
trailing zeros removed and a terminator, then pre-release, post-release, dev
and local parts, each led by a category character so that parts of different
categories never need to be aligned.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

from depsight.functions.calls import once

_WIDTH = 4
_RELEASE_END = "#"
_LOCAL_END = "!"

# Fixed marker environment for evaluating requirement markers: CPython 3.11 on Linux.
MARKER_ENVIRONMENT = {
    "implementation_name": "cpython",
    "implementation_version": "3.11.0",
    "os_name": "posix",
    "platform_machine": "x86_64",
    "platform_python_implementation": "CPython",
    "platform_release": "",
    "platform_system": "Linux",
    "platform_version": "",
    "python_full_version": "3.11.0",
    "python_version": "3.11",
    "sys_platform": "linux",
    "extra": "",
}


def _num(n: int) -> str:
    """Digits behind their count, so longer numbers sort after shorter ones whatever their length."""
    digits = str(int(n))
    return f"{len(digits):0{_WIDTH}d}{digits}"


def version_sort_key(text: str | None) -> str | None:
    """Text key ordering versions as PEP 440 does; None for an invalid version."""
    if text is None:
        return None
    from packaging.version import InvalidVersion, Version
    try:
        v = Version(text)
    except InvalidVersion:
        return None
    release = list(v.release)
    while len(release) > 1 and release[-1] == 0:
        release.pop()
    if v.pre is None and v.post is None and v.dev is not None:
        pre = "0"
    elif v.pre is None:
        pre = "4"
    else:
        pre = {"a": "1", "b": "2", "rc": "3"}[v.pre[0]] + _num(v.pre[1])
    post = "0" if v.post is None else "1" + _num(v.post)
    dev = "1" if v.dev is None else "0" + _num(v.dev)
    if v.local is None:
        local = "0"
    else:
        segs = []
        for seg in v.local.split("."):
            segs.append("1" + _num(int(seg)) if seg.isdigit() else "0" + seg.lower() + _LOCAL_END)
        local = "1" + "".join(segs) + _LOCAL_END
    return _num(v.epoch) + "".join(_num(x) for x in release) + _RELEASE_END + pre + post + dev + local


def specifier_matches(spec: str | None, version: str | None) -> bool:
    """Whether ``version`` satisfies ``spec``; '' or '*' match all, invalid specs match none."""
    if version is None:
        return False
    if spec is None or spec.strip() in ("", "*"):
        return True
    from packaging.specifiers import InvalidSpecifier, SpecifierSet
    from packaging.version import InvalidVersion, Version
    try:
        spec_set = SpecifierSet(spec, prereleases=True)
        return bool(spec_set.contains(Version(version), prereleases=True))
    except (InvalidSpecifier, InvalidVersion):
        return False


def parse_requirement(text: str | None) -> tuple[str, str] | None:
    """(name as written, sorted specifier clauses) of a requirement applying to the fixed environment."""
    if text is None:
        return None
    from packaging.requirements import InvalidRequirement, Requirement
    try:
        req = Requirement(text)
    except InvalidRequirement:
        return None
    if req.marker is not None:
        try:
            if not req.marker.evaluate(dict(MARKER_ENVIRONMENT)):
                return None
        except Exception:
            return None
    spec = ",".join(sorted(str(s) for s in req.specifier))
    return req.name, spec


def _memo(fn, values):
    cache: dict = {}
    out = []
    for v in values:
        key = None if v is None or v is pd.NA else v
        if key not in cache:
            cache[key] = fn(key)
        out.append(cache[key])
    return out


@once
@F.pandas_udf(T.StringType())
def _key_udf(versions: pd.Series) -> pd.Series:
    return pd.Series(_memo(version_sort_key, versions.tolist()), dtype=object)


@F.pandas_udf(T.BooleanType())
def _match_udf(specs: pd.Series, versions: pd.Series) -> pd.Series:
    cache: dict = {}
    out = []
    for s, v in zip(specs.tolist(), versions.tolist()):
        k = (s, v)
        if k not in cache:
            cache[k] = specifier_matches(s, v)
        out.append(cache[k])
    return pd.Series(out, dtype=bool)


REQUIREMENT_TYPE = T.StructType([T.StructField("name", T.StringType()),
                                 T.StructField("specifier", T.StringType())])


@once
@F.pandas_udf(REQUIREMENT_TYPE)
def _requirement_udf(texts: pd.Series) -> pd.DataFrame:
    parsed = _memo(parse_requirement, texts.tolist())
    return pd.DataFrame({"name": [p[0] if p else None for p in parsed],
                         "specifier": [p[1] if p else None for p in parsed]})


def version_key(col: Column) -> Column:
    """Sortable PEP 440 key of a version column (null when invalid)."""
    return _key_udf(col)


def matches_specifier(spec: Column, version: Column) -> Column:
    return _match_udf(spec, version)


def requirement(col: Column) -> Column:
    """Struct (name, specifier) of a requirement string; both null when it is dropped."""
    return _requirement_udf(col)
