"""Survey of JSON paths and value types across documents.

Spark's JSON functions read numbers by value, so ``10`` and ``10.0`` look
alike; telling an integer from another number needs the token's spelling.
Each task therefore walks its own documents with the standard ``json``
parser and emits one row per (document, path, type) with its occurrence
count; Spark then aggregates those rows across the cluster.  No document
crosses a task boundary.
"""

from __future__ import annotations

import json
import sys
from collections import Counter

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with the task so executors need no install of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOUND = "array<struct<path string, json_type string, n long>>"


class _Int:
    __slots__ = ()


class _Num:
    __slots__ = ()


_INT, _NUM = _Int(), _Num()


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _pairs(items):
    return ("__obj__", items)


def _decoder() -> json.JSONDecoder:
    """A strict decoder that keeps every key and tells integers from other numbers."""
    return json.JSONDecoder(parse_int=lambda s: _INT, parse_float=lambda s: _NUM,
                            parse_constant=_reject_constant, object_pairs_hook=_pairs)


def _walk(value, path: str, out: Counter) -> None:
    stack = [(value, path)]
    while stack:
        v, p = stack.pop()
        if isinstance(v, tuple) and len(v) == 2 and v[0] == "__obj__":
            out[(p, "object")] += 1
            for k, child in v[1]:
                # Half of a surrogate pair can be escaped in JSON but is no text in UTF-8.
                k = k if k.isascii() else k.encode("utf-8", "replace").decode()
                stack.append((child, f"{p}.{k}" if p else k))
        elif isinstance(v, list):
            out[(p, "array")] += 1
            for child in v:
                stack.append((child, p + "[]"))
        elif v is _INT:
            out[(p, "integer")] += 1
        elif v is _NUM:
            out[(p, "number")] += 1
        elif isinstance(v, str):
            out[(p, "string")] += 1
        elif isinstance(v, bool):
            out[(p, "boolean")] += 1
        elif v is None:
            out[(p, "null")] += 1


def document_paths(text: str) -> Counter | None:
    """(path, type) occurrence counts of one document; None unless it is one JSON object."""
    try:
        doc = _decoder().decode(text)
    except (ValueError, RecursionError):
        return None
    if not (isinstance(doc, tuple) and doc[0] == "__obj__"):
        return None
    out: Counter = Counter()
    _walk(doc, "", out)
    return out


def _found(text: str | None) -> list[tuple[str, str, int]]:
    counts = document_paths(text) if isinstance(text, str) else None
    return [(path, kind, n) for (path, kind), n in (counts or {}).items()]


def json_path_survey(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per (path, json_type): documents holding it and total occurrences.

    Every row of ``docs`` is a document of its own, also where ``id_col`` repeats.
    """
    # Without Arrow, whose batches gather tens of megabytes of long documents in each Python worker.
    found = F.udf(_found, FOUND, useArrow=False)
    return (docs.select(F.explode(found(text_col)).alias("found")).groupBy("found.path", "found.json_type")
            .agg(F.count(F.lit(1)).alias("documents"), F.sum("found.n").cast("long").alias("occurrences")))
