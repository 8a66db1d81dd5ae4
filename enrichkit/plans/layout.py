"""The fixed layout of profile API documents and of the flat profile rows.

A document is ``{"nationality", "results": [{"user": {...}}], "seed",
"version"}``.  Flat profile rows take every leaf below, named by its last
key, in this order.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Leaves of results[].user, in profile-column order, as (parent, leaf).
USER_LEAVES = [
    (None, "cell"), (None, "dob"), (None, "email"), (None, "gender"),
    ("location", "city"), ("location", "state"), ("location", "street"), ("location", "zip"),
    (None, "md5"),
    ("name", "first"), ("name", "last"), ("name", "title"),
    (None, "password"), (None, "phone"),
    ("picture", "large"), ("picture", "medium"), ("picture", "thumbnail"),
    (None, "registered"), (None, "salt"), (None, "sha1"), (None, "sha256"), (None, "username"),
]

# Leaves holding whole seconds since the epoch; everything else is text.
INTEGER_LEAVES = ("dob", "registered")

PROFILE_COLUMNS = ["nationality"] + [leaf for _, leaf in USER_LEAVES] + ["seed", "version"]

# Columns a shared copy of the customer table must not carry.
SECRET_COLUMNS = ("password", "salt", "md5", "sha1", "sha256")


def _user_struct() -> T.StructType:
    fields: list[T.StructField] = []
    groups: dict[str, list[str]] = {}
    for parent, leaf in USER_LEAVES:
        if parent is None:
            fields.append(T.StructField(leaf, S))
        elif parent not in groups:
            groups[parent] = [leaf]
            fields.append(T.StructField(parent, S))  # placeholder, replaced below
        else:
            groups[parent].append(leaf)
    out = []
    for f in fields:
        if f.name in groups:
            out.append(T.StructField(f.name, T.StructType([T.StructField(x, S) for x in groups[f.name]])))
        else:
            out.append(f)
    return T.StructType(out)


# Every leaf is read as text: a JSON number in a text field keeps its JSON
# spelling (zip 38015 -> '38015'), and integer leaves are converted after
# parsing, so one odd value never voids the rest of the document.
USER_SCHEMA = _user_struct()
ELEMENT_SCHEMA = T.StructType([T.StructField("user", USER_SCHEMA)])
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("nationality", S),
    T.StructField("results", T.ArrayType(ELEMENT_SCHEMA)),
    T.StructField("seed", S),
    T.StructField("version", S),
])
# Root fields only, with results kept as raw JSON text.
ROOT_SCHEMA = T.StructType([
    T.StructField("nationality", S),
    T.StructField("results", S),
    T.StructField("seed", S),
    T.StructField("version", S),
])


def user_path(parent: str | None, leaf: str) -> str:
    return f"user.{leaf}" if parent is None else f"user.{parent}.{leaf}"


# Parsing one element at a time (for documents the typed parse rejected):
# the user object and each nested group are read as raw JSON text first, so
# a group of unexpected shape only loses its own leaves.
ELEMENT_TEXT_SCHEMA = T.StructType([T.StructField("user", S)])
USER_TEXT_SCHEMA = T.StructType([T.StructField(f.name, S) for f in USER_SCHEMA.fields])
