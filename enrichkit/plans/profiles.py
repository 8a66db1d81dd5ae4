"""Profile jobs: API response bodies to flat profile rows, and audits of them.

Bodies are parsed once per job with a fixed document layout (never an
inferred one, which would change with each payload).  A body counts only
when it is exactly one JSON object; HTML error pages and cut-off text give
no rows and go to a quarantine with their ``response_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrichkit.config import materialize
from enrichkit.functions.json_text import CORRUPT, exact_numbers, object_shaped, parse_strict, without_strings_at
from enrichkit.functions.keys import strip_digits
from enrichkit.operators.components import connected_components
from enrichkit.operators.nested import explode_records
from enrichkit.operators.versions import change_versions, latest_per_key
from enrichkit.plans.layout import (DOCUMENT_SCHEMA, ELEMENT_TEXT_SCHEMA, INTEGER_LEAVES,
                                    PROFILE_COLUMNS, ROOT_SCHEMA, USER_LEAVES, USER_SCHEMA,
                                    USER_TEXT_SCHEMA, user_path)
from enrichkit.sources.tables import API_RESPONSES, read_table

def parse_bodies(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse every body once with the fixed layout.

    Returns ``keep`` columns plus ``valid``, ``nationality``, ``seed``,
    ``version``, ``results`` (typed array of elements), ``result_count``
    (elements, NULL unless results is an array) and ``has_null_element``.

    The typed parse handles well-formed documents in one pass.  Only when it
    rejects a body (a field of unexpected shape, or invalid JSON) is the body
    parsed again with the root fields as raw text, and each element on its
    own, so one odd element cannot void a whole document.  The steps are
    successive projections so each parse runs once per body, and a one-row
    generator at the end keeps later filters on ``valid`` from being pushed
    back into (and repeating) the parsing.
    """
    keep = list(keep if keep is not None else ["response_id"])
    # Text fields keep the spelling of numbers, and whole-number fields take no strings.
    spelled = responses.select(*keep, object_shaped("body").alias("_shape"),
                               exact_numbers(without_strings_at("body", INTEGER_LEAVES)).alias("_text"))
    typed = spelled.select(*keep, "_text", "_shape", parse_strict("_text", DOCUMENT_SCHEMA).alias("_t"))
    t_ok = F.col("_t").isNotNull() & F.col(f"_t.{CORRUPT}").isNull()
    checked = typed.select(*keep, "_shape", "_t", t_ok.alias("_t_ok"),
                           F.when(~t_ok, parse_strict("_text", ROOT_SCHEMA)).alias("_r"))
    r_ok = F.col("_r").isNotNull() & F.col(f"_r.{CORRUPT}").isNull()
    raw = checked.select(
        *keep, "_t", "_t_ok", "_r",
        (F.col("_shape") & (F.col("_t_ok") | r_ok)).alias("_valid"),
        F.when(~F.col("_t_ok") & r_ok,
               F.from_json(F.col("_r.results"), T.ArrayType(T.StringType()))).alias("_raw"))
    users = F.transform("_raw", lambda e: F.from_json(
        F.from_json(e, ELEMENT_TEXT_SCHEMA).getField("user"), USER_TEXT_SCHEMA))
    fallback = F.transform(users, _element_from_user_text)
    ok, valid = F.col("_t_ok"), F.col("_valid")

    def root(name):
        return F.when(valid, F.when(ok, F.col(f"_t.{name}")).otherwise(F.col(f"_r.{name}")))

    results = F.when(valid, F.when(ok, F.col("_t.results")).otherwise(fallback))
    count = F.when(valid, F.when(ok, F.when(F.col("_t.results").isNotNull(), F.size("_t.results")))
                   .otherwise(F.json_array_length(F.col("_r.results"))))
    has_null = F.when(ok, F.exists("_t.results", lambda x: x.isNull())).otherwise(
        F.exists("_raw", lambda x: x.isNull()))
    out = F.struct(*[F.col(c) for c in keep], valid.alias("valid"),
                   root("nationality").alias("nationality"), root("seed").alias("seed"),
                   root("version").alias("version"), results.alias("results"),
                   count.cast("int").alias("result_count"),
                   F.when(valid, F.coalesce(has_null, F.lit(False))).alias("has_null_element"))
    return raw.select(F.inline(F.array(out)))


def _element_from_user_text(user):
    """A ``results`` element in the typed layout, from its user object read as
    raw text per key (for documents the typed parse rejected).

    Leaves are taken path by path: a nested group that is not an object only
    loses its own leaves, and an element or user that is not an object gives
    NULL leaves.
    """
    fields = []
    for f in USER_SCHEMA.fields:
        raw = user.getField(f.name)
        if isinstance(f.dataType, T.StructType):
            fields.append(F.from_json(raw, f.dataType).alias(f.name))
        else:
            fields.append(raw.alias(f.name))
    return F.struct(F.struct(*fields).alias("user"))


def _leaf(parent, leaf):
    c = F.col(f"_el.{user_path(parent, leaf)}")
    if leaf in INTEGER_LEAVES:
        return F.when(c.rlike(r"^-?[0-9]+$"), c.try_cast("bigint")).alias(leaf)
    return c.alias(leaf)


def flatten_profiles(parsed: DataFrame, carry: list[str] | None = None,
                     position: str | None = None) -> DataFrame:
    """One flat row per element of ``results`` in valid bodies (the 25 profile
    columns, then ``carry`` columns and the element ``position`` if asked)."""
    carry = list(carry or [])
    docs = parsed.where("valid").select(*carry, "nationality", "seed", "version",
                                        F.col("results").alias("_el"))
    rows = explode_records(docs, "_el", position="_pos")
    leaves = [_leaf(p, l) for p, l in USER_LEAVES]
    extra = [F.col("_pos").alias(position)] if position else []
    return rows.select("nationality", *leaves, "seed", "version", *carry, *extra)


def customer_profiles(responses: DataFrame) -> DataFrame:
    """Flat profile rows, one per user record of every valid body.

    Repeated fetches and repeated users stay separate rows; a null element
    gives one row with only the root fields set.
    """
    return flatten_profiles(parse_bodies(responses))


def profiles_with_source(responses: DataFrame) -> DataFrame:
    """Profile rows plus ``response_id``, ``fetched_at`` and element ``position``."""
    parsed = parse_bodies(responses, keep=["response_id", "fetched_at"])
    return flatten_profiles(parsed, carry=["response_id", "fetched_at"], position="position")


def parse_api_documents(responses: DataFrame) -> DataFrame:
    """Per response: whether the body is valid, its root fields as text and
    the number of elements of its ``results`` array."""
    p = parse_bodies(responses)
    return p.select("response_id", "valid", "nationality", "seed", "version",
                    F.col("result_count").alias("results"))


def _problem():
    """The first problem of a parsed response, NULL when it has none."""
    status_ok = F.col("http_status").between(200, 299)
    return (F.when(~F.col("valid"), "not_json")
            .when(~status_ok | F.col("http_status").isNull(), "http_error")
            .when(F.coalesce(F.col("result_count"), F.lit(0)) == 0, "no_results")
            .when(F.col("has_null_element"), "null_record"))


def validate_api_documents(responses: DataFrame) -> DataFrame:
    """Responses with a problem and the first reason that applies:
    ``not_json``, ``http_error``, ``no_results`` or ``null_record``."""
    p = parse_bodies(responses, keep=["response_id", "http_status"])
    return (p.select("response_id", "http_status", _problem().alias("reason"))
            .where(F.col("reason").isNotNull()))


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """The problem responses with their reason, fetch time and raw body, for inspection."""
    p = parse_bodies(responses, keep=["response_id", "http_status", "fetched_at", "body"])
    return (p.select("response_id", "http_status", _problem().alias("reason"), "fetched_at", "body")
            .where(F.col("reason").isNotNull()))


def duplicate_profiles(responses: DataFrame) -> DataFrame:
    """(username, seed) pairs delivered by at least two distinct responses."""
    rows = profiles_with_source(responses).where(
        F.col("username").isNotNull() & F.col("seed").isNotNull())
    per_response = rows.groupBy("username", "seed", "response_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_response.groupBy("username", "seed")
            .agg(F.count(F.lit(1)).alias("responses"), F.sum("n").alias("rows"))
            .where(F.col("responses") >= 2))


def profile_key_collisions(responses: DataFrame) -> DataFrame:
    """Digit-free names reached by two or more distinct profile usernames."""
    names = (customer_profiles(responses).select("username")
             .where(F.col("username").isNotNull()).distinct()
             .withColumn("key", strip_digits("username")))
    return (names.groupBy("key").agg(F.count(F.lit(1)).alias("profiles"),
                                     F.sort_array(F.collect_list("username")).alias("originals"))
            .where(F.col("profiles") >= 2)
            .select(F.col("key").alias("username"), "profiles", "originals"))


def profile_identity_groups(responses: DataFrame) -> DataFrame:
    """Connected groups of usernames linked by a shared non-empty digit-free
    name, e-mail or cell.  ``group_id`` is the group's smallest username.

    The bodies are parsed once: each profile row explodes into its linking
    attributes (plus a ``self`` entry so every username is a node), and that
    small table is written once before the rounds start.
    """
    rows = customer_profiles(responses).where(F.col("username").isNotNull())
    pairs = F.array(
        F.struct(F.lit("n").alias("kind"), F.col("username").alias("value")),
        F.struct(F.lit("k").alias("kind"), F.nullif(strip_digits("username"), F.lit("")).alias("value")),
        F.struct(F.lit("e").alias("kind"), F.col("email").alias("value")),
        F.struct(F.lit("c").alias("kind"), F.col("cell").alias("value")))
    attrs = (rows.select("username", F.explode(pairs).alias("a"))
             .select("username", "a.kind", "a.value")
             .where(F.col("value").isNotNull()).distinct())
    attrs = materialize(attrs, "identity-attributes")
    links = attrs.where(F.col("kind") != "n")
    # Star edges: every holder of a value links to the value's smallest holder.
    hubs = links.groupBy("kind", "value").agg(F.min("username").alias("hub"))
    edges = (links.join(hubs, ["kind", "value"])
             .where(F.col("username") != F.col("hub"))
             .select(F.col("username").alias("src"), F.col("hub").alias("dst")))
    nodes = attrs.where(F.col("kind") == "n").select(F.col("username").alias("node"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("username"), F.col("component").alias("group_id"), "group_size"))


def profile_null_rates(responses: DataFrame) -> DataFrame:
    """Per profile column, the number and share of rows where it is NULL."""
    rows = customer_profiles(responses)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{i}") for i, c in enumerate(PROFILE_COLUMNS)]
    one = rows.agg(*aggs)
    stacked = ", ".join(f"'{c}', n_{i}" for i, c in enumerate(PROFILE_COLUMNS))
    long = one.selectExpr("_rows", f"stack({len(PROFILE_COLUMNS)}, {stacked}) as (column_name, nulls)")
    return long.select(
        "column_name", F.col("_rows").alias("rows"), F.col("nulls").cast("bigint").alias("nulls"),
        F.when(F.col("_rows") == 0, F.lit(0.0))
        .otherwise(F.col("nulls") / F.col("_rows")).cast("double").alias("null_share"))


# Order of profile rows: by fetch time, then response id, then place in the body.
FETCH_ORDER = ["fetched_at", "response_id", "position"]


def profile_upsert(responses: DataFrame) -> DataFrame:
    """One current profile per non-NULL username: the newest fetch wins
    (ties to the larger response_id, then the later element)."""
    rows = profiles_with_source(responses)
    latest = latest_per_key(rows, "username", FETCH_ORDER)
    return latest.select(*PROFILE_COLUMNS, "response_id", "fetched_at")


def merge_profiles(current: DataFrame, batch_responses: DataFrame) -> DataFrame:
    """Upsert the profiles of ``batch_responses`` into a stored ``current``
    table (with ``position`` kept), replacing a row only with a later one."""
    batch = profiles_with_source(batch_responses).where(F.col("username").isNotNull())
    return latest_per_key(current.unionByName(batch), "username", FETCH_ORDER)


TRACKED = [leaf for _, leaf in USER_LEAVES if leaf != "username"]


def profile_history(responses: DataFrame) -> DataFrame:
    """Versioned history of each username's details with validity intervals."""
    rows = profiles_with_source(responses).where(F.col("username").isNotNull())
    versions = change_versions(rows, "username", FETCH_ORDER, TRACKED, start="fetched_at")
    cols = [c for c in PROFILE_COLUMNS if c != "username"]
    return versions.select("username", "valid_from", "valid_to", *cols)


# ---- steps that persist results ----------------------------------------------

def customer_profiles_snapshot(responses: DataFrame, out_path: str, quarantine_path: str) -> None:
    """Write flat profiles as a snapshot and invalid bodies (with response_id,
    status and raw body) to a quarantine; bodies are parsed once for both."""
    from enrichkit.sources.snapshot import write_snapshot
    parsed = materialize(parse_bodies(responses, keep=["response_id", "http_status", "body"]), "parsed-bodies")
    write_snapshot(flatten_profiles(parsed), out_path)
    write_snapshot(parsed.where(~F.col("valid")).select("response_id", "http_status", "body"), quarantine_path)


def upsert_profiles(spark: SparkSession, current_path: str | None, batch_responses: DataFrame,
                    new_path: str) -> None:
    """Merge a batch of fetched bodies into the stored profile table.

    The merged table is written as a new version at ``new_path`` (the stored
    one is only read, never overwritten in place), keeping ``position`` so a
    later merge can order rows of one body.  Merging the same batch again
    gives the same table.
    """
    from enrichkit.sources.snapshot import write_snapshot
    if current_path is None:
        batch = profiles_with_source(batch_responses).where(F.col("username").isNotNull())
        merged = latest_per_key(batch, "username", FETCH_ORDER)
    else:
        merged = merge_profiles(spark.read.parquet(current_path), batch_responses)
    write_snapshot(merged, new_path, reads=[current_path] if current_path else [])


# ---- runners over a folder of input tables ---------------------------------

def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, API_RESPONSES)


def customer_profiles_job(spark, folder):
    return customer_profiles(_responses(spark, folder))


def parse_api_documents_job(spark, folder):
    return parse_api_documents(_responses(spark, folder))


def quarantined_responses_job(spark, folder):
    return quarantined_responses(_responses(spark, folder))


def validate_api_documents_job(spark, folder):
    return validate_api_documents(_responses(spark, folder))


def duplicate_profiles_job(spark, folder):
    return duplicate_profiles(_responses(spark, folder))


def profile_key_collisions_job(spark, folder):
    return profile_key_collisions(_responses(spark, folder))


def profile_identity_groups_job(spark, folder):
    return profile_identity_groups(_responses(spark, folder))


def profile_null_rates_job(spark, folder):
    return profile_null_rates(_responses(spark, folder))


def profile_upsert_job(spark, folder):
    return profile_upsert(_responses(spark, folder))


def profile_history_job(spark, folder):
    return profile_history(_responses(spark, folder))


def api_schema_drift(responses: DataFrame) -> DataFrame:
    """Which JSON paths and value types occur across all valid bodies."""
    from enrichkit.operators.json_paths import json_path_survey
    return json_path_survey(responses, "response_id", "body")


def api_schema_drift_job(spark, folder):
    return api_schema_drift(_responses(spark, folder))


# ---- reference SQL (DuckDB) over the input tables, used by the tests -------

def _leaf_sql(parent, leaf):
    path = f"$.user.{leaf}" if parent is None else f"$.user.{parent}.{leaf}"
    if leaf in INTEGER_LEAVES:
        return (f"CASE WHEN json_type(e->'{path}') IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(e->>'{path}' AS BIGINT) END AS {leaf}")
    return f"e->>'{path}' AS {leaf}"


# Profile rows with their response_id, fetched_at and element position.
PROFILE_ROWS_CTE = f"""
docs AS (
  SELECT * FROM (
    SELECT response_id, fetched_at, http_status,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM api_responses)
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
elems AS (
  SELECT response_id, fetched_at, j->>'$.nationality' AS nationality, j->>'$.seed' AS seed,
         j->>'$.version' AS version,
         unnest(CAST(j->'$.results' AS JSON[])) AS e,
         unnest(generate_series(0, CAST(json_array_length(j->'$.results') AS BIGINT) - 1)) AS position
  FROM docs WHERE json_type(j->'$.results') = 'ARRAY' AND json_array_length(j->'$.results') > 0),
profile_rows AS (
  SELECT nationality, {', '.join(_leaf_sql(p, l) for p, l in USER_LEAVES)},
         seed, version, response_id, fetched_at, position
  FROM elems)
"""

CUSTOMER_PROFILES_SQL = f"""
WITH {PROFILE_ROWS_CTE}
SELECT {', '.join(PROFILE_COLUMNS)} FROM profile_rows
"""

PARSE_API_DOCUMENTS_SQL = """
SELECT response_id, ok AS valid,
       CASE WHEN ok THEN j->>'$.nationality' END AS nationality,
       CASE WHEN ok THEN j->>'$.seed' END AS seed,
       CASE WHEN ok THEN j->>'$.version' END AS version,
       CASE WHEN ok AND json_type(j->'$.results') = 'ARRAY'
            THEN CAST(json_array_length(j->'$.results') AS INTEGER) END AS results
FROM (SELECT response_id, j, coalesce(json_type(j) = 'OBJECT', false) AS ok
      FROM (SELECT response_id, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
            FROM api_responses))
"""

VALIDATE_API_DOCUMENTS_SQL = """
SELECT response_id, http_status, reason FROM (
  SELECT response_id, http_status,
    CASE WHEN NOT ok THEN 'not_json'
         WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
         WHEN json_type(j->'$.results') IS DISTINCT FROM 'ARRAY'
              OR json_array_length(j->'$.results') = 0 THEN 'no_results'
         WHEN list_contains(list_transform(CAST(j->'$.results' AS JSON[]),
                                           lambda x: x IS NULL OR json_type(x) = 'NULL'), true) THEN 'null_record'
    END AS reason
  FROM (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok
        FROM (SELECT response_id, http_status,
                     CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM api_responses)))
WHERE reason IS NOT NULL
"""

DUPLICATE_PROFILES_SQL = f"""
WITH {PROFILE_ROWS_CTE}
SELECT username, seed, count(DISTINCT response_id) AS responses, count(*) AS rows
FROM profile_rows WHERE username IS NOT NULL AND seed IS NOT NULL
GROUP BY username, seed HAVING count(DISTINCT response_id) >= 2
"""

PROFILE_KEY_COLLISIONS_SQL = f"""
WITH {PROFILE_ROWS_CTE},
names AS (SELECT DISTINCT username, regexp_replace(username, '[0-9]', '', 'g') AS k
          FROM profile_rows WHERE username IS NOT NULL)
SELECT k AS username, count(*) AS profiles, list_sort(list(username)) AS originals
FROM names GROUP BY k HAVING count(*) >= 2
"""

PROFILE_NULL_RATES_SQL = f"""
WITH {PROFILE_ROWS_CTE}
SELECT column_name, rows, nulls,
       CASE WHEN rows = 0 THEN 0.0 ELSE nulls / rows END AS null_share
FROM (
  SELECT count(*) AS rows,
         {', '.join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in PROFILE_COLUMNS)}
  FROM profile_rows)
UNPIVOT (nulls FOR column_name IN ({', '.join(PROFILE_COLUMNS)}))
"""

PROFILE_UPSERT_SQL = f"""
WITH {PROFILE_ROWS_CTE}
SELECT {', '.join(PROFILE_COLUMNS)}, response_id, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY username
                               ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn
  FROM profile_rows WHERE username IS NOT NULL)
WHERE rn = 1
"""

PROFILE_HISTORY_SQL = f"""
WITH {PROFILE_ROWS_CTE},
marked AS (
  SELECT *, row_number() OVER w = 1
            OR {' OR '.join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in TRACKED)} AS is_new
  FROM profile_rows WHERE username IS NOT NULL
  WINDOW w AS (PARTITION BY username ORDER BY fetched_at, response_id, position))
SELECT username, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY username ORDER BY fetched_at, response_id, position) AS valid_to,
       {', '.join(c for c in PROFILE_COLUMNS if c != 'username')}
FROM marked WHERE is_new
"""

QUARANTINED_RESPONSES_SQL = f"""
SELECT v.response_id, v.http_status, v.reason, a.fetched_at, a.body
FROM ({VALIDATE_API_DOCUMENTS_SQL}) v JOIN api_responses a ON v.response_id = a.response_id
"""
