"""Dataset catalogue from saved catalogue API pages.

A page is usable when it was fetched with HTTP 200 and its body parses as a JSON
object holding a ``results`` array. Every other page is quarantined with a
reason. The same page may be fetched several times; for each dataset id the
entry from the latest fetch wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from busgrid.plans.ordered import previous_row
from busgrid.schemas import CATALOGUE_ENTRY

CATALOGUE_COLUMNS = [
    "id",
    "url",
    "name",
    "operator_name",
    "description",
    "comment",
    "status",
    "filetype",
    "dq_score",
    "dq_rag",
    "standard_compliance",
    "nocs",
    "admin_area_codes",
    "locality_count",
]


def quality_score(text: Column) -> Column:
    """'87%' as 87.0; null when null, empty or unreadable."""
    return F.regexp_replace(F.trim(text), "%$", "").try_cast("double")


def _parsed(pages: DataFrame) -> DataFrame:
    """Each page with its ``results`` as entries, and whether its body is one JSON value.

    A page is judged by its syntax and by the kind of ``results`` only. Entries are
    read field by field, so a value of the wrong type becomes null and costs
    neither its entry nor the page.
    """
    # As the only element of an array, a body can have nothing after its end.
    body = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    single = body.isNotNull() & F.try_variant_get(body, "$[0]", "variant").isNotNull() & F.try_variant_get(body, "$[1]", "variant").isNull()

    def entry(e: Column) -> Column:
        return F.struct(*[F.try_variant_get(e, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in CATALOGUE_ENTRY.fields])

    return pages.select(
        "page_url",
        "fetched_at",
        "http_status",
        single.alias("is_json"),
        F.transform(F.try_variant_get(body, "$[0].results", "array<variant>"), entry).alias("results"),
    )


def quarantined_pages(pages: DataFrame) -> DataFrame:
    """Pages that cannot be used, with the reason: failed fetch or unreadable body."""
    reason = (
        F.when(F.col("http_status") != 200, F.concat(F.lit("http status "), F.col("http_status").cast("string")))
        .when(~F.col("is_json"), F.lit("body is not valid JSON"))
        .when(F.col("results").isNull(), F.lit("no results array"))
    )
    return _parsed(pages).select("page_url", "fetched_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def catalogue_entries(pages: DataFrame) -> DataFrame:
    """One row per entry of every usable page, with its page's fetch time and position."""
    usable = _parsed(pages).where((F.col("http_status") == 200) & F.col("is_json") & F.col("results").isNotNull())
    return usable.select("page_url", "fetched_at", F.posexplode("results").alias("entry_pos", "e")).where(F.col("e.id").isNotNull())


def ingest_catalogue(pages: DataFrame) -> DataFrame:
    """The current catalogue: one row per dataset id from its latest fetch."""
    entries = catalogue_entries(pages)
    latest = entries.groupBy(F.col("e.id").alias("id")).agg(
        F.max_by("e", F.struct("fetched_at", "entry_pos", "page_url")).alias("e")
    )
    e = F.col("e")
    return latest.select(
        "id",
        e["url"].alias("url"),
        e["name"].alias("name"),
        e["operator_name"].alias("operator_name"),
        e["description"].alias("description"),
        e["comment"].alias("comment"),
        e["status"].alias("status"),
        e["extension"].alias("filetype"),
        quality_score(e["dq_score"]).alias("dq_score"),
        e["dq_rag"].alias("dq_rag"),
        e["standard_compliance"].alias("standard_compliance"),
        e["nocs"].alias("nocs"),
        F.transform(e["admin_areas"], lambda a: a["atco_code"]).alias("admin_area_codes"),
        F.coalesce(F.size(e["localities"]), F.lit(0)).cast("int").alias("locality_count"),
        F.transform(e["admin_areas"], lambda a: a["name"]).alias("admin_area_names"),
        e["localities"].alias("localities"),
    )


def catalogue_history(pages: DataFrame) -> DataFrame:
    """Status and quality of each dataset at every fetch, flagging changes."""
    entries = catalogue_entries(pages)
    per_fetch = entries.groupBy(F.col("e.id").alias("id"), "fetched_at").agg(
        F.max_by("e", F.struct("entry_pos", "page_url")).alias("e")
    )
    snap = per_fetch.select(
        "id",
        "fetched_at",
        F.col("e.status").alias("status"),
        quality_score(F.col("e.dq_score")).alias("dq_score"),
        F.col("e.dq_rag").alias("dq_rag"),
    )
    # The previous fetch of each dataset, scanned in chunks so that a dataset
    # fetched very many times does not land in one task.
    snap = previous_row(snap, ["id"], "fetched_at", ["status", "dq_score", "dq_rag"], "_prev")
    prev = F.col("_prev")
    changed = F.when(
        prev.isNotNull(),
        ~(
            prev["status"].eqNullSafe(F.col("status"))
            & prev["dq_score"].eqNullSafe(F.col("dq_score"))
            & prev["dq_rag"].eqNullSafe(F.col("dq_rag"))
        ),
    )
    return snap.select("id", "fetched_at", "status", "dq_score", "dq_rag", changed.alias("changed"))


def selected_catalogue(catalogue: DataFrame) -> DataFrame:
    """Datasets a default extraction downloads: published and standard-compliant."""
    return catalogue.where((F.col("status") == "published") & (F.col("standard_compliance") == F.lit(True)))


# --- reference SQL ------------------------------------------------------------------
# DuckDB statements of what the catalogue jobs return, over the input tables
# registered as views under their names. Tests compare the jobs with them.

LATEST_ENTRIES_SQL = """
WITH pages AS (
  SELECT page_url, fetched_at, body FROM catalogue_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON, '$.results') = 'ARRAY'
),
entries AS (
  SELECT page_url, fetched_at, unnest(json_extract(body::JSON, '$.results[*]')) AS e,
         unnest(range(json_array_length(body::JSON, '$.results')::BIGINT)) AS pos
  FROM pages
)
SELECT e FROM entries WHERE e->>'id' IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY (e->>'id')::BIGINT ORDER BY fetched_at DESC, pos DESC, page_url DESC) = 1
"""

CATALOGUE_SQL = f"""
SELECT (e->>'id')::BIGINT AS id, e->>'url' AS url, e->>'name' AS name, e->>'operator_name' AS operator_name,
       e->>'description' AS description, e->>'comment' AS comment, e->>'status' AS status,
       e->>'extension' AS filetype,
       TRY_CAST(regexp_replace(trim(e->>'dq_score'), '%$', '') AS DOUBLE) AS dq_score,
       e->>'dq_rag' AS dq_rag, TRY_CAST(e->>'standard_compliance' AS BOOLEAN) AS standard_compliance,
       from_json(e->'nocs', '["VARCHAR"]') AS nocs,
       list_transform(from_json(e->'admin_areas', '[{{"atco_code":"VARCHAR"}}]'), lambda a: a.atco_code) AS admin_area_codes,
       COALESCE(json_array_length(e->'localities'), 0)::INT AS locality_count
FROM ({LATEST_ENTRIES_SQL})
"""

# Status 'published', search 'bus', no limit, offset 0, compliant only.
FILTER_CATALOGUE_SQL = f"""
WITH cat AS (
  SELECT (e->>'id')::BIGINT AS id, e->>'name' AS name, e->>'operator_name' AS operator_name,
         e->>'description' AS description, e->>'status' AS status,
         TRY_CAST(e->>'standard_compliance' AS BOOLEAN) AS standard_compliance,
         list_transform(from_json(e->'admin_areas', '[{{"name":"VARCHAR"}}]'), lambda a: a.name) AS area_names
  FROM ({LATEST_ENTRIES_SQL})
)
SELECT id, name, operator_name, status, standard_compliance FROM cat
WHERE status = 'published'
  AND (COALESCE(contains(lower(name), 'bus'), false) OR COALESCE(contains(lower(description), 'bus'), false)
       OR COALESCE(contains(lower(operator_name), 'bus'), false)
       OR COALESCE(list_bool_or(list_transform(area_names, lambda n: COALESCE(contains(lower(n), 'bus'), false))), false))
  AND standard_compliance IS TRUE
"""

CATALOGUE_AREA_CODES_SQL = f"""
SELECT DISTINCT atco_code FROM (SELECT unnest(admin_area_codes) AS atco_code FROM ({CATALOGUE_SQL}))
WHERE atco_code IS NOT NULL
"""

PUBLISHED_OPERATOR_COUNT_SQL = f"""
SELECT COUNT(DISTINCT operator_name) AS operators FROM ({CATALOGUE_SQL})
WHERE status = 'published' AND standard_compliance
"""

RED_QUALITY_SQL = f"""
WITH red AS (SELECT * FROM ({CATALOGUE_SQL}) WHERE status = 'published' AND standard_compliance AND dq_rag = 'red')
SELECT id, operator_name, dq_score, COUNT(*) OVER () AS red_datasets,
       (SELECT COUNT(DISTINCT operator_name) FROM red) AS red_operators
FROM red
"""

LOW_QUALITY_SQL = f"""
WITH low AS (SELECT * FROM ({CATALOGUE_SQL}) WHERE status = 'published' AND standard_compliance AND dq_score < 90)
SELECT id, operator_name, dq_score, COUNT(*) OVER () AS low_datasets,
       (SELECT COUNT(DISTINCT operator_name) FROM low) AS low_operators
FROM low
"""

PAGE_SQL = f"""
SELECT id, (row_number() OVER (ORDER BY id) - 20)::INT AS page_position FROM ({CATALOGUE_SQL})
QUALIFY row_number() OVER (ORDER BY id) BETWEEN 21 AND 120
"""

CATALOGUE_HISTORY_SQL = """
WITH pages AS (
  SELECT page_url, fetched_at, body FROM catalogue_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(body::JSON, '$.results') = 'ARRAY'
),
entries AS (
  SELECT page_url, fetched_at, unnest(json_extract(body::JSON, '$.results[*]')) AS e,
         unnest(range(json_array_length(body::JSON, '$.results')::BIGINT)) AS pos
  FROM pages
),
per_fetch AS (
  SELECT (e->>'id')::BIGINT AS id, fetched_at, e->>'status' AS status,
         TRY_CAST(regexp_replace(trim(e->>'dq_score'), '%$', '') AS DOUBLE) AS dq_score, e->>'dq_rag' AS dq_rag
  FROM entries WHERE e->>'id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY (e->>'id')::BIGINT, fetched_at ORDER BY pos DESC, page_url DESC) = 1
)
SELECT id, fetched_at, status, dq_score, dq_rag,
       CASE WHEN lag(fetched_at) OVER w IS NULL THEN NULL
            ELSE (lag(status) OVER w IS DISTINCT FROM status) OR (lag(dq_score) OVER w IS DISTINCT FROM dq_score)
                 OR (lag(dq_rag) OVER w IS DISTINCT FROM dq_rag) END AS changed
FROM per_fetch WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
"""
