"""Building blocks of the reference SQL that the tests run in DuckDB over the exported tables.

Each job module composes these into constants named for what they compute; the tests compare
a job's output with its constant. The SQL states the rules plainly (a window per key, sorted by
the version order) and shares nothing with the Spark code paths.
"""

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _whole(c: str) -> str:
    s = _TRIM.format(c=c)
    return f"CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+$') THEN TRY_CAST({s} AS BIGINT) END"


def _decimal(c: str) -> str:
    s = _TRIM.format(c=c)
    return (
        f"CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN regexp_matches(lower({s}), '^[+-]?nan$') THEN 'NaN'::DOUBLE "
        f"WHEN regexp_matches(lower({s}), '^-infinity$') THEN '-Infinity'::DOUBLE "
        f"WHEN regexp_matches(lower({s}), '^[+]?infinity$') THEN 'Infinity'::DOUBLE END"
    )


ATTR_DESC = "country DESC NULLS LAST, variety DESC NULLS LAST, points DESC NULLS LAST, price DESC NULLS LAST, description DESC NULLS LAST"
VERSION_DESC = "ts DESC, commit_time DESC, " + ATTR_DESC

PARSED = f"""parsed AS (
  SELECT {_whole('_c0')} AS wine_id, country, variety,
         {_decimal('points')} AS points, {_decimal('price')} AS price, description
  FROM review_raw)"""

BASE = f"""base AS (
  SELECT wine_id, country, variety, points, price, description, 1767578400::BIGINT AS ts FROM (
    SELECT *, row_number() OVER (PARTITION BY wine_id ORDER BY {ATTR_DESC}) AS rn
    FROM parsed WHERE wine_id IS NOT NULL AND country IS NOT NULL AND description IS NOT NULL)
  WHERE rn = 1)"""

TIMELINE = """done AS (SELECT * FROM commit_timeline WHERE state = 'COMPLETED'),
e AS (SELECT coalesce(max(instant), '0') AS e FROM done),
load AS (SELECT coalesce(max(instant), '00000000000000000') AS l FROM done WHERE operation = 'bulk_insert'),
bm AS (SELECT coalesce((SELECT bookmark FROM done WHERE bookmark IS NOT NULL AND bookmark <> ''
                        ORDER BY instant DESC LIMIT 1), '0') AS b)"""

VERSIONS = """versions AS (
  SELECT wine_id, country, variety, points, price, description, ts, (SELECT l FROM load) AS commit_time FROM base
  UNION ALL
  SELECT wine_id, country, variety, points, price, description, ts, commit_time FROM review_upserts
  WHERE commit_time IN (SELECT instant FROM done))"""


def snapshot_cte(name: str, bound: str) -> str:
    """CTE ``name``: the winning version per key among versions with commit_time <= bound."""
    return f"""{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY wine_id ORDER BY {VERSION_DESC}) AS rn
    FROM versions WHERE commit_time <= ({bound}))
  WHERE rn = 1)"""


LOG = f"WITH {PARSED},\n{BASE},\n{TIMELINE},\n{VERSIONS},\n{snapshot_cte('snap', 'SELECT e FROM e')}"
CHANGED = """changed AS (SELECT * FROM snap WHERE commit_time > (SELECT b FROM bm))"""


def embed_cte(name: str, src: str, dim: int) -> str:
    """CTEs ending in ``name(id, vector)``: the hashed encoding of ``src(id, text)`` at ``dim``
    buckets (MD5 of each lower-cased letter/digit token; bucket from the first 8 hex digits,
    sign from the ninth; unit length; no tokens gives zeros)."""
    return f"""{name}_src AS ({src}),
{name}_tok AS (SELECT id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+')) AS t FROM {name}_src),
{name}_bk AS (SELECT id, (('0x' || substr(md5(t), 1, 8))::UBIGINT % {dim})::INT AS b,
                     CASE WHEN substr(md5(t), 9, 1) < '8' THEN 1 ELSE -1 END AS s FROM {name}_tok),
{name}_sm AS (SELECT id, b, sum(s)::DOUBLE AS v FROM {name}_bk GROUP BY id, b),
{name}_nm AS (SELECT id, sqrt(sum(v * v)) AS n FROM {name}_sm GROUP BY id),
{name} AS (SELECT s.id, list((CASE WHEN nm.n IS NULL OR nm.n = 0 THEN 0.0 ELSE coalesce(sm.v, 0) / nm.n END)::FLOAT
                            ORDER BY g.b) AS vector
  FROM {name}_src s CROSS JOIN range(0, {dim}) g(b)
  LEFT JOIN {name}_sm sm ON sm.id = s.id AND sm.b = g.b LEFT JOIN {name}_nm nm ON nm.id = s.id GROUP BY s.id)"""


def conformed(alias: str = "") -> str:
    """The vector table's attribute defaults, as a select list."""
    p = f"{alias}." if alias else ""
    return (f"coalesce({p}country, 'unknown') AS country, coalesce({p}variety, 'unknown') AS variety, "
            f"(CASE WHEN {p}points IS NULL OR isnan({p}points) THEN 0.0 ELSE {p}points END)::FLOAT AS points, "
            f"(CASE WHEN {p}price IS NULL OR isnan({p}price) THEN 0.0 ELSE {p}price END)::FLOAT AS price")


def rankable(col: str, dim: int = 64) -> str:
    return (f"({col} IS NOT NULL AND len({col}) = {dim} "
            f"AND list_bool_and(list_transform({col}, lambda x: x IS NOT NULL AND isfinite(x))) "
            f"AND list_bool_or(list_transform({col}, lambda x: x <> 0)))")


def topk(queries: str, index: str, extra_filter: str = "TRUE") -> str:
    """Exact top-k: ``queries(probe_id, k, qv, ...)`` against ``index(wine_id, vv, ...)``, one
    entry per key at its smallest ``1 - cos`` distance, ties to the lower key."""
    return f"""d AS (SELECT q.probe_id, q.k, v.wine_id, min(round(1 - list_cosine_similarity(q.qv, v.vv), 12)) AS distance
  FROM {queries} q, {index} v WHERE {extra_filter} GROUP BY q.probe_id, q.k, v.wine_id),
r AS (SELECT *, row_number() OVER (PARTITION BY probe_id ORDER BY distance, wine_id) AS rank FROM d)"""


EDIT_BATCH = """eb AS (SELECT s.wine_id, first(s.country) AS country, first(s.variety) AS variety, first(s.points) AS points,
    first(s.price) AS price, arg_max(e.new_description, (e.submitted_at, e.edit_id)) AS description, first(s.ts) + 1000 AS ts
  FROM review_edits e JOIN snap s USING (wine_id) GROUP BY s.wine_id)"""

# Per (key, commit) winners, and the ones each write stored (ts at least that of every earlier version).
ACCEPTED = f"""pcw AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY wine_id, commit_time ORDER BY {VERSION_DESC}) AS rn FROM versions) WHERE rn = 1),
acc AS (SELECT * EXCLUDE (prev) FROM (
    SELECT *, max(ts) OVER (PARTITION BY wine_id ORDER BY commit_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM pcw) WHERE prev IS NULL OR ts >= prev)"""
