"""Staging → clean listings: parse, deduplicate, complete-filter.

The cleaning chain is one lazy plan with a single shuffle (the dedup
aggregation).  Deduplication is an aggregation, not a window: ``min`` over a
struct led by ``seq`` picks the earliest arrival and runs with map-side
partial aggregation, so a featured home that fills a third of the staging
table collapses to one row per input partition before anything is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.text import (
    address_commas,
    address_from,
    ascii_lower,
    detail_markers,
    house_id_from,
    parse_price,
    parse_room_details,
    rooms_from,
)

# The nine parsed fields, in the order reports and rejects list them.
PARSED_FIELDS = [
    "house_id",
    "street",
    "city",
    "state",
    "zip_code",
    "bedrooms",
    "bathrooms",
    "sqft",
    "price",
]


def parse_listing_fields(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per staging row: ``seq`` and the nine parsed fields.

    ``keep`` names extra raw columns (such as ``batch_id`` or ``crawled_at``)
    to carry along after ``seq``.  Marker positions are computed in a first
    projection and referenced by name in the second, which keeps expression
    trees small and lets each position be evaluated once per row.
    """
    c1, c2 = address_commas(F.col("address"))
    marks = detail_markers(F.col("details"))
    staged = raw.select(
        "seq",
        *keep,
        "links",
        "address",
        "details",
        "price",
        F.instr(ascii_lower("links"), "_zpid").alias("_zpid"),
        c1.alias("_c1"),
        c2.alias("_c2"),
        *(v.alias(f"_m_{k}") for k, v in marks.items()),
    )
    addr = address_from(F.col("address"), F.col("_c1"), F.col("_c2"))
    rooms = rooms_from(F.col("details"), {k: F.col(f"_m_{k}") for k in marks})
    return staged.select(
        "seq",
        *keep,
        house_id_from(F.col("links"), F.col("_zpid")).alias("house_id"),
        *(addr[k].alias(k) for k in ("street", "city", "state", "zip_code")),
        *(rooms[k].alias(k) for k in ("bedrooms", "bathrooms", "sqft")),
        parse_price("price").alias("price"),
    )


def parse_rooms_only(raw: DataFrame) -> DataFrame:
    """``seq`` with bedrooms, bathrooms and sqft parsed from the facts line."""
    rooms = parse_room_details("details")
    return raw.select("seq", *(rooms[k].alias(k) for k in ("bedrooms", "bathrooms", "sqft")))


def earliest_per_key(df: DataFrame, key: list[str], order: str, cols: list[str]) -> DataFrame:
    """Keep, per ``key`` (NULL keys form one group), the row with the lowest ``order``.

    Runs as a hash/sort aggregation with partial aggregation before the
    shuffle, so one hot key costs one row per map task, not one task for
    all its rows.  ``order`` must be unique within a key for a defined
    result.
    """
    other = [c for c in cols if c not in key and c != order]
    packed = F.min_by(F.struct(order, *other), order).alias("_w")
    return df.groupBy(*key).agg(packed).select(
        *key, F.col(f"_w.{order}").alias(order), *(F.col(f"_w.{c}").alias(c) for c in other)
    )


def dedup_listings(parsed: DataFrame) -> DataFrame:
    """One parsed row per house_id, the lowest ``seq``; NULL ids form one group.

    Deduplication deliberately comes before the completeness filter: an
    incomplete earliest row removes its complete later twins.
    """
    cols = [c for c in parsed.columns]
    out = earliest_per_key(parsed, ["house_id"], "seq", cols)
    return out.select(*cols)


def is_complete() -> F.Column:
    """True when none of the nine parsed fields is NULL."""
    cond = F.lit(True)
    for c in PARSED_FIELDS:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with NULL in any parsed field; empty strings survive."""
    return df.filter(is_complete())


def clean_staging(parsed: DataFrame) -> DataFrame:
    """Clean listings: one complete row per house_id, earliest arrival wins."""
    return drop_incomplete(dedup_listings(parsed)).select(*PARSED_FIELDS)


def missing_fields() -> F.Column:
    """Names of the NULL parsed fields, in field order."""
    names = F.array(*(F.when(F.col(c).isNull(), F.lit(c)) for c in PARSED_FIELDS))
    return F.filter(names, lambda x: x.isNotNull())


def cleaning_rejects(parsed: DataFrame) -> DataFrame:
    """Every staging row that cleaning removes, with the reason.

    'duplicate' rows lost deduplication to a lower ``seq`` of the same id;
    'incomplete' rows won it but miss a field, listed in ``missing``.  The
    duplicates come from an anti join on the unique ``seq`` against the
    dedup winners, which keeps the plan free of hot-key skew.
    """
    winners = dedup_listings(parsed)
    incomplete = winners.filter(~is_complete()).select(
        "seq", "house_id", F.lit("incomplete").alias("reason"), missing_fields().alias("missing")
    )
    duplicates = parsed.join(winners.select("seq"), "seq", "left_anti").select(
        "seq",
        "house_id",
        F.lit("duplicate").alias("reason"),
        F.lit(None).cast("array<string>").alias("missing"),
    )
    return incomplete.unionByName(duplicates)


def _num_sql(x: str) -> str:
    """SQL text of the lenient text-to-int rule for expression ``x``."""
    return (
        f"CASE WHEN regexp_matches(trim({x}), '^[+-]?$') THEN 0 "
        f"WHEN regexp_matches(trim({x}), '^[+-]?[0-9]+$') THEN try_cast(trim({x}) AS INTEGER) END"
    )


_AZ = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

# Reference SQL of the parsed staging rows, over a view named raw_listings.
PARSED_LISTINGS_SQL = f"""
WITH p0 AS (
  SELECT seq, batch_id, crawled_at, links, address, details, price,
         instr(translate(links, {_AZ}), '_zpid') AS zp,
         instr(address, ',') AS c1,
         translate(details, {_AZ}) AS dl
  FROM raw_listings
), p1 AS (
  SELECT *,
         CASE WHEN zp > 0 THEN substr(links, 1, zp - 1) END AS head,
         CASE WHEN c1 > 0 AND instr(substr(address, c1 + 1), ',') > 0
              THEN c1 + instr(substr(address, c1 + 1), ',') ELSE 0 END AS c2,
         instr(dl, ' bd') AS p_bd, instr(dl, ' ba') AS p_ba, instr(dl, 'sqft') AS p_sq,
         instr(details, ' ') AS p_sp
  FROM p0
), p2 AS (
  SELECT *,
         CASE WHEN p_sp > 1 THEN substr(details, 1, p_sp - 1) ELSE '' END AS word,
         CASE WHEN p_ba > 1 THEN substr(details, 1, p_ba - 1) ELSE '' END AS before_ba,
         CASE WHEN p_ba > 0 AND p_sq > p_ba + 3 THEN replace(substr(details, p_ba + 3, p_sq - p_ba - 3), ',', '')
              WHEN p_ba > 0 AND p_sq > p_ba THEN '' END AS area,
         CASE WHEN price IS NULL THEN NULL
              WHEN instr(price, '.') > 0 OR instr(price, '--') > 0 THEN NULL
              ELSE replace(replace(replace(replace(replace(price, '$', ''), ',', ''), '+', ''), 'K', '000'), 'k', '000')
         END AS price_text
  FROM p1
)
SELECT seq, batch_id, crawled_at,
  CASE WHEN zp > 0 AND instr(head, '/') > 0
       THEN substr(head, length(head) - instr(reverse(head), '/') + 2) END AS house_id,
  CASE WHEN c1 > 0 THEN substr(address, 1, c1 - 1) ELSE address END AS street,
  CASE WHEN c1 > 0 AND c2 > 0 THEN ltrim(substr(address, c1 + 1, c2 - c1 - 1)) END AS city,
  CASE WHEN c1 > 0 AND c2 > 0 THEN ltrim(substr(address, c2 + 1, 3)) END AS state,
  CASE WHEN length(rtrim(address)) >= 5 THEN right(rtrim(address), 5) END AS zip_code,
  CASE WHEN p_bd > 0 AND regexp_matches(word, '^([+-]|[+-]?[0-9.,]+)$') THEN {_num_sql("word")}
       WHEN p_ba > 0 AND instr(translate(before_ba, {_AZ}), 'studio') > 0 THEN 0 END AS bedrooms,
  CASE WHEN p_ba > 1 THEN {_num_sql("substr(details, p_ba - 1, 1)")}
       WHEN p_ba = 1 THEN 0 END AS bathrooms,
  CASE WHEN p_ba > 0 AND p_sq > p_ba AND instr(substr(details, p_ba + 3), '--') = 0
       THEN {_num_sql("area")} END AS sqft,
  {_num_sql("price_text")} AS price
FROM p2
"""

_FIELDS_SQL = "house_id, street, city, state, zip_code, bedrooms, bathrooms, sqft, price"
_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in PARSED_FIELDS)

# Reference SQL of parse_listing_fields.
PARSE_LISTING_FIELDS_SQL = f"SELECT seq, {_FIELDS_SQL} FROM ({PARSED_LISTINGS_SQL})"

# Reference SQL of the room-detail parse.
PARSE_ROOM_DETAILS_SQL = f"SELECT seq, bedrooms, bathrooms, sqft FROM ({PARSED_LISTINGS_SQL})"

# Reference SQL of dedup_listings: the lowest seq per house id, NULL ids one group.
DEDUP_LISTINGS_SQL = f"""
SELECT seq, {_FIELDS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY house_id ORDER BY seq) AS rn FROM ({PARSED_LISTINGS_SQL})
) WHERE rn = 1
"""

# Reference SQL of clean_staging.
CLEAN_STAGING_SQL = f"SELECT {_FIELDS_SQL} FROM ({DEDUP_LISTINGS_SQL}) WHERE {_COMPLETE_SQL}"

# Reference SQL of cleaning_rejects.
CLEANING_REJECTS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY house_id ORDER BY seq) AS rn FROM ({PARSED_LISTINGS_SQL})
)
SELECT seq, house_id, 'duplicate' AS reason, CAST(NULL AS VARCHAR[]) AS missing FROM ranked WHERE rn > 1
UNION ALL
SELECT seq, house_id, 'incomplete' AS reason,
       list_filter([{", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in PARSED_FIELDS)}], lambda x: x IS NOT NULL) AS missing
FROM ranked WHERE rn = 1 AND NOT ({_COMPLETE_SQL})
"""
