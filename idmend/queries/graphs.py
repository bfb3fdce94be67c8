"""Identity graph queries: merge chains, cycles and connected components of customer ids."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idmend.operators import chains, clusters
from idmend.plans import map_jobs
from idmend.queries import sandbox
from idmend.queries import sql_parts as sql
from idmend.queries.period import BACKFILL_END
from idmend.sources import schemas
from idmend.sources.snapshot import Snapshot

# Recursively traverse `pointers` from each id, one row per hop, stopping at a root or before revisiting an id.
_WALKS = """walks AS (
    SELECT customer_id AS origin, walk_day, customer_id AS id, [customer_id] AS seen FROM pointers
    UNION ALL
    SELECT origin, w.walk_day, p.og_customer_id, list_append(seen, p.og_customer_id)
    FROM walks w JOIN pointers p ON p.customer_id = w.id AND p.walk_day = w.walk_day
    WHERE NOT list_contains(seen, p.og_customer_id)
), roots AS (
    SELECT origin, walk_day, id AS root_id, len(seen) - 1 AS hops FROM walks w
    ANTI JOIN pointers p ON p.customer_id = w.id AND p.walk_day = w.walk_day AND p.og_customer_id <> p.customer_id
)"""

# Transitive closure: pair each id in `ids` with every id reachable from it through `links`.
_REACH = """reach AS (
    SELECT id, id AS other FROM ids UNION SELECT id, b FROM reach JOIN links ON a = other
)"""


def root_identities(
    spark: SparkSession, data_dir: str, day: date = BACKFILL_END
) -> DataFrame:
    """Resolve each customer's root identity as of `day`, following merges transitively."""
    return chains.root_identities(Snapshot(spark, data_dir).matches, day)


ROOT_IDENTITIES_SQL = f"""
WITH RECURSIVE pointers AS (SELECT *, 0 AS walk_day FROM {sql.winners_on(BACKFILL_END)}), {_WALKS}
SELECT customer_id, root_id, hops, root_id IS NULL AS looped FROM pointers LEFT JOIN roots ON origin = customer_id
"""


def resolve_conversion_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each conversion row's root identity using the merges in effect on its sale date."""
    snapshot = Snapshot(spark, data_dir)
    return chains.resolve_conversion_roots(snapshot.conversions, snapshot.matches)


RESOLVE_CONVERSION_ROOTS_SQL = f"""
WITH RECURSIVE visited AS (
    SELECT customer_id, sale_date FROM {sql.sales()}
    UNION SELECT m.og_customer_id, sale_date FROM visited c JOIN customer_matches m ON {sql.covers("sale_date")}
), pointers AS (
    SELECT c.customer_id, sale_date AS walk_day, m.og_customer_id
    FROM visited c JOIN customer_matches m ON {sql.covers("sale_date")}
    QUALIFY row_number() OVER (PARTITION BY c.customer_id, sale_date ORDER BY {sql.MATCH_PRIORITY_ORDER}) = 1
), {_WALKS}
SELECT ingest_seq, customer_id, sale_date,
       CASE WHEN root_id IS NOT NULL THEN 'resolved' WHEN {sql.is_covered("sale_date")} THEN 'looped'
            ELSE 'uncovered' END AS status, root_id, hops
FROM {sql.sales()} c LEFT JOIN roots ON origin = customer_id AND walk_day = sale_date
"""


def identity_cycles(
    spark: SparkSession, data_dir: str, day: date = BACKFILL_END
) -> DataFrame:
    """Find customers whose merges form a cycle, leaving them with no root identity."""
    return chains.identity_cycles(Snapshot(spark, data_dir).matches, day)


IDENTITY_CYCLES_SQL = f"""
WITH RECURSIVE pointers AS (SELECT *, 0 AS walk_day FROM {sql.winners_on(BACKFILL_END)}), {_WALKS}
SELECT origin AS customer_id, seen[2] AS next_id, list_min(seen) AS cycle_id, len(seen) AS cycle_length
FROM walks JOIN pointers p ON p.customer_id = id AND p.og_customer_id = origin
WHERE len(seen) > 1
"""


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute connected components over the identity map's full history to expose over-merged identities."""
    return clusters.identity_clusters(Snapshot(spark, data_dir).matches)


IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE ends AS (
    SELECT customer_id AS a, og_customer_id AS b FROM customer_matches
    UNION SELECT og_customer_id, customer_id FROM customer_matches
), ids AS (SELECT DISTINCT a AS id FROM ends WHERE a <> ''),
links AS (FROM ends WHERE a <> '' AND b <> ''), {_REACH}
SELECT id AS customer_id, min(other) AS cluster_id, count(*) AS n_members FROM reach GROUP BY id
"""


def discover_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an identity map that groups customers sharing an email or phone under their oldest id."""
    records_df = Snapshot(spark, data_dir).customer_records
    discovered_df = map_jobs.discover(
        records_df, sandbox.new_table(spark, schemas.MATCHES)
    )
    return discovered_df.select(
        "customer_id", "og_customer_id", "effective_start_date", "n_members"
    )


DISCOVER_IDENTITIES_SQL = f"""
WITH RECURSIVE records AS (FROM customer_records WHERE customer_id <> ''),
ids AS (SELECT customer_id AS id, min(recorded_at) AS first_seen FROM records GROUP BY id),
contacts AS (
    FROM (SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM records
          UNION SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM records)
    WHERE contact <> '' QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
),
links AS (SELECT x.customer_id AS a, y.customer_id AS b FROM contacts x JOIN contacts y USING (kind, contact)),
{_REACH}
SELECT id AS customer_id, first(other ORDER BY member.first_seen NULLS LAST, other) AS og_customer_id,
       CAST(min(own.first_seen) AS DATE) AS effective_start_date, count(*) AS n_members
FROM reach JOIN ids own USING (id) JOIN (SELECT id AS other, first_seen FROM ids) member USING (other)
GROUP BY id
"""


def build_customer_master(
    spark: SparkSession, data_dir: str, day: date = BACKFILL_END
) -> DataFrame:
    """Write and return one golden record per root identity, using the latest valid contact details across its ids."""
    snapshot = Snapshot(spark, data_dir)
    target_table = sandbox.new_table(spark, schemas.CUSTOMER_MASTER)
    return map_jobs.build_customer_master(
        snapshot.customer_records, snapshot.matches, day, target_table
    )


_NEWEST_FIRST = "ORDER BY recorded_at DESC NULLS LAST, record_id DESC"

BUILD_CUSTOMER_MASTER_SQL = f"""
WITH records AS (
    SELECT *, coalesce(root_id, customer_id) AS identity_id,
           count(DISTINCT customer_id) OVER (PARTITION BY email) <= 20 AS own_email,
           count(DISTINCT customer_id) OVER (PARTITION BY phone) <= 20 AS own_phone
    FROM customer_records LEFT JOIN ({ROOT_IDENTITIES_SQL}) USING (customer_id) WHERE customer_id <> ''
)
SELECT identity_id, count(*) AS n_records, count(DISTINCT customer_id) AS n_customer_ids,
       max(recorded_at) AS last_recorded_at,
       first(full_name {_NEWEST_FIRST}) FILTER (trim(full_name, ' ') <> '') AS full_name,
       first(email {_NEWEST_FIRST}) FILTER (trim(email, ' ') <> '' AND own_email) AS email,
       first(phone {_NEWEST_FIRST}) FILTER (trim(phone, ' ') <> '' AND own_phone) AS phone,
       first(street {_NEWEST_FIRST}) FILTER (trim(street, ' ') <> '') AS street,
       first(postal_code {_NEWEST_FIRST}) FILTER (trim(street, ' ') <> '') AS postal_code
FROM records GROUP BY identity_id
"""
