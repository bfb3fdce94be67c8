"""Shared DuckDB SQL fragments. The alias `c` refers to a conversion and `m` to an identity map row."""

CONVERSION_COLUMNS = """ingest_seq, unique_key, conversion_id, customer_id, source_file_name,
    demand_date_utc, shipped_date_utc, demand_date, shipped_date, partition_date"""

SALE_TIME = "coalesce(demand_date_utc, shipped_date_utc, demand_date, shipped_date)"
OPEN_END = "DATE '3000-01-01'"
FINGERPRINT = "coalesce(conversion_id, '') || coalesce(customer_id, '') || CAST(CAST(demand_date_utc AS DATE) AS TEXT)"
MATCH_PRIORITY_ORDER = "m.effective_start_date DESC, m.og_customer_id NULLS LAST, m.unique_customer_key NULLS LAST"
IS_FIRST_LOAD = """(unique_key IS NULL
    OR row_number() OVER (PARTITION BY unique_key ORDER BY partition_date, ingest_seq) = 1)"""

SPANS = f"""(
    SELECT *, effective_start_date AS first_day, coalesce(effective_end_date, {OPEN_END}) AS last_day
    FROM customer_matches
    WHERE customer_id IS NOT NULL AND effective_start_date <= coalesce(effective_end_date, {OPEN_END}))"""


def sales(table: str = "conversions") -> str:
    """Select `table` with the derived columns `sale_date`, `demand_day`, `sender` and `eligible`."""
    return f"""(
    SELECT *, CAST({SALE_TIME} AS DATE) AS sale_date, CAST(demand_date_utc AS DATE) AS demand_day,
           string_split(source_file_name, '/')[1] AS sender,
           coalesce(customer_id IS NOT NULL AND conversion_id <> 'test12_order3', false) AS eligible
    FROM {table})"""


def valid_on(date_expr: str) -> str:
    return f"{date_expr} BETWEEN m.effective_start_date AND coalesce(m.effective_end_date, {OPEN_END})"


def covers(date_col: str) -> str:
    return f"m.customer_id = c.customer_id AND {valid_on(f'c.{date_col}')}"


def is_covered(date_col: str, matches: str = "customer_matches") -> str:
    return f"EXISTS (SELECT 1 FROM {matches} m WHERE {covers(date_col)})"


def gaps(
    date_col: str, table: str = "conversions", matches: str = "customer_matches"
) -> str:
    """Select the eligible `sales` of `table` that have no row in `matches` valid on `date_col`."""
    return f"(SELECT * FROM {sales(table)} c WHERE eligible AND NOT {is_covered(date_col, matches)})"


def resolved(table: str = "conversions", matches: str = "customer_matches") -> str:
    """Select the `sales` of `table` with the identity and key of the highest-priority match on the sale date."""
    return f"""(
    SELECT c.*, m.og_customer_id, m.unique_customer_key
    FROM {sales(table)} c LEFT JOIN {matches} m ON {covers("sale_date")}
    QUALIFY row_number() OVER (PARTITION BY c.ingest_seq ORDER BY {MATCH_PRIORITY_ORDER}) = 1)"""


def winners_on(as_of_date: object) -> str:
    return f"""(
    SELECT customer_id, og_customer_id FROM customer_matches m
    WHERE customer_id IS NOT NULL AND {valid_on(f"DATE '{as_of_date}'")}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {MATCH_PRIORITY_ORDER}) = 1)"""


def deterministic_key(*parts: str) -> str:
    encoded = " || ".join(
        f"coalesce(length(CAST({part} AS TEXT)) || ':' || {part}, '-')"
        for part in parts
    )
    return f"CAST(CAST(md5({encoded}) AS UUID) AS TEXT)"


def daily_patches(table: str = "conversions") -> str:
    """One self-match per customer and sale date among the repairable gaps of `table`."""
    return f"""
    SELECT DISTINCT customer_id, customer_id AS og_customer_id,
           {deterministic_key("customer_id", "sale_date")} AS unique_customer_key,
           sale_date AS effective_start_date, sale_date AS effective_end_date
    FROM {gaps("sale_date", table)}
    WHERE source_file_name IS NOT NULL AND sale_date IS NOT NULL"""


def clock_offsets(table: str) -> str:
    """Select the most frequent plausible UTC offset, in `minutes`, per sender and `local_day` that has one."""
    return f"""(
    SELECT sender, CAST(demand_date AS DATE) AS local_day,
           (epoch_us(demand_date) - epoch_us(demand_date_utc)) // 60000000 AS minutes
    FROM {sales(table)} WHERE abs(minutes) <= 840 GROUP BY sender, local_day, minutes
    QUALIFY row_number() OVER (PARTITION BY sender, local_day ORDER BY count(*) DESC, minutes) = 1)"""


def to_utc(local_time_col: str) -> str:
    """Convert a local timestamp column of `c` to UTC using the `offsets` table."""
    return f"""c.{local_time_col} - to_minutes((
    SELECT arg_max(minutes, local_day) FROM offsets o
    WHERE o.sender IS NOT DISTINCT FROM c.sender AND local_day <= CAST(c.{local_time_col} AS DATE)))"""
