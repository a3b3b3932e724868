"""DuckDB reference queries that give the expected results of the load steps in tests."""

from ratehouse.schemas import RATE_COLUMNS
from ratehouse.sources.sql import RATES, to_market_time, strip_whitespace

FACT_COLUMNS = f"close_date, currency_code, {RATES}, processed_at"
HAS_KEY = "close_date IS NOT NULL AND currency_code IS NOT NULL"

_NEWEST_DAY = "(FROM staged_quotes WHERE close_date = (SELECT max(close_date) FROM staged_quotes))"


def join_dimension_version(quotes: str, dimension: str = "currency_versions") -> str:
    """Return SQL that joins ``quotes`` to the dimension version valid on each closing date."""
    return f"""(
        SELECT q.*, v.* EXCLUDE (currency_code)
        FROM {quotes} q
        LEFT JOIN {dimension} v
          ON v.currency_code = q.currency_code
         AND q.close_date BETWEEN v.valid_from AND coalesce(v.valid_to, DATE 'infinity')
        QUALIFY row_number() OVER (
            PARTITION BY q.close_date, q.currency_code ORDER BY v.currency_id DESC) = 1
    )"""


def deduplicate_by_key(
    staged: str = "staged_quotes", order_by: str = "seq DESC"
) -> str:
    """Return SQL that keeps the first row per non-null key in ``staged``, by ``order_by``."""
    return f"""(
        FROM {staged} WHERE {HAS_KEY}
        QUALIFY row_number() OVER (PARTITION BY close_date, currency_code ORDER BY {order_by}) = 1
    )"""


def upserted_fact(updates: str) -> str:
    """Return SQL for the fact table after upserting ``updates``, which has one row per key."""
    return f"""(
        WITH winners AS (FROM {updates})
        SELECT {FACT_COLUMNS} FROM winners
        UNION ALL
        SELECT * FROM closing_quotes ANTI JOIN winners USING (close_date, currency_code)
    )"""


def currency_candidates(staged: str = "staged_quotes") -> str:
    """Return SQL for each day's distinct currencies in ``staged``."""
    return f"""(
        SELECT close_date, currency_code,
               {strip_whitespace("currency_type")} AS currency_type, {strip_whitespace("symbol")} AS symbol,
               min(seq) AS first_seq, count(*) AS row_count
        FROM {staged} WHERE {HAS_KEY}
        GROUP BY 1, 2, 3, 4
    )"""


def replay_statuses(staged: str = "staged_quotes") -> str:
    """Return SQL for the replay status (``verdict``) of each currency and date in ``staged``."""
    return f"""(
        WITH days AS (
            SELECT c.close_date, c.currency_code, c.currency_type, c.symbol,
                   (SELECT max(currency_id) FROM currency_versions v
                    WHERE v.currency_code = c.currency_code AND v.valid_from <= c.close_date
                      AND (v.valid_to IS NULL OR v.is_current OR c.close_date <= v.valid_to)
                   ) AS covering_id,
                   (SELECT max(valid_from) FROM currency_versions v
                    WHERE v.currency_code = c.currency_code) AS latest_start
            FROM {deduplicate_by_key(currency_candidates(staged), "first_seq DESC")} c
        )
        SELECT d.*,
               CASE WHEN latest_start IS NULL OR close_date > latest_start THEN 'apply'
                    WHEN covering_id IS NOT NULL
                     AND v.currency_type IS NOT DISTINCT FROM d.currency_type
                     AND v.symbol IS NOT DISTINCT FROM d.symbol THEN 'skip'
                    WHEN close_date = latest_start THEN 'correction'
                    ELSE 'backdated' END AS verdict
        FROM days d LEFT JOIN currency_versions v ON v.currency_id = d.covering_id
    )"""


def merged_dimension(candidates: str, dimension: str = "currency_versions") -> str:
    """Return SQL for the dimension after merging ``candidates`` in date and ``first_seq`` order."""
    has_changed = (
        "(e.currency_type, e.symbol) IS DISTINCT FROM (v.currency_type, v.symbol)"
    )
    return f"""(
        WITH entries AS (FROM {candidates}), stored AS (FROM {dimension}),
        opening AS (
            FROM entries e
            WINDOW in_turn AS (PARTITION BY currency_code ORDER BY close_date, first_seq)
            QUALIFY CASE WHEN row_number() OVER in_turn = 1
                THEN NOT EXISTS (FROM stored v WHERE v.currency_code = e.currency_code
                                 AND v.is_current AND NOT {has_changed})
                ELSE (currency_type, symbol) IS DISTINCT FROM
                     lag((currency_type, symbol)) OVER in_turn END
        ), carried AS (
            SELECT *, (SELECT min(close_date) FROM entries e WHERE v.is_current
                       AND e.currency_code = v.currency_code AND {has_changed}) AS replaced_on
            FROM stored v
        )
        SELECT currency_id, currency_code, currency_type, symbol, valid_from,
               coalesce(replaced_on - 1, valid_to) AS valid_to,
               CASE WHEN replaced_on IS NULL THEN is_current ELSE false END AS is_current
        FROM carried
        UNION ALL
        SELECT (SELECT coalesce(max(currency_id), 0) FROM stored)
                   + row_number() OVER (ORDER BY close_date, first_seq),
               currency_code, currency_type, symbol, close_date,
               lead(close_date) OVER in_turn - 1, lead(close_date) OVER in_turn IS NULL
        FROM opening
        WINDOW in_turn AS (PARTITION BY currency_code ORDER BY close_date, first_seq)
    )"""


def applied_candidates(staged: str = "staged_quotes") -> str:
    """Return SQL for the currency candidates from the new days and corrections in ``staged``."""
    return f"""(
        SELECT c.* FROM {currency_candidates(staged)} c
        JOIN {replay_statuses(staged)} USING (close_date, currency_code)
        WHERE verdict IN ('apply', 'correction')
    )"""


def incrementally_updated_dimension(staged: str = "staged_quotes") -> str:
    """Return SQL for the dimension after merging the new days and corrections in ``staged``."""
    return merged_dimension(applied_candidates(staged))


def rebuilt_dimension(staged: str = "staged_quotes") -> str:
    """Return SQL for the dimension rebuilt from ``staged`` alone."""
    return merged_dimension(
        currency_candidates(staged), "(FROM currency_versions WHERE false)"
    )


def _parse_json_timestamp(key: str) -> str:
    raw_value = f"(record ->> '{key}')"
    return f"coalesce(epoch_ms(try_cast({raw_value} AS BIGINT)), try_cast({raw_value} AS TIMESTAMP))"


def _column_counts(table: str, source: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, column_name,
               (SELECT count(*) FROM {source}) AS row_count, filled_count
        FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {source})
              ON COLUMNS(*) INTO NAME column_name VALUE filled_count)
    """


_JSON_RATES = ", ".join(
    f"try_cast(record ->> '{name}' AS DECIMAL(15, 6)) AS {name}"
    for name in RATE_COLUMNS
)

_JSON_RECORDS = f"""(
    SELECT payload_id, run_date, received_at, record_no::INT AS record_no,
           {_parse_json_timestamp("close_date")}::DATE AS close_date,
           try_cast(trunc(try_cast(record ->> 'currency_code' AS DECIMAL(38, 12))) AS BIGINT)
               AS currency_code,
           record ->> 'currency_type' AS currency_type, record ->> 'symbol' AS symbol,
           {_JSON_RATES},
           {_parse_json_timestamp("processed_at")} AS processed_at,
           bool_or(json_exists(record, '$.processed_at')) OVER (PARTITION BY payload_id) AS stamped
    FROM (
        SELECT payload_id, run_date, received_at,
               unnest(records) AS record, generate_subscripts(records, 1) AS record_no
        FROM (
            SELECT DISTINCT payload_id, run_date, received_at,
                   CASE WHEN json_valid(payload) THEN json_extract(payload, '$[*]') END AS records
            FROM quote_payloads
        )
    )
)"""

CREATE_WAREHOUSE_TABLES_SQL = f"""
    {_column_counts("quotes", "staged_quotes")}
    UNION ALL {_column_counts("dim_currency", "currency_versions")}
    UNION ALL {_column_counts("fact_quote", "closing_quotes")}
"""

STAGING_TO_WAREHOUSE_SQL = f"""
    SELECT {FACT_COLUMNS}, currency_id, currency_type, symbol
    FROM {join_dimension_version(upserted_fact(deduplicate_by_key()), incrementally_updated_dimension())}
"""

DATABASE_WAREHOUSE_LOAD_SQL = f"""
    WITH versions AS MATERIALIZED {incrementally_updated_dimension()},
    named AS MATERIALIZED {join_dimension_version(upserted_fact(deduplicate_by_key()), "versions")},
    known AS (
        SELECT * REPLACE (DATE '-infinity' AS valid_from) FROM currency_versions WHERE is_current
        UNION ALL
        SELECT * FROM versions ANTI JOIN currency_versions USING (currency_id)
    ), resolved AS (
        SELECT c.close_date, c.currency_code, max(k.currency_id) AS resolved_id
        FROM {applied_candidates()} c
        JOIN {deduplicate_by_key()} s USING (close_date, currency_code)
        JOIN known k ON k.currency_code = c.currency_code AND k.valid_from <= c.close_date
        WHERE (k.currency_type, k.symbol) IS NOT DISTINCT FROM (c.currency_type, c.symbol)
          AND c.currency_type IS NOT DISTINCT FROM {strip_whitespace("s.currency_type")}
          AND c.symbol IS NOT DISTINCT FROM {strip_whitespace("s.symbol")}
        GROUP BY ALL
    )
    SELECT * FROM named LEFT JOIN resolved USING (close_date, currency_code)
    UNION ALL BY NAME
    SELECT * FROM versions ANTI JOIN named USING (currency_id)
"""

JSON_RECORDS_IMPORT_SQL = (
    f"SELECT * EXCLUDE (run_date, received_at, stamped) FROM {_JSON_RECORDS}"
)

_ON_DATE_RECORDS = f"""(
    SELECT * REPLACE (if(stamped, processed_at, {to_market_time("received_at")}) AS processed_at)
    FROM {_JSON_RECORDS}
    WHERE close_date = run_date
)"""

JSON_PAYLOADS_TO_FACT_SQL = f"""
    SELECT * FROM {upserted_fact(deduplicate_by_key(_ON_DATE_RECORDS, "payload_id DESC, record_no DESC"))}
"""

CURRENCY_CANDIDATES_SQL = f"SELECT * FROM {currency_candidates()}"

CURRENCY_CHANGE_PREVIEW_SQL = f"""
    WITH stored AS (
        FROM currency_versions WHERE is_current AND currency_code IS NOT NULL
        QUALIFY currency_id = max(currency_id) OVER (PARTITION BY currency_code)
    )
    SELECT currency_code,
           CASE WHEN o.currency_id IS NULL THEN 'new'
                WHEN n.first_seq IS NULL THEN 'absent'
                WHEN (o.currency_type, o.symbol) IS DISTINCT FROM (n.currency_type, n.symbol)
                THEN 'changed' ELSE 'unchanged' END AS action,
           o.currency_id, o.currency_type AS old_type, o.symbol AS old_symbol,
           n.currency_type AS new_type, n.symbol AS new_symbol
    FROM stored o
    FULL JOIN {deduplicate_by_key(currency_candidates(_NEWEST_DAY), "first_seq DESC")} n USING (currency_code)
"""

SCD2_MERGE_DAY_SQL = (
    f"SELECT * FROM {merged_dimension(currency_candidates(_NEWEST_DAY))}"
)

DIMENSION_CHANGE_FEED_SQL = f"""
    SELECT *, if(currency_id IN (SELECT currency_id FROM currency_versions), 'closed', 'opened')
                  AS change
    FROM ({SCD2_MERGE_DAY_SQL} EXCEPT SELECT * FROM currency_versions)
"""

RESOLVE_CURRENCY_IDS_SQL = f"""
    WITH known AS (
        SELECT *, false AS is_new FROM currency_versions WHERE is_current
        UNION ALL
        SELECT *, true FROM ({SCD2_MERGE_DAY_SQL}) ANTI JOIN currency_versions USING (currency_id)
    )
    SELECT c.currency_code, c.currency_type, c.symbol,
           max(k.currency_id) AS currency_id, bool_or(k.is_new) AS is_new
    FROM {currency_candidates(_NEWEST_DAY)} c
    JOIN known k ON k.currency_code = c.currency_code
     AND k.currency_type IS NOT DISTINCT FROM c.currency_type
     AND k.symbol IS NOT DISTINCT FROM c.symbol
    GROUP BY ALL
"""

SCD2_HISTORY_REBUILD_SQL = f"SELECT * FROM {rebuilt_dimension()}"

SCD2_REPLAY_GUARD_SQL = f"SELECT * FROM {replay_statuses()}"

SCD2_CATCH_UP_SQL = f"SELECT * FROM {incrementally_updated_dimension()}"

SCD2_HISTORY_REPAIR_SQL = """
    WITH first_quotes AS (
        SELECT currency_code, min(close_date) AS first_quoted FROM closing_quotes GROUP BY ALL
    ), mended AS (
        SELECT currency_id, currency_code, currency_type, symbol,
               if(row_number() OVER in_turn = 1, least(v.valid_from, first_quoted), v.valid_from)
                   AS valid_from,
               lead(v.valid_from) OVER in_turn - 1 AS valid_to,
               lead(v.valid_from) OVER in_turn IS NULL AS is_current
        FROM currency_versions v LEFT JOIN first_quotes USING (currency_code)
        WHERE currency_code IS NOT NULL
        WINDOW in_turn AS (PARTITION BY currency_code ORDER BY v.valid_from, currency_id)
        EXCEPT SELECT * FROM currency_versions
    )
    SELECT *, 'mended' AS action FROM mended
    UNION ALL
    SELECT *, 'kept' FROM currency_versions ANTI JOIN mended USING (currency_id)
    UNION ALL
    SELECT (SELECT coalesce(max(currency_id), 0) FROM currency_versions)
               + row_number() OVER (ORDER BY currency_code),
           currency_code, NULL, NULL, first_quoted, NULL, true, 'added'
    FROM first_quotes ANTI JOIN currency_versions USING (currency_code)
"""

FACT_UPSERT_SQL = f"""
    SELECT f.*,
           CASE WHEN s.seq IS NULL THEN 'kept'
                WHEN c.close_date IS NULL THEN 'inserted'
                ELSE 'updated' END AS action
    FROM {upserted_fact(deduplicate_by_key())} f
    LEFT JOIN {deduplicate_by_key()} s USING (close_date, currency_code)
    LEFT JOIN closing_quotes c USING (close_date, currency_code)
"""

FACT_INSERT_IGNORE_SQL = f"""
    SELECT {FACT_COLUMNS}, count(*) OVER same_key - 1 AS ignored_rows
    FROM (FROM closing_quotes UNION ALL BY NAME FROM staged_quotes WHERE {HAS_KEY})
    WINDOW same_key AS (PARTITION BY close_date, currency_code)
    QUALIFY row_number() OVER (same_key ORDER BY seq NULLS FIRST) = 1
"""

SCD2_ANY_TABLE_SQL = f"""
    WITH entries AS (
        SELECT user_id, ts::DATE AS valid_from, {strip_whitespace("event_type")} AS event_type,
               min(ts) AS seen
        FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY 1, 2, 3
    ), opening AS (
        FROM entries
        WINDOW in_turn AS (PARTITION BY user_id ORDER BY seen, event_type NULLS FIRST)
        QUALIFY row_number() OVER in_turn = 1
             OR event_type IS DISTINCT FROM lag(event_type) OVER in_turn
    )
    SELECT user_id, row_number() OVER in_turn AS version_no, event_type, valid_from,
           lead(valid_from) OVER in_turn - 1 AS valid_to,
           lead(valid_from) OVER in_turn IS NULL AS is_current
    FROM opening
    WINDOW in_turn AS (PARTITION BY user_id ORDER BY seen, event_type NULLS FIRST)
"""

UPSERT_ANY_TABLE_SQL = """
    SELECT l_partkey, l_suppkey, l_shipdate, l_orderkey, l_linenumber, l_quantity, l_extendedprice
    FROM lineitem
    WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY l_partkey, l_suppkey
        ORDER BY l_shipdate DESC, l_orderkey DESC NULLS LAST, l_linenumber DESC NULLS LAST,
                 l_quantity DESC NULLS LAST, l_extendedprice DESC NULLS LAST) = 1
"""
