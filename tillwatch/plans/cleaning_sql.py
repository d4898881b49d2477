"""Independent DuckDB SQL reference implementation of `tillwatch.plans.cleaning`."""

from __future__ import annotations

from tillwatch import schemas

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"


def trim_whitespace(expr: str) -> str:
    return rf"regexp_replace({expr}, '\A[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+\z', '', 'g')"


def _parse_money(expr: str) -> str:
    return f"nullif(try_cast(regexp_replace({expr}, '[^0-9.]', '', 'g') AS DOUBLE), 'infinity'::DOUBLE)"


def _time(expr: str, pattern: str, timestamp_format: str) -> str:
    return f"if(regexp_full_match({expr}, '{pattern}'), timezone('UTC', try_strptime({expr}, '{timestamp_format}')), NULL)"


def _parse_standard_timestamp(expr: str) -> str:
    return _time(
        trim_whitespace(expr),
        rf"\d{{4}}-\d\d-\d\d {_HOUR_MINUTE_PATTERN}:[0-5]\d",
        "%Y-%m-%d %H:%M:%S",
    )


def _parse_any_timestamp(expr: str) -> str:
    trimmed = trim_whitespace(expr)
    truncated_to_micros = rf"regexp_replace({trimmed}, '(\.\d{{6}})\d+\z', '\1')"
    parse_attempts = (
        _parse_standard_timestamp(expr),
        _time(trimmed, rf"\d\d/\d\d/\d{{4}} {_HOUR_MINUTE_PATTERN}", "%m/%d/%Y %H:%M"),
        _time(
            trimmed,
            r"(?i)\d\d-[a-z]{3}-\d{4} (0[1-9]|1[0-2]):[0-5]\d [ap]m",
            "%d-%b-%Y %I:%M %p",
        ),
        _time(
            trimmed,
            rf"\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d",
            "%Y-%m-%dT%H:%M:%S",
        ),
        _time(
            truncated_to_micros,
            rf"\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d\.\d+",
            "%Y-%m-%dT%H:%M:%S.%f",
        ),
    )
    return f"coalesce({', '.join(parse_attempts)})"


def _full_name() -> str:
    name = trim_whitespace(
        f"concat({trim_whitespace('first_name')}, ' ', {trim_whitespace('last_name')})"
    )
    delimiters = _WHITESPACE_CHARS + r"!-&(-/:-<>-@\[-_{-~"
    words = f"regexp_extract_all({name}, '[^{delimiters}]*[{delimiters}]?')"
    return f"coalesce(array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN {words}], ''), '')"


def build_silver_sql(raw_relation: str) -> str:
    """Build a query that returns one silver row for each record in a raw table or subquery."""
    uppercase_cols = (
        "currency_code",
        "card_network",
        "cvv_response_code",
        "avs_response",
    )
    lowercase_cols = (
        "transaction_type",
        "transaction_status",
        "channel",
        "entry_mode",
        "three_d_secure_status",
    )
    country = f"upper({trim_whitespace('merchant_country')})"
    column_exprs = {
        "full_name": _full_name(),
        "email_address": f"nullif(nullif(nullif(lower({trim_whitespace('email_address')}), 'n/a'), 'null'), 'none')",
        "phone_number": f"nullif(nullif({trim_whitespace('phone_number')}, 'n/a'), 'null')",
        "amount_clean": _parse_money("amount_raw"),
        "balance_clean": _parse_money("current_balance_raw"),
        **{name: f"upper({trim_whitespace(name)})" for name in uppercase_cols},
        **{name: f"lower({trim_whitespace(name)})" for name in lowercase_cols},
        "merchant_country": f"""coalesce(MAP {{
            'US': 'USA', 'UNITED STATES': 'USA', 'U.S.A': 'USA', 'GB': 'UK', 'UNITED KINGDOM': 'UK',
            'IN': 'IND', 'INDIA': 'IND', 'CA': 'CAN', 'CANADA': 'CAN', 'RUS': 'RU', 'RUSSIA': 'RU',
            'CHE': 'CH', 'SWITZERLAND': 'CH'}}[{country}], {country})""",
        "auth_response_code": trim_whitespace("auth_response_code"),
        "transaction_timestamp": _parse_any_timestamp("transaction_timestamp"),
        "account_creation_date": _parse_standard_timestamp("account_creation_date"),
        "is_fraud": rf"try_cast(regexp_extract({trim_whitespace('is_fraud')}, '\A[+-]?\d+\z') AS BIGINT)",
        "ingested_at": _parse_standard_timestamp("ingested_at"),
    }
    return f"SELECT {', '.join(f'{column_exprs.get(name, name)} AS {name}' for name in schemas.SILVER.names)} FROM {raw_relation}"


CLEANED_RECORDS = build_silver_sql("raw_transactions")

CONTACT_FIELDS = f"SELECT transaction_id, full_name, email_address, phone_number FROM ({CLEANED_RECORDS})"

MONEY_FIELDS = (
    f"SELECT transaction_id, amount_clean, balance_clean FROM ({CLEANED_RECORDS})"
)

TIME_FIELDS = f"""
SELECT transaction_id, transaction_timestamp, account_creation_date, ingested_at FROM ({CLEANED_RECORDS})
"""

CODE_FIELDS = f"""
SELECT transaction_id, currency_code, transaction_type, transaction_status, merchant_country, card_network, channel,
    entry_mode, cvv_response_code, avs_response, auth_response_code, three_d_secure_status, is_fraud
FROM ({CLEANED_RECORDS})
"""

MASKED_RECORDS = r"""
SELECT transaction_id,
    regexp_replace(email_address, '\A([^@])[^@]*@', '\1***@') AS email_masked,
    regexp_replace(phone_number, '(?s)\A.*(\d)\D*(\d)\D*(\d)\D*(\d)\D*\z', '****\1\2\3\4') AS phone_masked,
    sha256(coalesce(ip_address, 'None')) AS secure_ip_hash
FROM raw_transactions
"""

REJECTED_RECORDS = f"""
SELECT transaction_id, ingested_at, amount_raw, transaction_timestamp,
    CASE WHEN no_amount AND no_time THEN 'amount_and_time' WHEN no_time THEN 'time' ELSE 'amount' END AS reject_reason
FROM (
    SELECT *, {_parse_money("amount_raw")} IS NULL AS no_amount, {_parse_any_timestamp("transaction_timestamp")} IS NULL AS no_time
    FROM raw_transactions
)
WHERE no_amount OR no_time
"""

COLUMN_PROFILE = f"""
SELECT column_name, count(*) AS total_rows, count(*) - count(cell) AS null_rows,
    count(*) FILTER (lower({trim_whitespace("cell")}) IN ('', 'n/a', 'null', 'none')) AS placeholder_rows,
    count(*) FILTER (cell <> {trim_whitespace("cell")}) AS padded_rows,
    count(DISTINCT cell) AS distinct_values, max(length(cell)) AS max_length
FROM raw_transactions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
"""

LOAD_RECONCILIATION = f"""
SELECT ingested_at, count(*) AS raw_rows, count(*) - count(DISTINCT transaction_id) AS repeated_rows,
    count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS rejected_rows,
    count(*) FILTER (kept AND transaction_timestamp < ingested_at - INTERVAL 48 HOUR) AS late_rows,
    count(*) FILTER (kept AND transaction_timestamp > ingested_at) AS future_rows,
    coalesce(sum(amount_clean) FILTER (kept), 0) AS kept_amount
FROM (SELECT *, NOT (amount_clean IS NULL OR transaction_timestamp IS NULL) AS kept FROM ({CLEANED_RECORDS}))
GROUP BY ingested_at
"""
