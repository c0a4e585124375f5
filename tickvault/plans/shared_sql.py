"""SQL fragments shared by the DuckDB reference queries. All queries assume the session time zone is UTC."""

from tickvault.schemas import (
    DECIMAL_FIELDS,
    NUMBER_FIELDS,
    QUOTE_VALUE_COLUMNS,
    RANK_FIELD,
    TEXT_FIELDS,
    QuoteField,
)

NOW_SQL = "TIMESTAMPTZ '2025-03-03 06:00:00+00'"
QUOTE_VALUE_COLUMNS_SQL = ", ".join(QUOTE_VALUE_COLUMNS)

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_DECIMAL_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def parse_timestamp_sql(expr: str, separator: str) -> str:
    pattern = rf"\d{{4}}-\d\d-\d\d{separator}([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS timestamp)::timestamptz END"


def extract_numeric_text_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_DECIMAL_PATTERN}') THEN trim({expr}) END"


def format_timestamp_sql(expr: str, separator: str) -> str:
    return f"replace(strftime({expr}, '%Y-%m-%d{separator}%H:%M:%S.%f'), '.000000', '')"


def extract_json_number_sql(field: str) -> str:
    """Build SQL that extracts ``field`` from the JSON element ``e`` as a double, or null if it is not a number."""
    return f"CASE WHEN json_type(e, '$.{field}') IN {_NUMBER_TYPES} THEN (e ->> '$.{field}')::double END"


def elements(relation: str, path: str) -> str:
    """Build SQL that explodes the JSON array at ``path`` in ``doc`` into elements ``e`` with their index ``pos``."""
    return f"""(
        SELECT * EXCLUDE (doc, entries), unnest(entries) AS e, (generate_subscripts(entries, 1) - 1)::int AS pos
        FROM (SELECT *, json_extract(doc, '{path}[*]') AS entries FROM {relation}
              WHERE json_type(doc, '{path}') = 'ARRAY'))"""


def filter_valid_responses_sql(relation: str, json_type: str) -> str:
    """Build SQL that selects HTTP 200 responses whose body has the given JSON type, parsing the body as ``doc``."""
    return f"""(
        SELECT * EXCLUDE (body), try_cast(body AS json) AS doc FROM {relation}
        WHERE status_code = 200 AND json_type(try_cast(body AS json)) = '{json_type}')"""


def _parse_quotes_sql(
    relation: str, numeric_text_exprs: dict[QuoteField, str], required: bool
) -> str:
    """Build SQL that parses JSON elements into typed columns and reports validation errors in ``problem``.

    ``numeric_text_exprs`` maps each numeric field to the SQL expression that extracts it as text.
    """
    text_cols = ", ".join(
        f"e ->> '$.{field.wire}' AS {field.column}" for field in TEXT_FIELDS
    )
    numeric_text_cols = ", ".join(
        f"{numeric_text_exprs[field]} AS {field.wire}_text" for field in NUMBER_FIELDS
    )
    decimal_cols = ", ".join(
        f"try_cast({f.wire}_text AS {f.type.simpleString()}) AS {f.column}"
        for f in DECIMAL_FIELDS
    )
    checks = [f"WHEN {required} AND json_type(e) <> 'OBJECT' THEN [NULL, 'not_object']"]
    checks += [
        f"WHEN length({f.column}) > {f.max_length} THEN ['{f.wire}', 'too_long']"
        for f in TEXT_FIELDS
    ]
    for json_key, column, *_ in NUMBER_FIELDS:
        checks.append(
            f"WHEN {required} AND {json_key}_text IS NULL THEN ['{json_key}', 'not_number']"
        )
        checks.append(
            f"WHEN {json_key}_text IS NOT NULL AND {column} IS NULL THEN ['{json_key}', 'overflow']"
        )
    return f"""(
        SELECT *, CASE {" ".join(checks)} END AS problem
        FROM (SELECT *, {decimal_cols}, try_cast(trunc(market_cap_rank_text::double) AS int) AS rank
              FROM (SELECT *, {text_cols}, {numeric_text_cols} FROM {relation})))"""


def parse_nullable_quotes_sql(relation: str) -> str:
    def numeric_text_sql(field: QuoteField) -> str:
        type_expr = f"json_type(e, '$.{field.wire}')"
        text_expr = f"(e ->> '$.{field.wire}')"
        if field is RANK_FIELD:
            return f"CASE WHEN {type_expr} IN ('BIGINT', 'UBIGINT') THEN try_cast({text_expr} AS int)::varchar END"
        return f"CASE WHEN {type_expr} IN {_NUMBER_TYPES} THEN {text_expr} END"

    return _parse_quotes_sql(
        relation,
        {field: numeric_text_sql(field) for field in NUMBER_FIELDS},
        required=False,
    )


def parse_zero_filled_quotes_sql(relation: str) -> str:
    def numeric_text_sql(field: QuoteField) -> str:
        type_expr = f"json_type(e, '$.{field.wire}')"
        text_expr = f"(e ->> '$.{field.wire}')"
        pattern = r" *[+-]?\d+ *" if field is RANK_FIELD else _DECIMAL_PATTERN
        return f"""CASE WHEN coalesce({text_expr}, '') = '' THEN '0'
                        WHEN {type_expr} IN {_NUMBER_TYPES} OR regexp_full_match({text_expr}, '{pattern}') THEN trim({text_expr})
                   END"""

    return _parse_quotes_sql(
        relation,
        {field: numeric_text_sql(field) for field in NUMBER_FIELDS},
        required=True,
    )


def _build_lake_quotes_sql() -> str:
    casts = {
        f: f"try_cast(q.{f.wire}::varchar AS {f.type.simpleString()})"
        for f in NUMBER_FIELDS
    }
    columns = [f"q.{f.wire} AS {f.column}" for f in TEXT_FIELDS] + [
        f"{sql} AS {f.column}" for f, sql in casts.items()
    ]
    checks = [f"coalesce(length(q.{f.wire}), 0) <= {f.max_length}" for f in TEXT_FIELDS]
    checks += [f"(q.{f.wire} IS NULL OR {sql} IS NOT NULL)" for f, sql in casts.items()]
    return f"""(
        SELECT doc_id, pos, {", ".join(columns)}, fetched_at AS ingestion_timestamp
        FROM {LAKE_ELEMENTS} WHERE {" AND ".join(checks)})"""


LISTINGS = filter_valid_responses_sql("listing_responses", "ARRAY")

MESSAGES = f"""(
    SELECT *, doc ->> '$._id' AS doc_id, doc ->> '$.source' AS source,
           {parse_timestamp_sql("(doc ->> '$.fetched_at')", " ")} AS fetched_at
    FROM (SELECT message_id, published_at, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
          FROM (SELECT *, try_cast(try(decode(value)) AS json) AS parsed FROM topic_messages)))"""

MESSAGE_ELEMENTS = elements(MESSAGES, "$.raw_data")

HISTORY_POINTS = f"""(
    SELECT response_id, pos, asset_id, requested_at,
           epoch_ms((e ->> 0)::bigint)::timestamptz AS ts, (e ->> 1)::double AS price
    FROM {elements(filter_valid_responses_sql("history_responses", "OBJECT"), "$.prices")}
    WHERE json_array_length(e) >= 2 AND (e ->> 0) IS NOT NULL)"""

LAKE_ELEMENTS = """(
    SELECT doc_id, source, fetched_at, unnest(raw_data) AS q, (generate_subscripts(raw_data, 1) - 1)::int AS pos
    FROM lake_documents)"""

LAKE_QUOTES = _build_lake_quotes_sql()

FLAT_PRICES = f"""(
    SELECT doc_id, id AS asset_id, symbol, name,
           ({extract_numeric_text_sql("priceusd")})::double AS price,
           {parse_timestamp_sql("trim(ingestion_timestamp)", "T")} AS observed_at
    FROM flat_records)"""

DAILY_CLOSES = """(
    SELECT asset_id, ingestion_timestamp::date AS day, price_usd AS close FROM quotes
    WHERE asset_id IS NOT NULL AND price_usd > 0
    QUALIFY row_number() OVER (PARTITION BY asset_id, day ORDER BY ingestion_timestamp DESC, id DESC) = 1)"""

CONSECUTIVE_CLOSES = f"""(
    SELECT asset_id, day, lag(close) OVER days AS previous_close, close AS actual_close FROM {DAILY_CLOSES}
    WINDOW days AS (PARTITION BY asset_id ORDER BY day)
    QUALIFY day - lag(day) OVER days = 1)"""
