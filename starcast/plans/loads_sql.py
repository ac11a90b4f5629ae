"""DuckDB reference queries for the jobs in ``loads``."""

_CSV_FIELDS = """
SELECT *, string_split(raw_line, ',') AS fields,
       CASE WHEN len(fields) = 3 AND regexp_full_match(fields[3], ' *[0-9]+([.][0-9]+)? *')
            THEN try_cast(fields[3] AS DOUBLE) END AS third"""

RATINGS_CSV_LOAD = f"""
WITH checked AS (
    SELECT *, CASE WHEN raw_line = 'user_id,business_id,stars' THEN 'header'
                   WHEN len(fields) != 3 THEN 'bad_fields'
                   WHEN '' IN (fields[1], fields[2]) THEN 'missing_id'
                   WHEN third IS NULL OR third NOT BETWEEN 1 AND 5 THEN 'bad_stars'
                   ELSE 'ok' END AS status
    FROM ({_CSV_FIELDS} FROM rating_lines)
)
SELECT line_no, file_name, status, if(status = 'ok', fields[1], NULL) AS user_id,
       if(status = 'ok', fields[2], NULL) AS business_id, if(status = 'ok', third, NULL) AS stars
FROM checked"""

PAIRS_CSV_LOAD = f"""
WITH checked AS (
    SELECT *, len(fields) >= 2 AND '' NOT IN (fields[1], fields[2]) AS accepted
    FROM ({_CSV_FIELDS} FROM pair_lines)
    QUALIFY raw_line != first_value(raw_line) OVER (PARTITION BY file_name ORDER BY line_no)
)
SELECT line_no, file_name,
       CASE WHEN NOT accepted THEN 'rejected' WHEN third IS NULL THEN 'unlabelled'
            ELSE 'labelled' END AS status,
       if(accepted, fields[1], NULL) AS user_id, if(accepted, fields[2], NULL) AS business_id,
       if(accepted, third, NULL) AS stars
FROM checked"""

_ID = "if(json_type(document, '$.{0}') = 'VARCHAR', nullif(document ->> '$.{0}', ''), NULL)"

_NUMBER = """
CASE WHEN json_type(record, '$.{0}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       OR regexp_full_match(record ->> '$.{0}', '-?[0-9]+([.][0-9]+)?')
     THEN try_cast(record ->> '$.{0}' AS DOUBLE) END"""

_FLAG_OR_NUMBER = f"""
CASE WHEN (record -> '$.{{0}}')::VARCHAR IN ('true', '"True"') THEN 1
     WHEN (record -> '$.{{0}}')::VARCHAR IN ('false', '"False"') THEN 0
     ELSE {_NUMBER} END"""

_RECORDS_CTE = f"""
documents AS (
    SELECT line_no, kind, if(json_valid(raw_line), raw_line, 'null')::JSON AS document
    FROM json_lines
),
records AS (
    SELECT line_no, kind,
           CASE WHEN json_type(document) != 'OBJECT' THEN 'malformed'
                WHEN kind IN ('user', 'tip') AND {_ID.format("user_id")} IS NULL THEN 'missing_id'
                WHEN kind != 'user' AND {_ID.format("business_id")} IS NULL THEN 'missing_id'
                ELSE 'ok' END AS status,
           if(status = 'ok', document, NULL) AS record
    FROM documents
)"""

USERS_JSON_LOAD = f"""
WITH {_RECORDS_CTE}
SELECT line_no, status, record ->> '$.user_id' AS user_id,
       {_NUMBER.format("average_stars")} AS average_stars,
       {_NUMBER.format("review_count")} AS review_count,
       {_NUMBER.format("fans")} AS fans,
       CASE WHEN regexp_full_match(record ->> '$.member_since', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN try_cast(record ->> '$.member_since' AS DATE) END AS member_since
FROM records WHERE kind = 'user'"""

BUSINESSES_JSON_LOAD = f"""
WITH {_RECORDS_CTE}
SELECT line_no, status, record ->> '$.business_id' AS business_id,
       {_NUMBER.format("stars")} AS stars,
       {_NUMBER.format("review_count")} AS review_count,
       {_FLAG_OR_NUMBER.format("attributes.price_range")} AS price_range,
       {_FLAG_OR_NUMBER.format("attributes.takes_cards")} AS takes_cards,
       {_FLAG_OR_NUMBER.format("attributes.parking.lot")} AS parking_lot
FROM records WHERE kind = 'business'"""

REVIEWS_JSON_LOAD = f"""
WITH {_RECORDS_CTE}
SELECT line_no, status, record ->> '$.business_id' AS business_id,
       {_NUMBER.format("useful")} AS useful,
       {_NUMBER.format("funny")} AS funny,
       {_NUMBER.format("cool")} AS cool
FROM records WHERE kind = 'review'"""

TIPS_PHOTOS_JSON_LOAD = f"""
WITH {_RECORDS_CTE}
SELECT line_no, kind, status, if(kind = 'tip', record ->> '$.user_id', NULL) AS user_id,
       record ->> '$.business_id' AS business_id
FROM records WHERE kind IN ('tip', 'photo')"""
