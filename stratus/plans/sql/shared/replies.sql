-- Landed replies with their reject reason (checked), the accepted ones, and those as flat raw rows (flat).
WITH payloads AS (SELECT DISTINCT ingest_seq, location_ord, fetched_at, status, body FROM weather_payloads),
parsed AS (
    SELECT *, try(json_valid(body)) AND try(json_type(body)) = 'OBJECT' AS is_object FROM payloads
),
checked AS (
    SELECT *,
        CASE WHEN status IS NULL OR status <> 200 THEN 'http status not 200'
             WHEN body IS NULL OR trim(body) = '' THEN 'empty body'
             WHEN NOT coalesce(is_object, false) THEN 'corrupt or mistyped json'
             WHEN NOT (coalesce(json_type(body, '$.coord.lon') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.coord.lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.main.temp') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.main.feels_like') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.main.temp_min') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.main.temp_max') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.wind.speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.wind.gust') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.rain."1h"') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.clouds.all') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.main.pressure') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.main.humidity') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.main.sea_level') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.main.grnd_level') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.visibility') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.wind.deg') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.dt') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.sys.type') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.sys.id') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.sys.sunrise') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.sys.sunset') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.timezone') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.id') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.cod') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.weather[0].id') IN ('UBIGINT', 'BIGINT', 'NULL'), true)
          AND coalesce(json_type(body, '$.coord') IN ('OBJECT', 'NULL'), true)
          AND coalesce(json_type(body, '$.main') IN ('OBJECT', 'NULL'), true)
          AND coalesce(json_type(body, '$.wind') IN ('OBJECT', 'NULL'), true)
          AND coalesce(json_type(body, '$.rain') IN ('OBJECT', 'NULL'), true)
          AND coalesce(json_type(body, '$.clouds') IN ('OBJECT', 'NULL'), true)
          AND coalesce(json_type(body, '$.sys') IN ('OBJECT', 'NULL'), true)
          AND coalesce(json_type(body, '$.weather[0]') IN ('OBJECT', 'NULL'), true)
          AND coalesce(json_type(body, '$.weather') IN ('ARRAY', 'NULL'), true)) THEN 'corrupt or mistyped json'
             WHEN coalesce(json_type(body, '$.main'), 'NULL') <> 'OBJECT' THEN 'missing main'
             WHEN coalesce(json_type(body, '$.wind'), 'NULL') <> 'OBJECT' THEN 'missing wind'
             WHEN coalesce(json_type(body, '$.dt'), 'NULL') NOT IN ('UBIGINT', 'BIGINT') THEN 'missing dt'
        END AS reject_reason
    FROM parsed
),
accepted AS (SELECT ingest_seq, location_ord, fetched_at, status, body FROM checked WHERE reject_reason IS NULL),
flat AS (
    SELECT ingest_seq,
        CAST(json_extract(body, '$.id') AS BIGINT) AS city_id,
        json_extract_string(body, '$.name') AS city_name,
        json_extract_string(body, '$.sys.country') AS country,
        CAST(json_extract(body, '$.coord.lat') AS DOUBLE) AS latitude,
        CAST(json_extract(body, '$.coord.lon') AS DOUBLE) AS longitude,
        CAST(json_extract(body, '$.weather[0].id') AS BIGINT) AS weather_id,
        json_extract_string(body, '$.weather[0].main') AS weather_main,
        json_extract_string(body, '$.weather[0].description') AS weather_description,
        json_extract_string(body, '$.weather[0].icon') AS weather_icon,
        json_extract_string(body, '$.base') AS base,
        coalesce(CAST(json_extract(body, '$.main.temp') AS DOUBLE), 0) AS temperature,
        coalesce(CAST(json_extract(body, '$.main.feels_like') AS DOUBLE), 0) AS temp_feels_like,
        coalesce(CAST(json_extract(body, '$.main.temp_min') AS DOUBLE), 0) AS temp_min,
        coalesce(CAST(json_extract(body, '$.main.temp_max') AS DOUBLE), 0) AS temp_max,
        CAST(json_extract(body, '$.main.pressure') AS INTEGER) AS pressure,
        CAST(json_extract(body, '$.main.humidity') AS INTEGER) AS humidity,
        CAST(json_extract(body, '$.main.sea_level') AS INTEGER) AS sea_level,
        CAST(json_extract(body, '$.main.grnd_level') AS INTEGER) AS grnd_level,
        CAST(json_extract(body, '$.visibility') AS INTEGER) AS visibility,
        CAST(json_extract(body, '$.wind.speed') AS DOUBLE) AS wind_speed,
        CAST(json_extract(body, '$.wind.deg') AS INTEGER) AS wind_deg,
        coalesce(CAST(json_extract(body, '$.wind.gust') AS DOUBLE), 0) AS wind_gust,
        coalesce(CAST(json_extract(body, '$.rain."1h"') AS DOUBLE), 0) AS rain,
        coalesce(CAST(json_extract(body, '$.clouds.all') AS DOUBLE), 0) AS clouds,
        CAST(json_extract(body, '$.dt') AS BIGINT) AS observation_time,
        CAST(json_extract(body, '$.sys.type') AS INTEGER) AS sys_type,
        CAST(json_extract(body, '$.sys.id') AS BIGINT) AS id,
        CAST(json_extract(body, '$.sys.sunrise') AS BIGINT) AS sunrise,
        CAST(json_extract(body, '$.sys.sunset') AS BIGINT) AS sunset,
        CAST(json_extract(body, '$.timezone') AS INTEGER) AS timezone,
        CAST(json_extract(body, '$.id') AS BIGINT) AS observation_id,
        CAST(json_extract(body, '$.cod') AS INTEGER) AS observation_cod
    FROM accepted
)
