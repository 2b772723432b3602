-- Shared fragment: one row per observation (copies share seq and are identical) with amounts parsed from
-- shop text (ASCII spaces removed, comma as decimal point, plain decimal numbers only), the cleaned currency
-- code and unit, and the first failing validation rule as reason.
obs AS (SELECT DISTINCT * FROM feed_items),
amount_text AS (
  SELECT *,
    replace(replace(price, ' ', ''), ',', '.') AS p_txt,
    replace(replace(unit_price, ' ', ''), ',', '.') AS u_txt,
    replace(replace(unit_quantity, ' ', ''), ',', '.') AS q_txt
  FROM obs
),
amount_wide AS (
  SELECT *,
    coalesce(regexp_full_match(p_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS p_ok,
    coalesce(regexp_full_match(u_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS u_ok,
    coalesce(regexp_full_match(q_txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS q_ok,
    TRY_CAST(p_txt AS DECIMAL(38, 2)) AS p_wide,
    TRY_CAST(u_txt AS DECIMAL(38, 4)) AS u_wide,
    TRY_CAST(q_txt AS DECIMAL(38, 4)) AS q_wide
  FROM amount_text
),
cleaned AS (
  SELECT *,
    CASE WHEN p_ok AND abs(p_wide) < 1e10 THEN p_wide END AS price_value,
    CASE WHEN u_ok AND abs(u_wide) < 1e8 THEN u_wide END AS unit_price_value,
    CASE WHEN q_ok AND abs(q_wide) < 1e8 THEN q_wide END AS unit_quantity_value,
    (p_ok AND (p_wide IS NULL OR abs(p_wide) >= 1e10))
      OR (u_ok AND (u_wide IS NULL OR abs(u_wide) >= 1e8))
      OR (q_ok AND (q_wide IS NULL OR abs(q_wide) >= 1e8)) AS overflow,
    upper(regexp_replace(currency, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS currency_upper,
    coalesce(nullif(unit_quantity_name, ''), nullif(unit_quantity_abbrev, '')) AS unit_name,
    coalesce(nullif(unit_quantity_abbrev, ''), nullif(unit_quantity_name, '')) AS unit_abbrev
  FROM amount_wide
),
validated AS (
  SELECT *,
    CASE
      WHEN name IS NULL OR name = '' THEN 'missing_name'
      WHEN overflow THEN 'overflow'
      WHEN price_value < 0 THEN 'negative_price'
      WHEN unit_price_value < 0 THEN 'negative_unit_price'
      WHEN unit_quantity_value <= 0 THEN 'bad_unit_quantity'
    END AS reason,
    CASE
      WHEN regexp_full_match(currency_upper, '[A-Z]{3}') THEN currency_upper
      WHEN currency_upper IN ('KR', ':-') THEN 'SEK'
    END AS currency_code
  FROM cleaned
),
accepted AS (SELECT * FROM validated WHERE reason IS NULL)
