"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each query reads the raw tables registered as views under their own names.
Shared steps (typed listing lines, the snapshot, regional features, the
prepared table, the baseline valuation) are common table expressions, so
every query text is self-contained. They are written for clarity, not
scale: the Spark jobs are the production path; these texts check them.
"""

from __future__ import annotations

NUMBER = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"


def _num(expr: str) -> str:
    return f"(CASE WHEN regexp_matches({expr}, {NUMBER}) THEN TRY_CAST({expr} AS DOUBLE) END)"


def _money(expr: str) -> str:
    return _num(f"regexp_replace({expr}, '[$,]', '', 'g')")


def _area(expr: str) -> str:
    return _num(f"regexp_replace(regexp_replace({expr}, '[^0-9.]', '', 'g'), '\\.+$', '')")


def _pad(expr: str, width: int) -> str:
    return f"(CASE WHEN length({expr}) < {width} THEN lpad({expr}, {width}, '0') ELSE {expr} END)"


def _title(expr: str) -> str:
    return (f"array_to_string(list_transform(string_split({expr}, ' '), "
            f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ')")


def _canonical_city(expr: str) -> str:
    t = f"trim({expr})"
    junk = f"regexp_extract({t}, '^([A-Za-z0-9]{{6}})\\s+.+$', 1)"
    rest = (f"(CASE WHEN regexp_matches({junk}, '[0-9]') OR NOT regexp_matches({junk}, '[A-Z]') "
            f"THEN regexp_extract({t}, '^[A-Za-z0-9]{{6}}\\s+(.+)$', 1) ELSE '' END)")
    repaired = f"(CASE WHEN {rest} <> '' THEN trim({rest}) ELSE {t} END)"
    return (f"(CASE {repaired} WHEN 'Juniper Fl' THEN 'Juniper Flats' "
            f"WHEN 'Pinecrest Rdg' THEN 'Pinecrest Ridge' WHEN 'Copper Msa' THEN 'Copper Mesa' "
            f"ELSE {repaired} END)")


_PATH_CITY = (
    "(CASE WHEN regexp_extract(source_path, '(?:^|/)manual/([^/]+)/[^/]*$', 1) <> '' "
    "THEN regexp_extract(source_path, '(?:^|/)manual/([^/]+)/[^/]*$', 1) ELSE "
    + _title("lower(replace(regexp_replace(regexp_extract(source_path, '([^/]*?)(?:\\.[^./]*)?$', 1), "
             "'_(active|sold)', '', 'g'), '_', ' '))")
    + " END)"
)

SNAPSHOT_COLS = ("mls_id, city, sold, sold_date, price, beds, baths, sqft, lot_sqft, year_built, "
                 "days_on_market, hoa_monthly, zip_code, latitude, longitude, url, description, "
                 "exported_at, source_path, line_no")

TYPED_LINES = f"""
typed AS (
  SELECT
    nullif(upper(trim(mls_id)), '') AS mls_id, mls_id AS raw_mls_id,
    {_canonical_city(f"coalesce(city, {_PATH_CITY})")} AS city,
    CASE WHEN list_contains(string_split(header, ','), 'sold')
         THEN coalesce(lower(sold) IN ('true', '1'), false)
         ELSE contains(lower(regexp_extract(source_path, '([^/]*)$', 1)), 'sold') END AS sold,
    coalesce(try_strptime(sold_date, '%B-%d-%Y'), try_strptime(sold_date, '%Y-%m-%d'),
             try_strptime(sold_date, '%m/%d/%Y'))::DATE AS sold_date,
    {_money("price")} AS price,
    {_num("beds")} AS beds,
    {_num("baths")} AS baths,
    {_area("sqft")} AS sqft,
    {_area("lot_size")} AS lot_sqft,
    {_num("year_built")} AS year_built,
    {_num("days_on_market")} AS days_on_market,
    {_num("hoa_month")} AS hoa_monthly,
    zip_code,
    {_num("latitude")} AS latitude,
    {_num("longitude")} AS longitude,
    url,
    remarks AS description,
    exported_at, source_path, line_no, landed_at,
    CASE WHEN coalesce(starts_with(sale_type, 'In accordance'), false) THEN 'disclaimer'
         WHEN overflow IS NOT NULL THEN 'overflow'
         WHEN upper(trim(state)) IS NOT NULL AND upper(trim(state)) <> 'ID' THEN 'out_of_state'
    END AS reason
  FROM listing_exports
)"""

SNAPSHOT = TYPED_LINES + f""",
snapshot_ranked AS (
  SELECT {SNAPSHOT_COLS},
    row_number() OVER (
      PARTITION BY coalesce(mls_id, chr(0) || source_path || chr(0) || CAST(line_no AS VARCHAR))
      ORDER BY ((mls_id IS NULL)::INT + (city IS NULL)::INT + (sold IS NULL)::INT
        + (sold_date IS NULL)::INT + (price IS NULL)::INT + (beds IS NULL)::INT
        + (baths IS NULL)::INT + (sqft IS NULL)::INT + (lot_sqft IS NULL)::INT
        + (year_built IS NULL)::INT + (days_on_market IS NULL)::INT
        + (hoa_monthly IS NULL)::INT + (zip_code IS NULL)::INT + (latitude IS NULL)::INT
        + (longitude IS NULL)::INT + (url IS NULL)::INT + (description IS NULL)::INT
        + (exported_at IS NULL)::INT + (source_path IS NULL)::INT + (line_no IS NULL)::INT),
        exported_at DESC, source_path, line_no) AS rn
  FROM typed WHERE reason IS NULL
),
snapshot AS (SELECT {SNAPSHOT_COLS} FROM snapshot_ranked WHERE rn = 1)"""

PERMITS = f"""
pm_fields AS (
  SELECT file_name, line_no, string_split(line, ',') AS f
  FROM permit_lines WHERE regexp_matches(file_name, '^co.*c\\.txt$')
),
pm_typed AS (
  SELECT file_name, line_no, len(f) AS n, f[1] AS d, {_pad("f[2]", 2)} AS st,
    {_pad("f[3]", 3)} AS county_fips, trim(f[6]) AS county_name,
    try_strptime(f[1] || '01', '%Y%m%d')::DATE AS month,
    coalesce(CASE WHEN regexp_matches(f[7], '^\\s*[+-]?[0-9]+\\s*$')
                  THEN TRY_CAST(trim(f[7]) AS BIGINT) END, 0) AS permits_1unit
  FROM pm_fields
),
permit_monthly AS (
  SELECT file_name, line_no, county_fips, county_name, month, permits_1unit FROM pm_typed
  WHERE n >= 9 AND regexp_matches(d, '^[0-9]{{6}}$') AND month IS NOT NULL AND st = '16'
),
pm_latest AS (SELECT max(month) AS l FROM permit_monthly),
pm_lag AS (
  SELECT county_fips, permits_1unit AS p,
    (year(l) * 12 + month(l)) - (year(month) * 12 + month(month)) AS lag
  FROM permit_monthly, pm_latest
),
pm_recent AS (
  SELECT county_fips,
    sum(CASE WHEN lag BETWEEN 0 AND 11 THEN p ELSE 0 END)::DOUBLE AS a,
    sum(CASE WHEN lag BETWEEN 12 AND 23 THEN p ELSE 0 END)::DOUBLE AS b,
    sum(CASE WHEN lag BETWEEN 0 AND 35 THEN p ELSE 0 END)::DOUBLE AS c,
    sum(CASE WHEN lag BETWEEN 36 AND 47 THEN p ELSE 0 END)::DOUBLE AS d
  FROM pm_lag GROUP BY county_fips
),
pa_rows AS (
  SELECT {_pad("county", 3)} AS county_fips,
    greatest(coalesce(single_family_permits_2012::DOUBLE, 0), 1) AS p12,
    greatest(coalesce(single_family_permits_2000::DOUBLE, 0), 1) AS p00,
    greatest(coalesce(single_family_permits_2022::DOUBLE, 0), 1) AS p22
  FROM permit_annual WHERE stusab = 'ID'
),
pa_trend AS (
  SELECT county_fips, round(pow(first(p22) / first(p12), 1.0 / 10) - 1, 4) AS cagr10,
    round(pow(first(p22) / first(p00), 1.0 / 22) - 1, 4) AS cagr22
  FROM pa_rows GROUP BY county_fips
),
permit_features AS (
  SELECT coalesce(r.county_fips, t.county_fips) AS county_fips,
    coalesce(r.a, 0)::BIGINT AS permits_last12m,
    coalesce(round((r.a - r.b) / greatest(r.b, 1), 4), 0) AS permits_yoy_growth,
    coalesce(round(pow((r.c / 36.0) / greatest(r.d / 12.0, 1.0), 1.0 / 3) - 1, 4), 0)
      AS permits_3yr_cagr,
    coalesce(t.cagr10, 0) AS permits_10yr_cagr,
    coalesce(t.cagr22, 0) AS permits_long_trend
  FROM pm_recent r FULL OUTER JOIN pa_trend t ON r.county_fips = t.county_fips
  WHERE (SELECT count(*) FROM permit_monthly) > 0
)"""

INDEX = """
idx_long AS (
  UNPIVOT (
    SELECT trim(region_name) AS city, COLUMNS('^value_')
    FROM home_value_index WHERE state = 'ID' OR (state IS NULL AND state_name = 'Idaho')
  ) ON COLUMNS('^value_') INTO NAME col VALUE value
),
idx_series AS (
  SELECT city, try_strptime(substr(col, 7), '%Y_%m_%d')::DATE AS date, avg(value) AS value
  FROM idx_long WHERE value IS NOT NULL AND NOT isnan(value)
  GROUP BY 1, 2
),
idx_latest AS (SELECT max(date) AS l FROM idx_series),
idx_targets AS (
  SELECT lag, (l - to_months(lag))::DATE AS target
  FROM idx_latest, (VALUES (0), (3), (6), (12), (36), (60)) AS t(lag)
),
idx_paired AS (
  SELECT s.city, t.lag, t.target, s.date, s.value, date_diff('day', t.target, s.date) AS gap
  FROM idx_series s, idx_targets t
),
idx_nearest AS (
  SELECT city, lag AS lag_months, target AS target_date, date AS obs_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY city, lag ORDER BY abs(gap), gap DESC) AS rn
    FROM idx_paired) WHERE rn = 1
),
idx_pivot AS (
  SELECT city,
    max(CASE WHEN lag_months = 0 THEN value END) AS v0,
    max(CASE WHEN lag_months = 3 THEN value END) AS v3,
    max(CASE WHEN lag_months = 6 THEN value END) AS v6,
    max(CASE WHEN lag_months = 12 THEN value END) AS v12,
    max(CASE WHEN lag_months = 36 THEN value END) AS v36,
    max(CASE WHEN lag_months = 60 THEN value END) AS v60
  FROM idx_nearest GROUP BY city
),
price_index_features AS (
  SELECT city, coalesce(round(v0, 0), 0) AS zhvi_current,
    CASE WHEN v0 <> 0 AND v12 <> 0 THEN round(v0 / v12 - 1, 4) ELSE 0 END AS zhvi_yoy_pct,
    CASE WHEN v0 <> 0 AND v36 <> 0 THEN round(pow(v0 / v36, 1.0 / 3) - 1, 4) ELSE 0 END
      AS zhvi_3yr_cagr,
    CASE WHEN v0 <> 0 AND v60 <> 0 THEN round(pow(v0 / v60, 1.0 / 5) - 1, 4) ELSE 0 END
      AS zhvi_5yr_cagr,
    CASE WHEN v0 <> 0 AND v3 <> 0 AND v6 <> 0 THEN round((v0 / v3 - 1) - (v3 / v6 - 1), 4)
      ELSE 0 END AS zhvi_momentum
  FROM idx_pivot
)"""

INCOME = f"""
inc_long AS (
  UNPIVOT (SELECT COLUMNS('^zcta5_.*_estimate$') FROM zip_income)
  ON COLUMNS(*) INTO NAME col VALUE raw
),
zip_income_table AS (
  SELECT regexp_extract(col, '^zcta5_([0-9]{{5}})_estimate$', 1) AS zip_code,
    {_num("regexp_replace(CAST(raw AS VARCHAR), '[,+]', '', 'g')")} AS median_income
  FROM inc_long
  WHERE regexp_extract(col, '^zcta5_([0-9]{{5}})_estimate$', 1) <> ''
    AND {_num("regexp_replace(CAST(raw AS VARCHAR), '[,+]', '', 'g')")} IS NOT NULL
)"""

FEATURE_COLS = ("feat_home_age, feat_days_since_sale, feat_sqft_per_bed, feat_lot_to_sqft_ratio, "
                "feat_has_hoa, feat_long_on_market, feat_median_income, feat_zhvi_current, "
                "feat_zhvi_yoy_pct, feat_zhvi_3yr_cagr, feat_zhvi_5yr_cagr, feat_zhvi_momentum, "
                "feat_permits_last12m, feat_permits_yoy_growth, feat_permits_3yr_cagr, "
                "feat_permits_10yr_cagr, feat_permits_long_trend")
PREPARED_COLS = SNAPSHOT_COLS + ", " + FEATURE_COLS

PREPARED = SNAPSHOT + "," + PERMITS + "," + INDEX + "," + INCOME + f""",
prep_base AS (
  SELECT * REPLACE (coalesce(hoa_monthly, 0) AS hoa_monthly,
                    coalesce(days_on_market, 0) AS days_on_market)
  FROM snapshot WHERE city IS NULL OR trim(city) NOT IN ('Saltbrush')
),
prep_feat AS (
  SELECT b.*,
    2027.0 - year_built AS feat_home_age,
    coalesce(greatest(date_diff('day', sold_date, DATE '2027-01-01'), 0), 0)::INT
      AS feat_days_since_sale,
    CASE WHEN beds <> 0 THEN sqft / beds END AS feat_sqft_per_bed,
    CASE WHEN sqft <> 0 THEN lot_sqft / sqft END AS feat_lot_to_sqft_ratio,
    (hoa_monthly > 0)::INT AS feat_has_hoa,
    (days_on_market > 60)::INT AS feat_long_on_market,
    coalesce(i.median_income, 0) AS feat_median_income,
    coalesce(z.zhvi_current, 0) AS feat_zhvi_current,
    coalesce(z.zhvi_yoy_pct, 0) AS feat_zhvi_yoy_pct,
    coalesce(z.zhvi_3yr_cagr, 0) AS feat_zhvi_3yr_cagr,
    coalesce(z.zhvi_5yr_cagr, 0) AS feat_zhvi_5yr_cagr,
    coalesce(z.zhvi_momentum, 0) AS feat_zhvi_momentum,
    coalesce(p.permits_last12m, 0)::BIGINT AS feat_permits_last12m,
    coalesce(p.permits_yoy_growth, 0) AS feat_permits_yoy_growth,
    coalesce(p.permits_3yr_cagr, 0) AS feat_permits_3yr_cagr,
    coalesce(p.permits_10yr_cagr, 0) AS feat_permits_10yr_cagr,
    coalesce(p.permits_long_trend, 0) AS feat_permits_long_trend
  FROM prep_base b
  LEFT JOIN price_index_features z ON b.city = z.city
  LEFT JOIN city_counties cc ON lower(trim(b.city)) = cc.city
  LEFT JOIN permit_features p ON cc.county_fips = p.county_fips
  LEFT JOIN zip_income_table i ON substr(b.zip_code, 1, 5) = i.zip_code
),
prep_bounded AS (
  SELECT * FROM prep_feat WHERE price IS NOT NULL AND price > 50000 AND price < 5000000
),
prep_trim AS (
  SELECT quantile_cont(price, 0.01) AS lo, quantile_cont(price, 0.99) AS hi FROM prep_bounded
),
prepared AS (
  SELECT {PREPARED_COLS} FROM prep_bounded, prep_trim WHERE price BETWEEN lo AND hi
)"""

TARGET_CITIES = ("'Juniper Flats', 'Cedar Hollow', 'Alder Springs', 'Harlow Bench', "
                 "'Pinecrest Ridge', 'Copper Mesa', 'Larkfield', 'Bristlecone', 'Tamsin'")

BUYER_CRITERIA_PREDICATE = f"""
  coalesce(price <= 800000, false) AND coalesce(beds >= 3, false)
  AND coalesce(baths >= 2, false) AND coalesce(sqft >= 1600, false)
  AND (lot_sqft IS NULL OR lot_sqft >= 5000) AND (year_built IS NULL OR year_built >= 1992)
  AND coalesce(city IN ({TARGET_CITIES}), false) AND NOT sold"""

BASELINE = PREPARED + """,
fit_rows AS (SELECT * FROM prepared WHERE sold AND sqft IS NOT NULL AND beds IS NOT NULL),
fit_moments AS (
  SELECT count(*) AS n, avg(sqft) AS ms, avg(beds) AS mk, avg(ln(price)) AS my,
    var_pop(sqft) AS vss, var_pop(beds) AS vkk, covar_pop(sqft, beds) AS csk,
    covar_pop(sqft, ln(price)) AS csy, covar_pop(beds, ln(price)) AS cky
  FROM fit_rows
),
coef AS (
  SELECT n,
    my - ((csy * vkk - cky * csk) / (vss * vkk - csk * csk)) * ms
       - ((cky * vss - csy * csk) / (vss * vkk - csk * csk)) * mk AS a,
    (csy * vkk - cky * csk) / (vss * vkk - csk * csk) AS b,
    (cky * vss - csy * csk) / (vss * vkk - csk * csk) AS c
  FROM fit_moments
),
res AS (
  SELECT f.*, exp(a + b * sqft + c * beds) AS pred,
    exp(a + b * sqft + c * beds) - price AS residual,
    100 * (exp(a + b * sqft + c * beds) - price) / price AS pct_error
  FROM fit_rows f, coef
),
pop AS (
  SELECT p.*, CASE WHEN sqft IS NOT NULL AND beds IS NOT NULL
                   THEN exp(a + b * sqft + c * beds) END AS pred
  FROM prepared p, coef WHERE NOT sold AND city IN (""" + TARGET_CITIES + """)
)"""


def scored_population(source: str) -> str:
    """CTEs scoring the rows of ``source`` (which carry ``pred``) into ``scored``."""
    return f""",
norm_stats AS (
  SELECT count(CASE WHEN price > 0 AND pred > 0 AND isfinite(price) AND isfinite(pred)
                    THEN 1 END) AS nr,
    quantile_cont(CASE WHEN price > 0 AND pred > 0 AND isfinite(price) AND isfinite(pred)
                       THEN price / pred END, 0.5) AS mr
  FROM {source}
),
normalized AS (
  SELECT s.*, pred * CASE WHEN nr >= 10 THEN mr ELSE 1 END AS predicted_price
  FROM {source} s, norm_stats
),
gapped AS (
  SELECT *, CASE WHEN abs(predicted_price - price) <= 1e-12 * abs(price) THEN 0.0
                 ELSE predicted_price - price END AS gap
  FROM normalized
),
valued AS (
  SELECT *, 100.0 * gap / predicted_price AS pct_below_market,
    (100.0 * gap / predicted_price) / 100.0 AS value_score,
    sqft / price AS sqft_per_dollar, (beds + baths) / price * 100000.0 AS rooms_per_100k,
    CASE WHEN predicted_price IS NOT NULL AND price IS NOT NULL THEN
      greatest(least((100.0 * gap / predicted_price) / 100.0, 0.5), -0.5)
    END AS v_clip
  FROM gapped
),
mm AS (
  SELECT min(v_clip) AS v_lo, max(v_clip) AS v_hi, min(sqft_per_dollar) AS s_lo,
    max(sqft_per_dollar) AS s_hi, min(rooms_per_100k) AS r_lo, max(rooms_per_100k) AS r_hi
  FROM valued
),
scored AS (
  SELECT v.*, CASE WHEN value_score IS NOT NULL AND sqft_per_dollar IS NOT NULL
                    AND rooms_per_100k IS NOT NULL THEN
      0.60 * CASE WHEN v_hi = v_lo THEN 0 ELSE (v_clip - v_lo) / (v_hi - v_lo) END
    + 0.25 * CASE WHEN s_hi = s_lo THEN 0 ELSE (sqft_per_dollar - s_lo) / (s_hi - s_lo) END
    + 0.15 * CASE WHEN r_hi = r_lo THEN 0 ELSE (rooms_per_100k - r_lo) / (r_hi - r_lo) END
    END AS composite_score
  FROM valued v, mm
)"""


SCORED = BASELINE + scored_population("pop")


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip().lstrip(",") + "\n" + body


# ------------------------------------------------------------------ listings

LISTING_SNAPSHOT = _with(SNAPSHOT, f"SELECT {SNAPSHOT_COLS} FROM snapshot")

EXPORT_LINE_VALIDATION = _with(TYPED_LINES, """
SELECT source_path, line_no, raw_mls_id AS mls_id, reason FROM typed WHERE reason IS NOT NULL""")

CITY_NAME_AUDIT = f"""
WITH per_raw AS (
  SELECT city AS raw_city, count(*) AS n_lines, {_canonical_city("city")} AS canonical_city
  FROM listing_exports WHERE city IS NOT NULL GROUP BY city
)
SELECT raw_city, canonical_city, n_lines,
  count(*) OVER (PARTITION BY canonical_city) AS n_raw_for_canonical
FROM per_raw"""

DEDUP_BY_ADDRESS = f"""
WITH keyed AS (
  SELECT coalesce(trim(address), trim(location)) AS place, {_money("price")} AS price,
    {_num("beds")} AS beds, exported_at, source_path, line_no
  FROM listing_exports
  WHERE NOT coalesce(starts_with(sale_type, 'In accordance'), false)
    AND coalesce(trim(mls_id) = '', true)
)
SELECT place, price, beds,
  arg_min(source_path, (exported_at, source_path, line_no)) AS source_path,
  arg_min(line_no, (exported_at, source_path, line_no)) AS line_no,
  count(*) AS n_lines
FROM keyed GROUP BY place, price, beds"""

CURRENT_INVENTORY = """
WITH regular AS (
  SELECT *, regexp_extract(source_path, '([^/]*)$', 1) AS file
  FROM listing_exports WHERE NOT regexp_matches(source_path, '(^|/)manual/')
),
newest AS (
  SELECT arg_max(source_path, (exported_at, landed_at, source_path)) AS source_path
  FROM regular GROUP BY file
)
SELECT DISTINCT source_path, line_no, nullif(upper(trim(mls_id)), '') AS mls_id,
  ends_with(file, '_sold.csv') AS sold, exported_at
FROM regular WHERE source_path IN (SELECT source_path FROM newest)
  AND NOT coalesce(starts_with(sale_type, 'In accordance'), false)"""

# ------------------------------------------------------------------ regional

PERMIT_MONTHLY_SERIES = _with(PERMITS, "SELECT * FROM permit_monthly")
PERMIT_FEATURES = _with(PERMITS, "SELECT * FROM permit_features")
INDEX_NEAREST_ASOF = _with(INDEX, "SELECT * FROM idx_nearest")
PRICE_INDEX_FEATURES = _with(INDEX, "SELECT * FROM price_index_features")
ZIP_INCOME_TABLE = _with(INCOME, "SELECT * FROM zip_income_table")

LATEST_MORTGAGE_RATE = f"""
WITH parsed AS (
  SELECT observation_date, {_num("mortgage30us")} AS rate FROM mortgage_rates
  WHERE {_num("mortgage30us")} IS NOT NULL AND observation_date IS NOT NULL
),
latest AS (SELECT max(observation_date) AS d FROM parsed)
SELECT coalesce((SELECT avg(rate) FROM parsed, latest WHERE observation_date = d), 6.5)
         AS rate_pct,
       (SELECT d FROM latest)::DATE AS as_of_date"""

TOP_INCOME_ZIPS = _with(INCOME, """
SELECT rank, zip_code, median_income, n_remaining FROM (
  SELECT (row_number() OVER (ORDER BY median_income DESC, zip_code))::INT AS rank, zip_code,
    median_income, greatest(count(*) OVER () - 15, 0)::BIGINT AS n_remaining
  FROM zip_income_table
) WHERE rank <= 15""")

REGIONAL_SUMMARY = _with(PERMITS + "," + INDEX, """
SELECT 'county' AS kind, p.county_fips AS region,
  coalesce((SELECT min(county_name) FROM city_counties c WHERE c.county_fips = p.county_fips),
           'FIPS ' || p.county_fips) AS name, metric, value
FROM (UNPIVOT (SELECT county_fips, permits_last12m::DOUBLE AS permits_last12m,
                      permits_yoy_growth, permits_3yr_cagr, permits_10yr_cagr, permits_long_trend
               FROM permit_features)
      ON permits_last12m, permits_yoy_growth, permits_3yr_cagr, permits_10yr_cagr,
         permits_long_trend INTO NAME metric VALUE value) p
UNION ALL
SELECT 'city', city, city, metric, value
FROM (UNPIVOT price_index_features ON zhvi_current, zhvi_yoy_pct, zhvi_3yr_cagr, zhvi_5yr_cagr,
      zhvi_momentum INTO NAME metric VALUE value)""")

# ------------------------------------------------------------------ prepared

PREPARE_LISTINGS = _with(PREPARED, "SELECT * FROM prepared")
BUYER_CRITERIA = _with(PREPARED, f"SELECT * FROM prepared WHERE {BUYER_CRITERIA_PREDICATE}")

CRITERIA_FUNNEL = _with(PREPARED, f"""
, flags AS (
  SELECT coalesce(price <= 800000, false) AS t1, coalesce(beds >= 3, false) AS t2,
    coalesce(baths >= 2, false) AS t3, coalesce(sqft >= 1600, false) AS t4,
    (lot_sqft IS NULL OR lot_sqft >= 5000) AS t5, (year_built IS NULL OR year_built >= 1992) AS t6,
    coalesce(city IN ({TARGET_CITIES}), false) AS t7, NOT sold AS t8
  FROM prepared
),
counts AS (
  SELECT count(*) AS r0, count_if(t1) AS r1, count_if(t1 AND t2) AS r2,
    count_if(t1 AND t2 AND t3) AS r3, count_if(t1 AND t2 AND t3 AND t4) AS r4,
    count_if(t1 AND t2 AND t3 AND t4 AND t5) AS r5,
    count_if(t1 AND t2 AND t3 AND t4 AND t5 AND t6) AS r6,
    count_if(t1 AND t2 AND t3 AND t4 AND t5 AND t6 AND t7) AS r7,
    count_if(t1 AND t2 AND t3 AND t4 AND t5 AND t6 AND t7 AND t8) AS r8
  FROM flags
)
SELECT step::INT AS step, test, removed::BIGINT AS removed, remaining::BIGINT AS remaining FROM (
  SELECT 1 AS step, 'max_price' AS test, r0 - r1 AS removed, r1 AS remaining FROM counts
  UNION ALL SELECT 2, 'min_beds', r1 - r2, r2 FROM counts
  UNION ALL SELECT 3, 'min_baths', r2 - r3, r3 FROM counts
  UNION ALL SELECT 4, 'min_sqft', r3 - r4, r4 FROM counts
  UNION ALL SELECT 5, 'min_lot_sqft', r4 - r5, r5 FROM counts
  UNION ALL SELECT 6, 'min_year_built', r5 - r6, r6 FROM counts
  UNION ALL SELECT 7, 'target_cities', r6 - r7, r7 FROM counts
  UNION ALL SELECT 8, 'active', r7 - r8, r8 FROM counts)""")

EXPLORE_FILTER_PREDICATE = """
  NOT sold AND coalesce(price BETWEEN 200000 AND 900000 AND beds >= 3 AND baths >= 2
                        AND sqft >= 1500 AND 2027.0 - year_built <= 40, false)"""
EXPLORE_FILTER = _with(PREPARED, f"SELECT * FROM prepared WHERE {EXPLORE_FILTER_PREDICATE}")

# ------------------------------------------------------------------ baseline valuation

SMEARING_FACTOR = _with(BASELINE, """
SELECT (SELECT avg(exp(ln(price) - ln(pred))) FROM res) AS smearing, n::BIGINT AS n, a, b, c
FROM coef""")

CALIBRATION_FACTORS = _with(BASELINE, """
, ratios AS (SELECT city, price / pred AS ratio FROM res WHERE pred IS NOT NULL)
SELECT 'overall' AS level, NULL::VARCHAR AS city, quantile_cont(ratio, 0.5) AS factor,
  count(*)::BIGINT AS n, abs(quantile_cont(ratio, 0.5) - 1) > 0.03 AS off FROM ratios
UNION ALL
SELECT 'city', city, quantile_cont(ratio, 0.5), count(*)::BIGINT,
  abs(quantile_cont(ratio, 0.5) - 1) > 0.03
FROM ratios WHERE city IS NOT NULL GROUP BY city HAVING count(*) >= 5""")

RESIDUALS = _with(BASELINE, "SELECT source_path, line_no, price, pred, residual, pct_error FROM res")

RESIDUAL_SUMMARY = _with(BASELINE, """
SELECT count(*)::BIGINT AS n, avg(residual) AS mean_residual,
  quantile_cont(residual, 0.5) AS median_residual,
  quantile_cont(abs(residual), 0.5) AS median_abs_residual,
  avg(pct_error) AS mean_pct_error, quantile_cont(pct_error, 0.5) AS median_pct_error,
  quantile_cont(abs(pct_error), 0.5) AS median_abs_pct_error
FROM res""")

REGRESSION_METRICS = _with(BASELINE, """
SELECT count(*)::BIGINT AS n, sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae,
  1 - avg(residual * residual) / var_pop(price) AS r2, avg(abs(pct_error)) AS mape,
  100.0 * count_if(abs(pct_error) <= 10) / count(*) AS within_10,
  100.0 * count_if(abs(pct_error) <= 20) / count(*) AS within_20,
  100.0 * count_if(abs(pct_error) <= 30) / count(*) AS within_30
FROM res""")

RESIDUAL_TREND = _with(BASELINE, """
, edges AS (
  SELECT list_sort(list_distinct(quantile_cont(pred, [0.05, 0.10625, 0.1625, 0.21875, 0.275,
    0.33125, 0.3875, 0.44375, 0.5, 0.55625, 0.6125, 0.66875, 0.725, 0.78125, 0.8375, 0.89375,
    0.95]))) AS e FROM res
),
bins AS (
  SELECT k AS bin, e[k] AS lo, e[k + 1] AS hi FROM edges, range(1, len(e)) AS t(k)
)
SELECT bin::INT AS bin, lo, hi, count(*)::BIGINT AS n, avg(pred) AS mean_pred,
  avg(residual) AS mean_residual
FROM bins JOIN res ON pred BETWEEN lo AND hi
GROUP BY bin, lo, hi HAVING count(*) >= 5""")

TIER_ACCURACY = _with(BASELINE, """
, edges AS (
  SELECT quantile_cont(price, [0.2, 0.4, 0.6, 0.8]) AS e, min(price) AS mn, max(price) AS mx
  FROM res
),
tiered AS (
  SELECT r.*, 1 + len(list_filter(e, lambda x: x < price)) AS tier FROM res r, edges
),
per AS (
  SELECT tier, count(*) AS n, avg(abs(pct_error)) AS mape,
    100.0 * count_if(abs(pct_error) <= 10) / count(*) AS w10,
    100.0 * count_if(abs(pct_error) <= 20) / count(*) AS w20
  FROM tiered GROUP BY tier
),
bounds AS (
  SELECT t.tier, ([mn] || e || [mx])[t.tier] AS lo, ([mn] || e || [mx])[t.tier + 1] AS hi
  FROM edges, range(1, 6) AS t(tier)
)
SELECT b.tier::INT AS tier, lo, hi, coalesce(n, 0)::BIGINT AS n, coalesce(mape, 0) AS mape,
  coalesce(w10, 0) AS within_10, coalesce(w20, 0) AS within_20
FROM bounds b LEFT JOIN per p ON b.tier = p.tier""")

SPATIAL_RESIDUALS = _with(BASELINE, """
, kept AS (
  SELECT * FROM res WHERE isfinite(latitude) AND isfinite(longitude)
    AND latitude <> 0 AND longitude <> 0
),
stats AS (SELECT count(*) AS n, quantile_cont(abs(residual), 0.9) AS p90_abs FROM kept)
SELECT source_path, line_no, latitude, longitude, residual, p90_abs
FROM kept, stats WHERE n >= 10""")

CITY_BIAS = _with(BASELINE, """
SELECT city, count(*)::BIGINT AS n, quantile_cont(price, 0.5) AS median_actual,
  quantile_cont(pred, 0.5) AS median_predicted
FROM res WHERE city IS NOT NULL GROUP BY city HAVING count(*) >= 3""")


def _box(source: str, value: str, min_rows: int) -> str:
    return f"""
, box_q AS (
  SELECT city, count(*) AS n, quantile_cont({value}, 0.25) AS q1,
    quantile_cont({value}, 0.5) AS median, quantile_cont({value}, 0.75) AS q3
  FROM {source} WHERE city IS NOT NULL AND {value} IS NOT NULL
  GROUP BY city HAVING count(*) >= {min_rows}
)
SELECT q.city, q.n::BIGINT AS n, q1, median, q3,
  min(CASE WHEN {value} >= q1 - 1.5 * (q3 - q1) THEN {value} END) AS whisker_lo,
  max(CASE WHEN {value} <= q3 + 1.5 * (q3 - q1) THEN {value} END) AS whisker_hi,
  count_if({value} < q1 - 1.5 * (q3 - q1) OR {value} > q3 + 1.5 * (q3 - q1))::BIGINT
    AS n_outliers
FROM box_q q JOIN {source} s ON s.city = q.city AND s.{value} IS NOT NULL
GROUP BY q.city, q.n, q1, median, q3"""


BOX_STATS = _with(BASELINE, _box("res", "residual", 3))

RESIDUAL_NORMALITY = _with(BASELINE, """
, m AS (SELECT avg(residual) AS mu FROM res),
mom AS (
  SELECT count(*) AS n, avg(pow(residual - mu, 2)) AS m2, avg(pow(residual - mu, 3)) AS m3,
    avg(pow(residual - mu, 4)) AS m4 FROM res, m
),
jbs AS (
  SELECT n, m3 / pow(m2, 1.5) AS skewness, m4 / (m2 * m2) - 3 AS kurtosis FROM mom
)
SELECT n::BIGINT AS n, skewness, kurtosis,
  n / 6.0 * (skewness * skewness + kurtosis * kurtosis / 4.0) AS jb,
  exp(-(n / 6.0 * (skewness * skewness + kurtosis * kurtosis / 4.0)) / 2) AS p_value,
  exp(-(n / 6.0 * (skewness * skewness + kurtosis * kurtosis / 4.0)) / 2) > 0.05 AS normal
FROM jbs""")

# ------------------------------------------------------------------ scoring

MARKET_NORMALIZE = _with(SCORED, "SELECT source_path, line_no, pred, predicted_price FROM normalized")

LOW_CONFIDENCE_FLAGS = _with(PREPARED, f"""
, pop AS (SELECT * FROM prepared WHERE NOT sold AND city IN ({TARGET_CITIES})),
q AS (
  SELECT quantile_cont(sqft, 0.05) AS s5, quantile_cont(sqft, 0.95) AS s95,
    quantile_cont(price, 0.05) AS p5, quantile_cont(price, 0.95) AS p95,
    quantile_cont(lot_sqft, 0.05) AS l5, quantile_cont(lot_sqft, 0.95) AS l95 FROM pop
),
f AS (
  SELECT source_path, line_no,
    coalesce(sqft < s5 - 1.5 * (s95 - s5) OR sqft > s95 + 1.5 * (s95 - s5), false) AS fs,
    coalesce(price < p5 - 1.5 * (p95 - p5) OR price > p95 + 1.5 * (p95 - p5), false) AS fp,
    coalesce(lot_sqft < l5 - 1.5 * (l95 - l5) OR lot_sqft > l95 + 1.5 * (l95 - l5), false) AS fl
  FROM pop, q
)
SELECT source_path, line_no, fs OR fp OR fl AS low_confidence,
  concat_ws('; ', CASE WHEN fs THEN 'sqft out-of-range' END,
            CASE WHEN fp THEN 'price out-of-range' END,
            CASE WHEN fl THEN 'lot size out-of-range' END) AS confidence_reason
FROM f""")

COMPOSITE_SCORE = _with(SCORED, """
SELECT source_path, line_no, predicted_price, pct_below_market, value_score, sqft_per_dollar,
  rooms_per_100k, composite_score FROM scored""")

TOP_DEALS = _with(SCORED, f"""
, matches AS (SELECT * FROM scored WHERE {BUYER_CRITERIA_PREDICATE}),
any_q AS (SELECT count_if(value_score >= 0.05) > 0 AS q FROM matches),
pool AS (SELECT m.* FROM matches m, any_q WHERE NOT q OR value_score >= 0.05)
SELECT rank, source_path, line_no, mls_id, city, price, predicted_price, value_score,
  composite_score FROM (
  SELECT *, (row_number() OVER (ORDER BY composite_score DESC NULLS LAST, source_path,
                                line_no))::INT AS rank
  FROM pool) WHERE rank <= 15""")

RANKED_LISTINGS = _with(SCORED, """
SELECT row_number() OVER (ORDER BY composite_score DESC NULLS LAST, source_path, line_no)
    AS rank,
  source_path, line_no, CASE WHEN sqft > 0 THEN price / sqft END AS price_per_sqft,
  predicted_price - price AS savings,
  CASE WHEN pct_below_market >= 10 THEN 'high' WHEN pct_below_market >= 5 THEN 'medium'
       WHEN pct_below_market > 0 THEN 'low' ELSE 'none' END AS band
FROM scored""")

SCORE_SUMMARY = _with(SCORED, """
SELECT count(*)::BIGINT AS n, quantile_cont(predicted_price, 0.5) AS median_predicted,
  quantile_cont(price, 0.5) AS median_price, quantile_cont(pct_below_market, 0.5)
    AS median_pct_below,
  count_if(value_score > 0)::BIGINT AS n_below,
  count_if(value_score > 0)::DOUBLE / count(*) AS share_below,
  count_if(value_score >= 0.05)::BIGINT AS n_ge_5, count_if(value_score >= 0.10)::BIGINT
    AS n_ge_10
FROM scored""")

EXPLORE_SCORED = _with(BASELINE + f"""
, explored AS (
  SELECT p.*, CASE WHEN sqft IS NOT NULL AND beds IS NOT NULL
                   THEN exp(a + b * sqft + c * beds) END AS pred
  FROM prepared p, coef WHERE {EXPLORE_FILTER_PREDICATE}
)""" + scored_population("explored"), """
SELECT source_path, line_no, mls_id, city, price, predicted_price, pct_below_market, value_score,
  composite_score,
  (row_number() OVER (ORDER BY composite_score DESC NULLS LAST, source_path, line_no))::INT
    AS rank
FROM scored""")

ADU_STRUCTURAL_SCORE = _with(SNAPSHOT, """
SELECT source_path, line_no,
  CASE WHEN beds IS NULL OR baths IS NULL THEN 0.0 ELSE least(
      CASE WHEN beds + baths >= 16 THEN 0.45 WHEN beds + baths >= 14 THEN 0.30
           WHEN beds + baths >= 12 THEN 0.15 ELSE 0.0 END
    + CASE WHEN beds > 0 THEN
          CASE WHEN baths - (1 + (beds - 1) / 2) >= 2 THEN 0.20
               WHEN baths - (1 + (beds - 1) / 2) >= 1 THEN 0.10 ELSE 0.0 END
        + CASE WHEN baths >= beds THEN 0.10 ELSE 0.0 END
      ELSE 0.0 END
    + CASE WHEN beds >= 7 AND baths >= 5 THEN 0.10 ELSE 0.0 END
    + coalesce(CASE WHEN sqft >= 5000 AND beds >= 8 THEN 0.15
                    WHEN sqft >= 4500 AND beds >= 7 THEN 0.10 ELSE 0.0 END, 0.0), 1.0) END
    AS adu_structural_score
FROM snapshot""")

# ------------------------------------------------------------------ market statistics

_PROFILE = ["price", "beds", "baths", "sqft", "lot_sqft", "year_built", "days_on_market",
            "hoa_monthly"]


def _profile_select(col: str, city: str, source: str, group: str = "") -> str:
    return (f"SELECT '{col}' AS column_name, {city} AS city, count({col})::BIGINT AS count, "
            f"avg({col}) AS mean, stddev_samp({col}) AS stddev, min({col}) AS min, "
            f"quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.5) AS median, "
            f"quantile_cont({col}, 0.75) AS q3, max({col}) AS max FROM {source} {group}")


COLUMN_PROFILE = _with(PREPARED, "\nUNION ALL\n".join(
    [_profile_select(c, "NULL::VARCHAR", "prepared") for c in _PROFILE]
    + [_profile_select("price", "city", "prepared", "WHERE city IS NOT NULL GROUP BY city")]))

MISSING_RATES = _with(SNAPSHOT, "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 100.0 * count_if({c} IS NULL) / count(*) AS pct_null "
    f"FROM snapshot" for c in ["price", "beds", "baths", "sqft", "lot_sqft", "year_built",
                               "days_on_market", "hoa_monthly", "latitude", "longitude"]))

MARKET_OVERVIEW = _with(PREPARED, """
, base AS (SELECT *, CASE WHEN sqft > 0 THEN price / sqft END AS ppsf FROM prepared)
SELECT 'overall' AS level, NULL::VARCHAR AS city, count(*)::BIGINT AS n,
  quantile_cont(price, 0.5) AS median_price, quantile_cont(ppsf, 0.5) AS median_price_per_sqft,
  quantile_cont(sqft, 0.5) AS median_sqft, quantile_cont(days_on_market, 0.5)
    AS median_days_on_market,
  NULL::DOUBLE AS median_beds, NULL::DOUBLE AS median_baths, NULL::DOUBLE AS median_year_built
FROM base
UNION ALL
SELECT 'city', city, count(*), quantile_cont(price, 0.5), quantile_cont(ppsf, 0.5),
  quantile_cont(sqft, 0.5), quantile_cont(days_on_market, 0.5), quantile_cont(beds, 0.5),
  quantile_cont(baths, 0.5), quantile_cont(year_built, 0.5)
FROM base WHERE city IS NOT NULL GROUP BY city""")

PRICE_PER_SQFT_BY_CITY = _with(PREPARED, """
, per AS (
  SELECT city, quantile_cont(price / sqft, 0.5) AS median_ppsf, avg(price / sqft) AS mean_ppsf,
    count(*)::BIGINT AS n
  FROM prepared WHERE city IS NOT NULL AND sqft > 0 GROUP BY city
)
SELECT (row_number() OVER (ORDER BY median_ppsf DESC, city))::INT AS rank, city, median_ppsf,
  mean_ppsf, n FROM per""")

PRICE_HISTOGRAM = _with(PREPARED, """
, rng AS (SELECT min(price) AS lo, max(price) AS hi FROM prepared WHERE price IS NOT NULL),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1
              ELSE least(floor((price - lo) / ((hi - lo) / 40)) + 1, 40) END::INT AS bin
  FROM prepared, rng WHERE price IS NOT NULL
),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin)
SELECT b.bin::INT AS bin, lo + (b.bin - 1) * ((hi - lo) / 40) AS lo,
  CASE WHEN b.bin = 40 THEN hi ELSE lo + b.bin * ((hi - lo) / 40) END AS hi,
  coalesce(c, 0)::BIGINT AS count
FROM rng, range(1, 41) AS b(bin) LEFT JOIN counts c ON c.bin = b.bin""")

PRICE_CORRELATIONS = _with(PREPARED, "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name,
  CASE WHEN count(*) >= 2 AND var_pop({c}) > 0 AND var_pop(price) > 0
       THEN covar_pop({c}, price) / sqrt(var_pop({c}) * var_pop(price)) END AS correlation,
  count(*)::BIGINT AS n
FROM prepared WHERE {c} IS NOT NULL AND price IS NOT NULL"""
    for c in ["beds", "baths", "sqft", "lot_sqft", "year_built", "days_on_market", "hoa_monthly",
              "feat_home_age", "feat_sqft_per_bed"]))

SQFT_TREND = _with(PREPARED, """
, rows AS (SELECT * FROM prepared WHERE price IS NOT NULL AND sqft IS NOT NULL)
SELECT 'overall' AS level, NULL::VARCHAR AS city,
  CASE WHEN count(*) >= 2 AND var_pop(sqft) > 0 THEN covar_pop(sqft, price) / var_pop(sqft) END
    AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(sqft) > 0
       THEN avg(price) - covar_pop(sqft, price) / var_pop(sqft) * avg(sqft) END AS intercept,
  count(*)::BIGINT AS n
FROM rows
UNION ALL
SELECT 'city', city,
  CASE WHEN count(*) >= 2 AND var_pop(sqft) > 0 THEN covar_pop(sqft, price) / var_pop(sqft) END,
  CASE WHEN count(*) >= 2 AND var_pop(sqft) > 0
       THEN avg(price) - covar_pop(sqft, price) / var_pop(sqft) * avg(sqft) END,
  count(*)::BIGINT
FROM rows WHERE city IS NOT NULL GROUP BY city""")

PRICE_BY_VINTAGE = _with(PREPARED, """
SELECT lo::INT AS lo, (lo + 5)::INT AS hi, count(*)::BIGINT AS n,
  quantile_cont(price, 0.5) AS median_price
FROM (SELECT *, 1980 + (ceil((year_built - 1980) / 5) - 1) * 5 AS lo FROM prepared
      WHERE year_built > 1980 AND year_built <= 2025)
GROUP BY lo""")

GEO_POINTS = _with(PREPARED, """
, kept AS (SELECT * FROM prepared
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND price IS NOT NULL)
SELECT source_path, line_no, latitude, longitude, price,
  (SELECT avg(latitude) FROM kept) AS center_lat, (SELECT avg(longitude) FROM kept) AS center_lon
FROM kept""")

PRICE_BOX_BY_CITY = _with(PREPARED, _box("prepared", "price", 1))

CITY_MARKET_REPORT = _with(PREPARED, """
SELECT city, count(*)::BIGINT AS n, count_if(NOT sold)::BIGINT AS n_active,
  quantile_cont(price, 0.5) AS median_price,
  quantile_cont(CASE WHEN sqft > 0 THEN price / sqft END, 0.5) AS median_price_per_sqft,
  max(feat_zhvi_yoy_pct) AS zhvi_yoy_pct, max(feat_permits_last12m)::BIGINT AS permits_last12m
FROM prepared WHERE city IS NOT NULL GROUP BY city""")

# ------------------------------------------------------------------ freshness

_VISIBLE = "(SELECT * FROM source_files WHERE modified_at <= TIMESTAMP '2027-01-01 00:00:00')"
_PERMIT_MONTH = ("try_strptime('20' || regexp_extract(path, '(?:^|/)co([0-9]{2})([0-9]{2})c\\.txt$', 1)"
                 " || regexp_extract(path, '(?:^|/)co([0-9]{2})([0-9]{2})c\\.txt$', 2) || '01', "
                 "'%Y%m%d')::DATE")

FRESHNESS = f"""
listings_src AS (
  SELECT arg_max(path, modified_at) AS latest, max(modified_at) AS ref FROM {_VISIBLE}
  WHERE source = 'listings' AND path <> 'exports/all_listings_raw.csv'
),
permits_src AS (
  SELECT strftime(last_day(max({_PERMIT_MONTH})), '%Y-%m-%d') AS latest,
    last_day(max({_PERMIT_MONTH}))::TIMESTAMP AS ref
  FROM {_VISIBLE} WHERE source = 'permits'
),
idx_cols AS (
  UNPIVOT (SELECT COLUMNS('^value_') FROM home_value_index) ON COLUMNS(*)
  INTO NAME col VALUE v
),
index_src AS (
  SELECT strftime(max(try_strptime(substr(col, 7), '%Y_%m_%d')), '%Y-%m-%d') AS latest,
    max(try_strptime(substr(col, 7), '%Y_%m_%d'))::TIMESTAMP AS ref
  FROM idx_cols WHERE v IS NOT NULL
),
income_src AS (
  SELECT arg_max(path, modified_at) AS latest, max(modified_at) AS ref FROM {_VISIBLE}
  WHERE source = 'income' AND ends_with(path, '.csv')
),
audit AS (
  SELECT source, latest,
    CASE WHEN ref IS NOT NULL THEN floor(epoch(TIMESTAMP '2027-01-01 00:00:00' - ref) / 86400)
      END::INT AS age_days,
    limit_days::INT AS limit_days, ref
  FROM (SELECT 'listings' AS source, latest, ref, 1 AS limit_days FROM listings_src
        UNION ALL SELECT 'permits', latest, ref, 45 FROM permits_src
        UNION ALL SELECT 'price_index', latest, ref, 45 FROM index_src
        UNION ALL SELECT 'income', latest, ref, 400 FROM income_src)
)"""

SOURCE_FRESHNESS_AUDIT = _with(FRESHNESS, """
SELECT source, latest, age_days, limit_days, coalesce(age_days > limit_days, true) AS is_stale
FROM audit""")

STALE_SOURCES = _with(FRESHNESS, """
SELECT source, latest, age_days, limit_days FROM audit
WHERE coalesce(age_days > limit_days, true)""")

FEED_DUE_PERIODS = f"""
WITH held AS (
  SELECT max({_PERMIT_MONTH}) AS latest FROM {_VISIBLE} WHERE source = 'permits'
),
permit_due AS (
  SELECT strftime(CASE WHEN latest IS NOT NULL THEN latest + to_months(k)
                       ELSE DATE '2027-01-01' + to_months(k - 4) END, '%Y-%m') AS period
  FROM held, range(1, 4) AS t(k)
  UNION ALL
  SELECT strftime(DATE '2027-01-01', '%Y-%m') FROM held WHERE latest IS NULL
),
income_held AS (
  SELECT max(TRY_CAST(y AS INT)) AS y FROM (
    SELECT unnest(regexp_extract_all(regexp_extract(path, '([^/]*)$', 1), '([0-9]{{4}})', 1)) AS y
    FROM {_VISIBLE} WHERE source = 'income' AND ends_with(path, '.csv'))
)
SELECT 'permits' AS source, period FROM permit_due
UNION ALL
SELECT 'income', '2025' FROM income_held WHERE y IS NULL OR y < 2025"""


MARKET_ACTIVITY = _with(SNAPSHOT, """
, seen AS (
  SELECT mls_id, coalesce(min(sold_date) FILTER (WHERE sold), min(exported_at::DATE) FILTER (WHERE sold)) AS sale,
    min(exported_at::DATE) FILTER (WHERE NOT sold) AS offered, max(exported_at::DATE) AS last_seen
  FROM typed WHERE reason IS NULL AND mls_id IS NOT NULL GROUP BY mls_id
),
spans AS (
  SELECT city, sale, CASE WHEN sale IS NULL OR offered <= sale THEN offered END AS listed,
    coalesce(sale, last_seen) AS ended
  FROM seen JOIN snapshot USING (mls_id)
),
months AS (
  SELECT unnest(generate_series(date_trunc('month', least(min(listed), min(sale))), max(ended),
                                INTERVAL 1 MONTH))::DATE AS month FROM spans
),
counted AS (
  SELECT city, month, count(*) FILTER (WHERE date_trunc('month', listed) = month) AS new_listings,
    count(*) FILTER (WHERE date_trunc('month', sale) = month) AS sales,
    count(*) FILTER (WHERE listed <= last_day(month) AND ended >= month) AS for_sale,
    quantile_cont(date_diff('day', listed, sale), 0.5) FILTER (WHERE date_trunc('month', sale) = month)
      AS median_days_to_sell
  FROM spans, months GROUP BY city, month
)
SELECT city, month, new_listings, sales, for_sale,
  CASE WHEN sales > 0 THEN for_sale / sales END AS months_of_supply, median_days_to_sell
FROM counted WHERE new_listings > 0 OR sales > 0 OR for_sale > 0""")

# Each sale less the mean of its city and quarter: what is left fits the two slopes.
CITY_PRICE_INDEX = _with(PREPARED, """
, sales AS (
  SELECT city, date_trunc('quarter', sold_date)::DATE AS quarter, ln(price) AS p, ln(sqft) AS s, beds AS b
  FROM prepared WHERE sold AND sqft > 0 AND beds IS NOT NULL AND city IS NOT NULL AND sold_date IS NOT NULL
),
within AS (
  SELECT p - avg(p) OVER w AS p, s - avg(s) OVER w AS s, b - avg(b) OVER w AS b
  FROM sales WINDOW w AS (PARTITION BY city, quarter)
),
sums AS (SELECT sum(s * s) AS ss, sum(b * b) AS bb, sum(s * b) AS sb, sum(s * p) AS sp, sum(b * p) AS bp FROM within),
slopes AS (
  SELECT (sp * bb - bp * sb) / (ss * bb - sb * sb) AS per_size, (bp * ss - sp * sb) / (ss * bb - sb * sb) AS per_bed
  FROM sums
),
effects AS (
  SELECT city, quarter, count(*)::BIGINT AS n_sales, avg(p - per_size * s - per_bed * b) AS effect
  FROM sales, slopes GROUP BY city, quarter
),
shown AS (
  SELECT e.*, value FROM effects e
  LEFT JOIN idx_series i ON i.city = e.city AND i.date = last_day((quarter + INTERVAL 2 MONTH)::DATE)
)
SELECT city, quarter, n_sales, 100 * exp(effect - first_value(effect) OVER w) AS index_value,
  100 * value / first_value(value) OVER w AS published_value
FROM shown WINDOW w AS (PARTITION BY city ORDER BY quarter)""")


def all_queries() -> dict[str, str]:
    """Reference SQL per job name."""
    return {
        "listing_snapshot": LISTING_SNAPSHOT,
        "export_line_validation": EXPORT_LINE_VALIDATION,
        "city_name_audit": CITY_NAME_AUDIT,
        "dedup_by_address": DEDUP_BY_ADDRESS,
        "current_inventory": CURRENT_INVENTORY,
        "permit_monthly_series": PERMIT_MONTHLY_SERIES,
        "permit_features": PERMIT_FEATURES,
        "index_nearest_asof": INDEX_NEAREST_ASOF,
        "price_index_features": PRICE_INDEX_FEATURES,
        "zip_income_table": ZIP_INCOME_TABLE,
        "latest_mortgage_rate": LATEST_MORTGAGE_RATE,
        "top_income_zips": TOP_INCOME_ZIPS,
        "regional_summary": REGIONAL_SUMMARY,
        "prepare_listings": PREPARE_LISTINGS,
        "buyer_criteria": BUYER_CRITERIA,
        "criteria_funnel": CRITERIA_FUNNEL,
        "explore_filter": EXPLORE_FILTER,
        "smearing_factor": SMEARING_FACTOR,
        "calibration_factors": CALIBRATION_FACTORS,
        "residuals": RESIDUALS,
        "residual_summary": RESIDUAL_SUMMARY,
        "regression_metrics": REGRESSION_METRICS,
        "residual_trend": RESIDUAL_TREND,
        "tier_accuracy": TIER_ACCURACY,
        "spatial_residuals": SPATIAL_RESIDUALS,
        "city_bias": CITY_BIAS,
        "box_stats": BOX_STATS,
        "residual_normality": RESIDUAL_NORMALITY,
        "market_normalize": MARKET_NORMALIZE,
        "low_confidence_flags": LOW_CONFIDENCE_FLAGS,
        "composite_score": COMPOSITE_SCORE,
        "top_deals": TOP_DEALS,
        "ranked_listings": RANKED_LISTINGS,
        "score_summary": SCORE_SUMMARY,
        "explore_scored": EXPLORE_SCORED,
        "adu_structural_score": ADU_STRUCTURAL_SCORE,
        "column_profile": COLUMN_PROFILE,
        "missing_rates": MISSING_RATES,
        "market_overview": MARKET_OVERVIEW,
        "price_per_sqft_by_city": PRICE_PER_SQFT_BY_CITY,
        "price_histogram": PRICE_HISTOGRAM,
        "price_correlations": PRICE_CORRELATIONS,
        "sqft_trend": SQFT_TREND,
        "price_by_vintage": PRICE_BY_VINTAGE,
        "geo_points": GEO_POINTS,
        "price_box_by_city": PRICE_BOX_BY_CITY,
        "city_market_report": CITY_MARKET_REPORT,
        "market_activity": MARKET_ACTIVITY,
        "city_price_index": CITY_PRICE_INDEX,
        "source_freshness_audit": SOURCE_FRESHNESS_AUDIT,
        "stale_sources": STALE_SOURCES,
        "feed_due_periods": FEED_DUE_PERIODS,
    }
