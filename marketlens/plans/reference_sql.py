"""DuckDB SQL that states what some queries return, as an independent check.

The SQL runs over views named ``listing_raw``, ``search_pages`` and
``seller_snapshot``. It is written from each query's definition, not from its
Spark plan, so agreement between the two is evidence that both are right. Means
and deviations depend on summation order, so comparisons round them.
"""

from __future__ import annotations

# Staged listings: JSON arrays parsed back (invalid JSON and 'null' give NULL),
# first category id and name, anonymous sellers labelled, UTC dates.
STAGED_CTE = """
stg AS (
  SELECT
    item_id, title,
    CASE WHEN json_valid(leaf_category_ids) THEN json_extract_string(leaf_category_ids, '$[0]') END AS category_id,
    CASE WHEN json_valid(categories) THEN json_extract_string(categories, '$[0].categoryName') END AS category_name,
    item_href, condition, condition_id,
    CASE WHEN json_valid(thumbnail_images) THEN json_transform(thumbnail_images, '[{"imageUrl":"VARCHAR"}]') END AS thumbnail_images,
    CASE WHEN json_valid(shipping_options) THEN json_transform(shipping_options,
      '[{"shippingCostType":"VARCHAR","shippingCost":{"value":"VARCHAR","currency":"VARCHAR"},"shipToLocations":"JSON"}]') END AS shipping_options,
    item_web_url,
    CASE WHEN json_valid(additional_images) THEN json_transform(additional_images, '[{"imageUrl":"VARCHAR"}]') END AS additional_images,
    adult_only, legacy_item_id, available_coupons, item_origin_date, item_creation_date,
    top_rated_buying_experience, priority_listing, listing_marketplace_id, image_url,
    price_value, price_currency, seller_username,
    coalesce(seller_username, 'ANONYMOUS') AS seller_username_cleaned,
    seller_feedback_percentage, seller_feedback_score, item_location_country,
    CASE WHEN json_valid(buying_options) THEN json_transform(buying_options, '["VARCHAR"]') END AS buying_options,
    load_timestamp, batch_id,
    CAST(item_origin_date AT TIME ZONE 'UTC' AS DATE) AS origin_day,
    CAST(item_creation_date AT TIME ZONE 'UTC' AS DATE) AS creation_day,
    CAST(load_timestamp AT TIME ZONE 'UTC' AS DATE) AS load_day
  FROM listing_raw
)"""

# Quality score of a staged row from its own arrays.
ROW_SCORE = """(
  CAST(coalesce(top_rated_buying_experience, false) AS INTEGER)
  + CAST(coalesce(available_coupons, false) AS INTEGER)
  + CAST(coalesce(priority_listing, false) AS INTEGER)
  + CAST(coalesce(list_min(list_transform(shipping_options, lambda o: TRY_CAST(o.shippingCost.value AS DOUBLE))) <= 5, false) AS INTEGER)
  + CAST(coalesce(TRY_CAST(condition_id AS DOUBLE) IN (1000, 1500), false) AS INTEGER)
  + CAST(len(list_distinct(list_concat(
        coalesce(list_transform(thumbnail_images, lambda i: i.imageUrl), []),
        coalesce(list_transform(additional_images, lambda i: i.imageUrl), [])))) >= 3 AS INTEGER)
)"""


def key(*parts: str) -> str:
    """SQL of a surrogate key: MD5 of the parts' text joined by '-', NULL as '_null_'."""
    texts = ", ".join(f"coalesce(CAST({p} AS VARCHAR), '_null_')" for p in parts)
    return f"md5(concat_ws('-', {texts}))"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


FACT_CTE = f"""
fact AS (
  SELECT {key('item_id')} AS item_listing_sk, item_id, title,
    {key('condition_id')} AS condition_sk, {key('category_id')} AS category_sk,
    {key('seller_username')} AS seller_sk,
    {key('origin_day')} AS origin_date_sk, {key('creation_day')} AS creation_date_sk,
    {key('load_day')} AS load_date_sk,
    listing_marketplace_id AS marketplace_id, item_location_country, price_value, price_currency,
    adult_only, available_coupons, top_rated_buying_experience, priority_listing
  FROM stg
)"""

SHIP_ROWS_CTE = """
ship AS (
  SELECT item_id, o.shippingCostType AS shipping_cost_type,
    TRY_CAST(o.shippingCost.value AS DOUBLE) AS shipping_cost,
    o.shippingCost.currency AS shipping_currency,
    CAST(o.shipToLocations AS VARCHAR) AS ship_to_locations
  FROM (SELECT item_id, unnest(shipping_options) AS o FROM stg)
)"""

SHIP_KEY = key(
    "shipping_cost_type",
    "CAST(CAST(shipping_cost AS DECIMAL(18,4)) AS VARCHAR)",
    "shipping_currency",
    "ship_to_locations",
)

IMAGE_ROWS_CTE = """
img AS (
  SELECT item_id, i.imageUrl AS image_url, 'THUMBNAIL' AS image_type
  FROM (SELECT item_id, unnest(thumbnail_images) AS i FROM stg)
  UNION ALL
  SELECT item_id, i.imageUrl AS image_url, 'ADDITIONAL' AS image_type
  FROM (SELECT item_id, unnest(additional_images) AS i FROM stg)
)"""

HISTORY_CTE = """
obs AS (
  SELECT seller_username_cleaned, load_timestamp,
    arg_max(seller_feedback_score, (coalesce(item_creation_date, TIMESTAMPTZ '0001-01-01 00:00:00+00'), coalesce(item_id, ''),
      coalesce(seller_feedback_score, -2147483648), coalesce(seller_feedback_percentage, -1e308))) AS seller_feedback_score,
    arg_max(seller_feedback_percentage, (coalesce(item_creation_date, TIMESTAMPTZ '0001-01-01 00:00:00+00'), coalesce(item_id, ''),
      coalesce(seller_feedback_score, -2147483648), coalesce(seller_feedback_percentage, -1e308))) AS seller_feedback_percentage
  FROM stg WHERE seller_username_cleaned <> 'ANONYMOUS'
  GROUP BY seller_username_cleaned, load_timestamp
),
hist AS (
  SELECT seller_username_cleaned, seller_feedback_score, seller_feedback_percentage, load_timestamp,
    load_timestamp AS valid_from,
    lead(load_timestamp) OVER (PARTITION BY seller_username_cleaned ORDER BY load_timestamp) AS valid_to
  FROM obs
)"""

DIM_CONDITION_CTE = f"""
dim_condition AS (
  SELECT {key('condition_id')} AS condition_sk, condition_id, condition
  FROM (SELECT DISTINCT condition_id, condition FROM stg)
)"""

DIM_CATEGORY_CTE = f"""
dim_category AS (
  SELECT {key('category_id')} AS category_sk, category_id, category_name
  FROM (SELECT DISTINCT category_id, category_name FROM stg)
)"""

PERFORMANCE_CTE = f"""
dim_ship AS (
  SELECT DISTINCT {SHIP_KEY} AS shipping_option_sk, shipping_cost_type, shipping_cost, shipping_currency, ship_to_locations
  FROM ship
),
bridge_ship AS (
  SELECT DISTINCT {key('item_id')} AS item_listing_sk, {SHIP_KEY} AS shipping_option_sk FROM ship
),
dim_img AS (
  SELECT DISTINCT {key('image_url', 'image_type')} AS image_sk, image_url, image_type FROM img
),
bridge_img AS (
  SELECT DISTINCT {key('item_id')} AS item_listing_sk, {key('image_url', 'image_type')} AS image_sk FROM img
),
cheapest AS (SELECT {key('item_id')} AS item_listing_sk, min(shipping_cost) AS shipping_cost FROM ship GROUP BY ALL),
pictures AS (SELECT {key('item_id')} AS item_listing_sk, count(DISTINCT image_url) AS n FROM img GROUP BY ALL),
codes AS (SELECT DISTINCT condition_sk, condition_id FROM dim_condition),
priced AS (
  SELECT DISTINCT item_listing_sk, title, condition_sk, price_value, priority_listing, top_rated_buying_experience, available_coupons
  FROM fact
),
perf AS (
  SELECT priced.*, shipping_cost, coalesce(n, 0) AS image_count, condition_id,
    CAST(len(list_filter(
      [top_rated_buying_experience, available_coupons, priority_listing, shipping_cost <= 5, n >= 3,
       TRY_CAST(condition_id AS DOUBLE) IN (1000, 1500)],
      lambda point: coalesce(point, false))) AS INTEGER) AS listing_quality_score
  FROM priced LEFT JOIN cheapest USING (item_listing_sk) LEFT JOIN pictures USING (item_listing_sk) LEFT JOIN codes USING (condition_sk)
)"""


FACT_ITEM_LISTING = _with(STAGED_CTE, FACT_CTE) + "SELECT * FROM fact"

DIM_CONDITION = _with(STAGED_CTE, DIM_CONDITION_CTE) + "SELECT * FROM dim_condition"

DIM_CATEGORY = _with(STAGED_CTE, DIM_CATEGORY_CTE) + "SELECT * FROM dim_category"

DIM_DATE = _with(STAGED_CTE) + f"""
SELECT {key('d')} AS date_sk, d AS date,
  CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter,
  dayname(d) AS day_of_week
FROM (SELECT origin_day AS d FROM stg UNION SELECT creation_day FROM stg UNION SELECT load_day FROM stg)"""

DIM_BUYING_OPTION = _with(STAGED_CTE) + f"""
SELECT {key('buying_option')} AS buying_option_sk, buying_option
FROM (SELECT DISTINCT unnest(buying_options) AS buying_option FROM stg)"""

BRIDGE_ITEM_BUYING_OPTION = _with(STAGED_CTE) + f"""
SELECT DISTINCT {key('item_id')} AS item_listing_sk, {key('o')} AS buying_option_sk
FROM (SELECT item_id, unnest(buying_options) AS o FROM stg)"""

DIM_SHIPPING_OPTION = _with(STAGED_CTE, SHIP_ROWS_CTE) + f"""
SELECT {SHIP_KEY} AS shipping_option_sk, shipping_cost_type, shipping_cost, shipping_currency, ship_to_locations
FROM (SELECT DISTINCT shipping_cost_type, shipping_cost, shipping_currency, ship_to_locations FROM ship)"""

BRIDGE_ITEM_SHIPPING_OPTION = _with(STAGED_CTE, SHIP_ROWS_CTE) + f"""
SELECT DISTINCT {key('item_id')} AS item_listing_sk, {SHIP_KEY} AS shipping_option_sk FROM ship"""

DIM_IMAGE = _with(STAGED_CTE, IMAGE_ROWS_CTE) + f"""
SELECT {key('image_url', 'image_type')} AS image_sk, image_url, image_type
FROM (SELECT DISTINCT image_url, image_type FROM img)"""

BRIDGE_ITEM_IMAGE = _with(STAGED_CTE, IMAGE_ROWS_CTE) + f"""
SELECT DISTINCT {key('item_id')} AS item_listing_sk, {key('image_url', 'image_type')} AS image_sk FROM img"""

SELLER_HISTORY = _with(STAGED_CTE, HISTORY_CTE) + "SELECT * FROM hist"

DIM_SELLER = _with(STAGED_CTE, HISTORY_CTE) + f"""
SELECT {key('seller_username_cleaned')} AS seller_sk, seller_username_cleaned AS seller_username,
  seller_feedback_score, seller_feedback_percentage, valid_from, valid_to, true AS is_current
FROM hist WHERE valid_to IS NULL"""

CHECK_SELLER_OPEN_VERSIONS = """
SELECT seller_username_cleaned, count(*) AS open_versions, max(valid_from) AS latest_valid_from
FROM seller_snapshot WHERE valid_to IS NULL
GROUP BY seller_username_cleaned HAVING count(*) > 1"""

SELLER_FEEDBACK_TREND = _with(STAGED_CTE, HISTORY_CTE) + """
, chained AS (
  SELECT *, lag(seller_feedback_percentage) OVER (PARTITION BY seller_username_cleaned ORDER BY valid_from) AS prev_pct
  FROM hist
)
SELECT seller_username_cleaned, count(*) AS versions, min(valid_from) AS first_seen, max(valid_from) AS last_seen,
  arg_min_null(seller_feedback_score, valid_from) AS first_score, arg_max_null(seller_feedback_score, valid_from) AS last_score,
  CAST(arg_max_null(seller_feedback_score, valid_from) - arg_min_null(seller_feedback_score, valid_from) AS INTEGER) AS score_gain,
  min(seller_feedback_percentage) AS min_percentage, max(seller_feedback_percentage) AS max_percentage,
  count(*) FILTER (WHERE seller_feedback_percentage < prev_pct) AS percentage_drops
FROM chained GROUP BY seller_username_cleaned"""

SELLER_FEEDBACK_AT_CREATION = _with(STAGED_CTE, HISTORY_CTE) + """
SELECT s.item_id, s.seller_username, s.item_creation_date, s.load_timestamp,
  h.valid_from AS version_valid_from, h.seller_feedback_score AS feedback_score_at_creation,
  h.seller_feedback_percentage AS feedback_percentage_at_creation
FROM stg s LEFT JOIN hist h
  ON h.seller_username_cleaned = s.seller_username
 AND h.valid_from <= s.item_creation_date
 AND (h.valid_to IS NULL OR s.item_creation_date < h.valid_to)
WHERE s.seller_username IS NOT NULL"""

MART_CATEGORY_PRICE_BANDS_EXACT = _with(STAGED_CTE, FACT_CTE) + """
SELECT category_sk,
  quantile_cont(price_value, 0.25) AS price_p25, quantile_cont(price_value, 0.5) AS price_median,
  quantile_cont(price_value, 0.75) AS price_p75, avg(price_value) AS avg_price, stddev_samp(price_value) AS price_stddev
FROM fact GROUP BY category_sk"""

MART_CONDITION_PRICE_INDEX = _with(STAGED_CTE, FACT_CTE) + """
, overall AS (SELECT avg(price_value) AS a, stddev_samp(price_value) AS s FROM fact)
SELECT condition_sk, count(*) AS item_count, min(price_value) AS min_price, max(price_value) AS max_price,
  avg(price_value) AS avg_price, stddev_samp(price_value) AS stddev_price,
  (avg(price_value) - any_value(overall.a)) / nullif(any_value(overall.s), 0) AS normalized_price_score
FROM fact, overall GROUP BY condition_sk"""

MART_ITEM_PERFORMANCE = (
    _with(STAGED_CTE, FACT_CTE, SHIP_ROWS_CTE, IMAGE_ROWS_CTE, DIM_CONDITION_CTE, PERFORMANCE_CTE)
    + """
SELECT item_listing_sk, title, condition_sk, price_value, priority_listing, top_rated_buying_experience,
  available_coupons, shipping_cost, image_count, condition_id, listing_quality_score
FROM perf"""
)

CHECK_NON_NEGATIVE = (
    _with(STAGED_CTE, FACT_CTE, SHIP_ROWS_CTE, IMAGE_ROWS_CTE, DIM_CONDITION_CTE, PERFORMANCE_CTE)
    + """
SELECT item_listing_sk, title, condition_sk, price_value, priority_listing, top_rated_buying_experience,
  available_coupons, shipping_cost, image_count, condition_id, listing_quality_score
FROM perf WHERE price_value < 0"""
)

IMAGE_COUNT_DISTRIBUTION = (
    _with(STAGED_CTE, FACT_CTE, SHIP_ROWS_CTE, IMAGE_ROWS_CTE, DIM_CONDITION_CTE, PERFORMANCE_CTE)
    + """
SELECT image_count, count(*) AS listings, avg(listing_quality_score) AS avg_score FROM perf GROUP BY image_count"""
)

CHECK_NOT_NULL = _with(STAGED_CTE, SHIP_ROWS_CTE) + f"""
SELECT {SHIP_KEY} AS shipping_option_sk, shipping_cost_type, shipping_cost, shipping_currency, ship_to_locations
FROM (SELECT DISTINCT shipping_cost_type, shipping_cost, shipping_currency, ship_to_locations FROM ship)
WHERE shipping_currency IS NULL"""

CHECK_UNIQUE = _with(STAGED_CTE) + """
SELECT item_id, count(*) AS n FROM stg WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) > 1"""

CHECK_RELATIONSHIP = _with(STAGED_CTE, FACT_CTE, HISTORY_CTE) + f"""
SELECT item_id, seller_sk FROM fact
WHERE seller_sk IS NOT NULL
  AND seller_sk NOT IN (SELECT {key('seller_username_cleaned')} FROM hist WHERE valid_to IS NULL)"""

CHECK_ACCEPTED_VALUES = _with(STAGED_CTE, FACT_CTE) + """
SELECT item_id, price_currency FROM fact
WHERE price_currency IS NOT NULL AND price_currency NOT IN ('USD', 'EUR', 'GBP', 'JPY')"""

CONFLICTING_DIMENSION_LABELS = _with(STAGED_CTE, DIM_CONDITION_CTE, DIM_CATEGORY_CTE) + """
SELECT 'condition' AS dimension, condition_id AS id,
  list_sort(list(DISTINCT condition) FILTER (WHERE condition IS NOT NULL)) AS labels,
  count(DISTINCT condition) + max(CASE WHEN condition IS NULL THEN 1 ELSE 0 END) AS n_labels
FROM dim_condition GROUP BY condition_id
HAVING count(DISTINCT condition) + max(CASE WHEN condition IS NULL THEN 1 ELSE 0 END) > 1
UNION ALL
SELECT 'category', category_id,
  list_sort(list(DISTINCT category_name) FILTER (WHERE category_name IS NOT NULL)),
  count(DISTINCT category_name) + max(CASE WHEN category_name IS NULL THEN 1 ELSE 0 END)
FROM dim_category GROUP BY category_id
HAVING count(DISTINCT category_name) + max(CASE WHEN category_name IS NULL THEN 1 ELSE 0 END) > 1"""

NEW_VS_USED_PRICE_PREMIUM = _with(STAGED_CTE) + """
, g AS (
  SELECT category_id,
    count(*) FILTER (WHERE condition_id = '1000') AS new_count,
    count(*) FILTER (WHERE condition_id = '3000') AS used_count,
    quantile_cont(price_value, 0.5) FILTER (WHERE condition_id = '1000') AS new_median,
    quantile_cont(price_value, 0.5) FILTER (WHERE condition_id = '3000') AS used_median
  FROM stg WHERE price_value IS NOT NULL GROUP BY category_id
)
SELECT *, new_median / nullif(used_median, 0) AS premium FROM g WHERE new_count > 0 AND used_count > 0"""

CONDITION_PRICE_BY_CATEGORY = _with(STAGED_CTE) + """
SELECT category_id, condition_id, count(*) AS listings, count(price_value) AS priced,
  avg(price_value) AS avg_price, min(price_value) AS min_price, max(price_value) AS max_price
FROM stg GROUP BY category_id, condition_id"""

CATEGORY_PRICE_VOLATILITY = _with(STAGED_CTE) + """
, g AS (
  SELECT category_id, count(price_value) AS n, avg(price_value) AS mean_price, stddev_samp(price_value) AS stddev_price
  FROM stg WHERE price_value IS NOT NULL GROUP BY category_id
  HAVING count(price_value) >= 2 AND avg(price_value) > 0
)
SELECT *, stddev_price / mean_price AS cv,
  CAST(rank() OVER (ORDER BY stddev_price / mean_price DESC) AS INTEGER) AS volatility_rank
FROM g"""

COUNTRY_CATEGORY_PERFORMANCE = _with(STAGED_CTE) + f"""
SELECT item_location_country, category_id, count(*) AS listings, avg({ROW_SCORE}) AS avg_score,
  avg(price_value) AS avg_price,
  count(*) FILTER (WHERE top_rated_buying_experience) / count(*) AS top_rated_share
FROM stg GROUP BY item_location_country, category_id"""

MARKETPLACE_LISTING_QUALITY = _with(STAGED_CTE) + f"""
, s AS (SELECT listing_marketplace_id, {ROW_SCORE} AS score FROM stg)
SELECT listing_marketplace_id, count(*) AS listings, avg(score) AS avg_score,
  count(*) FILTER (WHERE score >= 4) / count(*) AS high_quality_share, CAST(max(score) AS INTEGER) AS max_score
FROM s GROUP BY listing_marketplace_id"""

QUALITY_PRICE_RELATIONSHIP = _with(STAGED_CTE) + f"""
, s AS (SELECT category_id, CAST({ROW_SCORE} AS DOUBLE) AS score, price_value FROM stg WHERE price_value IS NOT NULL)
SELECT category_id, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(score) > 0 AND var_pop(price_value) > 0 THEN corr(score, price_value) END AS correlation
FROM s GROUP BY category_id"""

COUPON_PRICE_EFFECT = _with(STAGED_CTE) + """
SELECT category_id,
  count(*) FILTER (WHERE available_coupons) AS with_count,
  count(*) FILTER (WHERE NOT available_coupons) AS without_count,
  avg(price_value) FILTER (WHERE available_coupons) AS with_avg,
  avg(price_value) FILTER (WHERE NOT available_coupons) AS without_avg,
  avg(price_value) FILTER (WHERE available_coupons) - avg(price_value) FILTER (WHERE NOT available_coupons) AS difference
FROM stg WHERE price_value IS NOT NULL AND available_coupons IS NOT NULL GROUP BY category_id"""

UNDERPRICED_LISTINGS = _with(STAGED_CTE, FACT_CTE) + """
, q AS (SELECT category_sk, quantile_cont(price_value, 0.25) AS price_p25 FROM fact GROUP BY category_sk)
SELECT f.item_id, f.category_sk, f.price_value, q.price_p25,
  CASE WHEN q.price_p25 > 0 THEN f.price_value / q.price_p25 END AS price_ratio
FROM fact f JOIN q USING (category_sk) WHERE f.price_value < q.price_p25"""

CATEGORY_PRICE_OUTLIERS = _with(STAGED_CTE) + """
, g AS (SELECT category_id, avg(price_value) AS m, stddev_samp(price_value) AS s FROM stg GROUP BY category_id)
SELECT t.item_id, t.category_id, t.price_value, g.m AS category_mean, g.s AS category_stddev,
  (t.price_value - g.m) / g.s AS z
FROM stg t JOIN g ON t.category_id IS NOT DISTINCT FROM g.category_id
WHERE t.price_value IS NOT NULL AND g.s > 0 AND abs(t.price_value - g.m) > 3 * g.s"""

TOP_SELLERS_PER_CATEGORY = _with(STAGED_CTE) + """
, c AS (
  SELECT category_id, seller_username, count(DISTINCT item_id) AS listings
  FROM stg WHERE seller_username IS NOT NULL GROUP BY category_id, seller_username
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY listings DESC, seller_username ASC) AS seller_rank FROM c
)
SELECT category_id, CAST(seller_rank AS INTEGER) AS seller_rank, seller_username, listings FROM r WHERE seller_rank <= 5"""

FREE_SHIPPING_SHARE = _with(STAGED_CTE) + """
, s AS (
  SELECT category_id, coalesce(list_bool_or(list_transform(shipping_options,
      lambda o: coalesce(o.shippingCostType = 'FIXED' AND TRY_CAST(o.shippingCost.value AS DOUBLE) = 0, false))), false) AS free
  FROM stg
)
SELECT category_id, count(*) AS listings, count(*) FILTER (WHERE free) AS free_shipping,
  count(*) FILTER (WHERE free) / count(*) AS share
FROM s GROUP BY category_id"""

BUYING_OPTION_MIX = _with(STAGED_CTE) + """
, o AS (SELECT category_id, item_id, unnest(buying_options) AS buying_option FROM stg),
t AS (SELECT category_id, count(DISTINCT item_id) AS items FROM stg GROUP BY category_id)
SELECT o.category_id, o.buying_option, count(DISTINCT o.item_id) AS listings,
  count(DISTINCT o.item_id) / any_value(t.items) AS share
FROM o JOIN t ON o.category_id IS NOT DISTINCT FROM t.category_id
GROUP BY o.category_id, o.buying_option"""

DAILY_NEW_LISTINGS = _with(STAGED_CTE) + """
SELECT batch_id, category_id, count(*) AS rows, count(DISTINCT item_id) AS distinct_items,
  count(DISTINCT seller_username) AS distinct_sellers, avg(price_value) AS avg_price
FROM stg GROUP BY batch_id, category_id"""

ROLLING_CATEGORY_MEDIAN_PRICE = _with(STAGED_CTE) + """
, p AS (SELECT category_id, load_day AS day, price_value FROM stg WHERE price_value IS NOT NULL),
d AS (SELECT DISTINCT category_id, day FROM p)
SELECT d.category_id, d.day, count(*) AS window_rows, quantile_cont(p.price_value, 0.5) AS median_price
FROM d JOIN p ON p.category_id IS NOT DISTINCT FROM d.category_id
  AND p.day BETWEEN d.day - INTERVAL 6 DAY AND d.day
GROUP BY d.category_id, d.day"""

MONTHLY_CATEGORY_PRICE_BANDS = _with(STAGED_CTE) + """
SELECT category_id, CAST(date_trunc('month', creation_day) AS DATE) AS month, count(price_value) AS n,
  quantile_cont(price_value, 0.25) AS price_p25, quantile_cont(price_value, 0.5) AS price_median,
  quantile_cont(price_value, 0.75) AS price_p75
FROM stg WHERE price_value IS NOT NULL GROUP BY category_id, month"""

SELLER_LISTING_SUMMARY = _with(STAGED_CTE) + f"""
, s AS (SELECT *, {ROW_SCORE} AS score,
    row_number() OVER (PARTITION BY seller_username_cleaned
      ORDER BY load_timestamp DESC NULLS LAST, seller_feedback_score DESC NULLS LAST) AS rn
  FROM stg)
SELECT seller_username_cleaned, count(*) AS listings, count(DISTINCT item_id) AS distinct_items,
  count(DISTINCT category_id) AS categories, avg(price_value) AS avg_price, avg(score) AS avg_score,
  CASE WHEN seller_username_cleaned <> 'ANONYMOUS'
       THEN any_value(seller_feedback_score) FILTER (WHERE rn = 1) END AS latest_feedback_score
FROM s GROUP BY seller_username_cleaned"""

LATEST_LISTING_STATE = _with(STAGED_CTE) + """
, r AS (SELECT *, row_number() OVER (PARTITION BY item_id
      ORDER BY load_timestamp DESC, price_value DESC NULLS LAST, title DESC NULLS LAST,
               price_currency DESC NULLS LAST, seller_username DESC NULLS LAST,
               category_id DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY item_id) AS loads,
    min(load_timestamp) OVER (PARTITION BY item_id) AS first_load
  FROM stg)
SELECT item_id, title, price_value, price_currency, seller_username, category_id, load_timestamp, batch_id, loads, first_load
FROM r WHERE rn = 1"""

DUPLICATE_LISTINGS_REPORT = """
WITH d AS (SELECT *, count(*) AS c FROM listing_raw GROUP BY ALL)
SELECT item_id, sum(c)::BIGINT AS rows, count(*) AS distinct_rows, count(DISTINCT load_timestamp) AS distinct_loads,
  count(DISTINCT price_value) AS distinct_prices, count(DISTINCT batch_id) AS batches
FROM d GROUP BY item_id HAVING sum(c) > 1"""

BATCH_AUDIT = """
WITH d AS (SELECT *, count(*) AS c FROM listing_raw GROUP BY ALL),
copies AS (SELECT batch_id, count(*) AS distinct_rows FROM d GROUP BY batch_id),
items AS (
  SELECT batch_id, count(*) AS distinct_items, count(*) FILTER (WHERE n > 1) AS repeated_items
  FROM (SELECT batch_id, item_id, count(*) AS n FROM listing_raw GROUP BY batch_id, item_id) GROUP BY batch_id
),
base AS (
  SELECT batch_id, count(*) AS rows, count(DISTINCT seller_username) AS named_sellers,
    min(item_creation_date) AS min_created, max(item_creation_date) AS max_created,
    min(load_timestamp) AS min_load, max(load_timestamp) AS max_load,
    count(*) FILTER (WHERE item_creation_date < load_timestamp - INTERVAL 24 HOUR) AS late_rows
  FROM listing_raw GROUP BY batch_id
)
SELECT b.batch_id, b.rows, i.distinct_items, i.repeated_items, b.rows - c.distinct_rows AS exact_copies,
  b.named_sellers, b.min_created, b.max_created, b.min_load, b.max_load, b.late_rows
FROM base b JOIN items i USING (batch_id) JOIN copies c USING (batch_id)"""

LISTING_PRICE_CHANGES = """
WITH e AS (
  SELECT p.landed_at, e.itemId AS item_id, TRY_CAST(e.price.value AS DOUBLE) AS price
  FROM search_pages p, unnest(p.itemSummaries) AS t(e)
), o AS (SELECT * FROM e WHERE item_id IS NOT NULL AND price IS NOT NULL)
SELECT item_id, count(*) AS n_observations, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
  arg_min(price, (landed_at, price)) AS first_price, arg_max(price, (landed_at, price)) AS last_price,
  count(DISTINCT price) AS distinct_prices
FROM o GROUP BY item_id HAVING count(DISTINCT price) >= 2"""

CONDITION_PRICE_INDEX_LABELLED = _with(STAGED_CTE, FACT_CTE, DIM_CONDITION_CTE) + """
, overall AS (SELECT avg(price_value) AS a, stddev_samp(price_value) AS s FROM fact),
idx AS (
  SELECT condition_sk, count(*) AS item_count, min(price_value) AS min_price, max(price_value) AS max_price,
    avg(price_value) AS avg_price, stddev_samp(price_value) AS stddev_price,
    (avg(price_value) - any_value(overall.a)) / nullif(any_value(overall.s), 0) AS normalized_price_score
  FROM fact, overall GROUP BY condition_sk
)
SELECT i.condition_sk, d.condition_id, d.condition, i.item_count, i.min_price, i.max_price, i.avg_price,
  i.stddev_price, i.normalized_price_score
FROM idx i LEFT JOIN dim_condition d USING (condition_sk)"""


SELLER_PRICE_POSITIONING = _with(STAGED_CTE) + """
, p AS (SELECT seller_username, category_id, price_currency, price_value FROM stg WHERE price_value IS NOT NULL),
s AS (
  SELECT seller_username, category_id, price_currency, count(*) AS listings, quantile_cont(price_value, 0.5) AS seller_median
  FROM p WHERE seller_username IS NOT NULL GROUP BY ALL
),
m AS (SELECT category_id, price_currency, quantile_cont(price_value, 0.5) AS market_median FROM p GROUP BY ALL)
SELECT s.seller_username, s.category_id, s.price_currency, s.listings, s.seller_median, m.market_median,
  s.seller_median / nullif(m.market_median, 0) AS price_index
FROM s JOIN m ON s.category_id IS NOT DISTINCT FROM m.category_id AND s.price_currency IS NOT DISTINCT FROM m.price_currency"""


def _merge_into_snapshot(batch_filter: str) -> str:
    """Seller observations of the staged rows passing ``batch_filter``, merged into
    seller_snapshot: newer observations become versions, open versions close."""
    return _with(STAGED_CTE) + f"""
, obs AS (
  SELECT seller_username_cleaned, load_timestamp,
    arg_max(seller_feedback_score, (coalesce(item_creation_date, TIMESTAMPTZ '0001-01-01 00:00:00+00'), coalesce(item_id, ''),
      coalesce(seller_feedback_score, -2147483648), coalesce(seller_feedback_percentage, -1e308))) AS seller_feedback_score,
    arg_max(seller_feedback_percentage, (coalesce(item_creation_date, TIMESTAMPTZ '0001-01-01 00:00:00+00'), coalesce(item_id, ''),
      coalesce(seller_feedback_score, -2147483648), coalesce(seller_feedback_percentage, -1e308))) AS seller_feedback_percentage
  FROM stg WHERE seller_username_cleaned <> 'ANONYMOUS' AND ({batch_filter})
  GROUP BY seller_username_cleaned, load_timestamp
),
latest AS (SELECT seller_username_cleaned, max(valid_from) AS latest FROM seller_snapshot GROUP BY 1),
fresh AS (
  SELECT o.* FROM obs o LEFT JOIN latest l USING (seller_username_cleaned)
  WHERE l.latest IS NULL OR o.load_timestamp > l.latest
),
newv AS (
  SELECT seller_username_cleaned, seller_feedback_score, seller_feedback_percentage, load_timestamp,
    load_timestamp AS valid_from,
    lead(load_timestamp) OVER (PARTITION BY seller_username_cleaned ORDER BY load_timestamp) AS valid_to
  FROM fresh
),
first_new AS (SELECT seller_username_cleaned, min(valid_from) AS close_at FROM newv GROUP BY 1)
SELECT s.seller_username_cleaned, s.seller_feedback_score, s.seller_feedback_percentage, s.load_timestamp, s.valid_from,
  CASE WHEN s.valid_to IS NULL THEN f.close_at ELSE s.valid_to END AS valid_to
FROM seller_snapshot s LEFT JOIN first_new f USING (seller_username_cleaned)
UNION ALL
SELECT * FROM newv"""


SCD2_APPLY = _merge_into_snapshot("batch_id = '2024-06-03'")

SNAPSHOT_SELLERS = _merge_into_snapshot("true")


# Every layer the quality report checks, as DuckDB relations.
LAYERS_CTE = f"""
dim_date AS (
  SELECT {key('d')} AS date_sk, d AS date
  FROM (SELECT origin_day AS d FROM stg UNION SELECT creation_day FROM stg UNION SELECT load_day FROM stg)
),
dim_buying_option AS (
  SELECT {key('buying_option')} AS buying_option_sk, buying_option
  FROM (SELECT DISTINCT unnest(buying_options) AS buying_option FROM stg)
),
bridge_item_buying_option AS (
  SELECT DISTINCT {key('item_id')} AS item_listing_sk, {key('o')} AS buying_option_sk
  FROM (SELECT item_id, unnest(buying_options) AS o FROM stg)
),
dim_seller AS (
  SELECT {key('seller_username_cleaned')} AS seller_sk, seller_username_cleaned AS seller_username FROM hist WHERE valid_to IS NULL
),
mart_category_price_bands AS (SELECT DISTINCT category_sk FROM fact),
mart_condition_price_index AS (SELECT DISTINCT condition_sk FROM fact)"""

# (table, column, check, parent table, parent column or accepted values)
_CHECKS = [
    ("listing_raw", "item_id", "not_null"),
    ("snap_seller", "seller_username_cleaned", "not_null"),
    ("staging", "item_id", "not_null"), ("staging", "item_id", "unique"),
    ("fact_item_listing", "item_listing_sk", "not_null"), ("fact_item_listing", "item_id", "not_null"),
    ("fact_item_listing", "item_listing_sk", "unique"),
    ("fact_item_listing", "condition_sk", "relationships", "dim_condition", "condition_sk"),
    ("fact_item_listing", "category_sk", "relationships", "dim_category", "category_sk"),
    ("fact_item_listing", "origin_date_sk", "relationships", "dim_date", "date_sk"),
    ("fact_item_listing", "creation_date_sk", "relationships", "dim_date", "date_sk"),
    ("fact_item_listing", "load_date_sk", "relationships", "dim_date", "date_sk"),
    ("dim_condition", "condition_sk", "not_null"), ("dim_condition", "condition_sk", "unique"),
    ("dim_category", "category_sk", "not_null"), ("dim_category", "category_sk", "unique"),
    ("dim_seller", "seller_sk", "not_null"), ("dim_seller", "seller_sk", "unique"),
    ("dim_date", "date_sk", "not_null"), ("dim_date", "date_sk", "unique"),
    ("dim_image", "image_sk", "not_null"), ("dim_image", "image_sk", "unique"), ("dim_image", "image_url", "not_null"),
    ("dim_shipping_option", "shipping_option_sk", "not_null"), ("dim_shipping_option", "shipping_option_sk", "unique"),
    ("dim_shipping_option", "shipping_cost_type", "not_null"), ("dim_shipping_option", "shipping_currency", "not_null"),
    ("dim_buying_option", "buying_option_sk", "not_null"), ("dim_buying_option", "buying_option_sk", "unique"),
    ("dim_buying_option", "buying_option", "not_null"),
    ("bridge_item_image", "item_listing_sk", "not_null"),
    ("bridge_item_image", "item_listing_sk", "relationships", "fact_item_listing", "item_listing_sk"),
    ("bridge_item_image", "image_sk", "not_null"),
    ("bridge_item_image", "image_sk", "relationships", "dim_image", "image_sk"),
    ("bridge_item_shipping_option", "item_listing_sk", "not_null"),
    ("bridge_item_shipping_option", "item_listing_sk", "relationships", "fact_item_listing", "item_listing_sk"),
    ("bridge_item_shipping_option", "shipping_option_sk", "not_null"),
    ("bridge_item_shipping_option", "shipping_option_sk", "relationships", "dim_shipping_option", "shipping_option_sk"),
    ("bridge_item_buying_option", "item_listing_sk", "not_null"),
    ("bridge_item_buying_option", "item_listing_sk", "relationships", "fact_item_listing", "item_listing_sk"),
    ("bridge_item_buying_option", "buying_option_sk", "not_null"),
    ("bridge_item_buying_option", "buying_option_sk", "relationships", "dim_buying_option", "buying_option_sk"),
    ("mart_category_price_bands", "category_sk", "not_null"),
    ("mart_item_performance", "item_listing_sk", "not_null"), ("mart_item_performance", "price_value", "not_null"),
    ("mart_item_performance", "item_listing_sk", "unique"),
    ("mart_item_performance", "priority_listing", "accepted_values"),
    ("mart_item_performance", "top_rated_buying_experience", "accepted_values"),
    ("mart_item_performance", "available_coupons", "accepted_values"),
    ("mart_condition_price_index", "condition_sk", "not_null"),
]

_TABLE_SQL = {
    "listing_raw": "listing_raw", "snap_seller": "hist", "staging": "stg", "fact_item_listing": "fact",
    "dim_image": "dim_img", "dim_shipping_option": "dim_ship", "bridge_item_image": "bridge_img",
    "bridge_item_shipping_option": "bridge_ship", "mart_item_performance": "perf",
}


def _check_sql(check: tuple) -> str:
    table, col, kind = check[:3]
    rel = _TABLE_SQL.get(table, table)
    head = f"SELECT '{table}' AS table_name, '{col}' AS column_name, '{kind}' AS check_name, "
    if kind == "not_null":
        return head + f"count(*) FILTER (WHERE {col} IS NULL) AS failures FROM {rel}"
    if kind == "unique":
        return head + (
            f"count(*) AS failures FROM (SELECT {col} FROM {rel} WHERE {col} IS NOT NULL "
            f"GROUP BY {col} HAVING count(*) > 1)"
        )
    if kind == "relationships":
        parent = _TABLE_SQL.get(check[3], check[3])
        return head + (
            f"count(*) AS failures FROM {rel} WHERE {col} IS NOT NULL "
            f"AND {col} NOT IN (SELECT {check[4]} FROM {parent} WHERE {check[4]} IS NOT NULL)"
        )
    return head + f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN (true, false)) AS failures FROM {rel}"


QUALITY_REPORT = (
    _with(STAGED_CTE, FACT_CTE, SHIP_ROWS_CTE, IMAGE_ROWS_CTE, DIM_CONDITION_CTE, DIM_CATEGORY_CTE,
          PERFORMANCE_CTE, HISTORY_CTE, LAYERS_CTE)
    + "\nUNION ALL\n".join(_check_sql(c) for c in _CHECKS)
    + """
UNION ALL
SELECT 'fact_item_listing', 'priority_listing,available_coupons,top_rated_buying_experience', 'invalid_booleans_in_facts',
  count(*) FILTER (WHERE priority_listing NOT IN (true, false) OR available_coupons NOT IN (true, false)
                   OR top_rated_buying_experience NOT IN (true, false)) FROM fact
UNION ALL
SELECT 'fact_item_listing', 'category_sk', 'missing_category_in_fact',
  count(*) FROM fact f LEFT JOIN (SELECT DISTINCT category_sk FROM dim_category) c ON f.category_sk = c.category_sk
  WHERE c.category_sk IS NULL AND f.category_sk IS NOT NULL
UNION ALL
SELECT 'fact_item_listing', 'price_currency', 'valid_price_currency',
  count(*) FILTER (WHERE price_currency NOT IN ('USD', 'EUR', 'GBP', 'JPY')) FROM fact
UNION ALL
SELECT 'mart_item_performance', 'price_value', 'mart_item_performance_price_consistency',
  count(*) FILTER (WHERE price_value < 0) FROM perf"""
)


# Landed elements with their creation time parsed (ISO-8601 with Z or an offset),
# and the run-by-run marks: each landed date in order, the mark raised by the rows
# that run appends.
LANDED_RUNS_CTE = r"""
e AS (
  SELECT p.page_path, CAST(p.landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_date, x.itemId AS item_id,
    x.itemCreationDate AS creation_text,
    CASE WHEN regexp_full_match(x.itemCreationDate, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
         THEN TRY_CAST(x.itemCreationDate AS TIMESTAMPTZ) END AS created
  FROM search_pages p, unnest(p.itemSummaries) AS t(x)
),
days AS (
  SELECT landed_date, row_number() OVER (ORDER BY landed_date) AS i,
    (SELECT list(created) FROM e e2 WHERE e2.landed_date = d.landed_date AND created IS NOT NULL) AS created_list
  FROM (SELECT DISTINCT landed_date FROM e) d
),
marks AS (
  SELECT 1 AS i, (SELECT max(item_creation_date) FROM listing_raw) AS mark
  UNION ALL
  SELECT m.i + 1,
    CASE WHEN m.mark IS NULL THEN list_max(d.created_list)
         ELSE greatest(m.mark, coalesce(list_max(list_filter(d.created_list, lambda c: c > m.mark)), m.mark)) END
  FROM marks m JOIN days d ON d.i = m.i
  WHERE m.i < (SELECT max(i) FROM days)
)"""

LISTING_DROP_REPORT = "WITH RECURSIVE " + LANDED_RUNS_CTE + """
SELECT e.page_path, e.landed_date, e.item_id, e.creation_text,
  CASE WHEN e.created IS NULL THEN 'undated' ELSE 'not_newer' END AS reason
FROM e JOIN days d USING (landed_date) JOIN marks m ON m.i = d.i
WHERE e.created IS NULL OR (m.mark IS NOT NULL AND e.created <= m.mark)"""


STAGE_LISTINGS = _with(STAGED_CTE) + """
SELECT item_id, title, category_id, category_name, item_href, condition, condition_id,
  list_transform(thumbnail_images, lambda i: {'imageUrl': i.imageUrl}) AS thumbnail_images,
  list_transform(shipping_options, lambda o: {'shippingCostType': o.shippingCostType,
    'shippingCost': o.shippingCost, 'shipToLocations': CAST(o.shipToLocations AS VARCHAR)}) AS shipping_options,
  item_web_url,
  list_transform(additional_images, lambda i: {'imageUrl': i.imageUrl}) AS additional_images,
  adult_only, legacy_item_id, available_coupons, item_origin_date, item_creation_date,
  top_rated_buying_experience, priority_listing, listing_marketplace_id, image_url, price_value, price_currency,
  seller_username, seller_username_cleaned, seller_feedback_percentage, seller_feedback_score,
  item_location_country, buying_options, load_timestamp
FROM stg"""

READ_SEARCH_PAGES = """
SELECT x.itemId, x.legacyItemId, x.title, x.itemHref, x.itemWebUrl, x.condition, x.conditionId,
  x.listingMarketplaceId, x.itemOriginDate, x.itemCreationDate, x.adultOnly, x.availableCoupons,
  x.topRatedBuyingExperience, x.priorityListing, x.image, x.price, x.seller,
  CASE WHEN x.itemLocation IS NOT NULL THEN {'country': x.itemLocation.country} END AS itemLocation,
  x.leafCategoryIds,
  list_transform(x.categories, lambda c: CASE WHEN c IS NOT NULL THEN {'categoryName': c.categoryName} END) AS categories,
  x.buyingOptions, x.thumbnailImages, x.additionalImages,
  list_transform(x.shippingOptions, lambda o: CASE WHEN o IS NOT NULL THEN {'shippingCostType': o.shippingCostType,
    'shippingCost': o.shippingCost, 'shipToLocations': o.shipToLocations} END) AS shippingOptions
FROM search_pages p, unnest(p.itemSummaries) AS t(x)"""


# How each listing ended: its last report that gives a number of units, if any.
OUTCOME_CTE = f"""
final AS (
  SELECT item_id, ended_at, units_sold FROM listing_outcomes WHERE units_sold IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY reported_at DESC, units_sold DESC, ended_at DESC) = 1
),
scores AS (SELECT item_listing_sk, max(listing_quality_score) AS quality_score FROM perf GROUP BY ALL),
outcome AS (
  SELECT item_listing_sk, item_id, category_id, CAST(quality_score AS INTEGER) AS quality_score, created_at, ended_at, units_sold,
    units_sold > 0 AS sold,
    CAST(greatest(0, floor((epoch_us(ended_at) - epoch_us(created_at)) / 86400000000)) AS INTEGER)
      + CASE WHEN ended_at IS NULL THEN NULL ELSE 0 END AS days_listed
  FROM (SELECT item_id, {key('item_id')} AS item_listing_sk, max(category_id) AS category_id, min(item_creation_date) AS created_at
        FROM stg GROUP BY item_id)
  JOIN scores USING (item_listing_sk) LEFT JOIN final USING (item_id)
)"""

OUTCOME_CTES = (STAGED_CTE, FACT_CTE, SHIP_ROWS_CTE, IMAGE_ROWS_CTE, DIM_CONDITION_CTE, PERFORMANCE_CTE, OUTCOME_CTE)

FACT_LISTING_OUTCOME = _with(*OUTCOME_CTES) + "SELECT * FROM outcome"

# The share still unsold after a day is a product over all days with sales up to it.
TIME_TO_SALE_CURVE = _with(*OUTCOME_CTES) + """,
watched AS (
  SELECT category_id, coalesce(sold, false) AS sold, coalesce(days_listed, greatest(0, CAST(floor(
    (epoch_us((SELECT max(reported_at) FROM listing_outcomes)) - epoch_us(created_at)) / 86400000000) AS INTEGER))) AS duration
  FROM outcome
),
days AS (
  SELECT s.category_id, s.duration AS day, s.n AS sold_listings,
    (SELECT count(*) FROM watched w WHERE w.category_id IS NOT DISTINCT FROM s.category_id AND w.duration >= s.duration) AS at_risk
  FROM (SELECT category_id, duration, count(*) AS n FROM watched WHERE sold GROUP BY ALL) s
)
SELECT a.category_id, a.day, a.at_risk, a.sold_listings, product(1 - b.sold_listings / b.at_risk) AS unsold_share
FROM days a JOIN days b ON a.category_id IS NOT DISTINCT FROM b.category_id AND b.day <= a.day
GROUP BY ALL"""

QUALITY_CONVERSION_TREND = _with(*OUTCOME_CTES) + """
SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month, quality_score, count(*) AS listings,
  count(sold) AS closed_listings, count(*) FILTER (sold) AS sold_listings,
  count(*) FILTER (sold) / nullif(count(sold), 0) AS sold_share, median(days_listed) FILTER (sold) AS median_days_to_sale
FROM outcome GROUP BY 1, 2"""

FEATURE_CONVERSION_EFFECT = _with(*OUTCOME_CTES) + """,
cheap AS (
  SELECT DISTINCT item_id FROM fact JOIN
    (SELECT category_sk, quantile_cont(price_value, 0.25) AS p25 FROM fact GROUP BY ALL) USING (category_sk)
  WHERE price_value < p25
),
has AS (
  SELECT o.category_id, o.sold, unnest([
      {'f': 'top_rated', 'has': bool_or(coalesce(top_rated_buying_experience, false))},
      {'f': 'coupons', 'has': bool_or(coalesce(available_coupons, false))},
      {'f': 'priority', 'has': bool_or(coalesce(priority_listing, false))},
      {'f': 'low_shipping', 'has': bool_or(coalesce(shipping_cost <= 5, false))},
      {'f': 'new_condition', 'has': bool_or(coalesce(TRY_CAST(condition_id AS DOUBLE) IN (1000, 1500), false))},
      {'f': 'three_images', 'has': bool_or(image_count >= 3)},
      {'f': 'underpriced', 'has': o.item_id IN (SELECT item_id FROM cheap)}]) AS x
  FROM outcome o JOIN perf USING (item_listing_sk) WHERE o.sold IS NOT NULL GROUP BY o.item_id, o.category_id, o.sold
),
shares AS (
  SELECT category_id, x.f AS feature, count(*) FILTER (x.has) AS with_listings, count(*) FILTER (NOT x.has) AS without_listings,
    avg(CAST(sold AS INTEGER)) FILTER (x.has) AS with_sold_share, avg(CAST(sold AS INTEGER)) FILTER (NOT x.has) AS without_sold_share
  FROM has GROUP BY ALL
)
SELECT *, with_sold_share - without_sold_share AS effect FROM shares"""

INVENTORY_TURNOVER = _with(*OUTCOME_CTES) + """,
stay AS (
  SELECT category_id, sold, date_trunc('month', created_at AT TIME ZONE 'UTC') AS entered,
    CASE WHEN sold IS NOT NULL THEN date_trunc('month', greatest(created_at, ended_at) AT TIME ZONE 'UTC') END AS gone
  FROM outcome
),
grid AS (
  SELECT category_id, unnest(generate_series((SELECT min(entered) FROM stay), (SELECT max(greatest(entered, gone)) FROM stay), INTERVAL 1 MONTH)) AS month
  FROM (SELECT DISTINCT category_id FROM stay)
),
stock AS (
  SELECT g.category_id, CAST(month AS DATE) AS month,
    count(*) FILTER (entered < month AND coalesce(gone >= month, true)) AS opening_stock,
    count(*) FILTER (entered = month) AS listed,
    count(*) FILTER (gone = month AND sold) AS sold_listings,
    count(*) FILTER (gone = month AND NOT sold) AS unsold_listings,
    count(*) FILTER (entered <= month AND coalesce(gone > month, true)) AS closing_stock
  FROM grid g JOIN stay s ON g.category_id IS NOT DISTINCT FROM s.category_id GROUP BY ALL
)
SELECT *, sold_listings / nullif((opening_stock + closing_stock) / 2, 0) AS turnover FROM stock"""


# Price versions: the last price of each day, and a new version wherever it differs from the day before it.
PRICE_VERSIONS_CTE = """
daily AS (
  SELECT item_id, CAST(load_timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
    arg_max(price_value, (load_timestamp, price_value)) AS price_value
  FROM (SELECT item_id, load_timestamp, price_value FROM listing_raw
        UNION ALL SELECT item_id, load_timestamp, price_value FROM listing_sightings)
  WHERE price_value IS NOT NULL AND load_timestamp IS NOT NULL
  GROUP BY ALL
),
flagged AS (
  SELECT *, CAST(price_value IS DISTINCT FROM lag(price_value) OVER (PARTITION BY item_id ORDER BY day) AS INTEGER) AS fresh
  FROM daily
),
version_rows AS (SELECT *, sum(fresh) OVER (PARTITION BY item_id ORDER BY day) AS version FROM flagged),
versions AS (
  SELECT item_id, version, min(day) AS valid_from, any_value(price_value) AS price_value,
    count(*) AS days_seen, max(day) AS last_seen
  FROM version_rows GROUP BY item_id, version
)"""

LISTING_PRICE_HISTORY = _with(PRICE_VERSIONS_CTE) + """
SELECT item_id, valid_from, lead(valid_from) OVER w AS valid_to, price_value, days_seen, last_seen,
  CASE WHEN lag(price_value) OVER w > 0 THEN price_value / lag(price_value) OVER w - 1 END AS price_change
FROM versions WINDOW w AS (PARTITION BY item_id ORDER BY version)"""

SALES_REVENUE = f"""
WITH outcome AS ({FACT_LISTING_OUTCOME}),
{PRICE_VERSIONS_CTE},
sale AS (
  SELECT o.*,
    (SELECT max(price_currency) FROM listing_raw r WHERE r.item_id = o.item_id) AS price_currency,
    (SELECT arg_max(v.price_value, v.valid_from) FROM versions v
      WHERE v.item_id = o.item_id AND v.valid_from <= CAST(o.ended_at AT TIME ZONE 'UTC' AS DATE)) AS price,
    (SELECT arg_min(v.price_value, v.valid_from) FROM versions v WHERE v.item_id = o.item_id) AS first_price
  FROM outcome o WHERE sold
)
SELECT CAST(date_trunc('month', ended_at AT TIME ZONE 'UTC') AS DATE) AS month, category_id, price_currency,
  count(*) AS sold_listings, CAST(sum(units_sold) AS BIGINT) AS units_sold,
  count(*) FILTER (WHERE NOT coalesce(price > 0, false)) AS unpriced_listings,
  sum(units_sold * price) FILTER (WHERE price > 0) AS revenue,
  sum(units_sold * first_price) FILTER (WHERE price > 0) AS first_price_revenue
FROM sale GROUP BY ALL"""

QUARANTINE_FAILING_LISTINGS = """
WITH judged AS (
  SELECT *, CASE WHEN price_value IS NULL THEN 'missing_price' WHEN price_value < 0 THEN 'negative_price'
    WHEN price_currency NOT IN ('USD', 'EUR', 'GBP', 'JPY') THEN 'foreign_currency' END AS fault
  FROM listing_raw
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id, fault IS NULL
    ORDER BY load_timestamp DESC NULLS LAST, price_value DESC NULLS LAST, title DESC NULLS LAST) AS place
  FROM judged
)
SELECT item_id, load_timestamp, price_value, coalesce(fault, 'repeated') AS reason
FROM ranked WHERE fault IS NOT NULL OR place > 1"""


SAME_PRODUCT_OFFERS = _with(STAGED_CTE).rstrip() + r""",
latest AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY load_timestamp DESC NULLS LAST, price_value DESC NULLS LAST,
    title DESC NULLS LAST, price_currency DESC NULLS LAST, condition_id DESC NULLS LAST, category_id DESC NULLS LAST) AS place
  FROM stg
),
words AS (
  SELECT item_id, seller_username, condition_id, category_id, price_value, upper(trim(price_currency)) AS price_currency,
    string_split(trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g')), ' ') AS w
  FROM latest WHERE place = 1 AND price_value > 0 AND seller_username IS NOT NULL AND price_currency IS NOT NULL
),
placed AS (
  SELECT *, list_position(list_transform(w[1:6], lambda x: regexp_full_match(x, '[a-z]+-?[0-9][a-z0-9-]*')), true) AS model FROM words
),
offer AS (SELECT *, replace(array_to_string(w[1:model], ' '), '-', '') AS product FROM placed WHERE model > 0),
market AS (SELECT *, price_value / median(price_value) OVER (PARTITION BY category_id, price_currency) AS level FROM offer),
leveled AS (SELECT *, level / median(level) OVER (PARTITION BY condition_id) AS price_level FROM market),
compared AS (
  SELECT a.product, a.item_id, a.seller_username, a.condition_id, a.price_value, a.price_currency,
    count(*) AS offers, count(DISTINCT b.seller_username) AS sellers, a.price_level,
    exp(avg(ln(b.price_level)) FILTER (b.seller_username <> a.seller_username)) AS others
  FROM leveled a JOIN leveled b USING (product) GROUP BY ALL
)
SELECT * EXCLUDE (others), price_level / others AS price_ratio, price_level / others < 0.75 AS underpriced
FROM compared WHERE sellers > 1"""


def all_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL."""
    return {
        "fact_listing_outcome": FACT_LISTING_OUTCOME,
        "listing_price_history": LISTING_PRICE_HISTORY,
        "same_product_offers": SAME_PRODUCT_OFFERS,
        "sales_revenue": SALES_REVENUE,
        "quarantine_failing_listings": QUARANTINE_FAILING_LISTINGS,
        "time_to_sale_curve": TIME_TO_SALE_CURVE,
        "quality_conversion_trend": QUALITY_CONVERSION_TREND,
        "feature_conversion_effect": FEATURE_CONVERSION_EFFECT,
        "inventory_turnover": INVENTORY_TURNOVER,
        "stage_listings": STAGE_LISTINGS,
        "read_search_pages": READ_SEARCH_PAGES,
        "fact_item_listing": FACT_ITEM_LISTING,
        "dim_condition": DIM_CONDITION,
        "dim_category": DIM_CATEGORY,
        "dim_date": DIM_DATE,
        "dim_buying_option": DIM_BUYING_OPTION,
        "dim_shipping_option": DIM_SHIPPING_OPTION,
        "dim_image": DIM_IMAGE,
        "bridge_item_buying_option": BRIDGE_ITEM_BUYING_OPTION,
        "bridge_item_shipping_option": BRIDGE_ITEM_SHIPPING_OPTION,
        "bridge_item_image": BRIDGE_ITEM_IMAGE,
        "seller_history": SELLER_HISTORY,
        "dim_seller": DIM_SELLER,
        "check_seller_open_versions": CHECK_SELLER_OPEN_VERSIONS,
        "scd2_apply": SCD2_APPLY,
        "snapshot_sellers": SNAPSHOT_SELLERS,
        "seller_feedback_trend": SELLER_FEEDBACK_TREND,
        "seller_feedback_at_creation": SELLER_FEEDBACK_AT_CREATION,
        "mart_category_price_bands_exact": MART_CATEGORY_PRICE_BANDS_EXACT,
        "mart_condition_price_index": MART_CONDITION_PRICE_INDEX,
        "mart_item_performance": MART_ITEM_PERFORMANCE,
        "condition_price_index_labelled": CONDITION_PRICE_INDEX_LABELLED,
        "check_not_null": CHECK_NOT_NULL,
        "check_unique": CHECK_UNIQUE,
        "check_relationship": CHECK_RELATIONSHIP,
        "check_accepted_values": CHECK_ACCEPTED_VALUES,
        "check_non_negative": CHECK_NON_NEGATIVE,
        "conflicting_dimension_labels": CONFLICTING_DIMENSION_LABELS,
        "new_vs_used_price_premium": NEW_VS_USED_PRICE_PREMIUM,
        "condition_price_by_category": CONDITION_PRICE_BY_CATEGORY,
        "category_price_volatility": CATEGORY_PRICE_VOLATILITY,
        "country_category_performance": COUNTRY_CATEGORY_PERFORMANCE,
        "marketplace_listing_quality": MARKETPLACE_LISTING_QUALITY,
        "quality_price_relationship": QUALITY_PRICE_RELATIONSHIP,
        "coupon_price_effect": COUPON_PRICE_EFFECT,
        "underpriced_listings": UNDERPRICED_LISTINGS,
        "category_price_outliers": CATEGORY_PRICE_OUTLIERS,
        "top_sellers_per_category": TOP_SELLERS_PER_CATEGORY,
        "free_shipping_share": FREE_SHIPPING_SHARE,
        "buying_option_mix": BUYING_OPTION_MIX,
        "image_count_distribution": IMAGE_COUNT_DISTRIBUTION,
        "daily_new_listings": DAILY_NEW_LISTINGS,
        "rolling_category_median_price": ROLLING_CATEGORY_MEDIAN_PRICE,
        "monthly_category_price_bands": MONTHLY_CATEGORY_PRICE_BANDS,
        "seller_listing_summary": SELLER_LISTING_SUMMARY,
        "seller_price_positioning": SELLER_PRICE_POSITIONING,
        "latest_listing_state": LATEST_LISTING_STATE,
        "duplicate_listings_report": DUPLICATE_LISTINGS_REPORT,
        "batch_audit": BATCH_AUDIT,
        "listing_price_changes": LISTING_PRICE_CHANGES,
        "quality_report": QUALITY_REPORT,
        "listing_drop_report": LISTING_DROP_REPORT,
    }


# Queries whose output holds structs; their SQL is compared by the tests, which
# normalise nested values, but is not offered as flat-table SQL.
NESTED_OUTPUT = {"stage_listings", "read_search_pages"}


def flat_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL, for queries whose columns are scalars or arrays."""
    return {name: sql for name, sql in all_queries().items() if name not in NESTED_OUTPUT}

