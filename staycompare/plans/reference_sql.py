"""DuckDB SQL stating what the jobs return, over views named after the raw sources.

Each constant is one standalone query; the tests run it in DuckDB over the same
Parquet files and compare its rows with the Spark job's. The SQL is written
independently of the Spark plans (windows instead of ``min_by``, RE2 patterns
without lookahead) so that the two can disagree if either is wrong. Queries
whose output holds maps, or is an estimate, have no constant here; their tests
check them another way.
"""

from __future__ import annotations

from staycompare.functions.geo import alias_pairs

KEY = "domain_id, domain_hotel_id"


def fold(x: str) -> str:
    return f"replace(replace(lower(strip_accents({x})), 'đ', 'd'), 'ð', 'd')"


def jtrim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def last_part(x: str, sep: str, sep_re: str) -> str:
    return f"string_split(regexp_replace({x}, '({sep_re})+$', ''), '{sep}')[-1]"


def before_each(x: str, follower_re: str) -> str:
    return f"array_to_string(regexp_extract_all({x}, '(.+){follower_re}', 1), '')"


def bracket(x: str) -> str:
    return before_each(last_part(x, "(", "\\("), "\\)")


def name_key(x: str) -> str:
    s = f"lower(strip_accents({x}))"
    s = f"replace(replace(replace({s}, 'khach san', 'hotel'), 'nha nghi', 'mini hotel'), 'nha dan', 'home stay')"
    s = f"replace(replace({s}, 'đ', 'd'), 'ð', 'd')"
    s = last_part(s, ", ", ", ")
    return jtrim(f"(CASE WHEN contains({s}, '(') THEN {bracket(s)} ELSE {s} END)")


def search_key(x: str) -> str:
    return jtrim(f"replace(replace(strip_accents(lower({x})), 'đ', 'd'), 'ð', 'd')")


def price_text(x: str) -> str:
    return f"format('{{:,}}', CAST(round_even({x}, 0) AS BIGINT))"


def sigmoid(x: str) -> str:
    return f"(1.0 / (1.0 + exp(-({x}))))"


def z(c: str) -> str:
    return f"CAST(CASE WHEN {c} = -1 THEN 0 ELSE {c} END AS DOUBLE)"


def aliases_sql(compat: bool = False) -> str:
    return "SELECT * FROM (VALUES " + ", ".join(
        f"('{p}', '{v}')" for p, v in sorted(alias_pairs(compat).items())
    ) + ") AS t(place, province)"


ALIASES = aliases_sql()


def place_ctes(src: str, out: str) -> str:
    """CTEs turning ``src(id, address)`` into ``out(id, place)``."""
    dropped = " OR ".join(f"contains(a7, '{b}')" for b in ("(tinh)", "(va vung lan can)", "(va vung phu can)", "()"))
    noise = "(tinh | province|thanh pho | district|khu vuc tp\\. |city| municipality)|s1-1516 |tp.|\\d"
    return f"""
{out}_1 AS (SELECT id, replace(replace(regexp_replace(replace(replace(lower(strip_accents(address)),
      'hanoi', 'ha noi'), 'h chi minh', 'ho chi minh'), '{noise}', '', 'g'), ' -', ''), 'đ', 'd') AS a0 FROM {src}),
{out}_2 AS (SELECT id, replace(replace(a0, 'ð', 'd'), '.', ', ') AS a4 FROM {out}_1),
{out}_3 AS (SELECT id, CASE WHEN contains(a4, ', viet') THEN {before_each('a4', ', viet')} ELSE a4 END AS a5 FROM {out}_2),
{out}_4 AS (SELECT id, CASE WHEN contains(a5, ', xa trang bom') OR contains(a5, ', xa tam phuoc')
      THEN {before_each('a5', ', xa')}
      WHEN contains(a5, ', phum banteai dek') THEN {before_each('a5', ', phum banteai dek')} ELSE a5 END AS a6
    FROM {out}_3),
{out}_5 AS (SELECT id, {last_part('a6', ', ', ', ')} AS a7 FROM {out}_4),
{out} AS (SELECT id, {jtrim(f"(CASE WHEN contains(a7, '(') THEN (CASE WHEN {dropped} THEN {before_each('a7', chr(92) + '(')} ELSE {bracket('a7')} END) ELSE a7 END)")} AS place
    FROM {out}_5)"""


DEDUP = f"""
dedup AS (
  SELECT id, domain_id, domain_hotel_id, name, address, star_number, overall_score, checkin_time,
         checkout_time, crawled_at
  FROM (SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY CAST(id AS VARCHAR)) AS rn
        FROM hotel_mapping WHERE address IS NOT NULL) WHERE rn = 1)"""

def prepared_ctes(compat: bool = False) -> str:
    price = "coalesce(pr.final_amount_min, 0.0)" if compat else "pr.final_amount_min"
    return f"""{DEDUP},
{place_ctes("dedup", "dplace")},
aliases AS ({aliases_sql(compat)}),
located AS (
  SELECT d.*, pl.place, coalesce(al.province, pl.place) AS province
  FROM dedup d JOIN dplace pl USING (id) LEFT JOIN aliases al ON al.place = pl.place),
prov AS (SELECT name_no_accent AS province, min(id) AS province_id FROM province GROUP BY 1),
urls AS (SELECT {KEY}, min(url) AS url FROM hotel_url GROUP BY ALL),
prices AS (SELECT {KEY}, min(CASE WHEN final_amount_min > 0 THEN final_amount_min END) AS final_amount_min
           FROM hotel_price_daily GROUP BY ALL),
reviews AS (SELECT {KEY}, count(review_id) AS review FROM hotel_review GROUP BY ALL),
provs AS (SELECT id AS domain_id, min(name) AS domain FROM provider GROUP BY 1),
prepared AS (
  SELECT CAST(l.id AS VARCHAR) AS hotel_id, l.domain_id, l.domain_hotel_id, l.name, l.address, l.star_number,
         l.overall_score, l.checkin_time, l.checkout_time, u.url, {price} AS final_amount_min, l.province,
         coalesce(pv.province_id, 0) AS province_id, d.domain, coalesce(r.review, 0) AS review
  FROM located l
  LEFT JOIN urls u ON u.domain_id = l.domain_id AND u.domain_hotel_id = l.domain_hotel_id
  LEFT JOIN prices pr ON pr.domain_id = l.domain_id AND pr.domain_hotel_id = l.domain_hotel_id
  LEFT JOIN reviews r ON r.domain_id = l.domain_id AND r.domain_hotel_id = l.domain_hotel_id
  LEFT JOIN prov pv ON pv.province = l.province
  LEFT JOIN provs d ON d.domain_id = l.domain_id
  WHERE l.place <> 'trung quoc')"""


PREPARED = prepared_ctes()

FLAGS = ["night_club", "relax_spa", "relax_massage", "relax_steam_room", "relax_outdoor_pool", "relax_sauna"]
SCORE_INPUTS = ["relax_spa", "relax_massage", "relax_outdoor_pool", "relax_sauna", "cleanliness_score", "meal_score"]


def service_sum(prefix: str = "") -> str:
    return " + ".join(z(prefix + c) for c in SCORE_INPUTS)


SERVICE_SUM = service_sum()

SERVICE = f"""
svc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY
          {", ".join(f + " NULLS FIRST" for f in FLAGS)}) AS rn FROM hotel_service) WHERE rn = 1),
qual AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY hotel_id ORDER BY
          cleanliness_score NULLS FIRST, meal_score NULLS FIRST) AS rn FROM hotel_quality) WHERE rn = 1),
svcq AS (SELECT s.*, q.cleanliness_score, q.meal_score FROM svc s LEFT JOIN qual q USING (hotel_id))"""

SCORES = f"""{SERVICE},
scores AS (
  SELECT CAST(s.hotel_id AS VARCHAR) AS hotel_id, {", ".join("s." + f for f in FLAGS)},
         s.cleanliness_score, s.meal_score, d.domain_id, d.domain_hotel_id,
         {sigmoid(f"({SERVICE_SUM}) / 30.0")} AS scoreservice
  FROM svcq s LEFT JOIN dedup d ON d.id = s.hotel_id)"""

MASTERS = """
masters AS (
  SELECT CAST(id AS VARCHAR) AS id, province_id, name, address, star_number, overall_score, checkin_time,
         checkout_time, description, updated_at
  FROM hotel_master WHERE province_id IS NOT NULL)"""

def matched_ctes(compat: bool = False) -> str:
    empty = "" if compat else " AND m.norm_name <> ''"
    return f"""{prepared_ctes(compat)},{SCORES},{MASTERS},
ranked AS (
  SELECT p.*, s.scoreservice, coalesce(s.scoreservice / {sigmoid("p.final_amount_min / 2000000.0")}, 0) AS rank
  FROM prepared p LEFT JOIN scores s
    ON s.hotel_id = p.hotel_id AND s.domain_hotel_id = p.domain_hotel_id AND s.domain_id = p.domain_id),
mnames AS (SELECT *, {name_key("name")} AS norm_name FROM masters),
lnames AS (SELECT *, {name_key("name")} AS norm_name FROM ranked),
pairs AS (
  SELECT m.id, l.domain_id, l.domain_hotel_id, m.province_id, m.norm_name, l.final_amount_min, l.domain,
         l.province, l.rank, l.review, l.url, l.star_number AS listing_stars, m.star_number AS master_stars,
         CASE WHEN l.final_amount_min > 0 THEN 0 ELSE 1 END AS unpriced
  FROM mnames m JOIN lnames l ON m.province_id = l.province_id AND m.norm_name = l.norm_name
  WHERE m.province_id BETWEEN 1 AND 63{empty}),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY unpriced, final_amount_min NULLS FIRST,
         domain_id NULLS FIRST, domain_hotel_id NULLS FIRST) AS opos
  FROM pairs)"""


MATCHED = matched_ctes()

def catalog_ctes(compat: bool = False) -> str:
    if compat:
        lowest = f"SELECT id, min({price_text('final_amount_min')}) AS price FROM pairs GROUP BY id"
    else:
        lowest = f"""SELECT id, CASE WHEN min(CASE WHEN final_amount_min > 0 THEN final_amount_min END) IS NOT NULL
               THEN {price_text("min(CASE WHEN final_amount_min > 0 THEN final_amount_min END)")} END AS price
           FROM pairs GROUP BY id"""
    return f"""{matched_ctes(compat)},
lowest AS ({lowest}),
catalog AS (
  SELECT o.id, o.domain AS provider, o.province, m.norm_name AS name, o.rank, o.review, m.address,
         m.star_number, m.overall_score, m.checkin_time, m.checkout_time, lw.price
  FROM ordered o JOIN mnames m ON m.id = o.id JOIN lowest lw ON lw.id = o.id
  WHERE o.opos = 1),
searchable AS (
  SELECT * FROM catalog
  WHERE price IS NOT NULL AND id IS NOT NULL AND provider IS NOT NULL AND name IS NOT NULL
    AND address IS NOT NULL AND rank IS NOT NULL AND review IS NOT NULL AND star_number IS NOT NULL
    AND overall_score IS NOT NULL AND checkin_time IS NOT NULL AND checkout_time IS NOT NULL),
pages AS (
  SELECT province, CAST(floor((pos - 1) / 5) AS INTEGER) AS page, pos, id, provider, name, price, rank, review
  FROM (SELECT *, CAST(row_number() OVER (PARTITION BY province ORDER BY rank DESC, id) AS INTEGER) AS pos
        FROM searchable)),
requests AS (
  SELECT request_id, key, {search_key("key")} AS norm_key, page, requested_at,
         coalesce(key IS NOT NULL AND page IS NOT NULL AND page >= 0, false) AS valid
  FROM search_request)"""


CATALOG = catalog_ctes()

# -- one query per job --------------------------------------------------------------------

DEDUP_LISTINGS_SQL = f"WITH {DEDUP} SELECT * FROM dedup"

COUNT_REVIEWS_SQL = f"SELECT {KEY}, count(review_id) AS review FROM hotel_review GROUP BY ALL"

ATTACH_URLS_SQL = f"""WITH {DEDUP}
SELECT d.domain_id, d.domain_hotel_id, u.url FROM dedup d
LEFT JOIN (SELECT {KEY}, min(url) AS url FROM hotel_url GROUP BY ALL) u
  ON u.domain_id = d.domain_id AND u.domain_hotel_id = d.domain_hotel_id"""

LOWEST_LISTING_PRICE_SQL = f"""
SELECT {KEY}, min(CASE WHEN final_amount_min > 0 THEN final_amount_min END) AS final_amount_min,
       count(*) AS n_quotes, count(CASE WHEN final_amount_min > 0 THEN 1 END) AS n_valid
FROM hotel_price_daily GROUP BY ALL"""

DAILY_LOWEST_PRICE_SQL = f"""
SELECT {KEY}, price_date, min(CASE WHEN final_amount_min > 0 THEN final_amount_min END) AS min_price,
       count(*) AS quotes
FROM hotel_price_daily GROUP BY ALL HAVING min_price IS NOT NULL"""

DUPLICATE_LISTING_KEYS_SQL = f"""WITH {DEDUP}
SELECT m.domain_id, m.domain_hotel_id, count(*) AS rows, any_value(d.id) AS kept_id,
       count(DISTINCT m.name) AS distinct_names
FROM hotel_mapping m LEFT JOIN dedup d
  ON d.domain_hotel_id = m.domain_hotel_id AND d.domain_id IS NOT DISTINCT FROM m.domain_id
GROUP BY m.domain_id, m.domain_hotel_id HAVING count(*) >= 2"""

PRICE_KEYS_SQL = f"""
SELECT {KEY}, price_date,
  CASE WHEN domain_id IS NOT NULL THEN coalesce(CAST(domain_hotel_id AS VARCHAR), 'null') || '_' ||
       CAST(domain_id AS VARCHAR) || '_' || coalesce(strftime(price_date, '%Y-%m-%d'), 'null') END AS price_key
FROM hotel_price_daily"""

LATE_PRICE_QUOTES_SQL = """
SELECT domain_id, count(*) AS quotes,
       count(CASE WHEN epoch_us(crawled_at) >= (CAST(price_date AS DATE) - DATE '1970-01-01' + 1) * 86400000000
             THEN 1 END) AS late,
       count(CASE WHEN epoch_us(crawled_at) >= (CAST(price_date AS DATE) - DATE '1970-01-01' + 1) * 86400000000
             THEN 1 END) / count(*) AS late_share
FROM hotel_price_daily GROUP BY domain_id"""

LOAD_LISTING_SOURCE_SQL = """
SELECT CAST(id AS VARCHAR) AS hotel_id, domain_id, domain_hotel_id, name, address, star_number, overall_score,
       checkin_time, checkout_time FROM hotel_mapping"""

LOAD_PRICE_SOURCE_SQL = f"SELECT {KEY}, price_date, final_amount_min FROM hotel_price_daily"

LOAD_REVIEW_SOURCE_SQL = f"SELECT review_id, {KEY} FROM hotel_review"

LOAD_SEARCH_REQUESTS_SQL = f"""
SELECT request_id, key, {search_key("key")} AS norm_key, page, requested_at,
       coalesce(key IS NOT NULL AND page IS NOT NULL AND page >= 0, false) AS valid
FROM search_request"""

NORMALIZE_SEARCH_KEYS_SQL = f"""
SELECT key, {search_key("key")} AS norm_key, count(*) AS requests
FROM search_request WHERE key IS NOT NULL GROUP BY key"""

FOLD_MASTER_NAMES_SQL = f"SELECT id, {fold('name')} AS folded FROM hotel_master"

NORMALIZE_HOTEL_NAMES_SQL = f"""
SELECT 'listing' AS side, id, {name_key("name")} AS norm_name FROM hotel_mapping
UNION ALL
SELECT 'master' AS side, id, {name_key("name")} AS norm_name FROM hotel_master"""

CLEAN_DESCRIPTIONS_SQL = f"""
SELECT id, coalesce({jtrim("regexp_replace(description, '(</?a>|</?a\\s[^>\\n]*>)|<[^>\\n]*>', '\\1', 'g')")}, '')
       AS clean
FROM hotel_master"""

EXTRACT_PROVINCE_SQL = f"""WITH src AS (SELECT id, address FROM hotel_mapping),
{place_ctes("src", "places")}
SELECT id, place FROM places"""

RESOLVE_PROVINCE_ALIAS_SQL = f"""WITH src AS (SELECT id, address FROM hotel_mapping),
{place_ctes("src", "places")},
aliases AS ({ALIASES})
SELECT DISTINCT p.place, coalesce(a.province, p.place) AS province
FROM places p LEFT JOIN aliases a ON a.place = p.place WHERE p.place IS NOT NULL"""

LISTING_PROVINCE_SQL = f"""WITH src AS (SELECT id, address FROM hotel_mapping),
{place_ctes("src", "places")},
aliases AS ({ALIASES}),
prov AS (SELECT name_no_accent AS province, min(id) AS province_id FROM province GROUP BY 1),
located AS (SELECT p.id, p.place, coalesce(a.province, p.place) AS province
            FROM places p LEFT JOIN aliases a ON a.place = p.place)
SELECT l.id, l.place, l.province, pv.province_id FROM located l LEFT JOIN prov pv ON pv.province = l.province"""

PREPARE_LISTINGS_SQL = f"WITH {PREPARED} SELECT * FROM prepared"

PREPARE_MASTERS_SQL = f"WITH {MASTERS} SELECT * FROM masters"

PREPARE_SERVICE_SCORES_SQL = f"WITH {DEDUP},{SCORES} SELECT * FROM scores"

CONFORM_PROVINCES_SQL = "SELECT id AS province_id, name_no_accent AS province FROM province"

CONFORM_PROVIDERS_SQL = "SELECT id AS domain_id, name AS domain FROM provider"

SCORE_SERVICE_SQL = f"""WITH {SERVICE}
SELECT m.id, {sigmoid(f"({service_sum('s.')}) / 30.0")} AS scoreservice
FROM hotel_mapping m LEFT JOIN svcq s ON s.hotel_id = m.id"""

SCORE_PRICE_SQL = f"WITH {PREPARED} SELECT {KEY}, {sigmoid('final_amount_min / 2000000.0')} AS price_score FROM prepared"

VALUE_RANK_SQL = f"WITH {MATCHED} SELECT {KEY}, scoreservice, rank FROM ranked"

FORMAT_PRICES_SQL = f"""WITH {PREPARED}
SELECT {KEY}, CASE WHEN final_amount_min IS NOT NULL THEN {price_text("final_amount_min")} END AS price_text
FROM prepared"""

MATCH_HOTELS_SQL = f"WITH {MATCHED} SELECT id, {KEY}, province_id, norm_name FROM pairs"

REPRESENTATIVE_OFFER_SQL = f"""WITH {MATCHED}
SELECT id, {KEY}, domain AS provider, province, rank, review FROM ordered WHERE opos = 1"""

LOWEST_HOTEL_PRICE_SQL = f"""WITH {MATCHED}
SELECT id, min(CASE WHEN final_amount_min > 0 THEN final_amount_min END) AS min_price,
       CASE WHEN min(CASE WHEN final_amount_min > 0 THEN final_amount_min END) IS NOT NULL
            THEN {price_text("min(CASE WHEN final_amount_min > 0 THEN final_amount_min END)")} END AS price,
       count(*) AS offers, count(CASE WHEN final_amount_min > 0 THEN 1 END) AS priced_offers
FROM pairs GROUP BY id"""

PRICE_SPREAD_PER_HOTEL_SQL = f"""WITH {MATCHED}
SELECT id, count(*) AS offers, min(final_amount_min) AS min_price, max(final_amount_min) AS max_price,
       max(final_amount_min) - min(final_amount_min) AS saving,
       (max(final_amount_min) - min(final_amount_min)) / max(final_amount_min) AS saving_share
FROM pairs WHERE final_amount_min > 0 GROUP BY id HAVING count(*) >= 2"""

STAR_MISMATCH_LISTINGS_SQL = f"""WITH {MATCHED}
SELECT id, {KEY}, master_stars, listing_stars FROM pairs
WHERE master_stars IS NOT NULL AND listing_stars IS NOT NULL AND master_stars <> listing_stars"""

UNMATCHED_LISTINGS_SQL = f"""WITH {MATCHED}
SELECT l.domain_id, l.domain_hotel_id, l.province_id, l.norm_name,
       CASE WHEN l.province_id IS NULL OR l.province_id NOT BETWEEN 1 AND 63 THEN 'no_province'
            WHEN l.norm_name IS NULL OR l.norm_name = '' THEN 'empty_name'
            ELSE 'no_master_name' END AS cause
FROM lnames l
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.domain_hotel_id = l.domain_hotel_id
                  AND p.domain_id IS NOT DISTINCT FROM l.domain_id)"""

UNMATCHED_MASTERS_SQL = f"""WITH {MATCHED}
SELECT id, province_id, norm_name FROM mnames m WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.id = m.id)"""

MATCH_COVERAGE_BY_PROVINCE_SQL = f"""WITH {MATCHED},
ids AS (SELECT province_id FROM masters UNION SELECT province_id FROM prepared)
SELECT i.province_id,
  (SELECT count(*) FROM masters m WHERE m.province_id = i.province_id) AS masters,
  (SELECT count(DISTINCT id) FROM pairs p WHERE p.province_id = i.province_id) AS matched_masters,
  (SELECT count(*) FROM prepared l WHERE l.province_id = i.province_id) AS listings,
  (SELECT count(*) FROM (SELECT DISTINCT domain_id, domain_hotel_id FROM pairs p
                         WHERE p.province_id = i.province_id)) AS matched_listings,
  (SELECT count(*) FROM pairs p WHERE p.province_id = i.province_id) AS pairs
FROM ids i"""

PROVIDER_COVERAGE_SQL = f"""WITH {MATCHED},
raw AS (SELECT domain_id, count(*) AS raw_rows FROM hotel_mapping GROUP BY 1),
prep AS (SELECT domain_id, any_value(domain) AS domain, count(*) AS listings, count(final_amount_min) AS priced,
                count(CASE WHEN province_id BETWEEN 1 AND 63 THEN 1 END) AS located FROM prepared GROUP BY 1),
matched AS (SELECT domain_id, count(*) AS matched FROM (SELECT DISTINCT domain_id, domain_hotel_id FROM pairs)
            GROUP BY 1)
SELECT p.domain_id, p.domain, coalesce(r.raw_rows, 0) AS raw_rows, p.listings, p.priced, p.located,
       coalesce(m.matched, 0) AS matched
FROM prep p LEFT JOIN raw r ON r.domain_id IS NOT DISTINCT FROM p.domain_id
LEFT JOIN matched m ON m.domain_id IS NOT DISTINCT FROM p.domain_id"""

AMBIGUOUS_MATCHES_SQL = f"""WITH {MATCHED}
SELECT {KEY}, count(*) AS masters, list(id ORDER BY id) AS master_ids FROM pairs
GROUP BY ALL HAVING count(*) >= 2"""

MASTER_NAME_COLLISIONS_SQL = f"""WITH {MASTERS},
mnames AS (SELECT *, {name_key("name")} AS norm_name FROM masters)
SELECT province_id, norm_name, count(*) AS n, list(id ORDER BY id) AS ids FROM mnames
WHERE province_id BETWEEN 1 AND 63 AND norm_name IS NOT NULL AND norm_name <> ''
GROUP BY ALL HAVING count(*) >= 2"""

HOTEL_PRICE_CALENDAR_SQL = f"""WITH {MATCHED},
daily AS (SELECT {KEY}, price_date, min(CASE WHEN final_amount_min > 0 THEN final_amount_min END) AS min_price
          FROM hotel_price_daily GROUP BY ALL HAVING min_price IS NOT NULL),
joined AS (SELECT p.id, d.* FROM daily d JOIN pairs p
           ON p.domain_id = d.domain_id AND p.domain_hotel_id = d.domain_hotel_id)
SELECT id, price_date, min_price, domain_id, domain_hotel_id, providers FROM (
  SELECT *, count(*) OVER (PARTITION BY id, price_date) AS providers,
         row_number() OVER (PARTITION BY id, price_date ORDER BY min_price, domain_id, domain_hotel_id) AS rn
  FROM joined) WHERE rn = 1"""

REVIEW_COUNTS_BY_PROVINCE_SQL = f"""WITH {PREPARED}
SELECT province, domain_id, count(*) AS listings, sum(review) AS reviews, max(review) AS max_review
FROM prepared GROUP BY ALL"""

QUARANTINE_LISTINGS_SQL = f"""WITH {PREPARED},
reasons AS (
  SELECT m.id, m.domain_id, m.domain_hotel_id,
    CASE WHEN m.address IS NULL THEN 'no_address'
         WHEN d.id IS NULL OR d.id <> m.id THEN 'duplicate'
         WHEN pl.place = 'trung quoc' THEN 'foreign' END AS reason
  FROM hotel_mapping m
  LEFT JOIN dedup d ON d.domain_hotel_id = m.domain_hotel_id AND d.domain_id IS NOT DISTINCT FROM m.domain_id
  LEFT JOIN dplace pl ON pl.id = m.id)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

TOP_HOTELS_PER_PROVINCE_SQL = f"WITH {CATALOG} SELECT province, pos, id, provider, name, price, rank FROM pages WHERE pos <= 10"

SEARCH_ALL_PAGES_SQL = f"WITH {CATALOG} SELECT province, page, pos, id, provider, name, price, rank FROM pages"

SEARCH_MANY_SQL = f"""WITH {CATALOG}
SELECT r.request_id, CAST(p.pos - p.page * 5 AS INTEGER) AS pos, p.id, p.provider, p.name, p.price, p.rank, p.review
FROM requests r JOIN pages p ON p.province = r.norm_key AND p.page = r.page WHERE r.valid"""

SEARCH_ZERO_RESULTS_SQL = f"""WITH {CATALOG},
answered AS (SELECT DISTINCT province, page FROM pages),
last AS (SELECT province, max(page) AS last_page FROM pages GROUP BY 1)
SELECT r.norm_key, count(*) AS requests, count(l.last_page) AS beyond_last
FROM requests r LEFT JOIN last l ON l.province = r.norm_key
WHERE r.valid AND NOT EXISTS (SELECT 1 FROM answered a WHERE a.province = r.norm_key AND a.page = r.page)
GROUP BY r.norm_key"""

CATALOG_PROVINCE_COUNTS_SQL = f"""WITH {CATALOG}
SELECT c.province, count(*) AS hotels, count(c.price) AS priced,
       count(s.id) AS searchable, CAST(ceil(count(s.id) / 5) AS BIGINT) AS pages
FROM catalog c LEFT JOIN searchable s ON s.id = c.id GROUP BY c.province"""

CHEAPEST_PROVIDER_SHARE_SQL = f"""WITH {CATALOG},
per AS (SELECT province, provider, count(*) AS hotels FROM catalog WHERE price IS NOT NULL GROUP BY ALL)
SELECT province, provider, hotels, hotels / sum(hotels) OVER (PARTITION BY province) AS share FROM per"""

HOTEL_OFFERS_SQL = f"""WITH {CATALOG}
SELECT id, CAST(opos AS INTEGER) AS offer_pos, coalesce(domain, '') AS provider,
       coalesce(CASE WHEN final_amount_min IS NOT NULL THEN {price_text("final_amount_min")} END, '') AS price,
       coalesce(url, '') AS url
FROM ordered"""

REVIEW_RATING_SUMMARY_SQL = f"""
SELECT {KEY}, count(review_id) AS reviews, count(rating) AS rated, avg(rating) AS mean_rating,
       stddev_samp(rating) AS rating_stddev, min(reviewed_at) AS first_review, max(reviewed_at) AS last_review
FROM hotel_review GROUP BY ALL"""

CHEAPEST_HOTELS_BY_DATE_SQL = f"""WITH {CATALOG},
daily AS (SELECT {KEY}, price_date, min(CASE WHEN final_amount_min > 0 THEN final_amount_min END) AS min_price
          FROM hotel_price_daily GROUP BY ALL HAVING min_price IS NOT NULL),
calendar AS (
  SELECT id, price_date, min_price, domain_id, domain_hotel_id FROM (
    SELECT p.id, d.*, row_number() OVER (PARTITION BY p.id, d.price_date
           ORDER BY d.min_price, d.domain_id, d.domain_hotel_id) AS rn
    FROM daily d JOIN pairs p ON p.domain_id = d.domain_id AND p.domain_hotel_id = d.domain_hotel_id)
  WHERE rn = 1)
SELECT province, price_date, pos, id, name, min_price, domain_id, domain_hotel_id FROM (
  SELECT c.province, k.price_date, CAST(row_number() OVER (PARTITION BY c.province, k.price_date
         ORDER BY k.min_price, k.id) AS INTEGER) AS pos, k.id, c.name, k.min_price, k.domain_id, k.domain_hotel_id
  FROM calendar k JOIN catalog c ON c.id = k.id) WHERE pos <= 10"""

VALIDATE_SOURCES_SQL = f"""
WITH keys AS (SELECT DISTINCT {KEY} FROM hotel_mapping),
ids AS (SELECT DISTINCT id FROM hotel_mapping)
SELECT 'hotel_mapping' AS source, 'null_address' AS "check", count(*) FILTER (WHERE address IS NULL) AS bad_rows, count(*) AS total_rows FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'null_name', count(*) FILTER (WHERE name IS NULL), count(*) FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'null_domain_id', count(*) FILTER (WHERE domain_id IS NULL), count(*) FROM hotel_mapping
UNION ALL SELECT 'hotel_mapping', 'duplicate_key', count(*) - (SELECT count(*) FROM (SELECT DISTINCT {KEY} FROM hotel_mapping)), count(*) FROM hotel_mapping
UNION ALL SELECT 'hotel_url', 'null_url', count(*) FILTER (WHERE url IS NULL), count(*) FROM hotel_url
UNION ALL SELECT 'hotel_url', 'duplicate_key', count(*) - (SELECT count(*) FROM (SELECT DISTINCT {KEY} FROM hotel_url)), count(*) FROM hotel_url
UNION ALL SELECT 'hotel_price_daily', 'null_price', count(*) FILTER (WHERE final_amount_min IS NULL), count(*) FROM hotel_price_daily
UNION ALL SELECT 'hotel_price_daily', 'nonpositive_price', count(*) FILTER (WHERE final_amount_min <= 0), count(*) FROM hotel_price_daily
UNION ALL SELECT 'hotel_price_daily', 'orphan_key', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.domain_id = p.domain_id AND k.domain_hotel_id = p.domain_hotel_id)), count(*) FROM hotel_price_daily p
UNION ALL SELECT 'hotel_price_daily', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_price_daily)), count(*) FROM hotel_price_daily
UNION ALL SELECT 'hotel_master', 'null_province_id', count(*) FILTER (WHERE province_id IS NULL), count(*) FROM hotel_master
UNION ALL SELECT 'hotel_master', 'null_name', count(*) FILTER (WHERE name IS NULL), count(*) FROM hotel_master
UNION ALL SELECT 'hotel_service', 'orphan_id', count(*) FILTER (WHERE hotel_id NOT IN (SELECT id FROM ids)), count(*) FROM hotel_service
UNION ALL SELECT 'hotel_service', 'duplicate_id', count(*) - count(DISTINCT hotel_id), count(*) FROM hotel_service
UNION ALL SELECT 'hotel_quality', 'orphan_id', count(*) FILTER (WHERE hotel_id NOT IN (SELECT id FROM ids)), count(*) FROM hotel_quality
UNION ALL SELECT 'hotel_quality', 'duplicate_id', count(*) - count(DISTINCT hotel_id), count(*) FROM hotel_quality
UNION ALL SELECT 'hotel_review', 'null_review_id', count(*) FILTER (WHERE review_id IS NULL), count(*) FROM hotel_review
UNION ALL SELECT 'hotel_review', 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM hotel_review)), count(*) FROM hotel_review
UNION ALL SELECT 'hotel_review', 'orphan_key', count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.domain_id = r.domain_id AND k.domain_hotel_id = r.domain_hotel_id)), count(*) FROM hotel_review r"""


PRICE_AT_CRAWL_SQL = """SELECT m.id, q.price, q.price_date, q.quoted_at
FROM hotel_mapping m LEFT JOIN LATERAL (
  SELECT p.final_amount_min AS price, p.price_date, p.crawled_at AS quoted_at FROM hotel_price_daily p
  WHERE p.domain_id = m.domain_id AND p.domain_hotel_id = m.domain_hotel_id AND p.final_amount_min > 0 AND p.crawled_at <= m.crawled_at
  ORDER BY p.crawled_at DESC, p.price_date, p.final_amount_min LIMIT 1) q ON true"""


# Looks up every listing's price at every moment at which any price of the hotel changed.
CHEAPEST_OFFER_HISTORY_SQL = f"""WITH {MATCHED},
quotes AS (
  SELECT p.id, q.price_date, q.crawled_at AS seen, min(q.final_amount_min) AS price, domain_id, domain_hotel_id
  FROM hotel_price_daily q JOIN pairs p USING (domain_id, domain_hotel_id) WHERE q.final_amount_min > 0 GROUP BY ALL),
held AS (SELECT *, lead(seen) OVER (PARTITION BY id, price_date, {KEY} ORDER BY seen) AS ends FROM quotes),
moments AS (SELECT DISTINCT id, price_date, seen AS moment FROM quotes),
best AS (
  SELECT id, price_date, moment, min((price, domain_id, domain_hotel_id)) AS offer
  FROM moments JOIN held USING (id, price_date) WHERE seen <= moment AND (ends IS NULL OR ends > moment) GROUP BY ALL),
changed AS (
  SELECT * FROM (SELECT *, lag(offer) OVER (PARTITION BY id, price_date ORDER BY moment) AS before FROM best)
  WHERE before IS DISTINCT FROM offer)
SELECT id, price_date, moment AS from_at, lead(moment) OVER (PARTITION BY id, price_date ORDER BY moment) AS until_at,
       offer[1] AS price, offer[2] AS domain_id, offer[3] AS domain_hotel_id
FROM changed"""


def words_of(x: str) -> str:
    return f"coalesce(regexp_extract_all({fold(x)}, '[\\p{{L}}\\p{{N}}]+'), [])"


# Scores every hotel for every search.
SEARCH_HOTELS_BY_TEXT_SQL = f"""WITH pages AS ({SEARCH_ALL_PAGES_SQL}), clean AS ({CLEAN_DESCRIPTIONS_SQL}),
bags AS (
  SELECT CAST(m.id AS VARCHAR) AS id, flatten([{words_of("name")} FOR i IN range(5)]) || {words_of("address")} || {words_of("clean")} AS words
  FROM hotel_master m JOIN clean USING (id) WHERE CAST(m.id AS VARCHAR) IN (SELECT id FROM pages)),
sizes AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM bags),
counts AS (SELECT id, len(words) AS size, unnest(words) AS word FROM bags),
postings AS (SELECT id, size, word, count(*) AS f, count(*) OVER (PARTITION BY word) AS d FROM counts GROUP BY id, size, word),
asked AS (SELECT DISTINCT search_id, unnest({words_of("text")}) AS word FROM hotel_search),
scores AS (
  SELECT search_id, id, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * size / mean)), 6) AS score
  FROM asked JOIN postings USING (word), sizes GROUP BY search_id, id)
SELECT search_id, CAST(row_number() OVER (PARTITION BY search_id ORDER BY score DESC, id) AS INTEGER) AS pos, id, score
FROM scores WHERE score > 0 QUALIFY pos <= 10"""


RECOMMEND_HOTELS_SQL = """WITH opened AS (
  SELECT DISTINCT visitor_id, hotel_id FROM shown_hotel JOIN hotel_search USING (search_id)
  WHERE opened_at IS NOT NULL AND visitor_id IS NOT NULL AND hotel_id IN (SELECT id FROM hotel_master)),
sizes AS (SELECT hotel_id, count(*) AS n FROM opened GROUP BY hotel_id),
pairs AS (
  SELECT a.hotel_id, b.hotel_id AS other_id, count(*) AS common FROM opened a JOIN opened b USING (visitor_id)
  WHERE a.hotel_id <> b.hotel_id GROUP BY ALL HAVING count(*) >= 2),
scored AS (
  SELECT p.*, common / (x.n + y.n - common) AS score
  FROM pairs p JOIN sizes x ON x.hotel_id = p.hotel_id JOIN sizes y ON y.hotel_id = other_id)
SELECT hotel_id, CAST(row_number() OVER (PARTITION BY hotel_id ORDER BY score DESC, common DESC, other_id) AS INTEGER) AS pos, other_id, common, score
FROM scored QUALIFY pos <= 5"""


# Job name -> reference SQL.
BY_JOB = {
    "dedup_listings": DEDUP_LISTINGS_SQL,
    "count_reviews": COUNT_REVIEWS_SQL,
    "attach_urls": ATTACH_URLS_SQL,
    "lowest_listing_price": LOWEST_LISTING_PRICE_SQL,
    "daily_lowest_price": DAILY_LOWEST_PRICE_SQL,
    "duplicate_listing_keys": DUPLICATE_LISTING_KEYS_SQL,
    "price_keys": PRICE_KEYS_SQL,
    "late_price_quotes": LATE_PRICE_QUOTES_SQL,
    "load_listing_source": LOAD_LISTING_SOURCE_SQL,
    "load_price_source": LOAD_PRICE_SOURCE_SQL,
    "load_review_source": LOAD_REVIEW_SOURCE_SQL,
    "load_search_requests": LOAD_SEARCH_REQUESTS_SQL,
    "normalize_search_keys": NORMALIZE_SEARCH_KEYS_SQL,
    "fold_master_names": FOLD_MASTER_NAMES_SQL,
    "normalize_hotel_names": NORMALIZE_HOTEL_NAMES_SQL,
    "clean_descriptions": CLEAN_DESCRIPTIONS_SQL,
    "extract_province": EXTRACT_PROVINCE_SQL,
    "resolve_province_alias": RESOLVE_PROVINCE_ALIAS_SQL,
    "listing_province": LISTING_PROVINCE_SQL,
    "prepare_listings": PREPARE_LISTINGS_SQL,
    "prepare_masters": PREPARE_MASTERS_SQL,
    "prepare_service_scores": PREPARE_SERVICE_SCORES_SQL,
    "conform_provinces": CONFORM_PROVINCES_SQL,
    "conform_providers": CONFORM_PROVIDERS_SQL,
    "score_service": SCORE_SERVICE_SQL,
    "score_price": SCORE_PRICE_SQL,
    "value_rank": VALUE_RANK_SQL,
    "format_prices": FORMAT_PRICES_SQL,
    "match_hotels": MATCH_HOTELS_SQL,
    "representative_offer": REPRESENTATIVE_OFFER_SQL,
    "lowest_hotel_price": LOWEST_HOTEL_PRICE_SQL,
    "price_spread_per_hotel": PRICE_SPREAD_PER_HOTEL_SQL,
    "star_mismatch_listings": STAR_MISMATCH_LISTINGS_SQL,
    "unmatched_listings": UNMATCHED_LISTINGS_SQL,
    "unmatched_masters": UNMATCHED_MASTERS_SQL,
    "match_coverage_by_province": MATCH_COVERAGE_BY_PROVINCE_SQL,
    "provider_coverage": PROVIDER_COVERAGE_SQL,
    "ambiguous_matches": AMBIGUOUS_MATCHES_SQL,
    "master_name_collisions": MASTER_NAME_COLLISIONS_SQL,
    "hotel_price_calendar": HOTEL_PRICE_CALENDAR_SQL,
    "review_counts_by_province": REVIEW_COUNTS_BY_PROVINCE_SQL,
    "quarantine_listings": QUARANTINE_LISTINGS_SQL,
    "top_hotels_per_province": TOP_HOTELS_PER_PROVINCE_SQL,
    "search_all_pages": SEARCH_ALL_PAGES_SQL,
    "search_many": SEARCH_MANY_SQL,
    "search_zero_results": SEARCH_ZERO_RESULTS_SQL,
    "catalog_province_counts": CATALOG_PROVINCE_COUNTS_SQL,
    "cheapest_provider_share": CHEAPEST_PROVIDER_SHARE_SQL,
    "hotel_offers": HOTEL_OFFERS_SQL,
    "validate_sources": VALIDATE_SOURCES_SQL,
    "cheapest_offer_history": CHEAPEST_OFFER_HISTORY_SQL,
    "price_at_crawl": PRICE_AT_CRAWL_SQL,
    "search_hotels_by_text": SEARCH_HOTELS_BY_TEXT_SQL,
    "review_rating_summary": REVIEW_RATING_SUMMARY_SQL,
    "cheapest_hotels_by_date": CHEAPEST_HOTELS_BY_DATE_SQL,
    "recommend_hotels": RECOMMEND_HOTELS_SQL,
}
