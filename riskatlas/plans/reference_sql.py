"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each *_SQL constant computes the same rows as the job of the same name, over
the input tables registered as views under their table names. The tests run
both and compare. Shared pieces are templates over a column placeholder {c}.
"""

from __future__ import annotations

def fill(template: str, **values: str) -> str:
    """Fill {name} placeholders without treating other braces in the SQL as fields."""
    for key, value in values.items():
        template = template.replace("{" + key + "}", value)
    return template


# White space removed around names and labels: Unicode white space plus U+001C-U+001F.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
STRIP_SQL = "regexp_replace({c}, '^" + _WS + "+|" + _WS + "+$', '', 'g')"

CATEGORY_SQL = fill(STRIP_SQL, c="upper({c})")

_TIDY_REGION = fill(STRIP_SQL, c="replace(replace(upper(coalesce({c}, '')), '&', ' & '), '  ', ' ')")
_TITLE = (
    "array_to_string(list_transform(regexp_extract_all({t}, '(\\pL+|\\PL+)'), "
    "lambda x: upper(substr(x, 1, 1)) || lower(substr(x, 2))), '')"
)
# Cleaned region of column {c}: ordered alias rules, else title case.
REGION_SQL = (
    "list_transform([" + _TIDY_REGION + "], lambda t: CASE WHEN contains(t, 'DELHI') THEN 'Delhi' WHEN contains(t, 'A & N') THEN 'A & N Islands' "
    "WHEN contains(t, 'D & N') THEN 'D & N Haveli' WHEN contains(t, 'DAMAN') THEN 'Daman & Diu' "
    "WHEN contains(t, 'JAMMU') THEN 'Jammu and Kashmir' "
    "WHEN contains(t, 'ODISHA') OR contains(t, 'ORISSA') THEN 'Orissa' "
    "WHEN contains(t, 'UTTARAKHAND') OR contains(t, 'UTTARANCHAL') THEN 'Uttaranchal' "
    "ELSE " + fill(_TITLE, t="t") + " END)[1]"
)
_TIDY_UNIT = fill(STRIP_SQL, c="replace(replace(upper(coalesce({c}, '')), '.', ''), '-', ' ')")
# Cleaned unit of column {c}: railway and special units folded, else the tidied text.
UNIT_SQL = (
    "list_transform([" + _TIDY_UNIT + "], lambda t: CASE WHEN contains(t, 'GRP') OR contains(t, 'RLY') THEN 'G.R.P. (RAILWAY)' "
    "WHEN contains(t, 'CAW') THEN 'C.A.W.' WHEN contains(t, 'EOW') THEN 'E.O.W.' "
    "WHEN contains(t, 'STF') THEN 'S.T.F.' ELSE t END)[1]"
)
# Typed cell: stripped text of one or more ASCII digits, else NULL.
DIGITS_SQL = (
    "CASE WHEN regexp_full_match(" + STRIP_SQL + ", '[0-9]+') THEN TRY_CAST(" + STRIP_SQL + " AS {t}) END"
)

FIVE = "('THEFT', 'HURT/GREVIOUS HURT', 'OTHER THEFT', 'AUTO THEFT', 'BURGLARY')"
FEATURES = ("theft", "hurt_grevious_hurt", "other_theft", "auto_theft", "burglary")
_CATS = dict(zip(FEATURES, ("THEFT", "HURT/GREVIOUS HURT", "OTHER THEFT", "AUTO THEFT", "BURGLARY")))

_FEATURE_SUMS = ", ".join(
    f"CAST(coalesce(sum(crime_count) FILTER (WHERE category = '{cat}'), 0) AS BIGINT) AS {f}"
    for f, cat in _CATS.items()
)
_SUM_FEATURES = ", ".join(f"CAST(sum({f}) AS BIGINT) AS {f}" for f in FEATURES)
_TOTAL = " + ".join(f"coalesce({f}, 0)" for f in FEATURES)
_REPORT_COLS = (
    "report_id, load_date, submitted_at AT TIME ZONE 'UTC' AS submitted_at, state_ut, district, year, crime_type, "
    "crime_count, remarks"
)
_MEASURES = (
    "murder", "attempt_to_murder", "rape", "kidnapping_abduction", "dacoity", "robbery", "burglary", "theft",
    "auto_theft", "other_theft", "riots", "cheating", "hurt_grevious_hurt", "dowry_deaths", "total_ipc_crimes",
)
_TYPED_COLS = ", ".join(
    ["state_ut", "district", fill(DIGITS_SQL, c="year", t="INTEGER") + " AS year"]
    + [fill(DIGITS_SQL, c=m, t="BIGINT") + f" AS {m}" for m in _MEASURES]
)

# Common table expressions.
DEDUP_CTE = "r AS (SELECT DISTINCT ON (report_id) * FROM crime_reports)"
MATRIX_ROWS_CTE = (
    DEDUP_CTE + ", mr AS (SELECT report_id, state_ut, district, year, " + fill(CATEGORY_SQL, c="crime_type")
    + " AS category, crime_count, submitted_at FROM r WHERE district IS NOT NULL "
    "AND NOT contains(upper(district), 'TOTAL')), "
    "kr AS (SELECT * FROM mr WHERE category IN " + FIVE + ")"
)
_MATRIX = (
    MATRIX_ROWS_CTE + ", matrix AS (SELECT " + fill(REGION_SQL, c="state_ut")
    + " AS region, district AS unit, " + _FEATURE_SUMS + " FROM kr GROUP BY 1, 2)"
)
_MERGED = (
    _MATRIX + ", merged AS (SELECT " + fill(REGION_SQL, c="region") + " AS region, "
    + fill(UNIT_SQL, c="unit") + " AS unit, " + _SUM_FEATURES + " FROM matrix GROUP BY 1, 2)"
)
_TOTALS = _MERGED + ", totals AS (SELECT region, unit, CAST(" + _TOTAL + " AS BIGINT) AS total FROM merged)"
_TYPED = "typed AS (SELECT " + _TYPED_COLS + " FROM district_counts)"
_VIEW = _TYPED + ", crimes AS (SELECT * FROM typed WHERE district IS NOT NULL AND NOT contains(upper(district), 'TOTAL'))"
_PROFILE = (
    "keyed AS (SELECT profile_key, risk_level, cluster_id, "
    + fill(REGION_SQL, c="split_part(profile_key, '|', 1)") + " AS region, "
    + fill(UNIT_SQL, c="substr(profile_key, strpos(profile_key, '|') + 1)") + " AS unit "
    "FROM risk_profile_entries WHERE contains(profile_key, '|')), "
    "deduped AS (SELECT region, unit, risk_level, cluster_id, profile_key FROM (SELECT *, row_number() OVER "
    "(PARTITION BY region, unit ORDER BY profile_key DESC) AS rn FROM keyed) WHERE rn = 1)"
)
_SCORE = "CASE risk_level WHEN 'High Risk' THEN 3 WHEN 'Medium Risk' THEN 2 WHEN 'Low Risk' THEN 1 ELSE 0 END"
_REPORT = (
    _TOTALS + ", " + _PROFILE + ", "
    "means AS (SELECT d.region, count(*) AS units, avg(" + _SCORE + ") AS mean_score FROM deduped d "
    "JOIN region_registry g ON d.region = g.region_name GROUP BY 1), "
    "rated AS (SELECT m.region, m.mean_score, CASE WHEN coalesce(g.is_hub, false) OR m.mean_score >= 1.5 THEN 'High Risk' "
    "WHEN m.mean_score >= 1.05 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_level "
    "FROM means m LEFT JOIN region_registry g ON m.region = g.region_name AND g.is_hub), "
    "rtotals AS (SELECT region, CAST(sum(" + _TOTAL + ") AS BIGINT) AS total, " + _SUM_FEATURES + " FROM merged "
    "WHERE region IN (SELECT region_name FROM region_registry) GROUP BY 1), "
    "attached AS (SELECT r.region, r.risk_level, CAST(coalesce(t.total, 0) AS BIGINT) AS total, "
    + ", ".join(f"CAST(coalesce(t.{f}, 0) AS BIGINT) AS {f}" for f in FEATURES)
    + " FROM rated r LEFT JOIN rtotals t ON r.region = t.region), "
    "base AS (SELECT region, total, " + ", ".join(FEATURES) + ", CAST(CASE risk_level WHEN 'High Risk' THEN 3 "
    "WHEN 'Medium Risk' THEN 2 ELSE 1 END AS INTEGER) AS risk_score, risk_level FROM attached), "
    "report AS (SELECT *, CAST(NULL AS VARCHAR) AS inherited_from FROM base UNION ALL "
    "SELECT g.region_name AS region, b.total, " + ", ".join(f"b.{f}" for f in FEATURES)
    + ", b.risk_score, b.risk_level, g.successor_of AS inherited_from FROM region_registry g "
    "JOIN base b ON b.region = g.successor_of WHERE g.successor_of IS NOT NULL "
    "AND g.region_name NOT IN (SELECT region FROM base))"
)

CANONICALIZE_REGIONS_SQL = (
    "SELECT raw, " + fill(REGION_SQL, c="raw") + " AS region FROM (SELECT DISTINCT state_ut AS raw FROM crime_reports)"
)
CANONICALIZE_UNITS_SQL = (
    "SELECT raw, " + fill(UNIT_SQL, c="raw") + " AS unit FROM (SELECT DISTINCT district AS raw FROM crime_reports)"
)
CANONICALIZE_CATEGORIES_SQL = (
    "SELECT raw, " + fill(CATEGORY_SQL, c="raw") + " AS category FROM (SELECT DISTINCT crime_type AS raw FROM crime_reports)"
)
DROP_SUBTOTAL_ROWS_SQL = (
    "SELECT " + _REPORT_COLS + " FROM crime_reports WHERE district IS NULL OR NOT contains(upper(district), 'TOTAL')"
)
FILTER_CATEGORIES_SQL = (
    "SELECT report_id, load_date, submitted_at AT TIME ZONE 'UTC' AS submitted_at, state_ut, district, year, "
    "category AS crime_type, crime_count, remarks "
    "FROM (SELECT *, " + fill(CATEGORY_SQL, c="crime_type") + " AS category FROM crime_reports) WHERE category IN " + FIVE
)
PIVOT_LONG_TO_WIDE_SQL = (
    "WITH " + DEDUP_CTE + ", p AS (SELECT state_ut, district, " + fill(CATEGORY_SQL, c="crime_type")
    + " AS category, crime_count FROM r WHERE state_ut IS NOT NULL AND district IS NOT NULL) "
    "SELECT state_ut, district, " + _FEATURE_SUMS + " FROM p WHERE category IN " + FIVE + " GROUP BY 1, 2"
)
CONFORM_FEATURES_SQL = (
    "WITH " + DEDUP_CTE + ", p AS (SELECT state_ut, district, " + fill(CATEGORY_SQL, c="crime_type")
    + " AS category, crime_count FROM r WHERE state_ut IS NOT NULL AND district IS NOT NULL) "
    "SELECT state_ut AS region, district AS unit, " + _FEATURE_SUMS + " FROM p WHERE category IN " + FIVE + " GROUP BY 1, 2"
)
BUILD_FEATURE_MATRIX_SQL = "WITH " + _MATRIX + " SELECT * FROM matrix"
UNIT_YEAR_MATRIX_SQL = (
    "WITH " + MATRIX_ROWS_CTE + " SELECT " + fill(REGION_SQL, c="state_ut") + " AS region, district AS unit, year, "
    + _FEATURE_SUMS + " FROM kr GROUP BY 1, 2, 3"
)
SELECT_FEATURE_COLUMNS_SQL = BUILD_FEATURE_MATRIX_SQL
WRITE_FEATURE_MATRIX_SQL = BUILD_FEATURE_MATRIX_SQL
WRITE_FEATURE_CSV_SQL = BUILD_FEATURE_MATRIX_SQL
UPSERT_FEATURE_MATRIX_SQL = BUILD_FEATURE_MATRIX_SQL
ASSEMBLE_FEATURES_SQL = (
    "WITH " + _MATRIX + " SELECT region, unit, [" + ", ".join(f"CAST({f} AS DOUBLE)" for f in FEATURES)
    + "] AS features FROM matrix"
)
READ_TYPED_FACTS_SQL = "WITH " + _TYPED + " SELECT * FROM typed"
REGISTER_FACT_VIEW_SQL = "WITH " + _VIEW + " SELECT * FROM crimes"
INGEST_WIDE_COUNTS_SQL = "WITH " + _TYPED + " SELECT * FROM typed WHERE district IS NOT NULL AND year IS NOT NULL"
SUM_WIDE_BY_ENTITY_SQL = (
    "WITH " + _TYPED + " SELECT state_ut, district, "
    + ", ".join(f"CAST(coalesce(sum({f}), 0) AS BIGINT) AS {f}" for f in FEATURES)
    + " FROM typed WHERE district IS NOT NULL GROUP BY 1, 2"
)
BUILD_FEATURE_MATRIX_WIDE_SQL = (
    "WITH " + _VIEW + " SELECT " + fill(REGION_SQL, c="state_ut") + " AS region, district AS unit, "
    + ", ".join(f"CAST(coalesce(sum({f}), 0) AS BIGINT) AS {f}" for f in FEATURES)
    + " FROM crimes GROUP BY 1, 2"
)
MERGE_ENTITY_ALIASES_SQL = "WITH " + _MERGED + " SELECT * FROM merged"
ROW_TOTAL_SQL = "WITH " + _TOTALS + " SELECT * FROM totals"
ENTITY_COUNT_SQL = (
    "WITH " + _MERGED + " SELECT CAST((SELECT count(*) FROM matrix) AS BIGINT) AS prepared, "
    "CAST((SELECT count(*) FROM merged) AS BIGINT) AS merged"
)
ALIAS_COLLISION_AUDIT_SQL = (
    "WITH " + _MATRIX + ", k AS (SELECT " + fill(REGION_SQL, c="region") + " AS mregion, " + fill(UNIT_SQL, c="unit")
    + " AS munit, region || '|' || unit AS raw_key, " + _TOTAL + " AS s FROM matrix) "
    "SELECT mregion AS region, munit AS unit, CAST(count(DISTINCT raw_key) AS INTEGER) AS raw_count, "
    "list_sort(list(DISTINCT raw_key)) AS raw_keys, CAST(sum(s) AS BIGINT) AS total FROM k GROUP BY 1, 2 HAVING count(*) >= 2"
)
YEARLY_AVERAGE_SQL = (
    "WITH " + _VIEW + ", a AS (SELECT year, sum(total_ipc_crimes) AS s, count(total_ipc_crimes) AS n FROM crimes GROUP BY 1) "
    "SELECT year, CASE WHEN n > 0 THEN sign(s) * ((abs(s) * 200 + n) // (2 * n)) / 100.0 END::DOUBLE AS avg FROM a"
)
COMPARE_MEASURES_SQL = (
    "WITH " + _VIEW + " SELECT state_ut, CAST(sum(murder) AS BIGINT) AS m, CAST(sum(theft) AS BIGINT) AS t "
    "FROM crimes GROUP BY 1 ORDER BY m DESC NULLS LAST"
)
COMBINED_MEASURE_SQL = (
    "WITH " + _VIEW + " SELECT state_ut, CAST(sum(rape + dowry_deaths) AS BIGINT) AS t FROM crimes GROUP BY 1 "
    "ORDER BY t DESC NULLS LAST"
)
YEARLY_TOTAL_SQL = "WITH " + _VIEW + " SELECT year, CAST(sum(total_ipc_crimes) AS BIGINT) AS t FROM crimes GROUP BY 1"
TOP_REGIONS_PER_YEAR_SQL = (
    "WITH " + _VIEW + ", s AS (SELECT year, state_ut, CAST(sum(total_ipc_crimes) AS BIGINT) AS total FROM crimes GROUP BY 1, 2), "
    "k AS (SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY total DESC NULLS LAST) AS rk FROM s) "
    "SELECT year, state_ut, total FROM k WHERE rk <= 3 ORDER BY year DESC NULLS LAST"
)
TOP_UNITS_BY_MEASURE_SQL = (
    "WITH " + _VIEW + " SELECT state_ut, district, CAST(sum(total_ipc_crimes) AS BIGINT) AS t FROM crimes GROUP BY 1, 2 "
    "ORDER BY t DESC NULLS LAST, state_ut, district LIMIT 15"
)
TOP_UNITS_BY_INTENSITY_SQL = (
    "WITH " + _TOTALS + " SELECT unit, region, total FROM totals ORDER BY total DESC, region, unit LIMIT 20"
)
_TOP15 = _TOTALS + ", top AS (SELECT * FROM totals ORDER BY total DESC, region, unit LIMIT 15)"
RELATIVE_INTENSITY_SQL = (
    "WITH " + _TOP15 + " SELECT region, unit, total, CASE WHEN max(total) OVER () <> 0 "
    "THEN total * 100.0 / max(total) OVER () END::DOUBLE AS pct_of_max FROM top"
)
HOTSPOT_PANEL_SQL = (
    "WITH " + _TOP15 + " SELECT CAST(row_number() OVER (ORDER BY total DESC, region, unit) AS INTEGER) AS rank, "
    "region, unit, total, CASE WHEN max(total) OVER () <> 0 THEN total * 100.0 / max(total) OVER () END::DOUBLE AS pct_of_max, "
    "CASE WHEN total > 15000 THEN 'high' WHEN total > 8000 THEN 'medium' ELSE 'low' END AS band FROM top"
)
VOLUME_BANDS_SQL = (
    "WITH " + _TOTALS + " SELECT region, unit, total, CASE WHEN total > 15000 THEN 'high' WHEN total > 8000 "
    "THEN 'medium' ELSE 'low' END AS band FROM totals"
)
REGION_HIERARCHY_SQL = "WITH " + _MERGED + " SELECT region, list_sort(list(DISTINCT unit)) AS units FROM merged GROUP BY 1"
REGION_TOTALS_SQL = (
    "WITH " + _MERGED + " SELECT region, CAST(sum(" + _TOTAL + ") AS BIGINT) AS total, " + _SUM_FEATURES
    + " FROM merged GROUP BY 1"
)
REGION_YEAR_TREND_SQL = (
    "WITH " + MATRIX_ROWS_CTE + ", s AS (SELECT " + fill(REGION_SQL, c="state_ut") + " AS region, year, "
    "CAST(coalesce(sum(crime_count), 0) AS BIGINT) AS total FROM kr WHERE year IS NOT NULL GROUP BY 1, 2) "
    "SELECT region, year, total, CAST(total - lag(total) OVER (PARTITION BY region ORDER BY year) AS BIGINT) AS change FROM s"
)
DEDUPE_RISK_PROFILE_SQL = "WITH " + _PROFILE + " SELECT region, unit, risk_level, cluster_id, profile_key FROM deduped"
SCORE_TIERS_SQL = "SELECT profile_key, risk_level, CAST(" + _SCORE + " AS INTEGER) AS score FROM risk_profile_entries"
ENTITY_KEY_ROUNDTRIP_SQL = (
    "SELECT profile_key, CASE WHEN strpos(profile_key, '|') > 0 THEN split_part(profile_key, '|', 1) ELSE profile_key END "
    "AS region, CASE WHEN strpos(profile_key, '|') > 0 THEN substr(profile_key, strpos(profile_key, '|') + 1) END AS unit, "
    "CASE WHEN strpos(profile_key, '|') > 0 THEN profile_key END AS rebuilt FROM risk_profile_entries"
)
WRITE_RISK_PROFILE_SQL = (
    "SELECT profile_key, CASE WHEN strpos(profile_key, '|') > 0 THEN split_part(profile_key, '|', 1) ELSE profile_key END "
    "AS region, CASE WHEN strpos(profile_key, '|') > 0 THEN substr(profile_key, strpos(profile_key, '|') + 1) END AS unit, "
    "risk_level, cluster_id FROM risk_profile_entries"
)
FILTER_KNOWN_REGIONS_SQL = (
    "WITH " + _MERGED + " SELECT * FROM merged WHERE region IN (SELECT region_name FROM region_registry)"
)
REGION_MEAN_SCORE_SQL = (
    "WITH " + _PROFILE + " SELECT d.region, CAST(count(*) AS BIGINT) AS units, avg(" + _SCORE + ")::DOUBLE AS mean_score "
    "FROM deduped d JOIN region_registry g ON d.region = g.region_name GROUP BY 1"
)
CLASSIFY_REGIONS_SQL = "WITH " + _REPORT + " SELECT region, mean_score::DOUBLE AS mean_score, risk_level FROM rated"
ATTACH_REGION_TOTALS_SQL = "WITH " + _REPORT + " SELECT * FROM attached"
REGION_RISK_REPORT_SQL = "WITH " + _REPORT + " SELECT * FROM report"
BACKFILL_SUCCESSOR_REGIONS_SQL = REGION_RISK_REPORT_SQL
REGION_COVERAGE_SQL = (
    "WITH " + _REPORT + " SELECT g.region_name AS region, CAST(coalesce(r.risk_score, 0) AS INTEGER) AS risk_score, "
    "r.risk_level, CAST(coalesce(r.total, 0) AS BIGINT) AS total FROM region_registry g LEFT JOIN report r "
    "ON g.region_name = r.region"
)
LOOKUP_UNIT_RISK_SQL = (
    "WITH " + _MERGED + ", " + _PROFILE + ", known AS (SELECT m.*, d.risk_level FROM merged m JOIN deduped d "
    "USING (region, unit)), asked AS (SELECT request_id, " + fill(REGION_SQL, c="state") + " AS region, "
    + fill(UNIT_SQL, c="district") + " AS unit FROM lookup_requests) "
    "SELECT a.request_id, a.region, a.unit, k.region IS NOT NULL AS found, k.risk_level, "
    + ", ".join(f"CAST(k.{f} AS DOUBLE) AS {f}" for f in FEATURES)
    + " FROM asked a LEFT JOIN known k ON a.region = k.region AND a.unit = k.unit"
)
_VALID = (
    "CASE WHEN state_ut IS NULL OR " + fill(STRIP_SQL, c="state_ut") + " = '' THEN 'missing_state' "
    "WHEN district IS NULL OR " + fill(STRIP_SQL, c="district") + " = '' THEN 'missing_unit' "
    "WHEN year IS NULL THEN 'missing_year' "
    "WHEN crime_type IS NULL OR " + fill(STRIP_SQL, c="crime_type") + " = '' THEN 'missing_category' "
    "WHEN crime_count IS NULL OR crime_count < 0 THEN 'bad_count' END"
)
INGEST_CRIME_REPORTS_SQL = (
    "WITH " + DEDUP_CTE + " SELECT " + _REPORT_COLS + " FROM r WHERE (" + _VALID + ") IS NULL"
)
INCREMENTAL_INGEST_RESTART_SQL = INGEST_CRIME_REPORTS_SQL
REPORT_QUALITY_SUMMARY_SQL = (
    "WITH " + DEDUP_CTE + " SELECT CAST((SELECT count(*) FROM crime_reports) AS BIGINT) AS rows, "
    "CAST(count(*) AS BIGINT) AS reports, CAST((SELECT count(*) FROM crime_reports) - count(*) AS BIGINT) AS resent_copies, "
    "CAST(count(*) FILTER (WHERE state_ut IS NULL OR " + fill(STRIP_SQL, c="state_ut") + " = '') AS BIGINT) AS null_state, "
    "CAST(count(*) FILTER (WHERE district IS NULL OR " + fill(STRIP_SQL, c="district") + " = '') AS BIGINT) AS null_unit, "
    "CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS null_year, "
    "CAST(count(*) FILTER (WHERE crime_count IS NULL) AS BIGINT) AS null_count, "
    "CAST(count(*) FILTER (WHERE crime_count < 0) AS BIGINT) AS negative_count, "
    "CAST(count(*) FILTER (WHERE contains(upper(district), 'TOTAL')) AS BIGINT) AS subtotal, "
    "CAST(count(*) FILTER (WHERE " + fill(CATEGORY_SQL, c="crime_type") + " NOT IN " + FIVE + ") AS BIGINT) AS other_category, "
    "CAST(count(*) FILTER (WHERE year IS NOT NULL AND submitted_at > make_timestamptz(year + 2, 1, 1, 0, 0, 0, 'UTC')) "
    "AS BIGINT) AS late FROM r"
)
SCALER_STATISTICS_SQL = (
    "WITH " + _MATRIX + ", s AS (" + " UNION ALL ".join(
        f"SELECT '{cat}' AS feature, {i} AS position, avg({f}) AS mean, coalesce(stddev_samp({f}), 0) AS std, "
        f"count(*) AS n FROM matrix"
        for i, (f, cat) in enumerate(_CATS.items())
    ) + ") SELECT feature, CAST(position AS INTEGER) AS position, mean::DOUBLE AS mean, std::DOUBLE AS std, "
    "(std * std)::DOUBLE AS variance, CAST(n AS BIGINT) AS n FROM s"
)
RANK_CENTROIDS_SQL = (
    "WITH c AS (SELECT cluster_id, list_reduce(center, lambda a, b: a + b) AS magnitude FROM cluster_centers) "
    "SELECT cluster_id, magnitude::DOUBLE AS magnitude, ['High Risk', 'Medium Risk', 'Low Risk']"
    "[row_number() OVER (ORDER BY magnitude DESC, cluster_id)] AS risk_level FROM c"
)
LABEL_CLUSTERS_SQL = (
    "WITH " + RANK_CENTROIDS_SQL.replace("WITH c AS", "c AS", 1).replace(") SELECT", "), ranked AS (SELECT", 1) + ") "
    "SELECT e.profile_key, e.cluster_id, e.risk_level, r.risk_level AS model_level FROM risk_profile_entries e "
    "LEFT JOIN ranked r ON e.cluster_id = r.cluster_id"
)
EXACT_UNITS_PER_REGION_SQL = (
    "SELECT " + fill(REGION_SQL, c="state_ut") + " AS region, CAST(count(DISTINCT " + fill(UNIT_SQL, c="district")
    + ") AS BIGINT) AS units_estimate FROM crime_reports WHERE district IS NOT NULL "
    "AND NOT contains(upper(district), 'TOTAL') GROUP BY 1"
)
APPROX_TOP_UNITS_SQL = (
    "WITH " + _TOTALS + " SELECT region, unit, total AS total_estimate FROM totals "
    "WHERE total >= 0.01 * (SELECT sum(total) FROM totals)"
)

_WIDE_MERGED = (
    _VIEW + ", wmatrix AS (SELECT " + fill(REGION_SQL, c="state_ut") + " AS region, district AS unit, "
    + ", ".join(f"coalesce(sum({f}), 0) AS {f}" for f in FEATURES) + " FROM crimes GROUP BY 1, 2), "
    "wmerged AS (SELECT " + fill(REGION_SQL, c="region") + " AS region, " + fill(UNIT_SQL, c="unit") + " AS unit, "
    + _SUM_FEATURES + " FROM wmatrix GROUP BY 1, 2)"
)
SOURCE_RECONCILIATION_SQL = (
    "WITH " + _MERGED + ", " + _WIDE_MERGED + ", a AS (SELECT region, unit, CAST(" + _TOTAL + " AS BIGINT) AS long_total "
    "FROM merged), b AS (SELECT region, unit, CAST(" + _TOTAL + " AS BIGINT) AS wide_total FROM wmerged) "
    "SELECT coalesce(a.region, b.region) AS region, coalesce(a.unit, b.unit) AS unit, long_total, wide_total, "
    "CAST(coalesce(long_total, 0) - coalesce(wide_total, 0) AS BIGINT) AS difference, "
    "coalesce(long_total IS NOT NULL AND wide_total IS NOT NULL AND long_total = wide_total, false) AS agree "
    "FROM a FULL OUTER JOIN b ON a.region = b.region AND a.unit = b.unit"
)

_FITTED = (
    _MATRIX + ", fit AS (SELECT "
    + ", ".join(f"avg({f}) AS m{i}, coalesce(stddev_samp({f}), 0) AS s{i}" for i, f in enumerate(FEATURES))
    + " FROM matrix)"
)
STANDARDIZE_FEATURES_SQL = (
    "WITH " + _FITTED + " SELECT region, unit, ["
    + ", ".join(f"CASE WHEN s{i} = 0 THEN 0.0 ELSE ({f} - m{i}) / s{i} END" for i, f in enumerate(FEATURES))
    + "]::DOUBLE[] AS scaled FROM matrix, fit"
)
_SAVED = ", ".join(
    f"(SELECT mean FROM scaler_stats WHERE position = {i}) AS m{i}, (SELECT std FROM scaler_stats WHERE position = {i}) AS s{i}"
    for i in range(5)
)
SCORE_WITH_MODEL_SQL = (
    "WITH " + _MATRIX + ", st AS (SELECT " + _SAVED + "), "
    "z AS (SELECT region, unit, ["
    + ", ".join(f"CASE WHEN s{i} = 0 THEN 0.0 ELSE ({f} - m{i}) / s{i} END" for i, f in enumerate(FEATURES))
    + "] AS z FROM matrix, st), "
    "ranked AS (SELECT cluster_id, ['High Risk', 'Medium Risk', 'Low Risk'][row_number() OVER "
    "(ORDER BY list_reduce(center, lambda a, b: a + b) DESC, cluster_id)] AS risk_level, center FROM cluster_centers), "
    "d AS (SELECT z.region, z.unit, r.cluster_id, r.risk_level, "
    + " + ".join(f"(z.z[{i + 1}] - r.center[{i + 1}]) * (z.z[{i + 1}] - r.center[{i + 1}])" for i in range(5))
    + " AS dist FROM z, ranked r), "
    "best AS (SELECT *, row_number() OVER (PARTITION BY region, unit ORDER BY dist, cluster_id) AS k FROM d) "
    "SELECT region, unit, CAST(cluster_id AS INTEGER) AS cluster_id, risk_level FROM best WHERE k = 1"
)

# Upkeep jobs. Names are compared in all pairs here.
SUGGEST_UNIT_ALIASES_SQL = (
    "WITH " + _TOTALS + " SELECT a.region, a.unit AS unit_a, b.unit AS unit_b, a.total AS total_a, b.total AS total_b "
    "FROM totals a JOIN totals b ON a.region = b.region AND a.unit < b.unit AND abs(length(a.unit) - length(b.unit)) < 2 "
    "AND damerau_levenshtein(a.unit, b.unit) = 1"
)
MISSING_RETURNS_SQL = (
    "WITH y AS (SELECT DISTINCT " + fill(REGION_SQL, c="state_ut") + " AS region, " + fill(UNIT_SQL, c="district")
    + " AS unit, year FROM crime_reports WHERE district IS NOT NULL AND NOT contains(upper(district), 'TOTAL') AND year IS NOT NULL), "
    "gaps AS (SELECT region, unit, year, (SELECT max(e.year) FROM y e WHERE e.region = y.region AND e.unit = y.unit "
    "AND e.year < y.year) AS before FROM y) "
    "SELECT region, unit, before + 1 AS first_missing, year - 1 AS last_missing FROM gaps WHERE year > before + 1"
)
TIER_HISTORY_SQL = (
    "WITH k AS (SELECT *, " + fill(REGION_SQL, c="split_part(profile_key, '|', 1)") + " AS region, "
    + fill(UNIT_SQL, c="substr(profile_key, strpos(profile_key, '|') + 1)") + " AS unit, exported_at AT TIME ZONE 'UTC' AS seen "
    "FROM risk_profile_exports WHERE contains(profile_key, '|')), "
    "one AS (SELECT DISTINCT ON (region, unit, seen) region, unit, seen, risk_level FROM k ORDER BY region, unit, seen, profile_key DESC, entry_id DESC), "
    "w AS (SELECT *, row_number() OVER p > 1 AND risk_level IS DISTINCT FROM lag(risk_level) OVER p AS changed FROM one "
    "WINDOW p AS (PARTITION BY region, unit ORDER BY seen)) "
    "SELECT region, unit, list(seen ORDER BY seen) AS exports, list(risk_level ORDER BY seen) AS levels, "
    "coalesce(list(seen ORDER BY seen) FILTER (WHERE changed), []) AS changed_at FROM w GROUP BY region, unit"
)
RECONCILE_SUBTOTALS_SQL = (
    "WITH " + _TYPED + ", l AS (SELECT " + fill(REGION_SQL, c="state_ut") + " AS region, year, contains(upper(district), 'TOTAL') AS sub, "
    "unnest([" + ", ".join(f"{{'m': '{m}', 'v': {m}}}" for m in _MEASURES) + "], recursive := true) FROM typed "
    "WHERE district IS NOT NULL AND year IS NOT NULL), "
    "s AS (SELECT DISTINCT region, year, m, v FROM l WHERE sub AND v IS NOT NULL), "
    "u AS (SELECT region, year, m, coalesce(sum(v), 0) AS t, count(*) - count(v) AS blank FROM l WHERE NOT sub GROUP BY ALL) "
    "SELECT region, year, m AS measure, s.v AS stated, CAST(coalesce(t, 0) AS BIGINT) AS units_total, coalesce(blank, 0) AS blank_cells, "
    "CAST(s.v - coalesce(t, 0) AS BIGINT) AS difference FROM s LEFT JOIN u USING (region, year, m)"
)
FLAG_UNUSUAL_COUNTS_SQL = (
    "WITH " + MATRIX_ROWS_CTE + ", k AS (SELECT " + fill(REGION_SQL, c="state_ut") + " AS region, " + fill(UNIT_SQL, c="district")
    + " AS unit, year, category, crime_count FROM kr WHERE year IS NOT NULL), "
    "y AS (SELECT DISTINCT region, unit, year FROM k), c AS (SELECT unnest(" + FIVE.replace("(", "[").replace(")", "]") + ") AS category), "
    "n AS (SELECT y.region, y.unit, c.category, y.year, CAST(coalesce(sum(k.crime_count), 0) AS BIGINT) AS yearly_count "
    "FROM y CROSS JOIN c LEFT JOIN k ON k.region = y.region AND k.unit = y.unit AND k.year = y.year AND k.category = c.category GROUP BY ALL), "
    "t AS (SELECT region, unit, category, median(yearly_count) AS typical FROM n GROUP BY ALL), "
    "s AS (SELECT region, unit, category, any_value(typical) AS typical, median(abs(yearly_count - typical)) AS spread "
    "FROM n JOIN t USING (region, unit, category) GROUP BY ALL) "
    "SELECT region, unit, category, year, yearly_count, typical, spread FROM n JOIN s USING (region, unit, category) "
    "WHERE abs(yearly_count - typical) > 10 * greatest(spread, 1)"
)
