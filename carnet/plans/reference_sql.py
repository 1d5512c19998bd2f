"""Reference SQL for the jobs, written for DuckDB over the raw tables as views.

Each constant states what one job returns in plain SQL, independently of the
Spark code path, and the tests compare the two. The cleaning chain is a series of
CTEs, one per step; a job's SQL is the chain up to its step plus its own query.
Statements here are test oracles and are never run by the jobs.
"""

from __future__ import annotations

from carnet import rules

# ---------------------------------------------------------------- shared expression text

_WS = (r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ARRIVAL = "landed_at, src_file, src_line"
_BUSINESS = ", ".join(rules.STUDENT_COLUMNS)
_ALL = _BUSINESS + ", src_file, src_line, landed_at"


def _q(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def _num(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, '{_DEC}') AND isfinite(TRY_CAST({x} AS DOUBLE)) "
            f"THEN TRY_CAST({x} AS DOUBLE) END")


def _round2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def _in(values) -> str:
    return "(" + ", ".join(_q(v) for v in values) + ")"


def _map(col: str, mapping: dict) -> str:
    whens = " ".join(f"WHEN {col} IN {_in(v)} THEN {_q(k)}" for k, v in mapping.items())
    return f"CASE {whens} ELSE {col} END"


def _exact_mean2(col: str) -> str:
    """round2 of the exact decimal mean of a double column, half to even, by integer arithmetic."""
    s = f"sum(CAST({col} AS DECIMAL(18,6)))"
    n = f"count({col})"
    a = f"(abs(CAST({s} * 1000000 AS HUGEINT)) * 100)"
    d = f"(CAST({n} AS HUGEINT) * 1000000)"
    q = f"({a} // {d})"
    r = f"({a} % {d})"
    rounded = f"({q} + CASE WHEN 2 * {r} > {d} OR (2 * {r} = {d} AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"CASE WHEN {n} > 0 THEN sign({s}) * CAST({rounded} AS DOUBLE) / 100 END"


def _mode_value(col: str, src: str) -> str:
    return f"(SELECT {col} FROM {src} WHERE {col} IS NOT NULL GROUP BY {col} ORDER BY count(*) DESC, {col} LIMIT 1)"


def _median(col: str) -> str:
    return f"((quantile_disc({col}, 0.5) + -quantile_disc(-{col}, 0.5)) / 2)"


_DATE_FORMS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "%Y-%m-%d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "%d/%m/%Y"),
    (r"^[0-9]{1,2} (" + "|".join(["January", "February", "March", "April", "May", "June", "July", "August",
                                   "September", "October", "November", "December"]) + r") [0-9]{4}$", "%d %B %Y"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "%d-%m-%Y"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "%m-%d-%Y"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "%m/%d/%Y"),
]


def _parse_date(x: str) -> str:
    parts = [f"CASE WHEN regexp_matches({x}, '{shape}') THEN CAST(try_strptime({x}, '{fmt}') AS DATE) END"
             for shape, fmt in _DATE_FORMS]
    return "coalesce(" + ", ".join(parts) + ")"


def _first_name_gender(name: str) -> str:
    fn = f"lower(regexp_extract({name}, '^([^{_WS}]*)', 1))"
    return (f"CASE WHEN {fn} IN {_in(rules.MALE_FIRST_NAMES)} THEN 'M' "
            f"WHEN {fn} IN {_in(rules.FEMALE_FIRST_NAMES)} THEN 'F' END")


def _select_replacing(replacements: dict[str, str], src: str) -> str:
    cols = [f"{replacements[c]} AS {c}" if c in replacements else c for c in (*rules.STUDENT_COLUMNS, "src_file", "src_line", "landed_at")]
    return f"SELECT {', '.join(cols)} FROM {src}"


# ---------------------------------------------------------------- the cleaning chain as CTEs

STUDENT_CHAIN_CTES: tuple[tuple[str, str], ...] = (
    ("drop_duplicate_rows",
     f"SELECT {_ALL} FROM (SELECT *, row_number() OVER (PARTITION BY {_BUSINESS} ORDER BY {_ARRIVAL}) AS rn "
     f"FROM students_raw) WHERE rn = 1"),
    ("keep_first_by_key",
     f"SELECT {_ALL} FROM (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY {_ARRIVAL}) AS rn "
     f"FROM drop_duplicate_rows) WHERE rn = 1"),
    ("strip_strings", _select_replacing({c: _strip(c) for c in rules.STUDENT_COLUMNS}, "keep_first_by_key")),
    ("map_values", _select_replacing({c: _map(c, m) for c, m in rules.VALUE_MAPS.items()}, "strip_strings")),
    ("null_sentinels", _select_replacing(
        {c: f"CASE WHEN {c} IN {_in(t)} THEN NULL ELSE {c} END" for c, t in rules.PLACEHOLDERS.items()}, "map_values")),
    ("coerce_numeric", _select_replacing({c: _num(c) for c in rules.NUMERIC_STUDENT_COLUMNS}, "null_sentinels")),
    ("null_out_of_range", _select_replacing(
        {c: f"CASE WHEN {c} BETWEEN {lo} AND {hi} THEN {c} END" for c, (lo, hi) in rules.VALID_RANGES.items()},
        "coerce_numeric")),
    ("standardize_dates", _select_replacing({"enrollment_date": _parse_date("enrollment_date")}, "null_out_of_range")),
    ("gender_from_first_name", _select_replacing(
        {"gender": f"coalesce({_first_name_gender('full_name')}, gender)"}, "standardize_dates")),
    ("impute_mode", _select_replacing(
        {c: f"coalesce({c}, {_mode_value(c, 'gender_from_first_name')})" for c in rules.MODE_FILLED},
        "gender_from_first_name")),
    ("__grade_medians",
     "SELECT grade_level, " + ", ".join(f"{_median(c)} AS m_{c}" for c in rules.MEDIAN_BY_GRADE)
     + " FROM impute_mode WHERE grade_level IS NOT NULL GROUP BY grade_level"),
    ("__school_medians",
     "SELECT school_id, " + ", ".join(f"{_median(c)} AS m_{c}" for c in rules.MEDIAN_BY_SCHOOL)
     + " FROM impute_mode WHERE school_id IS NOT NULL GROUP BY school_id"),
    ("impute_group_median",
     "SELECT " + ", ".join(
         (f"coalesce(t.{c}, g.m_{c}) AS {c}" if c in rules.MEDIAN_BY_GRADE else
          f"coalesce(t.{c}, s.m_{c}) AS {c}" if c in rules.MEDIAN_BY_SCHOOL else f"t.{c}")
         for c in (*rules.STUDENT_COLUMNS, "src_file", "src_line", "landed_at"))
     + " FROM impute_mode t LEFT JOIN __grade_medians g ON t.grade_level = g.grade_level"
     + " LEFT JOIN __school_medians s ON t.school_id = s.school_id"),
    ("__scholarship_modes",
     "SELECT parent_education, scholarship FROM (SELECT parent_education, scholarship, "
     "row_number() OVER (PARTITION BY parent_education ORDER BY count(*) DESC, scholarship) AS rn "
     "FROM impute_group_median WHERE parent_education IS NOT NULL AND scholarship IS NOT NULL "
     "GROUP BY parent_education, scholarship) WHERE rn = 1"),
    ("impute_scholarship_mode",
     "SELECT " + ", ".join(
         "coalesce(t.scholarship, m.scholarship) AS scholarship" if c == "scholarship" else f"t.{c}"
         for c in (*rules.STUDENT_COLUMNS, "src_file", "src_line", "landed_at"))
     + " FROM impute_group_median t LEFT JOIN __scholarship_modes m ON t.parent_education = m.parent_education"),
    ("recompute_average", _select_replacing(
        {"average_score": _round2("(math_score + science_score + french_score + arabic_score + philosophy_score) / 5")},
        "impute_scholarship_mode")),
)

_CTE_NAMES = [n for n, _ in STUDENT_CHAIN_CTES]


def students_upto(step: str, tail: str | None = None) -> str:
    """SQL of the chain up to ``step``, ending with ``tail`` (default: all rows of that step)."""
    ctes = STUDENT_CHAIN_CTES[: _CTE_NAMES.index(step) + 1]
    body = ",\n".join(f"{n} AS ({sql})" for n, sql in ctes)
    return f"WITH {body}\n{tail or f'SELECT * FROM {step}'}"


SILVER_SCHOOLS = (
    "SELECT " + ", ".join(
        f"CAST({c} AS {'INTEGER' if t == 'int' else 'DOUBLE'}) AS {c}" if (t := rules.SCHOOL_TYPES.get(c)) else c
        for c in rules.SCHOOL_COLUMNS) + " FROM schools_raw"
)
SILVER_REGIONS = (
    "SELECT " + ", ".join(
        f"CAST({c} AS {'INTEGER' if t == 'int' else 'DOUBLE'}) AS {c}" if (t := rules.REGION_TYPES.get(c)) else c
        for c in rules.REGION_COLUMNS) + " FROM regions_raw"
)

_SCHOOL_EXTRA = [c for c in rules.SCHOOL_COLUMNS if c != "school_id"]
_REGION_EXTRA = [c for c in rules.REGION_COLUMNS if c != "region"]
_RISK = _round2("(1 - average_score / 20.0) * 0.5 + (1 - attendance_pct / 100.0) * 0.3 + (1 - study_hours_per_day / 7.0) * 0.2")
_LEVEL = "CASE WHEN risk_score >= 0.6 THEN 'Risque élevé' WHEN risk_score >= 0.4 THEN 'Risque modéré' ELSE 'Risque faible' END"


def with_master(tail: str) -> str:
    """The chain, the silver dimensions, the master and the scored master, then ``tail``."""
    master = (
        "SELECT s.*, " + ", ".join(f"sc.{c}" for c in _SCHOOL_EXTRA) + ", " + ", ".join(f"r.{c}" for c in _REGION_EXTRA)
        + " FROM recompute_average s LEFT JOIN silver_schools sc ON s.school_id = sc.school_id"
        + " LEFT JOIN silver_regions r ON sc.region = r.region"
    )
    scored = f"SELECT *, {_LEVEL} AS risk_level FROM (SELECT *, {_RISK} AS risk_score FROM master)"
    return students_upto(
        "recompute_average",
        f", silver_schools AS ({SILVER_SCHOOLS}), silver_regions AS ({SILVER_REGIONS}),"
        f" master AS ({master}), scored AS ({scored})\n{tail}",
    ).replace("\n, silver_schools", ", silver_schools")


def _rate_sql(dim: str, total: str = "count(status)") -> str:
    admis = "count_if(status = 'Admis')"
    rate = _round2(f"{admis} / {total} * 100")
    return (f"SELECT {dim}, {total} AS total_eleves, {admis} AS admis, "
            f"CASE WHEN {total} > 0 THEN {rate} END AS taux_reussite_pct FROM scored WHERE {dim} IS NOT NULL GROUP BY {dim}")


MASTER_TABLE = with_master("SELECT * EXCLUDE (risk_score, risk_level) FROM scored")
KPI_REGION = with_master(_rate_sql("region"))
KPI_TYPE = with_master(_rate_sql("school_type"))
KPI_MILIEU = with_master(_rate_sql("milieu"))
KPI_LEVEL = with_master(_rate_sql("grade_level"))
KPI_GENDER = with_master(_rate_sql("gender"))
KPI_INTERNET = with_master(_rate_sql("internet_access"))
KPI_PARENT_EDUCATION = with_master(_rate_sql("parent_education", "count(*)"))
KPI_GLOBAL = with_master(
    "SELECT o.status, (SELECT count(*) FROM scored s WHERE s.status = o.status) AS nombre_eleves, "
    "CASE WHEN (SELECT count(*) FROM scored) > 0 THEN "
    + _round2("(SELECT count(*) FROM scored s WHERE s.status = o.status) / (SELECT count(*) FROM scored) * 100")
    + " END AS taux_pct FROM (VALUES ('Admis'), ('Ajourné'), ('Recalé')) o(status)"
)
STATUS_SHARE = with_master(
    "SELECT status, count(*) AS nombre_eleves, "
    + _round2("count(*) * 100 / (SELECT count(*) FROM scored)") + " AS taux_pct FROM scored GROUP BY status"
)
KPI_ENGAGEMENT = with_master(
    f"SELECT status, {_exact_mean2('attendance_pct')} AS moyenne_assiduite, "
    f"{_exact_mean2('study_hours_per_day')} AS moyenne_heures_etude, {_exact_mean2('average_score')} AS moyenne_score "
    "FROM scored WHERE status IS NOT NULL GROUP BY status"
)
KPI_RISK = with_master(
    f"SELECT risk_level, count(student_id) AS nombre_eleves, {_exact_mean2('average_score')} AS moyenne_score, "
    f"{_exact_mean2('attendance_pct')} AS moyenne_assiduite, {_exact_mean2('study_hours_per_day')} AS moyenne_heures_etude "
    "FROM scored GROUP BY risk_level"
)
SUCCESS_RATE = with_master(" UNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, count(*) AS total, count_if(status = 'Admis') AS admis, "
    + _round2("count_if(status = 'Admis') / count(*) * 100") + f" AS taux_reussite_pct FROM scored WHERE {d} IS NOT NULL GROUP BY {d}"
    for d in rules.SUCCESS_DIMENSIONS
))
KPI_ROLLUP = with_master(
    "SELECT CAST(3 - (grouping(region) + grouping(school_type) + grouping(milieu)) AS INTEGER) AS level, "
    "region, school_type, milieu, count(status) AS total_eleves, count_if(status = 'Admis') AS admis, "
    "CASE WHEN count(status) > 0 THEN " + _round2("count_if(status = 'Admis') / count(status) * 100")
    + " END AS taux_reussite_pct FROM scored WHERE region IS NOT NULL AND school_type IS NOT NULL "
    "AND milieu IS NOT NULL GROUP BY ROLLUP (region, school_type, milieu)"
)
RISK_SCORES = with_master(
    f"SELECT src_file, src_line, student_id, risk_score, {_LEVEL} AS risk_level "
    f"FROM (SELECT *, {_RISK} AS risk_score FROM recompute_average)"
)
RISK_BAND_CONFUSION = with_master("SELECT risk_level, status, count(*) AS n FROM scored GROUP BY risk_level, status")
RISK_BY_REGION = with_master(
    "SELECT region, count_if(risk_level = 'Risque faible') AS risque_faible, "
    "count_if(risk_level = 'Risque modéré') AS risque_modere, count_if(risk_level = 'Risque élevé') AS risque_eleve, "
    "count(*) AS total, " + _round2("count_if(risk_level = 'Risque élevé') * 100 / count(*)")
    + " AS share_eleve_pct FROM scored GROUP BY region"
)
RISK_SCORE_AUC = with_master(
    "SELECT count_if(pos) AS n_pos, count_if(NOT pos) AS n_neg, "
    "CASE WHEN count_if(pos) > 0 AND count_if(NOT pos) > 0 THEN "
    "(SELECT sum(CASE WHEN p.risk_score > q.risk_score THEN 1.0 WHEN p.risk_score = q.risk_score THEN 0.5 ELSE 0 END) "
    " FROM (SELECT risk_score FROM scored WHERE risk_score IS NOT NULL AND status IS NOT NULL AND status <> 'Admis') p, "
    "      (SELECT risk_score FROM scored WHERE risk_score IS NOT NULL AND status = 'Admis') q) "
    " / (count_if(pos) * count_if(NOT pos)) END AS auc "
    "FROM (SELECT status <> 'Admis' AS pos FROM scored WHERE risk_score IS NOT NULL AND status IS NOT NULL)"
)
REGION_GAP_NATIONAL = with_master(
    "SELECT k.region, k.taux_reussite_pct, r.taux_reussite_national_pct, "
    + _round2("k.taux_reussite_pct - r.taux_reussite_national_pct") + " AS ecart_pct FROM ("
    + _rate_sql("region") + ") k LEFT JOIN silver_regions r ON k.region = r.region"
)
SCHOOL_PASS_RATES = with_master(_rate_sql("school_id").replace("FROM scored", "FROM recompute_average"))
TOP_SCHOOLS_PER_REGION = with_master(
    "SELECT region, CAST(rank_no AS INTEGER) AS rank_no, school_id, total_eleves, admis, taux_reussite_pct FROM ("
    "SELECT r.region, p.*, row_number() OVER (PARTITION BY r.region ORDER BY p.taux_reussite_pct DESC NULLS LAST, "
    "p.total_eleves DESC, p.school_id) AS rank_no FROM ("
    + _rate_sql("school_id").replace("FROM scored", "FROM recompute_average")
    + ") p JOIN (SELECT DISTINCT school_id, region FROM silver_schools WHERE region IS NOT NULL) r "
    "ON p.school_id = r.school_id WHERE p.total_eleves >= 30) WHERE rank_no <= 5"
)
SCHOOL_LOAD = with_master(
    "SELECT s.school_id, coalesce(e.enrolled, 0) AS enrolled, s.capacity, s.num_teachers, "
    "CASE WHEN s.capacity <> 0 THEN " + _round2("coalesce(e.enrolled, 0) * 100 / s.capacity") + " END AS utilisation_pct, "
    "CASE WHEN s.num_teachers <> 0 THEN " + _round2("coalesce(e.enrolled, 0) / s.num_teachers") + " END AS eleves_par_enseignant "
    "FROM (SELECT school_id, max(capacity) AS capacity, max(num_teachers) AS num_teachers FROM silver_schools GROUP BY school_id) s "
    "LEFT JOIN (SELECT school_id, count(*) AS enrolled FROM recompute_average GROUP BY school_id) e ON s.school_id = e.school_id"
)
AT_RISK_ROSTER = with_master(
    f"SELECT school_id, CAST(rank_no AS INTEGER) AS rank_no, student_id, full_name, risk_score, {_LEVEL} AS risk_level "
    "FROM (SELECT *, row_number() OVER (PARTITION BY school_id ORDER BY risk_score DESC, student_id ASC NULLS LAST, "
    f"src_file, src_line) AS rank_no FROM (SELECT *, {_RISK} AS risk_score FROM recompute_average) "
    "WHERE school_id IS NOT NULL AND risk_score IS NOT NULL) WHERE rank_no <= 10"
)
ORPHAN_KEYS = with_master(
    "SELECT 'school_id' AS relation, school_id AS key_value, count(*) AS n FROM recompute_average s "
    "WHERE NOT EXISTS (SELECT 1 FROM silver_schools c WHERE c.school_id = s.school_id) GROUP BY school_id "
    "UNION ALL SELECT 'region', region, count(*) FROM silver_schools s "
    "WHERE NOT EXISTS (SELECT 1 FROM silver_regions r WHERE r.region = s.region) GROUP BY region"
)
ENROLLMENT_BY_WEEK = with_master(
    "SELECT CAST(date_trunc('week', enrollment_date) AS DATE) AS week_start, count(*) AS n, "
    "count_if(status = 'Admis') AS admis FROM recompute_average WHERE enrollment_date IS NOT NULL GROUP BY 1"
)

GROUP_MEDIAN = students_upto(
    "gender_from_first_name",
    "SELECT grade_level, " + ", ".join(f"{_median(c)} AS median_{c}" for c in rules.MEDIAN_BY_GRADE)
    + " FROM gender_from_first_name WHERE grade_level IS NOT NULL GROUP BY grade_level",
)
GROUP_VALUE_COUNTS = students_upto(
    "impute_group_median",
    "SELECT parent_education, scholarship, count(*) AS n FROM impute_group_median "
    "WHERE parent_education IS NOT NULL AND scholarship IS NOT NULL GROUP BY 1, 2",
)
GENDER_NAME_CONFLICTS = students_upto(
    "standardize_dates",
    f"SELECT gender AS recorded_gender, ng AS name_gender, count(*) AS n FROM (SELECT gender, "
    f"{_first_name_gender('full_name')} AS ng FROM standardize_dates) "
    "WHERE ng IS NOT NULL AND gender IS NOT NULL AND gender <> ng GROUP BY 1, 2",
)
ID_COLLISIONS_AFTER_STRIP = students_upto(
    "keep_first_by_key",
    "SELECT sid AS student_id, count(*) AS n, list_sort(list_distinct(list(raw_id))) AS raw_ids "
    f"FROM (SELECT {_strip('student_id')} AS sid, student_id AS raw_id FROM keep_first_by_key) "
    "WHERE sid IS NOT NULL GROUP BY sid HAVING count(*) > 1",
)
FILL_MISSING_AVERAGE = students_upto(
    "impute_scholarship_mode",
    "SELECT * REPLACE (coalesce(average_score, "
    + _round2("(math_score + science_score + french_score + arabic_score + philosophy_score) / 5")
    + ") AS average_score) FROM impute_scholarship_mode",
)
CORRELATION = students_upto(
    "recompute_average",
    " UNION ALL ".join(
        f"SELECT '{x}' AS x, 'average_score' AS y, "
        f"CASE WHEN regr_sxx(average_score, {x}) > 0 AND regr_syy(average_score, {x}) > 0 THEN "
        + _round2(f"regr_sxy(average_score, {x}) / sqrt(regr_sxx(average_score, {x}) * regr_syy(average_score, {x}))")
        + " END AS r FROM recompute_average"
        for x in ("attendance_pct", "study_hours_per_day")
    ),
)
CORRELATION_MATRIX = students_upto(
    "recompute_average",
    " UNION ALL ".join(
        f"SELECT '{x}' AS x, '{y}' AS y, CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN "
        + _round2(f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))") + " END AS r FROM recompute_average"
        for x in rules.CORRELATION_COLUMNS for y in rules.CORRELATION_COLUMNS
    ),
)
SCORE_QUARTILES_BY_LEVEL = students_upto(
    "recompute_average",
    "SELECT grade_level, count(average_score) AS n, quantile_cont(average_score, 0.25) AS p25, "
    "quantile_cont(average_score, 0.5) AS p50, quantile_cont(average_score, 0.75) AS p75 "
    "FROM recompute_average WHERE grade_level IS NOT NULL GROUP BY grade_level",
)
SKEWNESS_ADVICE = students_upto(
    "null_out_of_range",
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, s AS skewness, CASE WHEN abs(s) < 0.5 THEN 'MEAN' ELSE 'MEDIAN' END AS advice "
        f"FROM (SELECT CASE WHEN count({c}) < 3 THEN NULL WHEN min({c}) = max({c}) THEN 0.0 ELSE skewness({c}) END AS s "
        f"FROM null_out_of_range)"
        for c in rules.SKEW_COLUMNS
    ),
)


def _hist_sql(c: str, src: str) -> str:
    b = (f"(SELECT CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS lo, "
         f"CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c}) END AS hi, count({c}) AS nv FROM {src})")
    bin_expr = f"least(20, CAST(1 + floor(20 * ({c} - b.lo) / (b.hi - b.lo)) AS INTEGER))"
    return (
        f"SELECT '{c}' AS column_name, CAST(g.bin AS INTEGER) AS bin, b.lo + (g.bin - 1) * (b.hi - b.lo) / 20 AS bin_lo, "
        f"b.lo + g.bin * (b.hi - b.lo) / 20 AS bin_hi, coalesce(h.n, 0) AS n "
        f"FROM {b} b, range(1, 21) g(bin) LEFT JOIN (SELECT {bin_expr} AS bin, count(*) AS n FROM {src}, {b} b "
        f"WHERE {c} IS NOT NULL GROUP BY 1) h ON h.bin = g.bin WHERE b.nv > 0"
    )


HISTOGRAM = students_upto(
    "null_out_of_range", " UNION ALL ".join(_hist_sql(c, "null_out_of_range") for c in rules.HISTOGRAM_COLUMNS))


def _scatter_sql(x: str, y: str) -> str:
    src = f"(SELECT {x} AS xv, {y} AS yv FROM recompute_average WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    b = ("(SELECT CASE WHEN min(xv) = max(xv) THEN min(xv) - 0.5 ELSE min(xv) END AS xlo, "
         "CASE WHEN min(xv) = max(xv) THEN max(xv) + 0.5 ELSE max(xv) END AS xhi, "
         "CASE WHEN min(yv) = max(yv) THEN min(yv) - 0.5 ELSE min(yv) END AS ylo, "
         f"CASE WHEN min(yv) = max(yv) THEN max(yv) + 0.5 ELSE max(yv) END AS yhi FROM {src})")
    return (
        f"SELECT '{x}' AS x_col, '{y}' AS y_col, "
        "least(20, CAST(1 + floor(20 * (xv - b.xlo) / (b.xhi - b.xlo)) AS INTEGER)) AS x_bin, "
        "least(20, CAST(1 + floor(20 * (yv - b.ylo) / (b.yhi - b.ylo)) AS INTEGER)) AS y_bin, count(*) AS n "
        f"FROM {src} s, {b} b GROUP BY 1, 2, 3, 4"
    )


SCATTER_DENSITY = students_upto(
    "recompute_average",
    " UNION ALL ".join(_scatter_sql(x, "average_score") for x in ("attendance_pct", "study_hours_per_day")),
)

# ---------------------------------------------------------------- raw-table profiles


def _per_table(fn) -> str:
    return " UNION ALL ".join(fn(t, rules.TABLE_COLUMNS[t]) for t in ("students_raw", "schools_raw", "regions_raw"))


TABLE_SHAPE = _per_table(lambda t, cols: " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, 'string' AS data_type, "
    f"(SELECT count(*) FROM {t}) AS row_count, CAST({len(cols)} AS INTEGER) AS column_count"
    for i, c in enumerate(cols)))
NULL_COUNTS = _per_table(lambda t, cols: " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count_if({c} IS NULL) AS null_count, "
    + _round2(f"count_if({c} IS NULL) * 100 / count(*)") + f" AS null_pct FROM {t}"
    for c in cols))
QUALITY_AUDIT = _per_table(lambda t, cols: (
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({len(cols)} AS INTEGER) AS column_count, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {t})) AS duplicate_rows, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT {rules.TABLE_KEYS[t]} FROM {t})) AS duplicate_keys, "
    "CAST(" + " + ".join(f"max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)" for c in cols) + f" AS INTEGER) AS null_columns FROM {t}"))
_NA = _in(rules.CSV_NA_TOKENS)
INFER_COLUMN_TYPES = _per_table(lambda t, cols: " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CASE "
    f"WHEN count_if(NOT ({c} IS NULL OR {c} IN {_NA})) = 0 THEN 'double' "
    f"WHEN count_if(NOT ({c} IS NULL OR {c} IN {_NA}) AND NOT regexp_matches({c}, '{_DEC}')) > 0 THEN 'string' "
    f"WHEN count_if(NOT ({c} IS NULL OR {c} IN {_NA}) AND NOT regexp_matches({c}, '^[+-]?[0-9]+$')) > 0 THEN 'double' "
    f"ELSE 'bigint' END AS inferred_type, count_if({c} IS NULL OR {c} IN {_NA}) AS na_count FROM {t}"
    for c in cols))
VALUE_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM students_raw GROUP BY {c}"
    for c in rules.CATEGORY_COLUMNS)
NON_NUMERIC_TOKENS = " UNION ALL ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS token FROM students_raw "
    f"WHERE {c} IS NOT NULL AND NOT regexp_matches({_strip(c)}, '{_DEC}')"
    for c in rules.TOKEN_COLUMNS)
RANGE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({lo} AS DOUBLE) AS lo, CAST({hi} AS DOUBLE) AS hi, "
    f"count_if(v < {lo}) AS below, count_if(v > {hi}) AS above FROM (SELECT {_num(_strip(c))} AS v FROM students_raw)"
    for c, (lo, hi) in rules.AUDIT_RANGES.items())
DESCRIBE_NUMERIC = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, "
    f"min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, "
    f"max(v) AS max, count_if(v IS NULL) AS null_count FROM (SELECT {_num(_strip(c))} AS v FROM students_raw)"
    for c in rules.DESCRIBE_COLUMNS)
_MONTHS = "(January|February|March|April|May|June|July|August|September|October|November|December)"
_SHAPE = (f"CASE WHEN contains({_strip('enrollment_date')}, '-') AND regexp_matches({_strip('enrollment_date')}, '^[0-9]{{4}}') "
          f"THEN 'YYYY-MM-DD' WHEN contains({_strip('enrollment_date')}, '/') THEN 'DD/MM/YYYY' "
          f"WHEN regexp_matches({_strip('enrollment_date')}, '{_MONTHS}') THEN 'DD Month YYYY' ELSE 'Autre / Inconnu' END")
DATE_FORMAT_CENSUS = (
    "SELECT k.format_class, count(s.format_class) AS n FROM (VALUES ('YYYY-MM-DD'), ('DD/MM/YYYY'), "
    "('DD Month YYYY'), ('Autre / Inconnu')) k(format_class) LEFT JOIN "
    f"(SELECT {_SHAPE} AS format_class FROM students_raw) s ON s.format_class = k.format_class GROUP BY k.format_class"
)
_DAY = "CAST(timezone('UTC', landed_at) AS DATE)"
LANDING_DAILY_COUNTS = (
    f"SELECT {_DAY} AS landing_day, count(DISTINCT src_file) AS files, count(*) AS n_rows, "
    "count(*) - count(DISTINCT (src_file, src_line)) AS repeated_rows, count(DISTINCT student_id) AS distinct_ids, "
    "count_if(student_id IS NULL) AS null_ids FROM students_raw GROUP BY 1"
)
APPROX_FREQUENT_VALUES = (
    "SELECT school_id, CAST(count(*) AS DOUBLE) AS approx_rows FROM students_raw WHERE school_id IS NOT NULL "
    "GROUP BY school_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM students_raw)"
)

BRONZE_INGEST = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({len(rules.TABLE_COLUMNS[t])} AS INTEGER) AS column_count FROM {t}"
    for t in ("students_raw", "schools_raw", "regions_raw"))
GOLD_BUILD = with_master("SELECT * FROM scored")
BI_EXPORT = with_master("SELECT * EXCLUDE (src_file, src_line, landed_at) FROM scored")
_WAREHOUSE_COUNTS = [
    ("STUDENTS_SILVER", "SELECT count(*) FROM recompute_average"),
    ("SCHOOLS_SILVER", "SELECT count(*) FROM silver_schools"),
    ("REGIONAL_STATS_SILVER", "SELECT count(*) FROM silver_regions"),
    ("GOLD_MASTER", "SELECT count(*) FROM master"),
    ("KPI_GLOBAL", "SELECT count(DISTINCT coalesce(status, chr(0))) FROM master"),
    ("KPI_REGION", "SELECT count(DISTINCT coalesce(region, chr(0))) FROM master"),
    ("KPI_TYPE", "SELECT count(DISTINCT coalesce(school_type, chr(0))) FROM master"),
    ("KPI_MILIEU", "SELECT count(DISTINCT coalesce(milieu, chr(0))) FROM master"),
    ("KPI_LEVEL", "SELECT count(DISTINCT coalesce(grade_level, chr(0))) FROM master"),
    ("KPI_ENGAGEMENT", "SELECT count(DISTINCT coalesce(status, chr(0))) FROM master"),
]
WAREHOUSE_PUBLISH = with_master(" UNION ALL ".join(f"SELECT '{t}' AS table_name, ({q}) AS row_count" for t, q in _WAREHOUSE_COUNTS))

_CLEANING_PAIRS = [("strip_strings", "keep_first_by_key"), ("map_values", "strip_strings"),
                   ("null_sentinels", "map_values"), ("coerce_numeric", "null_sentinels"),
                   ("null_out_of_range", "coerce_numeric"), ("standardize_dates", "null_out_of_range"),
                   ("gender_from_first_name", "standardize_dates")]


def _changed(step: str, c: str) -> str:
    if step in ("coerce_numeric", "standardize_dates"):
        return f"b.{c} IS NOT NULL AND a.{c} IS NULL"
    return f"b.{c} IS DISTINCT FROM a.{c}"


CLEANING_REPORT = students_upto(
    "gender_from_first_name",
    "SELECT * FROM (SELECT 'drop_duplicate_rows' AS step, '*' AS column_name, "
    "(SELECT count(*) FROM students_raw) - (SELECT count(*) FROM drop_duplicate_rows) AS n "
    "UNION ALL SELECT 'keep_first_by_key', '*', (SELECT count(*) FROM drop_duplicate_rows) - (SELECT count(*) FROM keep_first_by_key) "
    + " ".join(
        f"UNION ALL SELECT '{step}', '{c}', count_if({_changed(step, c)}) FROM {prev} b JOIN {step} a "
        f"ON a.src_file = b.src_file AND a.src_line = b.src_line"
        for step, prev in _CLEANING_PAIRS for c in rules.STUDENT_COLUMNS
    ) + ") WHERE n > 0 OR step IN ('drop_duplicate_rows', 'keep_first_by_key')",
)
_IMPUTED = ("gender", "parent_education", "enrollment_date", "age", "math_score", "french_score",
            "study_hours_per_day", "attendance_pct", "scholarship", "average_score")
IMPUTATION_REPORT = students_upto(
    "recompute_average",
    " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count_if(b.{c} IS NULL) AS nulls_before, "
        f"count_if(b.{c} IS NULL AND a.{c} IS NOT NULL) AS filled, count_if(a.{c} IS NULL) AS still_null "
        "FROM gender_from_first_name b JOIN recompute_average a ON a.src_file = b.src_file AND a.src_line = b.src_line"
        for c in _IMPUTED
    ),
)

# Query name -> reference SQL, for every job that has an exact reference.
REFERENCE_SQL: dict[str, str] = {
    **{step: students_upto(step) for step in _CTE_NAMES if not step.startswith("__")},
    "silver_students": students_upto("recompute_average"),
    "fill_missing_average": FILL_MISSING_AVERAGE,
    "silver_schools": SILVER_SCHOOLS,
    "silver_regions": SILVER_REGIONS,
    "master_table": MASTER_TABLE,
    "risk_scores": RISK_SCORES,
    "kpi_region": KPI_REGION,
    "kpi_type": KPI_TYPE,
    "kpi_milieu": KPI_MILIEU,
    "kpi_level": KPI_LEVEL,
    "kpi_gender": KPI_GENDER,
    "kpi_internet": KPI_INTERNET,
    "kpi_parent_education": KPI_PARENT_EDUCATION,
    "kpi_global": KPI_GLOBAL,
    "status_share": STATUS_SHARE,
    "kpi_engagement": KPI_ENGAGEMENT,
    "kpi_risk": KPI_RISK,
    "success_rate": SUCCESS_RATE,
    "kpi_rollup": KPI_ROLLUP,
    "risk_band_confusion": RISK_BAND_CONFUSION,
    "risk_by_region": RISK_BY_REGION,
    "risk_score_auc": RISK_SCORE_AUC,
    "region_gap_national": REGION_GAP_NATIONAL,
    "school_pass_rates": SCHOOL_PASS_RATES,
    "top_schools_per_region": TOP_SCHOOLS_PER_REGION,
    "school_load": SCHOOL_LOAD,
    "at_risk_roster": AT_RISK_ROSTER,
    "orphan_keys": ORPHAN_KEYS,
    "enrollment_by_week": ENROLLMENT_BY_WEEK,
    "group_median": GROUP_MEDIAN,
    "group_value_counts": GROUP_VALUE_COUNTS,
    "gender_name_conflicts": GENDER_NAME_CONFLICTS,
    "id_collisions_after_strip": ID_COLLISIONS_AFTER_STRIP,
    "correlation": CORRELATION,
    "correlation_matrix": CORRELATION_MATRIX,
    "score_quartiles_by_level": SCORE_QUARTILES_BY_LEVEL,
    "skewness_advice": SKEWNESS_ADVICE,
    "histogram": HISTOGRAM,
    "scatter_density": SCATTER_DENSITY,
    "table_shape": TABLE_SHAPE,
    "null_counts": NULL_COUNTS,
    "quality_audit": QUALITY_AUDIT,
    "infer_column_types": INFER_COLUMN_TYPES,
    "value_counts": VALUE_COUNTS,
    "non_numeric_tokens": NON_NUMERIC_TOKENS,
    "range_violations": RANGE_VIOLATIONS,
    "describe_numeric": DESCRIBE_NUMERIC,
    "date_format_census": DATE_FORMAT_CENSUS,
    "landing_daily_counts": LANDING_DAILY_COUNTS,
    "approx_frequent_values": APPROX_FREQUENT_VALUES,
    "bronze_ingest": BRONZE_INGEST,
    "gold_build": GOLD_BUILD,
    "bi_export": BI_EXPORT,
    "warehouse_publish": WAREHOUSE_PUBLISH,
    "full_refresh": KPI_REGION,
    "incremental_students_merge": students_upto("keep_first_by_key"),
    "cleaning_report": CLEANING_REPORT,
    "imputation_report": IMPUTATION_REPORT,
}
