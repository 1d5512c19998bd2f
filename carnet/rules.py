"""Domain rules for the student, school and region tables.

The generic operators know nothing about schools; this module holds the column
lists, value maps, placeholder tokens, bounds and formulas that turn them into the
student pipeline. Each constant is stated once, in plain text.
"""

from __future__ import annotations

# ---------------------------------------------------------------- columns

STUDENT_COLUMNS = (
    "student_id", "full_name", "age", "gender", "grade_level", "school_id",
    "math_score", "science_score", "french_score", "arabic_score", "philosophy_score",
    "attendance_pct", "study_hours_per_day", "internet_access", "parent_education",
    "scholarship", "enrollment_date", "average_score", "status",
)
SCHOOL_COLUMNS = (
    "school_id", "school_name", "school_type", "milieu", "province", "region",
    "capacity", "num_teachers", "infrastructure_score", "digital_equipment", "year_founded",
)
REGION_COLUMNS = (
    "region", "taux_reussite_national_pct", "taux_pauvrete_pct", "taux_alphabetisation_pct",
    "couverture_internet_pct", "depense_par_eleve_mad", "taux_abandon_scolaire_pct",
    "ratio_eleves_par_enseignant", "nb_etablissements",
)

# Where and when a raw student row landed; together they give arrival order.
LINEAGE_COLUMNS = ("src_file", "src_line", "landed_at")
ARRIVAL_ORDER = ("landed_at", "src_file", "src_line")

# Key column each raw table must carry.
TABLE_KEYS = {"students_raw": "student_id", "schools_raw": "school_id", "regions_raw": "region"}
TABLE_COLUMNS = {"students_raw": STUDENT_COLUMNS, "schools_raw": SCHOOL_COLUMNS, "regions_raw": REGION_COLUMNS}

NUMERIC_STUDENT_COLUMNS = (
    "age", "math_score", "science_score", "french_score", "arabic_score", "philosophy_score",
    "attendance_pct", "study_hours_per_day", "average_score",
)
SUBJECT_COLUMNS = ("math_score", "science_score", "french_score", "arabic_score", "philosophy_score")

# Typed columns of the silver dimensions; the rest stay text.
SCHOOL_TYPES = {"capacity": "int", "num_teachers": "int", "infrastructure_score": "double", "year_founded": "int"}
REGION_TYPES = {
    "taux_reussite_national_pct": "double", "taux_pauvrete_pct": "double",
    "taux_alphabetisation_pct": "double", "couverture_internet_pct": "double",
    "depense_par_eleve_mad": "double", "taux_abandon_scolaire_pct": "double",
    "ratio_eleves_par_enseignant": "double", "nb_etablissements": "int",
}

# ---------------------------------------------------------------- value maps
# Canonical value <- its variant spellings, matched exactly and case-sensitively.

GENDER_MAP = {"M": ("Masculin", "MASCULIN", "masculin", "Homme", "homme"), "F": ("Féminin", "FEMININ", "feminin")}
GRADE_MAP = {
    "2ème Bac": ("2ème bac", "2eme BAC"),
    "1ère Bac": ("1ere bac", "1 Bac"),
    "Tronc Commun": ("tronc commun", "TC"),
}
STATUS_MAP = {"Admis": ("ADMIS", "admis", "Reçu"), "Ajourné": ("ajourné", "AJOURNE"), "Recalé": ("recalé",)}
INTERNET_MAP = {"Oui": ("oui", "OUI", "yes"), "Non": ("non", "NON", "no")}
AGE_WORDS_MAP = {"16": ("seize",), "17": ("dix-sept",)}

VALUE_MAPS = {
    "gender": GENDER_MAP,
    "grade_level": GRADE_MAP,
    "status": STATUS_MAP,
    "internet_access": INTERNET_MAP,
    "age": AGE_WORDS_MAP,
}

# ---------------------------------------------------------------- placeholders and bounds

# Whole values that mean "missing" in a column.
PLACEHOLDERS = {
    "age": ("nr", "inconnu"),
    "math_score": ("non noté", "n.a", "absent", "?", "--"),
    "attendance_pct": ("nr", "n.a.", "—", "inconnu"),
    "average_score": ("erreur", "--", "n.a."),
}

# Inclusive valid ranges; a value outside becomes null.
VALID_RANGES = {
    "age": (14.0, 19.0),
    "math_score": (0.0, 20.0),
    "attendance_pct": (0.0, 100.0),
    "study_hours_per_day": (0.0, 16.0),
}

# Bounds used by the raw-data audit; values strictly outside are counted.
AUDIT_RANGES = {
    "age": (0.0, 25.0),
    "math_score": (0.0, 20.0),
    "attendance_pct": (0.0, 100.0),
    "average_score": (0.0, 20.0),
    "study_hours_per_day": (0.0, 16.0),
}

# ---------------------------------------------------------------- gender from first name

# First names (lower case) that decide gender.
MALE_FIRST_NAMES = (
    "abdelhamid", "adam", "adil", "ahmed", "amine", "anass", "ayoub", "bilal", "fouad", "hamza",
    "hassan", "hicham", "ilyas", "karim", "khalid", "mehdi", "mostafa", "mouad", "nabil", "omar",
    "othmane", "rachid", "reda", "saad", "soufiane", "tariq", "youssef", "zakaria",
)
FEMALE_FIRST_NAMES = (
    "aisha", "asma", "boutaina", "chaimae", "fatima", "ghita", "hafsa", "hajar", "hana", "houda",
    "imane", "khadija", "layla", "lina", "loubna", "manal", "meryem", "nadia", "najat", "nour",
    "rim", "salma", "samira", "sara", "siham", "soukaina", "widad", "yasmine", "zineb",
)
FIRST_NAME_GENDER = {"M": MALE_FIRST_NAMES, "F": FEMALE_FIRST_NAMES}

# ---------------------------------------------------------------- imputation

MODE_FILLED = ("gender", "parent_education", "enrollment_date")
MEDIAN_BY_GRADE = ("age", "math_score", "french_score", "study_hours_per_day")
MEDIAN_BY_SCHOOL = ("attendance_pct",)

# ---------------------------------------------------------------- outcomes and risk

PASSED = "Admis"
OUTCOMES = ("Admis", "Ajourné", "Recalé")

# Risk score: weighted shortfalls, evaluated in this order.
RISK_TERMS = (("average_score", 20.0, 0.5), ("attendance_pct", 100.0, 0.3), ("study_hours_per_day", 7.0, 0.2))
# Risk bands by inclusive lower threshold, highest first; below all is the default.
RISK_BANDS = ((0.6, "Risque élevé"), (0.4, "Risque modéré"))
RISK_DEFAULT = "Risque faible"
RISK_LEVELS = ("Risque faible", "Risque modéré", "Risque élevé")

# ---------------------------------------------------------------- profiling defaults

CATEGORY_COLUMNS = ("gender", "grade_level", "status", "internet_access", "parent_education", "scholarship")
TOKEN_COLUMNS = ("age", "math_score", "attendance_pct", "average_score")
DESCRIBE_COLUMNS = ("age", "math_score", "attendance_pct", "average_score", "study_hours_per_day")
SKEW_COLUMNS = DESCRIBE_COLUMNS + ("french_score",)
HISTOGRAM_COLUMNS = ("age", "math_score", "french_score", "attendance_pct", "study_hours_per_day", "average_score")
CORRELATION_COLUMNS = (
    "average_score", "math_score", "science_score", "french_score", "arabic_score",
    "philosophy_score", "attendance_pct", "study_hours_per_day", "age",
)

# Missing-value tokens of a type-inferring CSV reader.
CSV_NA_TOKENS = (
    "", "NA", "N/A", "n/a", "#NA", "#N/A", "#N/A N/A", "<NA>", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
# Tokens the warehouse file format turns into null when landing CSV.
WAREHOUSE_NULL_TOKENS = ("NULL", "null", "")

# Dimensions of the pass-rate tables, in report order.
SUCCESS_DIMENSIONS = ("region", "school_type", "milieu", "grade_level", "gender", "internet_access", "parent_education")
