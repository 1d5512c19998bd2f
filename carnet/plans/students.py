"""The student cleaning chain: raw landed rows to silver students.

Each step is a generic operator configured with the rules in ``carnet.rules``.
The order is part of the meaning: duplicates, unmapped spellings and out-of-range
values must be gone before any median or mode is taken.

    drop_duplicate_rows -> keep_first_by_key -> strip_strings -> map_values
    -> null_sentinels -> coerce_numeric -> null_out_of_range -> standardize_dates
    -> gender_from_first_name -> impute_mode -> impute_group_median
    -> impute_scholarship_mode -> recompute_average

Keeping the first row per id on the raw rows gives the same rows as keeping it
after exact deduplication: deduplication keeps the earliest copy of every row, and
the earliest row of an id is such a copy. The chain therefore goes straight to the
first rows by id, for which only rows whose id comes again are shuffled; the
deduplication step exists on its own for reports.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carnet import rules
from carnet.operators import cleaning, imputation

ARRIVAL = list(rules.ARRIVAL_ORDER)  # ascending: landed_at, then src_file, then src_line


def drop_duplicate_rows(raw: DataFrame) -> DataFrame:
    return cleaning.drop_duplicate_rows(raw, rules.STUDENT_COLUMNS, ARRIVAL, few=True)


def keep_first_by_key(df: DataFrame) -> DataFrame:
    return cleaning.keep_first_by_key(df, ["student_id"], ARRIVAL, few=True)


def strip_strings(df: DataFrame) -> DataFrame:
    text = [f.name for f in df.schema.fields if f.name in rules.STUDENT_COLUMNS and f.dataType.typeName() == "string"]
    return cleaning.strip_strings(df, text)


def map_values(df: DataFrame) -> DataFrame:
    return cleaning.map_values(df, rules.VALUE_MAPS)


def null_sentinels(df: DataFrame) -> DataFrame:
    return cleaning.null_sentinels(df, rules.PLACEHOLDERS)


def coerce_numeric(df: DataFrame) -> DataFrame:
    return cleaning.coerce_numeric(df, rules.NUMERIC_STUDENT_COLUMNS)


def null_out_of_range(df: DataFrame) -> DataFrame:
    return cleaning.null_out_of_range(df, rules.VALID_RANGES)


def standardize_dates(df: DataFrame) -> DataFrame:
    return cleaning.standardize_dates(df, "enrollment_date")


def gender_from_first_name(df: DataFrame) -> DataFrame:
    return cleaning.label_by_first_token(df, "full_name", "gender", rules.FIRST_NAME_GENDER, overwrite=True)


def impute_mode(df: DataFrame) -> DataFrame:
    present = [c for c in rules.MODE_FILLED if c in df.columns]
    return imputation.impute_mode(df, present) if present else df


MEDIAN_GROUPS = {**{c: "grade_level" for c in rules.MEDIAN_BY_GRADE}, **{c: "school_id" for c in rules.MEDIAN_BY_SCHOOL}}


def impute_group_median(df: DataFrame, finish: Callable[[DataFrame], DataFrame] = lambda stats: stats) -> DataFrame:
    return imputation.impute_group_median(df, {c: by for c, by in MEDIAN_GROUPS.items() if c in df.columns}, finish=finish)


def approx_impute_group_median(df: DataFrame, finish: Callable[[DataFrame], DataFrame] = lambda stats: stats) -> DataFrame:
    return imputation.impute_group_median(df, MEDIAN_GROUPS, approximate=True, finish=finish)


def impute_scholarship_mode(df: DataFrame) -> DataFrame:
    return imputation.impute_group_mode(df, "scholarship", "parent_education")


def recompute_average(df: DataFrame) -> DataFrame:
    return imputation.recompute_row_mean(df, "average_score", rules.SUBJECT_COLUMNS)


def fill_missing_average(df: DataFrame) -> DataFrame:
    return imputation.impute_row_mean(df, "average_score", rules.SUBJECT_COLUMNS)


# The chain after deduplication, in order.
STEPS: tuple[tuple[str, Callable[[DataFrame], DataFrame]], ...] = (
    ("keep_first_by_key", keep_first_by_key),
    ("strip_strings", strip_strings),
    ("map_values", map_values),
    ("null_sentinels", null_sentinels),
    ("coerce_numeric", coerce_numeric),
    ("null_out_of_range", null_out_of_range),
    ("standardize_dates", standardize_dates),
    ("gender_from_first_name", gender_from_first_name),
    ("impute_mode", impute_mode),
    ("impute_group_median", impute_group_median),
    ("impute_scholarship_mode", impute_scholarship_mode),
    ("recompute_average", recompute_average),
)
STEP_NAMES = tuple(name for name, _ in STEPS)


CLEANING_STEPS = STEP_NAMES[: STEP_NAMES.index("gender_from_first_name") + 1]
LAST_TEXT_STEP = "null_sentinels"  # later steps turn text into numbers and dates
IMPUTATION_STEPS = STEP_NAMES[len(CLEANING_STEPS):]


def columns_behind(columns: Sequence[str]) -> list[str]:
    """The student columns that imputing ``columns`` takes: themselves, marks behind an average, and group keys."""
    need = {*columns} | ({*rules.SUBJECT_COLUMNS} if "average_score" in columns else set())
    need |= {by for c, by in MEDIAN_GROUPS.items() if c in need} | ({"parent_education"} if "scholarship" in need else set())
    return [c for c in rules.STUDENT_COLUMNS if c in need]


def impute_students(cleaned: DataFrame, last_step: str = "recompute_average",
                    materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Apply the imputation steps to cleaned rows, up to ``last_step`` included.

    Scholarship modes are taken from the rows after mode filling: the median
    fill in between changes neither parent education nor scholarship. Extra
    columns of ``cleaned`` are carried through unchanged, and steps whose column
    is missing are left out. ``materialize`` writes the finished group statistics, so that
    the join back knows how small they are and need not shuffle the students by grade.
    """
    finish = materialize or (lambda stats: stats)
    df = after_modes = cleaned
    for name in IMPUTATION_STEPS:
        if name == "impute_mode":
            df = after_modes = impute_mode(df)
        elif name == "impute_group_median":
            df = impute_group_median(df, finish)
        elif name == "impute_scholarship_mode" and "scholarship" in df.columns:
            df = imputation.impute_group_mode(df, "scholarship", "parent_education", stats_from=after_modes, finish=finish)
        elif name == "recompute_average" and "average_score" in df.columns:
            df = recompute_average(df)
        if name == last_step:
            return df
    raise ValueError(f"unknown imputation step {last_step!r}")


def students_through(raw: DataFrame, last_step: str, materialize: Callable[[DataFrame], DataFrame] | None = None,
                     columns: Sequence[str] | None = None) -> DataFrame:
    """The raw student rows after every step of the chain up to ``last_step`` included.

    Imputation reads the cleaned rows several times (medians by grade, medians by school,
    scholarship modes). ``materialize``, when given, is applied once to the cleaned rows
    before those steps, typically a write to shared storage, so that the reads do not each
    re-run deduplication. ``columns`` limits the work to these student columns, what they are
    imputed from, and the lineage; without one that groups impute, nothing is written.
    """
    if last_step == "drop_duplicate_rows":
        return drop_duplicate_rows(raw)
    if last_step not in STEP_NAMES:
        raise ValueError(f"unknown step {last_step!r}")
    df = raw.select(*rules.STUDENT_COLUMNS, *rules.LINEAGE_COLUMNS)
    for name in CLEANING_STEPS:
        df = dict(STEPS)[name](df)
        if name == last_step:
            return df
        if name == LAST_TEXT_STEP:
            # Spark generates code apart for what stands before and after an observed count; in one piece, the code of all
            # steps is too long for the JVM to compile
            df = df.observe("students_cleaned", F.count(F.lit(1)).alias("n"))
    if columns is not None:
        df = df.select(*columns_behind(columns), *rules.LINEAGE_COLUMNS)
    if materialize is not None and {*MEDIAN_GROUPS, "scholarship"} & {*df.columns}:
        df = materialize(df)
    return impute_students(df, last_step, materialize)


def silver_students(raw: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None = None,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicated, cleaned, typed and imputed students."""
    return students_through(raw, "recompute_average", materialize, columns)


# ---------------------------------------------------------------- dimensions

def _promote(df: DataFrame, columns: tuple[str, ...], types: dict[str, str]) -> DataFrame:
    from carnet.functions import strict_number

    return df.select(*[strict_number(c, types[c], c).alias(c) if c in types else F.col(c) for c in columns])


def silver_schools(raw: DataFrame) -> DataFrame:
    """The school registry with typed numbers; same rows and values, failing on a bad number."""
    return _promote(raw, rules.SCHOOL_COLUMNS, rules.SCHOOL_TYPES)


def silver_regions(raw: DataFrame) -> DataFrame:
    """The regional statistics with typed numbers; same rows and values, failing on a bad number."""
    return _promote(raw, rules.REGION_COLUMNS, rules.REGION_TYPES)
