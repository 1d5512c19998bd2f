"""carnet: PySpark jobs that turn raw school-results exports into clean tables and KPIs.

Subpackages:

- ``functions``: column expressions (stripping, strict number and date parsing, rounding).
- ``operators``: generic DataFrame operators (profiling, cleaning, imputation, joins,
  scoring, statistics, KPIs) that take column names as arguments.
- ``sources``: reading landed tables and CSV exports, writing layer tables and catalogs.
- ``plans``: the student pipeline (bronze, silver, gold, publish) built from the operators.
- ``streaming``: incremental and streaming versions of the landing jobs.
"""
