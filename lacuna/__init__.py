"""lacuna: cohort building, missing-data injection, imputation and imputation scoring on Spark.

The package turns related intensive-care tables and a long chart-event log into per-subject
feature tables, cleans and profiles them, injects controlled missingness, fills the gaps with
several imputers and scores the imputers by reconstruction error and by a downstream
mortality classifier. Every operator is a ``DataFrame -> DataFrame`` function; fitted
objects hold statistics and weights, never rows.
"""

__version__ = "0.1.0"
