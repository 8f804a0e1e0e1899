"""The clinical preset: measurement names, cleaning limits, severity bands and experiment grids.

Operators take these as arguments; the values here are the defaults of the intensive-care
study. The severity bands are data, copied as published by the study, gaps and overlaps
included; they are not a clinically validated scoring table.
"""

from __future__ import annotations

import re

# The 13 numeric measurements of the wide table, in column order.
MEASUREMENTS = [
    "mean arterial pressure", "heart rate", "respiratory rate", "PCO2 (Arterial)",
    "PO2 (Arterial)", "FiO2", "arterial pH", "sodium", "potassium", "creatinine",
    "hematocrit", "white blood cell", "HCO3 (serum)",
]

AGE = "anchor_age"


def column_name(measurement: str) -> str:
    """Column name of a measurement: lower case, runs of other characters become '_'."""
    return re.sub(r"[^a-z0-9]+", "_", measurement.lower()).strip("_")


FEATURE_COLUMNS = [column_name(m) for m in MEASUREMENTS]
# Columns that are masked and imputed: the measurements plus age.
IMPUTED_COLUMNS = FEATURE_COLUMNS + [AGE]
# Columns that are scored against the truth: age is masked but not scored.
SCORED_COLUMNS = list(FEATURE_COLUMNS)

# Global plausibility range of every measurement, both ends kept.
GLOBAL_RANGE = (0.1, 999.0)
# Largest plausible value per feature; a value equal to its limit is kept.
UPPER_LIMITS = {
    "fio2": 100.0, "heart_rate": 250.0, "respiratory_rate": 175.0, "pco2_arterial": 150.0,
    "sodium": 180.0, "hematocrit": 25.0, "potassium": 10.0, "creatinine": 25.0,
    "white_blood_cell": 400.0, "hco3_serum": 60.0,
}
# Open interval a value must lie in before the per-row null budget is applied.
BUDGET_RANGE = (0.0, 1000.0)

# Cohort rules.
MIN_AGE_EXCLUSIVE = 18
STAY_DAYS = (0.5, 10.0)
DEATH_LOCATION = "DIED"
OUTCOMES = ("DIED", "SURVIVED")

# Observation window in hours after hospital admission.
WINDOW_HOURS = 24

# Null budgets per row of the nested datasets; 0 is the ground truth.
TIER_LIMITS = [0, 2, 5, 10, 12]
DOWNSTREAM_TIERS = [2, 5, 10]

# Missingness mechanisms and rates of the masking suite.
MECHANISMS = ["mcar", "mnar_central", "mnar_lower", "mnar_upper"]
RATES = [0.2, 0.5, 0.7]
CENTRAL_STDS = 1.0
FENCE_IQRS = 1.1
TAIL_RANDOM_SHARE = 0.1

# Seeds of the study: masks and networks, splits, chained equations.
MASK_SEED = 50701
SPLIT_SEED = 507
MICE_SEED = 502

# Imputer parameter grids.
KNN_K = [3, 5, 10, 15, 20, 30]
MICE_LINEAR_ROUNDS = [20, 50, 100, 200]
MICE_FOREST_ROUNDS = [20, 50, 100]
MICE_MATCHING_ROUNDS = [20, 50, 100]

# Boosted-tree classifier search space.
CLASSIFIER_GRID = {
    "gamma": [0.01, 0.1],
    "learning_rate": [0.001, 0.01, 0.1],
    "max_depth": [3, 6, 9],
    "n_trees": [100, 200, 300],
}

# Severity bands per category, in order: (low, high, points), both ends inclusive,
# first match wins, no match is missing.
SEVERITY_BANDS = {
    "temperature": [(41, 50, 4), (39, 40.9, 3), (38.5, 38.9, 1), (36, 38.9, 0), (34, 35.9, 1),
                    (32, 33.9, 2), (30, 31.9, 3), (19, 29.9, 4)],
    "mean arterial pressure": [(160, 1000, 4), (130, 159, 3), (110, 129, 2), (70, 109, 0),
                               (50, 69, 2), (0, 49, 4)],
    "heart rate": [(180, 300, 4), (140, 179, 3), (110, 139, 2), (70, 109, 0), (55, 69, 2),
                   (40, 45, 3), (0, 49, 4)],
    "respiratory rate": [(50, 100, 4), (35, 49, 3), (25, 34, 1), (12, 24, 0), (10, 11, 1),
                         (6, 9, 2), (0, 5, 4)],
    "A-aDO2": [(500, 1000, 4), (350, 499, 3), (200, 349, 2), (70, 200, 0)],
    "PaO2": [(70, 100, 0), (61, 69, 1), (55, 60, 3), (0, 55, 4)],
    "arterial pH": [(7.7, 9.0, 4), (7.6, 7.69, 3), (7.5, 7.59, 1), (7.33, 7.49, 0),
                    (7.25, 7.32, 2), (7.15, 7.24, 3), (5, 7.15, 4)],
    "sodium": [(180, 300, 4), (160, 179, 3), (155, 159, 2), (150, 154, 1), (130, 149, 0),
               (120, 129, 2), (111, 119, 3), (50, 110, 4)],
    "potassium": [(7, 9, 4), (6, 6.9, 3), (5.5, 5.9, 1), (3.5, 5.4, 0), (3, 3.4, 1),
                  (2.5, 2.9, 2), (2.5, 2, 4)],
    "creatinine": [(3.5, 30, 4), (2, 3.4, 3), (1.5, 1.9, 2), (0.6, 1.4, 0), (0, 0.6, 2)],
    "hematocrit": [(60, 100, 4), (50, 59.9, 2), (46, 49.9, 1), (30, 45.9, 0), (20, 29.9, 2),
                   (0, 20, 4)],
    "white blood cell": [(40, 100, 4), (20, 39.9, 2), (15, 19.9, 1), (3, 14.9, 0), (1, 2.9, 2),
                         (0, 1, 4)],
    "anchor_age": [(18, 44, 0), (45, 54, 2), (55, 64, 3), (65, 74, 5), (75, 120, 6)],
}

# Oxygenation: A-aDO2 when FiO2 is at least this, else PaO2; the PaO2 factor converts mmHg to kPa.
OXYGENATION_FIO2_CUTOFF = 50.0
OXYGENATION_ALVEOLAR = 713.0
OXYGENATION_RQ = 0.8
PAO2_FACTOR = 0.133

# Glasgow Coma Scale answers and their points per aspect; matching is exact.
COMA_SCALE = {
    "gcs motor": {"None": 1, "Involuntary": 2, "Abnormal Flexion": 3, "Abnormal extension": 3,
                  "Flex-withdraws": 4, "Localizes Pain": 5, "Obeys Commands": 6},
    "gcs verbal": {"None": 1, "No Response-ETT": 1, "Incomprehensible sounds": 2,
                   "Inappropriate Words": 3, "Confused": 4, "Oriented": 5},
    "gcs eye": {"None": 1, "To Pain": 2, "To Speech": 3, "Spontaneously": 4},
}

# Catalogue filter for candidate chart items.
ITEM_SOURCE = "chartevents"
ITEM_PARAM_TYPE = "Numeric"
ITEM_CATEGORIES = ["Routine Vital Signs", "Respiratory", "Labs"]

# Trial budget of one neural-imputer search.
SEARCH_BUDGET = 40

# Report labels of the mechanisms.
MECHANISM_LABELS = {
    "mcar": "MCAR", "mnar_central": "MNAR (Central)", "mnar_lower": "MNAR (Lower)",
    "mnar_upper": "MNAR (Upper)", "real": "Real",
}
