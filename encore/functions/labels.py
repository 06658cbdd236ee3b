"""Label and name mappings used by training, serving and dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Popularity label boundaries: below 40 is class 0, below 70 class 1, else 2.
LOW_BELOW = 40
MEDIUM_BELOW = 70

# Class ids and their names as predictions are logged.
CLASS_NAMES = {0: "low", 1: "medium", 2: "high"}
UNKNOWN_CLASS = "unknown"

# Spanish popularity levels shown on the dashboards, by logged class name.
LEVEL_NAMES = {"low": "Baja", "medium": "Media", "high": "Alta"}

# Country flags decoded for dashboards; the first true flag wins, in this order.
COUNTRY_FLAG_NAMES = [
    ("country_CO", "Colombia"),
    ("country_ES", "España"),
    ("country_MX", "México"),
    ("country_US", "Estados Unidos"),
]
OTHER_COUNTRY = "Otros"

# Countries that have a flag in the flat event and prediction shapes.
FLAGGED_COUNTRIES = ["CO", "ES", "MX", "US"]

SEARCH_RESULT = "search_result"
POPULARITY_EVENT_TYPES = ["recommendation", "search_result"]


def popularity_label(popularity: Column) -> Column:
    """Three-class label: 0 below 40, 1 below 70, 2 otherwise (NULL stays NULL)."""
    return (
        F.when(popularity < LOW_BELOW, F.lit(0))
        .when(popularity < MEDIUM_BELOW, F.lit(1))
        .when(popularity.isNotNull(), F.lit(2))
        .cast("int")
    )


def class_name(class_id: Column) -> Column:
    """Class id to its name; anything else is ``unknown``."""
    out = F.lit(UNKNOWN_CLASS)
    for cid in sorted(CLASS_NAMES, reverse=True):
        out = F.when(class_id == cid, F.lit(CLASS_NAMES[cid])).otherwise(out)
    return out


def popularity_level(prediction: Column) -> Column:
    """Logged class name to the Spanish level; NULL for anything else."""
    out = F.lit(None).cast("string")
    for name, level in reversed(list(LEVEL_NAMES.items())):
        out = F.when(prediction == name, F.lit(level)).otherwise(out)
    return out


def country_name(flags: dict[str, Column]) -> Column:
    """Decode country flags: the first true flag names the country, else Otros."""
    out = F.lit(OTHER_COUNTRY)
    for flag, name in reversed(COUNTRY_FLAG_NAMES):
        out = F.when(F.coalesce(flags[flag], F.lit(False)), F.lit(name)).otherwise(out)
    return out
