"""Default rule profile: the fixed names, labels and thresholds the jobs use.

Every operator takes these values as arguments; this module only holds the
defaults so that callers who need other categories, labels or bounds can pass
their own.
"""

from __future__ import annotations

# The five incident categories used as tiering features, in vector order.
CATEGORIES: tuple[str, ...] = (
    "THEFT",
    "HURT/GREVIOUS HURT",
    "OTHER THEFT",
    "AUTO THEFT",
    "BURGLARY",
)

# Tier labels, from the highest cluster to the lowest.
TIER_LABELS: tuple[str, ...] = ("High Risk", "Medium Risk", "Low Risk")

# Numeric score of each exact tier label; any other label scores 0.
TIER_SCORES: dict[str, int] = {"High Risk": 3, "Medium Risk": 2, "Low Risk": 1}

# Region rating bounds on the mean unit score, both inclusive.
HIGH_MEAN = 1.5
MEDIUM_MEAN = 1.05

# Volume band bounds on an entity's five-feature total, both strict.
HIGH_VOLUME = 15000
MEDIUM_VOLUME = 8000

# Marker that identifies subtotal rows by their unit name.
SUBTOTAL_MARKER = "TOTAL"

# Key columns of a feature matrix.
KEYS: tuple[str, str] = ("region", "unit")


def feature_column(category: str) -> str:
    """Column name for a category label: lower case, with '/', ' ' and '&' as '_'."""
    out = category.lower()
    for ch in "/ &":
        out = out.replace(ch, "_")
    return out


FEATURES: tuple[str, ...] = tuple(feature_column(c) for c in CATEGORIES)
