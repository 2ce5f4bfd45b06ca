"""Classifications that reports group by: status, brand, container type and route."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from rxgap.functions.columns import ColumnOrName, as_column, built_once
from rxgap.functions.text import fold, same_text

# Valid notice statuses.
CURRENT = "Current"
DISCONTINUED = "To Be Discontinued"
RESOLVED = "Resolved"
STATUSES = (CURRENT, DISCONTINUED, RESOLVED)

# Drug type labels.
BRANDED = "Branded Drug"
GENERIC = "Generic/Unbranded"


@built_once
def has_status(status: ColumnOrName, expected: str) -> Column:
    """Check whether the status equals ``expected`` (one of ``STATUSES``), ignoring case and accents.

    That comparison cannot be pushed down to the scan, but excluding the other statuses' canonical spellings can.
    """
    other_statuses = (other for other in STATUSES if other != expected)
    return ~as_column(status).isin(*other_statuses) & same_text(status, expected)


def is_current(status: ColumnOrName = "status") -> Column:
    """Check whether a notice reports an ongoing shortage."""
    return has_status(status, CURRENT)


def is_resolved(status: ColumnOrName = "status") -> Column:
    """Check whether a notice reports a resolved shortage."""
    return has_status(status, RESOLVED)


def is_branded(brand_name: ColumnOrName = "brand_name") -> Column:
    """Check whether the brand name is neither null nor empty. Whitespace counts as a brand name."""
    return coalesce(brand_name, lit("")) != ""


def classify_brand(
    brand_name: ColumnOrName = "brand_name", branded_label: str = BRANDED
) -> Column:
    """Classify a drug as branded or generic. Unmatched notices have no brand name, so they count as generic."""
    return when(is_branded(brand_name), branded_label).otherwise(GENERIC)


@dataclass(frozen=True)
class KeywordClassifier:
    """Free-text classifier that maps lowercase keywords to labels in order of precedence."""

    keywords: Mapping[str, str]
    default: str

    @property
    def labels(self) -> list[str]:
        """All labels that ``classify`` can return, in alphabetical order."""
        return sorted({*self.keywords.values(), self.default})

    def classify(self, text: ColumnOrName) -> Column:
        """Return the label of the highest-precedence keyword found in the text, ignoring case and accents."""
        normalized = fold(text)
        matches = (
            when(normalized.contains(keyword), label)
            for keyword, label in self.keywords.items()
        )
        return coalesce(*matches, lit(self.default))


# Container types in package descriptions. Order matters: vials in a carton are classified as vials.
PACKAGE_TYPES = KeywordClassifier(
    {
        "bottle": "Bottle",
        "vial": "Vial",
        "blister": "Blister Pack",
        "carton": "Carton",
        "kit": "Kit",
    },
    default="Other/Unknown",
)

# Reduced set of container types for the filterable dashboard.
DASHBOARD_PACKAGE_TYPES = KeywordClassifier(
    {"bottle": "Bottle", "vial": "Vial", "blister": "Blister", "carton": "Carton"},
    default="Other",
)

# Routes of administration. Keywords match as substrings, so CONJUNCTIVAL is classified as intravenous.
ROUTES = KeywordClassifier(
    {
        "oral": "Oral",
        "intravenous": "Intravenous",
        "iv": "Intravenous",
        "injection": "Injection",
        "topical": "Topical",
        "inhalation": "Inhalation",
    },
    default="Other",
)
