"""Explicit schemas. Types are never inferred, so codes keep their leading zeros."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)


def _build_schema(*fields: str | StructField) -> StructType:
    """Build a schema, treating each plain column name as a nullable string field."""
    return StructType(
        [
            StructField(field, TEXT) if isinstance(field, str) else field
            for field in fields
        ]
    )


def _required_field(name: str, data_type: DataType = TEXT) -> StructField:
    return StructField(name, data_type, nullable=False)


# Raw and parsed exports.

PRODUCT_DATASET = "ndc"
SHORTAGE_DATASET = "shortages"

EXPORT_FILES = _build_schema(
    _required_field("file_name"),
    _required_field("dataset"),
    _required_field("fetched_at", TimestampType()),
    StructField("content", BinaryType()),
)

PACKAGING = _build_schema(
    "package_ndc", "description", "marketing_start_date", "marketing_end_date"
)

PRODUCT_RECORD = _build_schema(
    "product_ndc",
    "generic_name",
    "labeler_name",
    "brand_name",
    StructField("finished", BooleanType()),
    "marketing_category",
    "dosage_form",
    StructField("route", TEXT_LIST),
    "product_type",
    "marketing_start_date",
    "application_number",
    "listing_expiration_date",
    "marketing_end_date",
    StructField("pharm_class", TEXT_LIST),
    "dea_schedule",
    StructField("packaging", ArrayType(PACKAGING)),
)

SHORTAGE_RECORD = _build_schema(
    "package_ndc",
    "generic_name",
    "company_name",
    "status",
    "availability",
    "shortage_reason",
    "update_type",
    "initial_posting_date",
    "update_date",
    "discontinued_date",
    "change_date",
    "resolved_note",
    StructField("therapeutic_category", TEXT_LIST),
    "dosage_form",
    "presentation",
    "contact_info",
)

PRODUCT_RECORDS = _build_schema(
    _required_field("record_no", LongType()), *PRODUCT_RECORD
)
SHORTAGE_RECORDS = _build_schema(
    _required_field("record_no", LongType()), *SHORTAGE_RECORD
)

# The four base tables. The first column of each is its primary key.

PRODUCTS = _build_schema(
    _required_field("product_ndc"),
    "generic_name",
    "labeler_name",
    "brand_name",
    StructField("finished", BooleanType()),
    "marketing_category",
    "dosage_form",
    "route",
    "product_type",
    "marketing_start_date",
    "application_number",
)

PACKAGES = _build_schema(
    _required_field("package_ndc"), "product_ndc", "description", "marketing_start_date"
)

NOTICE = _build_schema(
    "package_ndc",
    "generic_name",
    "company_name",
    "status",
    "therapeutic_category",
    "initial_posting_date",
    "update_date",
    "dosage_form",
    "reason",
)

SHORTAGES = _build_schema(_required_field("shortage_id", LongType()), *NOTICE)

CONTACTS = _build_schema(
    _required_field("contact_id", LongType()),
    _required_field("shortage_id", LongType()),
    "contact_info",
)

# In foreign key dependency order: parent tables first.
BASE_TABLES = {
    "products": PRODUCTS,
    "packages": PACKAGES,
    "shortages": SHORTAGES,
    "contacts": CONTACTS,
}

# Natural key intended to identify a notice across exports and revisions.
NOTICE_KEY = ("package_ndc", "initial_posting_date")

# Staging files.

STAGED_FILES = _build_schema(
    _required_field("file_name"),
    _required_field("staged_on", DateType()),
    _required_field("kind"),
    "content",
)

STAGED_SCHEMAS = {
    "ndc_core": PRODUCTS,
    "ndc_packaging": PACKAGES,
    "drug_shortages_core": NOTICE,
    "shortage_contacts": _build_schema("package_ndc", "contact_info"),
}

# Change feed of notice revisions.

SHORTAGE_UPDATES = _build_schema(
    _required_field("update_id", LongType()),
    StructField("published_at", TimestampType()),
    _required_field("pulled_at", TimestampType()),
    "package_ndc",
    "initial_posting_date",
    "generic_name",
    "company_name",
    "status",
    "availability",
    "update_type",
    "update_date",
)

INPUT_TABLES = {
    **BASE_TABLES,
    "export_files": EXPORT_FILES,
    "product_records": PRODUCT_RECORDS,
    "shortage_records": SHORTAGE_RECORDS,
    "staged_files": STAGED_FILES,
    "shortage_updates": SHORTAGE_UPDATES,
}
