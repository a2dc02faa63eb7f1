"""Declared schemas of the crawl tables and of the record layout."""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CRAWL_RUNS = StructType(
    [
        StructField("run_id", StringType()),
        StructField("category", StringType()),
        StructField("start_url", StringType()),
        StructField("base_url", StringType()),
        StructField("max_rows", LongType()),
        StructField("as_of", TimestampType()),
    ]
)

FETCHED_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("run_id", StringType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("status", IntegerType()),
        StructField("error", StringType()),
        StructField("content_type", StringType()),
        StructField("html", StringType()),
    ]
)

_STRINGS = ArrayType(StringType())

# Record fields in export order; lists are ordered and empty rather than NULL.
RECORD_FIELDS = StructType(
    [
        StructField("company_name", StringType()),
        StructField("legal_name", StringType()),
        StructField("company_description", StringType()),
        StructField("director_name", StringType()),
        StructField("director_position", StringType()),
        StructField("phone_numbers", _STRINGS),
        StructField("email_addresses", _STRINGS),
        StructField("websites", _STRINGS),
        StructField("addresses", _STRINGS),
        StructField("activity_types", _STRINGS),
        StructField("social_links", _STRINGS),
        StructField("last_updated", StringType()),
        StructField("source_url", StringType()),
        StructField("scraped_at", TimestampType()),
    ]
)

COMPANY_RECORDS = StructType(
    [
        StructField("record_id", LongType()),
        StructField("run_id", StringType()),
        StructField("ord", LongType()),
        *RECORD_FIELDS.fields,
    ]
)

RAW_CONTACTS = StructType(
    [
        StructField("entity_id", LongType()),
        StructField("pos", IntegerType()),
        StructField("kind", StringType()),
        StructField("value", StringType()),
        StructField("base_url", StringType()),
    ]
)

HOST_RULES = StructType(
    [
        StructField("host", StringType()),
        StructField("kind", StringType()),
    ]
)

# Display headers of the record CSV, in column order.
CSV_HEADERS = [
    ("company_name", "Company Name"),
    ("legal_name", "Legal Name"),
    ("company_description", "Company Description"),
    ("director_name", "Director Name"),
    ("director_position", "Director Position"),
    ("phone_numbers", "Phone Numbers"),
    ("email_addresses", "Email Addresses"),
    ("websites", "Websites"),
    ("addresses", "Addresses"),
    ("activity_types", "Activity Types"),
    ("social_links", "Social Links"),
    ("last_updated", "Last Updated"),
    ("source_url", "Source URL"),
    ("scraped_at", "Scraped At"),
]

LIST_FIELDS = [
    "phone_numbers",
    "email_addresses",
    "websites",
    "addresses",
    "activity_types",
    "social_links",
]

ELEMENTS = StructType(
    [
        StructField("page_id", LongType()),
        StructField("pos", IntegerType()),
        StructField("end_pos", IntegerType()),
        StructField("parent_pos", IntegerType()),
        StructField("depth", IntegerType()),
        StructField("tag", StringType()),
        StructField("attr_names", _STRINGS),
        StructField("attr_values", _STRINGS),
        StructField("classes", _STRINGS),
        StructField("head", StringType()),
        StructField("text_start", IntegerType()),
        StructField("text_end", IntegerType()),
        StructField("next_start", IntegerType()),
        StructField("next_end", IntegerType()),
        StructField("value_pos", IntegerType()),
        StructField("value_start", IntegerType()),
        StructField("value_end", IntegerType()),
        StructField("raw_text", StringType()),
        StructField("page_text", _STRINGS),
        StructField("error", StringType()),
    ]
)
