"""Column names, grouping keys and schemas for organisation records."""

FIELDS = ["entity", "address", "city", "zipcode"]

# Holds the numeric id of the record's source, not a file path.
SOURCE_COLUMN = "file_name"
SOURCES = (1, 2)

RECORD_COLUMNS = [*FIELDS, SOURCE_COLUMN]
LOCATION_COLUMNS = ["address", "city", "zipcode"]
LOCAL_NAME_COLUMNS = ["entity", "city", "zipcode"]
MASTER_COLUMNS = ["id", *RECORD_COLUMNS, "count_occurrences"]

FIELDS_SCHEMA = "entity string, address string, city string, zipcode string"
RECORD_SCHEMA = f"{FIELDS_SCHEMA}, file_name int"
MASTER_SCHEMA = f"id bigint, {RECORD_SCHEMA}, count_occurrences bigint"
INCOMING_RECORD_SCHEMA = f"record_id bigint, {RECORD_SCHEMA}"
ROUTED_SCHEMA = (
    f"{INCOMING_RECORD_SCHEMA}, master_id bigint, score int, decision string"
)
EDIT_SCHEMA = (
    "edit_id bigint, master_id bigint, edit_kind string, edited_at timestamp, "
    "new_entity string, new_address string, new_city string, new_zipcode string, into_id bigint"
)
STAGE_SCHEMA = (
    "entity string, clean_entity string, address string, clean_address string, "
    "city string, zipcode string, file_name int"
)

# Minimum similarity score (0-100) for two strings to count as a fuzzy match.
MATCH_THRESHOLD = 70
