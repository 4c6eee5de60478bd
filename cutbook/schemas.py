"""Column groups, labels and table schemas shared by all layers."""

# The business columns of a cut file, in raw table order.
CUT_COLUMNS = (
    "id_cliente",
    "date",
    "product",
    "amount",
    "description",
    "fund",
    "type",
    "commercial_name",
)
# The same columns after cleaning.
BUSINESS_COLUMNS = tuple(
    "movement_date" if name == "date" else name for name in CUT_COLUMNS
)
# The composite business key, in hash input order. The feed has no transaction id.
KEY_COLUMNS = ("id_cliente", "movement_date", "product", "fund", "type")
# Non-key columns that a later cut may correct, in hash input order.
VALUE_COLUMNS = ("amount", "description", "commercial_name")
# Columns that can still contain arbitrary text after cleaning.
FREE_TEXT_COLUMNS = ("id_cliente", "product", "description", "fund", "commercial_name")
LINEAGE_COLUMNS = ("_source_file", "_batch_id", "_loaded_at")
VALIDITY_COLUMNS = ("valid_from", "valid_to")
# Sort key for a transaction's versions; deterministic even if the history is corrupt.
VERSION_ORDER = ("valid_from", "version_id")

STAGED_COLUMNS = ("transaction_id", *BUSINESS_COLUMNS, *LINEAGE_COLUMNS, "row_hash")
HISTORY_COLUMNS = (
    "version_id",
    "transaction_id",
    *BUSINESS_COLUMNS,
    "row_hash",
    *LINEAGE_COLUMNS,
    *VALIDITY_COLUMNS,
)
EVENT_COLUMNS = (
    "transaction_id",
    *BUSINESS_COLUMNS,
    "_source_file",
    "_batch_id",
    *VALIDITY_COLUMNS,
    "is_deleted",
    "event_type",
)

INFLOW, OUTFLOW = "entrada", "salida"
NEW = "new"
CORRECTED = "corrected"
DELETED = "deleted"
UNCHANGED = "unchanged"

# The names of the marts that every run publishes.
CURRENT_MART = "dim_current_transactions"
LABELLED_HISTORY_MART = "fct_historical_transactions"
PRODUCT_SUMMARY_MART = "insights_by_product"
CHANGE_SUMMARY_MART = "insights_by_change_trx"

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_TEXT_DDL = ", ".join(f"{name} string" for name in CUT_COLUMNS)
_BUSINESS_DDL = (
    f"id_cliente string, movement_date date, product string, amount {AMOUNT_TYPE}, "
    "description string, fund string, type string, commercial_name string"
)
_LINEAGE_DDL = "_source_file string, _batch_id string, _loaded_at timestamp"
_VALIDITY_DDL = "valid_from timestamp, valid_to timestamp"

RAW_SCHEMA = f"_row_index bigint, {_TEXT_DDL}, {_LINEAGE_DDL}"
LEDGER_SCHEMA = (
    "filename string, batch_id string, processed_at timestamp, row_count bigint"
)
STAGED_SCHEMA = f"transaction_id string, {_BUSINESS_DDL}, {_LINEAGE_DDL}, row_hash string, _row_index bigint"
HISTORY_SCHEMA = (
    f"version_id bigint, transaction_id string, {_BUSINESS_DDL}, row_hash string, "
    f"{_LINEAGE_DDL}, {_VALIDITY_DDL}"
)
LABELLED_HISTORY_SCHEMA = (
    f"transaction_id string, {_BUSINESS_DDL}, _source_file string, _batch_id string, {_VALIDITY_DDL}, "
    "is_deleted boolean, event_type string"
)
CHECK_CANDIDATE_SCHEMA = (
    "_load_month string, _batch_id string, _row_index bigint, transaction_id string, "
    f"id_cliente string, type string, amount {AMOUNT_TYPE}, row_hash string"
)
REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, endpoint string, id_cliente string, "
    "page_limit bigint, page_offset bigint"
)
