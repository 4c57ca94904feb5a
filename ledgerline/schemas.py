"""Column layouts of the captured tables and of the derived records.

The column names and their order are fixed by the source databases and the
search index, so they are spelled out in full.
"""

from __future__ import annotations

# Columns of the patent shard tables t_patents_new_0 .. t_patents_new_15,
# in table order, with their SQL types.
PATENT_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"), ("outhor_num", "string"), ("outhor_date", "string"),
    ("authorize_num", "string"), ("authorize_date", "string"), ("patent_name", "string"),
    ("request_num", "string"), ("request_num_standard", "string"), ("request_date", "string"),
    ("outhor_change_pub_date", "string"), ("outhor_change_pub_no", "string"),
    ("authorize_change_pub_date", "string"), ("authorize_change_pub_no", "string"),
    ("decrypt_pub_date", "string"), ("type", "string"), ("type_name", "string"),
    ("authorize_tag", "string"), ("category_num_ipc", "string"), ("brief", "string"),
    ("patent_person_ori", "string"), ("patent_person", "string"), ("app_person", "string"),
    ("designer", "string"), ("agent_people", "string"), ("agent", "string"),
    ("agent_info_eid", "string"), ("pct_req_data", "string"), ("pct_pub_data", "string"),
    ("pct_date", "string"), ("priority", "string"), ("priority_local", "string"),
    ("qrcode", "string"), ("address", "string"), ("zipcode", "string"), ("status", "string"),
    ("last_status", "string"), ("compare_files", "string"), ("patent_img", "string"),
    ("org_patent_img", "string"), ("annex", "string"), ("related_companies", "string"),
    ("source", "string"), ("url", "string"), ("u_tags", "bigint"), ("is_history", "bigint"),
    ("create_time", "bigint"), ("row_update_time", "string"),
]

# Columns of the patent-to-company relation shard tables
# t_patents_relations_new_0 .. t_patents_relations_new_15, in table order.
RELATION_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"), ("_id", "string"), ("eid", "string"), ("ename", "string"),
    ("role", "string"), ("history_role_tag", "string"), ("type", "string"),
    ("type_name", "string"), ("patent_name", "string"), ("authorize_tag", "string"),
    ("outhor_num", "string"), ("outhor_date", "string"), ("authorize_num", "string"),
    ("authorize_date", "string"), ("outhor_change_pub_date", "string"),
    ("outhor_change_pub_no", "string"), ("authorize_change_pub_date", "string"),
    ("authorize_change_pub_no", "string"), ("request_num_standard", "string"),
    ("brief", "string"), ("patent_person_ori", "string"), ("patent_person", "string"),
    ("app_person", "string"), ("agent", "string"), ("agent_info_eid", "string"),
    ("category_num_ipc", "string"), ("request_date", "string"), ("status", "string"),
    ("last_status", "string"), ("related_companies", "string"), ("source", "string"),
    ("url", "string"), ("u_tags", "bigint"), ("is_history", "bigint"),
    ("create_time", "bigint"), ("row_update_time", "string"),
]

# Payload columns of the executions table (t_executions) as bound into an
# audit record, in record order. The table's own `id` is not part of it.
EXECUTION_PAYLOAD_COLUMNS: list[str] = [
    "_id", "ex_id", "name", "oper_name", "sex", "age", "number", "court", "type",
    "province", "doc_number", "date", "case_number", "ex_department", "final_duty",
    "execution_status", "execution_desc", "publish_date", "concern_count", "ops_flag",
    "relatives", "is_related", "related_companies", "u_tags", "amount", "source", "eid",
    "create_date", "import_date", "last_update_time", "created_time", "row_update_time",
    "pid", "p_eid", "p_ename", "status", "case_relation",
]

# The three change fields that lead every audit record.
AUDIT_HEADER_COLUMNS: list[str] = ["op_es", "op_type", "op_table_name"]

AUDIT_COLUMNS: list[str] = AUDIT_HEADER_COLUMNS + EXECUTION_PAYLOAD_COLUMNS

# Business key shared by both families and by the search index.
JOIN_KEY = "request_num_standard"

# Whole-name patterns of the two captured shard families.
PATENT_TABLE_PATTERN = r"t_patents_new_\d+"
RELATION_TABLE_PATTERN = r"t_patents_relations_new_\d+"

# The archive dataset for changes that match no routing rule.
DEFAULT_ROUTE = "unknow"

# Archive dataset of the executions table.
EXECUTIONS_ROUTE = "db_enterprise_othert_executions_external_update"
EXECUTIONS_TABLE = "t_executions"


def column_names(columns: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in columns]


def ddl(columns: list[tuple[str, str]]) -> str:
    """Spark DDL string for a column list, e.g. ``"id bigint, name string"``."""
    return ", ".join(f"`{name}` {typ}" for name, typ in columns)


def document_columns() -> list[tuple[str, str]]:
    """The 48 fields of a search document: the company id, then every patent column."""
    return [("eid", "string")] + PATENT_COLUMNS
