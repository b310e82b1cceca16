"""The flow record layout that the jobs expect.

These names and types describe the capture format: one labelled flow per row,
identified by ``id``, with categorical fields ``proto``, ``service`` and
``state``, numeric measurements from ``dur`` to ``is_ftp_login`` and the class
label ``attack_cat``.
"""

from __future__ import annotations

# Expected columns of a flow table, with their Spark SQL type names, in
# capture order.
FLOW_COLUMNS: tuple[tuple[str, str], ...] = (
    ("id", "bigint"),
    ("stime", "timestamp"),
    ("srcip", "string"),
    ("sport", "int"),
    ("dstip", "string"),
    ("dsport", "int"),
    ("proto", "string"),
    ("service", "string"),
    ("state", "string"),
    ("dur", "double"),
    ("spkts", "int"),
    ("dpkts", "int"),
    ("sbytes", "bigint"),
    ("dbytes", "bigint"),
    ("rate", "double"),
    ("sttl", "smallint"),
    ("dttl", "smallint"),
    ("sload", "double"),
    ("dload", "double"),
    ("sloss", "int"),
    ("dloss", "int"),
    ("sinpkt", "double"),
    ("dinpkt", "double"),
    ("tcprtt", "double"),
    ("smean", "int"),
    ("dmean", "int"),
    ("trans_depth", "int"),
    ("response_body_len", "bigint"),
    ("ct_srv_src", "int"),
    ("ct_dst_ltm", "int"),
    ("is_ftp_login", "tinyint"),
    ("attack_cat", "string"),
    ("label", "int"),
)

# Columns a flow table may carry without being wrong; a stale index of
# ``proto`` left over from an older run.
OPTIONAL_COLUMNS: dict[str, str] = {"proto_index": "double"}
STALE_COLUMNS: tuple[str, ...] = ("proto_index",)

# The measurement span: every column from the first to the last, in schema
# order, is a measurement that cleaning fills and filters.
MEASUREMENT_FIRST = "dur"
MEASUREMENT_LAST = "is_ftp_login"

KEY = "id"
LABEL = "attack_cat"
BINARY_LABEL = "label"
NORMAL_CLASS = "Normal"
CATEGORICAL = ("proto", "service", "state")

# Columns a CSV export may carry, in the export's documented order.
EXPORT_COLUMNS: tuple[str, ...] = (
    "id", "stime", "srcip", "sport", "dstip", "dsport", "proto", "service",
    "state", "dur", "spkts", "dpkts", "sbytes", "dbytes", "rate", "sttl",
    "dttl", "sload", "dload", "smean", "dmean", "ct_srv_src", "attack_cat",
    "label",
)

# Topic that carries encoded flow messages.
FEATURE_TOPIC = "flow-features"

# Numbers a flow message carries beside its indicators, with the type they
# decode to.
MESSAGE_NUMBERS: tuple[tuple[str, str], ...] = (
    ("dur", "double"),
    ("spkts", "bigint"),
    ("dpkts", "bigint"),
    ("sbytes", "bigint"),
    ("dbytes", "bigint"),
    ("sttl", "int"),
    ("dttl", "int"),
)

# Columns of a topic record, as a broker delivers it.
RECORD_COLUMNS: tuple[tuple[str, str], ...] = (
    ("topic", "string"),
    ("topic_partition", "int"),
    ("topic_offset", "bigint"),
    ("event_ts", "timestamp"),
    ("value", "binary"),
)


def flow_type(name: str) -> str | None:
    """Expected SQL type name of a flow column, or None when not expected."""
    for column, sql_type in FLOW_COLUMNS:
        if column == name:
            return sql_type
    return OPTIONAL_COLUMNS.get(name)


def ddl(columns: tuple[tuple[str, str], ...]) -> str:
    """DDL schema string for (name, type) pairs."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns)
