"""Specs for the exported tables used by the bundled jobs."""

from dataclasses import replace

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from rowtrail.model import Field, TableSpec

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)


def _unconstrained_spec(stored_as: str, /, **columns: DataType) -> TableSpec:
    return TableSpec(
        stored_as.upper(),
        stored_as,
        tuple(Field(*column) for column in columns.items()),
    )


CUSTOMERS = TableSpec(
    name="CUSTOMERS",
    stored_as="shop_customers",
    key="customer_id",
    noun="customer",
    fields=(
        Field("customer_id", LONG),
        Field("full_name", TEXT, required=True, max_length=100),
        Field("status_code", LONG),
        Field("created_at", TIME, stamped=True),
    ),
)
ORDERS = TableSpec(
    name="ORDERS",
    stored_as="shop_orders",
    key="order_id",
    noun="order",
    fields=(
        Field("order_id", LONG),
        Field("customer_id", LONG, required=True, parent="CUSTOMERS"),
        Field("order_date", TIME, stamped=True),
        Field("comment_text", TEXT, max_length=200),
        Field("amount", MONEY),
    ),
)
ORDER_ITEMS = TableSpec(
    name="ORDER_ITEMS",
    stored_as="shop_order_items",
    key="order_item_id",
    noun="item",
    composite_key=("order_id", "product_name"),
    fields=(
        Field("order_item_id", LONG),
        Field("order_id", LONG, required=True, parent="ORDERS"),
        Field("product_name", TEXT, max_length=100),
        Field("qty", LONG),
        Field("created_at", TIME, stamped=True),
    ),
)
GROUPS = TableSpec(
    name="GROUPS",
    stored_as="student_groups",
    key="id",
    request_key="group_id",
    noun="group",
    fields=(
        Field("id", LONG),
        Field("name", TEXT, max_length=100, unique=True),
        Field("c_val", LONG, counter=True),
    ),
)
STUDENTS = TableSpec(
    name="STUDENTS",
    stored_as="students",
    key="id",
    request_key="student_id",
    noun="student",
    fields=(
        Field("id", LONG),
        Field("name", TEXT, max_length=100),
        Field("group_id", LONG, parent="GROUPS", cascade=True),
    ),
)

# Related tables are always listed parents first.
SHOP_SPECS = (CUSTOMERS, ORDERS, ORDER_ITEMS)
SCHOOL_SPECS = (GROUPS, STUDENTS)
SHOP_TABLE_NAMES = tuple(spec.name for spec in SHOP_SPECS)


def get_table_spec(
    name: str, specs: tuple[TableSpec, ...] = SHOP_SPECS + SCHOOL_SPECS
) -> TableSpec:
    """Look up a table spec by its logged name or storage name, ignoring case."""
    for spec in specs:
        if name.upper() in (spec.name, spec.stored_as.upper()):
            return spec
    raise ValueError(
        f"{name} is not one of {', '.join(spec.stored_as for spec in specs)}"
    )


AUDIT_LOG = _unconstrained_spec(
    "audit_log",
    audit_id=LONG,
    table_name=TEXT,
    pk_value=TEXT,
    changed_data=TEXT,
    operation_type=TEXT,
    change_time=TIME,
)
# The audit log partitioned by day. The partition column reads as null if the log is not stored that way.
DAILY_AUDIT_LOG = replace(
    AUDIT_LOG, fields=(*AUDIT_LOG.fields, Field("change_day", DateType()))
)
STUDENTS_LOG = _unconstrained_spec(
    "students_log",
    log_id=LONG,
    action_type=TEXT,
    old_id=LONG,
    new_id=LONG,
    old_name=TEXT,
    new_name=TEXT,
    old_group_id=LONG,
    new_group_id=LONG,
    action_time=TIME,
    user_name=TEXT,
)
JSON_LOG = _unconstrained_spec(
    "json_log",
    change_id=LONG,
    table_name=TEXT,
    op=TEXT,
    key=TEXT,
    before=TEXT,
    after=TEXT,
    change_time=TIME,
    user_name=TEXT,
)
CHANGE_REQUESTS = _unconstrained_spec(
    "change_requests",
    request_id=LONG,
    requested_at=TIME,
    user_name=TEXT,
    query_type=TEXT,
    table_name=TEXT,
    set_columns=ArrayType(TEXT),
    student_id=LONG,
    group_id=LONG,
    customer_id=LONG,
    order_id=LONG,
    order_item_id=LONG,
    name=TEXT,
    full_name=TEXT,
    status_code=LONG,
    created_at=TIME,
    order_date=TIME,
    comment_text=TEXT,
    amount=MONEY,
    product_name=TEXT,
    qty=LONG,
)
HANDLED_REQUESTS = _unconstrained_spec("handled_requests", request_id=LONG)

SCHEMA_PAIRS = _unconstrained_spec(
    "schema_pairs", pair_id=LONG, dev_schema=TEXT, prod_schema=TEXT
)
CATALOG_OBJECTS = _unconstrained_spec(
    "catalog_objects",
    owner=TEXT,
    object_name=TEXT,
    object_type=TEXT,
    source_lines=ArrayType(StructType().add("line", INT).add("text", TEXT)),
)
CATALOG_COLUMNS = _unconstrained_spec(
    "catalog_columns",
    owner=TEXT,
    table_name=TEXT,
    column_name=TEXT,
    column_id=INT,
    data_type=TEXT,
    data_length=INT,
    data_precision=INT,
    data_scale=INT,
    nullable=TEXT,
)
CATALOG_CONSTRAINTS = _unconstrained_spec(
    "catalog_constraints",
    owner=TEXT,
    constraint_name=TEXT,
    table_name=TEXT,
    constraint_type=TEXT,
    r_owner=TEXT,
    r_constraint_name=TEXT,
    key_columns=ArrayType(TEXT),
)

# Warehouse tables. Only the columns that the jobs read are declared.
ACCOUNTS = _unconstrained_spec(
    "customer", c_custkey=LONG, c_nationkey=INT, c_acctbal=DOUBLE
)
LINE_ITEMS = _unconstrained_spec("lineitem", l_orderkey=LONG, l_extendedprice=DOUBLE)
EVENTS = _unconstrained_spec("events", event_id=LONG, props=TEXT)
