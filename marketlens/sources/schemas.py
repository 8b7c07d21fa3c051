"""Schemas of the twelve input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_DATE = DateType()
_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TEXT_ARRAY = ArrayType(_TEXT)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "impressions": _build_schema(
        event_date=_DATE,
        device=_TEXT,
        account_id=_LONG,
        title_id=_LONG,
        clicked=_INT,
        country=_TEXT,
        traffic_group=_TEXT,
    ),
    "profiles": _build_schema(
        account_id=_LONG,
        profile_date=_DATE,
        country=_TEXT,
        searchable=_TEXT,
        degree=_TEXT,
        last_title=_TEXT,
    ),
    "job_snapshots": _build_schema(
        job_id=_LONG,
        epoch=_LONG,
        snapshot_hour=_TEXT,
        country=_TEXT,
        feed_id=_LONG,
        feed_type=_TEXT,
        title=_TEXT,
        description=_TEXT,
        occupations=_TEXT_ARRAY,
        visibility=_TEXT,
        sponsorship=_TEXT,
        duplicate_status=_INT,
        age_days=_INT,
        classes_attached=_INT,
        classes_defined=_INT,
    ),
    "job_revenue_daily": _build_schema(
        revenue_day=_TEXT,
        country=_TEXT,
        job_key=_TEXT,
        job_id=_LONG,
        occupations=_TEXT_ARRAY,
        revenue_cents=_LONG,
        load_date=_DATE,
    ),
    "visibility_updates": _build_schema(
        job_id=_LONG,
        epoch=_LONG,
        feed_id=_LONG,
        state=_INT,
        rule_ids=_TEXT_ARRAY,
        load_date=_DATE,
    ),
    "config_snapshots": _build_schema(
        epoch=_LONG,
        kind=_TEXT,
        rule_id=_LONG,
        state=_TEXT,
        deleted_at=_LONG,
        tag_ids=_TEXT_ARRAY,
        tags=_TEXT_ARRAY,
        partner_id=_LONG,
        feed_ids=ArrayType(_LONG),
        partner_labels=_TEXT_ARRAY,
    ),
    "occupation_monthly": _build_schema(
        month_start=_DATE,
        top_label=_TEXT,
        occupation_label=_TEXT,
        country=_TEXT,
        market_id=_LONG,
        job_type=_TEXT,
        engaged=_LONG,
        engaged_connected=_LONG,
    ),
    "title_rules": _build_schema(
        rule_id=_LONG,
        occupation=_TEXT,
        word_groups=ArrayType(_TEXT_ARRAY),
        stem_template=_TEXT,
    ),
    "raw_customers": _build_schema(
        customer_id=_LONG,
        first_name=_TEXT,
        last_name=_TEXT,
        email=_TEXT,
        signup_date=_TEXT,
        country=_TEXT,
        state=_TEXT,
        marketing_channel=_TEXT,
    ),
    "raw_products": _build_schema(
        product_id=_LONG,
        product_name=_TEXT,
        category=_TEXT,
        launch_date=_TEXT,
        is_active=_TEXT,
        collections=_TEXT_ARRAY,
        tags=_TEXT_ARRAY,
    ),
    "raw_orders": _build_schema(
        order_id=_LONG, customer_id=_LONG, order_date=_TEXT, status=_TEXT
    ),
    "raw_order_items": _build_schema(
        order_item_id=_LONG,
        order_id=_LONG,
        product_id=_LONG,
        quantity=_TEXT,
        unit_price=_TEXT,
    ),
}


def without_array_columns(schema: StructType) -> StructType:
    """Return the schema without its array columns, which flat files cannot store."""
    return StructType(
        [field for field in schema if not isinstance(field.dataType, ArrayType)]
    )


def require_schema(df: DataFrame, table: str) -> None:
    """Raise ``ValueError`` unless ``df`` has exactly the table's columns and types."""
    expected = {field.simpleString() for field in SCHEMAS[table]}
    actual = {field.simpleString() for field in df.schema}
    if expected != actual:
        raise ValueError(
            f"The rows don't fit {table}: missing {sorted(expected - actual)}, "
            f"unexpected {sorted(actual - expected)}"
        )
