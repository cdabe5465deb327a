"""Declared schemas for all source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType

Schema = Mapping[str, str]

SCHEMAS: dict[str, Schema] = {
    "receipt_lines": {
        "receipt_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "amount": "decimal(18,2)",
        "ts": "timestamp_ntz",
        "store_id": "bigint",
        "op_type": "int",
        "loaded_at": "timestamp_ntz",
    },
    "receipts": {
        "receipt_id": "bigint",
        "customer_id": "bigint",
        "amount": "decimal(18,2)",
        "ts": "timestamp_ntz",
        "store_id": "bigint",
        "op_type": "int",
        "loaded_at": "timestamp_ntz",
    },
    "customers": {
        "customer_id": "bigint",
        "gender_code": "int",
        "birth_date": "date",
        "registration_date": "date",
        "external_id": "string",
    },
    "eligible": {"customer_id": "bigint"},
    "audience": {"customer_id": "bigint"},
    "segments": {"external_id": "string", "store_format": "string", "segment": "int"},
    "stores": {"store_id": "bigint", "store_format": "string", "region": "string"},
    "products": {
        "product_id": "bigint",
        "cat_l0": "string",
        "cat_l1": "string",
        "cat_l2": "string",
        "product_group": "string",
        "maker": "string",
        "brand": "string",
        "product_line": "string",
        "price_tier": "int",
    },
    "campaigns": {
        "campaign_id": "bigint",
        "categories": "array<string>",
        "brands": "array<string>",
        "product_line": "string",
        "description": "string",
    },
    "past_scores": {
        "customer_id": "bigint",
        "campaign_id": "bigint",
        "as_of": "date",
        "score": "double",
        "label": "int",
    },
}

FACT_TABLES = ("receipt_lines", "receipts")

# Source types that can be cast losslessly to each declared type.
_WIDENS_FROM = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "double": ("float",),
    "decimal(18,2)": ("int", "smallint", "tinyint"),
    "timestamp_ntz": ("timestamp",),
}

# The (integer digits, scale) that each declared type can safely hold.
_DIGITS = {"bigint": (18, 0), "int": (9, 0), "decimal(18,2)": (16, 2)}

# Receipt IDs are only used in comparisons, so a warehouse may store them as string or binary.
_OPAQUE_ID_TYPES = ("string", "binary")


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has an incompatible type."""


def ddl(schema: Schema) -> str:
    return ", ".join(f"`{column}` {data_type}" for column, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema, source_name: str) -> DataFrame:
    """Select the declared columns and cast them to their types. Matches names case-insensitively and drops extras."""
    source_fields = {field.name.lower(): field for field in df.schema}
    select_exprs, errors = [], []
    for name, declared_type in schema.items():
        field = source_fields.get(name)
        if field is None:
            errors.append(f"column {name} is missing")
        elif name == "receipt_id" and field.dataType.simpleString() in _OPAQUE_ID_TYPES:
            select_exprs.append(f"`{field.name}` AS `{name}`")
        elif _is_compatible_type(field.dataType, declared_type):
            select_exprs.append(f"CAST(`{field.name}` AS {declared_type}) AS `{name}`")
        else:
            errors.append(
                f"column {name} is {field.dataType.simpleString()}, not {declared_type}"
            )
    if errors:
        raise SchemaError(f"{source_name}: " + "; ".join(errors))
    return df.selectExpr(*select_exprs)


def _is_compatible_type(source_type: DataType, declared_type: str) -> bool:
    if isinstance(source_type, DecimalType) and declared_type in _DIGITS:
        max_integer_digits, max_scale = _DIGITS[declared_type]
        return (
            source_type.precision - source_type.scale <= max_integer_digits
            and source_type.scale <= max_scale
        )
    return source_type.simpleString() in (
        declared_type,
        *_WIDENS_FROM.get(declared_type, ()),
    )
