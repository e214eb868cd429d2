"""Strictly typed accessors and schema validation for JSON values stored as Spark variants.

A plain cast would coerce ``"5"`` and ``true`` to numbers and any value to a string. These functions
return a value only if it has the expected JSON type. A missing field is SQL null, while a JSON
``null`` is a variant, so the two can be distinguished.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    create_map,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

VARIANT_MAP_TYPE = "map<string,variant>"
VARIANT_ARRAY_TYPE = "array<variant>"

# Marks a field that may be omitted but must not be null when present.
OPTIONAL_FIELD_METADATA = {"may_be_absent": True}

_SCALAR_TYPES = {
    LongType(): ("BIGINT", "an integer"),
    StringType(): ("STRING", "a string"),
    BooleanType(): ("BOOLEAN", "a boolean"),
}
# Maps Spark type names to JSON type names. Any type not listed is numeric.
_JSON_TYPE_NAMES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def member(value: Column, *keys: str) -> Column:
    """Extract the nested field at the path ``keys``. Keys match exactly and may contain any character."""
    for key in keys:
        value = value.try_cast(StructType([StructField(key, VariantType())]))[key]
    return value


def as_object(value: Column) -> Column:
    """Cast a JSON object to a map of variants; return null for other types."""
    return value.try_cast(VARIANT_MAP_TYPE)


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants; return null for other types."""
    return value.try_cast(VARIANT_ARRAY_TYPE)


def as_number(value: Column, spelled: Sequence[str] = ()) -> Column:
    """Cast a JSON number to a double; return null for other types.

    Strings listed in ``spelled``, such as ``"NaN"``, are also accepted as numbers.
    """
    is_number = ~schema_of_variant(value).isin("STRING", "BOOLEAN")
    if spelled:
        is_number |= value.try_cast("string").isin(*spelled)
    return when(is_number, value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Cast a 64-bit JSON integer (no fraction or exponent) to a long; return null otherwise."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_kind(value: Column) -> Column:
    """Return the JSON type name, or SQL null if the value is missing.

    The name is one of ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``.
    """
    type_names = create_map(
        *(lit(name) for entry in _JSON_TYPE_NAMES.items() for name in entry)
    )
    outer_type = substring_index(schema_of_variant(value), "<", 1)
    return when(value.isNotNull(), coalesce(type_names[outer_type], lit("number")))


def to_variant_schema(schema: DataType) -> DataType:
    """Return ``schema`` with its required structs and arrays preserved and all other types replaced by variant.

    A single cast to the result unpacks a whole document, yielding null where a container has the wrong type.
    """
    if isinstance(schema, ArrayType):
        return ArrayType(to_variant_schema(schema.elementType))
    if isinstance(schema, StructType):
        field_types = (
            VariantType() if field.nullable else to_variant_schema(field.dataType)
            for field in schema
        )
        return StructType(
            [
                StructField(name, field_type)
                for name, field_type in zip(schema.names, field_types)
            ]
        )
    return VariantType()


def schema_error(value: Column, schema: DataType, path: str = "$") -> Column:
    """Validate ``value`` against ``schema`` and return the first error message, or null if it is valid.

    ``value`` must already be cast to the type from :func:`to_variant_schema`. Nullable fields may be
    missing or null. Fields marked with :data:`OPTIONAL_FIELD_METADATA` may be missing but not null.
    Array elements may be neither.
    """
    if isinstance(schema, StructType):
        errors = [_field_error(value[field.name], field, path) for field in schema]
        return when(value.isNull(), f"{path} must be an object").otherwise(
            coalesce(*errors)
        )
    if isinstance(schema, ArrayType):
        errors = transform(
            value, lambda item: schema_error(item, schema.elementType, f"{path}[*]")
        )
        return when(value.isNull(), f"{path} must be an array").otherwise(
            get(array_compact(errors), 0)
        )
    variant_type, description = _SCALAR_TYPES[schema]
    return when(
        ~schema_of_variant(value).eqNullSafe(variant_type),
        f"{path} must be {description}",
    )


def _field_error(value: Column, field: StructField, parent_path: str) -> Column:
    path = f"{parent_path}.{field.name}"
    if not field.nullable:
        return schema_error(value, field.dataType, path)
    should_validate = (
        value.isNotNull()
        if field.metadata == OPTIONAL_FIELD_METADATA
        else value.isNotNull() & ~is_variant_null(value)
    )
    return when(
        should_validate,
        schema_error(
            value.try_cast(to_variant_schema(field.dataType)), field.dataType, path
        ),
    )
