"""Schema enforcement. Plain Parquet accepts any append, so later reads can lose columns.

Every incoming column must match a table column of the same type, with no duplicates.
Column order and case are ignored, and missing table columns are filled with null.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Raised when incoming rows are incompatible with the table schema."""


def require_compatible_schema(
    incoming_schema: StructType, schema: StructType | None
) -> None:
    """Raise if `incoming_schema` is incompatible with `schema`. A None schema accepts anything."""
    if schema is None:
        return
    unmatched_columns = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    for field in incoming_schema:
        if (
            unmatched_columns.pop(field.name.lower(), None)
            != field.dataType.simpleString()
        ):
            raise SchemaMismatchError(
                f"column {field.simpleString()} does not fit the table {schema.simpleString()}"
            )


def conform_to_schema(df: DataFrame, schema: StructType | None) -> DataFrame:
    """Align `df` with the table schema, if there is one. Raise if they are incompatible."""
    require_compatible_schema(df.schema, schema)
    return df if schema is None else df.to(schema.toNullable())


def is_declared_schema_compatible(
    declared_columns: Column, schema: StructType
) -> Column:
    """Check an array of (column_name, data_type) against `schema`. Null means the table schema."""
    allowed = F.array(
        *(
            F.array(F.lit(f.name.lower()), F.lit(f.dataType.simpleString()))
            for f in schema
        )
    )
    declared = F.transform(
        declared_columns,
        lambda field: F.array(
            _ascii_lower(field["column_name"]), _ascii_lower(field["data_type"])
        ),
    )
    column_count = F.array_size(declared_columns)
    # array_intersect drops both unknown and duplicate columns.
    return declared_columns.isNull() | (
        (column_count > 0)
        & (F.array_size(F.array_intersect(declared, allowed)) == column_count)
    )


def undeclared_columns(declared_columns: Column, schema: StructType) -> Column:
    """Return the lowercase names of the table columns missing from `declared_columns`."""
    column_names = F.lit([name.lower() for name in schema.names])
    declared_names = F.transform(declared_columns["column_name"], _ascii_lower)
    return F.array_except(column_names, F.coalesce(declared_names, column_names))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
