"""Flat text export of nested tables.

Delimited text holds only strings, so struct, array and map columns become
JSON text (arrays as JSON arrays, maps as JSON objects) and the rest keep
their text form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def jsonify_columns(df: DataFrame) -> list[Column]:
    """One Column per field: JSON text for nested types, text for the rest."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            out.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            out.append(F.col(f"`{f.name}`").cast("string").alias(f.name))
    return out
