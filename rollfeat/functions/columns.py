"""Column-expression builders shared by the operators.

Missing values: a value is missing when it is NULL, an empty string in a text column, or NaN in
a floating column. The text ``"NaN"`` and blank-only text are values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY_PREFIX = "SK_ID_"


def is_floating(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.FloatType, T.DoubleType))


def is_integral(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.IntegralType)


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.NumericType)


def is_text(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.StringType)


def is_missing(name: str, data_type: T.DataType) -> Column:
    """True when the value is missing for its type; never NULL."""
    c = F.col(name)
    if is_text(data_type):
        return c.isNull() | (c == F.lit(""))
    if is_floating(data_type):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present_value(name: str, data_type: T.DataType) -> Column:
    """The column with NaN turned into NULL, so aggregates skip it like NULL."""
    c = F.col(name)
    if is_floating(data_type):
        return F.nanvl(c, F.lit(None).cast(data_type))
    return c


def column_role(name: str, data_type: T.DataType, key_prefix: str = KEY_PREFIX,
                labels: tuple[str, ...] = ("TARGET", "label")) -> str:
    """key, label, numerical, categorical or other, from the name and type."""
    if name.startswith(key_prefix):
        return "key"
    if name in labels:
        return "label"
    if is_numeric(data_type):
        return "numerical"
    if is_text(data_type):
        return "categorical"
    return "other"


def columns_by_role(df: DataFrame, role: str, **kwargs) -> list[str]:
    return [f.name for f in df.schema.fields if column_role(f.name, f.dataType, **kwargs) == role]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_text(f.dataType)]


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Real-valued quotient that is NULL when an operand is NULL or NaN or the divisor is 0."""
    num = F.nanvl(numerator.cast("double"), F.lit(None).cast("double"))
    den = F.nanvl(denominator.cast("double"), F.lit(None).cast("double"))
    return F.try_divide(num, den)


def type_name(data_type: T.DataType) -> str:
    """Short SQL name of a type: int, bigint, double, string, ..."""
    return data_type.simpleString()
