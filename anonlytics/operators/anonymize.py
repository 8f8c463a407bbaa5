"""Schema-driven anonymization of nested records.

The rules are picked once per schema, on the driver, by walking ``df.schema``; the
result is a single ``select`` of built-in expressions, so anonymization runs inside
the scan's stage with no shuffle and no Python on the executors.

Rules, by exact and case-sensitive field name, at any depth (first match wins):

1. a struct is descended into (even under a masked name) and stays NULL when NULL;
2. a masked name becomes the string '****', also when its value is NULL;
3. the e-mail field is replaced in place by its domain;
4. the birthday field is replaced in place by its ten-year age band;
5. anything else is copied.

Arrays and maps of structs are descended into by default; ``descend_collections``
switches that off to copy them whole. Records whose field names differ only in
case (``Phone`` next to ``phone``) need ``spark.sql.caseSensitive=true``, since
Spark otherwise resolves such names as one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from anonlytics.functions.persons import age_band, band_of_age, email_domain, with_age
from anonlytics.settings import DEFAULT_AS_OF

# The nine identifying fields overwritten with MASK.
MASKED_FIELDS = frozenset(
    {
        "firstname",
        "lastname",
        "phone",
        "street",
        "streetName",
        "buildingNumber",
        "zipcode",
        "latitude",
        "longitude",
    }
)
MASK = "****"


class SchemaConflictError(ValueError):
    """Two fields would get the same output name."""


@dataclass(frozen=True)
class Policy:
    """What to do with which field name."""

    masked: frozenset[str] = MASKED_FIELDS
    email_field: str | None = "email"
    email_out: str = "email_domain"
    birthday_field: str | None = "birthday"
    birthday_out: str = "age_range"
    mask: str = MASK
    descend_collections: bool = True
    # 'null': a malformed or future birthday gets no band; 'fail': the job stops
    # with an error that does not quote the value.
    birthday_errors: str = "null"


def _rewrite(expr: Column, dtype: T.DataType, policy: Policy, as_of: dt.date) -> Column:
    """Rewrite a value of ``dtype`` below a field that is not itself renamed."""
    if isinstance(dtype, T.StructType):
        fields = _rewrite_fields([(f.name, expr.getField(f.name), f.dataType) for f in dtype.fields], policy, as_of)
        rebuilt = F.struct(*[c.alias(n) for n, c in fields])
        return F.when(expr.isNotNull(), rebuilt)
    if policy.descend_collections and isinstance(dtype, T.ArrayType) and _has_struct(dtype.elementType):
        return F.transform(expr, lambda x: _rewrite(x, dtype.elementType, policy, as_of))
    if policy.descend_collections and isinstance(dtype, T.MapType) and _has_struct(dtype.valueType):
        return F.transform_values(expr, lambda _k, v: _rewrite(v, dtype.valueType, policy, as_of))
    return expr


def _has_struct(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.StructType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_struct(dtype.elementType)
    if isinstance(dtype, T.MapType):
        return _has_struct(dtype.valueType)
    return False


def _rewrite_fields(
    fields: list[tuple[str, Column, T.DataType]], policy: Policy, as_of: dt.date,
    birthday_band: Column | None = None,
) -> list[tuple[str, Column]]:
    out: list[tuple[str, Column]] = []
    seen: set[str] = set()
    for name, expr, dtype in fields:
        if isinstance(dtype, T.StructType):
            new_name, new_expr = name, _rewrite(expr, dtype, policy, as_of)
        elif name in policy.masked:
            new_name, new_expr = name, F.lit(policy.mask)
        elif policy.email_field is not None and name == policy.email_field:
            new_name, new_expr = policy.email_out, email_domain(expr.cast("string"))
        elif policy.birthday_field is not None and name == policy.birthday_field:
            band = birthday_band if birthday_band is not None else age_band(expr.cast("string"), as_of)
            new_name, new_expr = policy.birthday_out, band
        else:
            new_name, new_expr = name, _rewrite(expr, dtype, policy, as_of)
        if new_name in seen:
            raise SchemaConflictError(f"field name {new_name!r} would occur twice after anonymization")
        seen.add(new_name)
        out.append((new_name, new_expr))
    return out


_AGE = "__age_for_band"


def anonymize_nested(df: DataFrame, policy: Policy = Policy(), as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Anonymize every row at every depth; nesting and field order are kept.

    A top-level birthday is parsed once, in a projection of its own, and its band
    is built from that age column; birthdays nested deeper are banded inline.
    """
    fields = [(f.name, F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    top = {f.name: f.dataType for f in df.schema.fields}
    band = None
    if policy.birthday_field is not None and isinstance(top.get(policy.birthday_field), T.StringType):
        df = with_age(df, policy.birthday_field, as_of, _AGE)
        band = band_of_age(F.col(_AGE))
        if policy.birthday_errors == "fail":
            bad = F.col(f"`{policy.birthday_field}`").isNotNull() & F.col(_AGE).isNull()
            band = F.when(bad, F.raise_error(F.lit("a birthday is malformed or in the future"))).otherwise(band)
    return df.select(*[c.alias(n) for n, c in _rewrite_fields(fields, policy, as_of, band)])


def mask_fields(df: DataFrame, masked: frozenset[str] = MASKED_FIELDS) -> DataFrame:
    """Overwrite the masked fields with '****' at any depth, leaving all else unchanged."""
    return anonymize_nested(df, Policy(masked=masked, email_field=None, birthday_field=None))
