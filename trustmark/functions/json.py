"""JSON payload access.

Text fields come from one ``json_tuple`` per row (a single parse for all the
fields a job needs). Python-style truthiness needs the JSON type of a value,
which only the variant representation keeps, so those paths parse to variant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_fields(df: DataFrame, payload: str, names: Sequence[str], prefix: str = "f_") -> DataFrame:
    """Add one text column per top-level JSON field, parsed once per row.

    Strings come unquoted, other values as their JSON text; a field is null
    when absent, JSON null, or when the payload is not a valid JSON object.
    """
    aliases = [f"{prefix}{n}" for n in names]
    return df.select("*", F.json_tuple(F.col(payload), *names).alias(*aliases))


def first_field(names: Sequence[str], prefix: str = "f_") -> Column:
    """The first non-null of several fields added by :func:`with_fields`."""
    return F.coalesce(*[F.col(f"{prefix}{n}") for n in names])


def as_written(payload: Column, name: str, text: Column) -> Column:
    """``text`` of a top-level field as the payload spells it: parsing turns 1.50 into 1.5 and cuts long fractions.

    Only numbers are respelled, and of these whole ones but -0 stay as they are, so few payloads are searched.
    """
    spelled = F.regexp_extract_all(payload, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'))
    same = F.filter(spelled, lambda x: x.try_cast("double") == text.try_cast("double"))
    return F.when(text.rlike(r"^-?[0-9]+[.E]|^-?0$"), F.coalesce(F.try_element_at(same, F.lit(-1)), text)).otherwise(text)


def is_json_object(text: Column) -> Column:
    """True when the text is a JSON object (duplicate keys allowed)."""
    return F.json_object_keys(text).isNotNull()


def is_valid_json(text: Column) -> Column:
    """True when the text parses as any JSON value."""
    return F.try_parse_json(text).isNotNull() | is_json_object(text)


def variant_field(v: Column, name: str) -> Column:
    """A top-level field of a variant object, itself a variant (null when absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def variant_fields(payload: Column, names: Sequence[str]) -> Column:
    """A struct of the named top-level fields, each kept as a variant (one parse).

    Fields are null when the payload is not a JSON object or not valid JSON;
    a JSON null field is a variant null.
    """
    schema = ", ".join(f"`{n}`: variant" for n in names)
    return F.from_json(payload, f"struct<{schema}>")


_FALSY_JSON = ["null", "false", '""', "[]", "{}"]


def truthy(v: Column) -> Column:
    """Python truthiness of a JSON value held as a variant.

    Null, absent, "", 0, false, [] and {} are false; every other value, the
    string "false" included, is true. Decided on the value's JSON text.
    """
    text = F.to_json(v)
    return (
        F.when(text.isNull() | text.isin(_FALSY_JSON), F.lit(False))
        .when(text.rlike(r"^-?[0-9]"), F.coalesce(text.try_cast("double") != 0, F.lit(True)))
        .otherwise(F.lit(True))
    )


def variant_text(v: Column) -> Column:
    """A value as text: strings unquoted, other values as JSON, null for JSON null."""
    text = F.to_json(v)
    return (
        F.when(text.isNull() | (text == "null"), F.lit(None).cast("string"))
        .when(text.startswith('"'), F.try_variant_get(v, "$", "string"))
        .otherwise(text)
    )


def json_kind(v: Column) -> Column:
    """Python-style type name of a parsed JSON value: list, dict, str, int, float, bool or null."""
    kind = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(kind.startswith("ARRAY"), F.lit("list"))
        .when(kind.startswith("OBJECT"), F.lit("dict"))
        .when(kind == "STRING", F.lit("str"))
        .when(kind == "BOOLEAN", F.lit("bool"))
        .when(kind == "VOID", F.lit("null"))
        .when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.lit("int"))
        .when(kind.startswith("DECIMAL") & ~F.regexp_like(kind, F.lit(r",\s*0\)$")), F.lit("float"))
        .when(kind.startswith("DECIMAL"), F.lit("int"))
        .otherwise(F.lit("float"))
    )
