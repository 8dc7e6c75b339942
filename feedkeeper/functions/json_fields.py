"""Column expressions that read top-level fields of a JSON line without losing their JSON type.

A line is parsed once into a VARIANT. Every field is then judged by its JSON kind, so ``2``,
``2.0``, ``"2"`` and ``true`` stay distinguishable, which typed JSON inference cannot do.
Bare ``NaN`` and ``Infinity`` tokens are valid numbers here; the strict parser rejects them,
so such lines are re-read with the lenient reader, which keeps them as non-finite doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedkeeper.constants import ISO_INSTANT_PATTERN

_NON_FINITE_TOKEN = r"(NaN|Infinity)"
_LINE_END = "end of line"


def blank(payload: Column) -> Column:
    """True when the line is empty after trimming white space."""
    return payload.rlike(r"^\s*$")


def parse_line(payload: Column) -> Column:
    """The line as a VARIANT, or null when it is not valid JSON.

    The parser stops after the first value, so the line is read as the first of two array
    elements: anything that follows the line's own value breaks the array or moves its end.
    Strict parsing first. Only lines that fail it and carry a non-finite token are re-read
    leniently, and only when the trimmed line is a braced object.
    """
    framed = F.concat(F.lit("["), payload, F.lit(f',"{_LINE_END}"]'))
    strict = F.try_parse_json(framed)
    lenient = F.when(
        strict.isNull()
        & payload.rlike(_NON_FINITE_TOKEN)
        & F.trim(payload).startswith("{")
        & F.trim(payload).endswith("}"),
        F.from_json(
            framed,
            "variant",
            {"allowSingleQuotes": "false", "allowNumericLeadingZeros": "false", "allowUnquotedFieldNames": "false"},
        ),
    )
    both = F.coalesce(strict, lenient)
    whole = F.try_variant_get(both, "$[1]", "string") == _LINE_END
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def kind(value: Column) -> Column:
    """The JSON kind of a VARIANT: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN or VOID (JSON null); SQL null when the value is absent."""
    return F.schema_of_variant(value)


def is_object(parsed: Column) -> Column:
    return F.coalesce(kind(parsed).startswith("OBJECT"), F.lit(False))


def member(parsed: Column, name: str) -> Column:
    """A top-level member as a VARIANT (SQL null when absent). Names compare exactly; any name will do."""
    if "'" in name:
        return F.try_element_at(F.try_variant_get(parsed, "$", "map<string,variant>"), F.lit(name))
    return F.try_variant_get(parsed, f"$['{name}']", "variant")


def is_number_kind(k: Column) -> Column:
    return (k == "BIGINT") | (k == "DOUBLE") | k.startswith("DECIMAL")


def text_value(value: Column, k: Column) -> Column:
    """String value as given for a JSON string, JSON text for any other non-null value, else null."""
    return (
        F.when(k == "STRING", F.variant_get(value, "$", "string"))
        .when(k.isNull() | (k == "VOID"), F.lit(None).cast("string"))
        .otherwise(F.to_json(value))
    )


def string_only(value: Column, k: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(k == "STRING", F.variant_get(value, "$", "string"))


def integer_value(value: Column, k: Column) -> Column:
    """The value when it is a JSON integer, else null."""
    return F.when(k == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def number_value(value: Column, k: Column) -> Column:
    """The numeric value of any JSON number (NaN and infinities included), else null."""
    return F.when(is_number_kind(k), F.try_variant_get(value, "$", "double"))


def finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def iso_instant(text: Column) -> Column:
    """A timestamp for text of the ISO form (fraction kept, offset applied), else null."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))
