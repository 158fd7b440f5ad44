"""Report rows stored as a JSON pair: header names and positional values.

``json_meta`` is ``{"dimensions": [names], "metrics": [names]}`` and
``json_data`` is ``{"dimensions": [values], "metrics": [{"values": [values]}]}``.
Names pair with values by position: dimensions first, then metrics.  Each
string is parsed once with ``from_json`` and a fixed schema; the parser's
corrupt-record column flags malformed JSON in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecast import specs
from stagecast.specs import Field

CORRUPT = "_corrupt"
META_SCHEMA = f"dimensions ARRAY<STRING>, metrics ARRAY<STRING>, {CORRUPT} STRING"
DATA_SCHEMA = f"dimensions ARRAY<STRING>, metrics ARRAY<STRUCT<values: ARRAY<STRING>>>, {CORRUPT} STRING"
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}


def _wrapped(col: Column, element: str) -> Column:
    """Parse the text as the only element of a list, so that anything after the JSON value makes it malformed."""
    return F.from_json(F.concat(F.lit('{"one":['), col, F.lit("]}")), f"one ARRAY<{element}>, {CORRUPT} STRING", JSON_OPTIONS)


def parse_json(col: Column, schema: str) -> Column:
    """Parse a JSON object with a fixed schema; malformed input, text after the object included, sets ``_corrupt`` or gives null."""

    def only(outer: Column) -> Column:
        return F.when(F.size(outer["one"]) == 1, F.get(outer["one"], 0).withField(CORRUPT, outer[CORRUPT]))

    # The lambda binds the parsed text, so it is parsed once.
    return F.get(F.transform(F.array(_wrapped(col, f"STRUCT<{schema}>")), only), 0)


def parsed_ok(col: Column, parsed: Column) -> Column:
    """True when the string parsed as a JSON object (the fast check).

    Malformed text and valid JSON that is not an object both fill the
    corrupt-record column; an empty string parses to nothing.  For deciding
    which rows are good the two cases are the same, since a non-object has no
    fields; ``valid_json`` tells them apart where the reason matters.
    """
    return col.isNotNull() & parsed.isNotNull() & parsed[CORRUPT].isNull()


def valid_json(col: Column, parsed: Column) -> Column:
    """True when the string is valid JSON, object or not.

    Only rows the fast check rejects are parsed a second time, so valid JSON
    that is not an object (such as ``[1]``) counts as parsed with no fields
    and only malformed text as unparseable.
    """
    any_value = _wrapped(col, "STRING")
    second_look = any_value[CORRUPT].isNull() & (F.size(any_value["one"]) == 1)
    return col.isNotNull() & F.when(parsed_ok(col, parsed), F.lit(True)).otherwise(second_look)


def _or_empty(arr: Column) -> Column:
    return F.coalesce(arr, F.array().cast("array<string>"))


def with_names_values(
    df: DataFrame, meta: str = "json_meta", data: str = "json_data", precise: bool = False
) -> DataFrame:
    """Add ``_parsed``, ``_names`` and ``_values``.

    A header without the arrays (for example ``{}``) yields no names, which
    later shows up as a length mismatch.  ``precise`` counts valid JSON that
    is not an object as parsed (see ``valid_json``); it changes only the
    reason given for a bad row, never which rows are good.
    """
    check = valid_json if precise else parsed_ok
    m = parse_json(F.col(meta), META_SCHEMA)
    d = parse_json(F.col(data), DATA_SCHEMA)
    return (
        df.withColumn("_m", m)
        .withColumn("_d", d)
        .withColumn("_parsed", check(F.col(meta), F.col("_m")) & check(F.col(data), F.col("_d")))
        .withColumn("_names", F.concat(_or_empty(F.col("_m.dimensions")), _or_empty(F.col("_m.metrics"))))
        .withColumn("_values", F.concat(_or_empty(F.col("_d.dimensions")), _or_empty(F.get(F.col("_d.metrics"), 0)["values"])))
        .drop("_m", "_d")
    )


def pairing_reason(parsed: Column, names: Column, values: Column) -> Column:
    """Why names and values cannot be paired, or null when they can.

    First that applies: 'unparseable', 'duplicate_name', 'length_mismatch'.
    """
    null_name = F.exists(names, lambda x: x.isNull())
    return (
        F.when(~parsed | null_name, F.lit("unparseable"))
        .when(F.size(F.array_distinct(names)) < F.size(names), F.lit("duplicate_name"))
        .when(F.size(names) != F.size(values), F.lit("length_mismatch"))
    )


def value_of(names: Column, values: Column, report_name: str) -> Column:
    """The value paired with ``report_name``, or null when the name is absent."""
    return F.get(values, F.array_position(names, report_name).cast("int") - 1)


def is_decimal_number(value: Column) -> Column:
    """True for a decimal number string ('NaN' counts); false for '', 'n/a', '1,204.50' or null."""
    return F.coalesce(value.rlike(specs.DECIMAL_NUMBER_PATTERN), F.lit(False))


def zip_fields(df: DataFrame) -> DataFrame:
    """Add ``fields`` (name -> value map) and ``reason`` (null when the row pairs cleanly)."""
    paired = with_names_values(df, precise=True)
    reason = pairing_reason(F.col("_parsed"), F.col("_names"), F.col("_values"))
    fields = F.when(reason.isNull(), F.map_from_arrays(F.col("_names"), F.col("_values")))
    return paired.withColumn("reason", reason).withColumn("fields", fields).drop("_parsed", "_names", "_values")


def decode_fields(df: DataFrame, fields: Sequence[Field], keep: Sequence[str]) -> DataFrame:
    """Locate wanted fields by name and type them; flag rows that cannot be decoded.

    ``df`` holds either the JSON pair or the ``_parsed``/``_names``/``_values``
    columns of ``with_names_values``.  Output: ``keep`` columns, one column
    per wanted field, and ``reason``: null for a good row, otherwise
    'unparseable', 'duplicate_name', 'length_mismatch', 'missing_field' or
    'not_a_number'.  Field columns of bad rows are null.
    """
    paired = df if "_names" in df.columns else with_names_values(df)
    names, values = F.col("_names"), F.col("_values")
    raw = {f.column: value_of(names, values, f.report_name) for f in fields}
    missing = F.lit(False)
    not_number = F.lit(False)
    for f in fields:
        missing = missing | (F.array_position(names, f.report_name) == 0)
        if f.numeric:
            not_number = not_number | ~is_decimal_number(raw[f.column])
    reason = (
        F.coalesce(pairing_reason(F.col("_parsed"), names, values), F.when(missing, F.lit("missing_field")))
    )
    reason = F.coalesce(reason, F.when(not_number, F.lit("not_a_number")))
    staged = paired.withColumn("reason", reason)
    typed = []
    for f in fields:
        value = raw[f.column].try_cast("double") if f.numeric else raw[f.column]
        typed.append(F.when(F.col("reason").isNull(), value).alias(f.column))
    return staged.select(*keep, *typed, "reason")
