"""Extract typed columns from a column of JSON documents using declarative field specs.

The fast path parses each document once into a struct of only the requested paths. The few
documents for which that may be inaccurate (malformed JSON, a scalar where an object is expected,
a number reformatted by the parser) fall back to a slower, exact lookup. Both run in the JVM, in a
single pass and without a shuffle.

The working columns are arrays with one element per spec: `_quick` holds the fast-path strings,
`_exact` the fallback results where needed, and `_texts` the final strings, preferring `_exact`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from ledgermart.functions import json_text
from ledgermart.functions.conversions import convert
from ledgermart.functions.text import column_named
from ledgermart.operators.shape import with_pushdown_barrier, assert_rows

Path = tuple[str, ...]

READABLE_COLUMN = "readable"

# `from_json` round-trips numbers with a fraction or exponent through a double. Results short
# enough to match these patterns convert to the same value as the original literal.
_SHORT_DECIMAL_PATTERNS = {
    "float": r"^-?(?:\d{1,6}\.\d{1,4}|\d{1,3}\.\d{1,7})\z",
    "money": r"^-?\d{1,7}\.\d\d?\z",
}
# When read as strings, -0, overflowing numbers and numbers nested in arrays or objects are also
# reformatted.
_REFORMATTED_TEXT_PATTERN = r'^(?:(?:-?\d+\.\d+(?:E-?\d+)?|"-?Infinity"|0)\z|[\[{])'

_WORKING_COLUMNS = (
    "_document",
    "_paths",
    "_parsed",
    "_quick",
    "_variants",
    "_exact",
    "_texts",
)


@dataclass(frozen=True)
class FieldSpec:
    """Specification of a column to extract from each JSON document.

    `path` lists the object keys from the root, and `dtype` is `money` or a Spark type name.
    A path is absent if a key is missing or a parent is not an object. An absent field uses
    `default`, or fails the job if it is `required`. JSON nulls and unconvertible values yield null.
    """

    name: str
    path: Path
    dtype: str = "string"
    default: Any = None
    required: bool = False

    def __post_init__(self) -> None:
        if isinstance(self.path, str) or not self.path:
            raise ValueError(
                f"the path of field {self.name!r} must be a non-empty list of keys"
            )
        object.__setattr__(self, "path", tuple(self.path))


def build_field_specs(config: Mapping[str, Mapping[str, Any]]) -> list[FieldSpec]:
    """Build field specs from a mapping such as {"stars": {"path": ["rating", "stars"], ...}}."""
    return [FieldSpec(name, **settings) for name, settings in config.items()]


def extract_json_fields(
    df: DataFrame,
    specs: Sequence[FieldSpec],
    column: str = "data",
    on_unreadable: Literal["drop", "flag", "fail"] = "drop",
) -> DataFrame:
    """Add one typed column per spec, extracted from the JSON string in `column`.

    A document is readable if it is exactly one JSON object. Depending on `on_unreadable`, other
    rows are dropped, fail the job, or are kept with null fields and a `readable` flag set to false.
    """
    if on_unreadable not in ("drop", "flag", "fail"):
        raise ValueError(
            f"unknown treatment of unreadable documents: {on_unreadable!r}"
        )
    parsed_df = _parse_documents(
        df, column, specs, tell_null=any(spec.default is not None for spec in specs)
    )
    if on_unreadable == "fail":
        parsed_df = assert_rows(
            parsed_df, _is_readable(), F.lit(f"{column} is not exactly one JSON object")
        )

    field_cols = {}
    for index, spec in enumerate(specs):
        value = _get_typed_value(index, spec.dtype)
        if spec.default is not None:
            default = convert(F.lit(spec.default).cast("string"), spec.dtype)
            value = F.when(_is_absent(index), default).otherwise(value)
        field_cols[spec.name] = value
    return _finalize_output(
        parsed_df, field_cols, keep_unreadable=on_unreadable == "flag"
    )


def trace_field(df: DataFrame, spec: FieldSpec, column: str = "data") -> DataFrame:
    """Extract one field with its lookup `status` and `failed_key`, dropping unreadable rows."""
    trace_cols = {
        "status": F.expr(f"coalesce(_exact[0].status, '{json_text.FOUND}')"),
        "failed_key": F.expr("_exact[0].failed_key"),
        spec.name: _get_typed_value(0, spec.dtype),
    }
    return _finalize_output(
        _parse_documents(df, column, [spec], explain=True), trace_cols
    )


def _parse_documents(
    df: DataFrame,
    column: str,
    specs: Sequence[FieldSpec],
    explain: bool = False,
    tell_null: bool = False,
) -> DataFrame:
    """Parse documents into the working columns, falling back to the exact lookup where needed.

    String parsing cannot distinguish an absent path from a JSON null. With `tell_null`, documents
    containing a null are also parsed into `_variants`, which preserves the difference. With
    `explain`, absent paths use the exact lookup, which reports the key that failed.
    """
    paths = [spec.path for spec in specs]
    input_cols = {
        "_document": column_named(column),
        "_paths": F.lit([list(path) for path in paths]).cast("array<array<string>>"),
    }
    document = F.col("_document")
    parsed_df = _parse_fast_path(
        df.withColumns(input_cols), "_quick", document, paths, StringType()
    )

    fallback_conditions = [F.isnull("_quick")]
    for index, spec in enumerate(specs):
        fallback_conditions.append(_may_be_reformatted(index, spec.dtype))
        if spec.required or explain:
            fallback_conditions.append(F.expr(f"_quick[{index}] IS NULL"))
    if tell_null:
        document_with_null = F.when(document.contains("null"), document)
        parsed_df = _parse_fast_path(
            parsed_df, "_variants", document_with_null, paths, VariantType()
        )
        fallback_conditions.append(
            F.isnotnull(document_with_null) & F.isnull("_variants")
        )
    parsed_df = parsed_df.withColumn(
        "_exact", F.when(reduce(or_, fallback_conditions), _exact_lookup())
    )

    for index, spec in enumerate(specs):
        if spec.required:
            failed_key = F.expr(f"_exact[{index}].failed_key")
            error_message = F.concat(
                F.lit(f"required field {spec.name} is absent at key "), failed_key
            )
            parsed_df = assert_rows(parsed_df, F.isnull(failed_key), error_message)
    return parsed_df.withColumn("_texts", F.expr("coalesce(_exact.text, _quick)"))


def _parse_fast_path(
    df: DataFrame,
    output_col: str,
    document: Column,
    paths: Sequence[Path],
    leaf_type: DataType,
) -> DataFrame:
    """Add an array of the values at `paths`, or null if the document doesn't match their schema."""
    schema = _build_schema(paths, leaf_type)
    if schema is None:
        return df.withColumn(output_col, F.lit(None).cast(ArrayType(leaf_type)))
    parsed = F.col("_parsed")
    values = F.array([reduce(Column.getField, path, parsed) for path in paths])
    return (
        df.withColumn("_parsed", json_text.parse_enveloped(document, schema))
        .withColumn("_parsed", json_text.unwrap(parsed))
        .withColumn(
            output_col, F.when(F.isnotnull(parsed), values.cast(ArrayType(leaf_type)))
        )
    )


def _build_schema(paths: Sequence[Path], leaf_type: DataType) -> StructType | None:
    """Build a nested schema with one leaf per path.

    Return None if one path is a strict prefix of another or sibling keys differ only by case.
    """
    subpaths_by_key: dict[str, list[Path]] = {}
    for path in paths:
        subpaths_by_key.setdefault(path[0], []).append(path[1:])
    if len({key.lower() for key in subpaths_by_key}) < len(subpaths_by_key):
        return None
    fields = []
    for key, subpaths in subpaths_by_key.items():
        if not any(subpaths):
            fields.append(StructField(key, leaf_type))
        elif all(subpaths) and (nested_schema := _build_schema(subpaths, leaf_type)):
            fields.append(StructField(key, nested_schema))
        else:
            return None
    return StructType(fields)


def _may_be_reformatted(index: int, dtype: str) -> Column:
    """Check whether the fast path may have reformatted the value at `index`.

    Cheap checks run first so that most values skip the regex.
    """
    text = f"_quick[{index}]"
    if dtype in ("int", "bigint"):
        return F.expr(f"contains({text}, '.')")
    if dtype in _SHORT_DECIMAL_PATTERNS:
        return F.expr(
            f"contains({text}, '.') AND {text} NOT RLIKE r'{_SHORT_DECIMAL_PATTERNS[dtype]}'"
        )
    starts_with_letter = (
        f"{text} >= 'a' AND {text} < '{{' OR {text} >= 'A' AND {text} < '['"
    )
    return F.expr(
        f"NOT ({starts_with_letter}) AND {text} RLIKE r'{_REFORMATTED_TEXT_PATTERN}'"
    )


@cache
def _exact_lookup() -> Column:
    return json_text.look_up(F.col("_document"), F.col("_paths"))


def _is_readable() -> Column:
    return F.isnotnull("_texts")


def _is_absent(index: int) -> Column:
    absent_in_exact = f"_exact[{index}].status != '{json_text.FOUND}'"
    absent_in_fast_path = f"_quick[{index}] IS NULL AND _variants[{index}] IS NULL"
    return F.expr(
        f"_texts IS NOT NULL AND coalesce({absent_in_exact}, {absent_in_fast_path})"
    )


def _get_typed_value(index: int, dtype: str) -> Column:
    return convert(F.expr(f"_texts[{index}]"), dtype)


def _finalize_output(
    parsed_df: DataFrame, columns: Mapping[str, Column], keep_unreadable: bool = False
) -> DataFrame:
    result_df = with_pushdown_barrier(
        parsed_df, {**columns, READABLE_COLUMN: _is_readable()}
    )
    if keep_unreadable:
        return result_df.drop(*_WORKING_COLUMNS)
    return result_df.where(READABLE_COLUMN).drop(READABLE_COLUMN, *_WORKING_COLUMNS)
