"""Prefilter CSV records, dropping those that are clearly valid but not needed by the reader.

Matching a record against its file's layout is much cheaper than parsing, casting and storing it.
A record that does not match may be malformed, so it is kept for full validation.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from panelrisk.schemas import DOUBLE, INT, LONG, STRING
from panelrisk.session import ship_package

# Values to keep, by string column. A record matches if it has a listed value in every such column.
ValueFilters = Mapping[str, Sequence[str]]

# The regex for wider records would be too slow, so they all go through full validation.
MAX_PREFILTER_FIELDS = 500

_TEXT_PATTERN = '"(?:[^"]|"")*"|[^",]*'

# Formats guaranteed to be valid for each type. For other types, only an empty field is guaranteed.
_NUMBER_PATTERNS = {
    INT: r"-?[0-9]{1,9}(?:\.0)?",
    LONG: r"-?[0-9]{1,18}(?:\.0)?",
    DOUBLE: r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?",
}


def prefilter_records(
    records: DataFrame, schema: StructType, filters: ValueFilters
) -> DataFrame:
    """Drop valid records that do not match ``filters``, except each file's first valid record.

    Each record must carry its file's ``header_no`` and ``layout``: a comma-separated string of
    the field count followed by the position of each schema column.
    """
    if non_string_columns := [
        name for name in filters if schema[name].dataType != STRING
    ]:
        raise ValueError(
            f"Needed values must be texts, but {non_string_columns} are not"
        )
    ship_package(records.sparkSession)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_offsets = np.flatnonzero(
                np.diff(batch["header_no"].to_numpy(), prepend=-1)
            )
            for start, end in pairwise([*file_offsets, len(batch)]):
                yield _prefilter_file(batch.slice(start, end - start), schema, filters)

    return records.mapInArrow(filter_batches, records.schema)


def _prefilter_file(
    records: pa.RecordBatch, schema: StructType, filters: ValueFilters
) -> pa.RecordBatch:
    width, *positions = map(int, records["layout"][0].as_py().split(","))
    if width > MAX_PREFILTER_FIELDS or len(set(positions)) < len(positions):
        return records

    def match_records(value_filters: ValueFilters) -> np.ndarray:
        pattern = _build_record_pattern(schema, width, positions, value_filters)
        return np.asarray(pc.match_substring_regex(records["line_text"], pattern))

    is_valid = match_records({}) & np.asarray(records["is_whole"])
    line_numbers = records["line_no"].to_numpy()
    first_valid_line = line_numbers[is_valid].min(initial=line_numbers.max())
    return records.filter(
        ~is_valid | (line_numbers == first_valid_line) | match_records(filters)
    )


def _build_record_pattern(
    schema: StructType, width: int, positions: Sequence[int], filters: ValueFilters
) -> str:
    """Build a regex for records that are clearly valid and satisfy ``filters``."""
    field_patterns = [_TEXT_PATTERN] * width
    for position, field in zip(positions, schema):
        if field.name in filters:
            values = filters[field.name]
            quoted_values = ('"' + value.replace('"', '""') + '"' for value in values)
            field_patterns[position] = "|".join(
                map(re.escape, [*values, *quoted_values])
            )
        elif field.dataType != STRING:
            number_pattern = f"(?:{_NUMBER_PATTERNS.get(field.dataType, '')})?"
            field_patterns[position] = f'{number_pattern}|"{number_pattern}"'
    return r"\A" + ",".join(f"(?:{pattern})" for pattern in field_patterns) + r"\z"
