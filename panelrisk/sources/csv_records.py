"""Parse text files into complete CSV records and fields, reading file splits in parallel.

Spark's CSV reader cannot both split files and allow quoted line breaks, and it does not report
the position of a malformed record. This module always reads files as numbered lines and then
reassembles multiline records.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    max_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)

from panelrisk import storage
from panelrisk.functions.columns import any_of, alias_columns
from panelrisk.operators.joins import Lookup, join_lookup
from panelrisk.operators.mortality import union_states
from panelrisk.operators.ordering import add_row_index_by_block

# Spark buffers a window of more rows than this in a spillable sorter, which is much slower.
LINES_PER_BLOCK = 4_096

# A quote that stays open for more lines than this is treated as unclosed.
MAX_RECORD_LINES = 100_000

# A field is quoted only if it starts with a quote. Embedded quotes are doubled, per RFC 4180.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_TEXT_PATTERN}"?)?+[^,]*+'
_QUOTED_FIELD_PATTERN = f'(?s)"({_QUOTED_TEXT_PATTERN})"?(.*)'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'

# Possible start states for a range of lines: outside or inside quotes. Each names a column that
# holds whether the range ends inside quotes, given that start state.
_QUOTE_STATES = ("outside", "inside")


def scan_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Read files as ``source_file``, ``line_text`` and a zero-based ``line_no`` across all files.

    ``glob`` is matched within the folder ``path``; a match may itself be a folder of part files.
    ``source_file`` is relative to ``path``, and ``file_line_no`` is the line number in that file.
    """
    pattern = f"{path}/{glob}" if glob else path
    if not storage.glob_exists(spark, pattern):
        raise ValueError(f"Expected files at {pattern}")
    root_pattern = rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{storage.depth(spark, path)}}}/?"
    relative_path = nullif(regexp_replace("block.file_path", root_pattern, ""), lit(""))
    file_name = substring_index("block.file_path", "/", -1)
    # Paths are percent-encoded. Escape literal plus signs so they are not decoded as spaces.
    encoded_path = replace(coalesce(relative_path, file_name), lit("+"), lit("%2B"))
    lines = spark.read.text(pattern, recursiveFileLookup=True)
    file_split = struct("_metadata.file_path", "_metadata.file_block_start")
    file_columns = {"source_file": url_decode(encoded_path)}
    materialize = partial(storage.materialize, unindexed=["block.file_path"])
    numbered_lines = add_row_index_by_block(
        lines, file_split, "line_no", file_columns, "file_line_no", materialize
    )
    return numbered_lines.selectExpr(
        "line_no", "source_file", "value AS line_text", "file_line_no"
    )


def scan_records(
    spark: SparkSession, path: str, glob: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the assembled records and the headers of the files at ``path``.

    A single pass finds both the first lines and any quoted line breaks. Headers are extracted
    from the records only if a file's first line is blank or starts a multiline record.
    """
    lines = scan_lines(spark, path, glob)
    is_first_line = col("file_line_no") == 0
    has_open_quote = _has_unclosed_quote()
    header = when(
        is_first_line & (col("line_text") != "") & ~has_open_quote, col("line_text")
    )
    grouped_lines = lines.filter(is_first_line | has_open_quote).groupBy(
        "source_file", header.alias("line_text")
    )
    first_lines = storage.checkpoint(
        grouped_lines.agg(F.min("line_no").alias("line_no"))
    )
    ((file_count, header_count, irregular_file_count),) = first_lines.selectExpr(
        "count(DISTINCT source_file)", "count(line_text)", "count_if(line_text IS NULL)"
    ).collect()
    records = (
        assemble_records(lines)
        if irregular_file_count
        else _as_single_line_records(lines)
    )
    if header_count < file_count:
        return records, extract_file_headers(records)
    return records, parse_fields(first_lines.filter(isnotnull("line_text")))


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble ``scan_lines`` output into non-empty records, each numbered by its first line.

    Line breaks in quoted fields are normalized to line feeds.
    Text after an unclosed quote is returned in chunks with ``is_whole`` set to false.
    Only the text of multiline records is shuffled, and only once.
    """
    if lines.filter(_has_unclosed_quote()).isEmpty():
        return _as_single_line_records(lines)
    return _merge_multiline_spans(lines, _find_multiline_spans(lines)).filter(
        col("line_text") != ""
    )


def parse_fields(records: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``fields``, a variable-length array of unquoted strings.

    An unclosed quote extends to the end of the record. Using a generator expression makes Spark
    parse the text once, instead of once per filter on its fields.
    """

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
        )
        unescaped = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unescaped).otherwise(field)

    text = coalesce("line_text", lit(""))
    raw_fields = regexp_extract_all(
        concat(lit(","), text), lit(f",({_FIELD_PATTERN})"), 1
    )
    fields = when(text.contains('"'), transform(raw_fields, unquote))
    return records.withColumn(
        "fields", explode(array(fields.otherwise(split(text, ","))))
    )


def extract_file_headers(records: DataFrame) -> DataFrame:
    """Return the first record of each file, with its parsed ``fields``."""
    header_keys = records.groupBy("source_file").agg(F.min("line_no").alias("line_no"))
    return parse_fields(
        join_lookup(records, header_keys, header_keys.columns, "left_semi")
    )


def _as_single_line_records(lines: DataFrame) -> DataFrame:
    return lines.withColumn("is_whole", lit(True)).filter(col("line_text") != "")


def _has_quote() -> Column:
    return col("line_text").contains('"')


def _has_unclosed_quote(before: str = "") -> Column:
    # Cheap pre-check: the last quote can leave a field open only if it starts one or is doubled.
    suffix = substring_index("line_text", '"', -1)
    prefixed_line = concat(lit(","), "line_text")
    may_be_open = any_of(
        prefixed_line.endswith(concat(lit(marker), suffix)) for marker in (',"', '""')
    )
    return (
        _has_quote()
        & may_be_open
        & concat(lit(before), "line_text").rlike(_UNCLOSED_QUOTE_PATTERN)
    )


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line numbers of each record with a quoted line break.

    ``close`` equals ``last``, or is null if the quote is still open at the end of the file. Only
    lines containing a quote can change the quote state. The state is computed within each block
    for both possible start states, then propagated across blocks.
    """
    block_keys = ["source_file", "block"]
    block_window = Window.partitionBy("block", "source_file")
    file_window = Window.partitionBy(block_keys[0])
    line_order = block_window.orderBy("line_no")
    block_order = file_window.orderBy("block")
    later_lines_window = _preceding_rows_window(block_window.orderBy(desc("line_no")))
    later_blocks_window = _preceding_rows_window(file_window.orderBy(desc("block")))
    closing_lines = {
        state: F.min(when(~col(state), col("line_no"))) for state in _QUOTE_STATES
    }
    transition_flags = {
        f"turns_{state}": col(state)
        != lag(state, default=state == "inside").over(line_order)
        for state in _QUOTE_STATES
    }

    line_states = lines.filter(_has_quote()).select(
        "source_file",
        "line_no",
        expr(f"line_no div {LINES_PER_BLOCK} AS block"),
        *alias_columns(
            outside=_has_unclosed_quote(), inside=_has_unclosed_quote(before='"')
        ),
    )
    transitions = storage.materialize(
        _propagate_quote_state(line_states, line_order)
        .withColumns(transition_flags)
        .filter("turns_outside OR turns_inside")
        .withColumns(
            {
                f"close_{state}": closing_line.over(later_lines_window)
                for state, closing_line in closing_lines.items()
            }
        )
    )

    block_states = transitions.groupBy(*block_keys).agg(
        closing_lines["inside"].alias("close"),
        *(max_by(state, "line_no").alias(state) for state in _QUOTE_STATES),
    )
    propagated_states = _propagate_quote_state(block_states, block_order).select(
        *block_keys,
        lag("outside", default=False).over(block_order).alias("starts_inside"),
        F.min("close").over(later_blocks_window).alias("carried"),
    )
    spans = (
        join_lookup(transitions, propagated_states, block_keys)
        .filter("if(starts_inside, turns_inside AND inside, turns_outside AND outside)")
        .selectExpr(
            "source_file",
            "line_no AS first",
            "coalesce(if(starts_inside, close_inside, close_outside), carried) AS close",
        )
    )

    unterminated_files = spans.filter(isnull("close")).select("source_file")
    unterminated_file_lines = join_lookup(
        lines, unterminated_files, ["source_file"], "left_semi"
    )
    file_ends = unterminated_file_lines.groupBy("source_file").agg(
        F.max("line_no").alias("file_end")
    )
    return join_lookup(spans, file_ends, ["source_file"], "left").selectExpr(
        "first", "close", "coalesce(close, file_end) AS last"
    )


def _merge_multiline_spans(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Concatenate the lines of each span, using a bitmap to tell them from single-line records."""
    span_words = spans.withColumn(
        "word", expr("explode(sequence(first div 64, last div 64))")
    )
    start_mask = "shiftleft(-1L, int(greatest(first - 64 * word, 0)))"
    end_mask = "shiftrightunsigned(-1L, int(greatest(64 * word + 63 - last, 0)))"
    bitmasks = Lookup(
        span_words.groupBy("word").agg(expr(f"bit_or({start_mask} & {end_mask}) bits"))
    )
    flagged_lines = bitmasks.join_to(
        lines.withColumn("word", expr("line_no div 64")), ["word"], "left"
    )
    if not bitmasks.is_small:
        flagged_lines = storage.materialize(flagged_lines)

    in_span = expr("bit_get(bits, int(line_no % 64)) <=> 1")
    ordered_lines = sort_array(collect_list(struct("line_no", "line_text")))[
        "line_text"
    ]
    multiline_records = (
        flagged_lines.filter(in_span)
        .join(span_words.hint("merge"), "word")
        .filter("line_no BETWEEN first AND last")
        .groupBy(
            "first", expr(f"(line_no - first) div {MAX_RECORD_LINES}"), "source_file"
        )
        .agg(
            expr("max(line_no <=> close) AND min(line_no) = first AS is_whole"),
            array_join(ordered_lines, "\n").alias("line_text"),
            *(F.min(name).alias(name) for name in ("line_no", "file_line_no")),
        )
    )
    single_line_records = flagged_lines.filter(~in_span).selectExpr(
        *lines.columns, "true AS is_whole"
    )
    return union_states(
        [
            single_line_records,
            storage.materialize(multiline_records.select(*single_line_records.columns)),
        ]
    )


def _propagate_quote_state(states: DataFrame, window: WindowSpec) -> DataFrame:
    """Make ``outside`` and ``inside`` cumulative over all rows up to and including the current one.

    Each row (a line or block) preserves the incoming quote state, toggles it, or resets it to a
    value that does not depend on the start state.
    """
    with_flip_counts = states.withColumn(
        "flips", expr("count_if(outside AND NOT inside)").over(window)
    )
    reset_value = expr("if(outside = inside, int(outside) + flips, NULL)")
    last_reset = last(reset_value, ignorenulls=True).over(window)
    return with_flip_counts.withColumns(
        {
            state: (coalesce(last_reset, lit(is_inside)) + col("flips")) % 2 == 1
            for is_inside, state in enumerate(_QUOTE_STATES)
        }
    ).drop("flips")


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
