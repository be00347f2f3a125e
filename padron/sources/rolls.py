"""Read census rolls from CSV files, preserving line order.

A file arrives whole or in line-aligned chunks. Any chunk after the first starts either at a record boundary or
inside a quoted field, so it is speculatively parsed both ways. One row of statistics per chunk then determines
which parse is correct and whether the file is well-formed. Only then is any text shuffled: first the headers of
well-formed files, then the few records that span chunks in accepted files. A stray quote therefore never sends
the rest of a file to a single task. The same rules apply regardless of where, or whether, a file is split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    decode,
    every,
    exists,
    explode,
    expr,
    get,
    greatest,
    lag,
    length,
    lit,
    max_by,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    some,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
)

from padron.functions.numbers import int_div
from padron.operators.filters import holds, add_pushdown_barrier
from padron.operators.headings import find_missing_headings, find_heading_index
from padron.operators.joins import join_lookup
from padron.operators.tables import union_tables
from padron.session import settle, materialize_with_metrics, repartition_scan, task_rows
from padron.sources.files import (
    NULL_MARKERS,
    RECORD_BYTES_KEY,
    is_direct_child,
    get_max_record_bytes,
    source_name,
)

ROLLS_FOLDER = "rolls"
EXTENSION = ".csv"

# The exact CSV heading for each roll column.
ROLL_HEADINGS = {
    "name": "Nombre",
    "sex": "Sexo",
    "marital_status": "Estado Civil",
    "age": "Edad",
    "children": "Hijos",
}

_UNCLOSED_QUOTE_REASON = "a quote is never closed"
_PARSE_KEYS = ["path", "piece", "inside"]
_RECORDS_PER_BATCH = 10_000
_BYTE_ORDER_MARK = r"\A\ufeff"

# A field is either quoted, with optional trailing text after the closing quote, or does not start with a quote.
_QUOTED = r'"((?:[^"]+|"")*+)"'
_FIELD = rf'(?:{_QUOTED}|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_FIELD_OR_UNCLOSED = rf'(?>{_FIELD}|"(?s:.*))'
_WHOLE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD = rf"\G({_FIELD}),"

# A line without quotes is one record, regardless of commas. Java has a fast path for this form, but not for "++".
_PLAIN_LINE = r'(?>[^"\r\n]+)(?=\r?\n|\z)'
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_PLAIN_LINE}|{_FIELD_OR_UNCLOSED}(?:,{_FIELD_OR_UNCLOSED})*+)"


def _split_fields(record: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_NEXT_FIELD), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes between them. Trailing text is left unchanged."""
    inner = replace(regexp_extract(field, rf"\A{_QUOTED}", 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(inner, regexp_replace(field, rf"\A{_QUOTED}", ""))
    ).otherwise(field)


def _null_if_missing(name: str) -> Column:
    return when(~col(name).isin("", *sorted(NULL_MARKERS)), col(name))


def _has_long_line(limit: int) -> Column:
    lines = split(decode("content", "ISO-8859-1"), "\n")
    return (length("content") > limit) & exists(
        lines, lambda line: length(line) > limit
    )


def _build_candidate_parses(files: DataFrame, limit: int) -> DataFrame:
    """Parse each chunk's ``records`` starting outside and ``inside`` quotes, flagging an ``unclosed`` last record."""
    chunks = (
        files
        if "piece" in files.columns
        else repartition_scan(files).withColumn("piece", lit(0))
    )
    is_first = col("piece") == 0
    decoded = try_validate_utf8(col("content").cast("string"))
    text = (
        when(col("long_line"), None)
        .when(is_first, regexp_replace(decoded, _BYTE_ORDER_MARK, ""))
        .when(col("inside"), concat(lit('"'), decoded))
        .otherwise(decoded)
    )
    chunks = chunks.withColumn("long_line", _has_long_line(limit))
    candidates = chunks.withColumn(
        "inside", explode(when(is_first, lit([False])).otherwise(lit([False, True])))
    )
    records = regexp_extract_all(text, lit(_NEXT_RECORD), 1).alias("records")
    return candidates.select(*_PARSE_KEYS, "long_line", records).withColumns(
        {
            "decoded": col("records").isNotNull(),
            "unclosed": holds(~try_element_at("records", lit(-1)).rlike(_WHOLE_RECORD)),
            "count": array_size("records").cast("long"),
            "longest": array_max(transform("records", octet_length)).cast("long"),
        }
    )


def _resolve_parses(candidates: DataFrame) -> DataFrame:
    """Return the statistics of each chunk's correct parse, with ``first_no``, its first record's index in the file.

    A chunk either resets the quote state (both parses end in the same state), preserves it, or toggles it.
    """
    first_bytes, last_bytes = (
        octet_length(try_element_at("records", lit(index))) for index in (1, -1)
    )
    stats = settle(
        candidates.withColumns(
            {"first_bytes": first_bytes, "last_bytes": last_bytes}
        ).drop("records")
    )
    chunk_window = Window.partitionBy("path", "piece")
    file_window = Window.partitionBy("path").orderBy("piece")
    resets_state = F.min("unclosed").over(chunk_window) == F.max("unclosed").over(
        chunk_window
    )
    outside_parses = stats.withColumn("afresh", resets_state).filter("NOT inside")
    segments = outside_parses.withColumn(
        "stretch", count_if("afresh").over(file_window)
    )
    n_toggles = count_if("unclosed").over(
        Window.partitionBy("path", "stretch").orderBy("piece")
    )
    start_states = segments.withColumn("ends_inside", n_toggles % 2 == 1).select(
        "path",
        "piece",
        lag("ends_inside", default=False).over(file_window).alias("inside"),
    )
    running_count = F.sum(col("count") - _continuation_flag()).over(file_window)
    return settle(
        stats.join(start_states, _PARSE_KEYS).withColumn(
            "first_no", running_count - col("count")
        )
    )


def _continuation_flag() -> Column:
    """Return 1 if a chunk starts mid-record, and therefore had a quote prepended, otherwise 0."""
    return col("inside").cast("int")


def _explode_boundary_records(pieces: DataFrame) -> DataFrame:
    """Explode each chunk into one row per record that crosses a chunk boundary, with its index as ``place``."""
    indices = array(
        when(col("inside"), 0), when(col("unclosed"), col("count").cast("int") - 1)
    )
    return pieces.withColumn("place", explode(array_distinct(array_compact(indices))))


def _aggregate_file_stats(chunk_stats: DataFrame) -> DataFrame:
    """Aggregate chunk statistics into those that parsing each file whole would produce."""
    fragment_bytes = when(
        col("place") == 0, col("first_bytes") - _continuation_flag()
    ).otherwise(col("last_bytes"))
    spanning = (
        _explode_boundary_records(chunk_stats)
        .groupBy("path", expr("first_no + place"))
        .agg(F.sum(fragment_bytes).alias("longest"))
    )
    return (
        union_tables(chunk_stats, spanning.select("path", "longest"))
        .groupBy("path")
        .agg(
            some("long_line").alias("long_line"),
            every("decoded").alias("decoded"),
            max_by("unclosed", "piece").alias("unclosed"),
            F.max(col("first_no") + col("count")).alias("count"),
            F.max("longest").alias("longest"),
        )
    )


def _parse_error_reason(limit: int) -> Column:
    """Return the reason a file cannot be parsed into records, or null if it can."""
    too_long_reason = f"a record has more than {limit:,} bytes; see {RECORD_BYTES_KEY}"
    return (
        when(col("long_line"), too_long_reason)
        .when(~col("decoded"), "not valid UTF-8")
        .when(col("unclosed"), _UNCLOSED_QUOTE_REASON)
        .when(col("longest") > limit, too_long_reason)
    )


def _validate_files(files: DataFrame, limit: int) -> DataFrame:
    """Split each file's ``header`` into headings and add its rejection ``reason``, if any."""
    missing = find_missing_headings(col("header"), list(ROLL_HEADINGS.values()))
    header_error = when(
        size(missing) > 0, concat(lit("missing headings: "), array_join(missing, ", "))
    )
    header = coalesce(when(_parse_error_reason(limit).isNull(), col("header")), lit(""))
    parsed = files.withColumn("header", transform(_split_fields(header), _unquote))
    return parsed.withColumn(
        "reason", coalesce(_parse_error_reason(limit), header_error)
    )


def _select_accepted_files(validated: DataFrame, *columns: str) -> DataFrame:
    """Select each accepted file's ``source`` and the field index of each roll column, aliased to that column's name."""
    indices = (
        find_heading_index(col("header"), heading).alias(name)
        for name, heading in ROLL_HEADINGS.items()
    )
    return (
        add_pushdown_barrier(validated, "reason")
        .filter("reason IS NULL")
        .select(source_name(EXTENSION).alias("source"), *indices, *columns)
    )


def _join_records(ends: DataFrame, by: Sequence[str]) -> DataFrame:
    """Reassemble each ``record`` from the chunks' fragments at index ``place``, with its number as ``first_no``."""
    text = substr(
        get("records", "place"),
        when(col("place") == 0, _continuation_flag()).otherwise(0) + 1,
    )
    fragments = sort_array(collect_list(struct("piece", text.alias("text"))))
    grouped = ends.groupBy(*by, (col("first_no") + col("place")).alias("first_no"))
    return grouped.agg(concat_ws("", fragments["text"]).alias("record"))


def _merge_chunks(candidates: DataFrame, limit: int) -> tuple[DataFrame, DataFrame]:
    """Return per-file validation results, and accepted files' complete ``records`` in batches starting at ``first_no``."""
    chunk_stats = _resolve_parses(candidates)
    files = settle(_aggregate_file_stats(chunk_stats))
    offsets = chunk_stats.select(*_PARSE_KEYS, "first_no")

    header_keys = offsets.filter("first_no = 0").join(
        files.filter(_parse_error_reason(limit).isNull()), "path", "semi"
    )
    header_chunks = join_lookup(
        candidates, header_keys, _PARSE_KEYS, spread_by=["piece"]
    ).filter("count > 0")
    headers = _join_records(
        header_chunks.withColumn("place", lit(0)), ["path"]
    ).selectExpr("path", "record AS header")
    validated = settle(_validate_files(files.join(headers, "path", "left"), limit))

    chunks = join_lookup(
        candidates,
        offsets.join(_select_accepted_files(validated, "path"), "path"),
        _PARSE_KEYS,
        spread_by=["piece"],
    )
    roll_columns = ["source", *ROLL_HEADINGS]
    n_complete = size("records") - _continuation_flag() - col("unclosed").cast("int")
    complete = chunks.select(
        *roll_columns,
        (col("first_no") + _continuation_flag()).alias("first_no"),
        F.slice(
            "records", _continuation_flag() + 1, greatest(n_complete, lit(0))
        ).alias("records"),
    )
    spanning = _join_records(_explode_boundary_records(chunks), roll_columns).select(
        *roll_columns, "first_no", array("record")
    )
    return validated, complete.union(spanning)


@dataclass(frozen=True, eq=False)
class ScannedRolls:
    """Scan result: every file's ``path`` and rejection ``reason``, if any, and the ``lines`` of the accepted files.

    For an unclosed quote, ``row_pos`` identifies the record in which it opens; -1 is the header.
    """

    files: DataFrame
    lines: DataFrame


def scan_rolls(files: DataFrame) -> ScannedRolls:
    """Parse the CSV files in the rolls folder, reading each only once. Column order may differ between files.

    An entire file is rejected if it has invalid UTF-8, an unclosed quote, a missing heading, or a record too
    large for a task to hold, for example when line endings were lost or two stray quotes are far apart.
    """
    limit = get_max_record_bytes(files.sparkSession)
    candidates = _build_candidate_parses(
        files.filter(is_direct_child(ROLLS_FOLDER, EXTENSION)), limit
    )
    candidates, metrics = materialize_with_metrics(
        candidates, cuts=F.max("piece"), records=F.max("count")
    )
    if metrics["cuts"]:
        validated, batches = _merge_chunks(candidates, limit)
    else:
        validated = _validate_files(
            candidates.withColumns({"first_no": lit(0), "header": get("records", 0)}),
            limit,
        )
        batches = _select_accepted_files(validated, "first_no", "records")
    records = batches.select(
        *batches.columns[:-1], posexplode("records").alias("offset", "record")
    )
    records = records.withColumn(
        "row_pos", col("first_no").cast("long") + col("offset") - 1
    ).filter("row_pos >= 0")
    if not metrics["cuts"] and (metrics["records"] or 0) > task_rows(
        files.sparkSession
    ):
        # Splitting a whole file into records is cheap, but parsing their fields is not, so repartition first.
        records = records.repartition(
            "source", int_div(col("row_pos"), _RECORDS_PER_BATCH)
        )
    lines = (
        records.withColumn("fields", _split_fields(col("record")))
        .withColumns(
            {name: _unquote(get("fields", col(name))) for name in ROLL_HEADINGS}
        )
        .select(
            "source",
            "row_pos",
            *(_null_if_missing(name).alias(name) for name in ROLL_HEADINGS),
        )
    )
    unclosed_row_pos = when(
        col("reason") == _UNCLOSED_QUOTE_REASON, col("count") - 2
    ).alias("row_pos")
    return ScannedRolls(validated.select("path", "reason", unclosed_row_pos), lines)
