"""Remove boilerplate lines duplicated across many documents, such as menus, footers and licence notices.

Only line hashes are sorted. They are range-partitioned and ordered by hash, document and position, so each task
reads the document that retains a line first and classifies the other occurrences in a streaming pass. The result is
a compressed bitmap per document, which can be stored, inspected, and applied to the texts later.

Lines frequent enough to cause skew are detected by sampling and salted by document across partitions. The sample
only affects partitioning: the document that retains a skewed line is determined from all of its occurrences.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    first,
    flatten,
    isnull,
    lag,
    lit,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from roadpulse.functions.numbers import deterministic_random
from roadpulse.llm.frames import (
    ASCII_WHITESPACE,
    MIN_LONG,
    ascii_lower,
    document_key,
    salt,
    unique_column_name,
    materialise,
    hash_128,
)
from roadpulse.sources.storage import scratch_folder

# Maximum number of skewed lines to salt, which bounds the broadcast size. A line is skewed once it reaches
# 1 / MAX_SKEWED_LINES of all occurrences or `MIN_SKEW_OCCURRENCES`, whichever is larger.
MAX_SKEWED_LINES = 20_000
MIN_SKEW_OCCURRENCES = 256
_SKEW_SAMPLE_THRESHOLD = 16


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _hash_lines(documents_df: DataFrame, min_length: int) -> DataFrame:
    """Return each line's `document`, `position` and the `hash` of its normalised text (null below `min_length`)."""
    split_df = documents_df.select(
        "doc_id",
        document_key(MIN_LONG).alias("document"),
        _split_lines().alias("lines"),
    )
    lines_df = split_df.select(
        "doc_id",
        "document",
        size("lines").alias("n_lines"),
        posexplode_outer("lines").alias("position", "line"),
    )
    normalised_df = lines_df.withColumn(
        "line", ascii_lower(btrim("line", lit(ASCII_WHITESPACE)))
    )
    meets_min_length = F.length("line") >= min_length
    return normalised_df.withColumn(
        "hash", when(meets_min_length, hash_128("line"))
    ).drop("line")


def _find_skewed_lines(lines_df: DataFrame, min_documents: int) -> DataFrame:
    """Return the `hash` and retaining document (`keeper`) of duplicate lines that are too frequent for one task."""
    skew_threshold = max(MIN_SKEW_OCCURRENCES, lines_df.count() // MAX_SKEWED_LINES)
    sample_df = lines_df.filter(
        deterministic_random("document", "position")
        < _SKEW_SAMPLE_THRESHOLD / skew_threshold
    )
    counts_df = (
        sample_df.groupBy("hash").count().filter(col("count") >= _SKEW_SAMPLE_THRESHOLD)
    )
    skewed_df = counts_df.orderBy(desc("count"), "hash").limit(MAX_SKEWED_LINES)
    line_documents_df = (
        lines_df.join(broadcast(skewed_df), "hash", "left_semi")
        .select("hash", "document")
        .distinct()
    )
    line_stats_df = line_documents_df.groupBy("hash").agg(
        F.max("document").alias("keeper"), count("*").alias("n_documents")
    )
    return line_stats_df.filter(col("n_documents") >= min_documents).select(
        "hash", "keeper"
    )


def _find_duplicate_lines(
    lines_df: DataFrame, skewed_df: DataFrame, min_documents: int
) -> DataFrame:
    """Return the `document` and `position` of each duplicate line outside the document that retains it."""
    skew_salt = when(isnull("keeper"), 0).otherwise(salt("document"))
    salted_df = lines_df.join(broadcast(skewed_df), "hash", "left").withColumn(
        "lane", skew_salt
    )
    window = Window.partitionBy("hash", "lane").orderBy(desc("document"), "position")
    is_next_document = ~lag("document").over(window).eqNullSafe(col("document"))
    windowed_df = salted_df.repartitionByRange("hash", "lane").withColumns(
        {
            "first_document": first("document").over(window),
            "is_next_document": is_next_document,
        }
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_duplicate = count_if("is_next_document").over(unbounded_window) >= min_documents
    resolved_df = windowed_df.withColumn(
        "keeper", coalesce("keeper", when(is_duplicate, col("first_document")))
    )
    return resolved_df.filter("document != keeper").select("document", "position")


def _with_keep_runs(documents_df: DataFrame) -> DataFrame:
    """Run-length encode `dropped`, the sorted positions of a document's dropped lines."""
    drop_starts_sql = "filter(dropped, (position, i) -> get(dropped, i - 1) is distinct from position - 1)"
    drop_ends_sql = "filter(dropped, (position, i) -> get(dropped, i + 1) is distinct from position + 1)"
    boundaries_sql = f"sort_array(concat({drop_starts_sql}, transform({drop_ends_sql}, position -> position + 1)))"
    run_lengths_sql = "zip_with(array_prepend(edges, 0), array_append(edges, n_lines), (start, stop) -> stop - start)"
    return documents_df.withColumn("edges", expr(boundaries_sql)).withColumn(
        "keep_runs", expr(run_lengths_sql)
    )


def build_keep_bitmaps(
    documents_df: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Build a bitmap of lines to keep per document, as `doc_id`, `document`, `n_lines`, `n_dropped` and `keep_runs`.

    Texts are split on line feeds, and lines are normalised by trimming ASCII whitespace and lowercasing A-Z.
    A normalised line of at least `min_length` code points that appears in at least `min_documents` documents is
    dropped from all but the one with the largest `doc_id`, which retains all of its occurrences.

    `keep_runs` is the run-length encoded bitmap: alternating counts of kept and dropped lines, starting with kept.
    `document` is the join key that identifies the id and text the bitmap was built from.

    A null or empty text counts as one empty line, and texts are never truncated. Duplicate rows count as one document.
    Different texts with the same id are separate documents, ordered by hash. Null ids sort before all others.
    Other columns are ignored, and empty input returns an empty result.
    """
    with scratch_folder(documents_df.sparkSession) as scratch_dir:
        all_lines_df = materialise(_hash_lines(documents_df, min_length), scratch_dir)
        lines_df = all_lines_df.filter("hash is not null").select(
            "hash", "document", "position"
        )
        duplicates_df = _find_duplicate_lines(
            lines_df,
            materialise(_find_skewed_lines(lines_df, min_documents), scratch_dir),
            min_documents,
        )
        metadata_df = all_lines_df.filter("position = 0").select(
            "document", "doc_id", "n_lines"
        )
        dropped_positions_df = (
            metadata_df.unionByName(duplicates_df, allowMissingColumns=True)
            .groupBy("document")
            .agg(
                F.max("doc_id").alias("doc_id"),
                F.max("n_lines").alias("n_lines"),
                sort_array(collect_set("position")).alias("dropped"),
            )
        )
        output_columns = [
            "doc_id",
            "document",
            "bigint(n_lines)",
            "bigint(size(dropped)) as n_dropped",
            "keep_runs",
        ]
        return materialise(
            _with_keep_runs(dropped_positions_df).selectExpr(*output_columns)
        )


def apply_bitmaps(
    documents_df: DataFrame, bitmaps_df: DataFrame, with_bitmap: bool = False
) -> DataFrame:
    """Return every row of `documents_df` with `text` reduced to its kept lines, joined by line feeds.

    Texts with no dropped lines or no bitmap are unchanged, even if null. Texts with all lines dropped become empty.
    Other columns pass through. `with_bitmap` adds or overwrites `n_lines`, `n_dropped` and `keep_runs`.
    """
    join_key = unique_column_name(documents_df, "document")
    bitmap_col = unique_column_name(documents_df, "bitmap")
    bitmap = col(bitmap_col)
    keyed_df = documents_df.withColumn(join_key, document_key(MIN_LONG))
    joined_df = keyed_df.join(
        bitmaps_df.select(
            col("document").alias(join_key), struct("*").alias(bitmap_col)
        ),
        join_key,
        "left",
    )
    keep_mask = flatten(
        transform(
            bitmap["keep_runs"],
            lambda length, run_index: array_repeat(run_index % 2 == 0, length),
        )
    )
    deduplicated_text = concat_ws(
        "\n", zip_with(_split_lines(), keep_mask, lambda line, keep: when(keep, line))
    )
    output_columns = {
        "text": when(bitmap["n_dropped"] > 0, deduplicated_text).otherwise(col("text"))
    }
    if with_bitmap:
        output_columns |= {
            name: bitmap[name] for name in ("n_lines", "n_dropped", "keep_runs")
        }
    return joined_df.withColumns(output_columns).drop(join_key, bitmap_col)
