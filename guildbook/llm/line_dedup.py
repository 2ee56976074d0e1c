"""Exact and near-duplicate line removal using a deletion-neighborhood join.

Two lines within k edits become equal after deleting at most k characters from each (Bocek, Hunt
and Stiller, "Fast similarity search in large dictionaries", 2007). Deletion variants are hashed
into join keys, and the resulting candidate pairs are verified by edit distance. Only built-in Spark
functions are used. Two lossless optimizations keep the cost linear in the corpus size:

- k edits leave at least one of a line's k + 1 segments unchanged, so lines that share no segment
  with another line can be skipped. With one edit, no deletion is needed inside a shared half, so
  that half is stripped and replaced by its hash in the keys. This repeats until the remainder is
  short, so even a million-character line emits few variants.
- Lines that produce the same variant by deleting the same positions are equivalent candidates.
  Only the earliest is joined, which avoids a quadratic join on common variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from guildbook.distributed.workspace import keeps_only_result, materialize
from guildbook.functions.expressions import (
    explode_rows,
    literal,
    named_columns,
    union_all,
    with_columns,
)
from guildbook.llm.frames import pack_row, unpack_row

MAX_REMAINDER_LENGTH = 64

# Document sort and join key. Supports self-joins even when doc_id is null or not unique.
_DOC_KEY = "struct(bigint(doc_id) AS id, xxhash64(string(text)) AS text_hash)"
_WHITESPACE = literal(" \t\r\v\f")
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 1) -> DataFrame:
    """Remove every line that is within ``max_edits`` character edits of any earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then line number. An earlier line
    counts even if it is itself removed. Lines shorter than ``min_chars`` after trimming whitespace
    (blank lines by default) are kept and excluded from matching. Every row is returned with its
    updated ``text``, its original line count ``n_lines``, and the zero-based ``removed_lines``.
    Existing ``n_lines`` and ``removed_lines`` columns are overwritten.

    A null text stays null and has no lines. A text with all lines removed becomes empty. Long
    lines are not truncated. Null ids sort first, and ties on id are broken by a hash of the text.
    Rows with the same id and text are treated as one document and get the same result.

    Use ``max_edits`` above 1 only for short lines: an n-character line that shares a segment with
    another line emits O(n ** max_edits) variants.
    """
    if max_edits < 0 or min_chars < 1:
        raise ValueError(
            "max_edits must not be negative, and min_chars must be positive"
        )
    with _eager_shuffle_cleanup(docs.sparkSession):
        texts = docs.selectExpr(f"{_DOC_KEY} AS doc", "string(text) AS text")
        removals = _find_lines_to_remove(texts, max_edits, min_chars)
    retained_indices = "array_except(sequence(0, size(lines) - 1), removed)"
    deduped_text = _bind_lines(
        "row.text", rf"array_join(transform({retained_indices}, n -> lines[n]), '\n')"
    )
    newline_count = r"octet_length(row.text) - octet_length(replace(row.text, '\n'))"
    return unpack_row(
        pack_row(docs, doc=_DOC_KEY).join(removals, "doc", "left"),
        text=f"if(removed IS NULL, row.text, {deduped_text})",
        n_lines=f"bigint(coalesce({newline_count} + 1, 0))",
        removed_lines="coalesce(removed, array())",
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as each step finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _bind_lines(text: str, expression: str) -> str:
    """Bind ``lines`` in a SQL expression so that the text is split only once."""
    return rf"transform(array(split({text}, '\n')), lines -> {expression})[0]"


@keeps_only_result
def _find_lines_to_remove(
    texts: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return each ``doc`` that has lines to remove, with their line numbers in ``removed``."""
    occurrences = materialize(
        texts.selectExpr("doc", r"posexplode(split(text, '\n')) AS (line_no, rest)")
        .filter(f"substring(btrim(rest, {_WHITESPACE}), {min_chars}, 1) <> ''")
        .selectExpr("*", "0L AS context", "length(rest) AS size")
        .selectExpr(
            "struct(doc, line_no) AS place",
            "unhex(md5(rest)) AS digest",
            f"array({', '.join(key for key, _, _ in _segment_exprs(max_edits))}) AS keys",
        )
    )
    segment_keys = occurrences.selectExpr(
        "digest AS line", "posexplode(keys) AS (cut, key)"
    )
    shared = _find_shared_segments(segment_keys, max_edits)
    candidates = segment_keys.join(shared, "key", "left_semi").selectExpr(
        "line AS digest", "true AS suspect"
    )
    # From here on, a line is identified by its first occurrence, so smaller means earlier.
    lines = materialize(
        union_all([occurrences.drop("keys"), candidates])
        .groupBy("digest")
        .agg(
            *named_columns(
                line="min(place)", repeated="count(place) > 1", suspect="any(suspect)"
            )
        )
        .filter("repeated OR suspect")
    )
    near_duplicates = _find_near_duplicate_lines(
        materialize(_attach_line_text(lines.filter("suspect"), texts)),
        shared,
        max_edits,
    )
    # For a near duplicate of an earlier line, remove every occurrence, including the first.
    duplicates = union_all(
        [
            lines.filter("repeated").selectExpr("digest", "line AS spared"),
            near_duplicates,
        ]
    )
    return (
        occurrences.join(duplicates, "digest")
        .filter("place IS DISTINCT FROM spared")
        .groupBy("place.doc")
        .agg(*named_columns(removed="sort_array(collect_set(place.line_no))"))
    )


def _find_near_duplicate_lines(
    spelled: DataFrame, shared: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``digest`` of each line within ``max_edits`` of a different, earlier line."""
    remainders = spelled.selectExpr("line", "0L AS context", "wording AS rest")
    variants = _generate_deletion_variants(
        _strip_shared_halves(remainders, shared) if max_edits == 1 else remainders,
        max_edits,
    )
    earliest = variants.groupBy("key", "deleted").agg(
        *named_columns(earlier="min(line)")
    )
    representatives = earliest.drop("deleted").distinct()
    pairs = (
        variants.join(representatives, "key")
        .filter("earlier < line")
        .select("line", "earlier")
    )
    return _within(pairs.distinct(), spelled, max_edits)


def _segment_exprs(max_edits: int) -> list[tuple[str, str, str]]:
    """Return (key, start, length) SQL expressions for the segments of ``rest`` used in matching.

    The first ``max_edits + 1`` segments partition the string. The others probe for segments of an
    equal-length or shorter string (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    n_parts = max_edits + 1
    segment_specs = sorted(
        (length_diff, abs(shift), part, shift)
        for length_diff in range(n_parts)
        for part in range(n_parts)
        for shift in range(-part, part + 1)
        if abs(shift - length_diff) <= max_edits - part
    )
    segments = []
    for length_diff, _, part, shift in segment_specs:
        size = f"bigint(size - {length_diff})"
        low, high = (
            f"int({size} * {boundary} DIV {n_parts})" for boundary in (part, part + 1)
        )
        start = f"greatest({low} + {shift + 1}, 1)"
        length = f"greatest({high} - {low}, 0)"
        key = f"xxhash64(context, {size}, {part}, substring(rest, {start}, {length}))"
        segments.append((key, start, length))
    return segments


def _find_shared_segments(segment_keys: DataFrame, max_edits: int) -> DataFrame:
    """Return keys shared by distinct lines, excluding keys that occur only as probes."""
    agg_exprs = named_columns(
        shared=f"min(xxhash64(line)) < max(xxhash64(line)) AND min(cut) <= {max_edits}"
    )
    return materialize(
        segment_keys.groupBy("key").agg(*agg_exprs).filter("shared").select("key")
    )


def _attach_line_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each candidate ``line`` with the text of its first occurrence as ``wording``."""
    lines_by_doc = candidates.groupBy("line.doc").agg(
        *named_columns(wanted="collect_list(line)")
    )
    extract_expr = "transform(wanted, place -> struct(place AS line, lines[place.line_no] AS wording))"
    return (
        texts.join(lines_by_doc, "doc")
        .selectExpr(f"inline({_bind_lines('text', extract_expr)})")
        .distinct()
    )


def _strip_shared_halves(remainders: DataFrame, shared: DataFrame) -> DataFrame:
    """Repeatedly strip shared halves from lines, hashing the stripped parts into ``context``."""
    strip_exprs = [
        f"{index}, {key}, overlay(rest PLACING '' FROM {start} FOR {length})"
        for index, (key, start, length) in enumerate(_segment_exprs(1))
    ]
    short_remainders = []
    while not short_remainders or not remainders.isEmpty():
        with_size = with_columns(remainders, size="length(rest)")
        segments = with_size.selectExpr(
            "line", explode_rows("cut, key, rest", *strip_exprs)
        )
        shared = _find_shared_segments(segments, 1) if short_remainders else shared
        remainders = materialize(
            segments.join(shared, "key", "left_semi").selectExpr(
                "line", "key AS context", "rest"
            )
        )
        # A remainder just over the limit is emitted and split again: its match may be shorter or longer.
        short_remainders.append(
            remainders.filter(f"length(rest) <= {MAX_REMAINDER_LENGTH + 1}")
        )
        remainders = remainders.filter(f"length(rest) > {MAX_REMAINDER_LENGTH}")
    return union_all(short_remainders)


def _generate_deletion_variants(remainders: DataFrame, max_edits: int) -> DataFrame:
    """Return each variant's ``key`` and deleted-position hash, up to ``max_edits`` deletions."""
    variants_by_depth = [remainders.selectExpr("*", "1 AS at", "0L AS deleted")]
    for _ in range(max_edits):
        positions = (
            variants_by_depth[-1]
            .filter("at <= length(rest)")
            .selectExpr("* EXCEPT (at)", "explode(sequence(at, length(rest))) AS at")
        )
        variants_by_depth.append(
            with_columns(
                positions,
                rest="overlay(rest PLACING '' FROM at FOR 1)",
                deleted="xxhash64(deleted, at)",
            )
        )
    return union_all(variants_by_depth).selectExpr(
        "xxhash64(context, rest) AS key", "deleted", "line"
    )


def _within(pairs: DataFrame, spelled: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``digest`` of the later line in each pair at most ``max_edits`` edits apart.

    Spark's ``levenshtein`` takes quadratic time, so common prefixes and suffixes are stripped first.
    """
    later_lines = spelled.selectExpr(
        "line", "unhex(md5(wording)) AS digest", "wording AS a"
    )
    text_pairs = pairs.join(later_lines, "line").join(
        spelled.toDF("earlier", "b"), "earlier"
    )
    steps = "transform(sequence(int(log2(length(a) + 1)), 0), bit -> shiftleft(1, bit))"
    prefix_length = f"""aggregate({steps}, 0, (equal, step) ->
        if(left(a, equal + step) = left(b, equal + step), equal + step, equal))"""
    for _ in ("start", "end"):
        # Use a generator so Spark does not inline the search into every expression that uses it.
        text_pairs = text_pairs.selectExpr(
            "*", f"explode(array({prefix_length})) AS equal"
        ).selectExpr(
            "digest",
            *(f"reverse(substring({side}, equal + 1)) AS {side}" for side in "ab"),
        )
    return text_pairs.filter(f"levenshtein(a, b, {max_edits}) >= 0").select("digest")
