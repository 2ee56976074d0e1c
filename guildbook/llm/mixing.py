"""Weighted source mixing by capped water-filling, using only built-in Spark functions.

Each source is allocated a share of the budget by weight, capped at ``max_epochs`` times its size.
Any excess is redistributed to the other sources by weight until no target exceeds its cap. Each
source is then repeated for as many full epochs as fit its target, and the remainder is filled with
the first documents in a seeded random order.

The plan is computed from word counts and has one row per source, so the texts only need one join.
Sources are never collected to the driver, and no source is sorted in full.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from guildbook.distributed.ordered import number_rows
from guildbook.distributed.workspace import (
    collect_aggregates,
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)
from guildbook.functions.expressions import literal, named_columns, with_columns
from guildbook.llm.frames import pack_row, uniform, unpack_row
from guildbook.llm.words import NON_BLANK

# Wrapping the source in a struct makes the join key null-safe.
_SOURCE_KEY = "struct(string(source) AS name)"
_WORD_COUNT = (
    f"bigint(coalesce(regexp_count(string(text), {literal(NON_BLANK + '+')}), 0))"
)
_COPY_COUNT = "epochs + if(draw <= last_draw, 1, 0)"
_BUCKETS_PER_PARTITION = 16


@dataclass(frozen=True)
class Mixture:
    """A sampling plan giving the number of copies of each document. Created by ``mix_sources``."""

    docs: DataFrame
    sizes: DataFrame
    plan: DataFrame
    seed: int

    def allotments(self) -> DataFrame:
        """Return the allocation for each input row.

        The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
        """
        df = self.sizes.join(self.plan, "source")
        df = with_columns(df, source="source.name", copies=_COPY_COUNT)
        return df.select("doc_id", "source", "size", "source_size", "target", "copies")

    def documents(self) -> DataFrame:
        """Return the mixed dataset with all input columns and one row per sampled copy."""
        df = pack_row(
            self.docs, source=_SOURCE_KEY, draw=_random_draw_expr(self.seed)
        ).join(self.plan, "source")
        return unpack_row(
            df.selectExpr("row", f"explode(array_repeat(0, int({_COPY_COUNT})))")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``budget`` times the total word count.

    ``weights`` must have ``source`` and ``weight`` columns. Each source's sampled word count is
    within half a document of its target. If the caps sum to less than the budget, every weighted
    source stops at its cap. Sources with a missing, null or non-positive weight are excluded, and
    multiple weights for the same source are summed.

    Null is treated as a separate source. Null or blank texts have size 0 and are sampled normally.
    Long texts are not truncated. Rows with the same source, id (including null) and text are
    sampled together as one larger document. Other columns are unchanged.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    sampling_cols = named_columns(
        source=_SOURCE_KEY, size=_WORD_COUNT, draw=_random_draw_expr(seed)
    )
    sizes = materialize(docs.select("doc_id", *sampling_cols))
    return Mixture(
        docs, sizes, _build_sampling_plan(sizes, weights, budget, max_epochs), seed
    )


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign ``cycle`` weights round-robin to sources in code point order, with null last."""
    sources = docs.selectExpr(
        "source IS NULL AS unnamed", "string(source) AS source"
    ).distinct()
    weight_expr = f"{literal(tuple(cycle))}[int(number % {len(cycle)})]"
    return number_rows(sources, "0", ["unnamed", "source"]).select(
        "source", *named_columns(weight=weight_expr)
    )


def _random_draw_expr(seed: int) -> str:
    return uniform(seed, "bigint(doc_id)", "string(text)")


@keeps_only_result
def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's size, target, full ``epochs`` and partial-epoch cutoff ``last_draw``."""
    grouped_weights = weights.filter("weight > 0").groupBy(
        *named_columns(source=_SOURCE_KEY)
    )
    sources, metrics = materialize_with_metrics(
        sizes.groupBy("source")
        .agg(
            *named_columns(
                source_size="sum(size)", cap=f"sum(size) * double({max_epochs!r})"
            )
        )
        .join(
            grouped_weights.agg(*named_columns(weight="sum(double(weight))")),
            "source",
            "left",
        ),
        total="coalesce(sum(source_size), 0)",
    )
    words_per_weight = _solve_words_per_weight(
        sources.filter("weight IS NOT NULL"), budget * metrics["total"]
    )
    target_expr = (
        f"if(weight IS NULL, 0, least(cap, weight * double('{words_per_weight!r}')))"
    )
    targets = (
        sources.selectExpr("source", "source_size", f"{target_expr} AS target")
        .selectExpr(
            "*", "coalesce(floor(try_divide(target, source_size)), 0) AS epochs"
        )
        .selectExpr("*", "target - epochs * source_size AS rest")
    )
    return targets.join(_find_sampling_thresholds(sizes, targets), "source", "left")


def _solve_words_per_weight(sources: DataFrame, word_budget: float) -> float:
    """Solve for the words per unit weight at which the capped targets sum to ``word_budget``."""
    words_per_weight, n_uncapped = 0.0, None
    while True:
        is_capped = f"cap <= weight * double('{words_per_weight!r}')"
        metrics = collect_aggregates(
            sources,
            clamped=f"sum(if({is_capped}, cap, 0))",
            open_weight=f"sum(if({is_capped}, 0, weight))",
            n_open=f"count_if(NOT {is_capped})",
        )
        if not metrics["n_open"]:
            return float("inf")
        if metrics["n_open"] == n_uncapped:
            return words_per_weight
        n_uncapped = metrics["n_open"]
        words_per_weight = max(
            words_per_weight,
            (word_budget - metrics["clamped"]) / metrics["open_weight"],
        )


def _find_sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the ``draw`` cutoff per source whose cumulative word count is closest to ``rest``.

    Draws are bucketed by range, and cumulative bucket totals locate the bucket with the cutoff.
    Only that bucket's documents are sorted. The number of buckets does not affect the result.
    """
    n_partitions = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = with_columns(
        sizes, stretch=f"floor(draw * {_BUCKETS_PER_PARTITION * n_partitions})"
    )
    preceding_window = """OVER (PARTITION BY source ORDER BY {}
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    bucket_totals = bucketed.groupBy("source", "stretch").agg(
        *named_columns(size="sum(size)", draw="max(draw)")
    )
    cutoff_buckets = materialize(
        bucket_totals.selectExpr(
            "source",
            "stretch",
            "size",
            f"coalesce(sum(size) {preceding_window.format('stretch')}, 0) AS before",
            f"max(draw) {preceding_window.format('stretch')} AS draw_before",
        )
        .join(targets, "source")
        .filter("before < rest AND rest <= before + size")
        .selectExpr("source", "stretch", "draw_before", "rest - before AS missing")
    )
    return (
        bucketed.join(cutoff_buckets, ["source", "stretch"])
        .groupBy("source", "draw", "draw_before", "missing")
        .agg(*named_columns(size="sum(size)"))
        .selectExpr(
            "*",
            f"coalesce(sum(size) {preceding_window.format('draw')}, 0) + size / 2 AS middle",
        )
        .groupBy("source")
        .agg(*named_columns(last_draw="max(if(middle < missing, draw, draw_before))"))
    )
