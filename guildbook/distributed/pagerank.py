"""Weighted PageRank by power iteration with Anderson acceleration.

The scores are proportional to the solution of ``x = 1 + damping * P'x``, in which dangling nodes
contribute nothing. This form needs no global sum between iterations, so several iterations run as
one job. Closed cycles limit the convergence rate of plain power iteration to the damping factor;
combining the last few iterates to minimize their residual (Walker and Ni, "Anderson acceleration
for fixed-point iterations", 2011) halves the number of iterations. This requires collecting only
a few inner products to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from guildbook.distributed.workspace import (
    materialize,
    materialize_with_metrics,
    get_max_task_rows,
)
from guildbook.functions.expressions import explode_rows, named_columns, with_columns

ITERATIONS_PER_JOB = 6
EXTRAPOLATION_HISTORY_SIZE = 6
MAX_JOBS = 200


def pagerank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    ``edges`` holds distinct (``source``, ``target``) pairs with ``weight`` > 0. Iteration stops
    when the largest relative score change over one job is at most ``tolerance``.
    """
    nodes, links, hubs = _prepare_graph(materialize(edges), damping)
    state, estimate_expr, history_jobs = nodes, "1D", []
    inner_products: dict[tuple[int, int], float] = {}
    min_error = float("inf")
    for job in range(MAX_JOBS):
        history_jobs = [*history_jobs[1 - EXTRAPOLATION_HISTORY_SIZE :], job]
        history_columns = [
            f"{prefix}_{prev_job}"
            for prev_job in history_jobs[:-1]
            for prefix in ("x", "error")
        ]
        state = state.selectExpr("node", *history_columns, f"{estimate_expr} AS guess")
        state, metrics = materialize_with_metrics(
            _iterate(state, links, hubs).selectExpr(
                "node", *history_columns, f"x AS x_{job}", f"x - guess AS error_{job}"
            ),
            total=f"sum(x_{job})",
            change=f"max(abs(error_{job}) / greatest(x_{job}, 1D))",
            error=f"sum(abs(error_{job}))",
            **{
                f"product_{other_job}": f"sum(error_{job} * error_{other_job})"
                for other_job in history_jobs
            },
        )
        if (metrics["change"] or 0) <= tolerance:
            return state.selectExpr(
                "node", f"x_{job} / {metrics['total'] or 1.0!r}D AS score"
            )

        for other_job in history_jobs:
            inner_products[job, other_job] = inner_products[other_job, job] = metrics[
                f"product_{other_job}"
            ]
        if metrics["error"] >= min_error:
            history_jobs = [job]
        min_error = min(min_error, metrics["error"])
        weights = _solve_extrapolation_weights(
            np.array(
                [[inner_products[i, j] for j in history_jobs] for i in history_jobs]
            )
        )
        estimate_expr = " + ".join(
            f"{weight!r}D * x_{i}" for i, weight in zip(history_jobs, weights)
        )
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def _prepare_graph(
    edges: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return the nodes, the links with damped transition probabilities, and the hubs (or None).

    A hub is a node with too many outgoing links for one task. Its links are salted across as many
    ``shards`` as needed to avoid a skewed join key.
    """
    endpoints_expr = explode_rows("node, sent", "source, weight", "target, NULL")
    n_shards_expr = f"int(count(sent) DIV {get_max_task_rows(edges.sparkSession)}) + 1"
    nodes, metrics = materialize_with_metrics(
        edges.selectExpr(endpoints_expr)
        .groupBy("node")
        .agg(*named_columns(sent="sum(sent)", shards=n_shards_expr)),
        hubs="count_if(shards > 1)",
    )
    links = edges.withColumnRenamed("source", "node").join(
        nodes.hint("shuffle_hash"), "node"
    )
    links = links.selectExpr(
        "node",
        "pmod(hash(target), shards) AS shard",
        "target",
        f"{damping!r}D * weight / sent AS share",
    )
    hubs = (
        materialize(nodes.filter("shards > 1").drop("sent"))
        if metrics["hubs"]
        else None
    )
    return nodes, materialize(links), hubs


def _iterate(state: DataFrame, links: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Run one job's power iterations starting from ``guess`` and add the result as ``x``.

    The links are shuffled once for all iterations and never sorted. Without hubs, a score is
    aggregated in the same task that propagates it, so each iteration takes one shuffle. A node
    with no incoming links defaults to a score of 1 and needs no intermediate row.
    """
    scores = state.selectExpr("node", "guess AS x")
    join_keys = ["node"]
    for _ in range(ITERATIONS_PER_JOB):
        if hubs is not None:
            scores = _replicate_scores_to_shards(scores, hubs)
            join_keys = ["node", "shard"]
        scores = (
            links.join(scores.hint("shuffle_hash"), join_keys, "left")
            .selectExpr("target AS node", "share * coalesce(x, 1D) AS inflow")
            .groupBy("node")
            .agg(*named_columns(x="1D + sum(inflow)"))
        )
    updated_state = state.join(scores.hint("shuffle_hash"), "node", "left")
    return with_columns(updated_state, x="coalesce(x, 1D)")


def _replicate_scores_to_shards(scores: DataFrame, hubs: DataFrame) -> DataFrame:
    return scores.join(F.broadcast(hubs), "node", "left").selectExpr(
        "node", "x", "explode(sequence(0, coalesce(shards, 1) - 1)) AS shard"
    )


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> list[float]:
    """Given the residuals' Gram matrix, return weights summing to 1 that minimize the residual."""
    norms = np.sqrt(gram_matrix.diagonal())
    weights = (
        np.linalg.lstsq(gram_matrix / np.outer(norms, norms), 1 / norms, rcond=1e-12)[0]
        / norms
    )
    return (weights / weights.sum()).tolist()
