"""Estimation of the additive effects of categorical columns on a numeric outcome."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.operators.linear import solve
from reelworks.sources.scratch import materialize


def fit_additive_effects(
    df: DataFrame,
    factors: Sequence[str],
    outcome: str,
    penalty: float,
    tolerance: float = 2e-4,
) -> DataFrame:
    """Fit ``outcome`` as an intercept plus one effect per level of each factor, using ridge regression.

    Factors are non-null string columns. Returns ``factor``, ``level``, ``row_count``, ``effect`` and
    the intercept as ``constant``. Errors are within about ``tolerance`` times the outcome's root mean square.

    The input is scanned once, for the counts that make up the normal equations, so a factor may have
    millions of levels. In place of the intercept, each factor has a centre towards which its levels
    are shrunk. This has the same solution, but avoids the slow convergence caused by collinearity
    between the intercept and each factor, which worsens as the row count grows.
    """
    terms = _count_levels_and_pairs(df, factors, outcome)
    levels = terms.where(F.col("a") == F.col("b"))
    moments = levels.agg(
        F.sum("total") / F.sum("rows"), F.sqrt(F.sum("squares") / F.sum("rows"))
    ).first()
    mean, rms = (moment or 0.0 for moment in moments)
    levels = levels.select(
        F.col("a").alias("id"),
        F.substring_index("a", ":", 1).alias("centre"),
        "rows",
        (F.col("total") - mean * F.col("rows")).alias("target"),
    )

    centres = levels.groupBy(F.col("centre").alias("id")).agg(
        (F.count(F.lit(1)) * penalty).alias("diagonal")
    )
    unknowns = levels.withColumn("diagonal", F.col("rows") + penalty).unionByName(
        centres.withColumn("target", F.lit(0.0)), allowMissingColumns=True
    )
    pair_counts = terms.where(F.col("a") != F.col("b")).select(
        "a", "b", F.col("rows").alias("value")
    )
    off_diagonal = pair_counts.union(levels.select("id", "centre", F.lit(-penalty)))
    solution = solve(unknowns, off_diagonal, tolerance=tolerance * rms * penalty)

    centre_by_id = dict(
        solution.where(F.col("centre").isNull()).select("id", "x").take(len(factors))
    )
    factor_index = F.col("centre").cast("int")
    centre = F.get(
        F.lit([centre_by_id.get(str(index), 0.0) for index in range(len(factors))]),
        factor_index,
    )
    return solution.where(F.col("centre").isNotNull()).select(
        F.get(F.lit(list(factors)), factor_index).alias("factor"),
        F.substr("id", F.length("centre") + 2).alias("level"),
        F.col("rows").alias("row_count"),
        (F.col("x") - centre).alias("effect"),
        F.lit(mean + sum(centre_by_id.values())).alias("constant"),
    )


def _count_levels_and_pairs(
    df: DataFrame, factors: Sequence[str], outcome: str
) -> DataFrame:
    """Aggregate totals per level (``a`` equals ``b``) and per pair of co-occurring levels.

    A level's id is ``<factor index>:<level>``; the factor index alone is the id of its centre.
    """
    ids = [F.concat(F.lit(f"{index}:"), factor) for index, factor in enumerate(factors)]
    pairs = [(level, level) for level in ids] + list(combinations(ids, 2))
    exploded_pairs = F.inline(
        F.array(*[F.struct(a.alias("a"), b.alias("b")) for a, b in pairs])
    )
    value = F.col(outcome)
    totals = (
        df.select(exploded_pairs, outcome)
        .groupBy("a", "b")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(value).alias("total"),
            F.sum(value * value).alias("squares"),
        )
    )
    return materialize(totals)
