"""Bitwise majority vote over 64-bit values, the core step of SimHash.

Counting each of the 64 bits separately takes 64 additions per value. Carry-save adders count all
bits in parallel in about five operations: three values of equal weight reduce to a sum (XOR) of the
same weight and a carry (majority) of twice the weight. Spark can codegen all of these expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

_VOTES_PER_BATCH = 16


def with_bitwise_majority(
    df: DataFrame, vote_exprs: Sequence[str], output_col: str
) -> DataFrame:
    """Add a column with the bits that are set in over half of `vote_exprs` (bigint SQL expressions).

    There must be 1, 3, 7, 15, ... votes, so that the majority is the count's most significant bit.
    """
    if not vote_exprs or len(vote_exprs) & (len(vote_exprs) + 1):
        raise ValueError("the number of votes must be one less than a power of two")
    input_cols = df.columns
    aliases = (f"_bits{index}" for index in count())
    by_weight: list[list[str]] = [[] for _ in range(len(vote_exprs).bit_length())]

    def project_exprs(
        df: DataFrame, exprs: list[list[str]]
    ) -> tuple[DataFrame, list[list[str]]]:
        aliased = [{next(aliases): expr for expr in level} for level in exprs]
        projections = (
            f"{expr} AS {alias}" for level in aliased for alias, expr in level.items()
        )
        return df.selectExpr(*input_cols, *projections), [
            list(level) for level in aliased
        ]

    for start in range(0, len(vote_exprs), _VOTES_PER_BATCH):
        by_weight[0] += vote_exprs[start : start + _VOTES_PER_BATCH]
        df, by_weight = project_exprs(df, by_weight)
        while any(len(level) >= 3 for level in by_weight):
            df, by_weight = project_exprs(df, _apply_adder_layer(by_weight))
        # A generator makes codegen start a new method. The JVM would not JIT-compile one huge method.
        df = df.selectExpr("inline(array(struct(*)))")
    return df.selectExpr(*input_cols, f"{by_weight[-1][0]} AS {output_col}")


def _apply_adder_layer(by_weight: list[list[str]]) -> list[list[str]]:
    """Apply one layer of carry-save adders to columns grouped by weight."""
    outputs = [level[len(level) // 3 * 3 :] for level in by_weight]
    for weight, level in enumerate(by_weight):
        for a, b, c in zip(level[0::3], level[1::3], level[2::3], strict=False):
            outputs[weight].append(f"{a} ^ {b} ^ {c}")
            outputs[weight + 1].append(f"({a} & {b}) | ({c} & ({a} | {b}))")
    return outputs
