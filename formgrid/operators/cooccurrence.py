"""Compute co-occurrence statistics for pairs of populated columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formgrid.keys import CODE_KEY
from formgrid.operators.cells import filled
from formgrid.storage.scratch import stage

_PAIR = ["source", "variable_a", "variable_b"]


def variable_cooccurrence(cells: DataFrame, block: int = 1024) -> DataFrame:
    """Return individual and joint code counts and Jaccard similarity per source and variable pair.

    The counts are the product of the code-by-variable matrix and its transpose. Codes with the
    same variables are aggregated into one weighted row, and each task multiplies its own rows,
    ``block`` at a time. This avoids enumerating the pairs for each code.
    """

    def count_partition_pairs(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, patterns in batch.groupby("source"):
                for start in range(0, len(patterns), block):
                    for pairs in count_block_pairs(
                        patterns.iloc[start : start + block]
                    ):
                        yield pairs.assign(source=source)

    def count_block_pairs(patterns: pd.DataFrame) -> Iterator[pd.DataFrame]:
        variables = patterns["variables"]
        names, col_indices = np.unique(
            np.concatenate(variables.to_numpy()), return_inverse=True
        )
        matrix = np.zeros((len(patterns), len(names)))
        matrix[np.repeat(np.arange(len(patterns)), variables.map(len)), col_indices] = 1
        weighted = matrix.T * patterns["count"].to_numpy()
        for start in range(0, len(names), block):
            upper = np.triu(weighted[start : start + block] @ matrix, start).astype(
                np.int64
            )
            a, b = np.nonzero(upper)
            yield pd.DataFrame(
                {
                    "variable_a": names[a + start],
                    "variable_b": names[b],
                    "n": upper[a, b],
                }
            )

    codes = filled(cells).groupBy(*CODE_KEY)
    codes = codes.agg(F.sort_array(F.collect_list("variable")).alias("variables"))
    partial_counts = (
        codes.groupBy("source", "variables")
        .count()
        .mapInPandas(
            count_partition_pairs,
            "variable_a string, variable_b string, n bigint, source string",
        )
    )
    counts = stage(
        partial_counts.groupBy(*_PAIR).agg(F.sum("n").alias("n_both")), "cooccurrence"
    )

    on_diagonal = F.col("variable_a") == F.col("variable_b")
    variable_counts = counts.where(on_diagonal).select("source", "variable_a", "n_both")
    jaccard = F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))
    return (
        counts.where(~on_diagonal)
        .join(
            variable_counts.toDF("source", "variable_a", "n_a"),
            ["source", "variable_a"],
        )
        .join(
            variable_counts.toDF("source", "variable_b", "n_b"),
            ["source", "variable_b"],
        )
        .select(*_PAIR, "n_a", "n_b", "n_both", jaccard.alias("jaccard"))
    )
