"""Principal component analysis (PCA) of daily currency returns."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewell.operators.history import daily_returns
from ratewell.settings import TARGET_CURRENCIES

# Components with a lower explained variance ratio are treated as floating-point noise.
_MIN_VARIANCE_RATIO = 1e-13


def return_factors(
    closes: DataFrame, codes: Sequence[str] = TARGET_CURRENCIES, n_components: int = 3
) -> DataFrame:
    """Compute the top principal components of daily returns, using only days with a return for all ``codes``.

    The covariance matrix is aggregated in Spark; only its eigendecomposition runs in Python. The result is
    empty unless there are more complete days than currencies.
    """
    return_columns = [
        F.max(F.when(F.col("currency_code") == code, F.col("log_return")))
        for code in codes
    ]
    pivoted = (
        daily_returns(closes.where(F.col("currency_code").isin(*codes)))
        .groupBy("date")
        .agg(
            *[column.alias(f"r{index}") for index, column in enumerate(return_columns)]
        )
        .dropna()
    )
    lower_triangle = np.tril_indices(len(codes))
    covariances = [
        F.covar_samp(f"r{row}", f"r{column}") for row, column in zip(*lower_triangle)
    ]
    moments = pivoted.agg(
        F.array(*covariances).alias("covariances"), F.count("*").alias("days")
    )

    def decompose(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for entries in (
            entries for batch in batches for entries in batch["covariances"]
        ):
            matrix = np.zeros((len(codes), len(codes)))
            matrix[lower_triangle] = entries
            eigenvalues, eigenvectors = np.linalg.eigh(matrix)
            for component in range(1, min(n_components, len(codes)) + 1):
                variance = eigenvalues[-component]
                vector = eigenvectors[:, -component]
                if variance > _MIN_VARIANCE_RATIO * matrix.trace():
                    yield pd.DataFrame(
                        {
                            "component": component,
                            "currency_code": list(codes),
                            "loading": vector
                            * np.sign(vector[np.abs(vector).argmax()]),
                            "variance_share": variance / matrix.trace(),
                        }
                    )

    schema = (
        "component int, currency_code string, loading double, variance_share double"
    )
    return moments.where(F.col("days") > len(codes)).mapInPandas(decompose, schema)
