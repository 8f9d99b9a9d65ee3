"""SQL fragments for stating results in DuckDB's dialect."""

from __future__ import annotations


def eth_sql(wei: str) -> str:
    """Exact DECIMAL(38,18) ether of a wei expression, built from integer quotient and remainder."""
    x = f"CAST(({wei}) AS HUGEINT)"
    return (
        f"CAST(CASE WHEN {x} < 0 THEN '-' ELSE '' END"
        f" || CAST(abs({x}) // 1000000000000000000 AS VARCHAR) || '.'"
        f" || lpad(CAST(abs({x}) % 1000000000000000000 AS VARCHAR), 18, '0') AS DECIMAL(38,18))"
    )


MONTH = "strftime(make_timestamp(block_timestamp * 1000000), '%Y-%m')"
DAY = "CAST(make_timestamp(block_timestamp * 1000000) AS DATE)"
TIME = "make_timestamp(block_timestamp * 1000000)"


def determinant_sql(matrix: list[list[str]]) -> str:
    """A determinant as SQL arithmetic, expanded along the first row."""
    if len(matrix) == 1:
        return matrix[0][0]
    terms = []
    for j, head in enumerate(matrix[0]):
        minor = [row[:j] + row[j + 1 :] for row in matrix[1:]]
        terms.append(f"{'+' if j % 2 == 0 else '-'} ({head}) * {determinant_sql(minor)}")
    return "(" + " ".join(terms) + ")"


def least_squares_sql(train: str, test: str, label: str, features: list[str], key: str) -> str:
    """Test rows (key, label, prediction) of a least-squares fit with an intercept, by Cramer's rule.

    The normal equations use population covariances of the training rows;
    each coefficient is a ratio of determinants.
    """
    k = len(features)
    cov = [[f"c_{i}_{j}" for j in range(k)] for i in range(k)]
    covs = [f"covar_pop({features[min(i, j)]}, {features[max(i, j)]}) AS c_{i}_{j}" for i in range(k) for j in range(k)]
    ys = [f"covar_pop({f}, {label}) AS y_{i}" for i, f in enumerate(features)]
    means = [f"avg({f}) AS m_{i}" for i, f in enumerate(features)] + [f"avg({label}) AS m_y"]
    det = determinant_sql(cov)
    betas = []
    for i in range(k):
        replaced = [[f"y_{r}" if c == i else cov[r][c] for c in range(k)] for r in range(k)]
        betas.append(f"{determinant_sql(replaced)} / {det}")
    coef = ", ".join(f"{b} AS b_{i}" for i, b in enumerate(betas))
    intercept = "m_y - (" + " + ".join(f"({b}) * m_{i}" for i, b in enumerate(betas)) + ")"
    fitted = " + ".join(f"c.b_{i} * t.{f}" for i, f in enumerate(features))
    return f"""
WITH train AS ({train}), test AS ({test}),
s AS (SELECT {", ".join(covs + ys + means)} FROM train),
c AS (SELECT {coef}, {intercept} AS b0 FROM s)
SELECT t.{key}, t.{label}, c.b0 + {fitted} AS prediction FROM test t, c
"""
