"""Distribution and association jobs.

Distributions (histograms, densities, quantiles) read the zero-filled but
unfiltered records; association tests read the cleaned records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.columns import CHI_SQUARE_COLUMNS, TAU_COLUMNS
from tarmac.operators import cleaning, stats
from tarmac.operators.ordering import order_small
from tarmac.plans.records import CLEANED_FLIGHTS_SQL
from tarmac.sources.tables import read_flights

DELAY_COLUMNS = ("DepDelay", "ArrDelay")


def _stacked_delays_sql() -> str:
    return (
        "SELECT 'DepDelay' AS col_name, coalesce(DepDelay, 0) AS v FROM flights "
        "UNION ALL SELECT 'ArrDelay', coalesce(ArrDelay, 0) FROM flights"
    )


# Equal-width bins of the zero-filled delays, empty bins included.
DELAY_HISTOGRAM_SQL = f"""
WITH v AS ({_stacked_delays_sql()}),
s AS (
  SELECT col_name, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 29.0 AS w FROM v GROUP BY col_name
),
p AS (
  SELECT col_name, lo, hi, w,
         CASE WHEN w = 0 THEN lo ELSE w / 2 + floor((lo - w / 2) / w) * w END AS o FROM s
),
b AS (
  SELECT p.col_name,
         CAST(CASE WHEN w = 0 THEN 0 ELSE greatest(ceil((v - o) / w) - 1, 0) END AS INTEGER) AS bin
  FROM v JOIN p USING (col_name)
),
lim AS (
  SELECT col_name, CASE WHEN w = 0 THEN 0 ELSE greatest(ceil((hi - o) / w) - 1, 0) END AS last FROM p
),
grid AS (
  SELECT col_name, CAST(unnest(range(0, CAST(last AS BIGINT) + 1)) AS INTEGER) AS bin FROM lim
),
c AS (SELECT col_name, bin, count(*) AS n FROM b GROUP BY col_name, bin)
SELECT g.col_name, g.bin,
       CASE WHEN p.w = 0 THEN p.o ELSE p.o + g.bin * p.w END AS lo,
       CASE WHEN p.w = 0 THEN p.o ELSE p.o + g.bin * p.w END + p.w AS hi,
       coalesce(c.n, 0) AS n
FROM grid g JOIN p USING (col_name) LEFT JOIN c USING (col_name, bin)
ORDER BY g.col_name, g.bin
"""

# Goodman-Kruskal tau for every ordered pair of the seven columns, on cleaned rows.
def _tau_sql() -> str:
    cols = list(TAU_COLUMNS)
    stacked = " UNION ALL ".join(
        f"SELECT '{a}' AS x, '{b}' AS y, CAST({a} AS BIGINT) AS xv, CAST({b} AS BIGINT) AS yv FROM cleaned"
        for a in cols for b in cols
    )
    return f"""
WITH cleaned AS ({CLEANED_FLIGHTS_SQL}),
pairs AS ({stacked}),
cells AS (SELECT x, y, xv, yv, count(*)::DOUBLE AS o FROM pairs GROUP BY ALL),
r AS (SELECT x, y, xv, sum(o) AS r FROM cells GROUP BY ALL),
c AS (SELECT x, y, yv, sum(o) AS c FROM cells GROUP BY ALL),
n AS (SELECT x, y, sum(o) AS n FROM cells GROUP BY ALL),
a AS (
  SELECT cells.x, cells.y, sum(o * o / r.r) AS a FROM cells
  JOIN r ON cells.x = r.x AND cells.y = r.y AND cells.xv IS NOT DISTINCT FROM r.xv
  GROUP BY ALL
),
b AS (SELECT c.x, c.y, sum((c.c / n.n) * (c.c / n.n)) AS b, count(*) AS y_levels
      FROM c JOIN n USING (x, y) GROUP BY ALL),
xl AS (SELECT x, y, count(*) AS x_levels FROM r GROUP BY ALL)
SELECT a.x, a.y,
       CASE WHEN b.y_levels > 1 THEN (a.a / n.n - b.b) / (1 - b.b) END AS tau,
       xl.x_levels
FROM a JOIN b USING (x, y) JOIN n USING (x, y) JOIN xl USING (x, y)
"""


GK_TAU_SQL = _tau_sql()


def run_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty equal-width bins of both delays over the zero-filled records."""
    filled = read_flights(spark, folder).select(
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in DELAY_COLUMNS]
    )
    return stats.histogram(filled, DELAY_COLUMNS, 30)


def run_kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Gaussian density of the log delays of late flights on a 512-point grid."""
    return stats.kernel_density(read_flights(spark, folder), DELAY_COLUMNS)


def run_kernel_density_binned(spark: SparkSession, folder: str) -> DataFrame:
    """The log-delay density by linear binning, for inputs too large for the exact sum."""
    return stats.kernel_density_binned(read_flights(spark, folder), DELAY_COLUMNS)


def run_delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of both delays from mergeable sketches."""
    return stats.approx_quantiles(read_flights(spark, folder), DELAY_COLUMNS)


def run_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square tests of arrival delay against six columns on the cleaned records."""
    cleaned = cleaning.clean_records(read_flights(spark, folder))
    return stats.chi_square(cleaned, CHI_SQUARE_COLUMNS, "ArrDelay")


def run_gk_tau_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Goodman-Kruskal tau for every ordered pair of the seven columns on the cleaned records."""
    cleaned = cleaning.clean_records(read_flights(spark, folder))
    return stats.gk_tau_matrix(cleaned, TAU_COLUMNS)


def run_association_report(spark: SparkSession, folder: str) -> DataFrame:
    """How columns go together on the cleaned records: one row for each ordered pair (x, y).

    tau says how well x predicts y, for all pairs of the seven tau columns;
    statistic, dof and p_value are those of the six chi-square tests against
    ArrDelay. What was not measured for a pair is NULL.
    """
    cleaned = cleaning.clean_records(read_flights(spark, folder))
    chi, tau = stats.association_tests(cleaned, CHI_SQUARE_COLUMNS, "ArrDelay", TAU_COLUMNS)
    tests = chi.select(F.col("col_name").alias("x"), F.lit("ArrDelay").alias("y"), "statistic", "dof", "p_value")
    return order_small(tau.select("x", "y", "tau").join(tests, ["x", "y"], "full"), "x", "y")


def run_delay_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Binned counts of both delays and densities of their logs, as one long table
    (kind, col_name, i, x, hi, value), both from one table of value frequencies."""
    freq = stats.value_frequencies(read_flights(spark, folder), DELAY_COLUMNS)
    hist = stats.histogram_of_frequencies(freq, DELAY_COLUMNS, 30).select(
        F.lit("histogram").alias("kind"), "col_name", F.col("bin").alias("i"),
        F.col("lo").alias("x"), "hi", F.col("n").cast("double").alias("value"),
    )
    dens = stats.kernel_density_of_frequencies(freq).select(
        F.lit("log_density").alias("kind"), "col_name", "i", "x",
        F.lit(None).cast("double").alias("hi"), F.col("density").alias("value"),
    )
    return hist.unionByName(dens)
