"""Distributions and association measures as distributed aggregations.

Every statistic is reduced on the executors to small tables (value
frequencies, contingency cells, margins) before anything else happens; only
per-column scalars (min, max, counts, bandwidths) reach the driver. Cells stay
sparse: no pivot or crosstab materialises a dense table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.columns import CHI_SQUARE_COLUMNS, CHI_SQUARE_TARGET, TAU_COLUMNS
from tarmac.operators.ordering import order_small
from tarmac.sources.tables import spread
from tarmac.workspace import work_root

GRID_POINTS = 512
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _stack(df: DataFrame, cols: Sequence[str], value: str = "v", extra: Sequence[Column] = ()) -> DataFrame:
    """Unpivot ``cols`` into (col_name, value) rows, one output row per column."""
    items = F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(c).alias(value)) for c in cols])
    return df.select(*extra, F.inline(items))


def _case_by_column(values: dict[str, float | int], default=None) -> Column:
    """A per-column literal chosen by ``col_name``."""
    expr = F.lit(default)
    for name, v in values.items():
        expr = F.when(F.col("col_name") == name, F.lit(v)).otherwise(expr)
    return expr


def _materialize(cells: DataFrame) -> DataFrame:
    """Write a contingency table once to the shared checkpoint folder.

    Margins, totals and joins all read the cells; materializing them means the
    input is scanned and aggregated once, and the lineage ends there. Cells are
    bounded by the product of the columns' distinct values, not by row count.
    """
    work_root(cells.sparkSession)
    return cells.checkpoint(eager=True)


def value_frequencies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(col_name, v, cnt) of each column's values, NULL as 0, written once so that several statistics share one scan."""
    stacked = _stack(df, cols).select("col_name", F.coalesce(F.col("v"), F.lit(0)).alias("v"))
    return _materialize(stacked.groupBy("col_name", "v").agg(F.count("*").alias("cnt")))


# ---------------------------------------------------------------- histogram

def histogram(df: DataFrame, cols: Sequence[str] = ("DepDelay", "ArrDelay"), bins: int = 30) -> DataFrame:
    """Equal-width bin counts, bins centred on multiples of the width and closed
    on the right; empty bins are reported with n = 0.

    With w = (max - min)/(bins - 1) and first edge o = w/2 + floor((min - w/2)/w)*w,
    value v falls in bin greatest(ceil((v - o)/w) - 1, 0). A constant column
    gives one bin with lo = hi = its value. NULL values are not counted.
    """
    return histogram_of_frequencies(_stack(df, cols).withColumn("cnt", F.lit(1)), cols, bins)


def histogram_of_frequencies(freq: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """``histogram`` of (col_name, v, cnt) rows."""
    spark = freq.sparkSession
    limits = {r["col_name"]: r for r in freq.groupBy("col_name").agg(F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
    width: dict[str, float] = {}
    origin: dict[str, float] = {}
    n_bins: dict[str, int] = {}
    for c in cols:
        lo, hi = (limits[c]["lo"], limits[c]["hi"]) if c in limits else (None, None)
        if lo is None:
            continue
        if lo == hi:
            width[c], origin[c], n_bins[c] = 0.0, float(lo), 1
            continue
        w = (hi - lo) / (bins - 1)
        o = w / 2 + math.floor((lo - w / 2) / w) * w
        width[c], origin[c] = w, o
        n_bins[c] = max(math.ceil((hi - o) / w) - 1, 0) + 1
    present = [c for c in cols if c in width]
    if not present:
        return spark.createDataFrame([], "col_name string, bin int, lo double, hi double, n bigint")

    w_col, o_col = _case_by_column(width), _case_by_column(origin)
    bin_expr = F.when(
        w_col == 0, F.lit(0)
    ).otherwise(F.greatest(F.ceil((F.col("v") - o_col) / w_col) - 1, F.lit(0))).cast("int")
    binned = freq.filter(F.col("col_name").isin(present) & F.col("v").isNotNull()).select("col_name", bin_expr.alias("bin"), "cnt")
    counts = binned.groupBy("col_name", "bin").agg(F.sum("cnt").alias("count"))

    # Every bin from 0 to the last, so empty bins appear with a zero count.
    scaffold = spark.createDataFrame(
        [(c, b) for c in present for b in range(n_bins[c])], "col_name string, bin int"
    )
    full = scaffold.join(counts, ["col_name", "bin"], "left")
    lo_expr = F.when(w_col == 0, o_col).otherwise(o_col + F.col("bin") * w_col)
    return order_small(full.select(
        "col_name", "bin",
        lo_expr.alias("lo"),
        (lo_expr + w_col).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n"),
    ), "col_name", "bin")


# ------------------------------------------------------------ kernel density

def _log_delays(freq: DataFrame) -> DataFrame:
    """(col_name, x, cnt) for x = ln(delay) over delays > 0."""
    return freq.filter(F.col("v") > 0).select("col_name", F.log(F.col("v").cast("double")).alias("x"), "cnt")


def _bandwidths(freq: DataFrame) -> dict[str, dict[str, float]]:
    """Silverman's rule per column from value frequencies: 0.9*min(s, IQR/1.34)*n^(-1/5)."""
    rows = freq.groupBy("col_name").agg(
        F.sum("cnt").alias("n"),
        (F.sum(F.col("x") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
        F.min("x").alias("lo"),
        F.max("x").alias("hi"),
        F.percentile(F.col("x"), F.array(F.lit(0.25), F.lit(0.75)), F.col("cnt")).alias("q"),
    ).collect()
    means = {r["col_name"]: r["mean"] for r in rows}
    # Second pass for the variance, centred on the mean for accuracy.
    centred = freq.select(
        "col_name", (F.col("cnt") * (F.col("x") - _case_by_column(means)) ** 2).alias("ss")
    ).groupBy("col_name").agg(F.sum("ss").alias("ss")).collect()
    ss = {r["col_name"]: r["ss"] for r in centred}
    out: dict[str, dict[str, float]] = {}
    for r in rows:
        n = int(r["n"])
        if n < 2:
            continue
        # Rounding of the mean leaves a tiny deviation between equal values.
        s = 0.0 if r["lo"] == r["hi"] else math.sqrt(ss[r["col_name"]] / (n - 1))
        iqr = r["q"][1] - r["q"][0]
        spread = min(s, iqr / 1.34)
        if spread == 0:
            spread = s
        if spread == 0:
            spread = abs(r["lo"])
        if spread == 0:
            spread = 1.0
        out[r["col_name"]] = {
            "n": n, "h": 0.9 * spread * n ** (-0.2), "lo": r["lo"], "hi": r["hi"],
        }
    return out


def _density_on_grid(points: DataFrame, params: dict[str, dict[str, float]], grid: int) -> DataFrame:
    """Sum weighted Gaussian kernels of (col_name, x, cnt) points on each column's grid."""
    h = _case_by_column({c: p["h"] for c, p in params.items()})
    n = _case_by_column({c: float(p["n"]) for c, p in params.items()})
    lo = _case_by_column({c: p["lo"] for c, p in params.items()})
    step = _case_by_column({c: (p["hi"] - p["lo"]) / (grid - 1) for c, p in params.items()})
    g = lo + F.col("i") * step
    z = (g - F.col("x")) / h
    phi = F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    contrib = (
        points.filter(F.col("col_name").isin(*params.keys()))
        .select("col_name", "x", "cnt", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("i"))
        .select("col_name", "i", (F.col("cnt") * phi).alias("k"))
    )
    density = contrib.groupBy("col_name", "i").agg(F.sum("k").alias("k")).select(
        "col_name", F.col("i").cast("int").alias("i"), g.alias("x"),
        (F.col("k") / (n * h)).alias("density"),
    )
    return order_small(density, "col_name", "i")


def kernel_density(df: DataFrame, cols: Sequence[str] = ("DepDelay", "ArrDelay"), grid: int = GRID_POINTS) -> DataFrame:
    """Exact Gaussian kernel density of the log of positive delays on an evenly
    spaced grid from min to max.

    Kernels are summed over distinct values weighted by their frequency, so the
    work is (distinct values) x (grid points), independent of the row count.
    """
    return kernel_density_of_frequencies(value_frequencies(df, cols), grid)


def kernel_density_of_frequencies(freq: DataFrame, grid: int = GRID_POINTS) -> DataFrame:
    """``kernel_density`` of (col_name, v, cnt) rows."""
    freq = _log_delays(freq)
    params = _bandwidths(freq)
    if not params:
        return freq.sparkSession.createDataFrame([], "col_name string, i int, x double, density double")
    return _density_on_grid(freq, params, grid)


def kernel_density_binned(
    df: DataFrame, cols: Sequence[str] = ("DepDelay", "ArrDelay"), grid: int = GRID_POINTS,
    points_per_bandwidth: int = 10,
) -> DataFrame:
    """Approximate kernel density for very large inputs by linear binning.

    Each value's weight is split between the two nearest points of a fine mesh
    with spacing at most h / ``points_per_bandwidth``; kernels are then summed
    over mesh points. The relative error is about (spacing/h)^2 / 8, which is
    about 0.1% at the default, and densities stay non-negative. The mesh size
    depends on the spread of the data over the bandwidth, not on the row count.
    """
    freq = _log_delays(value_frequencies(df, cols))
    params = _bandwidths(freq)
    if not params:
        return df.sparkSession.createDataFrame([], "col_name string, i int, x double, density double")
    mesh = {
        c: max(int(math.ceil((p["hi"] - p["lo"]) * points_per_bandwidth / p["h"])), 1)
        for c, p in params.items()
    }
    lo = _case_by_column({c: p["lo"] for c, p in params.items()})
    delta = _case_by_column({c: max((p["hi"] - p["lo"]) / mesh[c], 1e-300) for c, p in params.items()})
    y = (F.col("x") - lo) / delta
    j = F.floor(y)
    frac = y - j
    split = freq.filter(F.col("col_name").isin(*params.keys())).select(
        "col_name", j.alias("j"), frac.alias("f"), "cnt"
    ).select(
        "col_name",
        F.inline(F.array(
            F.struct(F.col("j").alias("j"), (F.col("cnt") * (1 - F.col("f"))).alias("w")),
            F.struct((F.col("j") + 1).alias("j"), (F.col("cnt") * F.col("f")).alias("w")),
        )),
    )
    binned = split.groupBy("col_name", "j").agg(F.sum("w").alias("cnt")).filter(F.col("cnt") > 0)
    points = binned.select("col_name", (lo + F.col("j") * delta).alias("x"), "cnt")
    return _density_on_grid(points, params, grid)


# ---------------------------------------------------------------- chi-square

def upper_gamma_q(a: Column, x: Column) -> Column:
    """Regularised upper incomplete gamma Q(a, x), evaluated on the JVM."""
    return F.call_function(
        "reflect", F.lit("org.apache.commons.math3.special.Gamma"), F.lit("regularizedGammaQ"),
        a.cast("double"), x.cast("double"),
    ).cast("double")


def _level_type(df: DataFrame, cols: Sequence[str]) -> str:
    """Levels are compared as integers when every column is integral, else as text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return "long" if all(isinstance(types[c], _INTEGRAL) for c in cols) else "string"


def pair_cells(df: DataFrame, pairs: Sequence[tuple[str, str | None]]) -> DataFrame:
    """Sparse contingency cells (p, uv, wv, o) of several column pairs from one scan.

    Pair ``p`` is ``pairs[p]`` = (u, w): uv is the value of u, wv that of w, and
    o the number of rows with both. A pair (u, None) gives the value counts of
    u alone (wv is NULL). NULL is a level of its own. Each row is emitted once
    per pair and partial aggregation collapses these to cells before the
    shuffle; the cells are written once, so every later step reads them and
    not the input.
    """
    used = sorted({c for pair in pairs for c in pair if c is not None})
    level = _level_type(df, used)
    items = F.array(*[
        F.struct(
            F.lit(n).alias("p"),
            F.col(u).cast(level).alias("uv"),
            (F.col(w).cast(level) if w is not None else F.lit(None).cast(level)).alias("wv"),
        )
        for n, (u, w) in enumerate(pairs)
    ])
    return _materialize(spread(df).select(F.inline(items)).groupBy("p", "uv", "wv").agg(
        F.count(F.lit(1)).cast("double").alias("o")
    ))


def _chi_pairs(cols: Sequence[str], target: str) -> list[tuple[str, str | None]]:
    return [(c, target) for c in cols]


def _tau_pairs(cols: Sequence[str]) -> list[tuple[str, str | None]]:
    """Each unordered pair once, then each column alone for its value counts."""
    k = len(cols)
    return [(cols[i], cols[j]) for i in range(k) for j in range(i + 1, k)] + [(c, None) for c in cols]


def chi_square(
    df: DataFrame, cols: Sequence[str] = CHI_SQUARE_COLUMNS, target: str = CHI_SQUARE_TARGET,
    correct: bool = True,
) -> DataFrame:
    """Pearson chi-square tests of independence between ``target`` and each column.

    Every distinct value is a category and rows with a NULL on either side are
    left out. From sparse cells O with row totals R, column totals C and total
    N: statistic = N * (sum O^2/(R*C) - 1) and dof = (rows - 1)(cols - 1). A 2x2
    table uses Yates' correction when ``correct``. The p value is
    Q(dof/2, statistic/2). Fewer than two levels on a side gives NULLs.
    """
    pairs = _chi_pairs(cols, target)
    cells = pair_cells(df, pairs)
    return chi_square_from_cells(cells, {c: (n, False) for n, (c, _) in enumerate(pairs)}, cols, correct)


def chi_square_from_cells(
    cells: DataFrame, pair_of: dict[str, tuple[int, bool]], cols: Sequence[str], correct: bool = True,
) -> DataFrame:
    """Chi-square tests from ``pair_cells`` output.

    ``pair_of`` maps each tested column to its pair id and whether the pair
    holds the target first (then uv and wv swap roles).
    """
    spark = cells.sparkSession
    ids = spark.createDataFrame(
        [(n, c, swapped) for c, (n, swapped) in pair_of.items()], "p int, col_name string, swapped boolean"
    )
    cells = cells.join(F.broadcast(ids), "p").select(
        "col_name",
        F.when(F.col("swapped"), F.col("wv")).otherwise(F.col("uv")).alias("x"),
        F.when(F.col("swapped"), F.col("uv")).otherwise(F.col("wv")).alias("y"),
        "o",
    ).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    rows_tot = cells.groupBy("col_name", "x").agg(F.sum("o").alias("r"))
    cols_tot = cells.groupBy("col_name", "y").agg(F.sum("o").alias("c"))
    x_side = rows_tot.groupBy("col_name").agg(
        F.count(F.lit(1)).alias("kx"), F.sum("r").alias("n"), F.min("x").alias("x1"),
        F.min_by("r", "x").alias("r1"),
    )
    y_side = cols_tot.groupBy("col_name").agg(
        F.count(F.lit(1)).alias("ky"), F.min("y").alias("y1"),
        F.min_by("c", "y").alias("c1"),
    )
    joined = cells.join(rows_tot, ["col_name", "x"]).join(cols_tot, ["col_name", "y"])
    sums = joined.groupBy("col_name").agg(
        F.sum(F.col("o") * F.col("o") / (F.col("r") * F.col("c"))).alias("s"),
    )
    o11 = (
        cells.join(x_side.select("col_name", "x1"), "col_name")
        .join(y_side.select("col_name", "y1"), "col_name")
        .filter((F.col("x") == F.col("x1")) & (F.col("y") == F.col("y1")))
        .select("col_name", F.col("o").alias("o11"))
    )
    stat = (
        x_side.join(y_side, "col_name").join(sums, "col_name").join(o11, "col_name", "left")
    )
    n = F.col("n")
    plain = n * (F.col("s") - 1)
    e11 = F.col("r1") * F.col("c1") / n
    dev = F.greatest(F.abs(F.coalesce(F.col("o11"), F.lit(0.0)) - e11) - 0.5, F.lit(0.0))
    # In a 2x2 table every |O - E| is the same, and sum 1/E = N^3 / (R1 R2 C1 C2).
    margins_product = F.col("r1") * (n - F.col("r1")) * F.col("c1") * (n - F.col("c1"))
    yates = dev * dev * n * n * n / margins_product
    two_by_two = (F.col("kx") == 2) & (F.col("ky") == 2)
    statistic = F.when(two_by_two & F.lit(correct), yates).otherwise(plain)
    valid = (F.col("kx") >= 2) & (F.col("ky") >= 2)
    dof = (F.col("kx") - 1) * (F.col("ky") - 1)
    result = stat.select(
        "col_name",
        F.when(valid, statistic).alias("statistic"),
        F.when(valid, dof).cast("long").alias("dof"),
    ).withColumn(
        "p_value",
        F.when(F.col("dof").isNotNull(), upper_gamma_q(F.col("dof") / 2, F.greatest(F.col("statistic"), F.lit(0.0)) / 2)),
    )
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "col_name string, _pos int")
    return order_small(names.join(result, "col_name", "left"), "_pos").drop("_pos")


# ------------------------------------------------------ Goodman-Kruskal tau

def gk_tau_matrix(df: DataFrame, cols: Sequence[str] = TAU_COLUMNS) -> DataFrame:
    """Goodman-Kruskal tau(x -> y) for every ordered pair of ``cols``.

    With cells O of the (x, y) table, x totals R, y totals C and total N:
    A = sum O^2/(N*R), B = sum (C/N)^2 and tau = (A - B)/(1 - B); NULL when y
    has one level. NULL is a level of its own.

    One scan emits each row once per unordered pair (tagged by a small integer
    id) and once per column for the diagonal; partial aggregation collapses
    these to cells before the shuffle. Margins and totals come from the cells,
    and each unordered pair serves both directions.
    """
    cols = list(cols)
    return gk_tau_from_cells(pair_cells(df, _tau_pairs(cols)), cols)


def gk_tau_from_cells(cells: DataFrame, cols: Sequence[str], first_id: int = 0) -> DataFrame:
    """The tau matrix from ``pair_cells`` output whose pairs ``first_id``
    onwards are ``_tau_pairs(cols)``; cells of other pairs are ignored."""
    cols = list(cols)
    pairs = _tau_pairs(cols)
    spark = cells.sparkSession
    pair_names = spark.createDataFrame(
        [(first_id + n, u, w) for n, (u, w) in enumerate(pairs) if w is not None], "p int, u string, w string"
    )
    # Diagonal entries (x, x) carry the value counts of each column.
    diag_names = spark.createDataFrame(
        [(first_id + n, u) for n, (u, w) in enumerate(pairs) if w is None], "p int, col_name string"
    )
    margins = cells.join(F.broadcast(diag_names), "p").select(
        "col_name", F.col("uv").alias("v"), F.col("o").alias("m")
    )
    total = margins.groupBy("col_name").agg(
        F.sum("m").alias("n"), F.count(F.lit(1)).alias("levels"),
        F.sum(F.col("m") * F.col("m")).alias("m2"),
    )
    mu = margins.select(F.col("col_name").alias("mu_col"), F.col("v").alias("mu_v"), F.col("m").alias("ru"))
    mw = margins.select(F.col("col_name").alias("mw_col"), F.col("v").alias("mw_v"), F.col("m").alias("rw"))
    named = cells.join(F.broadcast(pair_names), "p")
    # Null-safe joins: NULL is a level.
    j = (
        named.join(mu, (F.col("u") == F.col("mu_col")) & F.col("uv").eqNullSafe(F.col("mu_v")))
        .join(mw, (F.col("w") == F.col("mw_col")) & F.col("wv").eqNullSafe(F.col("mw_v")))
    )
    a_sums = j.groupBy("u", "w").agg(
        F.sum(F.col("o") * F.col("o") / F.col("ru")).alias("a_uw"),
        F.sum(F.col("o") * F.col("o") / F.col("rw")).alias("a_wu"),
    )
    # Both directions of each pair come out of one pass over the sums.
    directed = a_sums.select(F.inline(F.array(
        F.struct(F.col("u").alias("x"), F.col("w").alias("y"), F.col("a_uw").alias("a")),
        F.struct(F.col("w").alias("x"), F.col("u").alias("y"), F.col("a_wu").alias("a")),
    )))
    # Diagonal: every cell of (x, x) lies on the diagonal, so sum O^2/R = N.
    diag = total.select(F.col("col_name").alias("x"), F.col("col_name").alias("y"), F.col("n").alias("a"))
    tx = total.select(F.col("col_name").alias("x"), F.col("levels").alias("x_levels"))
    ty = total.select(F.col("col_name").alias("y"), F.col("n"), (F.col("m2") / (F.col("n") * F.col("n"))).alias("b"),
                      F.col("levels").alias("y_levels"))
    joined = directed.unionByName(diag).join(ty, "y").join(tx, "x")
    a = F.col("a") / F.col("n")
    tau = F.when(F.col("y_levels") > 1, (a - F.col("b")) / (1 - F.col("b")))
    values = joined.select("x", "y", tau.alias("tau"), F.col("x_levels").cast("long").alias("x_levels"))
    # Every ordered pair appears, also when the input has no rows.
    grid = spark.createDataFrame(
        [(a, b, i, j) for i, a in enumerate(cols) for j, b in enumerate(cols)],
        "x string, y string, _px int, _py int",
    )
    full = grid.join(values, ["x", "y"], "left").select(
        "x", "y", "tau", F.coalesce(F.col("x_levels"), F.lit(0).cast("long")).alias("x_levels"), "_px", "_py"
    )
    return order_small(full, "_px", "_py").drop("_px", "_py")


def association_tests(
    df: DataFrame, chi_cols: Sequence[str] = CHI_SQUARE_COLUMNS, target: str = CHI_SQUARE_TARGET,
    tau_cols: Sequence[str] = TAU_COLUMNS, correct: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """The chi-square tests and the tau matrix from one scan of ``df``.

    One cells table holds every tau pair plus the chi-square pairs that the
    tau pairs do not already contain; a chi-square test whose pair is a tau
    pair reads those cells (without their NULL levels). Returns (chi, tau).
    """
    tau_cols = list(tau_cols)
    pairs = _tau_pairs(tau_cols)
    position = {pair: n for n, pair in enumerate(pairs)}
    pair_of: dict[str, tuple[int, bool]] = {}
    for c in chi_cols:
        if (c, target) in position:
            pair_of[c] = (position[(c, target)], False)
        elif (target, c) in position:
            pair_of[c] = (position[(target, c)], True)
        else:
            pair_of[c] = (len(pairs), False)
            pairs.append((c, target))
    cells = pair_cells(df, pairs)
    chi = chi_square_from_cells(cells, pair_of, chi_cols, correct)
    return chi, gk_tau_from_cells(cells, tau_cols)


# ----------------------------------------------------------------- quantiles

QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_quantiles(
    df: DataFrame, cols: Sequence[str] = ("DepDelay", "ArrDelay"),
    probs: Sequence[float] = QUANTILE_PROBS, accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles from a mergeable sketch (rank error about n/accuracy).

    Each returned value is one of the column's values; NULLs are ignored.
    """
    stacked = _stack(df, cols).filter(F.col("v").isNotNull())
    sketch = stacked.groupBy("col_name").agg(
        F.percentile_approx("v", [float(p) for p in probs], accuracy).alias("qs")
    )
    names = df.sparkSession.createDataFrame(
        [(c, i, float(p), k) for i, c in enumerate(cols) for k, p in enumerate(probs)],
        "col_name string, _c int, p double, _k int",
    )
    quantiles = names.join(sketch, "col_name", "left").select(
        "col_name", "p", F.col("qs")[F.col("_k")].cast("int").alias("q"), "_c", "_k"
    )
    return order_small(quantiles, "_c", "_k").drop("_c", "_k")
