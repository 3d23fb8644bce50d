"""Population stability (PSI) of features between a baseline and a current frame.

Both frames are unpivoted to long form (feature, value) and reduced to counts
per distinct value, which map-side aggregation shrinks to the size of each
feature's value domain (features are counts, days or rounded ratios).  The
baseline deciles are exact: each quantile position q * (n - 1) is located in
the cumulative counts of the sorted distinct values and interpolated
linearly, as numpy's default does.  Values are then binned against the
deciles with array functions, so no raw value ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.session import checkpoint_dir

EPS = 1e-6
QUANTILES = [i / 10 for i in range(11)]


def long_values(df: DataFrame, features: list[str]) -> DataFrame:
    """(side, feature, value) rows with booleans and decimals as doubles; NULLs dropped."""
    cols = [F.col(f).cast("int").cast("double").alias(f) if dict(df.dtypes)[f] == "boolean"
            else F.col(f).cast("double").alias(f) for f in features]
    long = df.select("side", *cols).unpivot("side", features, "feature", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def decile_edges(base_counts: DataFrame) -> DataFrame:
    """Distinct interpolated baseline deciles per feature, as a sorted array.

    The cumulative window runs over one feature's distinct values, whose
    number is bounded by the feature's rounding, not by the row count.
    """
    w = Window.partitionBy("feature").orderBy("value")
    cum = base_counts.withColumn("_hi", F.sum("cnt").over(w)) \
        .withColumn("_lo", F.col("_hi") - F.col("cnt"))
    n = base_counts.groupBy("feature").agg(F.sum("cnt").alias("n"))
    qs = n.select("feature", "n", F.explode(F.array(*[F.lit(q) for q in QUANTILES])).alias("q")) \
        .withColumn("pos", F.col("q") * (F.col("n") - 1)) \
        .withColumn("r_lo", F.floor("pos")).withColumn("r_hi", F.ceil("pos"))

    def value_at(rank_col: str, name: str) -> DataFrame:
        c = cum.select(F.col("feature").alias("_f"), F.col("value").alias(name), "_lo", "_hi")
        return qs.join(c, (qs["feature"] == c["_f"]) & (c["_lo"] <= qs[rank_col])
                       & (qs[rank_col] < c["_hi"])).select("feature", "q", "pos", "r_lo", name)

    lo = value_at("r_lo", "v_lo")
    hi = value_at("r_hi", "v_hi").select("feature", "q", "v_hi")
    e = lo.join(hi, ["feature", "q"]).withColumn(
        "edge", F.col("v_lo") + (F.col("pos") - F.col("r_lo")) * (F.col("v_hi") - F.col("v_lo")))
    return e.groupBy("feature").agg(F.array_sort(F.array_distinct(F.collect_list("edge")))
                                   .alias("edges"))


def binned(counts: DataFrame, edges: DataFrame, open_ended: bool = False) -> DataFrame:
    """Counts per (feature, bin) for values inside [first edge, last edge].

    With ``open_ended`` the first and last bins also take the values below and
    above the baseline's range instead of dropping them.
    """
    j = counts.join(edges, "feature")
    last = F.element_at("edges", -1)
    n_edges = F.size("edges")
    idx = F.size(F.filter("edges", lambda e: e <= F.col("value"))) - 1
    b = F.when(F.col("value") >= last, n_edges - 2).otherwise(F.greatest(idx, F.lit(0)))
    inside = (F.col("value") >= F.element_at("edges", 1)) & (F.col("value") <= last)
    keep = (n_edges >= 2) if open_ended else (inside & (n_edges >= 2))
    return (j.where(keep).groupBy("feature", b.alias("bin"))
            .agg(F.sum("cnt").alias("cnt")))


def side_counts(sided: DataFrame, features: list[str]) -> DataFrame:
    """Counts per (side, feature, value), checkpointed.

    The result is small (bounded by the value domains) and is read several
    times by the decile and binning steps; checkpointing it to the shared
    checkpoint folder keeps those plans short and survives executor loss.
    """
    counts = long_values(sided, features).groupBy("side", "feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    checkpoint_dir(counts.sparkSession)
    return counts.checkpoint()


def psi_table(baseline: DataFrame, current: DataFrame, features: list[str],
              min_rows: int = 10, alert: float = 0.20, warning: float = 0.10,
              open_ended: bool = False) -> DataFrame:
    """``psi_of_sides`` of two separate frames, such as a model's training rows and
    the day's scored population."""
    sided = baseline.select(*features, F.lit("b").alias("side")).unionByName(
        current.select(*features, F.lit("c").alias("side")))
    return psi_of_sides(sided, features, min_rows, alert, warning, open_ended)


def psi_of_sides(sided: DataFrame, features: list[str], min_rows: int = 10, alert: float = 0.20,
                 warning: float = 0.10, open_ended: bool = False) -> DataFrame:
    """Per feature: PSI to 4 places, both means, ALERT / WARNING / OK, and how many
    values each side has (missing ones don't count).

    ``side`` is ``b`` on the rows of the baseline and ``c`` on the current ones.
    """
    spark = sided.sparkSession
    counts = side_counts(sided, features)
    bc = counts.where(F.col("side") == "b").drop("side")
    cc = counts.where(F.col("side") == "c").drop("side")
    feats = spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _ord int")

    def stats(c: DataFrame, p: str) -> DataFrame:
        return c.groupBy("feature").agg(
            F.sum("cnt").alias(f"{p}_n"),
            (F.sum(F.col("value") * F.col("cnt")) / F.sum("cnt")).alias(f"{p}_mean"))

    edges = decile_edges(bc)
    n_bins = edges.select("feature", (F.size("edges") - 1).alias("bins"))
    grid = n_bins.where(F.col("bins") >= 1).select(
        "feature", "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    bb = binned(bc, edges, open_ended).withColumnRenamed("cnt", "b_cnt")
    cb = binned(cc, edges, open_ended).withColumnRenamed("cnt", "c_cnt")
    g = grid.join(bb, ["feature", "bin"], "left").join(cb, ["feature", "bin"], "left") \
        .fillna(0, ["b_cnt", "c_cnt"])
    tot = Window.partitionBy("feature")
    g = g.withColumn("b_tot", F.sum("b_cnt").over(tot)).withColumn("c_tot", F.sum("c_cnt").over(tot))
    share_b = (F.col("b_cnt") + EPS) / (F.col("b_tot") + EPS * F.col("bins"))
    share_c = (F.col("c_cnt") + EPS) / (F.col("c_tot") + EPS * F.col("bins"))
    psi = g.groupBy("feature").agg(
        F.sum((share_c - share_b) * F.log(share_c / share_b)).alias("_psi"))
    out = (feats.join(stats(bc, "b"), "feature", "left").join(stats(cc, "c"), "feature", "left")
           .join(psi, "feature", "left"))
    enough = (F.coalesce("b_n", F.lit(0)) >= min_rows) & (F.coalesce("c_n", F.lit(0)) >= min_rows)
    value = F.round(F.when(enough, F.coalesce("_psi", F.lit(0.0))).otherwise(F.lit(0.0)), 4)
    out = out.withColumn("psi", value)
    return out.orderBy("_ord").select(
        "feature", "psi", F.col("b_mean").alias("baseline_mean"),
        F.col("c_mean").alias("current_mean"),
        F.when(F.col("psi") > alert, "ALERT").when(F.col("psi") > warning, "WARNING")
        .otherwise("OK").alias("status"),
        F.coalesce("b_n", F.lit(0)).cast("long").alias("baseline_values"),
        F.coalesce("c_n", F.lit(0)).cast("long").alias("current_values"))
