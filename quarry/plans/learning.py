"""Learning jobs: the logistic classifier on ``training_points`` and
k-means clustering of ``ticker_features``.

Training points are valid when the label is 0.0 or 1.0 and the features
are exactly ten finite values; a point delivered twice counts once.
Tickers are valid with exactly six finite features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ml as M
from quarry.sources import tables as T
from quarry.sources import text as X
from quarry.session import cut_lineage, run_folder

N_FEATURES = 10
SGD_STEPS = 100
# L2 shrinkage of the gradient-descent trainer, applied as w * (1 - 0.01 s).
SGD_REG = 0.01
# L2 weight of the converged objective mean(log-loss) + 0.005 |w|^2.
L2_WEIGHT = 0.005
TICKER_FEATURES = 6
CLUSTERS = 10
FIXED_START_ROUNDS = 20
# One point in so many is held out to measure accuracy.
FOLDS = 5


def training_points_validate(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct point with ``valid`` and the first failed check as ``reason``.

    Rejected points are written to ``quarantine/`` with their reason.
    """
    checked = T.validate_points(T.read_table(spark, tables_dir, "training_points"), N_FEATURES)
    checked = cut_lineage(checked)
    folder = out_dir or run_folder(spark, "training-points")
    checked.where(~F.col("valid")).write.parquet(f"{folder}/quarantine")
    return checked.select("point_id", "valid", "reason")


def _sgd_weights(spark: SparkSession, tables_dir: str) -> list[float]:
    points = T.valid_points(spark, tables_dir, N_FEATURES)
    return M.logistic_gradient_descent(points, N_FEATURES, SGD_STEPS, SGD_REG)


def logistic_sgd_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights after 100 full-batch gradient steps from zero."""
    return M.weights_frame(spark, _sgd_weights(spark, tables_dir))


def logistic_l2_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converged L2-regularised weights, no intercept, unscaled features."""
    points = T.valid_points(spark, tables_dir, N_FEATURES)
    return M.weights_frame(spark, M.logistic_l2(points, N_FEATURES, L2_WEIGHT))


def logistic_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability and predicted label of every valid point under the 100-step weights."""
    weights = _sgd_weights(spark, tables_dir)
    points = T.valid_points(spark, tables_dir, N_FEATURES)
    return M.score(points, weights).select("point_id", "label", "probability", "prediction")


def logistic_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well both logistic models label the points they did not learn from.

    Points whose id is divisible by five are held out.
    """
    points = cut_lineage(T.valid_points(spark, tables_dir, N_FEATURES))
    held_out = F.pmod("point_id", F.lit(FOLDS)) == 0
    train, rest = points.where(~held_out), points.where(held_out)
    models = {
        "gradient_100": M.logistic_gradient_descent(train, N_FEATURES, SGD_STEPS, SGD_REG),
        "l2_converged": M.logistic_l2(train, N_FEATURES, L2_WEIGHT),
    }
    right = F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")
    a, b = (
        M.score(rest, weights).agg(F.count("*").alias("points"), right).select(F.lit(name).alias("model"), "*")
        for name, weights in models.items()
    )
    return a.union(b)


def labelled_point_reader(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round trip of every point through text lines of its label and features.

    Lines go to ``text/``, points with a null in them to ``quarantine/``.
    A new run folder is used without ``out_dir``.
    """
    folder = out_dir or run_folder(spark, "point-text")
    unfit = X.write_labeled_points(T.read_table(spark, tables_dir, "training_points"), f"{folder}/text")
    unfit.write.parquet(f"{folder}/quarantine")
    return X.read_labeled_points(spark, f"{folder}/text")


def _tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.valid_tickers(T.read_table(spark, tables_dir, "ticker_features"), TICKER_FEATURES)


def _assign(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    return points.select("ticker", M.nearest(F.col("features"), centres).cast("int").alias("cluster"))


def ticker_kmeans(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten clusters of tickers at a k-means fixed point.

    MLlib's k-means|| gives the starting centres; Lloyd steps then run
    until the centres stop moving, so every ticker is nearest to the mean
    of its own cluster.  The members of the largest and
    smallest cluster are written as text.
    """
    tickers = cut_lineage(_tickers(spark, tables_dir))
    n = tickers.count()
    if n == 0:
        return spark.createDataFrame([], "ticker string, cluster int")
    start = M.kmeans_centres(tickers, min(CLUSTERS, n))
    centres = M.lloyd_until_stable(tickers, start)
    result = _assign(tickers, centres)
    _write_extremes(cut_lineage(M.cluster_extremes(result)), out_dir or run_folder(spark, "ticker-clusters"))
    return result


def _fixed_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    tickers = cut_lineage(_tickers(spark, tables_dir))
    first = tickers.orderBy("ticker").limit(CLUSTERS).collect()
    if not first:
        return spark.createDataFrame([], "ticker string, cluster int")
    centres = M.lloyd(tickers, [list(r["features"]) for r in first], FIXED_START_ROUNDS)
    return _assign(tickers, centres)


def ticker_kmeans_fixed_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every ticker after 20 updates from the first ten tickers."""
    return _fixed_start(spark, tables_dir)


def _write_extremes(extremes: DataFrame, out_dir: str) -> None:
    for kind in ("high", "low"):
        X.write_records(
            extremes.where(F.col("kind") == kind).orderBy("ticker"),
            f"{out_dir}/{kind}", "(%s, %d)", ["ticker", "cluster"], single_file=True,
        )


def ticker_cluster_extremes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members of the largest and smallest fixed-start cluster."""
    extremes = cut_lineage(M.cluster_extremes(_fixed_start(spark, tables_dir)))
    _write_extremes(extremes, out_dir or run_folder(spark, "ticker-extremes"))
    return extremes


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the raw ``training_points`` table.  The gradient
# steps are unrolled, one CTE per step.

TRAINING_POINTS_VALIDATE_SQL = """
WITH d AS (SELECT DISTINCT point_id, label, features FROM training_points),
r AS (
  SELECT point_id, CASE
    WHEN label IS NULL THEN 'null_label'
    WHEN label NOT IN (0.0, 1.0) THEN 'bad_label'
    WHEN features IS NULL OR len(features) <> 10 THEN 'bad_length'
    WHEN len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
  END AS reason FROM d
)
SELECT point_id, reason IS NULL AS valid, reason FROM r
"""


def _sgd_sql(steps: int) -> str:
    head = """
WITH d AS (SELECT DISTINCT point_id, label, features FROM training_points),
p AS (
  SELECT label AS y, features AS x FROM d
  WHERE label IN (0.0, 1.0) AND len(features) = 10
    AND len(list_filter(features, lambda v: v IS NULL OR isnan(v) OR isinf(v))) = 0
),
w0 AS (SELECT [0.0::DOUBLE, 0, 0, 0, 0, 0, 0, 0, 0, 0] AS w)"""
    body = []
    for t in range(1, steps + 1):
        s = f"(1.0 / sqrt({t}))"
        z = " + ".join(f"x[{j}] * w[{j}]" for j in range(1, 11))
        grads = ", ".join(f"avg((1.0 / (1.0 + exp(-({z}))) - y) * x[{j}])" for j in range(1, 11))
        body.append(
            f",\ng{t} AS (SELECT [{grads}] AS g FROM p, w{t - 1}),\n"
            f"w{t} AS (SELECT list_transform(range(1, 11), lambda j: w[j] * (1 - 0.01 * {s}) - {s} * g[j]) AS w FROM w{t - 1}, g{t})"
        )
    return head + "".join(body) + "\n"


LABELLED_POINT_READER_SQL = """
SELECT label, features FROM training_points
WHERE label IS NOT NULL AND len(list_filter(features, lambda x: x IS NULL)) = 0
"""

LOGISTIC_SGD_WEIGHTS_SQL = _sgd_sql(SGD_STEPS) + f"""
SELECT CAST(i - 1 AS INT) AS feature_idx, w[i] AS weight FROM w{SGD_STEPS}, range(1, 11) t(i)
"""

LOGISTIC_SCORES_SQL = _sgd_sql(SGD_STEPS).replace(
    "WITH d AS (SELECT DISTINCT point_id, label, features FROM training_points),\np AS (\n  SELECT label AS y, features AS x FROM d",
    "WITH d AS (SELECT DISTINCT point_id, label, features FROM training_points),\np AS (\n  SELECT point_id, label AS y, features AS x FROM d",
) + f""", z AS (SELECT point_id, y, {" + ".join(f"x[{j}] * w[{j}]" for j in range(1, 11))} AS z FROM p, w{SGD_STEPS})
SELECT point_id, y AS label, 1.0 / (1.0 + exp(-z)) AS probability,
  CASE WHEN 1.0 / (1.0 + exp(-z)) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM z
"""
