"""Learning operators: logistic regression, k-means and collaborative filtering.

Training loops keep only model-sized state on the driver (a weight
vector, a handful of centres).  The data is packed once into numeric
blocks, one wave of tasks adds up each pass with NumPy, and the driver gets
one row per task.  Finished models are applied with built-in expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.text import number_rows
from quarry.session import cut_lineage


def dot(features: Column, weights: Sequence[float]) -> Column:
    """``features . weights`` for a fixed-length ``array<double>`` column."""
    total = F.lit(0.0)
    for j, w in enumerate(weights):
        total = total + features[j] * F.lit(float(w))
    return total


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


#: So many bytes of blocks are worth a task of their own.
TASK_BYTES = 4 << 20


def pack_blocks(rows: DataFrame, values: Column) -> tuple[DataFrame, int]:
    """``values``, an array of doubles of one length, as persisted numeric blocks, and
    the number of rows.

    A block is the bytes of a matrix with one line per row.  A pass over the
    blocks is one wave of tasks at most, however large the table is, and
    a single task where it is small.
    """

    def pack(batches):
        import pyarrow as pa

        for batch in batches:
            if len(batch):
                data = batch.column(0).flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([data.tobytes()], pa.binary())], names=["n", "block"])

    blocks = cut_lineage(rows.select(values.cast("array<double>").alias("row")).mapInArrow(pack, "n long, block binary"))
    n, size = blocks.agg(F.sum("n"), F.sum(F.octet_length("block"))).first()
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, (size or 0) // TASK_BYTES + 1)
    return blocks.coalesce(tasks).persist(), n or 0


def sum_over_blocks(blocks: DataFrame, part: Callable):
    """The sum of ``part(matrix)``, an array of numbers, over all blocks.

    Each task adds up its blocks and the driver adds one array per task.
    Model values travel in the function's closure, so nothing is compiled
    anew between the passes of a loop.
    """
    import numpy as np

    def run(batches):
        import pyarrow as pa

        total = None
        for batch in batches:
            for n, block in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                got = part(np.frombuffer(block.as_buffer()).reshape(n, -1))
                total = got if total is None else total + got
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([np.ravel(total).tolist()], pa.list_(pa.float64()))], names=["sums"])

    return np.sum([row["sums"] for row in blocks.mapInArrow(run, "sums array<double>").collect()], axis=0)


def _labelled_blocks(points: DataFrame, label: str, features: str) -> tuple[DataFrame, int]:
    """Blocks whose first column is the label, and the number of points."""
    return pack_blocks(points, F.concat(F.array(F.col(label).cast("double")), F.col(features)))


def logistic_gradient_descent(
    points: DataFrame, n_features: int, steps: int = 100, reg: float = 0.01,
    label: str = "label", features: str = "features",
) -> list[float]:
    """Full-batch gradient descent on the logistic loss with L2 shrinkage.

    ``w`` starts at zero, no intercept.  Step ``t`` uses ``s = 1/sqrt(t)``:
    ``w <- w * (1 - reg * s) - s * mean((sigmoid(w.x) - y) x)``.  Each step
    is one pass over the packed points.
    """
    import numpy as np

    blocks, n = _labelled_blocks(points, label, features)
    w = np.zeros(n_features)
    for t in range(1, steps + 1 if n else 1):
        def gradient(block, w=w):
            y, x = block[:, 0], block[:, 1:]
            return (1.0 / (1.0 + np.exp(-(x @ w))) - y) @ x

        s = 1.0 / np.sqrt(t)
        w = w * (1.0 - reg * s) - s * sum_over_blocks(blocks, gradient) / n
    blocks.unpersist()
    return w.tolist()


def logistic_l2(
    points: DataFrame, n_features: int, l2: float, label: str = "label", features: str = "features",
    max_rounds: int = 50, tol: float = 1e-12,
) -> list[float]:
    """Weights minimising ``mean(log-loss(sigmoid(w.x), y)) + l2 * |w|^2``, no intercept.

    Newton's method: each round is one pass that adds up the gradient and
    the Hessian (``d + d*d`` numbers), and the small ``d x d`` system is
    solved on the driver.  The objective is strictly convex, so the
    iteration converges quadratically to its unique minimiser.
    """
    import numpy as np

    blocks, n = _labelled_blocks(points, label, features)
    w = np.zeros(n_features)
    for _ in range(max_rounds if n else 0):
        def slopes(block, w=w):
            y, x = block[:, 0], block[:, 1:]
            p = 1.0 / (1.0 + np.exp(-(x @ w)))
            return np.vstack([(p - y) @ x, (x * (p * (1.0 - p))[:, None]).T @ x])

        gradient, *hessian = sum_over_blocks(blocks, slopes).reshape(-1, n_features) / n
        step = np.linalg.solve(hessian + 2 * l2 * np.eye(n_features), gradient + 2 * l2 * w)
        w = w - step
        if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(w))):
            break
    else:
        if n:
            blocks.unpersist()
            raise RuntimeError(f"the weights still move after {max_rounds} rounds")
    blocks.unpersist()
    return w.tolist()


def score(points: DataFrame, weights: Sequence[float], features: str = "features") -> DataFrame:
    """Adds ``probability = sigmoid(w.x)`` and ``prediction`` (1.0 above 0.5)."""
    p = sigmoid(dot(F.col(features), weights))
    return points.withColumn("probability", p).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def weights_frame(spark, weights: Sequence[float]) -> DataFrame:
    """``(feature_idx, weight)`` rows of a weight vector."""
    return spark.createDataFrame([(i, float(w)) for i, w in enumerate(weights)], "feature_idx int, weight double")


# ------------------------------------------------------------------ k-means

def squared_distance(features: Column, centre: Sequence[float]) -> Column:
    total = F.lit(0.0)
    for j, c in enumerate(centre):
        d = features[j] - F.lit(float(c))
        total = total + d * d
    return total


def nearest(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    cands = F.array(*[
        F.struct(squared_distance(features, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)
    ])
    return F.array_min(cands)["i"]


def _summable(points: DataFrame, features: str) -> DataFrame:
    """Blocks of the points with each value split in two, a coarse and a fine part.

    Coarse parts are multiples of one power of two, large enough that the sum
    of all of them is exact in doubles, and so are the fine parts.  Sums over
    any points are then the same in whatever order tasks add them.
    """
    n, most = points.agg(F.count("*"), F.max(F.array_max(F.transform(features, F.abs)))).first()

    def unit(largest: float) -> float:
        return 2.0 ** (math.ceil(math.log2(max(n * largest, 1e-280))) - 52)

    coarse = unit(most or 0.0)
    fine = unit(coarse)

    def multiple(x: Column, of: float) -> Column:
        return F.rint(x / F.lit(of)) * F.lit(of)

    parts = [F.transform(features, lambda x: multiple(x, coarse)), F.transform(features, lambda x: multiple(x - multiple(x, coarse), fine))]
    return pack_blocks(points, F.concat(*parts))[0]


def _lloyd_step(blocks: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """Assign to the nearest centre and move each centre to its members' mean.

    A step is one pass without a shuffle of points: every task returns each
    centre's member count and coordinate sums.  Ties go to the lower centre
    index; a centre without members stays where it is.
    """
    import numpy as np

    at = np.array(centres, dtype=float)
    k, dim = at.shape

    def sums(block):
        x = block[:, :dim] + block[:, dim:]
        distance = np.column_stack([((x - centre) ** 2).sum(axis=1) for centre in at])
        member = np.argmin(distance, axis=1)[:, None] == np.arange(k)
        return np.column_stack([member.sum(axis=0), member.T.astype(float) @ block])

    got = sum_over_blocks(blocks, sums).reshape(k, -1)
    means = (got[:, 1 : dim + 1] + got[:, dim + 1 :]) / np.maximum(got[:, :1], 1)
    return np.where(got[:, :1] > 0, means, at).tolist()


def lloyd(points: DataFrame, centres: list[list[float]], rounds: int, features: str = "features") -> list[list[float]]:
    """``rounds`` assignment-and-update steps from the given centres."""
    blocks = _summable(points, features)
    for _ in range(rounds):
        centres = _lloyd_step(blocks, centres)
    blocks.unpersist()
    return centres


def lloyd_until_stable(points: DataFrame, centres: list[list[float]], max_rounds: int = 500, features: str = "features") -> list[list[float]]:
    """Lloyd steps until the centres stop moving (a fixed point).

    At the fixed point every centre is the mean of its members and every
    point is assigned to its nearest centre.  The centres depend only on the
    points and the start, not on how the points are dealt to tasks.  An error if
    ``max_rounds`` steps don't get there.
    """
    blocks = _summable(points, features)
    for _ in range(max_rounds):
        new = _lloyd_step(blocks, centres)
        if new == centres:
            break
        centres = new
    else:
        blocks.unpersist()
        raise RuntimeError(f"the centres still move after {max_rounds} steps")
    blocks.unpersist()
    return centres


def kmeans_centres(points: DataFrame, k: int, seed: int = 1, features: str = "features") -> list[list[float]]:
    """Starting centres from MLlib's k-means|| with a fixed seed."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    data = points.select(array_to_vector(features).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=50).fit(data)
    return [[float(v) for v in c] for c in model.clusterCenters()]


def cluster_extremes(assignments: DataFrame, key: str = "ticker") -> DataFrame:
    """Members of the largest (``high``) and smallest (``low``) cluster.

    Sizes count members; ties go to the lower cluster index.  The size table
    has one row per cluster, so the two winners are found with one
    aggregate and joined back as a tiny table.
    """
    sizes = assignments.groupBy("cluster").agg(F.count("*").alias("n"))
    pick = sizes.agg(
        F.max(F.struct(F.col("n"), (-F.col("cluster")).alias("neg")))["neg"].alias("high"),
        F.min(F.struct("n", "cluster"))["cluster"].alias("low"),
    )
    kinds = pick.select(F.explode(F.array(
        F.struct(F.lit("high").alias("kind"), (-F.col("high")).cast("int").alias("cluster")),
        F.struct(F.lit("low").alias("kind"), F.col("low").cast("int").alias("cluster")),
    )).alias("k")).select("k.kind", "k.cluster")
    return assignments.join(F.broadcast(kinds), "cluster").select("kind", key, "cluster")


# --------------------------------------------------- collaborative filtering

#: Most users and most films that a task searches at once.
USERS_AT_ONCE, FILMS_AT_ONCE = 2_000, 50_000
#: Films scored before a search looks whether it can end.
FILMS_A_LOOK = 64


@dataclass
class RatingModel:
    """A predicted rating is ``mean`` plus the product of the user's and the film's
    factors.  Users and films without ratings have the average factors."""

    mean: float
    users: DataFrame  # user_id, factors
    films: DataFrame  # film_id, factors
    average_user: list[float]
    average_film: list[float]

    def with_factors(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` with the factors of their ``key`` (user_id or film_id)."""
        known, average = (self.users, self.average_user) if key == "user_id" else (self.films, self.average_film)
        usual = F.array(*[F.lit(x) for x in average]).cast("array<double>")
        return rows.join(known, key, "left").withColumn("factors", F.coalesce("factors", usual))


def fit_als(ratings: DataFrame, rank: int = 10, max_iter: int = 10, reg: float = 0.1, seed: int = 7) -> RatingModel:
    """ALS model on ``(user_id, film_id, rating)`` with ids of any size.

    MLlib takes ids of 32 bits, so users and films are numbered for the fit.
    It learns how ratings differ from their mean.
    """
    from pyspark.ml.recommendation import ALS

    spark = ratings.sparkSession
    data = cut_lineage(ratings.select("user_id", "film_id", F.col("rating").cast("double").alias("rating")))
    mean = data.agg(F.avg("rating")).first()[0]
    if mean is None:
        none = [spark.createDataFrame([], f"{key} bigint, factors array<double>") for key in ("user_id", "film_id")]
        return RatingModel(0.0, *none, [0.0] * rank, [0.0] * rank)
    users = cut_lineage(number_rows(data.select("user_id").distinct(), [F.col("user_id")], "user"))
    films = cut_lineage(number_rows(data.select("film_id").distinct(), [F.col("film_id")], "film"))
    numbered = data.join(users, "user_id").join(films, "film_id").select(
        F.col("user").cast("int").alias("user"), F.col("film").cast("int").alias("film"),
        (F.col("rating") - F.lit(mean)).cast("float").alias("rating"),
    )
    als = ALS(userCol="user", itemCol="film", ratingCol="rating", rank=rank, maxIter=max_iter, regParam=reg, seed=seed)
    model = als.fit(numbered)

    def named(factors: DataFrame, ids: DataFrame, key: str, number: str) -> tuple[DataFrame, list[float]]:
        found = factors.join(ids, factors["id"] == ids[number])
        found = cut_lineage(found.select(key, F.col("features").cast("array<double>").alias("factors")))
        return found, list(found.agg(*[F.avg(F.col("factors")[i]) for i in range(rank)]).first())

    user_factors, average_user = named(model.userFactors, users, "user_id", "user")
    film_factors, average_film = named(model.itemFactors, films, "film_id", "film")
    return RatingModel(mean, user_factors, film_factors, average_user, average_film)


def predict_ratings(model: RatingModel, pairs: DataFrame) -> DataFrame:
    """``pairs(user_id, film_id, ...)`` with ``score``, the predicted rating; never null."""
    both = model.with_factors(model.with_factors(pairs, "user_id").withColumnRenamed("factors", "of_user"), "film_id")
    product = F.aggregate(F.zip_with("of_user", "factors", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return both.select(*pairs.columns, (product + F.lit(model.mean)).alias("score"))


def recommend_unseen(model: RatingModel, users: DataFrame, seen: DataFrame, catalog: DataFrame, n: int) -> DataFrame:
    """Top ``n`` films of ``catalog(film_id)`` that each user has not seen: ``(user_id, rank, film_id, score)``.

    Films are searched from the longest factors to the shortest, a bounded
    number at a time, and a user drops out as soon as no film left can enter
    the list.  Lists are those of scoring every film: ordered by score, then
    film id.  A user gets fewer than ``n`` only when fewer films are left.
    """
    import numpy as np

    rated = seen.groupBy("user_id").agg(F.collect_set("film_id").alias("seen"))
    asked = model.with_factors(users.select("user_id").distinct().join(rated, "user_id", "left"), "user_id")
    none = F.array().cast("array<bigint>"), F.array().cast("array<double>")
    searched = asked.select("user_id", F.coalesce("seen", none[0]).alias("seen"), "factors", none[0].alias("films"), none[1].alias("scores"))
    length = F.sqrt(F.aggregate("factors", F.lit(0.0), lambda total, x: total + x * x))
    offered = model.with_factors(catalog.select("film_id").distinct(), "film_id").withColumn("length", length)
    offered = cut_lineage(number_rows(offered, [F.desc("length"), F.asc("film_id")], "place"))

    schema = "user_id bigint, seen array<bigint>, factors array<double>, films array<bigint>, scores array<double>, open boolean"
    finished = []
    first, count = offered.agg(F.min("place"), F.count("*")).first()
    for start in range(first or 0, (first or 0) + count, FILMS_AT_ONCE):
        part = offered.where(F.col("place").between(start, start + FILMS_AT_ONCE)).orderBy("place").collect()
        ids, factors = np.array([r["film_id"] for r in part]), np.array([r["factors"] for r in part], dtype=float)
        # The last row is the first of the next part: the longest film after this one.
        later = part[FILMS_AT_ONCE]["length"] if len(part) > FILMS_AT_ONCE else None

        def search(batches, ids=ids[:FILMS_AT_ONCE], factors=factors[:FILMS_AT_ONCE], later=later):
            import pyarrow as pa

            for batch in batches:
                rows = batch.to_pylist()
                for at in range(0, len(rows), USERS_AT_ONCE):
                    some = rows[at : at + USERS_AT_ONCE]
                    lists, is_open, _ = best_films([[r[c] for r in some] for c in ("factors", "seen", "films", "scores")], ids, factors, n, later)
                    out = [r | {"films": f, "scores": s, "open": o} for r, (f, s), o in zip(some, lists, is_open, strict=True)]
                    yield pa.RecordBatch.from_pylist(out, pa.schema([*batch.schema, pa.field("open", pa.bool_())]))

        searched = searched.mapInArrow(search, schema)
        if later is not None:
            searched = cut_lineage(searched)
            finished.append(searched.where("not open"))
            searched = searched.where("open")
        searched = searched.drop("open")
    every = reduce(DataFrame.union, [*(part.drop("open") for part in finished), searched])
    lists = every.select("user_id", F.posexplode(F.arrays_zip("films", "scores")).alias("place", "film"))
    return lists.select(
        "user_id", (F.col("place") + 1).alias("rank"), F.col("film.films").alias("film_id"), (F.col("film.scores") + F.lit(model.mean)).alias("score")
    )


def best_films(users: Sequence[list], ids, factors, n: int, later: float | None = None) -> tuple[list, list[bool], int]:
    """``(lists, open, scored)``: each user's best ``n`` films and their scores, whether
    films with factors of length ``later`` could still enter, and how many scores
    were computed.

    ``users`` has each user's factors, seen films, and films and scores found before.
    Films are ordered by the length of their factors, longest first.  A score is
    at most the product of both lengths, which ends the search for a user.
    """
    import numpy as np

    own = np.array(users[0], dtype=float)
    reach = np.sqrt((own**2).sum(axis=1)) * (1 + 1e-9)
    lengths = np.append(np.sqrt((factors**2).sum(axis=1)), later or 0.0)
    by_id = np.argsort(ids)
    user = np.repeat(np.arange(len(own)), [len(s) for s in users[1]])
    films = np.array([f for s in users[1] for f in s], dtype=np.int64)
    at = by_id[np.minimum(np.searchsorted(ids, films, sorter=by_id), len(ids) - 1)]
    user, at = user[ids[at] == films], at[ids[at] == films]

    top_scores = np.full((len(own), n), -np.inf)
    top_films = np.full((len(own), n), np.iinfo(np.int64).max)
    for i, (films, scores) in enumerate(zip(users[2], users[3], strict=True)):
        top_scores[i, : len(films)], top_films[i, : len(films)] = scores, films
    active, scored = np.arange(len(own)), 0
    for start in range(0, len(ids), FILMS_A_LOOK):
        active = active[reach[active] * lengths[start] >= top_scores[active, -1]]
        if not len(active):
            break
        some = slice(start, start + FILMS_A_LOOK)
        # Added up factor by factor, equal films get equal scores.
        scores = sum(own[active, j, None] * factors[None, some, j] for j in range(own.shape[1]))
        scored += scores.size
        inside = (at >= start) & (at < start + FILMS_A_LOOK)
        row = np.full(len(own), -1)
        row[active] = np.arange(len(active))
        known = row[user[inside]]
        scores[known[known >= 0], at[inside][known >= 0] - start] = -np.inf
        scores = np.column_stack([top_scores[active], scores])
        films = np.column_stack([top_films[active], np.broadcast_to(ids[some], (len(active), len(ids[some])))])
        order = np.lexsort((films, -scores), axis=1)[:, :n]
        top_scores[active], top_films[active] = np.take_along_axis(scores, order, 1), np.take_along_axis(films, order, 1)
    full = np.isfinite(top_scores)
    lists = [(f[k].tolist(), s[k].tolist()) for f, s, k in zip(top_films, top_scores, full, strict=True)]
    return lists, (reach * lengths[-1] >= top_scores[:, -1]).tolist(), scored
