"""K-means jobs over ``plane_points`` and ``start_centroids``.

Each public function takes ``(spark, root)``, where ``root`` is the folder that
holds the tables, and returns a DataFrame. The ``*_SQL`` constants state the
same results in plain SQL (rounds unrolled as materialised steps); the tests
run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.operators import checks
from tallykit.operators import kmeans as km
from tallykit.operators.kmeans_many import fit_many, fit_without_seeds
from tallykit.plans.workspace import new_scratch
from tallykit.sources import files
from tallykit.sources.tables import read_table

ROUNDS = 10


def _points(spark: SparkSession, root: str) -> DataFrame:
    # Not spread over more partitions: the rounds re-read the persisted
    # coordinates, and splitting a small table only adds tasks per round.
    return read_table(spark, root, "plane_points")


def _seeds(spark: SparkSession, root: str) -> list[tuple[int, float, float]]:
    return km.collect_centroids(read_table(spark, root, "start_centroids"))


def _fit(spark: SparkSession, root: str, rounds: int = ROUNDS) -> list[km.Centroid]:
    return km.fit(_points(spark, root), _seeds(spark, root), rounds)[1]


def point_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distance from every point to every seed row, duplicate seed ids included."""
    return km.pair_distances(_points(spark, root), _seeds(spark, root))


def nearest_centroid(spark: SparkSession, root: str) -> DataFrame:
    """Every point's nearest seed id (``-1`` if none) and that seed's distance."""
    labelled = km.assign(_points(spark, root), _seeds(spark, root), dist_col="distance")
    return labelled.select("point_id", "id", "distance")


def cluster_sums(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate sums and point counts per nearest seed id."""
    return km.cluster_sums(_points(spark, root), _seeds(spark, root))


def centroid_update(spark: SparkSession, root: str) -> DataFrame:
    """One round from the seeds: the new centroid of every non-empty id."""
    return km.centroids_frame(spark, _fit(spark, root, 1))


def kmeans_centroids(spark: SparkSession, root: str, rounds: int = ROUNDS) -> DataFrame:
    """Final centroids after ``rounds`` rounds, with the sizes of the last round."""
    return km.centroids_frame(spark, _fit(spark, root, rounds))


def kmeans_labels(spark: SparkSession, root: str, rounds: int = ROUNDS,
                  output: str | None = None) -> DataFrame:
    """Fit, then label every point; the ``id x y`` lines go to a delimited folder.

    ``output`` defaults to a fresh scratch folder; an existing folder is an
    error, as with any finished result.
    """
    points = _points(spark, root)
    final = km.fit(points, _seeds(spark, root), rounds)[1]
    labelled = km.label(points, [c.as_tuple() for c in final]).select("point_id", "id", "x", "y")
    files.write_delimited(labelled, output or new_scratch(spark, "kmeans_labels"), ["id", "x", "y"])
    return labelled


def kmeans_round_history(spark: SparkSession, root: str, rounds: int = ROUNDS) -> DataFrame:
    """Centroids and sizes after every round, saved as the rounds run."""
    store = km.RoundStore(spark, new_scratch(spark, "kmeans_rounds"))
    km.fit(_points(spark, root), _seeds(spark, root), rounds, store=store)
    return store.history()


def kmeans_converged(spark: SparkSession, root: str, eps: float = 1e-9, cap: int = 100) -> DataFrame:
    """Rounds until the centroids stop moving (at most ``cap``), with the count."""
    done, final = km.fit(_points(spark, root), _seeds(spark, root), cap, until=km.settled(eps))
    return km.centroids_frame(spark, final).withColumn("rounds", F.lit(done).cast("int"))


def kmeans_resume(spark: SparkSession, root: str, rounds: int = ROUNDS,
                  stop_after: int | None = None) -> DataFrame:
    """Run, stop after round ``stop_after`` (half the rounds by default), then
    start again: the second run continues from the last saved round."""
    store = km.RoundStore(spark, new_scratch(spark, "kmeans_resume"))
    points, seeds = _points(spark, root), _seeds(spark, root)
    km.fit(points, seeds, rounds, store=store, stop_after=stop_after or max(1, rounds // 2))
    _, final = km.fit(points, seeds, rounds, store=store)
    return km.centroids_frame(spark, final)


def kmeans_cluster_stats(spark: SparkSession, root: str, rounds: int = ROUNDS) -> DataFrame:
    """Size, sum of squared distances and farthest distance per final label."""
    points = _points(spark, root)
    final = km.fit(points, _seeds(spark, root), rounds)[1]
    labelled = km.label(points, [c.as_tuple() for c in final])
    return km.cluster_stats(labelled, final)


def labelled_points_lines(spark: SparkSession, root: str, rounds: int = ROUNDS,
                          output: str | None = None) -> DataFrame:
    """The labelled points as ``id x y`` text lines, written to a folder and read back."""
    points = _points(spark, root)
    final = km.fit(points, _seeds(spark, root), rounds)[1]
    labelled = km.label(points, [c.as_tuple() for c in final])
    out = output or new_scratch(spark, "labelled_points")
    files.write_delimited(labelled, out, ["id", "x", "y"])
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")


def point_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Points by whether they can be clustered: nan, infinite, huge or finite."""
    return checks.point_quality(read_table(spark, root, "plane_points"))


def approx_point_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 1%, 25%, 50%, 75% and 99% quantiles of each finite coordinate."""
    from tallykit.operators.sketches import axis_quantiles
    return axis_quantiles(read_table(spark, root, "plane_points"))


def seed_check(spark: SparkSession, root: str) -> DataFrame:
    """Seed ids given more than once, and ids that attract no point in round one."""
    seeds_df = read_table(spark, root, "start_centroids")
    sizes = km.cluster_sums(_points(spark, root), km.collect_centroids(seeds_df))
    return checks.seed_check(seeds_df, sizes)


def kmeans_multi_seed(spark: SparkSession, root: str, rounds: int = ROUNDS) -> DataFrame:
    """Fit every set of ``seed_sets`` in shared passes over the points, and say how well each describes them."""
    seeds: dict[int, list] = {}
    for set_id, *seed in read_table(spark, root, "seed_sets").limit(km.MAX_CENTROIDS).collect():
        seeds.setdefault(set_id, []).append(tuple(seed))
    rows = []
    for set_id, (_, sums) in fit_many(_points(spark, root), seeds, rounds).items():
        held = [r for r in sums if r["id"] != -1]
        rows.append((set_id, len(held), int(sum(r["n"] for r in held)), sum(r["sse"] for r in held) if held else None))
    return spark.createDataFrame(rows, "set_id BIGINT, n_clusters BIGINT, n_points BIGINT, sse DOUBLE")


def kmeans_without_seeds(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """Centroids of ``k`` clusters found without starting centroids; points too far out for squared distances take no part."""
    usable = (F.abs("x") <= 1e150) & (F.abs("y") <= 1e150)
    found = fit_without_seeds(_points(spark, root).where(usable), k)
    return spark.createDataFrame(found, "id INT, x DOUBLE, y DOUBLE, n_points BIGINT")


# --- SQL statements of the same results ------------------------------------

_DIST = "sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y))"


def _assign_sql(points: str, cents: str) -> str:
    """Nearest qualifying centroid per point, ties to the smallest id, else -1."""
    return f"""
SELECT p.point_id, p.x, p.y, CAST(coalesce(b.id, -1) AS INT) AS id, b.d AS distance
FROM {points} p LEFT JOIN (
  SELECT point_id, id, d FROM (
    SELECT p.point_id, c.id, {_DIST} AS d,
           row_number() OVER (PARTITION BY p.point_id ORDER BY {_DIST}, c.id) AS rn
    FROM {points} p, {cents} c
    WHERE {_DIST} < 1.7976931348623157e308
  ) WHERE rn = 1
) b ON p.point_id = b.point_id"""


def _rounds_sql(rounds: int, points: str = "plane_points", seeds: str = "start_centroids") -> str:
    """``WITH`` steps ``c0`` (seeds) to ``c<rounds>`` and assignments ``a1``.."""
    steps = [f"c0 AS MATERIALIZED (SELECT id, x, y, NULL::BIGINT AS n_points FROM {seeds})"]
    for r in range(1, rounds + 1):
        steps.append(f"a{r} AS MATERIALIZED ({_assign_sql(points, f'c{r - 1}')})")
        steps.append(f"c{r} AS MATERIALIZED (SELECT id, sum(x) / count(*) AS x, sum(y) / count(*) AS y,"
                     f" CAST(count(*) AS BIGINT) AS n_points FROM a{r} GROUP BY id)")
    return "WITH " + ",\n".join(steps)


POINT_DISTANCES_SQL = f"""
SELECT p.point_id, c.id, c.x AS cx, c.y AS cy, {_DIST} AS distance
FROM plane_points p, start_centroids c
"""

NEAREST_CENTROID_SQL = f"""
SELECT point_id, id, distance FROM ({_assign_sql('plane_points', 'start_centroids')})
"""

CLUSTER_SUMS_SQL = f"""
SELECT id, sum(x) AS sum_x, sum(y) AS sum_y, CAST(count(*) AS BIGINT) AS n
FROM ({_assign_sql('plane_points', 'start_centroids')}) GROUP BY id
"""

CENTROID_UPDATE_SQL = _rounds_sql(1) + "\nSELECT id, x, y, n_points FROM c1"

KMEANS_CENTROIDS_SQL = _rounds_sql(ROUNDS) + f"\nSELECT id, x, y, n_points FROM c{ROUNDS}"

KMEANS_ROUND_HISTORY_SQL = _rounds_sql(ROUNDS) + "\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({r} AS INT) AS round, id, x, y, n_points FROM c{r}" for r in range(1, ROUNDS + 1))

KMEANS_LABELS_SQL = (_rounds_sql(ROUNDS) + ",\n"
                     f"final AS MATERIALIZED ({_assign_sql('plane_points', f'c{ROUNDS}')})\n"
                     "SELECT point_id, id, x, y FROM final")

KMEANS_CLUSTER_STATS_SQL = (_rounds_sql(ROUNDS) + ",\n"
                            f"final AS MATERIALIZED ({_assign_sql('plane_points', f'c{ROUNDS}')})\n"
                            f"""SELECT f.id, CAST(count(*) AS BIGINT) AS n_points,
       sum(CASE WHEN f.id <> -1 THEN (f.x - c.x) * (f.x - c.x) + (f.y - c.y) * (f.y - c.y) END) AS sse,
       max(CASE WHEN f.id <> -1 THEN sqrt((f.x - c.x) * (f.x - c.x) + (f.y - c.y) * (f.y - c.y)) END)
         AS max_dist
FROM final f LEFT JOIN c{ROUNDS} c ON f.id = c.id
GROUP BY f.id""")

# NaN is recognised by its text form, which holds for every NaN bit pattern.
POINT_QUALITY_REPORT_SQL = """
WITH cats AS (
  SELECT CASE WHEN CAST(x AS VARCHAR) ILIKE '%nan%' OR CAST(y AS VARCHAR) ILIKE '%nan%' THEN 'nan'
              WHEN abs(x) = 'inf'::DOUBLE OR abs(y) = 'inf'::DOUBLE THEN 'infinite'
              WHEN abs(x) > 1e150 OR abs(y) > 1e150 THEN 'huge'
              ELSE 'finite' END AS category
  FROM plane_points
)
SELECT k.category, CAST(count(c.category) AS BIGINT) AS n_points
FROM (VALUES ('nan'), ('infinite'), ('huge'), ('finite')) k(category)
LEFT JOIN cats c ON c.category = k.category
GROUP BY k.category
"""

SEED_CHECK_SQL = f"""
WITH sizes AS (
  SELECT id, count(*) AS n FROM ({_assign_sql('plane_points', 'start_centroids')}) GROUP BY id
)
SELECT s.id, CAST(count(*) AS BIGINT) AS n_rows, CAST(coalesce(max(z.n), 0) AS BIGINT) AS n_points,
       coalesce(max(z.n), 0) = 0 AS empty
FROM start_centroids s LEFT JOIN sizes z ON s.id = z.id
GROUP BY s.id
"""
