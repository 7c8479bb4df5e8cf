"""K-means clustering of outlets on their exact, sparse theme profiles."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsweir.functions.aggregates import total
from newsweir.functions.building import typed_literal
from newsweir.functions.lists import distinct_values, string_array
from newsweir.operators.joins import join_lookup, with_group_stats
from newsweir.operators.sizes import Size, materialize_with_size
from newsweir.parallel import run_concurrently
from newsweir.scratch import materialize, materialize_with_metrics
from newsweir.sources.snapshot import Snapshot

# Sentinel theme added to every article. It provides each outlet's article count and retains outlets with no themes.
_ANY_THEME = ""
# A run converges once an iteration reduces the sum of squared distances by less than this fraction.
_TOLERANCE = 1e-3
# Squared distances below this are treated as floating-point error.
_SAME_PROFILE_EPSILON = 1e-12


def cluster_outlets(
    articles: DataFrame,
    n_clusters: int = 5,
    min_articles: int = 5,
    n_starts: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Cluster outlets with k-means on their theme profiles (the share of an outlet's articles with each theme).

    Returns the lowest-cost result of ``n_starts`` runs, with ``n_clusters`` clusters unless there are fewer distinct
    profiles. Each cluster is named after its lexicographically first outlet. ``squared_distance`` is measured from
    an outlet to its cluster's centroid.
    """
    profiles = _Profiles.of(articles, min_articles, n_clusters)
    fingerprint = F.bit_xor(F.xxhash64("theme", "share")).alias("fingerprint")
    outlets, size = materialize_with_size(
        profiles.shares.groupBy("media_outlet").agg(fingerprint)
    )
    fingerprints = [
        row.fingerprint
        for row in outlets.select("fingerprint").distinct().take(n_clusters + 1)
    ]
    if len(fingerprints) <= n_clusters:
        cluster = (
            F.array_position(
                typed_literal(fingerprints, "array<long>"), F.col("fingerprint")
            )
            - 1
        )
        best = profiles.divide(outlets, cluster, size)
    else:
        inits = [
            F.pmod(F.xxhash64(F.lit(seed), F.lit(run), "fingerprint"), n_clusters)
            for run in range(n_starts)
        ]
        runs = [
            partial(profiles.search, outlets, initial_cluster, size)
            for initial_cluster in inits
        ]
        best = min(
            run_concurrently(articles.sparkSession, *runs),
            key=lambda clustering: clustering.cost,
        )
    cluster_name = F.get(string_array(best.names), F.col("cluster")).alias(
        "cluster_name"
    )
    return best.outlets.select(
        "media_outlet", "n_articles", cluster_name, "squared_distance"
    )


def outlet_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group outlets into five clusters so that researchers can select business, environmental or general media."""
    return cluster_outlets(Snapshot(spark, data_dir).articles())


@dataclass(frozen=True)
class _Clustering:
    """``outlets`` with their ``cluster``, ``distances`` to all centroids and ``squared_distance`` to the assigned one."""

    outlets: DataFrame
    sizes: list[int]
    names: list[str | None]
    cost: float
    farthest: str | None

    def refilled(self) -> Column:
        """Return cluster assignments with the outlet farthest from its centroid moved to an empty cluster."""
        return F.when(
            F.col("media_outlet") == self.farthest, self.sizes.index(0)
        ).otherwise(F.col("cluster"))

    def improved(self) -> Column:
        """Return each outlet's lowest-cost cluster by Hartigan's rule, which corrects for its effect on the centroid."""

        def compute_cost(distance: Column, cluster: Column) -> Column:
            size = F.get(F.lit(self.sizes), cluster)
            size_after = F.when(cluster == F.col("cluster"), size - 1).otherwise(
                size + 1
            )
            return distance * size / F.greatest(size_after, F.lit(1))

        costs = F.transform("distances", compute_cost)
        return F.array_position(costs, F.array_min(costs)) - 1


@dataclass(frozen=True)
class _Profiles:
    """Sparse theme profiles. ``shares`` has one (media_outlet, n_articles, theme, share) row per theme an outlet uses."""

    shares: DataFrame
    n_clusters: int

    @classmethod
    def of(cls, articles: DataFrame, min_articles: int, n_clusters: int) -> "_Profiles":
        themes = F.concat(distinct_values("theme_codes"), string_array([_ANY_THEME]))
        pairs = articles.filter(F.isnotnull("media_outlet")).select(
            "media_outlet", F.explode(themes).alias("theme")
        )
        counts = with_group_stats(
            pairs.groupBy(pairs.columns).count(),
            ["media_outlet"],
            n_articles=F.max("count"),
        )
        share = F.when(F.col("theme") == _ANY_THEME, 0.0).otherwise(
            F.col("count") / F.col("n_articles")
        )
        shares = (
            counts.filter(F.col("n_articles") >= min_articles)
            .withColumn("share", share)
            .drop("count")
        )
        return cls(materialize(shares), n_clusters)

    def search(
        self, outlets: DataFrame, initial_cluster: Column, size: Size
    ) -> _Clustering:
        """Reassign outlets until the cost converges, reseeding any empty clusters."""
        best = None
        current = self.divide(outlets, initial_cluster, size)
        while True:
            while 0 in current.sizes and current.farthest is not None:
                current = self.divide(current.outlets, current.refilled(), size)
            if best and current.cost >= (1 - _TOLERANCE) * best.cost:
                return current if current.cost < best.cost else best
            best = current
            current = self.divide(current.outlets, current.improved(), size)

    def divide(self, outlets: DataFrame, cluster: Column, size: Size) -> _Clustering:
        """Assign ``outlets`` to clusters and compute centroid distances, using only the themes each outlet has.

        The squared distance from x to centroid m is sum(x * (x - 2m)) + ||m||^2. Terms where x is 0 drop out of the sum.
        """

        def build_cluster_array(template: str) -> Column:
            return F.expr(
                f"array({', '.join(template.format(index) for index in range(self.n_clusters))})"
            )

        assignments = outlets.select(
            "media_outlet", cluster.cast("int").alias("cluster")
        )
        shares = join_lookup(
            self.shares, assignments, ["media_outlet"], max_bytes=size.n_bytes
        )
        sums = shares.groupBy("theme").agg(
            build_cluster_array("sum(if(cluster = {}, share, 0))").alias("sums"),
            build_cluster_array("count_if(cluster = {})").alias("n"),
        )
        sums, sums_size, sizes, sq_norms = materialize_with_size(
            sums,
            build_cluster_array("coalesce(max(n[{}]), 0)"),
            build_cluster_array("coalesce(sum(pow(sums[{}], 2)), 0)"),
        )
        dot_products = join_lookup(
            shares, sums.drop("n"), ["theme"], max_bytes=sums_size.n_bytes
        )
        dot_products = dot_products.groupBy(
            "media_outlet", "n_articles", "cluster"
        ).agg(
            F.sum(F.pow("share", 2)).alias("square"),
            build_cluster_array("sum(share * sums[{}])").alias("products"),
        )

        def compute_distance(dot_product: Column, index: Column) -> Column:
            n = F.greatest(F.get(F.lit(list(sizes)), index), F.lit(1))
            sq_norm = F.get(F.lit(list(sq_norms)), index)
            return F.greatest(
                F.col("square") - 2 * dot_product / n + sq_norm / n / n, F.lit(0.0)
            )

        sq_dist = F.get("distances", F.col("cluster"))
        scored = dot_products.withColumn(
            "distances", F.transform("products", compute_distance)
        )
        scored = scored.withColumn("squared_distance", sq_dist)
        farthest = F.max_by(
            "media_outlet",
            F.when(
                sq_dist > _SAME_PROFILE_EPSILON,
                F.struct(F.round(sq_dist, 9), "media_outlet"),
            ),
        )
        names = build_cluster_array("min(if(cluster = {}, media_outlet, NULL))")
        scored, names, cost, farthest = materialize_with_metrics(
            scored, names, total(sq_dist), farthest
        )
        return _Clustering(scored, list(sizes), list(names), cost, farthest)
