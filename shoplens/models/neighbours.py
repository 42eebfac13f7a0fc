"""An item-to-item recommender trained on baskets and sessions (Deshpande and Karypis, 2004).

A latent factor model would have to score every product for every customer. This model stores a short neighbour list
per product, so scoring is a single join whose output grows linearly with the interaction history.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    datediff,
    desc,
    lit,
    log1p,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shoplens.functions.dates import Period
from shoplens.functions.nulls import all_not_null
from shoplens.operators.pair_offers import CUSTOMER_PRODUCT_KEY, customer_products
from shoplens.operators.sales import filter_sold_lines
from shoplens.primitives.cooccurrence import Cooccurrence
from shoplens.primitives.joins import lookup
from shoplens.primitives.lanes import LANE, Lanes
from shoplens.primitives.ordering import join_top_n, with_row_number, top_k
from shoplens.sources.parquet import write_parquet
from shoplens.sources.workspace import materialize

# Customer-product affinity: a purchase counts as two views, and both decay with a 180-day half-life.
PURCHASE_WEIGHT = 2
HALF_LIFE_DAYS = 180
# Each product is its own neighbour, so that products viewed but not purchased can be recommended too.
OWN_WEIGHT = 0.2
# Added to a product's basket and session count to down-weight chance co-occurrences of rare products.
SHRINKAGE = 5


def build_interactions(
    purchases: DataFrame, browsing: DataFrame, end_date: date
) -> DataFrame:
    """Return known customers' purchases and views up to and including ``end_date``.

    Each row has an ``occasion`` (basket or session key), its ``age`` in days and a ``bought`` flag.
    """

    def to_interactions(
        df: DataFrame, id_col: str, time_col: str, bought: bool
    ) -> DataFrame:
        return df.filter(
            all_not_null(*CUSTOMER_PRODUCT_KEY)
            & (col(time_col).cast("date") <= end_date)
        ).select(
            *CUSTOMER_PRODUCT_KEY,
            # A per-source XOR mask distinguishes basket ids from session ids and, unlike hashing, keeps them compressible.
            col(id_col).bitwiseXOR(xxhash64(lit(id_col))).alias("occasion"),
            datediff(lit(end_date), time_col).alias("age"),
            lit(bought).alias("bought"),
        )

    sales = to_interactions(
        filter_sold_lines(purchases), "purchase_id", "purchase_date", bought=True
    )
    events = sales.unionByName(
        to_interactions(browsing, "session_id", "view_timestamp", bought=False)
    )
    # Co-locate each customer's rows so that later steps can pre-aggregate by basket or session before shuffling.
    partitioned = Lanes.of("customer_id", (events, 1)).deal(events, "product_id")
    return (
        partitioned.distinct()
        .drop(LANE)
        .sortWithinPartitions("customer_id", "occasion")
    )


@dataclass(frozen=True)
class NeighbourModel:
    """Item neighbours and popularity ranks learned from all customers' interactions.

    Attributes:
        neighbours: ``weight`` estimates the probability that a basket or session containing ``product_id`` also
            contains ``neighbour``.
        popularity: each product's rank (``place``) by buyer count, with ties broken by lower id.
    """

    neighbours: DataFrame
    popularity: DataFrame

    @classmethod
    def fit(cls, history: DataFrame, num_neighbours: int = 20) -> NeighbourModel:
        """Fit the model on the materialized output of :func:`build_interactions`."""
        by_product = (
            history.select("product_id", "occasion").distinct().groupBy("product_id")
        )
        buyer_counts = (
            customer_products(history.filter("bought"))
            .groupBy("product_id")
            .agg(count("*").alias("buyers"))
        )
        counts = by_product.agg(count("occasion").alias("occasions")).join(
            buyer_counts, "product_id", "left"
        )
        products = materialize(counts.fillna(0, ["buyers"]))
        top_pairs = Cooccurrence.of(history, "occasion", "product_id").top_partners(
            num_neighbours
        )
        weighted_pairs = top_pairs.join(
            products, col("item") == col("product_id")
        ).select(
            "product_id",
            col("partner").alias("neighbour"),
            (col("shared") / (col("occasions") + SHRINKAGE)).alias("weight"),
        )
        return cls(
            weighted_pairs.union(
                products.select("product_id", "product_id", lit(OWN_WEIGHT))
            ),
            with_row_number(products, [desc("buyers"), "product_id"]).select(
                "product_id", "place"
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NeighbourModel:
        return cls(
            spark.read.parquet(f"{path}/neighbours"),
            spark.read.parquet(f"{path}/popularity"),
        )

    def save(self, path: str) -> None:
        write_parquet(self.neighbours, f"{path}/neighbours")
        write_parquet(self.popularity, f"{path}/popularity")

    def recommend(self, history: DataFrame, top_n: int = 10) -> DataFrame:
        """Rank ``top_n`` unpurchased products per buyer in ``history``, padding with popular products at score 0."""
        affinities = materialize(_compute_affinities(history))
        scored = materialize(self._best_scored(affinities, top_n))
        purchased = affinities.filter("bought").select(CUSTOMER_PRODUCT_KEY)
        complete = scored.filter(col("rank") == top_n)
        customers_to_pad = materialize(
            purchased.select("customer_id")
            .distinct()
            .join(complete, "customer_id", "anti")
        )
        exclusions, partial_recs = (
            lookup(df, customers_to_pad, "customer_id", "semi")
            for df in (purchased, scored)
        )
        candidates = self.most_popular(exclusions, top_n).join(
            partial_recs, CUSTOMER_PRODUCT_KEY, "anti"
        )
        fallback_recs = (
            top_k(candidates, ["customer_id"], ["rank"], top_n)
            .join(partial_recs.groupBy("customer_id").count(), "customer_id", "left")
            .select(
                *CUSTOMER_PRODUCT_KEY,
                lit(0.0).alias("score"),
                (col("rank") + zeroifnull("count")).alias("rank"),
            )
        )
        recs = scored.unionByName(fallback_recs.filter(col("rank") <= top_n))
        return recs.select(
            "customer_id", col("rank").cast("int"), "product_id", "score"
        )

    def most_popular(self, purchased: DataFrame, top_n: int = 10) -> DataFrame:
        """Rank the ``top_n`` most popular unpurchased products for each customer in ``purchased``."""
        candidate_limits = purchased.groupBy("customer_id").agg(
            (count("*") + top_n).alias("depth")
        )
        candidates = join_top_n(candidate_limits, self.popularity).join(
            purchased, CUSTOMER_PRODUCT_KEY, "anti"
        )
        return top_k(candidates, ["customer_id"], ["place"], top_n).select(
            *CUSTOMER_PRODUCT_KEY, "rank"
        )

    def _best_scored(self, affinities: DataFrame, top_n: int) -> DataFrame:
        """Rank each customer's unpurchased neighbour products from materialized ``affinities``.

        Neighbours are shuffled as arrays, then exploded and summed per customer.
        """
        neighbours_agg = sort_array(collect_list(struct("weight", "neighbour"))).alias(
            "near"
        )
        neighbour_lists = materialize(
            self.neighbours.groupBy("product_id").agg(neighbours_agg)
        )
        workload = (
            affinities,
            neighbour_lists.agg(zeroifnull(F.max(size("near")))).first()[0] + 1,
        )
        joined = Lanes.of("product_id", workload).join(
            affinities, neighbour_lists, "customer_id", "left"
        )
        # Append each purchased product with a null weight, which marks it for exclusion.
        exclusion = struct(
            lit(None).cast("double").alias("weight"),
            col("product_id").alias("neighbour"),
        )
        candidates = concat(
            coalesce("near", array()),
            when(col("bought"), array(exclusion)).otherwise(array()),
        )
        # Sum in fixed point (millionths) so that scores and tie-breaks don't depend on aggregation order.
        scaled_score = (col("taste") * col("weight") * 1e6).cast("long")
        salting = Lanes.of("customer_id", workload)
        scores = (
            salting.unpack(
                joined.select("customer_id", "taste", candidates.alias("near")),
                "near",
                "neighbour",
            )
            .groupBy("customer_id", LANE, "neighbour")
            .agg(
                (F.sum(scaled_score) / 1e6).alias("score"),
                bool_and(all_not_null("weight")).alias("unbought"),
            )
            .filter("unbought")
        )
        ranked = salting.top_k(
            scores.drop("unbought"), [desc("score"), "neighbour"], top_n
        )
        return ranked.withColumnRenamed("neighbour", "product_id")


def quality(
    recs: DataFrame,
    model: NeighbourModel,
    history: DataFrame,
    purchases: DataFrame,
    held_out: Period,
    top_n: int = 10,
) -> DataFrame:
    """Compare the hit rate of ``recs`` with a popularity baseline, on products first purchased during ``held_out``."""
    purchased = customer_products(history.filter("bought"))
    test_purchases = customer_products(
        filter_sold_lines(purchases).filter(
            all_not_null(*CUSTOMER_PRODUCT_KEY) & held_out.holds("purchase_date")
        )
    )
    prior_purchases = materialize(
        lookup(
            purchased,
            test_purchases.select("customer_id").distinct(),
            "customer_id",
            "semi",
        )
    )
    targets = lookup(
        test_purchases,
        prior_purchases.select("customer_id").distinct(),
        "customer_id",
        "semi",
    )
    targets = targets.join(prior_purchases, CUSTOMER_PRODUCT_KEY, "anti")
    recs_by_metric = {
        "hit_rate": recs,
        "baseline_hit_rate": model.most_popular(prior_purchases, top_n),
    }
    for name, df in recs_by_metric.items():
        targets = targets.join(
            df.select(*CUSTOMER_PRODUCT_KEY, lit(1).alias(name)),
            CUSTOMER_PRODUCT_KEY,
            "left",
        )
    hits = targets.groupBy("customer_id").agg(
        *(zeroifnull(F.max(name)).alias(name) for name in recs_by_metric)
    )
    return hits.agg(
        count("*").alias("customers"),
        *(avg(name).alias(name) for name in recs_by_metric),
    )


def _compute_affinities(history: DataFrame) -> DataFrame:
    """Return each buyer's time-decayed affinity (``taste``) and ``bought`` flag for every product in their history."""
    weight = when(col("bought"), PURCHASE_WEIGHT).otherwise(1) * F.pow(
        0.5, col("age") / HALF_LIFE_DAYS
    )
    buyers = history.filter("bought").select("customer_id").distinct()
    return (
        Lanes.of("customer_id", (history, 1))
        .join(history.drop("occasion"), buyers, "product_id")
        .groupBy(*CUSTOMER_PRODUCT_KEY, LANE)
        .agg(log1p(F.sum(weight)).alias("taste"), bool_or("bought").alias("bought"))
        .drop(LANE)
    )
