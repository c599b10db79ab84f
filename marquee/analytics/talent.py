"""Revenue and graph centrality metrics for directors and actors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.documents import listed_names
from marquee.functions.numbers import coalesce_zero, total
from marquee.operators.joins import join_skewed
from marquee.plans.daily import with_gross
from marquee.sources.scratch import frees_scratch, materialize

DAMPING = 0.85

_STEPS_PER_CHECKPOINT = 4

# Maximum team size for which members are expanded into pairs with a self-join.
SMALL_TEAM_THRESHOLD = 16


def aggregate_talent_revenue(staged: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute movie count, total gross, top-grossing movie and mean rating per person and role."""
    return (
        with_gross(movies, staged)
        .withColumns({"gross": coalesce_zero("gross"), "actor": F.col("actors")})
        .unpivot(
            ["imdb_id", "gross", "imdb_rating"], ["director", "actor"], "role", "names"
        )
        .withColumn("person", F.explode(listed_names(F.col("names"))))
        .groupBy("person", "role")
        .agg(
            F.count("*").alias("movie_count"),
            total("gross").alias("total_revenue"),
            F.min_by("imdb_id", F.struct(-F.col("gross"), "imdb_id")).alias(
                "best_imdb_id"
            ),
            F.avg(F.col("imdb_rating").cast("double")).alias("avg_rating"),
        )
    )


def _build_team_credits(movies: DataFrame) -> DataFrame:
    """Return one row per `person` and distinct `team`, with the team's size and movie count."""
    people = F.array_union(
        listed_names(F.col("director")), listed_names(F.col("actors"))
    )
    return (
        movies.groupBy(F.sort_array(people).alias("people"))
        .agg(F.min("imdb_id").alias("team"), F.count("*").alias("movies"))
        .withColumns({"size": F.size("people"), "person": F.explode("people")})
        .filter(F.col("size") > 1)
        .drop("people")
    )


def _compute_team_signatures(credits: DataFrame) -> DataFrame:
    """Return each person's largest team and signature (`circle`), a 128-bit hash of their teams."""
    largest_team = F.max(F.struct("size", "team"))
    digest = [F.bit_xor(F.xxhash64(F.lit(seed), "team")) for seed in range(2)]
    return credits.groupBy("person").agg(
        largest_team["team"].alias("main_team"),
        largest_team["size"].alias("main_size"),
        F.array(*digest).alias("circle"),
    )


def _count_members_outside_largest_team(memberships: DataFrame) -> DataFrame:
    """For each signature, count the people in its other teams who are not in its largest team."""
    colleagues = memberships.select(
        "team", F.col("circle").alias("colleagues"), "people"
    )
    main_team_members = colleagues.select(
        F.col("team").alias("main_team"), "colleagues"
    )
    return (
        memberships.filter(F.col("team") != F.col("main_team"))
        .select("circle", "main_team", "team")
        .join(colleagues, "team")
        .drop("team")
        .distinct()
        .join(main_team_members, ["main_team", "colleagues"], "left_anti")
        .groupBy("circle")
        .agg(F.sum("people").alias("beyond"))
    )


def _count_small_team_partners(credits: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count each person's small-team partners, excluding any they also share a large team with."""
    partner_credits = credits.selectExpr(
        "team", "person AS partner", "circle AS partner_circle"
    )
    pairs = materialize(
        credits.join(partner_credits, "team")
        .filter("person != partner")
        .select("person", "partner", "circle", "partner_circle")
        .distinct()
    )
    signature_cols = ["circle", "partner_circle"]
    large_teams = memberships.select("circle", "team")
    candidate_teams = join_skewed(
        pairs.select(signature_cols).dropna().distinct(), large_teams, ["circle"]
    )
    shared_teams = candidate_teams.join(
        large_teams.toDF("partner_circle", "team"), ["partner_circle", "team"], "semi"
    )
    small_only_pairs = join_skewed(
        pairs,
        shared_teams.select(signature_cols).distinct(),
        signature_cols,
        "left_anti",
    )
    return small_only_pairs.groupBy("person").agg(F.count("*").alias("partners"))


def _count_distinct_partners(credits: DataFrame) -> DataFrame:
    """Count each person's distinct partners without expanding large teams into pairs.

    People in the same set of large teams share a signature, so their large-team partners are
    counted once. Only small teams are expanded, to fewer than `SMALL_TEAM_THRESHOLD` rows per
    credit.
    """
    is_small = F.col("size") <= SMALL_TEAM_THRESHOLD
    signatures = materialize(_compute_team_signatures(credits.filter(~is_small)))
    signature_groups = signatures.groupBy("circle", "main_team").agg(
        F.min("person").alias("person"), F.count("*").alias("people")
    )
    memberships = materialize(
        credits.filter(~is_small).join(signature_groups, "person")
    )
    large_team_partners = join_skewed(
        signatures, _count_members_outside_largest_team(memberships), ["circle"], "left"
    ).select(
        "person", (F.col("main_size") - 1 + F.zeroifnull("beyond")).alias("partners")
    )
    small_team_credits = join_skewed(
        credits.filter(is_small), signatures, ["person"], "left"
    )
    partner_counts = large_team_partners.union(
        _count_small_team_partners(small_team_credits, memberships)
    )
    return partner_counts.groupBy("person").agg(
        F.sum("partners").alias("partner_count")
    )


@frees_scratch
def influence(movies: DataFrame, steps: int = 20) -> DataFrame:
    """Compute PageRank on the collaboration graph, weighting edges by shared movie count.

    Contributions are aggregated per team rather than per pair: each member receives the team total
    minus their own contribution. A team of n therefore costs n rows per iteration, not n squared.
    """
    credits = materialize(_build_team_credits(movies))
    weighted_degree = F.sum(F.col("movies") * (F.col("size") - 1)).alias("weight")
    people = materialize(credits.groupBy("person").agg(weighted_degree))
    edges = materialize(
        credits.join(people, "person").select("person", "team", "movies", "weight")
    )
    contribution = F.col("influence") * F.col("movies") / F.col("weight")
    received = F.sum(contribution).over(Window.partitionBy("team")) - contribution
    scores = people.select("person", F.lit(1.0).alias("influence"))
    for step in range(1, steps + 1):
        scores = (
            join_skewed(edges, scores, ["person"])
            .select("person", received.alias("received"))
            .groupBy("person")
            .agg((1 - DAMPING + DAMPING * F.sum("received")).alias("influence"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return _count_distinct_partners(credits).join(scores, "person")
