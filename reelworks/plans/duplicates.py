"""Duplicate detection for films listed under multiple ids in the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.operators.graphs import connected_components
from reelworks.operators.joins import join_lookup
from reelworks.sources.scratch import materialize

_TITLE_COLUMNS = ["title", "original_title"]


def duplicate_film_clusters(films: DataFrame) -> DataFrame:
    """Return each film's ``cluster_id`` (the lowest id among its transitive matches) and ``cluster_size``.

    Two films from the same year match if they have the same title or the same original title. Blank titles
    never match. To avoid pairwise joins, each film points to the lowest id with the same title, and only
    a film whose two titles point to different ids adds an edge to the graph.
    """
    films = materialize(films.select("movie_id", "year", *_TITLE_COLUMNS))
    match_keys = ["year", "name_column", "name"]
    titles = films.unpivot(
        ["movie_id", "year"], _TITLE_COLUMNS, "name_column", "name"
    ).where(F.trim("name") != "")
    duplicate_titles = (
        titles.groupBy(*match_keys)
        .agg(F.min("movie_id").alias("anchor"), F.count(F.lit(1)).alias("films"))
        .where(F.col("films") > 1)
    )
    edges = materialize(
        join_lookup(titles, duplicate_titles, match_keys)
        .groupBy("movie_id")
        .agg(F.min("anchor").alias("a"), F.max("anchor").alias("b"))
    )

    components = connected_components(edges).toDF("a", "component")
    members = materialize(
        join_lookup(edges, components, ["a"], "left").select(
            "movie_id", F.coalesce("component", "a").alias("component")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("movie_id").alias("lowest"), F.count(F.lit(1)).alias("size")
    )
    return (
        films.select("movie_id")
        .join(join_lookup(members, clusters, ["component"]), "movie_id", "left")
        .select(
            "movie_id",
            F.coalesce("lowest", "movie_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )
