"""Record matching: duplicate candidates within blocks, and clusters by transitive linking.

Records are blocked on an exact key (normalised name, country, city). Candidate pairs are the
pairs inside a block, which is the requested output. Clusters never build pairs: every record
links to one representative of its block (a star), and to the representative of each block
whose name is a word prefix of its own, so the edge count grows linearly with the records.
Connected components then follow from iterative minimum-label propagation over those edges,
with lineage cut by checkpoints in the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mdrecon.functions.text import name_key
from mdrecon.session import shared_root


def blocked_records(df: DataFrame, id_col: str, name_col: str, block_cols: Sequence[str]
                    ) -> DataFrame:
    """Distinct ``(id, name_key, block columns)`` of records with every part present and a
    non-empty name key."""
    cols = [id_col, name_col, *block_cols]
    usable = df.select(*cols)
    for c in cols:
        usable = usable.where(F.col(c).isNotNull())
    return (
        usable.select(F.col(id_col).alias("id"), name_key(name_col).alias("name_key"),
                      *block_cols)
        .where(F.col("name_key") != "")
        .distinct()
    )


def duplicate_pairs(records: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Distinct id pairs ``a < b`` sharing a name key and block, with the smallest shared key."""
    on = ["name_key", *block_cols]
    a = records.select(F.col("id").alias("id_a"), *on)
    b = records.select(F.col("id").alias("id_b"), *on)
    return (
        a.join(b, on)
        .where(F.col("id_a") < F.col("id_b"))
        .groupBy("id_a", "id_b")
        .agg(F.min("name_key").alias("name_key"))
    )


def _word_prefixes(col: str):
    words = F.split(F.col(col), " ")
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
        lambda i: F.when(F.size(words) > 1, F.array_join(F.slice(words, 1, i), " ")),
    )


def link_edges(records: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Edges ``(src, dst)`` linking records whose name keys are equal or where one key is the
    other followed by a space and more text, within the same block. Linear in the records."""
    group = ["name_key", *block_cols]
    reps = records.groupBy(*group).agg(F.min("id").alias("rep"))
    star = records.join(reps, group).select(F.col("id").alias("src"), F.col("rep").alias("dst"))
    prefixes = records.select(
        "id", *block_cols, F.explode(_word_prefixes("name_key")).alias("name_key")
    ).where(F.col("name_key").isNotNull())
    to_prefix = prefixes.join(reps, group).select(F.col("id").alias("src"),
                                                  F.col("rep").alias("dst"))
    return star.unionByName(to_prefix).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge, the component being the smallest node
    of its connected component.

    Each round rewires edges in two steps. First every node hands its larger neighbours to its
    smallest neighbour, then every node hands its smaller neighbours to the smallest of them. Long
    chains halve in each round, so their number grows with the logarithm of the longest chain.
    Rounds end when the edges stay the same: each node then points to its component's smallest.
    """
    shared_root(edges.sparkSession)
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("parent")
    ).distinct().checkpoint()
    state = None
    while (found := _edge_state(links)) != state:
        state = found
        around = links.unionByName(links.select(F.col("parent").alias("node"),
                                                F.col("node").alias("parent")))
        smallest = around.groupBy("node").agg(F.least("node", F.min("parent")).alias("best"))
        links = around.join(smallest, "node").where(F.col("parent") > F.col("node")).select(
            F.col("parent").alias("node"), F.col("best").alias("parent")).distinct()
        smallest = links.groupBy("node").agg(F.min("parent").alias("best"))
        links = links.join(smallest, "node").select(F.explode(F.array(
            F.struct("node", F.col("best").alias("parent")),
            F.struct(F.col("parent").alias("node"), F.col("best").alias("parent")),
        )).alias("link")).select("link.*").where(F.col("node") != F.col("parent"))
        links = links.distinct().checkpoint()
    roots = links.select(F.col("parent").alias("node")).distinct()
    return links.select("node", F.col("parent").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def _edge_state(links: DataFrame) -> tuple:
    """The number of edges and a checksum that doesn't depend on their order."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)")))
                 .first())
