"""Identity resolution: link device ids seen together into persons.

Every typed device id of the log is a vertex; each row links its first id to all of its ids.  A
person is a connected component of that graph, named by its smallest id (code-point order).

Connected components run as alternating *large-star* and *small-star* rounds (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014).  Each round is a few DataFrame
aggregations and joins and takes O(log^2 n) rounds in all, where label propagation would take
the graph's diameter.  Nothing is collected to the driver: the graph stays distributed, the
minimum per vertex is a partial aggregate.  Hubs, ids that very many devices share, never gather
their edges in one task: the few hubs' minimums are sent to the edges instead.  Each round's edges
are checkpointed into the session's shared checkpoint folder, which cuts the lineage and lets a lost
executor's work be re-read instead of recomputed from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from adtrail.functions.ids import first_typed_id, typed_id_places, typed_ids
from adtrail.operators.joins import spread_join
from adtrail.session import checkpoint_root


def with_all_ids(log: DataFrame) -> DataFrame:
    """``log`` plus ``ids``: every typed device id of the row (possibly empty)."""
    return log.withColumn("ids", typed_ids())


def id_rows(log: DataFrame, keep: list[str] | None = None,
            ignore: list[str] | None = None) -> DataFrame:
    """Rows that carry at least one device id, with ``first_id``."""
    return (log.select(*(keep or []), first_typed_id(ignore).alias("first_id"))
            .filter(F.col("first_id").isNotNull()))


def identity_vertices(log: DataFrame, ignore: list[str] | None = None) -> DataFrame:
    """Every distinct typed device id."""
    return log.select(F.explode(typed_id_places(ignore)).alias("id")).filter("id is not null").distinct()


def log_links(log: DataFrame, ignore: list[str] | None = None) -> DataFrame:
    """Links ``(src, dst)`` from each row's first id to all of its ids, repeats included."""
    return log.select(first_typed_id(ignore).alias("src"), F.explode(typed_id_places(ignore)).alias("dst")).filter(
        "dst is not null")


def identity_edges(log: DataFrame, ignore: list[str] | None = None) -> DataFrame:
    """A star per row from its first id to each of its ids, itself included; repeats collapse."""
    return log_links(log, ignore).distinct()


def _oriented(edges: DataFrame) -> DataFrame:
    """Undirected edges as distinct ``(a, b)`` pairs with ``a > b``; self-loops dropped."""
    return (edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
            .filter(F.col("a") != F.col("b"))
            .distinct())


def _with_least(edges: DataFrame, least: DataFrame, vertex: str, total: int) -> DataFrame:
    """``edges`` with the minimum ``m`` of their ``vertex``; ``least`` also has its edges' number."""
    return spread_join(edges, least.drop("n"), vertex, least, total)


def _large_star(e: DataFrame, total: int) -> DataFrame:
    # For each vertex u, m(u) is the smallest of u and its neighbours; every neighbour larger
    # than u is re-linked to m(u).
    sym = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v")))
    mins = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count("*").alias("n"))
    # Repeated links are harmless to the small-star step, whose result is made distinct.
    return (_with_least(sym.filter(F.col("v") > F.col("u")), mins, "u", total)
            .select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame, total: int) -> DataFrame:
    # For each vertex u, its smaller neighbours and u itself are re-linked to the smallest of
    # them.  Edges are oriented, so u's smaller neighbours are the b of its (u, b) edges.
    mins = e.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    linked = (_with_least(e, mins, "a", total)
              .filter(F.col("b") != F.col("m"))
              .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return linked.unionByName(mins.select("a", F.col("m").alias("b"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every vertex has at most one link and it points at a root (a vertex with no
    link of its own).  Then each component is a star around its smallest id: the fixpoint."""
    out = e.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    branching = out.filter(F.col("n") > 1).select("a")
    chained = e.join(out.select(F.col("a").alias("b")), "b", "left_semi").select("a")
    return branching.unionByName(chained).isEmpty()


def _checkpoint_counted(e: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``e`` and return it with its row count, gathered by the checkpoint job
    itself rather than by another pass."""
    obs = Observation()
    stored = e.observe(obs, F.count(F.lit(1)).alias("n")).checkpoint()
    return stored, obs.get["n"]


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex reachable from it, direction ignored.

    ``vertices`` has ``id``; ``edges`` has ``src`` and ``dst`` of the same type.  Returns
    ``(id, component)``, one row per vertex; a vertex without edges is its own component.
    Rounds go on until the edges are settled; their number grows with the logarithm of the graph.

    The exact star-forest test runs only after a round that leaves the number of edges
    unchanged - a settled graph always does - so most rounds need no extra pass; the answer
    rests on the exact test alone.
    """
    checkpoint_root(vertices.sparkSession)
    e, count = _checkpoint_counted(_oriented(edges))
    while True:
        # The small star reads the large star's links several times, so they are stored first.
        links, total = _checkpoint_counted(_large_star(e, count))
        e, new_count = _checkpoint_counted(_small_star(links, total))
        if new_count == count and _is_star_forest(e):
            break
        count = new_count
    labels = e.select(F.col("a").alias("id"), F.col("b").alias("component"))
    # The labels are read several times by the jobs built on them, so they are stored once.
    return (vertices.select("id").distinct()
            .join(labels, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component"))
            .checkpoint())


def log_components(log: DataFrame, ignore: list[str] | None = None) -> DataFrame:
    """Persons of the log: ``(id, component)`` for every typed device id not in ``ignore``."""
    # The components job makes its edges distinct itself, after orienting them.
    return connected_components(identity_vertices(log, ignore), log_links(log, ignore))


def attach_component(log: DataFrame, components: DataFrame,
                     keep: list[str] | None = None, ignore: list[str] | None = None) -> DataFrame:
    """Key each row that carries an id by the person of its first id.  A row is attached once,
    through its first id only.  Returns the ``keep`` columns, ``first_id`` and ``user_id``."""
    keep = keep if keep is not None else ["sessionid", "requestmode"]
    comp = components.select(F.col("id").alias("first_id"), F.col("component").alias("user_id"))
    rows = id_rows(log, keep, ignore)
    counts = id_rows(log, [], ignore).groupBy("first_id").agg(F.count("*").alias("n"))
    return spread_join(rows, comp, "first_id", counts, log.count()).select(*keep, "first_id", "user_id")


def identity_component_sizes(log: DataFrame, components: DataFrame) -> DataFrame:
    """How many persons have each number of ids, and how many log rows they hold."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("n_ids"))
    rows = (attach_component(log, components, keep=[])
            .groupBy(F.col("user_id").alias("component")).agg(F.count(F.lit(1)).alias("rows")))
    return (sizes.join(rows, "component", "left")
            .groupBy("n_ids")
            .agg(F.count(F.lit(1)).alias("components"),
                 F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("log_rows")))


def shared_ids(log: DataFrame, least: int = 2) -> DataFrame:
    """``(id, other_kind, n_ids)``: ids that share rows with ``least`` or more different ids of one
    other kind.  Such ids are placeholders, or devices that passed on, and join strangers."""
    ids = typed_ids()
    pairs = (log.select(F.explode(ids).alias("id"), ids.alias("ids"))
             .select("id", F.explode("ids").alias("other")).filter("id <> other").distinct())
    # Distinct pairs are spread by both ids, so a placeholder's partners are counted in many tasks.
    return (pairs.groupBy("id", F.substring_index("other", ":", 1).alias("other_kind"))
            .agg(F.count("*").alias("n_ids")).filter(F.col("n_ids") >= least))
