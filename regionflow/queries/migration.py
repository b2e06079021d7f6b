"""Queries for state- and town-level migration flows and migration network analysis."""

from pyspark.sql import DataFrame, SparkSession

from regionflow.analytics import migration
from regionflow.network import areas, attraction, balancing, communities, hubs
from regionflow.operators import towns
from regionflow.operators.flows import work_routes
from regionflow.sources.tables import Tables


def town_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the town-level flow table.

    A town's openings are the postings with a title and an exact location match. Towns missing from
    the gazetteer keep their routes and have no openings.
    """
    tables = Tables(spark, data_dir)
    return towns.town_flows(
        tables["migration_records"], tables["towns"], tables["job_postings"]
    )


def state_migration_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute work inflow, outflow, net migration and job supply per state.

    Intra-state moves are counted separately as ``internal``, so ``net`` sums to 0 across all
    states.
    """
    tables = Tables(spark, data_dir)
    return migration.state_balance(
        work_routes(tables["migration_records"]), tables["job_postings"]
    )


def top_origins_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three origin towns by work migrants for each destination town.

    ``share`` is relative to the town's total inflow, so it shows how concentrated that inflow is.
    """
    return migration.top_origins(_load_town_links(spark, data_dir))


def corridor_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow, counterflow and asymmetry for each town pair with work migration.

    ``one_sidedness`` is the net flow divided by the total of both directions: 0 for a balanced flow
    and 1 for a one-way flow.
    """
    return migration.corridor_balance(Tables(spark, data_dir)["migration_records"])


def migration_reason_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all migration by destination, reason and sex, with subtotals.

    Includes both work and non-work moves. ``level`` distinguishes subtotal rows from rows with a
    null state or reason.
    """
    return migration.reason_rollup(Tables(spark, data_dir)["migration_records"])


def migration_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket work and non-work migration into distance bands per destination state.

    Uses the straight-line distance between the two towns. Records without coordinates for both
    towns fall into the ``unknown`` band.
    """
    tables = Tables(spark, data_dir)
    return migration.distance_bands(tables["migration_records"], tables["towns"])


def heavy_town_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter town routes, which carry at least 0.1% of all work migrants.

    Only positive counts are used. Totals are exact, although the many low-volume routes are never
    aggregated individually.
    """
    return migration.heavy_routes(Tables(spark, data_dir)["migration_records"])


def town_attraction_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score towns by weighted PageRank on the work migration graph.

    Scores are accurate to within 0.1% and sum to 1. A town that attracts workers from other
    high-ranking towns scores higher than its ``inflow`` suggests.
    """
    return attraction.attraction_rank(_load_town_links(spark, data_dir))


def labour_market_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group towns into areas connected by strong, short-distance work migration links.

    A link qualifies if it is under 50 km and carries at least 5% of its origin's outflow. Each area
    is identified by its smallest town id.
    """
    return areas.labour_market_areas(
        _load_town_links(spark, data_dir), Tables(spark, data_dir)["towns"]
    )


def migration_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each town's root by following its chain of top destinations.

    A town's parent is its top destination, provided that destination has a higher inflow than the
    town itself. ``depth`` is the number of hops to the root, a town with no parent.
    """
    return areas.migration_basins(_load_town_links(spark, data_dir))


def migration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of towns with far more internal than external work migration.

    Unlike labour market areas, communities need no distance or threshold: they are found by
    maximising modularity. Each is identified by its smallest town id.
    """
    return communities.migration_communities(_load_town_links(spark, data_dir))


def steps_to_job_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops along existing routes from each town to one of the ten largest job hubs.

    Links are directed and have no distance limit. Both result columns are null for a town that
    cannot reach any hub.
    """
    tables = Tables(spark, data_dir)
    gazetteer = tables["towns"]
    openings = towns.town_openings(gazetteer, tables["job_postings"])
    return hubs.steps_to_hubs(_load_town_links(spark, data_dir), gazetteer, openings)


def flow_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance town flows towards current openings, preserving each origin's outflow.

    Estimates where migrants would go if they followed job supply along existing routes. Runs ten
    iterations of iterative proportional fitting.
    """
    tables = Tables(spark, data_dir)
    openings = towns.town_openings(tables["towns"], tables["job_postings"])
    return balancing.balance_flows(_load_town_links(spark, data_dir), openings)


def _load_town_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return towns.town_links(Tables(spark, data_dir)["migration_records"])
