"""Data quality checks and state name correction for census records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regionflow.functions.basics import total
from regionflow.operators.flows import STATES, openings_by_state, score_routes
from regionflow.operators.skew import lookup
from regionflow.operators.towns import DESTINATION, ORIGIN
from regionflow.schemas import FLOWS
from regionflow.workspace import materialize

STATE_COLUMNS = (STATES.moved_from, STATES.moved_to)

# Maximum Levenshtein distance at which a misspelled state name is corrected.
MAX_EDIT_DISTANCE = 2

# Maps each check to its failure condition. ``unlisted_<column>`` is true when the column has a
# non-null value that is not in the state list or the gazetteer.
CHECKS = {
    "missing_state": "state_of_last_residence IS NULL OR state_of_enumeration IS NULL",
    "unknown_state": "unlisted_state_of_last_residence OR unlisted_state_of_enumeration",
    "missing_persons": "persons IS NULL",
    "negative_count": "least(persons, males, females) < 0",
    "sex_mismatch": "CAST(males AS decimal(20)) + females <> persons",
    "unknown_town": "unlisted_origin_town_id OR unlisted_dest_town_id",
}


def check_records(records: DataFrame, states: DataFrame, towns: DataFrame) -> DataFrame:
    """Add ``failed_checks``, a comma-separated list of the checks that each record fails."""
    references = dict.fromkeys(STATE_COLUMNS, states.select("state"))
    references |= dict.fromkeys((ORIGIN, DESTINATION), towns.select("town_id"))
    flagged = records
    for column, reference in references.items():
        flagged = (
            lookup(
                flagged,
                reference.toDF(column).withColumn("listed", F.lit(True)),
                [column],
            )
            .withColumn(f"unlisted_{column}", F.isnotnull(column) & F.isnull("listed"))
            .drop("listed")
        )
    failures = [F.when(F.expr(condition), name) for name, condition in CHECKS.items()]
    return flagged.select(
        *records.columns, F.concat_ws(",", *failures).alias("failed_checks")
    )


def summarize_checks(checked: DataFrame) -> DataFrame:
    """Count failures per check, quarantined records and duplicates for each delivery date."""
    row_counts = checked.groupBy(*checked.columns).agg(F.count("*").alias("copies"))
    failed = F.col("failed_checks")
    return row_counts.groupBy("received_on").agg(
        F.sum("copies").alias("records"),
        *[
            total("copies", F.find_in_set(F.lit(name), failed) > 0).alias(name)
            for name in CHECKS
        ],
        total("copies", failed != "").alias("quarantined"),
        (F.sum("copies") - F.count("*")).alias("repeats"),
    )


def nearest_states(
    spellings: DataFrame, states: DataFrame, max_edits: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return the closest ``state`` and edit ``distance`` for each distinct matched ``spelling``.

    Exact matches take precedence. Otherwise names are trimmed and lowercased for comparison, with
    ties broken by state name. Two strings within ``max_edits`` edits share a variant with at most
    that many characters deleted from each, so an equi-join on deletion variants finds every match
    without a cross join.
    """
    names = states.select("state", F.lower(F.trim("state")).alias("name"))
    max_name_length = names.agg(F.max(F.length("name"))).scalar()
    texts = spellings.select("spelling", F.lower(F.trim("spelling")).alias("text"))
    texts = texts.where(F.length("text") <= max_name_length + max_edits)
    candidates = texts.withColumn(
        "remainder", F.explode(_deletion_variants("text", max_edits))
    ).join(
        names.withColumn("remainder", F.explode(_deletion_variants("name", max_edits))),
        "remainder",
    )
    sort_key = F.struct(F.col("state") != F.col("spelling"), "distance", "state")
    return (
        candidates.withColumn("distance", F.levenshtein("text", "name"))
        .where(F.col("distance") <= max_edits)
        .groupBy("spelling")
        .agg(F.min(sort_key).alias("best"))
        .select("spelling", "best.state", "best.distance")
    )


def match_state_names(records: DataFrame, states: DataFrame) -> DataFrame:
    """Return each distinct state spelling with its frequency, matched state and match type."""
    mentions = records.select(
        F.explode(F.array(*STATE_COLUMNS)).alias("spelling")
    ).dropna()
    spellings = materialize(
        mentions.groupBy("spelling").agg(F.count("*").alias("mentions"))
    )
    match_type = (
        F.when(F.col("state") == F.col("spelling"), "exact")
        .when(F.col("distance") == 0, "folded")
        .when(F.col("distance") > 0, "fuzzy")
        .otherwise("none")
    )
    matched = spellings.join(nearest_states(spellings, states), "spelling", "left")
    return matched.withColumn("match", match_type)


def repaired_flows(
    routes: DataFrame, states: DataFrame, postings: DataFrame
) -> DataFrame:
    """Build the flow table with fuzzy-matched state names, dropping unmatched routes.

    ``repaired_migrants`` counts the migrants contributed by routes with a misspelled endpoint.
    """
    raw_columns = {"origin": "spelled_origin", "destination": "spelled_destination"}
    routes = materialize(routes.withColumnsRenamed(raw_columns))
    spellings = routes.select(
        F.explode(F.array(*raw_columns.values())).alias("spelling")
    )
    corrections = nearest_states(spellings.distinct(), states).select(
        "spelling", "state"
    )
    for endpoint, raw_column in raw_columns.items():
        routes = lookup(
            routes, corrections.toDF(raw_column, endpoint), [raw_column], "inner"
        )

    is_corrected = F.array(*raw_columns) != F.array(*raw_columns.values())
    repaired = routes.groupBy("origin", "destination").agg(
        total("migrants").alias("migrants"),
        total("migrants", is_corrected).alias("repaired_migrants"),
    )
    flows = score_routes(repaired, openings_by_state(postings))
    return flows.select(*FLOWS.names, "repaired_migrants")


def _deletion_variants(column: str, max_deletions: int) -> Column:
    """Return all strings formed by deleting up to ``max_deletions`` characters from ``column``."""

    def delete_one_char(word: Column) -> Column:
        # The position past the end deletes nothing, so the original string is included.
        positions = F.sequence(F.lit(1), F.length(word) + 1)
        return F.transform(
            positions, lambda position: F.overlay(word, F.lit(""), position, 1)
        )

    variants = F.array(column)
    for _ in range(max_deletions):
        variants = F.array_distinct(F.flatten(F.transform(variants, delete_one_char)))
    return variants
