"""Streaming tables built from job postings: daily counts, listing spells and flows."""

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionflow.functions.basics import total
from regionflow.functions.clock import local_day, utc_time
from regionflow.operators.ads import ad_keys, ad_sightings
from regionflow.operators.flows import filter_reasons, routed_moves, score_routes
from regionflow.operators.frames import union_by_name
from regionflow.schemas import FLOWS
from regionflow.sources.keyed_table import KeyedTable
from regionflow.sources.sighting_log import log_new_sightings
from regionflow.streaming.live_table import LiveTable

# A sighting is late if the delay from fetched_at to landed_at exceeds this threshold.
LATENESS_THRESHOLD = timedelta(hours=1)

# Session gap: an ad that is not seen for longer than this starts a new spell.
SPELL_GAP = timedelta(hours=72)

_SPELLS_SCHEMA = "array<struct<spell_start timestamp_ntz, spell_end timestamp_ntz, sightings bigint>>"


class DailyOpenings(LiveTable):
    """Total and late-arriving sighting counts per local day, state and category.

    Sightings are deduplicated and counted by fetch date (event time), regardless of arrival time.
    """

    _KEYS = ("day", "state", "category")

    @cached_property
    def _counts(self) -> KeyedTable:
        schema = "day date, state string, category string, openings bigint, late_openings bigint"
        return self._open("daily_openings", schema, self._KEYS, cluster_by="day")

    def changes(self, postings: DataFrame) -> DataFrame:
        is_late = F.col("landed_at") > F.col("fetched_at") + F.lit(LATENESS_THRESHOLD)
        return postings.where(F.isnotnull("state") & F.isnotnull("category")).select(
            "sighting_id",
            "landed_at",
            local_day("fetched_at").alias("day"),
            "state",
            "category",
            is_late.cast("int").alias("late_openings"),
        )

    def apply(self, batch_id: str, changes: DataFrame) -> None:
        if batch_id in self._counts.batches:
            return
        new_sightings = log_new_sightings(
            changes, f"{self.folder}/sightings", batch_id, self._counts.batches
        )
        increments = new_sightings.select(
            *self._KEYS, F.lit(1).alias("openings"), "late_openings"
        )
        self._counts.merge(batch_id, increments, self._add_up)

    def read(self) -> DataFrame:
        return self._counts.read()

    def _add_up(self, counts: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("openings", "late_openings")]
        return counts.groupBy(*self._KEYS).agg(*sums)


class AdSpells(LiveTable):
    """Each ad's sightings, sessionized into continuous listing periods (spells).

    An ad's spells are stored and replaced as one array, so a late sighting can merge two of them.
    Spells are at least ``SPELL_GAP`` apart, so the time range covered bounds the array size.
    """

    @cached_property
    def _ads(self) -> KeyedTable:
        return self._open("ad_spells", f"url string, spells {_SPELLS_SCHEMA}", ["url"])

    def changes(self, postings: DataFrame) -> DataFrame:
        return ad_sightings(postings).select(
            "sighting_id", "fetched_at", "landed_at", "url"
        )

    def apply(self, batch_id: str, changes: DataFrame) -> None:
        if batch_id in self._ads.batches:
            return
        new_sightings = log_new_sightings(
            changes, f"{self.folder}/sightings", batch_id, self._ads.batches
        )
        initial_spell = _build_spell(F.col("fetched_at"), F.col("fetched_at"), F.lit(1))
        self._ads.merge(
            batch_id,
            new_sightings.select("url", F.array(initial_spell).alias("spells")),
            unite_spells,
        )

    def read(self) -> DataFrame:
        return self._ads.read().select("url", F.inline("spells"))


class FlowPressure(LiveTable):
    """The flow table, updated incrementally from the posting and census record streams.

    A single streaming aggregation maintains route and state totals. Each micro-batch upserts
    the changed totals and rescores the routes without rereading the raw data.
    """

    _KEYS = ("origin", "destination", "state")

    def __init__(
        self, spark: SparkSession, folder: str, partitions: int | None = None
    ) -> None:
        """For low-cardinality keys, set ``partitions`` below the session's to limit small files."""
        super().__init__(spark, folder)
        self._partitions = partitions

    @cached_property
    def _totals(self) -> KeyedTable:
        key_schema = "origin string, destination string, state string"
        return self._open(
            "totals", f"{key_schema}, migrants bigint, job_openings bigint", self._KEYS
        )

    @cached_property
    def _flows(self) -> KeyedTable:
        return self._open("flows", FLOWS.toDDL(), ["origin", "destination"])

    def changes(self, postings: DataFrame, records: DataFrame) -> DataFrame:
        moves = routed_moves(filter_reasons(records)).select(
            "origin", "destination", "persons"
        )
        openings = postings.where(F.isnotnull("state")).select("state", "title")
        agg_exprs = [
            total("persons").alias("migrants"),
            F.count("title").alias("job_openings"),
        ]
        return union_by_name(moves, openings).groupBy(*self._KEYS).agg(*agg_exprs)

    def apply(self, batch_id: str, changes: DataFrame) -> None:
        self._totals.upsert(batch_id, self._stage(changes))
        totals = self._totals.read()
        routes = totals.where(F.isnull("state")).select(
            "origin", "destination", "migrants"
        )
        openings = totals.where(F.isnotnull("state")).select("state", "job_openings")
        self._flows.replace(batch_id, score_routes(routes, openings))

    def read(self) -> DataFrame:
        return self._flows.read()

    def _stream_settings(self) -> dict[str, str]:
        return (
            {"spark.sql.shuffle.partitions": str(self._partitions)}
            if self._partitions
            else {}
        )


def unite_spells(ads: DataFrame, gap: timedelta = SPELL_GAP) -> DataFrame:
    """Return one row of ``url`` and ``spells`` per ad, merging spells at most ``gap`` apart."""
    # Spells that start in the same gap-sized time bucket always merge. Pre-aggregating before the
    # shuffle leaves one partial spell per bucket, no matter how often an ad was seen.
    seconds = F.timestamp_diff("SECOND", utc_time(datetime.min), F.col("spell_start"))
    time_bucket = F.floor(seconds / gap.total_seconds())
    partial_spell = _build_spell(
        F.min("spell_start"), F.max("spell_end"), F.sum("sightings")
    ).alias("piece")
    preaggregated = (
        ads.select("url", F.inline("spells"))
        .groupBy("url", time_bucket)
        .agg(partial_spell)
    )

    def merge_or_append(acc: Column, next_spell: Column) -> Column:
        last_spell = F.try_element_at(acc, F.lit(-1))
        merged_spell = _build_spell(
            last_spell.spell_start,
            F.greatest(last_spell.spell_end, next_spell.spell_end),
            last_spell.sightings + next_spell.sightings,
        )
        updated_spells = F.array_append(
            F.slice(acc, 1, F.array_size(acc) - 1), merged_spell
        )
        is_within_gap = next_spell.spell_start <= last_spell.spell_end + F.lit(gap)
        return F.when(is_within_gap, updated_spells).otherwise(
            F.array_append(acc, next_spell)
        )

    sorted_spells = F.sort_array(F.collect_list("piece"))
    spells = F.aggregate(
        sorted_spells, F.array().cast(_SPELLS_SCHEMA), merge_or_append
    ).alias("spells")
    return preaggregated.groupBy(*ad_keys()).agg(spells).select("url", "spells")


def _build_spell(start: Column, end: Column, sightings: Column) -> Column:
    return F.struct(
        start.alias("spell_start"),
        end.alias("spell_end"),
        sightings.cast("bigint").alias("sightings"),
    )
