"""Station history: latest records, versioning, change detection and upgrade tracking.

Records are first deduplicated to one per station and snapshot, and high-volume duplicates are
dropped before any shuffle. A station's window partition therefore holds at most one row per
snapshot, however often the feed repeated that station.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from chargegap.functions.metrics import BusyWeights
from chargegap.functions.text import network_key
from chargegap.operators.cleaning import clean_stations
from chargegap.operators.lookups import SMALL_TABLE_ROWS, broadcast_if_small
from chargegap.operators.periods import get_adjacent_periods
from chargegap.operators.ranking import get_latest_per_key
from chargegap.operators.shortlists import is_upgrade_candidate
from chargegap.operators.watchlist import busy_metrics
from chargegap.schemas import (
    CLEAN_RECORDS,
    CLEAN_STATIONS,
    DCFC,
    LEVEL2,
    STATION_COLUMNS,
)
from chargegap.sources import scratch

RECENCY_COLUMNS = ("snapshot_id", "record_id")
TRACKED_COLUMNS = ("station_name", "ev_network", "zip", LEVEL2, DCFC)

_COMPARED_COLUMNS = tuple(name for name in STATION_COLUMNS if name != "id")

# Deduplication is worth a separate shuffle if one id's duplicates would add this fraction to an
# average task, or if a whole snapshot has this many records per station.
_HOT_KEY_TASK_SHARE = 0.25
_REPLAYED_RECORDS_PER_STATION = 1.5


def clean_records(history: DataFrame) -> DataFrame:
    """Return the cleaned, mappable history records with their record and snapshot ids."""
    return clean_stations(history).select(CLEAN_RECORDS.names)


def filter_records_with_id(records: DataFrame) -> DataFrame:
    """Return the records with a non-null station id."""
    return records.filter(col("id").isNotNull())


def get_latest_records(
    records: DataFrame, order_by: Sequence[str] = RECENCY_COLUMNS
) -> DataFrame:
    """Return the latest record for each station id, dropping records with a null id."""
    return get_latest_per_key(filter_records_with_id(records), ["id"], order_by)


def one_row_per_station(
    records: DataFrame, order_by: Sequence[str] = RECENCY_COLUMNS
) -> DataFrame:
    """Keep the latest record per id and all null-id records, which have no key to deduplicate on.

    Rows are identified by position, so input order must be deterministic across task retries.
    This holds for rows read from files; materialize shuffle output first.
    """
    numbered = records.withColumn("_row", monotonically_increasing_id())
    # Each null-id record gets its own group, so a task only needs to emit one row per group.
    keyed = numbered.withColumn("_group", when(col("id").isNull(), col("_row")))
    return get_latest_per_key(keyed, ["id", "_group"], [*order_by, "_row"]).select(
        records.columns
    )


def get_latest_port_counts(
    records: DataFrame, weights: BusyWeights = BusyWeights()
) -> DataFrame:
    """Return each station's port counts and busy score from its latest record."""
    metrics = get_latest_records(records).select("id", *busy_metrics(weights))
    return metrics.withColumnRenamed("total_ports", "ports_total")


def get_snapshot_stations(records: DataFrame, by_station: bool = False) -> DataFrame:
    """Return the latest record for each station within each snapshot.

    With ``by_station``, tasks sort by id first, so a downstream per-station window needs no sort.
    """
    keys = ["id", "snapshot_id"] if by_station else ["snapshot_id", "id"]
    latest = get_latest_per_key(filter_records_with_id(records), keys, ["record_id"])
    return latest.select(
        *RECENCY_COLUMNS,
        *[name for name in records.columns if name not in RECENCY_COLUMNS],
    )


def station_versions(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each station.

    Each row covers consecutive snapshots that list the station with the same tracked values.
    ``until_snapshot_id`` is the exclusive end of the version, or null if it is still current.
    """
    window = _station_window()
    tracked_values = struct(*TRACKED_COLUMNS)
    is_unchanged = _was_listed_before() & (
        lag(tracked_values).over(window) == tracked_values
    )
    return (
        _get_listings_with_adjacent_snapshots(records, TRACKED_COLUMNS)
        .withColumn("starts", when(is_unchanged, 0).otherwise(1))
        .withColumn("version_no", F.sum("starts").over(window).cast("int"))
        .groupBy("id", "version_no", *TRACKED_COLUMNS)
        .agg(
            F.min("snapshot_id").alias("from_snapshot_id"),
            max_by("next_period", "snapshot_id").alias("until_snapshot_id"),
        )
        .select(
            "id",
            "version_no",
            "from_snapshot_id",
            "until_snapshot_id",
            *TRACKED_COLUMNS,
        )
    )


def detect_snapshot_changes(records: DataFrame) -> DataFrame:
    """Return stations added, removed or changed between consecutive snapshots, with port deltas."""
    window = _station_window()
    before = col("before")
    level2 = col(LEVEL2)
    dcfc = col(DCFC)
    diff_exprs = [
        when(~before[name].eqNullSafe(col(name)), name) for name in _COMPARED_COLUMNS
    ]
    compared = (
        _get_listings_with_adjacent_snapshots(
            records, _COMPARED_COLUMNS, shuffle_once=True
        )
        .withColumns(
            {
                "before": lag(struct(*_COMPARED_COLUMNS)).over(window),
                "stayed": _was_listed_before(),
                "stays": _is_listed_next(),
            }
        )
        .withColumn("differing", concat_ws(",", *diff_exprs))
    )

    def build_event(
        snapshot_column: str,
        change_type: str,
        level2_change: Column,
        dcfc_change: Column,
    ) -> Column:
        return struct(
            col(snapshot_column).alias("snapshot_id"),
            col("id"),
            lit(change_type).alias("change_type"),
            (col("differing") if change_type == "changed" else lit(None)).alias(
                "changed_columns"
            ),
            level2_change.alias("level2_change"),
            dcfc_change.alias("dcfc_change"),
        )

    # A row can emit two events: an add or change in its own snapshot, and a removal in the next.
    current_event = when(
        ~col("stayed"), build_event("snapshot_id", "added", level2, dcfc)
    ).when(
        before.isNotNull() & (col("differing") != ""),
        build_event(
            "snapshot_id", "changed", level2 - before[LEVEL2], dcfc - before[DCFC]
        ),
    )
    removal_event = when(
        ~col("stays"), build_event("next_period", "removed", -level2, -dcfc)
    )
    return compared.select(inline(array(current_event, removal_event))).filter(
        col("id").isNotNull()
    )


def compute_network_churn(records: DataFrame) -> DataFrame:
    """Count stations per snapshot and network, with gains and losses since the previous snapshot.

    Gains are ``opened`` or ``taken_over`` from another network; losses are ``closed`` or
    ``handed_over``. All four are 0 in the first snapshot.
    """
    window = _station_window()
    network = col("network")
    churn_events = expr("""stack(2,
            snapshot_id, true, NOT stayed, stayed AND was_elsewhere, false, false,
            next_period, false, false, false, NOT stays, stays AND goes_elsewhere)""")
    count_columns = ("stations", "opened", "taken_over", "closed", "handed_over")
    transition_flags = {
        "stayed": _was_listed_before(),
        "stays": _is_listed_next(),
        # Wrap the network in a struct to make the comparison null-safe.
        "was_elsewhere": lag(struct(network)).over(window) != struct(network),
        "goes_elsewhere": lead(struct(network)).over(window) != struct(network),
    }
    return (
        _get_listings_with_adjacent_snapshots(records, ["ev_network"])
        .withColumn("network", network_key(col("ev_network")))
        .withColumns(transition_flags)
        .select(network, churn_events.alias("snapshot_id", *count_columns))
        .filter("stations OR closed OR handed_over")
        .groupBy("snapshot_id", network)
        .agg(*[count_if(name).alias(name) for name in count_columns])
    )


def track_upgrade_outcomes(records: DataFrame) -> DataFrame:
    """Classify every station ever on the upgrade shortlist as upgraded, waiting or gone."""
    snapshot = col("snapshot_id")
    shortlisted_snapshot = when(is_upgrade_candidate(), snapshot)
    upgraded_snapshot = when(
        (snapshot > col("listed_snapshot_id")) & (col(DCFC) > 0), snapshot
    )
    outcome = (
        when(F.min(upgraded_snapshot).isNotNull(), "upgraded")
        .when(bool_or(col("next_period").isNull()), "waiting")
        .otherwise("gone")
    )
    return (
        _get_listings_with_adjacent_snapshots(records, [LEVEL2, DCFC])
        .withColumn(
            "listed_snapshot_id",
            F.min(shortlisted_snapshot).over(Window.partitionBy("id")),
        )
        .filter(col("listed_snapshot_id").isNotNull())
        .groupBy("id", "listed_snapshot_id")
        .agg(
            min_by(LEVEL2, shortlisted_snapshot).alias("level2_ports"),
            F.min(upgraded_snapshot).alias("upgraded_snapshot_id"),
            min_by(DCFC, upgraded_snapshot).alias("dcfc_ports"),
            outcome.alias("outcome"),
        )
    )


def detect_port_losses(listings: DataFrame) -> DataFrame:
    """Return rows with fewer Level 2 or DCFC ports than the station's previous listing.

    ``listings`` is the output of ``get_snapshot_stations``.
    """
    window = _station_window()
    return listings.select(
        "id",
        "snapshot_id",
        lag("snapshot_id").over(window).alias("previous_snapshot_id"),
        lag(LEVEL2).over(window).alias("level2_before"),
        col(LEVEL2).alias("level2_after"),
        lag(DCFC).over(window).alias("dcfc_before"),
        col(DCFC).alias("dcfc_after"),
    ).filter("level2_after < level2_before OR dcfc_after < dcfc_before")


def merge_into_register(
    register: DataFrame, records: DataFrame, latest_snapshot_id: int | None = None
) -> DataFrame:
    """Upsert records into the register of all stations ever listed.

    Each station has its latest values, the first and last snapshot that listed it, and whether
    it appears in the latest snapshot. Only min and max aggregates are used, so the merge is
    idempotent and order-independent. If the latest snapshot across both tables is known, pass it
    as ``latest_snapshot_id`` to avoid a scan.
    """
    snapshot = col("snapshot_id")
    updates = filter_records_with_id(records).withColumns(
        {"first_snapshot_id": snapshot, "last_snapshot_id": snapshot}
    )
    combined = register.drop("is_open").unionByName(updates.drop("snapshot_id"))
    value_columns = [name for name in CLEAN_STATIONS.names if name != "id"]
    max_snapshot = (
        combined.agg(F.max("last_snapshot_id")).scalar()
        if latest_snapshot_id is None
        else latest_snapshot_id
    )
    return (
        combined.groupBy("id")
        .agg(
            F.min("first_snapshot_id").alias("first_snapshot_id"),
            F.max(struct("last_snapshot_id", "record_id", *value_columns)).alias(
                "newest"
            ),
        )
        .select("id", "first_snapshot_id", "newest.*")
        .withColumn("is_open", col("last_snapshot_id") == max_snapshot)
        .select(register.columns)
    )


def _get_listings_with_adjacent_snapshots(
    records: DataFrame, columns: Sequence[str], shuffle_once: bool = False
) -> DataFrame:
    """Return ``get_snapshot_stations`` rows with the previous and next snapshot ids.

    A per-station window reshuffles materialized listings. For wide rows, ``shuffle_once`` is
    cheaper: it shuffles only by station and gets the snapshot ids from an extra scan of the keys.
    """
    projected = records.select(*RECENCY_COLUMNS, "id", *columns)
    if shuffle_once:
        records_with_id = filter_records_with_id(projected)
        snapshots = scratch.store(
            _estimate_snapshot_duplicates(records_with_id), "snapshots"
        )
        listings = get_snapshot_stations(
            _repartition_by_station(records_with_id, snapshots), by_station=True
        )
    else:
        snapshots = listings = scratch.store(
            get_snapshot_stations(projected), "listings"
        )
    return listings.join(
        broadcast_if_small(get_adjacent_periods(snapshots, "snapshot_id")),
        "snapshot_id",
    )


def _estimate_snapshot_duplicates(records: DataFrame) -> DataFrame:
    """Estimate bulk duplication (``is_replayed``) and hot keys (``crowded_ids``) per snapshot."""
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_hot_keys = min(int(num_partitions / _HOT_KEY_TASK_SHARE), SMALL_TABLE_ROWS)
    hot_key_threshold = col("records") / max_hot_keys
    # The sketch tracks six times the maximum number of hot keys so that none is missed.
    snapshot_stats = records.groupBy("snapshot_id").agg(
        count("*").alias("records"),
        approx_count_distinct("id").alias("stations"),
        expr(f"approx_top_k(id, {max_hot_keys}, {6 * max_hot_keys})").alias("frequent"),
    )
    hot_keys = F.filter(
        "frequent", lambda entry: entry["count"] - 1 > hot_key_threshold
    )
    return snapshot_stats.select(
        "snapshot_id",
        (col("records") > _REPLAYED_RECORDS_PER_STATION * col("stations")).alias(
            "is_replayed"
        ),
        hot_keys["item"].alias("crowded_ids"),
    )


def _repartition_by_station(
    records: DataFrame, duplicate_stats: DataFrame
) -> DataFrame:
    """Repartition by id after deduplicating replayed snapshots and hot keys.

    Only superseded records are dropped here, so the final listings do not depend on the
    accuracy of ``duplicate_stats``.
    """

    def is_in(column: str, values: DataFrame) -> Column:
        return col(column).isin(
            [value for (value,) in values.dropna().take(SMALL_TABLE_ROWS)]
        )

    replayed_snapshots = duplicate_stats.filter("is_replayed").select("snapshot_id")
    hot_keys = (
        duplicate_stats.filter("NOT is_replayed")
        .select(explode("crowded_ids"))
        .distinct()
    )
    needs_early_dedup = is_in("snapshot_id", replayed_snapshots) | is_in("id", hot_keys)
    deduplicated = get_snapshot_stations(records.filter(needs_early_dedup))
    # Sort by id for shuffle compression: a station's records shrink to little more than one.
    remaining = records.filter(~needs_early_dedup).sortWithinPartitions("id")
    return remaining.unionByName(deduplicated).repartition("id")


def _station_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("snapshot_id")


def _was_listed_before() -> Column:
    """Return whether the station is in the previous snapshot; true for the first snapshot."""
    return lag("snapshot_id").over(_station_window()).eqNullSafe(col("previous_period"))


def _is_listed_next() -> Column:
    """Return whether the station is in the next snapshot; true for the last snapshot."""
    return lead("snapshot_id").over(_station_window()).eqNullSafe(col("next_period"))
