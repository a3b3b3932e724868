"""SCD Type 2 merge: produces the result of applying observations sequentially, in a single job.

An *observation* records a key's tracked values on an ``effective_date``; ``seen`` orders the
observations within a day. An *entry* is an observation deduplicated within its day, keeping the
earliest ``seen``. Each entry closes the key's current versions that differ from it, ending them on
the previous day, and opens a new version unless a current one already matches.

A day's entries are distinct, so every entry after the first opens a version. Only the first and
last entry of a day need to be compared with other days. The merge's only window therefore runs
over a key's days, which are bounded by the date range, and never over its raw rows. When a day
arrives in multiple deliveries, the same logic applies per delivery instead.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructType

from ratehouse.functions.text import strip
from ratehouse.functions.times import date_literal
from ratehouse.operators.constraints import all_not_null
from ratehouse.operators.joins import as_of_join, broadcast_if_small, null_safe_join
from ratehouse.operators.ranking import number_rows
from ratehouse.operators.validity import HistorySpec, with_version
from ratehouse.schemas import table_schema
from ratehouse.session import pin

EFFECTIVE_DATE_COLUMN = "effective_date"


@dataclass(frozen=True)
class HistoryMerge:
    """Result of a merge: all ``versions``, with ``change`` set to ``opened``, ``closed`` or null,
    and the surrogate ``ids`` matched or generated (``is_new``) for each applied entry.
    """

    versions: DataFrame
    resolve: Callable[[], DataFrame]

    @property
    def history(self) -> DataFrame:
        return self.versions.drop("change")

    @property
    def changes(self) -> DataFrame:
        return self.versions.filter(F.col("change").isNotNull())

    @property
    def ids(self) -> DataFrame:
        return self.resolve()


def history_schema(source_schema: StructType, spec: HistorySpec) -> StructType:
    """Build the history table schema from ``source_schema``."""
    return table_schema(
        **{name: source_schema[name].dataType for name in spec.keys},
        **{spec.id_column: LongType()},
        **{name: source_schema[name].dataType for name in spec.tracked},
        valid_from=DateType(),
        valid_to=DateType(),
        is_current=BooleanType(),
    )


def to_observations(
    df: DataFrame, spec: HistorySpec, effective_date: Column, seen: Column
) -> DataFrame:
    """Convert rows to observations: trim tracked strings and drop rows with a null key or date."""
    tracked_columns = [
        (
            strip(name).alias(name)
            if isinstance(df.schema[name].dataType, StringType)
            else name
        )
        for name in spec.tracked
    ]
    observations = df.select(
        *spec.keys,
        effective_date.alias(EFFECTIVE_DATE_COLUMN),
        *spec.deliveries,
        *tracked_columns,
        seen.alias("seen"),
    )
    return observations.filter(all_not_null([*spec.keys, EFFECTIVE_DATE_COLUMN]))


def deduplicate_observations(observations: DataFrame, spec: HistorySpec) -> DataFrame:
    """Deduplicate observations into entries, each with its minimum ``seen`` and ``row_count``."""
    return observations.groupBy(
        *spec.keys, EFFECTIVE_DATE_COLUMN, *spec.deliveries, *spec.tracked
    ).agg(F.min("seen").alias("seen"), F.count("*").alias("row_count"))


def aggregate_key_days(observations: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row per key and day, with its ``entry_count`` and ``first`` and ``last`` entry.

    An entry is a struct of ``seen`` and ``values``, the tracked columns.
    """
    return (
        deduplicate_observations(observations, spec)
        .groupBy(*spec.keys, EFFECTIVE_DATE_COLUMN, *spec.deliveries)
        .agg(
            F.min(_entry_struct(spec)).alias("first"),
            F.max(_entry_struct(spec)).alias("last"),
            F.count("*").alias("entry_count"),
        )
    )


def classify_key_days(
    key_days: DataFrame, stored: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Classify :func:`aggregate_key_days` rows to keep replays idempotent and flag late data.

    The added ``verdict`` column is one of:

    - ``apply``: the key is new, or the day is after its ``latest_start``.
    - ``skip``: the version valid on that day (``covering_id``) matches the day's last entry.
    - ``correction``: the values differ on the start date of the latest version.
    - ``backdated``: the values differ on an earlier day, which requires a rebuild.
    """
    open_ended_history = stored.withColumn(
        "valid_to", F.when(~F.col("is_current").eqNullSafe(True), F.col("valid_to"))
    )
    latest_starts = stored.groupBy(*spec.keys).agg(
        F.max("valid_from").alias("latest_start")
    )
    days_with_version = with_version(
        key_days, open_ended_history, spec, EFFECTIVE_DATE_COLUMN
    )

    effective_date = F.col(EFFECTIVE_DATE_COLUMN)
    latest_start = F.col("latest_start")
    covering_id = F.col("version")[spec.id_column]
    covering_values = F.struct(*(f"version.{name}" for name in spec.tracked))
    verdict = (
        F.when(latest_start.isNull() | (effective_date > latest_start), "apply")
        .when(
            covering_id.isNotNull() & covering_values.eqNullSafe(F.col("last.values")),
            "skip",
        )
        .when(effective_date == latest_start, "correction")
        .otherwise("backdated")
    )
    return days_with_version.join(latest_starts, list(spec.keys), "left").select(
        *key_days.columns,
        covering_id.alias("covering_id"),
        latest_start,
        verdict.alias("verdict"),
    )


def merge_history(
    stored: DataFrame,
    observations: DataFrame,
    spec: HistorySpec,
    key_days: DataFrame | None = None,
) -> HistoryMerge:
    """Merge ``observations`` into ``stored``, ordered by effective date and earliest ``seen``.

    Existing ids never change, and new ids continue from the maximum. A version superseded on its
    start date ends the day before it starts. ``key_days`` restricts the merge to a subset of
    :func:`aggregate_key_days` rows, such as those accepted by :func:`classify_key_days`.
    """
    change_points = pin(
        _find_change_points(
            aggregate_key_days(observations, spec) if key_days is None else key_days,
            spec,
        )
    )
    new_versions = _open_first_entry_versions(change_points, stored, spec).unionByName(
        _open_later_entry_versions(change_points, observations, spec)
    )
    opened = _with_new_ids(new_versions, stored, spec).select(*stored.columns)
    existing_versions = _close_superseded_versions(stored, change_points, spec).select(
        *stored.columns, "change"
    )
    if key_days is not None:
        observations = observations.join(
            key_days, [*spec.keys, EFFECTIVE_DATE_COLUMN], "left_semi"
        )
    return HistoryMerge(
        existing_versions.unionByName(opened.withColumn("change", F.lit("opened"))),
        partial(_resolve_ids, observations, stored, opened, spec),
    )


def revise_history(
    stored: DataFrame, entries: DataFrame, rollback_dates: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Roll back the keys in ``rollback_dates`` to their ``since`` date and replay ``entries``.

    A stored version with no entry on its start date is replayed as an entry itself. Versions whose
    start date and values are unchanged keep their surrogate ids.
    """
    join_keys = [*spec.keys, EFFECTIVE_DATE_COLUMN]
    stored_entries = stored.select(
        *spec.keys,
        F.col("valid_from").alias(EFFECTIVE_DATE_COLUMN),
        *spec.tracked,
        F.col(spec.id_column).alias("seen"),
    )
    unmatched_entries = stored_entries.join(entries, join_keys, "left_anti")
    all_entries = entries.unionByName(
        unmatched_entries.withColumns(dict.fromkeys(spec.deliveries, F.lit(0)))
    )
    replay_entries = null_safe_join(
        all_entries, rollback_dates, spec.keys, "inner"
    ).filter(F.col(EFFECTIVE_DATE_COLUMN) >= F.col("since"))
    merge = merge_history(
        roll_back_history(stored, rollback_dates, spec), pin(replay_entries), spec
    )
    return (
        merge.history
        if spec.ids_per_key
        else _with_stored_ids(merge.versions, stored, spec)
    )


def roll_back_history(
    history: DataFrame, rollback_dates: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Revert changes effective on or after the ``since`` date of each key in ``rollback_dates``."""
    rollback_date = F.col("since")
    should_reopen = F.coalesce(F.date_add("valid_to", 1) >= rollback_date, F.lit(False))
    return (
        null_safe_join(history, rollback_dates, spec.keys)
        .filter(rollback_date.isNull() | (F.col("valid_from") < rollback_date))
        .withColumns(
            {
                "valid_to": F.when(~should_reopen, F.col("valid_to")),
                "is_current": should_reopen | F.col("is_current"),
            }
        )
        .drop("since")
    )


def _resolve_ids(
    observations: DataFrame, stored: DataFrame, opened: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Resolve each entry to the latest matching version already current or opened by its date."""
    values = F.struct(*spec.tracked).alias("values")
    current_versions = stored.filter("is_current").withColumn(
        "valid_from", date_literal(date.min)
    )
    versions = (
        current_versions.unionByName(
            opened.withColumn("opened_on", F.col("valid_from")),
            allowMissingColumns=True,
        )
        .groupBy(*spec.keys, values, "valid_from")
        .agg(F.max(F.struct(spec.id_column, "opened_on")).alias("version"))
    )
    entries = observations.select(*spec.keys, EFFECTIVE_DATE_COLUMN, values).distinct()
    resolved = as_of_join(
        entries,
        versions,
        [*spec.keys, "values"],
        "valid_from",
        {"as_of": F.col(EFFECTIVE_DATE_COLUMN)},
    )
    version = F.col("as_of.version")
    return resolved.select(
        *spec.keys,
        EFFECTIVE_DATE_COLUMN,
        "values.*",
        version[spec.id_column].alias(spec.id_column),
        version["opened_on"].eqNullSafe(F.col(EFFECTIVE_DATE_COLUMN)).alias("is_new"),
    )


def _with_stored_ids(
    versions: DataFrame, stored: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Reuse stored ids for matching versions and assign the rest ids above the stored maximum."""
    version_keys = [*spec.keys, "valid_from", *spec.tracked]
    surrogate_id = F.col(spec.id_column)
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*version_keys).orderBy(surrogate_id.desc())
    )
    stored_ids = stored.select(
        *version_keys, duplicate_rank.alias("repeat"), surrogate_id.alias("former_id")
    )
    is_new = F.col("former_id").isNull()
    joined = pin(
        null_safe_join(
            versions.withColumn("repeat", duplicate_rank),
            stored_ids,
            [*version_keys, "repeat"],
        )
    )
    max_id = stored.agg(F.zeroifnull(F.max(surrogate_id))).scalar()
    new_versions = number_rows(joined.filter(is_new), [spec.id_column], "number")
    return (
        joined.filter(~is_new)
        .unionByName(new_versions, allowMissingColumns=True)
        .withColumn(spec.id_column, F.coalesce("former_id", max_id + F.col("number")))
        .select(*stored.columns)
    )


def _entry_struct(spec: HistorySpec) -> Column:
    """Build an entry struct that sorts by ``seen`` and then by tracked values, nulls first."""
    return F.struct("seen", F.struct(*spec.tracked).alias("values"))


def _find_change_points(key_days: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return each key's first day and change days, with the next change date as ``next_turn``."""
    key_window = Window.partitionBy(*spec.keys).orderBy(
        EFFECTIVE_DATE_COLUMN, *spec.deliveries
    )
    previous_values = F.lag(F.col("last.values")).over(key_window)
    return (
        key_days.select(
            *spec.keys,
            EFFECTIVE_DATE_COLUMN,
            *spec.deliveries,
            "first",
            "last",
            "entry_count",
            previous_values.isNull().alias("is_first_day"),
            previous_values.eqNullSafe(F.col("first.values")).alias("continues"),
        )
        .filter(~F.col("continues") | (F.col("entry_count") > 1))
        .withColumn("next_turn", F.lead(EFFECTIVE_DATE_COLUMN).over(key_window))
    )


def _next_effective_date(entry: Column) -> Column:
    """Return the effective date of the entry that follows a change point's ``entry``."""
    is_last = entry["values"].eqNullSafe(F.col("last.values"))
    return F.when(is_last, F.col("next_turn")).otherwise(F.col(EFFECTIVE_DATE_COLUMN))


def _as_versions(entries: DataFrame, spec: HistorySpec) -> DataFrame:
    replaced_on = _next_effective_date(F.col("entry"))
    return entries.select(
        *spec.keys,
        "entry.values.*",
        *spec.deliveries,
        "entry.seen",
        F.col(EFFECTIVE_DATE_COLUMN).alias("valid_from"),
        F.date_sub(replaced_on, 1).alias("valid_to"),
        replaced_on.isNull().alias("is_current"),
    )


def _open_first_entry_versions(
    change_points: DataFrame, stored: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Open a version for each day's first entry, unless it matches the current values."""
    current_versions = stored.filter("is_current").select(
        *spec.keys,
        F.struct(*spec.tracked).alias("values"),
        F.lit(True).alias("is_first_day"),
    )
    first_entries = change_points.filter(~F.col("continues")).withColumns(
        {"entry": F.col("first"), "values": F.col("first.values")}
    )
    return _as_versions(
        null_safe_join(
            first_entries,
            current_versions.distinct(),
            current_versions.columns,
            "left_anti",
        ),
        spec,
    )


def _open_later_entry_versions(
    change_points: DataFrame, observations: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Open a version for each entry after the first on the rare days with multiple entries."""
    join_keys = [*spec.keys, EFFECTIVE_DATE_COLUMN, *spec.deliveries]
    multi_entry_days = change_points.filter(F.col("entry_count") > 1)
    multi_entry_keys = broadcast_if_small(
        multi_entry_days.select(*join_keys), multi_entry_days.count()
    )
    entries = deduplicate_observations(
        observations.join(multi_entry_keys, join_keys, "left_semi"), spec
    )
    later_entries = (
        entries.select(*join_keys, _entry_struct(spec).alias("entry"))
        .join(multi_entry_days, join_keys)
        .filter(~F.col("entry.values").eqNullSafe(F.col("first.values")))
    )
    return _as_versions(later_entries, spec)


def _with_new_ids(
    versions: DataFrame, stored: DataFrame, spec: HistorySpec
) -> DataFrame:
    max_id = F.max(spec.id_column).alias("_highest")
    sort_columns = ["valid_from", *spec.deliveries, "seen", *spec.tracked]
    if spec.ids_per_key:
        numbered = number_rows(versions, sort_columns, "_number", within=spec.keys)
        numbered = null_safe_join(
            numbered, stored.groupBy(*spec.keys).agg(max_id), spec.keys
        )
    else:
        numbered = number_rows(versions, [*sort_columns, *spec.keys], "_number")
        numbered = numbered.withColumn("_highest", stored.agg(max_id).scalar())
    return numbered.withColumn(
        spec.id_column, F.zeroifnull("_highest") + F.col("_number")
    )


def _close_superseded_versions(
    stored: DataFrame, change_points: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return the stored versions, closing each current one at the first entry that differs."""
    first_days = change_points.filter("is_first_day").select(
        *spec.keys,
        EFFECTIVE_DATE_COLUMN,
        F.col("first.values").alias("first_values"),
        _next_effective_date(F.col("first")).alias("first_replaced_on"),
    )
    matches_first_entry = F.struct(*spec.tracked).eqNullSafe(F.col("first_values"))
    replaced_on = F.when(matches_first_entry, F.col("first_replaced_on")).otherwise(
        F.col(EFFECTIVE_DATE_COLUMN)
    )
    should_close = F.col("is_current").eqNullSafe(True) & replaced_on.isNotNull()
    return null_safe_join(stored, first_days, spec.keys).withColumns(
        {
            "change": F.when(should_close, "closed"),
            "valid_to": F.when(should_close, F.date_sub(replaced_on, 1)).otherwise(
                F.col("valid_to")
            ),
            "is_current": F.col("is_current") & ~should_close,
        }
    )
