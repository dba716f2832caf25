"""End-to-end jobs: the roster feature job, the history update and the live job.

Each job is a few Spark actions over lazily built plans. Small control-plane
results (counts, the list of applicable captures) come back to the driver;
table data never does.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bedside.operators import cohort, vitals
from bedside.operators.census import applicable_captures
from bedside.operators.exports import export_vitals
from bedside.operators.replay import Replay, counts_by_capture, history_after, replay_captures, sizes_of
from bedside.operators.features import score
from bedside.operators.release import released_patients, released_readings
from bedside.operators.repair import damaged_stays, restore_numbers
from bedside.operators.reshape import build_base
from bedside.schemas import ENCOUNTER, FEATURE_COLUMNS, FEATURE_DEFAULT_TYPES, FLAG_COLUMNS, ROSTER_KEYS
from bedside.sources.csv_export import write_csv, write_csv_table
from bedside.session import work_dir
from bedside.sources.history import read_history
from bedside.sources.roster import check_roster
from bedside.sources.store import Version, VersionedTable


log = logging.getLogger(__name__)


# ---------------------------------------------------------------- roster feature job

@dataclass
class RosterRun:
    """Outcome of the roster feature job."""
    features: DataFrame
    listed: int
    matched: int
    base_path: str | None
    features_path: str | None


@dataclass
class RosterTables:
    """The scored, roster-enriched rows and how to cut the two output tables from them."""
    enriched: DataFrame
    base_columns: list[str]
    feature_columns: list[tuple[str, str | None]]   # (output name, enriched column or None for null)

    def base(self, df: DataFrame | None = None) -> DataFrame:
        return (df if df is not None else self.enriched).select(*self.base_columns)

    def features(self, df: DataFrame | None = None) -> DataFrame:
        df = df if df is not None else self.enriched
        return df.select(*[
            F.col(source).alias(name) if source is not None
            else F.lit(None).cast(FEATURE_DEFAULT_TYPES.get(name, "string")).alias(name)
            for name, source in self.feature_columns
        ])


def roster_features(patients: DataFrame, roster: DataFrame) -> RosterTables:
    """The enriched base and feature tables for a roster, as one scored frame.

    Each distinct roster bed picks its document with the smallest _id
    (admitted or not); each roster row of that bed then gives one row, so a
    bed listed n times gives n rows. Base rows carry every roster column
    (clashing names suffixed '_csv', bed keys taken from the bed); feature
    rows carry the 46 feature columns, then the roster columns the feature
    table lacks. The roster's ``name`` is not added to features: ``name``
    stays the patient's.
    """
    roster = check_roster(roster)
    picks = cohort.bed_picks(patients, roster).select("_id")
    chosen = patients.join(picks, "_id", "left_semi")
    scored = score(build_base(chosen))
    taken = set(scored.columns)
    extra = [c for c in roster.columns if c not in ROSTER_KEYS]
    renamed_of = {c: c + "_csv" if c in taken else c for c in extra}
    renamed = roster.select(*ROSTER_KEYS, *[F.col(c).alias(renamed_of[c]) for c in extra])
    cond = ((renamed["hospital_name"] == scored["hospitalName"]) & (renamed["unit_name"] == scored["unitName"])
            & (renamed["bed_no"] == scored["bedNo"]))
    bed_values = [scored["hospitalName"].alias("hospital_name"), scored["unitName"].alias("unit_name"),
                  scored["bedNo"].alias("bed_no")]
    enriched = scored.join(renamed, cond, "inner").select(
        *[scored[c] for c in scored.columns], *bed_values, *[renamed[renamed_of[c]] for c in extra])
    flags = set(FLAG_COLUMNS)
    base_columns = [c for c in scored.columns if c not in flags] + list(ROSTER_KEYS) + [renamed_of[c] for c in extra]
    feature_set = set(FEATURE_COLUMNS)
    feature_columns = [(c, c if c in taken else None) for c in FEATURE_COLUMNS]
    feature_columns += [(k, k) for k in ROSTER_KEYS]
    feature_columns += [(c, renamed_of[c]) for c in extra if c not in feature_set]
    return RosterTables(enriched, base_columns, feature_columns)


def roster_feature_job(patients: DataFrame, roster: DataFrame, out_dir: str | None) -> RosterRun:
    """Score the roster's patients; write base and feature CSVs under ``out_dir``.

    The enriched, scored rows are computed once and written as Parquet; both
    CSV exports and the returned feature rows are read from that table, so the
    scoring plan runs a single time. Nothing is exported when no roster row
    matches. Returns the feature rows with the number of roster rows listed
    and matched.
    """
    roster = check_roster(roster)
    tables = roster_features(patients, roster)
    listed = roster.count()
    if out_dir is None:
        features = tables.features()
        return RosterRun(features, listed, features.count(), None, None)
    scored_path = f"{out_dir}/scored"
    tables.enriched.write.parquet(scored_path)
    scored = tables.enriched.sparkSession.read.parquet(scored_path)
    matched = scored.count()
    base_path = features_path = None
    if matched:
        features_path, base_path = f"{out_dir}/features.csv", f"{out_dir}/base.csv"
        write_csv(tables.features(scored), features_path)
        write_csv(tables.base(scored), base_path)
    return RosterRun(tables.features(scored), listed, matched, base_path, features_path)


# ---------------------------------------------------------------- reading history

@dataclass
class UpdateResult:
    """Counts of one history update and the version it published (None if nothing was)."""
    rows_added: int = 0
    total_rows: int = 0
    discharged_rows: int = 0
    rejected_rows: int = 0
    snapshot_rows: int = 0
    version: Version | None = None
    extra: dict = field(default_factory=dict)

    def counts(self) -> dict:
        return {"rows_added": self.rows_added, "total_rows": self.total_rows,
                "discharged_rows": self.discharged_rows, "rejected_rows": self.rejected_rows}


_ADDED = "_added"


def _kept(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result that several steps need, and read it back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def update_history(spark: SparkSession, snapshot: DataFrame, store: VersionedTable,
                   history: DataFrame | None = None, snapshot_id: int | None = None) -> UpdateResult:
    """Merge a snapshot into the stored history and publish the result as a new version.

    ``history`` defaults to the store's current version (an empty store reads
    as an empty history). Snapshot rows with an incomplete key are rejected
    and counted. When history and snapshot are both empty nothing is
    published.

    The snapshot and the stored readings of its encounters are written first:
    known readings and experiment flags are both looked up in these few rows.
    The counts are gathered while the new version is written.
    """
    if history is None:
        history = read_history(spark, store)
    snapshot = _kept(snapshot, "snapshot")
    key_missing = F.col("cpmrn").isNull() | F.col("encounter").isNull()
    stats = snapshot.agg(F.count(F.lit(1)).alias("rows"), F.count_if(key_missing).alias("rejected")).first()
    result = UpdateResult(rejected_rows=int(stats.rejected), snapshot_rows=int(stats.rows))
    snapshot_is_empty = result.snapshot_rows == 0
    if snapshot_is_empty and history.isEmpty():
        return result
    known = None if snapshot_is_empty else _kept(vitals.known_readings(history, snapshot), "known-readings")
    merged = vitals.merge_vitals(history, snapshot, snapshot_is_empty, added_marker=_ADDED, lookup=known)
    observed = Observation("history_update")
    counted = merged.observe(observed, F.count(F.lit(1)).alias("total"), F.count_if(F.col("isDischarged")).alias("discharged"),
                             F.count_if(F.col(_ADDED)).alias("added")).drop(_ADDED)
    result.version = store.publish(counted, snapshot_id)
    counts = observed.get
    result.total_rows, result.discharged_rows, result.rows_added = (int(counts[k]) for k in ("total", "discharged", "added"))
    return result


def live_vitals_job(spark: SparkSession, patients: DataFrame, store: VersionedTable,
                    history: DataFrame | None = None, snapshot_id: int | None = None,
                    exports: DataFrame | None = None) -> UpdateResult | None:
    """One scheduled run: admitted patients, their verified readings, merge and publish.

    ``exports`` adds the newest landed documents of patients that come through the export
    feed. Both groups are merged at once, so that neither discharges the other's encounters.
    Does nothing (returns None) when nobody is admitted. A census with no
    qualifying reading still runs, and marks every stored row discharged.
    """
    census = cohort.filter_admitted(patients)
    exported = cohort.filter_admitted(exports) if exports is not None else None
    if census.isEmpty() and (exported is None or exported.isEmpty()):
        return None
    snapshot = vitals.extract_vitals(census)
    if exported is not None:
        snapshot = snapshot.unionByName(export_vitals(exported))
    return update_history(spark, snapshot, store, history, snapshot_id)


def choose_for_experiment(spark: SparkSession, patients: DataFrame, roster: DataFrame, store: VersionedTable,
                          history: DataFrame | None = None) -> int:
    """Put the current patients of the listed beds into the experiment and publish the marked history.

    Every stored reading of a chosen encounter gets the flag, and later readings inherit it.
    Other flags stay as they are. ``history`` defaults to the store's current version.
    Returns how many chosen encounters have no reading yet; nothing is stored for them.
    """
    if history is None:
        history = read_history(spark, store)
    chosen = cohort.current_encounters(patients, check_roster(roster))
    store.publish(vitals.mark_chosen(history, chosen))
    without_readings = chosen.join(vitals.distinct_encounters(history), list(ENCOUNTER), "left_anti").count()
    if without_readings:
        log.warning("%s chosen encounters have no reading yet", without_readings)
    return without_readings


@dataclass
class RepairResult:
    """Outcome of a repair; ``version`` is None when there was nothing to publish."""
    rows_restored: int
    rows_left: int
    version: Version | None


def repair_history_numbers(patients: DataFrame, store: VersionedTable, history: DataFrame | None = None) -> RepairResult:
    """Restore patient numbers that lost their leading zeros and publish the repaired history as one version.

    ``history`` defaults to the store's current version. Damaged rows without one clear match stay and are counted.
    """
    if history is None:
        history = read_history(patients.sparkSession, store)
    stays = _kept(damaged_stays(history, patients), "damaged-stays")
    clear = F.col("restored").isNotNull()
    rows = stays.agg(*[F.coalesce(F.sum(F.when(test, F.col("rows"))), F.lit(0)) for test in (clear, ~clear)]).first()
    version = store.publish(restore_numbers(history, stays)) if rows[0] else None
    log.info("patient numbers: %s rows restored, %s damaged rows left for lack of one clear match", *rows)
    return RepairResult(*rows, version)


def publish_history_csv(history: DataFrame, store: VersionedTable) -> Version:
    """Publish the history as header CSV, for tools that read nothing else.

    Readers switch to it once all of it is written. Read it with ``read_history(spark, store, fmt="csv")``.
    """
    return store.publish(history, write=write_csv_table)


# ---------------------------------------------------------------- research release

def release_for_research(patients: DataFrame, history: DataFrame, secret: bytes, folder: str) -> None:
    """Write the de-identified tables ``patients`` and ``readings`` into ``folder``, with the same pseudonyms.

    The same ``secret`` gives the same pseudonyms in every release. It is neither stored nor logged.
    """
    released_patients(patients, secret).write.parquet(f"{folder}/patients")
    released_readings(history, secret).write.parquet(f"{folder}/readings")


# ---------------------------------------------------------------- census replay

@dataclass
class CaptureRun:
    snapshot_id: int
    census: int
    snapshot_rows: int
    rows_added: int
    history_rows: int
    discharged_rows: int


def _whole_captures(capture_ids: list[int], census: DataFrame, source: DataFrame) -> list[int]:
    """The captures before the first one whose rows in ``source`` haven't all arrived in ``census``."""
    arrived, expected = (
        {r.snapshot_id: r["count"] for r in df.where(F.col("snapshot_id").isin(capture_ids)).groupBy("snapshot_id").count().collect()}
        for df in (census, source))
    for k, c in enumerate(capture_ids):
        if not arrived.get(c) or arrived[c] != expected.get(c):
            log.warning("capture %s waits: %s of %s rows have arrived", c, arrived.get(c, 0), expected.get(c, 0))
            return capture_ids[:k]
    return capture_ids


def apply_captures(spark: SparkSession, census: DataFrame, manifest: DataFrame, store: VersionedTable,
                   history: DataFrame | None = None, source: DataFrame | None = None) -> list[CaptureRun]:
    """Apply every complete capture not yet applied, in increasing snapshot_id.

    Gives what one live run per capture gives, each over that capture's admitted rows and the
    history that the previous one published: a new version for each capture, named by its
    snapshot_id. All of them are worked out in one pass over the history (see
    ``bedside.operators.replay``), so that a capture costs no more than writing its version.
    Captures at or below the store's last applied id are skipped, so a replay
    after a restart applies nothing twice. ``history`` seeds an empty store.

    With ``source``, the table that ``census`` is landed from, captures wait for
    their rows: at the first one that isn't whole in ``census`` yet, the run stops,
    and a later run goes on from there. Only captures that are due are counted.
    """
    last = store.last_snapshot_id()
    due = [c for c in applicable_captures(manifest) if last is None or c > last]
    if due and source is not None:
        due = _whole_captures(due, census, source)
    if not due:
        return []
    if history is None or store.current() is not None:
        history = read_history(spark, store)
    replay = replay_captures(census, due, history)
    if not replay.captures:
        return []
    kept = _kept(replay.tagged, "applied-captures")
    replay = replace(replay, tagged=kept, sizes=sizes_of(kept))
    runs = [CaptureRun(*counts) for counts in counts_by_capture(replay)]
    for run in runs:
        if run.snapshot_rows or run.history_rows:
            store.publish(history_after(replay, run.snapshot_id), run.snapshot_id)
    return runs


def replay_census(census: DataFrame, manifest: DataFrame, history: DataFrame,
                  store: VersionedTable | None = None) -> Replay:
    """Apply every complete capture, in order, to ``history`` in one pass.

    Gives the same history as ``apply_captures`` without a version for each
    capture (see ``bedside.operators.replay``). With ``store`` the result is
    published as one version named by the last applied capture.
    """
    replay = replay_captures(census, applicable_captures(manifest), history)
    if store is not None and replay.captures:
        store.publish(replay.history, snapshot_id=replay.captures[-1].snapshot_id)
    return replay


def current_history(spark: SparkSession, store: VersionedTable, fallback: DataFrame | None = None) -> DataFrame:
    """The store's current version with declared types, or ``fallback`` when empty."""
    if store.current() is None and fallback is not None:
        return fallback
    return read_history(spark, store)

