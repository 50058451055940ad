"""Load runs: clean a batch, validate it, upsert both stores, all or nothing.

A run stages the batch, checks every row before touching a store, writes the parts of
both stores that the batch changes to fresh folders, and finally publishes one manifest
of both stores and a commit marker.  The previous stores are never modified, so a failed
run leaves them as they were, and a rerun of the same batch on the new stores changes
nothing (the upserts are idempotent).

Rows are counted while they are written, in the write's last stage, where Spark counts a
task that had to be repeated only once.

Replays load weekly drops one at a time.  All drops are cleaned in one plan, each as if it
came alone; then each commits its own manifest.  A restarted replay continues after the last
committed drop and redoes what was interrupted mid-write, in a folder of its own.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ludex.operators import cleaning, conform, upsert
from ludex.plans.history import DROP, first_rejected_drop, store_changes
from ludex.sources.csv_drops import read_drop_folder
from ludex.sources.feeds import PLAYER_FIELDS, SCORE_FIELDS, distinct_lines
from ludex.sources.parts import PartedStores, merged, open_stores, publish, rewrite
from ludex.sources.stores import StoreSet, read_markers, write_marker


@dataclass(frozen=True)
class LoadOutcome:
    """Result of one committed load run."""

    stores: PartedStores
    counts: tuple[tuple[str, str, int], ...]


def counts_frame(spark: SparkSession, counts) -> DataFrame:
    """The run's counts as ``table_name, stage, rows``."""
    return spark.createDataFrame(list(counts), "table_name string, stage string, rows bigint")


def staged(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write ``df`` to the new folder ``path``; returns it read back, and its number of rows."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), seen.get.get("rows", 0)


def run_load(spark: SparkSession, player_lines: DataFrame, score_lines: DataFrame,
             current: StoreSet | PartedStores, out: str, load_players: bool = True, load_scores: bool = True,
             count_lines: bool = True, distinct: bool = False, mark: bool = True, quarantine: bool = False,
             history: bool = False) -> LoadOutcome:
    """One all-or-nothing load of a batch of lines; what it writes is under the new folder ``out``.

    ``count_lines`` counts each feed's distinct lines (``distinct`` feeds have no copies of lines,
    and are staged, so that their files are parsed once); ``mark`` writes the run's own
    commit marker (replays record commits themselves); ``quarantine`` keeps the lines that
    cleaning drops under ``out/rejected``; ``history`` keeps every changed value under
    ``out/history``, published by the same marker as the stores.

    Raises :class:`ludex.operators.conform.BatchRejected` before any store write
    when the batch has a violation.  Stores not loaded are carried over by path.
    """
    extracted = {}
    if count_lines:
        feeds = {"players": player_lines} | ({"scores": score_lines} if load_scores else {})
        for name, lines in feeds.items():
            if distinct:
                feeds[name], extracted[name] = staged(lines, f"{out}/_lines/{name}")
            else:  # cleaning takes copies as one line, so only positions are needed to count
                extracted[name] = distinct_lines(lines.select("file_name", "line_no")).count()
        player_lines, score_lines = feeds["players"], feeds.get("scores")

    batches, cleaned = {}, {}
    clean_p, cleaned["players"] = staged(cleaning.clean_players(player_lines), f"{out}/_staging/players")
    survivors = cleaning.surviving_ids(clean_p)
    checks = []
    if load_players:
        batches["players"] = conform.conform_players(clean_p), upsert.upsert_players
        checks.append(conform.player_violations(clean_p))
    if load_scores:
        clean_s, cleaned["scores"] = staged(cleaning.clean_scores(score_lines, survivors), f"{out}/_staging/scores")
        batches["scores"] = conform.conform_scores(clean_s, keep_position=True), upsert.upsert_scores
        checks.append(conform.score_violations(clean_s))
    violations = checks[0] if len(checks) == 1 else checks[0].unionByName(checks[1])
    conform.require_no_rows(violations, "batch rejected")

    tables, counts, changes = open_stores(spark, current), [], []
    for name, (batch, merge) in batches.items():
        done = rewrite(spark, tables[name], batch, merge, f"{out}/{name}")
        tables[name] = done.table
        changes.append(store_changes(done.before, done.after, name))
        counts += [(name, "extracted", extracted.get(name, -1)), (name, "cleaned", cleaned[name]), (name, "loaded", cleaned[name])]
    if quarantine:
        cleaning.rejected_players(player_lines).write.parquet(f"{out}/rejected/players")
        if load_scores:
            cleaning.rejected_scores(score_lines, survivors).write.parquet(f"{out}/rejected/scores")
    if history:
        changed = changes[0] if len(changes) == 1 else changes[0].unionByName(changes[1])
        changed.write.option("compression", "zstd").parquet(f"{out}/history")
    stores = publish(spark, tables, f"{out}/manifest")
    if mark:
        write_marker(spark, f"{out}/_committed", manifest=stores.manifest)
    return LoadOutcome(stores, tuple(counts))


def load_drop_folders(spark: SparkSession, drops: str, current: StoreSet | PartedStores, out: str) -> LoadOutcome:
    """Load the CSV files below ``drops`` (folders ``players`` and ``scores``) into ``current``.

    The lines are written once as a table, so that the files are parsed only once. Lines that
    cleaning drops are kept under ``out/rejected``.
    """
    feeds = [read_drop_folder(spark, drops, name, fields) for name, fields in (("players", PLAYER_FIELDS), ("scores", SCORE_FIELDS))]
    return run_load(spark, *feeds, current, out, distinct=True, quarantine=True)


def committed_drops(spark: SparkSession, run: str) -> dict[int, PartedStores]:
    """Drops of a replay whose two stores were both committed, by drop number."""
    markers = read_markers(spark, f"{run}/commits")
    if markers is None:
        return {}
    return {int(drop): PartedStores(manifest) for drop, manifest in markers.select("drop", "manifest").collect()}


def _clean_drops(spark: SparkSession, player_lines: DataFrame, score_lines: DataFrame, drops: list[int],
                 folder: str) -> tuple[dict[str, str], int | None]:
    """Clean ``drops`` side by side, each as if it came alone, into new folders under ``folder``.

    Returns the folder of each table, and the first drop that a load would reject.
    """
    lines = [df.where(F.col("batch_no").between(drops[0], drops[-1])) for df in (player_lines, score_lines)]
    clean_p, _ = staged(cleaning.clean_players(lines[0], DROP), f"{folder}/players")
    clean_s, _ = staged(cleaning.clean_scores(lines[1], cleaning.surviving_ids(clean_p, DROP), DROP), f"{folder}/scores")
    return {"players": f"{folder}/players", "scores": f"{folder}/scores"}, first_rejected_drop(clean_p, clean_s)


def replay_drops(spark: SparkSession, player_lines: DataFrame, score_lines: DataFrame,
                 initial: StoreSet | PartedStores, run: str,
                 stop_after: int | None = None) -> tuple[StoreSet | PartedStores, int]:
    """Load drops one at a time in ``batch_no`` order, committing after each.

    A drop is committed as a change beside the stores, so that its cost does not depend on
    what they hold; once the last drop is in, the changes are merged and both final stores written.

    Resumable: drops already committed under ``run`` are skipped, and loading
    continues from the stores of the last committed drop.  A drop that fails
    validation stops the replay with the stores of the last good drop.  Returns
    the final stores and the number of the last committed drop (0 if none).
    """
    drops = [r["batch_no"] for r in
             player_lines.select("batch_no").union(score_lines.select("batch_no"))
             .distinct().orderBy("batch_no").collect() if r["batch_no"] is not None]
    done = committed_drops(spark, run)
    last = max(done, default=0)
    current = done.get(last, initial)
    left = [b for b in drops if b not in done]
    if stop_after is not None:
        before = [last, *left]
        left = [b for b, previous in zip(left, before) if previous < stop_after]
    if left:
        folders, rejected = _clean_drops(spark, player_lines, score_lines, left, f"{run}/drops/{uuid.uuid4().hex[:12]}")
        tables = open_stores(spark, current)
        if not done:  # changes of other runs count before all drops of this one
            tables = {name: merged(spark, table, f"{run}/initial/{uuid.uuid4().hex[:12]}") for name, table in tables.items()}
        for b in left:
            if b == rejected:
                break
            changed = {name: replace(table, changes=(*table.changes, (folders[name], b))) for name, table in tables.items()}
            current, last = publish(spark, changed, f"{run}/drop={b:05d}/{uuid.uuid4().hex[:12]}"), b
            write_marker(spark, f"{run}/commits/drop={b:05d}", manifest=current.manifest)
    if last == 0 or stop_after is not None:
        return current, last
    return final_stores(spark, current, f"{run}/final/drop={last:05d}"), last


def final_stores(spark: SparkSession, stores: PartedStores, folder: str) -> PartedStores:
    """The stores with all changes merged, written once under ``folder``."""
    written = read_markers(spark, f"{folder}/_committed")
    if written is not None:
        return PartedStores(written.first()["manifest"])
    attempt = f"{folder}/{uuid.uuid4().hex[:12]}"
    tables = {name: merged(spark, table, f"{attempt}/{name}") for name, table in open_stores(spark, stores).items()}
    final = publish(spark, tables, f"{attempt}/manifest")
    write_marker(spark, f"{folder}/_committed", manifest=final.manifest)
    return final
