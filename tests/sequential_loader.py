"""A plain, one-batch-at-a-time loader used to check the set-based ingest.

It walks landed batches in landing order and keeps bronze as a dictionary
from replace key to rows, applying the same contract rules row by row.  It
is slow and single-machine on purpose: it is the obvious reading of the
rules, against which the Spark job is compared on small tables.
"""

from __future__ import annotations

import math
import re

import pandas as pd

from touchline.sources.contracts import (
    PLAYER_POSITIONS,
    PLAYER_STATUSES,
    SEASON_CONFIG,
    SEASON_VERSION,
    SINGLE_FILE,
    TEAM_STRENGTHS,
    FeedContract,
)

PLAIN = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")


def _null(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT


def _parses(text: str) -> bool:
    if not (PLAIN.match(text) or ISO.match(text)):
        return False
    try:
        pd.Timestamp(text.replace("T", " ").replace("Z", ""))
        return True
    except ValueError:
        return False


def eligible(c: FeedContract, season: str, folder: str) -> bool:
    mode = SEASON_CONFIG.get(season, {}).get(c.dataset)
    if mode is None:
        return False
    return mode != SINGLE_FILE or folder == "GW1"


def load_sequentially(feed: pd.DataFrame, c: FeedContract) -> tuple[dict, list[dict]]:
    """Bronze (replace key → list of row dicts) and a log of batch outcomes."""
    feed = feed.rename(columns=c.renames)
    bronze: dict[tuple, list[dict]] = {}
    log = []
    keys = ["landed_at", "competition", "season", "gw_folder"]
    batches = feed.groupby(keys, dropna=False, sort=True)
    for (landed_at, comp, season, folder), batch in batches:
        if not eligible(c, season, folder):
            continue
        version = SEASON_VERSION.get(season, max(SEASON_VERSION.values()))
        g = int(folder[2:])
        rk = (comp, season, g) if c.replace == "gameweek" else (comp, season)
        distinct = batch.astype(object).where(batch.notna(), None).drop_duplicates()
        rows = distinct.to_dict("records")
        required = c.required(version)
        later = set(c.later_columns)
        valid, rejected = [], []
        for r in rows:
            r = {k: (None if k in later and version < 2 else v) for k, v in r.items()}
            missing = [col for col in required if _null(r.get(col))]
            (rejected if missing else valid).append(r)
        failed = None
        if c.unique_match_id:
            ids = [r["match_id"] for r in valid]
            if len(ids) != len(set(ids)):
                failed = "duplicate"
        for r in valid:
            if failed:
                break
            if c.dataset == "players" and r["position"] not in PLAYER_POSITIONS:
                failed = "position"
            if c.dataset == "playerstats" and r["status"] not in PLAYER_STATUSES:
                failed = "status"
            if c.dataset == "playerstats" and _null(r["threat"]):
                failed = "threat"
            if c.dataset == "teams" and r["strength"] not in TEAM_STRENGTHS:
                failed = "strength"
            if "kickoff_time" in c.timestamp_columns and not _null(r["kickoff_time"]) \
                    and not _parses(r["kickoff_time"]):
                failed = "kickoff"
        if not failed and c.unique_match_id:
            others = {r["match_id"] for k, rs in bronze.items() if k != rk for r in rs}
            if any(r["match_id"] in others for r in valid):
                failed = "other partition"
        log.append({"competition": comp, "season": season, "gw_folder": folder, "landed_at": landed_at,
                    "failed": failed, "valid": len(valid), "rejected": len(rejected)})
        if failed:
            continue
        for r in valid:
            if c.gameweek_from_folder:
                r["gameweek"] = g
        bronze[rk] = valid
    return bronze, log


def bronze_frame(bronze: dict, c: FeedContract) -> pd.DataFrame:
    rows = [r for rs in bronze.values() for r in rs]
    cols = [x for x in c.bronze_columns() if x != "ingested_at"]
    return pd.DataFrame(rows, columns=list(rows[0].keys()) if rows else cols).reindex(columns=cols)
