"""Reference matcher that applies the rules one record and stage at a time, used to verify the distributed matcher."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

MAY_FIRST = date(2026, 5, 1)
MAY_LAST = date(2026, 5, 31)


@dataclass(frozen=True)
class MatchResult:
    tier: str
    survivors: list[int]


def _trim(text: str | None) -> str:
    return (text or "").strip(" ")


def _claim_number(row: dict) -> str | None:
    return row.get("claim_num", row.get("annuitant_num"))


def _lookup_keys(row: dict) -> dict:
    if row["carrier_name"] is None:
        return {}
    values_by_tier = {}
    if _trim(row["mbr_ssn_num"]):
        values_by_tier["SSN"] = row["mbr_ssn_num"]
    if _trim(_claim_number(row)):
        values_by_tier["CLAIM"] = _claim_number(row)
    if _trim(row["first_na"]) and _trim(row["last_na"]) and row["birth_dt"]:
        values_by_tier["NAME_DOB"] = (
            row["first_na"].lower(),
            row["last_na"].lower(),
            row["birth_dt"],
        )
    return {
        tier: (tier, row["carrier_name"].lower(), value)
        for tier, value in values_by_tier.items()
    }


STAGES = [
    lambda row: _trim(row["mbr_ssn_num"]).lower(),
    lambda row: _trim(_claim_number(row)).lower(),
    lambda row: (
        _trim(row["first_na"]).lower(),
        _trim(row["last_na"]).lower(),
        row["birth_dt"],
    ),
    lambda row: _trim(row["plan_cd"]).lower(),
    lambda row: row.get("cov_str_dt", row.get("cov_start_dt")),
    lambda row: row["cov_end_dt"],
]


def _filter_lenient(
    record: dict, candidates: list[dict], _peers: list[dict]
) -> list[dict]:
    for stage in STAGES[1:]:
        candidates = [
            row for row in candidates if stage(row) == stage(record)
        ] or candidates
    return candidates


def _filter_strict(
    record: dict, candidates: list[dict], peers: list[dict]
) -> list[dict]:
    first_stage = 0 if STAGES[0](record) else 1 if STAGES[1](record) else 2
    for stage in STAGES[first_stage:]:
        candidates, peers = (
            [row for row in rows if stage(row) == stage(record)]
            for rows in (candidates, peers)
        )
        if not candidates or len(candidates) == len(peers) == 1:
            break
    return candidates


def is_pending(row: dict) -> bool:
    return (row["recon_month"], row["processing_status"]) == ("202605", "P")


def _is_valid(row: dict) -> bool:
    return all(
        [
            _trim(row["first_na"]),
            _trim(row["subscr_ssn_num"]),
            row["birth_dt"],
            row["cov_start_dt"],
        ]
    )


def match_serially(
    feed: list[dict], snapshot: list[dict], policy: str
) -> dict[int, MatchResult]:
    """Return the match result for each matched feed record, keyed by its ``seq_num``."""

    def peer_key(row: dict) -> tuple:
        return (
            _trim(row["mbr_ssn_num"]),
            row["birth_dt"],
            row["carrier_name"] and row["carrier_name"].lower(),
        )

    records = sorted(
        (row for row in feed if is_pending(row) and _is_valid(row)),
        key=lambda row: row["seq_num"],
    )
    snapshot_index = {}
    peers = {}
    matched_seq_nums = set()
    matches = {}
    for row in snapshot:
        if is_pending(row) and {row["matched_sw"], row["mul_match_sw"]} <= {None, "N"}:
            for key in _lookup_keys(row).values():
                snapshot_index.setdefault(key, []).append(row)
    for record in records:
        peers.setdefault(peer_key(record), []).append(record)
    for record in records:
        for tier, key in _lookup_keys(record).items():
            if candidates := [
                row
                for row in snapshot_index.get(key, [])
                if row["seq_num"] not in matched_seq_nums
            ]:
                filter_candidates = (
                    _filter_lenient if policy == "lenient" else _filter_strict
                )
                if survivors := sorted(
                    row["seq_num"]
                    for row in filter_candidates(
                        record, candidates, peers[peer_key(record)]
                    )
                ):
                    matches[record["seq_num"]] = MatchResult(tier, survivors)
                    matched_seq_nums.update(survivors)
                break
    return matches


def run_inbound(
    feed: list[dict], snapshot: list[dict], policy: str
) -> tuple[list[dict], list[dict]]:
    """Return the feed and snapshot after the inbound batch. Processed rows gain a ``tier`` or ``feed_seq_num`` key."""
    matches = match_serially(feed, snapshot, policy)
    feed, snapshot_by_seq_num = [dict(row) for row in feed], {
        row["seq_num"]: dict(row) for row in snapshot
    }
    for record in filter(is_pending, feed):
        record.update(snap_rec_seq_num=None, mul_match_sw=None, tier=None)
        if not _is_valid(record):
            record.update(processing_status="R", comments="Missing mandatory fields")
        elif match_result := matches.get(record["seq_num"]):
            is_multi_match = len(match_result.survivors) > 1
            linked_seq_num = match_result.survivors[-1]
            record.update(
                processing_status="MI",
                snap_rec_seq_num=linked_seq_num,
                tier=match_result.tier,
            )
            for seq_num in match_result.survivors:
                snapshot_by_seq_num[seq_num].update(
                    {column: record[column] for column in ("subscr_id", "mbr_id")}
                )
                snapshot_by_seq_num[seq_num]["feed_seq_num"] = record["seq_num"]
                if is_multi_match:
                    snapshot_by_seq_num[seq_num]["mul_match_sw"] = record[
                        "mul_match_sw"
                    ] = "Y"
            if not is_multi_match or policy == "lenient":
                snapshot_by_seq_num[linked_seq_num]["matched_sw"] = "Y"
        elif (
            record["cov_start_dt"] > MAY_LAST
            or (record["cov_end_dt"] or MAY_LAST) < MAY_FIRST
        ):
            record["processing_status"] = "NM"
    return feed, list(snapshot_by_seq_num.values())
