"""Synthetic test conversations and a pure Python reference implementation of their repair."""

import hashlib
import random
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

from cohortloom.llm.conversations import EditCosts

TURN_SCHEMA = "conv_id long, turn long, role string, text string"

_ROLES = ("user", "assistant") * 4 + ("system", "tool", "agent", "", None)
_TEXTS = ("Hi.", "Why?", "So! \n", "and then", "Fine. ", "", " \t\x0b", None)


def generate_turns(conv_id: int | None, n_turns: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            conv_id,
            rng.choice((2 * index, 2 * index, 2 * index + 1, 2 * index + 2, None)),
            rng.choice(_ROLES),
            rng.choice((*_TEXTS, *[f"Line {index}."] * 12)),
        )
        for index in range(n_turns)
    ]


def _find_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        content = re.findall(r"[^\x20\x09-\x0D]", text)
        truncation = "truncated" if content and content[-1] not in ".!?" else None
        faults.append(
            "blank"
            if not content
            else "duplicate" if (role, text) in seen else truncation
        )
        seen.add((role, text))
    return faults


def _find_best_repair(turns: list[tuple], faults: list, costs: EditCosts) -> tuple:
    """Try every edit at every position, keeping the lowest-cost edit path per role sequence."""

    def prune_paths(paths: Iterable[tuple]) -> list[tuple]:
        valid_paths = (path for path in paths if re.fullmatch("s?(ua)*u?", path[2]))
        return list(
            {path[2]: path for path in sorted(valid_paths, reverse=True)}.values()
        )

    def extend_paths(
        paths: list[tuple], edit: str, edit_cost: int, role: str, text: str
    ) -> list[tuple]:
        return [
            (
                cost + edit_cost,
                edits + edit,
                initials + (role or "?")[0],
                (*lines, f"{role}:{text}"),
            )
            for cost, edits, initials, lines in paths
        ]

    def add_insertions(paths: list[tuple]) -> list[tuple]:
        for role in ("user", "assistant") * 2:
            paths = prune_paths(
                paths + extend_paths(paths, "I", costs.insert, role, "")
            )
        return paths

    paths = add_insertions([(0, "", "", ())])
    for (_, role, text), fault in zip(turns, faults):
        next_paths = [
            (cost + costs.delete, edits + "D", *rest) for cost, edits, *rest in paths
        ]
        if fault in (None, "truncated"):
            penalty = costs.truncated if fault else 0
            next_paths += extend_paths(paths, "K", penalty, role, text)
            for new_role in ("user", "assistant"):
                next_paths += extend_paths(
                    paths, "R", costs.rerole + penalty, new_role, text
                )
        paths = add_insertions(prune_paths(next_paths))
    return min(path for path in paths if re.fullmatch("(s?(ua)+)?", path[2]))


def reference_repair_report(
    rows: Iterable[tuple], costs: EditCosts = EditCosts()
) -> list[tuple]:
    """Compute the expected output of ``build_repair_report`` with digests."""
    conversations, report = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        faults = _find_faults(turns)
        turn_numbers = {turn for turn, *_ in turns} - {None}
        cost, edits, _, lines = _find_best_repair(turns, faults, costs)
        transitions = pairwise(role[:1] for _, role, _ in turns)
        report.append(
            (
                conv_id,
                (
                    max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                    if turn_numbers
                    else 0
                ),
                *map(faults.count, ("blank", "duplicate", "truncated")),
                sum(
                    prev + curr not in ("su", "ua", "au") for prev, curr in transitions
                ),
                cost,
                edits,
                hashlib.sha256("\n".join(lines).encode()).hexdigest(),
            )
        )
    return report
