"""Brute-force reference implementation of periodic run detection."""

import re
from hashlib import sha256

import numpy as np


def find_periodic_runs(
    words: list, min_length: int = 24, min_exponent: int = 3
) -> list[tuple]:
    """Return runs as ``(start, length, period)`` by trying every period in ascending order."""
    symbols = np.unique(np.array(words), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_exponent + 1):
        match_mask = (symbols[period:] == symbols[:-period]).tobytes()
        min_matches = max(min_length, min_exponent * period) - period
        for match in re.finditer(b"\1{%d,}" % min_matches, match_mask):
            period_by_span.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def collapsed(words: list, runs: list[tuple]) -> list:
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def build_run_report_row(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = find_periodic_runs(words)
    top_run = max(runs, key=lambda run: run[1] / run[2], default=None)
    summary = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    serialized_runs = "".join(",".join(map(str, run)) + "\n" for run in runs)
    hash_inputs = serialized_runs, " ".join(collapsed(words, runs))
    return (
        doc_id,
        len(runs),
        *summary,
        *(sha256(part.encode()).hexdigest() for part in hash_inputs),
    )
