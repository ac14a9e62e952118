"""Periodic runs against a brute-force search (all texts are made up for the tests)."""

import hashlib
import random
import re

from salescast.llm.periodic_runs import collapse_periodic_runs, periodic_run_report, periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(words):
    """Every maximal stretch whose smallest period q gives at least max(6, 4q) words."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end), q)
            start = max(start + 1, end - q + 1)
    return sorted((start, end - start, q) for (start, end), q in found.items())


def made_up_words(rng):
    words = []
    for _ in range(rng.randrange(1, 8)):
        part = [rng.choice("abc"[:rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 9))]
        words += part * rng.choice([1, 1, 2, 4, 5, 9])
        words += part[:rng.randrange(len(part) + 1)]
    return words


def test_runs_match_brute_force():
    rng = random.Random(11)
    for _ in range(3000):
        words = made_up_words(rng)
        assert periodic_runs([ord(w) for w in words]) == brute_force(words), words
    assert periodic_runs([1] * 30_000) == [(0, 30_000, 1)]
    assert periodic_runs([]) == []


def test_documents_are_collapsed_to_the_first_period(spark):
    rng = random.Random(12)
    texts = [" ".join(made_up_words(rng)) for _ in range(300)]
    texts += [None, "", " \n\t", "x", "é è " * 9, "\t".join("ab" * 40), "word " * 20_000, texts[0], texts[0]]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3)
    report = {r["doc_id"]: r for r in periodic_run_report(frame).collect()}
    plain = {r["doc_id"]: r["collapsed"] for r in collapse_periodic_runs(frame).collect()}
    assert len(report) == len(plain) == len(texts)
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = brute_force(words) if len(words) < 5000 else [(0, len(words), 1)]
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        row = report[i]
        assert plain[i] == kept
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert not periodic_run_report(frame.limit(0)).collect()
