"""Find stretches of text that repeat themselves: the same words over and over with a fixed period.

A text's words are fed to a suffix automaton. Every state remembers where its
words ended last. Appending a word recolours the path from its state to the
root; each segment of that path that had one colour gives the latest earlier
place where a common ending of known length occurs. If that place is nearer than
the ending is long, the words repeat with that distance as their period, and the
ending's length tells how far back they do so. The path is kept in heavy
segments, so a text of one repeated word costs no more than any other.

Texts are independent of each other, so Spark spreads them and nothing is
shuffled. Words that cannot lie in a run are skipped first: within a run, each
five words in a row occur more than once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.llm.text import gram_hashes, in_slices, mix, word_hashes
from salescast.session import ship_package

LEAST_LENGTH = 6
LEAST_PERIODS = 4
_GRAM = 5  # the most words for which every row of them in a run occurs twice, given the two limits above


def _automaton(words: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Longest length and suffix link of every state, and the state of each prefix."""
    length, link, edges, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        state = len(length)
        length.append(length[last] + 1)
        link.append(0)
        edges.append({})
        at = last
        while at >= 0 and word not in edges[at]:
            edges[at][word] = state
            at = link[at]
        if at >= 0:
            target = edges[at][word]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                split = len(length)
                length.append(length[at] + 1)
                link.append(link[target])
                edges.append(edges[target].copy())
                while at >= 0 and edges[at].get(word) == target:
                    edges[at][word] = split
                    at = link[at]
                link[target] = link[state] = split
        prefixes.append(state)
        last = state
    return length, link, prefixes


def _heavy_tops(length: list[int], link: list[int]) -> list[int]:
    """For every state the top of its heavy segment: from each state down to the child with the most states below it."""
    order = sorted(range(1, len(length)), key=length.__getitem__)
    size, heavy, top = [1] * len(length), [0] * len(length), list(range(len(length)))
    size[0] = 0
    for state in reversed(order):
        above = link[state]
        if above:
            size[above] += size[state]
            if not heavy[above] or size[state] > size[heavy[above]]:
                heavy[above] = state
    for state in order:
        if link[state] and heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def periodic_runs(words: Sequence[int]) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as sorted ``(start, length, period)``.

    A run repeats with its smallest period, has at least six words and four
    periods, and cannot be extended.
    """
    length, link, prefixes = _automaton(words)
    top = _heavy_tops(length, link)
    colours: dict[int, list[tuple[int, int]]] = {}  # per segment: up to which length the words ended last where, shortest last
    runs: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes):
        below = -1  # colour at the upper end of the segment below
        while state > 0:
            segment, reach = top[state], length[state]
            stack = colours.setdefault(segment, [])
            upper = stack[-1][1] if stack else -1
            covered = 0  # each colour holds from the end of the one above it
            while stack and covered < reach:
                common, before = stack[-1]
                if before != below:
                    period, shared = end - before, min(common, reach)
                    if shared >= (LEAST_PERIODS - 1) * period and shared + period >= LEAST_LENGTH:
                        runs[end - shared - period + 1, period] = end + 1
                if common <= reach:
                    stack.pop()
                covered = common
            stack.append((reach, end))
            below = upper
            state = link[segment]
    return sorted((start, stop - start, period) for (start, period), stop in runs.items())


def _candidates(hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Row, first and last word (exclusive) of each stretch of words in which every five in a row recur in their text."""
    grams = gram_hashes(hashes, _GRAM)
    if not len(grams):
        return
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(grams)]
    whole = np.arange(len(grams)) + _GRAM <= offsets[row + 1]
    at = np.flatnonzero(whole)
    keys = grams[at] ^ mix(row[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    at = np.unique(at[order[np.concatenate([same, same + 1])]])
    if not len(at):
        return
    # Grams that begin side by side belong to one stretch.
    breaks = np.flatnonzero((np.diff(at) > 1) | (np.diff(row[at]) > 0)) + 1
    for first, last in zip(at[np.r_[0, breaks]], at[np.r_[breaks - 1, len(at) - 1]]):
        if last + _GRAM - first >= LEAST_LENGTH:
            yield int(row[first]), int(first), int(last) + _GRAM


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        hashes, offsets = word_hashes(batch.column("text"))
        runs: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for row, first, last in _candidates(hashes, offsets):
            _, words = np.unique(hashes[first:last], return_inverse=True)
            runs[row] += [{"start": int(first - offsets[row]) + start, "length": size, "period": period}
                          for start, size, period in periodic_runs(words.tolist())]
        collapsed = []
        for text, found in zip(batch.column("text").to_pylist(), runs):
            words = (text or "").encode().split()  # bytes are split at ASCII white space only
            if found:
                kept = np.ones(len(words), dtype=bool)
                for run in found:
                    kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            collapsed.append(b" ".join(words).decode())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(runs, kind), pa.array(collapsed, pa.string())],
                                         ["doc_id", "runs", "collapsed"])


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``runs`` lists start (word number from 0), length and period of each run,
    sorted. ``collapsed`` is the text with only the first period of each run,
    its words joined by one space. NULL, empty and blank texts have no runs and
    collapse to an empty text. Repeated rows are handled one by one; other
    columns are ignored.
    """
    ship_package(docs.sparkSession)
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(_find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("fewest"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.fewest")).alias("period"),
        F.expr("1000 * longest.length div -longest.fewest").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
