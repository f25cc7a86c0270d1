"""Runs: stretches of words that repeat with one period, and texts without the repeats.

A suffix automaton of the words has one state for each set of places where some
phrase ends.  Its suffix links form a tree, and the phrases that end at word i
lie on one path to the root.  Reading the words in order, each word recolours
its path with its own number, so a state always knows where its phrases ended
last.  The path falls into segments of one colour.  If a phrase as long as the
distance to its last end is among a segment's, it stands there twice in a row: a
square, which comparing words on both sides extends to a run.

As in a link-cut tree's access, a recoloured path becomes one segment, so all
words together meet O(n log n) segments, also in a text of one repeated word.
The automaton is complete before the first access; segments can therefore lie in
stacks on heavy paths, without rotating trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

LEAST_WORDS = 12  # of a run
# A run repeats at least this many words at a distance of its period.
PHRASE = LEAST_WORDS // 2

RUNS = "doc_id long, n_words long, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The longest phrase's length and the suffix link of every state, and the
    state of every prefix.  State 0 is the empty phrase."""
    longest, link, after, prefixes, last = [0], [-1], [{}], [], 0
    for word in words:
        new = len(longest)
        longest.append(longest[last] + 1)
        link.append(0)
        after.append({})
        at, last = last, new
        while at >= 0 and word not in after[at]:
            after[at][word] = new
            at = link[at]
        if at >= 0:
            target = after[at][word]
            if longest[target] != longest[at] + 1:
                # Shorter phrases of the target now end at more places than its longer ones.
                copy = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[target])
                after.append(after[target].copy())
                link[target] = copy
                while at >= 0 and after[at].get(word) == target:
                    after[at][word] = copy
                    at = link[at]
                target = copy
            link[new] = target
        prefixes.append(new)
    return longest, link, prefixes


def heavy_paths(longest: list[int], link: list[int]) -> list[int]:
    """The top state of each state's heavy path in the tree of suffix links."""
    down = np.argsort(longest, kind="stable").tolist()
    size, heavy = [1] * len(link), [0] * len(link)
    for state in reversed(down[1:]):
        parent = link[state]
        size[parent] += size[state]
        if not heavy[parent] or size[state] > size[heavy[parent]]:
            heavy[parent] = state
    top = list(range(len(link)))
    for state in down[1:]:
        # The root holds no phrase, so paths start below it.
        if link[state] and heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def squares(words: list[int]) -> Iterator[tuple[int, int]]:
    """Last word and period of squares, at least one in every run.  A period
    found is always its run's smallest."""
    longest, link, prefixes = suffix_automaton(words)
    top = heavy_paths(longest, link)
    # For each path, from the bottom up: longest phrase and colour of its segments.
    paths: dict[int, list[tuple[int, int]]] = {}
    for i, state in enumerate(prefixes):
        while state:
            segments, reach, covered = paths.setdefault(top[state], []), longest[state], 0
            while segments and segments[-1][0] <= reach:
                covered, colour = segments.pop()
                if i - colour <= covered:
                    yield i, i - colour
            if segments and covered < reach and i - segments[-1][1] <= reach:
                yield i, i - segments[-1][1]
            segments.append((reach, i))
            state = link[top[state]]


def _agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many words the two have in common from their start."""
    done, step, n = 0, 16, min(len(one), len(other))
    while done < n:
        differ = np.flatnonzero(one[done:done + step] != other[done:done + step][:len(one) - done])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, step * 4
    return n


def _runs_of_stretch(words: np.ndarray) -> set[tuple[int, int, int]]:
    found, ends = set(), {}
    for i, period in squares(words.tolist()):
        if ends.get(period, -1) >= i:
            continue
        end = i + 1 + _agreeing(words[i + 1:], words[i + 1 - period:len(words) - period])
        back = words[:i + 1][::-1]
        start = i + 1 - period - _agreeing(back[:len(back) - period], back[period:])
        ends[period] = end - 1
        if end - start >= max(LEAST_WORDS, 2 * period):
            found.add((start, end - start, period))
    return found


def repeated_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """First word and end of the stretches made of phrases of ``PHRASE`` words
    that the text holds more than once.  Each run lies within one."""
    n = len(words) - PHRASE + 1
    if n < 2:
        return []
    phrases = np.zeros(n, np.uint64)
    for k in range(PHRASE):
        # Hashes wrap around.  Two phrases with one hash only make a stretch longer.
        phrases = phrases * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n].astype(np.uint64) + np.uint64(1)
        phrases ^= phrases >> np.uint64(29)
    order = np.argsort(phrases, kind="stable")
    same = phrases[order[1:]] == phrases[order[:-1]]
    again = np.zeros(n + 1, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edges = np.flatnonzero(np.diff(again.astype(np.int8), prepend=0))
    stretches: list[tuple[int, int]] = []
    for start, end in zip(edges[::2].tolist(), (edges[1::2] + PHRASE - 1).tolist()):
        if stretches and start <= stretches[-1][1]:
            start = stretches.pop()[0]
        stretches.append((start, end))
    return stretches


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, in order: at least
    ``LEAST_WORDS`` and two periods long, and not part of a longer one."""
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    return sorted((start + at, length, period) for start, end in repeated_stretches(ids)
                  for at, length, period in _runs_of_stretch(ids[start:end]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut to its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join(words) if kept.all() else b" ".join([word for word, keep in zip(words, kept.tolist()) if keep])


def repetitions(documents: DataFrame) -> DataFrame:
    """For each row of ``doc_id, text``: ``n_words``, its ``runs``, and the text
    ``collapsed`` to single spaces and one period of each run.

    Words are separated by ASCII white space.  A null, empty or blank text has no
    words and no runs.  Rows that repeat an id are documents of their own, other
    columns are dropped, and an empty table gives no rows.  Whole texts are read,
    in time that grows little faster than their length.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text or "").encode().split()
                runs = find_runs(words)
                rows.append((len(words), [dict(zip(("start", "length", "period"), run)) for run in runs],
                             collapse(words, runs).decode()))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"),
                                **dict(zip(("n_words", "runs", "collapsed"), zip(*rows)))})

    return documents.select("doc_id", "text").mapInPandas(search, RUNS)
