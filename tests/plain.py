"""Unoptimized pure-Python reference implementations."""

import math
import random
import re
from collections import Counter
from difflib import SequenceMatcher
from functools import cache
from itertools import permutations


def key(label):
    return re.sub("[^0-9A-Za-z]", "", label or "")


def longest_common_substring(a, b):
    match = SequenceMatcher(None, a, b, autojunk=False).find_longest_match()
    return a[match.a : match.a + match.size]


def jaro_winkler(a, b):
    match_window = max(max(len(a), len(b)) // 2 - 1, 0)
    used_indices = []
    matched_chars = []
    for i, char in enumerate(a):
        candidates = [
            j
            for j in range(len(b))
            if abs(i - j) <= match_window and b[j] == char and j not in used_indices
        ]
        if candidates:
            used_indices.append(candidates[0])
            matched_chars.append(char)
    if not matched_chars:
        return 0.0
    m = len(matched_chars)
    t = sum(char != b[j] for char, j in zip(matched_chars, sorted(used_indices))) // 2
    jaro = (m / len(a) + m / len(b) + (m - t) / m) / 3
    prefix_len = max(n for n in range(min(4, len(a), len(b)) + 1) if a[:n] == b[:n])
    return jaro + 0.1 * prefix_len * (1 - jaro) if jaro > 0.7 else jaro


@cache
def edit_distance(a, b):
    """Compute the Damerau-Levenshtein distance using the full Lowrance-Wagner table."""
    table = {}
    for i in range(len(a) + 1):
        for j in range(len(b) + 1):
            costs = [i + j]
            if i and j:
                costs += [
                    table[i - 1, j] + 1,
                    table[i, j - 1] + 1,
                    table[i - 1, j - 1] + (a[i - 1] != b[j - 1]),
                ]
                row = a.rfind(b[j - 1], 0, i - 1)
                column = b.rfind(a[i - 1], 0, j - 1)
                if min(row, column) >= 0:
                    costs.append(
                        table[row, column] + (i - row - 2) + 1 + (j - column - 2)
                    )
            table[i, j] = min(costs)
    return table[len(a), len(b)]


def edit_ratio(a, b):
    return edit_distance(a, b) / max(len(a), len(b)) if a and b else 1.0


def cosine(a, b):
    x, y = Counter(a), Counter(b)
    return sum(x[char] * y[char] for char in x) / (
        math.hypot(*x.values()) * math.hypot(*y.values()) or 1
    )


SCORERS = {
    "JaroWinkler": jaro_winkler,
    "DamerauLevenshtein": lambda a, b: 1 - edit_ratio(a, b),
    "Jaccard": lambda a, b: len(set(a) & set(b)) / (len(set(a + b)) or 1),
    "Cosine": cosine,
    "LongestCommonSubstr": lambda a, b: len(longest_common_substring(a, b))
    / max(len(a), len(b), 1),
    "EditRatio": edit_ratio,
}


def get_top_match_indices(measure, input_key, target_keys, count):
    scores = [round(SCORERS[measure](input_key, target), 9) for target in target_keys]
    return sorted(range(len(scores)), key=lambda i: -scores[i])[:count]


def shared_substrings(labels):
    pairs = permutations({label or "" for label in labels}, 2)
    tokens = {(a, b, longest_common_substring(key(a), key(b))) for a, b in pairs}
    return {(a, b, token) for a, b, token in tokens if len(token) >= 4}


def is_near_duplicate(a, b):
    max_len = max(len(a), len(b))
    return (
        5 * abs(len(a) - len(b)) <= max_len
        and 5 * edit_distance(min(a, b), max(a, b)) <= max_len
    )


def compute_hop_distances(start, keys):
    hops, frontier = {start: 0}, [start]
    for current in frontier:
        for other in keys:
            if other not in hops and is_near_duplicate(current, other):
                hops[other] = hops[current] + 1
                frontier.append(other)
    return hops


def misspell(text: str, num_edits: int, rng: random.Random, alphabet: str) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        char = rng.choice(alphabet)
        head, tail = text[:position], text[position:]
        text = head + rng.choice(
            [char + tail, tail[1:], char + tail[1:], tail[:2][::-1] + tail[2:]]
        )
    return text
