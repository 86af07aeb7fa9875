"""Plain versions of the corpus operators, for small rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict


def alnum_words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)


def plain_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def benchmark_hits(docs, items, window=13):
    """Words, hit words and matching items of every (id, text)."""
    windows = defaultdict(set)
    for name, text in items:
        words = alnum_words(text)
        n = min(window, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k : k + n])].add(str(name))
    out = {}
    for name, text in docs:
        words, hit, found = alnum_words(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if same := windows.get(tuple(words[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= same
        out[name] = (len(words), len(hit), sorted(found))
    return out


def without_repeats(docs, window=20):
    """Words, removed words and digest of the rest of every (id, text)."""
    seen, out = set(), {}
    for name, text in sorted(docs, key=lambda d: d[0]):
        words = plain_words(text)
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            passage = tuple(words[k : k + window])
            if passage in seen:
                gone[k : k + window] = [True] * window
            seen.add(passage)
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        out[name] = (len(words), sum(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def near_copies(docs, similarity=0.8):
    """Class, exact copies and links of every (id, text)."""
    shingles, classes = {}, defaultdict(list)
    for name, text in docs:
        words = alnum_words(text)
        shingles[name] = frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else None
        if words:
            classes[shingles[name]].append(name)
    sets = list(classes)
    near = {k: [j for j in range(len(sets)) if j != k and len(s & sets[j]) >= similarity * len(s | sets[j])] for k, s in enumerate(sets)}
    out = {name: (name, 1, 0) for name, s in shingles.items() if s is None}
    done = set()
    for start in near:
        group, waiting = set(), [start]
        while waiting and start not in done:
            k = waiting.pop()
            if k not in group:
                group.add(k)
                waiting += near[k]
        first = min((n for k in group for n in classes[sets[k]]), default=None)
        done |= group
        out |= {n: (first, len(classes[sets[k]]), len(near[k])) for k in group for n in classes[sets[k]]}
    return out


def token_counts(docs) -> Counter:
    return Counter(w for _, text in docs for w in [*plain_words(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ("end",)])


def _good_turing(counts: Counter) -> dict:
    of_counts, known = Counter(counts.values()), [0.0]
    for r in range(1, 6):
        estimate = (r + 1) * of_counts[r + 1] / of_counts[r] if of_counts[r] else 0
        known.append(estimate if max(known[-1], r - 1) < estimate < r else r - 0.5)
    return {k: known[n] if n <= 5 else n - 5 + known[5] for k, n in counts.items()}


def katz_model(texts: list[str]):
    """The probability of a word after another under a Katz model of word pairs; None is the end of a text."""
    lines = [[None, *text.lower().split(), None] for text in texts]
    words, pairs = Counter(w for line in lines for w in line[1:]), Counter(p for line in lines for p in zip(line, line[1:]))
    kept_words, kept_pairs = _good_turing(words), _good_turing(pairs)
    total = words.total()
    single = lambda w: kept_words.get(w, total - sum(kept_words.values())) / total

    def probability(history, word):
        if (history, word) in pairs:
            return kept_pairs[history, word] / words[history]
        if history not in words:
            return single(word)
        after = [p for p in pairs if p[0] == history]
        left = 1 - sum(kept_pairs[p] for p in after) / words[history]
        return left / (1 - sum(single(w) for _, w in after)) * single(word)

    return probability, list(words)
