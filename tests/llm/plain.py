"""The operators' results worked out document by document in plain Python, for small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return WORD.findall(text or "")


def rule_counts(text):
    text = text or ""
    w = words(text)
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    repeated = {x for x in windows if windows.count(x) > 1} if len(windows) < 500 else _repeats(windows)
    covered = {i + k for i, x in enumerate(windows) if x in repeated for k in range(3)}
    lines = [x for x in text.split("\n") if words(x)]
    failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
    return (
        len(w),
        sum(map(len, w)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(covered),
        failed,
    )


def _repeats(windows):
    seen, twice = set(), set()
    for x in windows:
        (twice if x in seen else seen).add(x)
    return twice


def secret_spans(text):
    text = text or ""
    key = "|".join(["password", "passwd", "secret", "token", "api_?key"])
    assign = re.compile(f"((?i:{key}))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
    found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found)), [k for *_, k in found]


def shingle_set(text):
    w = words((text or "").translate(LOWER))
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def near_duplicates(docs):
    """(id, set size, smallest id reachable) for pairs of id and text."""
    sets = {k: shingle_set(t) for k, t in docs}
    parent = {k: k for k in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {(k, len(s), root(k)) for k, s in sets.items()}


def without_repeats(docs, window=50):
    """(id, words, words removed, digest of the words kept) for pairs of id and text."""
    first = {}
    for k, t in sorted(docs, key=lambda x: x[0]):
        w = words(t)
        for i in range(len(w) - window + 1):
            first.setdefault(tuple(w[i : i + window]), k)
    out = set()
    for k, t in docs:
        w = words(t)
        gone = {i + j for i in range(len(w) - window + 1) if first[tuple(w[i : i + window])] < k for j in range(window)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.add((k, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def licence_places(text):
    """Words, places of the four base phrases, and their labels."""
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    places = [(i, label) for p, label in phrases.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in places]
    labels = ",".join(sorted({x for _, x in places}))
    return len(w), len(places), min(starts, default=None), max(starts, default=None), labels


def without_repeated_strings(docs, length):
    """(id, bytes, bytes removed, removed runs, digest of the rest) for pairs of id and text."""
    data = [(k, (t or "").encode()) for k, t in docs]
    count = Counter(b[i : i + length] for _, b in data for i in range(len(b) - length + 1))
    out = []
    for k, b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if count[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = len(re.findall(b"\1+", gone))
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        out.append((k, len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def word_counts(texts):
    return Counter(w for t in texts for w in re.findall("[A-Za-z\u00c0-\u00ff]+", (t or "").translate(LOWER)))


def spelling_variants(counts, letters=5, least=3):
    """(word, form, root, n, near words, n of the form) for all frequent words."""
    counts = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    alphabet = {c for w in counts for c in w}
    near, form = {}, {}
    for w in counts:
        cuts = [(w[:i], w[i:]) for i in range(len(w) + 1)]
        edits = {a + b[1:] for a, b in cuts} | {a + c + b[d:] for a, b in cuts for c in alphabet for d in (0, 1)}
        near[w] = (edits & counts.keys()) - {w}
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def collocations(docs, support, top):
    """(lang, rank, phrase, a, l, r, n, score) for pairs of text and language."""
    counts, total = defaultdict(Counter), Counter()
    for text, lang in docs:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            w = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i : i + n]) for n in range(1, 5) for i in range(len(w) - n + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        inner = {
            p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]
        }
        rows = []
        for p in frequent.keys() - inner:
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return out
