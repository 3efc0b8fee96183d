"""Plain Python versions of what the operators compute, for comparison on small tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

SPACES = " \t\n\x0b\x0c\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def id_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def crc(ids):
    return zlib.crc32(id_bytes(ids))


def components(links, vertices):
    root = {v: v for v in vertices}

    def find(v):
        while root[v] != v:
            root[v] = root[root[v]]
            v = root[v]
        return v

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {v: find(v) for v in vertices}


def shared_lines(documents):
    """documents: {doc_id: text}; gives {doc_id: (lines, dropped, text left)}."""
    holders = defaultdict(set)
    for d, text in documents.items():
        for line in (text or "").split("\n"):
            holders[fold(line.strip(SPACES))].add(d)
    out = {}
    for d, text in documents.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := fold(x.strip(SPACES))) < 20 or len(holders[k]) < 3 or max(holders[k]) == d]
        out[d] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def repeated_windows(documents, size=35):
    """Gives {doc_id: (words, removed, kept words joined by spaces)}."""
    held = {d: words(t) for d, t in documents.items()}
    seen = Counter(tuple(w[i:i + size]) for w in held.values() for i in range(len(w) - size + 1))
    out = {}
    for d, w in held.items():
        gone = {i + j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for j in range(size)}
        out[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return out


def quality_counts(text):
    w = words(text)
    lines = [x for x in (text or "").split("\n") if words(x)]
    runs = Counter(zip(w, w[1:], w[2:]))
    repeated = {i + j for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for j in range(3)}
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated))


def shingles(text, size=5):
    w = words(fold(text or ""))
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set())


def near_duplicates(documents, percent=75):
    """Gives {doc_id: (shingles, component)}."""
    sets = {d: shingles(t) for d, t in documents.items()}
    ids = sorted(sets)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = components(links, ids)
    return {d: (len(sets[d]), found[d]) for d in ids}
