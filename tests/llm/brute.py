"""Plain versions of the text operators, for small inputs only."""

import hashlib
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = " \t\n\x0b\x0c\r"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def line_dedup(docs: dict, min_chars: int = 10) -> dict:
    first: dict = {}
    holders: dict = {}
    keyed = {i: [(x, ascii_lower(x.strip(SPACE))) for x in (t or "").split("\n")] for i, t in docs.items()}
    for i in sorted(docs):
        for _, key in keyed[i]:
            first.setdefault(key, i)
            holders.setdefault(key, set()).add(i)
    out = {}
    for i, lines in keyed.items():
        kept = [x for x, k in lines if len(k) < min_chars or len(holders[k]) < 2 or first[k] == i]
        out[i] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def substring_dedup(docs: dict, size: int = 50) -> dict:
    words = {i: WORD.findall(t or "") for i, t in docs.items()}
    first: dict = {}
    for i in sorted(docs):
        for s in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][s:s + size]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - size + 1):
            if first[tuple(w[s:s + size])] != i:
                gone.update(range(s, s + size))
        out[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def near_duplicates(docs: dict, size: int = 4, percent: int = 80) -> dict:
    sets = {}
    for i, t in docs.items():
        w = WORD.findall(ascii_lower(t or ""))
        n = min(size, len(w)) or 1
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if w else set()
    component = {i: i for i in docs}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    holders: dict = {}
    for i in sorted(docs):
        near: dict = {}
        for x in sets[i]:
            for j in holders.get(x, ()):
                near[j] = near.get(j, 0) + 1
            holders.setdefault(x, []).append(i)
        for j, both in near.items():
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                component[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in docs}
