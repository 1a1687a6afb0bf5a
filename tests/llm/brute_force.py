"""Brute-force reference implementations of the operators, for small in-memory datasets."""

import re
from collections import Counter
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

STRONG_SECRETS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def near_duplicate_groups(
    rows: list[tuple], ngram_size: int, threshold: float
) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        shingles[doc_id] = (
            set(word_ngrams(words, min(ngram_size, len(words)))) if words else set()
        )
    groups, min_jaccard = {doc_id: doc_id for doc_id in shingles}, Fraction(
        str(threshold)
    )
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= min_jaccard * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            min_id, max_id = sorted((groups[left], groups[right]))
            groups = {
                doc_id: min_id if group_id == max_id else group_id
                for doc_id, group_id in groups.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), groups[doc_id], doc_id == groups[doc_id])
        for doc_id in shingles
    ]


def remove_repeated_spans(rows: list[tuple], ngram_size: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, ngram_size)):
            if ngram in seen:
                removed_positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduped_text))
    return result


def benchmark_overlap(
    rows: list[tuple], items: list[tuple], ngram_size: int
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        if words := tokenize(text):
            for ngram in word_ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    result = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(word_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return result


def text_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 8)
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def strong_secrets(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in STRONG_SECRETS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
