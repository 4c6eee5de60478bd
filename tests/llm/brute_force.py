"""Brute-force reference implementations of the exact operators, on lists of (doc_id, text)."""

import re
from collections import Counter, defaultdict

from cutbook.llm.fingerprints import GEAR_TABLE


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment, re.I | re.A), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(value):
        return [int(c) for c in value if c.isdigit()]

    def passes_luhn(digits):
        return (
            sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1]))
            % 10
            == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(get_digits(v)) <= 19 and passes_luhn(get_digits(v)),
        ),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(get_digits(v)) <= 15),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def chunk_text(text: str, min_size=16, target_size=32, max_size=128) -> list[bytes]:
    """Split text into content-defined chunks byte by byte, resetting the rolling hash per chunk."""
    chunks, chunk, rolling_hash = [], bytearray(), 0
    for byte in text.encode():
        chunk.append(byte)
        rolling_hash = (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        divisor = 2 * target_size if len(chunk) < target_size else target_size // 4
        if len(chunk) == max_size or (
            len(chunk) >= min_size and rolling_hash < 2**16 // divisor
        ):
            chunks = [*chunks, bytes(chunk)]
            chunk = bytearray()
            rolling_hash = 0
    return chunks + [bytes(chunk)] * bool(chunk)


def remove_repeated_runs(docs, min_lines=3, min_chars=100) -> dict[int, str | None]:
    """Remove duplicate runs of lines by tracking every run that meets either length threshold.

    Runs of `2 * min_lines` lines or more are covered by the shorter qualifying runs within them.
    """
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        lines = (text or "").split("\n")
        non_blank = [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.strip(" \t\r\f\v"))
        ]
        starts, removed = [*(n for n, _ in non_blank), len(lines)], set()
        for first in range(len(non_blank)):
            for last in range(first, min(first + 2 * min_lines, len(non_blank))):
                run = tuple(line for _, line in non_blank[first : last + 1])
                if run in seen:
                    removed.update(range(starts[first], starts[last + 1]))
                elif len(run) >= min_lines or sum(map(len, run)) >= min_chars:
                    seen.add(run)
        result[doc_id] = text and "\n".join(
            x for n, x in enumerate(lines) if n not in removed
        )
    return result


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def near_duplicates(docs, shingle_size: int) -> set[tuple[int, int, int, bool]]:
    """Cluster documents by exact Jaccard similarity.

    Prefix filtering limits comparisons to pairs whose rarest 20% of shingles overlap.
    """
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in docs}
    doc_freq = Counter(
        shingle for doc_shingles in shingle_sets.values() for shingle in doc_shingles
    )
    parents = {doc_id: doc_id for doc_id in shingle_sets}
    postings = defaultdict(set)

    def find_root(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for doc_id, doc_shingles in shingle_sets.items():
        prefix = sorted(doc_shingles, key=lambda shingle: (doc_freq[shingle], shingle))[
            : len(doc_shingles) // 5 + 1
        ]
        for candidate in set().union(*(postings[shingle] for shingle in prefix)):
            low, high = sorted([find_root(doc_id), find_root(candidate)])
            if low != high and 100 * len(
                doc_shingles & shingle_sets[candidate]
            ) >= 80 * len(doc_shingles | shingle_sets[candidate]):
                parents[high] = low
        for shingle in prefix:
            postings[shingle].add(doc_id)
    return {
        (key, len(doc_shingles), find_root(key), find_root(key) == key)
        for key, doc_shingles in shingle_sets.items()
    }


def find_benchmark_hits(
    docs, items, window=10
) -> dict[int, tuple[int, int, list[int]]]:
    """Map each document to (word count, words covered by benchmark n-grams, matched item IDs)."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index, result = defaultdict(set), {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[words[start : start + size]]
        result[doc_id] = (len(words), len(hit_positions), sorted(matched_ids - {None}))
    return result
