"""Single-machine reference implementations of the text operators. They share no code with the library."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def byte_ngrams(text: str | None, context_length: int) -> list[tuple[bytes, int]]:
    """Return a ``(preceding context, byte)`` pair for each UTF-8 byte of the text."""
    padded = b"\xff" * context_length + (text or "").encode()
    return [
        (padded[i - context_length : i], padded[i])
        for i in range(context_length, len(padded))
    ]


def ppm_coder(texts: list[str], order: int):
    """Fit a PPM model (method C, explicit exclusion sets) and return a function for a text's code length in bits."""
    context_counts = defaultdict(Counter)
    for text in texts:
        for context, byte in byte_ngrams(text, order):
            for start in range(order + 1):
                context_counts[context[start:]][byte] += 1

    def compute_probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(order + 1):
            if counts := context_counts.get(context[start:]):
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                if byte in counts:
                    return escape_prob * counts[byte] / total
                escape_prob, excluded = escape_prob * len(
                    counts
                ) / total, excluded | set(counts)
        return escape_prob / (256 - len(excluded))

    return lambda text: -sum(
        math.log2(compute_probability(*ngram)) for ngram in byte_ngrams(text, order)
    )


def kneser_ney_coder(texts: list[str | None], order: int):
    """Fit an interpolated modified Kneser-Ney model and return a function for a text's code length in bits."""
    context_counts = defaultdict(Counter)
    for text in texts:
        for context, byte in byte_ngrams(text, order - 1):
            context_counts[context][byte] += 1
    for length in range(order - 1, 0, -1):
        for context in [
            context for context in context_counts if len(context) == length
        ]:
            context_counts[context[1:]].update(set(context_counts[context]))

    def estimate_discounts(length: int) -> list[float]:
        n = Counter(
            c
            for context, counts in context_counts.items()
            if len(context) == length
            for c in counts.values()
        )
        estimates = [
            (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if n[1] and n[k]
                else 0
            )
            for k in (1, 2, 3)
        ]
        return [
            0,
            *(
                estimates
                if all(0 < d < k for k, d in enumerate(estimates, 1))
                else (0.5, 1, 1.5)
            ),
        ]

    discounts = [estimate_discounts(length) for length in range(order)]

    def compute_probability(context: bytes, byte: int) -> float:
        backoff_prob = compute_probability(context[1:], byte) if context else 1 / 256
        if not (counts := context_counts.get(context)):
            return backoff_prob
        discount = discounts[len(context)]
        discounted_mass = sum(discount[min(count, 3)] for count in counts.values())
        return (
            counts[byte]
            - discount[min(counts[byte], 3)]
            + discounted_mass * backoff_prob
        ) / counts.total()

    return lambda text: -sum(
        math.log2(compute_probability(*ngram)) for ngram in byte_ngrams(text, order - 1)
    )


def quality_metrics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def url_verdict(url: str | None, rules: list[tuple], default: str = "allow") -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in (
            (lower(domain), prefix or "", verdict) for domain, prefix, verdict in rules
        )
        if domain and f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, default))


def remove_repeated_lines(
    rows: list[tuple], min_documents: int, min_chars: int, keep_first: bool
) -> list[tuple]:
    """Deduplicate lines across ``(id, text)`` rows and return ``(id, text, n_lines, n_dropped)`` for each row."""

    def split_keyed_lines(text: str | None) -> list[tuple[str, str]]:
        return [
            (line, lower(line.strip(" \t\n\x0b\x0c\r")))
            for line in (text or "").split("\n")
        ]

    docs_by_key = defaultdict(set)
    first_occurrences = {}
    for doc_id, text in sorted(rows, key=lambda row: -1 if row[0] is None else row[0]):
        for position, (_, key) in enumerate(split_keyed_lines(text)):
            docs_by_key[key].add((doc_id, text or ""))
            first_occurrences.setdefault(key, (doc_id, position))
    result = []
    for doc_id, text in rows:
        lines = split_keyed_lines(text)
        retained_lines = [
            line
            for position, (line, key) in enumerate(lines)
            if len(key) < min_chars
            or len(docs_by_key[key]) < min_documents
            or (keep_first and first_occurrences[key] == (doc_id, position))
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(lower(text))
    shingles = (
        [
            tokens[i : i + shingle_size]
            for i in range(max(1, len(tokens) - shingle_size + 1))
        ]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def fingerprint_components(fingerprints, max_distance: int) -> list[set[int]]:
    """Return the connected components of unsigned fingerprints, using all-pairs Hamming distance."""
    unvisited, components = set(fingerprints), []
    while unvisited:
        frontier = [unvisited.pop()]
        components.append(set(frontier))
        while frontier:
            current = frontier.pop()
            neighbors = {
                other
                for other in unvisited
                if (other ^ current).bit_count() <= max_distance
            }
            unvisited -= neighbors
            components[-1] |= neighbors
            frontier += neighbors
    return components


def find_high_confidence_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
