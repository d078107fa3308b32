"""Brute-force reference implementations of the operators in pure Python."""

import hashlib
import math
import re
from fractions import Fraction

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def passes_luhn(digits):
    digit_sums = [
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])
    ]
    return sum(digit_sums) % 10 == 0


def personal_data(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda v: all(int(octet) <= 255 for octet in v.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 16 <= len(d := extract_digits(v)) <= 19 and passes_luhn(d),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 8 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def secrets(text):
    keywords = "password|passwd|secret|token|api_?key"
    rules = {
        "assign": (
            rf"""(?ia)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 18),
        "hex": (r"[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def mix_targets(sizes, weights, max_epochs=3):
    targets, pending = {}, set(sizes)
    while pending:
        budget, total_weight = sum(sizes.values()) - sum(targets.values()), sum(
            weights[s] for s in pending
        )
        shares = {
            source: Fraction(budget * weights[source], total_weight)
            for source in pending
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in pending
            if shares[s] > max_epochs * sizes[s]
        }
        targets |= capped or shares
        pending -= set(targets)
    return targets


def top_k_inner_products(vectors, queries, k):
    return sorted(
        (query_id, rank, candidate_id, -neg_score)
        for query_id, query in queries
        for rank, (neg_score, candidate_id) in enumerate(
            sorted(
                (-sum(map(math.prod, zip(query, candidate))), candidate_id)
                for candidate_id, candidate in vectors
                if candidate_id != query_id
            )[:k],
            1,
        )
    )


def repeats(texts, length):
    """Return the removed spans and remaining bytes of each text, given texts in corpus order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                mask[start : start + length] = b"x" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(data, mask) if not removed))
        )
    return results


def simhash(text):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, has_edge):
    """Return the connected components as a set of frozensets of nodes."""
    unvisited, components = set(nodes), set()
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {node for node in unvisited if has_edge(member, node)}
            members += neighbours
            unvisited -= neighbours
        components.add(frozenset(members))
    return components
