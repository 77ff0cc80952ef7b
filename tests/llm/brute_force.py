"""Brute-force, in-memory reference implementations of the corpus operators."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

BEGIN, END = b"\xfe", b"\xff"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def word_shingles(text: str | None, width: int = 5) -> set:
    words = split_words(lower_ascii(text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def groups(ids, is_linked) -> dict[int, tuple[int, int]]:
    """Map each id to its degree and the smallest id in its connected component."""
    adjacency = {node: [] for node in ids}
    for a, b in combinations(adjacency, 2):
        if is_linked(a, b):
            adjacency[a].append(b)
            adjacency[b].append(a)
    roots = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return {node: (len(adjacency[node]), roots[node]) for node in adjacency}


def surface(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_indices = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def base_spans(text: str) -> list[tuple[str, int, int]]:
    def get_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value: str) -> bool:
        luhn_terms = (
            digit * (1 + i % 2) for i, digit in enumerate(get_digits(value)[::-1])
        )
        return (
            16 <= len(get_digits(value)) <= 19
            and sum(sum(divmod(t, 10)) for t in luhn_terms) % 10 == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


class KneserNey:
    """Byte-level interpolated modified Kneser-Ney model, using the recursive definition."""

    def __init__(self, texts: list[str], order: int):
        self._order = order
        self._followers = defaultdict(Counter)
        self._discounts = {}
        counts = Counter(ngram for text in texts for ngram in self._grams(text))
        for length in range(order, 0, -1):
            for ngram, n in counts.items():
                self._followers[ngram[:-1]][ngram[-1]] = n
            self._discounts[length] = [
                0,
                *(self._discount(counts, n) for n in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        backoff_prob = self.probability(ngram[1:])
        next_counts = self._followers.get(ngram[:-1])
        if not next_counts:
            return backoff_prob
        discounts = {
            byte: self._discounts[len(ngram)][min(n, 3)]
            for byte, n in next_counts.items()
        }
        discounted_count = next_counts[ngram[-1]] - discounts.get(ngram[-1], 0)
        return (
            discounted_count + sum(discounts.values()) * backoff_prob
        ) / next_counts.total()

    def bits_per_byte(self, text: str) -> float:
        ngrams = self._grams(text)
        return -sum(math.log2(self.probability(ngram)) for ngram in ngrams) / len(
            ngrams
        )

    def _grams(self, text: str) -> list[bytes]:
        padded = BEGIN * (self._order - 1) + text.encode() + END
        return [
            padded[i : i + self._order] for i in range(len(padded) - self._order + 1)
        ]

    @staticmethod
    def _discount(counts: Counter, n: int) -> float:
        freqs = Counter(counts.values())
        try:
            discount = (
                n
                - (n + 1)
                * freqs[1]
                / (freqs[1] + 2 * freqs[2])
                * freqs[n + 1]
                / freqs[n]
            )
        except ZeroDivisionError:
            return n / 2
        return discount if 0 < discount < n else n / 2


def witten_bell_bits(
    examples: list[str], text: str, order: int, min_count: int
) -> float:
    """Return the log2 probability of ``text`` under a character model trained on ``examples``."""

    def iter_contexts(line: str):
        line = f"\x02{line}\x03"
        for end in range(1, len(line)):
            yield [line[end - n : end] for n in range(min(order, end + 1))], line[end]

    counts_by_context = defaultdict(Counter)
    for example in examples:
        for contexts, symbol in iter_contexts(example):
            for context in contexts:
                counts_by_context[context][symbol] += 1
    log_prob = 0.0
    for contexts, symbol in iter_contexts(text):
        prob = 1 / 96
        for context in contexts:
            counts = counts_by_context[context]
            if not context or counts.total() >= min_count:
                prob = (counts[symbol] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        log_prob += math.log2(prob)
    return log_prob
