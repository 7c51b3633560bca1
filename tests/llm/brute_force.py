"""Pure-Python reference implementations of the corpus operators. They share no code with the library."""

import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def build_token_index(rows):
    """Return (doc_id, start offset, token count, CRC32) for each document, including its EOS token (ID 2)."""
    index, start = [], 0
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*token_ids(text), 2]
        index.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    return index


def compute_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def count_contaminated_words(texts, items, window=13, substitutions=2, min_words=8):
    """For each text, yield the number of words covered by an n-gram that fuzzy-matches a benchmark n-gram."""

    def normalize_words(text):
        return [
            word
            for word in (
                "".join(filter(str.isalnum, word.lower())) for word in split_words(text)
            )
            if word
        ]

    # Index the first `substitutions + 1` words of each n-gram, since at least one of them must match exactly.
    prefix_index = defaultdict(set)
    for item in map(normalize_words, items):
        ngram_size = min(len(item), window)
        for start in range(
            len(item) - ngram_size + 1 if ngram_size >= min_words else 0
        ):
            for offset in range(substitutions + 1):
                prefix_index[offset, item[start + offset]].add(
                    tuple(item[start : start + ngram_size])
                )
    for words in map(normalize_words, texts):
        covered = set()
        for start in range(len(words) - min_words + 1):
            for offset in range(substitutions + 1):
                for candidate in prefix_index.get((offset, words[start + offset]), ()):
                    ngram = words[start : start + len(candidate)]
                    if len(ngram) == len(candidate) and sum(
                        map(str.__ne__, ngram, candidate)
                    ) * window <= substitutions * len(candidate):
                        covered.update(range(start, start + len(candidate)))
        yield len(covered)


def shingles(text, width=5):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def near_duplicate_classes(rows, width=5, percent=75):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text, *_ in rows]
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if 100 * min(len(left), len(right)) >= percent * max(len(left), len(right)):
            overlap = len(left & right)
            if (
                100 * overlap >= percent * (len(left) + len(right) - overlap)
                and components[left_id] != components[right_id]
            ):
                low, high = sorted([components[left_id], components[right_id]])
                components = {
                    node: low if root == high else root
                    for node, root in components.items()
                }
    return [
        (doc_id, len(shingle_set), components[doc_id])
        for doc_id, shingle_set in shingle_sets
    ]


def without_repeats(rows, length):
    """Remove repeated substrings and return (doc_id, original byte count, removed spans, remaining bytes) per row."""
    texts = [(text or "").encode() for _, text, *_ in rows]
    counts = Counter(
        hash(text[offset : offset + length])
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, *_), text in zip(rows, texts):
        spans = []
        for offset in range(len(text) - length + 1):
            if counts[hash(text[offset : offset + length])] > 1:
                start = (
                    spans.pop()["start"]
                    if spans and spans[-1]["end"] >= offset
                    else offset
                )
                spans.append({"start": start, "end": offset + length})
        bounds = [0, *(bound for span in spans for bound in span.values()), len(text)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
            )
        )
    return results


def compute_source_targets(
    rows, weight_cycle=(5, 2, 1), volume=Fraction(3, 2), max_copies=2
):
    """Return the current and target word counts for each source."""
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)]
        for i, source in enumerate(sorted_sources)
    }
    remaining, targets = volume * sizes.total(), {}
    while weights:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        allocated = {
            source: max_copies * sizes[source]
            for source in shares
            if shares[source] > max_copies * sizes[source]
        } or shares
        targets |= allocated
        remaining -= sum(allocated.values())
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in allocated
        }
    return {source: (sizes[source], float(targets[source])) for source in sizes}
