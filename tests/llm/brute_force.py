"""Naive reference implementations of the corpus operators. Documents are a dict from id to text."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations, cycle

import numpy as np

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def deduplicated_lines(docs, width=3):
    seen = set()
    for doc_id, text in sorted(docs.items()):
        lines = [] if text is None else text.split("\n")
        non_blank = [
            (n, line.strip(" \t\r"))
            for n, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        removed = set()
        for start in range(len(non_blank) - width + 1):
            line_numbers, window = zip(*non_blank[start : start + width])
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        yield doc_id, None if text is None else deduped_text, len(lines), len(removed)


def get_shingles(text, width):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def near_duplicates(docs, width, threshold_pct=80):
    sets = {doc_id: get_shingles(text, width) for doc_id, text in docs.items()}
    # Prefix filtering: two sets that meet the Jaccard threshold must share one of their rarest shingles.
    doc_freq = Counter(shingle for shingles in sets.values() for shingle in shingles)
    inverted_index = defaultdict(list)
    for doc_id, shingles in sets.items():
        rarest_first = sorted(
            shingles, key=lambda shingle: (doc_freq[shingle], shingle)
        )
        for shingle in rarest_first[: len(shingles) * (100 - threshold_pct) // 100 + 1]:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in docs}
    for a, b in {
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    }:
        if b not in groups[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return [
        (doc_id, len(sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def compute_token_digests(docs, tokenizer, end_id=2):
    offset = 0
    for doc_id, text in sorted(docs.items()):
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            end_id,
        ]
        yield doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4"))
        offset += len(token_ids)


def find_nearest_neighbours(vectors, query_id, k):
    ids = np.array([vec_id for vec_id in sorted(vectors) if vec_id != query_id])
    scores = np.cumsum(
        np.array([vectors[vec_id] for vec_id in ids], float) * vectors[query_id], axis=1
    )[:, -1]
    top_k = np.argsort(-scores, kind="stable")[:k]
    return [
        (query_id, rank, int(ids[row]), float(scores[row]))
        for rank, row in enumerate(top_k, 1)
    ]


def remove_duplicate_substrings(docs, length):
    """Yield the id, removed spans and remaining bytes of each document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in docs.items()}

    def hash_windows(data):
        return (
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        )

    hash_counts = Counter(
        window_hash for data in encoded.values() for window_hash in hash_windows(data)
    )
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if hash_counts[window_hash] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def compute_substring_dedup_digests(docs, length):
    for doc_id, spans, remaining in remove_duplicate_substrings(docs, length):
        n_removed = sum(stop - start for start, stop in spans)
        yield doc_id, len(remaining) + n_removed, n_removed, len(spans), hashlib.sha256(
            remaining
        ).hexdigest()


def tokenize_lowercase(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def greedy_tiles(item, text, min_length):
    item, text, tiles = list(item), list(text), []

    def get_match_length(item_start, text_start):
        pairs = enumerate(
            zip(
                [*item[item_start:], None],
                [*text[text_start : text_start + len(item)], None],
            )
        )
        return next(n for n, (a, b) in pairs if a is None or a != b)

    while True:
        candidates = [
            (i, j) for i, a in enumerate(item) for j, b in enumerate(text) if a == b
        ]
        item_start, text_start = max(
            candidates, key=lambda pair: get_match_length(*pair), default=(0, 0)
        )
        if (length := get_match_length(item_start, text_start)) < min_length:
            return tiles
        item[item_start : item_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append((item_start, text_start, length))


def detect_contamination(docs, items, min_length=5, threshold_pct=50):
    """Yield each document's id, contamination flag, matched item count, and best item with its coverage."""

    def get_ngrams(words):
        return set(zip(*(words[offset:] for offset in range(min_length))))

    item_words = {item_id: tokenize_lowercase(text) for item_id, text in items.items()}
    item_ngrams = {item_id: get_ngrams(words) for item_id, words in item_words.items()}
    for doc_id, text in docs.items():
        words, coverage_by_item = tokenize_lowercase(text), {}
        doc_ngrams = get_ngrams(words)
        for item_id, item in sorted(item_words.items()):
            if doc_ngrams & item_ngrams[item_id]:
                n_covered = sum(
                    length for *_, length in greedy_tiles(item, words, min_length)
                )
                if 100 * n_covered >= threshold_pct * len(item):
                    coverage_by_item[item_id] = n_covered / len(item)
        best_item_id = max(coverage_by_item, key=coverage_by_item.get, default=None)
        yield doc_id, bool(coverage_by_item), len(
            coverage_by_item
        ), best_item_id, coverage_by_item.get(best_item_id)


def compute_source_targets(
    source_sizes, weight_pattern=(3, 1, 2), budget_share=1.5, max_epochs=2
):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle(weight_pattern)))
    targets = {}
    while weights:
        scale = (
            budget_share * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if weight * scale > max_epochs * source_sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = max_epochs * source_sizes[source]
            del weights[source]
    return targets
