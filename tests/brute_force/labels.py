"""Brute-force reference implementations of the label and code repairs."""

import unicodedata
from collections import Counter, defaultdict
from os.path import commonprefix


def normalize_text(text):
    base_chars = (
        char
        for char in unicodedata.normalize("NFD", text)
        if not unicodedata.combining(char)
    )
    return " ".join("".join(base_chars).upper().split())


def is_within_edit_distance(one, other, max_edits):
    prefix_length = len(commonprefix([one, other]))
    one, other = one[prefix_length:], other[prefix_length:]
    if not one or not other or not max_edits:
        return max(len(one), len(other)) <= max_edits
    return any(
        is_within_edit_distance(one[left:], other[right:], max_edits - 1)
        for left, right in [(0, 1), (1, 0), (1, 1)]
    )


def label_repairs(tables):
    groups = defaultdict(list)
    for fact in tables.current:
        groups[fact.tipo_gasto, fact.codigo, fact.anio].append(fact)
    for (_, code, _), facts in groups.items():
        label_counts = Counter(fact.descri for fact in facts if fact.descri)
        if not code or not label_counts:
            continue
        canonical_label = max(sorted(label_counts), key=label_counts.get)
        for fact in facts:
            if not fact.descri:
                yield fact.id, fact.descri, canonical_label, "missing"
            elif fact.descri != canonical_label:
                actual = normalize_text(fact.descri)
                expected = normalize_text(canonical_label)
                kind = (
                    "formatting"
                    if actual == expected
                    else (
                        "typo"
                        if is_within_edit_distance(actual, expected, 2)
                        else "different"
                    )
                )
                yield fact.id, fact.descri, canonical_label, kind


def code_repairs(tables):
    code_counts = defaultdict(Counter)
    invalid_rows = []
    for row in tables.current:
        if width := {"c": 4, "f": 2}.get(row.tipo_gasto):
            code, lookup_key = row.codigo or "", (
                row.tipo_gasto,
                row.anio,
                (row.descri or "").strip(),
            )
            if len(code) != width or set(code) - set("0123456789"):
                invalid_rows.append((row, code.strip(), lookup_key))
            elif lookup_key[2]:
                code_counts[lookup_key][code] += 1
    for row, prefix, lookup_key in invalid_rows:
        candidates = sorted(
            (-n, code)
            for code, n in code_counts[lookup_key].items()
            if code.startswith(prefix)
        )
        yield row.id, row.codigo, row.descri, (
            candidates[0][1] if candidates else None
        ), len(candidates)
