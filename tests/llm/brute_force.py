"""Brute-force reference implementations of the corpus operators. `texts` maps each id to its text or None."""

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def runs(mask):
    """Return the half-open (start, end) span of each run of true values."""
    spans, offset = [], 0
    for flag, run in groupby(mask):
        length = len(list(run))
        if flag:
            spans.append((offset, offset + length))
        offset += length
    return spans


def deduplicate_lines(texts, min_chars=20, min_documents=3, select_owner=max):
    def normalize(line):
        return lower_ascii(line).strip(" \t\n\x0b\x0c\r")

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        line: select_owner(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= min_chars and len(ids) >= min_documents
    }
    return {
        doc_id: [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        for doc_id, lines in lines_by_doc.items()
    }


def build_shingle_set(text, shingle_size):
    words = lower_ascii(text).encode().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicate_groups(texts, shingle_size, threshold):
    shingles = {
        doc_id: build_shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    min_jaccard = Fraction(str(threshold))

    def is_similar(left, right):
        n_shared = len(left & right)
        return n_shared > 0 and n_shared >= min_jaccard * (
            len(left) + len(right) - n_shared
        )

    return find_connected_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )


def flag_repeated_windows(sequences, window):
    """Return a mask per sequence flagging windows already seen in that sequence or an earlier one."""
    seen, masks = set(), []
    for sequence in sequences:
        masks.append([])
        for start in range(len(sequence) - window + 1):
            masks[-1].append(sequence[start : start + window] in seen)
            seen.add(sequence[start : start + window])
    return masks


def remove_repeated_spans(sequences, window):
    """Return the removed spans and remaining tokens for each id. Sequences are bytes or tuples of words."""
    ids, result = sorted(sequences), {}
    for doc_id, repeated in zip(
        ids, flag_repeated_windows([sequences[doc_id] for doc_id in ids], window)
    ):
        removed = [False] * len(sequences[doc_id])
        for start, end in runs(repeated):
            removed[start : end + window - 1] = [True] * (end - start + window - 1)
        result[doc_id] = runs(removed), [
            token
            for token, is_removed in zip(sequences[doc_id], removed)
            if not is_removed
        ]
    return result


def contamination(texts, items, window=10):
    """Return each document's word count, matched spans and matched item ids. `items` are benchmark (id, text) pairs."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    result = {}
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in texts.items():
        words = tokenize(text)
        match_mask = [False] * len(words)
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    match_mask[start : start + length] = [True] * length
                    matched_ids |= item_ids_by_ngram[words[start : start + length]]
        result[doc_id] = len(words), runs(match_mask), sorted(matched_ids - {None})
    return result
