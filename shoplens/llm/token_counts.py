"""Token counts that follow edits without encoding whole texts again."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Split pattern of byte-level BPE rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between two other characters always starts a pre-token, whatever surrounds
# it, so texts can be cut there and the parts counted alone.
CUT = re.compile(r"(?<=\S) (?=\S)")
SEGMENT = 512
TREE = "struct<chars:array<int>,sums:array<int>>"


def rank_encoding(ranks: bytes, special: dict[str, int] | None = None):
    """The byte-level BPE of a tiktoken rank file; strings in ``special`` are known when they are allowed."""
    import base64

    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens=special or {})


def cut(text: str) -> list[str]:
    """``text`` in segments of at least ``SEGMENT`` characters that end at safe cuts."""
    parts, start = [], 0
    while (found := CUT.search(text, start + SEGMENT)) is not None:
        parts.append(text[start : found.start()])
        start = found.start()
    return [*parts, text[start:]]


def build_tree(text: str, encoding) -> tuple[list[int], list[int]]:
    """Characters of each leaf, and a segment tree of token counts.

    The tree is a flat list: node i has the children 2i and 2i+1, leaves are the last half
    (as many as the next power of two), and node 1 is the total.
    """
    parts = cut(text)
    return [len(part) for part in parts], add_up([len(encoding.encode_ordinary(part)) for part in parts])


def add_up(leaves: list[int]) -> list[int]:
    """The tree over the counts of its leaves."""
    width = 1 << (len(leaves) - 1).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def apply_edit(text: str, chars: list[int], sums: list[int], start: int, stop: int, new: str, encoding) -> tuple[str, int]:
    """Replace ``text[start:stop]`` by ``new`` and update the tree in place.

    Only the leaves that the edit touches are encoded, with those whose cut lies within a
    character of it. Their new text is cut into leaves again, so later edits stay as cheap; leaves
    that are left over become empty, and if there are too few the tree is added up anew.
    Returns the edited text and the number of characters encoded.
    """
    ends, total = [], 0
    for n in chars:
        total += n
        ends.append(total)
    # A cut at p needs the characters p-1 to p+1: it holds if the edit starts or stops beyond.
    first = bisect_right(ends, start - 2)
    last = bisect_left(ends, stop + 1)
    first, last = min(first, len(ends) - 1), min(last, len(ends) - 1)
    while first and chars[first - 1] == 0:  # an empty leaf ends where the one before it does
        first -= 1
    low, high = ends[first] - chars[first], ends[last]
    region = text[low:start] + new + text[stop:high]
    width, parts = len(sums) // 2, cut(region)
    counts = [len(encoding.encode_ordinary(part)) for part in parts]
    if len(parts) > last - first + 1:
        leaves = sums[width : width + len(chars)]
        leaves[first : last + 1], chars[first : last + 1] = counts, map(len, parts)
        sums[:] = add_up(leaves)
    for leaf in range(first, last + 1) if len(parts) <= last - first + 1 else ():
        at = leaf - first
        chars[leaf], count = (len(parts[at]), counts[at]) if at < len(parts) else (0, 0)
        change, node = count - sums[width + leaf], width + leaf
        while node and change:
            sums[node] += change
            node //= 2
    return text[:start] + new + text[stop:], len(region)


def revise(text: str | None, chars: list[int], sums: list[int], edits: list[dict] | None, encoding) -> tuple:
    """The text after its edits, the updated tree, and how many characters were encoded."""
    new, chars, sums, encoded = text or "", [int(n) for n in chars], [int(n) for n in sums], 0
    # From the last edit to the first, so that earlier positions keep their meaning.
    for edit in reversed([] if edits is None else edits):
        start = min(edit["start"], len(new))
        stop = min(max(edit["stop"], start), len(new))
        new, n = apply_edit(new, chars, sums, start, stop, edit["new"] or "", encoding)
        encoded += n
    return None if text is None and not new else new, {"chars": chars, "sums": sums}, encoded


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``tree``, the per-document tree of token counts, and ``n_tokens``.

    ``ranks`` is the content of a tiktoken rank file. Null and empty texts have no tokens.
    Existing columns named tree or n_tokens are replaced.
    """

    @F.pandas_udf(TREE)
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = rank_encoding(ranks)
        for text in batches:
            yield pd.DataFrame([build_tree(x or "", encoding) for x in text], columns=["chars", "sums"])

    return docs.withColumn("tree", build("text")).withColumn("n_tokens", F.col("tree.sums")[1].cast("long"))


def recount_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Apply ``edits`` to counted documents: new ``text``, ``tree``, ``n_tokens`` and ``n_encoded``.

    ``edits`` is an array of (start, stop, new) in characters of the text before any edit, in
    ascending order and without overlaps; null means none. ``n_encoded`` is the number of
    characters that had to be encoded again; an existing column of that name is replaced. Positions
    beyond the text mean its end.
    """

    @F.pandas_udf(f"struct<text:string,tree:{TREE},n_encoded:long>")
    def update(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoding = rank_encoding(ranks)
        for text, tree, edits in batches:
            rows = [revise(*row, encoding) for row in zip(text, tree["chars"], tree["sums"], edits, strict=True)]
            yield pd.DataFrame(rows, columns=["text", "tree", "n_encoded"])

    updated = docs.withColumn("_u", update("text", "tree", "edits"))
    return (
        updated.withColumn("text", F.col("_u.text"))
        .withColumn("tree", F.col("_u.tree"))
        .withColumn("n_tokens", F.col("tree.sums")[1].cast("long"))
        .withColumn("n_encoded", F.col("_u.n_encoded"))
        .drop("_u")
    )
