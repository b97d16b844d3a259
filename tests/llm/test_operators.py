"""Text operators against brute force, exact round trips and odd rows; all texts are made up."""

from __future__ import annotations

import random
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import (
    chunk_dedup,
    decontamination,
    line_dedup,
    near_duplicates,
    pages,
    quality,
    sentencepieces,
    sharding,
    substring_dedup,
    token_counts,
)
from shoplens.llm.jobs import tokenizer_file
from shoplens.llm.storage import stored
from shoplens.llm.suffix_array import suffix_array

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept string, shard string"
WORDS = [a + b for a in ("ra", "so", "tin", "mel", "och", "É", "üb") for b in ("do", "lam", "ne", "ßo", "kir", "pa", "2")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, texts):
    """Documents with null columns and columns whose names clash with results."""
    rows = [(i, text, None if i % 5 == 0 else "en", "site" if i % 2 else None, None, "x", "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    shared = prose(1, 60)
    return [
        None, "", "  \n\t ", "one two", "one two", shared, f"{prose(2, 30)} {shared} {prose(3, 30)}", f"{prose(4, 41)}\n{shared}",
        prose(5, 200), prose(5, 200), prose(5, 200).replace("radora", "x") + " end", "a " * 300, prose(6, 20_000), prose(7, 12),
    ]


def test_empty_table(spark):
    docs = table(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [
        sharding.assign_shards(docs, ["a", "b"]), decontamination.find_contamination(docs, benchmark), line_dedup.drop_boilerplate(docs),
        near_duplicates.group_near_duplicates(docs), quality.judge_quality(docs), chunk_dedup.drop_repeated_chunks(docs),
        substring_dedup.drop_repeated_strings(docs), sentencepieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")),
        token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken")), pages.extract_text(docs.withColumn("html", F.col("text"))),
    ]
    assert [x.count() for x in results] == [0] * len(results)


def test_shards_share_keys_evenly_and_move_little(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names, 10_007), sharding.lookup_table(names[:-1], 10_007)
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    assert sum(a != b for a, b in zip(before, after, strict=True) if a != 9) < 0.2 * len(before)
    docs = spark.range(1000).select(F.when(F.col("id") > 500, F.col("id") % 7).alias("doc_id"), F.col("id").alias("slot"), F.col("id").alias("other"))
    placed = sharding.assign_shards(docs, names).groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in placed} == {None: 10, **dict.fromkeys(range(7), 1)}


@pytest.fixture(params=["10MB", "-1"])
def broadcast_limit(spark, request):
    """With the limit at -1 Spark shuffles every join, as it does for a benchmark too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_contamination_equals_a_scan_of_every_position(spark, texts, broadcast_limit):
    items = [(1, texts[5]), (2, "ONE  two!"), (10, prose(5, 200)[300:420]), (3, None), (4, "..."), (None, "x"), (5, "É é É")]
    texts = [*texts, "É é é", "É, é; É", "oneone two one two one"]
    found = decontamination.find_contamination(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}

    def words(text):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in lowered).split(" ")

    for i, text in enumerate(texts):
        doc, hit, named = [w for w in words(text) if w], set(), set()
        for item, body in items:
            all_words = [w for w in words(body) if w]
            size = min(10, len(all_words))
            windows = {tuple(all_words[j : j + size]) for j in range(len(all_words) - size + 1)} if size and item else set()
            places = [j for j in range(len(doc) - size + 1) if tuple(doc[j : j + size]) in windows]
            hit |= {k for j in places for k in range(j, j + size)}
            named |= {str(item)} if places else set()
        assert got[i] == (len(doc), len(hit), sorted(named)), text[:80]


def test_main_text_of_a_page():
    page = """<html><head><title>T</title></head><body><nav>Menu</nav><div class="cookie-notice">Cookies</div>
      <article><header>By me</header><h1>Caf&eacute; &amp; <i>bar</i></h1><p>One<br>two
      three<p>Four<script>var a = "</p>";</script><aside>See also</aside><div id="comments"><p>Nice!</div></article>
      <footer>&copy;</footer></body></html>"""
    assert pages.main_text(page) == "Café & bar\nOne two three\nFour"
    assert [pages.main_text(x) for x in (None, "", "<p>a</p>b", "<article>a<p")] == ["", "", "a\nb", "a"]


@pytest.mark.parametrize("page", [
    "<form id='aspnetForm'><div class='site-menu'>Menu</div><article>{}</article></form>",
    "<form><div><p>{}</p></div></form><p>Top</p>",
    "<div class='has-sidebar'><main>{}</main><div class='sidebar'><article>Other story</article></div></div>",
    "<div id='search-results'><p>{}</p></div>",
    "<div class='sidebar'><article>{}</article></div>",
    "<article class='post category-social'>{}<form>Your mail</form></article>",
    "<main>{}<div class='comment-list'><article>Nice!</article></div><div id='comments'><form><article>Too</article></form></div></main>",
])
def test_wrappers_keep_the_article(page):
    assert pages.main_text(page.format("The whole story")) == "The whole story"


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title></head><body><article><p>{}</article>",
    "<html><head><title>T</title><body><article><p>{}</p></article>",
    "<title>T</title><article>{}</article>",
    "<head><meta charset=utf-8><title>T</title><p>{}",
    "<head><title>T</title>{}",
    '<body><p>{}</p><div class="user-comments">Nice!</div><div class="sponsored-content">Buy</div>',
    '<article class="post tag-menu"><p>{}</p><section id="reader-comments"><p>First!</section></article>',
    '<div class="page with-sidebar"><div>{}</div></div>',
])
def test_left_out_end_tags_and_marked_parts(page):
    assert pages.main_text(page.format("The whole story")) == "The whole story"


def test_chunks_have_bounded_sizes():
    texts = ["4" * 50_000, "h" * 50_000, "ab" * 20_000, "é" * 9_000, prose(3, 5000), "x", ""]
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        ends = chunk_dedup.boundaries(data)
        sizes = np.diff(ends)
        assert ends[0] == 0 and ends[-1] == len(data) and (sizes <= chunk_dedup.LONGEST + 3).all() and len(sizes) <= len(data) / 8 + 2
        assert "".join(bytes(data[a:b]).decode() for a, b in zip(ends, ends[1:])) == text


def test_large_insertion_is_cut_into_leaves():
    encoding = token_counts.rank_encoding(tokenizer_file("byte_bpe_50k.tiktoken"))
    text, long = prose(1, 2000), f" {prose(2, 30_000)}"
    chars, sums = token_counts.build_tree(text, encoding)
    text, _ = token_counts.apply_edit(text, chars, sums, 5000, 5000, long, encoding)
    for at in (5100, 90_000, 5000 + len(long), 100, 60_000):
        text, encoded = token_counts.apply_edit(text, chars, sums, at, at + 1, "Q w", encoding)
        assert encoded < 4 * token_counts.SEGMENT
        assert sums[1] == len(encoding.encode_ordinary(text)) and sum(chars) == len(text)


def test_counts_follow_edits():
    encoding = token_counts.rank_encoding(tokenizer_file("byte_bpe_50k.tiktoken"))
    pick = random.Random(3)
    for seed in range(60):
        text = prose(seed, 400) if seed else ""
        chars, sums = token_counts.build_tree(text, encoding)
        for _ in range(8):
            start = pick.randint(0, len(text))
            stop = min(len(text), start + pick.choice([0, 1, 30, 900]))
            text, _ = token_counts.apply_edit(text, chars, sums, start, stop, pick.choice(["", " ", "\n", "'re", "x y " * 150]), encoding)
            assert (sums[1], sum(chars)) == (len(encoding.encode_ordinary(text)), len(text))


def test_recount_keeps_null_and_clips_edits(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(0, None, None), (1, "one two", [(4, 99, "three")]), (2, "", [(0, 0, "new")])],
                                 "doc_id long, text string, edits array<struct<start:int,stop:int,new:string>>")
    got = token_counts.recount_tokens(token_counts.count_tokens(docs, ranks), ranks).orderBy("doc_id").collect()
    assert [(r["text"], r["n_tokens"]) for r in got] == [(None, 0), ("one three", 2), ("new", 1)]


def test_pieces_equal_the_library(spark, texts):
    from sentencepiece import SentencePieceProcessor

    model = tokenizer_file("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_proto=model)
    texts = [*texts, " a", "a  b ", "▁x ▁", "\x00 \n\n", "😀😀"]
    for r in sentencepieces.encode_pieces(table(spark, texts), model).collect():
        ids = library.encode(texts[r["doc_id"]] or "")
        assert (r["ids"], r["decoded"]) == (ids, library.decode(ids))


def test_suffix_array_sorts_every_suffix():
    pick = random.Random(4)
    for _ in range(500):
        text = bytes(pick.choices(b"abc"[: pick.randint(1, 3)], k=pick.randint(0, 20)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_strings_equal_a_scan_of_every_position(spark, texts):
    docs = table(spark, texts).union(table(spark, texts).where("doc_id = 5"))
    got = {(r["doc_id"], bytes(r["kept"])) for r in substring_dedup.drop_repeated_strings(docs).collect()}
    seen: dict[bytes, int] = {}
    want = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = {k for j in range(len(data) - 49) if seen.setdefault(data[j : j + 50], i) < i for k in range(j, j + 50)}
        want.add((i, bytes(b for k, b in enumerate(data) if k not in gone)))
    assert got == want


def test_no_task_sorts_all_surroundings_of_a_phrase(spark, monkeypatch):
    phrase = "x" + "".join(random.Random(5).choices("abcdefgh", k=44))
    texts = [f"{prose(i, 12)}{'pq'[i % 2]}{phrase}{'rstuvw'[i % 6]}{i % 7}{prose(400 + i, 12)}" for i in range(150)]
    sorted_parts = []
    compare = substring_dedup.compare_segments

    def watched(variants):
        sorted_parts.extend(variants.groupBy("anchor").agg(F.sum(F.length("part")).alias("n")).collect())
        return compare(variants)

    monkeypatch.setattr(substring_dedup, "compare_segments", watched)
    monkeypatch.setattr(substring_dedup, "BLOCK", 1000)
    got = {r["doc_id"]: bytes(r["kept"]) for r in substring_dedup.drop_repeated_strings(table(spark, texts)).collect()}
    assert all(r["n"] <= 1000 for r in sorted_parts)
    seen: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        data = text.encode()
        gone = {k for j in range(len(data) - 49) if seen.setdefault(data[j : j + 50], i) < i for k in range(j, j + 50)}
        assert got[i] == bytes(b for k, b in enumerate(data) if k not in gone)


def test_short_common_phrases_are_not_compared(spark, monkeypatch):
    pick = random.Random(8)
    phrase, *around = ("".join(pick.choices("abcdefghijklmnop", k=k)) for k in [26] + [60] * 80)
    texts = [before + phrase + behind for before, behind in zip(around[::2], around[1::2], strict=True)]
    compared = []
    compare = substring_dedup.compare_segments

    def watched(variants):
        compared.append(variants.count())
        return compare(variants)

    monkeypatch.setattr(substring_dedup, "compare_segments", watched)
    assert all(r["n_removed"] == 0 for r in substring_dedup.drop_repeated_strings(table(spark, texts)).collect())
    assert compared == [0]


def test_repeated_strings_in_periodic_texts(spark):
    pick = random.Random(12)
    parts = ["-" * 70, "ab" * 40, "abc" * 20, "x" * 30, "=-" * 13, "".join(pick.choices("abcdefgh", k=26)) * 3, "".join(pick.choices("abcdefgh", k=45))]
    texts = ["".join(part[pick.randint(0, 9) :] for part in pick.choices(parts, k=6)) for _ in range(60)]
    got = {r["doc_id"]: bytes(r["kept"]) for r in substring_dedup.drop_repeated_strings(table(spark, texts)).collect()}
    seen: dict[str, int] = {}
    for i, text in enumerate(texts):
        gone = {k for j in range(len(text) - 49) if seen.setdefault(text[j : j + 50], i) < i for k in range(j, j + 50)}
        assert got[i] == "".join(c for k, c in enumerate(text) if k not in gone).encode()


def test_quality_measures_and_verdicts(spark, texts):
    assert quality.text_measures("a b c d e\n#1 x\n#1 x\n\na b c d e")[:5] == (14, 16, 2, 2, 10)
    junk = " ".join(w + "$$$" for w in prose(9, 150).split())
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality.judge_quality(table(spark, [*texts, junk])).collect()}
    assert got[0] == got[1] == got[3] == got[11] == (True, False)
    assert got[8] == got[9] == got[12] == (False, True)
    assert got[len(texts)] == (False, False)


def test_bounds_measure_each_text_once(spark, texts, monkeypatch):
    plans = []
    monkeypatch.setattr(quality, "stored", lambda df: plans.append(physical_plan(df)) or stored(df))
    quality.judge_quality(table(spark, texts))
    assert "n_words" in plans[0] and plans[0].count("ArrowEvalPython") == 1


def test_much_junk_does_not_raise_the_bounds(spark):
    # Made-up texts; the junk ones have symbols in every word. Source c has one of them 400 times.
    rows = []
    for source, size, junk in (("a", 300, 120), ("b", 300, 210), ("c", 700, 0)):
        rows += [(prose(i, 60).replace(" ", "$$ ") if i < junk else prose(i, 60), source, i < junk) for i in range(size)]
    rows += [(prose(1, 60).replace(" ", "## "), "c", True)] * 400
    docs = spark.createDataFrame(rows, "text string, source string, junk boolean").withColumn("lang", F.lit("en"))
    assert quality.judge_quality(docs).where("kept = junk").count() == 0


def test_chunks_catch_a_moved_passage_and_leave_the_rest(spark, texts):
    got = {r["doc_id"]: r for r in chunk_dedup.drop_repeated_chunks(table(spark, texts)).collect()}
    assert got[0]["text"] is None and got[1]["text"] == ""
    assert got[5]["text"] == texts[5] and got[8]["text"] == texts[8] and got[13]["text"] == texts[13]
    assert got[6]["n_removed"] > 150 and got[7]["n_removed"] > 150 and got[9]["text"] == ""
    assert got[6]["text"].startswith(prose(2, 30)) and got[6]["text"].endswith(prose(3, 30))


def test_lines_of_many_pages_go(spark):
    rows = [(i, f"Home | About\n{prose(i, 9)}\n\n", "a") for i in range(10)] + [(10, "Home | About", None), (11, None, "a"), (12, "Home | About", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in line_dedup.drop_boilerplate(docs).collect()}
    assert got == {**{i: (f"{prose(i, 9)}\n\n", 1) for i in range(10)}, 10: ("Home | About", 0), 11: (None, 0), 12: ("Home | About", 0)}


def test_near_copies_keep_their_lines(spark):
    article = [prose(100 + i, 20).split() for i in range(6)]

    def copy(seed: int) -> str:
        lines = [list(x) for x in article]
        lines[seed % 6][seed % 20] = f"new{seed}"
        return "\n".join(map(" ".join, lines))

    texts = [copy(i) for i in range(30)] + [f"{prose(200 + i, 40)}\n{prose(300 + i, 40)}" for i in range(60)]
    docs = spark.createDataFrame([(i, f"Home | About\n{x}", "a") for i, x in enumerate(texts)], "doc_id long, text string, source string")
    got = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in line_dedup.drop_boilerplate(docs).collect()}
    assert got == {i: (x, 1) for i, x in enumerate(texts)}


def test_near_duplicates_equal_brute_force(spark, texts):
    pick = random.Random(8)
    base = prose(20, 90).split()
    near = [" ".join(pick.choice(WORDS) if pick.random() < rate else w for w in base) for rate in (0.01, 0.02, 0.03, 0.04) for _ in range(12)]
    texts = [*texts, *near]
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= 75 * len(one | other) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = near_duplicates.group_near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(s), component[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("bits", [2**26, 2**16, 8])
def test_only_texts_with_candidates_are_shuffled(spark, monkeypatch, bits):
    monkeypatch.setattr(near_duplicates, "ID_BITS", bits)
    ids = [None, *range(-300, 300), 2**40, -(2**62)]
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids] * 2, "doc_id long, text string")
    members = docs.where("doc_id % 7 = 0").select("doc_id").distinct()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = near_duplicates.with_ids(docs, members)
        assert "BroadcastHashJoin" in physical_plan(found) and "SortMergeJoin" in physical_plan(found)
        assert sorted(x.doc_id for x in found.collect()) == sorted(i for i in ids if i is not None and i % 7 == 0 for _ in range(2))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_stored_tables_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def files() -> set[Path]:
        return {path for folder in folders for path in Path(folder).rglob("shuffle_*")}

    before = files()
    stored(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    stop = time.monotonic() + 10  # they are deleted in the background
    while files() - before and time.monotonic() < stop:
        time.sleep(0.1)
    assert not files() - before
