"""Names in questions, and questions left waiting, against brute force; all chat rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import re

import duckdb
import pytest

from shoplens.operators import names
from shoplens.operators.text import question_outcomes
from shoplens.plans import streams, text
from shoplens.streaming import unanswered
from tests.compare import assert_same, duck, norm

NOON = dt.datetime(2024, 5, 1, 12)
CHAT = "id long, session_id long, turn int, role string, content string, created_at timestamp_ntz"


def distance(a: str, b: str) -> int:
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def resolve_slowly(questions, rows):
    """Every run of words of every question against every name."""
    clean = [(kind, i, " ".join(re.findall(r"[^\W_]+", name.lower()))) for kind, i, name in rows]
    found = set()
    for question, content in questions:
        said = re.findall(r"[^\W_]+", (content or "").lower())
        runs = [(i, j, " ".join(said[i:j])) for i in range(len(said)) for j in range(i + 1, len(said) + 1)]
        for kind in {x[0] for x in clean}:
            fits = [(i, j, run != name, name) for i, j, run in runs for k, _, name in clean if k == kind and name and
                    (run == name or len(name) >= 6 and abs(len(run) - len(name)) < 2 and distance(run, name) == 1)]
            for i, j, typo, name in fits:
                if not any(a <= i and b >= j and (b - a > j - i or typo and not t) for a, b, t, _ in fits):
                    found |= {(question, kind, row) for k, row, n in clean if k == kind and n == name}
    return found


def test_names_equal_brute_force(spark):
    rows = [("warehouse", 1, "North Depot"), ("warehouse", 2, "North"), ("warehouse", 3, "Nord Depot"), ("category", 1, "Tea & Coffee"), ("category", 2, "tea"),
            ("category", 3, "Käse"), ("vendor", 1, "Smith"), ("vendor", 2, "smith "), ("vendor", 3, "Smithe Ltd"), ("vendor", 4, "Smyths"), ("vendor", 5, "--")]
    questions = ["store North Depot in spring", "north dpot", "northdepot sales", "north de pot", "nort depot", "Tea and coffee", "tea coffee", "TEA  &coffee!", "käse",
                 "kase", "smith smiths smithe ltd", "smythe", "", None, "north north depot north", "x" * 3000, "tea " * 50]
    rng = random.Random(1)
    for _ in range(60):
        said = list(" ".join(rng.choices([n for _, _, n in rows] + ["in", "of", "2024"], k=4)))
        said[rng.randrange(len(said))] = rng.choice(["", " ", "e", "xy"])
        questions.append("".join(said))
    index = spark.createDataFrame(rows, "kind string, id long, name string")
    index = names.name_index(**{k: index.where(f"kind = '{k}'") for k in ("warehouse", "category", "vendor")})
    asked = list(enumerate(questions))
    found = [tuple(x) for x in names.resolve_names(spark.createDataFrame(asked, "id long, content string"), index).collect()]
    short = [(i, q) for i, q in asked if len(q or "") < 1000]
    assert len(found) == len(set(found)) and set(found) == resolve_slowly(short, rows)


def test_job_finds_names_in_the_log(spark, sf0001):
    found = text.resolve_question_names(spark, sf0001)
    assert found.columns == ["question_id", "kind", "entity_id"] and {x.kind for x in found.select("kind").distinct().collect()} == {"warehouse", "category", "vendor"}


def test_outcomes_follow_turns_then_ids(spark):
    def at(seconds):
        return NOON + dt.timedelta(seconds=seconds)

    rows = [
        (1, 1, 0, "assistant", "before any question", at(0)), (2, 1, 1, "user", "vendor list", at(10)), (4, 1, 2, "assistant", None, at(12.5)),
        (3, 1, 2, "error", "no table", at(11)), (5, 1, 3, "assistant", "```sql\nselect 1\n```", at(20)), (6, 1, 3, "user", "vendor?", at(21)),
        (7, 2, 0, "user", "supplier", at(0)), (8, 2, 0, "assistant", "late", at(26)), (9, 3, 0, "system", "x", at(0)),
    ]
    found = question_outcomes(spark.createDataFrame(rows, CHAT)).collect()
    assert [tuple(x) for x in found] == [("vendor_sales", 3, 2, 1, 1, 14.25, 1)]


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_waiting_questions_equal_one_batch(spark, request, scratch_dir, tables):
    root = request.getfixturevalue(tables)
    for _ in range(2):
        assert_same(streams.unanswered_questions(spark, root, scratch_dir), duck(root), streams.UNANSWERED_QUESTIONS_SQL)


def test_waiting_questions_in_any_order_over_restarts(spark, scratch_dir):
    rng = random.Random(3)
    rows, clock = [], 0
    for i in range(240):
        clock += rng.choice([1, 5, 14])
        role = rng.choice(["user", "assistant", "assistant", "error"])
        rows.append((i, i // 60 if i % 2 else 0, i // 2, role, "x", NOON + dt.timedelta(seconds=clock)))
    early, rest = rows[:120], rows[120:]
    rng.shuffle(rest)
    parts = [early[:1], rest[:40], early[1:], rest[20:90], rest[90:]]  # the second and fourth share rows
    seen, log = [], f"{scratch_dir}/log"
    for part in parts:
        spark.createDataFrame(part, CHAT).coalesce(1).write.mode("append").parquet(log)
        seen = sorted({*seen, *part})
        unanswered.watch_questions(spark.readStream.schema(CHAT).parquet(log), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint").awaitTermination()
        found = sorted(tuple(norm(v) for v in x) for x in unanswered.unanswered_questions(spark, f"{scratch_dir}/out").collect())
        con = duckdb.connect()
        con.execute("CREATE TABLE chat_log (id BIGINT, session_id BIGINT, turn INT, role VARCHAR, content VARCHAR, created_at TIMESTAMP)")
        con.executemany("INSERT INTO chat_log VALUES (?, ?, ?, ?, ?, ?)", seen)
        assert found == sorted(tuple(norm(v) for v in x) for x in con.sql(streams.UNANSWERED_QUESTIONS_SQL).fetchall())
    assert found and any(x[3] for x in found) and any(x[3] is None for x in found)
