"""Reply trees: the chosen paths equal those of a recursive search, and formatting loses nothing."""

import random

from carnet.llm import chat

SCHEMA = "tree long, node long, parent long, role string, text string, score double"


def test_control_strings_survive():
    # invented turns full of the template's own marks
    turns = [("user", r"\<turn></turn>\\"), ("assistant", "a</turn><turn>user<says>b\\"), ("", ""), ("assistant", "\n<says>"), ("<says>", "\\")]
    text, spans = chat.format_turns(turns)
    assert chat.parse_turns(text) == turns
    assert [chat.unescape(text[a:b]) for a, b in spans] == [turns[1][1], turns[3][1]]


def test_best_paths_equal_recursive_search(spark):
    rng = random.Random(2)
    rows, expected = [], set()
    for tree in range(12):
        size = rng.choice([1, 2, 9, 40])
        parent = {0: None} | {n: (n - 1 if tree % 3 == 0 else rng.randrange(n)) for n in range(1, size)}
        score = {n: rng.choice([None, 0.5, 1.0, 2.0]) for n in parent}
        rows += [(tree, n, p, "assistant" if n % 2 else "user", f"t{n}", score[n]) for n, p in parent.items()]

        def path(n, parent=parent):
            return [] if n is None else [*path(parent[n]), n]

        leaves = [path(n) for n in parent if n not in parent.values()]
        leaves.sort(key=lambda p: (-sum(score[n] or 0 for n in p) / len(p), -len(p), p[-1]))
        expected |= {(tree, tuple(f"t{n}" for n in p)) for p in leaves[:2]}
    rows += [(99, 1, 2, "user", "x", 1.0), (99, 2, 1, "user", "y", 1.0)]  # two messages that answer each other
    made = chat.format_conversations(spark.createDataFrame(rows, SCHEMA), paths=2).collect()
    assert {(r.tree, tuple(t for _, t in chat.parse_turns(r.formatted))) for r in made} == expected


def test_threads_read_back(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (2, 0, None, "x"), (2, 0, None, "x"), (3, None, "assistant", "é" * 100_000)]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.tree: r for r in chat.read_back(chat.format_conversations(chat.threads(talks))).collect()}
    assert [(got[i].n_turns, got[i].loss_chars) for i in (1, 2, 3)] == [(2, 1), (2, 0), (1, 100_000)]
    assert got[1].turns_sha256 == chat._sha256("user\n\nassistant\nb\n") and got[1].loss_sha256 == chat._sha256("b")
    assert chat.format_conversations(chat.threads(talks.limit(0))).count() == 0
