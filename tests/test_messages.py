"""Splitting messages into templates and values, on messages made up for the tests."""

import random
from collections import Counter, defaultdict

from loglens.operators.messages import split_messages
from loglens.plans import lines, operations

SCHEMA = "id long, format string, message string"


def put_back(template, values):
    first, *rest = template.split("<*>")
    assert len(rest) == len(values)
    return first + "".join(value + text for value, text in zip(values, rest))


def test_odd_messages_are_restored(spark):
    texts = ["", " ", "  two  spaces ", "a", "7", "<*>", "a <*> b", "x<*>y 1", "<*> <*>", "tab\tand\nline 5", "é ✓ 3", None]
    texts += ["long " + " ".join(f"word{i} text" for i in range(20_000))]
    rows = [(i, f, text) for i, text in enumerate(texts * 2) for f in ("json", "syslog")]
    found = split_messages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    templates = defaultdict(set)
    for r in found:
        templates[r.format, r.message].add(r.template)
        assert r.values == [] if r.message is None else put_back(r.template, r.values) == r.message
    assert all(len(t) == 1 for t in templates.values())
    assert templates["json", "a <*> b"] == {"a <*> b"} and templates["json", None] == {None}
    assert not split_messages(spark.createDataFrame([], SCHEMA)).collect()


def test_patterns_of_very_different_frequency_are_told_apart(spark):
    rng = random.Random(5)
    names = [f"name{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(110)]
    patterns = {"session opened for * by daemon": 20_000, "session closed for * after timeout": 1_000,
                "disk * on * is full again": 1_000, "job * took too long": 5_000, "queue * was not empty": 1_000,
                "connection from * to * refused by remote peer": 3_000, "link is up": 1_000, "ready": 1_000}
    messages = [(pattern, " ".join(rng.choice(names) if word == "*" else word for word in pattern.split()))
                for pattern, count in patterns.items() for _ in range(count)]
    rows = [(i, "syslog", message) for i, (_, message) in enumerate(messages)]
    templates = {r.id: r.template for r in split_messages(spark.createDataFrame(rows, SCHEMA)).collect()}
    found = Counter((pattern, templates[i]) for i, (pattern, _) in enumerate(messages))
    for pattern, count in patterns.items():
        assert found[pattern, pattern.replace("*", "<*>")] >= 0.95 * count, pattern


def test_message_templates_covers_every_message_of_the_log_lines(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    expected = Counter()
    for name, parse in (("json", lines.parse_json), ("syslog", lines.parse_syslog), ("nginx", lines.parse_nginx)):
        expected.update((r.source_file, r.line_no, name, r.message) for r in parse(spark, base).collect())
    found = operations.message_templates(spark, base).collect()
    assert Counter((r.source_file, r.line_no, r.format, put_back(r.template, r.values)) for r in found) == expected
