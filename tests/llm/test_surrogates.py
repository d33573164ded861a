"""Surrogates keep type and format, and stay distinct and consistent."""

from __future__ import annotations

import re

from tspanel.llm import surrogates


def test_types_formats_and_coreference(spark):
    # All personal data here is made up for the test.
    text = "Write ann.lee7@mail5.example.com or ann.lee7@mail5.example.com, +1 (310) 555-4510, 10.0.0.7, 4785 3805 9239 1139; Frau Anna Nowak."
    df = spark.createDataFrame([(1, text, 9), (2, None, 9), (3, "", 9), (4, "plain text 12", 9)], "doc_id long, text string, entities int")
    rows = {r.doc_id: r for r in surrogates.pseudonymised(df, "k", entities="found").collect()}
    new = rows[1].text
    assert re.fullmatch(r"Write ([a-z]{3}\.[a-z]{3}\d@[a-z]{4}\d\.[a-z]{7}\.com) or \1, \+1 \(\d{3}\) \d{3}-\d{4}, \d+\.\d+\.\d+\.\d+, 4\d{3} \d{4} \d{4} \d{4}; Frau [A-Z][a-z]{3} [A-Z][a-z]{3}k\.", new)
    assert not any(old in new for old in ("ann.lee7", "555-4510", "10.0.0.7", "3805", "Nowak"))
    assert [e.kind for e in rows[1].found] == ["email", "email", "phone", "ip", "card", "name"]
    assert (rows[2].text, rows[3].text, rows[4].text) == (None, "", "plain text 12")


def test_no_two_values_collide(spark):
    values = [f"+1 (310) 555-{n:04d}" for n in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "text string")
    new = {r.text for r in surrogates.pseudonymised(df, "k").collect()}
    assert len(new) == len(values)


def test_a_phone_ends_where_the_next_number_begins(spark):
    # All personal data here is made up for the test.
    phones = ["+1 (826) 555-4081", "+49 30 5550 4081", "+33 1 55 50 40 81"]
    others = ["190.137.223.204", "4785 3805 9239 1139", "+1 (310) 555-4510", "ann@mail.example.com"]
    texts = [*phones, *(f"{p} {o}" for p in phones for o in others), *(f"{o} {p}" for p in phones for o in others), "+1 (826) 555-4081 25 pears"]
    df = spark.createDataFrame([(t,) for t in texts], "old string")
    rows = {r.old: r for r in surrogates.pseudonymised(df, "k", text="old", out="new", entities="found").collect()}
    alone = {p: rows[p].new for p in phones}
    kinds = dict(zip(others, ["ip", "card", "phone", "email"]))
    for p in phones:
        for o in others:
            assert [e.kind for e in rows[f"{p} {o}"].found] == ["phone", kinds[o]]
            assert [e.kind for e in rows[f"{o} {p}"].found] == [kinds[o], "phone"]
            assert rows[f"{p} {o}"].found[0].surrogate == rows[f"{o} {p}"].found[1].surrogate == alone[p]
    assert rows["+1 (826) 555-4081 25 pears"].new == f"{alone[phones[0]]} 25 pears"


def test_national_phones_and_later_mentions_of_a_name(spark):
    # All personal data here is made up for the test.
    phones = ["(310) 555-4510", "310-555-4510", "0171 1234567", "030/1234567", "01 55 50 40 81", "612 55 40 81"]
    plain = ["on 2024-01-02 at 10:30", "1 000 000 or 3.14159", "Anna and Nowak"]
    named = ["Frau Anna Nowak came. Anna Nowak left; Nowak's hat", "Frau Nowak", "Herr Dr. Karl Nowak-Weber"]
    df = spark.createDataFrame([(t,) for t in [*(f"call {p}, now" for p in phones), *plain, *named]], "old string")
    rows = {r.old: r for r in surrogates.pseudonymised(df, "k", text="old", out="new", entities="found").collect()}
    for p in phones:
        row = rows[f"call {p}, now"]
        assert [e.kind for e in row.found] == ["phone"] and p not in row.new
        assert re.sub(r"\d", "9", row.new) == re.sub(r"\d", "9", row.old)
    assert [rows[t].new for t in plain] == plain
    first, last = re.fullmatch(r"Frau (\w+) (\w+) came\. \1 \2 left; \2's hat", rows[named[0]].new).groups()
    assert (first, last) != ("Anna", "Nowak") and rows["Frau Nowak"].new == f"Frau {last}"
    assert re.fullmatch(rf"Herr Dr\. \w+ {last}-\w+", rows[named[2]].new)


def test_long_repeats_do_not_overflow_the_stack(spark):
    """Texts made up to repeat a pattern's inner group thousands of times."""
    texts = ["x@" + "a." * 10_000 + "com", "Mr " * 9000 + "Brown", "Mr Brown " + "Brown " * 9000, "Mr " + "Ann-" * 9000 + "Lee"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in surrogates.pseudonymised(df, "k").collect()}
    assert len(got) == 4
