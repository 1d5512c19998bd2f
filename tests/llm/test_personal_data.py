"""Fixed patterns against the plain expressions, and spans that only the trees find."""

import random
import re

import pytest

from carnet.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and pd.luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], list(PLAIN).index(s[2])))


def test_fixed_patterns_equal_the_plain_ones():
    rng = random.Random(1)
    pieces = ["a@b.co", "@", "_x", ".", "+1 (244) 555-4688", "4111 1111 1111 1111", "10.0.0.1", "1", "23", " ", "-", "é", "+", "c.d", "%", "255.", "x@y", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert pd.base_spans(text) == plain_spans(text), text
    assert pd.luhn("4111111111111111") and not pd.luhn("4111111111111112")
    for long in ("1" * 300_000, "a" * 300_000 + "@", "+" * 300_000, "1." * 100_000):
        pd.base_spans(long)


@pytest.fixture(scope="module")
def model(spark):
    # invented secrets, most of them named by a word before them, among ordinary numbers and codes
    rng = random.Random(4)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    rows = []
    for i in range(1200):
        kind = i % 4
        text = [f'set token = "{key()}" now', f"password={key()} end", f"order number-{rng.randrange(10**6)}-of-spring 2024", f"call +1 (244) 555-{rng.randrange(1000, 9999)}"][kind]
        rows.append((i, text))
    return pd.fit(spark.createDataFrame(rows, "doc_id long, text string"))


def test_trees_find_secrets_that_nothing_names(model):
    secret = "9f86d081884c7d659a2feaa0c55ad015"
    text = f'the value is "{secret}" and mail a@b.co'
    assert (text.index(secret), text.index(secret) + 32, "secret") in model.spans(text) and len(model.spans(text)) == 2
    assert model.spans("order number-1234-of-spring 2024 came") == []


@pytest.mark.parametrize("secret", ["hunter2", "CorrectHorseBattery", "x", "letmein", "p@ss!w0rd", "ABCDEFGHIJKLMNOP"])
def test_named_secrets_of_any_form_are_found(model, secret):  # all of them made up for the test
    for text in (f"password={secret} end", f"user: bob, password: '{secret}'.", f"API_KEY = {secret}."):
        at = text.index(secret, text.index("=" if "=" in text else "password:"))
        assert model.spans(text) == pd.PersonalDataModel(None, {}).spans(text) == [(at, at + len(secret), "secret")]


def test_long_strings_without_digits_are_proposed():
    for text in ("CorrectHorseBattery", "QWERTYUIOPASDF"):
        assert pd.candidates(f"it was {text} then") == [(7, 7 + len(text), "secret")]
    assert pd.candidates("Straightforwardly internationalisation") == []


def test_trees_find_numbers_that_no_pattern_matches(spark):
    # invented phone and identity numbers, half of them named, among order numbers and dates
    rng = random.Random(6)
    n = lambda size: "".join(rng.choices("0123456789", k=size))
    forms = [lambda: f"phone: {n(3)}-555-{n(4)} now", lambda: f"we met {n(3)}-555-{n(4)} there", lambda: f"her SSN is {n(3)}-{n(2)}-{n(4)} ok",
             lambda: f"order {n(16)} came", lambda: f"on 2024-0{rng.randint(1, 9)}-{rng.randint(10, 28)} it rained", lambda: f"ring +1 ({n(3)}) 555-{n(4)} now"]
    model = pd.fit(spark.createDataFrame([(i, forms[i % 6]()) for i in range(1800)], "doc_id long, text string"))
    for number in ("312-555-9087", "219-09-9999", "13125559087"):
        text = f"then came {number} again"
        assert pd.base_spans(text) == [] and model.spans(text) == [(10, 10 + len(number), "number")]
    assert model.spans("then came 2023-11-30 again") == model.spans("then came 1234567890123456 again") == []
    assert pd.PersonalDataModel(None, {}).spans("Tel. 312 555 9087") == [(5, 17, "number")]


def test_odd_rows_and_redaction(spark, model):
    rows = [(1, None, 0), (2, "", 0), (3, "mail a@b.co or 10.0.0.1, x", 0), (3, "mail a@b.co or 10.0.0.1, x", 0), (4, "word " * 100_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = {r.doc_id: r for r in pd.find_personal_data(docs, model).collect()}
    assert got[3].spans == "email:5:11,ip:15:23" and (got[3].n_email, got[3].n_ip, got[3].n_card) == (1, 1, 0)
    assert got[1].spans == got[2].spans == got[4].spans == ""
    clean = {r.doc_id: r.text for r in pd.redact(docs, model).collect()}
    assert clean[3] == "mail <email> or <ip>, x" and clean[1] is None and clean[2] == ""
    assert pd.redact(docs, model).columns == docs.columns and pd.redact(docs.limit(0), model).count() == 0
    assert pd.fit(docs.limit(0)).trees is None


@pytest.mark.parametrize("text", ["The secret: never give up", "def login(password: str, n)", "token = tokenizer.next()", "secret = make_key(3)"])
def test_prose_and_code_after_a_name_are_no_secrets(model, text):
    assert model.spans(text) == pd.PersonalDataModel(None, {}).spans(text) == []
    assert pd.PersonalDataModel(None, {}).spans("password: hunter2 and pwd: 'word'") == [(10, 17, "secret"), (28, 32, "secret")]
