"""Personal data and secrets: all of them made up for the tests."""

import random
import re

import numpy as np

from clinlake.llm import pii, secrets


def texts(n=500, seed=5):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeionrst") for _ in range(rng.randint(1, 8)))
    out = []
    for _ in range(n):
        digits = "4" + "".join(rng.choice("0123456789") for _ in range(14))
        card = next(digits + d for d in "0123456789" if pii._luhn(digits + d))
        datum = [f"{word()}.{word()}@mail{rng.randint(1, 9)}.example.com", ".".join(str(rng.randint(1, 255)) for _ in range(4)), card]
        datum.append(f"+1 (0{rng.randint(10, 99)}) 555-{rng.randint(1000, 9999)}")
        body = [word() for _ in range(40)]
        body.insert(rng.randrange(40), rng.choice(datum))
        out.append(" ".join(body) + f" version {rng.randint(1, 9)}.0")
    return out


def test_patterns_equal_plain_expressions():
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice("a1 .@+-(9") for _ in range(rng.randint(0, 40)))
        found = [s for s in pii.patterns(text) if s[0] in ("email", "ip")]
        plain = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        assert found == plain + [("ip", *m.span()) for m in ips if all(int(p) < 256 for p in m[0].split("."))]
    assert pii.patterns("9" * 200_000 + "a" * 200_000 + "@") == []


def test_tagger_learns_rewritten_forms_and_decodes_long_texts(spark):
    model = pii.fit(texts())
    rng = np.random.default_rng(0)
    hit = total = 0
    for text in texts(60, 6):
        for kind, a, b in pii.patterns(text):
            other = pii._rewrite(kind, text[a:b], rng)
            if kind == "email":
                total += 1
                found = pii.tagged(["filler words " * 50 + text[:a] + other + text[b:]], model)[0]
                hit += any(k == kind and x < 650 + a + len(other) and y > 650 + a for k, x, y in found)
    assert total > 5 and hit >= 0.7 * total
    rows = [(1, "to a.b@mail1.example.com, é", "x"), (2, None, "x"), (3, "", "x"), (4, "nothing here", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal string")
    masked = {r.doc_id: r.text for r in pii.mask(docs, model).collect()}
    assert masked == {1: "to [email], é", 2: None, 3: "", 4: "nothing here"}
    found = {r.doc_id: r.personal.base for r in pii.find_personal_data(docs, model).collect()}
    assert [tuple(s) for s in found[1]] == [("email", 3, 24)] and found[2] == found[3] == found[4] == []
    assert pii.fit_on(docs.limit(0)) is not None


def test_known_secrets_and_assignments(spark):
    key = "Zx81kQ0pLm72Tr5W"
    cases = {
        f'é password = "{key}"': ["assign"],
        "AKIA" + "A1" * 8: ["access"],
        "x" + "0f" * 12: ["hex"],
        f'seed = "{key}"\nclient.credential = seed': ["literal"],
        f'{{"privateKey": "{key}"}}': ["literal"],
        f'title = "{key}"': [],
        f"signing = '{key}Qw8Er2Ty'": ["literal"],
        'auth_key = "${AUTH_KEY}"': [],
        "token: abc": [],
        "": [],
        None: [],
        "=" * 50_000 + "key" * 20_000: [],
    }
    df = spark.createDataFrame([(t, 1) for t in cases], "text string, secrets int")
    got = {r.text: [s.kind for s in r.secrets] for r in secrets.find_secrets(df).collect()}
    assert got == cases


def test_masking_takes_one_python_step(spark, capsys):
    docs = spark.createDataFrame([(1, "to a.b@mail1.example.com")], "doc_id long, text string")
    pii.mask(docs, pii.Tagger.new(1)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
